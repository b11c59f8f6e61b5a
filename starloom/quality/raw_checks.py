"""Data quality checks on the raw layer, which report source data issues before any cleansing."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.dates import is_out_of_order
from starloom.functions.measures import has_invalid_measures
from starloom.functions.text import normalize_key
from starloom.operators import checks
from starloom.operators.joins import flag_not_in
from starloom.operators.reshape import union_labelled
from starloom.plans.layers import Layers
from starloom.plans.silver import SALES_MEASURES
from starloom.schemas import (
    CATEGORIES,
    CUSTOMERS,
    DEMOGRAPHICS,
    PRODUCTS,
    RAW_SCHEMAS,
    SALES,
)

EARLIEST_BIRTHDATE = date(1924, 1, 1)

PRIMARY_KEYS = {CUSTOMERS: "cst_id", PRODUCTS: "prd_id"}

# String columns that must not have leading or trailing spaces.
TRIMMED_COLUMNS = {
    CUSTOMERS: ("cst_firstname", "cst_lastname"),
    PRODUCTS: ("prd_nm",),
    SALES: ("sls_ord_num",),
    CATEGORIES: ("cat", "subcat", "maintenance"),
}

# The order date must not be later than the ship date or the payment due date.
SALES_DATE_ORDER = (("sls_order_dt", "sls_ship_dt"), ("sls_order_dt", "sls_due_dt"))


def check_primary_keys(layers: Layers) -> DataFrame:
    """Return duplicate or null customer and product ids."""
    violations = {
        table: checks.check_primary_key(layers.raw(table), key).withColumnRenamed(
            key, "key_value"
        )
        for table, key in PRIMARY_KEYS.items()
    }
    return union_labelled(violations, "table_name")


def check_whitespace(layers: Layers) -> DataFrame:
    """Return names, order numbers and category values with leading or trailing spaces."""
    violations = {
        table: checks.check_whitespace(layers.raw(table), columns)
        for table, columns in TRIMMED_COLUMNS.items()
    }
    return union_labelled(violations, "table_name")


def check_product_cost(layers: Layers) -> DataFrame:
    """Return product versions with a null or negative cost."""
    return checks.check_non_negative(layers.raw(PRODUCTS), "prd_cost")


def check_product_date_order(layers: Layers) -> DataFrame:
    """Return product versions whose end date precedes their start date."""
    return checks.check_date_order(layers.raw(PRODUCTS), ("prd_start_dt", "prd_end_dt"))


def check_sales_foreign_keys(layers: Layers) -> DataFrame:
    """Return sales lines whose product or customer is ``NOT IN`` the cleansed master table, once per violated key."""
    return foreign_key_violations(_with_foreign_key_flags(layers))


def check_sales_int_dates(layers: Layers) -> DataFrame:
    """Return sales lines whose integer order date is zero or negative."""
    return checks.check_int_dates(layers.raw(SALES), "sls_order_dt")


def check_sales_date_order(layers: Layers) -> DataFrame:
    """Return sales lines whose ship or due date precedes the order date, comparing the raw integers."""
    return checks.check_date_order(layers.raw(SALES), *SALES_DATE_ORDER)


def check_sales_measures(layers: Layers) -> DataFrame:
    """Return invalid combinations of amount, quantity and price."""
    return checks.check_measures(layers.raw(SALES), *SALES_MEASURES)


def check_birthdate_range(layers: Layers) -> DataFrame:
    """Return birth dates before ``EARLIEST_BIRTHDATE`` or after the load date."""
    return checks.check_date_range(
        layers.raw(DEMOGRAPHICS), "bdate", EARLIEST_BIRTHDATE, layers.today
    )


def find_invalid_sales(layers: Layers) -> DataFrame:
    """Return raw sales lines that fail any check. Each check gives the same result on these as on the full table."""
    base_predicate = "lacks_product OR lacks_customer OR sls_order_dt <= 0 OR sls_ord_num != trim(sls_ord_num)"
    is_invalid = (
        F.expr(base_predicate)
        | is_out_of_order(*SALES_DATE_ORDER)
        | has_invalid_measures(*SALES_MEASURES)
    )
    return _with_foreign_key_flags(layers).filter(is_invalid)


def foreign_key_violations(flagged_sales: DataFrame) -> DataFrame:
    """Build the ``check_sales_foreign_keys`` result from foreign key flags, as added by ``find_invalid_sales``."""
    fk_expr = "explode(array_compact(array(if(lacks_product, 'product', NULL), if(lacks_customer, 'customer', NULL))))"
    violations = flagged_sales.filter("lacks_product OR lacks_customer")
    return violations.selectExpr(f"{fk_expr} AS broken_link", *RAW_SCHEMAS[SALES].names)


def _with_foreign_key_flags(layers: Layers) -> DataFrame:
    foreign_keys = {
        "lacks_product": (
            normalize_key("sls_prd_key"),
            layers.silver(PRODUCTS).select(normalize_key("prd_key")),
        ),
        "lacks_customer": (F.col("sls_cust_id"), layers.customer_ids),
    }
    return flag_not_in(layers.raw(SALES), foreign_keys)


# These checks validate values within a single table, so they also apply to the silver layer.
VALUE_CHECKS = (
    check_primary_keys,
    check_whitespace,
    check_product_cost,
    check_product_date_order,
    check_sales_date_order,
    check_sales_measures,
    check_birthdate_range,
)

ALL_CHECKS = (*VALUE_CHECKS, check_sales_foreign_keys, check_sales_int_dates)
