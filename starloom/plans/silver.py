"""Transformations that cleanse raw tables into silver tables.

The ``*_rules`` functions define the cleansing expression for each column. Rules read only raw values,
so a table's rules are applied in a single projection. Previews and audits reuse the same rules.
"""

from datetime import date, datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom import schemas
from starloom.functions.dates import nullify_future_date, parse_int_date
from starloom.functions.measures import repair_amount, repair_price
from starloom.functions.text import (
    decode_codes,
    normalize_key,
    split_composite_key,
    standardize_aliases,
    strip_prefix,
    strip_separators,
)
from starloom.operators.cleanse import add_load_timestamp, conform_schema, trim_rules
from starloom.operators.versions import close_intervals, keep_latest

# Mappings from source system codes to warehouse labels.
MARITAL_STATUSES = {"S": "Single", "M": "Married"}
CRM_GENDERS = {"F": "Female", "M": "Male"}
ERP_GENDERS = {"F": "Female", "FEMALE": "Female", "M": "Male", "MALE": "Male"}
PRODUCT_LINES = {"M": "Mountain", "R": "Road", "S": "Other Sales", "T": "Touring"}
COUNTRY_ALIASES = {"DE": "Germany", "US": "United States", "USA": "United States"}

# Source system key formats.
ERP_ID_PREFIX = "NAS"
CATEGORY_ID_LENGTH = 5

SALES_DATES = ("sls_order_dt", "sls_ship_dt", "sls_due_dt")
SALES_MEASURES = ("sls_sales", "sls_quantity", "sls_price")


def customer_rules() -> dict[str, Column]:
    """Return rules that trim first and last names and decode marital status and gender."""
    return {
        **trim_rules("cst_firstname", "cst_lastname"),
        "cst_marital_status": decode_codes("cst_marital_status", MARITAL_STATUSES),
        "cst_gndr": decode_codes("cst_gndr", CRM_GENDERS),
    }


def product_rules() -> dict[str, Column]:
    """Return rules that split the composite key, default null costs to zero and decode the product line."""
    category_id, product_number = split_composite_key("prd_key", CATEGORY_ID_LENGTH)
    return {
        "cat_id": F.translate(category_id, "-", "_"),
        "prd_key": product_number,
        **trim_rules("prd_nm"),
        "prd_cost": F.zeroifnull("prd_cost"),
        "prd_line": decode_codes("prd_line", PRODUCT_LINES),
        "prd_start_dt": F.to_date("prd_start_dt"),
    }


def sales_rules() -> dict[str, Column]:
    """Return rules that trim the order number, parse integer dates and repair amount and price."""
    return {
        **trim_rules("sls_ord_num"),
        **{column: parse_int_date(column) for column in SALES_DATES},
        "sls_sales": repair_amount(*SALES_MEASURES),
        "sls_price": repair_price(*SALES_MEASURES),
    }


def demographic_rules(today: date) -> dict[str, Column]:
    """Return rules that strip the ID prefix, nullify birth dates after ``today`` and decode gender."""
    return {
        "cid": strip_prefix("cid", ERP_ID_PREFIX),
        "bdate": nullify_future_date("bdate", today),
        "gen": decode_codes("gen", ERP_GENDERS),
    }


def location_rules() -> dict[str, Column]:
    """Return rules that remove hyphens from the ID and map country codes to full names."""
    return {
        "cid": strip_separators("cid", "-"),
        "cntry": standardize_aliases("cntry", COUNTRY_ALIASES),
    }


def latest_customers(raw: DataFrame) -> DataFrame:
    """Return the latest raw record for each customer, dropping rows with a null ID."""
    return keep_latest(
        raw.filter("cst_id IS NOT NULL"), ["cst_id"], ["cst_create_date"]
    )


def close_product_versions(raw: DataFrame, end_column: str = "prd_end_dt") -> DataFrame:
    """End-date each version the day before the next starts, because source end dates are unreliable.

    Versions are grouped by the full composite key, so a category change starts a new product history.
    """
    with_history_key = raw.withColumn("_history", normalize_key("prd_key"))
    return close_intervals(
        with_history_key, ["_history"], "prd_start_dt", end_column
    ).drop("_history")


def cleanse_customers(raw: DataFrame) -> DataFrame:
    """Deduplicate customers by ID and apply the cleansing rules."""
    return latest_customers(raw).withColumns(customer_rules())


def cleanse_products(raw: DataFrame) -> DataFrame:
    """Cleanse all product versions and recompute their end dates."""
    return close_product_versions(raw).withColumns(product_rules())


def cleanse_sales(raw: DataFrame) -> DataFrame:
    """Cleanse all sales lines. Also supports streaming DataFrames."""
    return raw.withColumns(sales_rules())


def cleanse_demographics(raw: DataFrame, today: date) -> DataFrame:
    """Cleanse all ERP demographics rows."""
    return raw.withColumns(demographic_rules(today))


def cleanse_locations(raw: DataFrame) -> DataFrame:
    """Cleanse all ERP location rows."""
    return raw.withColumns(location_rules())


def cleanse_categories(raw: DataFrame) -> DataFrame:
    """Trim all columns of the category table."""
    return raw.withColumns(trim_rules(*raw.columns))


def build_silver_table(table: str, raw: DataFrame, as_of: datetime) -> DataFrame:
    """Cleanse a raw table and conform it to its silver schema, with a load timestamp if the schema has one."""
    cleanse = {
        schemas.CUSTOMERS: cleanse_customers,
        schemas.PRODUCTS: cleanse_products,
        schemas.SALES: cleanse_sales,
        schemas.DEMOGRAPHICS: partial(cleanse_demographics, today=as_of.date()),
        schemas.LOCATIONS: cleanse_locations,
        schemas.CATEGORIES: cleanse_categories,
    }[table]
    return conform_schema(
        add_load_timestamp(cleanse(raw), as_of), schemas.SILVER_SCHEMAS[table]
    )
