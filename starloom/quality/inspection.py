"""Profiling views for exploring the source data before defining cleansing rules."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.text import normalize_key, coalesce_known
from starloom.operators.checks import count_rows
from starloom.operators.ordering import number_rows, number_rows_per_group
from starloom.operators.profiles import (
    find_heavy_hitters,
    profile_columns,
    value_counts,
)
from starloom.operators.reshape import union_labelled
from starloom.operators.skew import materialize_if_needed
from starloom.operators.versions import newest_first, rank_versions
from starloom.plans.layers import Layers
from starloom.schemas import (
    CATEGORIES,
    CUSTOMERS,
    DEMOGRAPHICS,
    LOCATIONS,
    PRODUCTS,
    SOURCE_TABLES,
)

# The raw columns that hold codes or category names.
DOMAIN_COLUMNS = {
    PRODUCTS: ("prd_line",),
    DEMOGRAPHICS: ("gen",),
    LOCATIONS: ("cntry",),
    CATEGORIES: ("cat", "subcat", "maintenance"),
}

# Given the sketch's error bound, this reports every key above 1 percent and none below 0.5 percent.
HEAVY_KEY_SHARE = 0.0075


def profile_domains(layers: Layers) -> DataFrame:
    """Return each distinct value in the categorical columns with its count and sort position."""
    counts = {
        table: value_counts(layers.raw(table), columns)
        for table, columns in DOMAIN_COLUMNS.items()
    }
    domain_values = materialize_if_needed(union_labelled(counts, "table_name"))
    return number_rows_per_group(
        domain_values, ["table_name", "column_name"], ["raw_value"], "sort_no"
    )


def profile_gender_sources(layers: Layers) -> DataFrame:
    """Count customers per combination of CRM and ERP gender, with the resolved value and a conflict flag."""
    erp = (
        layers.silver(DEMOGRAPHICS)
        .select(normalize_key("cid"), "gen")
        .toDF("number", "erp_gender")
    )
    crm = (
        layers.silver(CUSTOMERS)
        .select(normalize_key("cst_key"), "cst_gndr")
        .toDF("number", "crm_gender")
    )
    # Pre-aggregation and deduplication limit each side of the join to three rows per customer number.
    pair_counts = (
        count_rows(crm, "number", "crm_gender")
        .join(erp.distinct(), "number", "left")
        .groupBy("crm_gender", "erp_gender")
        .agg(F.sum("row_count").alias("customers"))
    )
    # The sources conflict if reversing their precedence changes the resolved value.
    resolved = coalesce_known("crm_gender", "erp_gender")
    return pair_counts.select(
        "crm_gender",
        "erp_gender",
        resolved.alias("resolved_gender"),
        (resolved != coalesce_known("erp_gender", "crm_gender")).alias("is_conflict"),
        "customers",
    )


def profile_raw_columns(layers: Layers) -> DataFrame:
    """Return the row count, null count and approximate distinct count of every raw column."""
    profiles = {table: profile_columns(layers.raw(table)) for table in SOURCE_TABLES}
    return union_labelled(profiles, "table_name")


def heavy_sales_keys(
    raw_sales: DataFrame, min_share: float = HEAVY_KEY_SHARE
) -> DataFrame:
    """Find the heavy hitters among the customer and product keys of the sales lines."""
    keys = raw_sales.select(
        F.col("sls_cust_id").cast("string"), normalize_key("sls_prd_key")
    )
    return find_heavy_hitters(keys.toDF("sls_cust_id", "sls_prd_key"), min_share)


def rank_customer_versions(raw_customers: DataFrame) -> DataFrame:
    """Rank raw customer rows per id in ``flag_last``, latest first; deduplication keeps rank 1."""
    return rank_versions(raw_customers, ["cst_id"], ["cst_create_date"], "flag_last")


def customer_history(raw_customers: DataFrame, customer_id: int | None) -> DataFrame:
    """Return one customer's raw rows, ranked latest first in ``flag_last``."""
    history = raw_customers.filter(F.col("cst_id") == F.lit(customer_id))
    sort_order = newest_first(history, ["cst_id"], ["cst_create_date"])
    return number_rows(history, sort_order, "flag_last").select(
        *history.columns, "flag_last"
    )


def most_repeated_customer(raw_customers: DataFrame) -> int | None:
    """Return the id with the most raw rows (the smallest on a tie), or ``None`` if no row has an id."""
    counts = count_rows(raw_customers.filter("cst_id IS NOT NULL"), "cst_id")
    top_row = counts.orderBy(F.desc("row_count"), "cst_id").first()
    return top_row["cst_id"] if top_row else None
