"""Previews of individual cleansing and modelling steps on a warehouse or snapshot folder.

Each preview shows the effect of one rule on a full table before it is loaded. The rule's output
appears as ``new_<column>`` alongside the raw columns.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession

from starloom.functions import text
from starloom.operators import versions
from starloom.operators.joins import left_join_lookups
from starloom.plans import silver, star
from starloom.plans.layers import open_layers
from starloom.schemas import CUSTOMERS, DEMOGRAPHICS, LOCATIONS, PRODUCTS, SALES


def trim_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Preview raw customers with trimmed first and last names."""
    raw = open_layers(spark, folder).raw(CUSTOMERS)
    return _preview(raw, silver.customer_rules(), "cst_firstname", "cst_lastname")


def decode_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Preview raw customers with marital status and gender codes mapped to labels."""
    raw = open_layers(spark, folder).raw(CUSTOMERS)
    return _preview(raw, silver.customer_rules(), "cst_marital_status", "cst_gndr")


def keep_latest(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate raw customers to the latest row per id, treating null ids as one group."""
    raw = open_layers(spark, folder).raw(CUSTOMERS)
    return versions.keep_latest(raw, ["cst_id"], ["cst_create_date"])


def split_composite_key(spark: SparkSession, folder: str) -> DataFrame:
    """Preview raw products with the composite key split into category id and product number."""
    raw = open_layers(spark, folder).raw(PRODUCTS)
    return _preview(raw, silver.product_rules(), "cat_id", "prd_key")


def fill_missing(spark: SparkSession, folder: str) -> DataFrame:
    """Preview raw products with the cleansed cost and product line, including defaults."""
    raw = open_layers(spark, folder).raw(PRODUCTS)
    return _preview(raw, silver.product_rules(), "prd_cost", "prd_line")


def truncate_to_date(spark: SparkSession, folder: str) -> DataFrame:
    """Preview raw products with the start timestamp truncated to a date."""
    return _preview(
        open_layers(spark, folder).raw(PRODUCTS), silver.product_rules(), "prd_start_dt"
    )


def close_intervals(spark: SparkSession, folder: str) -> DataFrame:
    """Preview raw products with the recomputed end date alongside the source end date."""
    return silver.close_product_versions(
        open_layers(spark, folder).raw(PRODUCTS), "new_prd_end_dt"
    )


def current_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Return the current cleansed product versions, from which the dimension is built."""
    return versions.current_versions(
        open_layers(spark, folder).silver(PRODUCTS), "prd_end_dt"
    )


def parse_int_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Preview raw sales with the three integer date columns parsed as dates."""
    return _preview(
        open_layers(spark, folder).raw(SALES), silver.sales_rules(), *silver.SALES_DATES
    )


def repair_amount(spark: SparkSession, folder: str) -> DataFrame:
    """Preview raw sales with the amount derived from quantity and price."""
    return _preview(
        open_layers(spark, folder).raw(SALES), silver.sales_rules(), "sls_sales"
    )


def repair_price(spark: SparkSession, folder: str) -> DataFrame:
    """Preview raw sales with invalid prices recomputed from the amount."""
    return _preview(
        open_layers(spark, folder).raw(SALES), silver.sales_rules(), "sls_price"
    )


def strip_prefix(spark: SparkSession, folder: str) -> DataFrame:
    """Preview raw ERP demographics with the source system prefix stripped from the customer number."""
    layers = open_layers(spark, folder)
    return _preview(
        layers.raw(DEMOGRAPHICS), silver.demographic_rules(layers.today), "cid"
    )


def null_future_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Preview raw ERP demographics with birth dates after the load date set to null."""
    layers = open_layers(spark, folder)
    return _preview(
        layers.raw(DEMOGRAPHICS), silver.demographic_rules(layers.today), "bdate"
    )


def strip_separators(spark: SparkSession, folder: str) -> DataFrame:
    """Preview raw ERP locations with hyphens removed from the customer number."""
    return _preview(
        open_layers(spark, folder).raw(LOCATIONS), silver.location_rules(), "cid"
    )


def standardize_aliases(spark: SparkSession, folder: str) -> DataFrame:
    """Preview raw ERP locations with standardized country names."""
    return _preview(
        open_layers(spark, folder).raw(LOCATIONS), silver.location_rules(), "cntry"
    )


def prefer_source(spark: SparkSession, folder: str) -> DataFrame:
    """Return each customer's CRM and ERP gender with the resolved value used in the dimension."""
    layers = open_layers(spark, folder)
    joined = left_join_lookups(
        layers.silver(CUSTOMERS), star.erp_lookup(layers.silver(DEMOGRAPHICS), "gen")
    )
    return joined.select(
        "cst_id",
        "cst_gndr",
        "gen",
        text.coalesce_known("cst_gndr", "gen").alias("gender"),
    )


def customer_attributes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the customer dimension after the ERP joins, before surrogate keys are assigned."""
    return open_layers(spark, folder).customer_attributes


def product_attributes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the product dimension after the category join, before surrogate keys are assigned."""
    return open_layers(spark, folder).product_attributes


def _preview(raw: DataFrame, rules: Mapping[str, Column], *columns: str) -> DataFrame:
    """Add the rule output for each of ``columns`` as ``new_<column>``, leaving the raw columns unchanged."""
    return raw.withColumns({f"new_{column}": rules[column] for column in columns})
