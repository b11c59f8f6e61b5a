"""Join fan-out and referential integrity checks on the star schema, which explain inflated or unmatched sales."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.text import normalize_key
from starloom.operators.checks import check_unique, count_rows
from starloom.operators.joins import left_anti_join
from starloom.operators.profiles import key_coverage
from starloom.operators.skew import materialize_if_needed, salted_join
from starloom.operators.versions import current_versions
from starloom.plans.layers import Layers
from starloom.schemas import CATEGORIES, CUSTOMERS, DEMOGRAPHICS, LOCATIONS, PRODUCTS


def erp_customer_numbers(layers: Layers) -> dict[str, DataFrame]:
    """Return the normalized ``customer_number`` of every row in each ERP customer table."""
    customer_number = normalize_key("cid").alias("customer_number")
    return {
        "demographic_rows": layers.silver(DEMOGRAPHICS).select(customer_number),
        "location_rows": layers.silver(LOCATIONS).select(customer_number),
    }


def check_customer_fanout(layers: Layers) -> DataFrame:
    """Return customers that fan out in the ERP joins, using key counts to avoid generating the duplicate rows."""
    erp_counts = key_coverage(erp_customer_numbers(layers), "customer_number")
    fanout = F.expr("greatest(demographic_rows, 1) * greatest(location_rows, 1)")
    duplicate_keys = erp_counts.withColumn("row_count", fanout).filter("row_count > 1")
    customers = layers.silver(CUSTOMERS).select(
        "cst_id", normalize_key("cst_key").alias("customer_number")
    )
    return salted_join(
        materialize_if_needed(customers), duplicate_keys, ["customer_number"]
    ).drop("customer_number")


def check_current_product_unique(layers: Layers) -> DataFrame:
    """Return product numbers with multiple current rows, which duplicate the product's sales."""
    return check_unique(
        layers.product_attributes,
        normalize_key("product_number").alias("product_number"),
    )


def check_product_categories(layers: Layers) -> DataFrame:
    """Return category ids used by current products but missing from the ERP table, with product counts."""
    products = current_versions(layers.silver(PRODUCTS), "prd_end_dt")
    category_counts = count_rows(products, normalize_key("cat_id").alias("category_id"))
    return left_anti_join(
        category_counts,
        F.col("category_id"),
        layers.silver(CATEGORIES),
        normalize_key("id"),
    )


def check_orphan_facts(layers: Layers) -> DataFrame:
    """Return fact rows with no match in the product dimension."""
    return layers.unmatched_facts("product_key")


def check_customerless_facts(layers: Layers) -> DataFrame:
    """Return fact rows with no match in the customer dimension."""
    return layers.unmatched_facts("customer_key")
