"""The star schema (gold): a customer dimension, a product dimension and the sales fact table.

Surrogate keys are row numbers in sort order, so they can change when rows are added. A fact table
is valid only with the dimensions it was built from.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions.text import normalize_key, coalesce_known
from starloom.operators import skew
from starloom.operators.joins import Lookup, left_join_lookups
from starloom.operators.ordering import number_rows
from starloom.operators.versions import current_versions
from starloom.schemas import FACT_SALES, GOLD_SCHEMAS
from starloom.sources.scratch import materialize

# Maps source sales columns to their business names in the fact table.
FACT_COLUMN_MAPPING = {
    "sls_ord_num": "order_number",
    "sls_order_dt": "order_date",
    "sls_ship_dt": "shipping_date",
    "sls_due_dt": "due_date",
    "sls_sales": "sales_amount",
    "sls_quantity": "quantity",
    "sls_price": "price",
}


def erp_lookup(erp: DataFrame, *columns: str) -> Lookup:
    """Build a lookup that joins columns of a silver ERP table to silver customers on customer number."""
    # ERP tables have about as many rows as the customer table, so broadcasting a large one saves little shuffling.
    return Lookup(
        erp,
        normalize_key("cid"),
        normalize_key("cst_key"),
        columns,
        max_broadcast_rows=skew.MAX_BROADCAST_KEYS,
    )


def dimension_lookup(dimension: DataFrame, key: str, *columns: str) -> Lookup:
    """Build a lookup that joins stored dimension columns to fact rows on ``product_key`` or ``customer_key``."""
    return Lookup(
        dimension,
        F.col(key),
        F.col(key),
        columns,
        is_unique=True,
        is_catalogue=key == "product_key",
    )


def customer_attributes(
    customers: DataFrame, demographics: DataFrame, locations: DataFrame
) -> DataFrame:
    """Build the customer dimension without surrogate keys. CRM gender takes precedence over ERP gender."""
    enriched = left_join_lookups(
        customers,
        erp_lookup(demographics, "bdate", "gen"),
        erp_lookup(locations, "cntry"),
    )
    return enriched.withColumn("gender", coalesce_known("cst_gndr", "gen")).selectExpr(
        "cst_id AS customer_id",
        "cst_key AS customer_number",
        "cst_firstname AS first_name",
        "cst_lastname AS last_name",
        "cntry AS country",
        "cst_marital_status AS marital_status",
        "gender",
        "bdate AS birthdate",
        "cst_create_date AS create_date",
    )


def product_attributes(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Build the product dimension without surrogate keys by joining current versions to their categories."""
    category_lookup = Lookup(
        categories,
        normalize_key("id"),
        normalize_key("cat_id"),
        ["cat", "subcat", "maintenance"],
    )
    return left_join_lookups(
        current_versions(products, "prd_end_dt"), category_lookup
    ).selectExpr(
        "prd_id AS product_id",
        "prd_key AS product_number",
        "prd_nm AS product_name",
        "cat_id AS category_id",
        "cat AS category",
        "subcat AS subcategory",
        "maintenance",
        "prd_cost AS cost",
        "prd_line AS product_line",
        "prd_start_dt AS start_date",
    )


def add_surrogate_key(
    attributes: DataFrame, order_by: Sequence[str], key_column: str
) -> DataFrame:
    """Add a 1-based surrogate key ordered by ``order_by``, then by the remaining columns in schema order."""
    tiebreakers = [column for column in attributes.columns if column not in order_by]
    return number_rows(attributes, [*order_by, *tiebreakers], key_column)


def dim_customers(attributes: DataFrame) -> DataFrame:
    """Assign surrogate keys to ``customer_attributes`` rows, ordered by customer ID."""
    return add_surrogate_key(attributes, ["customer_id"], "customer_key")


def dim_products(attributes: DataFrame) -> DataFrame:
    """Assign surrogate keys to ``product_attributes`` rows, ordered by start date and product number."""
    return add_surrogate_key(
        attributes, ["start_date", "product_number"], "product_key"
    )


def enrich_sales(
    sales: DataFrame,
    products: DataFrame,
    customers: DataFrame,
    attributes: Sequence[str],
) -> DataFrame:
    """Left-join dimension attributes to silver sales and rename the sales columns to their business names.

    All sales lines are preserved: attributes are null where the product number or customer ID has no match.
    Duplicate natural keys in a dimension fan out the matching sales lines.
    """
    product_columns = [name for name in attributes if name in products.columns]
    customer_columns = [name for name in attributes if name not in product_columns]
    enriched = left_join_lookups(
        sales,
        Lookup(
            products,
            normalize_key("product_number"),
            normalize_key("sls_prd_key"),
            product_columns,
            is_catalogue=True,
        ),
        Lookup(customers, F.col("customer_id"), F.col("sls_cust_id"), customer_columns),
    )
    return enriched.selectExpr(
        *(f"{old} AS {new}" for old, new in FACT_COLUMN_MAPPING.items()), *attributes
    )


def count_facts(
    sales: DataFrame, products: DataFrame, customers: DataFrame
) -> DataFrame:
    """Return the fact table's row count as one row. Joins only the few duplicate natural keys, to account for fan-out."""

    def find_duplicate_keys(dimension: DataFrame, key: Column) -> DataFrame:
        return materialize(
            dimension.groupBy(key.alias("key"))
            .agg(F.count("*").alias("rows"))
            .filter("rows > 1")
        )

    duplicate_products = find_duplicate_keys(products, normalize_key("product_number"))
    weighted_sales = left_join_lookups(
        sales,
        Lookup(
            duplicate_products,
            F.col("key"),
            normalize_key("sls_prd_key"),
            ["rows"],
            is_unique=True,
        ),
    )
    return (
        weighted_sales.groupBy(F.col("sls_cust_id").alias("key"))
        .agg(F.expr("sum(coalesce(rows, 1)) AS lines"))
        .join(find_duplicate_keys(customers, F.col("customer_id")), "key", "left")
        .selectExpr("coalesce(sum(lines * coalesce(rows, 1)), 0) AS count")
    )


def fact_sales(
    sales: DataFrame, products: DataFrame, customers: DataFrame
) -> DataFrame:
    """Build the sales fact table, replacing product and customer natural keys with surrogate keys."""
    sales_with_keys = enrich_sales(
        sales, products, customers, ["product_key", "customer_key"]
    )
    return sales_with_keys.select(*GOLD_SCHEMAS[FACT_SALES].names)
