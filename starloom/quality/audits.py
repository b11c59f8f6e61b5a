"""Audits that report how cleansing and joins changed the data."""

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from starloom.functions.dates import parse_int_date
from starloom.functions.measures import total
from starloom.functions.text import normalize_code, normalize_key
from starloom.operators.checks import count_rows
from starloom.operators.profiles import exact_median, key_coverage
from starloom.operators.skew import materialize_if_needed, salted_join
from starloom.plans.layers import Layers
from starloom.plans.silver import SALES_DATES, sales_rules
from starloom.quality.star_checks import erp_customer_numbers
from starloom.schemas import CUSTOMERS, SALES

# A price is an outlier if it is above or below its product's median by more than this factor.
OUTLIER_FACTOR = 5


def reconcile_layers(layers: Layers) -> DataFrame:
    """Reconcile line counts and amounts by order month, aggregating each layer independently."""
    raw = _group_by_month(layers.raw(SALES), parse_int_date("sls_order_dt")).agg(
        F.count("*").alias("raw_lines"), F.sum("sls_sales").alias("raw_amount")
    )
    silver = _group_by_month(layers.silver(SALES), "sls_order_dt").agg(
        F.sum("sls_sales").alias("silver_amount")
    )
    # A matched dimension row always has a natural key, so surrogate keys are not needed to detect a match.
    fact = _group_by_month(
        layers.sales_with("product_number", "customer_id"), "order_date"
    ).agg(
        F.count("*").alias("fact_lines"),
        F.sum("sales_amount").alias("fact_amount"),
        F.expr(
            "count_if(product_number IS NULL OR customer_id IS NULL) AS unmatched_lines"
        ),
    )
    monthly_totals = raw.unionByName(silver, allowMissingColumns=True).unionByName(
        fact, allowMissingColumns=True
    )
    return (
        monthly_totals.groupBy("order_month")
        .agg(*(total(metric).alias(metric) for metric in monthly_totals.columns[1:]))
        .selectExpr(
            "*",
            "silver_amount - raw_amount AS repair_change",
            "fact_amount - silver_amount AS fanout_change",
        )
    )


def audit_sales_repairs(raw_sales: DataFrame) -> DataFrame:
    """Count the values in each sales column that cleansing kept, changed, filled, nulled or left null."""
    rules = sales_rules()
    comparison = raw_sales.withColumns(
        {f"new_{column}": rule for column, rule in rules.items()}
    )
    outcome_counts = count_rows(comparison, *map(_repair_outcome, rules))
    return (
        outcome_counts.unpivot("row_count", list(rules), "column_name", "outcome")
        .groupBy("column_name", "outcome")
        .agg(F.sum("row_count").alias("row_count"))
    )


def source_key_coverage(layers: Layers) -> DataFrame:
    """Return customer numbers that are missing or duplicated in the CRM or in any ERP table."""
    crm = layers.silver(CUSTOMERS).select(
        normalize_key("cst_key").alias("customer_number")
    )
    sources = {"crm_rows": crm, **erp_customer_numbers(layers)}
    mismatch_condition = " OR ".join(f"{count_column} != 1" for count_column in sources)
    return key_coverage(sources, "customer_number").filter(mismatch_condition)


def order_headers(sales: DataFrame) -> DataFrame:
    """Aggregate silver sales by order, flagging duplicate lines and inconsistent customers or order dates."""
    detail_columns = [column for column in sales.columns if column != "sls_ord_num"]
    order_lines = sales.filter("sls_ord_num IS NOT NULL")
    distinct_lines = count_rows(
        order_lines,
        normalize_code("sls_ord_num").alias("order_number"),
        *detail_columns,
    )
    return distinct_lines.groupBy("order_number").agg(
        F.expr(
            "if(min(sls_cust_id) = max(sls_cust_id), min(sls_cust_id), NULL) AS customer_id"
        ),
        F.min("sls_order_dt").alias("order_date"),
        F.max("sls_ship_dt").alias("last_shipping_date"),
        F.sum("row_count").alias("lines"),
        F.expr("sum(row_count - 1) AS repeated_lines"),
        total(F.expr("sls_quantity * row_count")).alias("units"),
        total(F.expr("sls_sales * row_count")).alias("revenue"),
        F.expr(
            """min(sls_cust_id) <=> max(sls_cust_id) AND min(sls_order_dt) <=> max(sls_order_dt)
               AS is_consistent"""
        ),
    )


def price_outliers(sales: DataFrame, factor: int = OUTLIER_FACTOR) -> DataFrame:
    """Return silver sales lines priced more than ``factor`` times above or below their product's median."""
    priced_lines = (
        sales.filter("sls_prd_key IS NOT NULL AND sls_price > 0")
        .select(
            "sls_ord_num",
            normalize_key("sls_prd_key"),
            "sls_order_dt",
            "sls_quantity",
            "sls_price",
        )
        .toDF("order_number", "product_number", "order_date", "quantity", "price")
    )
    medians = materialize_if_needed(
        exact_median(priced_lines, ["product_number"], "price", "median_price")
    )
    is_outlier = F.expr(
        f"price > median_price * {factor} OR price * {factor} < median_price"
    )
    return salted_join(priced_lines, medians, ["product_number"], condition=is_outlier)


def _group_by_month(sales: DataFrame, date_column: str | Column) -> GroupedData:
    return sales.groupBy(F.trunc(date_column, "month").alias("order_month"))


def _repair_outcome(column: str) -> Column:
    # Parsing an integer into a date changes only its type, so it does not count as a change.
    changed_condition = (
        "false" if column in SALES_DATES else f"{column} != new_{column}"
    )
    return F.expr(
        f"""CASE WHEN {column} IS NULL THEN if(new_{column} IS NULL, 'still_null', 'filled')
                 WHEN new_{column} IS NULL THEN 'nulled'
                 WHEN {changed_condition} THEN 'changed'
                 ELSE 'kept'
            END AS {column}"""
    )
