"""Product performance reports."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions.dates import day_literal
from starloom.functions.text import normalize_key
from starloom.operators.joins import join_as_of
from starloom.operators.ordering import add_global_running_total, top_n_per_group
from starloom.operators.sizing import bounded_tasks
from starloom.operators.skew import (
    find_hot_keys,
    null_safe_join,
    materialize_if_needed,
    salted_join,
)
from starloom.plans.layers import Layers
from starloom.reports import measures as m
from starloom.schemas import PRODUCTS, SALES
from starloom.sources.scratch import materialize

TOP_PRODUCTS = 5

# Exclusive upper bound per class on the cumulative revenue percentage of all higher-ranked products.
ABC_THRESHOLDS = {"A": 80, "B": 95}

_HIERARCHY = ("category", "subcategory", "product_key")
_DEPTH = f"int({len(_HIERARCHY)} - bit_count(grouping_id()))"


def report_products(layers: Layers) -> DataFrame:
    """Return orders, buyers, units, revenue and margin at current cost per product key."""
    totals = layers.fact_sales.groupBy("product_key").agg(
        m.order_count(), m.buyer_count(), m.total_units(), m.total_revenue()
    )
    products = layers.dim_products.select(
        "product_key", "product_number", "product_name", "category", "cost"
    )
    return products.join(totals, "product_key", "right").selectExpr(
        "*", "revenue - units * cost AS margin"
    )


def category_rollup(layers: Layers) -> DataFrame:
    """Return orders and revenue at depths 0 to 3: grand total, category, subcategory and product."""
    sales_lines = layers.sales_with(*_HIERARCHY)
    with bounded_tasks(sales_lines):
        totals = materialize(_subtotals(sales_lines))
    parents = totals.filter(f"depth < {len(_HIERARCHY)}").selectExpr(
        "depth + 1 AS depth",
        "category AS parent_category",
        "subcategory AS parent_subcategory",
        "revenue AS parent_revenue",
    )
    children = totals.selectExpr(
        "*",
        "if(depth > 1, category, NULL) AS parent_category",
        "if(depth > 2, subcategory, NULL) AS parent_subcategory",
    )
    join_keys = ["depth", "parent_category", "parent_subcategory"]
    return salted_join(
        children, materialize_if_needed(parents), join_keys, "left", match_nulls=True
    ).selectExpr(
        "depth",
        *_HIERARCHY,
        "orders",
        "revenue",
        "try_divide(revenue, parent_revenue) AS share_of_parent",
    )


def top_products_per_category(layers: Layers, top_n: int = TOP_PRODUCTS) -> DataFrame:
    """Return the ``top_n`` products by revenue for each category and year."""
    products = layers.dim_products.select(
        "product_key", "category", "product_number", "product_name"
    )
    yearly_sales = (
        layers.sales_with("product_key")
        .dropna(subset=["product_key", "order_date"])
        .groupBy("product_key", m.order_year())
        .agg(m.total_units(), m.total_revenue())
        .join(products, "product_key")
    )
    order_by = [F.desc("revenue"), "product_key"]
    return top_n_per_group(
        yearly_sales, ["order_year", "category"], order_by, top_n, "rank_no"
    ).select(
        "order_year",
        "category",
        "rank_no",
        "product_key",
        "product_number",
        "product_name",
        "units",
        "revenue",
    )


def product_year_over_year(layers: Layers) -> DataFrame:
    """Compare each product number's yearly revenue with the prior year and with its yearly average."""
    yearly_sales = (
        m.sales_lines(layers)
        .groupBy("product_number", m.order_year())
        .agg(m.total_revenue())
        .dropna()
    )
    product_window = Window.partitionBy("product_number")
    previous_revenue = F.sum("revenue").over(
        product_window.orderBy("order_year").rangeBetween(-1, -1)
    )
    growth = F.expr(
        "if(previous_revenue > 0, (revenue - previous_revenue) / previous_revenue, NULL)"
    )
    return yearly_sales.withColumn("previous_revenue", previous_revenue).withColumns(
        {"growth": growth, "average_revenue": F.avg("revenue").over(product_window)}
    )


def product_abc(layers: Layers) -> DataFrame:
    """Rank product numbers with positive revenue and assign ABC classes by cumulative revenue share."""
    product_revenue = materialize(
        m.sales_lines(layers)
        .groupBy("product_number")
        .agg(m.total_revenue())
        .dropna()
        .filter("revenue > 0")
    )
    order_by = [F.desc("revenue"), "product_number"]
    when_clauses = " ".join(
        f"WHEN (so_far - revenue) * 100BD < overall * {percent}BD THEN '{abc_class}'"
        for abc_class, percent in ABC_THRESHOLDS.items()
    )
    return (
        add_global_running_total(
            product_revenue, order_by, "revenue", "rank_no", "so_far"
        )
        .withColumn("overall", product_revenue.agg(F.sum("revenue")).scalar())
        .selectExpr(
            "product_number",
            "revenue",
            "rank_no",
            "so_far / overall AS cumulative_share",
            f"CASE {when_clauses} ELSE 'C' END AS abc_class",
        )
    )


def dormant_products(layers: Layers) -> DataFrame:
    """Return current products with no sales in the twelve months before the load date."""
    load_date = day_literal(layers.today)
    last_sales = (
        m.sales_lines(layers)
        .filter(F.col("order_date") < load_date)
        .groupBy(F.col("product_number").alias("sold_number"))
        .agg(F.max("order_date").alias("last_order_date"))
    )
    products = layers.dim_products.withColumn(
        "sold_number", normalize_key("product_number")
    )
    return (
        salted_join(products, last_sales, ["sold_number"], "left")
        .filter(
            F.isnull("last_order_date")
            | (F.col("last_order_date") < F.add_months(load_date, -12))
        )
        .select(
            "product_key",
            "product_number",
            "product_name",
            "category",
            "start_date",
            "last_order_date",
            F.datediff(load_date, "last_order_date").alias("idle_days"),
        )
    )


def margin_at_order_date(layers: Layers) -> DataFrame:
    """Compute the margin of each silver sales line using the product version effective on its order date."""
    product_versions = layers.silver(PRODUCTS).select(
        normalize_key("prd_key").alias("product"), "prd_start_dt", "prd_id", "prd_cost"
    )
    sales_with_cost = join_as_of(
        layers.silver(SALES).withColumn("product", normalize_key("sls_prd_key")),
        product_versions,
        key="product",
        day="sls_order_dt",
        start="prd_start_dt",
        preference=[F.desc("prd_id"), F.desc("prd_cost")],
    )
    return sales_with_cost.selectExpr(
        "sls_ord_num AS order_number",
        "sls_prd_key AS product_number",
        "sls_order_dt AS order_date",
        "sls_quantity AS quantity",
        "sls_sales AS sales_amount",
        "prd_id AS product_id",
        "prd_cost AS cost",
        "sls_sales - bigint(sls_quantity) * prd_cost AS margin",
    )


def _subtotals(sales_lines: DataFrame) -> DataFrame:
    """Return orders, revenue and ``depth`` for every group in the product hierarchy."""
    keyed_df = sales_lines.withColumn("order_number", m.order_key())
    hot_keys = find_hot_keys(keyed_df, ["order_number"])
    if hot_keys is None:
        return _subtotals_by_first_line(keyed_df)

    # Hot order keys have too many rows for a window partition, but are few enough for partial aggregation.
    non_hot_df, hot_df = (
        null_safe_join(keyed_df, hot_keys, ["order_number"], how)
        for how in ("left_anti", "left_semi")
    )
    hot_totals = hot_df.rollup(*_HIERARCHY).agg(
        F.expr(_DEPTH).alias("depth"), m.order_count(), m.total_revenue()
    )
    return (
        _subtotals_by_first_line(non_hot_df)
        .unionByName(hot_totals)
        .groupBy(*_HIERARCHY, "depth")
        .agg(F.sum("orders").alias("orders"), F.sum("revenue").alias("revenue"))
    )


def _subtotals_by_first_line(sales_lines: DataFrame) -> DataFrame:
    """Compute subtotals, counting only each order's first line per group so that order counts are additive.

    A distinct count inside the rollup would buffer and shuffle each line once per depth.
    """
    window = Window.partitionBy("order_number").orderBy(*_HIERARCHY)
    # A line is first in its group at the depth where it differs from the previous line, and at all deeper levels.
    key_changes = [
        ~F.lag(column).over(window).eqNullSafe(F.col(column))
        for column in ("order_number", *_HIERARCHY)
    ]
    first_changed_depth = F.coalesce(
        *(F.when(changed, depth) for depth, changed in enumerate(key_changes))
    )
    order_counts = {
        f"orders_{depth}": m.order_count(F.col("first_from") <= depth)
        for depth in range(len(key_changes))
    }
    product_totals = (
        sales_lines.withColumn("first_from", first_changed_depth)
        .groupBy(*_HIERARCHY)
        .agg(
            *(count.alias(name) for name, count in order_counts.items()),
            m.total_revenue(),
        )
    )
    return product_totals.rollup(*_HIERARCHY).agg(
        F.expr(_DEPTH).alias("depth"),
        F.array(*map(F.sum, order_counts))[F.expr(_DEPTH)].alias("orders"),
        F.sum("revenue").alias("revenue"),
    )
