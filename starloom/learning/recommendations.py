"""Recommend products from each customer's product family affinity and the popularity within each family.

The model assumes a customer picks a family based on their purchase history, smoothed toward the
global distribution, and then a product by its recent popularity in that family. The ranking within
a family is the same for all customers, so candidates come from the top of a few shared lists and
no customer is scored against the full catalog.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.dates import day_literal
from starloom.functions.text import normalize_key
from starloom.operators.ordering import top_n_per_group, number_rows_per_group
from starloom.operators.skew import (
    find_hot_keys,
    materialize_if_needed,
    salted_join,
    repartition_for_fanout,
)
from starloom.operators.versions import keep_latest
from starloom.plans.layers import Layers
from starloom.reports.measures import sales_lines
from starloom.schemas import PRODUCTS
from starloom.sources.scratch import materialize

NUM_RECOMMENDATIONS = 10

# Half-life of a buyer's contribution to a product's popularity.
_HALF_LIFE_DAYS = 180

# Weight of the global popularity prior, as a pseudo-count of products in the customer's history.
_PRIOR_PRODUCTS = 4

# Key of the global list; every product is ranked here as well as in its family's list.
# Family ids never contain an underscore, so the key cannot collide with one.
_ALL_PRODUCTS = "_all"


def build_purchase_history(layers: Layers, cutoff: date) -> DataFrame:
    """Return the known products each known customer bought before ``cutoff``, with family and recency in days."""
    product_versions = layers.silver(PRODUCTS).select(
        normalize_key("prd_key").alias("product_number"),
        F.substring_index(normalize_key("cat_id"), "_", 1).alias("family"),
        "prd_start_dt",
    )
    families = keep_latest(product_versions, ["product_number"], ["prd_start_dt"]).drop(
        "prd_start_dt"
    )
    purchases = materialize_if_needed(
        sales_lines(layers)
        .filter(F.col("order_date") < day_literal(cutoff))
        .groupBy("customer_id", "product_number")
        .agg(F.datediff(day_literal(cutoff), F.max("order_date")).alias("age"))
    )
    matched_purchases = salted_join(
        purchases, layers.customer_ids.toDF("customer_id"), ["customer_id"]
    )
    join_keys = ["product_number"]
    return salted_join(
        matched_purchases,
        families,
        join_keys,
        find_hot=lambda: find_hot_keys(purchases, join_keys),
    )


def recommend_products(
    history: DataFrame, offers: int = NUM_RECOMMENDATIONS
) -> DataFrame:
    """Return each customer's top ``offers`` products that only other customers have bought, ranked from 1."""
    history = materialize(history)
    rankings = materialize(_rank_by_popularity(history))
    purchases_by_list = history.selectExpr(
        "customer_id", f"explode(array(family, '{_ALL_PRODUCTS}')) AS list"
    )
    purchase_counts = materialize(
        purchases_by_list.groupBy("customer_id", "list").agg(
            F.count("*").alias("owned")
        )
    )
    # The anti join removes at most `owned` products per list, so the top `owned + offers` ranks are enough.
    candidates = (
        salted_join(
            _explode_ranks(purchase_counts, f"owned + {offers}"),
            rankings,
            ["list", "place"],
        )
        .groupBy("customer_id", "product_number")
        .agg(
            F.expr(
                f"max(owned * family_share + {_PRIOR_PRODUCTS} * overall_share) AS score"
            )
        )
        .join(history, ["customer_id", "product_number"], "left_anti")
    )
    top_products = top_n_per_group(
        candidates,
        ["customer_id"],
        [F.desc("score"), "product_number"],
        offers,
        "rank_no",
    )
    return top_products.select("customer_id", "rank_no", "product_number")


def _rank_by_popularity(history: DataFrame) -> DataFrame:
    """Return each product's rank (``place``) in each ``list``, with its shares of family and overall demand."""
    # Integer sums do not depend on aggregation order, which keeps the ranking deterministic.
    weight = F.expr(
        f"sum(1 + bigint(1000 * pow(0.5, age / {_HALF_LIFE_DAYS}))) AS weight"
    )
    product_weights = materialize(
        history.groupBy("family", "product_number").agg(weight)
    )
    family_weights = product_weights.groupBy("family").agg(
        F.sum("weight").alias("family_weight")
    )
    list_entries = (
        salted_join(product_weights, materialize_if_needed(family_weights), ["family"])
        .withColumn(
            "overall_share",
            F.col("weight") / product_weights.agg(F.sum("weight")).scalar(),
        )
        .selectExpr(
            "product_number",
            "weight",
            "overall_share",
            f"stack(2, family, weight / family_weight, '{_ALL_PRODUCTS}', 0D) AS (list, family_share)",
        )
    )
    return number_rows_per_group(
        list_entries, ["list"], [F.desc("weight"), "product_number"], "place"
    )


def _explode_ranks(
    df: DataFrame, max_rank_sql: str, chunk_size: int = 1000
) -> DataFrame:
    """Explode each row into one per ``place`` from 1 to ``max_rank_sql``, splitting large ranges across tasks."""
    chunks = df.selectExpr(
        "*", f"explode(sequence(1L, {max_rank_sql}, {chunk_size})) AS first_place"
    )
    return repartition_for_fanout(chunks, *chunks.columns).selectExpr(
        *df.columns,
        f"explode(sequence(first_place, least(first_place + {chunk_size - 1}, {max_rank_sql}))) AS place",
    )
