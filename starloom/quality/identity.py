"""Identity resolution: find the customer ids that belong to the same person."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.dates import day_literal
from starloom.functions.text import UNKNOWN, normalize_key
from starloom.operators.graph import connected_components
from starloom.operators.matching import FuzzyMatches, find_fuzzy_matches
from starloom.operators.skew import materialize_if_needed, salted_join
from starloom.plans.layers import Layers
from starloom.quality.raw_checks import EARLIEST_BIRTHDATE
from starloom.reports import measures as m
from starloom.schemas import CUSTOMERS, DEMOGRAPHICS
from starloom.sources.scratch import materialize


def duplicate_candidates(layers: Layers) -> DataFrame:
    """Return customer pairs with the same plausible birth date and names within edit distance 1."""
    return (
        _fuzzy_match_customers(layers)
        .pairs()
        .toDF("customer_id_a", "customer_id_b", "distance")
    )


def identity_groups(layers: Layers) -> DataFrame:
    """Map each customer id to its master id (the smallest id in its group) and group size.

    Groups are the connected components formed by duplicate candidates and shared customer numbers.
    """
    edges = _shared_number_edges(layers.raw(CUSTOMERS)).unionByName(
        _fuzzy_match_customers(layers).links()
    )
    non_masters = connected_components(edges).toDF("customer_id", "master_id")
    group_sizes = non_masters.groupBy("master_id").agg(
        F.expr("count(*) + 1 AS group_size")
    )
    masters = group_sizes.selectExpr("master_id AS customer_id", "*")
    group_members = salted_join(non_masters, group_sizes, ["master_id"]).unionByName(
        masters
    )
    return (
        layers.customer_ids.toDF("customer_id")
        .join(group_members, "customer_id", "left")
        .selectExpr(
            "customer_id",
            "coalesce(master_id, customer_id) AS master_id",
            "coalesce(group_size, 1) AS group_size",
        )
    )


def master_records(layers: Layers) -> DataFrame:
    """Build one master record per identity group from the latest known value of each attribute.

    Sales are counted once per group. Ties on create date follow the customer dimension's sort order.
    """
    groups = materialize(identity_groups(layers))
    text_columns = ("first_name", "last_name", "country", "marital_status", "gender")
    is_known = {name: ~F.col(name).isin("", UNKNOWN) for name in text_columns}
    is_known["birthdate"] = F.col("birthdate") >= day_literal(EARLIEST_BIRTHDATE)
    precedence = F.struct(
        F.isnull("create_date"), -F.unix_date("create_date"), "customer_id", *is_known
    )
    master_attributes = (
        salted_join(
            materialize_if_needed(layers.customer_attributes), groups, ["customer_id"]
        )
        .groupBy("master_id", F.col("group_size").alias("accounts"))
        .agg(
            *(
                F.min_by(name, F.when(condition, precedence)).alias(name)
                for name, condition in is_known.items()
            )
        )
    )
    lines = salted_join(m.sales_lines(layers), groups, ["customer_id"])
    sales_totals = lines.groupBy("master_id").agg(m.order_count(), m.total_revenue())
    return master_attributes.join(sales_totals, "master_id", "left").fillna(
        0, ["orders", "revenue"]
    )


def _fuzzy_match_customers(layers: Layers) -> FuzzyMatches:
    birthdates = (
        layers.silver(DEMOGRAPHICS)
        .filter(F.col("bdate") >= day_literal(EARLIEST_BIRTHDATE))
        .select(normalize_key("cid").alias("number"), "bdate")
        .distinct()
    )
    names = materialize_if_needed(
        layers.silver(CUSTOMERS)
        .filter("cst_firstname != '' AND cst_lastname != ''")
        .select(
            "cst_id",
            normalize_key("cst_key"),
            F.lower("cst_firstname"),
            F.lower("cst_lastname"),
        )
        .toDF("cst_id", "number", "first_name", "last_name")
    )
    customers = salted_join(names, birthdates, ["number"])
    return find_fuzzy_matches(customers, "cst_id", "bdate", ["first_name", "last_name"])


def _shared_number_edges(raw_customers: DataFrame) -> DataFrame:
    """Build edges from every id that ever shared a customer number to the smallest id with that number."""
    id_numbers = raw_customers.select(
        F.col("cst_id").alias("a"), normalize_key("cst_key").alias("number")
    )
    valid_id_numbers = id_numbers.filter("a IS NOT NULL AND number != ''")
    id_bounds = valid_id_numbers.groupBy("number").agg(
        F.min("a").alias("b"), F.max("a").alias("largest")
    )
    return salted_join(
        valid_id_numbers, id_bounds.filter("b < largest"), ["number"]
    ).select("a", "b")
