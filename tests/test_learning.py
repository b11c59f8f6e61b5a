"""Test that models outperform simple baselines on held-out data and handle edge cases."""

from collections import Counter, defaultdict
from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from starloom.learning import queries
from starloom.learning.forecast import forecast_demand
from starloom.learning.product_lines import suggest_product_lines
from starloom.learning.recommendations import recommend_products
from starloom.learning.segments import segment_customers
from starloom.plans.layers import open_layers
from starloom.schemas import SALES, SOURCE_TABLES
from tests.helpers import (
    to_multiset,
    read_snapshot_rows,
    get_expected_rows,
    write_snapshot,
)

CUTOFF = date(2024, 7, 1)


def write_snapshot_with_sales(snapshot, output_dir, sales_rows):
    tables = {table: read_snapshot_rows(snapshot, table) for table in SOURCE_TABLES}
    return write_snapshot(output_dir, {**tables, SALES: sales_rows})


def compute_auc(scores, labels):
    ranks = pd.Series(scores).rank()[labels]
    return (ranks.mean() - (len(ranks) + 1) / 2) / (~labels).sum()


def split_purchases_at_cutoff(snapshot):
    """Return the known products each known customer bought before the cutoff, and on or after it."""
    known_products = {
        row[2].rstrip(" ").upper()
        for row in get_expected_rows(snapshot, "silver_products")
        if row[2] is not None
    }
    before, after = defaultdict(set), defaultdict(set)
    for _, product, customer, order_date, *_ in get_expected_rows(
        snapshot, "known_customer_sales"
    ):
        if (
            product is not None
            and (product_number := product.rstrip(" ").upper()) in known_products
        ):
            (before if order_date < CUTOFF else after)[customer].add(product_number)
    return before, after


def group_recommendations_by_customer(recommendations_df):
    recommendations = defaultdict(list)
    for customer, rank_no, product in sorted(recommendations_df.collect()):
        recommendations[customer].append(product)
        assert rank_no == len(recommendations[customer])
    return recommendations


def test_segments_are_compact(spark, medium_snapshot):
    rows = queries.customer_segments(spark, medium_snapshot).collect()
    log_features = np.log1p(np.maximum([row[1:4] for row in rows], 0))
    scaled_features = (log_features - log_features.mean(axis=0)) / log_features.std(
        axis=0
    )
    segments = np.array([row.segment for row in rows])
    centroids = np.array(
        [scaled_features[segments == segment].mean(axis=0) for segment in range(5)]
    )
    squared_distances = ((scaled_features[:, None] - centroids) ** 2).sum(axis=2)

    assert to_multiset(row[:4] for row in rows) == to_multiset(
        row[:4] for row in get_expected_rows(medium_snapshot, "customer_rfm")
    )
    assert set(segments) == set(range(5))
    assert (squared_distances.argmin(axis=1) == segments).mean() >= 0.95
    assert (
        squared_distances[np.arange(len(rows)), segments].sum()
        <= 0.45 * (scaled_features**2).sum()
    )


def test_customers_with_identical_features_share_a_segment(spark):
    rfm_df = spark.range(9).selectExpr(
        "id AS customer_id", "5 AS recency_days", "1 AS orders", "-id AS revenue"
    )
    assert {row.segment for row in segment_customers(rfm_df).collect()} == {0}


@pytest.mark.parametrize("customers", [1, 3])
def test_one_segment_per_customer_when_fewer_customers_than_segments(spark, customers):
    rfm_df = spark.range(customers).selectExpr(
        "id AS customer_id", "id AS recency_days", "1 AS orders", "1 AS revenue"
    )
    assert sorted(row.segment for row in segment_customers(rfm_df).collect()) == list(
        range(customers)
    )


def test_repeat_purchase_scores_beat_auc_and_brier_baselines(spark, medium_snapshot):
    scores_pdf = queries.repeat_purchase_scores(spark, medium_snapshot).toPandas()
    labels = scores_pdf.bought_again
    assert compute_auc(scores_pdf.probability, labels) > compute_auc(
        -scores_pdf.recency_days, labels
    )
    assert ((scores_pdf.probability - labels) ** 2).mean() <= 0.85 * labels.var(ddof=0)


def test_repeat_purchase_labels_are_correct_for_edge_cases(spark, awkward_snapshot):
    order_ages_by_customer = defaultdict(list)
    for _, _, customer, order_date, *_ in get_expected_rows(
        awkward_snapshot, "known_customer_sales"
    ):
        order_ages_by_customer[customer].append((CUTOFF - order_date).days)
    expected = [
        (
            customer,
            min(age for age in ages if age > 0),
            any(-184 < age <= 0 for age in ages),
        )
        for customer, ages in order_ages_by_customer.items()
        if max(ages) > 0
    ]
    rows = queries.repeat_purchase_scores(spark, awkward_snapshot).collect()
    assert to_multiset(row[:3] for row in rows) == to_multiset(expected)
    assert all(0 <= row.probability <= 1 for row in rows)


def test_recommendations_beat_popularity_baseline(spark, medium_snapshot):
    before, after = split_purchases_at_cutoff(medium_snapshot)
    buyer_counts = Counter(
        product for products in before.values() for product in products
    )
    best_sellers = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    recommendations = group_recommendations_by_customer(
        queries.product_recommendations(spark, medium_snapshot)
    )

    assert set(recommendations) == set(before)
    hits = baseline_hits = 0
    for customer, purchased in before.items():
        candidates = [product for product in best_sellers if product not in purchased]
        assert (
            len(set(recommendations[customer]) & set(candidates))
            == len(recommendations[customer])
            == min(10, len(candidates))
        )
        hits += bool(after[customer] & set(recommendations[customer]))
        baseline_hits += bool(after[customer] & set(candidates[:10]))
    assert hits > 1.2 * baseline_hits


def test_candidate_pruning_matches_brute_force_scoring(spark):
    rng = np.random.default_rng(3)
    products = [f"{family}{number:02}" for family in "ABC" for number in range(12)]
    purchases = {
        customer: set(rng.choice(products, customer + 1).tolist())
        for customer in range(40)
    }
    purchases |= {98: set(products[2:]), 99: set(products)}
    buyer_counts = Counter(
        product for purchased in purchases.values() for product in purchased
    )
    family_counts = Counter(product[0] for product in buyer_counts.elements())

    def score(customer, product):
        family_affinity = sum(other[0] == product[0] for other in purchases[customer])
        return buyer_counts[product] * (
            family_affinity / family_counts[product[0]] + 4 / buyer_counts.total()
        )

    rows = [
        (customer, product, 0, product[0])
        for customer in purchases
        for product in purchases[customer]
    ]
    history_df = spark.createDataFrame(
        rows, "customer_id long, product_number string, age int, family string"
    )
    recommendations = group_recommendations_by_customer(
        recommend_products(history_df, offers=4)
    )
    for customer in purchases:
        expected_scores = sorted(
            (score(customer, p) for p in products if p not in purchases[customer]),
            reverse=True,
        )
        assert [
            score(customer, product) for product in recommendations[customer]
        ] == pytest.approx(expected_scores[:4])


def test_forecast_beats_prior_year_average(spark, medium_snapshot):
    forecast_pdf = queries.category_demand_forecast(spark, medium_snapshot).toPandas()
    units_sold = Counter()
    for _, _, order_date, _, _, category, *_, quantity, _ in get_expected_rows(
        medium_snapshot, "export_sales_wide"
    ):
        if order_date:
            units_sold[category, order_date.replace(day=1)] += quantity or 0
            units_sold[category] += (quantity or 0) * (
                date(2023, 7, 1) <= order_date < CUTOFF
            )

    assert list(forecast_pdf.actual_units) == [
        units_sold[key] for key in zip(forecast_pdf.category, forecast_pdf.order_month)
    ]
    assert list(forecast_pdf.baseline_units) == pytest.approx(
        [units_sold[name] / 12 for name in forecast_pdf.category]
    )
    assert set(forecast_pdf.groupby("category").order_month.nunique()) == {6}
    total_abs_error = (
        (forecast_pdf.forecast_units - forecast_pdf.actual_units).abs().sum()
    )
    assert (
        total_abs_error
        <= 0.9 * (forecast_pdf.baseline_units - forecast_pdf.actual_units).abs().sum()
    )


def test_forecast_uses_old_sales_but_ignores_placeholder_dates(spark):
    def get_july_forecast(*extra_rows):
        base_rows = [
            ("tents", date(year, month, 1), 100)
            for year in range(2018, 2025)
            for month in range(1, 13)
        ]
        sales_df = spark.createDataFrame(
            [*base_rows, *extra_rows], "category string, order_date date, quantity int"
        )
        return (
            forecast_demand(sales_df, CUTOFF)
            .where("month(order_month) = 7")
            .first()
            .forecast_units
        )

    assert get_july_forecast(("tents", date(1900, 1, 1), 5000)) == pytest.approx(100)
    assert (
        105
        < get_july_forecast(("tents", date(2019, 7, 9), 900))
        < get_july_forecast(("tents", date(2020, 7, 9), 900))
    )


def test_forecast_handles_edge_case_sales_histories(spark):
    rows = [
        ("new", date(2024, 6, 3), 10),
        ("long gone", date(1900, 1, 1), 5),
        ("returns only", date(2024, 1, 1), -4),
        ("no quantities", date(2024, 1, 1), None),
        ("not yet sold", date(2024, 8, 1), 3),
        ("undated", None, 3),
        (None, date(2024, 1, 1), 3),
    ]
    sales_df = spark.createDataFrame(
        rows, "category string, order_date date, quantity int"
    )
    totals_df = (
        forecast_demand(sales_df, CUTOFF).groupBy("category").sum("forecast_units")
    )
    assert dict(totals_df.collect()) == pytest.approx(
        {"new": 60, "long gone": 0, "returns only": 0, "no quantities": 0}
    )


@pytest.mark.parametrize(
    ("query", "keys", "prediction"),
    [
        (queries.repeat_purchase_scores, ["customer_id"], "probability"),
        (queries.product_recommendations, ["customer_id", "product_number"], "rank_no"),
        (
            queries.category_demand_forecast,
            ["category", "order_month"],
            "forecast_units",
        ),
    ],
)
def test_post_cutoff_sales_do_not_leak_into_predictions(
    spark, small_snapshot, tmp_path, query, keys, prediction
):
    pre_cutoff_rows = [
        row
        for row in read_snapshot_rows(small_snapshot, SALES)
        if (row[3] or 0) < 20240701
    ]
    full_predictions, pre_cutoff_predictions = (
        {
            row[:-1]: row[-1]
            for row in query(spark, snapshot).select(*keys, prediction).collect()
        }
        for snapshot in (
            small_snapshot,
            write_snapshot_with_sales(small_snapshot, tmp_path, pre_cutoff_rows),
        )
    )
    assert pre_cutoff_predictions == pytest.approx(full_predictions, rel=1e-9)


def test_product_line_suggestions_beat_majority_class_baseline(spark, medium_snapshot):
    products_pdf = queries.product_line_suggestions(spark, medium_snapshot).toPandas()
    test_pdf = products_pdf[products_pdf.split == "test"]
    assert set(test_pdf.product_key % 5) == {0}
    assert set(products_pdf.suggested_line) <= set(
        products_pdf[products_pdf.split == "train"].product_line
    )
    accuracy = (test_pdf.suggested_line == test_pdf.product_line).mean()
    assert accuracy >= test_pdf.product_line.value_counts(normalize=True).max() + 0.15


@pytest.mark.parametrize(
    ("line", "allowed"),
    [
        ("if(product_key % 5 = 0, 'Road', 'n/a')", {None}),
        ("if(product_key % 5 = 0, 'Road', 'Touring')", {"Touring"}),
        ("if(product_key % 2 = 0, 'Road', 'Touring')", {"Road", "Touring"}),
    ],
)
def test_product_line_suggestions_use_only_training_labels(
    spark, awkward_snapshot, line, allowed
):
    products_df = open_layers(spark, awkward_snapshot).dim_products.withColumn(
        "product_line", F.expr(line)
    )
    suggestions = suggest_product_lines(products_df).collect()
    assert len(suggestions) == products_df.count()
    assert {row.suggested_line for row in suggestions} <= allowed


def test_injected_anomalies_rank_near_top_with_expected_reason(
    spark, medium_snapshot, tmp_path
):
    sales_rows = read_snapshot_rows(medium_snapshot, SALES)
    (product, customer, price), _ = Counter(
        (row[1], row[2], row[8]) for row in sales_rows
    ).most_common(1)[0]
    cost = min(
        row[8]
        for row in get_expected_rows(medium_snapshot, "dim_products")
        if row[2] == product
    )

    def make_order(
        order_number,
        quantity=1,
        unit_price=price,
        ship_date=20240304,
        product_number=product,
    ):
        return (
            order_number,
            product_number,
            customer,
            20240301,
            ship_date,
            20240315,
            quantity * unit_price,
            quantity,
            unit_price,
        )

    # Synthetic orders whose dates and measures pass every rule-based check.
    anomalies = [
        make_order("BULK", quantity=900),
        make_order("DEAR", unit_price=price * 20),
        make_order("SLOW", ship_date=20280301),
    ]
    anomalies += [
        make_order("LOSS", unit_price=cost - 1),
        make_order("WHAT", product_number="NO-SUCH-PRODUCT"),
    ]
    snapshot = write_snapshot_with_sales(
        medium_snapshot, tmp_path, [*sales_rows, *anomalies, make_order("PLAIN")]
    )
    rows = queries.sales_anomaly_scores(spark, snapshot).collect()
    scores_by_order = {row.order_number: row for row in rows}

    assert sorted(row.rank_no for row in rows) == list(range(1, len(rows) + 1))
    assert not [
        scores_by_order[order_number]
        for order_number, *_ in anomalies
        if scores_by_order[order_number].rank_no > 0.02 * len(rows)
    ]
    assert scores_by_order["PLAIN"].rank_no > 0.2 * len(rows)
    reasons = [
        scores_by_order[order_number].main_reason
        for order_number in ("DEAR", "SLOW", "LOSS", "WHAT")
    ]
    assert reasons == [
        "price_above_usual",
        "days_to_ship",
        "price_below_cost",
        "unknown_product",
    ]


def test_anomaly_scores_cover_all_edge_case_sales_lines(spark, awkward_snapshot):
    rows = queries.sales_anomaly_scores(spark, awkward_snapshot).collect()
    expected_orders = [
        row[0] for row in get_expected_rows(awkward_snapshot, "order_headers")
    ]
    assert sorted(
        row.order_number for row in rows if row.order_number is not None
    ) == sorted(expected_orders)
    assert sum(row.lines for row in rows) == len(
        read_snapshot_rows(awkward_snapshot, SALES)
    )
    assert all(0 <= row.anomaly_score < float("inf") for row in rows)
