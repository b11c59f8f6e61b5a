"""Predict the probability that a customer orders again within the next six months."""

from datetime import date

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.dates import day_literal
from starloom.learning.holdout import HOLDOUT_MONTHS, month_start
from starloom.sources.scratch import materialize

# Default number of earlier six-month periods used for labelled examples. Two cover a full seasonal cycle.
TRAINING_PERIODS = 2

_REGULARISATION = 1e-3

_FEATURES_SQL = """array(
    log1p(recency_days),
    sqrt(least(recency_days, 730) / 365),
    log1p(tenure_days),
    log1p(all_days),
    log1p(days_last_year),
    log1p(days_last_quarter),
    log1p(recency_days * all_days / tenure_days))"""


def score_repeat_purchases(
    purchase_days: DataFrame, cutoff: date, training_periods: int = TRAINING_PERIODS
) -> DataFrame:
    """Predict the repeat purchase ``probability`` for each customer with a purchase before ``cutoff``.

    A logistic regression is trained on the outcomes of the previous ``training_periods`` cutoffs, six months
    apart, whose label windows all end by ``cutoff``. This limits only the labelled examples: features are always
    computed from the customer's full history up to the example's cutoff.

    The returned ``bought_again`` is the actual outcome and is used only for evaluation.
    """
    cutoffs = [
        month_start(cutoff, -HOLDOUT_MONTHS * periods_ago)
        for periods_ago in range(training_periods + 1)
    ]
    examples = materialize(_build_examples(purchase_days, cutoffs)).withColumns(
        {
            "features": array_to_vector(F.expr(_FEATURES_SQL)),
            "label": F.expr("double(bought_again)"),
        }
    )
    is_current = F.col("cutoff") == day_literal(cutoffs[0])
    scored = _fit_predict(
        training=examples.filter(~is_current), current=examples.filter(is_current)
    )
    return scored.select("customer_id", "recency_days", "bought_again", "probability")


def _build_examples(purchase_days: DataFrame, cutoffs: list[date]) -> DataFrame:
    """Build one row per customer and cutoff, with features from earlier purchases and the ``bought_again`` label."""
    return (
        purchase_days.withColumn(
            "cutoff", F.explode(F.array(*map(day_literal, cutoffs)))
        )
        .filter(f"order_date < add_months(cutoff, {HOLDOUT_MONTHS})")
        .withColumn("age", F.datediff("cutoff", "order_date"))
        .groupBy("customer_id", "cutoff")
        .agg(
            F.expr("min(age) FILTER (WHERE age > 0) AS recency_days"),
            F.expr("max(age) AS tenure_days"),
            F.expr("count_if(age > 0) AS all_days"),
            F.expr("count_if(age BETWEEN 1 AND 365) AS days_last_year"),
            F.expr("count_if(age BETWEEN 1 AND 91) AS days_last_quarter"),
            F.expr("bool_or(age <= 0) AS bought_again"),
        )
        .filter("all_days > 0")
    )


def _fit_predict(training: DataFrame, current: DataFrame) -> DataFrame:
    num_examples, num_positives = training.selectExpr(
        "count(*)", "count_if(bought_again)"
    ).first()
    if num_positives in (0, num_examples):
        # With a single class there is nothing to fit, so fall back to the Laplace-smoothed base rate.
        return current.withColumn(
            "probability", F.lit((num_positives + 1) / (num_examples + 2))
        )
    regression = GeneralizedLinearRegression(
        family="binomial",
        regParam=_REGULARISATION,
        tol=1e-3,
        predictionCol="probability",
    )
    return regression.fit(training).transform(current)
