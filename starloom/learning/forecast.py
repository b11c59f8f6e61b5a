"""Forecast monthly demand per category from its yearly level, growth and seasonality."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions.dates import day_literal
from starloom.learning.holdout import HOLDOUT_MONTHS
from starloom.reports import measures as m
from starloom.sources.scratch import materialize

# Exponential decay over the full history: the weight of each year relative to the following year.
_YEARLY_WEIGHT = 0.8

# Sparse histories are noisy, so estimates are shrunk toward a prior. At these unit volumes, a category's own
# estimate gets 50% weight. Seasonality and growth shrink toward the global estimates, and individual months
# toward a three-month moving average.
_SEASONALITY_PRIOR_UNITS = 200
_MONTHLY_PRIOR_UNITS = 10_000
_GROWTH_PRIOR_UNITS = 10_000

# Fraction of last year's growth that is expected to recur.
_GROWTH_DAMPING = 0.9


def forecast_demand(sales: DataFrame, cutoff: date) -> DataFrame:
    """Forecast units per ``category`` for the six months from ``cutoff``, the first day of a month.

    ``forecast_units`` uses only sales before the cutoff. For evaluation, ``actual_units`` holds the units
    sold and ``baseline_units`` is the monthly average of the year before the cutoff.
    """
    month_offset = F.months_between(
        F.trunc("order_date", "month"), day_literal(cutoff)
    ).cast("int")
    monthly_sales = materialize(
        sales.groupBy("category", month_offset.alias("month_no"))
        .agg(m.total_units())
        .dropna()
    )
    history = _build_monthly_history(monthly_sales)
    return (
        _estimate_seasonality(history)
        .filter(f"season < {HOLDOUT_MONTHS}")
        .join(_estimate_yearly_levels(history), "category")
        .join(
            monthly_sales.toDF("category", "season", "actual"),
            ["category", "season"],
            "left",
        )
        .withColumn("order_month", F.add_months(day_literal(cutoff), "season"))
        .selectExpr(
            "category",
            "order_month",
            "coalesce(actual, 0) AS actual_units",
            "last_year / 12 AS baseline_units",
            "next_year * share AS forecast_units",
        )
    )


def _build_monthly_history(monthly_sales: DataFrame) -> DataFrame:
    """Build a zero-filled monthly series for the last year and every year in which a category was ``on_sale``.

    A category is on sale for twelve months from each sale, so a placeholder date such as 1900-01-01 adds one
    low-weight year rather than a century of empty ones. Years end at the cutoff; their ``weight`` decays with age.
    """
    past_sales = monthly_sales.filter("month_no < 0")
    years_sql = "array_distinct(array(floor(month_no / 12), least(floor(month_no / 12) + 1, -1), -1))"
    year_window = Window.partitionBy("category", "year_no")
    return (
        past_sales.selectExpr("*", f"explode({years_sql}) AS year_no")
        .selectExpr("*", "explode(sequence(0, 11)) AS season")
        .withColumn("months_since", F.expr("year_no * 12 + season - month_no"))
        .groupBy("category", "year_no", "season")
        .agg(
            F.expr("sum(if(months_since = 0, units, 0)) AS units"),
            F.expr("bool_or(months_since BETWEEN 0 AND 11) AS on_sale"),
        )
        .withColumns(
            {
                "level": F.greatest(
                    12 * F.avg(F.expr("if(on_sale, units, NULL)")).over(year_window),
                    F.lit(0),
                ),
                "complete": F.bool_and("on_sale").over(year_window),
                "weight": F.pow(F.lit(_YEARLY_WEIGHT), -1 - F.col("year_no")),
            }
        )
    )


def _estimate_seasonality(history: DataFrame) -> DataFrame:
    """Estimate each calendar month's ``share`` of a category's year from the ratio of observed to uniform sales."""
    category_window = Window.partitionBy("category")
    season_window = category_window.orderBy("season")
    full_year_window = season_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    prev_month_units = F.coalesce(
        F.lag("units").over(season_window), F.last("units").over(full_year_window)
    )
    next_month_units = F.coalesce(
        F.lead("units").over(season_window), F.first("units").over(full_year_window)
    )
    category_seasonality = (
        history.groupBy("category", "season")
        .agg(
            F.expr("sum(weight * greatest(units, 0)) AS seen"),
            F.expr("sum(weight * level / 12) FILTER (WHERE on_sale) AS even"),
        )
        .withColumns(
            {
                "ratio": F.expr("coalesce(try_divide(seen, even), 1)"),
                "sold": F.sum("seen").over(category_window),
            }
        )
        .withColumn(
            "units",
            F.zeroifnull(
                F.col("sold")
                * F.try_divide("ratio", F.sum("ratio").over(category_window))
            ),
        )
        .withColumn("adjacent", prev_month_units + next_month_units)
    )
    global_shares = category_seasonality.groupBy("season").agg(
        F.expr("(sum(units) + 1) / (sum(sold) + 12) AS common")
    )
    smoothed_sql = _shrinkage_sql(
        "units", "(units + adjacent) / 3", "sold", _MONTHLY_PRIOR_UNITS
    )
    share_sql = _shrinkage_sql(
        f"{smoothed_sql} / greatest(sold, 1)",
        "common",
        "sold",
        _SEASONALITY_PRIOR_UNITS,
    )
    return category_seasonality.join(global_shares, "season").selectExpr(
        "category", "season", f"{share_sql} AS share"
    )


def _estimate_yearly_levels(history: DataFrame) -> DataFrame:
    """Return each category's units for the last year and project the next from past year-over-year changes."""
    next_level = F.lead("level").over(Window.partitionBy("category").orderBy("year_no"))
    yearly_sales = (
        history.groupBy("category", "year_no", "level", "complete", "weight")
        .agg(F.sum("units").alias("units"))
        .withColumn("change", F.when(F.col("complete"), next_level - F.col("level")))
    )
    levels = yearly_sales.groupBy("category").agg(
        F.expr("sum(units) FILTER (WHERE year_no = -1) AS last_year"),
        F.expr("sum(level) FILTER (WHERE year_no = -1) AS level"),
        F.expr(
            "zeroifnull(try_divide(sum(weight * change), sum(weight) FILTER (WHERE change IS NOT NULL))) AS change"
        ),
        F.expr(
            "zeroifnull(sum(weight * level) FILTER (WHERE change IS NOT NULL)) AS evidence"
        ),
    )
    global_growth_rate = levels.filter("evidence > 0 AND level > 0").selectExpr(
        "sum(change) / sum(level)"
    )
    growth_sql = _shrinkage_sql(
        "change", "level * common_rate", "evidence", _GROWTH_PRIOR_UNITS
    )
    return levels.withColumn(
        "common_rate", F.zeroifnull(global_growth_rate.scalar())
    ).selectExpr(
        "category",
        "last_year",
        f"greatest(level + {_GROWTH_DAMPING} * {growth_sql}, 0) AS next_year",
    )


def _shrinkage_sql(
    estimate: str, prior: str, sample_size: str, prior_weight: int
) -> str:
    """Return SQL for the mean of ``estimate`` and ``prior``, weighted by ``sample_size`` and ``prior_weight``."""
    return f"((({estimate}) * {sample_size} + ({prior}) * {prior_weight}) / ({sample_size} + {prior_weight}))"
