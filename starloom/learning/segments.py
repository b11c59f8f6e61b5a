"""Segment customers with k-means on recency, frequency and revenue."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.sources.scratch import materialize

NUM_SEGMENTS = 5

_FEATURE_COLUMNS = ("recency_days", "orders", "revenue")
_SEED = 7
_MAX_ITERATIONS = 50

# K-means converges once no centroid moves by more than this many standard deviations.
_TOLERANCE = 0.01


def segment_customers(
    customer_values: DataFrame, num_segments: int = NUM_SEGMENTS
) -> DataFrame:
    """Add a zero-based ``segment`` column to the output of ``reports.customers.customer_value``.

    The three features are log-transformed and standardised, so that neither their scales nor a
    few very large accounts dominate the clustering.
    """
    customers = materialize(customer_values)
    if customers.isEmpty():
        return customers.withColumn("segment", F.lit(0))
    features_df = customers.withColumn(
        "point", array_to_vector(_standardise_features(customers))
    )
    model = KMeans(
        k=num_segments,
        featuresCol="point",
        predictionCol="segment",
        seed=_SEED,
        maxIter=_MAX_ITERATIONS,
        tol=_TOLERANCE,
        # The block solver fails when there are fewer distinct points than clusters.
        solver="row",
    ).fit(features_df)
    return model.transform(features_df).drop("point")


def _standardise_features(customers: DataFrame) -> Column:
    log_features = [F.expr(f"log1p(greatest({name}, 0))") for name in _FEATURE_COLUMNS]
    stats = customers.agg(
        *(F.array(F.avg(feature), F.stddev_pop(feature)) for feature in log_features)
    ).first()
    return F.array(
        *(
            (feature - mean) / (stddev or 1.0)
            for feature, (mean, stddev) in zip(log_features, stats)
        )
    )
