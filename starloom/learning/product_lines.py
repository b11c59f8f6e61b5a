"""Suggest a product's line from its name, category and cost."""

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.text import UNKNOWN

# Products whose key is a multiple of this value are held out as the test set.
TEST_EVERY = 5

_HASH_BUCKETS = 2**13
_REGULARISATION = 0.003
_MAX_ITERATIONS = 25

# Feature terms: name tokens, the category hierarchy and the order of magnitude of the cost.
_TERMS_SQL = r"""array_distinct(array_compact(concat(
    split(lower(coalesce(product_name, '')), r'[^\p{L}\p{N}]+'),
    array('id:' || upper(category_id),
          'category:' || category,
          'subcategory:' || subcategory,
          'cost:' || floor(log2(greatest(cost, 1)))))))"""


def suggest_product_lines(products: DataFrame) -> DataFrame:
    """Predict a ``suggested_line`` for every row of the product dimension using logistic regression.

    ``split`` marks each row as used for training (train), held out (test) or unlabelled (unknown).
    """
    product_terms = products.selectExpr(
        "product_key",
        "product_number",
        "product_line",
        f"""CASE WHEN product_line = '{UNKNOWN}' THEN 'unknown'
                 WHEN product_key % {TEST_EVERY} = 0 THEN 'test'
                 ELSE 'train'
            END AS split""",
        f"{_TERMS_SQL} AS terms",
    )
    return _fit_predict(product_terms).select(
        *product_terms.columns[:-1], "suggested_line"
    )


def _fit_predict(products: DataFrame) -> DataFrame:
    training = products.filter("split = 'train'")
    # Safe to collect: cleansing restricts product lines to a small, fixed set of values.
    classes = sorted(
        line for (line,) in training.select("product_line").distinct().collect()
    )
    if len(classes) < 2:
        return products.withColumn(
            "suggested_line", F.lit(classes[0] if classes else None).cast("string")
        )
    # Labels are 1-based so that the model has at least three classes. A binary model keeps a reference
    # to the session, which Spark 4.1 cannot serialize to executors once it has run an observation.
    labelled = training.withColumn(
        "label", F.array_position(F.lit(classes), F.col("product_line"))
    )
    hashing_tf = HashingTF(
        inputCol="terms", outputCol="features", numFeatures=_HASH_BUCKETS
    )
    classifier = LogisticRegression(
        regParam=_REGULARISATION,
        standardization=False,
        maxIter=_MAX_ITERATIONS,
        tol=1e-3,
    )
    model = Pipeline(stages=[hashing_tf, classifier]).fit(labelled)
    scores = F.slice(vector_to_array(F.col("rawPrediction")), 2, len(classes))
    predicted_label = F.array_position("scores", F.array_max("scores")).cast("int")
    return (
        model.transform(products)
        .withColumn("scores", scores)
        .withColumn("suggested_line", F.element_at(F.lit(classes), predicted_label))
    )
