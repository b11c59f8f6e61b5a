"""Entry points that train and apply models on a warehouse or snapshot folder.

Predictive models hold out the last six complete months for evaluation.
"""

from pyspark.sql import DataFrame, SparkSession

from starloom.learning.anomalies import rank_anomalous_orders
from starloom.learning.forecast import forecast_demand
from starloom.learning.holdout import holdout_start
from starloom.learning.product_lines import suggest_product_lines
from starloom.learning.recommendations import build_purchase_history, recommend_products
from starloom.learning.repeat_purchase import score_repeat_purchases
from starloom.learning.segments import segment_customers
from starloom.plans.layers import open_layers
from starloom.reports.customers import customer_value, purchase_days


def customer_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster customers with purchases into five segments by recency, frequency and revenue."""
    return segment_customers(customer_value(open_layers(spark, folder)))


def repeat_purchase_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each customer's predicted probability of ordering in the holdout period, with the actual outcome."""
    layers = open_layers(spark, folder)
    return score_repeat_purchases(purchase_days(layers), holdout_start(layers.today))


def product_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    """Recommend ten products each customer has not bought, based on purchases before the holdout period."""
    layers = open_layers(spark, folder)
    return recommend_products(
        build_purchase_history(layers, holdout_start(layers.today))
    )


def category_demand_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast units per category for the holdout period, alongside actual units and a baseline."""
    layers = open_layers(spark, folder)
    return forecast_demand(layers.sales_with("category"), holdout_start(layers.today))


def product_line_suggestions(spark: SparkSession, folder: str) -> DataFrame:
    """Suggest a product line for every current product, to impute those missing from the CRM."""
    return suggest_product_lines(open_layers(spark, folder).dim_products)


def sales_anomaly_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Rank all orders for review by descending anomaly score, each with its top contributing feature."""
    return rank_anomalous_orders(open_layers(spark, folder))
