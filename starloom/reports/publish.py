"""Publish reports to the gold layer, where analysts query them by name."""

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame

from starloom.operators.sizing import bounded_tasks
from starloom.parallel import parallel_map
from starloom.plans.layers import Layers
from starloom.reports import customers, estimates, products, sales
from starloom.sources.warehouse import Update, Warehouse

GOLD_REPORTS: dict[str, Callable[[Layers], DataFrame]] = {
    "gold.report_customers": customers.report_customers,
    "gold.report_products": products.report_products,
    "gold.report_sales_monthly": sales.report_sales_monthly,
    "gold.report_buyer_sketches": estimates.monthly_buyer_sketches,
}


def publish_reports(
    warehouse: Warehouse, layers: Layers, names: Iterable[str] = GOLD_REPORTS
) -> None:
    """Rebuild some or all of ``GOLD_REPORTS`` in a single transaction."""
    with warehouse.update() as txn:
        parallel_map(
            warehouse.spark,
            lambda name: _write_report(txn, name, GOLD_REPORTS[name](layers)),
            names,
        )


def _write_report(txn: Update, name: str, report: DataFrame) -> None:
    # Distinct order and buyer counts need up to two hash table entries per input row of a task.
    with bounded_tasks(report):
        txn.replace(name, report)
