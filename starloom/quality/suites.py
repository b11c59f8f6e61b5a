"""Run a layer's data quality checks and write a scorecard along with each check's violations.

Violations never abort a suite. They are written to the table ``quality.<check>``, or
to ``quality.silver_<check>`` for checks run on the silver layer.
"""

import threading
from collections.abc import Callable, Iterable, Mapping
from functools import cache, partial

from pyspark.sql import DataFrame

from starloom.operators.reshape import union_labelled
from starloom.parallel import parallel_map
from starloom.plans.layers import DerivedLayers, Layers
from starloom.quality import raw_checks, star_checks
from starloom.schemas import DIM_CUSTOMERS, DIM_PRODUCTS, FACT_SALES, RAW_SCHEMAS, SALES
from starloom.sources.scratch import materialize
from starloom.sources.warehouse import Update, Warehouse

RAW_SCORECARD = "quality.raw_scorecard"
SILVER_SCORECARD = "quality.silver_scorecard"
GOLD_SCORECARD = "quality.gold_scorecard"

Check = Callable[[Layers], DataFrame]


def run_raw_suite(warehouse: Warehouse, layers: Layers) -> DataFrame:
    """Check the raw layer and return the stored scorecard. Sales are scanned twice: keys first, then full rows."""
    lock = threading.Lock()
    load_invalid_sales = cache(
        lambda: materialize(raw_checks.find_invalid_sales(layers))
    )

    def get_invalid_sales() -> DataFrame:
        # The first sales check materializes the invalid rows; checks on other tables are not blocked.
        with lock:
            return load_invalid_sales()

    def read_raw(table: str) -> DataFrame:
        return (
            get_invalid_sales().select(*RAW_SCHEMAS[SALES].names)
            if table == SALES
            else layers.raw(table)
        )

    checks = _bind_checks(
        raw_checks.ALL_CHECKS, DerivedLayers(layers.spark, read_raw, layers.as_of)
    )
    checks[raw_checks.check_sales_foreign_keys.__name__] = (
        lambda: raw_checks.foreign_key_violations(get_invalid_sales())
    )
    with warehouse.update() as txn:
        txn.replace(RAW_SCORECARD, _run_checks(txn, checks))
    return warehouse.table(RAW_SCORECARD)


def run_silver_suite(warehouse: Warehouse, layers: Layers) -> DataFrame:
    """Run the raw value checks on the silver tables to show which violations remain after cleansing."""
    cleansed_layers = DerivedLayers(
        layers.spark, read_raw=layers.silver, as_of=layers.as_of
    )
    with warehouse.update() as txn:
        scorecard = _run_checks(
            txn,
            _bind_checks(raw_checks.VALUE_CHECKS, cleansed_layers),
            prefix="silver_",
        )
        txn.replace(SILVER_SCORECARD, scorecard)
    return warehouse.table(SILVER_SCORECARD)


def run_gold_suite(warehouse: Warehouse, layers: Layers) -> DataFrame:
    """Check the star schema and return the stored scorecard, with the row count of each checked table."""
    row_counts = layers.star_row_counts()
    check_counts = {
        star_checks.check_orphan_facts: row_counts[FACT_SALES],
        star_checks.check_customer_fanout: row_counts[DIM_CUSTOMERS],
        star_checks.check_current_product_unique: row_counts[DIM_PRODUCTS],
    }
    sizes = union_labelled(
        {check.__name__: df.toDF("rows_checked") for check, df in check_counts.items()},
        "check_name",
    )
    with warehouse.update() as txn:
        txn.replace(
            GOLD_SCORECARD,
            sizes.join(
                _run_checks(txn, _bind_checks(check_counts, layers)), "check_name"
            ),
        )
    return warehouse.table(GOLD_SCORECARD)


def _bind_checks(
    checks: Iterable[Check], layers: Layers
) -> dict[str, Callable[[], DataFrame]]:
    return {check.__name__: partial(check, layers) for check in checks}


def _run_checks(
    txn: Update, checks: Mapping[str, Callable[[], DataFrame]], prefix: str = ""
) -> DataFrame:
    def run_check(name: str) -> tuple[str, DataFrame]:
        violations_table = f"quality.{prefix}{name}"
        txn.replace(violations_table, checks[name]())
        return name, txn.table(violations_table).selectExpr(
            "count(*) AS violations", "count(*) = 0 AS passed"
        )

    return union_labelled(
        dict(parallel_map(txn.spark, run_check, checks)), "check_name"
    )
