"""Streaming sales jobs: ingestion, deduplication, fact loading, daily totals and data quality metrics."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.dates import is_out_of_order, parse_int_date
from starloom.functions.measures import has_invalid_measures
from starloom.loads.bronze import record_loaded_files, store_lines, find_unloaded_files
from starloom.loads.jobs import refresh_warehouse
from starloom.operators.skew import (
    MAX_BROADCAST_KEYS,
    null_safe_join,
    materialize_if_needed,
)
from starloom.plans import star, stored
from starloom.plans.silver import SALES_MEASURES, cleanse_sales
from starloom.quality.raw_checks import SALES_DATE_ORDER
from starloom.reports import measures as m
from starloom.schemas import (
    DIM_CUSTOMERS,
    DIM_PRODUCTS,
    EXTRACT_DATE,
    FACT_SALES,
    GOLD_SCHEMAS,
    RAW_SCHEMAS,
    SALES,
)
from starloom.sources.catalog import outdated_star_sources
from starloom.sources.extracts import FILES_PER_BATCH, stream_file_paths, read_files
from starloom.sources.paths import as_pattern
from starloom.sources.scratch import materialize_with_count
from starloom.sources.tables import TableFiles
from starloom.sources.warehouse import Update, Warehouse
from starloom.streaming.sink import StreamJob

RAW_SALES = f"bronze.{SALES}"
CLEANSED_SALES = f"silver.{SALES}"
FACT = f"gold.{FACT_SALES}"

# A record is late if its order date is more than this many days before its extract date.
LATE_AFTER_DAYS = 7


def ingest_sales(
    warehouse: Warehouse,
    source_dir: str,
    through_all_layers: bool = False,
    files_per_batch: int = FILES_PER_BATCH,
) -> StreamJob:
    """Append incoming CSV files to the raw sales table and quarantine malformed records.

    Files already ingested by a load or an earlier batch are skipped without being opened. If
    ``through_all_layers`` is set, the same commit also appends to the cleansed sales and fact tables.
    """

    def process_batch(update: Update, batch_df: DataFrame) -> None:
        if new_files := find_unloaded_files(update, SALES, batch_df):
            lines_df = read_files(
                update.spark, list(map(as_pattern, new_files)), SALES
            ).lines
            appended_files = store_lines(update, SALES, lines_df, append=True)
            record_loaded_files(update, SALES, new_files, append=True)
            if through_all_layers:
                _append_to_star_schema(update, appended_files.read(update.spark))

    paths_df = stream_file_paths(warehouse.spark, source_dir, SALES, files_per_batch)
    return StreamJob(
        warehouse,
        RAW_SALES,
        TableFiles(RAW_SCHEMAS[SALES]),
        paths_df,
        process_batch,
        is_repeatable=True,
    )


def sync_warehouse(
    warehouse: Warehouse, source_dir: str, as_of: datetime | None = None
) -> StreamJob:
    """Stream incoming sales files through all layers, running an initial load if the star schema is not built yet."""
    fact_files = warehouse.state().tables.get(FACT)
    if fact_files is None or not (fact_files.sources or fact_files.folders):
        refresh_warehouse(warehouse, source_dir, as_of)
    return ingest_sales(warehouse, source_dir, through_all_layers=True)


def deduplicate_sales(warehouse: Warehouse, feed: DataFrame) -> StreamJob:
    """Deduplicate raw sales records, no matter how late a duplicate arrives.

    Streaming state would grow without bound, so each batch is checked against the target table instead.
    Duplicates share an order month, so only the month partitions present in the batch are scanned.
    """
    table = "bronze.distinct_sales"
    order_month = F.trunc(parse_int_date("sls_order_dt"), "month").alias(stored.MONTH)
    sales_df = feed.select(*RAW_SCHEMAS[SALES].names, order_month)

    def process_batch(update: Update, batch_df: DataFrame) -> None:
        distinct_df, row_count = materialize_with_count(batch_df.distinct())
        months = [
            month for (month,) in distinct_df.select(stored.MONTH).distinct().collect()
        ]
        update.append(
            table,
            filter_undelivered_lines(
                distinct_df, row_count, update.table(table, months)
            ),
        )

    layout = TableFiles(
        sales_df.schema,
        partition_by=stored.MONTH,
        sort_by="sls_ord_num",
        hidden=(stored.MONTH,),
    )
    return StreamJob(
        warehouse, table, layout, sales_df, process_batch, is_repeatable=True
    )


def filter_undelivered_lines(
    batch_df: DataFrame, batch_row_count: int, existing_df: DataFrame
) -> DataFrame:
    """Return the rows of ``batch_df`` that are not already in ``existing_df``.

    A semi join on row hashes prefilters the existing rows, so the exact anti join shuffles no more of them
    than the batch contains. The hashes are broadcast unless the batch is too large.
    """
    row_hash = F.xxhash64(*batch_df.columns)
    hashes_df = batch_df.select(row_hash.alias("_hash"))
    lookup_df = (
        F.broadcast(hashes_df) if batch_row_count <= MAX_BROADCAST_KEYS else hashes_df
    )
    candidates_df = (
        existing_df.withColumn("_hash", row_hash)
        .join(lookup_df, "_hash", "left_semi")
        .drop("_hash")
    )
    return null_safe_join(batch_df, candidates_df, batch_df.columns, "left_anti")


def append_facts(warehouse: Warehouse, raw_sales: DataFrame) -> StreamJob:
    """Append raw sales to the cleansed sales and fact tables, looking up keys in the published dimensions.

    A gold load preserves the streamed rows. A silver load overwrites them, and the stream then fails until rewound.
    """
    layout = TableFiles(GOLD_SCHEMAS[FACT_SALES])
    return StreamJob(
        warehouse,
        FACT,
        layout,
        raw_sales,
        _append_to_star_schema,
        kept_in=CLEANSED_SALES,
    )


def total_daily_sales(warehouse: Warehouse, raw_sales: DataFrame) -> StreamJob:
    """Maintain sales totals per order date. Streaming state is one row per calendar day."""
    table = "gold.report_daily_totals"
    totals_df = (
        cleanse_sales(raw_sales)
        .withColumnsRenamed(star.FACT_COLUMN_MAPPING)
        .groupBy("order_date")
        .agg(
            m.lines(),
            m.total_units(),
            m.total_revenue(),
            F.max("sales_amount").alias("largest_line"),
        )
    )

    def process_batch(update: Update, batch_df: DataFrame) -> None:
        update.replace(table, batch_df)

    return StreamJob(
        warehouse,
        table,
        TableFiles(totals_df.schema),
        totals_df,
        process_batch,
        output_mode="complete",
    )


def monitor_quality(
    warehouse: Warehouse, feed: DataFrame, customers_df: DataFrame
) -> StreamJob:
    """Maintain data quality issue counts per extract by adding each batch's counts to the stored totals."""
    table = "quality.sales_extract_faults"
    customer_ids = materialize_if_needed(customers_df.select("cst_id").distinct())

    def process_batch(update: Update, batch_df: DataFrame) -> None:
        counts_df = update.table(table).unionByName(
            count_quality_issues(batch_df, customer_ids)
        )
        update.replace(table, _sum_per_extract(counts_df))

    return StreamJob(
        warehouse,
        table,
        TableFiles(count_quality_issues(feed, customer_ids).schema),
        feed,
        process_batch,
    )


def count_quality_issues(feed: DataFrame, customer_ids: DataFrame) -> DataFrame:
    """Count total records and records failing each data quality check, per extract date."""
    order_date = parse_int_date("sls_order_dt")
    issue_conditions = {
        "bad_order_dates": F.isnull(order_date),
        "late_lines": F.datediff(EXTRACT_DATE, order_date) > LATE_AFTER_DAYS,
        "bad_date_order": is_out_of_order(*SALES_DATE_ORDER),
        "bad_measures": has_invalid_measures(*SALES_MEASURES),
    }
    customer_counts_df = feed.groupBy(EXTRACT_DATE, "sls_cust_id").agg(
        m.lines(),
        *(
            F.count_if(condition).alias(name)
            for name, condition in issue_conditions.items()
        ),
    )
    known_customers_df = customer_ids.selectExpr(
        "cst_id AS sls_cust_id", "true AS known"
    )
    flagged_df = customer_counts_df.join(known_customers_df, "sls_cust_id", "left")
    return _sum_per_extract(
        flagged_df.selectExpr(
            EXTRACT_DATE,
            "lines",
            *issue_conditions,
            "if(known, 0, lines) AS unknown_customers",
        )
    )


def _append_to_star_schema(update: Update, raw: DataFrame) -> None:
    update.create_if_missing(CLEANSED_SALES, stored.SILVER_LAYOUTS[SALES])
    fact_was_current = CLEANSED_SALES not in outdated_star_sources(update.state.tables)
    products_df = update.table(f"gold.{DIM_PRODUCTS}")
    customers_df = update.table(f"gold.{DIM_CUSTOMERS}")
    update.append(
        CLEANSED_SALES, stored.to_stored_sales(stored.with_null_extract_date(raw))
    )
    update.append(FACT, star.fact_sales(cleanse_sales(raw), products_df, customers_df))
    if fact_was_current:
        update.record_sources(FACT, [CLEANSED_SALES])


def _sum_per_extract(counts_df: DataFrame) -> DataFrame:
    return counts_df.groupBy(EXTRACT_DATE).agg(
        *(F.sum(name).alias(name) for name in counts_df.columns[1:])
    )
