"""A common interface to the bronze, silver and gold layers, whether stored or derived on the fly."""

import warnings
from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from datetime import date, datetime
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom import schemas
from starloom.errors import OutdatedStarWarning
from starloom.functions.text import normalize_key
from starloom.operators.joins import left_anti_join, left_join_lookups
from starloom.operators.skew import materialize_if_needed
from starloom.parallel import parallel_map
from starloom.plans import star
from starloom.plans.silver import build_silver_table
from starloom.sources.catalog import STAR_TABLES, outdated_star_sources
from starloom.sources.scratch import materialize
from starloom.sources.snapshot import DEFAULT_SNAPSHOT_TIME, read_table
from starloom.sources.tables import TableFiles
from starloom.sources.warehouse import WarehouseState, Update, Warehouse

_LOAD_TIME_MARKER_PREFIX = "load_time/"


class Layers(ABC):
    """The raw, silver and star schema tables as of a given load time."""

    def __init__(self, spark: SparkSession, as_of: datetime):
        self.spark = spark
        self.as_of = as_of

    @property
    def today(self) -> date:
        """The load date, used as the reference date for age and recency."""
        return self.as_of.date()

    @abstractmethod
    def raw(self, table: str) -> DataFrame:
        """Return a source table as ingested."""

    @abstractmethod
    def silver(self, table: str) -> DataFrame:
        """Return a source table after cleansing."""

    @property
    @abstractmethod
    def customer_ids(self) -> DataFrame:
        """The ``cst_id`` of every customer in the silver layer."""

    @property
    @abstractmethod
    def dim_customers(self) -> DataFrame:
        """The customer dimension."""

    @property
    @abstractmethod
    def dim_products(self) -> DataFrame:
        """The product dimension."""

    @abstractmethod
    def sales_with(self, *attributes: str) -> DataFrame:
        """Return each fact row's order number, dates and measures, plus the given dimension attributes."""

    @abstractmethod
    def unmatched_facts(self, key: str) -> DataFrame:
        """Return the fact rows with no dimension match on ``key`` (``product_key`` or ``customer_key``)."""

    @abstractmethod
    def star_row_counts(self) -> dict[str, DataFrame]:
        """Return a single-row DataFrame with the row ``count`` of each star schema table."""

    @property
    def fact_sales(self) -> DataFrame:
        """The sales fact table."""
        sales_with_keys = self.sales_with("product_key", "customer_key")
        return sales_with_keys.select(*schemas.GOLD_SCHEMAS[schemas.FACT_SALES].names)

    @cached_property
    def customer_attributes(self) -> DataFrame:
        """The customer dimension rows derived from the silver tables, without surrogate keys."""
        sources = (schemas.CUSTOMERS, schemas.DEMOGRAPHICS, schemas.LOCATIONS)
        return star.customer_attributes(*map(self.silver, sources))

    @cached_property
    def product_attributes(self) -> DataFrame:
        """The product dimension rows derived from the silver tables, without surrogate keys."""
        return star.product_attributes(
            *map(self.silver, (schemas.PRODUCTS, schemas.CATEGORIES))
        )


class DerivedLayers(Layers):
    """Layers computed on demand from raw tables."""

    def __init__(
        self, spark: SparkSession, read_raw: Callable[[str], DataFrame], as_of: datetime
    ):
        super().__init__(spark, as_of)
        self._read_raw = read_raw

    def raw(self, table: str) -> DataFrame:
        return self._read_raw(table)

    def silver(self, table: str) -> DataFrame:
        return build_silver_table(table, self.raw(table), self.as_of)

    @property
    def customer_ids(self) -> DataFrame:
        return (
            self.raw(schemas.CUSTOMERS)
            .select("cst_id")
            .filter("cst_id IS NOT NULL")
            .distinct()
        )

    @cached_property
    def customer_attributes(self) -> DataFrame:
        # The ERP joins count customer keys first; materialize to avoid repeating the deduplication.
        customers = materialize_if_needed(self.silver(schemas.CUSTOMERS))
        return star.customer_attributes(
            customers, self.silver(schemas.DEMOGRAPHICS), self.silver(schemas.LOCATIONS)
        )

    @cached_property
    def dim_customers(self) -> DataFrame:
        return star.dim_customers(self.customer_attributes)

    @cached_property
    def dim_products(self) -> DataFrame:
        return star.dim_products(self.product_attributes)

    def sales_with(self, *attributes: str) -> DataFrame:
        # Take attributes directly from the natural key join to avoid a second join on surrogate
        # keys. A dimension's surrogate key is generated only when requested.
        products, customers = parallel_map(
            self.spark,
            lambda build: build(attributes),
            [self._products_for, self._customers_for],
        )
        return star.enrich_sales(
            self.silver(schemas.SALES), products, customers, attributes
        )

    def unmatched_facts(self, key: str) -> DataFrame:
        # Anti-join on the natural key first, so only the few unmatched rows are joined to the other dimension.
        sales = self.silver(schemas.SALES)
        empty_products, empty_customers = (
            TableFiles(schemas.GOLD_SCHEMAS[name]).read(self.spark)
            for name in (schemas.DIM_PRODUCTS, schemas.DIM_CUSTOMERS)
        )
        if key == "product_key":
            unmatched = left_anti_join(
                sales,
                normalize_key("sls_prd_key"),
                self._product_numbers,
                normalize_key("product_number"),
            )
            return star.fact_sales(
                materialize_if_needed(unmatched), empty_products, self.dim_customers
            )
        unmatched = left_anti_join(
            sales, F.col("sls_cust_id"), self.customer_ids, F.col("cst_id")
        )
        return star.fact_sales(
            materialize_if_needed(unmatched), self.dim_products, empty_customers
        )

    def star_row_counts(self) -> dict[str, DataFrame]:
        products = self._product_numbers
        customers = self.dim_customers
        return {
            schemas.DIM_PRODUCTS: products.groupBy().count(),
            schemas.DIM_CUSTOMERS: customers.groupBy().count(),
            schemas.FACT_SALES: star.count_facts(
                self.silver(schemas.SALES), products, customers
            ),
        }

    @cached_property
    def _product_numbers(self) -> DataFrame:
        return self._products_for(())

    def _products_for(self, attributes: Sequence[str]) -> DataFrame:
        if "product_key" in attributes:
            return self.dim_products
        return _materialize_columns(
            self.product_attributes, ["product_number", *attributes]
        )

    def _customers_for(self, attributes: Sequence[str]) -> DataFrame:
        if "customer_key" in attributes:
            return self.dim_customers
        return _materialize_columns(
            self.customer_attributes, ["customer_id", *attributes]
        )


class StoredLayers(Layers):
    """Layers read from a single warehouse commit, so that facts and dimensions are always consistent.

    Reading the star schema after silver tables have changed emits a ``OutdatedStarWarning``.
    """

    def __init__(
        self, spark: SparkSession, state: WarehouseState, as_of: datetime | None = None
    ):
        super().__init__(spark, as_of or _latest_load_time(state))
        self._state = state

    def raw(self, table: str) -> DataFrame:
        return self._read(f"bronze.{table}")

    def silver(self, table: str) -> DataFrame:
        return self._read(f"silver.{table}").select(
            *schemas.SILVER_SCHEMAS[table].names
        )

    @property
    def customer_ids(self) -> DataFrame:
        return self.silver(schemas.CUSTOMERS).select("cst_id")

    @property
    def dim_customers(self) -> DataFrame:
        return self._read(f"gold.{schemas.DIM_CUSTOMERS}")

    @property
    def dim_products(self) -> DataFrame:
        return self._read(f"gold.{schemas.DIM_PRODUCTS}")

    def sales_with(self, *attributes: str) -> DataFrame:
        lookups = []
        dimensions = {
            "product_key": self.dim_products,
            "customer_key": self.dim_customers,
        }
        for key, dimension in dimensions.items():
            lookup_columns = [
                name for name in attributes if name != key and name in dimension.columns
            ]
            if lookup_columns:
                lookups.append(star.dimension_lookup(dimension, key, *lookup_columns))
        enriched = left_join_lookups(
            self._read(f"gold.{schemas.FACT_SALES}"), *lookups, spread_by="order_number"
        )
        return enriched.select(*star.FACT_COLUMN_MAPPING.values(), *attributes)

    def unmatched_facts(self, key: str) -> DataFrame:
        dimension = self.dim_products if key == "product_key" else self.dim_customers
        return left_anti_join(self.fact_sales, F.col(key), dimension, F.col(key))

    def star_row_counts(self) -> dict[str, DataFrame]:
        return {
            name: self._read(f"gold.{name}").groupBy().count()
            for name in schemas.GOLD_SCHEMAS
        }

    def _read(self, name: str) -> DataFrame:
        if name in STAR_TABLES:
            warn_if_star_outdated(self._state)
        return self._state.files(name).read(self.spark)


def open_layers(
    spark: SparkSession, folder: str, as_of: datetime | None = None
) -> Layers:
    """Open the stored layers of a warehouse folder, or derive them from a snapshot of raw tables."""
    state = Warehouse(spark, folder).state()
    if state.tables:
        return StoredLayers(spark, state, as_of)
    return DerivedLayers(
        spark, partial(read_table, spark, folder), as_of or DEFAULT_SNAPSHOT_TIME
    )


def warn_if_star_outdated(state: WarehouseState) -> None:
    """Emit a ``OutdatedStarWarning`` listing any silver tables changed since the star schema was built."""
    if changed_tables := outdated_star_sources(state.tables):
        warnings.warn(
            f"The star is older than {', '.join(changed_tables)}; load the gold layer.",
            OutdatedStarWarning,
        )


def record_load_time(transaction: Update, table: str, as_of: datetime) -> None:
    """Record a silver table's load time. Reports use the latest load time as their reference time."""
    transaction.mark(
        _LOAD_TIME_MARKER_PREFIX + table, as_of.replace(tzinfo=None).isoformat()
    )


def _latest_load_time(state: WarehouseState) -> datetime:
    load_times = [
        timestamp
        for marker, timestamp in state.marks.items()
        if marker.startswith(_LOAD_TIME_MARKER_PREFIX)
    ]
    return max(map(datetime.fromisoformat, load_times), default=datetime.now())


def _materialize_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Materialize the required dimension columns so that Spark knows their size before shuffling sales."""
    return materialize(df.select(*(name for name in df.columns if name in columns)))
