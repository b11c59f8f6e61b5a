"""Data quality checks, profiles and audits of a warehouse or snapshot folder.

The folder is treated as read-only. Queries that write tables use a new sandbox warehouse.
"""

from pyspark.sql import DataFrame, SparkSession

from starloom.plans.layers import open_layers
from starloom.quality import (
    audits,
    identity,
    inspection,
    quarantine,
    raw_checks,
    star_checks,
    suites,
)
from starloom.schemas import CUSTOMERS, SALES
from starloom.sources.warehouse import Warehouse


def check_primary_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Return duplicate or null raw customer and product ids with their row counts."""
    return raw_checks.check_primary_keys(open_layers(spark, folder))


def check_whitespace(spark: SparkSession, folder: str) -> DataFrame:
    """Return raw names, order numbers and category values with leading or trailing spaces."""
    return raw_checks.check_whitespace(open_layers(spark, folder))


def check_product_cost(spark: SparkSession, folder: str) -> DataFrame:
    """Return raw product versions with a null or negative cost; zero is valid."""
    return raw_checks.check_product_cost(open_layers(spark, folder))


def check_product_date_order(spark: SparkSession, folder: str) -> DataFrame:
    """Return raw product versions whose source end date precedes their start date."""
    return raw_checks.check_product_date_order(open_layers(spark, folder))


def check_sales_foreign_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Return raw sales lines that reference a product or customer missing from the cleansed master tables."""
    return raw_checks.check_sales_foreign_keys(open_layers(spark, folder))


def check_sales_int_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Return raw sales lines whose integer order date is zero or negative."""
    return raw_checks.check_sales_int_dates(open_layers(spark, folder))


def check_sales_date_order(spark: SparkSession, folder: str) -> DataFrame:
    """Return raw sales lines whose ship or due date precedes the order date."""
    return raw_checks.check_sales_date_order(open_layers(spark, folder))


def check_sales_measures(spark: SparkSession, folder: str) -> DataFrame:
    """Return raw amount, quantity and price combinations with null, non-positive or inconsistent values."""
    return raw_checks.check_sales_measures(open_layers(spark, folder))


def check_birthdate_range(spark: SparkSession, folder: str) -> DataFrame:
    """Return raw birth dates before 1924 or after the load date, with their row counts."""
    return raw_checks.check_birthdate_range(open_layers(spark, folder))


def check_customer_fanout(spark: SparkSession, folder: str) -> DataFrame:
    """Return customers that fan out to multiple dimension rows because of duplicate ERP keys."""
    return star_checks.check_customer_fanout(open_layers(spark, folder))


def check_current_product_unique(spark: SparkSession, folder: str) -> DataFrame:
    """Return product numbers with multiple dimension rows, which cause sales to be double-counted."""
    return star_checks.check_current_product_unique(open_layers(spark, folder))


def check_product_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Return category ids missing from the ERP table, whose products are uncategorized in reports."""
    return star_checks.check_product_categories(open_layers(spark, folder))


def check_orphan_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Return sales facts with no matching current product."""
    return star_checks.check_orphan_facts(open_layers(spark, folder))


def check_customerless_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Return sales facts with no matching customer."""
    return star_checks.check_customerless_facts(open_layers(spark, folder))


def raw_quality_suite(spark: SparkSession, folder: str) -> DataFrame:
    """Run all nine raw checks, write their violations and return the pass/fail scorecard."""
    return suites.run_raw_suite(Warehouse.sandbox(spark), open_layers(spark, folder))


def silver_quality_suite(spark: SparkSession, folder: str) -> DataFrame:
    """Run the seven value checks on the silver layer, write their violations and return the scorecard."""
    return suites.run_silver_suite(Warehouse.sandbox(spark), open_layers(spark, folder))


def gold_quality_suite(spark: SparkSession, folder: str) -> DataFrame:
    """Run the three star schema checks, write their violations and return the pass/fail scorecard."""
    return suites.run_gold_suite(Warehouse.sandbox(spark), open_layers(spark, folder))


def profile_domains(spark: SparkSession, folder: str) -> DataFrame:
    """Return the distinct values of the raw code and category columns, as a basis for standardizing them."""
    return inspection.profile_domains(open_layers(spark, folder))


def profile_gender_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Compare CRM and ERP gender, showing conflicts and the resolved value used in the dimension."""
    return inspection.profile_gender_sources(open_layers(spark, folder))


def approx_column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Return row, null and approximate distinct counts for each raw column, with one scan per table."""
    return inspection.profile_raw_columns(open_layers(spark, folder))


def approx_heavy_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Return customer ids and product numbers that appear on about 1 percent or more of all sales lines."""
    return inspection.heavy_sales_keys(open_layers(spark, folder).raw(SALES))


def rank_customer_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Rank all raw customer rows per id to show what deduplication keeps and drops."""
    return inspection.rank_customer_versions(open_layers(spark, folder).raw(CUSTOMERS))


def inspect_customer_id(
    spark: SparkSession, folder: str, customer_id: int | None = None
) -> DataFrame:
    """Return one customer's raw rows, ranked latest first; defaults to the id with the most rows."""
    customers = open_layers(spark, folder).raw(CUSTOMERS)
    if customer_id is None:
        customer_id = inspection.most_repeated_customer(customers)
    return inspection.customer_history(customers, customer_id)


def layer_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile monthly sales across layers, attributing differences to repairs and to joins."""
    return audits.reconcile_layers(open_layers(spark, folder))


def sales_repair_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count the values of each sales column by cleansing outcome."""
    return audits.audit_sales_repairs(open_layers(spark, folder).raw(SALES))


def source_key_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Return customer numbers that are missing or duplicated in the CRM or an ERP table."""
    return audits.source_key_coverage(open_layers(spark, folder))


def order_headers(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate sales to order level, showing duplicate lines and conflicting customers or dates."""
    return audits.order_headers(open_layers(spark, folder).silver(SALES))


def price_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Return sales lines priced far from their product's median, such as cents entered as whole units."""
    return audits.price_outliers(open_layers(spark, folder).silver(SALES))


def sales_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Write accepted and quarantined sales to separate tables and return the latter with failure reasons."""
    warehouse = Warehouse.sandbox(spark)
    quarantine.quarantine_sales(warehouse, open_layers(spark, folder))
    return warehouse.table(quarantine.QUARANTINED_SALES)


def customer_duplicate_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Return likely duplicates: customer id pairs with the same birth date and fuzzy-matching names."""
    return identity.duplicate_candidates(open_layers(spark, folder))


def customer_identity_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each customer a master id, grouping ids linked by a shared customer number or a fuzzy match."""
    return identity.identity_groups(open_layers(spark, folder))


def customer_master(spark: SparkSession, folder: str) -> DataFrame:
    """Return one master record per person, with sales aggregated across all their accounts."""
    return identity.master_records(open_layers(spark, folder))
