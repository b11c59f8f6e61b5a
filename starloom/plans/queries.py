"""Queries for the silver tables and star schema of a warehouse or snapshot folder."""

from pyspark.sql import DataFrame, SparkSession

from starloom.plans.layers import open_layers
from starloom.schemas import (
    CATEGORIES,
    CUSTOMERS,
    DEMOGRAPHICS,
    LOCATIONS,
    PRODUCTS,
    SALES,
)


def silver_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest record per CRM customer, with trimmed names and decoded marital status and gender."""
    return open_layers(spark, folder).silver(CUSTOMERS)


def silver_products(spark: SparkSession, folder: str) -> DataFrame:
    """Return all product versions, with the key split, product line decoded and end date recomputed."""
    return open_layers(spark, folder).silver(PRODUCTS)


def silver_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Return all sales lines, with parsed dates and repaired amounts and prices."""
    return open_layers(spark, folder).silver(SALES)


def silver_demographics(spark: SparkSession, folder: str) -> DataFrame:
    """Return ERP birth dates and genders, with IDs normalized to match CRM customer numbers."""
    return open_layers(spark, folder).silver(DEMOGRAPHICS)


def silver_locations(spark: SparkSession, folder: str) -> DataFrame:
    """Return standardized ERP country names, with IDs normalized to match CRM customer numbers."""
    return open_layers(spark, folder).silver(LOCATIONS)


def silver_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ERP categories with all columns trimmed."""
    return open_layers(spark, folder).silver(CATEGORIES)


def dim_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Return CRM customers enriched with ERP birth date and country, with consecutive surrogate keys."""
    return open_layers(spark, folder).dim_customers


def dim_products(spark: SparkSession, folder: str) -> DataFrame:
    """Return current product versions with their categories and consecutive surrogate keys."""
    return open_layers(spark, folder).dim_products


def fact_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Return all cleansed sales lines with their product and customer surrogate keys."""
    return open_layers(spark, folder).fact_sales
