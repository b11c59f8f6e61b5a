"""Starloom: a sales warehouse on Spark, from raw CRM and ERP extracts to a star schema."""

__version__ = "0.1.0"
