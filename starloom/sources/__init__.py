"""Data sources and sinks: CSV extracts, Parquet snapshots, the warehouse and scratch storage."""
