"""Row-level cleansing across multiple columns. None of these operators triggers a shuffle."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starloom.errors import WarehouseError
from starloom.functions.dates import timestamp_literal
from starloom.schemas import LOAD_TIMESTAMP, TEXT


def trim_rules(*columns: str) -> dict[str, Column]:
    """Return ``withColumns`` expressions that trim leading and trailing spaces, preserving nulls."""
    return {column: F.trim(column) for column in columns}


def add_load_timestamp(df: DataFrame, as_of: datetime) -> DataFrame:
    """Add the load timestamp column, set to ``as_of``."""
    return df.withColumn(LOAD_TIMESTAMP, timestamp_literal(as_of))


def conform_schema(
    df: DataFrame, schema: StructType, max_text_length: int | None = None
) -> DataFrame:
    """Select, reorder and cast columns to match ``schema``.

    Missing columns, unsafe casts and numeric overflow raise an error. If ``max_text_length`` is set,
    longer strings also raise an error when evaluated; values are never truncated.
    """
    missing = [name for name in schema.names if name not in df.columns]
    if missing:
        raise WarehouseError(
            "SCHEMA_MISMATCH", f"Missing columns: {', '.join(missing)}."
        )
    if max_text_length is None:
        return df.to(schema)

    def validate_length(name: str) -> Column:
        error = F.raise_error(f"{name} has text of over {max_text_length} characters.")
        return F.when(F.length(name) > max_text_length, error).otherwise(F.col(name))

    return df.to(schema).withColumns(
        {f.name: validate_length(f.name) for f in schema if f.dataType == TEXT}
    )
