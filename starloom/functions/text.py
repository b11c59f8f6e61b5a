"""Expressions for text keys and code columns. Trimming removes the space character only."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

UNKNOWN = "n/a"


def normalize_key(column: str | Column) -> Column:
    """Normalize a text key for comparison by removing trailing spaces and uppercasing it."""
    return F.upper(F.rtrim(column))


def normalize_code(column: str | Column) -> Column:
    """Normalize a code or order number for comparison by trimming and uppercasing it."""
    return F.upper(F.trim(column))


def decode_codes(
    column: str, labels: Mapping[str, str], default: str | Column = UNKNOWN
) -> Column:
    """Map a fixed set of uppercase codes to labels, returning ``default`` for unmapped values."""
    code = normalize_code(column)
    return F.coalesce(
        *(F.when(code == key, label) for key, label in labels.items()), F.lit(default)
    )


def standardize_aliases(
    column: str, aliases: Mapping[str, str], blank_label: str = UNKNOWN
) -> Column:
    """Map known aliases to their canonical values and pass other values through trimmed."""
    fallback = F.coalesce(F.trim(column), F.lit(blank_label))
    return decode_codes(column, {**aliases, "": blank_label}, default=fallback)


def strip_prefix(column: str, prefix: str) -> Column:
    """Remove one leading ``prefix``, ignoring case. The value is not trimmed first."""
    has_prefix = F.upper(F.substring(column, 1, len(prefix))) == prefix.upper()
    return F.when(has_prefix, F.substr(column, F.lit(len(prefix) + 1))).otherwise(
        F.col(column)
    )


def strip_separators(column: str, separators: str) -> Column:
    """Remove every occurrence of each character in ``separators``."""
    return F.translate(column, separators, "")


def split_composite_key(column: str, prefix_length: int) -> tuple[Column, Column]:
    """Split a composite key into a fixed-length prefix and the remainder after the separator.

    Splits by position because both parts may themselves contain the separator.
    """
    return F.substring(column, 1, prefix_length), F.substr(
        column, F.lit(prefix_length + 2)
    )


def coalesce_known(*columns: str, unknown: str = UNKNOWN) -> Column:
    """Coalesce ``columns`` in priority order, skipping nulls and ``unknown``. Falls back to ``unknown``."""
    placeholder = F.lit(unknown)
    return F.coalesce(
        *(F.nullif(column, placeholder) for column in columns), placeholder
    )
