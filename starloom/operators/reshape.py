"""Union and diff DataFrames."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def union_all(tables: Iterable[DataFrame]) -> DataFrame:
    """Union tables with the same columns by name, keeping duplicates."""
    return reduce(lambda left, right: left.unionByName(right), tables)


def union_labelled(tables: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Union tables, prepending a ``label_col`` column with each row's source table name."""
    return union_all(
        df.select(F.lit(name).alias(label_col), "*") for name, df in tables.items()
    )


def column_changes(
    before: DataFrame, after: DataFrame, key: str, columns: Sequence[str]
) -> DataFrame:
    """Compare two snapshots of a keyed table and return one row per key and changed column.

    ``change_type`` is insert, update or delete. A missing row's values are treated as null.
    """
    old = before.select(key, F.struct(*columns).alias("_old"))
    new = after.select(key, F.struct(*columns).alias("_new"))
    stack_args = ", ".join(
        f"'{name}', string(_old.`{name}`), string(_new.`{name}`)" for name in columns
    )
    return (
        old.join(new, key, "full")
        .filter("_old IS DISTINCT FROM _new")
        .selectExpr(
            f"`{key}`",
            """CASE WHEN _old IS NULL THEN 'insert' WHEN _new IS NULL THEN 'delete' ELSE 'update' END
               AS change_type""",
            f"stack({len(columns)}, {stack_args}) AS (column_name, old_value, new_value)",
        )
        .filter("old_value IS DISTINCT FROM new_value")
        .select(key, "column_name", "change_type", "old_value", "new_value")
    )
