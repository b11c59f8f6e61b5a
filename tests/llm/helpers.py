"""Helpers for building small test corpora. All text is synthetic."""

import random
import re
import string
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "12 34 !!",
    "It's  a\tTEST,\r\nof\x00odd\x1fspaces and more\u0085lines \n",
    "Straße ÉCOLE İstanbul ΟΔΟΣ é J̌ 東京タワー、です。 😀👍🏽",
    "<|endoftext|> a<|startoftext|>b <|ENDOFTEXT|>",
    "same line\nsame line\n\n \n \nsame line\r\n# $ % & | < > *",
    "a b c d e " * 30,
    "x" * 3000,
]

TABLE_TYPES = {
    "documents": {
        "doc_id": "int64",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "int64",
    },
    "labels": {"doc_id": "int64", "quality": "int32", "toxic": "int32"},
    "benchmark": {"item_id": "int64", "text": "string"},
    "pages": {"page_id": "int64", "url": "string", "html": "string"},
}

# Syllables for two synthetic languages.
SYLLABLES = {
    "ka": "ka ki ku ma mi mu ta ti tu na ni nu".split(),
    "zo": "zor bel dro gle vosh per ost elf".split(),
}


def generate_text(seed: int, n_words: int, language: str = "ka") -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )


def make_edge_case_documents() -> list[tuple]:
    """Return rows covering edge-case texts, a very long text, a duplicate row, a duplicate ID and null IDs."""
    rows = [*enumerate(EDGE_CASE_TEXTS, 1000), (1100, generate_text(0, 200_000))]
    return [*rows, rows[5], (1003, "another text"), (None, "no id here"), (None, None)]


def create_df(
    spark: SparkSession,
    rows: Iterable[Sequence],
    schema: str = "doc_id long, text string",
) -> DataFrame:
    """Create a DataFrame coalesced to two partitions."""
    names = [field.split()[0] for field in schema.split(", ")]
    table = pa.Table.from_pylist([dict(zip(names, row, strict=True)) for row in rows])
    return spark.createDataFrame(table if len(table) else [], schema).coalesce(2)


def add_conflicting_columns(docs: DataFrame, *names: str) -> DataFrame:
    """Add columns whose names collide with an operator's columns, plus one whose name needs quoting."""
    return docs.withColumns({name: F.lit("mine") for name in (*names, "odd.`name")})


def lower_ascii(text: str | None) -> str:
    return (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def write_corpus(folder: Path, **tables: Iterable[Sequence]) -> str:
    """Write a corpus folder, creating empty tables for any that are not provided."""
    for name, types in TABLE_TYPES.items():
        records = [dict(zip(types, row, strict=True)) for row in tables.get(name, ())]
        pq.write_table(
            pa.Table.from_pylist(records, pa.schema(types.items())),
            folder / f"{name}.parquet",
        )
    return str(folder)


def read_corpus_rows(folder: str, table: str) -> list[dict]:
    return pq.read_table(f"{folder}/{table}.parquet").to_pylist()
