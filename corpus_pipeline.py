"""Five-stage pipeline that converts raw documents into token IDs for training.

Each stage takes a Spark session, the previous stage's output and the corpus directory.
All stages except the last preserve the input columns. Every stage handles nulls in any column, empty and
very long texts, duplicate rows, empty tables and extra columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.byte_bpe import encode_texts
from starloom.llm.decontamination import drop_contaminated, find_contamination
from starloom.llm.language import drop_rejected, fit_languages
from starloom.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from starloom.llm.personal_data import redact_pii
from starloom.llm.queries import RANK_FILE, read_corpus_table, tokenizer_path
from starloom.sources.scratch import materialize


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain no letters or match none of the languages learned from the ``lang`` labels."""
    return drop_rejected(docs, fit_languages(docs))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the smallest ID in each group."""
    return drop_near_duplicates(docs, find_near_duplicates(docs))


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents in which benchmark passages make up at least 5% of the words."""
    return drop_contaminated(
        docs, find_contamination(docs, read_corpus_table(spark, sf_dir, "benchmark"))
    )


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders and update ``n_chars`` for the redacted texts."""
    return redact_pii(docs, length_column="n_chars")


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``token_ids``, ``n_tokens`` and ``round_trip_ok`` (whether the IDs decode back to the text)."""
    encoded = encode_texts(docs, tokenizer_path(RANK_FILE), with_decoded=True)
    round_trip_ok = F.col("decoded") == F.coalesce("text", F.lit("")).cast("binary")
    new_columns = {
        "n_tokens": F.size("token_ids").cast("long"),
        "round_trip_ok": round_trip_ok,
    }
    return encoded.withColumns(new_columns).drop("decoded")


PIPELINE_STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("pii", mask_personal_data),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing intermediate results as Parquet."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in PIPELINE_STAGES[:-1]:
        docs = materialize(stage(spark, docs, sf_dir))
    return PIPELINE_STAGES[-1][1](spark, docs, sf_dir)
