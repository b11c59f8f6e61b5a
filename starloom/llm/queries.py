"""Queries that run each operator on a full corpus and return a compact result per document.

A corpus directory contains the ``documents``, ``labels``, ``benchmark`` and ``pages`` tables as ``<name>.parquet``.
Tokenizer files are loaded from the directory set in the ``TOKENIZER_DIR`` environment variable.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.byte_bpe import encode_texts
from starloom.llm.decontamination import find_contamination
from starloom.llm.language import fit_languages, identify_languages
from starloom.llm.likelihood import load_piece_model, score_likelihood
from starloom.llm.near_duplicates import find_near_duplicates
from starloom.llm.personal_data import ALWAYS_REPORTED, find_pii
from starloom.llm.quality import fit_log_ratios, score_quality
from starloom.llm.tables import join_lookup
from starloom.llm.token_counts import count_tokens
from starloom.llm.toxicity import fit_toxicity, score_toxicity
from starloom.llm.warc.pages import archive_pages, restore_pages
from starloom.sources.paths import as_pattern
from starloom.sources.scratch import get_scratch_root
from starloom.sources.snapshot import get_table_path

RANK_FILE = "byte_bpe_50k.tiktoken"
WORD_TOKENIZER_FILE = "word_bpe_49k.json"
PIECE_FILE = "piece_bpe_32k.model"

CONTEXT_TOKENS = 2048
NEAR_DUPLICATE_THRESHOLD = 0.85


def read_corpus_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read a Parquet table from a corpus directory."""
    return spark.read.parquet(get_table_path(as_pattern(folder), table))


def tokenizer_path(filename: str, folder: str | None = None) -> str:
    """Return the path to a tokenizer file in ``folder``, which defaults to ``TOKENIZER_DIR``."""
    return f"{folder or os.environ['TOKENIZER_DIR']}/{filename}"


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's words that overlap benchmark passages and summarize the matching items."""
    report = find_contamination(
        _read_documents(spark, folder), read_corpus_table(spark, folder, "benchmark")
    )
    item_ids = F.array_join(F.sort_array(F.col("item_ids").cast("array<string>")), ",")
    return report.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(item_ids, 256).alias("items_sha256"),
        "contaminated",
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Compute quality metrics and pass/fail flags, using documents labeled high quality as the reference."""
    docs = _read_documents(spark, folder)
    positive_labels = read_corpus_table(spark, folder, "labels").filter(
        "quality = 1 AND doc_id IS NOT NULL"
    )
    trusted = join_lookup(
        docs, positive_labels.select("doc_id").distinct(), ["doc_id"], "left_semi"
    )
    metric_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    scored = score_quality(docs, fit_log_ratios(docs, trusted))
    return scored.select("doc_id", *metric_columns, "base_failed", "kept", "log_ratio")


def language_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language with a model trained on 75% of the documents."""
    docs = read_corpus_table(spark, folder, "documents").select(
        "doc_id", _is_held_out(4, 2), "text", "lang"
    )
    model = fit_languages(docs.filter("NOT held_out"))
    return identify_languages(docs.drop("lang"), model).select(
        "doc_id", "held_out", "lang_pred", "score", "rejected"
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate cluster and whether it is the cluster's representative."""
    return find_near_duplicates(
        _read_documents(spark, folder), NEAR_DUPLICATE_THRESHOLD
    ).selectExpr(
        "doc_id",
        "n_shingles",
        "component_id",
        "doc_id <=> component_id AS kept",
        "component_size",
    )


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count bytes and tokens per document and flag documents that exceed the context window."""
    docs = _read_documents(spark, folder).withColumn(
        "n_bytes", F.zeroifnull(F.octet_length("text")).cast("long")
    )
    counts = count_tokens(docs, tokenizer_path(WORD_TOKENIZER_FILE))
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def encoding_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode each document, returning digests of its token ids and decoded bytes."""
    return encode_texts(
        _read_documents(spark, folder), tokenizer_path(RANK_FILE), with_decoded=True
    ).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def personal_data_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's PII counts by type and its detected spans with their offsets."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("pii_spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    return find_pii(_read_documents(spark, folder)).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in ALWAYS_REPORTED
        ),
        F.sha2(format_spans(filter_spans(*ALWAYS_REPORTED)), 256).alias("base_sha256"),
        format_spans(F.col("pii_spans")).alias("spans"),
    )


def document_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each document's log-probability under subword and word models trained on 6/7 of the documents."""
    docs = _read_documents(spark, folder).select("*", _is_held_out(7, 2))
    scored = score_likelihood(
        docs, load_piece_model(spark, tokenizer_path(PIECE_FILE)), ~F.col("held_out")
    )
    return scored.select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
    )


def archive_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write pages to WARC archives in the shared scratch directory, read them back and summarize each page."""
    archive_dir = get_scratch_root(spark).new_folder("archives")
    archive_pages(read_corpus_table(spark, folder, "pages"), str(archive_dir.path))
    archive_dir.remove_at_exit()
    return restore_pages(spark, str(archive_dir.path)).select(
        "page_id",
        F.length("payload").cast("long").alias("payload_bytes"),
        F.sha1("payload").alias("payload_digest"),
        "record_type",
        "refers_to",
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity with a model trained on the labels of 80% of the documents."""
    docs = _read_documents(spark, folder)
    labels = (
        read_corpus_table(spark, folder, "labels")
        .select("doc_id", "toxic")
        .dropna()
        .filter(~_is_held_out(5, 0))
    )
    model = fit_toxicity(join_lookup(docs, labels.distinct(), ["doc_id"], "inner"))
    return score_toxicity(docs, model).select(
        "doc_id", _is_held_out(5, 0), "score", "predicted", "peak_gain"
    )


def _read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return read_corpus_table(spark, folder, "documents").select("doc_id", "text")


def _is_held_out(n_folds: int, holdout_fold: int) -> Column:
    """Flag documents in the holdout fold. Documents with a null id are never held out."""
    return (
        (F.crc32(F.col("doc_id").cast("string")) % n_folds)
        .eqNullSafe(holdout_fold)
        .alias("held_out")
    )
