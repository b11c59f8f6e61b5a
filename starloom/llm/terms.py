"""Sum per-term values for each document, computing each value only once per distinct term.

Term frequencies are heavily skewed, so a plain join on the term would send a large share of the corpus
to a few tasks. Frequent terms are therefore broadcast, up to a fixed byte budget, and joined map-side.
Only the remaining rare terms are shuffled, and none of those can be a hot key.
"""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.batches import (
    annotate,
    to_list_array,
    offsets_to_parent_indices,
    iter_text_slices,
)
from starloom.llm.tables import column
from starloom.sources.scratch import materialize

MAX_BROADCAST_BYTES = 24 * 2**20

# Splits texts into a flat array of terms and the per-text offsets into that array.
Splitter = Callable[[pa.Array], tuple[pa.Array, np.ndarray]]

_SLICE_BYTES = 4 * 2**20
_BYTES_PER_ENTRY = 32


def count_terms(
    docs: DataFrame, text_column: str, split: Splitter, selected: Column | None = None
) -> DataFrame:
    """Return each distinct ``term`` with its total ``count`` and its ``selected_count`` in the selected documents."""
    is_selected = (
        F.lit(True) if selected is None else F.coalesce(selected, F.lit(False))
    )

    def count_partition_terms(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch, texts in iter_text_slices(batches, "text", _SLICE_BYTES):
            terms, offsets = split(texts)
            encoded = terms.dictionary_encode()
            term_ids = encoded.indices.to_numpy()
            n_terms = len(encoded.dictionary)
            selected_mask = np.repeat(
                batch.column("selected").to_numpy(zero_copy_only=False),
                np.diff(offsets),
            )
            counts = np.bincount(term_ids, minlength=n_terms), np.bincount(
                term_ids[selected_mask], minlength=n_terms
            )
            yield pa.record_batch(
                [encoded.dictionary, *counts], ["term", "count", "selected_count"]
            )

    return (
        docs.select(column(text_column).alias("text"), is_selected.alias("selected"))
        .mapInArrow(
            count_partition_terms, "term string, count long, selected_count long"
        )
        .groupBy("term")
        .agg(
            F.sum("count").alias("count"),
            F.sum("selected_count").alias("selected_count"),
        )
    )


def sum_over_terms(
    docs: DataFrame,
    text_column: str,
    split: Splitter,
    vocabulary: DataFrame,
    value_columns: Sequence[str],
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Sum each of ``value_columns`` over every document's terms and drop the text column.

    ``vocabulary`` is a materialized table with one row per ``term``, its ``count`` and the ``value_columns``.
    The values must be integers, which keeps the sums exact regardless of partitioning.
    """
    passthrough_columns = docs.drop(text_column, *value_columns).columns
    frequent_terms = (
        _select_frequent_terms(vocabulary, max_broadcast_bytes)
        .select("term", *value_columns)
        .toArrow()
        .combine_chunks()
    )

    def join_frequent_terms(texts: pa.Array) -> dict:
        terms, offsets = split(texts)
        encoded = terms.dictionary_encode()
        n_terms = max(len(encoded.dictionary), 1)
        pairs, frequencies = np.unique(
            offsets_to_parent_indices(offsets) * n_terms + encoded.indices.to_numpy(),
            return_counts=True,
        )
        doc_indices, term_ids = np.divmod(pairs, n_terms)
        lookup_indices = (
            pc.index_in(encoded.dictionary, frequent_terms.column("term"))
            .fill_null(-1)
            .to_numpy()[term_ids]
        )
        matched = np.flatnonzero(lookup_indices >= 0)
        unmatched = np.flatnonzero(lookup_indices < 0)

        columns = {name: np.zeros(len(texts), np.int64) for name in value_columns}
        for name, sums in columns.items():
            np.add.at(
                sums,
                doc_indices[matched],
                frequencies[matched]
                * frequent_terms.column(name).to_numpy()[lookup_indices[matched]],
            )
        rare_terms = pa.StructArray.from_arrays(
            [encoded.dictionary.take(term_ids[unmatched]), frequencies[unmatched]],
            ["term", "frequency"],
        )
        return columns | {
            "rare": to_list_array(
                np.searchsorted(doc_indices[unmatched], np.arange(len(texts) + 1)),
                rare_terms,
            )
        }

    # Alias the pass-through columns by position to avoid name collisions.
    positional_columns = (
        column(name).alias(f"_{i}") for i, name in enumerate(passthrough_columns)
    )
    texts = docs.select(column(text_column).alias("text"), *positional_columns)
    added_schema = ", ".join(
        [
            *(f"{name} long" for name in value_columns),
            "rare array<struct<term: string, frequency: long>>",
        ]
    )
    annotated = annotate(
        texts, "text", added_schema, lambda: join_frequent_terms, _SLICE_BYTES
    )
    # Materialize so that the row ids stay stable across task retries.
    partial_sums = materialize(
        annotated.drop("text").withColumn("_row", F.monotonically_increasing_id())
    )

    rare_sums = (
        partial_sums.select("_row", F.inline("rare"))
        .join(vocabulary.select("term", *value_columns), "term")
        .groupBy("_row")
        .agg(
            *(
                F.sum(F.col("frequency") * F.col(name)).alias(f"_rare_{name}")
                for name in value_columns
            )
        )
    )
    return partial_sums.join(rare_sums, "_row", "left").select(
        *(F.col(f"_{i}").alias(name) for i, name in enumerate(passthrough_columns)),
        *(
            (F.col(name) + F.coalesce(f"_rare_{name}", F.lit(0))).alias(name)
            for name in value_columns
        ),
    )


def _select_frequent_terms(vocabulary: DataFrame, max_bytes: int) -> DataFrame:
    """Select the most frequent terms that fit in ``max_bytes``, using a histogram (at most 256 rows) to avoid a sort."""
    frequency_bucket = F.floor(4 * F.log2("count"))
    bucket_sizes = (
        vocabulary.groupBy(frequency_bucket)
        .agg(F.sum(F.octet_length("term") + _BYTES_PER_ENTRY))
        .collect()
    )
    total_bytes = 0
    for bucket, bucket_bytes in sorted(bucket_sizes, reverse=True):
        total_bytes += bucket_bytes
        if total_bytes > max_bytes:
            return vocabulary.filter(frequency_bucket > bucket)
    return vocabulary
