"""Score toxicity by how much better a text compresses with a toxic dictionary than with an ordinary one.

Toxic and ordinary texts differ in only a few words. With raw-text dictionaries, chance syllable matches
mask that signal, so each word is first encoded as two fixed-width hash codes: one for its stem and one for
the full word. Each class's zstandard dictionary is then trained from the codes frequent in both classes and
the codes specific to that class. A text is split into windows, and a window's gain is its compressed size with
the ordinary dictionary minus its size with the toxic one. The peak passage gain and the mean gain of the whole
text are each calibrated by a logistic regression on the labelled documents. The score is the higher of the two
probabilities, so a document is classified as toxic if either gain reaches its threshold.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.batches import (
    Annotator,
    annotate,
    offsets_to_parent_indices,
    iter_text_slices,
)
from starloom.llm.sampling import drop_near_duplicate_texts
from starloom.llm.tables import column
from starloom.llm.words import Words, mix64
from starloom.sources.scratch import materialize

WINDOW_WORDS = 16
PASSAGE_WINDOWS = 16
STEM_BYTES = 6

# Maximum number of shared and class-specific codes per dictionary.
SHARED_CODES = 512
CLASS_SPECIFIC_CODES = 8192

# A code is class-specific if its rate is at least this multiple of the other class's and the difference is significant.
MIN_RATE_RATIO = 8

# Smaller differences reflect the offset of a match rather than whether there is one.
_MIN_GAIN_BYTES = 2

# zstandard stores a block uncompressed unless it saves several bytes, which would hide the first match.
_PADDING = bytes(32)

_GAIN_COLUMNS = ("peak_gain", "mean_gain")
_CALIBRATION_STEP = 0.02
_RIDGE_PENALTY = 0.1


class ToxicityModel(NamedTuple):
    """The two compression dictionaries, and the intercept and slope of each gain's calibration curve."""

    toxic_dictionary: bytes
    ordinary_dictionary: bytes
    curves: dict[str, tuple[float, float]]


def fit_toxicity(
    docs: DataFrame, text_column: str = "text", label_column: str = "toxic"
) -> ToxicityModel:
    """Fit a model on documents labelled 1 (toxic) or 0; other labels, including null, are ignored.

    Exact and near duplicates count once; otherwise every word of a heavily duplicated toxic text would look toxic.
    If either class is missing, all gains are zero and every text gets the same score, which is below 0.5 if there
    are no labels at all.
    """
    labelled = docs.select(
        column(text_column).alias("text"),
        column(label_column).cast("int").alias("label"),
    )
    labelled = drop_near_duplicate_texts(labelled.filter("label IN (0, 1)"))
    dictionaries = _train_dictionaries(labelled)

    # Bin the gains to bound the number of rows collected to the driver, regardless of corpus size.
    binned_gains = [
        F.round(F.asinh(gain) / _CALIBRATION_STEP) * _CALIBRATION_STEP
        for gain in _GAIN_COLUMNS
    ]
    aggregations = _rounded_sum("weight"), _rounded_sum("weight * label")
    histogram = (
        _add_compression_gains(labelled, "text", *dictionaries)
        .groupBy(*binned_gains)
        .agg(*aggregations)
        .collect()
    )
    ordinary_pseudocount = (0, 0, 1, 0)
    *gains, total_counts, toxic_counts = np.array(
        [ordinary_pseudocount, *sorted(histogram)], float
    ).T
    return ToxicityModel(
        *dictionaries,
        {
            name: _fit_logistic(gain, total_counts, toxic_counts)
            for name, gain in zip(_GAIN_COLUMNS, gains)
        },
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, text_column: str = "text"
) -> DataFrame:
    """Add ``score`` (0 to 1), ``predicted`` (1 if the score is at least 0.5) and the underlying compression gains.

    Gains are in bytes per window: ``peak_gain`` over the most toxic run of ``PASSAGE_WINDOWS`` windows, and
    ``mean_gain`` over the whole text. Null and empty texts have zero gain and are scored accordingly. Long texts
    are compressed in full, and no shuffle is needed. All rows are returned, including duplicates. Existing columns
    with the output names are replaced, and all others pass through.
    """
    log_odds = F.greatest(
        *(
            intercept + slope * F.asinh(gain)
            for gain, (intercept, slope) in model.curves.items()
        )
    )
    return (
        _add_compression_gains(
            docs, text_column, model.toxic_dictionary, model.ordinary_dictionary
        )
        .withColumn("score", 1 / (1 + F.exp(-log_odds)))
        .withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
    )


def _encode_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return two 64-bit codes per word or punctuation run, and the per-text offsets into the codes."""
    words = Words.split(pc.utf8_lower(texts), signs_apart=True)
    stems = words._replace(ends=np.minimum(words.ends, words.starts + STEM_BYTES))
    return (
        np.column_stack([mix64(stems.hashes()), words.hashes()]).ravel().view(np.int64),
        2 * words.offsets,
    )


def _train_dictionaries(labelled: DataFrame) -> tuple[bytes, bytes]:
    def count_doc_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch, texts in iter_text_slices(batches, "text"):
            codes, offsets = _encode_words(texts)
            unique_codes, code_indices = np.unique(codes, return_inverse=True)
            code_doc_pairs, _ = np.unique(
                code_indices * len(texts) + offsets_to_parent_indices(offsets),
                return_counts=True,
            )
            code_indices, doc_indices = np.divmod(code_doc_pairs, len(texts))
            labels, weights = (
                batch[name].to_numpy()[doc_indices] for name in ("label", "weight")
            )
            counts = np.bincount(
                2 * code_indices + labels, weights, 2 * len(unique_codes)
            ).astype(np.float64)
            yield pa.record_batch(
                {"code": unique_codes, "ordinary": counts[::2], "toxic": counts[1::2]}
            )

    doc_frequencies = materialize(
        labelled.mapInArrow(
            count_doc_frequencies, "code long, ordinary double, toxic double"
        )
        .groupBy("code")
        .agg(
            _rounded_sum("ordinary").alias("ordinary"),
            _rounded_sum("toxic").alias("toxic"),
        )
        .filter("ordinary + toxic > 1")
    )
    class_sizes = dict(labelled.groupBy("label").agg(_rounded_sum("weight")).collect())
    class_conditions = {
        "toxic": _class_specific_condition(
            "toxic", class_sizes.get(1, 0), "ordinary", class_sizes.get(0, 0)
        ),
        "ordinary": _class_specific_condition(
            "ordinary", class_sizes.get(0, 0), "toxic", class_sizes.get(1, 0)
        ),
    }

    def collect_top_codes(condition: str, frequency_expr: str, limit: int) -> bytes:
        codes = (
            doc_frequencies.filter(condition)
            .orderBy(F.expr(frequency_expr).desc(), "code")
            .limit(limit)
            .collect()
        )
        return np.array([row.code for row in codes], np.int64).tobytes()

    # Put the shared codes last in both dictionaries so that their match offsets, and thus encoding costs, are equal.
    shared_codes = collect_top_codes(
        " AND ".join(f"NOT ({condition})" for condition in class_conditions.values()),
        "least(ordinary, toxic)",
        SHARED_CODES,
    )
    return tuple(
        collect_top_codes(condition, name, CLASS_SPECIFIC_CODES)
        + shared_codes
        + _PADDING
        for name, condition in class_conditions.items()
    )


def _rounded_sum(weight_expr: str) -> Column:
    """Sum and round weights. Weights of duplicate rows total 1, so rounding removes order-dependent float error."""
    return F.expr(f"bigint(round(sum({weight_expr})))")


def _class_specific_condition(
    target_column: str, n_target: int, other_column: str, n_other: int
) -> str:
    """Build a SQL predicate for codes specific to the target class, given each class's document frequency column.

    More texts yield more codes that could pass by chance, so the log-likelihood ratio must reach ``ln(n_texts)``.
    """
    if not (n_target and n_other):
        return "false"
    n_texts = n_target + n_other
    log_likelihood_ratio = " + ".join(
        f"{count_column} * ln(greatest({count_column}, 1) / {class_size} * {n_texts} / ({target_column} + {other_column}))"
        for count_column, class_size in (
            (target_column, n_target),
            (other_column, n_other),
        )
    )
    meets_rate_ratio = (
        f"{target_column} / {n_target} >= {MIN_RATE_RATIO} * {other_column} / {n_other}"
    )
    return f"{meets_rate_ratio} AND {log_likelihood_ratio} >= ln({n_texts})"


def _add_compression_gains(
    docs: DataFrame,
    text_column: str,
    toxic_dictionary: bytes,
    ordinary_dictionary: bytes,
) -> DataFrame:
    def make_gain_annotator() -> Annotator:
        compress_toxic = _build_compressor(toxic_dictionary).compress
        compress_ordinary = _build_compressor(ordinary_dictionary).compress
        window_size = 2 * WINDOW_WORDS

        def compute_window_gains(codes: np.ndarray) -> np.ndarray:
            windows = (
                codes[start : start + window_size].tobytes() + _PADDING
                for start in range(0, len(codes), window_size)
            )
            gains = np.array(
                [
                    len(compress_ordinary(window)) - len(compress_toxic(window))
                    for window in windows
                ]
                or [0]
            )
            return gains * (abs(gains) >= _MIN_GAIN_BYTES)

        def compute_gain_columns(texts: pa.Array) -> dict:
            codes, offsets = _encode_words(texts)
            gains = [
                compute_window_gains(codes[start:stop])
                for start, stop in pairwise(offsets)
            ]
            moving_average_kernel = np.full(PASSAGE_WINDOWS, 1 / PASSAGE_WINDOWS)
            return {
                "peak_gain": [
                    np.convolve(gain, moving_average_kernel).max() for gain in gains
                ],
                "mean_gain": [gain.mean() for gain in gains],
            }

        return compute_gain_columns

    return annotate(
        docs, text_column, "peak_gain double, mean_gain double", make_gain_annotator
    )


def _build_compressor(dictionary_bytes: bytes) -> zstandard.ZstdCompressor:
    # Use the same parameters for every dictionary size, with tables large enough to index the whole dictionary.
    parameters = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_GREEDY,
        window_log=17,
        hash_log=18,
        chain_log=17,
        search_log=2,
        min_match=6,
    )
    dictionary = zstandard.ZstdCompressionDict(
        dictionary_bytes, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(compression_params=parameters)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=parameters)


def _fit_logistic(
    values: np.ndarray, total_counts: np.ndarray, toxic_counts: np.ndarray
) -> tuple[float, float]:
    """Fit a logistic regression to the toxic and total counts at each value; return its intercept and slope.

    Updates use a fixed bound on the Hessian, so each raises the likelihood, even if the classes are separable.
    """
    features = np.column_stack([np.ones(len(values)), values])
    weights = np.zeros(2)
    inverse_hessian_bound = np.linalg.inv(
        (features.T * total_counts) @ features / 4 + _RIDGE_PENALTY * np.eye(2)
    )
    for _ in range(1000):
        expected_counts = total_counts * (1 + np.tanh(features @ weights / 2)) / 2
        weights += inverse_hessian_bound @ (
            features.T @ (toxic_counts - expected_counts) - _RIDGE_PENALTY * weights
        )
    return tuple(weights.tolist())
