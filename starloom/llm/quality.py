"""Score document quality using heuristic rules and similarity to trusted text.

Similarity is the importance weight from Xie et al., "Data Selection for Language Models via Importance
Resampling" (NeurIPS 2023). Unigrams (words and punctuation runs) and bigrams are hashed into buckets. One
multinomial is fitted on all trusted texts and another on the full raw corpus. A document's score is the
log-likelihood ratio of the two, normalized by its n-gram count. Instead of resampling as in the paper, a
fixed threshold is applied to every document, so the result is deterministic.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.batches import (
    annotate,
    offsets_to_parent_indices,
    sum_arrays,
    iter_text_slices,
)
from starloom.llm.tables import column
from starloom.llm.words import Words, is_space, ngram_hashes, utf8_bytes

NUM_HASH_BUCKETS = 2**16

# A document fails if its n-grams are, on average, over 20% less likely in trusted text than in the raw corpus.
MIN_LOG_RATIO = float(np.log(0.8))

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
REPEAT_WINDOW_WORDS = 5
SYMBOLS = b"#*$%&|<>"

# Additive smoothing for observed and expected trusted counts, so sparse buckets have little effect on the score.
_PSEUDO_COUNT = 5

# Interpolation weight of the raw model in the trusted model. Bounds the penalty per n-gram at any corpus size.
_RAW_SHARE = 0.01

_METRICS_SCHEMA = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, log_ratio double"


def fit_log_ratios(
    raw: DataFrame,
    trusted: DataFrame,
    n_buckets: int = NUM_HASH_BUCKETS,
    text_column: str = "text",
) -> np.ndarray:
    """Compute the log ratio of each hash bucket's probability in ``trusted`` to its probability in ``raw``.

    All rows of both DataFrames are counted, including duplicates. If either contains no words, all log
    ratios are 0.
    """

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for batch, texts in iter_text_slices(batches, "text"):
            text_indices, bucket_ids = _hash_ngrams(texts, n_buckets)
            yield np.bincount(
                bucket_ids + batch["first_slot"].to_numpy()[text_indices],
                minlength=2 * n_buckets,
            )

    text = column(text_column).alias("text")
    combined = raw.select(text, F.lit(0).alias("first_slot")).union(
        trusted.select(text, F.lit(n_buckets))
    )
    raw_counts, trusted_counts = sum_arrays(
        combined, 2 * n_buckets, count_ngrams
    ).reshape(2, n_buckets)
    if not raw_counts.any():
        return np.zeros(n_buckets)
    expected_counts = raw_counts * (trusted_counts.sum() / raw_counts.sum())
    return np.log(
        _RAW_SHARE
        + (1 - _RAW_SHARE)
        * (trusted_counts + _PSEUDO_COUNT)
        / (expected_counts + _PSEUDO_COUNT)
    )


def score_quality(
    docs: DataFrame,
    log_ratios: np.ndarray,
    min_log_ratio: float = MIN_LOG_RATIO,
    text_column: str = "text",
) -> DataFrame:
    """Add quality metrics and pass/fail flags without a shuffle. Words are split on ASCII whitespace.

    * ``n_words``, ``word_chars`` (code points in words) and ``n_symbols`` (characters in ``SYMBOLS``);
    * ``n_dup_lines``: non-blank lines that duplicate an earlier line;
    * ``n_repeat_words``: words covered by a five-word window that occurs more than once in the text;
    * ``log_ratio``: the mean of ``log_ratios`` over the text's n-grams;
    * ``base_failed``: there are fewer than 10 words, or more than 20 percent of them are repeated;
    * ``kept``: the base rules pass and ``log_ratio`` is at least ``min_log_ratio``.

    Null and empty texts get 0 for every metric and fail. Long texts are not truncated. All rows are preserved,
    including duplicates. Existing columns with these names are overwritten, and all others pass through.
    """

    def compute_metrics(texts: pa.Array) -> dict:
        words, (data, offsets) = Words.split(texts), utf8_bytes(texts)
        text_indices, bucket_ids = _hash_ngrams(texts, len(log_ratios))
        n_ngrams = np.maximum(np.bincount(text_indices, minlength=len(texts)), 1)
        is_space_or_continuation = is_space(data) | (data & 0xC0 == 0x80)
        return {
            "n_words": np.diff(words.offsets),
            "word_chars": np.diff(offsets)
            - _count_flags_per_text(is_space_or_continuation, offsets),
            "n_symbols": _count_flags_per_text(
                np.isin(np.arange(256), list(SYMBOLS))[data], offsets
            ),
            "n_dup_lines": [
                _count_duplicate_lines(text)
                for text in texts.cast(pa.binary()).to_pylist()
            ],
            "n_repeat_words": _count_flags_per_text(
                _in_repeated_window(words), words.offsets
            ),
            "log_ratio": np.bincount(text_indices, log_ratios[bucket_ids], len(texts))
            / n_ngrams,
        }

    n_words = F.col("n_words")
    base_failed = (n_words < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    )
    return annotate(
        docs, text_column, _METRICS_SCHEMA, lambda: compute_metrics
    ).withColumns(
        {
            "base_failed": base_failed,
            "kept": ~base_failed & (F.col("log_ratio") >= min_log_ratio),
        }
    )


def _hash_ngrams(texts: pa.Array, n_buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and hash bucket of every unigram and bigram."""
    tokens = Words.split(texts, signs_apart=True)
    text_indices = offsets_to_parent_indices(tokens.offsets)
    unigrams = tokens.hashes()
    bigrams, starts = ngram_hashes(unigrams, text_indices, 2)
    bucket_ids = np.concatenate([unigrams, bigrams]) % np.uint64(n_buckets)
    return np.concatenate([text_indices, text_indices[starts]]), bucket_ids.astype(
        np.int64
    )


def _in_repeated_window(words: Words) -> np.ndarray:
    """Return a mask of words in windows that repeat within their text. Windows are compared by 64-bit hash."""
    text_indices = offsets_to_parent_indices(words.offsets)
    hashes, starts = ngram_hashes(words.hashes(), text_indices, REPEAT_WINDOW_WORDS)
    _, inverse, counts = np.unique(
        hashes + text_indices[starts].astype(np.uint64),
        return_inverse=True,
        return_counts=True,
    )
    repeated_starts = starts[counts[inverse] > 1]
    mask = np.zeros(len(text_indices), bool)
    for offset in range(REPEAT_WINDOW_WORDS):
        mask[repeated_starts + offset] = True
    return mask


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _count_flags_per_text(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.diff(np.searchsorted(np.flatnonzero(flags), offsets))
