"""Identify document languages with a nearest-centroid classifier that has several centroids per language.

Each text is encoded as an L2-normalized TF-IDF vector of hashed character bigrams and trigrams. Text is
lowercased and every non-letter is treated as a word boundary. Each language is clustered with spherical
k-means, so that different scripts, registers and spellings get separate centroids. A document is assigned the
language of the centroid with the highest cosine similarity.

A document is rejected if even that similarity is too low. Short texts score low against every centroid,
so the threshold is relative to the mean similarity of the language's training texts of similar length.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.batches import (
    Annotator,
    annotate,
    rename_columns_by_position,
    sizes_to_offsets,
    offsets_to_parent_indices,
    sum_arrays,
    iter_text_slices,
)
from starloom.llm.sampling import sample_per_label
from starloom.llm.tables import column

UNDETERMINED = "und"
FEATURE_BITS = 13
CENTROIDS_PER_LANGUAGE = 4
SAMPLE_PER_LANGUAGE = 2000

# Unknown languages score about a fifth of the expected cosine; atypical text in a known language scores about half.
MIN_RELATIVE_COSINE = 1 / 3

# N-grams that occur in less than this fraction of texts get about the same weight, regardless of corpus size.
_IDF_SMOOTHING = 0.02

_KMEANS_ITERATIONS = 20
_NUM_LENGTH_BUCKETS = 64
_SLICE_BYTES = 2**18
_ROW_BYTES = 2**10
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


class LanguageModel(NamedTuple):
    """A fitted nearest-centroid language classifier.

    ``centroids[c]`` belongs to ``languages[owners[c]]``. ``usual_cosines`` holds the expected cosine similarity,
    indexed by language and length bucket.
    """

    idf: np.ndarray
    languages: list[str]
    centroids: np.ndarray
    owners: np.ndarray
    usual_cosines: np.ndarray


def fit_languages(
    docs: DataFrame,
    centroids_per_language: int = CENTROIDS_PER_LANGUAGE,
    sample_per_language: int = SAMPLE_PER_LANGUAGE,
    feature_bits: int = FEATURE_BITS,
    text_column: str = "text",
    language_column: str = "lang",
) -> LanguageModel:
    """Fit a classifier on the documents that have a language label and contain at least one letter.

    Centroids are fitted on at most ``sample_per_language`` distinct texts per language. Document
    frequencies and expected cosine similarities are computed over all training documents.
    """
    labelled = docs.select(
        column(language_column).cast("string").alias("label"),
        column(text_column).alias("text"),
    )
    labelled = labelled.filter(F.isnotnull("label") & F.col("text").rlike(r"\p{L}"))
    idf = _inverse_document_frequencies(labelled, 2**feature_bits)

    def make_embedder() -> Annotator:
        vectorizer = _Vectorizer(idf)
        return lambda texts: {
            "vector": list(map(bytes, vectorizer.vectors(texts)[0].astype(np.float16)))
        }

    def fit_centroids(sample: pa.Table) -> pa.Table:
        sorted_vectors = (
            sample["vector"][i] for i in pc.sort_indices(sample["vector"]).to_pylist()
        )
        vectors = np.stack(
            [np.frombuffer(vec.as_buffer(), np.float16) for vec in sorted_vectors],
            dtype=np.float32,
        )
        centroids = _spherical_k_means(vectors, centroids_per_language)
        return pa.table(
            {
                "label": sample["label"].take([0] * len(centroids)),
                "centroid": list(centroids),
            }
        )

    # Vectorize before grouping, so each language's task receives fixed-size rows regardless of text length.
    sampled_texts = sample_per_label(labelled, sample_per_language)
    vectors = annotate(
        sampled_texts, "text", "vector binary", make_embedder, _SLICE_BYTES, _ROW_BYTES
    ).drop("text")
    rows = sorted(
        vectors.groupBy("label")
        .applyInArrow(fit_centroids, "label string, centroid array<float>")
        .collect()
    )
    languages = sorted({row.label for row in rows})
    centroids = np.array([row.centroid for row in rows], np.float32).reshape(
        len(rows), len(idf)
    )
    centroid_labels = np.array([languages.index(row.label) for row in rows], np.int64)
    model = LanguageModel(
        idf,
        languages,
        centroids,
        centroid_labels,
        np.zeros((len(languages), _NUM_LENGTH_BUCKETS)),
    )
    return model._replace(usual_cosines=_fit_expected_cosines(labelled, model))


def identify_languages(
    docs: DataFrame,
    model: LanguageModel,
    min_relative_cosine: float = MIN_RELATIVE_COSINE,
    text_column: str = "text",
) -> DataFrame:
    """Add ``lang_pred``, ``score`` (cosine similarity, 0 to 1), ``n_letters`` and ``rejected``, using only the text.

    A document is rejected if its score is below ``min_relative_cosine`` times the expected score; ``lang_pred``
    still holds the nearest language. Ties are broken by language name, in ascending order. Null texts and texts
    without letters are labelled ``und``, scored 0 and rejected. An empty model also labels all other texts
    ``und``, but does not reject them because it has no baseline to compare against.

    Long texts are never truncated, and no shuffle is needed. All rows are returned, including duplicates.
    Existing columns with the output names are overwritten, and all others pass through.
    """
    # Append a fallback language with a zero centroid for texts that cannot be classified.
    languages = pa.array([*model.languages, UNDETERMINED], pa.string())
    centroids = np.vstack([model.centroids, np.zeros_like(model.idf)])
    centroid_labels = np.append(model.owners, len(model.languages))
    thresholds = np.vstack(
        [min_relative_cosine * model.usual_cosines, np.zeros(_NUM_LENGTH_BUCKETS)]
    )

    def make_predictor() -> Annotator:
        vectorizer = _Vectorizer(model.idf)

        def predict(texts: pa.Array) -> dict:
            vectors, n_letters = vectorizer.vectors(texts)
            cosines = np.vecdot(vectors[:, None, :], centroids)
            labels = centroid_labels[
                np.where(n_letters > 0, cosines.argmax(axis=1), -1)
            ]
            score = np.clip(cosines.max(axis=1).astype(np.float64), 0, 1)
            rejected = (n_letters == 0) | (
                score < thresholds[labels, _length_bucket(n_letters)]
            )
            return {
                "lang_pred": languages.take(labels),
                "score": score,
                "n_letters": n_letters,
                "rejected": rejected,
            }

        return predict

    prediction_schema = (
        "lang_pred string, score double, n_letters long, rejected boolean"
    )
    return annotate(
        docs, text_column, prediction_schema, make_predictor, _SLICE_BYTES, _ROW_BYTES
    )


def drop_rejected(
    docs: DataFrame,
    model: LanguageModel,
    min_relative_cosine: float = MIN_RELATIVE_COSINE,
    text_column: str = "text",
) -> DataFrame:
    """Drop the documents that ``identify_languages`` rejects, leaving all columns unchanged."""
    renamed_docs = rename_columns_by_position(docs)
    predictions = identify_languages(
        renamed_docs, model, min_relative_cosine, f"_{docs.columns.index(text_column)}"
    )
    return (
        predictions.filter("NOT rejected")
        .select(*renamed_docs.columns)
        .toDF(*docs.columns)
    )


class _Vectorizer:
    def __init__(self, idf: np.ndarray):
        self._idf = idf
        self._shift = np.uint32(33 - len(idf).bit_length())
        code_points = np.arange(0x110000, dtype=np.uint32)
        self._letter_or_zero = code_points * np.strings.isalpha(code_points.view("U1"))

    def counts(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashed n-gram counts and the letter count of each text."""
        padded = [f" {text} " for text in pc.utf8_lower(texts).to_pylist()]
        joined = "".join([*padded, "  "])
        offsets = sizes_to_offsets([len(text) for text in padded])
        counts = np.zeros(len(texts) * len(self._idf), np.int64)
        n_letters = np.zeros(len(texts), np.int64)
        for start in range(0, offsets[-1], _SLICE_BYTES):
            chunk = joined[start : start + _SLICE_BYTES + 2].encode("utf-32-le")
            chars = self._letter_or_zero[np.frombuffer(chunk, np.uint32)]
            first = chars[:-2]
            second = chars[1:-1]
            third = chars[2:]
            text_indices = offsets_to_parent_indices(
                np.clip(offsets - start, 0, len(first))
            )

            bigrams = (first * _HASH_MULTIPLIER + second) * _HASH_MULTIPLIER
            trigrams = (
                (bigrams ^ (bigrams >> np.uint32(15))) + third
            ) * _HASH_MULTIPLIER
            for hashes, is_in_word in (
                (bigrams, (first | second) != 0),
                (trigrams, second != 0),
            ):
                np.add.at(
                    counts,
                    (text_indices * len(self._idf) + (hashes >> self._shift))[
                        is_in_word
                    ],
                    1,
                )
            n_letters += np.bincount(text_indices[first != 0], minlength=len(texts))
        return counts.reshape(len(texts), -1), n_letters

    def vectors(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's unit TF-IDF vector and letter count. Square-root scaling downweights repeated words."""
        counts, n_letters = self.counts(texts)
        return _normalize_rows(np.sqrt(counts, dtype=np.float32) * self._idf), n_letters


def _inverse_document_frequencies(labelled: DataFrame, n_features: int) -> np.ndarray:
    def count_doc_freqs(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        vectorizer = _Vectorizer(np.ones(n_features, np.float32))
        for _, texts in iter_text_slices(batches, "text", _SLICE_BYTES, _ROW_BYTES):
            # The last element holds the document count.
            yield np.append(
                np.count_nonzero(vectorizer.counts(texts)[0], axis=0), len(texts)
            )

    doc_freqs = sum_arrays(labelled.select("text"), n_features + 1, count_doc_freqs)
    return (1 - np.log(doc_freqs[:-1] / max(doc_freqs[-1], 1) + _IDF_SMOOTHING)).astype(
        np.float32
    )


def _spherical_k_means(vectors: np.ndarray, k: int) -> np.ndarray:
    """Return up to ``k`` unit centroids. Round-robin initialization keeps an outlier from getting its own cluster."""
    assignments = np.arange(len(vectors)) % k
    for _ in range(_KMEANS_ITERATIONS):
        centroids = _normalize_rows(
            (assignments == np.unique(assignments)[:, None]).astype(np.float32)
            @ vectors
        )
        assignments = (vectors @ centroids.T).argmax(axis=1)
    return centroids


def _fit_expected_cosines(labelled: DataFrame, model: LanguageModel) -> np.ndarray:
    """Fit each language's mean cosine similarity as a function of letter count.

    The vector of an n-letter text is its language's direction plus sampling noise, so its log cosine initially
    grows by about half of log n and then levels off. Values between observed lengths are interpolated.
    """
    length_bucket = F.floor(2 * F.log2("n_letters")).alias("length_class")
    correct_predictions = identify_languages(labelled, model).filter(
        "lang_pred = label AND score > 0"
    )
    mean_scores = (
        correct_predictions.groupBy("label", length_bucket)
        .agg(F.avg("score"))
        .collect()
    )
    buckets = np.arange(_NUM_LENGTH_BUCKETS)
    expected_cosines = np.zeros_like(model.usual_cosines)
    for row, language in zip(expected_cosines, model.languages):
        if observed := sorted(
            (bucket, cosine)
            for label, bucket, cosine in mean_scores
            if label == language
        ):
            seen_buckets, cosines = np.array(observed).T
            row[:] = np.interp(buckets, seen_buckets, cosines) * 2 ** (
                np.minimum(buckets - seen_buckets[0], 0) / 4
            )
    # Enforce monotonicity, so a few high-scoring short texts cannot set a higher threshold than longer texts.
    return np.minimum.accumulate(expected_cosines[:, ::-1], axis=1)[:, ::-1]


def _length_bucket(n_letters: np.ndarray) -> np.ndarray:
    return np.floor(2 * np.log2(np.maximum(n_letters, 1))).astype(np.int64)


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    return (
        matrix
        / np.maximum(np.sqrt(np.vecdot(matrix, matrix)), np.float32(1e-12))[:, None]
    )
