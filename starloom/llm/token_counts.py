"""Count tokens per document without encoding whole documents.

A tokenizer first splits a text into pre-tokens and never merges across their boundaries. Each distinct
pre-token in the corpus is therefore tokenized once, and its token count is joined to the per-document
pre-token frequencies and summed. Token ids are never stored or shuffled.

Texts are split on whitespace only. Normalisation, special tokens and further splitting are left to the
``tokenizers`` library, so the counts match the library's exactly for any script.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from starloom.llm.batches import Annotator, annotate
from starloom.llm.tables import read_vocabulary_file
from starloom.llm.terms import (
    MAX_BROADCAST_BYTES,
    Splitter,
    count_terms,
    sum_over_terms,
)
from starloom.llm.words import Words, to_string_array, is_space, utf8_bytes
from starloom.sources.scratch import materialize

# The tokenizers library uses about a kilobyte of working memory per pre-token.
_SLICE_BYTES = 2**17

_PROBE_TEXT = " It's a  probe,\tof 12 words:\n\nstraße 東京 . \r\nThe end \n"


def count_tokens(
    docs: DataFrame,
    tokenizer_file: str,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
    text_column: str = "text",
) -> DataFrame:
    """Add ``n_tokens``, counted with a ``tokenizers`` JSON file, and drop the text column.

    No BOS, EOS or padding tokens are added, and nothing is truncated. A special token's string
    inside a text counts as that token. The tokenizer must drop whitespace or, like byte-level BPE, attach
    it to the following token; otherwise ``ValueError`` is raised.

    Null and empty texts have 0 tokens. All rows are kept, including duplicates and rows with nulls. An existing
    ``n_tokens`` column is replaced, and all other columns pass through.
    """
    tokenizer_json = read_vocabulary_file(docs.sparkSession, tokenizer_file)
    split = _select_splitter(_load_tokenizer(tokenizer_json))

    def make_token_counter() -> Annotator:
        tokenizer = _load_tokenizer(tokenizer_json)
        return lambda terms: {
            "n_tokens": _count_tokens_per_text(tokenizer, terms.to_pylist())
        }

    term_counts = count_terms(docs, text_column, split).select("term", "count")
    vocabulary = materialize(
        annotate(term_counts, "term", "n_tokens long", make_token_counter, _SLICE_BYTES)
    )
    return sum_over_terms(
        docs, text_column, split, vocabulary, ["n_tokens"], max_broadcast_bytes
    )


def _load_tokenizer(tokenizer_json: bytes) -> Tokenizer:
    tokenizer = Tokenizer.from_buffer(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _count_tokens_per_text(tokenizer: Tokenizer, texts: list[str]) -> list[int]:
    # Encode one text at a time to keep the task single-threaded; a batch call would start a thread per core.
    return [len(tokenizer.encode(text, add_special_tokens=False)) for text in texts]


def _select_splitter(tokenizer: Tokenizer) -> Splitter:
    for split in (_split_without_spaces, _split_with_leading_spaces):
        terms, _ = split(pa.array([_PROBE_TEXT]))
        ids_per_term = [
            tokenizer.encode(term, add_special_tokens=False).ids
            for term in terms.to_pylist()
        ]
        if (
            sum(ids_per_term, [])
            == tokenizer.encode(_PROBE_TEXT, add_special_tokens=False).ids
        ):
            return split
    raise ValueError(
        "This tokenizer merges across white space, so its pre-tokens cannot be counted apart."
    )


def _split_without_spaces(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    words = Words.split(texts)
    return words.strings(), words.offsets


def _split_with_leading_spaces(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split where whitespace follows a visible ASCII character; any other character could itself be whitespace."""
    data, text_offsets = utf8_bytes(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_space(data[1:]) & (data[:-1] > 32) & (data[:-1] < 127)
    is_boundary[text_offsets] = True
    term_offsets = np.flatnonzero(is_boundary)
    return to_string_array(data, term_offsets), np.searchsorted(
        term_offsets, text_offsets
    )
