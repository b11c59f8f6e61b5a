"""Byte-level BPE: encode texts to token ids with tiktoken and a rank file, and decode ids back to bytes.

Neither operation shuffles. The rank file is read once and shipped to executors in the task closure.
"""

import base64
import re
from collections.abc import Iterator
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.batches import Annotator, annotate, to_list_array, sizes_to_offsets
from starloom.llm.tables import column, read_vocabulary_file

# Pre-tokenization pattern applied before BPE merges; the safe boundaries below depend on it.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

SEGMENT_CHARS = 2**15

# No SPLIT_PATTERN match spans or looks past these positions: where whitespace begins, and where
# a digit or punctuation follows a Latin letter, a kana or a Han character.
_SAFE_BOUNDARY = re.compile(
    r"(?<=\S)(?=[ \t\n\r])|(?<=[A-Za-zぁ-ゖ一-龥])(?=[!-@、。，])"
)


def encode_texts(
    docs: DataFrame,
    rank_file: str,
    with_decoded: bool = False,
    segment_chars: int = SEGMENT_CHARS,
    text_column: str = "text",
) -> DataFrame:
    """Add ``token_ids`` and, if ``with_decoded`` is set, ``decoded``: the bytes those ids decode to.

    Special token strings are treated as ordinary text. Long texts are encoded in segments of about
    ``segment_chars``, split only where the ids cannot change. Null and empty texts produce no ids. All rows
    are kept, including duplicates. Existing columns with the output names are replaced; all others pass through.
    """
    rank_data = read_vocabulary_file(docs.sparkSession, rank_file)

    def make_annotator() -> Annotator:
        codec = _Codec(rank_data)

        def encode(texts: pa.Array) -> dict:
            encoded = [codec.encode(text, segment_chars) for text in texts.to_pylist()]
            token_ids = to_list_array(
                sizes_to_offsets([len(ids) for ids in encoded]),
                np.concatenate(encoded).astype(np.int32),
            )
            decoded = [codec.decode(ids) for ids in encoded] if with_decoded else None
            return {"token_ids": token_ids, "decoded": decoded}

        return encode

    added_ddl = (
        "token_ids array<int>, decoded binary"
        if with_decoded
        else "token_ids array<int>"
    )
    return annotate(docs, text_column, added_ddl, make_annotator)


def decode_ids(
    df: DataFrame, rank_file: str, ids_column: str = "token_ids"
) -> DataFrame:
    """Add ``decoded``: the raw bytes of each row's token ids, which may contain partial UTF-8 characters.

    The result is null if the list is null or contains a null or out-of-vocabulary id.
    """
    rank_data = read_vocabulary_file(df.sparkSession, rank_file)

    @F.arrow_udf("binary")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = _Codec(rank_data)
        for id_lists in batches:
            ids, validity = (
                id_lists.values.fill_null(-1).to_numpy(),
                id_lists.is_valid().to_pylist(),
            )
            spans = zip(pairwise(id_lists.offsets.to_pylist()), validity)
            yield pa.array(
                [
                    codec.decode(ids[lo:hi]) if valid else None
                    for (lo, hi), valid in spans
                ],
                pa.binary(),
            )

    return df.withColumn("decoded", decode(column(ids_column)))


def split_at_safe_boundaries(text: str, segment_chars: int) -> Iterator[str]:
    """Split a text at the first safe boundary after every ``segment_chars`` characters."""
    start = 0
    while boundary := _SAFE_BOUNDARY.search(text, start + segment_chars):
        yield text[start : boundary.start()]
        start = boundary.start()
    yield text[start:]


class _Codec:
    # tiktoken's regex engine overflows its stack on runs much longer than this.
    _LONGEST_SEGMENT = 2**17

    def __init__(self, rank_data: bytes):
        entries = map(bytes.split, rank_data.strip().splitlines())
        self._ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
        self._encoding = self._build(SPLIT_PATTERN)
        self._unsplit_encoding = None

    def encode(self, text: str, segment_chars: int) -> np.ndarray:
        return np.concatenate(
            [
                self._encode_segment(segment)
                for segment in split_at_safe_boundaries(text, segment_chars)
            ]
        )

    def decode(self, ids: np.ndarray) -> bytes | None:
        try:
            return self._encoding.decode_bytes(ids.tolist())
        except (KeyError, OverflowError):
            return None

    def _encode_segment(self, segment: str) -> np.ndarray:
        if len(segment) <= self._LONGEST_SEGMENT:
            return self._encoding.encode_to_numpy(segment, disallowed_special=())
        self._unsplit_encoding = self._unsplit_encoding or self._build(r"(?s).+")
        ids = (
            self._unsplit_encoding.encode_ordinary(match[0])
            for match in regex.finditer(SPLIT_PATTERN, segment)
        )
        return np.fromiter(chain.from_iterable(ids), np.uint32)

    def _build(self, pattern: str) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "ranks", pat_str=pattern, mergeable_ranks=self._ranks, special_tokens={}
        )
