"""Detect benchmark contamination in training documents and remove the matching spans or documents.

A word is a run of digits, ASCII letters (case-insensitive) and non-ASCII characters; everything else is a
separator. A window is an n-gram of ``window_words`` words from a benchmark item, or the whole item if it is
shorter. A document word counts as a hit if it falls inside an occurrence of a window.

The windows are broadcast as a hash table and probed at every word position of every document. Hash matches
are verified against the window text. Only the matches and one row per document are shuffled.
The module uses built-in Spark expressions only, so no Python runs on the executors.
"""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.tables import get_columns, column, join_by_content, text_hash
from starloom.operators.skew import salted_join
from starloom.sources.scratch import materialize

WINDOW_WORDS = 13
MIN_HIT_PERCENT = 5
MAX_BROADCAST_BYTES = 256 * 2**20

_SEPARATORS = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"
_BYTES_PER_ENTRY = 96


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    min_hit_percent: float = MIN_HIT_PERCENT,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Report each document's overlap with ``benchmark`` (``item_id``, ``text``), one row per document.

    Returns ``doc_id``, ``text_hash``, ``n_words``, ``n_hit``, the sorted matching ``item_ids``, the ``spans`` of hit
    words (0-based, end exclusive) and ``contaminated``, which is true if there is at least one hit and at least
    ``min_hit_percent`` of the words are hits. Falls back to a shuffle join if the windows exceed
    ``max_broadcast_bytes``.

    Null and empty texts have no words in either input, and long texts are never truncated. Duplicate documents
    produce duplicate rows, while duplicate benchmark items count once. An item with a null id produces hits but
    is omitted from ``item_ids``. An empty benchmark produces no hits. Other columns are ignored.
    """
    texts = docs.select(
        column(id_column).alias("doc_id"), column(text_column).alias("text")
    )
    tokenized_docs = texts.select(
        "doc_id",
        text_hash(F.col("text")).alias("text_hash"),
        _words("text").alias("words"),
    )
    windows = materialize(_build_benchmark_windows(benchmark, window_words))
    estimated_bytes, window_lengths = windows.agg(
        F.sum(F.octet_length("window") + _BYTES_PER_ENTRY), F.collect_set("length")
    ).first()
    hits = (
        _find_hits_broadcast(tokenized_docs, windows)
        if (estimated_bytes or 0) <= max_broadcast_bytes
        else _find_hits_shuffle(tokenized_docs, windows, window_lengths)
    )

    hits_by_doc = hits.groupBy("doc_id", "text_hash", "n_words").agg(
        F.count_if(F.col("start") == 0).alias("copies"),
        F.collect_set(F.when(F.col("start") > 0, F.struct("start", "length"))).alias(
            "hits"
        ),
        F.sort_array(F.collect_set("item_id")).alias("item_ids"),
    )
    hit_positions = F.transform(
        "hits",
        lambda hit: F.sequence(hit["start"] - 1, hit["start"] + hit["length"] - 2),
    )
    n_hit = F.size("hit_words").cast("long")
    return (
        hits_by_doc.withColumn(
            "hit_words", F.sort_array(F.array_distinct(F.flatten(hit_positions)))
        )
        .select(
            "doc_id",
            "text_hash",
            "n_words",
            n_hit.alias("n_hit"),
            "item_ids",
            _consecutive_ranges(F.col("hit_words")).alias("spans"),
            ((n_hit > 0) & (100 * n_hit >= min_hit_percent * F.col("n_words"))).alias(
                "contaminated"
            ),
            "copies",
        )
        .transform(_repeat_rows, "copies")
    )


def drop_contaminated(
    docs: DataFrame,
    report: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Drop documents flagged as contaminated in a ``find_contamination`` report, leaving the rest unchanged."""
    contaminated = (
        report.filter("contaminated").select("doc_id", "text_hash").distinct()
    )
    return join_by_content(docs, contaminated, "left_anti", id_column, text_column)


def remove_hit_spans(
    docs: DataFrame,
    report: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return every document with the hit spans from a ``find_contamination`` report removed.

    Each word is removed along with its trailing separators. All other characters and columns are preserved.
    """
    text = column(text_column)
    keyed_docs = docs.select(
        column(id_column).alias("doc_id"),
        text_hash(text).alias("text_hash"),
        F.struct(*get_columns(docs)).alias("document"),
    )
    spans = materialize(
        report.filter("n_hit > 0").select("doc_id", "text_hash", "spans").distinct()
    )
    joined = salted_join(
        keyed_docs, spans, ["doc_id", "text_hash"], "left", match_nulls=True
    )

    original_text = F.col("document")[text_column]
    has_hits = F.col("spans").isNotNull()
    words_with_separators = F.regexp_extract_all(
        original_text, F.lit(f"[^{_SEPARATORS}]+[{_SEPARATORS}]*"), 0
    )
    hit_positions = F.flatten(
        F.transform("spans", lambda span: F.sequence(span["start"], span["end"] - 1))
    )
    remaining_positions = F.array_except(
        F.sequence(F.lit(0), F.size("pieces") - 1), hit_positions
    )
    cleaned_text = F.concat(
        F.regexp_extract(original_text, f"^[{_SEPARATORS}]*", 0),
        F.array_join(
            F.transform(
                remaining_positions, lambda position: F.col("pieces")[position]
            ),
            "",
        ),
    )
    output_columns = {name: F.col("document")[name] for name in docs.columns}
    output_columns[text_column] = F.when(has_hits, cleaned_text).otherwise(
        original_text
    )
    return joined.withColumn("pieces", F.when(has_hits, words_with_separators)).select(
        *(expr.alias(name) for name, expr in output_columns.items())
    )


def _words(text_column: str) -> Column:
    lowercased = F.translate(
        F.coalesce(text_column, F.lit("")),
        string.ascii_uppercase,
        string.ascii_lowercase,
    )
    return F.regexp_extract_all(lowercased, F.lit(f"[^{_SEPARATORS}]+"), 0)


def _build_benchmark_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Return each item's distinct windows as ``item_id``, ``first_word``, ``length``, ``hash`` and ``window``."""
    items = benchmark.select("item_id", _words("text").alias("words")).filter(
        "size(words) > 0"
    )
    window_starts = items.withColumn(
        "length", F.least(F.size("words"), F.lit(window_words))
    ).withColumn("start", F.expr("explode(sequence(1, size(words) - length + 1))"))
    return window_starts.selectExpr(
        "item_id",
        "xxhash64(words[start - 1]) AS first_word",
        "length",
        "xxhash64(slice(words, start, length)) AS hash",
        "array_join(slice(words, start, length), ' ') AS window",
    ).distinct()


def _find_hits_broadcast(tokenized_docs: DataFrame, windows: DataFrame) -> DataFrame:
    """Find window matches using broadcast joins.

    Returns each match's 1-based ``start`` and ``length``, plus a sentinel row with ``start`` 0 per document.
    Joining on the first word limits the window lengths hashed at each position, which keeps short items cheap.
    """
    first_word_lengths = windows.select("first_word", "length").distinct()
    window_lookup = windows.select("hash", "window", "item_id")
    positions = tokenized_docs.withColumn(
        "start", F.expr("explode(sequence(0, size(words)))")
    )
    first_word_matches = F.expr(
        "first_word = if(start > 0, xxhash64(get(words, start - 1)), NULL)"
    )
    candidate_sql = "slice(words, greatest(start, 1), length)"
    return (
        positions.join(F.broadcast(first_word_lengths), first_word_matches, "left")
        .join(
            F.broadcast(window_lookup),
            F.expr(f"hash = xxhash64({candidate_sql})"),
            "left",
        )
        .filter(
            f"start = 0 OR (hash IS NOT NULL AND window = array_join({candidate_sql}, ' '))"
        )
        .selectExpr(
            "doc_id",
            "text_hash",
            "bigint(size(words)) AS n_words",
            "start",
            "length",
            "item_id",
        )
    )


def _find_hits_shuffle(
    tokenized_docs: DataFrame, windows: DataFrame, window_lengths: list[int]
) -> DataFrame:
    """Shuffle join fallback for ``_find_hits_broadcast`` when the windows are too large to broadcast."""
    doc_columns = ["doc_id", "text_hash", "bigint(size(words)) AS n_words"]
    candidates = (
        tokenized_docs.withColumn("length", F.explode(F.lit(sorted(window_lengths))))
        .filter("size(words) >= length")
        .withColumn("start", F.expr("explode(sequence(1, size(words) - length + 1))"))
        .selectExpr(
            *doc_columns,
            "start",
            "length",
            "array_join(slice(words, start, length), ' ') AS window",
        )
    )
    hits = salted_join(
        candidates, windows.select("window", "item_id"), ["window"]
    ).drop("window")
    return hits.unionByName(
        tokenized_docs.selectExpr(*doc_columns, "0 AS start"), allowMissingColumns=True
    )


def _consecutive_ranges(numbers: Column) -> Column:
    """Collapse a sorted array of distinct integers into half-open (``start``, ``end``) ranges of consecutive values."""
    starts = F.filter(
        numbers, lambda number, i: ~F.get(numbers, i - 1).eqNullSafe(number - 1)
    )
    ends = F.filter(
        numbers, lambda number, i: ~F.get(numbers, i + 1).eqNullSafe(number + 1)
    )
    return F.zip_with(
        starts,
        ends,
        lambda start, end: F.struct(start.alias("start"), (end + 1).alias("end")),
    )


def _repeat_rows(df: DataFrame, count: str) -> DataFrame:
    """Repeat each row by the value in its ``count`` column, exploding in two stages to keep arrays small."""
    chunk_size = 2**16
    return (
        df.withColumn(
            "_done", F.expr(f"explode(sequence(0L, {count} - 1, {chunk_size}L))")
        )
        .withColumn(
            "_done",
            F.expr(
                f"explode(sequence(_done, least(_done + {chunk_size}, {count}) - 1))"
            ),
        )
        .drop("_done", count)
    )
