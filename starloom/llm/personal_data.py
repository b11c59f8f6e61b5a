"""Detect and redact personally identifiable information (PII).

For each PII type, a regular expression finds non-overlapping candidate spans from left to right. A validator,
such as the Luhn or mod-97 checksum, accepts or rejects each span; rejected spans are not rescanned. Context
words then raise or lower the score. Email addresses, IPv4 addresses, card numbers of 16 to 19 digits and
international phone numbers are always reported. Other types must score at least ``min_score``.
"""

import ipaddress
import re
import string
from collections.abc import Callable, Iterator
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from starloom.llm.batches import annotate, rename_columns_by_position, iter_text_slices

MIN_SCORE = 0.5
CONTEXT_CHARS = 40
CONTEXT_BONUS = 0.35
CONTEXT_PENALTY = 0.25

_SPANS_SCHEMA = (
    "pii_spans array<struct<kind: string, start: int, end: int, score: double>>"
)
_LOCAL_PART_CHARS = string.ascii_letters + string.digits + "._%+-"
_EMAIL_DOMAIN_PATTERN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_WORD_PATTERN = re.compile(r"[^\W\d_]+")

# Matches never span lines, and only lines containing a digit or "@" are scanned.
_PREFILTER_PATTERN = re.compile(r"[0-9@]")

# Words indicating that the following number is a non-personal identifier.
_NEGATIVE_CONTEXT_WORDS = frozenset(
    "build checksum commit invoice isbn order release serial sku tracking version".split()
)


class Span(NamedTuple):
    """A detected PII span. Offsets are zero-based code point indices, and ``end`` is exclusive."""

    kind: str
    start: int
    end: int
    score: float


class Recognizer(NamedTuple):
    """Matching, validation and scoring rules for one PII type."""

    kind: str
    propose: Callable[[str], Iterator[tuple[int, int]]]
    confirm: Callable[[str], bool]
    score: float
    context_words: str
    always_reported: bool = False


def find_pii(
    docs: DataFrame, min_score: float = MIN_SCORE, text_column: str = "text"
) -> DataFrame:
    """Add ``pii_spans``: (``kind``, ``start``, ``end``, ``score``), in ``RECOGNIZERS`` order and then by start.

    Spans of different types may overlap. Null and empty texts have no spans, and long texts are scanned in
    full, in linear time. All rows are preserved, including duplicates. An existing ``pii_spans`` column is
    overwritten, and all other columns pass through. Does not shuffle.
    """

    def scan_batch(texts: pa.Array) -> dict:
        return {
            "pii_spans": [find_spans(text, min_score) for text in texts.to_pylist()]
        }

    return annotate(docs, text_column, _SPANS_SCHEMA, lambda: scan_batch)


def redact_pii(
    docs: DataFrame,
    min_score: float = MIN_SCORE,
    text_column: str = "text",
    length_column: str | None = None,
) -> DataFrame:
    """Replace the spans detected by ``find_pii`` with placeholders such as ``<EMAIL>``.

    Overlapping spans are merged into one placeholder named after the earliest span, or the longest on a tie.
    If given, ``length_column`` is updated with the new character count of each modified text. Nulls, texts
    without PII and all other columns are unchanged.
    """
    text_idx = docs.columns.index(text_column)
    length_idx = docs.columns.index(length_column or text_column)

    def redact_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, _ in iter_text_slices(batches, text_idx):
            columns, texts = batch.columns, batch.column(text_idx)
            redacted = pa.array(
                [text and _redact_text(text, min_score) for text in texts.to_pylist()],
                texts.type,
            )
            columns[text_idx] = redacted
            if length_column:
                changed = pc.not_equal(redacted, texts).fill_null(False)
                lengths = columns[length_idx]
                columns[length_idx] = pc.if_else(
                    changed, pc.utf8_length(redacted).cast(lengths.type), lengths
                )
            yield pa.record_batch(columns, schema=batch.schema)

    renamed = rename_columns_by_position(docs)
    return renamed.mapInArrow(redact_batches, renamed.schema).toDF(*docs.columns)


def find_spans(text: str, min_score: float = MIN_SCORE) -> list[Span]:
    """Return the PII spans in a single text."""
    lines = list(_iter_candidate_lines(text))
    spans = []
    for recognizer in RECOGNIZERS if lines else ():
        for offset, line in lines:
            for start, end in recognizer.propose(line):
                if recognizer.confirm(line[start:end]):
                    score = _score_in_context(
                        recognizer, text, offset + start, offset + end
                    )
                    if recognizer.always_reported or score >= min_score:
                        spans.append(
                            Span(recognizer.kind, offset + start, offset + end, score)
                        )
    return spans


def passes_luhn(digits: str) -> bool:
    """Return whether a payment card number ends in a valid Luhn check digit."""
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def passes_mod_97(iban: str) -> bool:
    """Return whether an IBAN has valid mod-97 check digits (its third and fourth characters)."""
    return int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97 == 1


def _iter_candidate_lines(text: str) -> Iterator[tuple[int, str]]:
    end = 0
    while match := _PREFILTER_PATTERN.search(text, end):
        start = text.rfind("\n", 0, match.start()) + 1
        end = text.find("\n", match.end())
        end = len(text) if end < 0 else end
        yield start, text[start:end]


def _score_in_context(recognizer: Recognizer, text: str, start: int, end: int) -> float:
    words_before = _WORD_PATTERN.findall(
        text[max(start - CONTEXT_CHARS, 0) : start].lower()
    )
    words_after = _WORD_PATTERN.findall(text[end : end + CONTEXT_CHARS].lower())
    boosted = not {*words_before, *words_after}.isdisjoint(
        recognizer.context_words.split()
    )
    penalized = not _NEGATIVE_CONTEXT_WORDS.isdisjoint(words_before[-2:])
    return round(
        min(
            max(
                recognizer.score
                + CONTEXT_BONUS * boosted
                - CONTEXT_PENALTY * penalized,
                0.0,
            ),
            1.0,
        ),
        2,
    )


def _redact_text(text: str, min_score: float) -> str:
    parts, cursor = [], 0
    for span in sorted(
        find_spans(text, min_score), key=lambda span: (span.start, -span.end)
    ):
        if span.start >= cursor:
            parts += [text[cursor : span.start], f"<{span.kind.upper()}>"]
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]])


def _matches(pattern: str) -> Callable[[str], Iterator[tuple[int, int]]]:
    compiled = re.compile(pattern, re.ASCII)
    return lambda line: (match.span() for match in compiled.finditer(line))


def _find_email_addresses(line: str) -> Iterator[tuple[int, int]]:
    """Yield email spans by matching the domain first, then scanning backward for the local part.

    Trying every start position would take quadratic time on long words.
    """
    min_start = 0
    for domain in _EMAIL_DOMAIN_PATTERN.finditer(line):
        start = min_start + len(
            line[min_start : domain.start()].rstrip(_LOCAL_PART_CHARS)
        )
        if start < domain.start():
            yield start, domain.end()
            min_start = domain.end()
        else:
            min_start = domain.start() + 1


def _find_ibans(line: str) -> Iterator[tuple[int, int]]:
    """Yield candidate IBAN spans, trimming trailing groups from matches that fail validation.

    A word following a space-separated IBAN can be mistaken for another group.
    """
    for match in re.finditer(
        r"\b[A-Z]{2}\d\d(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b", line, re.ASCII
    ):
        candidate = match[0]
        while " " in candidate and not _is_iban(candidate):
            candidate = candidate.rpartition(" ")[0]
        yield match.start(), match.start() + len(candidate)


def _extract_digits(value: str) -> str:
    return re.sub(r"[^0-9]", "", value)


def _make_digit_count_validator(
    min_digits: int, max_digits: int
) -> Callable[[str], bool]:
    return lambda value: min_digits <= len(_extract_digits(value)) <= max_digits


def _make_card_validator(min_digits: int, max_digits: int) -> Callable[[str], bool]:
    return lambda value: min_digits <= len(
        digits := _extract_digits(value)
    ) <= max_digits and passes_luhn(digits)


def _is_ipv4(value: str) -> bool:
    octets = (octet.lstrip("0") or "0" for octet in value.split("."))
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def _is_ipv6(value: str) -> bool:
    try:
        ipaddress.IPv6Address(value)
    except ValueError:
        return False
    # Matches with fewer than three groups are more likely to be slices or scoped names in source code.
    return len(re.findall(r"[0-9A-Fa-f]+", value)) >= 3


def _is_iban(value: str) -> bool:
    compact = value.replace(" ", "")
    return 15 <= len(compact) <= 34 and passes_mod_97(compact)


def _is_social_security_number(value: str) -> bool:
    area, group, serial = value.split("-")
    return (
        area not in ("000", "666")
        and area < "900"
        and group != "00"
        and serial != "0000"
    )


def _looks_random(value: str) -> bool:
    return len(set(value)) >= 10 and len(re.findall(r"[0-9]+", value)) >= 3


_find_digit_groups = _matches(r"\d+(?:[ -]\d+)*")

RECOGNIZERS = (
    Recognizer(
        "email",
        _find_email_addresses,
        bool,
        0.85,
        "contact correo courriel email mail mailto",
        True,
    ),
    Recognizer(
        "ip",
        _matches(r"(?<!\d)\d+(?:\.\d+){3}"),
        _is_ipv4,
        0.6,
        "address client host ip login server",
        True,
    ),
    Recognizer(
        "card",
        _find_digit_groups,
        _make_card_validator(16, 19),
        0.7,
        "card carte credit karte tarjeta visa",
        True,
    ),
    Recognizer(
        "phone",
        _matches(r"\+\d[ ().\d-]+\d"),
        _make_digit_count_validator(8, 15),
        0.65,
        "call fax mobile phone tel telefon",
        True,
    ),
    Recognizer(
        "iban",
        _find_ibans,
        _is_iban,
        0.8,
        "account bank compte cuenta iban konto transfer",
    ),
    Recognizer(
        "ipv6",
        _matches(r"(?<![\w:])[0-9A-Fa-f]{0,4}(?::[0-9A-Fa-f]{0,4}){2,7}(?![\w:])"),
        _is_ipv6,
        0.6,
        "address client host ip ipv login server",
    ),
    Recognizer(
        "short_card",
        _find_digit_groups,
        _make_card_validator(13, 15),
        0.3,
        "amex card credit diners visa",
    ),
    Recognizer(
        "local_phone",
        _matches(
            r"(?<![\w+.-])(?<!\d )(?:\(\d{2,5}\) ?|\d{2,5}[ ./-])\d{2,4}(?:[ .-]?\d{2,4}){1,3}(?![\w-])"
        ),
        _make_digit_count_validator(9, 12),
        0.3,
        "call cell fax mobile phone tel telefon telephone teléfono téléphone",
    ),
    Recognizer(
        "ssn",
        _matches(r"(?<![\w-])\d{3}-\d\d-\d{4}(?![\w-])"),
        _is_social_security_number,
        0.4,
        "security social ssn",
    ),
    Recognizer(
        "secret",
        _matches(r"(?<![\w+/-])[\w+/-]{20,}={0,2}"),
        _looks_random,
        0.3,
        "apikey authorization bearer credential key passwd password secret token",
    ),
)

ALWAYS_REPORTED = tuple(
    recognizer.kind for recognizer in RECOGNIZERS if recognizer.always_reported
)
