"""Test PII detection and redaction. All addresses, numbers and keys are synthetic or published examples."""

import re
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starloom.llm.personal_data import ALWAYS_REPORTED, find_pii, find_spans, redact_pii
from tests.helpers import to_multiset
from tests.llm.helpers import (
    create_df,
    make_edge_case_documents,
    add_conflicting_columns,
)

CARD_NUMBER = "4111 1111 1111 1111"
FRAGMENTS = [
    *"a@.-+ (\n1é😀٣",
    "b.c",
    "x@y.zz",
    "10.0.0.",
    "255",
    "256",
    "007",
    CARD_NUMBER,
    "+49 30 ",
    "1234567",
]


def extract_digits(value):
    return [int(digit) for digit in re.findall("[0-9]", value)]


def is_luhn_valid(digits):
    return (
        sum(
            n if i % 2 == 0 else 2 * n - 9 * (n > 4)
            for i, n in enumerate(reversed(digits))
        )
        % 10
        == 0
    )


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda value: 16 <= len(extract_digits(value)) <= 19
        and is_luhn_valid(extract_digits(value)),
    ),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 8 <= len(extract_digits(value)) <= 15,
    ),
}


def find_matches(text):
    return [(span.kind, text[span.start : span.end]) for span in find_spans(text)]


@settings(max_examples=1500, deadline=None, database=None, derandomize=True)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join))
def test_find_spans_matches_reference_regexes(text):
    expected = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    assert [
        span[:3]
        for span in find_spans(text, min_score=2)
        if span.kind in ALWAYS_REPORTED
    ] == expected


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        (
            "pay DE89 3704 0044 0532 0130 00 now",
            [("iban", "DE89 3704 0044 0532 0130 00")],
        ),
        ("BE68 5390 0754 7034 ASAP", [("iban", "BE68 5390 0754 7034")]),
        ("pay DE88370400440532013000 now", []),
        ("4111 1111 1111 1112", []),
        ("Amex 378282246310005", [("short_card", "378282246310005")]),
        ("just 378282246310005", []),
        ("SSN: 219-09-9999", [("ssn", "219-09-9999")]),
        ("SSN: 666-09-9999", []),
        ("part 219-09-9999", []),
        ("call (202) 555-0143", [("local_phone", "(202) 555-0143")]),
        ("call +1 (202) 555-0143", [("phone", "+1 (202) 555-0143")]),
        (
            "from 2001:db8::8a2e:370:7334 at 10:30:15 a[1::2]",
            [("ipv6", "2001:db8::8a2e:370:7334")],
        ),
        (
            'token = "0a1b2c3d4e5f60718293a4b5"',
            [("secret", "0a1b2c3d4e5f60718293a4b5")],
        ),
        ("the key commit 0a1b2c3d4e5f60718293a4b5", []),
    ],
)
def test_matches_are_validated_by_checksum_and_context(text, expected):
    assert find_matches(text) == expected


def test_context_adjusts_score_of_always_reported_pii_type():
    assert [
        find_spans(f"{word} 10.0.0.1")[0].score for word in ("server", "the", "version")
    ] == [0.95, 0.6, 0.35]


@pytest.mark.parametrize("unit", ["a", "1", "1.", "@a", "+1 ", "AB12", "a:", "1-"])
def test_long_repetitive_input_is_scanned_in_linear_time(unit):
    start_time = time.process_time()
    find_spans(unit * 200_000 + " 1")
    assert time.process_time() - start_time < 20


def test_preserves_edge_case_rows_and_uses_code_point_offsets(spark):
    rows = [*make_edge_case_documents(), (1, "😀\né jo@example.com")]
    actual = find_pii(
        add_conflicting_columns(create_df(spark, rows), "pii_spans")
    ).collect()
    assert to_multiset(row[:2] for row in actual) == to_multiset(rows)
    assert [(row.doc_id, *span[:3]) for row in actual for span in row.pii_spans] == [
        (1, "email", 4, 18)
    ]


def test_redaction_masks_only_detected_pii(spark):
    rows = [
        (1, f"Mail jo@10.0.0.1, card {CARD_NUMBER}.", 0),
        (2, "nothing 42", 7),
        (3, None, 5),
        (4, "", None),
    ]
    docs = add_conflicting_columns(
        create_df(spark, rows, "doc_id long, text string, n_chars long"), "pii_spans"
    )
    redacted = redact_pii(docs, length_column="n_chars")
    assert redacted.columns == docs.columns
    assert to_multiset(row[:3] for row in redacted.collect()) == to_multiset(
        [(1, "Mail <EMAIL>, card <CARD>.", 26), *rows[1:]]
    )
