"""Tests for the column functions, using hand-computed expected values."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from starloom.functions import dates, measures, text
from starloom.plans.silver import COUNTRY_ALIASES, CRM_GENDERS, ERP_GENDERS

INT_MIN, INT_MAX = -(2**31), 2**31 - 1


@pytest.fixture
def outcomes(spark):
    """Provide a function that evaluates an expression on inputs in column ``x`` and returns ``{input: result}``."""

    def evaluate(expression, inputs, data_type="string"):
        df = spark.createDataFrame([(value,) for value in inputs], f"x {data_type}")
        return dict(df.select("x", expression).collect())

    return evaluate


def test_normalize_key_uppercases_and_trims_only_trailing_spaces(outcomes):
    cases = {"ab  ": "AB", " ab": " AB", "ab\t": "AB\t", "жé": "ЖÉ", None: None}
    assert outcomes(text.normalize_key("x"), cases) == cases


def test_decode_codes_defaults_unmapped_values_to_unknown(outcomes):
    crm_cases = {
        " f": "Female",
        "M": "Male",
        "Female": "n/a",
        "F\t": "n/a",
        "": "n/a",
        None: "n/a",
    }
    erp_cases = {" male ": "Male", "F": "Female", " ": "n/a"}
    assert outcomes(text.decode_codes("x", CRM_GENDERS), crm_cases) == crm_cases
    assert outcomes(text.decode_codes("x", ERP_GENDERS), erp_cases) == erp_cases


def test_standardize_aliases_keeps_unmapped_values(outcomes):
    cases = {
        "de": "Germany",
        "USA ": "United States",
        " ": "n/a",
        None: "n/a",
        " perú": "perú",
    }
    assert outcomes(text.standardize_aliases("x", COUNTRY_ALIASES), cases) == cases


def test_strip_prefix_removes_one_prefix_without_trimming(outcomes):
    cases = {
        "NASK1": "K1",
        "nask1 ": "k1 ",
        "NASNAS1": "NAS1",
        " NAS1": " NAS1",
        "NAS": "",
        None: None,
    }
    assert outcomes(text.strip_prefix("x", "NAS"), cases) == cases


def test_strip_separators_removes_all_occurrences(outcomes):
    cases = {"K-00-1": "K001", "-": "", "k–1 ": "k–1 "}
    assert outcomes(text.strip_separators("x", "-"), cases) == cases


def test_composite_key_is_split_by_position(outcomes):
    cases = {
        "XA-07-PN-42": ["XA-07", "PN-42"],
        "XA-07": ["XA-07", ""],
        "X": ["X", ""],
        None: [None, None],
    }
    assert outcomes(F.array(*text.split_composite_key("x", 5)), cases) == cases


def test_coalesce_known_returns_first_known_value(spark):
    cases = [
        ("Male", "Female", "Male"),
        ("n/a", "Female", "Female"),
        ("n/a", None, "n/a"),
    ]
    df = spark.createDataFrame(cases, "crm string, erp string, expected string")
    assert all(
        actual == expected
        for actual, expected in df.select(
            text.coalesce_known("crm", "erp"), "expected"
        ).collect()
    )


def test_parse_int_date_accepts_only_valid_calendar_dates(outcomes):
    def get_expected_date(number):
        try:
            return date(number // 10000, number // 100 % 100, number % 100)
        except ValueError:
            return None

    years = (1000, 1582, 1900, 2000, 2023, 2024, 9999)
    int_dates = [
        year * 10000 + month_day for year in years for month_day in [*range(1400), 9999]
    ]
    cases = {number: get_expected_date(number) for number in int_dates}
    cases |= dict.fromkeys(
        [None, 0, -1, -20240101, 2024013, 9991231, 120240101, INT_MIN, INT_MAX]
    )
    assert outcomes(dates.parse_int_date("x"), cases, "int") == cases


def test_is_impossible_int_date_flags_only_invalid_eight_character_values(outcomes):
    cases = {
        20230229: True,
        -1234567: True,
        20240229: False,
        0: False,
        -20240101: False,
        None: None,
    }
    assert outcomes(dates.is_impossible_int_date("x"), cases, "int") == cases


def test_nullify_future_date_keeps_dates_through_load_date(outcomes):
    today = date(2025, 1, 1)
    cases = {today: today, date(2025, 1, 2): None, date(1910, 1, 1): date(1910, 1, 1)}
    assert outcomes(dates.nullify_future_date("x", today), cases, "date") == cases


def test_age_increments_on_birthday(outcomes):
    cases = {
        date(1985, 2, 28): 40,
        date(1985, 3, 1): 39,
        date(2004, 2, 29): 20,
        None: None,
    }
    assert outcomes(dates.age_in_years("x", date(2025, 2, 28)), cases, "date") == cases


def test_amount_and_price_repairs_use_raw_values(spark):
    cases = {
        (20, 2, 10): (20, 10),
        (None, 2, 10): (20, 10),
        (25, 2, 10): (20, 10),
        (7, 2, None): (7, 3),
        (20, 2, -10): (20, 10),
        (30, 2, -10): (20, 15),
        (50, 2, 0): (0, 25),
        (None, 2, -10): (20, None),
        (-7, 2, None): (None, -3),
        (20, 0, None): (20, None),
        (20, 0, 10): (0, 10),
        (20, None, 10): (20, 10),
        (1, INT_MIN, INT_MIN): (-(2**62), 0),
        (INT_MIN, -1, None): (None, 2**31),
    }
    columns = ("amount", "quantity", "price")
    df = spark.createDataFrame(list(cases), "amount int, quantity int, price int")
    repaired_df = df.select(
        *columns, measures.repair_amount(*columns), measures.repair_price(*columns)
    )
    assert {row[:3]: row[3:] for row in repaired_df.collect()} == cases
    assert df.filter(~measures.has_invalid_measures(*columns)).collect() == [
        (20, 2, 10)
    ]
