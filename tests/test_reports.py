"""Test reports against hand-computed results on a small synthetic retail dataset."""

from datetime import date, datetime

import pytest

from starloom import schemas
from starloom.cli import get_named_queries
from tests.helpers import to_multiset, write_snapshot

SAMPLE_TABLES = {
    # Customer 3 is a duplicate account of customer 1, with the same customer number.
    schemas.CUSTOMERS: [
        (1, "K1", " Ada", "Lee", "M", "F", date(2020, 1, 1)),
        (2, "K2", "Bo", "Ng", None, None, date(2020, 1, 1)),
        (3, "k1", "", "Lee-Roy", "?", None, date(2023, 1, 1)),
    ],
    schemas.DEMOGRAPHICS: [("NASK2", date(1900, 1, 1), "Male")],
    schemas.LOCATIONS: [("K-1", "DE")],
    schemas.PRODUCTS: [
        (10, "CA-TE-T", "Tent", 60, "M", datetime(2020, 1, 1), None),
        (11, "CA-ST-S", "Stove", 5, "M", datetime(2020, 1, 2), None),
        (12, "CA-ST-L", "Lamp", 5, "M", datetime(2020, 1, 3), None),
        (13, "ZZ-ZZ-N", "Net", 5, "M", datetime(2020, 1, 4), None),
    ],
    schemas.CATEGORIES: [
        ("CA_TE", "Camp", "Tents", "No"),
        ("CA_ST", "Camp", "Stoves", "No"),
    ],
    schemas.SALES: [
        ("A", "T", 1, 20230102, 20230103, 20230110, 300, 3, 100),
        ("a ", "L", 1, 20230102, 20230112, 20230110, None, 4, 10),
        ("B", "S", 1, 20231227, 20231230, 0, 99, 1, 20),
        ("C", "t ", 1, 20240101, 20240103, 20240110, 440, 4, 110),
        ("D", "S", 1, 20240103, 20240102, 20240110, 100, 5, None),
        ("E", "X", 9, 20240129, 20240129, 20240210, 10, 1, 10),
        ("F", "S", 3, 0, None, 20240210, 30, 1, 30),
        (None, "T", 2, 20250105, 20250105, 20250110, 60, 1, -70),
    ],
}

EXPECTED = {
    "report_customers": [
        (1, 1, "Ada", "Lee", "Germany", 4, 17, 900, date(2023, 1, 2), date(2024, 1, 3)),
        (2, 2, "Bo", "Ng", None, 0, 1, 70, date(2025, 1, 5), date(2025, 1, 5)),
        (3, 3, "", "Lee-Roy", "Germany", 1, 1, 30, None, None),
        (None, None, None, None, None, 1, 1, 10, date(2024, 1, 29), date(2024, 1, 29)),
    ],
    "report_sales_monthly": [
        (date(2023, 1, 1), 1, 1, 7, 340),
        (date(2023, 12, 1), 1, 1, 1, 20),
        (date(2024, 1, 1), 3, 1, 10, 550),
        (date(2025, 1, 1), 0, 1, 1, 70),
        (None, 1, 1, 1, 30),
    ],
    "daily_sales_trend": [
        (date(2023, 1, 2), 2, 340, 340, 340, 340, None),
        (date(2023, 12, 27), 1, 20, 20, 20, 360, None),
        (date(2024, 1, 1), 1, 440, 460, 460, 440, 340),
        (date(2024, 1, 3), 1, 100, 540, 560, 540, None),
        (date(2024, 1, 29), 1, 10, 10, 110, 550, None),
        (date(2025, 1, 5), 1, 70, 70, 70, 70, None),
    ],
    "shipping_lead_times": [
        ("Germany", 2023, 3, 14 / 3, 3, 10, 10, 1),
        ("Germany", 2024, 1, 2.0, 2, 2, 2, 0),
        (None, 2024, 1, 0.0, 0, 0, 0, 0),
        (None, 2025, 1, 0.0, 0, 0, 0, 0),
    ],
    "repeat_purchase_gaps": [
        (1, 4, 359, 5, 359, 122.0),
        (2, 1, None, None, None, None),
    ],
    "category_rollup": [
        (0, None, None, None, 6, 1010, None),
        (1, "Camp", None, None, 5, 1000, 1000 / 1010),
        (1, None, None, None, 1, 10, 10 / 1010),
        (2, "Camp", "Tents", None, 2, 810, 0.81),
        (2, "Camp", "Stoves", None, 4, 190, 0.19),
        (2, None, None, None, 1, 10, 1.0),
        (3, "Camp", "Tents", 1, 2, 810, 1.0),
        (3, "Camp", "Stoves", 2, 3, 150, 150 / 190),
        (3, "Camp", "Stoves", 3, 1, 40, 40 / 190),
        (3, None, None, None, 1, 10, 1.0),
    ],
    "product_abc": [
        ("T", 810, 1, 810 / 1010, "A"),
        ("S", 150, 2, 960 / 1010, "B"),
        ("L", 40, 3, 1000 / 1010, "C"),
        ("X", 10, 4, 1.0, "C"),
    ],
    "product_year_over_year": [
        ("T", 2023, 300, None, None, 270.0),
        ("T", 2024, 440, 300, 140 / 300, 270.0),
        ("T", 2025, 70, 440, -370 / 440, 270.0),
        ("S", 2023, 20, None, None, 60.0),
        ("S", 2024, 100, 20, 4.0, 60.0),
        ("L", 2023, 40, None, None, 40.0),
        ("X", 2024, 10, None, None, 10.0),
    ],
    "top_products_per_category": [
        (2023, "Camp", 1, 1, "T", "Tent", 3, 300),
        (2023, "Camp", 2, 3, "L", "Lamp", 4, 40),
        (2023, "Camp", 3, 2, "S", "Stove", 1, 20),
        (2024, "Camp", 1, 1, "T", "Tent", 4, 440),
        (2024, "Camp", 2, 2, "S", "Stove", 5, 100),
        (2025, "Camp", 1, 1, "T", "Tent", 1, 70),
    ],
    "dormant_products": [
        (3, "L", "Lamp", "Camp", date(2020, 1, 3), date(2023, 1, 2), 730),
        (4, "N", "Net", None, date(2020, 1, 4), None, None),
    ],
    "sales_repair_audit": [
        *[
            ("sls_ord_num", "kept", 6),
            ("sls_ord_num", "changed", 1),
            ("sls_ord_num", "still_null", 1),
        ],
        *[("sls_order_dt", "kept", 7), ("sls_order_dt", "nulled", 1)],
        *[("sls_ship_dt", "kept", 7), ("sls_ship_dt", "still_null", 1)],
        *[("sls_due_dt", "kept", 7), ("sls_due_dt", "nulled", 1)],
        *[
            ("sls_sales", "kept", 5),
            ("sls_sales", "changed", 2),
            ("sls_sales", "filled", 1),
        ],
        *[
            ("sls_price", "kept", 6),
            ("sls_price", "changed", 1),
            ("sls_price", "filled", 1),
        ],
    ],
    "revenue_bridge": [
        (date(2024, 1, 1), 550, 340, 100, 40, 110, -40, 0),
        (date(2025, 1, 1), 70, 550, -330, -40, 0, -110, 0),
    ],
    "customer_master": [
        (1, 2, "Ada", "Lee-Roy", "Germany", "Married", "Female", None, 5, 930),
        (2, 1, "Bo", "Ng", None, None, "Male", None, 0, 70),
    ],
}


@pytest.fixture(scope="module")
def shop(tmp_path_factory):
    return write_snapshot(tmp_path_factory.mktemp("shop"), SAMPLE_TABLES)


@pytest.mark.parametrize("name", EXPECTED)
def test_report_matches_hand_computed_results(spark, shop, name):
    assert to_multiset(get_named_queries()[name](spark, shop)) == to_multiset(
        EXPECTED[name]
    )


def test_rollup_counts_distinct_orders_with_null_and_duplicate_keys(
    spark, tmp_path, both_ways
):
    # The stove has two product rows, the net has no category, X is an unknown product, and two categories share a subcategory name.
    products = [
        *SAMPLE_TABLES[schemas.PRODUCTS],
        (11, "HO-ST-S", "Stove", 5, "M", datetime(2020, 1, 5), None),
    ]
    categories = [*SAMPLE_TABLES[schemas.CATEGORIES], ("HO_ST", "Home", "Stoves", "No")]
    products_by_order = {
        "A": "TLT",
        "a ": "S",
        "B": "NX",
        "C": "S",
        "": "T",
        " ": "T",
        "D": [None],
        None: "TNX",
    }
    sales = [
        (order, product, None, 0, 0, 0, 1, 1, 1)
        for order, purchased in products_by_order.items()
        for product in purchased
    ]
    tables = {
        schemas.PRODUCTS: products,
        schemas.CATEGORIES: categories,
        schemas.SALES: sales,
    }
    rollup_df = get_named_queries()["category_rollup"](
        spark, write_snapshot(tmp_path, tables)
    )
    assert to_multiset(rollup_df.drop("share_of_parent")) == to_multiset(
        [
            (0, None, None, None, 5, 15),
            (1, "Camp", None, None, 3, 8),
            (1, "Home", None, None, 2, 2),
            (1, None, None, None, 2, 5),
            (2, "Camp", "Tents", None, 2, 5),
            (2, "Camp", "Stoves", None, 2, 3),
            (2, "Home", "Stoves", None, 2, 2),
            (2, None, None, None, 2, 5),
            (3, "Camp", "Tents", 1, 2, 5),
            (3, "Camp", "Stoves", 2, 2, 2),
            (3, "Camp", "Stoves", 3, 1, 1),
            (3, None, None, 4, 1, 2),
            (3, "Home", "Stoves", 5, 2, 2),
            (3, None, None, None, 2, 3),
        ]
    )


def test_monthly_report_handles_null_and_duplicate_keys(spark, tmp_path, both_ways):
    # Customer 2 has two locations and thus two surrogate keys, customer 9 is unknown, and the stove has two product rows.
    locations = [("K-2", "DE"), ("K-2", "US")]
    products = [
        *SAMPLE_TABLES[schemas.PRODUCTS],
        (11, "HO-ST-S", "Stove", 5, "M", datetime(2020, 1, 5), None),
    ]
    january_lines = [
        ("A", "T", 1),
        ("A", "T", 1),
        ("a ", "T", 1),
        ("B", "S", 2),
        ("", None, 9),
    ]
    lines_by_date = {
        20240105: january_lines,
        20240201: [("A", "T", 1)],
        0: [(None, None, None)] * 3,
    }
    sales = [
        (*line, order_date, 0, 0, 5, 1, 5)
        for order_date, lines in lines_by_date.items()
        for line in lines
    ]
    tables = {
        **SAMPLE_TABLES,
        schemas.LOCATIONS: locations,
        schemas.PRODUCTS: products,
        schemas.SALES: sales,
    }
    report_df = get_named_queries()["report_sales_monthly"](
        spark, write_snapshot(tmp_path, tables)
    )
    assert to_multiset(report_df) == to_multiset(
        [
            (date(2024, 1, 1), 3, 3, 8, 40),
            (date(2024, 2, 1), 1, 1, 1, 5),
            (None, 0, 0, 3, 15),
        ]
    )
