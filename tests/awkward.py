"""Small synthetic test tables in which nearly every row is an edge case.

Values are sampled from short lists so that nulls, ties, duplicates and near-duplicates are common.
"""

import random
from datetime import date, datetime

from starloom import schemas

_ID_VALUES = [
    None,
    -1,
    0,
    1,
    2,
    3,
    4,
    5,
    6,
    7,
    8,
    9,
    10,
    11,
    2**40,
    -(2**63),
    2**63 - 1,
]
_CUSTOMER_NUMBERS = [
    None,
    "",
    " ",
    "K1",
    "k1 ",
    " K1",
    "K2",
    "K3",
    "k4",
    "K5",
    "K6",
    "K7",
]
_NAMES = [
    None,
    "",
    " ",
    "Ann",
    " ann ",
    "Anne",
    "Änn",
    "An",
    "\tAnn",
    "Ann ",
    "Ann😀",
    "n/a",
]
_DATES = [
    None,
    date(1900, 1, 1),
    date(2024, 2, 29),
    date(2024, 12, 31),
    date(2025, 1, 1),
    date(2025, 1, 2),
]
_BIRTHDATES = [
    *_DATES,
    date(1923, 12, 31),
    date(1924, 1, 1),
    date(1985, 1, 1),
    date(1985, 1, 2),
]
_PRODUCT_KEYS = [
    *(
        None,
        "",
        "AA",
        "AA-BB",
        "AA-BB-",
        "AA-BB-P1",
        "aa-bb-p1 ",
        "AA-BB_P1",
        "CC-DD-P1",
    ),
    *("CC-DD-P2", " CC-DD-P2", "CC-DD- P2", "ZZ-ZZ-P-3", "EE-FF-P4", "EE-FF-Ж5"),
]
_SALES_PRODUCT_KEYS = [
    None,
    "",
    " ",
    "P1",
    "p1 ",
    " P1",
    "P2",
    " P2",
    "P-3",
    "P4",
    "ж5",
    "GONE",
]
_TIMESTAMPS = [
    None,
    datetime(1000, 1, 1),
    datetime(2023, 1, 1),
    datetime(2024, 2, 29),
    datetime(2024, 2, 29, 23, 59, 59),
    datetime(2024, 3, 31, 2, 30),
    datetime(9999, 12, 31),
]
_INT_DATES = [
    *(
        None,
        0,
        -1,
        -1234567,
        2024011,
        100000101,
        20230229,
        20241301,
        20240100,
        20240431,
        2**31 - 1,
    ),
    *(
        10000101,
        15821010,
        19000101,
        99991231,
        20220115,
        20230101,
        20230302,
        20230630,
        20231231,
    ),
    *(20240101, 20240229, 20240301, 20240630, 20240701, 20241231, 20250101, 20250102),
]
_ORDER_NUMBERS = [
    None,
    "",
    " ",
    "S1",
    "s1",
    " S1 ",
    *(f"S{number}" for number in range(2, 30)),
]
_EXTRACT_DAYS = [date(2025, 1, 1), date(2025, 1, 2), date(2025, 1, 8), date(2025, 1, 9)]

_COLUMN_VALUES = {
    schemas.CUSTOMERS: [
        _ID_VALUES,
        _CUSTOMER_NUMBERS,
        _NAMES,
        [None, "Lee", "Lee", "lee ", "Lea"],
        [None, "S", " m ", "Single", ""],
        [None, "F", "m ", "Female", "x"],
        _DATES,
    ],
    schemas.PRODUCTS: [
        _ID_VALUES,
        _PRODUCT_KEYS,
        _NAMES,
        [None, 0, -5, 7, 1000],
        [None, "M ", "r", "S", " T", "Road", ""],
        _TIMESTAMPS,
        _TIMESTAMPS,
    ],
    schemas.SALES: [
        _ORDER_NUMBERS,
        _SALES_PRODUCT_KEYS,
        [*_ID_VALUES, 77, 78],
        _INT_DATES,
        _INT_DATES,
        _INT_DATES,
        [None, 0, -7, 7, 20, 50, 2**31 - 1, -(2**31)],
        [None, 0, -1, 1, 2, 2, 1000],
        [None, 0, -10, 1, 2, 10, 10, 50, 51, 2**31 - 1, -(2**31)],
    ],
    schemas.DEMOGRAPHICS: [
        [*_CUSTOMER_NUMBERS, "NAS", "NASK1", "nask2 ", "NASNASK3", " NASK3"],
        _BIRTHDATES,
        [None, " ", "f", "Male ", "FEMALE", "?"],
    ],
    schemas.LOCATIONS: [
        [*_CUSTOMER_NUMBERS, "-", "K-1", "-k-2 "],
        [None, " ", "de", " US", "usa ", "Peru", "peru", "Perú"],
    ],
    schemas.CATEGORIES: [
        [None, " ", "AA", "AA_BB", " aa_bb ", "CC_DD", "EE_FF"],
        [None, " ", "Tents", " Tents", "tents"],
        [None, "Dome ", "Tunnel"],
        [None, "Yes", " No"],
    ],
}

_ROW_COUNTS = {
    schemas.CUSTOMERS: 30,
    schemas.PRODUCTS: 50,
    schemas.SALES: 400,
    schemas.DEMOGRAPHICS: 25,
    schemas.LOCATIONS: 15,
    schemas.CATEGORIES: 9,
}

_FEED_TO_TABLE = {
    schemas.CUSTOMER_FEED: schemas.CUSTOMERS,
    schemas.PRODUCT_FEED: schemas.PRODUCTS,
    schemas.SALES_FEED: schemas.SALES,
}


def generate_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    """Generate rows for every raw table and feed, including exact duplicates and an all-null row in each."""
    rng = random.Random(seed)

    def generate_rows(table: str, row_count: int) -> list[tuple]:
        rows = [tuple(map(rng.choice, _COLUMN_VALUES[table])) for _ in range(row_count)]
        return [*rows, *rows[:3], *rows[:1] * 3, (None,) * len(_COLUMN_VALUES[table])]

    tables = {
        table: generate_rows(table, row_count)
        for table, row_count in _ROW_COUNTS.items()
    }
    for feed, table in _FEED_TO_TABLE.items():
        rows = generate_rows(table, 20) + tables[table][:4]
        tables[feed] = [(*row, rng.choice(_EXTRACT_DAYS)) for row in rows]
    tables[schemas.CUSTOMER_FEED].append(
        (77, "K77", "Late", "Comer", "S", "F", None, _EXTRACT_DAYS[1])
    )
    return tables
