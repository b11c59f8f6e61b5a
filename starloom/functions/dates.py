"""Date expressions. None of them raises on invalid input, even in ANSI mode."""

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

# Maximum number of days in each month, indexed by month number.
_MAX_DAYS_IN_MONTH = (0, 31, 29, 31, 30, 31, 30, 31, 31, 30, 31, 30, 31)


def parse_int_date(column: str) -> Column:
    """Parse an eight-digit yyyyMMdd integer as a date, returning null if it is invalid.

    Uses arithmetic to avoid string parsing and an exception per invalid value on the largest table.
    """
    year = f"`{column}` div 10000"
    month = f"`{column}` div 100 % 100"
    day = f"`{column}` % 100"
    max_day = f"coalesce(get(array{_MAX_DAYS_IN_MONTH}, {month}), 0)"
    leap_day_check = (
        f"`{column}` % 10000 != 229 OR dayofyear(make_date({year}, 3, 1)) = 61"
    )
    return F.expr(f"""CASE WHEN `{column}` >= 10000000 AND `{column}` <= 99999999
                  AND {day} >= 1 AND {day} <= {max_day} AND ({leap_day_check})
                 THEN make_date({year}, {month}, {day})
            END""")


def is_impossible_int_date(column: str) -> Column:
    """Check whether an integer has eight characters, including any sign, but is not a valid yyyyMMdd date."""
    return (F.length(F.col(column).cast("string")) == 8) & F.isnull(
        parse_int_date(column)
    )


def nullify_future_date(column: str, today: date) -> Column:
    """Replace dates after ``today`` with null."""
    return F.when(F.col(column) <= day_literal(today), F.col(column))


def is_out_of_order(*pairs: tuple[str, str]) -> Column:
    """Check whether any (earlier, later) column pair is out of order. Pairs containing a null are ignored."""
    any_reversed = " OR ".join(f"`{earlier}` > `{later}`" for earlier, later in pairs)
    return F.expr(f"({any_reversed}) IS TRUE")


def age_in_years(column: str, today: date) -> Column:
    """Compute the age in whole years as of ``today`` from the birth date in ``column``."""
    is_before_birthday = (
        F.month(column) * 100 + F.day(column) > today.month * 100 + today.day
    )
    return today.year - F.year(column) - is_before_birthday.cast("int")


def day_literal(day: date) -> Column:
    """Return a DATE literal that is independent of time zone settings."""
    return F.expr(f"DATE '{day.isoformat()}'")


def timestamp_literal(timestamp: datetime) -> Column:
    """Return a TIMESTAMP_NTZ literal that is independent of time zone settings."""
    return F.expr(
        f"TIMESTAMP_NTZ '{timestamp.replace(tzinfo=None).isoformat(sep=' ')}'"
    )
