"""Date helpers for the holdout period: the recent months excluded from training and used for evaluation."""

from datetime import date

HOLDOUT_MONTHS = 6


def month_start(day: date, month_offset: int = 0) -> date:
    """Return the first day of the month ``month_offset`` months from ``day``. The offset may be negative."""
    year, month = divmod(day.year * 12 + day.month - 1 + month_offset, 12)
    return date(year, month + 1, 1)


def holdout_start(today: date) -> date:
    """Return the first day of the last ``HOLDOUT_MONTHS`` complete months."""
    return month_start(today, -HOLDOUT_MONTHS)
