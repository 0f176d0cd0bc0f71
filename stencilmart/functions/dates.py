"""Date window expressions as SQL strings, cheap to combine and independent of the session time zone."""

from __future__ import annotations

from datetime import date, datetime


def days_before(base_date: date, days: int = 0) -> str:
    """Return a constant SQL expression for the date ``days`` days before ``base_date``."""
    return f"date_sub(DATE '{base_date}', {days:d})"


def in_lookback(column: str, run_date: date, days: int) -> str:
    """Return a SQL predicate for the ``days`` days before ``run_date``, excluding that date.

    The window is half-open, so it also works for timestamp columns.
    """
    return f"(`{column}` >= {days_before(run_date, days)} AND `{column}` < {days_before(run_date)})"


def loaded_between(
    since: datetime = datetime.min, until: datetime = datetime.max
) -> str:
    """Return a SQL predicate for log rows loaded into the warehouse in ``[since, until)``."""
    return f"(loaded_at >= TIMESTAMP_NTZ '{since}' AND loaded_at < TIMESTAMP_NTZ '{until}')"
