"""Calendar columns derived from an order date."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DATE_FORMAT = "yyyy-MM-dd"


def parse_date_strict(c: str | Column, fmt: str = DATE_FORMAT) -> Column:
    """Parse date text; any non-null text that does not parse fails the job.

    ``try_to_date`` plus ``raise_error`` makes the failure explicit whatever the
    session's ANSI setting is.
    """
    col = F.col(c) if isinstance(c, str) else c
    parsed = F.try_to_date(col, fmt)
    return F.when(col.isNotNull() & parsed.isNull(),
                  F.raise_error(F.concat(F.lit(f"order_date is not a {fmt} date: "), col))
                  ).otherwise(parsed)


def real_date_text(c: str) -> Column:
    """Date text written ``yyyy-MM-dd`` that names a real day; null for any other text."""
    written = F.col(c).rlike(r"^\d{4}-\d{2}-\d{2}$")
    return F.when(written & F.try_to_date(F.when(written, F.col(c)), DATE_FORMAT).isNotNull(), F.col(c))


def calendar_columns(d: Column) -> dict[str, Column]:
    """Calendar year and month, English month and weekday names, Q1-Q4 quarter,
    ISO week number and a Saturday/Sunday flag."""
    return {
        "year": F.year(d),
        "month": F.month(d),
        "month_name": F.date_format(d, "MMMM"),
        "quarter": F.concat(F.lit("Q"), F.quarter(d).cast("string")),
        "week": F.weekofyear(d),
        "day_of_week": F.date_format(d, "EEEE"),
        # dayofweek numbers Sunday 1 to Saturday 7.
        "is_weekend": F.dayofweek(d).isin(1, 7),
    }


def utc_date(ts: Column, wall_clock_utc: bool = True) -> Column:
    """Calendar date of an arrival timestamp in UTC.

    Extract timestamps are stored as UTC wall-clock values without a zone, so
    their date needs no shifting.  For zoned timestamps the session zone is
    undone first, so the result never depends on the session time zone.
    """
    if wall_clock_utc:
        return F.to_date(ts)
    return F.to_date(F.to_utc_timestamp(ts, F.current_timezone()))
