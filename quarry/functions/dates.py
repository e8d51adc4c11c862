"""Date and calendar column builders."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Meteorological seasons by month number.
WINTER_MONTHS = (12, 1, 2)
SPRING_MONTHS = (3, 4, 5)
SUMMER_MONTHS = (6, 7, 8)


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def parse_date(col: Column | str, fmt: str = "yyyy-MM-dd") -> Column:
    """Parse text to a date; text that does not fit ``fmt`` becomes NULL."""
    return F.try_to_date(_c(col), fmt)


def season(date_col: Column | str) -> Column:
    """Dec-Feb Winter, Mar-May Spring, Jun-Aug Summer, otherwise (NULL too) Fall."""
    m = F.month(_c(date_col))
    return (F.when(m.isin(*WINTER_MONTHS), "Winter")
            .when(m.isin(*SPRING_MONTHS), "Spring")
            .when(m.isin(*SUMMER_MONTHS), "Summer")
            .otherwise("Fall"))


def is_weekend(date_col: Column | str) -> Column:
    """True on Saturday and Sunday (day of week 7 or 1); NULL for a NULL date."""
    return F.dayofweek(_c(date_col)).isin(1, 7)


def calendar_features(date_col: Column | str, prefix: str = "") -> dict[str, Column]:
    """Year, month, quarter, day of week (1 = Sunday), weekend flag and season."""
    d = _c(date_col)
    return {
        f"{prefix}year": F.year(d),
        f"{prefix}month": F.month(d),
        f"{prefix}quarter": F.quarter(d),
        "day_of_week": F.dayofweek(d),
        "is_weekend": is_weekend(d),
        "season": season(d),
    }


def as_date(value: dt.date | dt.datetime | str) -> Column:
    """A literal date column."""
    if isinstance(value, dt.datetime):
        value = value.date()
    if isinstance(value, str):
        value = dt.date.fromisoformat(value)
    return F.lit(value).cast("date")


def as_timestamp(value: dt.datetime | str | None) -> Column:
    """A literal timestamp column; ``None`` means the query's current time."""
    if value is None:
        return F.current_timestamp()
    if isinstance(value, dt.datetime):
        value = value.isoformat(sep=" ")
    # Parsed in the session time zone, like a SQL timestamp literal.
    return F.lit(value).cast("timestamp")


def epoch_millis_to_timestamp(col: Column | str) -> Column:
    """Epoch milliseconds (bigint) to a timestamp."""
    return F.timestamp_millis(_c(col))


def timestamp_to_epoch_millis(col: Column | str) -> Column:
    """Timestamp to epoch milliseconds, truncating sub-millisecond digits."""
    return F.floor(F.unix_micros(_c(col).cast("timestamp")) / F.lit(1000))
