"""Date arithmetic on wall-clock timestamps, independent of the session's time zone and locale."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    datediff,
    dayofmonth,
    dayofweek,
    expr,
    lit,
    make_date,
    quarter,
    split,
    to_date,
    try_element_at,
    weekofyear,
    year,
)

MONTH_NAMES = "January February March April May June July August September October November December"
DAY_NAMES = "Sunday Monday Tuesday Wednesday Thursday Friday Saturday"


def _nth_word(words: str, position: Column) -> Column:
    return try_element_at(split(lit(words), " "), position)


def date_key(date_col: str) -> Column:
    """Convert a date or timestamp to an integer ``yyyyMMdd`` date key."""
    return expr(f"year({date_col}) * 10000 + month({date_col}) * 100 + day({date_col})")


def year_from_date_key(key_col: str) -> Column:
    return expr(f"CAST({key_col} div 10000 AS int)")


def month_from_date_key(key_col: str) -> Column:
    return expr(f"CAST({key_col} div 100 % 100 AS int)")


def date_from_date_key(key_col: str) -> Column:
    """Convert a ``yyyyMMdd`` date key to a date."""
    return make_date(
        year_from_date_key(key_col), month_from_date_key(key_col), col(key_col) % 100
    )


def month_name(month: Column) -> Column:
    return _nth_word(MONTH_NAMES, month)


def days_between(start_col: str, end_col: str) -> Column:
    """Return the number of calendar days from ``start_col`` to ``end_col``, ignoring the time of day."""
    return datediff(to_date(end_col), to_date(start_col))


def to_wall_clock_seconds(timestamp_col: str) -> Column:
    """Convert a timestamp to wall-clock seconds since 1970-01-01, treating every day as 86,400 seconds."""
    return expr(
        f"CAST({timestamp_col} - TIMESTAMP_NTZ '1970-01-01 00:00:00' AS bigint)"
    )


def from_wall_clock_seconds(seconds: Column) -> Column:
    return expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'") + seconds.cast("interval second")


def calendar_columns(date_col: str) -> list[Column]:
    """Build the date dimension columns. Week numbers follow ISO 8601; ``day_of_week`` is 1 for Sunday."""
    day_of_week = dayofweek(date_col)
    return [
        date_key(date_col).alias("date_key"),
        col(date_col).alias("full_date"),
        year(date_col).alias("year"),
        quarter(date_col).alias("quarter"),
        F.month(date_col).alias("month"),
        month_name(F.month(date_col)).alias("month_name"),
        weekofyear(date_col).alias("week_of_year"),
        dayofmonth(date_col).alias("day_of_month"),
        day_of_week.alias("day_of_week"),
        _nth_word(DAY_NAMES, day_of_week).alias("day_name"),
        day_of_week.isin(1, 7).alias("is_weekend"),
    ]
