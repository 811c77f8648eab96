"""Time-based train/holdout split for model evaluation."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import to_date

HOLDOUT_START = date(2025, 1, 1)


def is_before(timestamp_column: str, cutoff_date: date) -> Column:
    return to_date(timestamp_column) < cutoff_date
