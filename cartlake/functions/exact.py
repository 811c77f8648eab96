"""Exact decimal arithmetic, so that results do not depend on summation order."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, try_divide, when
from pyspark.sql.types import DecimalType


def rounded_ratio(total: Column, count: Column, scale: int) -> Column:
    """Return ``total / count`` rounded half away from zero, or null if ``count`` is 0.

    ``total`` must have at most two decimal places.
    """
    return F.round(try_divide(total.cast("decimal(24,2)"), count), scale)


def rounded_mean(column: str, scale: int) -> Column:
    """Aggregate integers or monetary amounts to their exact mean, rounded half away from zero."""
    return rounded_ratio(F.sum(column), F.count(column), scale)


def rounded_double_mean(column: str, scale: int) -> Column:
    """Aggregate doubles to a rounded mean that does not depend on summation order.

    Means of low-precision values often fall exactly on a rounding tie, where floating-point error would
    decide the result. Only groups with a value that overflows the decimal type use a floating-point mean.
    """
    decimal_value = col(column).try_cast("decimal(24,15)")
    mean = F.round(
        try_divide(F.sum(decimal_value), F.count(decimal_value)), scale
    ).cast("double")
    return when(F.count(decimal_value) == F.count(column), mean).otherwise(
        F.round(avg(column), scale)
    )


def share(part: Column, total: Column) -> Column:
    """Return ``part / total`` as an unrounded double, or null if ``total`` is 0."""
    return try_divide(part.cast("double"), total.cast("double"))


def cast_decimals_to_double(df: DataFrame) -> DataFrame:
    """Cast all decimal columns to double. Use as the last step of a report, after all aggregation."""
    decimal_columns = [
        field.name for field in df.schema if isinstance(field.dataType, DecimalType)
    ]
    return df.withColumns({name: col(name).cast("double") for name in decimal_columns})
