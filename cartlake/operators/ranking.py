"""Global row numbers, running totals, ntiles and medians without a single-partition window.

Each operator range-partitions, sorts and materializes its input, which makes every row's partition
and position stable. The global row number is that position plus the row counts of all preceding
partitions, which requires only one count per shuffle partition.
"""

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    avg,
    col,
    expr,
    inline,
    lit,
    struct,
)

from cartlake.operators.joins import lookup
from cartlake.sources.scratch import materialize
from cartlake.tables import COMPRESSION

SortOrder = Sequence[Column | str]

# The lower 33 bits of monotonically_increasing_id() hold the row index within a partition.
_POSITION_MASK = (1 << 33) - 1
_TOTAL_TYPE = "decimal(36,2)"


def _sorted_ranges(df: DataFrame, order_by: SortOrder) -> DataFrame:
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    position_sql = (
        f"(monotonically_increasing_id() & {_POSITION_MASK}) + 1 AS _position"
    )
    numbered_df = sorted_df.selectExpr(
        "*", "spark_partition_id() AS _range", position_sql
    )
    return materialize(numbered_df, "ranges", compression=COMPRESSION)


def _range_prefix_sums(ranges_df: DataFrame, *aggregates: Column) -> list[list]:
    """Return each aggregate's exclusive prefix sums over the range partitions, followed by its grand total."""
    totals_by_range = {
        row[0]: row[1:]
        for row in ranges_df.groupBy("_range").agg(*aggregates).collect()
    }
    ordered_totals = [
        totals_by_range.get(range_id, (0,) * len(aggregates))
        for range_id in range(max(totals_by_range, default=0) + 1)
    ]
    return [
        list(accumulate((value or 0 for value in column), initial=0))
        for column in zip(*ordered_totals)
    ]


def _value_for_range(values: Sequence, sql_type: str) -> Column:
    """Return an expression that indexes ``values`` by the row's range partition ID."""
    return expr(
        f"CAST(array({', '.join(map(str, values))}) AS array<{sql_type}>)[_range]"
    )


def with_row_numbers(df: DataFrame, order_by: SortOrder) -> tuple[DataFrame, int]:
    """Add a consecutive, 1-based row number as ``place``, and return the result with its row count.

    ``order_by`` must be unique per row, because tied rows cannot be split across range partitions.
    """
    ranges_df = _sorted_ranges(df, order_by)
    (row_offsets,) = _range_prefix_sums(ranges_df, F.count("*"))
    numbered_df = ranges_df.withColumn(
        "place", _value_for_range(row_offsets, "bigint") + col("_position")
    )
    return numbered_df.drop("_range", "_position"), row_offsets[-1]


def with_group_row_numbers(
    df: DataFrame, group_by: Sequence[str], order_by: SortOrder
) -> DataFrame:
    """Add the row number within each group as ``place``, plus ``group_size``. Grouping columns must be non-null.

    Equivalent to ``row_number``, but scales to any group size because a group can span partitions.
    """
    numbered_df, _ = with_row_numbers(df, [*group_by, *order_by])
    group_stats_df = numbered_df.groupBy(*group_by).agg(
        F.min("place").alias("_start"), F.count("*").alias("group_size")
    )
    joined_df = lookup(numbered_df, group_stats_df, group_by, "inner")
    return joined_df.withColumn("place", expr("place - _start + 1")).drop("_start")


def with_running_total(
    df: DataFrame, order_by: SortOrder, amount_col: str
) -> DataFrame:
    """Add the row number as ``place``, plus the ``running_total`` and ``grand_total`` of ``amount_col``."""
    ranges_df = _sorted_ranges(df, order_by)
    row_offsets, amount_offsets = _range_prefix_sums(
        ranges_df, F.count("*"), F.sum(amount_col)
    )
    running_window = (
        Window.partitionBy("_range")
        .orderBy("_position")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    local_running_total = F.sum(amount_col).over(running_window).cast(_TOTAL_TYPE)
    return ranges_df.withColumns(
        {
            "place": _value_for_range(row_offsets, "bigint") + col("_position"),
            "running_total": _value_for_range(amount_offsets, _TOTAL_TYPE)
            + local_running_total,
            "grand_total": lit(amount_offsets[-1]).cast(_TOTAL_TYPE),
        }
    ).drop("_range", "_position")


def tile_ends(row_count: int, tiles: int) -> list[int]:
    """Return the last row number of every tile but the final one. Sizes differ by at most one, larger first."""
    tile_size, remainder = divmod(row_count, tiles)
    ends = (tile * tile_size + min(tile, remainder) for tile in range(1, tiles))
    return [end for end in ends if end < row_count]


def _last_rows_of_tiles(
    df: DataFrame, measures: Sequence[Column], tie_break: str, tiles: int
) -> list[Row]:
    """Return the ``value`` and ``tie`` at each tile boundary of each ``measure``.

    Cumulative counts per value locate the boundary values, so only rows with those values need to be
    sorted by the tiebreaker.
    """
    measure_structs = [
        struct(lit(i).alias("measure"), value.alias("value"))
        for i, value in enumerate(measures)
    ]
    unpivoted_df = df.select(
        inline(array(*measure_structs)), col(tie_break).alias("tie")
    )
    row_count = df.count()
    ends = [
        i * row_count + end
        for i in range(len(measures))
        for end in tile_ends(row_count, tiles)
    ]
    if not ends:
        return []
    cumulative_df = with_running_total(
        unpivoted_df.groupBy("measure", "value").count(), ["measure", "value"], "count"
    )
    offsets_df = cumulative_df.selectExpr(
        "bigint(running_total) - count AS before", "count", "measure", "value"
    )
    boundary_values = offsets_df.filter(
        " OR ".join(f"{end} - before BETWEEN 1 AND count" for end in ends)
    ).collect()
    is_boundary_value, row_numbers, selected_count = lit(False), [], 0
    for offset, count, measure, value in sorted(boundary_values):
        is_boundary_value |= (col("measure") == measure) & (col("value") == value)
        row_numbers += [
            selected_count + end - offset
            for end in ends
            if offset < end <= offset + count
        ]
        selected_count += count
    numbered_df, _ = with_row_numbers(
        unpivoted_df.filter(is_boundary_value),
        ["measure", "value", asc_nulls_last("tie")],
    )
    return numbered_df.filter(col("place").isin(row_numbers)).collect()


def with_tiles(
    df: DataFrame, measures: Mapping[str, Column], tie_break: str, tiles: int
) -> DataFrame:
    """Add an exact, ascending ``NTILE`` column per measure, breaking ties by the unique ``tie_break`` (nulls last).

    Measures must be numeric and non-null. They are sorted only to find the tile boundaries; each row
    is then compared with those boundaries, which avoids a join. ``df`` is scanned several times and
    should be materialized.
    """
    boundaries = _last_rows_of_tiles(df, list(measures.values()), tie_break, tiles)
    tie_col = col(tie_break)

    def exceeds_boundary(value: Column, boundary: Row) -> Column:
        tie_sorts_after = (
            lit(False)
            if boundary.tie is None
            else tie_col.isNull() | (tie_col > boundary.tie)
        )
        return (
            (value > boundary.value) | ((value == boundary.value) & tie_sorts_after)
        ).cast("int")

    return df.withColumns(
        {
            name: sum(
                (
                    exceeds_boundary(value, boundary)
                    for boundary in boundaries
                    if boundary.measure == i
                ),
                lit(1),
            )
            for i, (name, value) in enumerate(measures.items())
        }
    )


def exact_medians(
    df: DataFrame, keys: Sequence[str], value_col: str, tie_break: str
) -> DataFrame:
    """Return the exact ``median`` and ``value_count`` per key. ``value_col`` must be non-null.

    Spark's built-in exact median collects a group's values in a single task. Here a large group can
    span many partitions, and its one or two middle rows are selected by row number.
    """
    numbered_df, _ = with_row_numbers(
        df.select(*keys, value_col, tie_break), [*keys, value_col, tie_break]
    )
    group_stats_df = numbered_df.groupBy(*keys).agg(
        F.min("place").alias("start"), F.count("*").alias("value_count")
    )
    midpoints_df = group_stats_df.selectExpr(
        "value_count",
        "explode(array(start + (value_count - 1) div 2, start + value_count div 2)) AS place",
    )
    return (
        numbered_df.join(midpoints_df, "place")
        .groupBy(*keys, "value_count")
        .agg(avg(value_col).alias("median"))
    )
