"""A skew-tolerant many-to-one join, and helpers that reduce its shuffle volume."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr

from cartlake.frames import union_all

# Bloom filter size in 64-bit words (4 MB in total).
BLOOM_FILTER_WORDS = 1 << 19

# Number of consecutive row ids colocated in the same shuffle partition.
NEIGHBOURS = 16


def lookup(
    df: DataFrame, lookup_df: DataFrame, on: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df``, whose keys may be skewed, to ``lookup_df``, which has few rows per key.

    There is no broadcast hint: Spark broadcasts a side if file or shuffle statistics show it is small.
    Otherwise adaptive query execution splits skewed partitions across tasks, but only if both sides
    come directly from a shuffle and the next step does not rely on the join's partitioning. Grouping by
    the same key before or after the join would silently disable this. Adding one bit of the key's hash
    to the join keys forces dedicated shuffles, so skewed partitions can always be split.

    If neither side can be skewed, a plain ``join`` is cheaper because it reuses existing partitioning.
    """
    keys = [on] if isinstance(on, str) else list(on)
    key_hash = f"xxhash64({', '.join(keys)}) & 1 AS _key_hash"
    joined = df.selectExpr("*", key_hash).join(
        lookup_df.selectExpr("*", key_hash), ["_key_hash", *keys], how
    )
    return joined.drop("_key_hash")


def flag_by_keys(
    df: DataFrame, other_df: DataFrame, keys: Sequence[str], flag_column: str
) -> DataFrame:
    """Add ``flag_column``, true if the row's key may occur in ``other_df``, without shuffling ``df``.

    Rows with the same key get the same flag. Only a Bloom filter of bounded size is broadcast: false
    positives increase beyond a few million keys, but there are no false negatives.
    """
    key_hash = f"xxhash64({', '.join(f'string({key})' for key in keys)}) AS _hash"
    bitmask = " | ".join(
        f"shiftleft(1L, int(shiftright(_hash, {shift}) & 63))" for shift in (32, 40, 48)
    )
    bit_exprs = (f"_hash & {BLOOM_FILTER_WORDS - 1} AS _word", f"{bitmask} AS _bits")
    bloom = (
        other_df.selectExpr(key_hash)
        .selectExpr(*bit_exprs)
        .groupBy("_word")
        .agg(expr("bit_or(_bits) AS _set"))
    )
    probed = (
        df.selectExpr("*", key_hash)
        .selectExpr("*", *bit_exprs)
        .join(broadcast(bloom), "_word", "left")
    )
    return probed.selectExpr(
        *df.columns, f"(coalesce(_set, 0) & _bits) = _bits AS {flag_column}"
    )


def split_by_keys(
    df: DataFrame, other_df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose key may occur in ``other_df`` and rows whose key definitely does not.

    Only the first group needs to be shuffled for a join. Rows with the same key are in the same group.
    """
    flagged = flag_by_keys(df, other_df, keys, "_may_match")
    return flagged.filter("_may_match").drop("_may_match"), flagged.filter(
        "NOT _may_match"
    ).drop("_may_match")


def join_lookup_results(
    df: DataFrame, row_id: str, lookup_results: Sequence[DataFrame]
) -> DataFrame:
    """Join a wide ``df`` to several narrow lookup results, each with at most one row per ``row_id``.

    Chained lookups shuffle the full row once per lookup. Running each on just the id and one column,
    then joining the results here, shuffles it only once. The id must be an integer. Consecutive ids are
    colocated so that shared values, such as the order fields of several items, compress in the shuffle.
    """
    results = union_all(lookup_results)
    block_id = expr(f"coalesce({row_id} div {NEIGHBOURS}, 0)")
    value_columns = [name for name in results.columns if name != row_id]
    non_null = results.dropna(how="all", subset=value_columns).repartition(block_id)
    keyed = non_null.select(
        block_id.alias("_run"), col(row_id).alias("_found_for"), *value_columns
    )
    merged = keyed.groupBy("_run", "_found_for").agg(
        *(F.max(name).alias(name) for name in value_columns)
    )
    # Compare by subtraction so the id does not become an equi-join key, which would break the colocation.
    join_condition = (block_id == col("_run")) & expr(f"{row_id} - _found_for = 0")
    return df.join(merged, join_condition, "left").drop("_run", "_found_for")
