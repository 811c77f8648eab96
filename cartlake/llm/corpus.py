"""Conventions shared by the operators: word splitting, null text handling and document ids.

A corpus is a DataFrame with an integer ``doc_id``, a ``text`` and any other columns. Null text is
treated as empty. Operators that return documents pass the other columns through, and a result
column replaces an input column of the same name.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    min_by,
    regexp_count,
    struct,
    to_json,
    xxhash64,
)

# Words are separated by ASCII whitespace only.
WHITESPACE = " \t\n\x0b\x0c\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty() -> Column:
    return coalesce(col("text").cast("string"), lit(""))


def text_bytes() -> Column:
    return text_or_empty().cast("binary")


def word_count() -> Column:
    return regexp_count(text_or_empty(), lit(WORD_PATTERN)).cast("long")


def deduplicate_by_id(rows: DataFrame, key: str = "doc_id") -> DataFrame:
    """Drop rows with a null id and deduplicate by id, keeping the row whose JSON sorts first.

    Ids are normally unique, so the id column is checked first to avoid shuffling full rows.
    """
    non_null_df = rows.withColumn(key, col(key).cast("long")).filter(
        col(key).isNotNull()
    )
    if non_null_df.groupBy(key).count().filter("count > 1").isEmpty():
        return non_null_df
    packed_df = non_null_df.select(key, struct("*").alias("row"))
    return (
        packed_df.groupBy(key)
        .agg(min_by("row", to_json("row")).alias("row"))
        .select("row.*")
    )


def join_annotations(
    docs: DataFrame, annotations_df: DataFrame, how: str = "left"
) -> DataFrame:
    """Pack each document into a ``document`` struct and join a few small annotation rows per ``doc_id``.

    The struct prevents column name collisions with the annotations. A shuffle hash join with the
    annotations as the build side streams the texts, so they are neither sorted nor spilled.
    """
    packed_df = docs.select("doc_id", struct("*").alias("document"))
    return packed_df.join(annotations_df.hint("shuffle_hash"), "doc_id", how)


def unpack_document(rows: DataFrame, /, **results: Column) -> DataFrame:
    """Flatten the ``document`` struct, adding or replacing the columns given in ``results``."""
    field_names = rows.schema["document"].dataType.names
    columns = {
        name.lower() if name.lower() in results else name: col("document")[name]
        for name in field_names
    }
    return rows.select(
        *(column.alias(name) for name, column in (columns | results).items())
    )


def bounded_sample(rows: DataFrame, key: str, max_rows: int, seed: int) -> DataFrame:
    """Sample at most ``max_rows`` rows by a hash of their unique ``key``, independent of partitioning.

    A prefilter keeps about twice that many rows, so the final task's input is bounded too.
    """
    key_hash = xxhash64(key, lit(seed))
    fraction = (2 * max_rows + 100) / max(rows.count(), 1)
    return (
        rows.filter(key_hash / 2.0**64 + 0.5 <= fraction)
        .orderBy(key_hash, key)
        .limit(max_rows)
    )
