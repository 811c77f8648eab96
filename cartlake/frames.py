"""Helpers for constructing DataFrames."""

from collections.abc import Iterable, Sequence
from functools import cache, reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# A StructType or a DDL string such as "order_id string, price decimal(12,2)".
Schema = str | StructType

_parse_ddl = cache(StructType.fromDDL)


def as_struct(schema: Schema) -> StructType:
    return _parse_ddl(schema) if isinstance(schema, str) else schema


def create_report_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: Schema
) -> DataFrame:
    """Create a small summary DataFrame, using Arrow to avoid starting Python workers."""
    struct = as_struct(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def create_empty_df(spark: SparkSession, schema: Schema) -> DataFrame:
    """Create an empty DataFrame that the optimizer prunes from joins and unions."""
    null_exprs = (
        f"CAST(NULL AS {field.dataType.simpleString()}) AS {field.name}"
        for field in as_struct(schema)
    )
    return spark.sql(f"SELECT {', '.join(null_exprs)} LIMIT 0")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
