"""CSV deliveries: the files of ``<raw folder>/<entity>/ingestion_date=<date>/``.

Left to itself, Spark names the columns of a whole folder after one file, which swaps values when
another orders them differently, and guesses a file's line end from its first line, which garbles
records when it changes. So one Spark job first finds the files' layouts, and each gets its own scan.
"""

import csv
import json
from collections import defaultdict
from collections.abc import Collection
from datetime import date
from urllib.parse import unquote

from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    lit,
    row_number,
    sequence,
    size,
    when,
)

from cartlake.entities import INGESTION_DATE, ENTITIES, Entity
from cartlake.frames import create_empty_df, union_all
from cartlake.sources import files
from cartlake.sources.slices import (
    PROCESSED_AT,
    PARTITION_COLUMN,
    UPLOAD_RECORD,
    as_date,
    folder_dates,
)

# RFC 4180: a quote inside a field is doubled. Without the second option Spark drops NUL characters.
QUOTING = {"escape": '"', "charToEscapeQuoteEscaping": '"'}

# Records are normally split on LF with any trailing CR stripped, so LF and CRLF can be mixed. A file
# must use its header's line ending throughout only if one of its values ends with CR.
_EITHER_LINE_END = "either"
_LINE_END = rf"""CASE WHEN first_line RLIKE '\r[^\r]' THEN IF(lines = 1, '\r', NULL)
                      WHEN NOT has_value_ending_in_cr THEN '{_EITHER_LINE_END}'
                      WHEN NOT endswith(first_line, '\r') THEN '\n'
                      WHEN first_without_cr IS NULL OR first_without_cr = last_place THEN '\r\n' END"""

Header = tuple[str, ...]


class AmbiguousLineEndsError(ValueError):
    """Raised when a file's carriage returns could be either field data or line endings."""


def delivery_folder(raw_dir: str, entity: str, day: date | str) -> str:
    return f"{raw_dir}/{entity}/{INGESTION_DATE}={as_date(day)}"


def delivered_dates(spark: SparkSession, raw_dir: str) -> list[date]:
    """Return the dates with a delivery for any entity, oldest first."""
    return sorted(
        {
            day
            for entity in ENTITIES
            for day in folder_dates(spark, f"{raw_dir}/{entity}", INGESTION_DATE)
        }
    )


def _file_layouts(lines_df: DataFrame) -> DataFrame:
    """Detect the ``first_line`` and ``line_end`` of each non-blank ``file``."""
    has_text = r"value NOT IN ('', '\r', '\ufeff', '\ufeff\r')"
    file_stats_df = lines_df.groupBy("path").agg(
        expr(f"min_by(value, IF({has_text}, place, NULL)) AS first_line"),
        expr(
            r"bool_or(contains(value, '\r\"') OR contains(value, '\r,')) AS has_value_ending_in_cr"
        ),
        expr(r"min(IF(endswith(value, '\r'), NULL, place)) AS first_without_cr"),
        expr("max(place) AS last_place"),
        expr(
            rf"NOT min_by({has_text}, IF({has_text} OR endswith(value, '\r'), place, NULL)) AS starts_blank"
        ),
        expr("count(*) AS lines"),
        # collect_set makes Spark hash-aggregate over the few files in a task instead of sorting their lines.
        expr(f"array_max(collect_set({has_text})) AS has_text"),
    )
    return file_stats_df.filter("has_text").selectExpr(
        "split_part(path, '/', -3) AS entity",
        "split_part(path, '/', -1) AS file",
        r"substring_index(first_line, '\r', 1) AS first_line",
        "starts_blank",
        f"{_LINE_END} AS line_end",
    )


def find_layouts(spark: SparkSession, folders: Collection[str]) -> dict[str, list[Row]]:
    """Return the distinct layouts in each entity's ``delivery_folder``, with an ``example`` file and ``line_end``.

    ``files`` lists a layout's files. It is null for the most common layout, which covers all remaining files.
    """
    layouts_by_entity = defaultdict(list)
    if not folders:
        return layouts_by_entity
    lines_df = spark.read.text(
        list(map(files.literal, folders)), lineSep="\n"
    ).selectExpr(
        "value",
        "_metadata.file_path AS path",
        "struct(_metadata.file_block_start, monotonically_increasing_id()) AS place",
    )
    # Multiline headers cannot be compared by their first line, so each such file gets its own layout.
    multiline_header_key = expr(
        "IF(regexp_count(first_line, '\"') % 2 = 1, file, NULL)"
    )
    layouts_df = (
        _file_layouts(lines_df)
        .repartition("entity")
        .groupBy(
            "entity", "first_line", "line_end", "starts_blank", multiline_header_key
        )
        .agg(
            expr("min(file) AS example"),
            expr("count(*) AS file_count"),
            expr("collect_list(file) AS files"),
        )
    )
    rank = row_number().over(
        Window.partitionBy("entity").orderBy(size("files").desc(), "example")
    )
    for layout in layouts_df.withColumn(
        "files", when(rank > 1, col("files"))
    ).collect():
        layouts_by_entity[layout.entity].append(layout)
    return layouts_by_entity


def read_delivery(
    spark: SparkSession, folder: str, entity: Entity, layouts: list[Row]
) -> DataFrame:
    """Read a delivery with the given ``layouts`` as string columns, using each file's own header.

    Extra columns are kept; missing columns raise ``MissingColumnsError``. Quoted fields may span
    lines, so each file is read by a single task.
    """
    listed_files = [name for layout in layouts for name in layout.files or ()]
    file_filters = (
        (
            _file_filter_sql(layout.files)
            if layout.files
            else f"NOT {_file_filter_sql(listed_files)}"
        )
        for layout in layouts
    )
    layout_dfs = [
        _read_layout(spark, folder, entity, *layout_and_filter)
        for layout_and_filter in zip(layouts, file_filters)
    ]
    return (
        union_all(layout_dfs)
        if layout_dfs
        else create_empty_df(spark, entity.text_schema)
    )


def _file_filter_sql(file_names: list[str]) -> str:
    """Return a SQL predicate matching these files. Spark URL-encodes file names, so they contain no quotes."""
    return (
        f"_metadata.file_name IN ({', '.join(map(json.dumps, file_names))})"
        if file_names
        else "false"
    )


def _read_layout(
    spark: SparkSession, folder: str, entity: Entity, layout: Row, file_filter: str
) -> DataFrame:
    example_path = f"{folder}/{unquote(layout.example)}"
    header = _read_header(spark, example_path)
    entity.require_columns(header, example_path)
    if layout.line_end is None:
        raise AmbiguousLineEndsError(
            f"{example_path} mixes line ends, and has carriage returns in its values too"
        )
    allow_mixed_endings = layout.line_end == _EITHER_LINE_END
    reader = spark.read.schema(
        ", ".join(f"field_{position} string" for position in range(len(header)))
    )
    # When splitting on LF, Spark would mistake a leading blank CRLF line for the header.
    reader_skips_header = not (allow_mixed_endings and layout.starts_blank)
    line_sep = "\n" if allow_mixed_endings else layout.line_end
    reader.options(
        header=reader_skips_header, multiLine=True, lineSep=line_sep, **QUOTING
    )
    # Spark pushes file name filters down to the folder listing, so other files are not opened.
    records_df = reader.csv(files.literal(folder)).filter(file_filter)
    if allow_mixed_endings:
        records_df = _strip_carriage_returns(records_df)
    if not reader_skips_header:
        records_df = _drop_header_rows(records_df, header, layout.file_count)
    columns_by_position = _resolve_columns(entity, header)
    return records_df.selectExpr(
        *(f"field_{position}" for position in columns_by_position)
    ).toDF(*columns_by_position.values())


def _drop_header_rows(df: DataFrame, header: Header, header_count: int) -> DataFrame:
    """Drop ``header_count`` rows that match the header, keeping any additional matches as data."""
    is_header = array(*df.columns) == array(
        *(lit(name or None).cast("string") for name in header)
    )
    match_count_df = (
        df.filter(is_header)
        .groupBy(df.columns)
        .count()
        .filter(col("count") > header_count)
    )
    extra_matches_df = match_count_df.withColumn(
        "count", explode(sequence(lit(header_count + 1), "count"))
    ).drop("count")
    return df.filter(~is_header).union(extra_matches_df)


def _strip_carriage_returns(df: DataFrame) -> DataFrame:
    """Strip the trailing CR that CRLF leaves on a record's last field, and drop otherwise blank lines."""
    first_col, *other_cols = df.columns
    is_blank = rf"{first_col} RLIKE '^[ \t]*\r\\z' AND coalesce({', '.join(other_cols)}) IS NULL"
    strip_cr_template = (
        r"IF(endswith({0}, '\r'), nullif(left({0}, length({0}) - 1), ''), {0}) AS {0}"
    )
    return df.filter(f"({is_blank}) IS NOT TRUE").selectExpr(
        *map(strip_cr_template.format, df.columns)
    )


def _read_header(spark: SparkSession, path: str) -> Header:
    with files.open_lines(spark, path) as lines:
        records = csv.reader(
            line.removeprefix("\N{BYTE ORDER MARK}") + "\n" for line in lines
        )
        return tuple(next(filter(None, records), ()))


def _resolve_columns(entity: Entity, header: Header) -> dict[int, str]:
    """Map header positions to output column names, with the entity's required columns first.

    Spark column names are case-insensitive. On a collision, keep the required column, or else the first one.
    """
    used_names = {"", PROCESSED_AT, PARTITION_COLUMN, UPLOAD_RECORD}
    columns_by_position = {}
    for name in (*entity.columns, *header):
        if name.lower() not in used_names:
            used_names.add(name.lower())
            columns_by_position[header.index(name)] = name
    return columns_by_position
