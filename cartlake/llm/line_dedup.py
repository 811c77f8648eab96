"""Line-level deduplication of boilerplate shared by many documents, such as menus, notices and footers.

Lines are compared by a normalized key: ASCII whitespace is trimmed and A to Z are lowercased.
Each batch of documents adds its keys' 128-bit hashes to ``LineRuns``. A common line is kept only in
the document with the largest id, so the result does not depend on how documents were batched.
Only built-in DataFrame operations are used, and the text is shuffled once.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_list,
    count_distinct,
    expr,
    isnull,
    length,
    lit,
    lower,
    md5,
    octet_length,
    posexplode,
    size,
    split,
    translate,
    unhex,
    when,
)

from cartlake.llm.corpus import (
    WHITESPACE,
    deduplicate_by_id,
    text_or_empty,
    unpack_document,
    join_annotations,
)
from cartlake.llm.sorted_runs import LineRuns
from cartlake.operators.joins import lookup
from cartlake.sources.scratch import materialize, scratch_folder

# Lines with shorter keys, such as headings and closing brackets, are never removed.
MIN_CHARS = 20

# DuckDB reference query for the result of ``dedup_lines`` on the ``documents`` table.
DEDUPLICATED_LINES_SQL = """
WITH split AS (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents),
lines AS (SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS place FROM split),
keyed AS (
    SELECT *, translate(trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS line_key
    FROM lines),
common AS (
    SELECT line_key, max(doc_id) AS keeper FROM keyed WHERE length(line_key) >= 20
    GROUP BY line_key HAVING count(DISTINCT doc_id) >= 3)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (doc_id < keeper) AS n_dropped,
    sha256(coalesce(string_agg(line, chr(10) ORDER BY place)
        FILTER (keeper IS NULL OR doc_id = keeper), '')) AS kept_sha256
FROM keyed LEFT JOIN common USING (line_key) GROUP BY doc_id
"""


def _ascii_lower(line: Column) -> Column:
    # ``lower`` is many times faster than ``translate``, and equivalent when every character is one byte.
    translated = translate(
        line, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    )
    return when(octet_length(line) == length(line), lower(line)).otherwise(translated)


def line_hashes(docs: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """Return ``doc_id``, 0-based ``place`` and ``line_hash`` for each line whose key has ``min_chars`` or more."""
    lines = docs.select(
        "doc_id", posexplode(split(text_or_empty(), "\n")).alias("place", "line")
    )
    trimmed = lines.withColumn("line", btrim("line", lit(WHITESPACE))).filter(
        length("line") >= min_chars
    )
    return trimmed.select(
        "doc_id", "place", unhex(md5(_ascii_lower(col("line")))).alias("line_hash")
    )


def aggregate_line_hashes(hashes: DataFrame) -> DataFrame:
    """Aggregate a batch's ``line_hashes`` for ``LineRuns.add``. Partial aggregation limits skew from hot keys."""
    doc_count = count_distinct("doc_id").alias("holders")
    return hashes.groupBy("line_hash").agg(doc_count, F.max("doc_id").alias("keeper"))


def drop_common_lines(docs: DataFrame, hashes: DataFrame, runs: LineRuns) -> DataFrame:
    """Remove common lines from ``text``, and add ``n_lines`` (the original count) and ``n_dropped``."""
    duplicates = lookup(hashes, runs.common_among(hashes), "line_hash", "inner").filter(
        "doc_id != keeper"
    )
    drop_positions = duplicates.groupBy("doc_id").agg(
        collect_list("place").alias("dropped")
    )
    text = col("document.text").cast("string")
    split_docs = join_annotations(docs, drop_positions).withColumn(
        "lines", split(coalesce(text, lit("")), "\n")
    )
    retained_lines = expr(
        "transform(array_except(sequence(0, size(lines) - 1), dropped), place -> lines[place])"
    )
    return unpack_document(
        split_docs,
        text=when(isnull("dropped"), text).otherwise(array_join(retained_lines, "\n")),
        n_lines=size("lines").cast("long"),
        n_dropped=coalesce(array_size("dropped"), lit(0)).cast("long"),
    )


def dedup_batch(
    docs: DataFrame, runs: LineRuns, batch_id: str, min_chars: int = MIN_CHARS
) -> DataFrame:
    """Add a batch of documents to ``runs`` and deduplicate its lines against all batches seen so far."""
    docs = deduplicate_by_id(docs)
    hashes = materialize(line_hashes(docs, min_chars), "line-hashes")
    runs.add(batch_id, aggregate_line_hashes(hashes))
    return drop_common_lines(docs, hashes, runs)


def _assign_batch_number(docs: DataFrame, batches: int) -> Column:
    """Bucket ids into roughly equal ranges. The largest ids come first, since they retain the common lines."""
    boundaries = docs.approxQuantile(
        "doc_id", [i / batches for i in range(1, batches + 1)], 0.01
    )[:-1]
    return sum(
        ((col("doc_id") <= boundary).cast("int") for boundary in boundaries), lit(0)
    )


def dedup_lines(
    docs: DataFrame, min_docs: int = 3, min_chars: int = MIN_CHARS, batches: int = 4
) -> DataFrame:
    """Index a whole corpus into a new ``LineRuns`` in ``batches``, then drop its common lines.

    A line whose key has at least ``min_chars`` code points and occurs in at least ``min_docs`` documents
    is removed from all but the largest ``doc_id``. Null or empty text counts as one empty line and is
    unchanged; a document with every line removed is kept with empty text. Rows with a null id are
    dropped, and the rest are deduplicated by id (see ``deduplicate_by_id``).
    """
    spark = docs.sparkSession
    docs = deduplicate_by_id(docs)
    batched_hashes = line_hashes(docs, min_chars).withColumn(
        "batch", _assign_batch_number(docs, batches)
    )
    hashes = materialize(batched_hashes, "line-hashes", partitioned_by="batch")
    runs = LineRuns(spark, scratch_folder(spark, "line-runs"), min_docs)
    for batch_id in range(batches):
        runs.add(
            str(batch_id),
            aggregate_line_hashes(hashes.filter(col("batch") == batch_id)),
        )
    return drop_common_lines(docs, hashes, runs)
