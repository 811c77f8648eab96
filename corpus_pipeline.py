"""Pipeline that transforms raw documents into packed training sequences.

Each stage consumes the output of the previous stage, and all but the last preserve the input
columns. The ``sf_dir`` directory contains the ``documents`` and ``labels`` tables.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct, when

from cartlake.llm.decision_list import drop_rejected, learn_decision_list
from cartlake.llm.line_dedup import dedup_lines
from cartlake.llm.mixing import apply_mix_plan
from cartlake.llm.recipe import pack_for_training, plan_training_mix, read_table
from cartlake.llm.simhash import drop_near_duplicates
from cartlake.sources.scratch import scratch_folder, temporary_scratch
from cartlake.sources.versions import TableSet


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the base rules or rules learned from the labels, including null and empty texts."""
    return drop_rejected(
        docs, learn_decision_list(docs, read_table(spark, sf_dir, "labels"))
    )


def remove_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines that occur in three or more documents, and update ``n_chars`` for modified texts.

    Returns one row per id, even if its text is null or becomes empty. Rows with a null id are dropped.
    """
    # Wrap the row in a struct so that the operator's output does not overwrite input columns of the same name.
    deduped_df = dedup_lines(
        docs.select("doc_id", "text", struct("*").dropFields("text").alias("row"))
    )
    columns = {name: col("row")[name] for name in docs.columns} | {"text": col("text")}
    if "n_chars" in columns:
        columns["n_chars"] = when(col("n_dropped") > 0, length("text")).otherwise(
            columns["n_chars"]
        )
    return deduped_df.select(*(column.alias(name) for name, column in columns.items()))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id per SimHash cluster. Texts without words form one cluster; null ids are dropped."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document up to three times, keeping its id, to match the source weights.

    A null source is treated as its own source. Documents with no words or a null id are dropped.
    """
    return apply_mix_plan(docs, plan_training_mix(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack all rows, including duplicates, into sequences. A null text yields only the end token."""
    return pack_for_training(docs)


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("line_dedup", remove_common_lines),
    ("simhash_near_dedup", remove_near_duplicates),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, work_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, checkpointing each stage's output as Parquet in ``work_dir``.

    Rerunning with the same ``work_dir`` resumes after the last completed stage. The default is a new
    directory under the shared directory. A stage's intermediate tables are deleted when it completes.
    """
    checkpoints = TableSet(spark, work_dir or scratch_folder(spark, "corpus"))
    if checkpoints.notes.setdefault("input", sf_dir) != sf_dir:
        raise ValueError(
            f"{work_dir} holds the results for {checkpoints.notes['input']}"
        )
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        if name not in checkpoints:
            with temporary_scratch(spark):
                checkpoints.replace(name, stage(spark, docs, sf_dir))
            checkpoints.commit()
        docs = checkpoints[name]
    return docs
