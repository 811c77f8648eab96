"""Reports that run one operator, with its production settings, over a whole table in ``data_dir``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, lower, lpad

from cartlake.llm.decision_list import apply_quality_rules, learn_decision_list
from cartlake.llm.encoder import resolve_tokenizer_path
from cartlake.llm.line_dedup import dedup_lines
from cartlake.llm.neighbours import build_index, search
from cartlake.llm.recipe import pack_for_training, plan_training_mix, read_table
from cartlake.llm.repeats import remove_repeats
from cartlake.llm.rule_ensemble import fit_rule_ensemble, score_quality
from cartlake.llm.simhash import near_duplicate_groups
from cartlake.llm.token_counts import count_tokens


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-document stats for removing all occurrences of repeated 200-byte substrings, including the first."""
    return remove_repeats(
        read_table(spark, data_dir, "documents"), 200, keep_first=False
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - octet_length(kept) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count each document's byte-level BPE tokens and flag those that exceed a 512-token context."""
    tokenizer_path = resolve_tokenizer_path("byte_bpe_50k.json", tokenizer_dir)
    counts = count_tokens(read_table(spark, data_dir, "documents"), tokenizer_path)
    return counts.selectExpr(
        "doc_id", "n_bytes", "n_tokens", "n_tokens > 512 AS over_limit"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the words sampled from each document for the training mix, with its source's size and target."""
    plan = plan_training_mix(read_table(spark, data_dir, "documents"))
    return plan.documents.select(
        "doc_id", "size", "source_size", "target", "taken", "copies"
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Report each document chunk's position in the training sequences, with a checksum of its token ids."""
    return pack_for_training(
        read_table(spark, data_dir, "documents"), tokenizer_dir
    ).drop("ids")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being high quality. 20% of ids are held out for evaluation."""
    docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels")
    is_held_out = crc32(col("doc_id").cast("string")) % 5 == 0
    scored = score_quality(
        docs.select("doc_id", "text"),
        fit_rule_ensemble(docs, labels.filter(~is_held_out)),
    )
    predicted = (col("score") >= 0.3).cast("int")
    return scored.select(
        "doc_id", is_held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many lines are dropped from each document for occurring in three or more documents."""
    return dedup_lines(read_table(spark, data_dir, "documents")).selectExpr(
        "doc_id", "n_lines", "n_dropped", "sha2(coalesce(text, ''), 256) AS kept_sha256"
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's SimHash fingerprint in hex and the smallest id in its near-duplicate group."""
    groups = near_duplicate_groups(
        read_table(spark, data_dir, "documents"), shingle_words=3, max_distance=3
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's basic counts, whether it passes the quality rules, and any rejection reason."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return apply_quality_rules(
        docs, learn_decision_list(docs, read_table(spark, data_dir, "labels"))
    ).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        *("base_failed", "kept", "rejected_by"),
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the 20 nearest neighbours of each vector whose id is a multiple of 20."""
    vectors = read_table(spark, data_dir, "embeddings")
    return search(build_index(vectors), vectors.filter("vec_id % 20 = 0"), k=20)
