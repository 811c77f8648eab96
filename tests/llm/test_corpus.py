"""Tests for deduplication by id, sampling and Arrow batch helpers."""

import numpy as np
import pyarrow as pa

from cartlake.llm.batches import (
    build_binary_array,
    flatten_binary_array,
    map_groups,
    pieces,
)
from cartlake.llm.corpus import bounded_sample, deduplicate_by_id
from cartlake.llm.disk import sparing_disk
from tests.llm.corpora import collect_by_doc_id, make_docs_with_edge_case_ids


def test_deduplicate_by_id_keeps_one_full_row_per_id(spark):
    docs = make_docs_with_edge_case_ids(spark, "text")
    assert collect_by_doc_id(deduplicate_by_id(docs), "text") == {1: "text", 2: "text"}
    assert deduplicate_by_id(docs).columns == docs.columns


def test_bounded_sample_respects_size_and_is_independent_of_partitioning(spark):
    samples = [
        bounded_sample(
            spark.range(0, 5000, 1, n_partitions), "id", 50, seed=0
        ).collect()
        for n_partitions in (1, 7)
    ]
    assert samples[0] == samples[1] and len(samples[0]) == 50
    assert bounded_sample(spark.range(9), "id", 50, seed=0).count() == 9


def test_sliced_binary_array_round_trips_through_flattening():
    values = pa.array([b"skipped", b"ab", b"", b"cde"])[1:]
    assert build_binary_array(*flatten_binary_array(values)).to_pylist() == [
        b"ab",
        b"",
        b"cde",
    ]


def test_batches_are_chunked_by_size_without_losing_rows():
    batch = pa.record_batch({"text": [b"x" * size for size in (0, 4, 4, 4, 50, 0, 1)]})
    assert [len(chunk) for chunk in pieces([batch, batch[:0]], "text", 10)] == [3, 1, 3]


def test_map_groups_does_not_split_groups_across_batches(spark, configure):
    def count_by_key(batches):
        for batch in batches:
            yield pa.record_batch(
                list(np.unique(batch["key"], return_counts=True)), ["key", "size"]
            )

    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    counts_df = map_groups(
        spark.range(600).selectExpr("id % 30 AS key"),
        "key",
        count_by_key,
        "key long, size long",
    )
    assert sorted(counts_df.collect()) == [(key, 20) for key in range(30)]


def test_compression_codec_is_restored_on_exit(spark):
    with sparing_disk(spark):
        assert spark.conf.get("spark.sql.parquet.compression.codec") == "zstd"
    assert spark.conf.get("spark.sql.parquet.compression.codec") == "snappy"
