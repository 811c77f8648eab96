"""Test the corpus reports and pipeline on sample data and edge cases."""

import re
import zlib
from collections import Counter
from hashlib import sha256
from random import Random

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from cartlake.frames import create_report_df
from cartlake.llm import queries
from cartlake.llm.corpus import WORD_PATTERN
from cartlake.llm.line_dedup import DEDUPLICATED_LINES_SQL
from cartlake.llm.recipe import read_table
from cartlake.sources.scratch import materialize
from tests.llm import test_line_dedup, test_repeats
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    generate_text,
    with_clashing_columns,
)
from tests.llm.test_neighbours import compute_recall
from tests.llm.test_quality import LABELS_SCHEMA, defined_counts
from tests.llm.test_simhash import brute_force_groups, defined_fingerprint
from tests.llm.test_tokens import BYTES, WORDS, reference_token_ids

DOCS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def texts(sample_dir) -> list[str]:
    table = pq.read_table(f"{sample_dir}/documents.parquet").sort_by("doc_id")
    assert table["doc_id"].to_pylist() == list(range(len(table)))
    return table["text"].to_pylist()


@pytest.fixture(scope="module")
def quality(spark, sample_dir) -> dict[int, int]:
    return collect_by_doc_id(read_table(spark, sample_dir, "labels"), "quality")


def test_repeated_passages(spark, sample_dir, texts):
    actual = collect_by_doc_id(
        queries.repeated_passages(spark, sample_dir),
        "n_bytes",
        "n_removed",
        "n_spans",
        "kept_sha256",
    )
    assert actual == {
        doc_id: (
            size,
            size - len(kept_bytes),
            len(spans),
            sha256(kept_bytes).hexdigest(),
        )
        for doc_id, (
            size,
            spans,
            kept_bytes,
        ) in test_repeats.brute_force_remove_repeats(
            texts, 200, keep_first=False
        ).items()
    }


def test_token_counts(spark, sample_dir, texts):
    counts = [len(reference_token_ids(BYTES, text)) for text in texts]
    actual = collect_by_doc_id(
        queries.token_counts(spark, sample_dir), "n_tokens", "over_limit"
    )
    assert actual == {
        doc_id: (count, count > 512) for doc_id, count in enumerate(counts)
    }


def test_source_mix(spark, sample_dir, texts):
    rows = queries.source_mix(spark, sample_dir).collect()
    word_counts = [len(re.findall(WORD_PATTERN, text)) for text in texts]
    assert [row.size for row in sorted(rows)] == word_counts
    sampled_words = Counter()
    for row in rows:
        assert row.taken in (0, row.size, 2 * row.size, 3 * row.size)
        sampled_words[row.source_size, row.target] += row.taken
    assert sum(target for _, target in sampled_words) == pytest.approx(sum(word_counts))
    assert all(
        abs(count - target) <= min(max(word_counts) / 2, 0.02 * target)
        for (_, target), count in sampled_words.items()
    )


def test_packed_pieces(spark, sample_dir, texts):
    pieces = queries.packed_pieces(spark, sample_dir).collect()
    token_ids = [
        np.array([*reference_token_ids(WORDS, text), 1], "<u4") for text in texts
    ]
    assert all(
        row.ids_crc32 == zlib.crc32(token_ids[row.doc_id][row.start :][: row.length])
        for row in pieces
    )
    assert sum(row.length for row in pieces) == sum(map(len, token_ids))
    assert (
        max(row.sequence_id for row in pieces) == (sum(map(len, token_ids)) - 1) // 2048
    )


def test_quality_scores_on_held_out_labels(spark, sample_dir, texts, quality):
    actual = collect_by_doc_id(
        queries.quality_scores(spark, sample_dir), "held_out", "predicted"
    )
    assert all(
        actual[doc_id][0] == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        for doc_id in range(len(texts))
    )
    assert (
        np.mean(
            [
                actual[doc_id][1] == label
                for doc_id, label in quality.items()
                if actual[doc_id][0]
            ]
        )
        >= 0.97
    )


def test_deduplicated_lines_match_reference_sql(spark, sample_dir):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample_dir}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.execute(DEDUPLICATED_LINES_SQL).fetchall()
    assert sorted(queries.deduplicated_lines(spark, sample_dir).collect()) == sorted(
        expected
    )


def test_simhash_groups(spark, sample_dir, texts):
    fingerprints = list(map(defined_fingerprint, texts))
    actual = collect_by_doc_id(
        queries.simhash_groups(spark, sample_dir), "fingerprint", "component_id"
    )
    assert actual == {
        doc_id: (f"{fingerprints[doc_id] % 2**64:016x}", group)
        for doc_id, group in brute_force_groups(fingerprints).items()
    }


def test_quality_verdicts(spark, sample_dir, texts, quality):
    rows = sorted(queries.quality_verdicts(spark, sample_dir).collect())
    assert [row[1:6] for row in rows] == list(map(defined_counts, texts))
    assert all(
        row.base_failed == (row.n_words < 50 or 2 * row.n_repeat_words > row.n_words)
        for row in rows
    )
    assert (
        np.mean(
            [
                rows[doc_id].kept == label
                for doc_id, label in quality.items()
                if not rows[doc_id].base_failed
            ]
        )
        >= 0.99
    )


def test_nearest_embeddings(spark, sample_dir):
    embeddings = np.stack(
        pq.read_table(f"{sample_dir}/embeddings.parquet")
        .sort_by("vec_id")["embedding"]
        .to_numpy()
    )
    neighbours = queries.nearest_embeddings(spark, sample_dir).collect()
    assert (
        compute_recall(neighbours, embeddings, range(0, len(embeddings), 20), k=20)
        >= 0.9
    )


def write_tables(spark, data_dir, documents: list, labels: list) -> str:
    with_clashing_columns(
        create_report_df(spark, documents, DOCS_SCHEMA)
    ).write.parquet(f"{data_dir}/documents.parquet")
    create_report_df(spark, labels, LABELS_SCHEMA).write.parquet(
        f"{data_dir}/labels.parquet"
    )
    return str(data_dir)


def test_each_pipeline_stage_produces_expected_output(spark, tmp_path):
    rng, footer = Random(1), test_line_dedup.FOOTER
    clean_texts = [generate_text(rng, 200) for _ in range(30)]
    low_quality_texts = [generate_text(rng, 200).replace(" ", "### ") for _ in range(8)]
    documents = [
        *(f"{text}\n{footer}" for text in clean_texts),
        clean_texts[0].replace(" ", "  "),
        *low_quality_texts,
        *EDGE_CASE_TEXTS,
    ]
    rows = [
        (doc_id, text, None, "ab"[doc_id % 2], text and len(text) or None)
        for doc_id, text in enumerate(documents)
    ]
    data_dir = write_tables(
        spark,
        tmp_path,
        [*rows, rows[1]],
        [(doc_id, int(doc_id < 31)) for doc_id in range(10, 37)],
    )

    results = [read_table(spark, data_dir, "documents")]
    for name, stage in corpus_pipeline.STAGES:
        results.append(materialize(stage(spark, results[-1], data_dir), name))
    _, filtered, line_deduped, near_deduped, mixed, packed = results
    assert all(result.dtypes == results[0].dtypes for result in results[:-1])
    assert sorted(row.doc_id for row in filtered.collect()) == [0, 1, *range(1, 31)]
    expected = [*clean_texts[:29], *documents[29:31]]
    assert collect_by_doc_id(line_deduped, "text", "n_chars", "n_lines") == {
        doc_id: (text, len(text), "extra") for doc_id, text in enumerate(expected)
    }
    assert collect_by_doc_id(near_deduped, "text") == dict(enumerate(expected[:30]))
    assert Counter(row.source for row in mixed.collect()) == {"a": 10, "b": 20}
    assert sorted(packed.filter("start = 0").select("doc_id").collect()) == sorted(
        mixed.select("doc_id").collect()
    )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_each_pipeline_stage_handles_edge_case_rows(spark, tmp_path, name, stage):
    rows = [
        (doc_id, text, None, None, None)
        for doc_id, text in enumerate(
            [*EDGE_CASE_TEXTS, generate_text(Random(2), 1500)]
        )
    ]
    data_dir = write_tables(
        spark, tmp_path, [*rows, *rows, (None,) * 5], [(None, None)]
    )
    doc_ids = {
        row.doc_id
        for row in stage(
            spark, read_table(spark, data_dir, "documents"), data_dir
        ).collect()
    }
    expected = {
        "quality_rules": {10},
        "line_dedup": set(range(11)),
        "simhash_near_dedup": {0, *range(5, 11)},
        "source_mixing": set(range(5, 11)),
        "packing": {None, *range(11)},
    }
    assert doc_ids == expected[name]


def test_pipeline_handles_empty_input(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_tables(spark, tmp_path, [], [])).collect()
        == []
    )


def test_pipeline_resumes_after_last_completed_stage(spark, tmp_path, monkeypatch):
    calls = []

    def uppercase_text(spark, docs, data_dir):
        calls.append("shout")
        return materialize(docs.selectExpr("doc_id", "upper(text) AS text"), "loud")

    def fail_once(spark, docs, data_dir):
        calls.append("fail_once")
        return (
            docs
            if calls.count("fail_once") > 1
            else docs.filter("raise_error('lost') IS NULL")
        )

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("shout", uppercase_text), ("fail_once", fail_once)]
    )
    data_dir = write_tables(spark, tmp_path, [(1, "quiet", None, None, 5)], [])
    work_dir = f"{tmp_path}/work"
    with pytest.raises(Exception, match="lost"):
        corpus_pipeline.run(spark, data_dir, work_dir)
    assert corpus_pipeline.run(spark, data_dir, work_dir).collect() == [(1, "QUIET")]
    assert calls == ["shout", "fail_once", "fail_once"]
    with pytest.raises(ValueError, match="holds the results"):
        corpus_pipeline.run(spark, f"{data_dir}/other", work_dir)
