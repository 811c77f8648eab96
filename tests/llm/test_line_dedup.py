"""Tests for line deduplication against a pure-Python reference, and for its sorted-run storage."""

from collections import defaultdict
from random import Random

import pyarrow.parquet as pq
import pytest

from cartlake.frames import create_report_df
from cartlake.llm import sorted_runs
from cartlake.llm.line_dedup import dedup_batch, dedup_lines
from cartlake.llm.sorted_runs import LineRuns
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    corpus,
    generate_text,
    plan_uses_python,
    make_docs_with_edge_case_ids,
)

FOOTER = "All rights reserved by nobody"


def brute_force_dedup_lines(texts: list) -> dict:
    def normalize(line: str) -> str:
        return line.encode().strip().lower().decode()

    ids_by_line = defaultdict(set)
    for doc_id, text in enumerate(texts):
        for line in (text or "").split("\n"):
            ids_by_line[normalize(line)].add(doc_id)

    def dedup_document(doc_id: int, text: str | None) -> tuple:
        lines = (text or "").split("\n")
        common_keys = {
            key
            for key in map(normalize, lines)
            if len(key) >= 20 and len(ids_by_line[key]) >= 3
        }
        retained = [
            line
            for line in lines
            if normalize(line) not in common_keys
            or doc_id == max(ids_by_line[normalize(line)])
        ]
        return text and "\n".join(retained), len(lines), len(lines) - len(retained)

    return {doc_id: dedup_document(doc_id, text) for doc_id, text in enumerate(texts)}


@pytest.mark.parametrize("batches", [1, 4])
def test_common_lines_are_retained_only_in_max_doc_id(spark, capsys, batches):
    rng = Random(1)
    shared_lines = [generate_text(rng, 5) for _ in range(60)]
    variants = [
        FOOTER,
        FOOTER.upper(),
        f" \t{FOOTER}\r",
        f"\u00a0{FOOTER}",
        "é" * 19,
        "é" * 20,
        "É" * 20,
        "",
    ]
    variants += [
        "Ünïcode Line Of Some Length",
        "Ünïcode line of some length",
        "ünïcode line of some length",
    ]
    texts = [
        "\n".join(rng.choices(shared_lines + variants * 2, k=rng.randint(1, 6)))
        for _ in range(70)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        "twice in each of just two documents\n" * 2,
        "twice in each of just two documents",
    ]
    texts.insert(0, f"{FOOTER}\nshort\n" * 30_000)
    deduped_df = dedup_lines(corpus(spark, texts), batches=batches)
    assert collect_by_doc_id(
        deduped_df, "text", "n_lines", "n_dropped"
    ) == brute_force_dedup_lines(texts)
    assert not plan_uses_python(deduped_df, capsys)


def test_handles_edge_case_ids_column_collisions_and_empty_input(spark):
    docs = make_docs_with_edge_case_ids(spark, FOOTER)
    deduped_df = dedup_lines(docs, min_docs=2, batches=2)
    assert collect_by_doc_id(deduped_df, "text", "n_lines", "lines") == {
        1: ("", 1, "extra"),
        2: (FOOTER, 1, "extra"),
    }
    assert deduped_df.columns == [*docs.columns, "n_dropped"]
    assert dedup_lines(corpus(spark, []), batches=2).collect() == []


def test_dedup_batch_is_incremental_and_idempotent(spark, tmp_path):
    def process_batch(name: str, texts: dict) -> dict:
        return collect_by_doc_id(
            dedup_batch(
                corpus(spark, texts), LineRuns(spark, str(tmp_path / "a b")), name
            ),
            "text",
        )

    assert process_batch("first", {9: FOOTER, 8: FOOTER}) == {9: FOOTER, 8: FOOTER}
    assert process_batch("first", {9: FOOTER, 8: FOOTER}) == {9: FOOTER, 8: FOOTER}
    assert process_batch("second", {7: f"news\n{FOOTER}"}) == {7: "news"}


def test_runs_are_sorted_compacted_by_level_and_skip_known_common_lines(
    spark, tmp_path
):
    runs = LineRuns(spark, str(tmp_path), min_docs=2, fan_in=2, buckets=2)
    levels = []
    for batch_id in range(5):
        line_counts = [
            (b"everywhere", 1, 100 - batch_id),
            *((bytes([batch_id, i]), 1, 0) for i in range(9)),
        ]
        batch_df = create_report_df(spark, line_counts, sorted_runs.SCHEMA)
        runs.add(str(batch_id), batch_df)
        levels.append([run.level for run in runs.runs])
    assert levels == [[0], [1], [1, 0], [2], [2, 0]]
    assert runs.common_among(batch_df).collect() == [(b"everywhere", 100)]
    for run, expected_size in zip(runs.runs, (37, 9)):
        buckets = [
            pq.read_table(path)["line_hash"].to_pylist()
            for path in (tmp_path / run.name).glob("part-*")
        ]
        assert all(hashes == sorted(hashes) for hashes in buckets)
        assert len(buckets) == 2 and sum(map(len, buckets)) == expected_size
    active_dirs = {
        path.name
        for path in tmp_path.iterdir()
        if str(path) not in runs.expired_folders()
    }
    assert active_dirs == {"manifests", *(run.name for run in runs.runs)}
