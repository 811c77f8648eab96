"""End-to-end tests for the CLI commands."""

import os
from random import Random

import pytest

from cartlake.frames import create_report_df
from cartlake.llm.cli import main
from cartlake.llm.encoder import resolve_tokenizer_path
from tests.llm.corpora import collect_by_doc_id, corpus, generate_text
from tests.llm.test_neighbours import VECTORS_SCHEMA, make_clustered_vectors
from tests.llm.test_quality import LABELS_SCHEMA

DOCS_SCHEMA = "doc_id long, text string, source string"
FOOTER = "a footer that every document carries"


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a command on directories under ``tmp_path`` and reads its output."""

    def run_command(command: str, source: str, target: str, *options: str):
        main([command, str(tmp_path / source), str(tmp_path / target), *options], spark)
        return spark.read.parquet(str(tmp_path / target))

    return run_command


def test_commands_chain_from_documents_to_sequences(spark, tmp_path, run):
    texts = {
        1: "red green blue",
        2: "red green blue",
        3: "one two three",
        4: "north east south",
    }
    rows = [
        (doc_id, text, "b" if doc_id == 4 else "a") for doc_id, text in texts.items()
    ]
    create_report_df(spark, rows, DOCS_SCHEMA).write.parquet(str(tmp_path / "docs"))
    assert set(collect_by_doc_id(run("near-copies", "docs", "distinct"), "text")) == {
        1,
        3,
        4,
    }
    mixed_df = run(
        "mix", "distinct", "mixed", "--weights", "a=2", "b=3", "--share", "1.67"
    )
    assert sorted(row.doc_id for row in mixed_df.collect()) == [1, 3, 4, 4, 4]
    tokenizer_path = resolve_tokenizer_path("word_bpe_49k.json")
    packed_df = run(
        "pack",
        "mixed",
        "packed",
        "--tokenizer",
        tokenizer_path,
        "--end-id",
        "1",
        "--length",
        "8",
    )
    assert {row.sequence_id: row.n_tokens for row in packed_df.collect()} == {
        0: 8,
        1: 8,
        2: 4,
    }


def test_new_lines_deduplicates_against_previous_batches(spark, tmp_path, run):
    def process_batch(batch: str, ids: list[int]) -> dict:
        create_report_df(
            spark, [(n, f"{n}\n{FOOTER}", None) for n in ids], DOCS_SCHEMA
        ).write.parquet(str(tmp_path / batch))
        options = ("--runs-dir", str(tmp_path / "runs"), "--batch", batch)
        return collect_by_doc_id(
            run("new-lines", batch, f"clean-{batch}", *options), "n_dropped"
        )

    assert process_batch("monday", [8, 9]) == {8: 0, 9: 0}
    assert process_batch("tuesday", [1]) == {1: 1}


def test_saved_models_apply_to_new_batch_without_labels(spark, tmp_path, run):
    rng = Random(1)
    texts = [
        generate_text(rng, 80).replace(" ", "### " if i % 2 else " ") for i in range(44)
    ]
    corpus(spark, texts[:40]).write.parquet(str(tmp_path / "first"))
    corpus(spark, texts[40:]).write.parquet(str(tmp_path / "later"))
    create_report_df(
        spark, [(n, 1 - n % 2) for n in range(40)], LABELS_SCHEMA
    ).write.parquet(str(tmp_path / "labels"))

    def train_and_apply(command: str):
        model_args = ("--model", str(tmp_path / f"{command}.json"))
        run(
            command,
            "first",
            f"{command}-first",
            "--labels",
            str(tmp_path / "labels"),
            *model_args,
        )
        return run(command, "later", f"{command}-later", *model_args)

    assert set(collect_by_doc_id(train_and_apply("filter"), "text")) == {0, 2}
    assert set(
        collect_by_doc_id(train_and_apply("score").filter("score > 0.5"), "text")
    ) == {0, 2}
    with pytest.raises(SystemExit, match="--labels"):
        run("filter", "later", "unjudged")


def test_saved_index_returns_same_results_as_fresh_index(spark, tmp_path, run):
    vectors = create_report_df(
        spark, enumerate(make_clustered_vectors(1, 1500).tolist()), VECTORS_SCHEMA
    )
    vectors.write.parquet(str(tmp_path / "vectors"))
    vectors.filter("vec_id % 50 = 0").write.parquet(str(tmp_path / "queries"))
    query_args = ("--queries", str(tmp_path / "queries"))
    expected = sorted(
        run(
            "search",
            "vectors",
            "first",
            *query_args,
            "--keep-index",
            str(tmp_path / "index"),
        ).collect()
    )
    assert len(expected) == 30 * 20
    assert sorted(run("search", "index", "again", *query_args).collect()) == expected


def test_fails_fast_if_output_exists(tmp_path, run):
    (tmp_path / "taken").mkdir()
    with pytest.raises(SystemExit):
        run("lines", "missing", "taken")
    assert os.listdir(tmp_path) == ["taken"]
