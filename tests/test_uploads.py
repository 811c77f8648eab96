"""Test CSV uploads against a character-by-character reference parser. The malformed files are synthetic."""

from collections import Counter
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest

from cartlake.entities import INGESTION_DATE, ENTITIES
from cartlake.layers.bronze import ingest_bronze
from cartlake.layers.silver import build_silver
from cartlake.layers.uploads import (
    bronze_csv_records,
    bronze_file_validation,
    validate_uploads,
)
from cartlake.sources.extracts import UPLOADS, Extracts
from cartlake.sources.slices import DatedTable
from cartlake.streaming.increments import run_available_now
from cartlake.streaming.uploads import (
    stream_bronze_uploads,
    upload_totals,
    upload_writer,
)
from tests.archives import (
    DAY_1,
    DAY_2,
    make_sale,
    write_archive,
    write_deliveries,
    write_table,
)
from tests.compare import assert_same_rows, collect_rows

HEADER = ",".join(ENTITIES["category_translation"].columns)


def parse_csv(content: str) -> list[list[str]] | None:
    """Parse CSV content into records, or return None if it violates the quoting rules."""
    text = content.removeprefix("\ufeff")
    records = []
    record = []
    field = []
    state = "start"
    for position, character in enumerate(text + "\n"):
        if state == "quoted" and character != '"':
            field.append(character)
        elif character == '"':
            if state == "plain":
                return None
            field += ['"'] if state == "closed" else []
            state = "closed" if state == "quoted" else "quoted"
        elif character == "\r":
            if text[position + 1 : position + 2] != "\n":
                return None
        elif character in ",\n":
            if character == "," or record or state != "start":
                record.append("".join(field))
            if character == "\n" and record:
                records.append(record)
                record = []
            field, state = [], "start"
        elif state == "closed":
            return None
        else:
            field.append(character)
            state = "plain"
    return None if state == "quoted" else records


def classify_upload(upload: dict) -> tuple:
    records = parse_csv(upload["content"])
    if upload["entity"] not in ENTITIES:
        return "unknown_entity", None, None, None
    if not records:
        return "malformed" if records is None else "empty", None, None, None
    header, *rows = records
    if missing := sorted(set(ENTITIES[upload["entity"]].columns) - set(header)):
        return "missing_columns", ",".join(missing), None, None
    return "ok", None, len(rows), sum(len(row) != len(header) for row in rows)


def expected_totals(uploads: list[dict]) -> list[tuple]:
    totals = {}
    for upload in uploads:
        status, _, record_count, _ = classify_upload(upload)
        counts = totals.setdefault(
            (upload["entity"], upload[INGESTION_DATE]), Counter()
        )
        counts.update(
            loaded=int(status == "ok"),
            refused=int(status != "ok"),
            records=record_count or 0,
        )
    return [(*key, *counts.values()) for key, counts in totals.items()]


@pytest.fixture(scope="module")
def uploads(sample_dir) -> list[dict]:
    rng = Random(5)
    tokens = [
        "a",
        " ",
        ",",
        ",",
        "\n",
        "\r\n",
        '"',
        '""',
        ',"x,\r\n""y""",',
        "\\",
        "é😀",
        "\r",
        "\ufeff",
    ]
    contents = [
        f"{HEADER}\n" + "".join(rng.choices(tokens, k=rng.randrange(8)))
        for _ in range(400)
    ]
    contents += [
        "",
        "\ufeff",
        "\n\r\n",
        HEADER,
        f"\ufeff\ufeff{HEADER}",
        f"\n{HEADER.upper()}",
        f",{HEADER},{HEADER}\n0,1,2,3,4",
    ]
    contents += [
        f"{HEADER}\n" + 'a,"b"\n' * 20_000,
        f'{HEADER}\n"' + 'x""' * 50_000 + '"' + "," * 50_000,
    ]
    synthetic_uploads = [
        {
            "file_path": f"made-up/{n}.csv",
            "entity": "category_translation",
            "content": text,
            INGESTION_DATE: (DAY_1, DAY_2)[n % 2],
        }
        for n, text in enumerate(contents)
    ]
    return (
        synthetic_uploads
        + pq.read_table(Path(sample_dir, "raw_csv_upload.parquet")).to_pylist()
    )


@pytest.fixture(scope="module")
def uploads_dir(uploads, tmp_path_factory) -> str:
    return write_archive(tmp_path_factory.mktemp("uploads"), {UPLOADS: uploads})


def test_file_validation_matches_reference_parser(spark, uploads, uploads_dir):
    expected = [
        (upload["file_path"], upload["entity"], *classify_upload(upload))
        for upload in uploads
    ]
    assert len({row[2] for row in expected}) == 5
    assert_same_rows(collect_rows(bronze_file_validation(spark, uploads_dir)), expected)


def test_rejected_files_are_quarantined_with_full_content(
    spark, uploads, uploads_dir, tmp_path
):
    validate_uploads(Extracts(spark, uploads_dir).uploads(), str(tmp_path))
    classified_uploads = [
        (upload["content"], classify_upload(upload)[0]) for upload in uploads
    ]
    quarantined_df = spark.read.parquet(str(tmp_path)).select("content", "status")
    assert_same_rows(
        collect_rows(quarantined_df),
        [row for row in classified_uploads if row[1] != "ok"],
    )


def test_fields_are_mapped_by_file_header(spark, uploads, uploads_dir):
    expected = []
    for upload in (upload for upload in uploads if classify_upload(upload)[0] == "ok"):
        header, *rows = parse_csv(upload["content"])
        positions = [header.index(name) for name in ENTITIES[upload["entity"]].columns]
        values = (
            [row[i] or None if i < len(row) else None for i in positions]
            for row in rows
        )
        expected += [
            (upload["file_path"], upload["entity"], upload[INGESTION_DATE], fields)
            for fields in values
        ]
    assert_same_rows(collect_rows(bronze_csv_records(spark, uploads_dir)), expected)


def test_streaming_all_files_at_once(spark, uploads, uploads_dir):
    assert_same_rows(
        collect_rows(stream_bronze_uploads(spark, uploads_dir)),
        expected_totals(uploads),
    )


def test_micro_batch_replay_is_idempotent(spark, uploads, tmp_path, monkeypatch):
    def write_input_batch(batch_index: int) -> None:
        write_table(
            tmp_path / "raw_csv_upload.parquet" / f"{batch_index}.parquet",
            UPLOADS,
            uploads[batch_index * 50 :][:50],
        )

    def run_stream() -> None:
        run_available_now(
            upload_writer(
                Extracts(spark, str(tmp_path)).stream(UPLOADS), f"{tmp_path}/bronze"
            )
        )

    def write_then_fail(*args, original_write=DatedTable.add_missing):
        original_write(*args)
        raise OSError("lost power")

    write_input_batch(0)
    run_stream()
    write_input_batch(1)
    with monkeypatch.context() as patch, pytest.raises(Exception, match="lost power"):
        patch.setattr(DatedTable, "add_missing", write_then_fail)
        run_stream()
    run_stream()
    assert_same_rows(
        collect_rows(upload_totals(spark, f"{tmp_path}/bronze")),
        expected_totals(uploads[:100]),
    )


def test_checkpoint_loss_does_not_drop_or_duplicate_records(spark, uploads, tmp_path):
    for batch_index in range(2):
        write_table(
            tmp_path / "raw_csv_upload.parquet" / f"{batch_index}.parquet",
            UPLOADS,
            uploads[batch_index:40:2],
        )
        writer = upload_writer(
            Extracts(spark, str(tmp_path)).stream(UPLOADS), f"{tmp_path}/bronze"
        )
        run_available_now(
            writer.option("checkpointLocation", f"{tmp_path}/checkpoint-{batch_index}")
        )
    assert_same_rows(
        collect_rows(upload_totals(spark, f"{tmp_path}/bronze")),
        expected_totals(uploads[:40]),
    )


@pytest.mark.parametrize("steps", ["deliver stream", "stream deliver deliver"])
def test_silver_includes_batch_and_streamed_rows_for_same_date(
    spark, archive_dir, tmp_path, steps
):
    entity = "category_translation"
    bronze_dir = f"{tmp_path}/bronze"
    upload = {
        "file_path": "a.csv",
        "entity": entity,
        "content": f"{HEADER}\njogos,games",
        INGESTION_DATE: DAY_1,
    }
    raw_dir = write_deliveries(tmp_path / "raw", make_sale(DAY_1))
    for step in steps.split():
        if step == "deliver":
            ingest_bronze(spark, raw_dir, bronze_dir, DAY_1, entity)
        else:
            stream_bronze_uploads(spark, archive_dir({UPLOADS: [upload]}), bronze_dir)
    build_silver(spark, bronze_dir, f"{tmp_path}/silver", DAY_1, entity)
    silver_df = spark.read.parquet(f"{tmp_path}/silver/{entity}")
    assert sorted(row[:2] for row in silver_df.collect()) == [
        ("jogos", "games"),
        ("livros", "books"),
    ]
    assert upload_totals(spark, bronze_dir).collect() == [(entity, DAY_1, 1, 0, 1)]
