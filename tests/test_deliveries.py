"""Tests for line endings and header layouts in CSV deliveries. All files are synthetic."""

import csv
import io
from random import Random

import pytest

from cartlake.entities import ENTITIES
from cartlake.layers.bronze import ingest_bronze
from cartlake.sources import files
from cartlake.sources.deliveries import AmbiguousLineEndsError
from tests.archives import DAY_1
from tests.compare import assert_same_rows, collect_rows

ENTITY = ENTITIES["category_translation"]
FIRST, SECOND = ENTITY.columns
HEADER = f"{FIRST},{SECOND}"


@pytest.fixture
def ingest(spark, tmp_path, tmp_path_factory):
    """Provide a function that ingests each string as a CSV file and returns the bronze rows."""

    def ingest_files(*texts: str) -> list[tuple]:
        raw_dir = tmp_path_factory.mktemp("raw")
        partition_dir = raw_dir / ENTITY.name / f"ingestion_date={DAY_1}"
        partition_dir.mkdir(parents=True)
        for index, text in enumerate(texts):
            (partition_dir / f"file's é {index}%.csv").write_bytes(text.encode())
        ingest_bronze(spark, str(raw_dir), str(tmp_path), DAY_1, ENTITY.name)
        return collect_rows(
            spark.read.parquet(str(tmp_path / ENTITY.name)).select(FIRST, SECOND)
        )

    return ingest_files


LINE_ENDING_CASES = {
    f'{HEADER}\r\n"a\r\nb",c\r\n': [("a\r\nb", "c")],
    f"{HEADER}\na,b\r\nc,d\r\n": [("a", "b"), ("c", "d")],
    f"{HEADER}\r\na,b\nc,d\ne,f\r\n": [("a", "b"), ("c", "d"), ("e", "f")],
    f'\r\n{HEADER}\r\nshort\r\n\r\ng,\r\nh,"i"\r\n,\r\n': [
        ("short", None),
        ("g", None),
        ("h", "i"),
        (None, None),
    ],
    f'{HEADER}\r\n"j\r",k\r\nl,"m\r"': [("j\r", "k"), ("l", "m\r")],
    f'{HEADER}\n"n\r\n","o\r"\n': [("n\r\n", "o\r")],
    f"{HEADER}\rp,q\rr,s\r": [("p", "q"), ("r", "s")],
    f'{SECOND},"two\nlines",{FIRST}\n1,2,3,surplus\n': [("3", "1")],
    f'{HEADER}\n5" disk,t\r\n': [('5" disk', "t")],
}


@pytest.mark.parametrize("text", LINE_ENDING_CASES, ids=range(len(LINE_ENDING_CASES)))
def test_preserves_values_and_records_across_line_endings(ingest, text):
    assert_same_rows(ingest(text), LINE_ENDING_CASES[text])


def test_ingests_mixed_layouts_in_one_delivery(ingest):
    assert_same_rows(
        ingest(*LINE_ENDING_CASES, "", "\r\n"),
        [row for rows in LINE_ENDING_CASES.values() for row in rows],
    )


@pytest.mark.parametrize(
    "line_ends", [["\n"], ["\r\n"], ["\n", "\r\n"]], ids=["lf", "crlf", "mixed"]
)
def test_records_round_trip_when_layout_detection_spans_partitions(
    ingest, configure, line_ends
):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "900",
            "spark.sql.files.openCostInBytes": "0",
        }
    )
    rng = Random(7)
    fragments = [
        "a",
        " ",
        ",",
        '"',
        '""',
        "\\",
        "é😀",
        "#",
        "\0",
        HEADER,
        "\n",
        "\n\n",
        "\r\n",
        "long\n" * 150,
    ]
    records = [
        ["".join(rng.choices(fragments, k=rng.randrange(4))) for _ in "ab"]
        for _ in range(80)
    ]
    records.append([FIRST, SECOND])
    buffer = io.StringIO()
    for record in [[], [FIRST, SECOND], [], *records]:
        csv.writer(buffer, lineterminator=rng.choice(line_ends)).writerow(record)
    actual = ingest("\N{BYTE ORDER MARK}" + buffer.getvalue().rstrip("\r\n"))
    assert_same_rows(
        actual, [tuple(value or None for value in record) for record in records]
    )


def test_ambiguous_line_endings_raise_with_file_name_and_preserve_existing_data(
    spark, ingest, tmp_path
):
    ingest(f"{HEADER}\na,b")
    with pytest.raises(AmbiguousLineEndsError, match="é 1%.csv"):
        ingest(f"{HEADER}\nc,d", f'{HEADER}\r\ne,"f\r"\ng,h\r\n')
    assert spark.read.parquet(str(tmp_path / ENTITY.name)).first()[:2] == ("a", "b")


def test_only_one_file_of_each_layout_is_opened_outside_spark(ingest, monkeypatch):
    opened_paths = []

    def spy_open_lines(spark, path: str, open_lines=files.open_lines):
        opened_paths.append(path)
        return open_lines(spark, path)

    monkeypatch.setattr(files, "open_lines", spy_open_lines)
    assert (
        ingest(*[f"{HEADER}\na,b"] * 60, *[f"{SECOND},{FIRST}\nb,a"] * 20)
        == [("a", "b")] * 80
    )
    assert len(opened_paths) == 2
