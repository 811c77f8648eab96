"""Test WARC parsing and revisit resolution. All records and URLs are synthetic."""

import gzip
from random import Random

import pytest

from cartlake.frames import create_report_df
from cartlake.llm.revisits import resolve_revisits
from cartlake.llm.warc import RECORD_SCHEMA, canonical_url, parse_warc, read_warc
from tests.llm.corpora import with_clashing_columns

PROFILES = "http://netpreserve.org/warc/1.1/revisit"
URL = "http://example.com/"


def record(
    kind: str, name: str, second: int | None, block: str, url: str = URL, more: str = ""
) -> bytes:
    timestamp = (
        "unknown"
        if second is None
        else f"2025-01-01T00:{second // 60:02}:{second % 60:02}Z"
    )
    fields = f"WARC-Type: {kind}\r\nWARC-Record-ID: {name}\r\nWARC-Date: {timestamp}\r\nWARC-Target-URI: {url}\r\n"
    return f"WARC/1.1\r\n{fields}{more}Content-Length: {len(block.encode())}\r\n\r\n{block}\r\n\r\n".encode()


def response(
    name: str, second: int, headers: str = 'ETag: "1"', status: int = 200, **options
) -> bytes:
    return record(
        "response",
        name,
        second,
        f"HTTP/1.1 {status} OK\r\n{headers}\r\n\r\n{name}",
        **options,
    )


def revisit(
    name: str, second: int | None, headers: str = 'ETag: "1"', more: str = "", **options
) -> bytes:
    more += f"WARC-Profile: {PROFILES}/server-not-modified\r\n"
    return record(
        "revisit",
        name,
        second,
        f"HTTP/1.1 304 Not Modified\r\n{headers}\r\n\r\n",
        more=more,
        **options,
    )


def parse_warc_files(spark, files: list):
    return parse_warc(
        create_report_df(
            spark, [(content,) for content in files], "content binary"
        ).repartition(3)
    )


def resolved(spark, *records: bytes) -> dict:
    return {
        row.record_id: row
        for row in resolve_revisits(parse_warc_files(spark, list(records))).collect()
    }


@pytest.mark.parametrize(
    ("url", "expected"),
    [
        ("HTTP://user@Example.COM.:80#top", "http://example.com/"),
        ("<https://example.com:443/a/./b/../%7e%2f>", "https://example.com/a/~%2F"),
        (
            "http://example.com:8080/A?b=2&utm_source=x&a=9&&a=1",
            "http://example.com:8080/A?a=9&a=1&b=2",
        ),
        ("https://example.com:80/a//b/", "https://example.com:80/a//b/"),
        ("http://example.com/a//b/./.hidden", "http://example.com/a//b/.hidden"),
        ("http://example.com/a//../b/c/..", "http://example.com/a/b/"),
        ("http://example.com/../%2e%2E/.", "http://example.com/"),
        ("http://[::1]:80/.well-known", "http://[::1]/.well-known"),
        *((url, None) for url in ("/relative", "http://[broken", "", None)),
    ],
)
def test_canonical_urls(url, expected):
    assert canonical_url(url) == expected


def test_read_warc_splits_by_content_length_and_reports_corruption(spark, tmp_path):
    body = "é\r\n\r\nWARC/1.1\r\n\r\n"
    embedded_header_record = record(
        "response", "tricky", 1, f"HTTP/1.1 200 OK\r\nLink: a,\r\n\tb\r\n\r\n{body}"
    )
    (tmp_path / "a.warc.gz").write_bytes(
        gzip.compress(embedded_header_record)
        + gzip.compress(record("warcinfo", "info", 2, "x"))
    )
    # These two files are intentionally corrupt.
    (tmp_path / "b.warc").write_bytes(response("sound", 3) + b"garbage\r\n")
    (tmp_path / "c.warc").write_bytes(response("cut", 4)[:-6])
    rows = {row.record_id: row for row in read_warc(spark, str(tmp_path)).collect()}
    assert (rows["tricky"].headers, rows["tricky"].payload) == (
        [("Link", "a, b")],
        body.encode(),
    )
    assert (rows["info"].status, rows["info"].payload) == (None, b"x")
    assert rows["cut"].is_truncated and not rows["sound"].is_truncated
    assert "WARC version" in rows[None].error and len(rows) == 5


def test_revisit_resolves_only_to_earlier_complete_response_for_same_url(spark):
    actual = resolved(
        spark,
        response("old", 1),
        response("tie-a", 5),
        response("tie-b", 5, url="HTTP://EXAMPLE.com:80/#part"),
        response("missing", 6, status=404),
        response("partial", 7, more="WARC-Truncated: length\r\n"),
        response("elsewhere", 8, url=f"{URL}other"),
        response("same-time", 9),
        revisit("usual", 9),
        revisit("first", 0),
        revisit("undated", None),
        revisit("unknown", 9, url=f"{URL}unknown"),
        revisit("no-url", 9, url=""),
        record(
            "revisit",
            "other-profile",
            9,
            "",
            more=f"WARC-Profile: {PROFILES}/identical-payload-digest\r\n",
        ),
    )
    assert {
        record_id: (row.outcome, row.original_id, row.payload)
        for record_id, row in actual.items()
    } == {
        "usual": ("resolved", "tie-b", b"tie-b"),
        **dict.fromkeys(
            ["first", "undated", "unknown", "no-url"],
            ("no_earlier_response", None, None),
        ),
    }


def test_strongest_common_validator_takes_precedence(spark):
    cases = [
        ('ETag: "1"', 'etag: W/"1"', "", "resolved"),
        ('ETag: W/"1"', 'ETag: W/"1"', "", "resolved"),
        ('ETag: W/"1"', 'ETag: "1"', "", "validator_mismatch"),
        (
            'ETag: "1"\r\nLast-Modified: a',
            'ETag: "2"\r\nLast-Modified: a',
            "",
            "validator_mismatch",
        ),
        ('ETag: "1"\r\nLast-Modified: a', "Last-Modified: a", "", "resolved"),
        ("Last-Modified: a", "Last-Modified: b", "", "validator_mismatch"),
        ('ETag: "1"', "Last-Modified: a", "", "no_common_validator"),
        ("Server: x", "Server: x", "WARC-Payload-Digest: SHA1:abc\r\n", "resolved"),
        (
            'ETag: "1"',
            'ETag: "1"',
            "WARC-Payload-Digest: sha1:XYZ\r\n",
            "validator_mismatch",
        ),
    ]
    files = [
        response(
            "body",
            1,
            original_headers,
            url=f"{URL}{n}",
            more="WARC-Payload-Digest: sha1:ABC\r\n",
        )
        + revisit(str(n), 2, revisit_headers, warc_fields, url=f"{URL}{n}")
        for n, (original_headers, revisit_headers, warc_fields, _) in enumerate(cases)
    ]
    actual = resolved(spark, *files)
    assert [actual[str(n)].outcome for n in range(len(cases))] == [
        case[-1] for case in cases
    ]
    assert all(
        (row.payload is None) == (row.outcome != "resolved") for row in actual.values()
    )


def test_only_permitted_headers_are_updated(spark):
    original_headers = 'Content-Length: 4\r\ncache-control: a\r\nCache-Control: b\r\nVary: c\r\nETag: "1"'
    revisit_headers = (
        'Content-Length: 0\r\nContent-Encoding: gzip\r\nCACHE-CONTROL: d\r\nETag: "1"'
    )
    headers = resolved(
        spark,
        response("body", 1, original_headers),
        revisit("again", 2, revisit_headers),
    )["again"].headers
    assert headers == [
        ("Content-Length", "4"),
        ("Vary", "c"),
        ("CACHE-CONTROL", "d"),
        ("ETag", '"1"'),
    ]


def test_as_of_join_handles_skewed_url_across_partitions(spark, many_partitions):
    rng = Random(1)
    urls = [URL] * 20 + [f"{URL}{n}" for n in range(10)]
    visits = [
        (rng.choice(urls), rng.randrange(300), f"{n:03}", rng.random() < 0.05)
        for n in range(900)
    ]
    actual = resolved(
        spark,
        *(
            (response if is_response else revisit)(record_id, time, url=url)
            for url, time, record_id, is_response in visits
        ),
    )

    def find_original_id(url: str, time: int) -> str | None:
        earlier_responses = [
            visit
            for visit in visits
            if visit[3] and visit[0] == url and visit[1] < time
        ]
        return max(earlier_responses)[2] if earlier_responses else None

    expected = {
        record_id: find_original_id(url, time)
        for url, time, record_id, is_response in visits
        if not is_response
    }
    assert {record_id: row.original_id for record_id, row in actual.items()} == expected


def test_handles_nulls_duplicates_column_collisions_and_empty_input(spark):
    records = parse_warc_files(
        spark, [None, b"", *[response("x" * 3_000_000, 1) + revisit("again", 2)] * 2]
    )
    minimal_revisit = {
        "record_type": "revisit",
        "profile": f"{PROFILES}/server-not-modified",
    }
    null_records = create_report_df(
        spark,
        [
            [None] * len(records.columns),
            list(map(minimal_revisit.get, records.columns)),
        ],
        RECORD_SCHEMA,
    )
    actual = resolve_revisits(with_clashing_columns(records.union(null_records)))
    outcomes = sorted(actual.selectExpr("outcome", "length(payload)").collect())
    assert outcomes == [
        ("no_earlier_response", None),
        ("resolved", 3_000_000),
        ("resolved", 3_000_000),
    ]
    assert resolve_revisits(parse_warc_files(spark, [])).collect() == []
