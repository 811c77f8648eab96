"""Resolve a crawl's "304 Not Modified" revisit records to full responses.

A revisit has no payload: it refers to the latest earlier full response for the same URL. This as-of join
is implemented as one global sort by URL and time, with a running count of responses linking each revisit
to the preceding response. The sort is range-partitioned, so a heavily skewed URL is spread across many
tasks. Payloads are shuffled only once, in the final join.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    exists,
    expr,
    get,
    isnull,
    lower,
    monotonically_increasing_id,
    struct,
    when,
    xxhash64,
)

from cartlake.llm.disk import sparing_disk
from cartlake.operators.joins import lookup
from cartlake.operators.ranking import with_running_total
from cartlake.sources.scratch import materialize

# Headers that a 304 response may update (RFC 9110, section 15.4.5). Connection headers and those describing
# the stored payload, such as Content-Length and Content-Encoding, keep their original values.
UPDATABLE_HEADERS = (
    "cache-control",
    "content-location",
    "date",
    "etag",
    "expires",
    "last-modified",
    "vary",
)

_IS_FULL_RESPONSE = """record_type = 'response' AND status = 200 AND is_truncated IS NOT TRUE
    AND canonical_url IS NOT NULL AND date IS NOT NULL"""
_IS_REVISIT = (
    "record_type = 'revisit' AND profile LIKE '%/revisit/server-not-modified%'"
)


def _get_header(name: str) -> Column:
    return get(F.filter("headers", lambda header: lower(header["name"]) == name), 0)[
        "value"
    ]


def _materialize_captures(records: DataFrame) -> DataFrame:
    """Materialize full responses and revisits with a surrogate ``row`` key, as record ids may be null or duplicated."""
    captures = records.filter(f"({_IS_FULL_RESPONSE}) OR ({_IS_REVISIT})").select(
        monotonically_increasing_id().alias("row"),
        (col("record_type") == "response").cast("int").alias("is_response"),
        *("record_id", "url", "canonical_url", "date", "payload_digest", "payload"),
        coalesce("headers", array()).alias("headers"),
        _get_header("etag").alias("etag"),
        _get_header("last-modified").alias("last_modified"),
        xxhash64("headers", "payload").alias("content_hash"),
    )
    return materialize(captures, "captures")


def _match_original_responses(captures: DataFrame) -> DataFrame:
    """Map each revisit's ``row`` to the ``original_row`` of the latest earlier response, dropping unmatched rows."""
    sort_cols = [
        "canonical_url",
        "date",
        "is_response",
        "record_id",
        "content_hash",
        "row",
    ]
    timeline = with_running_total(captures.select(*sort_cols), sort_cols, "is_response")
    join_keys = ["canonical_url", "running_total"]
    responses = timeline.filter("is_response = 1").select(
        *join_keys, col("row").alias("original_row")
    )
    return lookup(
        timeline.filter("is_response = 0"), responses, join_keys, "inner"
    ).select("row", "original_row")


def _validation_outcome() -> Column:
    """Validate a revisit using the first validator both records have: ETag, Last-Modified, then payload digest.

    Per RFC 9111, section 4.3.4, a strong ETag must match exactly, while a weak ETag is compared by value.
    """
    weak_match = "etag = 'W/' || original.etag"
    same_digest = "upper(payload_digest) = upper(original.payload_digest)"
    is_match = f"coalesce(etag = original.etag OR {weak_match}, last_modified = original.last_modified, {same_digest})"
    return (
        when(isnull("original"), "no_earlier_response")
        .when(expr(f"NOT {is_match} OR NOT {same_digest}"), "validator_mismatch")
        .when(expr(is_match), "resolved")
        .otherwise("no_common_validator")
    )


def _merge_headers() -> Column:
    def is_updatable(header: Column) -> Column:
        return lower(header["name"]).isin(*UPDATABLE_HEADERS)

    def is_replaced(old: Column) -> Column:
        return is_updatable(old) & exists(
            "headers", lambda new: lower(new["name"]) == lower(old["name"])
        )

    unchanged = F.filter(
        "original.headers", lambda old: ~is_replaced(old).eqNullSafe(True)
    )
    return concat(unchanged, F.filter("headers", is_updatable))


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Return one row per not-modified revisit in the output of ``parse_warc``, including duplicates.

    ``original_id`` and ``original_date`` identify the latest complete 200 response with the same canonical
    URL and a strictly earlier date, breaking ties by the largest record id. ``outcome`` is 'resolved',
    'validator_mismatch', 'no_common_validator' or 'no_earlier_response'; the last also covers revisits
    with a null URL or date. Resolved rows get the original's ``payload`` and ``headers``, updated with the
    revisit's ``UPDATABLE_HEADERS``. Unresolved rows keep their own headers and have a null payload.
    Extra columns are ignored.
    """
    with sparing_disk(records.sparkSession):
        captures = _materialize_captures(records)
        matches = materialize(_match_original_responses(captures), "originals")
    original = struct(
        "record_id",
        "date",
        "etag",
        "last_modified",
        "payload_digest",
        "headers",
        "payload",
    )
    originals = captures.filter("is_response = 1").select(
        col("row").alias("original_row"), original.alias("original")
    )
    revisits = captures.filter("is_response = 0").join(matches, "row", "left")
    # Avoid skew on null join keys: unmatched revisits use their own row id, which matches no response.
    revisits = revisits.withColumn("original_row", coalesce("original_row", "row"))
    validated = lookup(revisits, originals, "original_row").withColumn(
        "outcome", _validation_outcome()
    )
    is_resolved = col("outcome") == "resolved"
    return validated.select(
        *("record_id", "url", "canonical_url", "date", "outcome"),
        col("original.record_id").alias("original_id"),
        col("original.date").alias("original_date"),
        when(is_resolved, _merge_headers()).otherwise(col("headers")).alias("headers"),
        when(is_resolved, col("original.payload")).alias("payload"),
    )
