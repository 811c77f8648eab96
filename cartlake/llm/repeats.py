"""Exact substring deduplication using longest previous factor (LPF) arrays.

A *window* is a substring of ``min_length`` bytes within one document. A suffix array over the whole corpus
would be many times its size, so suffixes are partitioned into groups that can be sorted independently:

1. Each window gets a content-based key, and consecutive windows with the same key form a *fragment*. Only
   keys are shuffled at first. A fragment with a unique key needs no further comparison.
2. The remaining fragments are joined to their bytes and grouped by key. Each task builds a suffix array
   over its fragments' windows. A window whose LPF equals its length duplicates an earlier one.
3. Hot keys are salted across several sub-buckets, called *lanes*. The first occurrence of each window in a
   lane is rekeyed on more of its bytes and compared again, until no key needs more than one lane.

Keys only co-locate candidates. Every match is verified against the bytes, so the result is exact.
"""

from itertools import chain
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    collect_list,
    count,
    expr,
    isnotnull,
    octet_length,
    struct,
    when,
)

from cartlake.frames import union_all
from cartlake.llm.batches import (
    Batches,
    flatten_binary_array,
    map_batches,
    map_groups,
    pieces,
    runs,
)
from cartlake.llm.corpus import (
    deduplicate_by_id,
    text_bytes,
    unpack_document,
    join_annotations,
)
from cartlake.llm.disk import sparing_disk
from cartlake.llm.suffix_array import (
    anchor_reach,
    anchored_fragments,
    longest_previous_factors,
)
from cartlake.operators.joins import lookup
from cartlake.sources.scratch import materialize, materialize_measured

# Target number of fragments per lane (salted sub-bucket of a key).
LANE_SIZE = 256

_PIECE_BYTES = 1 << 21
_FRAGMENTS_PER_ARRAY = 256
# Number of window classes that a hot key is split into on each iteration.
_FAN_OUT = 12

_SPANS_TYPE = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))


def _list_fragments(texts: DataFrame, length: int) -> DataFrame:
    def extract_fragments(batches: Batches) -> Batches:
        for batch in pieces(batches, "text", _PIECE_BYTES):
            if blocks := list(
                map(
                    pa.record_batch,
                    anchored_fragments(*flatten_binary_array(batch["text"]), length),
                )
            ):
                fragments = pa.concat_batches(blocks)
                yield fragments.set_column(
                    0, "doc_id", batch["doc_id"].take(fragments["row"])
                )

    return map_batches(
        texts,
        extract_fragments,
        "doc_id long, start long, windows long, anchor long, key long, echoes long",
    )


def _with_lanes(fragments: DataFrame, lane_size: int) -> DataFrame:
    """Keep fragments with a non-unique key and add the number of ``lanes`` that key needs."""
    duplicate_keys = fragments.groupBy("key").count().filter("count > 1")
    lane_counts = duplicate_keys.select(
        "key", F.ceil(col("count") / lane_size).alias("lanes")
    )
    return lookup(fragments, lane_counts.hint("shuffle_hash"), "key", "inner")


def _slice_byte_ranges(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.Array:
    buffer = data.tobytes()
    return pa.array(
        [buffer[start:end] for start, end in zip(starts.tolist(), ends.tolist())],
        pa.binary(),
    )


def _with_bytes(fragments: DataFrame, texts: DataFrame, length: int) -> DataFrame:
    def extract_bytes(batches: Batches) -> Batches:
        for batch in pieces(batches, "text", _PIECE_BYTES):
            data, offsets = flatten_binary_array(batch["text"])
            rows = np.repeat(np.arange(len(batch)), batch["wanted"].value_lengths())
            exploded = pa.RecordBatch.from_struct_array(batch["wanted"].flatten())
            starts = offsets[rows] + exploded["start"].to_numpy()
            slices = _slice_byte_ranges(
                data, starts, starts + exploded["windows"].to_numpy() + length - 1
            )
            result = exploded.append_column(
                "doc_id", batch["doc_id"].take(rows)
            ).append_column("bytes", slices)
            yield result.drop_columns("windows")

    fragment = struct("start", "windows", "anchor", "key", "lanes")
    by_doc = fragments.groupBy("doc_id").agg(collect_list(fragment).alias("wanted"))
    schema = "start long, anchor long, key long, lanes long, doc_id long, bytes binary"
    return map_batches(
        texts.join(materialize(by_doc, "wanted").hint("shuffle_hash"), "doc_id"),
        extract_bytes,
        schema,
    )


def _find_duplicate_runs(
    fragments: pa.RecordBatch, length: int, keep_first: bool
) -> Batches:
    """Yield runs of duplicate windows, then the runs that may still match in other lanes, with their ``bytes``."""
    fragments = fragments.sort_by([("doc_id", "ascending"), ("start", "ascending")])
    data, offsets = flatten_binary_array(fragments["bytes"])
    run_lengths = np.column_stack(
        [np.diff(offsets) - length + 1, np.full(len(fragments), length - 1)]
    ).ravel()

    def mark_window_starts(selected: np.ndarray) -> np.ndarray:
        mask = np.zeros((len(fragments), 2), bool)
        mask[selected, 0] = True
        return np.repeat(mask.ravel(), run_lengths)

    def mask_to_runs(mask: np.ndarray, with_bytes: bool) -> pa.RecordBatch:
        starts, ends = np.flatnonzero(np.diff(mask, prepend=False)).reshape(-1, 2).T
        rows = np.searchsorted(offsets, starts, "right") - 1
        relative_starts = starts - offsets[rows]
        slices = (
            _slice_byte_ranges(data, starts, ends + length - 1)
            if with_bytes
            else pa.nulls(len(rows), pa.binary())
        )
        return pa.record_batch(
            {
                "doc_id": fragments["doc_id"].take(rows),
                "start": fragments["start"].to_numpy()[rows] + relative_starts,
                "windows": ends - starts,
                "anchor": fragments["anchor"].to_numpy()[rows] - relative_starts,
                "bytes": slices,
            }
        )

    # Sort only the first occurrence of each fragment, and only if its key has several distinct fragments.
    content_ids = fragments["bytes"].dictionary_encode().indices.to_numpy()
    _, first_rows, counts = np.unique(
        content_ids, return_index=True, return_counts=True
    )
    _, key_ids, key_counts = np.unique(
        fragments["key"].to_numpy()[first_rows], return_inverse=True, return_counts=True
    )
    is_duplicate = mark_window_starts(np.delete(np.arange(len(fragments)), first_rows))
    is_match_source = mark_window_starts(first_rows[counts > 1])

    suffixes = np.flatnonzero(mark_window_starts(first_rows[key_counts[key_ids] > 1]))
    match_lengths, sources = longest_previous_factors(data, suffixes, length)
    is_duplicate[suffixes[match_lengths == length]] = True
    is_match_source[sources[match_lengths == length]] = True

    yield mask_to_runs(
        is_duplicate if keep_first else is_duplicate | is_match_source, with_bytes=False
    )
    yield mask_to_runs(
        mark_window_starts(fragments["lanes"].to_numpy() > 1) & ~is_duplicate,
        with_bytes=True,
    )


def _find_duplicate_runs_by_lane(
    fragments: DataFrame, length: int, keep_first: bool
) -> DataFrame:
    def process_lanes(batches: Batches) -> Batches:
        for batch in batches:
            lanes = batch["lane"].to_numpy()
            blocks = runs(np.searchsorted(lanes, lanes) // _FRAGMENTS_PER_ARRAY)
            yield pa.concat_batches(
                [
                    rows
                    for block in blocks
                    for rows in _find_duplicate_runs(batch[block], length, keep_first)
                ]
            )

    salted = fragments.withColumn(
        "lane", expr("xxhash64(key, pmod(xxhash64(doc_id, start), lanes))")
    )
    return map_groups(
        salted,
        "lane",
        process_lanes,
        "doc_id long, start long, windows long, anchor long, bytes binary",
    )


def _rekey_fragments(fragments: DataFrame, length: int, width: int) -> DataFrame:
    """Bin windows by anchor distance into classes of ``width``, and key each class by a hash of its shared bytes."""
    class_expr = f"explode(sequence((anchor - windows + 1) div {width}, anchor div {width})) AS class"
    return (
        fragments.selectExpr("*", class_expr)
        .selectExpr("*", f"anchor - class * {width} AS shared_start")
        .selectExpr(
            "*",
            f"greatest(shared_start - {width - 1}, 0) AS low",
            "least(shared_start, windows - 1) high",
        )
        .selectExpr(
            "doc_id",
            "start + low AS start",
            "anchor - low AS anchor",
            f"xxhash64(substring(bytes, shared_start + 1, {length - width + 1})) AS key",
            f"substring(bytes, low + 1, high - low + {length}) AS bytes",
        )
    )


def _find_repeated_windows(
    texts: DataFrame, length: int, keep_first: bool, lane_size: int
) -> DataFrame:
    """Return the runs of windows to remove, as ``doc_id``, ``start`` and the number of ``windows``."""
    all_fragments = materialize(_list_fragments(texts, length), "fragments")
    offset = "windows" if keep_first else "0"
    local_repeats = all_fragments.filter("echoes > 0")
    results = [
        local_repeats.selectExpr(
            "doc_id",
            f"start + {offset} AS start",
            f"windows + echoes - {offset} AS windows",
        )
    ]
    fragments = _with_bytes(_with_lanes(all_fragments, lane_size), texts, length)
    width = anchor_reach(length)
    while True:
        lane_runs = _find_duplicate_runs_by_lane(fragments, length, keep_first)
        lane_runs, metrics = materialize_measured(
            lane_runs, "repeats", undecided=count("bytes")
        )
        results.append(
            lane_runs.filter("bytes IS NULL").select("doc_id", "start", "windows")
        )
        if not metrics["undecided"]:
            return union_all(results)
        width = ceil(width / _FAN_OUT)
        fragments = _with_lanes(
            _rekey_fragments(lane_runs.filter("bytes IS NOT NULL"), length, width),
            lane_size,
        )


def _find_repeated_ranges(
    texts: DataFrame, min_length: int, keep_first: bool, lane_size: int
) -> DataFrame:
    """Return the ``covered`` byte ranges for each ``doc_id`` with repeats. Ranges are unsorted and may overlap."""
    if min_length < 8 or lane_size < 2:
        raise ValueError(
            "repeats must have at least 8 bytes, and lanes at least 2 fragments"
        )
    with sparing_disk(texts.sparkSession):
        repeated = _find_repeated_windows(texts, min_length, keep_first, lane_size)
    span = array("start", col("start") + col("windows") + (min_length - 1))
    return repeated.groupBy("doc_id").agg(collect_list(span).alias("covered"))


def _merge_spans(covered: list[list[int]] | None) -> list[tuple[int, int]]:
    boundaries = []
    for start, end in sorted(covered or ()):
        if boundaries and start <= boundaries[-1]:
            boundaries[-1] = max(boundaries[-1], end)
        else:
            boundaries += [start, end]
    return list(zip(boundaries[::2], boundaries[1::2]))


def _remove_spans(text: bytes, spans: list[tuple[int, int]]) -> bytes:
    boundaries = [0, *chain.from_iterable(spans), len(text)]
    return b"".join(
        text[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
    )


def _remove_spans_from_batches(batches: Batches) -> Batches:
    for batch in pieces(batches, "text", _PIECE_BYTES):
        spans = list(map(_merge_spans, batch["covered"].to_pylist()))
        deduped_texts = list(map(_remove_spans, batch["text"].to_pylist(), spans))
        result = batch.select(["doc_id", "n_bytes"]).append_column(
            "spans", pa.array(spans, _SPANS_TYPE)
        )
        yield result.append_column("kept", pa.array(deduped_texts, pa.binary()))


def _align_to_char_boundaries(text: bytes, start: int, end: int) -> tuple[int, int]:
    """Shrink a span to UTF-8 character boundaries. Continuation bytes have the form 10xxxxxx."""
    while start < end and text[start] >> 6 == 0b10:
        start += 1
    while start < end < len(text) and text[end] >> 6 == 0b10:
        end -= 1
    return start, end


def _remove_char_aligned_spans(texts: pa.Array, covered: pa.Array) -> pa.Array:
    def remove_ranges(text: bytes, ranges: list[list[int]] | None) -> bytes:
        return _remove_spans(
            text,
            [_align_to_char_boundaries(text, *span) for span in _merge_spans(ranges)],
        )

    return pa.array(
        [
            remove_ranges(text.as_py(), ranges.as_py())
            for text, ranges in zip(texts, covered)
        ],
        pa.binary(),
    )


def remove_repeats(
    docs: DataFrame,
    min_length: int = 200,
    keep_first: bool = True,
    lane_size: int = LANE_SIZE,
) -> DataFrame:
    """Remove repeats and return each ``doc_id``'s input ``n_bytes``, merged removed ``spans`` and ``kept`` bytes.

    A byte is removed if it is part of a ``min_length``-byte window that also occurs earlier in any document,
    ordered by id and then offset. If ``keep_first`` is false, the first occurrence is removed too. Matches are
    computed on the original input, may overlap, and never cross document boundaries. A span may split a
    multi-byte character, so ``kept`` is binary.

    Null text is treated as empty, and texts shorter than ``min_length`` are unchanged. Rows with a null id
    are dropped and the rest are deduplicated by id (see ``deduplicate_by_id``). Other columns are ignored.
    """
    texts = deduplicate_by_id(docs).select("doc_id", text_bytes().alias("text"))
    covered = _find_repeated_ranges(texts, min_length, keep_first, lane_size)
    annotated = texts.join(covered.hint("shuffle_hash"), "doc_id", "left")
    return map_batches(
        annotated.withColumn("n_bytes", octet_length("text").cast("long")),
        _remove_spans_from_batches,
        "doc_id long, n_bytes long, spans array<struct<start: long, end: long>>, kept binary",
    )


def deduplicate_passages(docs: DataFrame, min_length: int = 200) -> DataFrame:
    """Remove repeated passages from each document's ``text``, keeping the first occurrence in the corpus.

    Partially covered characters are preserved, so valid UTF-8 stays valid. Null text stays null, and fully
    duplicated documents are kept with empty text. Matching and id handling follow ``remove_repeats``.
    """
    docs = deduplicate_by_id(docs)
    covered = _find_repeated_ranges(
        docs.select("doc_id", text_bytes().alias("text")), min_length, True, LANE_SIZE
    )
    annotated = join_annotations(docs, covered).withColumn("text", col("document.text"))
    deduped_text = arrow_udf(_remove_char_aligned_spans, "binary")(
        text_bytes(), "covered"
    ).cast("string")
    return unpack_document(annotated, text=when(isnotnull("text"), deduped_text))
