"""Pack documents into fixed-length training sequences by concatenating and splitting their tokens.

The first pass tokenizes each partition once and materializes the ids with partition-local offsets.
Prefix sums over the partition totals convert those to offsets in one global stream, and the second
pass splits at every multiple of the sequence length. Neither pass shuffles tokens, and only the
final sequence can be short.
"""

from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    broadcast,
    col,
    collect_list,
    concat,
    expr,
    lit,
    rpad,
    struct,
    transform,
)

from cartlake.frames import create_report_df
from cartlake.llm.batches import (
    Batches,
    build_binary_array,
    flatten_binary_array,
    map_batches,
    pieces,
)
from cartlake.llm.encoder import (
    TOKEN_ID_DTYPE,
    broadcast_tokenizer,
    encodable_text,
    worker_encoder,
)
from cartlake.sources.scratch import materialize

_PIECE_BYTES = 1 << 21

_ENCODED_SCHEMA = "doc_id long, part int, part_offset long, doc_tokens long, ids binary"
_PIECES_SCHEMA = (
    "doc_id long, doc_offset long, doc_tokens long, start long, length long, ids binary"
)


def _id_bytes(token_id: int) -> bytes:
    return np.array(token_id, TOKEN_ID_DTYPE).tobytes()


def _encode(batches: Batches, tokenizer_bc: Broadcast, end_id: int) -> Batches:
    encoder = worker_encoder(tokenizer_bc.value)
    partition_id = TaskContext.get().partitionId()
    offset = 0
    eos_bytes, separator = pa.array([_id_bytes(end_id), b""], pa.large_binary())
    for batch in pieces(batches, "text", _PIECE_BYTES):
        ids = pc.binary_join_element_wise(
            encoder.encode(batch["text"]), eos_bytes, separator
        )
        doc_tokens = pc.binary_length(ids).to_numpy() // TOKEN_ID_DTYPE.itemsize
        end_offsets = offset + np.cumsum(doc_tokens)
        offset = end_offsets[-1]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "part": np.full(len(batch), partition_id, np.int32),
                "part_offset": end_offsets - doc_tokens,
                "doc_tokens": doc_tokens,
                "ids": ids.cast(pa.binary()),
            }
        )


def _compute_partition_offsets(encoded: DataFrame) -> DataFrame:
    """Return each partition's global start offset. One row per partition is small enough to broadcast."""
    totals = dict(sorted(encoded.groupBy("part").agg(F.sum("doc_tokens")).collect()))
    start_offsets = zip(totals, accumulate(totals.values(), initial=0))
    return create_report_df(
        encoded.sparkSession, start_offsets, "part int, part_start long"
    )


def _split_at_sequence_boundaries(batches: Batches, seq_len: int) -> Batches:
    for batch in pieces(batches, "ids", _PIECE_BYTES):
        offsets = batch["doc_offset"].to_numpy()
        doc_tokens = batch["doc_tokens"].to_numpy()
        chunk_counts = (offsets + doc_tokens - 1) // seq_len - offsets // seq_len + 1
        doc_indices = np.repeat(np.arange(len(batch)), chunk_counts)
        chunk_indices = (
            np.arange(len(doc_indices))
            - (np.cumsum(chunk_counts) - chunk_counts)[doc_indices]
        )
        window_starts = chunk_indices * seq_len - offsets[doc_indices] % seq_len
        starts = np.maximum(window_starts, 0)
        ends = np.minimum(window_starts + seq_len, doc_tokens[doc_indices])
        ids, id_starts = flatten_binary_array(batch["ids"])
        byte_offsets = np.append(
            id_starts[doc_indices] + starts * TOKEN_ID_DTYPE.itemsize, len(ids)
        )
        yield (
            batch.drop_columns("ids")
            .take(doc_indices)
            .append_column("start", pa.array(starts))
            .append_column("length", pa.array(ends - starts))
            .append_column(
                "ids", build_binary_array(ids, byte_offsets).cast(pa.binary())
            )
        )


def pack(
    docs: DataFrame, tokenizer_path: str, end_id: int, sequence_length: int = 2048
) -> DataFrame:
    """Tokenize documents and split them at sequence boundaries, returning one row per chunk.

    Each document has ``doc_tokens`` token ids, ending with ``end_id``; null or empty text yields only
    that id. A chunk holds ``length`` tokens from ``start``, as little-endian 32-bit ``ids``, and begins
    at ``offset`` in ``sequence_id``. Every row is packed, in partition order, even with a null or
    duplicate ``doc_id``, because a mix repeats documents on purpose. ``doc_offset``, the row's global
    token offset, distinguishes such rows. Other columns are ignored.

    Offsets are read back from a materialized table, so they are stable across task retries.
    """
    tokenizer_bc = broadcast_tokenizer(docs.sparkSession, tokenizer_path)
    texts = docs.select(col("doc_id").cast("long"), encodable_text().alias("text"))
    encoded = materialize(
        map_batches(
            texts, lambda rows: _encode(rows, tokenizer_bc, end_id), _ENCODED_SCHEMA
        ),
        "ids",
    )
    with_offsets = encoded.join(
        broadcast(_compute_partition_offsets(encoded)), "part"
    ).selectExpr(
        "doc_id", "part_start + part_offset AS doc_offset", "doc_tokens", "ids"
    )
    return map_batches(
        with_offsets,
        lambda rows: _split_at_sequence_boundaries(rows, sequence_length),
        _PIECES_SCHEMA,
    ).withColumns(
        {
            "sequence_id": expr(f"(doc_offset + start) div {sequence_length}"),
            "offset": expr(f"(doc_offset + start) % {sequence_length}"),
        }
    )


def assemble_sequences(
    packed: DataFrame, pad_id: int, sequence_length: int = 2048
) -> DataFrame:
    """Assemble the chunks from ``pack`` into one row per ``sequence_id``, with padded ``ids`` and ``boundaries``."""
    sorted_chunks = array_sort(
        collect_list(struct("offset", "doc_id", "start", "length", "ids"))
    )
    sequences = packed.groupBy("sequence_id").agg(
        sorted_chunks.alias("pieces"), F.sum("length").alias("n_tokens")
    )
    concatenated_ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    sequence_bytes = lit(sequence_length * TOKEN_ID_DTYPE.itemsize)
    return sequences.select(
        "sequence_id",
        "n_tokens",
        rpad(concatenated_ids, sequence_bytes, lit(_id_bytes(pad_id))).alias("ids"),
        transform("pieces", lambda chunk: chunk.dropFields("ids")).alias("boundaries"),
    )
