"""Compute exact token counts for documents of any length by splicing overlapping chunks.

Long documents are split into overlapping chunks, which separate tasks encode with offsets. Tokens near
a chunk's edges may be wrong, so adjacent chunks are spliced at a *stable boundary*: a position in their
overlap where both have a safe boundary (see ``chunk_encoders``) with the same token ids on either
side. This is exact by induction from the first chunk: the left chunk has all the context that determines
the tokens before that position, so the full text has a boundary there too; and the tokenizer resets at
the boundary, so the right chunk matches the full text from there on.

If an overlap has no stable boundary, e.g. inside a very long word, the document is retried with a
larger overlap. In the worst case it is encoded as a single chunk.
"""

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, every, expr, isnull, lead, length, when

from cartlake.frames import union_all
from cartlake.llm.batches import Batches, map_batches, pieces, spread
from cartlake.llm.chunk_encoders import (
    ChunkEncoder,
    broadcast_tokenizer_definition,
    chunk_encoder,
)
from cartlake.llm.corpus import deduplicate_by_id
from cartlake.llm.encoder import encodable_text
from cartlake.sources.scratch import materialize_measured

_OVERLAP_GROWTH_FACTOR = 16
_PIECE_BYTES = 1 << 21

# Maps each stable boundary (keyed by overlap offset and adjacent token ids) to the token count before it.
_BOUNDARY_MAP_TYPE = pa.map_(pa.string(), pa.int64())
_CHUNK_SCHEMA = "doc_id long, n_bytes long, chunk int, n_chunks int"


def _split_into_chunks(batches: Batches, stride: int, overlap: int) -> Batches:
    """Start a chunk every ``stride`` characters. All but the last extend ``overlap`` characters into the next."""
    for batch in pieces(batches, "text", _PIECE_BYTES):
        chunks = []
        for document in batch.to_pylist():
            starts = range(0, len(document["text"]) - overlap, stride)
            for chunk_index, start in enumerate(starts):
                text = document["text"][start : start + stride + overlap]
                chunks.append(
                    document
                    | {"chunk": chunk_index, "n_chunks": len(starts), "text": text}
                )
        yield pa.RecordBatch.from_pylist(chunks, batch.schema)


def _chunk_documents(docs: DataFrame, stride: int, overlap: int) -> DataFrame:
    """Split documents into chunks. Only multi-chunk documents are shuffled, to distribute them across the cluster."""
    unsplit = docs.selectExpr(
        "doc_id", "bigint(octet_length(text)) n_bytes", "0 chunk", "1 n_chunks", "text"
    )
    is_long = (col("n_bytes") > stride + overlap) & (length("text") > stride + overlap)
    chunks = map_batches(
        unsplit.filter(is_long),
        lambda batches: _split_into_chunks(batches, stride, overlap),
        f"{_CHUNK_SCHEMA}, text string",
    )
    return unsplit.filter(~is_long).unionByName(spread(chunks, "doc_id", "chunk"))


def _encode_with_offsets(
    encoder: ChunkEncoder, text: str, overlap: int
) -> tuple[int, list, list]:
    """Return a chunk's token count and the stable boundaries in its first and last ``overlap`` characters."""
    (ids, boundaries), margin = encoder.encode(text), encoder.margin

    def iter_stable_boundaries(overlap_start: int) -> Iterator[tuple[str, int]]:
        for token_index, offset in boundaries:
            if (
                margin <= offset - overlap_start <= overlap - margin
                and encoder.is_safe(text, offset)
            ):
                yield f"{offset - overlap_start} {ids[token_index - 1]} {ids[token_index]}", token_index

    head, tail = (
        list(dict(iter_stable_boundaries(start)).items())
        for start in (0, len(text) - overlap)
    )
    return len(ids), head, tail


def _encode(batches: Batches, tokenizer_def: Broadcast, overlap: int) -> Batches:
    encoder = chunk_encoder(tokenizer_def.value)
    for batch in pieces(batches, "text", _PIECE_BYTES):
        # Single-chunk documents do not need offsets.
        is_multi_chunk = pc.greater(batch["n_chunks"], 1)
        results = [
            (count, [], [])
            for count in encoder.count(pc.if_else(is_multi_chunk, "", batch["text"]))
        ]
        for row in pc.indices_nonzero(is_multi_chunk).to_pylist():
            results[row] = _encode_with_offsets(
                encoder, batch["text"][row].as_py(), overlap
            )
        counts, heads, tails = zip(*results)
        yield (
            batch.drop_columns("text")
            .append_column("tokens", pa.array(counts, pa.int64()))
            .append_column("head", pa.array(heads, _BOUNDARY_MAP_TYPE))
            .append_column("tail", pa.array(tails, _BOUNDARY_MAP_TYPE))
        )


def _count_tokens_single_pass(
    docs: DataFrame, tokenizer_def: Broadcast, stride: int, overlap: int
) -> DataFrame:
    """Return one row per document, with a null ``n_tokens`` if any overlap could not be spliced."""
    encoded = map_batches(
        _chunk_documents(docs, stride, overlap),
        lambda batches: _encode(batches, tokenizer_def, overlap),
        f"{_CHUNK_SCHEMA}, tokens long, head map<string, long>, tail map<string, long>",
    )
    chunks = encoded.withColumn(
        "next_head", lead("head").over(Window.partitionBy("doc_id").orderBy("chunk"))
    )
    chunks = chunks.withColumn(
        "splice",
        expr("array_min(array_intersect(map_keys(tail), map_keys(next_head)))"),
    )
    # Count a chunk's tokens up to the splice point, minus those the next chunk counts before that point.
    net_tokens = expr(
        "IF(chunk = n_chunks - 1, tokens, tail[splice] - next_head[splice])"
    )
    return chunks.groupBy("doc_id", "n_bytes", "n_chunks").agg(
        when(every(net_tokens.isNotNull()), F.sum(net_tokens)).alias("n_tokens")
    )


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str,
    chunk_chars: int = 32_768,
    overlap_chars: int = 256,
) -> DataFrame:
    """Return ``n_bytes``, ``n_tokens`` and ``n_chunks`` (the number of spliced chunks) for each ``doc_id``.

    The tokenizer is a ``tokenizers`` file or a SentencePiece ``.model``. Counts match encoding the full
    text with that library without adding special tokens; special-token strings in the text get the
    library's default handling. Null or empty text has zero tokens. Rows with a null id are dropped, and
    the rest are deduplicated by id (see ``deduplicate_by_id``). Other columns are ignored.
    """
    if overlap_chars < 1:
        raise ValueError("chunks must overlap")
    tokenizer_def = broadcast_tokenizer_definition(docs.sparkSession, tokenizer_path)
    texts = deduplicate_by_id(docs).select("doc_id", encodable_text().alias("text"))
    pending = texts
    overlap = overlap_chars
    completed = []
    while True:
        attempt = _count_tokens_single_pass(
            pending, tokenizer_def, max(chunk_chars, overlap), overlap
        )
        counts, metrics = materialize_measured(
            attempt, "token-counts", failed=count_if(isnull("n_tokens"))
        )
        completed.append(counts.filter("n_tokens IS NOT NULL"))
        if not metrics["failed"]:
            return union_all(completed).select(
                "doc_id", "n_bytes", "n_tokens", "n_chunks"
            )
        pending = texts.join(counts.filter("n_tokens IS NULL"), "doc_id", "semi")
        overlap *= _OVERLAP_GROWTH_FACTOR
