"""Test token counting and sequence packing against reference tokenizers run on unchunked text."""

import json
import os
from functools import cache
from itertools import groupby
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from cartlake.llm.chunk_encoders import chunk_encoder
from cartlake.llm.encoder import TOKEN_ID_DTYPE, Encoder, resolve_tokenizer_path
from cartlake.llm.packing import pack, assemble_sequences
from cartlake.llm.token_counts import count_tokens
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    corpus,
    generate_text,
    make_docs_with_edge_case_ids,
)

BYTES = "byte_bpe_50k.json"
WORDS = "word_bpe_49k.json"
PIECES = "piece_bpe_32k.model"
TRICKY_PIECES = [
    *" \n\t\r\x0b\x1c\x85\u00a0\u2003\u3000\u180e'sa1.Σ\u0301\u0323漢",
    "re",
    "<|",
    "<|endoftext|>",
]


@cache
def library(name: str) -> Tokenizer:
    return Tokenizer.from_file(resolve_tokenizer_path(name))


@cache
def encoder(name: str) -> Encoder:
    return Encoder(Path(resolve_tokenizer_path(name)).read_text())


@cache
def piece_library() -> SentencePieceProcessor:
    return SentencePieceProcessor(model_file=resolve_tokenizer_path(PIECES))


def reference_token_ids(name: str, text: str | None) -> list[int]:
    if name == PIECES:
        return piece_library().encode(text or "")
    return library(name).encode(text or "", add_special_tokens=False).ids


def as_ids(data: bytes) -> list[int]:
    return np.frombuffer(data, TOKEN_ID_DTYPE).tolist()


@pytest.mark.parametrize("name", [BYTES, WORDS])
@settings(deadline=None, max_examples=400)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(TRICKY_PIECES)).map("".join) | st.text(), max_size=4
    )
)
def test_cached_segment_encoding_matches_reference(name, texts):
    encoded = encoder(name).encode(pa.array(texts, pa.string())).to_pylist()
    assert list(map(as_ids, encoded)) == [
        reference_token_ids(name, text) for text in texts
    ]


@settings(deadline=None, max_examples=300)
@given(
    parts=st.lists(
        st.sampled_from([*TRICKY_PIECES, "\u2581", "<s>", "the"]) | st.text(max_size=3),
        min_size=2,
    )
)
def test_tokens_after_safe_boundary_are_independent_of_chunk_start(parts):
    piece_encoder = chunk_encoder(Path(resolve_tokenizer_path(PIECES)).read_bytes())
    chunk = "".join(parts[1:])
    (ids, boundaries), reference_ids = piece_encoder.encode(chunk), reference_token_ids(
        PIECES, "".join(parts)
    )
    for token_index, offset in boundaries:
        assert (
            not piece_encoder.is_safe(chunk, offset)
            or ids[token_index:] == reference_ids[token_index - len(ids) :]
        )


@pytest.mark.parametrize("name", [BYTES, WORDS, PIECES])
def test_chunked_token_counts_match_reference(spark, name):
    rng = Random(1)
    texts = [
        generate_text(rng, 3000),
        "漢字かな、" * 400,
        generate_text(rng, 400) + "z" * 300 + generate_text(rng, 400),
        "a" * 5000,
        "x" + " " * 900 + "y",
        "<|endoftext|>" * 200,
        "e" + "\u0323" * 300 + "\u0302 tail",
        *("".join(rng.choices(TRICKY_PIECES, k=1500)) for _ in range(30)),
        *EDGE_CASE_TEXTS,
    ]
    counts = count_tokens(
        corpus(spark, texts),
        resolve_tokenizer_path(name),
        chunk_chars=101,
        overlap_chars=64,
    )
    expected = [
        (len((text or "").encode()), len(reference_token_ids(name, text)))
        for text in texts
    ]
    assert collect_by_doc_id(counts, "n_bytes", "n_tokens") == dict(enumerate(expected))
    chunk_counts = collect_by_doc_id(counts, "n_chunks")
    assert (
        chunk_counts[0] > 100 and chunk_counts[1] > 10
    ), "these splice at the first width"
    assert (
        1 < chunk_counts[2] < 10 and chunk_counts[3] == 1
    ), "these need wider overlaps"


def test_count_tokens_handles_large_text_edge_case_ids_and_empty_input(spark):
    large_text = generate_text(Random(2), 150_000)
    counts = count_tokens(
        make_docs_with_edge_case_ids(spark, large_text), resolve_tokenizer_path(BYTES)
    )
    assert collect_by_doc_id(counts, "n_tokens") == dict.fromkeys(
        [1, 2], len(reference_token_ids(BYTES, large_text))
    )
    assert (
        count_tokens(corpus(spark, []), resolve_tokenizer_path(BYTES)).collect() == []
    )


def test_invalid_utf8_bytes_count_as_replacement_characters(spark):
    # The text intentionally contains invalid UTF-8.
    malformed_docs = spark.sql("SELECT 1L AS doc_id, string(X'61FF62') AS text")
    assert count_tokens(
        malformed_docs, resolve_tokenizer_path(BYTES)
    ).first().n_tokens == len(reference_token_ids(BYTES, "a\ufffdb"))


def test_rejects_tokenizer_without_known_safe_boundaries(spark, tmp_path):
    tokenizer_config = json.loads(Path(resolve_tokenizer_path(BYTES)).read_text())
    tokenizer_config["pre_tokenizer"]["use_regex"] = False
    (tmp_path / "other.json").write_text(json.dumps(tokenizer_config))
    with pytest.raises(ValueError, match="safe"):
        count_tokens(corpus(spark, ["text"]), os.fspath(tmp_path / "other.json"))


def test_packing_is_contiguous_and_lossless(spark):
    rng = Random(3)
    texts = [
        *EDGE_CASE_TEXTS,
        "a " * 63,
        *(generate_text(rng, rng.randrange(90)) for _ in range(40)),
        generate_text(rng, 9000),
    ]
    packed = pack(
        corpus(spark, texts),
        resolve_tokenizer_path(WORDS),
        end_id=1,
        sequence_length=64,
    )
    sorted_pieces = sorted(
        packed.collect(), key=lambda piece: (piece.sequence_id, piece.offset)
    )
    global_offset = 0
    for piece in sorted_pieces:
        assert (piece.sequence_id, piece.offset) == divmod(global_offset, 64)
        assert 0 < piece.length == len(as_ids(piece.ids)) <= 64 - piece.offset
        assert piece.doc_offset + piece.start == global_offset
        global_offset += piece.length
    pieces_by_doc = groupby(
        sorted_pieces, key=lambda piece: (piece.doc_id, piece.doc_tokens)
    )
    restored = sorted(
        (*key, as_ids(b"".join(piece.ids for piece in pieces)))
        for key, pieces in pieces_by_doc
    )
    expected = [[*reference_token_ids(WORDS, text), 1] for text in texts]
    assert restored == [(doc_id, len(ids), ids) for doc_id, ids in enumerate(expected)]

    sequences = (
        assemble_sequences(packed, pad_id=7, sequence_length=64)
        .orderBy("sequence_id")
        .collect()
    )
    all_ids = as_ids(b"".join(piece.ids for piece in sorted_pieces))
    assert as_ids(b"".join(sequence.ids for sequence in sequences)) == all_ids + [7] * (
        -global_offset % 64
    )
    boundaries = [
        tuple(boundary) for sequence in sequences for boundary in sequence.boundaries
    ]
    assert boundaries == [
        (piece.offset, piece.doc_id, piece.start, piece.length)
        for piece in sorted_pieces
    ]


def test_packs_rows_with_null_or_duplicate_ids(spark):
    pieces = pack(
        make_docs_with_edge_case_ids(spark, "a"),
        resolve_tokenizer_path(WORDS),
        end_id=1,
    ).collect()
    assert sorted(piece.doc_id or 0 for piece in pieces) == [0, 1, 1, 2, 2]
    assert len({piece.doc_offset for piece in pieces}) == 5
    assert (
        pack(corpus(spark, []), resolve_tokenizer_path(WORDS), end_id=1).collect() == []
    )
