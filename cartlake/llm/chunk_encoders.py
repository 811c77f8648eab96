"""Tokenizer adapters that find the token boundaries at which encoded chunks can be spliced.

An encoder returns a chunk's token ids and the boundaries where tokenization restarts. A boundary is safe
if it lies at least ``margin`` characters inside the chunk and ``is_safe`` accepts the characters around it.
"""

import unicodedata
from functools import lru_cache
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from sentencepiece import SentencePieceProcessor

from cartlake.llm.encoder import TOKEN_ID_DTYPE, broadcast_tokenizer, worker_encoder

# The symbol SentencePiece uses to represent a space.
_SPACE_MARK = "\N{LOWER ONE EIGHTH BLOCK}"


class EncodedChunk(NamedTuple):
    """A chunk's token ``ids`` and its ``boundaries``, as (token index, start character offset) pairs."""

    ids: list[int]
    boundaries: list[tuple[int, int]]


def _find_label_boundaries(
    labels: list[int], offsets: list[tuple[int, int]]
) -> list[tuple[int, int]]:
    return [
        (token_index, offsets[token_index][0])
        for token_index in (np.flatnonzero(np.diff(labels)) + 1).tolist()
    ]


class PreTokenizedEncoder:
    """Encoder for a ``tokenizers`` file. Its split pattern is stateless, so tokenization restarts at each pre-token."""

    def __init__(self, definition: str) -> None:
        self._encoder = worker_encoder(definition)
        added_tokens = self._encoder.tokenizer.get_added_tokens_decoder().values()
        # The pattern looks ahead at most three characters past a pre-token.
        self.margin = 3 + max((len(token.content) for token in added_tokens), default=0)

    def count(self, texts: pa.Array) -> list[int]:
        return [
            size // TOKEN_ID_DTYPE.itemsize
            for size in pc.binary_length(self._encoder.encode(texts)).to_pylist()
        ]

    def encode(self, text: str) -> EncodedChunk:
        encoded = self._encoder.tokenizer.encode(text, add_special_tokens=False)
        return EncodedChunk(
            encoded.ids, _find_label_boundaries(encoded.word_ids, encoded.offsets)
        )

    def is_safe(self, text: str, offset: int) -> bool:
        """Reject a boundary at a combining mark, which normalization may compose with a letter any distance back."""
        return not unicodedata.combining(text[offset])


class SentencePieceEncoder:
    """Encoder for SentencePiece BPE. There are no pre-tokens; tokenization restarts wherever no merge can cross."""

    # Maximum number of characters spanned by a Unicode normalization rule.
    margin = 8

    def __init__(self, definition: bytes) -> None:
        self._model = model = SentencePieceProcessor(model_proto=definition)
        pieces = [
            model.id_to_piece(piece_id)
            for piece_id in range(len(model))
            if not model.is_byte(piece_id)
        ]
        self._joinable = {
            piece[start : start + 2]
            for piece in pieces
            for start in range(len(piece) - 1)
        }

    def count(self, texts: pa.Array) -> list[int]:
        return [len(self._model.encode(text)) for text in texts.to_pylist()]

    def encode(self, text: str) -> EncodedChunk:
        """Encode a chunk. Return no boundaries if normalization alters it, since ``is_safe`` checks the raw text."""
        encoded = self._model.encode_as_offset_mapping(text)
        escaped_text = text.replace(" ", _SPACE_MARK)
        offsets = encoded["offsets"]
        if self._model.normalize(text) not in (
            escaped_text,
            _SPACE_MARK + escaped_text,
        ):
            return EncodedChunk(encoded["ids"], [])
        return EncodedChunk(
            encoded["ids"],
            _find_label_boundaries([start for start, _ in offsets], offsets),
        )

    def is_safe(self, text: str, offset: int) -> bool:
        """Check that no vocabulary piece contains the character bigram that spans ``offset``."""
        return (
            text[offset - 1 : offset + 1].replace(" ", _SPACE_MARK)
            not in self._joinable
        )


ChunkEncoder = PreTokenizedEncoder | SentencePieceEncoder


def broadcast_tokenizer_definition(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast a SentencePiece ``.model`` or a ``tokenizers`` file to the executors."""
    if Path(path).suffix != ".model":
        return broadcast_tokenizer(spark, path)
    definition = Path(path).read_bytes()
    model = SentencePieceProcessor(model_proto=definition)
    # BPE scores are integer merge ranks. A unigram model sums floats, so rounding depends on all preceding text.
    if not all(
        model.get_score(piece_id).is_integer() for piece_id in range(len(model))
    ):
        raise ValueError(f"{path} is no BPE model, so no cut is known to be safe")
    return spark.sparkContext.broadcast(definition)


@lru_cache(maxsize=1)
def chunk_encoder(definition: str | bytes) -> ChunkEncoder:
    """Return this Python worker's cached encoder for a definition from ``broadcast_tokenizer_definition``."""
    return (
        SentencePieceEncoder(definition)
        if isinstance(definition, bytes)
        else PreTokenizedEncoder(definition)
    )
