"""Encode text with a ``tokenizers`` vocabulary, caching the token ids of common words.

The supported tokenizers split text with a regex and encode each pre-token independently. No pre-token
extends from a non-whitespace character into whitespace, or from a letter into punctuation, and the regex
has no lookbehind. Splitting at those positions and encoding each segment separately therefore gives the
same ids. Most segments are a space followed by a word that the worker has already cached.
"""

import json
import os
import string
import sys
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import make_valid_utf8
from tokenizers import Tokenizer

from cartlake.llm.batches import build_binary_array, flatten_binary_array
from cartlake.llm.corpus import WHITESPACE, text_or_empty

# Token ids are stored as little-endian unsigned 32-bit integers.
TOKEN_ID_DTYPE = np.dtype("<u4")

_BYTE_LEVEL_CONFIG = {
    "type": "ByteLevel",
    "add_prefix_space": False,
    "trim_offsets": True,
}
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WHITESPACE_NORMALIZER = {
    "type": "Replace",
    "pattern": {"Regex": r"\s+"},
    "content": " ",
}
_WORD_PRE_TOKENIZER = {
    "type": "Split",
    "pattern": {"Regex": _WORD_PATTERN},
    "behavior": "Removed",
    "invert": True,
}

# Normalizer and pre-tokenizer pairs for which splitting is proven safe: byte-level and lowercased word BPE.
_SUPPORTED_CONFIGS = (
    (None, _BYTE_LEVEL_CONFIG | {"use_regex": True}),
    (
        {
            "type": "Sequence",
            "normalizers": [
                {"type": "NFC"},
                _WHITESPACE_NORMALIZER,
                {"type": "Lowercase"},
            ],
        },
        {
            "type": "Sequence",
            "pretokenizers": [
                _WORD_PRE_TOKENIZER,
                _BYTE_LEVEL_CONFIG | {"use_regex": False},
            ],
        },
    ),
)

# Per-worker cache capacity for segments and their ids. Only segments of up to 32 bytes are cached.
_MEMORY_BYTES = 40 << 20
_SEGMENT_BYTES = 32
_SEGMENT_SCHEMA = pa.schema({"segment": pa.binary(), "ids": pa.binary()})


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def broadcast_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast a tokenizer's JSON (a few megabytes) so that executors need no local copy of the file."""
    definition = Path(path).read_text(encoding="utf-8")
    config = json.loads(definition)
    added_tokens_supported = all(
        not (
            token["lstrip"]
            or token["rstrip"]
            or token["single_word"]
            or token["normalized"]
        )
        and token["content"].split() == [token["content"]]
        for token in config["added_tokens"]
    )
    if (
        config["normalizer"],
        config["pre_tokenizer"],
    ) not in _SUPPORTED_CONFIGS or not added_tokens_supported:
        raise ValueError(
            f"{path} splits texts in a way for which no cut is known to be safe"
        )
    return spark.sparkContext.broadcast(definition)


def encodable_text() -> Column:
    """Return the text for tokenization, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(text_or_empty())


class Encoder:
    """Caching encoder that returns the same ids as ``tokenizers``, without added special tokens, truncation or padding."""

    def __init__(self, definition: str) -> None:
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self._known = _SEGMENT_SCHEMA.empty_table()
        self._encoded_bytes = 0
        # Lookup table indexed by byte pair: whether the pair may end a Unicode whitespace character.
        self._ends_space = np.zeros((256, 256), bool)
        for space in [
            *filter(str.isspace, map(chr, range(sys.maxunicode))),
            "\N{MONGOLIAN VOWEL SEPARATOR}",
        ]:
            *leading_bytes, last_byte = space.encode()
            self._ends_space[
                leading_bytes[-1] if leading_bytes else slice(None), last_byte
            ] = True
        added_token_chars = "".join(
            token.content
            for token in self.tokenizer.get_added_tokens_decoder().values()
        )
        self._is_space, self._is_letter, self._is_punctuation = (
            np.isin(np.arange(256), list(map(ord, characters)))
            for characters in (
                WHITESPACE,
                string.ascii_letters,
                set(string.punctuation) - set(added_token_chars),
            )
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return each text's token ids as the raw bytes of a ``TOKEN_ID_DTYPE`` array."""
        data, text_offsets = flatten_binary_array(texts)
        split_offsets = self._cuts(data, text_offsets)
        segments = build_binary_array(data, split_offsets).dictionary_encode()
        encoded_segments = self._segment_ids(segments.dictionary.cast(pa.binary()))
        id_bytes, id_offsets = flatten_binary_array(
            encoded_segments.take(segments.indices)
        )
        return build_binary_array(
            id_bytes, id_offsets[np.searchsorted(split_offsets, text_offsets)]
        )

    def _cuts(self, data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        offsets = np.flatnonzero((self._is_space | self._is_punctuation)[data[2:]]) + 2
        after_non_space = ~self._ends_space[data[offsets - 2], data[offsets - 1]]
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[offsets] = np.where(
            self._is_space[data[offsets]],
            after_non_space,
            self._is_letter[data[offsets - 1]],
        )
        is_boundary[text_offsets] = True
        return np.flatnonzero(is_boundary)

    def _segment_ids(self, segments: pa.Array) -> pa.Array:
        """Return the token ids of distinct segments, encoding only the cache misses."""
        hit_indices = pc.index_in(self._known["segment"], segments)
        cached_ids = self._known["ids"].filter(hit_indices.is_valid())
        hit_indices = hit_indices.drop_null().to_numpy()
        miss_indices = np.delete(np.arange(len(segments)), hit_indices)
        new_entries = pa.table(
            [
                segments.take(miss_indices),
                self._library_ids(segments.take(miss_indices)),
            ],
            schema=_SEGMENT_SCHEMA,
        )
        self._remember(new_entries)
        ids = pa.concat_arrays([*cached_ids.chunks, *new_entries["ids"].chunks])
        return ids.take(np.argsort(np.append(hit_indices, miss_indices)))

    def _library_ids(self, segments: pa.Array) -> pa.Array:
        texts = segments.cast(pa.string()).to_numpy(zero_copy_only=False).tolist()
        batches = (texts[start : start + 256] for start in range(0, len(texts), 256))
        encoded_batches = (
            self.tokenizer.encode_batch_fast(batch, add_special_tokens=False)
            for batch in batches
        )
        ids = pa.array(
            [encoding.ids for batch in encoded_batches for encoding in batch],
            pa.list_(pa.uint32()),
        )
        data = ids.values.to_numpy().astype(TOKEN_ID_DTYPE).view(np.uint8)
        return build_binary_array(
            data, ids.offsets.to_numpy() * TOKEN_ID_DTYPE.itemsize
        ).cast(pa.binary())

    def _remember(self, new_entries: pa.Table) -> None:
        """Cache short segments until the cache is full, since common words tend to appear early.

        The cache is cleared periodically so that it can adapt to new languages.
        """
        self._encoded_bytes += new_entries.nbytes
        if self._encoded_bytes > 8 * _MEMORY_BYTES:
            self._known, self._encoded_bytes = _SEGMENT_SCHEMA.empty_table(), 0
        elif self._encoded_bytes <= _MEMORY_BYTES and len(new_entries):
            cacheable = new_entries.filter(
                pc.less_equal(pc.binary_length(new_entries["segment"]), _SEGMENT_BYTES)
            )
            self._known = pa.concat_tables([self._known, cacheable])


@lru_cache(maxsize=1)
def worker_encoder(definition: str) -> Encoder:
    """Return this Python worker's encoder, reused across tasks and single-threaded to match a task's one core."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Encoder(definition)
