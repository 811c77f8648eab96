"""Document-level text statistics and the derived features used to train quality models."""

import re
import string
from collections.abc import Iterator
from itertools import chain, count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, greatest, lit, struct

from cartlake.llm.batches import add_package_to_workers
from cartlake.llm.corpus import WHITESPACE, text_bytes

_SPACE = re.compile(rb"\s")
_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))

# Byte classes to count, keyed by the marker byte each class is translated to.
_KINDS = {
    b"_": WHITESPACE.encode() + _CONTINUATION_BYTES,
    b"#": b"#*$%&|<>",
    b"A": string.ascii_uppercase.encode(),
    b"0": string.digits.encode(),
    b".": b".",
    b"!": b"!?",
}
_KIND_OF_BYTE = b"".join(
    next((k for k in _KINDS if byte in _KINDS[k]), b"x") for byte in range(256)
)


class TextCounts(NamedTuple):
    """Word, line and character counts for one text. All are zero for empty text."""

    n_words: int
    word_chars: int  # code points in words
    n_symbols: int  # characters in the set #*$%&|<>
    n_dup_lines: int  # non-blank lines that duplicate an earlier line
    n_repeat_words: int  # words covered by trigrams that occur more than once
    n_lines: int  # non-blank lines
    n_distinct_words: int
    n_commonest_word: int
    n_doubled_words: int  # words equal to the previous word
    n_capitals: int
    n_digits: int
    n_full_stops: int
    n_exclamations: int


# Feature name -> (numerator, optional denominator). A ratio is zero when its denominator is zero.
FEATURES = {
    "n_words": ("n_words", None),
    "mean_word_length": ("word_chars", "n_words"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "duplicate_line_share": ("n_dup_lines", "n_lines"),
    "repeat_word_share": ("n_repeat_words", "n_words"),
    "words_per_line": ("n_words", "n_lines"),
    "distinct_word_share": ("n_distinct_words", "n_words"),
    "commonest_word_share": ("n_commonest_word", "n_words"),
    "doubled_word_share": ("n_doubled_words", "n_words"),
    "capital_share": ("n_capitals", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "full_stops_per_word": ("n_full_stops", "n_words"),
    "exclamations_per_word": ("n_exclamations", "n_words"),
}


def iter_word_batches(text: bytes, batch_bytes: int = 1 << 18) -> Iterator[list[bytes]]:
    """Yield the words of a text in order, in batches of roughly ``batch_bytes`` bytes."""
    start = 0
    while start < len(text):
        space_match = _SPACE.search(text, start + batch_bytes)
        end = space_match.start() if space_match else len(text)
        yield text[start:end].split()
        start = end


def _count_words_in_repeated_trigrams(word_ids: np.ndarray) -> int:
    if len(word_ids) < 4:
        return 0
    _, bigrams = np.unique(
        word_ids[:-2] * len(word_ids) + word_ids[1:-1], return_inverse=True
    )
    _, trigrams, counts = np.unique(
        bigrams * len(word_ids) + word_ids[2:], return_inverse=True, return_counts=True
    )
    return int(np.count_nonzero(np.convolve(counts[trigrams] > 1, [True] * 3)))


def measure(text: bytes) -> TextCounts:
    word_to_id: dict[bytes, int] = {}
    word_ids = np.fromiter(
        map(
            word_to_id.setdefault, chain.from_iterable(iter_word_batches(text)), count()
        ),
        np.int64,
    )
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    byte_classes = text.translate(_KIND_OF_BYTE)
    return TextCounts(
        n_words=len(word_ids),
        word_chars=len(text) - byte_classes.count(b"_"),
        n_symbols=byte_classes.count(b"#"),
        n_dup_lines=len(lines) - len(set(lines)),
        n_repeat_words=_count_words_in_repeated_trigrams(word_ids),
        n_lines=len(lines),
        n_distinct_words=len(word_to_id),
        n_commonest_word=int(np.bincount(word_ids, minlength=1).max()),
        n_doubled_words=int(np.count_nonzero(word_ids[1:] == word_ids[:-1])),
        n_capitals=byte_classes.count(b"A"),
        n_digits=byte_classes.count(b"0"),
        n_full_stops=byte_classes.count(b"."),
        n_exclamations=byte_classes.count(b"!"),
    )


def _measure_batch(texts: pa.Array) -> pa.Array:
    struct_type = pa.struct([(name, pa.int64()) for name in TextCounts._fields])
    return pa.array([measure(text.as_py()) for text in texts], struct_type)


def with_counts(docs: DataFrame) -> DataFrame:
    """Return each input row as a ``document`` struct, with its text statistics in a ``counts`` struct."""
    add_package_to_workers(docs.sparkSession)
    counts_udf = arrow_udf(
        _measure_batch, ", ".join(f"{name} long" for name in TextCounts._fields)
    )
    # Mark the UDF nondeterministic to prevent filter pushdown, which would evaluate it twice per text.
    counts = counts_udf.asNondeterministic()(text_bytes())
    return docs.select(struct("*").alias("document"), counts.alias("counts"))


def feature(name: str) -> Column:
    """Build the column for one of ``FEATURES`` from ``with_counts`` output. The result is never null."""
    numerator, denominator = FEATURES[name]
    counts = col("counts")
    return counts[numerator] / (
        greatest(counts[denominator], lit(1)) if denominator else lit(1)
    )
