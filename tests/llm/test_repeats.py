"""Test suffix-array deduplication against a brute-force sliding-window reference."""

from collections import defaultdict
from os.path import commonprefix
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cartlake.llm.repeats import remove_repeats, deduplicate_passages
from cartlake.llm.suffix_array import (
    anchored_fragments,
    longest_previous_factors,
    previous_smaller,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    corpus,
    generate_text,
    make_docs_with_edge_case_ids,
)


def brute_force_remove_repeats(texts: list, length: int, keep_first: bool) -> dict:
    encoded_texts = [(text or "").encode() for text in texts]
    occurrences_by_window = defaultdict(list)
    for doc_id, text in enumerate(encoded_texts):
        for start in range(len(text) - length + 1):
            occurrences_by_window[text[start : start + length]].append((doc_id, start))
    removal_masks = [np.zeros(len(text), bool) for text in encoded_texts]
    for occurrences in (
        occurrences
        for occurrences in occurrences_by_window.values()
        if len(occurrences) > 1
    ):
        for doc_id, start in occurrences[keep_first:]:
            removal_masks[doc_id][start : start + length] = True

    def apply_removal_mask(text: bytes, mask: np.ndarray) -> tuple:
        spans = np.flatnonzero(np.diff(mask, prepend=False, append=False)).reshape(
            -1, 2
        )
        return (
            len(text),
            list(map(tuple, spans.tolist())),
            np.frombuffer(text, np.uint8)[~mask].tobytes(),
        )

    return dict(enumerate(map(apply_removal_mask, encoded_texts, removal_masks)))


def found(spark, texts: list, *args, **kwargs) -> dict:
    return collect_by_doc_id(
        remove_repeats(corpus(spark, texts), *args, **kwargs),
        "n_bytes",
        "spans",
        "kept",
    )


@given(st.lists(st.integers(0, 99), unique=True, max_size=40))
def test_previous_smaller_values(values):
    smaller_indices = (
        [j for j in range(i) if values[j] < value] for i, value in enumerate(values)
    )
    assert previous_smaller(np.array(values, int)).tolist() == [
        max(indices, default=-1) for indices in smaller_indices
    ]


@settings(deadline=None)
@given(st.lists(st.sampled_from(b"a\x00\xff"), min_size=6, max_size=60).map(bytes))
def test_longest_previous_factors_and_their_sources(text):
    starts = np.arange(len(text) - 5)
    lengths, sources = longest_previous_factors(
        np.frombuffer(text, np.uint8), starts, 6
    )
    for start, length, source in zip(starts, lengths, sources):
        prefix_lengths = (
            len(commonprefix([text[start:][:6], text[prev_start:]]))
            for prev_start in range(start)
        )
        assert length == max(prefix_lengths, default=0)
        assert not length or (
            source < start and text[source:][:length] == text[start:][:length]
        )


def test_periodic_text_produces_few_fragments():
    data = np.frombuffer(b"a" * 300_000 + b"word " * 60_000, np.uint8)
    blocks = list(anchored_fragments(data, np.array([0, len(data)]), 200))
    assert sum(len(block["key"]) for block in blocks) < 500
    assert (
        sum((block["windows"] + block["echoes"]).sum() for block in blocks)
        == len(data) - 199
    )


@pytest.mark.parametrize("keep_first", [True, False])
def test_removes_duplicate_documents_passages_and_periodic_text(spark, keep_first):
    rng = Random(1)
    article = generate_text(rng, 400)
    passage = generate_text(rng, 40)
    long_text = generate_text(rng, 25_000)
    at_threshold, below_threshold = (
        rng.randbytes(100).hex()[:size] for size in (200, 199)
    )
    texts = [
        *EDGE_CASE_TEXTS,
        *[article] * 3,
        article[:900] + "changed" + article[910:],
        *(generate_text(rng, 30) + passage + generate_text(rng, 30) for _ in range(5)),
        *(
            f"{delimiter}{at_threshold}{delimiter} {delimiter}{below_threshold}{delimiter}"
            for delimiter in "<>"
        ),
        at_threshold[:120],
        at_threshold[120:],
        "a" * 200,
        "b" * 201,
        "ab" * 40_000,
        "é" * 150 + "漢" * 150,
        long_text,
        long_text[65_000:66_000] + long_text[-300:],
    ]
    assert found(spark, texts, 200, keep_first) == brute_force_remove_repeats(
        texts, 200, keep_first
    )


@pytest.mark.parametrize("keep_first", [True, False])
def test_splitting_skewed_keys_preserves_matches(spark, keep_first):
    rng = Random(2)
    line = generate_text(rng, 20)
    contexts = [generate_text(rng, 8) for _ in range(40)]
    texts = [rng.choice(contexts) + line + rng.choice(contexts) for _ in range(150)] + [
        generate_text(rng, 90)
    ] * 60
    assert found(
        spark, texts, 200, keep_first, lane_size=6
    ) == brute_force_remove_repeats(texts, 200, keep_first)


@pytest.mark.parametrize("length", [8, 21])
def test_removes_short_repeats_over_binary_alphabet(spark, length):
    rng = Random(length)
    texts = [
        "".join(rng.choices("ab", [4, 1], k=rng.randrange(200))) for _ in range(40)
    ]
    assert found(spark, texts, length, lane_size=30) == brute_force_remove_repeats(
        texts, length, keep_first=True
    )


def test_remove_repeats_handles_edge_case_ids_and_empty_input(spark):
    text = generate_text(Random(3), 60)
    assert collect_by_doc_id(
        remove_repeats(make_docs_with_edge_case_ids(spark, text)), "kept"
    ) == {1: text.encode(), 2: b""}
    assert remove_repeats(corpus(spark, [])).collect() == []


def test_deduplicate_passages_keeps_first_occurrence_and_respects_utf8_boundaries(
    spark,
):
    # The characters before the passage share their last UTF-8 byte, and those after it share their first.
    passage = generate_text(Random(9), 80)
    texts = [f"é{passage}é", f"ĩ{passage}à", passage, None, ""]
    assert collect_by_doc_id(deduplicate_passages(corpus(spark, texts)), "text") == {
        0: texts[0],
        1: "ĩà",
        2: "",
        3: None,
        4: "",
    }


def test_deduplicate_passages_preserves_other_columns(spark):
    passage = generate_text(Random(9), 80)
    docs = make_docs_with_edge_case_ids(spark, passage)
    deduplicated = deduplicate_passages(docs)
    assert collect_by_doc_id(deduplicated, "text", "lines") == {
        1: (passage, "extra"),
        2: ("", "extra"),
    }
    assert deduplicated.columns == docs.columns
    assert deduplicate_passages(corpus(spark, [])).collect() == []
