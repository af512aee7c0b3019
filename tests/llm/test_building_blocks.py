"""Tests for hashing, word splitting, MinHash signatures, key collisions and union-find."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import find_connected_components, create_df
from tillhouse.llm.arrays import mix_hash, compute_window_hashes
from tillhouse.llm.minhash import compute_signatures
from tillhouse.llm.shared_keys import find_key_collisions
from tillhouse.llm.texts import (
    fold_case,
    hash_words,
    split_at_punctuation,
    split_at_spaces,
    text_bytes,
)
from tillhouse.llm.union_find import connected_components


@settings(database=None, deadline=None)
@given(st.lists(st.text("ab \t\n\0é\u00a0", max_size=40), min_size=1, max_size=5))
def test_word_hashes_match_iff_words_are_equal(texts):
    data, offsets = text_bytes(pa.array(["skipped", *texts])[1:])
    words = split_at_spaces(data, offsets)
    expected = [re.findall(r"[^ \t-\r]+", text) for text in texts]
    assert np.diff(words.offsets).tolist() == [
        len(text_words) for text_words in expected
    ]
    all_words = sum(expected, [])
    hashes = hash_words(data, words).tolist()
    assert len(set(zip(all_words, hashes))) == len(set(all_words)) == len(set(hashes))


def test_normalization_folds_case_and_strips_unicode_punctuation():
    data, offsets = text_bytes(pa.array(["¿Qué? “ÜBER”—Привет, 5€"]))
    words = split_at_punctuation(data, offsets)
    folded = fold_case(data).tobytes()
    normalized = [
        folded[start : start + size].decode() for start, size in zip(*words[:2])
    ]
    assert normalized == ["qué", "über", "привет", "5"]


@pytest.mark.parametrize("width", [1, 2, 3, 5, 8, 13])
def test_window_hashes_match_iff_windows_are_equal(width):
    values = np.random.default_rng(0).integers(1, 3, 3000)
    windows = [tuple(values[start : start + width]) for start in range(len(values))]
    hashes = compute_window_hashes(values, width).tolist()
    assert (
        len(set(zip(windows, hashes, strict=True)))
        == len(set(windows))
        == len(set(hashes))
    )


@pytest.mark.parametrize("size", [9, 90, 900])
def test_minhash_signatures_estimate_jaccard_similarity(size):
    base_sets = 10_000 * np.arange(1, 201)[:, None] + np.arange(size)
    hashes = mix_hash(np.hstack([base_sets, base_sets + size // 9]).ravel())
    signatures = compute_signatures(hashes, np.arange(401) * size)
    assert np.mean(signatures[::2] == signatures[1::2]) == pytest.approx(0.8, abs=0.015)


def test_key_collisions_require_distinct_entries(spark):
    unique_rows = [(key, 0) for key in range(10, 500)]
    colliding_rows = [(1, value) for value in range(200)] + [(2, 0), (2, 1)]
    rows = unique_rows + colliding_rows + [(3, 7)] * 5
    random.Random(0).shuffle(rows)

    def build_entries(batch):
        return np.column_stack(
            [mix_hash(batch["key"].to_numpy()).view(np.int64), *batch.columns]
        )

    source_df = create_df(spark, rows, "key long, value long").select("key", "value")
    collisions_df = find_key_collisions(
        source_df, build_entries, ["hash", "key", "value"], len(rows)
    )
    assert {(row.key, row.value) for row in collisions_df.collect()} == set(
        colliding_rows
    )


@pytest.mark.parametrize("links_per_task", [150, 10_000])
def test_union_find_handles_chain_and_star_graphs(spark, links_per_task):
    rng = random.Random(1)
    edges = [(node, node + 1) for node in range(-50, 150)]
    edges += [(999, node) for node in range(200, 400)] + [(7, 7), (999, 200)]
    edges += [(rng.randrange(400, 700), rng.randrange(400, 700)) for _ in range(150)]
    edges_df = create_df(spark, edges, "a long, b long").select("a", "b")
    edge_set = {frozenset(edge) for edge in edges}
    expected = find_connected_components(
        set(sum(edges, ())), lambda a, b: frozenset((a, b)) in edge_set
    )
    assert sorted(connected_components(edges_df, links_per_task).collect()) == sorted(
        expected.items()
    )
