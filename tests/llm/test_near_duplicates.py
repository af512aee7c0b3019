"""Tests for near-duplicate document detection against a brute-force pairwise comparison."""

import random
from functools import partial

import numpy as np
import pytest

from tests.llm.support import (
    find_connected_components,
    create_documents_df,
    apply_random_edits,
    create_df,
    find_jaccard_components,
    generate_random_text,
    read_rows,
    build_shingles,
)
from tillhouse.llm import jaccard
from tillhouse.llm.crowds import link_groups_in_dense_regions
from tillhouse.llm.jaccard import link_within_groups
from tillhouse.llm.lsh_forest import MIN_DEPTH, compute_region_depths
from tillhouse.llm.near_duplicates import (
    drop_near_duplicates,
    near_duplicate_components,
    word_shingles,
)
from tillhouse.llm.queries import near_duplicate_groups
from tillhouse.llm.union_find import connected_components


def build_shingle_sets(rows, width):
    return {
        i: build_shingles(tuple((text or "").encode().lower().split()), width)
        for i, text in rows
    }


def brute_force_components(rows, width, threshold):
    shingle_sets = build_shingle_sets(rows, width)
    components = find_jaccard_components(shingle_sets, threshold)
    return sorted(
        (i, len(shingle_sets[i]), components[i], components[i] == i) for i, _ in rows
    )


def test_edge_cases_chains_and_dense_clusters_match_brute_force(spark, no_broadcast):
    rng = random.Random(0)
    base_text, chain_text, long_text = (
        generate_random_text(rng, 120),
        generate_random_text(rng, 150),
        generate_random_text(rng, 60_000),
    )
    boundary_words = generate_random_text(rng, 104).split()
    texts = [
        None,
        "",
        " \t\n",
        "",
        "Two words",
        "two\tWORDS ",
        "two",
        "É",
        "é",
        long_text,
    ]
    texts += [
        apply_random_edits(rng, long_text, 200),
        " ".join(boundary_words),
        " ".join(boundary_words[:84]),
        " ".join(boundary_words[21:]),
    ]
    texts += [base_text] * 100 + [
        apply_random_edits(rng, base_text, rng.randint(1, 4)) for _ in range(250)
    ]
    texts += [chain_text := apply_random_edits(rng, chain_text, 2) for _ in range(20)]
    texts += [generate_random_text(rng, 60) for _ in range(50)]
    rows = list(zip(rng.sample(range(-500, 500), len(texts)), texts))
    rows += rows[::9]
    actual = near_duplicate_components(create_documents_df(spark, rows)).collect()
    assert sorted(actual) == brute_force_components(rows, 5, "0.8")


def test_detects_pairs_at_threshold_among_templated_texts(spark):
    rng = random.Random(1)
    template, rows = generate_random_text(rng, 54), []
    for pair in range(400):
        prefix = f"{template} {generate_random_text(rng, 30)}"
        rows += [
            (2 * pair + side, f"{prefix} {generate_random_text(rng, 10)}")
            for side in (0, 1)
        ]
    actual = near_duplicate_components(create_documents_df(spark, rows)).collect()
    assert all(row.component_id == row.doc_id // 2 * 2 for row in actual)


def test_detects_short_pair_among_longer_texts_with_same_passage(spark):
    rng, last_id = random.Random(7), 5000
    passage = generate_random_text(rng, 100)
    suffix_lengths = [11, *[110] * (last_id - 1), 11]
    rows = [
        (i, f"{passage} {generate_random_text(rng, num_words)}")
        for i, num_words in enumerate(suffix_lengths)
    ]
    dropped_df = near_duplicate_components(create_documents_df(spark, rows)).filter(
        "NOT kept"
    )
    assert dropped_df.select("doc_id", "component_id").collect() == [(last_id, 0)]


@pytest.mark.parametrize("block_leaves", [7, 1000])
def test_dense_region_keeps_all_candidates_regardless_of_block_size(
    spark, block_leaves
):
    rng = random.Random(6)
    sketches = [rng.randbytes(32) for _ in range(60)]
    rows = [(0, i, rng.randint(5, 60), rng.choice(sketches)) for i in range(300)]
    dense_regions_df = spark.createDataFrame(
        rows, "region long, doc_id long, n_shingles long, sketch binary"
    )
    groups_df = spark.range(20).selectExpr("id AS doc_id", "0L AS group_id")

    def has_edge(left, right):
        small, large = sorted((rows[left][2], rows[right][2]))
        return right < 20 or (
            rows[left][3] == rows[right][3] and small >= 4 * large // 5
        )

    edges_df = link_groups_in_dense_regions(
        dense_regions_df, groups_df, 0.8, block_leaves
    ).union(groups_df)
    components = dict(connected_components(edges_df).collect())
    assert {i: components.get(i, i) for i in range(300)} == find_connected_components(
        range(300), has_edge
    )


def link_as_single_group(spark, rows, block_members):
    members_df = create_df(spark, rows, "doc_id long, text string").selectExpr(
        "0L AS group_id", "doc_id AS id", "0L AS centrality", "text"
    )
    edges_df = link_within_groups(
        members_df, partial(word_shingles, width=5), 0.8, block_members
    )
    components = dict(connected_components(edges_df).collect())
    return {i: components.get(i, i) for i, _ in rows}


@pytest.mark.parametrize("block_members", [6, 24])
def test_multi_block_group_matches_brute_force(spark, block_members):
    rng = random.Random(2)
    base_texts = [generate_random_text(rng, 80) for _ in range(3)]
    rows = [
        (i, apply_random_edits(rng, base_texts[i % 3], rng.randint(0, 3)))
        for i in range(90)
    ]
    expected = find_jaccard_components(build_shingle_sets(rows, 5), "0.8")
    assert link_as_single_group(spark, rows, block_members) == expected


def test_avoids_all_pairs_comparison_for_texts_sharing_only_a_template(
    spark, monkeypatch
):
    rng = random.Random(3)
    tile_row_counts = []
    original_in_tiles = jaccard._in_tiles
    template = generate_random_text(rng, 80)
    rows = [(i, f"{template} {generate_random_text(rng, 25)}") for i in range(400)]
    rows.append((-1, rows[0][1] + " more"))

    def spy_in_tiles(*args, **kwargs):
        tile_row_counts.append(original_in_tiles(*args, **kwargs).count())
        return original_in_tiles(*args, **kwargs)

    monkeypatch.setattr(jaccard, "_in_tiles", spy_in_tiles)
    assert link_as_single_group(spark, rows, 10) == {i: i or -1 for i, _ in rows}
    assert sum(tile_row_counts) < 2 * len(rows)


def test_overlaps_of_rare_and_common_elements_equal_set_intersections():
    rng = random.Random(4)
    sets = [
        {rng.randrange(rng.choice([30, 3000])) for _ in range(40)} for _ in range(300)
    ]
    hashes = np.array([element for elements in sets for element in elements], np.uint64)
    overlap_counts = jaccard.overlaps(
        hashes, np.cumsum([0, *map(len, sets)]), probes=100
    )
    pairs = [(a, b) for a in range(100) for b in range(300) if a != b]
    assert [overlap_counts[pair] for pair in pairs] == [
        len(sets[a] & sets[b]) for a, b in pairs
    ]


def test_region_depth_is_greater_for_clustered_leaves_than_isolated_leaves():
    adjacent_prefix_lengths = np.array([8, 8, 5, 0, 6])
    prefix_lengths = [
        adjacent_prefix_lengths,
        np.minimum(adjacent_prefix_lengths[:-1], adjacent_prefix_lengths[1:]),
    ]
    assert compute_region_depths(prefix_lengths, 6).tolist() == [
        8,
        8,
        8,
        5,
        MIN_DEPTH,
        MIN_DEPTH,
    ]


def test_deduplication_preserves_columns_and_null_id_rows(spark):
    docs_df = create_documents_df(
        spark, [(2, "a b c"), (1, "A b c"), (None, "a b c"), (3, None)]
    )
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert {row.doc_id for row in deduped_df.collect()} == {1, 3, None}


def test_empty_input_returns_no_rows(spark):
    assert near_duplicate_components(create_documents_df(spark, [])).collect() == []


def test_report_matches_brute_force(spark, sample_dir):
    expected = brute_force_components(
        read_rows(sample_dir, "documents", "doc_id", "text"), 3, "0.85"
    )
    assert sorted(near_duplicate_groups(spark, sample_dir).collect()) == expected
