"""Test near-duplicate embedding detection against brute-force pairwise cosine similarity."""

import numpy as np
import pytest

from tests.llm.support import find_connected_components, create_df, read_rows
from tillhouse.llm.cross_polytope import compute_bucket_keys, build_hash_plan, rotate
from tillhouse.llm.queries import embedding_duplicate_groups
from tillhouse.llm.similar_vectors import similar_vector_components

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<double>"


def unit(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def brute_force_components(vectors):
    adjacency = unit(vectors) @ unit(vectors).T >= 0.95
    components = find_connected_components(
        range(len(vectors)), lambda a, b: adjacency[a, b]
    )
    return [
        (i, adjacency[i].sum() - 1, component_id, i == component_id)
        for i, component_id in components.items()
    ]


def test_rotation_preserves_lengths_and_angles():
    rotated = rotate(np.eye(128), seed=3)
    assert rotated.T @ rotated == pytest.approx(np.eye(128), abs=1e-12)
    assert np.abs(rotated).max() < 0.5


@pytest.mark.parametrize(
    ("dimension", "corpus"), [(8, 1000), (64, 50_000), (300, 10**9)]
)
def test_hash_plan_has_high_recall_at_similarity_threshold(dimension, corpus):
    queries, orthogonal = map(
        unit, np.random.default_rng(1).standard_normal((2, 500, dimension))
    )
    orthogonal = unit(
        orthogonal - queries * np.sum(queries * orthogonal, axis=1, keepdims=True)
    )
    plan = build_hash_plan(corpus, 0.95, recall=0.999)
    primary_buckets = compute_bucket_keys(
        0.95 * queries + np.sqrt(1 - 0.95**2) * orthogonal, plan
    )[:, :, :1]
    assert (compute_bucket_keys(queries, plan) == primary_buckets).any(
        axis=(1, 2)
    ).mean() >= 0.99


@pytest.mark.parametrize("tile_side", [16, 512])
def test_clusters_duplicates_and_chains_match_brute_force(
    spark, no_broadcast, tile_side
):
    noise = np.random.default_rng(2).standard_normal
    cluster = noise(48) + 0.1 * noise((120, 48))
    chain = noise(48) + np.cumsum(0.26 * noise((12, 48)), axis=0)
    vectors = np.vstack(
        [noise((200, 48)), cluster, cluster[:5], [cluster[0]] * 30, 3 * chain[::-1]]
    )
    embeddings_df = create_df(spark, enumerate(vectors.tolist()), EMBEDDINGS_SCHEMA)
    actual = similar_vector_components(embeddings_df, tile_side=tile_side).collect()
    assert sorted(actual) == brute_force_components(vectors)


def test_zero_and_invalid_vectors_have_no_neighbors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("inf")],
    ] * 2
    rows = [
        (20, [1e200, 0.0]),
        (21, [1e-200, 0.0]),
        (21, [1e-200, 0.0]),
        (22, [1.0, 0.0, 0.0]),
    ]
    embeddings_df = create_df(
        spark,
        [*enumerate(invalid_vectors), *rows, (None, [1.0, 0.0])],
        EMBEDDINGS_SCHEMA,
    )
    actual = similar_vector_components(embeddings_df).orderBy("vec_id").collect()
    assert actual[:13] == [(i, 0, i, True) for i in (None, *range(12))]
    assert actual[13:] == [
        (20, 1, 20, True),
        *[(21, 1, 20, False)] * 2,
        (22, 0, 22, True),
    ]


def test_empty_input_returns_no_rows(spark):
    assert (
        similar_vector_components(create_df(spark, [], EMBEDDINGS_SCHEMA)).collect()
        == []
    )


def test_report_matches_brute_force(spark, sample_dir):
    rows = sorted(read_rows(sample_dir, "embeddings", "vec_id", "embedding"))
    expected = brute_force_components(np.array([vector for _, vector in rows]))
    assert sorted(embedding_duplicate_groups(spark, sample_dir).collect()) == expected
