"""Cross-polytope hashing with multiprobe (Andoni et al., "Practical and Optimal LSH for Angular
Distance", 2015).

Each vector is rotated by three rounds of random sign flips and a fast Hadamard transform, then
hashed to the closest signed axis. A table's bucket key combines several such hashes. The next
closest axes identify additional buckets to probe for the vector's neighbours.
"""

import math
from typing import NamedTuple

import numpy as np

from tillhouse.llm.arrays import mix_hash

# Limit the rotated coordinates used, so that hash behaviour is independent of the input dimension.
AXES = 64
TRANSFORMS = 3
AXES_PER_HASH = 4
PROBES = 6
BUCKETS_PER_PROBE = 32
CALIBRATION_PAIRS = 4000


class HashPlan(NamedTuple):
    """The number of hash tables, and the number of axes for each hash in a bucket key."""

    tables: int
    axes: tuple[int, ...]


def build_hash_plan(n_vectors: int, threshold: float, recall: float) -> HashPlan:
    """Choose enough buckets to separate unrelated vectors and enough tables to reach ``recall``.

    The last hash uses fewer axes, so that the bucket count scales with the vector count and random
    collisions per vector stay rare. The probability that one table finds a pair at the threshold
    is estimated from random pairs with that cosine similarity.
    """
    hash_bits = AXES.bit_length()
    key_bits = max(2 * hash_bits, (n_vectors * PROBES * BUCKETS_PER_PROBE).bit_length())
    axes = tuple(
        min(AXES, 2 ** (bits_left - 1)) for bits_left in range(key_bits, 0, -hash_bits)
    )
    queries, orthogonal = np.random.default_rng(0).standard_normal(
        (2, CALIBRATION_PAIRS, AXES)
    )
    queries /= np.linalg.norm(queries, axis=1, keepdims=True)
    orthogonal -= queries * np.sum(queries * orthogonal, axis=1, keepdims=True)
    orthogonal /= np.linalg.norm(orthogonal, axis=1, keepdims=True)
    targets = threshold * queries + math.sqrt(1 - threshold**2) * orthogonal
    probe_keys, target_keys = (
        compute_bucket_keys(side, HashPlan(1, axes))[:, 0]
        for side in (queries, targets)
    )
    miss_rate = 1 - np.sum(probe_keys == target_keys[:, :1]) / (CALIBRATION_PAIRS + 1)
    if miss_rate == 1:
        raise ValueError(f"a cosine of {threshold} is too low to search for by hashing")
    return HashPlan(math.ceil(math.log(1 - recall, miss_rate)), axes)


def compute_bucket_keys(vectors: np.ndarray, plan: HashPlan) -> np.ndarray:
    """Return probe keys per vector and table, ordered by likelihood, primary bucket first."""
    n_vectors, dimension = vectors.shape
    columns = np.zeros(
        (max(AXES, 1 << (dimension - 1).bit_length()), n_vectors), np.float32
    )
    columns[:dimension] = vectors.T
    keys = np.empty((n_vectors, plan.tables, PROBES), np.uint64)
    for table in range(plan.tables):
        key = mix_hash(np.full((n_vectors, 1), dimension * plan.tables + table))
        cost = np.zeros((n_vectors, 1), np.float32)
        for seed, n_axes in enumerate(plan.axes, table * len(plan.axes)):
            axis, axis_cost = _find_closest_axes(rotate(columns, seed)[:n_axes].T)
            cost = (cost[:, :, None] + axis_cost[:, None, :]).reshape(n_vectors, -1)
            key = mix_hash(key[:, :, None] + axis[:, None, :]).reshape(n_vectors, -1)
            best = np.argsort(cost, axis=1, kind="stable")[:, :PROBES]
            cost = np.take_along_axis(cost, best, 1)
            key = np.take_along_axis(key, best, 1)
        keys[:, table] = key
    return keys.view(np.int64)


def rotate(columns: np.ndarray, seed: int) -> np.ndarray:
    """Apply a pseudo-random rotation to each column. The dimension must be a power of two."""
    dimension, n_vectors = columns.shape
    sign_bits = mix_hash(np.arange(TRANSFORMS * dimension) + ((seed + 1) << 32)) & 1
    for signs in np.where(sign_bits, 1, -1).reshape(TRANSFORMS, dimension, 1):
        columns = columns * (signs / math.sqrt(dimension)).astype(columns.dtype)
        for level in range(dimension.bit_length() - 1):
            halves = columns.reshape(-1, 2, n_vectors << level)
            halves[:, 0], halves[:, 1] = (
                halves[:, 0] + halves[:, 1],
                halves[:, 0] - halves[:, 1],
            )
    return columns


def _find_closest_axes(rotated: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's closest signed axes and their probe costs (squared gap to the closest)."""
    order = np.argsort(-np.abs(rotated), axis=1)[:, :AXES_PER_HASH]
    coords = np.take_along_axis(rotated, order, 1)
    return (2 * order + (coords < 0)).astype(np.uint64), (
        np.abs(coords[:, :1]) - np.abs(coords)
    ) ** 2
