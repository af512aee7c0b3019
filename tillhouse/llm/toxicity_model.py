"""A sparse logistic regression model that scores a text by its most toxic passage.

Features are words and their byte prefixes, which act as language-agnostic stems. A passage's logit
is the sum of its feature weights. Max pooling over passages detects a short toxic span in a long
text without accumulating the weights of isolated words that are far apart.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tillhouse.llm.arrays import (
    lengths_to_offsets,
    offsets_to_run_indices,
    lookup_indices,
    ranges,
)
from tillhouse.llm.texts import (
    LOW_BYTE_MASKS,
    fold_case,
    hash_words,
    leading_bytes,
    split_at_punctuation,
    text_bytes,
)

STEM_BYTES = (4, 5, 6, 7, 8)
NO_FEATURE = 0
# A passage is two consecutive blocks, so adjacent passages overlap by half.
BLOCK_WORDS = 128
FITTING_STEPS = 400
LEARNING_RATE = 0.3
MAX_BIAS = -1.0


class FeatureOccurrences(NamedTuple):
    """The ``feature`` and ``block`` index of each occurrence, plus each text's block offset."""

    feature: np.ndarray
    block: np.ndarray
    offsets: np.ndarray


class CounterfactualSwaps(NamedTuple):
    """Sparse feature count deltas per counterfactual pair; ``pairs`` is the number of pairs."""

    pair: np.ndarray
    feature: np.ndarray
    change: np.ndarray
    pairs: int


class ToxicityModel(NamedTuple):
    """Selected feature hashes, their weights, and the bias (the logit of an empty text)."""

    features: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is toxic."""
        max_logits, _ = _find_most_toxic_passages(
            find_occurrences(texts, self.features), self.weights
        )
        return _sigmoid(self.bias + max_logits)


def extract_word_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a matrix of feature hashes with one row per word, and each text's word offset."""
    data, offsets = text_bytes(texts)
    folded = fold_case(data)
    words = split_at_punctuation(data, offsets)
    prefixes = leading_bytes(folded, words.starts, words.lengths)
    stems = [
        np.where(words.lengths >= n, prefixes & LOW_BYTE_MASKS[n], NO_FEATURE)
        for n in STEM_BYTES
    ]
    return (
        np.column_stack([hash_words(folded, words), *stems]).view(np.int64),
        words.offsets,
    )


def find_occurrences(texts: pa.Array, features: np.ndarray) -> FeatureOccurrences:
    """Find the occurrences of ``features`` in text order. An empty text has one empty block."""
    hashes, word_offsets = extract_word_features(texts)
    feature_indices = lookup_indices(hashes.ravel(), features)
    match_positions = np.flatnonzero(feature_indices < len(features))
    word_counts = np.diff(word_offsets)
    offsets = lengths_to_offsets(np.maximum(1, -(-word_counts // BLOCK_WORDS)))
    word_to_block = ranges(offsets[:-1] * BLOCK_WORDS, word_counts) // BLOCK_WORDS
    return FeatureOccurrences(
        feature_indices[match_positions],
        word_to_block[match_positions // hashes.shape[1]],
        offsets,
    )


def fit_model(
    features: np.ndarray,
    occurrences: FeatureOccurrences,
    labels: np.ndarray,
    swaps: CounterfactualSwaps,
    pairing_weight: float,
    l1_penalty: float,
) -> ToxicityModel:
    """Minimise the mean log loss with Adam, using two penalties and non-negative weights.

    ``pairing_weight`` scales the mean squared logit difference within counterfactual pairs
    (Garg et al., "Counterfactual Fairness in Text Classification through Robustness", 2019).
    ``l1_penalty`` is the L1 coefficient, relative to the summed log loss. Because weights are
    non-negative, adding text cannot lower a passage's score. The bias is constrained to be
    negative, so a text with no matching features is never classified as toxic.
    """
    num_samples = max(len(labels), 1)
    params, first_moment, second_moment = np.zeros((3, len(features) + 1))
    for step in range(1, FITTING_STEPS + 1):
        weights, bias = params[:-1], params[-1]
        logits, in_top_passage = _find_most_toxic_passages(occurrences, weights)
        errors = _sigmoid(bias + logits) - labels
        block_errors = np.where(
            in_top_passage, errors[offsets_to_run_indices(occurrences.offsets)], 0
        )
        logit_deltas = np.bincount(
            swaps.pair, swaps.change * weights[swaps.feature], swaps.pairs
        )
        loss_grad = (
            np.bincount(
                occurrences.feature, block_errors[occurrences.block], len(features)
            )
            + l1_penalty
        )
        pairing_grad = np.bincount(
            swaps.feature, logit_deltas[swaps.pair] * swaps.change, len(features)
        )
        grad = np.append(
            loss_grad / num_samples
            + 2 * pairing_weight * pairing_grad / max(swaps.pairs, 1),
            errors.sum() / num_samples,
        )
        first_moment += 0.1 * (grad - first_moment)
        second_moment += 0.01 * (grad**2 - second_moment)
        bias_correction = np.sqrt(1 - 0.99**step) / (1 - 0.9**step)
        step_size = LEARNING_RATE * bias_correction * (1 - step / FITTING_STEPS)
        params -= step_size * first_moment / (np.sqrt(second_moment) + 1e-12)
        params = np.append(np.maximum(params[:-1], 0), min(params[-1], MAX_BIAS))
    is_nonzero = params[:-1] > 0
    return ToxicityModel(
        features[is_nonzero], params[:-1][is_nonzero], float(params[-1])
    )


def _find_most_toxic_passages(
    occurrences: FeatureOccurrences, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's top passage score and a mask of that passage's blocks (first on ties)."""
    num_blocks = occurrences.offsets[-1]
    starts = occurrences.offsets[:-1]
    block_scores = np.bincount(
        occurrences.block, weights[occurrences.feature], num_blocks
    )
    has_next_block = np.ones(num_blocks, bool)
    has_next_block[occurrences.offsets[1:] - 1] = False
    passage_scores = block_scores + has_next_block * np.roll(block_scores, -1)
    max_scores = np.maximum.reduceat(passage_scores, starts)
    max_indices = np.flatnonzero(
        passage_scores == max_scores[offsets_to_run_indices(occurrences.offsets)]
    )
    starts_top_passage = np.zeros(num_blocks, bool)
    starts_top_passage[max_indices[np.searchsorted(max_indices, starts)]] = True
    return max_scores, starts_top_passage | np.roll(
        starts_top_passage & has_next_block, 1
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
