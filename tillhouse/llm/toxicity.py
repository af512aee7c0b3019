"""Train and apply a toxicity classifier with counterfactual regularisation.

Abusive text often mentions an identity group, so a naive classifier learns to flag the identity
term itself. Each labelled sentence containing such a term is therefore paired with a copy that
substitutes another, and training penalises any difference between their scores.

Spark samples the data, counts features and selects the most predictive ones. Only their occurrences
in the sample are collected to the driver for training. Scoring reads each text in full and needs no
shuffle.
"""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.arrays import lengths_to_offsets, offsets_to_run_indices
from tillhouse.llm.counterfactuals import (
    IDENTITY_TERMS,
    generate_counterfactual_pairs,
    build_term_pattern,
)
from tillhouse.llm.frames import select_id_and_text, checkpoint_to_storage
from tillhouse.llm.minhash import to_sorted_sets
from tillhouse.llm.texts import iter_text_chunks
from tillhouse.llm.toxicity_model import (
    NO_FEATURE,
    FeatureOccurrences,
    CounterfactualSwaps,
    ToxicityModel,
    fit_model,
    find_occurrences,
    extract_word_features,
)

COUNT_CHUNK_BYTES = 2 << 20
# A feature is a candidate if its rate in toxic texts is at least this multiple of its rate in clean
# texts, and the G statistic of that difference meets this threshold (p < 0.01).
MIN_RATE_RATIO = 2
MIN_G_STATISTIC = 6.63


def fit_toxicity_model(
    docs_df: DataFrame,
    labels_df: DataFrame,
    *,
    max_rows: int = 30_000,
    max_features: int = 8192,
    pairing_weight: float = 1.0,
    l1_penalty: float = 0.25,
    identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS,
) -> ToxicityModel:
    """Train a model to predict ``labels_df.toxic`` (0 or 1) from the text alone.

    At most ``max_rows`` labelled documents are sampled by id hash, which bounds both the broadcast
    of their ids and the data collected to the driver. Null labels are skipped and rows are
    deduplicated on text and label. If either class is missing, the model flags nothing as toxic.
    Set ``pairing_weight`` to 0 to disable the counterfactual penalty.
    """
    sampled_labels_df = (
        labels_df.selectExpr("bigint(doc_id) AS doc_id", "int(toxic) AS toxic")
        .filter("doc_id IS NOT NULL AND toxic IN (0, 1)")
        .orderBy(F.xxhash64("doc_id"), "toxic")
        .limit(max_rows)
    )
    labelled_df = select_id_and_text(docs_df).join(
        F.broadcast(sampled_labels_df), "doc_id"
    )
    sample_df = checkpoint_to_storage(
        labelled_df.select("text", "toxic").distinct(), "labelled_sample"
    )
    features = _select_features(sample_df, max_features)
    featurize = partial(_featurize_batches, features=features, terms=identity_terms)
    schema = (
        "digest long, toxic int, blocks long, feature array<int>, block array<int>, "
        "pairs long, swaps array<struct<pair: long, feature: long, change: long>>"
    )
    featurized_df = sample_df.withColumn("digest", F.xxhash64("*")).mapInArrow(
        featurize, schema
    )
    table = featurized_df.toArrow().sort_by(
        "digest"
    )  # Sort so that training is deterministic.
    occurrences = _to_occurrences(table)
    swaps = _to_swaps(table)
    return fit_model(
        features,
        occurrences,
        table["toxic"].to_numpy(),
        swaps,
        pairing_weight,
        l1_penalty,
    )


def toxicity_score(text: Column, model: ToxicityModel) -> Column:
    """Return the probability (0 to 1) that the full text is toxic, treating null as empty."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        chunks = iter_text_chunks([pa.record_batch({"text": texts})])
        return pa.array(
            np.concatenate([model.score(chunk["text"]) for chunk in chunks])
        )

    return score(F.make_valid_utf8(F.coalesce(text, F.lit(""))))


def drop_toxic(
    docs_df: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Keep rows scoring below ``threshold``, with all columns. Rows are scored independently."""
    return docs_df.filter(toxicity_score(F.col("text"), model) < threshold)


def _select_features(sample_df: DataFrame, max_features: int) -> np.ndarray:
    """Return the hashes of the features most associated with the toxic label, by G statistic."""
    num_toxic, num_clean = sample_df.agg(
        F.expr("count_if(toxic = 1)"), F.expr("count_if(toxic = 0)")
    ).first()
    if not num_toxic or not num_clean:
        return np.empty(0, np.int64)
    in_toxic = F.col("in_toxic")
    in_clean = F.col("in_clean")
    g_statistic = 2 * (
        _log_likelihood(in_toxic, num_toxic)
        + _log_likelihood(in_clean, num_clean)
        - _log_likelihood(in_toxic + in_clean, num_toxic + num_clean)
    )
    top_features = (
        sample_df.mapInArrow(
            _count_features, "feature long, in_toxic long, in_clean long"
        )
        .groupBy("feature")
        .agg(F.sum(in_toxic).alias("in_toxic"), F.sum(in_clean).alias("in_clean"))
        .filter(in_toxic * num_clean >= MIN_RATE_RATIO * in_clean * num_toxic)
        .select("feature", g_statistic.alias("evidence"))
        .filter(F.col("evidence") >= MIN_G_STATISTIC)
        .orderBy(F.desc("evidence"), "feature")
        .take(max_features)
    )
    return np.array([row.feature for row in top_features], np.int64)


def _log_likelihood(successes: Column, trials: int) -> Column:
    """Return the Bernoulli log-likelihood at the observed rate. Spark's log(0) is null, so coalesce."""
    return sum(
        F.coalesce(n * F.log(n / trials), F.lit(0.0))
        for n in (successes, trials - successes)
    )


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each feature's document frequency in toxic and clean texts, per chunk."""
    for chunk in iter_text_chunks(batches, COUNT_CHUNK_BYTES):
        hashes, word_offsets = extract_word_features(chunk["text"])
        text_features, offsets = to_sorted_sets(
            hashes.ravel(), word_offsets * hashes.shape[1]
        )
        features, feature_indices = np.unique(text_features, return_inverse=True)
        is_toxic = np.repeat(chunk["toxic"].to_numpy() == 1, np.diff(offsets))
        counts = [
            np.bincount(feature_indices[mask], minlength=len(features))
            for mask in (is_toxic, ~is_toxic)
        ]
        counts_batch = pa.record_batch(
            [features, *counts], names=["feature", "in_toxic", "in_clean"]
        )
        yield counts_batch.filter(features != NO_FEATURE)


def _featurize_batches(
    batches: Iterator[pa.RecordBatch],
    features: np.ndarray,
    terms: Sequence[Sequence[str]],
) -> Iterator[pa.RecordBatch]:
    """Yield the feature occurrences and counterfactual count deltas of each labelled text."""
    swap_type = pa.struct(
        [(name, pa.int64()) for name in ("pair", "feature", "change")]
    )
    for chunk in iter_text_chunks(batches):
        texts = chunk["text"]
        occurrences = find_occurrences(texts, features)
        text_offsets = np.searchsorted(occurrences.block, occurrences.offsets)
        local_blocks = (
            occurrences.block
            - occurrences.offsets[offsets_to_run_indices(text_offsets)]
        )
        has_identity_term = pc.match_substring_regex(
            texts, build_term_pattern(terms)
        ).to_pylist()
        pairs_per_text = [
            generate_counterfactual_pairs(text.as_py(), terms) if has_term else []
            for text, has_term in zip(texts, has_identity_term)
        ]
        yield pa.record_batch(
            {
                "digest": chunk["digest"],
                "toxic": chunk["toxic"],
                "blocks": np.diff(occurrences.offsets),
                "feature": pa.ListArray.from_arrays(text_offsets, occurrences.feature),
                "block": pa.ListArray.from_arrays(
                    text_offsets, local_blocks.astype(np.int32)
                ),
                "pairs": [len(pairs) for pairs in pairs_per_text],
                "swaps": pa.array(
                    [_compute_swap_deltas(pairs, features) for pairs in pairs_per_text],
                    pa.list_(swap_type),
                ),
            }
        )


def _compute_swap_deltas(
    pairs: list[tuple[str, str]], features: np.ndarray
) -> list[tuple[int, int, int]]:
    """Return (pair, feature, change) for each feature whose count differs within a pair."""
    if not pairs:
        return []
    occurrences = find_occurrences(
        pa.array([sentence for pair in pairs for sentence in pair]), features
    )
    pair, is_counterfactual = np.divmod(
        offsets_to_run_indices(occurrences.offsets)[occurrences.block], 2
    )
    packed_keys, key_indices = np.unique(
        (pair << 32) | occurrences.feature, return_inverse=True
    )
    deltas = np.bincount(key_indices, 2 * is_counterfactual - 1).astype(np.int64)
    return [
        (*divmod(key, 1 << 32), delta)
        for key, delta in zip(packed_keys.tolist(), deltas.tolist())
        if delta
    ]


def _to_occurrences(rows: pa.Table) -> FeatureOccurrences:
    offsets = lengths_to_offsets(rows["blocks"].to_numpy())
    feature, block = (rows[name].combine_chunks() for name in ("feature", "block"))
    global_blocks = (
        offsets[block.value_parent_indices().to_numpy()] + block.flatten().to_numpy()
    )
    return FeatureOccurrences(feature.flatten().to_numpy(), global_blocks, offsets)


def _to_swaps(rows: pa.Table) -> CounterfactualSwaps:
    offsets = lengths_to_offsets(rows["pairs"].to_numpy())
    swaps = rows["swaps"].combine_chunks()
    pair, feature, change = (field.to_numpy() for field in swaps.flatten().flatten())
    pair_offsets = offsets[swaps.value_parent_indices().to_numpy()]
    return CounterfactualSwaps(pair_offsets + pair, feature, change, int(offsets[-1]))
