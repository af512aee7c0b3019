"""Cluster near-duplicate documents by word-shingle similarity, using MinHash and an LSH forest.

1. Deduplicate identical shingle sets, so exact duplicates add no further work.
2. Generate candidate pairs with the forest, compare its dense regions exhaustively, and group the
   candidates into connected components.
3. Verify each candidate group against the full shingle sets; only these texts are read again.
"""

import hashlib
from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.crowds import link_groups_in_dense_regions
from tillhouse.llm.frames import (
    select_id_and_text,
    checkpoint_to_storage,
    join_documents,
    exclude_documents,
)
from tillhouse.llm.jaccard import Shingler, link_within_groups
from tillhouse.llm.lsh_forest import (
    compute_labels_and_sketches,
    find_pairs_and_dense_regions,
)
from tillhouse.llm.minhash import to_sorted_sets, hash_shingles, compute_signatures
from tillhouse.llm.texts import (
    hash_words,
    lower_ascii,
    split_at_spaces,
    text_bytes,
    iter_text_chunks,
)
from tillhouse.llm.union_find import connected_components
from tillhouse.operators.lookup import Lookup, join_lookups

FINGERPRINT_SCHEMA = (
    "doc_id long, n_shingles long, digest binary, labels binary, sketch binary"
)


def near_duplicate_components(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    A document's shingles are its distinct n-grams of ``shingle_words`` words, after ASCII
    lowercasing and splitting on ASCII whitespace; a shorter text is one shingle. Documents are
    linked if their Jaccard similarity is greater than or equal to ``threshold``. ``component_id``
    is the smallest id in the connected component, and that document is kept. Links have no false
    positives; the false negative rate is below 0.1% at a threshold of 0.8, and lower above it.

    A null or blank text has no shingles and matches nothing. Duplicate rows get the same result.
    Links connect ids, so an id with multiple texts can match through any of them. A row with a null
    id is kept and has a null component. Other columns are ignored; empty input gives empty output.
    """
    shingler = partial(word_shingles, width=shingle_words)
    texts = select_id_and_text(docs)
    fingerprint_batches = partial(_compute_fingerprints, shingler=shingler)
    fingerprints = checkpoint_to_storage(
        texts.mapInArrow(fingerprint_batches, FINGERPRINT_SCHEMA), "fingerprints"
    )
    distinct_sets = checkpoint_to_storage(
        fingerprints.filter("n_shingles > 0 AND doc_id IS NOT NULL")
        .groupBy("digest", "n_shingles", "labels", "sketch")
        .agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("copies")),
        "distinct_sets",
    )
    candidate_groups = _group_candidates(
        *find_pairs_and_dense_regions(distinct_sets, threshold), threshold
    )
    members = join_documents(candidate_groups, texts).withColumnRenamed("doc_id", "id")
    components = connected_components(link_within_groups(members, shingler, threshold))
    component_lookup = checkpoint_to_storage(
        distinct_sets.join(components.toDF("doc_id", "component"), "doc_id", "left")
        .filter("copies > 1 OR component IS NOT NULL")
        .selectExpr("digest", "coalesce(component, doc_id) AS component"),
        "shared_sets",
    )
    doc_digests = fingerprints.select("doc_id", "n_shingles", "digest")
    component_id = "IF(doc_id IS NULL, NULL, coalesce(component, doc_id))"
    return join_lookups(
        doc_digests, [Lookup(component_lookup, ["digest"])], spread_by=["doc_id"]
    ).selectExpr(
        "doc_id",
        "n_shingles",
        f"{component_id} AS component_id",
        f"doc_id <=> {component_id} AS kept",
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Return the documents kept by :func:`near_duplicate_components`, with all their columns.

    Rows are deduplicated on id and text. An id with multiple texts is retained if any is kept.
    """
    dedup_status = (
        near_duplicate_components(docs, shingle_words, threshold)
        .filter("doc_id IS NOT NULL")
        .groupBy("doc_id")
        .agg(F.bool_or("kept").alias("kept"), F.count("*").alias("n_rows"))
    )
    affected_ids = checkpoint_to_storage(
        dedup_status.filter("NOT kept OR n_rows > 1"), "verdicts"
    )
    unaffected_docs = exclude_documents(docs, affected_ids)
    duplicate_ids = affected_ids.filter("kept").select("doc_id")
    if duplicate_ids.isEmpty():
        return unaffected_docs
    return unaffected_docs.unionByName(
        join_documents(duplicate_ids, docs).dropDuplicates(["doc_id", "text"])
    )


def word_shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all ``width``-word shingles and each text's offset into them."""
    data, offsets = text_bytes(texts)
    words = split_at_spaces(data, offsets)
    return hash_shingles(hash_words(lower_ascii(data), words), words.offsets, width)


def _compute_fingerprints(
    batches: Iterator[pa.RecordBatch], shingler: Shingler
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_text_chunks(batches):
        hashes, offsets = to_sorted_sets(*shingler(chunk["text"]))
        digests = [
            hashlib.blake2b(hashes[start:end], digest_size=16).digest()
            for start, end in pairwise(offsets)
        ]
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "n_shingles": np.diff(offsets),
                "digest": digests,
                **compute_labels_and_sketches(compute_signatures(hashes, offsets)),
            }
        )


def _group_candidates(
    pairs: DataFrame, dense_leaves: DataFrame, threshold: float
) -> DataFrame:
    """Assign each candidate a ``group_id`` and a ``centrality``, the total depth of its pairs."""

    def find_groups(edges: DataFrame) -> DataFrame:
        return connected_components(edges.select("doc_id", "other_id")).toDF(
            "doc_id", "group_id"
        )

    groups = find_groups(pairs)
    cross_group_edges = link_groups_in_dense_regions(dense_leaves, groups, threshold)
    if not cross_group_edges.isEmpty():
        pairs = pairs.unionByName(cross_group_edges.withColumn("depth", F.lit(0)))
        groups = find_groups(pairs)
    endpoints = pairs.select(
        F.explode(F.array("doc_id", "other_id")).alias("doc_id"), "depth"
    )
    centrality = endpoints.groupBy("doc_id").agg(F.sum("depth").alias("centrality"))
    return checkpoint_to_storage(centrality.join(groups, "doc_id"), "neighbourhoods")
