"""Remove exact and near-duplicate lines across a corpus, keeping one line per cluster.

1. Compute a MinHash signature of each line's character shingles and split it into bands.
2. Bucket distinct lines that share a band, and merge buckets with the same central line.
3. Verify candidates by exact Jaccard similarity and find connected components with union-find.
4. Keep the first line of each component and rebuild the documents from the retained lines.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.llm.arrays import GOLDEN_GAMMA, mix_hash, lengths_to_offsets
from tillhouse.llm.frames import (
    hint_shuffle_hash,
    select_id_and_text,
    checkpoint_to_storage,
    join_documents,
)
from tillhouse.llm.jaccard import Shingler, link_within_groups
from tillhouse.llm.minhash import SIGNATURE_SIZE, hash_shingles, compute_signatures
from tillhouse.llm.shared_keys import find_key_collisions
from tillhouse.llm.texts import fold_case, text_bytes, iter_text_chunks
from tillhouse.llm.union_find import connected_components
from tillhouse.operators.lookup import Lookup, join_lookups

PADDING_CHARS = " \t\r\n"


def drop_repeated_lines(
    docs: DataFrame,
    shingle_chars: int = 5,
    threshold: float = 0.8,
    recall: float = 0.995,
    *,
    drop_emptied: bool = False,
    with_counts: bool = True,
) -> DataFrame:
    """Return the documents with duplicate lines removed from ``text``.

    Lines are split on line feeds, trimmed, case-folded and compared as sets of shingles of
    ``shingle_chars`` characters; a shorter line is a single shingle. Lines are linked if their
    Jaccard similarity is at least ``threshold`` (inclusive), and LSH banding finds a pair at the
    threshold with probability at least ``recall``. Each component keeps its first line in the
    document with the smallest id. ``drop_emptied`` drops documents whose lines were all removed.

    Blank lines, null or empty texts and rows with a null id are left unchanged. Duplicate rows get
    identical results. Different texts with the same id are treated as separate documents, ordered
    by hash. Empty input returns an empty result. Other columns are preserved; ``with_counts`` adds
    or replaces ``n_lines`` and ``n_removed``.
    """
    shingler = partial(character_shingles, width=shingle_chars)
    texts = select_id_and_text(docs, version=_text_version()).filter(
        "doc_id IS NOT NULL"
    )
    numbered_line = F.posexplode(F.split("text", "\n")).alias("line_no", "text")
    lines = (
        texts.select("doc_id", "version", numbered_line)
        .filter(~_is_blank(F.col("text")))
        .withColumn("id", F.xxhash64("text"))
    )
    first_occurrence = F.min(F.struct("doc_id", "version", "line_no")).alias("place")
    distinct_lines = checkpoint_to_storage(
        lines.groupBy("id").agg(first_occurrence), "distinct_lines"
    )
    rows_per_band = choose_rows_per_band(threshold, recall)
    shared_bands = find_key_collisions(
        lines.select("id", "text"),
        partial(_compute_band_entries, shingler=shingler, rows=rows_per_band),
        ["group_id", "id"],
        expected_entries=distinct_lines.count() * (SIGNATURE_SIZE // rows_per_band),
    )
    members = _join_line_text(
        hint_shuffle_hash(_merge_buckets(shared_bands)).join(distinct_lines, "id"),
        texts,
    )
    components = connected_components(link_within_groups(members, shingler, threshold))
    retained_lines = (
        distinct_lines.join(
            hint_shuffle_hash(components.toDF("id", "component")), "id", "left"
        )
        .groupBy(F.coalesce("component", "id"))
        .agg(F.min("place").alias("place"))
        .groupBy("place.doc_id", "place.version")
        .agg(F.collect_list("place.line_no").alias("surviving_lines"))
    )
    return _rebuild_documents(
        docs,
        checkpoint_to_storage(retained_lines, "surviving_lines"),
        drop_emptied,
        with_counts,
    )


def choose_rows_per_band(threshold: float, recall: float) -> int:
    """Return the largest (most selective) band size that reaches ``recall`` at the threshold."""
    valid_sizes = (
        rows
        for rows in range(1, SIGNATURE_SIZE + 1)
        if 1 - (1 - threshold**rows) ** (SIGNATURE_SIZE // rows) >= recall
    )
    return max(valid_sizes, default=1)


def character_shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return hashes and offsets for each trimmed text's shingles of ``width`` code points."""
    texts = pc.ascii_trim(texts, PADDING_CHARS)
    case_folded = fold_case(text_bytes(texts)[0]).tobytes().decode()
    code_points = np.frombuffer(case_folded.encode("utf-32-le"), "<u4")
    return hash_shingles(
        code_points + 1, lengths_to_offsets(pc.utf8_length(texts).to_numpy()), width
    )


def _compute_band_entries(
    lines: pa.RecordBatch, shingler: Shingler, rows: int
) -> np.ndarray:
    n_bands = SIGNATURE_SIZE // rows
    ids, first_idx = np.unique(lines["id"].to_numpy(), return_index=True)
    chunks = iter_text_chunks([lines.take(first_idx)])
    signatures = np.vstack(
        [compute_signatures(*shingler(chunk["text"])) for chunk in chunks]
    )
    band_keys = np.arange(n_bands, dtype=np.uint64)
    for row in range(rows):
        band_keys = (
            band_keys * GOLDEN_GAMMA
            + signatures[:, row * n_bands : (row + 1) * n_bands]
        )
    return np.column_stack(
        [mix_hash(band_keys).view(np.int64).ravel(), np.repeat(ids, n_bands)]
    )


def _merge_buckets(shared_bands: DataFrame) -> DataFrame:
    """Merge buckets that have the same hub, the member line with the most shared bands.

    Near-duplicates collide in many bands and would otherwise be fetched and verified once per band.
    Buckets are never split across groups, and each group contains at most one bucket per band.
    """
    entries = shared_bands.repartition("id").distinct()
    entries = entries.withColumn(
        "centrality", F.count("*").over(Window.partitionBy("id"))
    )
    entries = checkpoint_to_storage(entries, "bands", depends_on_batches=True)
    # Pack centrality and the id tie-breaker into one integer so Spark can aggregate without a sort.
    rank = F.expr("shiftleft(centrality, 55) | shiftrightunsigned(id, 9)")
    hubs = Lookup(
        entries.groupBy("group_id").agg(F.max(rank).alias("hub")), ["group_id"]
    )
    return (
        join_lookups(entries, [hubs], spread_by=["id"])
        .selectExpr("hub AS group_id", "id", "centrality")
        .repartition("id")
        .distinct()
    )


def _join_line_text(members: DataFrame, texts: DataFrame) -> DataFrame:
    """Fetch each member's ``text`` from only the first occurrence of the line."""
    member = F.struct("group_id", "id", "centrality", "place.line_no")
    members_by_doc = members.groupBy("place.doc_id").agg(
        F.collect_list(member).alias("members")
    )
    members_with_text = F.transform(
        "members", lambda m: m.withField("text", F.get("lines", m.line_no))
    )
    return (
        join_documents(checkpoint_to_storage(members_by_doc, "wanted_lines"), texts)
        .withColumn("lines", F.split("text", "\n"))
        .select(F.inline(members_with_text))
        .filter("xxhash64(text) = id")
    )


def _rebuild_documents(
    docs: DataFrame, retained_lines: DataFrame, drop_emptied: bool, with_counts: bool
) -> DataFrame:
    join_keys = F.col("doc_id").cast("long"), _text_version().alias("version")
    keyed_docs = docs.select(*join_keys, F.struct("*").alias("doc"))
    keyed_docs = keyed_docs.join(
        hint_shuffle_hash(retained_lines), ["doc_id", "version"], "left"
    )
    is_passthrough = F.isnull("doc_id") | F.isnull("doc.text")
    if drop_emptied:
        keyed_docs = keyed_docs.filter(
            F.isnotnull("surviving_lines")
            | is_passthrough
            | _is_blank(F.col("doc.text"))
        )
    lines = F.col("lines")
    blank_line_nos = F.array_compact(
        F.transform(lines, lambda line, i: F.when(_is_blank(line), i))
    )
    retained_line_nos = F.sort_array(
        F.concat(blank_line_nos, F.coalesce("surviving_lines", F.array()))
    )
    text = F.array_join(F.transform("kept", lambda i: F.get(lines, i)), "\n")
    doc = F.col("doc").withField(
        "text", F.when(is_passthrough, F.col("doc.text")).otherwise(text)
    )
    if with_counts:
        n_removed = F.when(is_passthrough, 0).otherwise(F.size(lines) - F.size("kept"))
        doc = doc.withField("n_lines", F.zeroifnull(F.array_size(lines)))
        doc = doc.withField("n_removed", n_removed)
    docs_with_lines = keyed_docs.withColumn(
        "lines", F.split("doc.text", "\n")
    ).withColumn("kept", retained_line_nos)
    return docs_with_lines.select(doc.alias("doc")).select("doc.*")


def _text_version() -> Column:
    """Hash the text to distinguish texts sharing an id and avoid shuffle skew on null ids."""
    return F.xxhash64("text")


def _is_blank(text: Column) -> Column:
    return F.ltrim(text, F.lit(PADDING_CHARS)) == ""
