"""Pack tokenized documents into training sequences using best-fit decreasing bin packing.

Only documents longer than the context window are split, into full windows and a remainder. The
pieces are hash partitioned into pools of a few thousand. Within each pool, pieces are assigned
longest first to the open sequence with the smallest remaining capacity that fits them (Ding et al.,
"Fewer Truncations Improve Language Modeling", 2024). Pools are packed independently, and each adds
about half a sequence of padding.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.arrays import lengths_to_offsets, ranges
from tillhouse.llm.frames import (
    select_id_and_text,
    checkpoint_to_storage,
    join_documents,
    exclude_documents,
)
from tillhouse.llm.texts import to_binary_array, iter_text_chunks
from tillhouse.llm.tokens import Encoder
from tillhouse.runtime.session import get_shuffle_partitions

CONTEXT_WINDOW = 4096
ID_BYTES = 4
ENCODE_BATCH_BYTES = 2 << 20
MAX_POOLS_PER_TASK = 8
# Ids with more rows than this could overload a pool, so they are salted.
ID_SKEW_THRESHOLD = 1024
COPIES_PER_BLOCK = 16_384
PIECE_SCHEMA = (
    "doc_id long, start long, length long, doc_tokens long, ids binary, pool_salt long"
)


def tokenize_and_split(
    docs: DataFrame, tokenizer_path: str, end_id: int, window: int = CONTEXT_WINDOW
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and split it into pieces of up to ``window`` tokens.

    Each piece has ``doc_id``, ``start`` (its token offset in the document), ``length``,
    ``doc_tokens`` and ``ids`` encoded as little-endian unsigned 32-bit integers. Every row is
    treated as a document, including duplicates and rows with a null id; a null or empty text yields
    only ``end_id``. Other columns are ignored. Skewed ids, including null, get a ``pool_salt`` so
    that :func:`pack_pieces` can spread them across pools. The tokenizer file is read once on the
    driver and broadcast to the executors.
    """
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(
        {"tokenizer": Path(tokenizer_path).read_text(encoding="utf-8")}
    )

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Workers reuse broadcast values across tasks, so storing the encoder here preserves its cache.
        if "encoder" not in tokenizer_broadcast.value:
            tokenizer_broadcast.value["encoder"] = Encoder(
                tokenizer_broadcast.value["tokenizer"]
            )
        for chunk in iter_text_chunks(batches, ENCODE_BATCH_BYTES):
            token_ids, offsets = tokenizer_broadcast.value["encoder"].encode(
                chunk["text"]
            )
            ids_with_eos = np.insert(token_ids, offsets[1:], end_id).astype(
                "<u4", copy=False
            )
            doc_tokens = np.diff(offsets) + 1
            piece_counts = -(-doc_tokens // window)
            doc_idx = np.repeat(np.arange(len(chunk)), piece_counts)
            start = window * ranges(0, piece_counts)
            length = np.minimum(doc_tokens[doc_idx] - start, window)
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"].take(doc_idx),
                    "start": start,
                    "length": length,
                    "doc_tokens": doc_tokens[doc_idx],
                    "ids": to_binary_array(ids_with_eos, lengths_to_offsets(length)),
                    "pool_salt": chunk["pool_salt"].take(doc_idx),
                }
            )

    return _salt_skewed_ids(select_id_and_text(docs)).mapInArrow(
        tokenize_batches, PIECE_SCHEMA
    )


def estimate_max_pieces(docs: DataFrame, window: int = CONTEXT_WINDOW) -> int:
    """Estimate an upper bound on the number of pieces, assuming one token per byte."""
    num_rows, total_bytes = docs.agg(
        F.count("*"), F.sum(F.octet_length("text"))
    ).first()
    return num_rows + (total_bytes or 0) // window


def pack_pieces(
    pieces: DataFrame,
    expected_pieces: int,
    window: int = CONTEXT_WINDOW,
    pool_size: int = 8192,
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and ``offset``, filling sequences contiguously from 0.

    Pieces must have ``doc_id``, ``start`` and a ``length`` from 1 to ``window``. Other columns are
    preserved, but an existing ``sequence_id`` or ``offset`` is replaced. Ties in length are broken
    by ``doc_id`` and ``start``. Empty input gives empty output. ``expected_pieces``, e.g. from
    :func:`estimate_max_pieces`, only sets the number of pools and partitions, so the pieces are
    computed and shuffled once and never persisted. An optional ``pool_salt`` column is included in
    the pool hash and then dropped.
    """
    num_pools = expected_pieces // pool_size + 1
    num_partitions = max(
        get_shuffle_partitions(pieces.sparkSession), -(-num_pools // MAX_POOLS_PER_TASK)
    )
    salt_columns = ["pool_salt"] if "pool_salt" in pieces.columns else []
    pool_id = F.pmod(
        F.xxhash64("doc_id", "start", "length", *salt_columns), F.lit(num_pools)
    ).cast("int")
    # sequence_id temporarily holds the pool id until the piece is packed.
    pooled = (
        pieces.drop("sequence_id", "offset")
        .withColumn("sequence_id", pool_id)
        .drop(*salt_columns)
    )
    output_template = pooled.withColumns(
        dict.fromkeys(["sequence_id", "offset"], F.lit(0).cast("long"))
    )

    def pack_pool(pool: pa.Table) -> pa.Table:
        sort_order = [
            ("length", "descending"),
            ("doc_id", "ascending"),
            ("start", "ascending"),
        ]
        pool = pool.sort_by(sort_order)
        sequence_indices, offsets = np.array(
            pack_best_fit(pool["length"].to_pylist(), window)
        ).T
        base_sequence_id = pool["sequence_id"][0].as_py() << 32
        return (
            pool.drop_columns("sequence_id")
            .append_column("sequence_id", pa.array(base_sequence_id + sequence_indices))
            .append_column("offset", pa.array(offsets))
        )

    partitioned = pooled.repartitionById(num_partitions, "sequence_id")
    return partitioned.groupBy("sequence_id").applyInArrow(
        pack_pool, output_template.schema
    )


def assemble_sequences(
    packed_pieces: DataFrame, pad_id: int, window: int = CONTEXT_WINDOW
) -> DataFrame:
    """Return one row per sequence with ``ids``, ``n_tokens`` (before padding) and ``piece_offsets``.

    A sequence is padded to ``window`` unless its length is already a power of two.
    """
    sequences = packed_pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("pieces"),
    )
    concatenated_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, piece_ids: F.concat(acc, piece_ids)
    )
    padded_length = F.when(F.bit_count("n_tokens") == 1, F.col("n_tokens")).otherwise(
        window
    )
    pad_bytes = F.lit(pad_id.to_bytes(ID_BYTES, "little"))
    padded_ids = F.rpad(
        concatenated_ids, (ID_BYTES * padded_length).cast("int"), pad_bytes
    )
    return sequences.select(
        "sequence_id",
        padded_ids.alias("ids"),
        "n_tokens",
        F.col("pieces.offset").alias("piece_offsets"),
    )


def pack_best_fit(lengths: Sequence[int], window: int) -> list[tuple[int, int]]:
    """Pack lengths in input order using best fit, returning ``(sequence, offset)`` for each."""
    open_sequences = OpenSequences(window)
    num_sequences = 0
    assignments = []
    for length in lengths:
        if not 0 < length <= window:
            raise ValueError(
                f"a piece of {length} tokens does not fit a window of {window}"
            )
        capacity, sequence = open_sequences.take_tightest(length) or (
            window,
            num_sequences,
        )
        num_sequences = max(num_sequences, sequence + 1)
        assignments.append((sequence, window - capacity))
        if capacity > length:
            open_sequences.put(capacity - length, sequence)
    return assignments


def _salt_skewed_ids(texts: DataFrame) -> DataFrame:
    """Add a ``pool_salt`` that varies across the rows of a skewed id and is null for other ids.

    Identical rows are counted and then regenerated in numbered blocks. Unlike a random salt, this
    is deterministic across task retries.
    """
    counts = texts.groupBy("doc_id").count()
    skewed_ids = checkpoint_to_storage(
        counts.filter(F.col("count") > ID_SKEW_THRESHOLD).select("doc_id"),
        "crowded_ids",
    )
    if skewed_ids.isEmpty():
        return texts.withColumn("pool_salt", F.lit(None).cast("long"))
    copy_numbers_expr = f"sequence(block, least(block + {COPIES_PER_BLOCK}, count) - 1)"
    salted_texts = (
        join_documents(skewed_ids, texts)
        .union(texts.filter("doc_id IS NULL"))
        .groupBy("doc_id", "text")
        .count()
        .withColumn(
            "block", F.expr(f"explode(sequence(0, count - 1, {COPIES_PER_BLOCK}))")
        )
        .repartition(
            get_shuffle_partitions(texts.sparkSession), "doc_id", "text", "block"
        )
        .withColumn("copy_no", F.explode(F.expr(copy_numbers_expr)))
        .select("doc_id", "text", F.xxhash64("text", "copy_no").alias("pool_salt"))
    )
    unsalted_texts = exclude_documents(texts.filter("doc_id IS NOT NULL"), skewed_ids)
    return unsalted_texts.unionByName(salted_texts, allowMissingColumns=True)


class OpenSequences:
    """Sequences indexed by remaining capacity, with a segment tree for logarithmic best-fit lookup.

    Leaf ``r`` stores ``r`` if any sequence has exactly that capacity left. Each internal node stores
    the maximum of its subtree.
    """

    def __init__(self, window: int) -> None:
        self._leaves = 1 << window.bit_length()
        self._largest = [0] * (2 * self._leaves)
        self._by_room: dict[int, list[int]] = defaultdict(list)

    def put(self, capacity: int, sequence: int) -> None:
        self._by_room[capacity].append(sequence)
        self._set_leaf(capacity, capacity)

    def take_tightest(self, length: int) -> tuple[int, int] | None:
        """Pop the best-fit ``(capacity, sequence)`` for ``length``, or return None if none fits."""
        if self._largest[1] < length:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._largest[2 * node] < length)
        capacity = node - self._leaves
        sequence = self._by_room[capacity].pop()
        if not self._by_room[capacity]:
            self._set_leaf(capacity, 0)
        return capacity, sequence

    def _set_leaf(self, capacity: int, value: int) -> None:
        node = self._leaves + capacity
        while node and self._largest[node] != value:
            self._largest[node] = value
            value = max(value, self._largest[node ^ 1])
            node //= 2
