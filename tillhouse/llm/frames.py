"""DataFrame helpers shared across operators."""

from collections.abc import Iterable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.arrays import find_run_offsets
from tillhouse.runtime.scratch import materialize, staged

SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
RETRY_CHECKSUM_CONFS = (
    "spark.sql.shuffle.orderIndependentChecksum.enabled",
    "spark.sql.shuffle.orderIndependentChecksum.enableFullRetryOnMismatch",
)
IDS_PER_FILTER_WORD = 8
MAX_FILTER_WORDS = 1 << 20

_active_scratch_scope: ContextVar[ExitStack] = ContextVar("scratch_scope")


def select_id_and_text(
    docs: DataFrame, id_column: str = "doc_id", **derived: Column
) -> DataFrame:
    """Select the id, the text as valid UTF-8 (empty if null) and any ``derived`` columns."""
    text = F.make_valid_utf8(F.coalesce("text", F.lit("")))
    derived_columns = (column.alias(name) for name, column in derived.items())
    return docs.select(
        F.col(id_column).cast("long"), text.alias("text"), *derived_columns
    )


def checkpoint_to_storage(
    rows: DataFrame, label: str, depends_on_batches: bool = False
) -> DataFrame:
    """Write rows to shared storage and read them back, so executor loss recomputes only one step.

    Upstream shuffle files are deleted immediately rather than at a later garbage collection. Set
    ``depends_on_batches`` if the shuffled data depends on batch boundaries: a retried task may then
    write different rows, so shuffle checksums are enabled to stop Spark from mixing attempts.
    """
    conf = rows.sparkSession.conf
    conf_keys = [
        SHUFFLE_CLEANUP_CONF,
        *(RETRY_CHECKSUM_CONFS if depends_on_batches else ()),
    ]
    original_conf = {key: conf.get(key) for key in conf_keys}
    for key in conf_keys:
        conf.set(key, "true")
    try:
        scope = _active_scratch_scope.get(None)
        return (
            scope.enter_context(staged(rows, label))
            if scope
            else materialize(rows, label)
        )
    finally:
        for key, value in original_conf.items():
            conf.set(key, value)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the block's :func:`checkpoint_to_storage` tables on exit, not at Spark shutdown.

    Write out an operator's result inside the block; it cannot be read afterwards.
    """
    with ExitStack() as scope:
        scope.callback(_active_scratch_scope.reset, _active_scratch_scope.set(scope))
        yield


def hint_shuffle_hash(df: DataFrame) -> DataFrame:
    """Hint a shuffle hash join on this narrow table to avoid sorting texts on the other side."""
    return df.hint("shuffle_hash")


def join_documents(requested: DataFrame, docs: DataFrame) -> DataFrame:
    """Join a checkpointed table to its documents, using a Bloom filter to reduce the shuffle."""
    return docs.join(*_build_id_bloom_filter(docs, requested), "left_semi").join(
        hint_shuffle_hash(requested), "doc_id"
    )


def exclude_documents(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Return the documents whose ``doc_id`` is not in ``rejected``, preserving all columns."""
    rejected_ids = checkpoint_to_storage(rejected.select("doc_id"), "rejected")
    bloom_filter = _build_id_bloom_filter(docs, rejected_ids)
    hinted_ids = hint_shuffle_hash(rejected_ids)
    candidates = docs.join(*bloom_filter, "left_semi")
    false_positives = candidates.join(
        hinted_ids, candidates["doc_id"] == hinted_ids["doc_id"], "left_anti"
    )
    return docs.join(*bloom_filter, "left_anti").union(false_positives)


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by integer ``keys`` so that no group spans two batches."""
    pending = []
    for batch in batches:
        combined = pa.concat_batches([*pending, batch])
        if combined.num_rows:
            last_group_start = find_run_offsets(
                *(combined[key].to_numpy() for key in keys)
            )[-2]
            if last_group_start:
                yield combined.slice(0, last_group_start)
            pending = [combined.slice(last_group_start)]
    yield from pending


def _build_id_bloom_filter(docs: DataFrame, ids: DataFrame) -> tuple[DataFrame, Column]:
    """Return a Bloom filter of the ids as a broadcast table, and the join condition to probe it.

    The table has at most ``MAX_FILTER_WORDS`` rows. Beyond a few tens of millions of ids the false
    positive rate keeps rising, and only the subsequent exact join removes those rows.
    """
    n_words = min(MAX_FILTER_WORDS, ids.count() // IDS_PER_FILTER_WORD + 1)

    def compute_word_and_mask(doc_id: Column) -> tuple[Column, Column]:
        id_hash = F.xxhash64(doc_id.cast("long"))
        one = F.expr("1L")
        bits = [
            F.call_function("shiftleft", one, F.hash(id_hash, F.lit(seed)))
            for seed in (0, 1)
        ]
        return F.pmod(id_hash, F.lit(n_words)), bits[0].bitwiseOR(bits[1])

    word_idx, mask = compute_word_and_mask(ids["doc_id"])
    bitset = F.broadcast(
        ids.groupBy(word_idx.alias("word")).agg(F.bit_or(mask).alias("bits"))
    )
    word_idx, mask = compute_word_and_mask(docs["doc_id"])
    return bitset, (word_idx == bitset["word"]) & (
        bitset["bits"].bitwiseAND(mask) == mask
    )
