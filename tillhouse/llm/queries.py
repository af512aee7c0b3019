"""Queries that run the LLM data operators on the tables in a data directory and report results."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.decontamination import find_contamination
from tillhouse.llm.frames import checkpoint_to_storage
from tillhouse.llm.fuzzy_lines import drop_repeated_lines
from tillhouse.llm.license_templates import BASE_PHRASES
from tillhouse.llm.licenses import count_words, find_license_spans
from tillhouse.llm.near_duplicates import near_duplicate_components
from tillhouse.llm.packing import tokenize_and_split, estimate_max_pieces, pack_pieces
from tillhouse.llm.repeated_spans import remove_repeated_spans
from tillhouse.llm.sharding import assign_shards, create_slot_map, number_within_shards
from tillhouse.llm.similar_vectors import similar_vector_components
from tillhouse.llm.toxicity import fit_toxicity_model, toxicity_score
from tillhouse.runtime.scratch import generate_scratch_path
from tillhouse.sources.folders import get_table_path

SHARD_COUNT = 24
IS_HELD_OUT = "crc32(binary(string(doc_id))) % 5 = 0"
TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 2


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table ``<name>.parquet`` from the data directory."""
    return spark.read.parquet(get_table_path(data_dir, name))


def get_default_tokenizer_path() -> str:
    """Return the path of the word-level tokenizer under ``$TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def repeated_span_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes in repeated 200-byte substrings and hash the remaining bytes."""
    return remove_repeated_spans(
        read_table(spark, data_dir, "documents"), 200
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def line_deduplicated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every document with exact and near duplicates of earlier lines removed."""
    return drop_repeated_lines(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def toxicity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's toxicity with a model trained without the 20% ``held_out`` labels."""
    docs = read_table(spark, data_dir, "documents")
    train_labels = read_table(spark, data_dir, "labels").filter(f"NOT ({IS_HELD_OUT})")
    score = toxicity_score(F.col("text"), fit_toxicity_model(docs, train_labels))
    scored = docs.select(
        "doc_id", F.expr(IS_HELD_OUT).alias("held_out"), score.alias("score")
    )
    return scored.withColumn("predicted", F.expr("int(score >= 0.5)"))


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's contamination flag, benchmark item count and maximum item coverage."""
    docs = read_table(spark, data_dir, "documents")
    contamination_stats = (
        find_contamination(docs, read_table(spark, data_dir, "benchmark"))
        .groupBy("doc_id")
        .agg(
            F.lit(True).alias("contaminated"),
            F.count("*").alias("n_items"),
            F.max("coverage").alias("coverage"),
            F.bool_or("reparameterised").alias("reparameterised"),
        )
    )
    return (
        docs.select("doc_id")
        .join(contamination_stats, "doc_id", "left")
        .fillna(
            {
                "contaminated": False,
                "n_items": 0,
                "coverage": 0.0,
                "reparameterised": False,
            }
        )
    )


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's word count, base license positions and all detected licenses."""
    docs = read_table(spark, data_dir, "documents")

    def base_license_col(name: str) -> Column:
        return F.when(F.col("template_no") < len(BASE_PHRASES), F.col(name))

    def concat_distinct(label: Column) -> Column:
        return F.array_join(F.array_sort(F.collect_set(label)), ",")

    license_stats = (
        find_license_spans(docs)
        .groupBy("doc_id")
        .agg(
            F.count(base_license_col("label")).alias("n_base"),
            F.min(base_license_col("first_word")).cast("long").alias("first_word"),
            F.max(base_license_col("first_word")).cast("long").alias("last_word"),
            concat_distinct(base_license_col("label")).alias("base_labels"),
            concat_distinct(F.col("label")).alias("labels"),
            F.max("score").alias("score"),
        )
    )
    return (
        docs.select("doc_id", count_words(F.col("text")).alias("n_words"))
        .join(license_stats, "doc_id", "left")
        .fillna({"n_base": 0, "base_labels": "", "labels": "", "score": 0.0})
    )


def shard_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to one of 24 size-balanced shards and a position (``slot``) in it."""
    docs = read_table(spark, data_dir, "documents")
    slot_map = create_slot_map(
        docs, generate_scratch_path(spark, "slot_maps"), SHARD_COUNT
    )
    checksum = F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32")
    sharded_docs = assign_shards(docs, slot_map)
    with_checksum = sharded_docs.select(
        "doc_id", "size", checksum, "shard", "virtual_slot"
    )
    return number_within_shards(
        checkpoint_to_storage(with_checksum, "placed"), "slot"
    ).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
        F.lit(slot_map.version).alias("map_version"),
    )


def embedding_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each embedding's link count, group and ``kept`` flag at cosine similarity 0.95."""
    return similar_vector_components(
        read_table(spark, data_dir, "embeddings"), threshold=0.95
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's group and ``kept`` flag at 85% three-word shingle similarity."""
    docs = read_table(spark, data_dir, "documents")
    return near_duplicate_components(docs, shingle_words=3, threshold=0.85)


def packing_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the position and checksum of each document piece in packed 4096-token sequences."""
    docs = read_table(spark, data_dir, "documents")
    pieces = tokenize_and_split(docs, get_default_tokenizer_path(), END_OF_DOCUMENT_ID)
    checksum = F.crc32("ids").alias("ids_crc32")
    with_checksum = pieces.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "pool_salt"
    )
    return pack_pieces(with_checksum, estimate_max_pieces(docs))
