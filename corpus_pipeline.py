"""From raw documents to packed training sequences, in five stages.

Each stage consumes the output of the previous one. The data directory provides ``labels`` for
training the toxicity classifier and ``benchmark`` items to exclude from the training data.
"""

import argparse
from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.decontamination import drop_contaminated
from tillhouse.llm.frames import scratch_scope
from tillhouse.llm.fuzzy_lines import drop_repeated_lines
from tillhouse.llm.near_duplicates import drop_near_duplicates
from tillhouse.llm.packing import (
    assemble_sequences,
    tokenize_and_split,
    estimate_max_pieces,
    pack_pieces,
)
from tillhouse.llm.queries import (
    END_OF_DOCUMENT_ID,
    get_default_tokenizer_path,
    read_table,
)
from tillhouse.llm.toxicity import drop_toxic, fit_toxicity_model
from tillhouse.runtime.scratch import materialize, staged
from tillhouse.runtime.session import get_or_create_session


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the labelled documents and drop the documents it flags."""
    return drop_toxic(
        docs, fit_toxicity_model(docs, read_table(spark, sf_dir, "labels"))
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate similar lines and drop documents whose lines were all removed."""
    deduped_df = drop_repeated_lines(docs, drop_emptied=True, with_counts=False)
    return deduped_df.withColumn("n_chars", F.length("text").cast("long"))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per near-duplicate cluster (Jaccard >= 0.8 on five-word shingles)."""
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item, verbatim or with substituted parameters."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece with its token ids and offset in a 4096-token sequence."""
    pieces_df = tokenize_and_split(
        docs, get_default_tokenizer_path(), END_OF_DOCUMENT_ID
    )
    return pack_pieces(pieces_df, estimate_max_pieces(docs))


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("packing", pack),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output to storage."""
    docs = read_table(spark, sf_dir, "documents")
    *filter_stages, (last_name, last_stage) = STAGES
    with ExitStack() as stack:
        for name, stage in filter_stages:
            with scratch_scope():
                docs = stack.enter_context(staged(stage(spark, docs, sf_dir), name))
        with scratch_scope():
            return materialize(last_stage(spark, docs, sf_dir), last_name)


def write_sequences(spark: SparkSession, data_dir: str, output_dir: str) -> None:
    """Run the pipeline and write padded sequences as Parquet. ``output_dir`` must not exist."""
    assemble_sequences(
        run_pipeline(spark, data_dir), pad_id=END_OF_DOCUMENT_ID
    ).write.parquet(output_dir)


def main() -> None:
    """Run :func:`write_sequences` from the command line."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="holds documents, labels and benchmark as NAME.parquet"
    )
    parser.add_argument("output", help="a new folder that gets the sequences")
    args = parser.parse_args()
    with get_or_create_session(
        "corpus pipeline", {"spark.sql.catalogImplementation": "in-memory"}
    ) as spark:
        write_sequences(spark, args.data_dir, args.output)


if __name__ == "__main__":
    main()
