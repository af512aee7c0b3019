"""Tests that each pipeline stage takes effect and that clean documents are preserved."""

import random
from pathlib import Path

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.support import (
    create_documents_df,
    create_df,
    generate_random_words,
    generate_random_text,
)
from tillhouse.llm.frames import checkpoint_to_storage


def write_input_tables(spark, data_dir, doc_rows, label_rows, benchmark_rows):
    tables = {
        "documents": create_documents_df(spark, doc_rows).withColumn(
            "n_chars", F.length("text").cast("long")
        ),
        "labels": create_df(spark, label_rows, "doc_id long, toxic int"),
        "benchmark": create_df(spark, benchmark_rows, "item_id long, text string"),
    }
    for name, df in tables.items():
        df.write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


@pytest.fixture(scope="module")
def planted_dir(spark, tmp_path_factory):
    """Write a synthetic corpus with one case per stage, plus clean and edge-case documents."""
    rng = random.Random(0)
    benchmark_text = generate_random_text(rng, 20)
    words = generate_random_words(rng, 200)
    doc_rows = [
        (i, generate_random_text(rng, 30) + (" you idiot" if i < 30 else ""))
        for i in range(130)
    ]
    doc_rows += [
        (200, doc_rows[50][1]),
        (201, f"{doc_rows[51][1]}\nits own line"),
        (300, " ".join(words)),
        (
            301,
            "\n".join(
                " ".join(words[start : start + 20]) for start in range(0, 200, 20)
            ),
        ),
        (400, f"{generate_random_text(rng, 40)} {benchmark_text}"),
        (500, None),
        (501, ""),
        (502, generate_random_text(rng, 20_000)),
        (None, "a row without an id"),
        doc_rows[60],
    ]
    label_rows = [(i, int(i < 30)) for i in range(5, 120)]
    return write_input_tables(
        spark,
        tmp_path_factory.mktemp("planted"),
        doc_rows,
        label_rows,
        [(0, benchmark_text)],
    )


def test_each_stage_drops_expected_documents(spark, planted_dir):
    docs_df = spark.read.parquet(f"{planted_dir}/documents.parquet")
    *filter_stages, (_, pack) = corpus_pipeline.STAGES
    for (name, stage), dropped_ids in zip(
        filter_stages, [set(range(30)), {200}, {301}, {400}], strict=True
    ):
        filtered_df = checkpoint_to_storage(stage(spark, docs_df, planted_dir), name)
        assert filtered_df.dtypes == docs_df.dtypes
        assert {r.doc_id for r in docs_df.collect()} - {
            r.doc_id for r in filtered_df.collect()
        } == dropped_ids
        docs_df = filtered_df
    assert docs_df.filter("doc_id = 201").select("text", "n_chars").first() == (
        "its own line",
        12,
    )
    assert docs_df.filter("doc_id = 60").count() == 1
    assert (
        pack(spark, docs_df, planted_dir).filter("start = 0").count()
        == docs_df.count()
        == 106
    )


def test_empty_input_returns_no_pieces(spark, tmp_path):
    assert (
        corpus_pipeline.run_pipeline(
            spark, write_input_tables(spark, tmp_path, [], [], [])
        ).collect()
        == []
    )


def test_writes_padded_sequences_and_cleans_up_intermediate_tables(
    spark, planted_dir, tmp_path
):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_paths = set(checkpoint_dir.iterdir())
    corpus_pipeline.write_sequences(spark, planted_dir, str(tmp_path / "sequences"))
    remaining_tables = {
        path.name.rpartition("_")[0]
        for path in set(checkpoint_dir.iterdir()) - existing_paths
    }
    assert remaining_tables == {"packing"}
    sequences = spark.read.parquet(str(tmp_path / "sequences")).collect()
    assert {len(row.ids) for row in sequences} == {4 * 4096}
