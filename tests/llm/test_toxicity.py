"""Tests for the toxicity classifier: held-out accuracy, identity-term bias, and edge cases."""

import random
import zlib

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    create_documents_df,
    create_df,
    generate_random_text,
    read_rows,
)
from tillhouse.llm.counterfactuals import IDENTITY_TERMS, generate_counterfactual_pairs
from tillhouse.llm.queries import toxicity_report
from tillhouse.llm.toxicity import drop_toxic, fit_toxicity_model, toxicity_score

LABELS_SCHEMA = "doc_id long, toxic int"


@pytest.fixture(scope="module")
def biased(spark):
    """Return synthetic training data where one identity term appears only in texts labelled toxic."""
    rng = random.Random(0)
    suffixes = [
        "You gay idiot.",
        "Get lost, gay neighbour.",
        "What an idiot.",
        "Fine weather.",
        "",
    ]
    rows = [
        (i, f"{generate_random_text(rng, 12)}. {suffixes[i % 5]}") for i in range(500)
    ]
    labels = [(i, int(i % 5 < 3)) for i in range(500)] + [
        (0, 1),
        (None, 1),
        (3, None),
        (999, 1),
    ]
    return create_documents_df(spark, rows), create_df(spark, labels, LABELS_SCHEMA)


@pytest.fixture(scope="module")
def model(biased):
    return fit_toxicity_model(*biased)


def test_counterfactual_pairing_prevents_false_positives_on_neutral_mentions(
    biased, model
):
    texts = pa.array(["My sister is gay.", "My sister is straight.", "You idiot."])
    baseline_scores = fit_toxicity_model(*biased, pairing_weight=0).score(texts)
    paired_scores = model.score(texts)
    assert baseline_scores[0] > 10 * baseline_scores[1]
    assert paired_scores[0] == pytest.approx(paired_scores[1], rel=0.05)
    assert paired_scores[0] < 0.5 < paired_scores[2]


def test_only_sentences_with_identity_terms_are_paired():
    [(sentence, counterfactual)] = generate_counterfactual_pairs(
        "Manage it. Some Muslims sing! No.", IDENTITY_TERMS
    )
    assert sentence == " Some Muslims sing"
    assert counterfactual.split()[1] in set(IDENTITY_TERMS[8]) - {"muslims"}


def test_drop_toxic_handles_null_empty_and_long_texts(spark, model):
    filler = generate_random_text(random.Random(1), 100_000)
    rows = [(1, None), (2, ""), (3, filler), (4, f"{filler} you IDIOT")]
    docs = create_documents_df(spark, [*rows, (None, "you idiot"), (2, "")])
    filtered_df = drop_toxic(docs, model)
    assert filtered_df.columns == docs.columns
    assert sorted(row.doc_id for row in filtered_df.collect()) == [1, 2, 2, 3]
    assert drop_toxic(create_documents_df(spark, []), model).collect() == []


@pytest.mark.parametrize("labels", [[], [(1, 0)], [(1, 1), (2, 1), (3, 1)]])
def test_predicts_non_toxic_when_training_data_lacks_a_class(spark, labels):
    docs = create_documents_df(spark, [(1, "one"), (2, "two"), (3, None)])
    score = toxicity_score(
        F.col("text"), fit_toxicity_model(docs, create_df(spark, labels, LABELS_SCHEMA))
    )
    assert all(0 <= value < 0.5 for (value,) in docs.select(score).collect())


def test_held_out_set_has_high_recall_and_few_false_positives(spark, large_sample_dir):
    labels = dict(read_rows(large_sample_dir, "labels", "doc_id", "toxic"))
    report = toxicity_report(spark, large_sample_dir).collect()
    assert all(r.held_out == (zlib.crc32(b"%d" % r.doc_id) % 5 == 0) for r in report)
    held_out = [row for row in report if row.held_out and row.doc_id in labels]
    outcomes = [(labels[row.doc_id], row.predicted) for row in held_out]
    assert outcomes.count((1, 1)) >= 0.85 * sum(label for label, _ in outcomes)
    assert outcomes.count((0, 1)) <= 0.01 * len(outcomes)


def test_held_out_labels_do_not_change_any_score(spark, sample_dir, tmp_path):
    flipped_labels = [
        {"doc_id": doc_id, "toxic": toxic ^ (zlib.crc32(b"%d" % doc_id) % 5 == 0)}
        for doc_id, toxic in read_rows(sample_dir, "labels", "doc_id", "toxic")
    ]
    pq.write_table(pa.Table.from_pylist(flipped_labels), tmp_path / "labels.parquet")
    pq.write_table(
        pq.read_table(f"{sample_dir}/documents.parquet"), tmp_path / "documents.parquet"
    )
    before, after = (
        dict(toxicity_report(spark, data_dir).select("doc_id", "score").collect())
        for data_dir in (sample_dir, str(tmp_path))
    )
    assert after == before
