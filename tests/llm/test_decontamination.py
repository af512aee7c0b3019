"""Tests for detecting verbatim and reparameterised benchmark leaks. All questions are synthetic."""

import random
import re

import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    create_documents_df,
    create_df,
    generate_random_text,
    read_rows,
    build_shingles,
)
from tillhouse.llm import window_join
from tillhouse.llm.decontamination import drop_contaminated, find_contamination
from tillhouse.llm.queries import contamination_report

BENCHMARK_SCHEMA = "item_id long, text string"
QUESTION_TEMPLATE = (
    "{} walks {} {} to school and meets {} on the way. If {} then walks {} {} with {}, "
    "how far has {} walked in all?"
)
ORIGINAL_QUESTION = QUESTION_TEMPLATE.format(
    "Alice", 3, "miles", "Bob", "Alice", 12, "miles", "Bob", "Alice"
)
SUBSTITUTED_QUESTION = QUESTION_TEMPLATE.format(
    "Émile Roy", "1,250.5", "km", "Li", "Émile Roy", "two", "km", "Li", "Émile Roy"
)
INCONSISTENT_QUESTION = QUESTION_TEMPLATE.format(
    "Ann", 3, "feet", "Ben", "Cat", 12, "hours", "Dan", "Eve"
)
SHORT_QUESTION = "Which river flows through the old capital?"


@pytest.fixture(scope="module")
def benchmark(spark):
    items = [
        (1, ORIGINAL_QUESTION),
        (1, ORIGINAL_QUESTION),
        (2, SHORT_QUESTION),
        (3, "It is."),
        (4, None),
        (5, ""),
    ]
    return create_df(spark, [*items, (None, INCONSISTENT_QUESTION)], BENCHMARK_SCHEMA)


def test_detects_copies_and_consistent_rewrites(spark, benchmark, no_broadcast):
    rng = random.Random(0)
    rows = [
        (
            1,
            f"{generate_random_text(rng, 80_000)} {ORIGINAL_QUESTION} {generate_random_text(rng, 9)}",
        ),
        (2, ORIGINAL_QUESTION.upper()),
        (3, ORIGINAL_QUESTION.lower().replace(" ", "\n ")),
        (4, f"{generate_random_text(rng, 20)}. {SUBSTITUTED_QUESTION}"),
        (5, INCONSISTENT_QUESTION),
        (6, f"Quiz: {SHORT_QUESTION} It is."),
        (7, "It is. Alice walks 3 miles to school and meets a dog."),
        (8, " ".join(ORIGINAL_QUESTION.split()[:7])),
        (9, " ".join(ORIGINAL_QUESTION.split()[7:18])),
        (10, None),
        (11, ""),
        (None, ORIGINAL_QUESTION),
        *[(12, ORIGINAL_QUESTION.replace("then", "then gladly"))] * 2,
    ]
    leaks = sorted(
        find_contamination(create_documents_df(spark, rows), benchmark).collect()
    )
    assert [(r.doc_id, r.item_id, r.coverage, r.reparameterised) for r in leaks] == [
        (1, 1, 1.0, False),
        (2, 1, 1.0, False),
        (3, 1, 1.0, False),
        (4, 1, 1.0, True),
        (6, 2, 1.0, False),
        (12, 1, 1.0, False),
    ]


def test_keeps_inconsistent_rewrite_unless_consistency_check_is_disabled(
    spark, benchmark
):
    docs_df = create_documents_df(spark, [(1, INCONSISTENT_QUESTION)])
    assert drop_contaminated(docs_df, benchmark).collect() == docs_df.collect()
    assert drop_contaminated(docs_df, benchmark, min_consistency=0).collect() == []


@pytest.mark.parametrize("copies", [1, window_join.FEW_ITEMS + 1])
def test_detects_rewrites_of_questions_with_many_quantities(spark, copies):
    questions = [
        "Tom ran 5 km in 20 minutes and Ann ran 3 km in 15 minutes. Who was faster?",
        "What is 12 km plus 5 miles?",
        "Find the total length of these planks: 1 m 2 cm, 3 m 4 cm, 5 m 6 cm, 7 m 8 cm",
        "1 m 2 cm, 3 m 4 cm, 5 m 6 cm",
    ]
    rows = [
        (
            1,
            "Bob ran 8 km in 40 minutes and Eve ran 6 km in 25 minutes. Who was faster?",
        ),
        (
            2,
            "Bob ran 8 km in 40 minutes and then Eve ran 6 km in 25 minutes. Who was faster?",
        ),
        (3, "Bob ran 8 km in 8 hours and Bob ran 8 feet in 8 days. Who was faster?"),
        (4, "What is 7 kg plus 9 pounds?"),
        (
            5,
            "Find the total length of these planks: 9 m 8 mm, 7 m 6 mm, 5 m 4 mm, 3 m 2 mm",
        ),
        (6, "parcels weighed today: 9 kg 8 g, 7 kg 6 g, 5 kg 4 g, 3 kg 2 g"),
        (7, "we sell oak planks: 9 m 8 mm, 7 m 6 mm, 5 m 4 mm, 3 m 2 mm"),
        (8, questions[3]),
    ]
    items = [
        (100 * i + n, text) for i, text in enumerate(questions) for n in range(copies)
    ]
    leaks = sorted(
        find_contamination(
            create_documents_df(spark, rows), create_df(spark, items, BENCHMARK_SCHEMA)
        ).collect()
    )
    assert [(r.doc_id, r.item_id, r.coverage, r.reparameterised) for r in leaks] == [
        (doc_id, 100 * i + n, 1.0, doc_id != 8)
        for doc_id, i in [(1, 0), (2, 0), (4, 1), (5, 2), (8, 3)]
        for n in range(copies)
    ]


def test_boilerplate_handling_matches_plain_join(spark, monkeypatch, no_broadcast):
    rng = random.Random(1)
    prefix = generate_random_text(rng, 10)
    suffix = generate_random_text(rng, 10)
    topics = [generate_random_text(rng, 4) for _ in range(30)]
    items = [(i, f"{prefix} {topic} {suffix}") for i, topic in enumerate(topics)]
    items += [
        (100 + i, ORIGINAL_QUESTION.replace("12", str(20 + i))) for i in range(12)
    ]
    rows = [
        (i, f"{generate_random_text(rng, 5)} {(prefix, suffix)[i % 2]}")
        for i in range(40)
    ]
    rows += [
        (50, f"{prefix} {topics[7]}"),
        (51, f"{suffix} or {prefix}"),
        (52, SUBSTITUTED_QUESTION),
    ]
    docs_df = create_documents_df(spark, [*rows, rows[-1]])
    benchmark_df = create_df(spark, items, BENCHMARK_SCHEMA)

    leaks = sorted(find_contamination(docs_df, benchmark_df).collect())
    expected = [
        (50, 7),
        *((51, i) for i in range(30)),
        *((52, 100 + i) for i in range(12)),
    ]
    assert [leak[:2] for leak in leaks] == expected
    monkeypatch.setattr(window_join, "FEW_ITEMS", len(items))
    assert leaks == sorted(find_contamination(docs_df, benchmark_df).collect())


def test_join_on_hot_window_hash_returns_only_candidate_leaks(spark):
    def create_windows_df(hash_expr: str):
        return spark.range(2000).selectExpr(
            "id",
            "false AS is_template",
            "20L AS n_tokens",
            f"posexplode(array(0L, {hash_expr})) AS (position, hash)",
            "array_repeat(0L, 8) AS slots",
        )

    docs_df = create_windows_df("IF(id = 5, 9, -1 - id)")
    items_df = create_windows_df("id + 1")
    matches_df = window_join.join_matching_windows(docs_df, items_df, F.lit(13)).select(
        "doc_id", "item_id", "hash"
    )
    assert sorted(matches_df.take(3)) == [(5, 8, 0), (5, 8, 9)]


def test_empty_input_returns_no_leaks(spark, benchmark):
    assert find_contamination(create_documents_df(spark, []), benchmark).collect() == []
    assert find_contamination(
        create_documents_df(spark, [(1, SHORT_QUESTION)]),
        create_df(spark, [], BENCHMARK_SCHEMA),
    ).isEmpty()


def test_report_flags_documents_with_13_gram_overlap(spark, large_sample_dir):
    def extract_ngrams(text):
        return build_shingles(tuple(re.findall(r"\w+", text.lower())), 13)

    items = read_rows(large_sample_dir, "benchmark", "text")
    benchmark_ngrams = set().union(*(extract_ngrams(text) for (text,) in items))
    rows = read_rows(large_sample_dir, "documents", "doc_id", "text")
    expected = {
        doc_id: not benchmark_ngrams.isdisjoint(extract_ngrams(text))
        for doc_id, text in rows
    }
    report_df = contamination_report(spark, large_sample_dir).select(
        "doc_id", "contaminated"
    )
    assert dict(report_df.collect()) == expected
