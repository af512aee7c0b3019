"""Tests for fuzzy line deduplication against a brute-force pairwise comparison."""

import random
from collections import Counter

from tests.llm.support import (
    create_documents_df,
    apply_random_edits,
    find_jaccard_components,
    generate_random_text,
    read_rows,
    build_shingles,
)
from tillhouse.llm.fuzzy_lines import drop_repeated_lines, choose_rows_per_band
from tillhouse.llm.queries import line_deduplicated_documents


def brute_force_line_dedup(rows):
    """Yield each row's id, deduplicated text, original line count and removed line count."""
    shingle_sets = {
        (doc_id, line_no): build_shingles(line.strip(" \t\r").lower(), 5)
        for doc_id, text in rows
        if doc_id is not None and text is not None
        for line_no, line in enumerate(text.split("\n"))
    }
    duplicate_keys = {
        key
        for key, root in find_jaccard_components(shingle_sets, "0.8").items()
        if key != root
    }
    for doc_id, text in rows:
        lines = [] if text is None else text.split("\n")
        kept_lines = [
            line
            for line_no, line in enumerate(lines)
            if (doc_id, line_no) not in duplicate_keys
        ]
        yield doc_id, text and "\n".join(kept_lines), len(lines), len(lines) - len(
            kept_lines
        )


def summarize_result(result_df):
    return Counter(
        map(tuple, result_df.select("doc_id", "text", "n_lines", "n_removed").collect())
    )


def test_edge_cases_and_high_frequency_line_match_brute_force(spark, no_broadcast):
    rng = random.Random(0)
    footer, chain_text, long_text = (
        generate_random_text(rng, 40),
        generate_random_text(rng, 40),
        generate_random_text(rng, 50_000),
    )
    rows = [
        (1, f"ok\n\n  OK \r\n{footer}\n \nok!"),
        (2, None),
        (3, ""),
        (4, "\n\n"),
        (None, footer),
        (5, f"{long_text}\n{apply_random_edits(rng, long_text, 100)}"),
        (6, "日本語の行です\n日本語の行です\n"),
        (-7, footer.replace("é", "É")),
    ]
    rows += [
        (i, f"{generate_random_text(rng, 9)}\n{apply_random_edits(rng, footer, i % 2)}")
        for i in range(10, 300)
    ]
    rows += [
        (i, chain_text := apply_random_edits(rng, chain_text, 1))
        for i in range(330, 300, -1)
    ]
    rows += rows[::7]
    assert summarize_result(
        drop_repeated_lines(create_documents_df(spark, rows))
    ) == Counter(brute_force_line_dedup(rows))


def test_drops_emptied_documents_and_preserves_columns(spark):
    docs_df = create_documents_df(
        spark, [(1, "same line"), (2, "same line\n"), (3, ""), (4, None)]
    )
    deduped_df = drop_repeated_lines(docs_df, drop_emptied=True, with_counts=False)
    assert deduped_df.columns == docs_df.columns
    assert sorted(deduped_df.collect()) == sorted(
        docs_df.filter("doc_id <> 2").collect()
    )


def test_rows_per_band_increases_with_threshold():
    assert [
        choose_rows_per_band(threshold, 0.995) for threshold in (0.5, 0.8, 1.0)
    ] == [3, 6, 128]


def test_empty_input_returns_no_rows(spark):
    assert drop_repeated_lines(create_documents_df(spark, [])).collect() == []


def test_query_matches_brute_force(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    expected = Counter(
        brute_force_line_dedup(read_rows(data_dir, "documents", "doc_id", "text"))
    )
    assert summarize_result(line_deduplicated_documents(spark, data_dir)) == expected
