"""Tests for corpora with duplicate IDs (e.g. after merging two crawls) or null IDs."""

import random
from collections import Counter

from pyspark.sql import functions as F

from tests.llm.support import create_documents_df, create_df, generate_random_text
from tillhouse.llm.decontamination import drop_contaminated
from tillhouse.llm.fuzzy_lines import drop_repeated_lines
from tillhouse.llm.licenses import find_license_spans
from tillhouse.llm.near_duplicates import drop_near_duplicates
from tillhouse.llm.packing import (
    COPIES_PER_BLOCK,
    tokenize_and_split,
    estimate_max_pieces,
    pack_pieces,
)
from tillhouse.llm.queries import END_OF_DOCUMENT_ID, get_default_tokenizer_path
from tillhouse.llm.repeated_spans import remove_repeated_spans


def generate_passages(count: int) -> list[str]:
    rng = random.Random(count)
    return [generate_random_text(rng, 60) for _ in range(count)]


def collect_row_counts(df, *columns: str) -> Counter:
    return Counter(map(tuple, df.select(*columns).collect()))


def test_line_dedup_keeps_documents_with_same_id_separate(spark):
    footer, first, second, third = generate_passages(4)
    rows = [(1, footer), (2, f"{first}\n{footer}\n{second}"), (2, f"{footer}\n{third}")]
    actual = collect_row_counts(
        drop_repeated_lines(create_documents_df(spark, rows)),
        "doc_id",
        "text",
        "n_removed",
    )
    assert actual == Counter(
        [(1, footer, 0), (2, f"{first}\n{second}", 1), (2, third, 1)]
    )


def test_span_dedup_removes_only_repeated_spans_from_documents_with_same_id(spark):
    shared, first, second, unrelated = generate_passages(4)
    rows = [
        (1, f"{shared}<{first}"),
        (1, f"{second}>{shared}"),
        (None, first),
        *[(2, unrelated)] * 2,
    ]
    result_df = remove_repeated_spans(create_documents_df(spark, rows))
    actual = collect_row_counts(
        result_df.withColumn("kept", F.col("kept").cast("string")), "doc_id", "kept"
    )
    assert actual == Counter([(1, f"<{first}"), (1, f"{second}>"), *rows[2:]])


def test_near_dedup_handles_duplicate_and_null_ids(spark):
    duplicated, other, unrelated = generate_passages(3)
    rows = [
        (1, duplicated),
        (1, duplicated),
        (2, duplicated),
        (2, other),
        (3, other),
        (4, unrelated),
    ]
    docs = create_documents_df(spark, [*rows, (5, None), (5, None), (None, unrelated)])
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    expected = [
        (1, duplicated),
        (2, duplicated),
        (2, other),
        (4, unrelated),
        (5, None),
        (None, unrelated),
    ]
    assert collect_row_counts(deduped_df, "doc_id", "text") == Counter(expected)


def test_decontamination_drops_all_rows_with_contaminated_id(spark):
    benchmark_text, same_id_text, clean_text = generate_passages(3)
    docs = create_documents_df(
        spark, [(1, benchmark_text), (1, same_id_text), (2, clean_text)]
    )
    clean_df = drop_contaminated(
        docs, create_df(spark, [(0, benchmark_text)], "item_id long, text string")
    )
    assert collect_row_counts(clean_df, "doc_id", "text") == Counter([(2, clean_text)])


def test_finds_licenses_in_all_documents_with_same_id(spark):
    docs = create_documents_df(
        spark, [(1, "the MIT license"), (1, "the Apache license"), (2, "none")]
    )
    actual = collect_row_counts(find_license_spans(docs), "doc_id", "label")
    assert set(actual) == {(1, "mit"), (1, "apache")}


def test_packing_distributes_skewed_and_null_ids_across_pools(spark):
    rows = [(None, None)] * 9000 + [(-1, "the same words")] * (COPIES_PER_BLOCK + 5)
    rows += [(doc_id, "some words") for doc_id in range(3000)]
    docs = create_documents_df(spark, rows)
    pool_size = 1000
    pieces = tokenize_and_split(docs, get_default_tokenizer_path(), END_OF_DOCUMENT_ID)
    packed = pack_pieces(
        pieces, estimate_max_pieces(docs), pool_size=pool_size
    ).collect()
    assert Counter(piece.doc_id for piece in packed) == Counter(
        doc_id for doc_id, _ in rows
    )
    assert len({(piece.sequence_id, piece.offset) for piece in packed}) == len(rows)
    assert (
        max(Counter(piece.sequence_id >> 32 for piece in packed).values())
        < 1.2 * pool_size
    )
