"""Tests for suffix sorting and repeated substring removal against brute-force references."""

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest

from tests.llm.support import create_documents_df, generate_random_text, read_rows
from tillhouse.llm.queries import repeated_span_report
from tillhouse.llm.repeated_spans import remove_repeated_spans
from tillhouse.llm.suffix_array import COVER, PERIOD, SuffixSorter


def brute_force_repeated_spans(rows, min_bytes):
    """Count all windows and yield each row's id, byte length, removed spans and remaining bytes."""
    rows = [(doc_id, (text or "").encode()) for doc_id, text in rows]

    def hash_windows(text):
        return (
            hash(text[start : start + min_bytes])
            for start in range(len(text) - min_bytes + 1)
        )

    window_counts = Counter(
        h
        for doc_id, text in set(rows)
        if doc_id is not None
        for h in hash_windows(text)
    )
    for doc_id, text in rows:
        removal_mask = bytearray(len(text))
        for start, window_hash in enumerate(hash_windows(text)):
            if window_counts[window_hash] > 1 and doc_id is not None:
                removal_mask[start : start + min_bytes] = b"\1" * min_bytes
        spans = tuple(match.span() for match in re.finditer(b"\1+", removal_mask))
        yield doc_id, len(text), spans, bytes(
            b for b, is_removed in zip(text, removal_mask) if not is_removed
        )


def assert_matches_brute_force(spark, rows, min_bytes, **options):
    result = remove_repeated_spans(
        create_documents_df(spark, rows), min_bytes, **options
    ).collect()
    actual = [
        (r.doc_id, r.n_bytes, tuple(map(tuple, r.spans)), bytes(r.kept)) for r in result
    ]
    assert Counter(actual) == Counter(brute_force_repeated_spans(rows, min_bytes))


def test_difference_cover_generates_all_residues():
    assert set(np.subtract.outer(COVER, COVER).ravel() % PERIOD) == set(range(PERIOD))


@pytest.mark.parametrize(
    "text",
    [
        b"",
        b"x",
        b"\0" * 700,
        b"ab" * 900 + b"\0" * 70,
        random.Random(0).randbytes(333) * 6,
        bytes(random.Random(1).choices(b"\0a\xff", [1, 200, 1], k=3000)),
    ],
    ids=["empty", "one", "zeros", "periodic", "copies", "long-ties"],
)
def test_buckets_form_suffix_array_and_have_bounded_size(text):
    sorter = SuffixSorter(np.frombuffer(text, np.uint8))
    buckets = list(sorter.buckets(np.arange(len(text)), bucket_size=100))
    assert np.concatenate(buckets).tolist() == sorted(
        range(len(text)), key=lambda start: text[start:]
    )
    assert max(map(len, buckets)) < 350


def test_edge_cases_match_brute_force(spark):
    rng = random.Random(2)
    passage = generate_random_text(rng, 70)
    min_length_text = rng.randbytes(100).hex()
    rows = [
        (
            1,
            f"{generate_random_text(rng, 50)} {passage} {generate_random_text(rng, 9)}",
        ),
        (2, f"{passage}|{passage}"),
        (3, f"<{min_length_text}>"),
        (4, min_length_text),
        (5, f"[{min_length_text[:199]}]"),
        (6, min_length_text[:100]),
        (7, min_length_text[100:]),
        (8, "z" * 200),
        (9, "y" * 201),
        (10, "ab" * 40_000),
        (11, generate_random_text(rng, 30_000) + passage),
        (-12, None),
        (13, ""),
        (None, passage),
        *[(14, generate_random_text(rng, 100))] * 2,
    ]
    assert_matches_brute_force(spark, rows, 200)


def test_splitting_skewed_anchors_preserves_all_spans(spark, no_broadcast):
    rng = random.Random(3)
    shared_text = generate_random_text(rng, 5)
    rows = [
        (
            doc_id,
            "".join(rng.choices("ab", k=30))
            + shared_text
            + "".join(rng.choices("ab", k=30)),
        )
        for doc_id in range(300)
    ]
    assert_matches_brute_force(
        spark, rows, len(shared_text.encode()) + 12, block_bytes=3000
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_spans(create_documents_df(spark, [])).collect() == []


def test_report_matches_brute_force(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    rows = read_rows(data_dir, "documents", "doc_id", "text")
    expected = [
        (
            doc_id,
            size,
            size - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, size, spans, kept_bytes in brute_force_repeated_spans(rows, 200)
    ]
    assert any(num_removed for _, _, num_removed, _, _ in expected)
    assert sorted(repeated_span_report(spark, data_dir).collect()) == sorted(expected)
