"""Tests for best-fit packing, using a linear-search reference and token id round trips."""

import os
import random
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.support import create_documents_df, generate_random_text, read_rows
from tillhouse.llm import tokens
from tillhouse.llm.packing import (
    MAX_POOLS_PER_TASK,
    assemble_sequences,
    pack_best_fit,
    tokenize_and_split,
    estimate_max_pieces,
    pack_pieces,
)
from tillhouse.llm.queries import get_default_tokenizer_path, packing_layout

EDGE_CASE_TEXTS = [
    "",
    " \n",
    "It's\tΟΔΟΣ e\u0301 \u0301x\u00a0y\x1cz\x0b1\u200323",
    "a<|endoftext|> 😀😀 '\0 's",
]


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(get_default_tokenizer_path())
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]


@settings(database=None, deadline=None)
@given(st.lists(st.integers(1, 32), max_size=80))
def test_best_fit_matches_linear_search(lengths):
    sequence_lengths = defaultdict(int)
    for length, (sequence_id, offset) in zip(
        lengths, pack_best_fit(lengths, 32), strict=True
    ):
        assert offset == max(
            (n for n in sequence_lengths.values() if n + length <= 32), default=0
        )
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_word_cache_preserves_token_ids(name, monkeypatch):
    monkeypatch.setattr(tokens, "REMEMBERED_WORDS", 1000)
    path = Path(os.environ["TOKENIZER_DIR"], name)
    rng = random.Random(0)
    encoder = tokens.Encoder(path.read_text("utf-8"))
    reference_tokenizer = Tokenizer.from_file(str(path))
    for texts in [
        [""],
        *([*EDGE_CASE_TEXTS, generate_random_text(rng, 700)] for _ in range(4)),
    ]:
        ids, offsets = encoder.encode(pa.array(["skipped", *texts])[1:])
        expected = [
            reference_tokenizer.encode(text, add_special_tokens=False).ids
            for text in texts
        ]
        assert [
            token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])
        ] == expected


def test_edge_case_documents_round_trip_through_sequences(spark, ids_of):
    rng = random.Random(1)
    texts = [
        None,
        *EDGE_CASE_TEXTS,
        generate_random_text(rng, 9000),
        *(generate_random_text(rng, n % 20) for n in range(300)),
    ]
    rows = [*enumerate(texts), (None, "no id"), (7, texts[7])]
    pieces_df = tokenize_and_split(
        create_documents_df(spark, rows),
        get_default_tokenizer_path(),
        end_id=2,
        window=96,
    )
    packed_df = pack_pieces(pieces_df, 1000, window=96, pool_size=200)
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df, 7, 96).collect()
    }
    actual = Counter(
        (piece.doc_id, piece.start + n, token)
        for piece in packed_df.collect()
        for ids in [np.frombuffer(sequences[piece.sequence_id].ids, "<u4")]
        for n, token in enumerate(ids[piece.offset :][: piece.length].tolist())
    )
    assert actual == Counter(
        (i, *token) for i, text in rows for token in enumerate(ids_of(text))
    )
    for row in sequences.values():
        padding = 0 if row.n_tokens.bit_count() == 1 else 96 - row.n_tokens
        assert np.frombuffer(row.ids, "<u4")[row.n_tokens :].tolist() == [7] * padding


def test_task_count_scales_with_pools_regardless_of_session_config(spark):
    pieces_df = spark.range(4000).selectExpr(
        "id AS doc_id", "0L AS start", "1 + id % 90 AS length"
    )
    packed_df = pack_pieces(pieces_df, 4000, window=96, pool_size=40)
    pools_df = packed_df.selectExpr(
        "spark_partition_id() AS task", "shiftright(sequence_id, 32) AS pool"
    )
    pools_per_task = Counter(row.task for row in set(pools_df.collect()))
    assert pools_per_task.total() == 101
    assert max(pools_per_task.values()) == MAX_POOLS_PER_TASK


def test_empty_input_returns_no_pieces(spark):
    docs_df = create_documents_df(spark, [])
    pieces_df = tokenize_and_split(docs_df, get_default_tokenizer_path(), 2)
    assert pack_pieces(pieces_df, estimate_max_pieces(docs_df)).collect() == []


def test_layout_contains_each_token_once_with_little_padding(spark, sample_dir, ids_of):
    expected = [
        (doc_id, start, len(piece), zlib.crc32(piece.tobytes()), len(ids))
        for doc_id, text in read_rows(sample_dir, "documents", "doc_id", "text")
        for ids in [np.array(ids_of(text), "<u4")]
        for start in range(0, len(ids), 4096)
        for piece in [ids[start : start + 4096]]
    ]
    pieces = (
        packing_layout(spark, sample_dir).orderBy("sequence_id", "offset").collect()
    )
    assert sorted(piece[:5] for piece in pieces) == sorted(expected)
    sequence_lengths = Counter()
    for piece in pieces:
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert max(sequence_lengths.values()) == 4096
    assert sequence_lengths.total() > 0.99 * 4096 * len(sequence_lengths)
