"""Test that chunked tokenization matches SentencePiece regardless of chunk boundaries."""

import random
from pathlib import Path

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor

from linkloom.llm import queries
from linkloom.llm.lattice import (
    NO_DUMMY_PREFIX,
    PieceModel,
    find_boundary_states,
    max_plus_matmul,
)
from linkloom.llm.pieces import decode_pieces, encode_and_verify, encode_pieces
from linkloom.llm.word_cache import vocabulary_path
from tests.compare import assert_same_rows
from tests.llm.corpus import EDGE_CASE_ROWS, prose, with_conflicting_columns

FRAGMENTS = (
    "a",
    "the",
    "ing",
    " ",
    "  ",
    "\n",
    "\r",
    ");",
    "=",
    "é",
    "漢",
    "\U0001f9ea",
    "7",
    "▁",
)
EDGE_CASE_TEXTS = [
    " " * 333,
    "a" * 301,
    "=" * 250 + "-" * 99,
    prose(1, 150).replace(" ", ""),
    "привет漢字かな\U0001f9ea" * 20,
    *("".join(random.Random(n).choices(FRAGMENTS, k=10 * n)) for n in range(25)),
]


@pytest.fixture(scope="module")
def model_file() -> str:
    return vocabulary_path(queries.PIECE_MODEL)


@pytest.fixture(scope="module")
def library(model_file) -> SentencePieceProcessor:
    return SentencePieceProcessor(model_file=model_file)


@pytest.mark.parametrize(
    ("chunk_bytes", "odd_rows"),
    [(3, EDGE_CASE_ROWS[:-2]), (97, EDGE_CASE_ROWS[:-2]), (20_000, EDGE_CASE_ROWS)],
)
def test_encode_matches_sentencepiece(
    make_docs, model_file, library, chunk_bytes, odd_rows
):
    rows = [*odd_rows, *enumerate(EDGE_CASE_TEXTS)]
    encoded_df = encode_pieces(
        with_conflicting_columns(make_docs(rows)), model_file, chunk_bytes
    )
    assert_same_rows(
        encoded_df.drop("digest"), [(n, library.encode(text or "")) for n, text in rows]
    )


def test_decode_matches_sentencepiece_for_arbitrary_ids(spark, model_file, library):
    token_ids = [0, 1, 2, 35, 198, 172, 259, 28705, *range(300, 330)]
    sequences = [random.Random(n).choices(token_ids, k=1 + n % 5) for n in range(400)]
    sequences += [library.encode(text) for text in EDGE_CASE_TEXTS if text]
    expected = [*map(library.decode, sequences), "", None, library.decode([0])]
    rows = list(enumerate([*sequences, [], None, [None]]))
    decoded_df = decode_pieces(
        spark.createDataFrame(rows, "n long, ids array<int>"), model_file
    )
    assert_same_rows(decoded_df.select("n", "text"), enumerate(expected))


@pytest.mark.parametrize("n_chunks", [1, 2, 5, 8, 13])
def test_boundary_states_form_max_weight_path(n_chunks):
    rng = np.random.default_rng(n_chunks)
    sizes = [1, *rng.integers(1, 6, n_chunks - 1), 1]
    matrices = [rng.normal(size=shape) for shape in zip(sizes, sizes[1:])]
    states = find_boundary_states(matrices)
    max_weight = np.zeros((1, 1))
    for matrix in matrices:
        max_weight = max_plus_matmul(max_weight, matrix)
    path_weight = sum(
        matrix[a, b] for matrix, a, b in zip(matrices, states, states[1:])
    )
    assert path_weight == pytest.approx(max_weight.item())


def test_reports_failed_round_trip(make_docs, model_file):
    verified_df = encode_and_verify(
        make_docs([(1, " a  b "), (2, "a▁b"), (3, None)]), model_file
    )
    assert_same_rows(
        verified_df.select("doc_id", "round_trip"), [(1, True), (2, False), (3, True)]
    )
    assert encode_and_verify(make_docs([]), model_file).count() == 0


def test_rejects_lossy_model(model_file):
    with pytest.raises(ValueError, match="lossless"):
        PieceModel(Path(model_file).read_bytes() + NO_DUMMY_PREFIX)


def test_query_matches_sentencepiece(spark, small_dir, library):
    rows = queries.read_table(spark, small_dir, "documents").collect()
    expected = [
        (row.doc_id, len(ids := library.encode(row.text)), True, ids) for row in rows
    ]
    assert_same_rows(queries.sentence_pieces(spark, small_dir), expected)
