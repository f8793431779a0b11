"""Tests that decoded token files match the tokenizer's output for the full text."""

import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from linkloom.llm import queries, word_cache
from linkloom.llm.rans import PRECISION_BITS, RansCodec, normalize_frequencies
from linkloom.llm.spans import Spans
from linkloom.llm.token_files import read_token_files, write_token_files
from linkloom.llm.word_cache import WordCache, vocabulary_path
from tests.compare import assert_same_rows
from tests.llm.corpus import EDGE_CASE_ROWS, prose, with_conflicting_columns

EDGE_CASE_TEXT = (
    "It's <|endoftext|>a<|startoftext|> <|ENDOFTEXT|> x ́y 12,5 ΑΣ b c 'LL we'll.,"
)
EDGE_CASE_TEXT += " . a. isn't. d', é! x?! 7. <|endoftext|>. Z;"


@given(st.lists(st.integers(0, 40), min_size=1, max_size=60), st.integers(1, 70))
def test_codec_round_trip(pattern, repeats):
    symbols = np.array(pattern * repeats)
    frequencies = normalize_frequencies(np.bincount(symbols))
    codec = RansCodec(frequencies)
    assert frequencies.sum() == 1 << PRECISION_BITS
    assert (
        codec.decode(*codec.encode(symbols), len(symbols)).tolist() == symbols.tolist()
    )


def test_encoded_size_is_close_to_entropy():
    symbols = np.random.default_rng(1).zipf(1.2, 300_000) % 50_000
    counts = np.bincount(symbols)
    entropy = -np.log2(counts[symbols] / len(symbols)).sum() / 8
    assert (
        sum(map(len, RansCodec(normalize_frequencies(counts)).encode(symbols)))
        < 1.03 * entropy
    )


def test_word_cache_resets_when_full(monkeypatch):
    monkeypatch.setattr(word_cache, "CACHE_BYTES", 500)

    def encode_as_bytes(words):
        return np.array(list(b"".join(words)), np.int32), np.array(
            [len(word) for word in words]
        )

    cache = WordCache(encode_as_bytes)
    for seed in range(6):
        text = prose(seed, 10).encode()
        ids, offsets = cache.encode(Spans.words([b"", text]))
        assert bytes(ids.tolist()) == text.replace(b" ", b"")
        assert offsets.tolist() == [0, 0, len(ids)]


@pytest.mark.parametrize(
    ("name", "by_word"), [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)]
)
def test_token_files_match_tokenizer_in_doc_id_order(
    spark, make_docs, tmp_path, name, by_word
):
    rows = [
        *EDGE_CASE_ROWS,
        (7, EDGE_CASE_TEXT),
        *((100 - n, prose(n, 10 * n)) for n in range(40)),
    ]
    docs_df = with_conflicting_columns(make_docs(rows))
    output_dir = str(tmp_path / "t")
    vocab_path = vocabulary_path(name)
    write_token_files(
        docs_df, output_dir, vocab_path, end_id=1, by_word=by_word, block_tokens=2_000
    )
    stored_rows = read_token_files(spark, output_dir).orderBy("start").collect()

    encode = Tokenizer.from_file(vocab_path).encode
    assert_same_rows(
        [(row.doc_id, np.frombuffer(row.ids, "<u4").tolist()) for row in stored_rows],
        [
            (i, [*encode(text or "", add_special_tokens=False).ids, 1])
            for i, text in rows
        ],
    )
    doc_ids = [row.doc_id for row in stored_rows]
    assert doc_ids == [*sorted(i for i, _ in rows if i is not None), None, None]
    assert [r.start for r in stored_rows] == [
        0,
        *accumulate(r.n_tokens for r in stored_rows),
    ][:-1]
    assert spark.read.parquet(f"{output_dir}/blocks").count() > 5


@pytest.mark.parametrize("column", ["payload", "states", "doc_ids", "start"])
def test_detects_corrupted_block(spark, make_docs, tmp_path, column):
    vocab_path = vocabulary_path(queries.WORD_TOKENIZER)
    write_token_files(
        make_docs([(1, prose(1, 300))]), str(tmp_path / "good"), vocab_path, end_id=1
    )
    blocks = pq.ParquetFile(next(tmp_path.glob("good/blocks/*/*.parquet"))).read()
    # Simulate corruption by flipping one bit or changing one number.
    block = blocks.to_pylist()[0]
    value = block[column]
    corrupted = {"doc_ids": [2], "start": 5}.get(column) or bytes(
        [value[0] ^ 1]
    ) + value[1:]
    for table, subdir in (
        (
            pa.Table.from_pylist([block | {column: corrupted}], blocks.schema),
            "blocks/shard=0",
        ),
        (pq.read_table(tmp_path / "good/frequencies"), "frequencies"),
    ):
        (tmp_path / "bad" / subdir).mkdir(parents=True)
        pq.write_table(table, tmp_path / "bad" / subdir / "part.parquet")
    with pytest.raises(PythonException, match="block at token"):
        read_token_files(spark, str(tmp_path / "bad")).collect()


def test_empty_input_round_trip(spark, make_docs, tmp_path):
    output_dir = str(tmp_path / "tokens")
    write_token_files(
        make_docs([]), output_dir, vocabulary_path(queries.WORD_TOKENIZER), end_id=1
    )
    assert read_token_files(spark, output_dir).count() == 0


def test_query_matches_tokenizer(spark, tiny_dir):
    encode = Tokenizer.from_file(vocabulary_path(queries.WORD_TOKENIZER)).encode
    expected, start = [], 0
    for row in (
        queries.read_table(spark, tiny_dir, "documents").orderBy("doc_id").collect()
    ):
        ids = np.array([*encode(row.text, add_special_tokens=False).ids, 1], "<u4")
        expected.append((row.doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert_same_rows(queries.token_files(spark, tiny_dir), expected)
