"""Test each pipeline stage on documents it should filter out and on edge-case rows."""

import pytest
from sentencepiece import SentencePieceProcessor

from corpus_pipeline import DOCUMENT_COLUMNS, STAGES, run
from linkloom.llm.queries import PIECE_MODEL
from linkloom.llm.word_cache import vocabulary_path
from tests.compare import assert_same_rows
from tests.llm.corpus import EDGE_CASE_ROWS, prose, with_conflicting_columns

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
FOOTER = "Subscribe to our newsletter"
CLEAN_ROWS = [(n, prose(n, 60 + n)) for n in range(30)]
# The low-quality text is synthetic test data.
LOW_QUALITY_ROWS = [
    (100 + n, prose(100 + n, 60 + n).replace(" ", "### ")) for n in range(20)
]
FILTER_TARGET_ROWS = [
    (200, prose(3, 63)),
    (201, f"{prose(4, 64)} appendix"),
    (202, f"{prose(202, 50)} {prose(500, 20)}"),
    (203, "far too short"),
    (204, None),
]


def documents(spark, rows):
    return spark.createDataFrame(
        [(*row, None, None, None) for row in rows], DOCUMENTS_SCHEMA
    ).coalesce(2)


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory) -> str:
    output_dir = tmp_path_factory.mktemp("corpus")
    rows = (
        [(n, f"{text}\n{FOOTER}") for n, text in CLEAN_ROWS]
        + LOW_QUALITY_ROWS
        + FILTER_TARGET_ROWS
    )
    labels = [(n, int(n < 100), 0) for n, _ in CLEAN_ROWS[::2] + LOW_QUALITY_ROWS[::2]]
    for name, df in {
        "documents": documents(spark, rows),
        "labels": spark.createDataFrame(labels, "doc_id long, quality int, toxic int"),
        "benchmark": spark.createDataFrame(
            [(1, prose(500, 20))], "item_id long, text string"
        ),
    }.items():
        df.write.parquet(f"{output_dir}/{name}.parquet")
    return str(output_dir)


def test_tokenizes_only_clean_documents(spark, data_dir):
    encode = SentencePieceProcessor(model_file=vocabulary_path(PIECE_MODEL)).encode
    expected = [(n, len(encode(text)), True, encode(text)) for n, text in CLEAN_ROWS]
    assert_same_rows(run(spark, data_dir), expected)


@pytest.mark.parametrize(
    ("stage", "n_kept"), list(zip(dict(STAGES), [6, 13, 9, 13, 13]))
)
def test_stages_handle_edge_cases_and_empty_input(spark, data_dir, stage, n_kept):
    for rows, expected_count in ((EDGE_CASE_ROWS, n_kept), ([], 0)):
        docs = documents(spark, rows)
        result = dict(STAGES)[stage](spark, with_conflicting_columns(docs), data_dir)
        assert len(result.collect()) == expected_count
        assert (
            stage == STAGES[-1][0]
            or result.dtypes == docs.select(DOCUMENT_COLUMNS).dtypes
        )
