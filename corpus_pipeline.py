"""From raw documents to token ids: filter, clean, deduplicate, decontaminate and encode.

Every stage is a function ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing
the ``documents``, ``labels`` and ``benchmark`` tables. All stages except the last return the
``documents`` columns and drop any others. Empty input produces empty output.

Usage: ``spark-submit corpus_pipeline.py TABLES OUTPUT``.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from linkloom.llm.decontamination import drop_contaminated
from linkloom.llm.jaccard_join import drop_near_duplicates
from linkloom.llm.line_dedup import drop_common_lines
from linkloom.llm.pieces import encode_and_verify
from linkloom.llm.quality import fit_quality_model, score_quality
from linkloom.llm.queries import PIECE_MODEL, read_table
from linkloom.llm.word_cache import vocabulary_path
from linkloom.plans.scratch import discard, stage
from linkloom.session import build_session

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out short, repetitive, junk or toxic documents. Null or empty text counts as short."""
    docs = docs.select(DOCUMENT_COLUMNS)
    model = fit_quality_model(docs, read_table(spark, sf_dir, "labels"))
    return score_quality(docs, model).filter("kept").select(DOCUMENT_COLUMNS)


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that occur in ten or more rows. No rows are dropped; null text becomes empty."""
    cleaned = drop_common_lines(docs.select(DOCUMENT_COLUMNS), min_documents=10)
    return cleaned.withColumn("n_chars", length("text").cast("long")).select(
        DOCUMENT_COLUMNS
    )


def jaccard_join(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping one row with the smallest id per group."""
    return drop_near_duplicates(docs.select(DOCUMENT_COLUMNS))


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows in which benchmark passages make up at least 5% of the words."""
    return drop_contaminated(
        docs.select(DOCUMENT_COLUMNS), read_table(spark, sf_dir, "benchmark")
    )


def sentence_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row and verify the round trip: ``(doc_id, n_tokens, round_trip, ids)``."""
    return encode_and_verify(docs, vocabulary_path(PIECE_MODEL))


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("jaccard_join", jaccard_join),
    ("decontamination", decontamination),
    ("sentence_pieces", sentence_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, transform in STAGES:
        previous_docs = docs
        docs = stage(transform(spark, docs, sf_dir))
        discard(previous_docs)
    return docs


def main() -> None:
    """Run the pipeline on a directory of tables and write the token ids as Parquet."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("tables", help="folder of documents, labels and benchmark")
    parser.add_argument("output", help="new folder for the result")
    args = parser.parse_args()
    run(build_session("corpus-pipeline"), args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
