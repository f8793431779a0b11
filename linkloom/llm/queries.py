"""Named queries with the signature ``(spark, data_dir)`` that run each operator on a full table.

The queries return counts and digests; the operators themselves return the texts, spans and files.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, concat_ws, crc32, sha2, size, transform

from linkloom.llm.decontamination import build_contamination_report
from linkloom.llm.jaccard_join import cluster_near_duplicates
from linkloom.llm.line_dedup import drop_common_lines
from linkloom.llm.pieces import encode_and_verify
from linkloom.llm.pii import PII_RULES, find_pii, fit_pii_model
from linkloom.llm.quality import fit_quality_model, score_quality
from linkloom.llm.secret_scan import BASE_RULES, scan_secrets
from linkloom.llm.substring_dedup import remove_repeated_passages
from linkloom.llm.token_files import read_token_files, write_token_files
from linkloom.llm.url_filter import ALLOW, BLOCK, classify_urls, create_rules_df
from linkloom.llm.word_cache import vocabulary_path
from linkloom.plans.scratch import scratch_path
from linkloom.sources.folders import child

WORD_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 1
PIECE_MODEL = "piece_bpe_32k.model"
URL_RULES = (
    (ALLOW, "com", "/"),
    (BLOCK, "example.com", "/en/"),
    (ALLOW, "www.example.com", "/en/"),
    (BLOCK, "net", "/es/"),
    (BLOCK, "net", "/fr/"),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table ``<name>.parquet`` from ``data_dir``."""
    return spark.read.parquet(child(data_dir, f"{name}.parquet"))


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def _sha256(text: Column | str, name: str) -> Column:
    return sha2(text, 256).alias(name)


def _summarize_spans(spans_df: DataFrame, base_kinds: list[str]) -> DataFrame:
    """Return counts and a digest of the base spans, plus all spans as ``kind:start:end,...``."""

    def format_spans(spans: Column | str) -> Column:
        formatted = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(formatted, ",")

    def count_base_spans(kind: str) -> Column:
        return (
            size(F.filter(base_spans, lambda s: s["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    base_spans = F.filter("spans", lambda span: span["base"])
    digest = _sha256(format_spans(base_spans), "base_sha256")
    return spans_df.select(
        "doc_id",
        *map(count_base_spans, base_kinds),
        digest,
        format_spans("spans").alias("spans"),
    )


def decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's word overlap with benchmark 13-grams and the items it matches."""
    benchmark = read_table(spark, data_dir, "benchmark")
    return build_contamination_report(
        _read_texts(spark, data_dir), benchmark, window=13
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        _sha256(array_join("item_ids", ","), "items_sha256"),
        "contaminated",
    )


DECONTAMINATION_SQL = r"""
WITH items AS (
    SELECT item_id::VARCHAR AS item_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM benchmark
), docs AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents
), windows AS (
    SELECT item_id, least(13, len(words)) AS n,
        unnest([array_to_string(words[i:i + 12], ' ')
                FOR i IN range(1, greatest(2, len(words) - 11))]) AS passage
    FROM items WHERE len(words) > 0
), stretches AS (
    SELECT doc_id, unnest(range(1, len(words) - n + 2)) AS start,
        unnest([array_to_string(words[i:i + n - 1], ' ')
                FOR i IN range(1, len(words) - n + 2)]) AS passage
    FROM docs, (SELECT DISTINCT n FROM windows)
), hits AS (
    SELECT doc_id, count(DISTINCT place) AS n_hit, count(DISTINCT item_id) AS n_items,
        string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS item_ids
    FROM (SELECT doc_id, item_id, unnest(range(start, start + n)) AS place
          FROM stretches JOIN windows USING (passage))
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
    sha256(coalesce(item_ids, '')) AS items_sha256,
    coalesce(20 * hits.n_hit >= len(words), false) AS contaminated
FROM docs LEFT JOIN hits USING (doc_id)
"""


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write token files, read them back, and return each document's offset, length and checksum."""
    output_dir = scratch_path(spark, "tokens")
    tokenizer = vocabulary_path(WORD_TOKENIZER)
    write_token_files(
        _read_texts(spark, data_dir),
        output_dir,
        tokenizer,
        END_OF_DOCUMENT_ID,
        by_word=True,
    )
    tokens_df = read_token_files(spark, output_dir)
    return tokens_df.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after dropping lines that occur in ten or more documents."""
    cleaned = drop_common_lines(_read_texts(spark, data_dir), min_documents=10)
    return cleaned.select(
        "doc_id", "n_lines", "n_dropped", _sha256("text", "kept_sha256")
    )


LINE_DEDUP_SQL = r"""
WITH lines AS (
    SELECT doc_id, place, line, translate(
        regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
    FROM (SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS place
          FROM (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents))
), counted AS (
    SELECT key, key != '' AND count(DISTINCT doc_id) >= 10 AS common FROM lines GROUP BY key
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (common) AS n_dropped,
    sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT common), ''))
        AS kept_sha256
FROM lines JOIN counted USING (key)
GROUP BY doc_id
"""


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and whether it passes the rules and the fitted model."""
    docs = _read_texts(spark, data_dir)
    scored = score_quality(
        docs, fit_quality_model(docs, read_table(spark, data_dir, "labels"))
    )
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return scored.select(
        "doc_id", *count_cols, "base_failed", "kept", "score", "n_flagged_words"
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing 20-word passages seen earlier in the corpus."""
    cleaned = remove_repeated_passages(_read_texts(spark, data_dir), window=20)
    return cleaned.select(
        "doc_id", "n_words", "n_removed", _sha256("text", "kept_sha256")
    )


SUBSTRING_DEDUP_SQL = r"""
WITH docs AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), later AS (
    SELECT doc_id, start
    FROM (SELECT doc_id, unnest(range(1, len(words) - 18)) AS start,
              unnest([array_to_string(words[i:i + 19], ' ')
                      FOR i IN range(1, len(words) - 18)]) AS passage
          FROM docs)
    QUALIFY row_number() OVER (PARTITION BY passage ORDER BY doc_id, start) > 1
), kept AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS text
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM docs)
    ANTI JOIN (SELECT doc_id, unnest(range(start, start + 20)) AS place FROM later)
        USING (doc_id, place)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
    sha256(coalesce(text, '')) AS kept_sha256
FROM docs LEFT JOIN kept USING (doc_id)
"""


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cluster and match count at 0.8 similarity of five-word shingles."""
    return cluster_near_duplicates(_read_texts(spark, data_dir))


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the credentials detected in each document."""
    return _summarize_spans(
        scan_secrets(_read_texts(spark, data_dir)), [rule.kind for rule in BASE_RULES]
    )


def url_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page by ``URL_RULES``, falling back to host reputation if no rule matches."""
    return classify_urls(
        read_table(spark, data_dir, "pages"), create_rules_df(spark, URL_RULES)
    )


def sentence_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece ids and whether they decode to the original text."""
    return encode_and_verify(_read_texts(spark, data_dir), vocabulary_path(PIECE_MODEL))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the PII detected in each document."""
    docs = _read_texts(spark, data_dir)
    return _summarize_spans(
        find_pii(docs, fit_pii_model(docs)), [rule.kind for rule in PII_RULES]
    )
