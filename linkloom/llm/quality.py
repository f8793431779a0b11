"""Document quality filtering using two hard rules and boosted trees over text statistics.

The model is fitted on a bounded sample of labeled documents. Scoring is a single pass with no
shuffle. Words are delimited by ASCII whitespace.
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_and,
    bool_or,
    broadcast,
    coalesce,
    col,
    count_if,
    exp,
    explode,
    lit,
    log,
    try_divide,
    when,
    xxhash64,
)

from linkloom.llm.batches import with_arrow_columns, to_utf8_bytes
from linkloom.llm.boosting import BoostedTrees, fit_boosted_trees
from linkloom.llm.documents import text_or_empty
from linkloom.llm.minhash import SimilarityConfig
from linkloom.llm.spans import (
    Spans,
    window_coverage_mask,
    duplicate_mask,
    window_hashes,
)
from linkloom.plans.ordering import top_k_per_group
from linkloom.plans.scratch import discard, stage_with_metrics

MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
REPEAT_WINDOW = 8
SHORT_WORD_BYTES = 3

# Byte values included in each character count. A UTF-8 code point has one byte outside 0x80-0xBF.
BYTE_CLASSES = {
    "word_chars": bytes(set(range(256)) - set(range(0x80, 0xC0)) - set(b" \t\n\v\f\r")),
    "n_symbols": b"#*$%&|<>",
    "n_capitals": string.ascii_uppercase.encode(),
    "n_digits": string.digits.encode(),
    "n_punctuation": string.punctuation.encode(),
}
# Flagged words are matched after lowercasing and replacing punctuation with spaces.
WORD_NORMALIZATION_TABLE = bytes.maketrans(
    (string.ascii_uppercase + string.punctuation).encode(),
    (string.ascii_lowercase + " " * len(string.punctuation)).encode(),
)
# (numerator, optional denominator, monotonic constraint on the score; 0 is unconstrained).
FEATURES = (
    ("n_words", None, 1),
    ("word_chars", "n_words", 0),
    ("n_words", "n_lines", 0),
    ("n_short_words", "n_words", 0),
    ("n_distinct_words", "n_words", 0),
    ("n_digits", "word_chars", 0),
    ("n_punctuation", "word_chars", 0),
    ("n_symbols", "word_chars", -1),
    ("n_capitals", "word_chars", -1),
    ("n_dup_lines", "n_lines", -1),
    ("n_repeat_words", "n_words", -1),
    ("n_flagged_words", "n_words", -1),
    ("n_flagged_words", None, -1),
)
REPORTED_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_flagged_words",
)
# A word is flagged if it occurs in enough toxic documents (support), rarely occurs in others
# (precision), and the association is statistically significant.
FLAG_SUPPORT_ROWS = 4
FLAG_PRECISION = 0.9
FLAG_CHANCE = 0.001


@dataclass(frozen=True)
class QualityModel:
    """A boosted tree ensemble and the flagged words whose count it uses as a feature."""

    forest: BoostedTrees
    flagged_words: tuple[str, ...]


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, max_training_rows: int = 20_000
) -> QualityModel:
    """Fit a model to accept documents whose ``quality`` label is 1 and ``toxic`` label is not.

    At most ``max_training_rows`` labeled ids are sampled by hash, and only their statistics are
    collected to the driver. Without a ``toxic`` column, only ``quality`` is used. Labels with a
    null id or quality are ignored, and conflicting labels resolve to the worst one. An id with
    several texts uses the one that sorts first. Texts are deduplicated so that the model does not
    overfit to the wording of a large group of duplicates. Without usable labels, the model accepts
    every document.
    """
    toxic = col("toxic").cast("int") if "toxic" in labels.columns else lit(0)
    sampled_labels = (
        labels.dropna(subset=["doc_id", "quality"])
        .join(docs.select("doc_id"), "doc_id", "left_semi")
        .groupBy("doc_id")
        .agg(
            bool_and(col("quality").cast("int") == 1).alias("good"),
            bool_or(toxic.eqNullSafe(1)).alias("toxic"),
        )
        .orderBy(xxhash64("doc_id"))
        .limit(max_training_rows)
    )
    labeled_docs = docs.select("doc_id", text_or_empty()).join(
        broadcast(sampled_labels), "doc_id"
    )
    fingerprinted = with_arrow_columns(
        top_k_per_group(labeled_docs, "doc_id", ["text"], 1),
        _minhash_fingerprint,
        "stamp long",
    )
    deduplicated = top_k_per_group(
        fingerprinted, ["stamp", "good", "toxic"], ["doc_id"], 1
    )
    sample, metrics = stage_with_metrics(
        deduplicated, toxic_share=avg(col("toxic").cast("int"))
    )
    flagged_words = (
        _select_toxic_words(sample, metrics["toxic_share"])
        if metrics["toxic_share"]
        else ()
    )

    def extract_features(texts: pa.Array) -> tuple:
        return (
            list(
                build_feature_matrix(
                    compute_text_statistics(to_utf8_bytes(texts), flagged_words)
                )
            ),
        )

    features_df = with_arrow_columns(
        sample, extract_features, "features array<double>", drop=["text"]
    )
    rows = features_df.toArrow().sort_by("doc_id")
    discard(sample)
    features = np.array(rows["features"].to_pylist()).reshape(-1, len(FEATURES))
    targets = rows["good"].to_numpy() & ~rows["toxic"].to_numpy()
    return QualityModel(
        fit_boosted_trees(
            features, targets, [constraint for *_, constraint in FEATURES]
        ),
        flagged_words,
    )


def score_quality(
    docs: DataFrame, model: QualityModel, min_score: float = 0.5
) -> DataFrame:
    """Add the ``REPORTED_COLUMNS`` counts, ``base_failed``, ``kept`` and ``score`` to every row.

    A document fails the base rules if it has fewer than 20 words, or if over 30% of its words are
    in repeated 8-word windows. It is kept if it passes the rules and scores at least ``min_score``.

    A null text has no words and fails. Rows are scored independently, regardless of ``doc_id``,
    and existing columns with the same names as the output columns are replaced.
    """

    def score_batch(texts: pa.Array) -> tuple:
        counts = compute_text_statistics(to_utf8_bytes(texts), model.flagged_words)
        is_repetitive = (
            100 * counts["n_repeat_words"] > MAX_REPEATED_PERCENT * counts["n_words"]
        )
        base_failed = (counts["n_words"] < MIN_WORDS) | is_repetitive
        score = model.forest.probabilities(build_feature_matrix(counts))
        return (
            *(counts[name] for name in REPORTED_COLUMNS),
            base_failed,
            ~base_failed & (score >= min_score),
            score,
        )

    counts_schema = ", ".join(f"{name} long" for name in REPORTED_COLUMNS)
    return with_arrow_columns(
        docs,
        score_batch,
        f"{counts_schema}, base_failed boolean, kept boolean, score double",
    )


def compute_text_statistics(
    texts: list[bytes], flagged_words: Sequence[str]
) -> dict[str, np.ndarray]:
    """Compute every count referenced by ``FEATURES`` for one or more texts."""
    histograms = np.array(
        [np.bincount(np.frombuffer(t, np.uint8), minlength=256) for t in texts]
    )
    counts = {
        name: histograms[:, list(codes)].sum(axis=1)
        for name, codes in BYTE_CLASSES.items()
    }

    words = Spans.words(texts)
    lines = Spans.lines(texts)
    hashes = words.per_text(words.hashes())
    is_repeated = words.remaining() >= REPEAT_WINDOW
    is_repeated[is_repeated] = duplicate_mask(
        window_hashes(hashes, REPEAT_WINDOW)[is_repeated], first_too=True
    )
    has_word = words.starts.searchsorted(lines.starts) < words.starts.searchsorted(
        lines.ends
    )
    is_duplicate_line = duplicate_mask(lines.per_text(lines.hashes()), first_too=False)
    normalized_words = Spans.words(
        [text.translate(WORD_NORMALIZATION_TABLE) for text in texts]
    )
    flagged_hashes = Spans.words([word.encode() for word in flagged_words]).hashes()
    return counts | {
        "n_words": words.counts,
        "n_lines": lines.totals(has_word),
        "n_short_words": words.totals(words.ends - words.starts <= SHORT_WORD_BYTES),
        "n_distinct_words": words.totals(~duplicate_mask(hashes, first_too=False)),
        "n_dup_lines": lines.totals(has_word & is_duplicate_line),
        "n_repeat_words": words.totals(
            window_coverage_mask(is_repeated, REPEAT_WINDOW)
        ),
        "n_flagged_words": normalized_words.totals(
            np.isin(normalized_words.hashes(), flagged_hashes)
        ),
    }


def build_feature_matrix(counts: dict[str, np.ndarray]) -> np.ndarray:
    """Build a matrix with one row per text and one column per entry of ``FEATURES``."""
    return np.column_stack(
        [
            counts[name] / (np.maximum(counts[denominator], 1) if denominator else 1)
            for name, denominator, _ in FEATURES
        ]
    )


def _minhash_fingerprint(texts: pa.Array) -> tuple:
    """Return each text's minimum shingle hash, shared by duplicates and most near-duplicates."""
    hashes, offsets = SimilarityConfig().shingle_sets(to_utf8_bytes(texts))
    return (np.minimum.reduceat(hashes, offsets[:-1]).view(np.int64),)


def _chernoff_bound(toxic_share: float) -> Column:
    """Return the Chernoff bound on P(at least ``n_toxic`` of ``n_all`` random texts are toxic)."""
    n_toxic, n_all = col("n_toxic"), col("n_all")

    def kl_term(count: Column, probability: float) -> Column:
        return coalesce(count * log(try_divide(count, n_all * probability)), lit(0))

    bound = exp(
        -kl_term(n_toxic, toxic_share) - kl_term(n_all - n_toxic, 1 - toxic_share)
    )
    return when(n_toxic > n_all * toxic_share, bound).otherwise(1)


def _select_toxic_words(sample: DataFrame, toxic_share: float) -> tuple[str, ...]:
    """Return all words predictive of toxicity in the sample, whose size bounds the result.

    Support is an absolute count rather than a fraction, because toxic words in a rare language
    occur in only a tiny fraction of the toxic documents, no matter how many are labeled.
    """

    def extract_distinct_words(texts: pa.Array) -> tuple:
        return (
            [
                list(set(text.translate(WORD_NORMALIZATION_TABLE).split()))
                for text in to_utf8_bytes(texts)
            ],
        )

    doc_words = with_arrow_columns(
        sample.select("text", "toxic"), extract_distinct_words, "words array<string>"
    )
    toxic_words = (
        doc_words.select(explode("words").alias("word"), "toxic")
        .groupBy("word")
        .agg(count_if("toxic").alias("n_toxic"), F.count("*").alias("n_all"))
        .filter(col("n_toxic") >= FLAG_SUPPORT_ROWS)
        .filter(col("n_toxic") >= FLAG_PRECISION * col("n_all"))
        .filter(_chernoff_bound(toxic_share) <= FLAG_CHANCE)
    )
    return tuple(sorted(row["word"] for row in toxic_words.collect()))
