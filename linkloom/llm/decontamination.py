"""Detect benchmark passages in documents with a prefix-filtered set join in pure Spark SQL.

A benchmark window is a set of word shingles, each with an offset. A document span that contains
``required`` of a window's m shingles must contain one of any ``m - required + 1`` of them
(Chaudhuri et al. 2006). Shingles are therefore ranked by corpus frequency, and only that many of
the rarest are joined (just one for full containment). Length and position filters discard matches
where the window cannot fit, and the remaining candidates are verified word by word. The corpus is
tokenized once; only documents with a candidate match are tokenized again.

Benchmarks often start every item with the same instruction. Such windows are deduplicated, so each
is matched and verified once, tagged with a hash of its set of item ids (``owners``). The item ids
themselves are only joined onto the final report.

Words are runs of ASCII digits, ASCII letters and non-ASCII characters, with A-Z lowercased.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    expr,
    least,
    lit,
    posexplode_outer,
    regexp_extract_all,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    xxhash64,
)

from linkloom.llm.documents import (
    ascii_lower,
    document_key,
    filter_by_key,
    text_or_empty,
)
from linkloom.plans.scratch import stage, stage_with_metrics
from linkloom.plans.skew import lookup, tiled_join

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
SHINGLE_WORDS = 3
# A document is contaminated if at least one in this many words overlaps the benchmark.
MAX_WORDS_PER_HIT = 20
MAX_BROADCAST_SHINGLES = 2_000_000


def build_contamination_report(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    containment: float = 1.0,
    broadcast_shingles: int = MAX_BROADCAST_SHINGLES,
) -> DataFrame:
    """Return ``(doc_id, n_words, n_hit, item_ids, spans, contaminated)`` for every input row.

    A window is ``window`` consecutive words of a benchmark item ``(item_id, text)``, or the whole
    item if it is shorter. It matches a document span of equal length that has at least the fraction
    ``containment`` of its shingles at the same offsets. ``spans`` are the word ranges of the
    matches, and ``n_hit`` counts the words they cover. ``item_ids`` are distinct strings in
    ascending order. Up to ``broadcast_shingles`` shingle hashes are broadcast; larger sets use a
    salted shuffle join.

    A null text has no words and is not contaminated. Each row is evaluated on its own text,
    regardless of its id, and other columns are ignored. Items without words are ignored. An item
    with a null id counts toward ``n_hit`` but is not listed in ``item_ids``.
    """
    windows = stage(_build_benchmark_windows(benchmark, window))
    word_counts, overlaps = _find_overlaps(
        docs, windows, containment, broadcast_shingles
    )
    overlaps = stage(overlaps.drop("n_words"))
    return (
        word_counts.join(overlaps, "document", "left")
        .transform(
            lookup, stage(_resolve_item_ids(overlaps, windows)), "owner_sets", "left"
        )
        .select(
            "document.doc_id",
            col("n_words").cast("long"),
            coalesce("n_hit", lit(0)).alias("n_hit"),
            *[coalesce(name, array()).alias(name) for name in ("item_ids", "spans")],
        )
        .withColumn("contaminated", _is_contaminated())
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = 13, containment: float = 1.0
) -> DataFrame:
    """Drop rows where benchmark windows cover at least 5% of the words; keep the rest unchanged."""
    _, overlaps = _find_overlaps(
        docs,
        _build_benchmark_windows(benchmark, window),
        containment,
        MAX_BROADCAST_SHINGLES,
    )
    return filter_by_key(docs, overlaps.filter(_is_contaminated()), keep=False)


def _find_overlaps(
    docs: DataFrame, windows: DataFrame, containment: float, broadcast_shingles: int
) -> tuple[DataFrame, DataFrame]:
    """Return ``(document, n_words)`` for every row, and the overlaps of the matching documents."""
    if not 0 < containment <= 1:
        raise ValueError("containment must be above 0 and at most 1")
    shingles, metrics = stage_with_metrics(
        _explode_window_shingles(_deduplicate_windows(windows), containment),
        widths=collect_set("width"),
        n_rows=count(lit(1)),
    )
    texts = docs.select("doc_id", text_or_empty())
    doc_shingles = _explode_document_shingles(
        texts, sorted(metrics["widths"]) or [SHINGLE_WORDS]
    )
    benchmark_hashes = (
        shingles.select("shingle").distinct().withColumn("known", lit(True))
    )
    if metrics["n_rows"] <= broadcast_shingles:
        doc_shingles = doc_shingles.join(broadcast(benchmark_hashes), "shingle", "left")
    else:
        doc_shingles = lookup(doc_shingles, benchmark_hashes, "shingle", "left")
    doc_shingles = stage(doc_shingles.filter("known OR is_first"))
    matches = doc_shingles.filter("known").select(
        "shingle", "document", "n_words", "position"
    )

    prefixes = stage(
        _select_prefix_shingles(shingles, matches.groupBy("shingle").count())
    )
    candidates = stage(
        lookup(matches, prefixes, "shingle")
        .withColumn("start", col("position") - col("offset"))
        .filter("length <= n_words AND start BETWEEN 0 AND n_words - length")
    )
    candidate_docs = filter_by_key(
        texts, candidates.select("document").distinct(), keep=True
    )
    doc_words = candidate_docs.distinct().select(
        document_key(), _extract_words().alias("words")
    )
    overlaps = _aggregate_hits_by_document(
        _verify_candidates(candidates.join(doc_words, "document"))
    )
    return doc_shingles.filter("is_first").select("document", "n_words"), overlaps


def _is_contaminated() -> Column:
    return (col("n_hit") > 0) & (MAX_WORDS_PER_HIT * col("n_hit") >= col("n_words"))


def _extract_words() -> Column:
    return regexp_extract_all(ascii_lower(text_or_empty()), lit(WORD_PATTERN), 0)


def _shingle_hash(words_col: str, position_col: str) -> Column:
    return xxhash64(F.slice(words_col, col(position_col) + 1, col("width")))


def _build_benchmark_windows(benchmark: DataFrame, window: int) -> DataFrame:
    """Return ``(item_id, wanted)`` per distinct window of each item; ``wanted`` holds its words."""
    return (
        benchmark.select(col("item_id").cast("string"), _extract_words().alias("words"))
        .filter(size("words") > 0)
        .withColumn("length", least(size("words"), lit(window)))
        .withColumn("first", explode(expr("sequence(1, size(words) - length + 1)")))
        .select("item_id", expr("slice(words, first, length) AS wanted"))
        .distinct()
    )


def _deduplicate_windows(windows: DataFrame) -> DataFrame:
    """Return ``(wanted, owners)`` per distinct window; ``owners`` hashes its set of item ids."""
    return windows.groupBy("wanted").agg(bit_xor(xxhash64("item_id")).alias("owners"))


def _explode_window_shingles(windows: DataFrame, containment: float) -> DataFrame:
    """Explode each window into one row per ``shingle``."""
    n_shingles = col("length") - col("width") + 1
    return (
        windows.withColumn("length", size("wanted"))
        .withColumn("width", least("length", lit(SHINGLE_WORDS)))
        .withColumn("required", ceil(F.round(containment * n_shingles, 9)))
        .withColumn("n_prefix", n_shingles - col("required") + 1)
        .withColumn("offset", explode(sequence(lit(0), n_shingles - 1)))
        .withColumn("shingle", _shingle_hash("wanted", "offset"))
    )


def _explode_document_shingles(texts: DataFrame, widths: list[int]) -> DataFrame:
    """Explode each text into one row per word and shingle width.

    Every text, even an empty one, has exactly one row with ``is_first`` set.
    """
    exploded_words = posexplode_outer("words").alias("position", "word")
    return (
        texts.select(document_key(), _extract_words().alias("words"))
        .select("*", size("words").alias("n_words"), exploded_words)
        .withColumn("width", explode(lit(widths)))
        .withColumn("shingle", _shingle_hash("words", "position"))
        .withColumn("is_first", expr(f"nvl(position, 0) = 0 AND width = {widths[0]}"))
        .select("document", "n_words", "position", "shingle", "is_first")
    )


def _select_prefix_shingles(shingles: DataFrame, frequencies: DataFrame) -> DataFrame:
    """Select each window's prefix: its ``n_prefix`` shingles with the lowest corpus frequency."""
    by_frequency = Window.partitionBy("wanted").orderBy("count", "offset")
    return (
        lookup(shingles, frequencies, "shingle", "left")
        .fillna(0, "count")
        .withColumn("rank", row_number().over(by_frequency))
        .filter("rank <= n_prefix")
        .select("shingle", "offset", "owners", "wanted", "length", "width", "required")
    )


def _verify_candidates(candidates: DataFrame) -> DataFrame:
    """Keep candidates whose document span matches at least ``required`` window shingles."""
    # Exploding a one-element array keeps the interpreted comparison out of the join's generated
    # code, which shares a document's words across all its candidates without copying them.
    span_words = explode(array(expr("slice(words, start + 1, length)")))
    n_matching = expr(
        "size(filter(sequence(1, length - width + 1),"
        " first -> slice(found, first, width) = slice(wanted, first, width)))"
    )
    return candidates.withColumn("found", span_words).filter(
        n_matching >= col("required")
    )


def _aggregate_hits_by_document(hits: DataFrame) -> DataFrame:
    span = struct("start", expr("start + length AS end"))
    n_covered = expr(
        "aggregate(spans, (0 AS reached, 0L AS total),"
        " (seen, span) -> (greatest(seen.reached, span.end) AS reached,"
        " seen.total + greatest(0, span.end - greatest(seen.reached, span.start)) AS total)).total"
    )
    return (
        hits.groupBy("document", col("n_words").cast("long").alias("n_words"))
        .agg(
            sort_array(collect_set("owners")).alias("owner_sets"),
            sort_array(collect_set(span)).alias("spans"),
        )
        .select("document", "n_words", n_covered.alias("n_hit"), "owner_sets", "spans")
    )


def _resolve_item_ids(overlaps: DataFrame, windows: DataFrame) -> DataFrame:
    """Return ``(owner_sets, item_ids)``, resolved once for documents that match the same items."""
    windows_with_owners = lookup(windows, _deduplicate_windows(windows), "wanted")
    items = stage(windows_with_owners.select("owners", "item_id").distinct())
    matched_owners = (
        overlaps.select("owner_sets")
        .distinct()
        .withColumn("owners", explode("owner_sets"))
    )
    return (
        tiled_join(matched_owners, items, "owners")
        .groupBy("owner_sets")
        .agg(sort_array(collect_set("item_id")).alias("item_ids"))
    )
