"""Classify page URLs using allow/block rules and host graph reputation, in pure Spark SQL.

Rules classify the pages they match, and those verdicts seed the graph. Trust is personalised
PageRank along the links, seeded from hosts with allowed pages (Gyöngyi et al. 2004). Distrust
propagates along reversed links from hosts with blocked pages, so it reaches the hosts that link to
them (Krishnan and Raj 2006). A page that matches no rule is blocked if its host's distrust exceeds
both a threshold and its trust.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    expr,
    get,
    greatest,
    inline,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    when,
)

from linkloom.llm.documents import ascii_lower
from linkloom.plans.layout import laid_out, iterate_n_times
from linkloom.plans.scratch import stage
from linkloom.plans.skew import lookup

ALLOW, BLOCK = "allow", "block"
HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
HREF_HOST_PATTERN = (
    r"""<[aA]\s(?:[^<>]*?\s)?(?i:href)\s*=\s*["']?(?i:https?:)?//([^/?#"'\s<>]+)"""
)
SCORE_COLUMNS = ("trust", "distrust")


def create_rules_df(
    spark: SparkSession, rules: Sequence[tuple[str, str, str]]
) -> DataFrame:
    """Create a DataFrame from a few ``(verdict, host, path)`` rules. Read long lists from files."""
    if unknown_verdicts := {verdict for verdict, _, _ in rules} - {ALLOW, BLOCK}:
        raise ValueError(f"unknown verdicts: {sorted(unknown_verdicts)}")
    rule_structs = array(*[struct(*map(lit, rule)) for rule in rules])
    typed_rules = rule_structs.cast(
        "array<struct<verdict string, host string, path string>>"
    )
    return spark.range(0, 1, 1, 1).select(inline(typed_rules))


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    max_distrust: float = 0.5,
    damping: float = 0.85,
    iterations: int = 20,
) -> DataFrame:
    """Classify each ``(page_id, url, html)`` row as allowed or blocked.

    Returns ``(page_id, host, path, rule, verdict, trust, distrust)``.

    A ``(verdict, host, path)`` rule matches pages on its host or any subdomain whose path starts
    with the rule's path. The longest rule wins; ties go to the longer host, then to block over
    allow. A host's seed scores are the fractions of its pages that rules allow and block, so a
    fully blocked host has a distrust of at least 1. A page with no matching rule is blocked if its
    host's distrust exceeds both ``max_distrust`` and its trust.

    A URL that is null or lacks ``://`` has an empty host and path, no reputation, and is allowed.
    Null html yields no links, and rules containing a null are ignored. Every row is returned,
    including duplicates, and other columns are ignored.
    """
    url = coalesce("url", lit(""))
    parsed_pages = pages.select(
        "page_id",
        ascii_lower(regexp_extract(url, HOST_AND_PATH_PATTERN, 1)).alias("host"),
        regexp_extract(url, HOST_AND_PATH_PATTERN, 2).alias("path"),
        "html",
    )
    pages_with_rules = stage(_apply_rules(parsed_pages.drop("html"), rules))
    verdict = col("verdict")
    verdict_fractions = [
        avg(verdict.eqNullSafe(label).cast("int")) for label in (ALLOW, BLOCK)
    ]
    seeds = (
        pages_with_rules.groupBy("host")
        .agg(*verdict_fractions)
        .toDF("id", *SCORE_COLUMNS)
    )
    scores = compute_host_reputation(
        extract_host_links(parsed_pages), seeds, damping, iterations
    )
    is_distrusted = col("distrust") > greatest("trust", lit(max_distrust))
    return (
        lookup(pages_with_rules, scores.withColumnRenamed("id", "host"), "host")
        .withColumn(
            "verdict", coalesce(verdict, when(is_distrusted, BLOCK).otherwise(ALLOW))
        )
        .select("page_id", "host", "path", "rule", "verdict", *SCORE_COLUMNS)
    )


def extract_host_links(pages: DataFrame) -> DataFrame:
    """Extract distinct cross-host ``(src, dst)`` links from the anchor tags in ``(host, html)``."""
    target_hosts = array_distinct(regexp_extract_all("html", lit(HREF_HOST_PATTERN), 1))
    return (
        pages.select(col("host").alias("src"), explode(target_hosts).alias("dst"))
        .withColumn("dst", ascii_lower(col("dst")))
        .filter("src != '' AND src != dst")
        .distinct()
    )


def compute_host_reputation(
    links: DataFrame, seeds: DataFrame, damping: float = 0.85, iterations: int = 20
) -> DataFrame:
    """Return ``(id, trust, distrust)`` for every host in ``links`` or ``seeds``.

    ``seeds`` has the same schema as the result. Each score is its seed plus ``damping`` times the
    incoming contributions. A host splits its trust across its outbound links and its distrust
    across its inbound links. Both scores propagate in the same shuffles: each edge is weighted for
    the score it carries, and self-loops carry the seeds.
    """
    null_double = lit(None).cast("double")
    one = lit(1.0)
    edge_columns = [
        "src",
        "dst",
        "trust_share",
        "distrust_share",
        "trust_seed",
        "distrust_seed",
    ]

    def make_edge(*values: Column) -> Column:
        return struct(*[value.alias(name) for value, name in zip(values, edge_columns)])

    src, dst = col("src"), col("dst")
    bidirectional_edges = array(
        make_edge(src, dst, one, null_double), make_edge(dst, src, null_double, one)
    )
    self_loops = seeds.select(
        "id", "id", null_double, null_double, *SCORE_COLUMNS
    ).toDF(*edge_columns)
    edges = self_loops.unionByName(
        links.select(inline(bidirectional_edges)), allowMissingColumns=True
    )
    seed_aggs = [
        expr(f"sum(nvl({score}_seed, 0D)) AS {score}") for score in SCORE_COLUMNS
    ]
    update_aggs = [
        expr(
            f"sum(coalesce({score}_seed, {damping}D * {score}_share * {score}, 0D)) AS {score}"
        )
        for score in SCORE_COLUMNS
    ]
    with laid_out(edges, shares=edge_columns[2:4]) as layout:

        def propagate_scores(state: DataFrame) -> DataFrame:
            return layout.send(state).groupBy(dst.alias("id")).agg(*update_aggs)

        initial_scores = layout.edges.groupBy(src.alias("id")).agg(*seed_aggs)
        return stage(iterate_n_times(propagate_scores, initial_scores, iterations))


def _apply_rules(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """Add the best matching ``rule`` and its ``verdict``, or nulls if no rule matches.

    Each distinct host is joined to the rules on its domain suffixes, up to the maximum label count
    of any rule, so a list of millions of hosts is never broadcast or scanned per page.
    """
    rules = rules.select(
        ascii_lower(col("host")).alias("domain"), "path", "verdict"
    ).dropna()
    max_labels = rules.agg(F.max(size(split("domain", r"\.")))).first()[0] or 1
    rule_name = concat("domain", "path")
    sortable_rule = struct(
        length(rule_name), length("domain"), "verdict", "path", rule_name.alias("name")
    )
    rules_by_host = stage(
        pages.select("host")
        .filter("host != ''")
        .distinct()
        .withColumn("labels", split("host", r"\."))
        .withColumn(
            "n", explode(expr(f"sequence(1, least(size(labels), {max_labels}))"))
        )
        .select("host", expr("array_join(slice(labels, -n, n), '.') AS domain"))
        .transform(stage)
        .transform(lookup, rules, "domain")
        .groupBy("host")
        .agg(sort_array(collect_set(sortable_rule), asc=False).alias("rules"))
    )
    matching_rules = F.filter(
        "rules", lambda rule: col("path").startswith(rule["path"])
    )
    return (
        lookup(pages, rules_by_host, "host", "left")
        .withColumn("winner", get(matching_rules, 0))
        .select(*pages.columns, col("winner.name").alias("rule"), "winner.verdict")
    )
