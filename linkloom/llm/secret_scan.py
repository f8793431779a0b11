"""Credential detection in pure Spark SQL, including multi-part credentials.

A credential has up to three parts: an identifier, a secret and an endpoint. Base rules are
high-confidence, so their matches are always reported. A weak match, such as a short password or a
user name, is reported only if a complementary part occurs in the same scope, at any distance. A
scope ends at a blank line, a ``[section]`` header or a ``---`` line. A connection URL,
``scheme://user:password@host``, contains all three parts.
"""

from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count_if,
    get,
    length,
    lit,
    posexplode,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from linkloom.llm.documents import document_key, text_or_empty
from linkloom.plans.scratch import stage


class SecretRule(NamedTuple):
    """A regex detection rule. Matches that fail ``check`` are dropped and not rescanned.

    ``needs`` is a prefilter: every match contains one of its substrings, so texts that contain
    none of them are skipped.
    """

    kind: str
    is_secret: bool
    pattern: str
    needs: tuple[str, ...] = ("",)
    check: str = ""


ASSIGNMENT_PATTERN = r"""["']?\x20*[:=]\x20*["']?"""
BASE_RULES = (
    SecretRule(
        "assign",
        True,
        rf"(?i:password|passwd|secret|token|api_?key){ASSIGNMENT_PATTERN}[A-Za-z0-9+/_.=-]+",
        needs=(":", "="),
        check=rf"^[^:=]*{ASSIGNMENT_PATTERN}[A-Za-z0-9+/_.=-]{{6}}",
    ),
    SecretRule("access", False, r"AKIA[A-Z0-9]{16,}", needs=("AKIA",)),
    SecretRule("hex", True, r"[0-9a-f]{24,}"),
)
WEAK_SECRET_RULES = (
    SecretRule(
        "phrase",
        True,
        rf"""(?i:pass(?:word|wd|phrase)?|pwd|secret|token|key|auth){ASSIGNMENT_PATTERN}[^\s"';,]{{3,}}""",
        needs=(":", "="),
    ),
    SecretRule(
        "blob",
        True,
        r"[A-Za-z0-9+/_-]{20,}={0,2}",
        check=r"^(?=.*[A-Z])(?=.*[a-z]).*[0-9]",
    ),
    SecretRule(
        "url_password",
        True,
        r"(?<=:)(?<=://[^\s:@/]{0,128}:)[^\s@/]++(?=@)",
        needs=("://",),
    ),
)
# These rules only matter alongside a secret, so they run only on texts that contain one.
COMPANION_RULES = (
    SecretRule(
        "user",
        False,
        r"(?i:user(?:_?name|_?id)?|login|uid|(?:client|app|key|account)_?(?:s?id|name))"
        rf"{ASSIGNMENT_PATTERN}[A-Za-z0-9@._-]{{2,}}",
        needs=(":", "="),
    ),
    SecretRule(
        "endpoint",
        False,
        rf"(?i:host(?:name)?|server|endpoint){ASSIGNMENT_PATTERN}[A-Za-z0-9.:/_-]{{3,}}"
        r"""|[A-Za-z][A-Za-z0-9+]{1,15}://(?![^\s@/]++@)[^\s"'<>?;,]+""",
        needs=(":", "="),
    ),
    SecretRule("url_user", False, r"(?<=://)[^\s:@/]++(?=:[^\s@/]++@)", needs=("://",)),
    SecretRule(
        "url_host",
        False,
        r"""(?<=@)(?<=://[^\s@/]{1,512}@)[^\s"'<>?;,]+""",
        needs=("://",),
    ),
    SecretRule(
        "scope",
        False,
        r"\n[\x20\t]*+(?:\[[^\]\n]*\]|---)?[\x20\t\r]*+(?=\n)",
        needs=("\n",),
    ),
)
SECRET_RULES = (*BASE_RULES, *WEAK_SECRET_RULES, *COMPANION_RULES)
SCOPE_BREAK_INDEX = len(SECRET_RULES) - 1


def scan_secrets(docs: DataFrame) -> DataFrame:
    """Scan each row for credentials and return ``(doc_id, spans)``.

    A span is ``(kind, start, end, base)``, with offsets in code points. Matches of the same kind
    are leftmost and non-overlapping. A weak match is reported, with ``base`` false, only if it is
    not contained in a base match and its scope has a non-overlapping complementary match: a secret
    requires an identifier or an endpoint, and vice versa. Spans are sorted by start offset, then
    by position in ``SECRET_RULES``.

    A null text has no spans. Rows are scanned independently, even if they share an id, and other
    columns are ignored. Only match lengths are shuffled, never the matched text.
    """
    matches_df = stage(_locate_matches(_extract_matches(docs)))
    reported_df = matches_df.filter("base").unionByName(
        _filter_paired_weak_matches(matches_df)
    )
    kinds = lit([rule.kind for rule in SECRET_RULES])
    sorted_matches = sort_array(collect_list(struct("start", "part", "end", "base")))
    spans = transform(
        sorted_matches,
        lambda span: struct(
            kinds[span["part"]].alias("kind"),
            *[span[name].alias(name) for name in ("start", "end", "base")],
        ),
    )
    return (
        docs.select(document_key())
        .join(
            reported_df.groupBy("document").agg(spans.alias("spans")),
            "document",
            "left",
        )
        .select("document.doc_id", coalesce("spans", array()).alias("spans"))
    )


def _case_by_rule(branches: list[Column]) -> Column:
    """Select the branch for the row's rule index (``part``), without evaluating the others."""
    return coalesce(
        *[when(col("part") == i, branch) for i, branch in enumerate(branches)]
    )


def _extract_matches(docs: DataFrame) -> DataFrame:
    """Return ``(document, part, ordinal, gap, length, valid)`` for each regex match.

    ``gap`` is the distance from the end of the same rule's previous match.
    """
    text = col("text")

    def find_all(rule: SecretRule, condition: Column) -> Column:
        passes_prefilter = reduce(
            or_, [text.contains(substring) for substring in rule.needs]
        )
        return when(
            condition & passes_prefilter, regexp_extract_all(text, lit(rule.pattern), 0)
        )

    has_secret = reduce(
        or_, [size(rule.kind) > 0 for rule in SECRET_RULES if rule.is_secret]
    )
    matches_by_rule = posexplode(array(*[rule.kind for rule in SECRET_RULES])).alias(
        "part", "matches"
    )
    # Spark does not return match offsets, so derive them from the text between matches.
    gaps = _case_by_rule([split(text, rule.pattern) for rule in SECRET_RULES])
    return (
        docs.select(document_key(), text_or_empty())
        .withColumns(
            {
                rule.kind: find_all(rule, lit(True))
                for rule in BASE_RULES + WEAK_SECRET_RULES
            }
        )
        .withColumns(
            {rule.kind: find_all(rule, has_secret) for rule in COMPANION_RULES}
        )
        .select("document", "text", matches_by_rule)
        .filter(size("matches") > 0)
        .select("document", "part", "matches", gaps.alias("gaps"))
        .select(
            "document", "part", "gaps", posexplode("matches").alias("ordinal", "match")
        )
        .select(
            "document",
            "part",
            "ordinal",
            length(get("gaps", "ordinal")).alias("gap"),
            length("match").alias("length"),
            _case_by_rule(
                [col("match").rlike(rule.check) for rule in SECRET_RULES]
            ).alias("valid"),
        )
    )


def _locate_matches(matches_df: DataFrame) -> DataFrame:
    """Return ``(document, scope, part, start, end, base)`` for each valid match."""
    rule_window = Window.partitionBy("document", "part").orderBy("ordinal")
    document_window = Window.partitionBy("document").orderBy("start")
    is_scope_break = col("part") == SCOPE_BREAK_INDEX
    return (
        matches_df.distinct()
        .withColumn("end", F.sum(col("gap") + col("length")).over(rule_window))
        .withColumn("start", col("end") - col("length"))
        .withColumn("scope", count_if(is_scope_break).over(document_window))
        .filter(col("valid") & ~is_scope_break)
        .select("document", "scope", "part", "start", "end")
        .withColumn("base", col("part") < len(BASE_RULES))
    )


def _filter_paired_weak_matches(matches_df: DataFrame) -> DataFrame:
    """Keep weak matches that have a complement in scope and are not contained in a base match.

    A non-overlapping complement exists if and only if the earliest-ending or the latest-starting
    complement does not overlap the match. Checking just those two avoids a pairwise self-join,
    however many matches a scope contains.
    """
    scope_window = Window.partitionBy("document", "scope")
    start, end = col("start"), col("end")
    is_secret = lit([rule.is_secret for rule in SECRET_RULES])[col("part")]

    def has_disjoint_match(condition: Column) -> Column:
        min_end = F.min(when(condition, end)).over(scope_window)
        max_start = F.max(when(condition, start)).over(scope_window)
        return (min_end <= start) | (max_start >= end)

    has_complement = when(is_secret, has_disjoint_match(~is_secret)).otherwise(
        has_disjoint_match(is_secret)
    )
    max_base_end = F.max(when(col("base"), end).otherwise(0)).over(
        scope_window.orderBy("start")
    )
    return (
        matches_df.withColumn("linked", has_complement & (max_base_end < end))
        .filter("linked AND NOT base")
        .drop("linked")
    )
