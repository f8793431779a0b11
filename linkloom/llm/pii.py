"""PII detection using regex rules and a semi-Markov span model.

The rules match standard formats of email addresses, IP addresses, card numbers and phone numbers.
The model adds what they miss: phone numbers without a country code, spelled-out addresses, social
security numbers, or a card number that runs into an adjacent number. It runs on context windows
around every anchor (a digit or at sign) in the text. Scanning requires no shuffle.
"""

import random
import re
from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, xxhash64

from linkloom.llm.batches import with_arrow_columns
from linkloom.llm.documents import text_or_empty
from linkloom.llm.semi_crf import (
    ANCHOR_PATTERN,
    Span,
    SpanModel,
    fit_span_model,
    luhn_sum,
)
from linkloom.llm.surrogates import FORMATS, build_synthetic_example

SPANS_SCHEMA = "spans array<struct<kind string, start long, end long, base boolean>>"
# Context size on each side of an anchor and maximum training snippet length, in code points.
CONTEXT, SNIPPET_LENGTH = 80, 240


def _extract_digits(match: str) -> str:
    return re.sub("[^0-9]", "", match)


def _is_valid_ipv4(match: str) -> bool:
    octets = [octet.lstrip("0") for octet in match.split(".")]
    return all((len(octet), octet) <= (3, "255") for octet in octets)


def _is_valid_card_number(match: str) -> bool:
    return (
        14 <= len(digits := _extract_digits(match)) <= 19 and luhn_sum(digits) % 10 == 0
    )


class PiiRule(NamedTuple):
    """A regex rule whose match is group 1 of ``pattern`` and always contains ``needs``.

    A second regex alternative skips runs in which no match can start, keeping the search linear.
    """

    kind: str
    needs: str
    pattern: str
    accepts: Callable[[str], bool]


PII_RULES = (
    PiiRule(
        "email",
        "@",
        r"([A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)|[A-Za-z0-9._%+-]+",
        bool,
    ),
    PiiRule("ip", ".", r"([0-9]+\.[0-9]+\.[0-9]+\.[0-9]+)|[0-9]+", _is_valid_ipv4),
    PiiRule("card", "", r"([0-9](?:[\x20-]?[0-9])+)", _is_valid_card_number),
    PiiRule(
        "phone",
        "+",
        r"(\+[0-9][\x20().0-9-]+[0-9])",
        lambda m: 10 <= len(_extract_digits(m)) <= 15,
    ),
)


def find_pattern_spans(text: str) -> list[Span]:
    """Return each rule's leftmost matches that pass validation, without retrying rejected ones."""
    return [
        (*match.span(), rule.kind)
        for rule in PII_RULES
        if rule.needs in text
        for match in re.finditer(rule.pattern, text)
        if match[1] and rule.accepts(match[1])
    ]


def fit_pii_model(docs: DataFrame, max_training_rows: int = 2_000) -> SpanModel:
    """Fit the span model on one snippet from each of at most ``max_training_rows`` documents.

    Documents are sampled by a hash of their id. Snippets containing an anchor are labeled by the
    regex rules. The rest provide background text for ``max_training_rows`` synthetic examples.
    These are always generated, so even an empty table produces a usable model.
    """
    ids = docs.select("doc_id").dropna().distinct().orderBy(xxhash64("doc_id"))
    sampled_docs = docs.select("doc_id", text_or_empty()).join(
        broadcast(ids.limit(max_training_rows)), "doc_id"
    )
    snippets_df = with_arrow_columns(
        sampled_docs, _extract_first_snippets, "snippet string", drop=["text"]
    )
    snippets = sorted(
        {
            row[1]
            for row in snippets_df.groupBy("doc_id").agg(F.min("snippet")).collect()
        }
    )
    background_texts = [
        text for text in snippets if not re.search(ANCHOR_PATTERN, text)
    ] or [""]
    examples = [
        (text, find_pattern_spans(text))
        for text in snippets
        if re.search(ANCHOR_PATTERN, text)
    ]
    rng = random.Random(0)
    examples += [
        build_synthetic_example(rng.choice(background_texts), rng)
        for _ in range(max_training_rows)
    ]
    rng.shuffle(examples)
    return fit_span_model(examples, list(FORMATS))


def find_pii(docs: DataFrame, model: SpanModel) -> DataFrame:
    """Add a ``spans`` column of ``(kind, start, end, base)``, with offsets in code points.

    Every rule match is reported with ``base`` set to true. Model spans are added unless they
    overlap a rule match. Spans are sorted by start offset, then by the order of ``PII_RULES``.

    A null text has no spans. Rows are scanned independently, regardless of ``doc_id``, and an
    existing ``spans`` column is replaced.
    """
    return with_arrow_columns(docs, partial(_find_pii_spans, model), SPANS_SCHEMA)


def _find_context_ranges(text: str) -> Iterator[tuple[int, int]]:
    """Yield ranges within ``CONTEXT`` code points of an anchor, merged if they overlap or touch."""
    start = end = None
    for anchor in re.finditer(f"(?:{ANCHOR_PATTERN})[0-9]*", text):
        if end is None or anchor.start() - CONTEXT > end:
            if end is not None:
                yield start, end
            start = max(0, anchor.start() - CONTEXT)
        end = anchor.end() + CONTEXT
    if end is not None:
        yield start, end


def _extract_first_snippets(texts: pa.Array) -> tuple:
    def extract_snippet(text: str) -> str:
        start, end = next(_find_context_ranges(text), (0, SNIPPET_LENGTH))
        return text[start : min(end, start + SNIPPET_LENGTH)]

    return (list(map(extract_snippet, texts.to_pylist())),)


def _find_pii_spans(model: SpanModel, texts: pa.Array) -> tuple:
    has_anchor = pc.match_substring_regex(texts, ANCHOR_PATTERN).fill_null(False)
    texts_by_row = dict(
        zip(np.flatnonzero(has_anchor).tolist(), texts.filter(has_anchor).to_pylist())
    )
    spans_by_row = [[] for _ in range(len(texts))]
    rule_masks = {}
    for row, text in texts_by_row.items():
        rule_masks[row] = np.zeros(len(text), bool)
        for start, end, kind in find_pattern_spans(text):
            spans_by_row[row].append((kind, start, end, True))
            rule_masks[row][start:end] = True
    windows = [
        (row, *bounds)
        for row, text in texts_by_row.items()
        for bounds in _find_context_ranges(text)
    ]
    predictions = model.decode(
        [texts_by_row[row][start:end] for row, start, end in windows]
    )
    for (row, offset, _), spans in zip(windows, predictions):
        for start, end, kind in spans:
            if not rule_masks[row][offset + start : offset + end].any():
                spans_by_row[row].append((kind, offset + start, offset + end, False))
    return ([sorted(spans, key=lambda span: span[1]) for spans in spans_by_row],)
