"""Test that regex PII spans are exact and the model finds more formats without false positives."""

import random
import re
from hashlib import sha256
from itertools import combinations

import numpy as np
import pytest

from linkloom.llm import queries
from linkloom.llm.pii import find_pii, fit_pii_model
from linkloom.llm.semi_crf import viterbi_decode
from linkloom.llm.surrogates import build_synthetic_example
from tests.compare import assert_same_rows
from tests.llm.corpus import EDGE_CASE_ROWS, prose, with_conflicting_columns

BASE_KINDS = ("email", "ip", "card", "phone")
# All PII in this file is synthetic test data.
CARD_NUMBER = "4111111111111111"
FRAGMENTS = (
    *(
        "ada",
        "@",
        "b.invalid",
        ".",
        ".",
        "-",
        " ",
        " ",
        "\n",
        "é",
        "\U0001f600",
        "+",
        "(",
        ")",
    ),
    *("1", "255", "256", "0007", "10.0.0.1", "+1 555 010 0199", CARD_NUMBER, "٤"),
)
EXTENDED_RULE_CASES = {
    "Call (202) 555-0143 or 202.555.0188 today.": [
        "phone (202) 555-0143",
        "phone 202.555.0188",
    ],
    "write to ada [at] lovelace [dot] com, please": [
        "email ada [at] lovelace [dot] com"
    ],
    f"order 7536784127813051 {CARD_NUMBER} shipped": [f"card {CARD_NUMBER}"],
    "Numéro: 987-65-4320": ["ssn 987-65-4320"],
    "Version 2.0.1 of 2024-03-15 costs $1,299.00 and is 35% faster than in 1999.": [],
    "ticket 4111111111111112 came from 999.1.1.1 at 12:30:05": [],
    "mail ada@b.invalid from 10.0.0.1": [],
}


def find_base_spans(text):
    def extract_digits(match):
        return [int(char) for char in match if char in "0123456789"]

    def is_valid_card(match):
        luhn_terms = (
            sum(divmod(d * (1 + i % 2), 10))
            for i, d in enumerate(extract_digits(match)[::-1])
        )
        return 14 <= len(extract_digits(match)) <= 19 and sum(luhn_terms) % 10 == 0

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (r"[0-9]+(\.[0-9]+){3}", lambda m: max(map(float, m.split("."))) <= 255),
        "card": (r"[0-9]([\x20-]?[0-9])+", is_valid_card),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda m: 10 <= len(extract_digits(m)) <= 15,
        ),
    }
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in (
            re.finditer(pattern, text) if re.search("[0-9@]", text or "") else ()
        )
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.fixture(scope="module")
def model(spark, tiny_dir):
    return fit_pii_model(queries.read_table(spark, tiny_dir, "documents"))


def test_base_spans_match_python_regex(make_docs):
    fuzz_texts = (
        "".join(random.Random(n).choices(FRAGMENTS, k=50)) for n in range(300)
    )
    rows = [
        *EDGE_CASE_ROWS,
        *enumerate(fuzz_texts),
        (None, "1.2.3." + "0" * 5_000),
        (None, "7 " * 20_000),
    ]
    docs = with_conflicting_columns(make_docs(rows))
    results = (
        find_pii(docs, fit_pii_model(docs, 100)).select("doc_id", "spans").collect()
    )
    base_spans = [
        (doc_id, [span[:3] for span in spans if span.base]) for doc_id, spans in results
    ]
    assert_same_rows(
        base_spans, [(doc_id, find_base_spans(text)) for doc_id, text in rows]
    )


def test_model_detects_spans_missed_by_regex(make_docs, model):
    results = find_pii(make_docs(enumerate(EXTENDED_RULE_CASES)), model).collect()
    model_spans = {
        text: [
            f"{span.kind} {text[span.start : span.end]}"
            for span in spans
            if not span.base
        ]
        for _, text, spans in results
    }
    assert model_spans == EXTENDED_RULE_CASES


def test_exact_span_precision_and_recall_on_held_out_data(model):
    rng = random.Random(99)
    texts, labels = zip(
        *(build_synthetic_example(prose(n, 8), rng) for n in range(1_500))
    )
    expected, predicted = (
        {
            (text_idx, *span)
            for text_idx, spans in enumerate(span_lists)
            for span in spans
        }
        for span_lists in (labels, model.decode(texts))
    )
    assert len(expected & predicted) >= 0.95 * max(len(expected), len(predicted))


@pytest.mark.parametrize("seed", range(5))
def test_viterbi_finds_highest_scoring_path(seed):
    rng = np.random.default_rng(seed)
    transitions = rng.normal(size=(2, 2))
    samples = rng.integers([0, 1, 0], [7, 4, 2], (14, 3)).tolist()
    candidates = sorted(
        {(start, start + length, kind) for start, length, kind in samples}
    )
    scores = dict(zip(candidates, rng.normal(0.3, 1, len(candidates))))

    def score_path(path):
        pairs = list(zip(path, path[1:]))
        if any(a[1] > b[0] for a, b in pairs):
            return -np.inf
        transition_scores = [transitions[a[2], b[2]] for a, b in pairs if a[1] == b[0]]
        return sum(map(scores.get, path)) + sum(transition_scores)

    best_score = max(
        score_path(path) for size in range(8) for path in combinations(candidates, size)
    )
    decoded_path = viterbi_decode(
        [(*span, score) for span, score in scores.items()], transitions
    )
    assert score_path(decoded_path) == pytest.approx(best_score)


def test_handles_empty_input(make_docs):
    assert find_pii(make_docs([]), fit_pii_model(make_docs([]), 50)).count() == 0


def test_query_hashes_base_spans_and_limits_false_positives(spark, small_dir):
    results_by_id = {
        row.doc_id: row for row in queries.personal_data(spark, small_dir).collect()
    }
    n_false_positives = 0
    for row in queries.read_table(spark, small_dir, "documents").collect():
        spans, actual = find_base_spans(row.text), results_by_id.pop(row.doc_id)
        counts = [sum(span[0] == kind for span in spans) for kind in BASE_KINDS]
        span_strings = ["{}:{}:{}".format(*span) for span in spans]
        assert actual[1:6] == (
            *counts,
            sha256(",".join(span_strings).encode()).hexdigest(),
        )
        assert set(span_strings) <= set(actual.spans.split(","))
        n_false_positives += bool(actual.spans) and not span_strings
    assert not results_by_id and n_false_positives <= 2
