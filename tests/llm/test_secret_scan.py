"""Test that base spans match Python regexes and weak matches need a companion match in scope."""

import random
import re
from hashlib import sha256

from linkloom.llm import queries
from linkloom.llm.secret_scan import scan_secrets
from tests.compare import assert_same_rows
from tests.llm.corpus import EDGE_CASE_ROWS, with_conflicting_columns

# All credentials in this file are synthetic test data.
ACCESS = "AKIA" + "TESTONLY" * 2
BLOB = "madeUp0secret/ForThisTest+Only9"
HEX = "0123abcd" * 3
FRAGMENTS = (
    *(
        "token",
        "PassWord",
        "api_key",
        "apikey",
        "secret",
        "Key",
        "ſecret",
        "=",
        ":",
        " ",
    ),
    *(
        "'",
        '"',
        "\n",
        "é",
        "\U0001f600",
        "abc",
        "abcdef",
        "AKIA",
        "12345678",
        HEX[:-1],
        ACCESS,
    ),
)
LINKING_CASES = {
    "pwd=hunter": [],
    f"user=ada host=db.invalid and {'x' * 30}": [],
    f"{BLOB} pwd=hunter": [],
    "user=ada pwd=hunter": ["user=ada", "pwd=hunter"],
    "é Server=db.invalid;Uid=sa;Pwd=h!2;": ["Server=db.invalid", "Uid=sa", "Pwd=h!2"],
    f"{ACCESS},{BLOB}": [BLOB],
    f"https://api.invalid/v1 token={BLOB}": ["https://api.invalid/v1"],
    f"see https://files.invalid/{BLOB}": [],
    "é postgres://ada:h:2@db.invalid:5432/shop?ssl": [
        "ada",
        "h:2",
        "db.invalid:5432/shop",
    ],
    "redis://:hunter@cache.invalid": ["hunter", "cache.invalid"],
    f"https://{HEX}@git.invalid/a": ["git.invalid/a"],
    "ssh://ada@git.invalid:22/a mailto:ada@mail.invalid http://a.invalid:80/b@c": [],
    "x://" + "a:" * 100_000: [],
    "user=ada\r\n\r\npwd=hunter": [],
    "[one]\nuser=ada\n[two]\npwd=hunter\nlogin: bob": ["pwd=hunter", "login: bob"],
    f"user=ada{' ' * 200}pwd=hunter": ["user=ada", "pwd=hunter"],
    f"user=ada{' ' * 201}pwd=hunter": ["user=ada", "pwd=hunter"],
    "[db]\nhost=db.invalid\n"
    + "# a note\n" * 40
    + "pwd=hunter": ["host=db.invalid", "pwd=hunter"],
    "[db]\nhost=db.invalid\n" + "# a note\n" * 40 + "[mail]\npwd=hunter": [],
    f"pwd=hunter{' ' * 300_000}user=ada": ["pwd=hunter", "user=ada"],
    f"{ACCESS}{' ' * 500}{BLOB}": [BLOB],
    f"user=ada{' ' * 500}token={BLOB}": ["user=ada"],
    "user=ada pwd=hunter\n" + " " * 300_000 + "end": ["user=ada", "pwd=hunter"],
    "user=ada pwd=hunter " * 2_000: ["user=ada", "pwd=hunter"] * 2_000,
}


def find_base_spans(text):
    assign_pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Z0-9+/_.=-]+)"""
    rules = {
        "assign": (assign_pattern, 2, 6),
        "access": ("AKIA[A-Z0-9]+", 0, 20),
        "hex": ("[0-9a-f]+", 0, 24),
    }
    spans = [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in rules.items()
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def test_base_spans_match_python_regex(make_docs):
    fuzz_texts = (
        "".join(random.Random(n).choices(FRAGMENTS, k=60)) for n in range(300)
    )
    rows = [
        *EDGE_CASE_ROWS,
        *enumerate(fuzz_texts),
        (None, "token=token: abcdefg"),
        *[(None, HEX)] * 2,
    ]
    results = scan_secrets(with_conflicting_columns(make_docs(rows))).collect()
    base_spans = [
        (doc_id, [span[:3] for span in spans if span.base]) for doc_id, spans in results
    ]
    assert_same_rows(
        base_spans, [(doc_id, find_base_spans(text)) for doc_id, text in rows]
    )


def test_weak_matches_require_companion_match_in_scope(make_docs):
    texts = list(LINKING_CASES)
    for doc_id, spans in scan_secrets(make_docs(enumerate(texts))).collect():
        text = texts[doc_id]
        assert [
            text[span.start : span.end] for span in spans if not span.base
        ] == LINKING_CASES[text]


def test_handles_empty_input(make_docs):
    assert scan_secrets(make_docs([])).count() == 0


def test_query_counts_and_hashes_base_spans(spark, small_dir):
    expected = []
    for row in queries.read_table(spark, small_dir, "documents").collect():
        spans = find_base_spans(row.text)
        counts = [
            sum(span[0] == kind for span in spans)
            for kind in ("assign", "access", "hex")
        ]
        serialized = ",".join("{}:{}:{}".format(*span) for span in spans)
        expected.append(
            (row.doc_id, *counts, sha256(serialized.encode()).hexdigest(), serialized)
        )
    assert_same_rows(queries.secret_scan(spark, small_dir), expected)
