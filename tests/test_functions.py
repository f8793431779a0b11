"""Edge-case tests for column expressions. All malformed text here is synthetic."""

from datetime import date, datetime, timezone

from pyspark.sql.functions import col, lit

from linkloom.functions import names, numbers, utc, words
from linkloom.sources.lines import parse_edges, parse_links


def assert_column_mapping(spark, column_fn, cases: dict, data_type: str = "string"):
    df = spark.createDataFrame([(value,) for value in cases], f"value {data_type}")
    assert dict(df.select("value", column_fn(col("value"))).collect()) == cases


def parse_lines(spark, parser, lines) -> dict:
    rows = parser(
        spark.createDataFrame([(line,) for line in lines], "line string")
    ).collect()
    return {
        row.line: "malformed" if row.malformed else (row.src, row.dst) for row in rows
    }


def test_parse_links(spark):
    cases = {
        "1\t2": ("1", "2"),
        "01  2 extra": ("01", "2"),
        "# a comment": ("#", "a"),
        " 1 2": ("", "1"),
        " 1": ("", "1"),
        "a\x0bb\r": ("a", "b"),
        **dict.fromkeys(["", "  ", "1", "1 ", "a\u00a0b"], "malformed"),
    }
    assert parse_lines(spark, parse_links, cases) == cases


def test_parse_edges(spark):
    malformed = [
        " 1 2",
        "1",
        "1 ",
        " ",
        "a b",
        "1 2.0",
        "1,2",
        "1\u00a02",
        "1 2\u2028",
        "1 \u0662",
    ]
    cases = {
        "1\t2": (1, 2),
        "01  +2 extra": (1, 2),
        f"{-(2**63)} {'0' * 30}{2**63 - 1}\r": (-(2**63), 2**63 - 1),
        **dict.fromkeys(["", "# 1 2"], (None, None)),
        **dict.fromkeys([*malformed, f"1 {2**63}"], "malformed"),
    }
    assert parse_lines(spark, parse_edges, cases) == cases


def test_document_id(spark):
    invalid_paths = [
        "words_1.TXT",
        "words_1.txt.bak",
        "words_+1.txt",
        "words_1.txt\n",
        "words_.txt",
    ]
    cases = {"a/words_12.txt": 12, "words_007.txt": 7, "words_3.txt/words_-4.txt": -4}
    assert_column_mapping(
        spark,
        words.document_id,
        cases | dict.fromkeys([*invalid_paths, f"words_{2**63}.txt"]),
    )


def test_split_words(spark):
    cases = {
        "a\nb\n": ["a", "b"],
        "a\n\nb\n\n\n": ["a", "", "b"],
        "": [""],
        "\n\n": [],
        "a\r\nb\r\n": ["a\r", "b\r"],
        "\nA b ": ["", "A b "],
        None: [],
    }
    assert_column_mapping(spark, words.split_words, cases)


def test_prose_words(spark):
    cases = {
        " a\tb,\r\na ": ["a", "b,", "a"],
        "a\u00a0b\fc": ["a\u00a0b\fc"],
        " ": [],
        None: [],
    }
    assert_column_mapping(spark, words.prose_words, cases)


def test_host_of(spark):
    cases = {
        "https://WWW.Éa.test:80/x": "www.Éa.test",
        "http://a.test?q=/": "a.test",
        "http:///x": "",
        "HTTP://a.test": None,
        "17": None,
    }
    assert_column_mapping(spark, names.host_of, cases)


def test_region_name(spark):
    assert_column_mapping(
        spark, names.region_name, {" ÖST ": "öst", "  ": "unknown", None: "unknown"}
    )


def test_truncated_mean_uses_integer_division(spark):
    cases = {2: 3.0, 8: 0.0, 0: None}
    assert_column_mapping(
        spark, lambda count: numbers.truncated_mean(lit(7), count), cases, "long"
    )


def test_day_and_hour_truncation_use_utc(spark):
    timestamp = lit(datetime(1969, 12, 31, 0, 59, 59, 999_999, tzinfo=timezone.utc))
    day, hour = (
        spark.range(1).select(utc.utc_day(timestamp), utc.utc_hour(timestamp)).first()
    )
    assert (day, hour.timestamp()) == (date(1969, 12, 31), -86_400)
