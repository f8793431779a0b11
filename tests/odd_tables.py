"""Synthetic edge-case rows for every table."""

import random
from datetime import datetime, timedelta, timezone
from pathlib import Path

from pyspark.sql import SparkSession

from linkloom.sources.tables import Tables

IDS = [-1, 0, 0, 0, 0, *range(1, 14), -7, 2**63 - 1, -(2**63)]
BASE_TIMESTAMP = datetime(2026, 1, 1, tzinfo=timezone.utc)
OFFSETS = [
    timedelta(days=days, microseconds=micros)
    for days in (0, 1, -95)
    for micros in (-1, 0, 1)
]
TIMESTAMPS = [
    *(BASE_TIMESTAMP + offset for offset in OFFSETS),
    BASE_TIMESTAMP.replace(year=1969, minute=30),
]
PAGES = [
    *(
        "http://A.test/x",
        "http://a.test:80",
        "https://É.test?q",
        "http:///",
        "HTTP://a.test",
    ),
    *("17", "017", "-1", "#", "a\u00a0b", "\uffff", "\U00010437", "x" * 3000),
]
WORDS = [
    "",
    "",
    "a",
    "A",
    "a ",
    "a\r",
    "é",
    "e\u0301",
    "\uffff",
    "\U00010437",
    *"bcdefghijklmnop",
]
FILE_NUMBERS = [
    *map(str, range(-1, 24)),
    "01",
    "002",
    "-0",
    str(2**63 - 1),
    str(2**63),
    "x",
]
PATHS = [
    *(f"a/words_{n}.txt" for n in FILE_NUMBERS),
    "b/words_1.txt",
    "words_5.txt.bak",
]


def write_edge_case_tables(
    spark: SparkSession, base_dir: str, output_dir: Path, seed: int = 0
) -> None:
    """Copy the tables in ``base_dir``, adding nulls, duplicate rows, ties and extreme values."""
    rng = random.Random(seed)
    choice = rng.choice

    def choice_or_null(values):
        return None if rng.random() < 0.1 else choice(values)

    def make_line_rows(endpoints: list[str]) -> list[tuple]:
        templates = ["{}\t{}"] * 6 + [
            "{}  {} 9",
            " {} {}",
            "{} ",
            "{},{}",
            "",
            "# {}",
            "{}\x0b{}\r",
        ]
        lines = [
            choice(templates).format(choice(endpoints), choice(endpoints))
            for _ in range(70)
        ]
        return [(f"file {n % 3}", n + 1, line) for n, line in enumerate(lines)] + [
            ("blank", 1, "")
        ]

    def make_text(separators: list[str]) -> str:
        return choice(separators).join(rng.choices(WORDS, k=rng.randrange(5)))

    def with_duplicates(rows: list[tuple]) -> list[tuple]:
        return rows + rng.choices(rows, k=len(rows) // 3)

    counts = [0, 3, 3, -5, 2**53]
    regions = [" Öst ", "öst", "", " ", "unknown", "\twest"]
    change_types = ["add", "add", "add", "remove", "ADD", " add"]
    rows_by_table = {
        "edge_lines": make_line_rows([*map(str, IDS), "+3", "007", "2.0", str(2**63)]),
        "link_lines": make_line_rows(PAGES),
        "word_files": [
            (path, make_text(["\n"]), choice(TIMESTAMPS))
            for path in PATHS
            if "_2" not in path
        ],
        "ticket_files": [],
        "word_file_changes": with_duplicates(
            [
                (
                    n,
                    choice(PATHS),
                    choice([None, make_text(["\n"])]),
                    choice(TIMESTAMPS),
                )
                for n in range(30)
            ]
        ),
        "file_topics": [
            (path, choice_or_null(["music", "games"])) for path in PATHS[::2]
        ],
        "follow_edges": with_duplicates(
            [
                (
                    choice_or_null(IDS),
                    choice_or_null(IDS),
                    choice_or_null([1, 2, 0, -1, 2**31 - 1]),
                    choice_or_null(TIMESTAMPS),
                )
                for _ in range(80)
            ]
        ),
        "accounts": with_duplicates(
            [
                (
                    account,
                    choice_or_null(WORDS),
                    choice_or_null(regions),
                    choice_or_null(counts),
                    choice_or_null(TIMESTAMPS),
                    choice_or_null([0, 1]),
                )
                for account in sorted({*IDS, 99} - {3, 4})
            ]
        ),
        "account_updates": with_duplicates(
            [
                (
                    n,
                    choice_or_null(IDS),
                    choice_or_null(counts),
                    choice_or_null(TIMESTAMPS),
                )
                for n in range(40)
            ]
        ),
        "edge_changes": with_duplicates(
            [
                (
                    n,
                    choice_or_null(IDS[:8]),
                    choice_or_null(IDS[:8]),
                    choice_or_null(change_types),
                    choice_or_null(TIMESTAMPS),
                    choice(TIMESTAMPS),
                )
                for n in range(150)
            ]
        ),
        "follow_offers": [
            (n, choice([*IDS, 99]), choice(IDS), choice_or_null([0, 1, 2]))
            for n in range(40)
        ],
        "landmarks": [(account, None) for account in (0, -1, 2**63 - 1, 1000)],
        "documents": [
            (n, choice_or_null([make_text([" ", "\t\n", "\u00a0"])]))
            for n in range(-40, 0)
        ],
    }
    for name, rows in rows_by_table.items():
        base_df = Tables(spark, base_dir).read(name)
        combined_df = base_df.union(spark.createDataFrame(rows, base_df.schema))
        combined_df.coalesce(1).write.parquet(str(output_dir / f"{name}.parquet"))
