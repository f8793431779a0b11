"""Synthetic text, edge-case rows and conflicting column names that every operator must handle."""

import random
import re

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

SYLLABLES = (
    "an",
    "ble",
    "ción",
    "de",
    "é",
    "ing",
    "keit",
    "ou",
    "re",
    "sh",
    "the",
    "ü",
)
CONFLICTING_COLUMN_NAMES = (
    "_0 _row _shard a.b block bucket class_id count document end high id ids kept kind low "
    "n_dropped n_hit n_lines n_links n_tokens n_words position score shard spans start word words"
).split()


def prose(seed: int, n_words: int) -> str:
    """Generate seeded random text whose word 5-grams are unlikely to occur anywhere else."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def split_words(text: str | None) -> list[str]:
    """Split text on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    """Lowercase A-Z and leave all other characters unchanged."""
    return (text or "").encode().lower().decode()


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    """Add string columns whose names collide with the columns the operators create."""
    return docs.withColumns({name: lit("extra") for name in CONFLICTING_COLUMN_NAMES})


EDGE_CASE_ROWS = [
    (900, None),
    (901, ""),
    (902, " \t\r\n\n\v\f "),
    (903, "one"),
    (904, "É é İstanbul ΟΔΟΣ \U0001f600 \x00 漢字 next\x85line é"),
    (905, prose(905, 30)),
    (905, prose(905, 30)),
    (905, prose(906, 45)),
    (None, prose(907, 25)),
    (None, None),
    (-(2**63), prose(908, 21)),
    (909, "x" * 70_000),
    (910, prose(910, 40_000)),
]
