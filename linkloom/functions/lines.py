"""Parsers for the two line formats: string link pairs and integer edge lists."""

from pyspark.sql import Column
from pyspark.sql.functions import lit, nullif, regexp_extract, struct

# In Java regexes \s matches only ASCII whitespace, so a non-breaking space is not a delimiter.
FIRST_FIELD_PATTERN = r"^(\S*+)\s++\S"
SECOND_FIELD_PATTERN = r"^\S*+\s++(\S++)"
INTEGER_PAIR_PATTERN = r"^([+-]?[0-9]++)\s++([+-]?[0-9]++)(?!\S)"
COMMENT_PREFIX = "#"


def _regexp_extract_or_null(line: Column, pattern: str, group: int) -> Column:
    return nullif(regexp_extract(line, pattern, group), lit(""))


def parse_link_line(line: Column) -> Column:
    """Parse the first two fields into ``struct<src, dst>``; ``dst`` is null if there are fewer.

    Leading whitespace produces an empty ``src``, and ``#`` does not start a comment.
    """
    src = regexp_extract(line, FIRST_FIELD_PATTERN, 1)
    dst = _regexp_extract_or_null(line, SECOND_FIELD_PATTERN, 1)
    return struct(src.alias("src"), dst.alias("dst"))


def parse_edge_line(line: Column) -> Column:
    """Parse the two leading integers into ``struct<src, dst>``.

    Both fields are null if the line does not start with two integers. A value that overflows
    64 bits is also null.
    """
    src, dst = (
        _regexp_extract_or_null(line, INTEGER_PAIR_PATTERN, group).try_cast("long")
        for group in (1, 2)
    )
    return struct(src.alias("src"), dst.alias("dst"))


def is_blank_or_comment(line: Column) -> Column:
    """Return whether an edge-list line is empty or a comment, and so can be silently skipped."""
    return (line == "") | line.startswith(COMMENT_PREFIX)
