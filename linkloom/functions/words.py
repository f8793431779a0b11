"""Document id extraction and word tokenization."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    lit,
    nullif,
    regexp_extract,
    rtrim,
    size,
    split,
    when,
)

WORD_FILE_PATTERN = r"words_(-?[0-9]+)\.txt\z"
ONLY_NEWLINES_PATTERN = r"^\n++\z"
WHITESPACE_PATTERN = r"[ \t\r\n]+"


def document_id(path: Column) -> Column:
    """Extract the id from a path ending in ``words_<id>.txt``; null if absent or over 64 bits."""
    return nullif(regexp_extract(path, WORD_FILE_PATTERN, 1), lit("")).try_cast("long")


def split_words(text: Column) -> Column:
    """Split a word file into one untrimmed word per line, dropping trailing empty lines.

    Empty text yields one empty word. Text that is null or only newlines yields an empty array.
    """
    lines = split(rtrim(text, lit("\n")), "\n")
    return when(~text.rlike(ONLY_NEWLINES_PATTERN), lines).otherwise(array())


def prose_words(text: Column) -> Column:
    """Tokenize free text on spaces, tabs and line breaks, dropping empty tokens."""
    return array_remove(split(coalesce(text, lit("")), WHITESPACE_PATTERN), "")


def word_count(words: Column) -> Column:
    """Return the number of words in an array, including duplicates."""
    return size(words).cast("long")
