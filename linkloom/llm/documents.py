"""Column expressions and joins for document tables with the schema ``(doc_id, text, ...)``."""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    length,
    lit,
    lower,
    octet_length,
    struct,
    translate,
    when,
    xxhash64,
)

from linkloom.plans.scratch import stage_with_count

BROADCAST_KEYS = 250_000


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text").cast("string"), lit("")).alias("text")


def ascii_lower(text: Column) -> Column:
    """Lowercase A-Z and leave all other characters unchanged."""
    # For pure ASCII text, ``lower`` gives the same result and is much faster.
    translated = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return when(length(text) == octet_length(text), lower(text)).otherwise(translated)


def document_key() -> Column:
    """Build a ``document`` join key that distinguishes rows even with null or duplicate ids.

    Rows with the same id and the same text share a key.
    """
    return struct("doc_id", xxhash64(text_or_empty()).alias("digest")).alias("document")


def filter_by_key(docs: DataFrame, keys: DataFrame, keep: bool) -> DataFrame:
    """Keep the rows whose key is in ``keys.document``, or drop them if ``keep`` is false.

    The keys are counted first. Up to ``BROADCAST_KEYS`` are broadcast to avoid shuffling the texts.
    """
    staged_keys, n_keys = stage_with_count(keys.select("document"))
    if not n_keys:
        return docs.limit(0) if keep else docs
    join_keys = broadcast(staged_keys) if n_keys <= BROADCAST_KEYS else staged_keys
    return docs.join(
        join_keys,
        document_key() == join_keys["document"],
        "left_semi" if keep else "left_anti",
    )
