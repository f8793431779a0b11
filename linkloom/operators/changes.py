"""Change feeds of edge additions and removals.

Feeds have the schema ``(change_id, src, dst, change_kind, changed_at, ...)``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, struct

from linkloom.operators.edges import deduplicate_edges

ADD, REMOVE = "add", "remove"
CHANGE_ORDER_COLUMNS = ("changed_at", "change_id")


def is_valid_change() -> Column:
    """Return whether a change has both endpoints, a timestamp and a known kind. Never null."""
    has_required_fields = expr(
        "src IS NOT NULL AND dst IS NOT NULL AND changed_at IS NOT NULL"
    )
    return has_required_fields & coalesce(
        col("change_kind").isin(ADD, REMOVE), lit(False)
    )


def to_edge_states(changes: DataFrame) -> DataFrame:
    """Convert valid changes to ``(src, dst, is_present, changed_at, change_id, n_changes)`` states."""
    is_present = (col("change_kind") == ADD).alias("is_present")
    valid_changes = changes.filter(is_valid_change())
    return valid_changes.select(
        "src",
        "dst",
        is_present,
        *CHANGE_ORDER_COLUMNS,
        lit(1).cast("long").alias("n_changes")
    )


def latest_edge_states(states: DataFrame) -> DataFrame:
    """Return each edge's latest state by ``changed_at``, then ``change_id``, summing ``n_changes``.

    The merge is associative and commutative, so the result does not depend on order or batching.
    """
    latest_state = F.max(struct(*CHANGE_ORDER_COLUMNS, "is_present"))
    merged_states = deduplicate_edges(
        states, latest=latest_state, n_changes=F.sum("n_changes")
    )
    return merged_states.select(
        "src",
        "dst",
        "latest.is_present",
        "latest.change_id",
        "latest.changed_at",
        "n_changes",
    )
