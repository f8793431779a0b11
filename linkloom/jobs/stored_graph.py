"""Persistent vertex and edge tables that are updated by merging batches of changes.

Each row records the change that last wrote it, so merges are idempotent: replaying a batch, or
applying an older change after a newer one, has no effect.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, struct, when

from linkloom.operators.changes import (
    CHANGE_ORDER_COLUMNS,
    to_edge_states,
    is_valid_change,
    latest_edge_states,
)
from linkloom.operators.edges import deduplicate_edges
from linkloom.operators.graph import Graph, join_vertices, map_vertices
from linkloom.plans.ordering import latest_per_key
from linkloom.plans.scratch import stage
from linkloom.plans.skew import lookup
from linkloom.sources import schemas
from linkloom.sources.folders import child
from linkloom.sources.intake import QUARANTINE_DIR
from linkloom.sources.versioned import VersionedTable

UPDATE_ORDER_COLUMNS = ("updated_at", "update_id")


class VertexStore:
    """Per-account word counts stored in ``base_dir``, with a quarantine for invalid updates."""

    def __init__(self, spark: SparkSession, base_dir: str):
        schema = "id long, n_words long, updated_at timestamp, update_id long"
        quarantine_schema = f"{schemas.ACCOUNT_UPDATES_SCHEMA}, reason string"
        self.table = VersionedTable(spark, child(base_dir, "vertices"), schema, ["id"])
        self.quarantine = VersionedTable(
            spark, child(base_dir, QUARANTINE_DIR), quarantine_schema, ["update_id"]
        )

    def load(self, vertices: DataFrame) -> None:
        """Write ``vertices(id, n_words)`` as the initial version, unless one already exists."""
        self.table.publish(
            vertices.withColumns(dict.fromkeys(UPDATE_ORDER_COLUMNS, lit(None))), 0
        )

    def apply(self, updates: DataFrame) -> None:
        """Merge the latest complete update for each existing account. No vertices are inserted."""
        known_accounts = self.table.read().select(col("id").alias("account_id"), "id")
        is_incomplete = expr(
            "account_id IS NULL OR n_words IS NULL OR updated_at IS NULL"
        )
        reason = when(is_incomplete, "incomplete").when(
            col("id").isNull(), "unknown account"
        )
        validated = stage(
            lookup(updates, known_accounts, "account_id", "left").withColumn(
                "reason", reason
            )
        )
        self.quarantine.merge(validated.filter("reason IS NOT NULL").distinct())
        latest_updates = latest_per_key(
            validated.filter("reason IS NULL"), "id", UPDATE_ORDER_COLUMNS
        )
        self.table.merge(self.table.newer(latest_updates, UPDATE_ORDER_COLUMNS))

    def overlay(self, graph: Graph) -> Graph:
        """Return ``graph`` with the stored ``n_words`` and ``update_id`` on its updated vertices."""
        updated = self.table.read().filter("update_id IS NOT NULL")
        return join_vertices(
            map_vertices(graph, update_id=lit(None).cast("long")),
            updated.select("id", struct("n_words", "update_id").alias("stored")),
            n_words=col("stored.n_words"),
            update_id=col("stored.update_id"),
        )


class EdgeStore:
    """Distinct edges stored in ``base_dir``, with a quarantine for invalid changes.

    A deleted edge is kept as a tombstone so that an older, late-arriving ``add`` cannot restore it.
    """

    def __init__(self, spark: SparkSession, base_dir: str):
        schema = "src long, dst long, is_present boolean, changed_at timestamp, change_id long"
        self.table = VersionedTable(
            spark, child(base_dir, "edges"), schema, ["src", "dst"]
        )
        self.quarantine = VersionedTable(
            spark,
            child(base_dir, QUARANTINE_DIR),
            schemas.EDGE_CHANGES_SCHEMA,
            ["change_id"],
        )

    def load(self, edges: DataFrame) -> None:
        """Write the deduplicated ``edges`` as the initial version, unless one already exists."""
        initial_state = {
            "is_present": lit(True),
            **dict.fromkeys(CHANGE_ORDER_COLUMNS, lit(None)),
        }
        self.table.publish(deduplicate_edges(edges).withColumns(initial_state), 0)

    def apply(self, changes: DataFrame) -> DataFrame:
        """Merge a change feed and return the active edges as ``(src, dst, is_new, change_id)``."""
        version = self.table.next_version()
        self.quarantine.merge(changes.filter(~is_valid_change()).distinct())
        self.table.merge(
            self.table.newer(
                latest_edge_states(to_edge_states(changes)), CHANGE_ORDER_COLUMNS
            ),
            version,
        )
        previous_edges = self.present(before=version).select(
            "src", "dst", lit(False).alias("is_new")
        )
        edges = self.present(before=version + 1).join(
            previous_edges, ["src", "dst"], "left"
        )
        return edges.fillna(True, "is_new").select("src", "dst", "is_new", "change_id")

    def present(self, before: int | None = None) -> DataFrame:
        """Return the active edges in the latest version, or the latest one prior to ``before``."""
        return self.table.read(before).filter("is_present").drop("is_present")
