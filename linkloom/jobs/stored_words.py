"""Incremental maintenance of a word file corpus and its derived tables under upserts and deletes.

A change record is ``(path, text, changed_at, change_id)``, where null text deletes the file. Only
the documents affected by a batch are compared with the corpus again: files are looked up by id,
postings by word and edges by source. Each table commits one version per batch, computed from the
state before that version, so an interrupted batch can safely be retried.
"""

from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, expr, greatest, least, lit, when

from linkloom.functions.numbers import truncated_mean
from linkloom.operators.changes import CHANGE_ORDER_COLUMNS
from linkloom.operators.edges import symmetrize_edges
from linkloom.operators.folded import FoldedGraph
from linkloom.operators.graph import ENDPOINT_COLUMNS, Graph
from linkloom.operators.words import (
    document_sizes,
    file_postings,
    shared_word_edges,
    word_graph,
    word_pairs,
    word_postings,
)
from linkloom.plans.concurrent import meanwhile
from linkloom.plans.ordering import latest_per_key
from linkloom.plans.scratch import stage, stage_with_count, stage_with_metrics
from linkloom.plans.sizing import HOT_KEY_ROWS
from linkloom.plans.skew import pairs_within_key
from linkloom.sources.folders import child
from linkloom.sources.intake import QUARANTINE_DIR
from linkloom.sources.versioned import VersionedTable
from linkloom.sources.word_files import parse_word_files

FILES_SCHEMA = "path string, id long, words array<string>, changed_at timestamp, change_id long, version long"
POSTINGS_SCHEMA = "word string, id long"
VERTICES_SCHEMA = "id long, n_words long"
EDGES_SCHEMA = "src long, dst long, shared_words array<string>"
TOTALS_SCHEMA = "id long, n_words long, n_neighbors long, total_words long"
AVERAGES_SCHEMA = "id long, avg_words double"


@dataclass(frozen=True)
class CorpusChange:
    """The active files of the affected documents, ``before`` and ``after`` a batch.

    ``gone`` holds the ids whose last file was deleted, and is None for an insert-only batch.
    """

    before: DataFrame
    after: DataFrame
    n_files_before: int = 0
    gone: DataFrame | None = None


class CorpusStore:
    """Stores each file's latest state. Deletes leave tombstones so stale writes cannot undo them."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.files = VersionedTable(
            spark, child(base_dir, "files"), FILES_SCHEMA, ["path"], ["id"]
        )
        self.postings = VersionedTable(
            spark,
            child(base_dir, "postings"),
            POSTINGS_SCHEMA,
            ["word", "id"],
            ["word"],
        )
        self.quarantine = VersionedTable(
            spark, child(base_dir, QUARANTINE_DIR), "path string, text string", ["path"]
        )

    def _store(self, changes: DataFrame, version: int) -> None:
        words = when(col("text").isNotNull(), col("words"))
        files = parse_word_files(changes).withColumns(
            {"words": words, "version": lit(version)}
        )
        invalid_files = files.filter("id IS NULL")
        valid_files = files.filter("id IS NOT NULL")
        with meanwhile(
            changes.sparkSession, lambda: self.quarantine.merge(invalid_files, version)
        ):
            self.files.merge(
                self.files.newer(valid_files, CHANGE_ORDER_COLUMNS, before=version),
                version,
            )

    def live(self, ids: DataFrame, version: int) -> DataFrame:
        """Return the active files of the given documents as of ``version``."""
        return _filter_active_files(self.files.matching(ids, before=version + 1))

    def holders(
        self, words: DataFrame, version: int, crowded: bool = True
    ) -> DataFrame:
        """Return the postings of the given distinct ``words`` as of ``version``."""
        return self.postings.matching(words, version + 1, crowded)

    def load(self, files: DataFrame) -> DataFrame:
        """Load ``files(path, text)`` as version 0, which any change overrides."""
        initial_files = files.selectExpr(
            "*", "timestamp(NULL) changed_at", "bigint(NULL) change_id"
        )
        self._store(initial_files, 0)
        return self._index_all(0)

    def _index_all(self, version: int) -> DataFrame:
        """Publish the postings of all active files as of ``version`` and return those files."""
        files = self.files.read(before=version + 1).filter("words IS NOT NULL")
        self.postings.publish(
            word_postings(files), version, self.files.bytes_of(version)
        )
        return files.select("id", "words")

    def apply(self, changes: DataFrame, version: int) -> CorpusChange:
        """Upsert the latest change for each path if it is newer than the stored record."""
        self._store(latest_per_key(changes, "path", CHANGE_ORDER_COLUMNS), version)
        return self.index(version)

    def index(self, version: int) -> CorpusChange:
        """Sync the postings with a committed version of the files and return what changed."""
        previous_version = self.files.latest_version(before=version)
        if previous_version is None:
            files = self._index_all(version)
            return CorpusChange(files.limit(0), files)
        if self.postings.latest_version() is None:
            self._index_all(previous_version)
        changed_files = self.files.written_by(version).filter(col("version") == version)
        affected_ids = stage(changed_files.select("id").distinct())
        before, n_before = stage_with_count(self.live(affected_ids, version - 1))
        after = _filter_active_files(changed_files)
        if n_before:
            after = after.unionByName(before.join(changed_files, "path", "left_anti"))
        is_unchanged = col("version") < version
        after, metrics = stage_with_metrics(
            after.drop("path"), n_kept=count_if(is_unchanged)
        )
        before, after = (files.select("id", "words") for files in (before, after))
        postings = word_postings(after)
        size_bytes = self.files.bytes_of(version)
        if metrics["n_kept"] == n_before:
            # No file was replaced or deleted, so all stored postings are still valid.
            if n_before:
                postings = postings.join(
                    file_postings(before), ["id", "word"], "left_anti"
                )
            self.postings.append(postings, version, size_bytes)
            return CorpusChange(before, after, n_before)
        updated_docs = stage(after.join(before.select("id"), "id", "left_semi"))
        stale_postings = file_postings(before).join(
            file_postings(updated_docs), ["word", "id"], "left_anti"
        )
        self.postings.merge(postings, version, stale_postings.distinct(), size_bytes)
        deleted_ids = (
            before.select("id").distinct().join(updated_docs, "id", "left_anti")
        )
        return CorpusChange(before, after, n_before, deleted_ids)


class WordGraphStore:
    """Incrementally maintains a corpus's shared-word graph, which always matches a full rebuild."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.corpus = CorpusStore(spark, base_dir)
        self.vertices = VersionedTable(
            spark, child(base_dir, "vertices"), VERTICES_SCHEMA, ["id"]
        )
        self.edges = VersionedTable(
            spark, child(base_dir, "edges"), EDGES_SCHEMA, ENDPOINT_COLUMNS, ["src"]
        )

    def graph(self) -> Graph:
        """Return the current graph."""
        return Graph(self.vertices.read(), self.edges.read())

    def load(self, files: DataFrame) -> None:
        """Build the initial version from ``files(path, text)`` if it does not already exist."""
        graph = word_graph(self.corpus.load(files))
        with meanwhile(
            files.sparkSession, lambda: self.vertices.publish(graph.vertices, 0)
        ):
            self.edges.publish(graph.edges, 0, self.corpus.files.bytes_of(0))

    def apply(self, changes: DataFrame, version: int | None = None) -> DataFrame:
        """Apply a batch and return the changed pairs ``(src < dst, old_words, new_words)``."""
        if version is None:
            version = self.corpus.files.next_version()
            if version > min(self.vertices.next_version(), self.edges.next_version()):
                # The previous run committed its files but stopped before updating the graph.
                self._follow(self.corpus.index(version - 1), version - 1)
        return self._follow(self.corpus.apply(changes, version), version)

    def _follow(self, change: CorpusChange, version: int) -> DataFrame:
        merge_vertices = partial(
            self.vertices.merge, document_sizes(change.after), version, change.gone
        )
        with meanwhile(change.after.sparkSession, merge_vertices):
            return self._relink(change, version)

    def _relink(self, change: CorpusChange, version: int) -> DataFrame:
        sorted_endpoints = {
            "src": least(*ENDPOINT_COLUMNS),
            "dst": greatest(*ENDPOINT_COLUMNS),
        }
        batch_postings = file_postings(change.after)
        existing_ids = change.before.select("id")
        pairs = pairs_within_key(batch_postings, "word", "id")
        if self.corpus.postings.latest_version(before=version) is not None:
            # A word in k documents has k^2 stored edges, so skew from its k postings is negligible.
            stored_postings = self.corpus.holders(
                _distinct_words(change.after), version - 1, crowded=False
            )
            unchanged_postings = stage(
                stored_postings.join(existing_ids, "id", "left_anti")
            )
            pairs = pairs.unionByName(
                word_pairs(batch_postings, unchanged_postings).withColumns(
                    sorted_endpoints
                )
            )
        new_edges = shared_word_edges(pairs).withColumnRenamed(
            "shared_words", "new_words"
        )
        if change.n_files_before:
            stored_edges = self.edges.matching(
                stage(existing_ids.distinct()).toDF("src"), before=version
            )
            old_edges = stored_edges.withColumnRenamed(
                "shared_words", "old_words"
            ).withColumns(sorted_endpoints)
            comparison = old_edges.distinct().join(
                new_edges, list(ENDPOINT_COLUMNS), "full"
            )
        else:
            comparison = new_edges.selectExpr(
                *ENDPOINT_COLUMNS, "CAST(NULL AS array<string>) old_words", "new_words"
            )
        changed_pairs, metrics = stage_with_metrics(
            comparison.filter("NOT old_words <=> new_words"),
            n_outdated=count("old_words"),
            n_unlinked=count_if(col("new_words").isNull()),
        )
        edges = symmetrize_edges(
            changed_pairs.withColumnRenamed("new_words", "shared_words")
        )
        has_shared_words = col("shared_words").isNotNull()
        size_bytes = self.corpus.files.bytes_of(version)
        if metrics["n_outdated"]:
            deleted_edges = (
                edges.filter(~has_shared_words) if metrics["n_unlinked"] else None
            )
            self.edges.merge(
                edges.filter(has_shared_words), version, deleted_edges, size_bytes
            )
        else:
            self.edges.append(edges, version, size_bytes)
        return changed_pairs


class NeighborAverageStore:
    """Incrementally maintains the truncated mean word count of each document's neighbours.

    The underlying sums are stored too. A batch subtracts each changed document's old contribution
    from its neighbours' sums and adds the new one, so their other words are never read.
    """

    def __init__(self, spark: SparkSession, base_dir: str):
        self.corpus = CorpusStore(spark, base_dir)
        self.totals = VersionedTable(
            spark, child(base_dir, "totals"), TOTALS_SCHEMA, ["id"]
        )
        self.averages = VersionedTable(
            spark, child(base_dir, "averages"), AVERAGES_SCHEMA, ["id"]
        )

    def load(self, files: DataFrame) -> None:
        """Build the initial version from ``files(path, text)`` if it does not already exist."""
        self._total_all(self.corpus.load(files), 0)
        self.averages.publish(_compute_averages(self.totals.read(before=1)), 0)

    def _total_all(self, files: DataFrame, version: int) -> None:
        graph = FoldedGraph.from_files(files)
        contributions = graph.documents.selectExpr(
            "id", "1 AS n_neighbors", "n_words AS total_words"
        )
        totals = graph.documents.join(graph.neighbor_sums(contributions), "id", "left")
        self.totals.publish(totals.fillna(0), version)

    def apply(self, changes: DataFrame, version: int) -> None:
        """Recompute the changed documents and update all their old and new neighbours."""
        change = self.corpus.apply(changes, version)
        previous_version = self.corpus.files.latest_version(before=version)
        if (
            previous_version is not None
            and self.totals.next_version() <= previous_version
        ):
            self._total_all(
                self.corpus.files.read(version).filter("words IS NOT NULL"),
                previous_version,
            )
        new_totals = stage(self._changed_totals(change, version))
        isolated_ids = new_totals.filter("n_neighbors = 0").select("id")
        deleted_ids = (
            isolated_ids.limit(0) if change.gone is None else stage(change.gone)
        )
        with meanwhile(
            deleted_ids.sparkSession,
            partial(self.totals.merge, new_totals, version, deletes=deleted_ids),
        ):
            self.averages.merge(
                _compute_averages(new_totals),
                version,
                deletes=deleted_ids.union(isolated_ids),
            )

    def _may_have_hot_words(self, before: int) -> bool:
        """Return whether any document's neighbour count has reached the hot key threshold."""
        threshold = HOT_KEY_ROWS.of(self.totals.spark)
        return (
            self.totals.history(before).filter(col("n_neighbors") >= threshold).count()
            > 0
        )

    def _changed_totals(self, change: CorpusChange, version: int) -> DataFrame:
        """Compute new totals for the changed documents and any that share their old or new words.

        Each vertex is a document with a ``sign``: -1 for its old state, 1 for its new state and 0
        if it is unchanged. Only two kinds of pair affect a total: an unchanged document with an old
        or new state, and two new states.
        """

        def with_sign(df: DataFrame, sign: int) -> DataFrame:
            return df.withColumn(
                "id", expr(f"named_struct('document', id, 'sign', {sign})")
            )

        signed_files = stage(
            with_sign(change.before, -1).union(with_sign(change.after, 1))
        )
        # Even large files may have few enough words to broadcast; staging gives Spark the real size.
        words = stage(_distinct_words(signed_files))
        postings = self.corpus.holders(
            words, version - 1, self._may_have_hot_words(version)
        )
        postings = stage(postings.join(change.before.select("id"), "id", "left_anti"))
        stored_totals = self.totals.matching(
            postings.select("id").distinct(), before=version
        )
        graph = FoldedGraph.from_postings(
            with_sign(stored_totals, 0).unionByName(
                document_sizes(signed_files), allowMissingColumns=True
            ),
            with_sign(postings, 0).unionByName(file_postings(signed_files)),
        )
        graph = replace(graph, needed="src.sign + dst.sign IN (-1, 1, 2)")
        contributions = graph.documents.selectExpr(
            "id",
            "int(id.sign >= 0) AS n_present",
            "int(id.sign >= 0) * n_words AS words_present",
            "id.sign AS n_gained",
            "id.sign * n_words AS words_gained",
        )
        aggregated = graph.documents.join(
            graph.neighbor_sums(contributions), "id", "left"
        ).fillna(0)
        return aggregated.filter("id.sign >= 0").selectExpr(
            "id.document AS id",
            "n_words",
            "IF(id.sign = 1, n_present, n_neighbors + n_gained) AS n_neighbors",
            "IF(id.sign = 1, words_present, total_words + words_gained) AS total_words",
        )


def _distinct_words(files: DataFrame) -> DataFrame:
    return file_postings(files).select("word").distinct()


def _filter_active_files(files: DataFrame) -> DataFrame:
    return files.filter("words IS NOT NULL").select("path", "id", "words", "version")


def _compute_averages(totals: DataFrame) -> DataFrame:
    average = truncated_mean(col("total_words"), col("n_neighbors"))
    return totals.filter("n_neighbors > 0").select("id", average.alias("avg_words"))
