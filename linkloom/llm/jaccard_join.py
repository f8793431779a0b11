"""Self-join documents on the Jaccard similarity of their word shingles.

1. Compute a MinHash signature for every text and deduplicate texts with identical shingle sets.
2. Group sets that agree on a whole signature band into an LSH bucket.
3. Merge buckets with common members into cells, so a text is shuffled about once rather than once
   per band. Split each large cell into a triangular grid of bounded-size tiles.
4. Within a tile, consider each candidate pair only at its first matching band, prune it with the
   posterior test of :class:`SimilarityConfig`, and verify the rest on their full shingle sets.
5. Emit link counts and a spanning forest per tile instead of pairs. The connected components of
   the forest are the clusters.

A very large group of near-duplicates usually consists of variations on one template. The sets in a
large cell that are close enough to its common core are provably all linked. They form a *clique*,
whose members are counted without being compared with each other.
"""

import uuid
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    first,
    greatest,
    least,
    lit,
    min_by,
    struct,
    substring,
    xxhash64,
)

from linkloom.functions.numbers import seeded_uniform
from linkloom.llm.batches import with_arrow_columns, ddl_to_arrow_schema, to_utf8_bytes
from linkloom.llm.documents import document_key, filter_by_key, text_or_empty
from linkloom.llm.minhash import (
    HASH_TYPE,
    N_HASHES,
    SimilarityConfig,
    compute_signatures,
)
from linkloom.operators.components import connected_components
from linkloom.operators.graph import Graph
from linkloom.plans.ordering import top_k_per_group
from linkloom.plans.scratch import discard, stage, stage_with_count
from linkloom.plans.skew import lookup

SIGNED = "id long, n_bytes long, signature binary"
LINKED = "id long, root long, n_linked long"
# Approximate limits for each side of a tile, in sets and text bytes, whichever is reached first.
TILE_SETS, TILE_BYTES = 1_024, 4 << 20
FEWEST_TILE_SETS = 128
ROWS_PER_STEP = 64
# Cells with more than CROWDED_SETS sets estimate their core from a sample of up to CORE_WITNESSES.
# The choice of core does not affect which links are found.
CROWDED_SETS, CORE_WITNESSES = 128, 15
NO_CLIQUE = 0


def cluster_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    tile_sets: int = TILE_SETS,
) -> DataFrame:
    """Cluster near-duplicates and return ``(doc_id, class_id, n_links, class_size)`` for every row.

    ``n_links`` counts the other rows that meet the similarity threshold, including exact
    duplicates. A cluster is a connected component of those links, and ``class_id`` is its minimum
    ``doc_id``.

    Null texts and texts without words count as duplicates of each other, as do repeated rows. A row
    with a null id is linked like any other; a cluster of only such rows has a null ``class_id``.
    Other columns are ignored, and an empty input produces no rows.
    """
    members = _assign_clusters(docs, similarity, tile_sets)
    class_id = col("first.doc_id").alias("class_id")
    return members.select("document.doc_id", class_id, "n_links", "class_size")


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the minimum id, unchanged, per :func:`cluster_near_duplicates` cluster."""
    duplicate_keys = stage(
        _assign_clusters(docs, similarity, TILE_SETS)
        .filter("class_size > 1")
        .groupBy("document", expr("document = first AS stays"))
        .count()
        .filter("NOT stays OR count > 1")
    )
    # The anti join also removes representatives that are repeated, so add one copy of each back.
    key_col = f"key_{uuid.uuid4().hex}"
    repeated = filter_by_key(
        docs, duplicate_keys.filter("stays"), keep=True
    ).withColumn(key_col, document_key())
    return filter_by_key(docs, duplicate_keys, keep=False).union(
        repeated.dropDuplicates([key_col]).drop(key_col)
    )


def _min_document_key(column: str) -> Column:
    """Aggregate to the minimum document key, ordering null ids last."""
    key = col(column)
    return min_by(key, struct(key["doc_id"].isNull(), key)).alias("first")


def _assign_clusters(
    docs: DataFrame, similarity: SimilarityConfig, tile_sets: int
) -> DataFrame:
    """Return ``(document, first, n_links, class_size)`` for every row.

    ``first`` is the document key of the cluster's representative.
    """
    texts = docs.select("doc_id", text_or_empty())
    keyed_texts = texts.select(document_key(), "text")
    signatures = stage(
        with_arrow_columns(
            keyed_texts,
            partial(_compute_signature_columns, similarity),
            SIGNED,
            drop=["text"],
        )
    )
    shingle_sets = stage(
        signatures.groupBy("id").agg(
            _min_document_key("document"),
            count("*").alias("n_copies"),
            F.max("n_bytes").alias("n_bytes"),
            first("signature").alias("signature"),
        )
    )
    assignments = stage(
        _assign_lsh_cells(shingle_sets, similarity)
        .join(shingle_sets, "id")
        .withColumnRenamed("first", "document")
    )
    candidate_texts = filter_by_key(texts, assignments, keep=True).select(
        document_key(), "text"
    )
    links = _find_similar_links(
        assignments.join(candidate_texts.distinct(), "document"), similarity, tile_sets
    )
    discard(assignments)

    link_counts = links.groupBy("id").agg(F.sum("n_linked").alias("n_linked"))
    forest = Graph(
        link_counts.select("id"), links.select("id", "root").toDF("src", "dst")
    )
    clustered_sets = stage(
        shingle_sets.drop("signature")
        .join(connected_components(forest).join(link_counts, "id"), "id", "left")
        .withColumn("component", coalesce("component", "id"))
        .withColumn("n_links", expr("n_copies - 1 + coalesce(n_linked, 0)"))
    )
    discard(shingle_sets, links)
    cluster_size = F.sum("n_copies").alias("class_size")
    clusters = clustered_sets.groupBy("component").agg(
        _min_document_key("first"), cluster_size
    )
    cluster_by_set = lookup(
        clustered_sets.select("id", "component", "n_links"), clusters, "component"
    )
    return lookup(signatures.select("document", "id"), cluster_by_set, "id").drop(
        "id", "component"
    )


def _compute_signature_columns(similarity: SimilarityConfig, texts: pa.Array) -> tuple:
    """Compute the ``SIGNED`` columns. A set's ``id`` is the sum of its shingle hashes."""
    text_bytes = to_utf8_bytes(texts)
    hashes, offsets = similarity.shingle_sets(text_bytes)
    ids = np.add.reduceat(hashes, offsets[:-1]).view(np.int64)
    return (
        ids,
        list(map(len, text_bytes)),
        [row.tobytes() for row in compute_signatures(hashes, offsets)],
    )


def _assign_lsh_cells(
    shingle_sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return ``(id, cell, bands)``: the cells containing a set's shared buckets, and their bands.

    A bucket's cell is the minimum id within two hops of it. Any choice would find the same links.
    """
    band_bytes = similarity.band_width * HASH_TYPE.itemsize
    bucket = xxhash64(
        "band", substring("signature", col("band") * band_bytes + 1, lit(band_bytes))
    )
    band_buckets = shingle_sets.withColumn(
        "band", explode(lit(list(range(similarity.n_bands))))
    ).select("id", "band", bucket.alias("bucket"))
    shared_buckets = (
        band_buckets.groupBy("bucket")
        .agg(F.min("id").alias("leader"), count("*").alias("n_sets"))
        .filter("n_sets > 1")
    )
    shared_buckets = stage(shared_buckets.drop("n_sets"))
    min_leader = F.min("leader").over(Window.partitionBy("id"))
    members = stage(
        lookup(band_buckets, shared_buckets, "bucket").withColumn("leader", min_leader)
    )
    discard(shared_buckets)
    cells = members.groupBy("bucket").agg(F.min("leader").alias("cell"))
    assignments = lookup(members.drop("leader"), cells, "bucket")
    return assignments.groupBy("id", "cell").agg(collect_list("band").alias("bands"))


def _find_similar_links(
    assignments: DataFrame, similarity: SimilarityConfig, tile_sets: int
) -> DataFrame:
    """Stage the ``LINKED`` rows from cliques and tiles, given cell assignments with their texts."""
    assignments, n_assignments = stage_with_count(assignments)
    # Limit the tile size so that one tile does not dominate a task, even for a small corpus.
    rows_per_partition = n_assignments // int(
        assignments.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    tile_sets = min(tile_sets, max(FEWEST_TILE_SETS, rows_per_partition))

    cliques = stage(_find_cliques(assignments, similarity))
    clique_sizes = cliques.groupBy("clique").agg(
        F.min("id").alias("root"), F.sum("n_copies").alias("n")
    )
    clique_links = lookup(cliques, clique_sizes, "clique").selectExpr(
        "id", "root", "n - n_copies"
    )
    with_cliques = assignments.join(
        cliques.select("id", "clique"), "id", "left"
    ).fillna(NO_CLIQUE, "clique")
    by_tile = _assign_tiles(with_cliques, tile_sets).groupBy("cell", "low", "high")
    schema = ddl_to_arrow_schema(LINKED)
    tile_links = by_tile.applyInArrow(
        lambda tile: _find_links_in_tile(similarity, schema, tile), LINKED
    )
    links = stage(tile_links.union(clique_links))
    discard(assignments, cliques)
    return links


def _find_cliques(assignments: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return ``(id, n_copies, clique)`` for the sets that are close to the core of a large cell.

    If a set qualifies for several cells, ``clique`` is the largest of them.
    """

    def compute_core(sample: pa.Table) -> pa.Table:
        core = similarity.core_of(to_utf8_bytes(sample["text"]))
        return pa.table({"cell": sample["cell"][:1], "core": [core]})

    def is_near_core(texts: pa.Array, cores: pa.Array) -> tuple:
        return (similarity.hugs(to_utf8_bytes(texts), cores.to_pylist()),)

    large_cells = stage(
        assignments.groupBy("cell").count().filter(col("count") > CROWDED_SETS)
    )
    members = lookup(
        assignments.select("cell", "id", "n_copies", "text"), large_cells, "cell"
    )
    # Sample at a rate inversely proportional to the cell size, so only a few dozen texts per cell
    # are shuffled no matter how many tasks the cell spans.
    sampled = members.filter(
        seeded_uniform(0, "id") * col("count") < 3 * CORE_WITNESSES
    )
    samples_by_cell = top_k_per_group(sampled, "cell", ["id"], CORE_WITNESSES).groupBy(
        "cell"
    )
    cores = stage(samples_by_cell.applyInArrow(compute_core, "cell long, core binary"))
    with_cores = lookup(members, cores, "cell", like=assignments)
    return (
        with_arrow_columns(
            with_cores,
            is_near_core,
            "hugs boolean",
            ["text", "core"],
            drop=["text", "core"],
        )
        .filter("hugs")
        .groupBy("id", "n_copies")
        .agg(F.max(struct("count", "cell"))["cell"].alias("clique"))
    )


def _assign_tiles(assignments: DataFrame, tile_sets: int) -> DataFrame:
    """Replicate each cell assignment to every tile ``(cell, low, high)`` involving its ``side``.

    Each clique gets dedicated sides, which are never paired with each other.
    """
    side_fraction = greatest(
        lit(1 / tile_sets), least(col("n_bytes") / TILE_BYTES, lit(0.25))
    )
    by_cell = Window.partitionBy("cell")
    sides = stage(
        assignments.groupBy("cell", "clique")
        .agg(ceil(F.sum(side_fraction)).alias("n_own"))
        .withColumn("stop", F.sum("n_own").over(by_cell.orderBy("clique")))
        .withColumn("n_sides", F.sum("n_own").over(by_cell))
        .withColumn("n_met", expr(f"n_sides - IF(clique = {NO_CLIQUE}, 0, n_own)"))
        .filter("n_met > 0")
    )
    other_side = expr("(stop + step) % n_sides")
    return (
        lookup(assignments, sides, ["cell", "clique"])
        .withColumn("side", expr("stop - 1 - pmod(xxhash64(id), n_own)"))
        .withColumn("step", explode(expr("sequence(0L, n_met - 1)")))
        .withColumns(
            {"low": least("side", other_side), "high": greatest("side", other_side)}
        )
        .select(
            "cell",
            "low",
            "high",
            "side",
            "id",
            "n_copies",
            "bands",
            "signature",
            "text",
        )
    )


def _find_links_in_tile(
    similarity: SimilarityConfig, schema: pa.Schema, tile: pa.Table
) -> pa.Table:
    """Return each linked set's component ``root`` and linked document count within the tile."""
    pairs = similarity.verify(
        to_utf8_bytes(tile["text"]), _plausible_pairs(similarity, tile)
    )
    ids = tile["id"].to_numpy()
    n_copies = tile["n_copies"].to_numpy()
    n_linked = np.zeros(len(tile), np.int64)
    np.add.at(n_linked, pairs.ravel(), n_copies[pairs[:, ::-1].ravel()])
    roots = np.arange(len(tile))
    while len(pairs):
        np.minimum.at(roots, pairs.max(axis=1), pairs.min(axis=1))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        pairs = roots[pairs]
        pairs = pairs[pairs[:, 0] != pairs[:, 1]]
    return pa.table([ids, ids[roots], n_linked], schema=schema).filter(n_linked > 0)


def _plausible_pairs(similarity: SimilarityConfig, tile: pa.Table) -> np.ndarray:
    """Return the row pairs that survive pruning and whose first matching band is in this cell."""
    signatures = np.frombuffer(b"".join(tile["signature"].to_pylist()), HASH_TYPE)
    signatures = signatures.reshape(-1, N_HASHES)
    band_keys = similarity.band_keys(signatures)
    bands = tile["bands"].combine_chunks()
    band_in_cell = np.zeros(band_keys.shape, bool)
    band_in_cell[
        pc.list_parent_indices(bands).to_numpy(), bands.flatten().to_numpy()
    ] = True
    sides = tile["side"].to_numpy()
    low = tile["low"][0].as_py()
    high = tile["high"][0].as_py()
    low_rows = np.flatnonzero(sides == low)
    high_rows = np.flatnonzero(sides == high)
    pair_batches = [np.zeros((0, 2), np.int64)]
    for start in range(0, len(low_rows), ROWS_PER_STEP):
        rows = low_rows[start : start + ROWS_PER_STEP, None]
        band_matches = band_keys[rows] == band_keys[high_rows]
        is_candidate = (
            band_matches.any(axis=2) & band_in_cell[rows, band_matches.argmax(axis=2)]
        )
        left, right = np.nonzero(
            is_candidate & (rows < high_rows) if low == high else is_candidate
        )
        pair_batches.append(
            similarity.prune(
                signatures, np.column_stack([rows[left, 0], high_rows[right]])
            )
        )
    return np.concatenate(pair_batches)
