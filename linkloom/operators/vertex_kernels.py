"""Per-block kernels that process one block of vertices and the messages shuffled to it.

The distinct destinations of a block's edges are indexed as its *slots*. NaN represents null.
"""

import sys
from collections.abc import Callable, Iterator, Mapping, Sequence
from types import SimpleNamespace
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

from linkloom.functions.parcels import serialize_arrays, unpack

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

EVERYWHERE = -1
# A task flushes its buffered rows once they reach this size.
DEALT_BYTES = 48 << 20
# A label collision only puts two groups in the same block, so the label space can be small.
FEWEST_LABELS = 1 << 16
LABELS_PER_BLOCK = 512


class Block(SimpleNamespace):
    """Array representation of graph block ``number`` out of ``n_blocks``.

    Per vertex: sorted ``ids``, ``is_hub``, ``degrees`` in this block and the ``totals`` of each
    weight. Per edge, sorted by source: ``slots`` and ``weights``. Per peer block: ``routes``, the
    slots that the peer owns, and ``inlets``, the local vertices that the peer has edges to.
    """

    def sources(self) -> np.ndarray:
        """Return the source vertex index of each edge."""
        return np.repeat(np.arange(len(self.ids)), self.degrees)

    def at_destinations(
        self, values_by_owner: Mapping[int, np.ndarray], kind: np.dtype
    ) -> np.ndarray:
        """Return each edge's destination value, given the values each block sent for its ``inlets``."""
        values = np.zeros(self.n_slots, kind)
        for owner, route in self.routes.items():
            values[route] = values_by_owner[owner]
        return values.take(self.slots)

    def stored(self) -> pa.Table:
        """Serialize the block to a single-row table."""
        return pa.table(
            {"block": np.int32([self.number]), "parcel": [serialize_arrays(vars(self))]}
        )

    def rows(self, **columns: np.ndarray) -> pa.Table:
        """Return ``(id, *columns)`` for the block's vertices. Only block 0 emits the hubs."""
        values = {
            name: pa.array(column, from_pandas=True) for name, column in columns.items()
        }
        return pa.table({"id": self.ids, **values}).filter(
            ~self.is_hub | (self.number == 0)
        )


def wrap_block_kernel(kernel: Callable[[Block, pa.Table], pa.Table]) -> Callable:
    """Adapt ``kernel`` to take a serialized block row and the block's messages."""
    return lambda block_row, inbox: kernel(
        Block(**unpack(block_row["arrays"][0].as_py())), inbox
    )


def encode_messages(
    sender: int, payloads: Mapping[int, Any], change: int = 0
) -> pa.Table:
    """Serialize the payloads into one message row per destination block."""
    return pa.table(
        {
            "block": pa.array(list(payloads), pa.int32()),
            "sender": pa.array([sender] * len(payloads), pa.int32()),
            "change": pa.array([change] * len(payloads), pa.int32()),
            "parcel": pa.array(
                [serialize_arrays(payload) for payload in payloads.values()],
                pa.binary(),
            ),
        }
    )


def decode_messages(inbox: pa.Table) -> dict[int, Any]:
    """Return the message payloads, keyed and sorted by sender. Empty before the first step."""
    rows = inbox.drop_null().sort_by("sender").to_pylist()
    return {row["sender"]: unpack(row["parcel"]) for row in rows}


def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Serialize rows by ``block`` into ``(block, parcel)``, each payload sorted by the first column."""
    buffered, n_bytes = [], 0
    for batch in filter(len, batches):
        buffered.append(batch)
        n_bytes += batch.nbytes
        if n_bytes >= DEALT_BYTES:
            yield _serialize_by_block(buffered)
            buffered, n_bytes = [], 0
    if buffered:
        yield _serialize_by_block(buffered)


def _serialize_by_block(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    table = pa.Table.from_batches(batches).combine_chunks()
    order = pc.sort_indices(table["block"]).to_numpy()
    blocks, offsets = np.unique(table["block"].to_numpy()[order], return_index=True)
    partitions = map(table.drop_columns("block").take, np.split(order, offsets[1:]))
    payloads = [
        serialize_arrays(partition.sort_by(table.column_names[0]))
        for partition in partitions
    ]
    return pa.record_batch(
        [blocks, pa.array(payloads, pa.binary())], ["block", "parcel"]
    )


def unpack_rows(inbox: pa.Table) -> pa.Table:
    """Deserialize and concatenate the rows that :func:`deal` serialized for one block."""
    return pa.concat_tables(unpack(payload.as_py()) for payload in inbox["parcel"])


def build_routing_messages(
    inbox: pa.Table, n_blocks: int, weights: Sequence[str]
) -> pa.Table:
    """Index a block's edge endpoints and send each block its vertices that are destinations."""
    block_id = inbox["block"][0].as_py()
    edges = unpack_rows(inbox)
    src_ids, dst_ids = (
        pc.unique(edges[endpoint]).sort() for endpoint in ("src", "dst")
    )
    src_indices = _index_in(edges["src"], src_ids)
    slots = _index_in(edges["dst"], dst_ids)
    is_hub = np.zeros(len(src_ids), bool)
    dst_blocks = np.zeros(len(dst_ids), np.int32)
    is_hub[src_indices] = edges["src_home"].to_numpy() == EVERYWHERE
    dst_blocks[slots] = edges["dst_home"].to_numpy()
    edge_weights = {
        name: edges[name].cast(pa.float64(), safe=False).to_numpy() for name in weights
    }
    totals = {
        name: _sum_by_group(src_indices, values, len(src_ids))
        for name, values in edge_weights.items()
    }
    slot_order = np.argsort(dst_blocks, kind="stable").astype(np.int32)
    hub_slots, *block_slots = np.split(
        slot_order, np.searchsorted(dst_blocks[slot_order], np.arange(n_blocks))
    )
    routes = {
        block: np.concatenate([route, hub_slots])
        for block, route in enumerate(block_slots)
    }

    def select_source_totals(mask: np.ndarray) -> tuple:
        return src_ids.filter(mask), {
            name: total[mask] for name, total in totals.items()
        }

    hub_payload = {
        "hubs": select_source_totals(is_hub),
        "reached_hubs": dst_ids.take(hub_slots),
    }
    payloads = {
        n: {"reached": dst_ids.take(route), **hub_payload}
        for n, route in routes.items()
    }
    edge_order = np.argsort(src_indices, kind="stable")
    payloads[block_id] |= {
        "others": select_source_totals(~is_hub),
        "sources": (src_ids, np.bincount(src_indices)),
        "edges": {
            "slots": slots[edge_order],
            "n_slots": len(dst_ids),
            "routes": routes,
            "weights": {
                name: _compact_weights(values[edge_order])
                for name, values in edge_weights.items()
            },
        },
    }
    return encode_messages(block_id, payloads)


def assemble_block(inbox: pa.Table, n_blocks: int, weights: Sequence[str]) -> pa.Table:
    """Build a serialized :class:`Block` row from the output of :func:`build_routing_messages`."""
    block_id = inbox["block"][0].as_py()
    payloads = decode_messages(inbox)
    local_payload, partial_totals = payloads.get(block_id), [
        payload["hubs"] for payload in payloads.values()
    ]
    dst_ids = [payload["reached"] for payload in payloads.values()]
    hub_ids = [ids for ids, _ in partial_totals] + [
        payload["reached_hubs"] for payload in payloads.values()
    ]
    id_chunks = [
        *dst_ids,
        *hub_ids,
        *(local_payload["sources"][:1] if local_payload else ()),
    ]
    ids = pc.unique(pa.chunked_array(id_chunks)).sort()
    end_offsets = np.cumsum([len(chunk) for chunk in dst_ids])
    inlets = dict(
        zip(payloads, np.split(_index_in(pa.chunked_array(dst_ids), ids), end_offsets))
    )
    is_hub = np.zeros(len(ids), bool)
    degrees = np.zeros(len(ids), np.int32)
    is_hub[_index_in(pa.chunked_array(hub_ids), ids)] = True
    edges = {
        "slots": degrees[:0],
        "n_slots": 0,
        "routes": {},
        "weights": dict.fromkeys(weights, 1),
    }
    if local_payload:
        src_ids, counts = local_payload["sources"]
        degrees[_index_in(src_ids, ids)] = counts
        edges, partial_totals = local_payload["edges"], [
            *partial_totals,
            local_payload["others"],
        ]
    src_indices = _index_in(pa.chunked_array([ids for ids, _ in partial_totals]), ids)
    totals = {
        name: _sum_by_group(
            src_indices,
            np.concatenate([sums[name] for _, sums in partial_totals]),
            len(ids),
        )
        for name in weights
    }
    vertices = {"ids": ids, "is_hub": is_hub, "degrees": degrees, "totals": totals}
    return Block(
        number=block_id, n_blocks=n_blocks, inlets=inlets, **vertices, **edges
    ).stored()


def _index_in(values: pa.Array | pa.ChunkedArray, ids: pa.Array) -> np.ndarray:
    return pc.index_in(values, ids).to_numpy()


def _compact_weights(weights: np.ndarray) -> np.ndarray:
    """Reduce the weights to a scalar or downcast them to float32 when that is lossless."""
    if (weights == weights[0]).all():
        return weights[0]
    with np.errstate(over="ignore"):
        downcast = weights.astype(np.float32)
    return downcast if np.array_equal(downcast, weights, equal_nan=True) else weights


def _sum_by_group(groups: np.ndarray, values: np.ndarray, n_groups: int) -> np.ndarray:
    """Sum by group with SQL semantics: nulls are skipped, and a group with no values sums to null."""
    if (is_null := np.isnan(values)).any():
        groups = groups[~is_null]
        values = values[~is_null]
    sums = np.full(n_groups, np.nan)
    sums[groups] = 0.0
    return sums + np.bincount(groups, values, n_groups)


def rank_step(rules: Mapping[str, dict], block: Block, inbox: pa.Table) -> pa.Table:
    """Send each rule's rank contributions along the block's edges, summed per destination."""
    slot_sums = []
    for rule, ranks in zip(rules.values(), _compute_ranks(rules, block, inbox)):
        contributions = np.repeat(ranks / block.totals[rule["weight"]], block.degrees)
        slot_sums.append(
            _sum_by_group(
                block.slots,
                contributions * block.weights[rule["weight"]],
                block.n_slots,
            )
        )
    payloads = {
        n: [sums.take(route) for sums in slot_sums] for n, route in block.routes.items()
    }
    return encode_messages(block.number, payloads)


def rank_rows(rules: Mapping[str, dict], block: Block, inbox: pa.Table) -> pa.Table:
    """Return ``id`` and one rank column per rule."""
    return block.rows(**dict(zip(rules, _compute_ranks(rules, block, inbox))))


def own_rank_rows(
    rules: Mapping[str, dict], at_start: bool, block: Block, inbox: pa.Table
) -> pa.Table:
    """Like :func:`rank_rows`, but null where a vertex neither sends nor receives under a rule.

    With ``at_start``, return the initial ranks and use the messages only to identify receivers.
    """
    payloads = decode_messages(inbox)
    ranks = _compute_ranks(rules, block, inbox[:0] if at_start else inbox)
    for rule_index, rule in enumerate(rules.values()):
        is_dangling = np.isnan(block.totals[rule["weight"]])
        ranks[rule_index][
            is_dangling & np.isnan(_sum_incoming(block, payloads, rule_index))
        ] = np.nan
    return block.rows(**dict(zip(rules, ranks)))


def rank_growth(rules: Mapping[str, dict], block: Block, inbox: pa.Table) -> pa.Table:
    """Return the largest rank increase from ``moment`` 1 to 2, relative to the rank at moment 0."""
    inboxes = (inbox.filter(pc.equal(inbox["moment"], moment)) for moment in range(3))
    baseline, previous, latest = (
        np.array(_compute_ranks(rules, block, messages)) for messages in inboxes
    )
    return pa.table({"growth": [np.max((latest - previous) / baseline, initial=0.0)]})


def _compute_ranks(
    rules: Mapping[str, dict], block: Block, inbox: pa.Table
) -> list[np.ndarray]:
    """Compute ranks from the incoming messages, or return the initial ranks if there are none."""
    payloads, ranks = decode_messages(inbox), []
    for rule_index, rule in enumerate(rules.values()):
        initial_rank, base_rank, fallback_rank = _vertex_rank_params(rule, block.ids)
        if payloads:
            received = _sum_incoming(block, payloads, rule_index)
            ranks.append(
                np.where(
                    np.isnan(received),
                    fallback_rank,
                    base_rank + rule["damping"] * received,
                )
            )
        else:
            ranks.append(initial_rank)
    return ranks


def _sum_incoming(
    block: Block, payloads: Mapping[int, list], rule_index: int
) -> np.ndarray:
    dst_indices = np.concatenate([block.inlets[sender] for sender in payloads])
    contributions = np.concatenate(
        [payload[rule_index] for payload in payloads.values()]
    )
    return _sum_by_group(dst_indices, contributions, len(block.ids))


def _vertex_rank_params(rule: dict, ids: pa.Array) -> np.ndarray:
    params = np.repeat(np.array(rule["usual"], float)[:, None], len(ids), axis=1)
    for vertex, overrides in rule["exceptions"].items():
        if (index := ids.index(pa.scalar(vertex).cast(ids.type)).as_py()) >= 0:
            params[:, index] = np.array(overrides, float)
    return params


def count_vertex_values(
    vertices: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Count distinct pairs, returning sorted ``(vertices, values, counts)``. Values must fit 32 bits."""
    keys, counts = np.unique(
        vertices.astype(np.int64) << 32 | values, return_counts=True
    )
    return keys >> 32, keys & 0xFFFFFFFF, counts


def vote_step(block: Block, inbox: pa.Table) -> pa.Table:
    """Run one label propagation step and send each vertex's new label to its neighbours."""
    labels = _most_frequent_neighbor_label(block, inbox)
    return encode_messages(
        block.number, {n: labels.take(indices) for n, indices in block.inlets.items()}
    )


def voted_groups(block: Block, inbox: pa.Table) -> pa.Table:
    """Return ``(id, label, degree)`` after a final label propagation step."""
    labels = _most_frequent_neighbor_label(block, inbox).astype(np.int64)
    return block.rows(label=labels, degree=block.degrees.astype(np.int64))


def _most_frequent_neighbor_label(block: Block, inbox: pa.Table) -> np.ndarray:
    """Return each vertex's most frequent neighbour label. Hubs keep 0, which has lowest priority."""
    if payloads := decode_messages(inbox):
        neighbor_labels = block.at_destinations(payloads, np.uint32)
        vertex_indices, labels, counts = count_vertex_values(
            block.sources(), neighbor_labels
        )
        best = np.zeros(len(block.ids), np.int64)
        np.maximum.at(
            best, vertex_indices, np.where(labels > 0, counts << 32 | labels, 0)
        )
    else:
        n_labels = max(FEWEST_LABELS, LABELS_PER_BLOCK * block.n_blocks)
        best = np.random.default_rng(block.number).integers(1, n_labels, len(block.ids))
    return np.where(block.is_hub, 0, best).astype(np.uint32)


def tell_homes(block: Block, inbox: pa.Table) -> pa.Table:
    """Forward block assignments ``(id, home)`` to the blocks with edges to them. Hubs get null."""
    assignments = np.zeros(len(block.ids), np.int32)
    is_assigned = np.zeros(len(block.ids), bool)
    if inbox.num_rows:
        rows = unpack_rows(inbox)
        indices = _index_in(rows["id"], block.ids)
        assignments[indices], is_assigned[indices] = rows["home"].to_numpy(), True
    local_assignments = pa.table(
        {
            "id": block.ids,
            "home": pa.array(assignments, mask=~is_assigned | block.is_hub),
        }
    )
    payloads = {
        n: {"reached": local_assignments.take(dst_indices)}
        for n, dst_indices in block.inlets.items()
    }
    payloads.setdefault(block.number, {})["own"] = local_assignments
    return encode_messages(block.number, payloads)


def housed_edges(
    flag: str, weights: Sequence[str], block: Block, inbox: pa.Table
) -> pa.Table:
    """Return ``(src, src_home, dst, dst_home, *weights)`` for edges whose ``flag`` weight is 1."""
    payloads = decode_messages(inbox)
    assignments = payloads[block.number]["own"]
    row_indices = {}
    for owner, route in block.routes.items():
        row_indices[owner] = assignments.num_rows + np.arange(len(route))
        assignments = pa.concat_tables([assignments, payloads[owner]["reached"]])
    edge_weights = {
        name: np.broadcast_to(w, len(block.slots)) for name, w in block.weights.items()
    }
    mask, columns = edge_weights[flag] == 1, {}
    for endpoint, indices in (
        ("src", block.sources()),
        ("dst", block.at_destinations(row_indices, np.int64)),
    ):
        columns[endpoint], columns[f"{endpoint}_home"] = assignments.take(
            indices[mask]
        ).columns
    return pa.table(
        columns | {name: edge_weights[name][mask].astype(float) for name in weights}
    )
