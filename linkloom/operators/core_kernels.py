"""NumPy kernels that tighten the core number upper bounds for one block of vertices."""

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

from linkloom.operators.vertex_kernels import (
    Block,
    count_vertex_values,
    decode_messages,
    encode_messages,
)

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def core_step(highest: int, block: Block, inbox: pa.Table) -> pa.Table:
    """Lower each bound to the h-index of the neighbours' bounds and send the deltas.

    Deltas are relative to the bounds cached in the blocks. No single block holds all neighbours of
    a hub, so each sends a partial histogram to all the hub's replicas, which update one step later.
    """
    messages = decode_messages(inbox)
    hubs = np.flatnonzero(block.is_hub)
    cached_bounds, _ = _get_cached_bounds(highest, block)
    if messages:
        (old_bounds, dst_bounds), own_message = (
            _get_current_bounds(highest, block, messages),
            messages[block.number],
        )
        bounds, hub_histogram = _tighten_bounds(
            block, old_bounds, dst_bounds
        ), np.array(_neighbor_bound_histogram(block, hubs, dst_bounds))
        if own_message["around_hubs"] is not None:
            histograms = np.hstack(
                [message["around_hubs"] for message in messages.values()]
            )
            bounds[hubs] = _h_indexes(
                *histograms[:, np.lexsort(histograms[1::-1])], len(hubs)
            )
        converged = np.array_equal(bounds, old_bounds) and np.array_equal(
            hub_histogram, own_message["around_hubs"]
        )
    else:
        bounds = np.where(
            block.is_hub, cached_bounds, np.minimum(block.degrees, cached_bounds)
        )
        hub_histogram, converged = None, False
    deltas = cached_bounds - bounds.astype(cached_bounds.dtype)
    outbox = {
        n: {
            "drops": deltas.take(block.inlets.get(n, hubs[:0])),
            "around_hubs": hub_histogram,
        }
        for n in range(block.n_blocks)
    }
    outbox[block.number]["own_drops"] = deltas
    return encode_messages(
        block.number, outbox, 0 if converged else int(deltas.max(initial=1))
    )


def remember_bounds(highest: int, block: Block, inbox: pa.Table) -> pa.Table:
    """Cache the current bounds in ``block.memory`` and return the serialized block."""
    block.memory = _get_current_bounds(highest, block, decode_messages(inbox))
    return block.stored()


def core_rows(highest: int, block: Block, inbox: pa.Table) -> pa.Table:
    """Return the block's ``(id, degree, core)`` rows after the bounds have converged."""
    messages = decode_messages(inbox)
    degrees = block.degrees.astype(np.int64)
    hubs, _, counts = np.hstack(
        [message["around_hubs"] for message in messages.values()]
    )
    degrees[block.is_hub] = np.bincount(hubs, counts)
    bounds, _ = _get_current_bounds(highest, block, messages)
    return block.rows(degree=degrees, core=bounds.astype(np.int32))


def _get_cached_bounds(highest: int, block: Block) -> tuple[np.ndarray, np.ndarray]:
    initial_bound = np.array([highest], np.min_scalar_type(highest))
    return getattr(block, "memory", (initial_bound, initial_bound))


def _get_current_bounds(
    highest: int, block: Block, messages: dict
) -> tuple[np.ndarray, np.ndarray]:
    """Return the current bounds of each vertex and of each edge's destination."""
    bounds, dst_bounds = _get_cached_bounds(highest, block)
    deltas = block.at_destinations(
        {n: message["drops"] for n, message in messages.items()}, dst_bounds.dtype
    )
    return bounds - messages[block.number]["own_drops"], dst_bounds - deltas


def _tighten_bounds(
    block: Block, bounds: np.ndarray, dst_bounds: np.ndarray
) -> np.ndarray:
    """Return updated bounds, leaving those of hubs unchanged.

    A bound k is recomputed only if fewer than k neighbours have a bound of at least k.
    """
    is_support = np.concatenate(
        [[False], dst_bounds >= np.repeat(bounds, block.degrees)]
    )
    support = np.diff(
        np.cumsum(is_support, dtype=np.int32)[np.cumsum(block.degrees)], prepend=0
    )
    to_update = np.flatnonzero((support < bounds) & ~block.is_hub)
    new_bounds = bounds.copy()
    new_bounds[to_update] = _h_indexes(
        *_neighbor_bound_histogram(block, to_update, dst_bounds), len(to_update)
    )
    return new_bounds


def _neighbor_bound_histogram(
    block: Block, vertices: np.ndarray, dst_bounds: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the histogram of neighbour bounds per vertex, keyed by position in ``vertices``."""
    degrees = block.degrees[vertices]
    offsets = np.cumsum(block.degrees)[vertices] - np.cumsum(degrees)
    group_ids = np.repeat(np.arange(len(vertices)), degrees)
    return count_vertex_values(
        group_ids, dst_bounds[np.arange(len(group_ids)) + offsets[group_ids]]
    )


def _h_indexes(
    group_ids: np.ndarray, values: np.ndarray, counts: np.ndarray, n_groups: int
) -> np.ndarray:
    """Return the h-index of each group in a sorted histogram.

    The h-index is the largest h such that at least h of the group's values are h or more.
    """
    group_ends = np.cumsum(np.bincount(group_ids, counts, n_groups)).astype(np.int64)
    n_at_least = group_ends[group_ids] - np.cumsum(counts) + counts
    h_indexes = np.zeros(n_groups, np.int64)
    np.maximum.at(h_indexes, group_ids, np.minimum(values, n_at_least))
    return h_indexes
