"""A count table over 128-bit keys, indexed by a minimal perfect hash.

The hash is a cascade of bit arrays (Limasset et al. 2017). A key that hashes to a cell without a
collision sets that bit, and colliding keys move to the next level. A key's slot is the rank of its
bit among all set bits, so n keys fill exactly n slots at about 3.3 bits per key. Keys are not
stored: a fingerprint per slot is used to test membership.
"""

from dataclasses import dataclass, fields

import numpy as np

from linkloom.llm.spans import mix64, lengths_to_offsets

CELLS_PER_KEY = 2
MAX_COUNT = np.iinfo(np.uint32).max
ARRAY_TYPES = ("<i8", "<u8", "<u4", "<u8", "<u4")


def _hash_to_cells(keys: np.ndarray, level: int, n_cells: int) -> np.ndarray:
    hashes = mix64(keys[:, 0] + mix64(keys[:, 1] + np.uint64(level)))
    return (hashes % np.uint64(n_cells)).view(np.int64)


@dataclass(frozen=True)
class CountTable:
    """A static map from keys to counts.

    Each key is a row of two unsigned 64-bit integers; the second is used as the fingerprint.
    """

    level_starts: np.ndarray
    bits: np.ndarray
    ranks: np.ndarray
    fingerprints: np.ndarray
    counts: np.ndarray

    @classmethod
    def build(cls, keys: np.ndarray, counts: np.ndarray) -> "CountTable":
        """Build a table from one or more distinct keys. Counts saturate at ``MAX_COUNT``."""
        levels = []
        placed = []
        pending = np.arange(len(keys))
        while len(pending):
            n_cells = 64 * (CELLS_PER_KEY * len(pending) // 64 + 1)
            cells = _hash_to_cells(keys[pending], len(levels), n_cells)
            levels.append(np.bincount(cells, minlength=n_cells) == 1)
            collision_free = levels[-1][cells]
            placed.append(pending[collision_free][np.argsort(cells[collision_free])])
            pending = pending[~collision_free]
        slot_order = np.concatenate(placed)
        bits = np.packbits(np.concatenate(levels), bitorder="little").view("<u8")
        return cls(
            lengths_to_offsets([len(level) for level in levels]),
            bits,
            lengths_to_offsets(np.bitwise_count(bits)),
            keys[slot_order, 1],
            np.minimum(counts[slot_order], MAX_COUNT),
        )

    def to_bytes(self) -> list[bytes]:
        """Serialize the arrays in field order."""
        arrays = (getattr(self, field.name) for field in fields(self))
        return [
            array.astype(dtype).tobytes() for array, dtype in zip(arrays, ARRAY_TYPES)
        ]

    @classmethod
    def from_bytes(cls, buffers: list[bytes]) -> "CountTable":
        """Deserialize the output of :meth:`to_bytes` without copying."""
        return cls(*map(np.frombuffer, buffers, ARRAY_TYPES))

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's slot. An unknown key maps to an arbitrary slot or to -1."""
        slots = np.full(len(keys), -1)
        pending = np.arange(len(keys))
        for level, n_cells in enumerate(np.diff(self.level_starts)):
            cells = self.level_starts[level] + _hash_to_cells(
                keys[pending], level, n_cells
            )
            prefix_bits = self.bits[cells >> 6] << (63 - (cells & 63)).view(np.uint64)
            is_hit = prefix_bits >> 63 == 1
            rank = self.ranks[cells[is_hit] >> 6] + np.bitwise_count(
                prefix_bits[is_hit]
            )
            slots[pending[is_hit]] = rank - 1
            pending = pending[~is_hit]
        return slots

    def probe(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's count, or 0 for an unknown key (false positive rate 2 ** -64)."""
        slots = self.slots(keys)
        is_member = (slots >= 0) & (self.fingerprints[slots] == keys[:, 1])
        return np.where(is_member, self.counts[slots], 0)
