"""Words, lines and word windows for a batch of texts, as NumPy arrays of offsets and hashes."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on unsigned 64-bit integers."""
    mixed = values ^ (values >> 30)
    mixed *= MIX_MULTIPLIERS[0]
    mixed ^= mixed >> 27
    mixed *= MIX_MULTIPLIERS[1]
    mixed ^= mixed >> 31
    return mixed


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Return the prefix sums of ``lengths``: each run's start offset, then the final end offset."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def duplicate_mask(keys: np.ndarray, first_too: bool) -> np.ndarray:
    """Return a mask of duplicate keys, including first occurrences only if ``first_too``."""
    return (
        pd.Series(keys, copy=False)
        .duplicated(False if first_too else "first")
        .to_numpy()
    )


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash the sliding window of ``width`` values that starts at each position.

    The result is not meaningful where fewer than ``width`` values remain.
    """
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        hashes = mix64(
            hashes * GOLDEN_GAMMA
            + np.roll(hashes, -step) * MIX_MULTIPLIERS[0]
            + np.uint64(step)
        )
        current_width += step
    return hashes


def window_coverage_mask(start_mask: np.ndarray, width: int) -> np.ndarray:
    """Return a mask of positions covered by the ``width`` windows starting at ``start_mask``."""
    coverage = np.cumsum(start_mask)
    coverage[width:] -= coverage[:-width].copy()
    return coverage > 0


@dataclass(frozen=True)
class Spans:
    """Byte ranges into ``data``. The spans of text ``i`` are at ``offsets[i]:offsets[i + 1]``."""

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def words(cls, texts: Sequence[bytes]) -> "Spans":
        """Split texts into words on ASCII whitespace."""
        data = b"\n".join([*texts, b""])
        byte_values = np.frombuffer(data, np.uint8)
        boundaries = np.flatnonzero(
            np.diff(
                (byte_values != 32) & (byte_values - np.uint8(9) > 4), prepend=False
            )
        )
        return cls._among(texts, data, boundaries[::2].copy(), boundaries[1::2].copy())

    @classmethod
    def lines(cls, texts: Sequence[bytes]) -> "Spans":
        """Split texts on line feeds, keeping empty lines."""
        data = b"\n".join([*texts, b""])
        ends = np.flatnonzero(np.frombuffer(data, np.uint8) == 10)
        return cls._among(texts, data, np.append(0, ends + 1)[:-1], ends)

    @classmethod
    def _among(cls, texts, data, starts, ends) -> "Spans":
        text_offsets = lengths_to_offsets([len(text) + 1 for text in texts])
        return cls(data, starts, ends, np.searchsorted(starts, text_offsets))

    @property
    def counts(self) -> np.ndarray:
        """The number of spans in each text."""
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the index of the text that contains each span."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.counts)

    def remaining(self) -> np.ndarray:
        """Return, for each span, the number of spans left in its text, including itself."""
        return np.repeat(self.offsets[1:], self.counts) - np.arange(len(self.starts))

    def totals(self, values: np.ndarray) -> np.ndarray:
        """Sum per-span integer or boolean values by text."""
        return np.diff(lengths_to_offsets(values)[self.offsets])

    def take(self, selection: np.ndarray) -> list[bytes]:
        """Return the bytes of the selected spans."""
        bounds = zip(self.starts[selection].tolist(), self.ends[selection].tolist())
        return [self.data[start:end] for start, end in bounds]

    def per_text(self, hashes: np.ndarray) -> np.ndarray:
        """Salt per-span hashes with the text index so that they match only within a text."""
        return hashes + self.owners().view(np.uint64) * GOLDEN_GAMMA

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each span's full content, read in eight-byte chunks."""
        chunks = np.ndarray(
            len(self.data) + 1, "<u8", self.data + bytes(8), strides=(1,)
        )
        lengths = self.ends - self.starts
        hashes = mix64(chunks[self.starts] & LOW_BYTE_MASKS[np.minimum(lengths, 8)])
        long_indices = np.flatnonzero(lengths > 8)
        n_tail_chunks = (lengths[long_indices] - 1) // 8
        chunk_offsets = 8 * concat_ranges(1, n_tail_chunks)
        tail_chunks = chunks[
            np.repeat(self.starts[long_indices], n_tail_chunks) + chunk_offsets
        ]
        tail_chunks &= LOW_BYTE_MASKS[
            np.minimum(
                np.repeat(lengths[long_indices], n_tail_chunks) - chunk_offsets, 8
            )
        ]
        tail_chunks = mix64(
            mix64(tail_chunks) + chunk_offsets.view(np.uint64) * GOLDEN_GAMMA
        )
        hashes[long_indices] += np.add.reduceat(
            tail_chunks, lengths_to_offsets(n_tail_chunks)[:-1]
        )
        return mix64(hashes + lengths.view(np.uint64) * GOLDEN_GAMMA)
