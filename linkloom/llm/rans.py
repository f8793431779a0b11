"""A static range asymmetric numeral system (Duda 2013) with interleaved lanes (Giesen 2014).

Symbol ``i`` of a block belongs to lane ``i % n_lanes``. Every lane has a 64-bit state, and all
lanes share one stream of 32-bit words, so each step codes a whole row of symbols at once.
"""

import numpy as np

PRECISION_BITS = 20
STATE_LOWER_BOUND = 1 << 31
# A lane's final state takes eight bytes, about 1% of the encoded size of this many symbols.
SYMBOLS_PER_LANE = 512


def normalize_frequencies(counts: np.ndarray) -> np.ndarray:
    """Scale counts to sum to ``2 ** PRECISION_BITS``, giving each observed symbol at least 1."""
    is_present = counts > 0
    free_slots = (1 << PRECISION_BITS) - int(is_present.sum())
    if free_slots < 0:
        raise ValueError(f"more than 2 ** {PRECISION_BITS} different symbols")
    frequencies = (counts / max(counts.sum(), 1) * free_slots).astype(
        np.int64
    ) + is_present
    frequencies[counts.argmax()] += (1 << PRECISION_BITS) - frequencies.sum()
    return frequencies


class RansCodec:
    """Encodes and decodes blocks using a frequency table from :func:`normalize_frequencies`."""

    def __init__(self, frequencies: np.ndarray):
        self._widths = frequencies.astype(np.uint64)
        self._firsts = np.cumsum(self._widths) - self._widths
        self._symbols = np.repeat(
            np.arange(len(frequencies), dtype=np.uint32), frequencies
        )

    def encode(self, symbols: np.ndarray) -> tuple[bytes, bytes]:
        """Encode a block, returning the decoder's initial lane states and the word stream."""
        freqs = self._widths[symbols]
        cum_freqs = self._firsts[symbols]
        if not freqs.all():
            raise ValueError("a symbol is missing from the frequency table")
        n_lanes = len(symbols) // SYMBOLS_PER_LANE + 1
        states = np.full(n_lanes, STATE_LOWER_BOUND, "<u8")
        words = []
        for start in reversed(range(0, len(symbols), n_lanes)):
            freq = freqs[start : start + n_lanes]
            state = states[: len(freq)]
            renorm_lanes = np.flatnonzero(state >> (63 - PRECISION_BITS) >= freq)
            words.append(state[renorm_lanes].astype("<u4").tobytes())
            state[renorm_lanes] >>= 32
            quotient, remainder = np.divmod(state, freq)
            state[:] = (
                (quotient << PRECISION_BITS)
                + remainder
                + cum_freqs[start : start + n_lanes]
            )
        return states.tobytes(), b"".join(reversed(words))

    def decode(self, lane_states: bytes, stream: bytes, n_symbols: int) -> np.ndarray:
        """Decode a block of symbols.

        Raises ``ValueError`` unless decoding consumes exactly the whole stream and returns every
        lane to the encoder's initial state.
        """
        states = np.frombuffer(lane_states, "<u8").copy()
        words = np.frombuffer(stream, "<u4")
        symbols, n_read = np.empty(n_symbols, "<u4"), 0
        for start in range(0, n_symbols, len(states)):
            state = states[: n_symbols - start]
            slot = state & ((1 << PRECISION_BITS) - 1)
            symbols[start : start + len(state)] = symbol = self._symbols.take(
                slot.view(np.int64)
            )
            state >>= PRECISION_BITS
            state *= self._widths.take(symbol)
            state += slot - self._firsts.take(symbol)
            renorm_lanes = np.flatnonzero(state < STATE_LOWER_BOUND)
            if n_read + len(renorm_lanes) > len(words):
                raise ValueError("the stream ends early")
            state[renorm_lanes] = (
                state[renorm_lanes] << 32 | words[n_read : n_read + len(renorm_lanes)]
            )
            n_read += len(renorm_lanes)
        if n_read != len(words) or (states != STATE_LOWER_BOUND).any():
            raise ValueError("the lanes do not return to their initial state")
        return symbols
