"""SentencePiece segmentation as a best-path search in the max-plus semiring.

The nodes of a text's lattice are piece occurrences. One piece may follow another if the model
encodes their concatenation, in isolation, as exactly those two pieces. The transition is weighted
by the first piece's score. For a BPE model, only one path through a text satisfies this at every
transition, and it is the model's encoding. For a unigram model, the maximum-weight path is the
encoding.

The state at a byte offset is the piece that covers it. A chunk's transfer matrix holds the best
weight from each entry state to each exit state, and the matrices of adjacent chunks multiply
associatively.
"""

from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from linkloom.llm.spans import Spans, lengths_to_offsets
from linkloom.llm.word_cache import WordCache

SPACE_MARK = "▁"
# Sentinel bytes that never occur in UTF-8: FRAME marks a text boundary and HOLE an omitted span.
FRAME, HOLE = b"\xff", b"\xfe"
# Serialized protobuf field ``normalizer_spec { add_dummy_prefix: false }``. Appending it overrides
# the model's setting, because later fields take precedence.
NO_DUMMY_PREFIX = b"\x1a\x02\x18\x00"
LOSSLESS_PROBE = "  Ａ ﬁ\té \U0010fffd\n "
STEP_CACHE_SIZE = 1 << 16

# A piece occurrence: (byte offset, piece bytes).
Node = tuple[int, bytes]


class PieceModel:
    """A lossless SentencePiece model that adds a leading space and uses byte fallback."""

    def __init__(self, proto: bytes):
        self.library = processor = SentencePieceProcessor(model_proto=proto)
        self._bare = SentencePieceProcessor(model_proto=proto + NO_DUMMY_PREFIX)
        probe_ids = processor.encode(LOSSLESS_PROBE)
        prefixed_ids = self._bare.encode(f" {LOSSLESS_PROBE}")
        if processor.decode(probe_ids) != LOSSLESS_PROBE or probe_ids != prefixed_ids:
            raise ValueError("the model must be lossless and add a leading space")
        self._ids: dict[bytes, int] = {}
        surfaces = []
        for piece_id in range(len(processor)):
            piece = processor.id_to_piece(piece_id)
            if processor.is_byte(piece_id):
                surfaces.append(bytes.fromhex(piece[3:5]))
            elif processor.is_control(piece_id) or processor.is_unknown(piece_id):
                surfaces.append(None)
            else:
                surfaces.append(piece.replace(SPACE_MARK, " ").encode())
                self._ids[surfaces[-1]] = piece_id
        self.surfaces = pa.array(surfaces, pa.large_binary())
        self.longest = max(4, *map(len, self._ids))
        # Lookup table of the byte pairs that can be adjacent within a piece or a UTF-8 character.
        self._joined = np.zeros((256, 256), bool)
        self._joined[:, 0x80:0xC0] = True
        vocab_bytes = np.frombuffer(FRAME.join(self._ids), np.uint8)
        self._joined[vocab_bytes[:-1], vocab_bytes[1:]] = True
        self._joined[FRAME[0]] = self._joined[:, FRAME[0]] = False
        self._cache = WordCache(self._encode_segments)
        self.successors = lru_cache(STEP_CACHE_SIZE)(self._successors)

    def forced_cuts(self, data: bytes) -> np.ndarray:
        """Flag the offsets, including the end, that no piece can span, so every path cuts there."""
        byte_pairs = np.ndarray(
            len(data) + 1, ">u2", FRAME + data + FRAME, strides=(1,)
        )
        return ~self._joined.reshape(-1)[byte_pairs]

    def encode_closed(self, spans: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Encode spans that have a single state at each end, returning token ids and span offsets.

        The max-plus product factors at forced cuts, so each distinct segment is encoded only once.
        """
        data = b"".join(spans)
        bounds = lengths_to_offsets([len(span) for span in spans])
        is_cut = self.forced_cuts(data)
        is_cut[bounds] = True
        cuts = np.flatnonzero(is_cut)
        return self._cache.encode(
            Spans(data, cuts[:-1], cuts[1:], np.searchsorted(cuts, bounds))
        )

    def _encode_segments(self, segments: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        texts = [segment.decode(errors="replace") for segment in segments]
        encoded = self._bare.encode(texts, num_threads=1)
        ids = np.fromiter(chain.from_iterable(encoded), np.int32)
        return ids, np.array(list(map(len, encoded)))

    def ids_of(self, piece: bytes) -> list[int]:
        """Return a piece's id, byte fallback ids for an unknown character, or [] for a sentinel."""
        if piece in self._ids:
            return [self._ids[piece]]
        return [] if piece in (FRAME, HOLE) else self._bare.encode(piece.decode())

    def weight(self, piece: bytes) -> float:
        """Return a piece's score, or 0 if it is out of vocabulary, as every path must take it."""
        return self.library.get_score(self._ids[piece]) if piece in self._ids else 0.0

    def prefixes(self, lookahead: bytes) -> list[bytes]:
        """Return the pieces that ``lookahead`` starts with. A whole first character always counts."""
        lead_byte = lookahead[0]
        if 0x80 <= lead_byte < 0xC0:
            return []
        char_len = (
            1
            if lead_byte < 0x80 or lead_byte >= HOLE[0]
            else 2 + (lead_byte >= 0xE0) + (lead_byte >= 0xF0)
        )
        longer_prefixes = (
            lookahead[:end] for end in range(char_len + 1, len(lookahead) + 1)
        )
        return [
            lookahead[:char_len],
            *(piece for piece in longer_prefixes if piece in self._ids),
        ]

    def _successors(self, piece: bytes, lookahead: bytes) -> list[bytes]:
        """Return the pieces at the start of ``lookahead`` that may follow ``piece``."""
        return [
            next_piece
            for next_piece in self.prefixes(lookahead)
            if self._bare.encode((piece + next_piece).strip(FRAME + HOLE).decode())
            == self.ids_of(piece) + self.ids_of(next_piece)
        ]


class LatticeChunk:
    """The lattice between two offsets of a buffer that extends one piece length beyond both.

    The span between the first and last forced cut is the same for all pairs of states, so it is
    omitted from the transfer matrix and filled in during the backtrace.
    """

    def __init__(self, model: PieceModel, data: bytes, left: int, right: int):
        cuts = left + 1 + np.flatnonzero(model.forced_cuts(data)[left + 1 : right + 1])
        self._inner = data[cuts[0] : cuts[-1]] if len(cuts) else b""
        if self._inner:
            data = data[: cuts[0]] + HOLE + data[cuts[-1] :]
            right = right - len(self._inner) + 1
        self._model = model
        self._data = data
        self._right = right
        self.entries, self.exits = self._covering(left), self._covering(right)

    def _ahead(self, offset: int) -> bytes:
        return self._data[offset : offset + self._model.longest]

    def _covering(self, offset: int) -> list[Node]:
        return [
            (start, piece)
            for start in range(max(0, offset - self._model.longest + 1), offset + 1)
            for piece in self._model.prefixes(self._ahead(start))
            if start + len(piece) > offset
        ]

    def _forward(self, entry: Node) -> dict[Node, tuple[float, Node | None]]:
        """Map each node reachable from ``entry`` to its best path weight and predecessor."""
        best = {entry: (0.0, None)}
        nodes_by_end = {entry[0] + len(entry[1]): [entry]}
        while nodes_by_end and (offset := min(nodes_by_end)) <= self._right:
            for prev_node in nodes_by_end.pop(offset):
                weight = best[prev_node][0] + self._model.weight(prev_node[1])
                for piece in self._model.successors(prev_node[1], self._ahead(offset)):
                    node = offset, piece
                    if node not in best:
                        nodes_by_end.setdefault(offset + len(piece), []).append(node)
                    if node not in best or weight > best[node][0]:
                        best[node] = weight, prev_node
        return best

    def transfer_matrix(self) -> np.ndarray:
        """Return the best weight from each entry to each exit, or ``-inf`` if there is no path."""
        best_by_entry = map(self._forward, self.entries)
        unreachable = (-np.inf, None)
        return np.array(
            [
                [best.get(node, unreachable)[0] for node in self.exits]
                for best in best_by_entry
            ]
        )

    def backtrace(self, entry_state: int, exit_state: int) -> np.ndarray:
        """Return the token ids on the best path from an entry (inclusive) to an exit (exclusive)."""
        best = self._forward(self.entries[entry_state])
        id_arrays = [np.zeros(0, np.int32)]
        node = self.exits[exit_state]
        while node := best[node][1]:
            if node[1] == HOLE:
                id_arrays.append(self._model.encode_closed([self._inner])[0])
            else:
                id_arrays.append(np.array(self._model.ids_of(node[1]), np.int32))
        return np.concatenate(id_arrays[::-1])


def max_plus_matmul(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Multiply two matrices in the max-plus semiring: max replaces sum and sum replaces product."""
    return (left[:, :, None] + right[None]).max(axis=1)


def find_boundary_states(matrices: list[np.ndarray]) -> list[int]:
    """Find the best path's state at every chunk boundary of a text using a tree scan.

    The up-sweep multiplies adjacent matrices in pairs. The down-sweep uses the states on either
    side of a pair to choose the state between its halves. Both ends of a text have a single state.
    """
    if len(matrices) == 1:
        return [0, 0]
    pairs = list(zip(matrices[::2], matrices[1::2]))
    outer_states = find_boundary_states(
        [max_plus_matmul(*pair) for pair in pairs] + matrices[2 * len(pairs) :]
    )
    states = []
    for (left, right), entry_state, exit_state in zip(
        pairs, outer_states, outer_states[1:]
    ):
        states += [
            entry_state,
            int((left[entry_state] + right[:, exit_state]).argmax()),
        ]
    return states + outer_states[len(pairs) :]
