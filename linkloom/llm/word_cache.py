"""Cache token ids per word, so that each distinct word is tokenized about once."""

import os
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pandas as pd

from linkloom.llm.spans import Spans, lengths_to_offsets, concat_ranges

# The cache is cleared once it exceeds this size.
CACHE_BYTES = 64 << 20
FOLDER_VARIABLE = "TOKENIZER_DIR"

# Maps a list of words to their concatenated token ids and the token count of each word.
WordEncoder = Callable[[list[bytes]], tuple[np.ndarray, np.ndarray]]


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return str(Path(folder or os.environ[FOLDER_VARIABLE], name))


class WordCache:
    """Cache of token ids keyed by 64-bit word hash. Word encodings must be context-independent."""

    def __init__(self, encode_words: WordEncoder):
        self._encode_words = encode_words
        self._clear()

    def _clear(self) -> None:
        # The maximum hash is a sentinel that keeps every binary search result in bounds.
        self._hashes = np.array([np.iinfo(np.uint64).max], np.uint64)
        # Each entry packs an offset into _ids (high 32 bits) and a token count (low 32 bits).
        self._entries = np.zeros(1, np.int64)
        self._ids = np.zeros(0, np.int32)

    def encode(self, words: Spans) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all words, in order, and the per-text offsets."""
        if self._hashes.nbytes + self._entries.nbytes + self._ids.nbytes > CACHE_BYTES:
            self._clear()
        codes, unique_hashes = pd.factorize(words.hashes(), sort=True)
        positions = np.searchsorted(self._hashes, unique_hashes)
        is_miss = self._hashes[positions] != unique_hashes
        entries = self._entries[positions]
        if is_miss.any():
            word_indices = np.empty(len(unique_hashes), np.int64)
            word_indices[codes] = np.arange(len(codes))
            ids, lengths = self._encode_words(words.take(word_indices[is_miss]))
            entries[is_miss] = (
                len(self._ids) + lengths_to_offsets(lengths)[:-1]
            ) << 32 | lengths
            self._hashes = np.insert(
                self._hashes, positions[is_miss], unique_hashes[is_miss]
            )
            self._entries = np.insert(
                self._entries, positions[is_miss], entries[is_miss]
            )
            self._ids = np.concatenate([self._ids, ids])
        entries = entries[codes]
        lengths = entries & 0xFFFFFFFF
        return (
            self._ids[concat_ranges(entries >> 32, lengths)],
            lengths_to_offsets(lengths)[words.offsets],
        )
