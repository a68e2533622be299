"""Tokenizing each distinct word once.

Byte-pair tokenizers of the kinds used here never form a token that goes on
past a word into the white space behind it. So a text can be cut where white
space begins, each distinct piece be tokenized once in a worker, and the whole
text's tokens be put together from those. Texts for which that isn't certain
(with white space beyond ASCII, or with strings that may be special tokens)
are handed to the tokenizer whole.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import chain

import numpy as np
import pyarrow as pa

from panelforge.llm.words import NOT_SPACE, distinct, span_hashes, text_bytes

# Tokens remembered in a worker before it starts anew: some hundred megabytes at most.
REMEMBERED_TOKENS = 8_000_000
# Chunks given to the tokenizer at once; what it returns for each is far larger than the ids.
ENCODED_AT_ONCE = 1000


def _uncertain(raw: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Texts with white space beyond ASCII, other separators, or ``<|``."""
    padded = np.concatenate([raw, np.zeros(2, np.uint8)])
    at = np.flatnonzero(np.isin(raw, np.array([0x1C, 0x1D, 0x1E, 0x1F, 0x3C, 0xC2, 0xE1, 0xE2, 0xE3], np.uint8)))
    one, two, three = raw[at], padded[at + 1], padded[at + 2]
    found = (
        (one < 0x20)
        | ((one == 0x3C) & (two == 0x7C))  # <|
        | ((one == 0xC2) & ((two == 0x85) | (two == 0xA0)))
        | ((one == 0xE1) & (two == 0x9A))
        | ((one == 0xE2) & (two == 0x80) & ((three <= 0x8A) | (three == 0xA8) | (three == 0xA9) | (three == 0xAF)))
        | ((one == 0xE2) & (two == 0x81) & (three == 0x9F))
        | ((one == 0xE3) & (two == 0x80) & (three == 0x80))
    )
    out = np.zeros(len(offsets) - 1, dtype=bool)
    out[np.searchsorted(offsets, at[found], side="right") - 1] = True
    return out


class ChunkTokens:
    """Token ids of texts, remembered by a 64-bit hash for each distinct chunk.

    Two different chunks share a hash with a probability of about one in 10^12
    for each new chunk at the largest memory allowed.
    """

    def __init__(self, encode: Callable[[list[str]], list[list[int]]]):
        self._encode = encode
        self._clear()

    def _clear(self) -> None:
        self._keys = np.empty(0, np.uint64)
        self._slots = np.empty(0, np.int64)
        self._ids = np.empty(0, np.int32)
        self._begin = np.zeros(1, np.int64)

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids, one text after the other, and where each text's begin."""
        raw, offsets = text_bytes(texts)
        inside = NOT_SPACE[raw]
        cuts = np.flatnonzero(inside[:-1] & ~inside[1:]) + 1
        whole = _uncertain(raw, offsets)
        if whole.any():
            cuts = cuts[~whole[np.searchsorted(offsets, cuts, side="right") - 1]]
        bounds = distinct(np.concatenate([offsets, cuts]))
        starts, ends = bounds[:-1], bounds[1:]
        hashes, example, inverse = np.unique(
            span_hashes(raw, starts, ends, fold_case=False), return_index=True, return_inverse=True
        )
        if len(self._ids) > REMEMBERED_TOKENS:
            self._clear()
        at = np.minimum(np.searchsorted(self._keys, hashes), max(0, len(self._keys) - 1))
        known = self._keys[at] == hashes if len(self._keys) else np.zeros(len(hashes), dtype=bool)
        new = np.flatnonzero(~known)
        if len(new):
            texts_of = [raw[starts[k] : ends[k]].tobytes().decode() for k in example[new]]
            made, sizes = [], []
            for k in range(0, len(new), ENCODED_AT_ONCE):
                some = self._encode(texts_of[k : k + ENCODED_AT_ONCE])
                sizes += map(len, some)
                made.append(np.array(list(chain.from_iterable(some)), dtype=np.int32))
            slots = np.arange(len(self._begin) - 1, len(self._begin) - 1 + len(new))
            self._begin = np.concatenate([self._begin, self._begin[-1] + np.cumsum(sizes)])
            self._ids = np.concatenate([self._ids, *made])
            keys = np.concatenate([self._keys, hashes[new]])
            order = np.argsort(keys, kind="stable")
            self._keys, self._slots = keys[order], np.concatenate([self._slots, slots])[order]
            at = np.searchsorted(self._keys, hashes)
        slot = self._slots[at][inverse] if len(hashes) else np.empty(0, np.int64)
        sizes = self._begin[slot + 1] - self._begin[slot]
        begin = np.concatenate([[0], np.cumsum(sizes)])
        ids = self._ids[np.repeat(self._begin[slot] - begin[:-1], sizes) + np.arange(begin[-1])]
        return ids, begin[np.searchsorted(starts, offsets)]
