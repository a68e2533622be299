"""Vectorised word splitting and hashing of Arrow text batches.

Words are maximal runs of chosen byte values, so any class of ASCII characters
(with everything beyond ASCII either all in or all out) splits UTF-8 text
exactly as a regular expression over code points would. Hashes are 64 bits
mixed from two polynomial hashes over random byte values, one modulo 2^64 and one
modulo a prime, computed for whole blocks of text at once. The second tells
apart the regular patterns that any polynomial modulo a power of two confuses.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Text bytes handled at once; arrays of eight times this size are held while a block is split.
BLOCK_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15 | 1
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_POWERS: dict[int, np.ndarray] = {}

_PRIME = (1 << 31) - 1
_PRIME_BASE = 1_103_515_245
_PRIME_BASE_INVERSE = pow(_PRIME_BASE, -1, _PRIME)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finaliser of SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def distinct(x: np.ndarray) -> np.ndarray:
    """The different values in order; by sorting, which beats ``np.unique`` on hashes."""
    x = np.sort(x)
    return x[np.concatenate([[True], x[1:] != x[:-1]])] if len(x) else x


def byte_class(excluded: list[tuple[int, int]]) -> np.ndarray:
    """Boolean table of the 256 byte values, false within the inclusive ranges given."""
    table = np.ones(256, dtype=bool)
    for low, high in excluded:
        table[low : high + 1] = False
    return table


# Letters, digits and everything beyond ASCII, once A-Z are lower-cased.
ALPHANUMERIC = byte_class([(0x00, 0x2F), (0x3A, 0x40), (0x5B, 0x60), (0x7B, 0x7F)])
# Everything but the space and the five control characters of white space.
NOT_SPACE = byte_class([(0x09, 0x0D), (0x20, 0x20)])


_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0xD1342543DE82EF95))
_FOLDED_VALUES = _VALUES.copy()
_FOLDED_VALUES[65:91] = _VALUES[97:123]  # A-Z hash as a-z


def _powers(base: int, n: int) -> np.ndarray:
    known = _POWERS.get(base)
    if known is None or len(known) < n:
        size = max(n, BLOCK_BYTES + 2)
        steps = np.full(size, base, dtype=np.uint64)
        steps[0] = 1
        known = np.multiply.accumulate(steps)
        if size == BLOCK_BYTES + 2:
            _POWERS[base] = known
    return known[:n]


def _prime_powers(base: int, n: int) -> np.ndarray:
    """Powers of ``base`` modulo the prime, by doubling what is there."""
    known = _POWERS.get(-base)
    if known is None or len(known) < n:
        known = np.ones(1, dtype=np.uint64)
        while len(known) < max(n, BLOCK_BYTES + 2):
            known = np.concatenate([known, known * np.uint64(pow(base, len(known), _PRIME)) % np.uint64(_PRIME)])
        if n <= BLOCK_BYTES + 2:
            _POWERS[-base] = known
    return known[:n]


def text_slices(texts: pa.Array, max_bytes: int = BLOCK_BYTES) -> Iterator[tuple[int, int]]:
    """Consecutive row ranges of at most ``max_bytes`` of text, or of one longer text."""
    sizes = np.diff(text_bytes(texts)[1])
    start, held = 0, 0
    for row, size in enumerate(sizes.tolist()):
        if held and held + size > max_bytes:
            yield start, row
            start, held = row, 0
        held += size
    if start < len(sizes):
        yield start, len(sizes)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts, and where each begins (one more offset than texts); null is empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if texts.null_count:
        texts = texts.fill_null("")
    texts = texts.cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
    if len(offsets) == 0:
        return raw[:0], np.zeros(1, np.int64)
    return raw[offsets[0] : offsets[-1]], offsets - offsets[0]


def word_spans(raw: np.ndarray, offsets: np.ndarray, word_byte: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every word; no word crosses from one text into the next."""
    inside = np.zeros(len(raw) + 1, dtype=bool)
    inside[:-1] = word_byte[raw]
    edge = np.empty(len(raw) + 1, dtype=bool)
    edge[0] = inside[0]
    np.not_equal(inside[1:], inside[:-1], out=edge[1:])
    cuts = distinct(offsets[1:-1])
    cuts = cuts[(cuts > 0) & (cuts < len(raw))]
    cuts = cuts[inside[cuts] & inside[cuts - 1]]
    edges = np.flatnonzero(edge)
    if len(cuts):  # one text ends with a word and the next begins with one
        edges = np.sort(np.concatenate([edges, cuts, cuts]))
    return edges[0::2], edges[1::2]


def span_hashes(raw: np.ndarray, starts: np.ndarray, ends: np.ndarray, fold_case: bool = True) -> np.ndarray:
    """A hash of the bytes of every span; spans are in order and do not overlap."""
    values = _FOLDED_VALUES if fold_case else _VALUES
    hashes = np.empty(len(starts), dtype=np.uint64)
    done = 0
    while done < len(starts):
        origin = starts[done]
        upto = max(done + 1, int(np.searchsorted(ends, origin + BLOCK_BYTES, side="right")))
        block = raw[origin : ends[upto - 1]]
        sums = np.zeros(len(block) + 1, dtype=np.uint64)
        np.cumsum(values[block] * _powers(_BASE, len(block)), out=sums[1:])
        s, e = starts[done:upto] - origin, ends[done:upto] - origin
        hashes[done:upto] = (sums[e] - sums[s]) * _powers(_BASE_INVERSE, len(block) + 1)[s]
        terms = (values >> np.uint64(33))[block] * _prime_powers(_PRIME_BASE, len(block))
        np.cumsum((terms & np.uint64(_PRIME)) + (terms >> np.uint64(31)), out=sums[1:])  # 2^31 is 1 modulo the prime
        rest = (sums[e] - sums[s]) % np.uint64(_PRIME) * _prime_powers(_PRIME_BASE_INVERSE, len(block) + 1)[s]
        hashes[done:upto] ^= (rest % np.uint64(_PRIME)) << np.uint64(33)
        done = upto
    return mix(hashes)


def hashed_words(texts: pa.Array, word_byte: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, lower-casing A-Z, and the first word of each text (one more than texts)."""
    raw, offsets = text_bytes(texts)
    starts, ends = word_spans(raw, offsets, word_byte)
    return span_hashes(raw, starts, ends), np.searchsorted(starts, offsets)


def shingle_hashes(words: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words within a text; a shorter text has its whole sequence as one."""
    counts = np.diff(first)
    total = len(words)
    joined = np.zeros(total, dtype=np.uint64)
    for k in range(size):
        part = np.zeros(total, dtype=np.uint64)
        part[: max(0, total - k)] = words[k:]
        joined = mix(joined + part)
    made = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    begin = np.concatenate([[0], np.cumsum(made)])
    where = np.repeat(first[:-1] - begin[:-1], made) + np.arange(begin[-1])
    out = joined[where]
    for row in np.flatnonzero((counts > 0) & (counts < size)):
        value = np.zeros(1, dtype=np.uint64)
        for w in words[first[row] : first[row + 1]]:
            value = mix(value + w)
        out[begin[row]] = mix(value + np.uint64(counts[row]))[0]
    return out, begin
