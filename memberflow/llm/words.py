"""Vectorised hashing of the words of a batch of texts.

Words are runs of bytes other than blank, tab, line feed, vertical tab, form feed
and carriage return. These bytes never occur inside a multi-byte UTF-8 character,
so the work is done on the raw UTF-8 buffer with numpy, without a Python object per
word. A-Z count as a-z. Equal words get equal 64-bit hashes; different words collide
with a probability of about 2**-60.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

_BASE = 0x9E3779B97F4A7C15 | 1
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
# Bytes of text hashed at a time; a longer single text is hashed whole.
BLOCK_BYTES = 2_000_000


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit values (the splitmix64 finaliser)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _byte_codes() -> np.ndarray:
    codes = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0xD1342543DE82EF95))
    codes[ord("A"):ord("Z") + 1] = codes[ord("a"):ord("z") + 1]
    return codes


_CODES = _byte_codes()
_IS_WORD = np.ones(256, dtype=bool)
_IS_WORD[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = False


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_forward, _backward = _powers(_BASE, 1 << 16), _powers(_BASE_INVERSE, 1 << 16)


def _tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse, at least ``n`` of each."""
    global _forward, _backward
    if len(_forward) < n:
        _forward, _backward = _powers(_BASE, 2 * n), _powers(_BASE_INVERSE, 2 * n)
    return _forward, _backward


@dataclass
class WordBlock:
    """The words of texts ``first`` to ``first + len(offsets) - 2`` of a batch.

    Text ``i`` of the block has the words ``offsets[i]`` to ``offsets[i + 1]``; word ``j``
    has the bytes ``raw[starts[j]:ends[j]]``.
    """

    first: int
    hashes: np.ndarray
    offsets: np.ndarray
    raw: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def word_blocks(texts: pa.Array | pa.ChunkedArray) -> Iterator[WordBlock]:
    """Hash the words of all texts (null: no words), in blocks of bounded size."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    if len(texts) == 0:
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(offsets, offsets[first] + BLOCK_BYTES, side="right")) - 1
        last = min(max(last, first + 1), len(texts))
        ends = offsets[first:last + 1] - offsets[first]
        yield _hash_block(first, raw[offsets[first]:offsets[last]], ends)
        first = last


def _hash_block(first: int, raw: np.ndarray, ends: np.ndarray) -> WordBlock:
    inside = _IS_WORD[raw]
    starts = inside.copy()
    starts[1:] &= ~inside[:-1]
    heads = ends[:-1][ends[:-1] < len(raw)]
    starts[heads] = inside[heads]
    at = np.flatnonzero(starts)
    stops = inside.copy()
    stops[:-1] &= ~inside[1:] | starts[1:]
    to = np.flatnonzero(stops) + 1
    forward, backward = _tables(len(raw) + 1)
    sums = np.zeros(len(raw) + 1, dtype=np.uint64)
    np.cumsum(_CODES[raw] * forward[:len(raw)], out=sums[1:])
    hashes = mix((sums[to] - sums[at]) * backward[at] + (to - at).astype(np.uint64))
    return WordBlock(first, hashes, np.searchsorted(at, ends), raw, at, to)


_PLACES = mix(np.arange(101, 165, dtype=np.uint64)) | np.uint64(1)


def shingles(block: WordBlock, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all word windows of ``width`` words, and the offsets of each text's.

    A text with fewer words has one shingle, its whole sequence; one without words none.
    """
    words, counts = block.hashes, np.diff(block.offsets)
    total = len(words)
    padded = np.zeros(total + width, dtype=np.uint64)
    padded[:total] = words
    windows = np.zeros(total, dtype=np.uint64)
    for k in range(width):
        windows += padded[k:k + total] * _PLACES[k]
    short = np.flatnonzero((counts > 0) & (counts < width))
    for i in short:
        a, n = block.offsets[i], counts[i]
        windows[a] = (words[a:a + n] * _PLACES[:n]).sum(dtype=np.uint64) + np.uint64(n)
    kept = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
    offsets = np.concatenate([[0], np.cumsum(kept)])
    index = np.arange(offsets[-1]) + np.repeat(block.offsets[:-1] - offsets[:-1], kept)
    return mix(windows[index]), offsets
