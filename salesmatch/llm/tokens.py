"""Words and substring hashes of whole batches of UTF-8 texts, with numpy.

Texts of an Arrow batch lie in one buffer, so words, word hashes and rolling
hashes of any length come from a few array operations instead of a Python loop
over words. A substring's hash is a polynomial over random 64-bit byte values,
modulo 2**64, read off a running sum and then mixed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes handled at a time; one text may be longer and then makes its own piece.
PIECE_BYTES = 1 << 20

_BASE = 0x2545F4914F6CDD1D
_BYTE_VALUES = np.random.default_rng(20_240_229).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_powers = np.ones(1, np.uint64)
_inverses = np.ones(1, np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scramble of 64-bit values."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _grow_powers(n: int) -> None:
    global _powers, _inverses
    if len(_powers) <= n:
        size = max(n + 1, PIECE_BYTES + 1)
        steps = np.full(size, _BASE, np.uint64)
        back = np.full(size, pow(_BASE, -1, 2**64), np.uint64)
        steps[0] = back[0] = 1
        _powers, _inverses = np.cumprod(steps, dtype=np.uint64), np.cumprod(back, dtype=np.uint64)


def pieces(column: pa.Array | pa.ChunkedArray, limit: int = PIECE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, bytes, offsets) for runs of whole texts of about ``limit`` bytes; null counts as empty."""
    first = 0
    for chunk in column.chunks if isinstance(column, pa.ChunkedArray) else [column]:
        chunk = chunk.cast(pa.large_binary()).fill_null(b"")
        if not len(chunk):
            continue
        offsets = np.frombuffer(chunk.buffers()[1], np.int64)[chunk.offset : chunk.offset + len(chunk) + 1]
        data = np.frombuffer(chunk.buffers()[2] or b"", np.uint8)
        at = 0
        while at < len(chunk):
            end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + limit, side="right")) - 1)
            yield first + at, data[offsets[at] : offsets[end]], offsets[at : end + 1] - offsets[at]
            at = end
        first += len(chunk)


def running_hash(text: np.ndarray) -> np.ndarray:
    """Sums from which :func:`span_hash` reads the hash of any substring."""
    _grow_powers(len(text))
    sums = np.zeros(len(text) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[text] * _powers[: len(text)], out=sums[1:])
    return sums


def span_hash(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    return mix((sums[ends] - sums[starts]) * _inverses[starts] + (ends - starts).astype(np.uint64))


def word_spans(text: np.ndarray, offsets: np.ndarray, separators: np.ndarray = _SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of each word, and the index of each text's first word (one more at the end)."""
    inside = ~separators[text]
    before, after = np.zeros(len(text), bool), np.zeros(len(text), bool)
    before[1:], after[:-1] = inside[:-1], inside[1:]
    inner = offsets[(offsets > 0) & (offsets < len(text))]
    before[inner] = False
    after[inner - 1] = False
    starts = np.flatnonzero(inside & ~before)
    return starts, np.flatnonzero(inside & ~after) + 1, np.searchsorted(starts, offsets)


def word_hashes(text: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the white-space separated words, A-Z lower-cased, and each text's first word."""
    text = LOWER[text]
    starts, ends, first = word_spans(text, offsets)
    return span_hash(running_hash(text), starts, ends), first
