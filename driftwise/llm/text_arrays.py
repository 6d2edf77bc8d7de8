"""Whole texts of Arrow batches as numpy byte arrays: words and rolling hashes without a Python loop.

Words are maximal runs of bytes other than space and ``\\t\\n\\v\\f\\r``; letters
A-Z are lowered first where an operator asks for it. A substring's 64-bit hash
comes from prefix sums of ``code[byte] * BASE**position``, so any span costs
one subtraction and one multiplication.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 19  # text handled at once; the arrays made from it take about fifty times as much

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_CODES = np.random.default_rng(20).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)
_powers = {_BASE: np.ones(1, np.uint64), _INVERSE: np.ones(1, np.uint64)}


def _power(base: int, n: int) -> np.ndarray:
    if len(_powers[base]) < n:
        steps = np.full(max(n, CHUNK_BYTES + 1), base, dtype=np.uint64)
        steps[0] = 1
        _powers[base] = np.multiply.accumulate(steps)
    return _powers[base][:n]


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit integers that spreads every input bit over the output."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class Texts:
    """Some consecutive texts of a batch: ``data`` holds their bytes, ``offsets`` their bounds."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, first: int, lower: bool = False):
        self.data = _LOWER[data] if lower else data
        self.offsets = offsets
        self.first = first
        self._sums: np.ndarray | None = None

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def bytes(self) -> list[bytes]:
        whole = self.data.tobytes()
        return [whole[s:e] for s, e in zip(self.offsets[:-1].tolist(), self.offsets[1:].tolist(), strict=True)]

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """64-bit hashes of the byte spans ``[start, end)``, equal for equal bytes wherever they lie."""
        n = len(self.data)
        if self._sums is None:
            self._sums = np.zeros(n + 1, np.uint64)
            np.cumsum(_CODES[self.data] * _power(_BASE, n), out=self._sums[1:])
        return mix((self._sums[ends] - self._sums[starts]) * _power(_INVERSE, n + 1)[starts])

    def words(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, end and text index of every word."""
        inside = ~_SPACE[self.data]
        first, last = inside.copy(), inside.copy()
        first[1:] &= ~inside[:-1]
        last[:-1] &= ~inside[1:]
        bounds = self.offsets[(self.offsets > 0) & (self.offsets < len(self.data))]
        first[bounds] = inside[bounds]
        last[bounds - 1] = inside[bounds - 1]
        starts = np.flatnonzero(first)
        return starts, np.flatnonzero(last) + 1, np.searchsorted(self.offsets, starts, "right") - 1


def text_chunks(column: pa.Array, lower: bool = False, size: int = CHUNK_BYTES) -> Iterator[Texts]:
    """The texts of an Arrow column (null: empty) in chunks of about ``size`` bytes, whole texts each."""
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return
    _, places, values = column.buffers()
    offsets = np.frombuffer(places, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(values, np.uint8) if values is not None and values.size else np.zeros(0, np.uint8)
    at = 0
    while at < len(column):
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + size, "right")) - 1)
        to = min(to, len(column))
        yield Texts(data[offsets[at] : offsets[to]], offsets[at : to + 1] - offsets[at], at, lower)
        at = to
    pa.default_memory_pool().release_unused()
