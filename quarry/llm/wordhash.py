"""64-bit hashes of all words of an Arrow string column, computed with numpy.

A word is a run of bytes that are not separators. The hash of a word is a polynomial over
its bytes, so one running sum over the text gives the hashes of all words and of their
first bytes, whatever the words' lengths.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Bytes hashed at once; bounds the memory of the running sums.
PIECE_BYTES = 1 << 20
#: Texts of a column that are handled together, in bytes.
SLICE_BYTES = 8 << 20

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))

WHITE_SPACE = np.zeros(256, bool)
WHITE_SPACE[[0x20, *range(0x09, 0x0E)]] = True

#: All ASCII characters but letters and digits separate words.
PUNCTUATION = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of unsigned 64-bit integers over the whole range, one to one."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _byte_values() -> np.ndarray:
    """A random number for each byte; capital ASCII letters have that of the small ones."""
    lowered = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint64)
    return mix((lowered + np.uint64(1)) * _BASE)


_VALUES = _byte_values()
_powers: dict[str, np.ndarray] = {}


def _power(kind: str, base: np.uint64, size: int) -> np.ndarray:
    """base**0 ... base**(size - 1) modulo 2**64, kept for the next call."""
    known = _powers.get(kind)
    if known is None or len(known) < size:
        factors = np.full(max(size, PIECE_BYTES + 1), base)
        factors[0] = 1
        known = _powers[kind] = np.multiply.accumulate(factors)
    return known[:size]


@dataclass
class Words:
    """The words of some texts: text i has those from ``first[i]`` up to ``first[i + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    def hashes(self, *prefixes: int) -> list[np.ndarray]:
        """The hash of each word, then that of its first n bytes for each n given."""
        found = [np.empty(len(self.starts), np.uint64) for _ in range(1 + len(prefixes))]
        at = 0
        while at < len(self.starts):
            low = self.starts[at]
            to = max(at + 1, np.searchsorted(self.ends, low + PIECE_BYTES, "right"))
            piece = self.data[low:self.ends[to - 1]]
            sums = np.zeros(len(piece) + 1, np.uint64)
            np.cumsum(_VALUES[piece] * _power("up", _BASE, len(piece)), out=sums[1:])
            start, end = self.starts[at:to] - low, self.ends[at:to] - low
            shift = _power("down", _INVERSE, len(piece) + 1)[start]
            for out, size in zip(found, (None, *prefixes)):
                last = end if size is None else np.minimum(end, start + size)
                out[at:to] = mix((sums[last] - sums[start]) * shift)
            at = to
        return found


def _words(data: np.ndarray, offsets: np.ndarray, separators: np.ndarray) -> Words:
    inside = ~separators[data]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    begins, ends = offsets[:-1], offsets[1:] - 1
    begins, ends = begins[begins < len(data)], ends[ends >= 0]
    first[begins] = inside[begins]
    last[ends] = inside[ends]
    starts = np.flatnonzero(first)
    return Words(data, starts, np.flatnonzero(last) + 1, np.searchsorted(starts, offsets))


def text_slices(column: pa.Array, separators: np.ndarray) -> Iterator[tuple[int, int, Words]]:
    """Slices (from row, to row, words) of a string column; null has no words."""
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data or b"", np.uint8)
    low = 0
    while low < len(column):
        high = max(low + 1, np.searchsorted(offsets, offsets[low] + SLICE_BYTES, "right") - 1)
        part = data[offsets[low]:offsets[high]]
        yield low, int(high), _words(part, offsets[low:high + 1] - offsets[low], separators)
        low = int(high)
