"""Vectorised word hashing over Arrow string columns.

A text is handled as its UTF-8 bytes.  Words are the runs between separator
bytes; every word gets a 64-bit hash that ignores the case of A-Z.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Space, tab, line feed, vertical tab, form feed and carriage return.
WHITE_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
#: Every ASCII character that is not a letter.
NON_LETTERS = np.array([b < 0x80 and not chr(b).isalpha() for b in range(256)])

#: Bytes of texts handled together; their words and hashes take many times as much memory.
SLICE_BYTES = 1_000_000

_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _byte_values() -> np.ndarray:
    values = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
    values[ord("A"):ord("Z") + 1] = values[ord("a"):ord("z") + 1]
    return values


_VALUES = _byte_values()


def _powers(base: int, n: int) -> np.ndarray:
    powers = np.full(n, base, dtype=np.uint64)
    powers[0] = 1
    return np.multiply.accumulate(powers)


def slices(texts: pa.Array, most: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of `texts` that hold about `most` bytes each (one row at least)."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy(zero_copy_only=False)
    ends, start = np.cumsum(sizes), 0
    while start < len(ends):
        done = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, done + most, side="right")))
        yield start, stop
        start = stop


def word_hashes(texts: pa.Array, separators: np.ndarray = WHITE_SPACE, prefix: int = 0) -> tuple[np.ndarray, ...]:
    """(hashes, owners) of all words of all texts, in order.

    `owners` holds each word's row in `texts`; a null text has no words.  With
    `prefix`, a third array hashes only the first `prefix` bytes of each word.
    """
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    n = int(offsets[-1] - offsets[0])
    if n == 0:
        return (np.empty(0, np.uint64), np.empty(0, np.int64)) + ((np.empty(0, np.uint64),) if prefix else ())
    data = np.frombuffer(texts.buffers()[2], dtype=np.uint8)[offsets[0]:offsets[-1]]
    offsets = offsets - offsets[0]
    inside = np.zeros(n + 1, dtype=bool)
    np.logical_not(separators[data], out=inside[:n])
    first = np.zeros(n + 1, dtype=bool)
    first[offsets] = True
    before = np.concatenate(([False], inside[:-1]))
    starts = np.flatnonzero(inside & (first | ~before))
    ends = np.flatnonzero(before & (first | ~inside))
    sums = np.zeros(n + 1, dtype=np.uint64)
    np.cumsum(_VALUES[data] * _powers(_BASE, n), out=sums[1:])
    scale = _powers(_INVERSE, n)[starts]
    owners = np.searchsorted(offsets, starts, side="right") - 1
    hashes = mix((sums[ends] - sums[starts]) * scale)
    if not prefix:
        return hashes, owners
    return hashes, owners, mix((sums[np.minimum(ends, starts + prefix)] - sums[starts]) * scale)
