"""Word hashes of many texts at once, with NumPy over their joined bytes."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes that belong to words: digits, lower-case letters and all of UTF-8's longer characters.
WORD_BYTE = np.zeros(256, bool)
WORD_BYTE[[*range(48, 58), *range(97, 123), *range(128, 256)]] = True
FACTOR = 0x9E3779B97F4A7C15
_MODULUS = 1 << 64


def _powers(count: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the factor and of its inverse, modulo 2 ** 64."""
    def power(base: int) -> np.ndarray:
        steps = np.full(count, base, np.uint64)
        steps[:1] = 1
        return np.cumprod(steps, dtype=np.uint64)

    return power(FACTOR), power(pow(FACTOR, -1, _MODULUS))


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(29))


def runs(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Positions of the runs that begin at `starts`, one run after the other."""
    ends = np.cumsum(lengths)
    return np.repeat(starts - ends + lengths, lengths) + np.arange(ends[-1] if len(ends) else 0)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of the bytes between each start and end."""
    up, down = _powers(len(data))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up, out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts])


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(hash of each word, number of words before each text and after the last).
    Words are runs of word bytes; `texts` must be lower-cased, without nulls."""
    # a space after each text keeps its last word apart from the next text's first
    joined = pc.binary_join_element_wise(texts, "", " ").cast(pa.large_string())
    offsets = np.frombuffer(joined.buffers()[1], np.int64)[joined.offset : joined.offset + len(joined) + 1]
    data = np.frombuffer(joined.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]
    edges = np.flatnonzero(np.diff(WORD_BYTE[data].view(np.int8), prepend=0, append=0))
    starts, ends = edges[::2], edges[1::2]
    return span_hashes(data, starts, ends), np.searchsorted(starts, offsets)
