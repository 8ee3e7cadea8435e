"""Words of many texts at once: NumPy work on the UTF-8 bytes of Arrow columns.

A word is a run of characters other than space and tab to carriage return.
All of these are single bytes in UTF-8, so words are found and hashed on the
bytes, without a Python object for each word.
"""

from __future__ import annotations

import functools
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
FOLD = np.arange(256, dtype=np.uint8)
FOLD[65:91] += 32  # A-Z

_rng = np.random.default_rng(20240229)
_BYTE = _rng.integers(0, 2**64, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15
#: Bytes that are hashed at a time; a longer text is a block of its own.
BLOCK_BYTES = 1 << 20
#: Bytes of a span up to which it is hashed together with others.
SHORT = 64


def text_bytes(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts end to end, and where each begins (with the end of the last). Null texts are empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[at[0] : at[-1]], at - at[0]


def blocks(offsets: np.ndarray, limit: int = BLOCK_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of texts that have at most ``limit`` bytes together, or hold one longer text."""
    low = 0
    while low < len(offsets) - 1:
        high = max(low + 1, int(np.searchsorted(offsets, offsets[low] + limit, "right")) - 1)
        yield low, high
        low = high


def words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of all words, and for each text the number of words before it (with the total at the end)."""
    inside = ~SPACE[data]
    joined = np.zeros(len(data) + 1, bool)  # whether a byte continues the text and word of the byte before it
    joined[1:-1] = inside[:-1] & inside[1:] if len(data) else False
    joined[offsets] = False
    starts = np.flatnonzero(inside & ~joined[:-1])
    ends = np.flatnonzero(inside & ~joined[1:]) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finaliser of SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@functools.lru_cache(maxsize=1)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    steps = [np.full(n, x % 2**64, np.uint64) for x in (_BASE, pow(_BASE, -1, 2**64))]
    for x in steps:
        x[0] = 1
    return np.cumprod(steps[0]), np.cumprod(steps[1])


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span of bytes, the same wherever the span stands: for short ones, differences of one running sum."""
    powers, inverses = _powers(max(BLOCK_BYTES, 1 << int(len(data)).bit_length()))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE[data] * powers[: len(data)], out=sums[1:])
    found = mix((sums[ends] - sums[starts]) * inverses[starts] + (ends - starts).astype(np.uint64))
    # Sums of powers cancel out for some long and regular spans, so these are hashed one by one.
    for k in np.flatnonzero(ends - starts > SHORT).tolist():
        found[k] = xxhash.xxh3_64_intdigest(data[starts[k] : ends[k]].tobytes())
    return found


def shingle_hashes(word: np.ndarray, first: np.ndarray, width: int = 5) -> Iterator[np.ndarray]:
    """For each text the distinct hashes of its runs of ``width`` words; all its words as one run if it has fewer."""
    step = [np.uint64(pow(_BASE, k, 2**64)) for k in range(width)]
    runs = np.zeros(max(0, len(word) - width + 1), np.uint64)
    for k in range(width):
        runs += word[k : k + len(runs)] * step[k]
    runs = mix(runs)
    for low, high in zip(first[:-1].tolist(), first[1:].tolist(), strict=True):
        n = high - low
        if n >= width:
            yield np.unique(runs[low : high - width + 1])
        elif n:
            yield mix(np.array([sum(int(word[low + k]) * int(step[k]) for k in range(n)) % 2**64 ^ n], np.uint64))
        else:
            yield np.zeros(0, np.uint64)


def gather(batches: Iterable[pa.RecordBatch], column: str, limit: int) -> Iterator[pa.Table]:
    """Batches joined into tables whose ``column`` has at most ``limit`` bytes, or that hold one longer text."""
    held: list[pa.RecordBatch] = []
    size = 0
    for batch in batches:
        _, offsets = text_bytes(batch[column])
        for low, high in blocks(offsets, limit):
            more = int(offsets[high] - offsets[low])
            if held and size + more > limit:
                yield pa.Table.from_batches(held)
                held, size = [], 0
            held.append(batch.slice(low, high - low))
            size += more
    if held:
        yield pa.Table.from_batches(held)
