"""Fingerprints of texts that stay comparable however unequal the texts are.

A fingerprint keeps the hash of every shingle (a run of characters) that lies
below a fixed fraction of the range of hashes. Its size follows the text's, so
two fingerprints tell how much of the smaller text lies in the larger one, and
the fingerprint of texts put together follows from their fingerprints. A text
with few shingles also keeps its smallest hashes above the fraction.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerspark.llm import text_blocks as tb

#: Bytes in a shingle. A shorter text is one shingle.
WIDTH = 12
#: One in this many hashes is kept.
SCALE = 32
#: A fingerprint keeps this many hashes at least, or all there are.
LEAST = 48
#: Hashes are 48 bits long: 12 hexadecimal digits.
BITS, DIGITS = 48, 12


def _hashes(data: np.ndarray, offsets: np.ndarray) -> Iterator[np.ndarray]:
    """The hashes of all shingles of each text, in the order of the texts."""
    value = tb._BYTE[data]
    width = 1
    while width * 2 <= WIDTH:  # hashes of 2, 4 and 8 bytes, each from two halves
        value = tb.mix(value[: max(0, len(value) - width)] * np.uint64(3) + value[width:])
        width *= 2
    rest = WIDTH - width
    value = tb.mix(value[: max(0, len(value) - rest)] * np.uint64(5) + value[rest:]) >> np.uint64(64 - BITS)
    for low, high in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True):
        if high - low >= WIDTH:
            yield value[low : high - WIDTH + 1]
        else:
            yield tb.span_hashes(data[low:high], np.array([0]), np.array([high - low])) >> np.uint64(64 - BITS) if high > low else value[:0]


def _sketch(hashes: np.ndarray) -> np.ndarray:
    kept = np.unique(hashes[hashes < (1 << BITS) // SCALE])
    return kept if len(kept) >= LEAST else np.unique(hashes)[:LEAST]


def _fingerprints(texts: pa.Array) -> Iterator[np.ndarray]:
    """The kept hashes of each text."""
    data, offsets = tb.text_bytes(texts)
    for low, high in tb.blocks(offsets):
        yield from map(_sketch, _hashes(data[offsets[low] : offsets[high]], offsets[low : high + 1] - offsets[low]))


def _written(hashes: np.ndarray) -> str:
    return hashes.astype(">u8").view(np.uint8).reshape(-1, 8)[:, 8 - BITS // 8 :].tobytes().hex()


def fingerprint(text: Column | str) -> Column:
    """The fingerprint of a whole text: its kept hashes in ascending order, 12 hexadecimal digits each.

    Equal texts have equal fingerprints. A null or empty text has an empty one.
    """

    @F.arrow_udf("string")
    def sketches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array(map(_written, _fingerprints(batch)), pa.string())

    return sketches(text)


def compare(text: Column | str, *others: Column | str) -> Column:
    """The ``fingerprint`` of a text, and of each of ``others`` the fingerprint and its ``likeness`` to that of the text.

    A struct of ``fingerprint`` and ``others``, an array of structs (fingerprint, likeness). One pass over all texts.
    """

    @F.arrow_udf("struct<fingerprint:string,others:array<struct<fingerprint:string,likeness:double>>>")
    def compared(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for columns in batches:
            own, found = [], []
            for first, *rest in zip(*map(_fingerprints, columns), strict=True):
                own.append(_written(first))
                found.append([{"fingerprint": _written(x), "likeness": _containment(first, x)} for x in rest])
            kind = pa.list_(pa.struct([("fingerprint", pa.string()), ("likeness", pa.float64())]))
            yield pa.StructArray.from_arrays([pa.array(own, pa.string()), pa.array(found, kind)], ["fingerprint", "others"])

    return compared(text, *others)


def _read(fingerprint: str | None) -> np.ndarray:
    raw = np.frombuffer(bytes.fromhex(fingerprint or ""), np.uint8).reshape(-1, BITS // 8)
    return np.concatenate([np.zeros((len(raw), 8 - BITS // 8), np.uint8), raw], axis=1).reshape(-1).view(">u8").astype(np.uint64)


def _reach(hashes: np.ndarray) -> int:
    """Up to which hash a fingerprint is complete."""
    floor = (1 << BITS) // SCALE
    if len(hashes) < LEAST:
        return 1 << BITS
    return max(floor, int(hashes[-1]) + 1)


def _containment(a: np.ndarray, b: np.ndarray) -> float:
    if not len(a) or not len(b):
        return float(len(a) == len(b))
    reach = np.uint64(min(_reach(a), _reach(b)))
    a, b = a[a < reach], b[b < reach]
    return len(np.intersect1d(a, b, assume_unique=True)) / max(1, min(len(a), len(b)))


def likeness(a: Column | str, b: Column | str) -> Column:
    """How much of the smaller text lies in the other, by their fingerprints: 0 to 1.

    Two empty texts are alike, an empty and another text are not.
    """

    @F.arrow_udf("double")
    def shares(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for x, y in batches:
            yield pa.array([_containment(_read(p), _read(q)) for p, q in zip(x.to_pylist(), y.to_pylist(), strict=True)], pa.float64())

    return shares(a, b)


def merged(fingerprints: list[str]) -> str:
    """The fingerprint of all texts together, but for shingles across their borders."""
    every = np.concatenate([np.zeros(0, np.uint64), *map(_read, fingerprints)])
    return _written(_sketch(every))
