"""Short codes for vectors: each part of a vector is named by the nearest entry of a codebook.

The codebooks are fitted by a few rounds of assigning all parts and averaging
them. From one round to the next every part keeps a short list of its closest
entries in order, with a lower bound of its distance to each, and one outer
bound for all entries that are not listed. Moved entries lower the bounds by as
much as they moved. While the distance to a part's own entry stays below the
other bounds, that entry is still the nearest one, and nothing else is computed.
Otherwise the listed entries that could be nearer are compared in whole numbers,
and all entries only if the outer bound doesn't help. The lists get shorter when
few parts need their ends.
"""

from __future__ import annotations

import functools
import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspark.operators.sizing import bounded_broadcast
from ledgerspark.plans.workspace import new_run_dir

PARTS, ENTRIES, ROUNDS = 4, 256, 4
#: A component x becomes the whole number floor(SCALE * x).
SCALE = 1024
#: Whole numbers below this have squared distances that fit 64 bits.
LARGEST = 2**26
#: Entries on a part's list at first and at least, and the share of parts that a shorter list must suffice for.
LISTED, LEAST_LISTED, SUFFICES = 16, 4, 0.95

_STATE = "vec_id {id}, label {label}, vector binary, near binary, low binary, codes binary, needed binary, error long"


def _rows(column: pa.Array, kind: str, *shape: int) -> np.ndarray:
    """A binary column whose values have one length, as an array with a row for each value."""
    size = np.dtype(kind).itemsize * int(np.prod(shape))
    _, offsets, data = column.buffers()
    if not len(column):
        return np.zeros((0, *shape), kind)
    first = np.frombuffer(offsets, np.int32)[column.offset]
    return np.frombuffer(data, np.uint8)[first : first + size * len(column)].view(kind).reshape(len(column), *shape)


def _binary(values: np.ndarray) -> pa.Array:
    raw = np.ascontiguousarray(values).reshape(len(values), -1).view(np.uint8)
    offsets = np.arange(len(values) + 1, dtype=np.int32) * raw.shape[1]
    return pa.Array.from_buffers(pa.binary(), len(values), [None, pa.py_buffer(offsets), pa.py_buffer(raw)])


def squares(x: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Exact squared distances of every row of ``x`` to every entry."""
    top = 2 * max(1, int(np.abs(x).max(initial=0)), int(np.abs(entries).max(initial=0)))
    if top * top * x.shape[1] < 2**52:  # then double precision is exact, and faster
        x, entries = x.astype(float), entries.astype(float)
    return ((x * x).sum(axis=1)[:, None] + (entries * entries).sum(axis=1)[None] - 2 * (x @ entries.T)).astype(np.int64)


def _root(squared: np.ndarray) -> np.ndarray:
    """A whole number at most as large as the root of each value."""
    return np.maximum(np.sqrt(squared.astype(float)) * (1 - 1e-12) - 1e-6, 0).astype(np.int32)


def rank_all(x: np.ndarray, entries: np.ndarray, listed: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``listed`` nearest entries of each row in order (ties to the lower index), the bounds with the outer one last, and the least squared distance."""
    found = squares(x, entries)
    order = np.argsort(found, axis=1, kind="stable")[:, : listed + 1]
    held = np.take_along_axis(found, order, axis=1)
    near, low = order[:, :listed].astype(np.uint8), _root(held)
    if len(entries) <= listed:  # all are listed
        low = np.concatenate([low, np.full((len(x), 1), 2**31 - 1, np.int32)], axis=1)
    return near, low, held[:, 0]


def keep_or_rank(x: np.ndarray, entries: np.ndarray, moved: np.ndarray, near: np.ndarray, low: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """What ``rank_all`` gives, from the lists and bounds of the round before, and how many entries each row had to look at.

    ``moved`` has a whole number for each entry that is at least as large as the distance it moved.
    """
    near, n = near.copy(), near.shape[1]
    all_listed = low[:, -1:] == 2**31 - 1
    low = np.maximum(np.concatenate([low[:, :-1] - moved[near], np.where(all_listed, low[:, -1:], low[:, -1:] - moved.max(initial=0))], axis=1), 0)
    beyond = np.minimum.accumulate(low[:, ::-1], axis=1)[:, ::-1].astype(np.int64)  # bound of everything from each place on
    own = x.astype(np.int64) - entries[near[:, 0]]
    least = (own * own).sum(axis=1)
    certain = least[:, None] < beyond[:, 1:] ** 2
    needed = np.where(certain.any(axis=1), certain.argmax(axis=1) + 1, n + 1)
    low[:, 0] = _root(least)
    for k in np.unique(needed[(needed > 1) & (needed <= n)]).tolist():
        at = np.flatnonzero(needed == k)
        apart = x[at, None].astype(np.int64) - entries[near[at, :k]]
        found = (apart * apart).sum(axis=2)
        order = np.lexsort((near[at, :k], found), axis=-1)
        near[at, :k], found = np.take_along_axis(near[at, :k], order, axis=1), np.take_along_axis(found, order, axis=1)
        low[at, :k], least[at] = _root(found), found[:, 0]
    rest = np.flatnonzero(needed > n)
    if len(rest):
        near[rest], low[rest], least[rest] = rank_all(x[rest], entries, n)
    return near, low.astype(np.int32), least, np.minimum(needed, n + 1)


def _assign(batches: Iterator[pa.RecordBatch], entries: np.ndarray, moved: np.ndarray | None, held: int, listed: int) -> Iterator[pa.RecordBatch]:
    """All parts of all vectors assigned to their nearest ``entries`` (part, entry, position); ``held`` is the length of the lists read."""
    width = entries.shape[2]
    for batch in batches:
        x = _rows(batch["vector"], "<i4", PARTS, width)
        near, low = np.zeros((len(x), PARTS, listed), np.uint8), np.zeros((len(x), PARTS, listed + 1), np.int32)
        least, needed = np.zeros((len(x), PARTS), np.int64), np.zeros((len(x), PARTS), np.uint8)
        for part in range(PARTS):
            if moved is None:
                near[:, part], low[:, part], least[:, part] = rank_all(x[:, part], entries[part], listed)
                continue
            before, bounds = _rows(batch["near"], "u1", PARTS, held)[:, part], _rows(batch["low"], "<i4", PARTS, held + 1)[:, part]
            if listed < held:  # what leaves the list is covered by the outer bound
                before, bounds = before[:, :listed], np.concatenate([bounds[:, :listed], bounds[:, listed:].min(axis=1, keepdims=True)], axis=1)
            near[:, part], low[:, part], least[:, part], needed[:, part] = keep_or_rank(x[:, part], entries[part], moved[part], before, bounds)
        yield pa.RecordBatch.from_arrays([batch["vec_id"], batch["label"], batch["vector"], *map(_binary, (near, low, near[:, :, 0], needed)), pa.array(least.sum(axis=1))],
                                         ["vec_id", "label", "vector", "near", "low", "codes", "needed", "error"])


def _sums(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    """Rows (part, entry, n, sums) of each batch, and as part -1 how many parts needed so many entries."""
    for batch in batches:
        x, codes, needed = _rows(batch["vector"], "<i4", PARTS, width), _rows(batch["codes"], "u1", PARTS), _rows(batch["needed"], "u1", PARTS)
        keys, counts, sums = [], [], []
        for part in range(PARTS if len(x) else 0):
            order = np.argsort(codes[:, part], kind="stable")
            found, first, n = np.unique(codes[order, part], return_index=True, return_counts=True)
            keys += [(part, int(c)) for c in found]
            counts.append(n)
            sums.append(np.add.reduceat(x[order, part].astype(np.int64), first, axis=0))
        found, n = np.unique(needed, return_counts=True)
        keys += [(-1, int(c)) for c in found]
        every = np.concatenate([*sums, np.zeros((len(found), width), np.int64)])
        yield pa.RecordBatch.from_pydict({
            "part": pa.array([p for p, _ in keys], pa.int32()), "entry": pa.array([e for _, e in keys], pa.int32()), "n": pa.array(np.concatenate([*counts, n]), pa.int64()),
            "sums": pa.ListArray.from_arrays(pa.array(np.arange(len(keys) + 1, dtype=np.int32) * width), pa.array(every.ravel()))})


def _whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The vectors as whole numbers."""
    for batch in batches:
        values = np.floor(np.asarray(batch["embedding"].flatten()).astype(float) * SCALE)
        if len(values) and np.abs(values).max() >= LARGEST:
            raise ValueError(f"components from {LARGEST // SCALE} on are not supported")
        yield pa.RecordBatch.from_arrays([batch["vec_id"], batch["label"], _binary(values.astype("<i4").reshape(len(batch), -1))], ["vec_id", "label", "vector"])


def encode(vectors: DataFrame) -> DataFrame:
    """The code of each of ``vectors`` (vec_id, embedding: array of float or double, label).

    Returns vec_id, label, codes (binary, a byte for each part), error (the squared
    distance in whole numbers) and codebooks_sha256 (of all final entries' components
    as decimal numbers joined by commas). The codebooks start from the vectors with
    the smallest vec_id, fewer than 256 if there are no more. Vectors that are null or have
    a null or non-finite component are left out. All others must have one length that four
    divides and components below 65,536; anything else is an error. Repeated rows are vectors of their own.
    """
    spark = vectors.sparkSession
    usable = F.col("embedding").isNotNull() & F.forall("embedding", lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    kept = vectors.where(usable).select("vec_id", "label", "embedding")
    ids = {"id": vectors.schema["vec_id"].dataType.simpleString(), "label": vectors.schema["label"].dataType.simpleString()}
    sizes = [row.size for row in kept.select(F.size("embedding").alias("size")).distinct().limit(2).collect()]
    if not sizes:
        return kept.select("vec_id", "label", F.lit(b"").alias("codes"), F.lit(0).cast("long").alias("error"), F.sha2(F.lit(""), 256).alias("codebooks_sha256"))
    if len(sizes) > 1 or not sizes[0] or sizes[0] % PARTS:
        raise ValueError(f"vectors must have one length that {PARTS} divides, not {sizes}")
    width = sizes[0] // PARTS
    folder, state = new_run_dir(spark, "vector-codes"), kept.mapInArrow(_whole, "vec_id {id}, label {label}, vector binary".format(**ids))
    first = state.orderBy(F.asc_nulls_last("vec_id"), "vector").limit(ENTRIES).select("vector").toArrow()["vector"].to_pylist()
    entries = np.array([np.frombuffer(x, "<i4").reshape(PARTS, width) for x in first], np.int64).transpose(1, 0, 2)
    moved, held, listed = None, 0, min(LISTED, entries.shape[1])
    for turn in range(ROUNDS + 1):
        assign = functools.partial(_assign, entries=entries, moved=moved, held=held, listed=listed)
        state.mapInArrow(assign, _STATE.format(**ids)).write.parquet(f"{folder}/{turn}")
        state = spark.read.parquet(f"{folder}/{turn}")
        if turn:  # the state before is no longer needed
            old = spark._jvm.org.apache.hadoop.fs.Path(f"{folder}/{turn - 1}")
            old.getFileSystem(spark._jsc.hadoopConfiguration()).delete(old, True)
        if turn == ROUNDS:
            break
        # At most PARTS * ENTRIES rows and one for each length of a list.
        sums = state.select("vector", "codes", "needed").mapInArrow(functools.partial(_sums, width=width), "part int, entry int, n long, sums array<long>").groupBy(
            "part", "entry").agg(F.sum("n").alias("n"), F.array(*[F.sum(F.get("sums", F.lit(k))) for k in range(width)]).alias("sums")).collect()
        before, entries, needed = entries, entries.copy(), np.zeros(LISTED + 2, np.int64)
        for row in sums:
            if row.part >= 0:
                entries[row.part, row.entry] = [x // row.n for x in row.sums]
            else:
                needed[row.entry] = row.n
        step = entries - before
        moved, held = np.ceil(np.sqrt((step * step).sum(axis=2).astype(float)) * (1 + 1e-12) + 1e-6).astype(np.int64), listed
        if turn:
            listed = min(listed, max(min(LEAST_LISTED, listed), int(np.searchsorted(needed.cumsum(), SUFFICES * needed.sum()))))
    digest = hashlib.sha256(",".join(map(str, entries.ravel().tolist())).encode()).hexdigest()
    return state.select("vec_id", "label", "codes", "error", F.lit(digest).alias("codebooks_sha256"))


def with_label_errors(codes: DataFrame) -> DataFrame:
    """``codes`` with label_error, the error of all vectors of the same label together. Null labels are one label."""
    sums = codes.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    return codes.join(bounded_broadcast(sums), F.col("label").eqNullSafe(F.col("of")), "left").drop("of")
