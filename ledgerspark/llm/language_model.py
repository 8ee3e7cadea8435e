"""A word language model in a log-frequency Bloom filter.

Words and pairs of neighbouring words are counted over the whole corpus. A count
enters the filter as its order of magnitude: an n-gram seen c times is entered
once for each power of two up to c. Texts are scored by asking the filter for one
power after another until it denies one, so an n-gram costs a few bits however
long it is. The filter has room for every n-gram. It consists of segments, ranges
of the hash space, of bounded size. For texts so short that the filter must fit a
fixed size, it is broadcast; for others each segment answers for the n-grams that
were sent to it for counting, so a larger corpus takes more tasks, not more memory.
The answers are the same.

Exact counts of words, for the reference score, go back to the texts by a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerspark.llm import text_blocks as tb
from ledgerspark.plans.workspace import checkpoint_dir

#: The end of a text, which also stands before its first word.
END = np.uint64(0x5851F42D4C957F2D)
#: The share of word pairs in the mixture.
PAIR_SHARE = 0.2
#: Bytes of text that are counted or scored together.
BLOCK_BYTES = 16 << 20
#: Bytes of text for each segment of the hash space.
SEGMENT_BYTES = 16 << 20
#: The filter is broadcast if it can't have more bytes than this.
BROADCAST_BYTES = 256 << 20
#: Bits of the filter for each entry. Four are set, all in one 64-bit cell, so about one absent entry in 100 seems present.
ENTRY_BITS = 12
#: The most entries that a byte of text can make: a text of one letter has that word and two pairs.
ENTRIES_PER_BYTE = 3


def _tokens(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of all texts, each text closed by ``END``, and where each text begins (with the end of the last)."""
    data, offsets = tb.text_bytes(texts)
    parts, counts = [], []
    for low, high in tb.blocks(offsets):
        part = tb.FOLD[data[offsets[low] : offsets[high]]]
        starts, ends, first = tb.words(part, offsets[low : high + 1] - offsets[low])
        parts.append(np.insert(tb.span_hashes(part, starts, ends), first[1:], END))
        counts.append(np.diff(first) + 1)
    return np.concatenate([np.zeros(0, np.uint64), *parts]), np.concatenate([[0], np.cumsum(np.concatenate([np.zeros(0, np.int64), *counts]))])


def _grams(token: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each token, which are even, and of each token with the one before it, which are odd.

    Pairs are only looked up in the filter, for which 48 bits tell them apart well enough.
    """
    before = np.concatenate([[END], token[:-1]]) if len(token) else token
    return token & ~np.uint64(1), tb.mix(before * np.uint64(7) + token) & ~np.uint64(0xFFFF) | np.uint64(1)


def _planes(hashes: np.ndarray) -> bytes:
    """Sorted hashes with their first bytes together, then their second bytes and so on, which compresses better."""
    return np.ascontiguousarray(hashes.view(np.uint8).reshape(-1, 8).T).tobytes()


def _hashes(planes: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(planes, np.uint8).reshape(8, -1).T).view(np.uint64).ravel()


def _packed(counts: np.ndarray) -> bytes:
    """Counts as bytes of the smallest type that holds them all, after the size of that type."""
    kind = np.min_scalar_type(int(counts.max(initial=0)))
    return bytes([kind.itemsize]) + counts.astype(kind).tobytes()


def _counts(raw: bytes) -> np.ndarray:
    return np.frombuffer(raw, f"<u{raw[0]}", offset=1).astype(np.int64)


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks of documents, each as one compressed value."""
    for block in tb.gather(batches, "text", BLOCK_BYTES):
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, block.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as writer:
            writer.write_table(block.combine_chunks())
        yield pa.RecordBatch.from_pydict({"body": pa.array([sink.getvalue().to_pybytes()], pa.binary()), "n_bytes": [int(tb.text_bytes(block["text"])[1][-1])]})


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, pa.Table]]:
    """The number and the documents of each packed block."""
    for batch in batches:
        for block, body in zip(batch["block"].to_pylist(), batch["body"], strict=True):
            yield block, pa.ipc.open_stream(body.as_buffer()).read_all()


def _cells(gram: np.ndarray, power: np.ndarray | int, cells: np.ndarray | int) -> tuple[np.ndarray, np.ndarray]:
    """Which of a segment's ``cells`` has the entry of an n-gram and a power, and the bits that it sets there."""
    x = tb.mix(gram + np.asarray(power, np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    bits = np.zeros(len(x), np.uint64)
    for k in range(4):
        bits |= np.uint64(1) << (x >> np.uint64(6 * k) & np.uint64(63))
    return ((x >> np.uint64(32)) * np.asarray(cells, np.uint64) >> np.uint64(32)).astype(np.int64), bits


def _enter(gram: np.ndarray, count: np.ndarray) -> np.ndarray:
    """The cells of a segment that holds these n-grams with the powers of two up to their counts."""
    powers = np.frexp(count.astype(float))[1]
    cells = np.zeros(-(-int(powers.sum()) * ENTRY_BITS // 64), np.uint64)
    for power in range(1, int(powers.max(initial=0)) + 1):
        at, bits = _cells(gram[powers >= power], power, len(cells))
        np.bitwise_or.at(cells, at, bits)
    return cells


@dataclass(frozen=True)
class Filter:
    """Consecutive segments of the filter: the number of the first, where the cells of each begin, and all cells."""

    segment_bits: int
    low: int
    first: np.ndarray
    cells: np.ndarray

    @staticmethod
    def of(segment_bits: int, bodies: dict[int, bytes]) -> Filter:
        """The segments with these numbers; those between them are empty."""
        low = min(bodies, default=0)
        cells = {k: np.frombuffer(bodies[k], np.uint64) for k in sorted(bodies)}
        sizes = np.zeros(max(bodies, default=-1) + 1 - low, np.int64)
        sizes[np.array([*cells], np.int64) - low] = [len(x) for x in cells.values()]
        return Filter(segment_bits, low, np.concatenate([[0], np.cumsum(sizes)]), np.concatenate([np.zeros(0, np.uint64), *cells.values()]))

    def powers(self, gram: np.ndarray) -> np.ndarray:
        """How many powers of two the filter holds for each n-gram. None for n-grams of other segments."""
        segment = (gram >> np.uint64(64 - self.segment_bits)).astype(np.int64) - self.low
        sizes, found = np.diff(self.first), np.zeros(len(gram), np.uint8)
        asked = np.flatnonzero((segment >= 0) & (segment < len(sizes)))
        asked = asked[sizes[segment[asked]] > 0]
        power = 1
        while len(asked):
            own = segment[asked]
            at, bits = _cells(gram[asked], power, sizes[own])
            asked = asked[self.cells[self.first[own] + at] & bits == bits]
            found[asked] = power
            power += 1
        return found


def typical_count(powers: np.ndarray) -> np.ndarray:
    """The geometric middle of the counts that have this many powers of two: 0, 1, 2 to 3, 4 to 7 and so on."""
    top = np.exp2(powers.astype(float))
    return np.sqrt(top / 2 * (top - 1))


def _by_segment(segment_bits: int, block: int, kind: str, grams: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
    """Sorted n-grams of a block with their counts, as one row for each segment that has any."""
    segments, cuts = np.unique(grams >> np.uint64(64 - segment_bits), return_index=True)
    n = len(segments)
    bodies = [_packed(x) for x in np.split(counts, cuts[1:])][:n]
    return pa.RecordBatch.from_pydict({"segment": pa.array(segments.astype(np.int64)), "kind": pa.array([kind] * n, pa.string()), "block": pa.array([block] * n, pa.int64()),
                                       "hashes": pa.array([_planes(x) for x in np.split(grams, cuts[1:])][:n], pa.binary()), "body": pa.array(bodies, pa.binary())})


def _sum(group: pa.Table, segment_bits: int, answers: bool) -> pa.Table:
    """A segment's totals and, for each block, the exact counts of its words in this segment.

    The segment of the filter comes with them, or if ``answers`` what it holds of each block's words and pairs.
    """
    parts, segment = [_hashes(x) for x in group["hashes"].to_pylist()], group["segment"][0].as_py()
    hashes, counts = np.concatenate(parts), np.concatenate([_counts(x) for x in group["body"].to_pylist()])
    order = np.argsort(hashes)
    hashes = hashes[order]
    new = np.concatenate([[True], hashes[1:] != hashes[:-1]])
    which, gram = np.empty(len(order), np.int64), hashes[new]
    which[order] = np.cumsum(new) - 1
    sums = np.add.reduceat(counts[order], np.flatnonzero(new))
    learnt = sums > 0
    cells = _enter(gram[learnt], sums[learnt]).tobytes()
    powers = Filter.of(segment_bits, {segment: cells}).powers(gram) if answers else None
    rows = []
    for block, kind, at in zip(group["block"].to_pylist(), group["kind"].to_pylist(), np.split(which, np.cumsum([len(x) for x in parts])[:-1]), strict=True):
        if kind == "words":
            rows.append((block, "counts", _packed(sums[at])))
        if answers:
            rows.append((block, kind, powers[at].tobytes()))
    words = sums[learnt & (gram & np.uint64(1) == 0)]
    blocks, kinds, bodies = zip(*rows, (None, "filter", None if answers else cells), strict=True)
    return pa.table({"block": pa.array(blocks, pa.int64()), "kind": pa.array(kinds), "segment": pa.array([segment] * len(blocks), pa.int64()), "body": pa.array(bodies, pa.binary()),
                     **{name: pa.array([*[None] * len(rows), int(x)], pa.int64()) for name, x in (("tokens", words.sum()), ("types", len(words)), ("once", (words == 1).sum()))}})


def _scores(group: pa.Table, tokens: int, types: int, once: int) -> pa.Table:
    """The scores of a block's documents from its texts, the counts of its words and what the filter holds."""
    parts: dict[str, list] = {"texts": [], "counts": [], "words": [], "pairs": []}
    # Segments are ranges of the hashes, so their answers in order are those of the sorted hashes.
    for row in group.select(["kind", "segment", "body"]).sort_by("segment").to_pylist():
        parts[row["kind"]].append(row["body"])
    texts = pa.ipc.open_stream(parts["texts"][0]).read_all()
    token, first = _tokens(texts["text"])
    words, pairs = (np.unique(x, return_inverse=True)[1] for x in _grams(token))
    exact = np.concatenate([_counts(x) for x in parts["counts"]])[words]
    word, pair = (typical_count(np.frombuffer(b"".join(parts[kind]), np.uint8))[at] for kind, at in (("words", words), ("pairs", pairs)))
    # Words never seen get as many tokens as there are words seen once. They are taken to be twice as many as
    # those seen, so that each is less likely than any known word.
    rest = min(0.5, (once + 1) / (tokens + 1))
    chance = np.where(word > 0, np.minimum(1, (1 - rest) * word / max(tokens, 1)), rest / (2 * (types + 1)))
    before = np.concatenate([word[first[1] - 1 : first[1]], word[:-1]])
    mixed = np.log10(PAIR_SHARE * np.minimum(1, pair / np.maximum(before, 1)) + (1 - PAIR_SHARE) * chance)
    starts, n = first[:-1], np.diff(first)
    base = np.add.reduceat(np.log10(exact + 0.1), starts) - n * np.log10(tokens + 0.1 * (types + 1))
    return pa.table({"doc_id": texts["doc_id"], "n_tokens": n, "n_known": np.add.reduceat((exact > 0).astype(np.int64), starts), "train_tokens": np.full(len(n), tokens),
                     "base_score": base, "score": np.add.reduceat(mixed, starts)})


def _look_up(blocks: DataFrame, segments: DataFrame, segment_bits: int) -> DataFrame:
    """For each block what the filter, which is broadcast, holds of its distinct words and pairs, in the order of their hashes."""
    sent = blocks.sparkSession.sparkContext.broadcast(Filter.of(segment_bits, {x.segment: x.body for x in segments.toLocalIterator()}))

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, texts in _blocks(batches):
            for kind, grams in zip(("words", "pairs"), _grams(_tokens(texts["text"])[0]), strict=True):
                yield pa.RecordBatch.from_pydict({"block": pa.array([block], pa.int64()), "kind": [kind], "segment": pa.array([0], pa.int64()),
                                                  "body": pa.array([sent.value.powers(np.unique(grams)).tobytes()], pa.binary())})

    found = blocks.select("block", "body").mapInArrow(look_up, "block long, kind string, segment long, body binary").checkpoint()
    sent.destroy()
    return found


def score(documents: DataFrame, trains: Column, broadcast_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """Log probabilities of all ``documents`` (doc_id, text), one row each, learnt from the rows where ``trains`` holds.

    Returns doc_id, n_tokens, n_known (tokens that the training texts have),
    train_tokens, base_score (log10 under word counts with 0.1 added to each) and
    score (log10 under the model in the filter). Words are those of ``text_blocks``
    with A-Z in lower case; each text ends in one more token. A null text has that
    token alone. Repeated or null ids keep their own scores. ``broadcast_bytes``
    bounds what is broadcast; it doesn't change any score.
    """
    spark = documents.sparkSession
    checkpoint_dir(spark)
    rows = documents.select("doc_id", "text", F.coalesce(trains, F.lit(False)).alias("trains"))
    blocks = rows.mapInArrow(_pack, "body binary, n_bytes long").withColumn("block", F.monotonically_increasing_id()).checkpoint()
    n_bytes = blocks.agg(F.sum("n_bytes")).first()[0] or 0
    segment_bits = max(1, (n_bytes // SEGMENT_BYTES).bit_length())
    sends = n_bytes * ENTRIES_PER_BYTE * ENTRY_BITS // 8 <= broadcast_bytes

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, texts in _blocks(batches):
            token, first = _tokens(texts["text"])
            learnt = np.repeat(texts["trains"].to_numpy(), np.diff(first))
            for kind, grams in zip(("words", "pairs"), _grams(token), strict=True):
                found, at = np.unique(grams, return_inverse=True)
                yield _by_segment(segment_bits, block, kind, found, np.bincount(at[learnt], minlength=len(found)))

    def total(group: pa.Table) -> pa.Table:
        return _sum(group, segment_bits, answers=not sends)

    counted = blocks.mapInArrow(count, "segment long, kind string, block long, hashes binary, body binary").groupBy("segment").applyInArrow(
        total, "block long, kind string, segment long, body binary, tokens long, types long, once long").checkpoint()
    totals = [x or 0 for x in counted.agg(F.sum("tokens"), F.sum("types"), F.sum("once")).first()]
    known = blocks.select("block", F.lit("texts").alias("kind"), F.lit(0).cast("long").alias("segment"), "body").unionByName(
        counted.where("block IS NOT NULL").select("block", "kind", "segment", "body"))
    if sends:
        known = known.unionByName(_look_up(blocks, counted.where("block IS NULL").select("segment", "body"), segment_bits))
    result = StructType([documents.schema["doc_id"]]).add("n_tokens", "long").add("n_known", "long").add("train_tokens", "long").add("base_score", "double").add("score", "double")

    def scores(group: pa.Table) -> pa.Table:
        return _scores(group, *totals)

    return known.groupBy("block").applyInArrow(scores, result)
