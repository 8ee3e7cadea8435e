"""Packing of tokenised documents into sequences of one length with little padding.

Documents are cut into pieces of at most one sequence. Only the histogram of
piece lengths is planned as a whole, and it has no more entries than a
sequence has tokens: lengths are placed longest first, each into the emptiest
packing pattern with room for it, for as many sequences at once as the counts
allow. The pieces then find their places by their rank among the pieces of
equal length.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerspark.llm import bpe
from ledgerspark.plans.workspace import checkpoint_dir

#: Groups in which pieces of equal length are ranked.
RANK_GROUPS = 64


def cut(text: Column | str, vocabulary: str, end_id: int, size: int = 4096) -> Column:
    """Pieces of a tokenised document: ``array<struct<start, length, ids_crc32, doc_tokens>>``.

    The document is its ids followed by ``end_id``, so a null or empty text is
    one piece with that id alone. A longer document than ``size`` is cut into
    full pieces and a rest. ``ids_crc32`` is the CRC-32 of the piece's ids as
    little-endian 32-bit integers.
    """
    kind = pa.struct([(x, pa.int64()) for x in ("start", "length", "ids_crc32", "doc_tokens")])

    @F.arrow_udf("array<struct<start:bigint,length:bigint,ids_crc32:bigint,doc_tokens:bigint>>")
    def pieces(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        end = np.array([end_id], "<u4").tobytes()
        for batch in batches:
            rows, ends = [], [0]
            for ids, at in bpe.encoded(batch, vocabulary):
                raw, at = ids.astype("<u4").tobytes(), at.tolist()
                for low, high in zip(at[:-1], at[1:], strict=True):
                    total = high - low + 1
                    for start in range(0, total, size):
                        stop = min(start + size, total)
                        crc = zlib.crc32(raw[4 * (low + start) : 4 * (low + min(stop, total - 1))])
                        rows.append((start, stop - start, zlib.crc32(end, crc) if stop == total else crc, total))
                    ends.append(len(rows))
            columns = np.array(rows, np.int64).reshape(-1, 4).T
            yield pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.StructArray.from_arrays([pa.array(x) for x in columns], fields=list(kind)))

    return pieces(text)


def plan(counts: dict[int, int], size: int) -> list[tuple[int, int, int, int, int]]:
    """Places for all pieces, as rows (length, first rank, pieces, first sequence, offset in the sequence).

    ``counts`` has the number of pieces of each length. A row places pieces of
    consecutive ranks into consecutive sequences, at the same offset.
    """
    room: dict[int, list[tuple[int, list[int]]]] = defaultdict(list)  # patterns and how many sequences have them, by free tokens
    for length in sorted(counts, reverse=True):
        left, free = counts[length], size
        while left:
            while free >= length and not room[free]:
                free -= 1
            if free >= length:
                sequences, pattern = room[free].pop()
            else:
                free, sequences, pattern = size, left, []
            used = min(sequences, left)
            if used < sequences:
                room[free].append((sequences - used, pattern))
            room[free - length].append((used, [*pattern, length]))
            left -= used
    places, ranks, first = [], defaultdict(int), 0
    for _, patterns in sorted(room.items()):
        for sequences, pattern in patterns:
            offset = 0
            for length in pattern:
                places.append((length, ranks[length], sequences, first, offset))
                ranks[length] += sequences
                offset += length
            first += sequences
    return places


def pack(pieces: DataFrame, size: int = 4096, length: str = "length") -> DataFrame:
    """``pieces`` with the columns ``sequence_id`` and ``offset`` (both long): where each piece lies.

    Every row of ``pieces`` is placed once; rows that are alike are placed
    separately. Sequences hold at most ``size`` tokens and have no gaps between
    pieces. A length that is null, below one or above ``size`` is an error. Input
    columns called ``sequence_id`` or ``offset`` are replaced. The input is read
    twice and must give the same rows both times.
    """
    spark = pieces.sparkSession
    pieces = pieces.drop("sequence_id", "offset")
    held = pieces.withColumn("__length", F.when(F.col(length).between(1, size), F.col(length).cast("int")).otherwise(
        F.raise_error(F.lit(f"a piece must have 1 to {size} tokens")).cast("int")))
    held = held.withColumn("__group", F.pmod(F.xxhash64(*[F.col(f"`{c}`") for c in pieces.columns]), F.lit(RANK_GROUPS)).cast("int"))
    # At most size * RANK_GROUPS rows, whatever the input.
    counts = held.groupBy("__length", "__group").count().toPandas().sort_values(["__length", "__group"])
    totals = counts.groupby("__length")["count"].sum()
    counts["__before"] = counts.groupby("__length")["count"].cumsum() - counts["count"]
    places = plan({int(k): int(v) for k, v in totals.items()}, size)
    before = spark.createDataFrame(counts[["__length", "__group", "__before"]], "__length int, __group int, __before long")
    found = spark.createDataFrame(places, "__length int, __low long, __count long, __sequence long, __offset long")
    ranked = held.withColumn("__rank", F.row_number().over(Window.partitionBy("__length", "__group").orderBy(*[F.col(f"`{c}`") for c in pieces.columns])) - 1)
    ranked = ranked.join(F.broadcast(before), ["__length", "__group"]).withColumn("__rank", F.col("__rank") + F.col("__before"))
    placed = ranked.join(F.broadcast(found.withColumnRenamed("__length", "__of")), (F.col("__length") == F.col("__of")) & (F.col("__rank") >= F.col("__low")) & (
        F.col("__rank") < F.col("__low") + F.col("__count")))
    return placed.select(*[F.col(f"`{c}`") for c in pieces.columns], (F.col("__sequence") + F.col("__rank") - F.col("__low")).alias("sequence_id"),
                         F.col("__offset").alias("offset"))


def pack_documents(documents: DataFrame, vocabulary: str, end_id: int = 2, size: int = 4096) -> DataFrame:
    """Tokenise ``documents`` (doc_id, text) and pack them whole: one row for each piece.

    Returns doc_id, start, length, ids_crc32, doc_tokens, sequence_id and offset.
    Rows that repeat a document are packed as often as they occur.
    """
    checkpoint_dir(documents.sparkSession)
    pieces = documents.select("doc_id", F.explode(cut("text", vocabulary, end_id, size)).alias("piece")).select("doc_id", "piece.*")
    return pack(pieces.checkpoint(), size)  # tokenised once, though the packing reads the pieces twice
