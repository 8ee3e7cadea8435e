"""Shards of bounded size by extendible hashing.

A row's shard is named by the first bits of its hash. Only a shard that is too
large is split on one more bit, so shards differ in how many bits they have,
and a table that grows splits a few shards and leaves the others as they are.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

#: Bits that one pass over the rows resolves.
PASS_BITS = 12


def _split(sizes: dict[str, int], prefix: str, depth: int, limit: int) -> Iterator[tuple[str, int]]:
    """Shards under ``prefix`` for ``sizes`` by prefixes of ``depth`` bits; those still too large have ``depth`` bits."""
    total = sum(sizes.values())
    if total <= limit or len(prefix) == depth:
        yield prefix, total
        return
    for bit in "01":
        yield from _split({k: v for k, v in sizes.items() if k[len(prefix)] == bit}, prefix + bit, depth, limit)


def directory(rows: DataFrame, bits: Column, size: Column, limit: int) -> list[tuple[str, int]]:
    """All shards as (bits, bytes). ``bits`` is a row's hash as 64 binary digits.

    A pass sums sizes for ``PASS_BITS`` further bits of the shards that are still
    too large, which is at most 4096 sums for each of them.
    """
    done, large = [], [""]
    sized = rows.select(bits.alias("bits"), size.cast("long").alias("size"))
    for depth in range(PASS_BITS, 64 + PASS_BITS, PASS_BITS):
        start, depth = depth - PASS_BITS, min(depth, 64)
        rest = sized.where(F.left("bits", F.lit(start)).isin(large)) if start else sized
        sums = rest.groupBy(F.left("bits", F.lit(depth)).alias("prefix")).agg(F.sum("size").alias("size")).collect()
        by_parent: dict[str, dict[str, int]] = {x: {} for x in large}
        for row in sums:
            by_parent[row.prefix[:start]][row.prefix] = row.size or 0
        found = [x for parent, sizes in by_parent.items() for x in _split(sizes, parent, depth, limit)]
        large = [prefix for prefix, total in found if total > limit and depth < 64]
        done += [x for x in found if x[0] not in set(large)]
        if not large:
            break
    return done


def assign(rows: DataFrame, keys: list[str], size: Column, limit: int) -> DataFrame:
    """``rows`` with ``shard`` (its bits, empty if one shard holds all) and ``shard_bytes``.

    The hash is taken of the columns ``keys``. A shard holds at most ``limit``
    bytes, as counted by ``size`` (null counts as 0), unless rows with equal keys
    are larger together: they can't be told apart and stay in one shard. Columns
    called ``shard`` or ``shard_bytes`` are replaced. An empty table has no shards.
    """
    rows = rows.drop("shard", "shard_bytes")
    bits = F.lpad(F.bin(F.xxhash64(*keys)), 64, "0")
    shards = directory(rows, bits, F.coalesce(size, F.lit(0)), limit)
    if len(shards) == 1:
        return rows.withColumns({"shard": F.lit(shards[0][0]), "shard_bytes": F.lit(shards[0][1]).cast("long")})
    # Every shard has as many entries as the longest prefix needs, as in the directory of a hash file.
    shortest, longest = min(len(x) for x, _ in shards), max(len(x) for x, _ in shards)
    table = rows.sparkSession.createDataFrame(shards, "shard string, shard_bytes long").withColumn("__start", F.left("shard", F.lit(shortest)))
    marked = rows.withColumn("__bits", F.left(bits, F.lit(longest))).withColumn("__from", F.left("__bits", F.lit(shortest)))
    return marked.join(F.broadcast(table), (F.col("__from") == F.col("__start")) & F.startswith("__bits", "shard")).drop("__bits", "__from", "__start")


def write(rows: DataFrame, path: str) -> None:
    """Write assigned ``rows`` as Parquet, a folder for each shard."""
    rows.repartition("shard").write.partitionBy("shard").parquet(path)


def read(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The rows of all shards that ``write`` has put under ``path``; ``schema`` is that of the rows written."""
    # The folder of a shard without bits has no name, which is read as null.
    return spark.read.schema(schema).parquet(path).withColumn("shard", F.coalesce("shard", F.lit(""))).select(schema.names)
