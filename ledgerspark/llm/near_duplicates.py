"""Groups of documents that share most of their word shingles.

Candidates come from a MinHash forest. Each of its trees is a sorted order of
the signatures, beginning at another place of them. Documents that agree on the
first values of an order are a region of that tree. In every region each
document is compared with its neighbours in the sorted order and with the
region's hub, the member that agrees with most others in all trees. A large
region is sorted in parts that agree on more values, so a group of any size
gives candidates in proportion to its documents. Candidates are confirmed on
their full shingle sets, and groups are the connected components.

The forest finds nearly all groups cheaply. An exact join then finds every link
between two of them that it missed: if all shingles are put in one order, two
linked documents share one of the first few of each. Rare shingles come first in
that order, so that a passage that many documents quote brings few together.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerspark.llm import text_blocks as tb
from ledgerspark.llm.components import components
from ledgerspark.plans.workspace import checkpoint_dir

#: Trees of the forest, and values that a region shares at least.
TREES, DEPTH = 16, 4
#: Neighbours that follow in the sorted order and are compared.
NEIGHBOURS = 3
#: Members above which a region is sorted by parts that share one value more, or two.
LARGE, HUGE = 256, 1 << 16
#: Of 64 one-bit hashes, how many may differ: for sets that share 85 % it is five, rarely more than ten.
BITS_APART = 16
#: One document of so many is sampled for frequent shingles: those that so many of the sample have, and this many at most. They only order the exact join.
SAMPLE, OFTEN, ORDERED = 16, 4, 1 << 17
#: Documents to compare up to which their ids are sent to every worker.
FEW = 1 << 20
#: Sizes of shingle sets in one class differ by less than this factor.
SIZE_STEP = 1.04
#: Holders of a shingle up to which all are compared whatever their sizes.
MEETING = 16

_rng = np.random.default_rng(5)
_FACTORS = _rng.integers(0, 2**63, TREES * DEPTH, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_TERMS = _rng.integers(0, 2**64, TREES * DEPTH, dtype=np.uint64)


def _sets(batch: pa.Array) -> Iterator[np.ndarray]:
    """The shingle hashes of each text."""
    data, offsets = tb.text_bytes(batch)
    for low, high in tb.blocks(offsets):
        part = tb.FOLD[data[offsets[low] : offsets[high]]]
        starts, ends, first = tb.words(part, offsets[low : high + 1] - offsets[low])
        yield from tb.shingle_hashes(tb.span_hashes(part, starts, ends), first)


def _signature(shingles: np.ndarray) -> np.ndarray:
    least = np.full(len(_FACTORS), 2**64 - 1, np.uint64)
    for k in range(0, len(shingles), 8192):
        np.minimum(least, (shingles[None, k : k + 8192] * _FACTORS[:, None] + _TERMS[:, None]).min(axis=1), out=least)
    return tb.mix(least)


def _long(values: list) -> pa.Array:
    return pa.array(np.array(values, np.uint64).view(np.int64))


def _sketches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Size of the shingle set, 128 bits that stand for the set, 64 one-bit hashes, and for each tree its first values and the next two."""
    steps = np.uint64(3) ** np.arange(DEPTH, dtype=np.uint64)
    weights = np.uint64(1) << np.arange(64, dtype=np.uint64)
    for batch in batches:
        sizes, first, second, bits, keys, deeper = [], [], [], [], [], []
        for shingles in _sets(batch):
            signature = _signature(shingles)
            sizes.append(len(shingles))
            first.append(tb.mix(shingles).sum(dtype=np.uint64))
            second.append(np.bitwise_xor.reduce(tb.mix(shingles + np.uint64(1))))
            bits.append(((signature & np.uint64(1)) * weights[: len(signature)]).sum(dtype=np.uint64))
            keys.append(tb.mix((signature.reshape(TREES, DEPTH) * steps).sum(axis=1, dtype=np.uint64)))
            after = np.roll(signature, -DEPTH).reshape(TREES, DEPTH)
            deeper.append((after[:, 0] & np.uint64(0x7FFFFFFF00000000)) | (after[:, 1] >> np.uint64(32)))
        at = pa.array(np.arange(len(batch) + 1, dtype=np.int32) * TREES)
        lists = [pa.ListArray.from_arrays(at, _long(x).cast(pa.int64()) if not x else pa.array(np.concatenate(x).view(np.int64))) for x in (keys, deeper)]
        yield pa.StructArray.from_arrays([pa.array(sizes, pa.int64()), _long(first), _long(second), _long(bits), *lists], ["n", "first", "second", "bits", "keys", "deeper"])


def sketch(text: Column | str) -> Column:
    """What the forest needs to know of a text."""
    return F.arrow_udf(_sketches, "struct<n:bigint,first:bigint,second:bigint,bits:bigint,keys:array<bigint>,deeper:array<bigint>>")(text)


def _shingles(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for batch in batches:
        found = list(_sets(batch))
        at = np.concatenate([[0], np.cumsum([len(x) for x in found])]).astype(np.int32)
        yield pa.ListArray.from_arrays(pa.array(at), pa.array(np.concatenate([np.zeros(0, np.uint64), *found]).view(np.int64)))


def shingles(text: Column | str) -> Column:
    """The hashes of a text's distinct shingles."""
    return F.arrow_udf(_shingles, "array<bigint>")(text)


def candidates(sets: DataFrame, similarity: int) -> DataFrame:
    """Pairs (a, b) of ``sets`` (id, n, bits, keys, deeper) that the forest finds and whose sizes allow ``similarity`` per cent."""
    trees = F.explode(F.transform("keys", lambda key, tree: F.struct(tree.alias("tree"), key.alias("key"), F.get("deeper", tree).alias("deeper"))))
    entries = sets.select("id", "n", "bits", trees.alias("t")).select("id", "n", "bits", "t.*")
    shared = entries.groupBy("tree", "key").agg(F.count("*").alias("members")).where("members > 1")
    entries = entries.join(shared, ["tree", "key"]).checkpoint()
    agreeing = entries.groupBy("id").agg(F.sum("members").alias("agreeing"))
    member = F.struct("id", "n", "bits")
    # Where members agree with equally many, trees choose different hubs.
    hubs = entries.join(agreeing, "id").groupBy("tree", "key").agg(F.max(F.struct("agreeing", F.xxhash64("id", "tree").alias("any"), "id", "n", "bits")).alias("hub"))
    part = F.when(F.col("members") > HUGE, F.col("deeper")).when(F.col("members") > LARGE, F.shiftright("deeper", 32)).otherwise(F.lit(0))
    order = Window.partitionBy("tree", "key", "part").orderBy("deeper", "id")
    beside = entries.withColumn("part", part).select(
        member.alias("x"), F.array(*[F.lead(member, k).over(order) for k in range(1, NEIGHBOURS + 1)]).alias("next")).select("x", F.explode("next").alias("y"))
    with_hub = entries.where("members > 2").join(hubs, ["tree", "key"]).select(member.alias("x"), F.struct("hub.id", "hub.n", "hub.bits").alias("y"))
    fits = (F.col("x.id") != F.col("y.id")) & (100 * F.least("x.n", "y.n") >= similarity * F.greatest("x.n", "y.n")) & (
        F.bit_count(F.col("x.bits").bitwiseXOR(F.col("y.bits"))) <= BITS_APART)
    return beside.union(with_hub).where(fits).select(F.least("x.id", "y.id").alias("a"), F.greatest("x.id", "y.id").alias("b")).distinct()


def _first_shingles(documents: DataFrame, similarity: int) -> DataFrame:
    """Rows (id, place, key) of each document's first shingles, of which documents that share ``similarity`` per cent have one in common."""
    sample = documents.where(F.pmod(F.xxhash64("doc_id"), F.lit(SAMPLE)) == 0).select(F.explode(shingles("text")).alias("key"))
    often = sample.groupBy("key").count().where(F.col("count") >= OFTEN).orderBy(F.desc("count"), "key").limit(ORDERED).toArrow()
    hashes, count = often["key"].to_numpy().view(np.uint64), often["count"].to_numpy()
    order = np.argsort(hashes)
    frequent = documents.sparkSession.sparkContext.broadcast((hashes[order], count[order]))

    @F.arrow_udf("array<bigint>")
    def first(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        hashes, count = frequent.value
        for batch in batches:
            found = [np.zeros(0, np.uint64)]
            for own in _sets(batch):
                if len(hashes):
                    at = np.minimum(np.searchsorted(hashes, own), len(hashes) - 1)
                    own = own[np.lexsort((own, np.where(hashes[at] == own, count[at], 0)))]
                # A copy, as a part would keep the whole array in memory.
                found.append(own[: len(own) + 1 + -len(own) * similarity // 100].copy() if len(own) else own)
            at = np.cumsum([len(x) for x in found]).astype(np.int32)
            yield pa.ListArray.from_arrays(pa.array(at), pa.array(np.concatenate(found).view(np.int64)))

    return documents.where("doc_id IS NOT NULL").select(F.col("doc_id").alias("id"), F.posexplode(first("text")).alias("place", "key"))


def _meetings(similarity: int) -> Column:
    """Where a document (n, place) meets others by a shingle (key, holders), for each size class of theirs: structs (goes, waits).

    Both are hashes of the shingle and of two size classes. One document goes where the other waits, so that two of one class meet only once.

    Documents of n and m shingles that share ``similarity`` per cent share at least s / (1 + s) * (n + m) of
    them, and all lie from their first common one on. So only classes are named that this place still allows.
    Where a shingle has few holders, all meet in one place.
    """
    share = similarity / 100
    class_of = lambda n: F.floor(F.log(n) / math.log(SIZE_STEP) + 1e-9).cast("int")
    own, left = class_of(F.col("n")), F.col("n") - F.col("place")
    fits = lambda other: left + 1e-6 >= share / (1 + share) * (F.col("n") + F.pow(F.lit(SIZE_STEP), other) - 1e-6)
    others = F.filter(F.sequence(class_of(F.col("n") * share) - 1, class_of(F.col("n") / share)), fits)
    at = lambda goes, waits: F.struct(goes.alias("goes"), waits.alias("waits"))
    return F.when(F.col("holders") <= MEETING, F.array(at(F.col("key"), F.col("key")))).otherwise(
        F.transform(others, lambda other: at(F.xxhash64("key", own, other), F.xxhash64("key", other, own))))


def between_groups(documents: DataFrame, members: DataFrame, similarity: int) -> DataFrame:
    """All pairs (a, b) of ``members`` (id, n, root) with different roots that may share ``similarity`` per cent: none that does is left out."""
    by_key = Window.partitionBy("key")
    shared = _first_shingles(documents, similarity).withColumn("holders", F.count("*").over(by_key)).where("holders > 1").join(members, "id")
    first = shared.withColumns({"low": F.min("root").over(by_key), "high": F.max("root").over(by_key)}).where("low < high").drop("low", "high").checkpoint()
    shared = first.select(F.inline(_meetings(similarity)), "id", "root", (F.shiftleft("n", 32) + F.col("place")).alias("size"))
    # Roots are paired before their members, so that members of one group never meet.
    roots = shared.select(F.col("waits").alias("at"), F.col("root").alias("other")).distinct()
    x = shared.withColumnRenamed("goes", "at").join(roots, "at").where("root < other").select("at", "other", F.col("id").alias("a"), F.col("size").alias("size_a"))
    y = shared.select(F.col("waits").alias("at"), F.col("root").alias("other"), F.col("id").alias("b"), F.col("size").alias("size_b"))
    n_a, n_b = F.shiftright("size_a", 32), F.shiftright("size_b", 32)
    left = lambda size: F.shiftright(size, 32) - F.col(size).bitwiseAND(2**32 - 1)
    fits = (100 * F.least(n_a, n_b) >= similarity * F.greatest(n_a, n_b)) & ((100 + similarity) * F.least(left("size_a"), left("size_b")) >= similarity * (n_a + n_b))
    met = x.join(y, ["at", "other"]).where(fits).select("a", "b").distinct()
    own = first.groupBy("id").agg(F.first("n").alias("n"), F.collect_set("key").alias("keys"))
    of = lambda side: own.select(F.col("id").alias(side), F.col("n").alias(f"n_{side}"), F.col("keys").alias(f"keys_{side}"))
    # Besides the first shingles that they have in common, two documents share at most those after the first ones.
    most = F.size(F.array_intersect("keys_a", "keys_b")) + F.ceil(F.greatest("n_a", "n_b") * similarity / 100)
    return met.join(of("a"), "a").join(of("b"), "b").where((100 + similarity) * most >= similarity * (F.col("n_a") + F.col("n_b"))).select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def _links(documents: DataFrame, pairs: DataFrame, similarity: int) -> DataFrame:
    """Those of ``pairs`` (a, b) that share ``similarity`` per cent of their shingles."""
    asked = pairs.select(F.col("a").alias("doc_id")).union(pairs.select("b")).distinct().checkpoint()
    if asked.count() <= FEW:  # then texts needn't be shuffled
        asked = F.broadcast(asked)
    held = documents.select("doc_id", "text").join(asked, "doc_id", "left_semi").select("doc_id", shingles("text").alias("set")).dropDuplicates(["doc_id"]).checkpoint()
    compared = pairs.join(held.select(F.col("doc_id").alias("a"), F.col("set").alias("x")), "a").join(held.select(F.col("doc_id").alias("b"), F.col("set").alias("y")), "b")
    common = F.size(F.array_intersect("x", "y"))
    return compared.withColumn("common", common).where(100 * F.col("common") >= similarity * (F.size("x") + F.size("y") - F.col("common"))).select("a", "b")


def groups(documents: DataFrame, similarity: int = 80) -> DataFrame:
    """The group of every document of ``documents`` (doc_id, text).

    Returns doc_id, n_shingles (distinct runs of five words, the whole text if it
    has fewer), component_id (the smallest doc_id of the group) and kept (whether
    that is the document itself). Two documents are linked if the shingles that
    they share are at least ``similarity`` per cent of those that either has.

    A text without words is linked with nothing. A null doc_id is alone: its
    component is null and it is kept. Rows with equal doc_id share one row in the
    result for each different text. No link between two groups is missed.
    """
    checkpoint_dir(documents.sparkSession)
    sketched = documents.select("doc_id", sketch("text").alias("s")).select("doc_id", "s.*").checkpoint()
    same = ["n", "first", "second"]
    # Equal sets are one class, whose smallest document stands for it.
    classes = sketched.where("n > 0 AND doc_id IS NOT NULL").groupBy(*same).agg(F.min("doc_id").alias("id"))
    sets = sketched.join(classes, same).where("doc_id = id").select("id", "n", "bits", "keys", "deeper").dropDuplicates(["id", "n", "bits"])
    pairs = candidates(sets, similarity).checkpoint()
    links = _links(documents, pairs, similarity).checkpoint()
    members = sets.select("id", "n").join(components(links), F.col("id") == F.col("node"), "left").select("id", "n", F.coalesce("root", "id").alias("root"))
    missed = _links(documents, between_groups(documents, members, similarity).checkpoint(), similarity)
    roots = components(links.union(missed))
    joined = sketched.select("doc_id", *same).join(classes, same, "left").join(roots, F.col("id") == F.col("node"), "left")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("root", "id", "doc_id"))
    return joined.select("doc_id", F.col("n").alias("n_shingles"), component.alias("component_id")).withColumn(
        "kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))).distinct()
