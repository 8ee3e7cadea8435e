"""Passages of benchmark items inside documents: a set join on shingles, filtered by prefix.

Each item is cut into windows of consecutive words. If a document holds a
window, it holds every shingle of it. So one shingle of each window is enough
to find all places where the window can stand, and the rarest one finds the
fewest. Shingles are ordered by how often the documents hold them. The place of
the shingle in the window tells where the window would begin, and there it is
compared word by word.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerspark.plans.workspace import checkpoint_dir

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: What separates words: ASCII characters other than letters and digits.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
#: Words in a shingle. A shorter window is one shingle.
WIDTH = 3
#: Windows that are sent to every worker at a time, about 150 bytes each. More are searched for in several passes.
WINDOWS_PER_PASS = 200_000


def words(text: Column | str) -> Column:
    """Runs of ASCII letters and digits and of characters beyond ASCII, with A-Z in lower case. A null text has none."""
    found = F.array_remove(F.split(text, BETWEEN_WORDS), "")
    ascii_only = lambda w: F.octet_length(w) == F.char_length(w)
    return F.coalesce(F.transform(found, lambda w: F.when(ascii_only(w), F.lower(w)).otherwise(F.translate(w, UPPER, LOWER))), F.array().cast("array<string>"))


def _shingle(held: str, at: Column, width: Column | int) -> Column:
    """The hash of ``width`` words of column ``held`` from place ``at`` (0-based)."""
    return F.xxhash64(F.lit(width), *[F.when(F.lit(width) > k, F.get(held, at + k)) for k in range(WIDTH)])


def item_windows(items: DataFrame, window: int) -> DataFrame:
    """Rows (item_id, words): each run of ``window`` consecutive words of each item, or all its words if it has fewer."""
    starts = F.sequence(F.lit(1), F.greatest(F.size("held") - window + 1, F.lit(1)))
    held = items.select("item_id", words("text").alias("held")).where(F.size("held") > 0)
    return held.select("item_id", F.explode(F.transform(starts, lambda at: F.slice("held", at, window))).alias("words"))


def occurrences(documents: DataFrame, windows: DataFrame) -> DataFrame:
    """All places where ``documents`` (text_id, held: array of words) hold one of ``windows`` (words).

    Returns text_id, start (0-based), length and words, each place once.
    """
    checkpoint_dir(documents.sparkSession)
    n, widths = windows.agg(F.count("*"), F.sort_array(F.collect_set(F.least(F.size("words"), F.lit(WIDTH))))).first()
    # At most WIDTH widths. Without any window the search finds nothing.
    widths = widths or [WIDTH]
    passes = -(-n // WINDOWS_PER_PASS) or 1
    width = F.least(F.size("words"), F.lit(WIDTH))
    places = F.transform(F.sequence(F.lit(0), F.size("words") - width), lambda at: F.struct(at.alias("at"), _shingle("words", at, width).alias("shingle")))
    own = windows.select("words", F.size("words").alias("length"), F.explode(places).alias("s")).select("words", "length", "s.*")
    own = own.withColumn("pass", F.pmod(F.xxhash64("words"), F.lit(passes))).checkpoint()
    held = documents.select("text_id", "held", F.posexplode("held").alias("at", "word")).drop("word")
    held = held.withColumn("width", F.explode(F.lit(widths)) if len(widths) > 1 else F.lit(widths[0])).withColumn("shingle", _shingle("held", F.col("at"), F.col("width")))
    found = None
    for k in range(passes):
        sought = own.where(F.col("pass") == k)
        often = held.join(F.broadcast(sought.select("shingle").distinct()), "shingle").groupBy("shingle").agg(F.count("*").alias("often"))
        rarest = sought.join(often, "shingle").groupBy("words", "length").agg(F.min(F.struct("often", "at", "shingle")).alias("rarest")).select(
            "words", "length", F.col("rarest.at").alias("place"), F.col("rarest.shingle").alias("shingle")).checkpoint()
        start = F.col("at") - F.col("place")
        there = held.join(F.broadcast(rarest), "shingle").where((start >= 0) & (start + F.col("length") <= F.size("held")))
        there = there.where(F.slice("held", start + 1, F.col("length")) == F.col("words")).select("text_id", start.alias("start"), "length", "words").distinct()
        found = there if found is None else found.union(there)
    return found


def find(documents: DataFrame, items: DataFrame, window: int = 10) -> DataFrame:
    """How much of ``items`` (item_id, text) each of ``documents`` (doc_id, text) holds.

    Returns one row for each document: doc_id, n_words, n_hit (its words inside
    any place of an item's window), items (sorted ids, as text, of the items with
    such windows). An item with fewer words than ``window`` is one window, one
    without words has none. A null text has no words. Repeated rows stay; items
    that repeat an id count as one, items without an id only mark words.
    """
    text_id = F.sha2(F.coalesce("text", F.lit("")), 256).alias("text_id")
    sought = item_windows(items, window).checkpoint()
    places = occurrences(documents.select(text_id, words("text").alias("held")), sought.select("words").distinct()).checkpoint()
    end = F.col("start") + F.col("length")
    reached = F.max(end).over(Window.partitionBy("text_id").orderBy("start", "length", "words").rowsBetween(Window.unboundedPreceding, -1))
    hits = places.select("text_id", F.greatest(end - F.greatest("start", F.coalesce(reached, F.lit(0))), F.lit(0)).alias("new")).groupBy("text_id").agg(
        F.sum("new").alias("n_hit"))
    named = places.select("text_id", "words").distinct().join(sought.distinct(), "words").groupBy("text_id").agg(
        F.sort_array(F.collect_set(F.col("item_id").cast("string"))).alias("items"))
    rows = documents.select("doc_id", text_id, F.size(words("text")).cast("long").alias("n_words"))
    return rows.join(hits.join(named, "text_id"), "text_id", "left").select(
        "doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"), F.coalesce("items", F.array().cast("array<string>")).alias("items"))
