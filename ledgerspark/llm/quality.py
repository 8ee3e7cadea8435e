"""Quality rules on whole texts, kept as a ledger of failure bits.

Every rule is evaluated once for each document. The ledger keeps what was
measured and one bit for each failed rule, so that a policy, which is a set of
rules with a version name, is applied later without reading a text again.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerspark.llm.columns import let

#: White space between words: space, and tab to carriage return.
BLANKS = r"[ \t-\r]+"

MEASURES = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words")
#: Rules in the order of their bits. A rule says of the measurements when a document fails it.
RULES: dict[str, Callable[[Column], Column]] = {
    "few_words": lambda m: m["n_words"] < 20,
    "repeated_words": lambda m: 100 * m["n_repeat_words"] > 30 * m["n_words"],
    "symbols": lambda m: 10 * m["n_symbols"] > m["n_words"],
    "repeated_lines": lambda m: 2 * m["n_dup_lines"] > m["n_lines"],
    "word_length": lambda m: (m["word_chars"] > 12 * m["n_words"]) | (m["word_chars"] < 2 * m["n_words"]),
}
#: Rules that a document must pass, by version of the policy.
POLICIES: dict[str, tuple[str, ...]] = {
    "base-1": ("few_words", "repeated_words"),
    "corpus-1": ("few_words", "repeated_words", "symbols", "repeated_lines", "word_length"),
}


def _repeated(word: Column, width: int = 8) -> Column:
    """Words that lie in a run of ``width`` words which occurs more than once."""
    hashed = F.transform(word, lambda w: F.xxhash64(w))
    runs = let(hashed, lambda h: F.transform(F.sequence(F.lit(0), F.size(h) - width), lambda i: F.xxhash64(*[F.get(h, i + k) for k in range(width)])))

    def covered(run: Column) -> Column:
        ordered = F.sort_array(F.transform(run, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        starts = let(ordered, lambda s: F.filter(s, lambda x, k: F.coalesce(x["h"] == F.get(s, k + 1)["h"], F.lit(False)) | F.coalesce(
            (k > 0) & (x["h"] == F.get(s, F.greatest(k - 1, F.lit(0)))["h"]), F.lit(False))))
        return F.aggregate(F.sort_array(F.transform(starts, lambda x: x["i"])), F.struct(F.lit(0).alias("n"), F.lit(-width).alias("last")),
                           lambda a, i: F.struct((a["n"] + F.least(i - a["last"], F.lit(width))).alias("n"), i.alias("last")), lambda a: a["n"])

    return F.when(F.size(word) <= width, F.lit(0)).otherwise(let(runs, lambda r: F.when(F.size(F.array_distinct(r)) == F.size(r), F.lit(0)).otherwise(covered(r))))


def measure(text: Column | str) -> Column:
    """What the rules need to know of a text, as a struct of longs. A null text has no words."""
    text = F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))
    word = F.filter(F.split(text, BLANKS), lambda w: w != "")
    line = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^ \t-\r]"))
    lines = let(line, lambda x: F.struct(F.size(x).alias("all"), (F.size(x) - F.size(F.array_distinct(x))).alias("again")))
    symbols = F.length(text) - F.length(F.regexp_replace(text, r"[#*$%&|<>]+", ""))
    return let(lines, lambda x: let(word, lambda w: F.struct(*[value.cast("long").alias(name) for name, value in {
        "n_words": F.size(w), "word_chars": F.length(F.array_join(w, "")), "n_symbols": symbols, "n_lines": x["all"], "n_dup_lines": x["again"],
        "n_repeat_words": _repeated(w)}.items()])))


def ledger(documents: DataFrame, text: str = "text", into: str = "ledger") -> DataFrame:
    """``documents`` with a struct column ``into``: the measurements of ``measure`` and ``failures``, a bit for each failed rule.

    The other columns stay as they are, except that a column called ``into`` is replaced.
    """
    bits = lambda m: reduce(lambda a, b: a.bitwiseOR(b), [F.when(fails(m), F.lit(1 << k)).otherwise(F.lit(0)).cast("long") for k, fails in enumerate(RULES.values())])
    # One expression that is computed once, also where Spark moves it into a filter.
    return documents.withColumn(into, let(measure(F.col(text)), lambda m: F.struct(*[m[name].alias(name) for name in MEASURES], bits(m).alias("failures"))))


def mask(rules: tuple[str, ...]) -> int:
    names = list(RULES)
    return sum(1 << names.index(rule) for rule in rules)


def passes(policy: str, failures: Column) -> Column:
    """Whether a document passes every rule of this version of the policy."""
    return failures.bitwiseAND(F.lit(mask(POLICIES[policy]))) == 0


def ablation(ledgers: DataFrame, policy: str, into: str = "ledger") -> DataFrame:
    """For each rule of a policy: how many documents fail it, and how many would be kept if only this rule were dropped."""
    failed = F.col(f"{into}.failures").bitwiseAND(F.lit(mask(POLICIES[policy])))
    counts = ledgers.groupBy(failed.alias("failed")).count()  # at most one row for each set of rules
    rows = counts.withColumn("rule", F.explode(F.array(*[F.struct(F.lit(r).alias("name"), F.lit(mask((r,))).cast("long").alias("bit")) for r in POLICIES[policy]])))
    bit = F.col("rule.bit")
    return rows.groupBy(F.col("rule.name").alias("rule")).agg(
        F.sum(F.when(F.col("failed").bitwiseAND(bit) != 0, F.col("count")).otherwise(0)).alias("n_failed"),
        F.sum(F.when(F.col("failed") == bit, F.col("count")).otherwise(0)).alias("n_failed_alone"))
