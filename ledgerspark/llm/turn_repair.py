"""Cheapest repair of conversations whose turns are lost, repeated, empty or out of order.

A sound conversation has at most one system turn, at the start, and then user
and assistant turns in pairs. Every turn is written as one symbol for its role
and fault. Many conversations share runs of symbols, so a grammar is made of
them: the pairs of neighbouring symbols that occur most often become rules,
again and again. For each rule a matrix holds the cheapest edits that lead from
one state of a conversation to another. The matrix of a rule is the min-plus
product of those of its two parts, so it is found once for all conversations.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerspark.plans.workspace import checkpoint_dir

#: First letters of the roles that symbols tell apart (others are the last one), and the faults of a turn.
ROLES, FAULTS = "sua", ("none", "blank", "duplicate", "truncated")
#: A symbol is this letter plus 4 * role + fault.
FIRST = ord("A")
#: Costs of a new role, a deleted turn, an inserted turn and of a truncated turn that stays.
REROLE, DELETE, INSERT, TRUNCATED = 2, 3, 2, 1
#: States of a conversation: nothing yet, after the system turn, after a user turn, after an assistant turn. It may end in the first or last.
STATES = range(4)
NEXT = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (3, "u"): 2, (2, "a"): 3}
ENDS = (0, 3)
SPACES = " \t\n\x0b\f\r"
#: Turn numbers that are put in order together, before the order runs along the conversation.
TURNS_PER_BLOCK = 256
#: Letters up to which a sequence of edits is plain text.
PLAIN = 1024
_PRIME, _BASE = 2**61 - 1, 1_000_003


class Rope:
    """A long text made of two shorter ones, which are shared and not copied."""

    __slots__ = ("digest", "left", "right", "size")

    def __init__(self, left: Rope | str, right: Rope | str):
        self.left, self.right, self.size = left, right, _size(left) + _size(right)
        self.digest = (_digest(left) * pow(_BASE, _size(right), _PRIME) + _digest(right)) % _PRIME


Edits = Rope | str


def _size(x: Edits) -> int:
    return len(x) if isinstance(x, str) else x.size


def _digest(x: Edits) -> int:
    return functools.reduce(lambda total, c: (total * _BASE + ord(c)) % _PRIME, x, 0) if isinstance(x, str) else x.digest


def join(a: Edits, b: Edits) -> Edits:
    if isinstance(a, str) and isinstance(b, str) and len(a) + len(b) <= PLAIN:
        return a + b
    return Rope(a, b) if _size(a) and _size(b) else (a if _size(a) else b)


def text(x: Edits) -> str:
    parts, open_ = [], [x]
    while open_:
        x = open_.pop()
        if isinstance(x, str):
            parts.append(x)
        else:
            open_ += [x.right, x.left]
    return "".join(parts)


def comes_first(a: Edits, b: Edits) -> bool:
    """Whether ``a`` stands before ``b`` in ASCII order. Equal parts of long texts are skipped by their digests."""
    x, y = [a], [b]
    while x and y:
        p, q = x.pop(), y.pop()
        if p is q or (isinstance(p, Rope) and isinstance(q, Rope) and p.size == q.size and p.digest == q.digest):
            continue
        if isinstance(p, Rope) and _size(p) >= _size(q):
            x += [p.right, p.left]
            y.append(q)
        elif isinstance(q, Rope):
            y += [q.right, q.left]
            x.append(p)
        else:
            n = min(len(p), len(q))
            if p[:n] != q[:n]:
                return p[:n] < q[:n]
            x += [p[n:]] if len(p) > n else []
            y += [q[n:]] if len(q) > n else []
    return not x and bool(y)


Matrix = dict[tuple[int, int], tuple[int, Edits]]


def _offer(matrix: Matrix, at: tuple[int, int], cost: int, edits: Edits) -> None:
    held = matrix.get(at)
    if held is None or cost < held[0] or (cost == held[0] and comes_first(edits, held[1])):
        matrix[at] = cost, edits


def product(a: Matrix, b: Matrix) -> Matrix:
    """The cheapest edits of two runs of turns one after the other; among equally cheap ones the first in ASCII order."""
    found: Matrix = {}
    for (start, middle), (cost, edits) in a.items():
        for end in STATES:
            if (middle, end) in b:
                more, rest = b[middle, end]
                if (start, end) not in found or cost + more <= found[start, end][0]:
                    _offer(found, (start, end), cost + more, join(edits, rest))
    return found


def _insertions() -> Matrix:
    """Turns inserted between two others: from each state to all that it can reach."""
    found: Matrix = {(s, s): (0, "") for s in STATES}
    for _ in STATES:
        for (start, state), (cost, edits) in [*found.items()]:
            for role in "ua":
                if (state, role) in NEXT:
                    _offer(found, (start, NEXT[state, role]), cost + INSERT, edits + "I")
    return found


INSERTIONS = _insertions()


def _turn(symbol: int) -> Matrix:
    """One turn, kept (K), given another role (R) or deleted (D), after any inserted turns (I)."""
    role, fault = (*ROLES, "")[symbol // len(FAULTS)], FAULTS[symbol % len(FAULTS)]
    found: Matrix = {(s, s): (DELETE, "D") for s in STATES}
    if fault not in ("blank", "duplicate"):
        more = TRUNCATED if fault == "truncated" else 0
        for (state, wanted), after in NEXT.items():
            if wanted == role:
                _offer(found, (state, after), more, "K")
            elif wanted in "ua":
                _offer(found, (state, after), more + REROLE, "R")
    return product(INSERTIONS, found)


TURNS = [_turn(x) for x in range(len(FAULTS) * (len(ROLES) + 1))]


def grammar(sequences: list[np.ndarray]) -> tuple[list[tuple[int, int]], list[int]]:
    """Rules (left, right) that give one symbol for each of ``sequences`` (not empty), and those symbols.

    Rule k makes the symbol len(TURNS) + k. In each round the most frequent pairs
    become rules, as many as can be replaced without touching each other. What is
    left when no pair occurs twice is joined two by two.
    """
    rules: dict[tuple[int, int], int] = {}
    flat = np.concatenate([np.append(x, -1) for x in sequences]).astype(np.int64)
    while True:
        valid = np.flatnonzero((flat[:-1] >= 0) & (flat[1:] >= 0))
        pairs, which, count = np.unique(flat[valid] << 32 | flat[valid + 1], return_inverse=True, return_counts=True)
        if count.max(initial=0) < 2:
            break
        lefts, rights, made = set(), set(), np.full(len(pairs), -1)
        for k in np.argsort(-count, kind="stable").tolist():
            left, right = int(pairs[k]) >> 32, int(pairs[k]) & 0xFFFFFFFF
            if count[k] < 2 or left in rights or right in lefts or (left == right and (left in lefts or right in rights)):
                continue
            lefts.add(left)
            rights.add(right)
            made[k] = rules.setdefault((left, right), len(TURNS) + len(rules))
        at, new = valid[made[which] >= 0], made[which][made[which] >= 0]
        # In a run of equal symbols, pairs overlap: every other one is taken.
        follows = np.concatenate([[False], np.diff(at) == 1])
        index = np.arange(len(at))
        taken = (index - np.maximum.accumulate(np.where(follows, 0, index))) % 2 == 0
        flat[at[taken]] = new[taken]
        flat = np.delete(flat, at[taken] + 1)
    roots = []
    for own in np.split(flat, np.flatnonzero(flat < 0) + 1)[:-1]:
        own = own[:-1].tolist()
        while len(own) > 1:
            own = [rules.setdefault((a, b), len(TURNS) + len(rules)) for a, b in zip(own[::2], own[1::2], strict=False)] + own[len(own) & ~1 :]
        roots.append(own[0])
    return [*rules], roots


def cheapest(sequences: list[np.ndarray]) -> list[tuple[int, str]]:
    """Cost and edits of the cheapest repair of each sequence of symbols."""
    rules, roots = grammar(sequences) if sequences else ([], [])
    matrices = [*TURNS]
    for left, right in rules:
        matrices.append(product(matrices[left], matrices[right]))
    found = []
    for root in roots:
        ends: Matrix = {}
        for (_, end), (cost, edits) in product({at: x for at, x in matrices[root].items() if at[0] == 0}, INSERTIONS).items():
            if end in ENDS:
                _offer(ends, (0, 0), cost, edits)
        found.append((ends[0, 0][0], text(ends[0, 0][1])))
    return found


def repair(symbols: Column | str) -> Column:
    """Cost and edits of the cheapest repair of a conversation written as symbols: struct of ``cost`` and ``audit``."""

    @F.arrow_udf("struct<cost:bigint,audit:string>")
    def repairs(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            held = batch.dictionary_encode()
            found = cheapest([np.frombuffer(x.encode(), np.uint8).astype(np.int64) - FIRST for x in held.dictionary.to_pylist()])
            yield pa.StructArray.from_arrays([pa.array([c for c, _ in found], pa.int64()).take(held.indices), pa.array([x for _, x in found], pa.string()).take(held.indices)],
                                             ["cost", "audit"])

    return repairs(symbols)


def _steps(audits: Iterator[pa.Array]) -> Iterator[pa.Array]:
    names = np.array(["user", "assistant"])
    for audit in audits:
        letters, places, roles, ends = [np.zeros(0, "S1")], [np.zeros(0, np.int64)], [names[:0]], [0]
        for x in audit.to_pylist():
            own = np.frombuffer(x.encode(), "S1")
            stays = own != b"D"
            n = int(stays.sum())
            letters.append(own[stays])
            places.append(np.cumsum(own != b"I")[stays])
            roles.append(names[(np.arange(n) - n) % 2])  # an odd number of turns begins with the system turn
            ends.append(ends[-1] + n)
        edit = np.concatenate(letters)
        yield pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.StructArray.from_arrays(
            [pa.array(edit.astype(str), pa.string()), pa.array(np.concatenate(places), mask=edit == b"I"), pa.array(np.concatenate(roles), pa.string(), mask=edit == b"K")],
            ["edit", "place", "role"]))


def steps(audit: Column | str) -> Column:
    """The turns of a repaired conversation: array of (edit, place, role).

    place counts the turns before the repair from 1 and is null for inserted turns; role is null for turns that keep theirs.
    """
    return F.arrow_udf(_steps, "array<struct<edit:string,place:bigint,role:string>>")(audit)


def ordered(conversations: DataFrame) -> DataFrame:
    """``conversations`` (conv_id, turn, role, text) with ``place``, counted from 1 along each conversation.

    Turns follow ``turn``, nulls first, and where it ties role and text. Only neighbouring turn numbers are sorted together.
    """
    rows = conversations.select("conv_id", F.col("turn").cast("long").alias("turn"), F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    rows = rows.withColumn("block", F.coalesce(F.floor(F.col("turn") / TURNS_PER_BLOCK), F.lit(-(2**62))))
    along = Window.partitionBy("c").orderBy("b").rowsBetween(Window.unboundedPreceding, -1)
    before = rows.groupBy(F.col("conv_id").alias("c"), F.col("block").alias("b")).agg(F.count("*").alias("n")).select("c", "b", F.coalesce(F.sum("n").over(along), F.lit(0)).alias("before"))
    inside = F.row_number().over(Window.partitionBy("conv_id", "block").orderBy(F.asc_nulls_first("turn"), "role", "text"))
    return rows.withColumn("place", inside).join(before, F.col("conv_id").eqNullSafe(F.col("c")) & (F.col("block") == F.col("b"))).select(
        "conv_id", "block", "turn", "role", "text", (F.col("before") + F.col("place")).alias("place"))


def diagnose(turns: DataFrame) -> DataFrame:
    """One row for each conversation of ``ordered`` turns: conv_id, gaps, blank, duplicate, truncated, illegal, cost, audit.

    gaps counts turn numbers missing between the first and the last. The next three
    count turns by their first fault: nothing but spaces, the role and text of an
    earlier turn, or no ``.``, ``!`` or ``?`` at the end. illegal counts
    neighbours whose roles can't follow each other. audit has a letter for each
    edit of the cheapest repair, in order, and of equally cheap ones the first in ASCII order.
    """
    seen = F.row_number().over(Window.partitionBy("conv_id", "role", "digest").orderBy("place")) > 1
    body = F.rtrim("text", F.lit(SPACES))
    fault = F.when(F.col("body_end") == "", 1).when(seen, 2).when(~F.col("body_end").isin(".", "!", "?"), 3).otherwise(0)
    role = F.left("role", F.lit(1))
    kind = F.coalesce(*[F.when(role == x, k) for k, x in enumerate(ROLES)], F.lit(len(ROLES)))
    rows = turns.select("conv_id", "block", "turn", "place", "role", F.sha2("text", 256).alias("digest"), F.right(body, F.lit(1)).alias("body_end"))
    rows = rows.select("conv_id", "block", "turn", "place", F.char(len(FAULTS) * kind + fault + FIRST).alias("symbol"))
    written = lambda order, what: F.array_join(F.transform(F.sort_array(F.collect_list(F.struct(order, what))), lambda x: x[what]), "")
    blocks = rows.groupBy("conv_id", "block").agg(written("place", "symbol").alias("symbols"), F.min("turn").alias("low"), F.max("turn").alias("high"),
                                                  F.size(F.collect_set("turn")).alias("distinct"))  # at most TURNS_PER_BLOCK
    whole = blocks.groupBy("conv_id").agg(written("block", "symbols").alias("symbols"), F.coalesce(F.max("high") - F.min("low") + 1 - F.sum("distinct"), F.lit(0)).alias("gaps"))
    of_fault = lambda fault: "".join(chr(FIRST + len(FAULTS) * k + FAULTS.index(fault)) for k in range(len(ROLES) + 1))
    of_role = lambda role: "[" + "".join(chr(FIRST + len(FAULTS) * ROLES.index(role) + k) for k in range(len(FAULTS))) + "]"
    legal = "|".join(f"{of_role(a)}(?={of_role(b)})" for a, b in ("su", "ua", "au"))
    n = F.length("symbols")
    return whole.withColumn("found", repair("symbols")).select(
        "conv_id", "gaps", *[F.length(F.regexp_replace("symbols", f"[^{of_fault(fault)}]", "")).cast("long").alias(fault) for fault in FAULTS[1:]],
        (n - 1 - F.regexp_count("symbols", F.lit(legal))).cast("long").alias("illegal"), "found.cost", "found.audit")


def repaired(turns: DataFrame, audits: DataFrame) -> DataFrame:
    """The turns of all conversations after the repair: conv_id, position (from 0), edit, role, text.

    ``turns`` come from ``ordered`` and ``audits`` (conv_id, audit) from ``diagnose``. Inserted turns have an empty text.
    """
    rows = audits.select("conv_id", F.posexplode(steps("audit")).alias("position", "step")).select("conv_id", "position", "step.*")
    held = turns.select(F.col("conv_id").alias("c"), F.col("place").alias("p"), F.col("role").alias("own"), "text")
    return rows.join(held, F.col("conv_id").eqNullSafe(F.col("c")) & (F.col("place") == F.col("p")), "left").select(
        "conv_id", "position", "edit", F.coalesce("role", "own").alias("role"), F.coalesce("text", F.lit("")).alias("text"))


def report(conversations: DataFrame) -> DataFrame:
    """``diagnose`` of ``conversations`` (conv_id, turn, role, text), and repaired_sha256, the digest of each repaired one.

    The digest is of all turns as ``role:text``, joined by new lines. A null role or
    text is empty, repeated rows are duplicate turns, and rows with a null conv_id
    are one conversation.
    """
    checkpoint_dir(conversations.sparkSession)
    turns = ordered(conversations).checkpoint()
    found = diagnose(turns).checkpoint()
    line = F.struct("position", F.concat("role", F.lit(":"), "text").alias("line"))
    digests = repaired(turns, found).groupBy(F.col("conv_id").alias("c")).agg(
        F.sha2(F.array_join(F.transform(F.sort_array(F.collect_list(line)), lambda x: x["line"]), "\n"), 256).alias("digest"))
    return found.join(digests, F.col("conv_id").eqNullSafe(F.col("c")), "left").withColumn(
        "repaired_sha256", F.coalesce("digest", F.sha2(F.lit(""), 256))).drop("c", "digest")
