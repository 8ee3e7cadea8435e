"""Toxicity of whole texts by a weighted grammar of abusive clauses.

Each rule is a finite-state transducer: insults and threats become attacks, a
person addressed nearby makes them stronger and is what a threat needs, negation
and reported speech make them weaker. The transducers are composed into one
machine. It reads every clause that has an insult or threat, and the clause
weighs what its best reading gives. The sum over all clauses becomes a
probability.

Which words are insults, and what they weigh, is learnt from labelled
documents: whole words, or beginnings of words where endings vary.
"""

from __future__ import annotations

import functools
import re
from collections import deque
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerspark.llm.columns import let
from ledgerspark.plans.workspace import checkpoint_dir

#: Insults known without any label, by language: English, German, French, Spanish. "$" ends a whole word.
KNOWN_INSULTS = ("idiot$ moron$ scum$ stupid$ pathetic$ worthless$ disgusting$ imbecile$ dumbass$ asshole$ "
                 "arschloch$ vollidiot$ abschaum$ connard$ connasse$ imbécile$ pendejo$ gilipollas$ cabrón$").split()
KNOWN_WEIGHT = 4.0
THREAT_WEIGHT = 3.0
#: Words with a part in the grammar besides insults, in the same languages.
LEXICON = {
    "threat": "kill hurt destroy strangle murder töten umbringen tuer frapper matar golpear",
    "target": "you your he she they him her them du dich dir euch ihr tu toi vous lui tú te usted ustedes él ella",
    "negation": "not never no isn't aren't don't nicht kein keine nie pas jamais nunca",
    "report": "said says wrote quoted called claims sagte schrieb nannte dit écrit appelé dijo escribió llamó",
}
ROLES = {word: role for role, words in LEXICON.items() for word in words.split()}
#: How many words a negation or a target reaches, and what negation, report and target do to a weight.
REACH, NEGATED, REPORTED, TARGETED = 3, 0.6, 0.6, 1.2

#: Labelled documents that are learnt from at most: toxic ones, others.
SAMPLE = (4096, 8192)
#: A learnt term needs this log-odds and this log-odds times toxic documents.
LEAST_ODDS, LEAST_EVIDENCE = 3.0, 25.0
CLAUSES = re.compile(r"[.!?;:\n]+")
WORDS = re.compile(r"[^\W\d_]+(?:'[^\W\d_]+)?")


@dataclass(frozen=True)
class Grammar:
    """Insults with their weights, and how a text's total becomes a probability."""

    insults: tuple[tuple[str, float], ...]
    #: Of the logarithm of the total, of the total per hundred words, and the constant.
    coefficients: tuple[float, float, float] = (2.0, 0.5, -2.5)


#: What a transducer does with a symbol in a state: any number of (symbol written, factor, next state).
Step = Callable[[object, str], list[tuple[str, float, object]]]


@dataclass(frozen=True)
class Transducer:
    """A weighted finite-state transducer that writes one symbol for each that it reads. A reading counts if it ends in a final state."""

    start: object
    step: Step
    final: Callable[[object], bool] = lambda state: True

    def then(self, after: Transducer) -> Transducer:
        """The composition: ``after`` reads what this one writes, and factors multiply."""

        def step(state, symbol):
            return [(last, factor * more, (own, other)) for written, factor, own in self.step(state[0], symbol) for last, more, other in after.step(state[1], written)]

        return Transducer((self.start, after.start), step, lambda state: self.final(state[0]) and after.final(state[1]))


def _insult(state: None, symbol: str) -> list:
    return [("attack" if symbol == "insult" else symbol, 1.0, None)]


def _threat(state: None, symbol: str) -> list:
    """A threat is meant as one or is a harmless word; which, the target decides."""
    return [("menace", 1.0, None), ("word", 1.0, None)] if symbol == "threat" else [(symbol, 1.0, None)]


def _target(state: tuple[int, int], symbol: str) -> list:
    """The state has how many more words a target before reaches, and within how many words one must follow (0: none need)."""
    reached, due = state
    if symbol == "target":
        return [(symbol, 1.0, (REACH, 0))]
    if due == 1:
        return []
    after = max(0, reached - 1), max(0, due - 1)
    if symbol not in ("attack", "menace"):
        return [(symbol, 1.0, after)]
    if reached:
        return [("attack", TARGETED, after)]
    followed = [("attack", TARGETED, (0, due - 1 if due else REACH))]
    return followed if symbol == "menace" else [("attack", 1.0, after), *followed]


def _negation(state: int, symbol: str) -> list:
    """The state has how many more words a negation before reaches."""
    return [(symbol, NEGATED if state and symbol == "attack" else 1.0, REACH if symbol == "negation" else max(0, state - 1))]


def _reported_speech(state: bool, symbol: str) -> list:
    return [(symbol, REPORTED if state and symbol == "attack" else 1.0, state or symbol == "report")]


CLAUSE = Transducer(None, _insult).then(Transducer(None, _threat)).then(Transducer((0, 0), _target, lambda state: state[1] == 0)).then(
    Transducer(0, _negation)).then(Transducer(False, _reported_speech))


@functools.lru_cache(maxsize=1)
def _arcs() -> tuple[dict[tuple[int, str], list[tuple[float, int]]], frozenset[int]]:
    """The composed machine as a table: for each numbered state and symbol the factors of attacks (0 for other words) and next states; and the final states."""
    numbers, arcs = {CLAUSE.start: 0}, {}
    states = [CLAUSE.start]
    for state in states:  # grows while it is read
        for symbol in ("word", "insult", *LEXICON):
            arcs[numbers[state], symbol] = found = []
            for written, factor, after in CLAUSE.step(state, symbol):
                if after not in numbers:
                    numbers[after] = len(states)
                    states.append(after)
                found.append((factor if written == "attack" else 0.0, numbers[after]))
    return arcs, frozenset(numbers[x] for x in states if CLAUSE.final(x))


def clause_weight(symbols: list[str], weights: list[float]) -> float:
    """The weight of a clause's best reading: the sum of its attacks' weights, each times its factor."""
    arcs, final = _arcs()
    best = {0: 0.0}
    for symbol, weight in zip(symbols, weights, strict=True):
        after: dict[int, float] = {}
        for state, total in best.items():
            for factor, number in arcs[state, symbol]:
                gained = total + factor * weight
                if gained >= after.get(number, 0.0):
                    after[number] = gained
        best = after
    return max(total for state, total in best.items() if state in final)


@functools.lru_cache(maxsize=2)
def _automaton(insults: tuple[tuple[str, float], ...]) -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for term, weight in [*((f"{x}$", THREAT_WEIGHT) for x in LEXICON["threat"].split()), *insults]:
        word = term.rstrip("$")
        found.add_word(word, (len(word), term.endswith("$"), weight, ROLES.get(word) == "threat"))
    found.make_automaton()
    return found


def _hits(text: str, automaton: ahocorasick.Automaton) -> dict[int, tuple[float, bool]]:
    """Weight, and whether it is a threat, by the position of each insult or threat that begins a word."""
    found: dict[int, tuple[float, bool]] = {}
    for end, (length, whole, weight, threat) in automaton.iter(text):
        start = end - length + 1
        if (start == 0 or not text[start - 1].isalpha()) and not (whole and end + 1 < len(text) and text[end + 1].isalpha()):
            found[start] = max(found.get(start, (0.0, False)), (weight, threat))
    return found


def measure(text: str, insults: tuple[tuple[str, float], ...]) -> tuple[float, float]:
    """The logarithm of the total weight of all clauses plus one, and the total per hundred words, 20 at most."""
    text = text.lower()
    hits = _hits(text, _automaton(insults))
    if not hits:
        return 0.0, 0.0
    total, start = 0.0, 0
    places = deque(sorted(hits))
    for stop in [*(m.start() for m in CLAUSES.finditer(text)), len(text)]:
        if places and places[0] < stop:
            symbols, weights = [], []
            for m in WORDS.finditer(text, start, stop):
                weight, threat = hits.get(m.start(), (0.0, False))
                symbols.append(("threat" if threat else "insult") if weight else ROLES.get(m[0], "word"))
                weights.append(weight)
            total += clause_weight(symbols, weights)
            while places and places[0] < stop:
                places.popleft()
        start = stop
    return float(np.log1p(total)), min(20.0, 100 * total / (1 + text.count(" ")))


def _features(texts: pa.Array, insults: tuple[tuple[str, float], ...]) -> np.ndarray:
    return np.array([measure(x.as_py() or "", insults) for x in texts], float).reshape(-1, 2)


def _terms(sample: DataFrame) -> list[tuple[str, float]]:
    """Insults among the words of a labelled sample, and their weights: log-odds of standing in a toxic document."""
    words = F.array_distinct(F.filter(F.split(F.lower("text"), r"[^\p{L}]+"), lambda w: F.length(w) >= 3))
    starts = F.flatten(F.transform(words, lambda w: F.filter(F.array(F.concat(w, F.lit("$")), *[F.when(F.length(w) > n, F.left(w, F.lit(n))) for n in range(4, 9)]),
                                                            lambda x: x.isNotNull())))
    totals = sample.agg(F.coalesce(F.sum("toxic"), F.lit(0)).alias("toxic"), F.count("*").alias("all")).first()
    counts = sample.select("toxic", F.explode(F.array_distinct(starts)).alias("term")).groupBy("term").agg(F.sum("toxic").alias("t"), F.count("*").alias("n"))
    odds = F.log((F.col("t") + 0.5) / (totals.toxic + 1)) - F.log((F.col("n") - F.col("t") + 0.5) / (totals["all"] - totals.toxic + 1))
    rated = counts.withColumn("odds", odds).where((F.col("odds") >= LEAST_ODDS) & (F.col("odds") * F.col("t") >= LEAST_EVIDENCE))
    kept: dict[str, float] = {}
    taken: set[str] = set()
    beginnings: set[str] = set()
    # Of terms with the same evidence the longest comes first; what begins a kept term, or begins with one, is left out.
    for row in rated.orderBy(F.desc(F.round(F.col("odds") * F.col("t"), 6)), F.desc(F.length("term")), "term").collect():
        word = row.term.rstrip("$")
        if word not in taken and not any(word[:n] in beginnings for n in range(4, len(word))):
            kept[row.term] = float(row.odds)
            if word == row.term:
                beginnings.add(word)
            taken.update(word[:n] for n in range(1, len(word) + 1))
    return sorted(kept.items())


def _fit(features: np.ndarray, toxic: np.ndarray, weight: np.ndarray) -> tuple[float, float, float]:
    """Logistic regression by Newton's method with a slight pull to zero."""
    x = np.column_stack([features, np.ones(len(features))])
    b = np.zeros(3)
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ b, -30, 30)))
        step = np.linalg.solve((x * (weight * p * (1 - p))[:, None]).T @ x + 0.05 * np.eye(3), x.T @ (weight * (toxic - p)) - 0.05 * b)
        b += np.clip(step, -5, 5)
    return tuple(float(v) for v in b)


def _least_triple(text: str, seed: int) -> Column:
    def least(words: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size(words) - 2, F.lit(1)))
        return F.array_min(F.transform(starts, lambda i: F.xxhash64(F.slice(words, i, 3), F.lit(seed))))

    return let(F.split(text, r"\s+"), least)


def learn(documents: DataFrame, labels: DataFrame) -> Grammar:
    """A grammar from ``documents`` (doc_id, text) and ``labels`` (doc_id, toxic: 0, 1 or null for unknown).

    At most ``SAMPLE`` labelled documents are read, chosen by the hash of their
    id. Copies among them count once, near copies mostly. Without toxic examples
    the known insults and preset coefficients remain.
    """
    checkpoint_dir(documents.sparkSession)
    rated = labels.select("doc_id", F.col("toxic").cast("int").alias("toxic")).where("doc_id IS NOT NULL AND toxic IN (0, 1)")
    sizes = {row.toxic: row["count"] for row in rated.groupBy("toxic").count().collect()}
    if not sizes.get(1) or not sizes.get(0):
        return Grammar(tuple((x, KNOWN_WEIGHT) for x in KNOWN_INSULTS))
    chosen = [rated.where(F.col("toxic") == toxic).orderBy(F.xxhash64("doc_id"), "doc_id").limit(n) for toxic, n in ((1, SAMPLE[0]), (0, SAMPLE[1]))]
    sample = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(F.broadcast(chosen[0].union(chosen[1])), "doc_id")
    for seed in (1, 2):  # near copies share the least hash of their word triples
        sample = sample.withColumn("least", _least_triple("text", seed)).dropDuplicates(["least", "toxic"])
    sample = sample.select("text", "toxic").checkpoint()
    learnt = dict(_terms(sample))
    insults = tuple(sorted(({x: KNOWN_WEIGHT for x in KNOWN_INSULTS} | learnt).items()))

    @F.arrow_udf("struct<a:double,b:double>")
    def features(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            found = _features(batch, insults)
            yield pa.StructArray.from_arrays([pa.array(found[:, 0]), pa.array(found[:, 1])], ["a", "b"])

    rows = sample.select("toxic", features("text").alias("x")).select("toxic", "x.a", "x.b").toPandas()
    toxic = rows["toxic"].to_numpy(float)
    if not 0 < toxic.mean() < 1:
        return Grammar(insults)
    share = sizes[1] / (sizes[0] + sizes[1])
    weight = np.where(toxic == 1, share / toxic.mean(), (1 - share) / (1 - toxic.mean()))
    return Grammar(insults, _fit(rows[["a", "b"]].to_numpy(float), toxic, weight))


def score(text: Column | str, grammar: Grammar) -> Column:
    """Probability that a whole text is toxic, 0 to 1. A null or empty text gets the probability of one without a hit."""

    @F.arrow_udf("double")
    def scores(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        *slopes, constant = grammar.coefficients
        for batch in batches:
            yield pa.array(1 / (1 + np.exp(-np.clip(_features(batch, grammar.insults) @ np.array(slopes) + constant, -30, 30))))

    return scores(text)
