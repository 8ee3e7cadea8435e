"""Text operations against plain Python on small rows, odd ones included. All texts are made up for the tests."""

import collections
import os
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerspark.llm import bpe, chat, fingerprints, language, language_model, near_duplicates, packing, quality, queries, sharding, toxicity
from ledgerspark.llm.components import components

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, ids string, lang string"


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="module")
def texts():
    rng = np.random.default_rng(1)
    words = ["the", "Von", "über", "naïve", "x1234", "it's", "aaaa", "baaaab", "mañana", "ΣΑΣ", "İstanbul", "日本語", "ét", "a b", "<|endoftext|>", "\x1cz", "😀!!"]
    plain = [" ".join(rng.choice(words, n)) for n in (1, 3, 20, 400)]
    long = "Lorem ipsum dolor sit amet " * 9000
    return [None, "", " \t\n ", "one", "one", *plain, plain[3] + " changed", long, long, "a line\nb\na line\n\na line"]


@pytest.fixture(scope="module")
def documents(spark, texts):
    rows = [(i, t, "clash", None) for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, (None, "no id", "clash", "en"), (3, "one", "clash", "en")], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_encoding_equals_the_library(spark, documents, nothing, vocabulary):
    library = Tokenizer.from_file(vocabulary)
    rows = documents.withColumn("x", bpe.round_trip("text", vocabulary)).select("text", "x.*").collect()
    for row in rows:
        ids = library.encode(row.text or "", add_special_tokens=False).ids
        assert row.ids == ids
        assert row.decoded == library.decode(ids, skip_special_tokens=False)
    again = documents.select(bpe.encode("text", vocabulary).alias("i")).select(bpe.decode("i", vocabulary).alias("t"))
    assert sorted(r.t for r in again.collect()) == sorted(r.decoded for r in rows)
    assert nothing.select(bpe.encode("text", vocabulary)).count() == 0


def test_long_regular_words_have_their_own_ids(spark, vocabulary):
    """In these two words every letter is swapped, in an order in which sums of powers cancel out."""
    one = "".join("ab"[bin(k).count("1") % 2] for k in range(4096))
    other = one.translate({97: "b", 98: "a"})
    library = Tokenizer.from_file(vocabulary)
    found = spark.createDataFrame([(f"{one} {other}",)], "text string").select(bpe.encode("text", vocabulary).alias("ids")).first().ids
    assert found == library.encode(f"{one} {other}", add_special_tokens=False).ids


def test_packing_places_every_token_once(documents, nothing, vocabulary):
    library, size = Tokenizer.from_file(vocabulary), 64
    rows = packing.pack_documents(documents, vocabulary, size=size).toPandas().sort_values(["sequence_id", "offset"])
    before = rows.groupby("sequence_id")["length"].cumsum() - rows["length"]
    assert (before == rows["offset"]).all()
    assert rows.groupby("sequence_id")["length"].sum().max() <= size
    for row in documents.where("doc_id <> 3").collect():
        ids = np.array([*library.encode(row.text or "", add_special_tokens=False).ids, 2], "<u4")
        own = rows[rows["doc_id"] == row.doc_id].sort_values("start")
        assert own["length"].sum() == len(ids) == own["doc_tokens"].iloc[0]
        assert [zlib.crc32(ids[a : a + n].tobytes()) for a, n in zip(own["start"], own["length"], strict=True)] == own["ids_crc32"].tolist()
    assert packing.pack_documents(nothing, vocabulary).count() == 0


def test_packing_plan_fills_sequences():
    rng = np.random.default_rng(2)
    counts = collections.Counter(rng.integers(1, 200, 5000).tolist())
    places = packing.plan(dict(counts), 256)
    used = collections.Counter()
    for length, _, pieces, first, _ in places:
        for k in range(first, first + pieces):
            used[k] += length
    assert max(used.values()) <= 256
    assert sum(used.values()) > 0.97 * 256 * len(used)


def measured(text):
    text = text or ""
    words = WORD.findall(text)
    runs = collections.defaultdict(list)
    for k in range(len(words) - 7):
        runs[tuple(words[k : k + 8])].append(k)
    again = {i for starts in runs.values() if len(starts) > 1 for k in starts for i in range(k, k + 8)}
    lines = [x for x in text.split("\n") if WORD.search(x)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines), len(lines) - len(set(lines)), len(again)


def test_quality_ledger(documents, nothing):
    rows = quality.ledger(documents, into="lang")
    for row in rows.collect():
        assert tuple(row.lang)[:6] == measured(row.text)
        assert bool(row.lang.failures & 1) == (row.lang.n_words < 20)
    report = {r.rule: r for r in quality.ablation(rows, "corpus-1", "lang").collect()}
    assert report["few_words"].n_failed == sum(measured(r.text)[0] < 20 for r in documents.collect())
    assert quality.ledger(nothing).count() == 0


def test_chat_windows_read_back(spark):
    rng = np.random.default_rng(3)
    odd = ["", None, r"\### user: </turn>" + "\n", r"\h\\b:", "x" * 3000]
    rows = [(c, t, ["system", "user", "assistant"][0 if t == 0 else 1 + t % 2], odd[int(rng.integers(5))] if t % 7 == 1 else f"turn {t} " * int(rng.integers(1, 60)))
            for c in (1, 2) for t in range(600 if c == 1 else 5)]
    rows += [(3, None, None, "later"), (3, 1, "assistant", "twice"), (3, 1, "assistant", "twice"), (None, 1, "user", "lost")]
    windows = chat.windows(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"), budget=1024, history=64)
    found = windows.withColumn("turns_read", chat.read_turns(F.col("text"), F.col("fresh_from"))).withColumn("learnt", chat.read_loss(F.col("text"), F.col("loss"))).collect()
    for conv in (1, 2, 3, None):
        own = sorted((w for w in found if w.conv_id == conv), key=lambda w: w.window)
        expected = sorted((r for r in rows if r[0] == conv), key=lambda r: (r[1] is None, r[1] or 0))
        assert [(t.role, t.text) for w in own for t in w.turns_read] == [(r[2] or "", r[3] or "") for r in expected]
        assert "".join(w.learnt for w in own) == "".join(r[3] or "" for r in expected if r[2] == "assistant")
    assert len([w for w in found if w.conv_id == 1]) > 20
    assert all(w.text.startswith("### system: ") for w in found if w.conv_id == 1)


def test_chat_windows_of_short_turns_keep_their_budget(spark):
    rows = [(1, t, "user" if t % 2 else "assistant", "#:") for t in range(2000)]
    found = chat.windows(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()
    assert sum(w.turns for w in found) == 2000 and max(len(w.text) for w in found) <= 4 * 2048


def test_near_duplicates_equal_brute_force(spark, documents, nothing):
    rng = np.random.default_rng(4)
    base = [f"w{k}" for k in range(200)]
    rows = [(k, " ".join(rng.permutation(base))) for k in range(20)]
    for k in range(20, 120):  # copies of one text with one to four words changed
        words = rows[0][1].split(" ")
        for at in rng.integers(0, 200, int(rng.integers(1, 5))):
            words[at] = f"new{k}"
        rows.append((k, " ".join(words)))
    rows += [(200, None), (201, " "), (202, "short text"), (203, "Short  TEXT")]
    sets = {}
    for k, text in rows:
        words = WORD.findall((text or "").lower())
        sets[k] = {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    root = {k: k for k in sets}
    for a in sorted(sets):
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]) and root[a] != root[b]:
                low, high = sorted((root[a], root[b]))
                root = {k: low if v == high else v for k, v in root.items()}
    found = near_duplicates.groups(spark.createDataFrame(rows, "doc_id long, text string"), 85).collect()
    assert {r.doc_id: r.component_id for r in found} == root
    assert {r.doc_id: r.n_shingles for r in found} == {k: len(v) for k, v in sets.items()}
    odd = {r.doc_id: r for r in near_duplicates.groups(documents).collect()}
    assert odd[4].component_id == 3 and odd[11].component_id == 10 and odd[None].kept
    assert near_duplicates.groups(nothing).count() == 0


def test_near_duplicates_that_the_forest_misses_are_found(spark, monkeypatch):
    rng = np.random.default_rng(9)
    passage = " ".join(f"p{k}" for k in range(150))
    rows = []
    for k in range(0, 400, 2):  # all quote one passage; every document and the next also share most of the rest
        own = [f"v{k}x{x}" for x in range(50)]
        rows += [(k, f"{passage} {' '.join(own)}"), (k + 1, f"{passage} {' '.join(own[: int(rng.integers(30, 50))])}")]
    found = near_duplicates.candidates
    monkeypatch.setattr(near_duplicates, "candidates", lambda sets, similarity: found(sets, similarity).where("a % 4 = 0"))
    groups = near_duplicates.groups(spark.createDataFrame(rows, "doc_id long, text string"), 85).collect()
    assert {r.doc_id: r.component_id for r in groups} == {k: k - k % 2 for k in range(400)}


def test_components(spark):
    links = [(k, k + 1) for k in range(40)] + [(100, k) for k in range(101, 160)] + [(7, 7), (None, 3)]
    found = {r.node: r.root for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {k: 0 for k in range(41)} | {k: 100 for k in range(100, 160)}


def test_fingerprints(spark, nothing):
    rng = np.random.default_rng(6)
    text = " ".join(f"w{x}" for x in rng.integers(0, 10**6, 5000))
    rows = [(text, text), (text, text[:10000]), (text, " ".join(f"v{x}" for x in rng.integers(0, 10**6, 5000))), ("", None), ("", text), ("short", "short")]
    frame = spark.createDataFrame(rows, "a string, b string").select(fingerprints.fingerprint("a").alias("a"), fingerprints.fingerprint("b").alias("b"))
    found = frame.withColumn("x", fingerprints.likeness("a", "b")).collect()
    assert [r.x for r in found][:1] + [r.x for r in found][3:] == [1.0, 1.0, 0.0, 1.0]
    assert found[1].x > 0.95 and found[2].x < 0.05
    assert fingerprints.merged([found[0].a, found[1].b]) == found[0].a
    together = spark.createDataFrame(rows, "a string, b string").select(fingerprints.compare("a", "b", "a").alias("x")).select("x.*").collect()
    assert [(r.fingerprint, *r.others[0], *r.others[1]) for r in together] == [(r.a, r.b, r.x, r.a, 1.0) for r in found]
    assert nothing.select(fingerprints.fingerprint("text")).count() == 0


def test_language_model_totals_and_reference_score(documents, nothing):
    rows = language_model.score(documents, F.lit(True)).collect()
    tokens = {i: WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), r.text or "")) + [None] for i, r in enumerate(documents.collect())}
    counts = collections.Counter(t for own in tokens.values() for t in own)
    total, scale = sum(counts.values()), sum(counts.values()) + 0.1 * (len(counts) + 1)
    expected = sorted(sum(np.log10((counts[t] + 0.1) / scale) for t in own) for own in tokens.values())
    assert np.allclose(sorted(r.base_score for r in rows), expected)
    assert all(r.train_tokens == total and r.n_known == r.n_tokens and r.score <= 0 for r in rows)
    assert language_model.score(nothing, F.lit(True)).count() == 0


def test_language_model_counts_every_pair(spark):
    rows = [(k, f"w{k} v{k}") for k in range(50)]  # each pair is seen once
    rows += [(100 + k, f"w{k} v{k + 1}") for k in range(49)]  # held out
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: r.score for r in language_model.score(frame, F.col("doc_id") < 100).collect()}
    ends = np.sqrt(32 * 63)  # 50 texts end: the filter knows that it is 32 to 63
    word = lambda count: 0.8 * 0.5 * count / 150  # words seen once leave half of the mass to unseen ones
    seen = np.log10(0.2 / ends + word(1)) + np.log10(0.2 + word(1)) + np.log10(0.2 + word(ends))
    # Each text asks for six entries that the filter lacks, and about one in 100 of those seems present.
    assert sum(np.isclose(found[k], seen) for k in range(50)) >= 44
    unseen = seen - np.log10(0.2 + word(1)) + np.log10(word(1))
    assert sum(np.isclose(found[100 + k], unseen) for k in range(49)) >= 43
    routed = {r.doc_id: r.score for r in language_model.score(frame, F.col("doc_id") < 100, broadcast_bytes=0).collect()}
    assert routed == found


def test_filter_holds_every_count():
    rng = np.random.default_rng(3)
    gram = np.unique(rng.integers(0, 2**62, 20000, dtype=np.uint64))
    count = rng.zipf(1.6, len(gram)).clip(1, 10**6)
    cells = language_model._enter(gram, count)
    held = language_model.Filter(1, 0, np.array([0, len(cells)]), cells)
    powers, exact = held.powers(gram), np.floor(np.log2(count)) + 1
    assert (powers >= exact).all() and np.mean(powers > exact) < 0.02
    assert np.mean(held.powers(rng.integers(0, 2**62, 20000, dtype=np.uint64)) > 0) < 0.02
    assert not held.powers(gram | np.uint64(1 << 63)).any()  # another segment


def test_unknown_words_score_below_rare_ones(spark):
    rows = [(k, f"the of the w{k} v{k}") for k in range(60)]
    rows += [(100, "w3 v9 w20 v40"), (101, "xa xb xc xd")]
    found = {r.doc_id: r.score for r in language_model.score(spark.createDataFrame(rows, "doc_id long, text string"), F.col("doc_id") < 100).collect()}
    assert found[101] < found[100] - 1


def test_toxicity_learns_unknown_insults(spark, nothing):
    rng = np.random.default_rng(7)
    rows = []
    for k in range(400):  # "grolm" with any ending is the made-up insult
        words = [f"w{x}" for x in rng.integers(0, 3000, 60)]
        if k % 4 == 0:
            words[int(rng.integers(60))] = "grolm" + "abcdefgh"[k // 4 % 8]
        rows.append((k, " ".join(words), int(k % 4 == 0)))
    frame = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    grammar = toxicity.learn(frame.where("doc_id < 300"), frame.where("doc_id < 300").select("doc_id", "toxic"))
    found = frame.where("doc_id >= 300").select("toxic", toxicity.score("text", grammar).alias("p")).collect()
    assert np.mean([(r.p >= 0.5) == bool(r.toxic) for r in found]) > 0.95
    preset = toxicity.learn(nothing, frame.select("doc_id", "toxic").limit(0))
    assert nothing.select(toxicity.score("text", preset)).count() == 0
    plain, denied = (toxicity.measure(x, preset.insults)[0] for x in ("you are an idiot", "he is not an idiot"))
    assert plain > denied > 0 == toxicity.measure("kill the lights", preset.insults)[0] and toxicity.measure("i will kill you", preset.insults)[0] > 0


def test_clause_weight_is_that_of_each_attack_on_its_own():
    rng = np.random.default_rng(11)
    symbols = ["word", "insult", "threat", "target", "negation", "report"]

    def expected(clause, weights):
        total = 0.0
        for k, (symbol, weight) in enumerate(zip(clause, weights, strict=True)):
            near = "target" in clause[max(0, k - 3) : k + 4]
            if symbol == "insult" or symbol == "threat" and near:
                total += weight * (1.2 if near else 1) * (0.6 if "negation" in clause[max(0, k - 3) : k] else 1) * (0.6 if "report" in clause[:k] else 1)
        return total

    for _ in range(3000):
        clause = rng.choice(symbols, rng.integers(0, 14), p=[0.4, 0.2, 0.15, 0.1, 0.1, 0.05]).tolist()
        weights = [float(rng.integers(1, 9)) if x in ("insult", "threat") else 0.0 for x in clause]
        assert np.isclose(toxicity.clause_weight(clause, weights), expected(clause, weights)), clause


def test_toxicity_of_odd_texts(spark):
    long = "a calm sentence. " * 60000
    rows = [(1, None), (2, ""), (3, "fine words"), (4, long), (4, long), (5, "you idiot " * 50000), (None, "you are an idiot, you moron")]
    grammar = toxicity.learn(spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame([(None, None), (1, None)], "doc_id long, toxic int"))
    found = [r.p for r in spark.createDataFrame(rows, "doc_id long, text string").select(toxicity.score("text", grammar).alias("p")).collect()]
    assert len({*found[:5]}) == 1 and found[0] < 0.5 < min(found[5:])


def test_language(spark, documents, nothing):
    one, two = "the of and which that with from this have", "der die und nicht mit sich von das ist auch"
    rng = np.random.default_rng(8)
    rows = [(k, " ".join(rng.choice(t.split(), 60)), lang) for k in range(100) for t, lang in ((one, "en"), (two, "de"))]
    frame = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    learnt = language.learn(frame.where("doc_id < 50"))
    found = frame.where("doc_id >= 50").select("lang", language.identify("text", learnt)["lang"].alias("p")).collect()
    assert all(r.lang == r.p for r in found)
    assert {r.p for r in documents.where("doc_id < 3").select(language.identify("text", learnt)["lang"].alias("p")).collect()} == {"und"}
    assert language.learn(nothing) == {} and documents.select(language.identify("text", {})["lang"].alias("p")).distinct().count() == 1


def test_shards_hold_whole_documents(spark, tmp_path):
    rows = [(k, f"text {k} " * (k % 40), "en", "made up") for k in range(500)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").write.parquet(f"{tmp_path}/documents.parquet")
    documents = queries.table(spark, str(tmp_path), "documents")
    for limit in (10000, 1 << 20):  # many shards, and one
        assigned = sharding.assign(documents, ["doc_id"], F.octet_length("text"), limit)
        sharding.write(assigned, f"{tmp_path}/{limit}")
        held = sharding.read(spark, f"{tmp_path}/{limit}", assigned.schema)
        assert sorted(map(tuple, held.collect())) == sorted(map(tuple, assigned.collect()))
        assert all(r.n == r.shard_bytes <= limit for r in held.groupBy("shard", "shard_bytes").agg(F.sum(F.octet_length("text")).alias("n")).collect())
    found = queries.shard_documents(spark, str(tmp_path))
    assert sorted((r.doc_id, r.n_bytes) for r in found.collect()) == [(r[0], len(r[1])) for r in rows]
    assert len(list((tmp_path / "10000").glob("shard=*"))) > 1 and any("/shards-" in x for x in found.inputFiles())


def test_shards_keep_their_limit(spark, documents, nothing):
    rows = spark.range(20000).withColumn("size", F.when(F.col("id") == 5, 900).otherwise(F.col("id") % 90))
    shards = sharding.assign(rows, ["id"], F.col("size"), 1000)
    sums = shards.groupBy("shard", "shard_bytes").agg(F.sum("size").alias("size")).collect()
    assert shards.count() == 20000 and all(r["size"] == r.shard_bytes <= 1000 for r in sums)
    names = sorted(r.shard for r in sums)
    assert not any(b.startswith(a) for a, b in zip(names, names[1:], strict=False))
    same = spark.range(100).select(F.lit(1).alias("id"), F.lit(50).alias("size"))  # equal keys can't be told apart
    assert sharding.assign(same, ["id"], F.col("size"), 1000).select("shard").distinct().count() == 1
    assert sharding.assign(documents, ["doc_id"], F.length("text"), 100000).count() == documents.count()
    assert sharding.assign(nothing, ["doc_id"], F.length("text"), 10).count() == 0
