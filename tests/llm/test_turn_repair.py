"""Repair of conversations against a search over all edits. All turns are made up for the test."""

import hashlib
import heapq
import itertools
import re

import numpy as np

from ledgerspark.llm import turn_repair as tr

SPACE = " \t\n\x0b\f\r"


def faults(rows):
    seen, found = set(), []
    for _, role, text in rows:
        body = text.rstrip(SPACE)
        found.append("blank" if not body else "duplicate" if (role, text) in seen else "none" if body[-1] in ".!?" else "truncated")
        seen.add((role, text))
    return found


def cheapest(rows, found):
    """Cost, audit and turns of the first cheapest repair, by trying edits in the order of their cost."""
    heap, done = [(0, "", 0, "", ())], set()
    while heap:
        cost, audit, at, roles, turns = heapq.heappop(heap)
        if (at, roles[-2:], bool(roles)) in done:
            continue
        if at == len(rows) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, audit, turns
        done.add((at, roles[-2:], bool(roles)))
        fits = lambda new: re.match("s?(ua)*u?$", new)
        for name in ("user", "assistant"):
            if fits(roles + name[0]):
                heapq.heappush(heap, (cost + 2, audit + "I", at, roles + name[0], (*turns, f"{name}:")))
        if at < len(rows):
            _, role, text = rows[at]
            heapq.heappush(heap, (cost + 3, audit + "D", at + 1, roles, turns))
            if found[at] in ("none", "truncated"):
                more = found[at] == "truncated"
                for letter, price, name in (("K", 0, role), ("R", 2, "user"), ("R", 2, "assistant")):
                    if name[:1] and fits(roles + name[0]):
                        heapq.heappush(heap, (cost + more + price, audit + letter, at + 1, roles + name[0], (*turns, f"{name}:{text}")))


def expected(rows):
    rows = sorted(((t, r or "", x or "") for t, r, x in rows), key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))
    found = faults(rows)
    turns = {t for t, _, _ in rows if t is not None}
    cost, audit, after = cheapest(rows, found)
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in itertools.pairwise(rows))
    return (max(turns) - min(turns) + 1 - len(turns) if turns else 0, *(found.count(x) for x in ("blank", "duplicate", "truncated")), illegal, cost, audit,
            hashlib.sha256("\n".join(after).encode()).hexdigest())


def test_equals_a_search_over_all_edits(spark):
    rng = np.random.default_rng(4)
    texts = ["Yes.", "No!", "Why? \n", "cut", "", " \t", None, "Yes.", "ok.  ", "a.b", "é?", "\xa0"]
    held = {c: [(None if rng.random() < 0.05 else int(rng.integers(0, 700 if c % 5 == 0 else 9)), str(rng.choice(["user", "assistant", "user", "assistant", "system", "tool", " "])),
                 texts[rng.integers(len(texts))] if rng.random() < 0.4 else f"text {rng.integers(1000)}.") for _ in range(rng.integers(1, 12))] for c in range(250)}
    held[500] = [(None, None, None)]
    held[None] = [(1, "user", "Hi."), (1, "user", "Hi."), (2, None, "x")]
    rows = [(c, t, r, x, "clash") for c, own in held.items() for t, r, x in own]
    found = tr.report(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, place string").repartition(4)).collect()
    assert len(found) == len(held)
    for row in found:
        assert tuple(row)[1:] == expected(held[row.conv_id]), held[row.conv_id]
    assert tr.report(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0


def test_long_conversations_share_their_parts():
    rng = np.random.default_rng(5)
    pattern = rng.choice([0, 4, 5, 7, 8, 11, 12], 50)
    long = np.concatenate([np.tile(pattern, 400), rng.choice([0, 4, 8, 9], 3000)])
    rules, roots = tr.grammar([long, pattern, long[7:]])

    def written(symbol):
        if symbol < len(tr.TURNS):
            return [symbol]
        left, right = rules[symbol - len(tr.TURNS)]
        return written(left) + written(right)

    assert written(roots[0]) == long.tolist() and written(roots[1]) == pattern.tolist() and written(roots[2]) == long[7:].tolist()
    assert len(rules) < len(long) / 8
    (cost, audit), (again, _) = tr.cheapest([long, long])
    # The same costs by going through the turns one after another.
    costs = {0: 0}
    for symbol in long.tolist():
        after = {}
        for (a, b), (more, _) in tr.TURNS[symbol].items():
            if a in costs:
                after[b] = min(after.get(b, 1 << 40), costs[a] + more)
        costs = after
    assert cost == again == min(costs[s] + tr.INSERTIONS[s, e][0] for s in costs for e in tr.ENDS if (s, e) in tr.INSERTIONS)
    assert len(audit) - audit.count("I") == len(long)
    assert audit.count("I") * 2 + audit.count("R") * 2 + audit.count("D") * 3 <= cost


def test_long_edits_compare_like_text():
    rng = np.random.default_rng(6)
    for _ in range(200):
        plain = ["".join(rng.choice(["D", "I", "K"], n, p=[0.01, 0.01, 0.98])) for n in rng.integers(1, 1500, 6)]
        a, b = "", ""
        for x in plain:
            a = tr.join(a, x)
        for x in reversed(plain[:-1]):
            b = tr.join(x, b)
        b = tr.join(b, plain[-1] if rng.random() < 0.5 else "K" + plain[0])
        assert tr.comes_first(a, b) == (tr.text(a) < tr.text(b)) and tr.comes_first(b, a) == (tr.text(b) < tr.text(a))
