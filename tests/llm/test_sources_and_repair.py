"""Source mix, source divergence and conversation repair, against plain Python on small made-up rows."""

import heapq
import random
import re
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import product

import pytest

from acctflow.llm import conversation_repair, source_divergence, source_mix

DOCS = "doc_id long, text string, lang string, source string, size long, key string, n long"


@pytest.fixture(scope="module")
def rows():
    """Columns beyond those that the operators read carry names that they use themselves."""
    rng = random.Random(3)
    words = ["Alpha", "beta", "gamma,", "délta", "日本", "x9y", "ETA", "the", "of"]
    text = lambda n: " ".join(rng.choice(words) + rng.choice("abcdefgh") for _ in range(n))
    sources = ["big"] * 60 + ["b", "Z", "é", "", None, "few", "few"] * 4
    made = [(i, text(rng.randrange(200)), rng.choice(["en", "en", "de", None]), s, 1, "k", 2) for i, s in enumerate(sources)]
    made += [(900, None, "en", "few", 1, "k", 2), (901, "", "fr", "lone", 1, "k", 2), (902, " \n", None, None, 1, "k", 2)]
    made += [(903, text(30_000), "en", "b", 1, "k", 2), made[0], made[0]]
    return made


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, DOCS).repartition(3)


def expected_targets(sizes, weights=(5, 2, 1), passes=3):
    """Share by weight again and again until no source is above its bound."""
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    full = set()
    while True:
        rest = sum(sizes.values()) - sum(passes * sizes[s] for s in full)
        free = sum(weight[s] for s in order if s not in full)
        target = {s: Fraction(passes * sizes[s]) if s in full else Fraction(rest * weight[s], free) for s in order}
        over = {s for s in order if target[s] > passes * sizes[s]}
        if not over:
            return target
        full |= over


def test_mix_meets_targets(docs, rows):
    sizes = Counter()
    for r in rows:
        sizes[r[3]] += len(re.findall(r"[^\x20\x09-\x0D]+", r[1] or ""))
    targets = expected_targets(sizes)
    mixed = source_mix.mix_sources(docs).collect()
    assert sorted(r.doc_id for r in mixed) == sorted(r[0] for r in rows)
    taken = Counter()
    for r in mixed:
        assert r.source_size == sizes[r.source]
        assert r.target == pytest.approx(float(targets[r.source]))
        assert 0 <= r.taken <= 3 * r["size"]
        assert r.taken == r.whole_passes * r["size"] + r.extra_words and r.extra_words <= r["size"]
        taken[r.source] += r.taken
    for source, target in targets.items():
        assert abs(taken[source] - target) <= max(1, target / 500)


def test_mix_does_not_depend_on_partitions_or_shards(docs, monkeypatch):
    wanted = sorted(source_mix.mix_sources(docs).collect(), key=str)
    assert sorted(source_mix.mix_sources(docs.repartition(7, "text")).collect(), key=str) == wanted
    monkeypatch.setattr(source_mix, "DOCS_PER_SHARD", 16)
    monkeypatch.setattr(source_mix, "DOCS_PER_SLICE", 4)
    by_source = defaultdict(lambda: [0, 0, 0])
    for r in source_mix.mix_sources(docs).collect():
        assert 0 <= r.taken <= 3 * r["size"]
        by_source[r.source][0] += r.taken
        by_source[r.source][1] = r.target
    assert all(abs(taken - target) <= max(20, target / 50) for taken, target, _ in by_source.values())


def test_mix_of_nothing(spark, docs):
    assert source_mix.mix_sources(docs.limit(0)).count() == 0
    blank = spark.createDataFrame([(1, None, None, None, 1, "", 1), (2, " ", None, "a", 1, "", 1)], DOCS)
    assert [(r.taken, r.target) for r in source_mix.mix_sources(blank).collect()] == [(0, 0), (0, 0)]


def test_apportionment_gives_every_block_to_the_highest_quotient(spark):
    rng = random.Random(1)
    parts, wanted = [], {}
    for group, blocks in enumerate([0, 1, 2, 7, 50, 1001]):
        shares = [rng.choice([0, 1, 5, 5, 30, 400]) for _ in range(9)] + [3]
        quota, heap = Counter(), [(-Fraction(s), i) for i, s in enumerate(shares) if s]
        heapq.heapify(heap)
        for _ in range(blocks):
            _, i = heapq.heappop(heap)
            quota[i] += 1
            heapq.heappush(heap, (-Fraction(shares[i], 2 * quota[i] + 1), i))
        parts += [(group, i, s, blocks) for i, s in enumerate(shares)]
        wanted |= {(group, i): quota[i] for i in range(10)}
    frame = spark.createDataFrame(parts, "g int, i int, share long, blocks long")
    assert {(r.g, r.i): r.quota for r in source_mix.apportion(frame, ["g"], "i", "share", "blocks").collect()} == wanted


def expected_divergence(rows, min_docs=3, top=200):
    counts, holders = defaultdict(Counter), defaultdict(Counter)
    for _, text, lang, source, *_ in rows:
        terms = [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
        counts[lang or "", source or ""].update(terms)
        holders[lang or ""].update(set(terms))
    out = []
    for lang, held in holders.items():
        kept = [t for t, n in held.items() if n >= min_docs]
        used = {s: {t: c[t] for t in kept} for (g, s), c in counts.items() if g == lang}
        used_all = {t: sum(u[t] for u in used.values()) for t in kept}
        share = lambda u: {t: 1 + 10**9 * (n + 1) // (sum(u.values()) + len(kept)) for t, n in u.items()}
        p, q = {s: share(u) for s, u in used.items()}, share(used_all)
        apart = lambda a, b: (a - b) ** 2 // b
        for s in used:
            pair = [(sum(apart(p[s][t], p[o][t]) for t in kept), o) for o in used if o != s]
            term = [(apart(p[s][t], q[t]), t) for t in kept if used[s][t] and p[s][t] > q[t]]
            for part, found, most in (("pair", pair, None), ("term", term, top)):
                ranked = sorted(found, key=lambda x: (-x[0], x[1].encode()))[:most]
                out += [(lang, s, part, item, value, i) for i, (value, item) in enumerate(ranked, 1)]
    return sorted(out)


@pytest.mark.parametrize("sources, terms", [(32, 32_768), (2, 5)])
def test_divergence_in_any_cube(docs, rows, monkeypatch, sources, terms):
    monkeypatch.setattr(source_divergence, "SOURCES_PER_BLOCK", sources)
    monkeypatch.setattr(source_divergence, "TERMS_PER_BLOCK", terms)
    found = source_divergence.audit_sources(docs, top_terms=20)
    assert found.columns == ["lang", "source", "part", "item", "value", "rank"]
    assert sorted(map(tuple, found.collect())) == expected_divergence(rows, top=20)


def test_divergence_without_terms(spark, docs):
    assert source_divergence.audit_sources(docs.limit(0)).count() == 0
    few = [(1, "a b", "en", "x", 1, "", 1), (2, None, "en", "y", 1, "", 1)]
    found = source_divergence.audit_sources(spark.createDataFrame(few, DOCS)).collect()
    assert sorted(map(tuple, found)) == expected_divergence(few) == [("en", "x", "pair", "y", 0, 1), ("en", "y", "pair", "x", 0, 1)]


def cheapest(turns, found):
    """Cost and audit by search over all edits, cheapest first, then in ASCII order."""
    queue, done = [(0, "", 0, "")], set()
    while queue:
        cost, audit, row, roles = heapq.heappop(queue)
        if (row, roles[-1:] if roles else "") in done:
            continue
        done.add((row, roles[-1:]))
        if row == len(turns) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, audit
        moves = [(5, "I", r, 0) for r in "ua"]
        if row < len(turns):
            fault = found[row]
            moves.append((2, "D", "", 1))
            if fault not in ("blank", "duplicate"):
                extra = 5 * (fault == "truncated")
                moves += [(extra, "K", turns[row][0][:1], 1)] + [(1 + extra, "R", r, 1) for r in "ua"]
        for price, edit, role, step in moves:
            if not role or re.fullmatch("s?(ua)*u?", roles + role):
                heapq.heappush(queue, (cost + price, audit + edit, row + step, roles + role))


def test_edits_are_the_cheapest():
    """Every conversation of up to four rows of seven kinds; the texts are made up."""
    kinds = [("system", "S."), ("user", "q?"), ("assistant", "a."), ("user", ""), ("assistant", "cut"), ("tool", "t."), (" ", "n.")]
    for n in range(5):
        for rows in product(kinds, repeat=n):
            turns = [(role, text and f"{i} {text}") for i, (role, text) in enumerate(rows)]
            result = conversation_repair.repair(turns)
            assert (result["cost"], result["audit"]) == cheapest(turns, conversation_repair.faults(turns)), turns


def test_long_runs():
    """Runs of equal rows give what the same rows give one at a time."""
    rng = random.Random(2)
    for _ in range(40):
        symbols = [s for _ in range(4) for s in [rng.choice([("u", ""), ("a", ""), ("a", "truncated"), ("", "blank"), ("s", "")])] * rng.randrange(40)]
        costs = conversation_repair.TO_COMPLETE
        for symbol in reversed(symbols):
            costs = conversation_repair.advance(symbol, 1, costs)
        total, edits = conversation_repair.cheapest_edits(symbols)
        truncated = [s[1] == "truncated" for s in symbols]
        taken, at = 0, 0
        for edit, _ in edits:
            taken += {"D": 2, "I": 5, "K": 0, "R": 1}[edit] + (5 if edit in "KR" and truncated[at] else 0)
            at += edit != "I"
        assert total == costs[0] == taken and at == len(symbols)


def test_repaired_table(spark):
    """Made-up chat turns with every fault, a conversation without turns and a very long one."""
    turns = [
        (1, 0, "system", "Be brief."), (1, 1, "user", "Why?"), (1, 1, "user", "Why?"), (1, 4, "assistant", "So."), (1, None, None, "Null role."),
        (2, None, None, None), (3, 0, "user", None), (4, 0, "user", "Hi!"), (4, 2, "user", "No end"),
    ] + [(5, i, ("user", "assistant")[i % 2], f"{i} word.") for i in range(30_000)]
    frame = spark.createDataFrame([(*t, "x", "y") for t in turns], "conv_id int, turn int, role string, text string, turns string, audit string")
    found = {r.conv_id: r for r in conversation_repair.repair_conversations(frame.repartition(3)).collect()}
    figures = lambda r: (r.gaps, r.blank, r.duplicate, r.truncated, r.illegal, r.cost, r.audit, [tuple(t) for t in r.turns])
    assert figures(found[1]) == (2, 0, 1, 0, 2, 4, "DKKDK", [("system", "Be brief."), ("user", "Why?"), ("assistant", "So.")])
    assert figures(found[2]) == (0, 0, 0, 0, 0, 0, "", [])
    assert figures(found[3]) == (0, 1, 0, 0, 0, 2, "D", [])
    assert figures(found[4]) == (1, 0, 0, 1, 1, 4, "DD", [])
    assert found[5].audit == "K" * 30_000 and len(found[5].turns) == 30_000
    assert conversation_repair.repair_conversations(frame.limit(0)).count() == 0
