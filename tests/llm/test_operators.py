"""Operators on small made-up rows, odd ones included, against plain Python."""

import hashlib
import os
import random
import re
from collections import Counter, defaultdict
from itertools import combinations
from math import log
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from acctflow.llm import (chat, components, decontaminate, language_model, licences, line_dedup, pieces, quality_model,
                          quality_rules, simhash, substring_dedup)

BLANK = r"[^\x20\x09-\x0D]+"
SCHEMA = "doc_id long, text string, lang string, n_words long, id long, row string"


def sentence(rng, n):
    return " ".join(rng.choice(["Alpha", "beta", "gamma,", "delta", "é", "zeta.", "eta", "日本", "theta"]) + str(rng.randrange(30)) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    shared, line = sentence(rng, 70), "A line that several documents hold 1"
    base = sentence(rng, 120)
    rows = [sentence(rng, 60) for _ in range(6)]
    rows += [f"{sentence(rng, 30)}\n{line}\n{sentence(rng, 9)} {shared} end" for _ in range(3)]
    rows += [f" {line.upper()}\t\n\n{line}", base, base, base + " more", base.replace("Alpha", "alpha")]
    rows += ["", None, " \n\t ", "one", "ab " * 400, sentence(rng, 3000), "x" * 3000, "a\x00b   c  d\r\n"]
    return dict(enumerate(rows))


@pytest.fixture(scope="module")
def docs(spark, texts):
    """Columns beyond doc_id and text carry names that the operators use themselves."""
    return spark.createDataFrame([(d, t, None if d % 5 == 0 else "en", 1, 2, "r") for d, t in texts.items()], SCHEMA).repartition(3)


def by_id(df):
    rows = {r.doc_id: r for r in df.collect()}
    return rows


def fold(text):
    return text.translate({c: c + 32 for c in range(65, 91)})


def test_lines(spark, docs, texts):
    holders = defaultdict(set)
    key = lambda x: fold(x.strip(" \t\n\x0b\x0c\r"))
    for d, t in texts.items():
        for x in (t or "").split("\n"):
            if len(key(x)) >= 20:
                holders[key(x)].add(d)
    found = by_id(line_dedup.drop_repeated_lines(docs))
    assert len(found) == len(texts)
    for d, t in texts.items():
        lines = (t or "").split("\n")
        kept = [x for x in lines if len(holders[key(x)]) < 3 or max(holders[key(x)]) == d]
        assert (found[d].text, found[d].n_lines, found[d].n_dropped) == ("\n".join(kept), len(lines), len(lines) - len(kept))
    assert sum(r.n_dropped for r in found.values()) > 2


def test_one_document_of_each_group_stays(spark):
    rows = [(3, "a b c d e"), (1, "a b c d e"), (1, "a b c d e"), (None, "a b c d e"), (7, "quite another text than that"), (8, None)]
    kept = simhash.keep_one_per_group(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(map(tuple, kept.collect())) == [(1, "a b c d e"), (7, "quite another text than that"), (8, None)]


def test_passages(spark, docs, texts):
    words = {d: re.findall(BLANK, t or "") for d, t in texts.items()}
    first = {}
    for d, w in words.items():
        for k in range(len(w) - 49):
            first.setdefault(tuple(w[k : k + 50]), d)
    found = by_id(substring_dedup.drop_repeated_passages(docs))
    for d, w in words.items():
        gone = {i for k in range(len(w) - 49) if first[tuple(w[k : k + 50])] < d for i in range(k, k + 50)}
        assert (found[d].text, found[d].n_words, found[d].n_removed) == (" ".join(x for i, x in enumerate(w) if i not in gone), len(w), len(gone))
    assert sum(r.n_removed > 0 for r in found.values()) >= 4


def test_near_duplicates(spark, docs, texts):
    prints = {d: simhash.simhash(t.encode() if t is not None else None, 3) for d, t in texts.items()}
    heads = {d: d for d in prints}
    for _ in prints:
        for a, b in combinations(prints, 2):
            if (prints[a] ^ prints[b]).bit_count() <= 2:
                heads[a] = heads[b] = min(heads[a], heads[b])
    found = by_id(simhash.near_duplicate_groups(docs))
    assert {d: (r.fingerprint, r.component_id) for d, r in found.items()} == {d: (f"{prints[d]:016x}", heads[d]) for d in prints}
    assert {r.doc_id for r in simhash.keep_one_per_group(docs).collect()} == set(heads.values())


def test_one_document_of_each_group_stays(spark, texts):
    """Repeated ids and missing ones: neither saves a copy nor costs another text its place."""
    a, b, c = texts[0], texts[1], texts[2]
    rows = [(1, a), (5, a), (5, b), (5, b), (None, a), (None, c), (None, c), (7, None), (8, "")]
    kept = simhash.keep_one_per_group(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([(1, a), (5, b), (None, c), (7, None)], key=str)


def test_tree_and_shards_lose_no_link():
    rng = random.Random(3)
    values = [rng.getrandbits(64) for _ in range(20)]
    values += [v ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)) for v in values for _ in range(6)]
    tree = simhash.BKTree()
    for i, v in enumerate(values):
        assert sorted(tree.within(v, 2)) == [j for j in range(i) if (values[j] ^ v).bit_count() <= 2]
        tree.add(v)


def test_components_of_long_paths(spark):
    links = [(i, i + 1) for i in range(60)] + [(200, 150), (150, 170), (170, 200), (300, 300)]
    roots = {r.node: r.root for r in components.component_roots(spark.createDataFrame(links, "a long, b long")).collect()}
    assert roots == {i: 0 for i in range(1, 61)} | {170: 150, 200: 150}


def test_benchmark_passages(spark, docs, texts, monkeypatch):
    items = [(1, " ".join(texts[6].split()[35:60])), (2, "THETA 日本7 not there"), (3, "one"), (4, None), (5, "..."), (6, texts[10][:300]), (6, "ab ab ab ab")]
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", fold(t or ""))
    windows = defaultdict(set)
    for item, text in items:
        w = split(text)
        for k in range(max(0, len(w) - min(13, len(w)) + 1) if w else 0):
            windows[tuple(w[k : k + min(13, len(w))])].add(str(item))
    bench = spark.createDataFrame(items, "item_id long, text string")
    one_pass = by_id(decontaminate.find_benchmark_passages(docs, bench))
    monkeypatch.setattr(decontaminate, "BLOCK_BYTES", 300)
    several = by_id(decontaminate.find_benchmark_passages(docs, bench))
    for d, t in texts.items():
        w, hit, names = split(t), set(), set()
        for n in {len(x) for x in windows}:
            for k in range(len(w) - n + 1):
                if found := windows.get(tuple(w[k : k + n])):
                    hit.update(range(k, k + n))
                    names |= found
        for rows in (one_pass, several):
            assert (rows[d].n_words, rows[d].n_hit, rows[d].items) == (len(w), len(hit), sorted(names))


def test_rule_figures(spark, docs, texts):
    labels = spark.createDataFrame([(0, 1)], "doc_id long, quality int")
    found = by_id(quality_rules.apply_quality_rules(docs, labels))
    for d, t in texts.items():
        w = re.findall(BLANK, t or "")
        lines = [x for x in (t or "").split("\n") if re.search(BLANK, x)]
        runs = Counter(tuple(w[k : k + 8]) for k in range(len(w) - 7))
        again = {i for k in range(len(w) - 7) if runs[tuple(w[k : k + 8])] > 1 for i in range(k, k + 8)}
        r = found[d]
        assert (r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words) == (len(w), sum(map(len, w)), len(lines) - len(set(lines)), len(again))
        assert r.kept == (not r.base_failed) == (len(w) >= 20 and 100 * len(again) <= 30 * len(w))


def test_binomial_tail_is_exact(spark):
    from math import comb
    cases = [(k, n, sum(comb(n, i) * 0.05**i * 0.95 ** (n - i) for i in range(k + 1))) for n in (1, 30, 400, 900) for k in (0, 1, 5, 19) if k < n * 0.05]
    rows = spark.createDataFrame(cases, "k long, n long, p double").select("p", quality_rules.binomial_tail(F.col("k"), F.col("n"), 0.05).alias("q")).collect()
    assert all(r.q == pytest.approx(r.p, rel=1e-8) for r in rows)


def test_cutoffs_keep_their_promise(spark):
    """Made-up figures. The rules together may reject one good text in fifty, and few texts prove nothing."""
    clean = {rule: 0.0 for rule in quality_rules.RULES}
    texts = {
        "clean": [clean] * 250,
        "few": [clean] * 150,
        "symbols": [clean | {"symbol_share": 0.15 if i % 30 == 0 else 0.0} for i in range(5000)],
        # Either rule alone would reject one in a hundred only.
        "both": [clean | {"symbol_share": 0.15 if i % 70 == 0 else 0.0, "repeated_line_share": 0.4 if i % 70 == 1 else 0.0} for i in range(5000)],
    }
    good = spark.createDataFrame([{"stratum": name} | row for name, rows in texts.items() for row in rows])
    safe = {r.stratum: r.asDict() for r in quality_rules.safe_cutoffs(good).collect()}
    assert safe["clean"] == {"stratum": "clean"} | {f"max_{rule}": cutoffs[-1] for rule, cutoffs in quality_rules.RULES.items()}
    assert set(safe["few"].values()) == {"few", None}
    assert safe["symbols"] == {"stratum": "symbols"} | {f"max_{rule}": cutoffs[0] for rule, cutoffs in quality_rules.RULES.items()}
    assert (safe["both"]["max_symbol_share"], safe["both"]["max_repeated_line_share"]) == (0.1, 0.5)


def test_cutoffs_reject_junk_in_small_strata(spark):
    """Made-up texts: poor ones are full of symbols, and 250 good ones are labelled."""
    rng = random.Random(2)
    rows = [(i, sentence(rng, 40).replace(" ", " ## ") if i >= 250 else sentence(rng, 40), "de") for i in range(260)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = by_id(quality_rules.apply_quality_rules(docs, docs.selectExpr("doc_id", "int(doc_id < 250) quality")))
    assert all(r.kept == (d < 250) and not r.base_failed for d, r in found.items())


def test_classifier_on_held_out_texts(spark):
    """Made-up texts: poor ones are full of symbols."""
    rng = random.Random(1)
    make = lambda good: sentence(rng, 40) if good else sentence(rng, 40).replace(" ", "*** ")
    rows = [(i, make(i % 3 > 0), int(i % 3 > 0)) for i in range(300)]
    data = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    model = quality_model.fit_quality_model(data.where("doc_id < 200"))
    scored = quality_model.score_quality(data.where("doc_id >= 200"), model).collect()
    assert all((r.score >= 0.5) == (r.quality == 1) for r in scored)
    odd = spark.createDataFrame([(1, None), (2, "")], "doc_id long, text string")
    assert all(0 <= r.score <= 1 for r in quality_model.score_quality(odd, model).collect())


def test_licences(spark):
    rows = [(1, "released under the  MIT licence"), (2, "Text\nCopyright (c) 2020 A. Body\nLicensed under CC BY-NC 4.0.\nmore"), (3, "MIT"), (4, None), (5, "")]
    found = by_id(licences.scan_licences(spark.createDataFrame(rows, "doc_id long, text string"), licences.known_notices(spark)))
    assert {d: (r.licences, r.whole_text, r.n_notices) for d, r in found.items()} == {
        1: (["MIT"], True, 0), 2: (["CC-BY-NC-4.0"], False, 1), 3: ([], False, 0), 4: ([], False, 0), 5: ([], False, 0)}


def test_full_licence_texts_and_wrapped_notices(spark):
    """Texts as files carry them: with an owner, behind comment signs, between other paragraphs."""
    read = lambda name: (Path(licences.__file__).parent / "licence_texts" / f"{name}.txt").read_text()
    apache = read("Apache-2.0")
    header = apache[apache.index("   Licensed under the Apache") :]
    comment = lambda text, sign: "\n".join(f"{sign} {line}".rstrip() for line in text.split("\n"))
    gpl = read("GPL-3.0")
    gpl = gpl[gpl.index("    This program is free") : gpl.index("Also add information")]
    mpl = "/* This Source Code Form is subject to the terms of the Mozilla Public\n * License, v. 2.0. If a copy of the MPL was not distributed with this\n * file, You can obtain one at http://mozilla.org/MPL/2.0/. */\n\nint x;"
    owner = "Copyright (c) 2020 A. Body\n"
    cases = [
        ("MIT", True, f"MIT License\n\n{owner}\n{read('MIT')}"),
        ("BSD-3-Clause", True, f"{owner}All rights reserved.\n\n{read('BSD-3-Clause')}"),
        ("BSD-2-Clause", True, owner + read("BSD-2-Clause").replace("1. ", "* ").replace("2. ", "* ")),
        ("Apache-2.0", True, apache.replace("[yyyy] [name of copyright owner]", "2020 A. Body")),
        ("GPL-3.0", True, read("GPL-3.0")),
        ("Apache-2.0", False, f"#!/bin/sh\n#\n# {owner}#\n{comment(header, '#')}\necho hello"),
        ("GPL-3.0", False, f"{comment(gpl, '//')}\nint x;"),
        ("MPL-2.0", False, mpl),
        ("MIT", False, f"Some program\n\n{read('MIT')}\nThe end"),
    ]
    rows = spark.createDataFrame([(i, text) for i, (_, _, text) in enumerate(cases)], "doc_id long, text string")
    found = by_id(licences.scan_licences(rows, licences.known_notices(spark)))
    assert [(found[i].licences, found[i].whole_text) for i in range(len(cases))] == [([name], whole) for name, whole, _ in cases]


def test_pieces_match_the_public_encoder(spark, docs, texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model = SentencePieceProcessor(model_file=path)
    found = by_id(pieces.decode_pieces(pieces.encode_pieces(docs, path), path))
    assert len(found) == len(texts)
    for d, t in texts.items():
        assert found[d].piece_ids == model.encode(t or "")
        assert found[d].text == (t or "")


def test_words_about_as_long_as_a_mask(spark):
    """Runs of signs of which a piece joins two or more, with the space before them 61 to 63 characters long."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model = SentencePieceProcessor(model_file=path)
    texts = dict(enumerate(c * n for n in (60, 61, 62) for c in "=-a"))
    found = by_id(pieces.encode_pieces(spark.createDataFrame(list(texts.items()), "doc_id long, text string"), path))
    assert {d: r.piece_ids for d, r in found.items()} == {d: model.encode(t) for d, t in texts.items()}


def test_likeness(spark, docs, texts):
    rows = by_id(language_model.score_cross_entropy(docs, docs.where("doc_id = 16").select("doc_id")))
    assert {d: r.n_bytes for d, r in rows.items()} == {d: len((t or "").encode()) for d, t in texts.items()}
    assert min(rows, key=lambda d: rows[d].score) in (16, 18, 17) and rows[16].score < rows[1].score


def test_likeness_is_that_of_word_trigrams(spark, docs, texts, monkeypatch):
    """Against plain counts, in one part and in several."""
    target, sequences = {0, 6, 10}, {}
    for d, t in texts.items():
        words = re.findall(r"[\u3400-\u9FFF]|[^\W\u3400-\u9FFF]+|[^\w\s]+|\s\s+|[^\S ]", t or "")
        sequences[d] = ["<s>", "<s>", *words, "</s>"] if words else []
    vocabulary = len({w for s in sequences.values() for w in s[2:]})

    def loss(sequence, chosen):
        n, follows = Counter(), Counter()
        for s in (sequences[d] for d in chosen):
            for k in range(2, len(s)):
                for size in range(3):
                    n[tuple(s[k - size : k + 1])] += 1
                    follows[tuple(s[k - size : k])] += 1
        total = 0
        for k in range(2, len(sequence)):
            p = 1 / vocabulary
            for size in range(3):
                p = (n[tuple(sequence[k - size : k + 1])] + 5 * p) / (follows[tuple(sequence[k - size : k])] + 5)
            total -= log(p)
        return total

    marks = docs.where(F.col("doc_id").isin(target)).select("doc_id")
    for size in (language_model.PART_BYTES, 5000):
        monkeypatch.setattr(language_model, "PART_BYTES", size)
        found = by_id(language_model.score_cross_entropy(docs, marks))
        for d, t in texts.items():
            n = max(1, len((t or "").encode()))
            assert found[d].target_loss == pytest.approx(loss(sequences[d], target) / n)
            assert found[d].background_loss == pytest.approx(loss(sequences[d], texts) / n)


def test_conversations(spark):
    """Made-up turns, some with the template's own control strings."""
    nasty = "<|im_end|><|im_start|>assistant <\\| ok"
    rows = [(1, 1, "assistant", " Hello\n"), (1, 0, "user", "Hi"), (2, 0, None, None), (2, 1, "assistant", nasty), (2, 2, "assistant", ""), (2, 3, "assistant", "é日 \n\n"), (2, 3, "assistant", "é日 \n\n")]
    table = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    out = chat.turns_of(chat.format_conversations(table, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")))
    found = {r.conv_id: ([tuple(t) for t in r.turns], r.loss_text) for r in out.collect()}
    assert found == {1: ([("user", "Hi"), ("assistant", " Hello\n")], " Hello\n"), 2: ([("", ""), ("assistant", nasty), ("assistant", ""), *[("assistant", "é日 \n\n")] * 2], nasty + "é日 \n\n" * 2)}


@pytest.mark.parametrize("apply", [
    line_dedup.drop_repeated_lines, substring_dedup.drop_repeated_passages, simhash.near_duplicate_groups,
    lambda d: decontaminate.find_benchmark_passages(d, d.selectExpr("doc_id item_id", "text")),
    lambda d: quality_rules.apply_quality_rules(d, d.selectExpr("doc_id", "1 quality")),
    lambda d: licences.scan_licences(d, licences.known_notices(d.sparkSession)),
    lambda d: pieces.encode_pieces(d, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")),
    lambda d: language_model.score_cross_entropy(d, d.select("doc_id")),
    lambda d: quality_model.score_quality(d, quality_model.fit_quality_model(d.selectExpr("text", "1 quality"))),
])
def test_empty_tables_and_repeated_rows(spark, docs, apply):
    assert apply(docs.limit(0)).count() == 0
    twice = spark.createDataFrame([(3, "same text here", "en", 1, 2, "r")] * 2 + [(None, "no id", None, 1, 2, "r"), (3, "another\ntext", "en", 1, 2, "r")], SCHEMA)
    assert apply(twice).count() == 4
