"""Phrases against counting every run of words."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa

from placekit.llm import phrases
from placekit.llm.bit_filter import mixed

COLUMNS = "doc_id long, text string, lang string, phrase string, n string, k string"


def _expected(docs, least: int, top: int) -> list[tuple]:
    counts, totals = defaultdict(Counter), Counter()
    for text, lang in docs:
        lang = "und" if lang is None else lang
        for piece in re.split("[.,;:!?\n-\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall("[^ \t]+", piece)
            totals[lang] += len(words)
            for size in range(1, 6):
                counts[lang].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, found in counts.items():
        rows = []
        common = {p: a for p, a in found.items() if len(p) > 1 and a >= least}
        inside = Counter()
        for p, a in common.items():
            for i in range(len(p)):
                for j in range(i + 2, len(p) + 1):
                    if j - i < len(p):
                        inside[p[i:j]] = max(inside[p[i:j]], a)
        for p, a in common.items():
            if inside[p] < a:
                cuts = [(1000 * a * totals[lang] // (found[p[:k]] * found[p[k:]]), k) for k in range(1, len(p))]
                score, k = min(cuts)
                rows.append((-score, -a, " ".join(p).encode(), found[p[:k]], found[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(rows)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, totals[lang], -score))
    return sorted(out)


def _docs():
    rnd = random.Random(13)
    words = ["Aa", "b", "c c", "É", "ж", "a", "''", "\x00", "e ", "f-g"]
    docs = [(None, "aa"), ("", None), (" \t ", "aa"), ("a a a a a a a", "und"), ("b " * 400_000, "bb"), ("one, two", "cc")]
    for i in range(300):
        text = [rnd.choice(words[: 3 + i % 8]) for _ in range(rnd.randrange(60))]
        if rnd.random() < 0.5:
            text[5:5] = ["New", "york", "STOCK", "exchange", "index"][: rnd.randrange(3, 6)]
        docs.append(("".join(w + rnd.choice(["  ", " ", "\t", " ", ", ", "\x0b"]) for w in text), rnd.choice(["aa", "bb", None])))
    return docs + docs[-3:]


def test_phrases_match_counting_all_runs(spark):
    docs = _docs()
    rows = spark.createDataFrame([(1, *d, "x", "x", "x") for d in docs], COLUMNS).repartition(5)
    for least, top in ((5, 10_000), (12, 7)):
        found = phrases.collocations(spark, rows, least=least, top=top).collect()
        assert sorted(map(tuple, found)) == _expected(docs, least, top)
    assert phrases.collocations(spark, rows.limit(0)).count() == 0


def test_a_rare_phrase_of_frequent_pairs_is_left_out_by_its_hash(spark):
    text = "a b, " * 9 + "b c, " * 9 + "a b c, " + "d e f, " * 9
    docs = spark.createDataFrame([("aa", text)], "lang string, text string")
    pairs = phrases._frequent(spark, docs, 2, 9, None)
    triples = phrases._frequent(spark, docs, 3, 9, pairs)
    passage = phrases.Passage(next(phrases._passages([text.encode()])), "aa")
    assert passage.frequent(3, pairs, 2).sum() == 10
    assert passage.frequent(3, triples, 3).sum() == 9


def test_few_rare_phrases_pass_for_frequent_ones(spark):
    text = "".join(f"a{i} b{i}, " * 9 for i in range(2000))
    pairs = phrases._frequent(spark, spark.createDataFrame([("aa", text)], "lang string, text string"), 2, 9, None)
    passage = phrases.Passage(next(phrases._passages([text.encode()])), "aa")
    assert passage.frequent(2, pairs, 2).sum() == 18_000
    assert pairs.may_hold(mixed(np.arange(1, 100_001, dtype=np.uint64))).mean() < 0.001


def test_a_task_hands_on_each_beginning_once(monkeypatch):
    counts = pa.table({"lang": ["aa"] * 3, "prefix": ["a", "a", "b"], "next": ["b", "c", "c"], "n": [1, 2, 3]})
    (sums,) = phrases._added_up(iter([counts] * 50))
    assert phrases._stripes(sums).to_pylist() == [
        {"lang": "aa", "prefix": "a", "stripe": [("b", 50), ("c", 100)]},
        {"lang": "aa", "prefix": "b", "stripe": [("c", 150)]},
    ]
    monkeypatch.setattr(phrases, "COUNT_BYTES", counts.nbytes)
    parts = list(phrases._added_up(iter([counts] * 50)))
    assert len(parts) > 1 and phrases._sums(parts).equals(sums)


def test_long_texts_are_cut_at_breaks_only(monkeypatch):
    monkeypatch.setattr(phrases, "TEXT_BYTES", 20)
    text = b"one two three, four five six seven eight nine ten eleven; twelve"
    parts = list(phrases._passages([text, b"more"]))
    assert len(parts) > 1 and b"".join(parts) == phrases._BREAK.join([text, b"more"]).translate(phrases._PLAIN)
    assert all(part.startswith(phrases._BREAK) for part in parts[1:])
