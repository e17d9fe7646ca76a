"""Spelling variants against a plain comparison of all pairs."""

from __future__ import annotations

import random
import re
import zlib
from collections import Counter

import numpy as np

from placekit.llm import spelling

DOCS = "doc_id long, text string, word string, n string, reduced string"


def _one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def _words(docs) -> Counter:
    """What the docstring of ``noisy_words`` says, letter by letter."""
    words = Counter()
    for doc_id, text in docs:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = re.sub("[A-Z]", lambda m: m[0].lower(), run)
            mark = zlib.crc32(f"{doc_id}:{run}".encode())
            if mark % 31 == 0:
                run = run[: mark % len(run)] + run[mark % len(run) + 1 :]
            words[run] += 1
    return Counter({w: n for w, n in words.items() if len(w) >= 7 and n >= 2})


def _expected(words: Counter) -> dict:
    near = {w: [v for v in words if _one_edit(w, v)] for w in words}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda v: (-words[v], v), default=None)
        form[w] = best if best and words[best] >= 10 * words[w] else None
    out = {}
    for w in words:
        root = w
        while form[root]:
            root = form[root]
        out[w] = (form[w], root, words[w], len(near[w]), words[form[w]] if form[w] else None)
    return out


def test_groups_match_a_comparison_of_all_pairs(spark):
    rnd = random.Random(11)
    stems = ["".join(rnd.choices("abcéñst", k=rnd.randrange(7, 12))) for _ in range(12)] + ["aaaaaaaa", "Straße" + "ÿ" * 3, "Àccentué"]
    docs = [(None, "abcdefgh abcdefgh"), (1, None), (2, ""), (3, "x" * 100_000 + " " + "x" * 100_000), (4, "ЖЖЖabcdefgh×÷seventh 7")]
    for i in range(5, 150):
        words = []
        for stem in rnd.choices(stems, weights=[2**k for k in range(len(stems))], k=40):
            at = rnd.randrange(len(stem))
            edits = [stem[:at] + stem[at + 1 :], stem[:at] + "q" + stem[at:], stem[:at] + "q" + stem[at + 1 :]]
            words.append(rnd.choice(edits) if rnd.random() < 0.15 else rnd.choice([stem, stem.upper()]))
        docs.append((i, ", ".join(words)))
    docs += docs[5:7]  # repeated rows
    rows = spark.createDataFrame([(*d, "x", "x", "x") for d in docs], DOCS)
    found = spelling.group_variants(spark, spelling.count_words(rows)).collect()
    words = _words([("" if i is None else i, text) for i, text in docs])
    expected = _expected(words)
    assert len(found) == len(expected)
    assert {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in found} == expected
    assert any(e[0] and e[1] != e[0] for e in expected.values())  # forms in a row


def test_roots_of_long_chains_and_ties(spark):
    chain = [("a" * 7 + "b" * i, 2 * 10**i) for i in range(9)]
    rows = chain + [("zzzzzzz", 1), ("zzzzzzy", 10), ("zzzzzzx", 10)]
    found = {r.word: r for r in spelling.group_variants(spark, spark.createDataFrame(rows, "word string, n long")).collect()}
    assert {found[w].root for w, _ in chain} == {chain[-1][0]}
    assert found["zzzzzzz"].form == "zzzzzzx" and found["zzzzzzx"].form is None
    assert spelling.group_variants(spark, spark.createDataFrame([], "word string, n long")).count() == 0


def test_every_reduced_neighbour_comes_once():
    words = ["aab", "hhh", "abcabc"]
    found = {i: [] for i in range(len(words))}
    for places, hashes in spelling.neighbourhoods(words):
        for place, value in zip(places.tolist(), hashes.tolist()):
            found[place].append(value)
    letters = "abcdefgh"  # one letter for each symbol
    for i, word in enumerate(words):
        near = {word} | {word[:k] + word[k + 1 :] for k in range(len(word))}
        near |= {word[:k] + c + word[k:] for k in range(len(word) + 1) for c in letters}
        near |= {word[:k] + c + word[k + 1 :] for k in range(len(word)) for c in letters}
        assert sorted(found[i]) == sorted(np.unique(spelling.reduced_hashes(sorted(near))).tolist())
