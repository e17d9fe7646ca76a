"""Quality rules and language identification."""

from __future__ import annotations

import functools
import random
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from placekit.llm import host_quality, jobs, language

ROWS = "doc_id long, text string, source string, n_words string"


def _repeated_words(text: str) -> int:
    words = text.encode().split()
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    return len({i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(5)})


def test_measures_match_a_plain_count():
    rnd = random.Random(3)
    texts = ["", " \n\t", "one", "a b c d e a b c d e", "x y z\n\nz\nz\n", "é# $$ |\nlong\nlong\nlong"]
    texts += [" ".join(rnd.choices("abc", k=rnd.randrange(40))) for _ in range(200)]
    for text in texts:
        words, chars, symbols, lines, repeated_lines, repeated = host_quality.measure(text.encode())
        split = [w for w in text.replace("\n", " ").replace("\t", " ").split(" ") if w]
        assert (words, chars) == (len(split), sum(map(len, split)))
        assert symbols == sum(text.count(c) for c in "#*$%&|<>")
        full = [line for line in text.split("\n") if line.strip(" \t")]
        assert (lines, repeated_lines) == (len(full), len(full) - len(set(full)))
        assert repeated == _repeated_words(text)


def test_bad_hosts_take_their_documents_along(spark):
    good = "every word of this line is another one than those before it"
    bad = "spam $ spam $ spam $ spam $ spam $ spam $ spam $"
    rows = [(i, good, "good", "x") for i in range(60)] + [(100 + i, bad, "bad", "x") for i in range(60)]
    rows += [(200, good, "bad", "x"), (201, good, None, "x"), (202, None, "good", None), (203, bad, "new", "x"), (204, good, "new", "x")]
    docs = spark.createDataFrame(rows, ROWS)
    judged = {r.doc_id: r for r in host_quality.judge_documents(spark, docs).collect()}
    assert len(judged) == len(rows)
    assert judged[0].kept and judged[201].kept and not judged[202].kept
    assert not judged[100].kept and not judged[200].kept
    assert judged[204].host_rate < judged[200].host_rate
    assert host_quality.judge_documents(spark, docs.limit(0)).count() == 0


def test_languages_of_held_out_texts(spark):
    rnd = random.Random(5)
    sounds = {"aa": ["lo", "mi", "na", "ru"], "bb": ["sch", "tz", "gk", "eu"]}  # invented languages

    def text(lang):
        return " ".join("".join(rnd.choices(sounds[lang], k=3)) for _ in range(12))

    rows = [(i, text(lang), lang) for i, lang in enumerate(["aa", "bb"] * 60)]
    docs = spark.createDataFrame(rows + [(900, None, "aa"), (901, "12 34 !", None), (902, "", "bb")], "doc_id long, text string, lang string")
    model = jobs.fitted_languages(spark, docs.where("doc_id % 5 != 0"))
    found = {r.doc_id: r for r in language.predict(docs, model).collect()}
    assert all(found[i].lang_pred == lang for i, _, lang in rows)
    assert [found[i].lang_pred for i in (900, 901, 902)] == ["und"] * 3
    untaught = jobs.fitted_languages(spark, docs.withColumn("lang", F.lit(None).cast("string")))
    assert {r.lang_pred for r in language.predict(docs, untaught).collect()} == {"und"}


def test_a_sample_keeps_rare_languages(spark):
    rows = [(i, f"lorem ipsum {i}", "aa") for i in range(3000)] + [(i, f"schgk {i}", "bb") for i in range(3)]
    rows += [(i, f"tzeu {i}", f"c{i}") for i in range(20)]  # invented languages
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    pieces = language.vocabulary_pieces([])
    model = language.fit(spark, docs, pieces, max_documents=100)
    assert model.languages == sorted({lang for *_, lang in rows})
    whole = language.fit(spark, docs, pieces)
    rare = model.languages.index("bb")
    assert np.allclose(model.chances[:, rare], whole.chances[:, rare])
    marked = docs.select("lang", "text", F.xxhash64("doc_id", "text").alias("mark"))
    kept = Counter(row.lang for row in language._sampled(spark, marked, 100)[1].collect())
    assert kept["bb"] == 3 and 40 < kept["aa"] < 120
    assert len(language._sampled(spark, marked, 5)[1].select("lang").distinct().collect()) == 22


def _sum_of_ways(word: bytes, chances: dict[bytes, float]) -> float:
    """The probability of a word, by trying every piece that it can begin with."""

    @functools.cache
    def ways(rest: bytes) -> float:
        if not rest:
            return 1.0
        return sum(chances.get(rest[:size], 0.0) * ways(rest[size:]) for size in range(1, len(rest) + 1))

    return ways(word)


def test_a_words_probability_sums_over_all_ways_to_build_it():
    entries = [b"ab", b"abc", b"bc", b" abca", b"abcabcabcabc", "\u4e2d\u6587".encode(), "\u0434\u043e\u043c".encode(), b"--------"]
    pieces = language.vocabulary_pieces(entries)
    rnd = np.random.default_rng(4)
    model = language.LanguageModel(["aa", "bb"], pieces, rnd.dirichlet(np.ones(len(pieces)), 2).T)
    words = ["abc", "a", "abc" * 9 + "x", "-" * 37, "a.b-c,ab", "\u4e2d\u6587" * 6, "\u0434\u043e\u043c" * 5 + "abc", "\x00ab"]
    found = language.Scorer(model).log_chances(words)
    for number in range(2):
        chances = dict(zip(pieces, model.chances[:, number]))
        assert np.allclose(found[:, number], [np.log(_sum_of_ways(b" " + w.encode(), chances)) for w in words])


def test_long_unbroken_words_have_a_finite_score():
    pieces = language.vocabulary_pieces([b"aa", b"aaaa"])
    model = language.LanguageModel(["aa"], pieces, np.full((len(pieces), 1), 1 / len(pieces)))
    short, long = language.Scorer(model).log_chances(["a" * 4000, "a" * 100_000])[:, 0]
    assert np.isclose(long, 25 * short, rtol=0.01)
    assert language.Scorer(model).predict([]) == []


def test_languages_in_other_scripts(spark):
    """Invented languages: each pair shares its characters and differs in the words made of them."""
    rnd = random.Random(8)

    def words(letters, size):
        return ["".join(rnd.choices(letters, k=size)) for _ in range(60)]

    cyrillic = [chr(c) for c in range(0x430, 0x450)]
    chinese = [chr(c) for c in range(0x4E00, 0x4E80)]
    known = {"ca": (" ", words(cyrillic, 4)), "cb": (" ", words(cyrillic, 4)), "ha": ("", words(chinese, 2)), "hb": ("", words(chinese, 2))}
    rows = [(i, between.join(rnd.choices(vocabulary, k=25)), lang)
            for i, (lang, (between, vocabulary)) in enumerate([*known.items()] * 100)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = jobs.fitted_languages(spark, docs.where("doc_id % 5 != 0"))
    found = {r.doc_id: r.lang_pred for r in language.predict(docs.where("doc_id % 5 = 0"), model).collect()}
    right = Counter(lang for i, _, lang in rows if found.get(i) == lang)
    assert all(right[lang] >= 18 for lang in known), right


def test_no_documents_have_no_languages(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string")
    model = jobs.fitted_languages(spark, docs)
    assert model.languages == [] and language.predict(docs, model).count() == 0
