"""Misspelt street names and similar address texts against comparisons of all pairs. All rows are invented."""

from __future__ import annotations

import os
import random
import re
from collections import defaultdict

import pytest

from placekit.operators import reports, similar
from placekit.plans import jobs
from placekit.sources.schemas import REGISTRY
from tests.conftest import data_root


def _typos(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def _expected(names) -> set:
    towns, out = defaultdict(list), set()
    for code, town, name in names:
        if town is not None and name:
            towns[town].append((code, name))
    for town, streets in towns.items():
        for a, name_a in streets:
            for b, name_b in streets:
                if a < b and abs(len(name_a) - len(name_b)) <= 2 and re.sub("[^0-9]", "", name_a) == re.sub("[^0-9]", "", name_b):
                    typos = _typos(name_a, name_b)
                    if 1 <= typos <= 2:
                        out.add((a, b, town, name_a, name_b, typos))
    return out


def _found(df) -> set:
    rows = [tuple(r) for r in df.collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


def test_misspelled_names_equal_all_pairs(spark):
    rnd = random.Random(2)
    names = [None, "", "ё", "е", "а", "аб", "абв", "1-я линия", "2-я линия", "1-я лния"]
    for _ in range(60):
        name = "".join(rnd.choices("абв1 ", k=rnd.randrange(1, 14)))
        names.append(name)
        for _ in range(rnd.randrange(4)):  # up to three typos
            at = rnd.randrange(len(name) + 1)
            name = rnd.choice([name[:at] + "г" + name[at:], name[:at] + name[at + 1 :], name[:at] + "г" + name[at + 1 :]])
        names.append(name)
    names += ["длинное имя " * 40, "длинное имя " * 39 + "длиное имя"]
    streets = spark.createDataFrame([(i, rnd.choice([1, 1, 2, None]), None, n) for i, n in enumerate(names)], REGISTRY["streets"])
    canonical = [(r.street_code, r.town_code, r.canonical_name) for r in reports.normalized_street_names(streets).collect()]
    assert _found(similar.misspelled_streets(streets)) == _expected(canonical)
    assert similar.misspelled_streets(streets.limit(0)).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_misspelled_streets_of_a_registry(spark, folder):
    folder = os.path.join(data_root(), folder)
    canonical = [(r.street_code, r.town_code, r.canonical_name) for r in jobs.normalized_street_names(spark, folder).collect()]
    assert _found(jobs.misspelled_streets(spark, folder)) == _expected(canonical)


@pytest.mark.parametrize("least", [0.6, 0.9, 1.0])
def test_similar_texts_equal_all_pairs(spark, least):
    rnd = random.Random(3)
    common, rare = ["Россия", "обл", "р", "н"], [f"w{i}" for i in range(30)]

    def text():
        chosen = rnd.sample(common, rnd.randrange(5)) + rnd.sample(rare[: rnd.choice([4, 30])], rnd.randrange(4))
        return rnd.choice([", ", " ", "_"]).join(rnd.sample(chosen, len(chosen))) + rnd.choice(["", "!", " " + " ".join(chosen).upper()])

    missed = [text() for _ in range(120)] + ["", "!?", "2А", "2 А", None]
    catalog = [(i % 90, text()) for i in range(200)] + [(7, "2а"), (8, "..."), (9, None), (10, " ".join(rare))]
    words = lambda t: {w.lower() for w in re.findall(r"[^\W_]+", t or "")}
    codes = defaultdict(list)
    for code, t in catalog:
        codes[t].append(code)
    expected = {
        (q, t, min(found)) for q in set(missed) for t, found in codes.items()
        if words(q) & words(t) and len(words(q) & words(t)) / len(words(q) | words(t)) >= least
    }
    df = similar.similar_address_texts(
        spark.createDataFrame([(q,) for q in missed], "query string"), spark.createDataFrame(catalog, "address_code long, query string"), least
    )
    assert _found(df.drop("similarity")) == expected
    with pytest.raises(ValueError):
        similar.similar_address_texts(df, df, 0.5)


def test_short_texts_meet_only_if_they_match(spark):
    """Two words that all texts of a street share don't make its houses candidates for each other."""
    texts = spark.range(300).selectExpr("id", "concat('Dale, Mill lane, ', id) AS query").withColumn("words", similar.words("query"))
    ours = similar._word_sets(texts, "query", 0.9, "longer", "shorter")
    theirs = similar._word_sets(texts, "id", 0.9, "shorter", "longer")
    assert ours.join(theirs, "key").count() == 300
    found = similar.similar_address_texts(texts.select("query"), texts.selectExpr("id AS address_code", "query"))
    assert found.where("query = catalog_query AND similarity = 1").count() == found.count() == 300


def test_texts_stay_behind_while_keys_are_matched(spark):
    """A text has many keys, so these go with a number only; words are never sent along."""
    texts = spark.range(20).selectExpr("id AS address_code", "concat('Dale, Mill lane, ', id) AS query")
    found = similar.similar_address_texts(texts.select("query"), texts)
    plans, sides = [found._jdf.queryExecution().optimizedPlan()], []
    while plans:
        node = plans.pop()
        below = [node.children().apply(i) for i in range(node.children().size())]
        if node.nodeName() == "Join":
            sides += [{x.output().apply(i).name() for i in range(x.output().size())} for x in below]
        plans += below
    assert any("key" in side for side in sides)
    assert not any("words" in side or {"key", "query"} <= side for side in sides)
