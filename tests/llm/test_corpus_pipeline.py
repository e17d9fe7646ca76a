"""Which documents the corpus pipeline keeps."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline


def test_one_copy_stays_whatever_the_ids(spark):
    texts = {name: " ".join(f"{name}{i}" for i in range(40)) for name in "abcd"}
    rows = [(3, "a"), (7, "a"), (7, "b"), (None, "b"), (None, "c"), (None, "c"), (None, "d"), (9, "d"), (9, "d")]
    docs = spark.createDataFrame([(i, texts[t].upper() if n % 2 else texts[t], t) for n, (i, t) in enumerate(rows)],
                                 "doc_id long, text string, source string")
    kept = corpus_pipeline.one_of_each_group(spark, docs, "").collect()
    assert sorted((row.source, row.doc_id) for row in kept) == [("a", 3), ("b", 7), ("c", None), ("d", 9)]


COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, id string, print string, _print string, key string"


def _documents(spark, rows):
    """Rows (doc_id, text, lang) with further columns whose names the stages use themselves."""
    return spark.createDataFrame([(i, t, lang, "host", len(t or ""), "a", "b", "c", "d") for i, t, lang in rows], COLUMNS)


def _invented(lang: str, seed: int, words: int = 60) -> str:
    sounds = {"aa": ["lo", "mi", "na", "ru", "é"], "bb": ["sch", "tz", "gk", "eu", "\ufffd"]}[lang]
    rnd = random.Random(seed)
    return " ".join("".join(rnd.choices(sounds, k=4)) for _ in range(words))


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(i, _invented(lang, i), lang) for i, lang in enumerate(["aa", "bb"] * 40)]
    shared = _invented("aa", 1000)  # over 200 bytes that two documents have in common
    rows += [(100, _invented("bb", 100) + shared, "bb"), (101, shared + _invented("aa", 101), None)]
    return rows + [rows[0], (200, None, "aa"), (201, "", None), (None, _invented("aa", 7), "aa"), (202, "12 !", None)]


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES[:-1])
def test_stages_keep_whole_rows(spark, documents, name, stage):
    docs = _documents(spark, documents)
    kept = stage(spark, docs, "")
    assert kept.schema.names == docs.schema.names
    rows = kept.collect()
    assert len(rows) >= 75 and all(tuple(r)[5:] == ("a", "b", "c", "d") for r in rows)
    assert {r.doc_id for r in rows} >= set(range(2, 80)) - {7}
    assert stage(spark, docs.limit(0), "").count() == 0


def test_replacement_characters_of_a_text_stay(spark):
    text, shared = _invented("bb", 1), "é" * 101 + "x"
    rows = [(1, text + "à" + shared, "bb"), (2, "\ufffd è" + shared, "bb"), (3, shared, "bb")]
    kept = {r.doc_id: r.text for r in corpus_pipeline.without_repeats(spark, _documents(spark, rows), "").collect()}
    # The first byte of all three letters is the same, so the common passage begins within é.
    assert kept == {1: text + "à", 2: "\ufffd è"}


def test_all_stages(spark, documents, tmp_path):
    for rows in (documents, []):
        folder = tmp_path / str(len(rows))
        _documents(spark, rows).write.parquet(str(folder / "documents.parquet"))
        packed = corpus_pipeline.run(spark, str(folder))
        assert packed.count() == packed.select("doc_id", "piece").distinct().count()
        assert (packed.agg(F.sum("length")).first()[0] or 0) >= 1000 * bool(rows)
