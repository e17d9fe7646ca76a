"""Tokenizers against the library they stand for, token files, packing and totals."""

from __future__ import annotations

import io
import random
from array import array
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from placekit.llm import packing, token_files, token_totals
from placekit.llm.byte_bpe import byte_bpe, tokenizer_file
from placekit.llm.word_bpe import word_bpe

# Invented texts with what trips tokenizers: white space of all kinds, marks, special strings.
ODD = [
    "", " ", "  a", " a  b \n c\n\n d  ", "\n", "\t\ta 12 3 !! ?", "a\x1cb \x1c", "Don't I'LL  x", "日本語　① ² 123",
    "<|endoftext|>x <|endoftext|>", "<|startoftext|>Hello</w>", "ΑΣ ΣΑΣ İI", "é ́a", "a" * 70, "x" * 500, "😀😀 ‍",
]


def _library(name: str) -> Tokenizer:
    return Tokenizer.from_str(tokenizer_file(name).decode())


def test_byte_bpe_gives_the_librarys_ids():
    library, own = _library("byte_bpe_50k.json"), byte_bpe(tokenizer_file())
    for text in ODD:
        assert list(own.ids(text)) == library.encode(text, add_special_tokens=False).ids, text


@pytest.mark.parametrize("space", [" ", "\n", "\t", " \n"])
def test_two_million_white_space_characters(space):
    library, own = _library("byte_bpe_50k.json"), byte_bpe(tokenizer_file())
    run = space * (2_000_000 // len(space))
    for text in (run + "a b", "a  b" + run + "c <|endoftext|>", "a b" + run):
        assert list(own.ids(text)) == library.encode(text, add_special_tokens=False).ids


def test_word_bpe_gives_the_librarys_ids_and_text():
    rnd = random.Random(1)
    texts = ODD + ["".join(rnd.choices("abcdeilmnorstthehe ", k=300)) for _ in range(300)]
    library, own = _library("word_bpe_49k.json"), word_bpe(tokenizer_file("word_bpe_49k.json"))
    for text, (ids, decoded) in zip(texts, own.encode(texts)):
        expected = library.encode(text, add_special_tokens=False).ids
        assert list(array("I", ids)) == expected, text
        assert decoded == library.decode(expected, skip_special_tokens=False)


@pytest.mark.parametrize("bits", [1, 7, 16, 17, 32])
def test_packed_ids_round_trip(bits):
    ids = np.random.default_rng(bits).integers(0, 1 << bits, 1001).astype(np.uint32)
    packed = token_files.pack_ids(ids, bits)
    assert len(packed) == -(-1001 * bits // 8)
    assert (token_files.unpack_ids(packed, bits, 1001) == ids).all()


def test_any_span_of_a_token_file(monkeypatch):
    monkeypatch.setattr(token_files, "BLOCK_IDS", 64)
    ids = np.random.default_rng(1).integers(0, 50_000, 1000).astype(np.uint32)
    stream = io.BytesIO()
    stream.close = lambda: None
    writer = token_files.TokenFileWriter(stream, 50_000)
    for start in range(0, 1000, 100):
        writer.add(ids[start : start + 100])
    writer.close(pa.array(range(10)))
    file = token_files.TokenFile(pa.BufferReader(stream.getvalue()))
    assert file.documents["start"].to_pylist() == list(range(0, 1000, 100))
    for start, end in ((0, 0), (0, 1), (63, 65), (128, 192), (5, 999), (0, 1000)):
        assert (file.ids(start, end) == ids[start:end]).all()


def _documents(spark):
    rows = [(9 - i, text) for i, text in enumerate(["two words", None, "", "x " * 3000, "two words", "é"])] + [(9, "two words")]
    return spark.createDataFrame(rows, "doc_id long, text string"), rows


def test_token_files_hold_every_document_in_order(spark, tmp_path):
    docs, rows = _documents(spark)
    files = token_files.write_token_files(spark, docs, str(tmp_path), tokenizer_file(), end_id=2)
    found = sorted(token_files.read_documents(spark, files).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in found] == sorted(doc_id for doc_id, _ in rows)
    assert [r.start for r in found] == [sum(r.n_tokens for r in found[:i]) for i in range(len(found))]
    sums = [crc32(bytes(byte_bpe(tokenizer_file()).ids(text or "")) + b"\2\0\0\0") for _, text in rows]
    assert sorted(r.ids_crc32 for r in found) == sorted(sums)
    empty = token_files.write_token_files(spark, docs.limit(0), str(tmp_path), tokenizer_file(), end_id=2)
    assert token_files.read_documents(spark, empty).count() == 0


def test_lower_bound_and_best_fit():
    rnd = np.random.default_rng(2)
    assert packing.least_sequences(np.array([6, 6, 6]), 10) == 3
    assert packing.least_sequences(np.array([], np.int64), 10) == 0
    for _ in range(50):
        lengths = rnd.integers(0, 11, rnd.integers(1, 40))
        sequence, offset, filled = packing.best_fit(lengths, 10)
        assert filled.max() <= 10 and len(filled) >= packing.least_sequences(lengths, 10)
        for place in range(len(filled)):
            own = np.flatnonzero(sequence == place)
            own = own[np.lexsort((lengths[own], offset[own]))]
            assert (offset[own] == np.cumsum(lengths[own]) - lengths[own]).all()


def test_pieces_are_packed_whole_and_close_to_the_bound(spark, monkeypatch):
    monkeypatch.setattr(packing, "GROUP_PIECES", 1000)
    rnd = random.Random(3)
    rows = [(i, rnd.randrange(1, 101), "x") for i in range(5000)]
    found = packing.pack(spark, spark.createDataFrame(rows, "item long, length long, offset string"), 100).collect()
    assert sorted((r["item"], r["length"]) for r in found) == [(i, n) for i, n, _ in rows]
    ends: dict[int, int] = {}
    for r in sorted(found, key=lambda r: r.offset):
        assert ends.get(r.sequence_id, 0) == r.offset
        ends[r.sequence_id] = r.offset + r["length"]
    assert max(ends.values()) <= 100
    assert len(ends) <= 1.02 * packing.least_sequences(np.array([n for _, n, _ in rows]), 100)


def test_only_long_documents_are_cut(spark):
    docs, rows = _documents(spark)
    pieces = packing.token_pieces(docs, tokenizer_file(), 2, 1024).collect()
    long = sorted((p.piece, p.start, p.length) for p in pieces if p.doc_id == 6)
    assert len(long) > 1 and all(n == 1024 for _, _, n in long[1:])
    assert [s for _, s, _ in long] == [sum(n for _, _, n in long[:i]) for i in range(len(long))]
    assert sum(p.doc_id != 6 for p in pieces) == len(rows) - 1


def test_totals_follow_inserts_deletes_and_revisions(spark, tmp_path):
    schema = "source string, lang string, tokenizer string, n_tokens long"

    def rows(*counts):
        return spark.createDataFrame([("a", None, "v1", n) for n in counts], schema)

    totals = token_totals.TokenTotals(spark, str(tmp_path / "totals"))
    assert totals.totals().count() == 0
    assert totals.commit("one", inserted=rows(5, 7))
    assert not totals.commit("one", inserted=rows(5, 7))
    assert totals.commit("two", inserted=rows(9), deleted=rows(7))
    assert [tuple(r) for r in totals.totals().collect()] == [("a", None, "v1", 2, 14)]
    assert totals.commit("three", deleted=rows(5, 9))
    assert totals.totals().count() == 0


def test_estimates_give_way_to_exact_counts(spark, tmp_path):
    from placekit.llm import jobs

    rows = [("a", "x", "some words " * 5), ("a", "x", None), (None, "x", ""), ("a", None, "word"), ("a", None, "word")]
    spark.createDataFrame(rows, "source string, lang string, text string").write.parquet(str(tmp_path / "documents.parquet"))
    version = token_totals.tokenizer_version("byte_bpe_50k", tokenizer_file())
    encode = byte_bpe(tokenizer_file()).ids
    expected = {("a", "x", version, 2, len(encode(rows[0][2]))), (None, "x", version, 1, 0), ("a", None, version, 2, 2 * len(encode("word")))}
    assert {tuple(r) for r in jobs.token_totals_by_source(spark, str(tmp_path)).collect()} == expected


def test_word_bpe_knows_every_character():
    library, own = _library("word_bpe_49k.json"), word_bpe(tokenizer_file("word_bpe_49k.json"))
    for block in range(0, 0x110000, 1 << 14):
        characters = [chr(c) for c in range(block, block + (1 << 14)) if not 0xD800 <= c < 0xE000]
        texts = [f"a{c}B {c}" for c in characters]
        for text, (ids, decoded), found in zip(texts, own.encode(texts), library.encode_batch(texts, add_special_tokens=False)):
            assert ids == array("I", found.ids).tobytes(), ascii(text)
            assert decoded == library.decode(found.ids, skip_special_tokens=False), ascii(text)


def test_where_token_files_can_be_kept():
    assert token_files.opened("file:///tmp/a")[1] == token_files.opened("/tmp/a")[1] == "/tmp/a"
    store, path = token_files.opened("s3a://bucket/a?region=eu-west-1")
    assert (store.type_name, path) == ("s3", "bucket/a")
    with pytest.raises(ValueError, match="dbfs:/a"):
        token_files.opened("dbfs:/a")


def test_documents_encoded_with_word_bpe(spark):
    from hashlib import sha256

    from placekit.llm.word_bpe import encoded_documents

    texts = [None, "", "Some words", "Some words", "x" * 300_000, "\u1c89 new"]
    docs = spark.createDataFrame([(i % 5, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, n_tokens string")
    library, expected = _library("word_bpe_49k.json"), []
    for i, text in enumerate(texts):
        ids = library.encode(text or "", add_special_tokens=False).ids
        decoded = library.decode(ids, skip_special_tokens=False)
        expected.append((i % 5, len(ids), sha256(array("I", ids).tobytes()).hexdigest(), sha256(decoded.encode()).hexdigest()))
    content = tokenizer_file("word_bpe_49k.json")
    assert sorted(map(tuple, encoded_documents(docs, content).collect())) == sorted(expected)
    assert encoded_documents(docs.limit(0), content).count() == 0
