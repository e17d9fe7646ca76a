"""SimHash groups, embedding links and repeated passages against brute force."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest
import xxhash

from placekit.llm import embedding_links, repeats, simhash


def _components(ids: list, linked) -> dict:
    root = list(range(len(ids)))
    for a in range(len(ids)):
        for b in range(a):
            if linked(a, b) and root[a] != root[b]:
                old, new = max(root[a], root[b]), min(root[a], root[b])
                root = [new if r == old else r for r in root]
    return {ids[i]: min(ids[j] for j in range(len(ids)) if root[j] == root[i]) for i in range(len(ids))}


def _fingerprint(text: str | None) -> int:
    words = "".join(c.lower() if c.isascii() else c for c in text or "").split()
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_groups_match_all_pairs(spark):
    rnd = random.Random(1)
    base = [f"w{i}" for i in range(300)]
    texts = [None, "", "  ", "ONE two", "one two", "É one two three"]
    for i in range(60):
        words = list(base) if i % 2 else rnd.choices(base, k=20)
        words[rnd.randrange(len(words))] = "other"
        texts.append(" ".join(words))
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, fp string")
    found = {r.doc_id: r for r in simhash.near_duplicates(spark, docs).collect()}
    prints = [_fingerprint(t) for t in texts]
    assert [found[i].fp & (1 << 64) - 1 for i in range(len(texts))] == prints
    expected = _components(list(range(len(texts))), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 3)
    assert {i: r.component_id for i, r in found.items()} == expected
    assert simhash.near_duplicates(spark, docs.limit(0)).count() == 0


def test_a_frequent_key_is_divided_without_losing_links(spark, monkeypatch):
    rnd = random.Random(2)
    prints = sorted({rnd.getrandbits(12) for _ in range(300)})
    frame = spark.createDataFrame([(p,) for p in prints], "fp long")
    expected = _components(prints, lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 1)
    for rows in (simhash.BLOCK_ROWS, 40):
        monkeypatch.setattr(simhash, "BLOCK_ROWS", rows)
        links = {(r.a, r.b) for r in simhash.fingerprint_links(spark, frame, radius=1).collect()}
        assert all((a ^ b).bit_count() == 1 for a, b in links)
        assert _components(prints, lambda a, b: (prints[a], prints[b]) in links or (prints[b], prints[a]) in links) == expected


@pytest.mark.parametrize("part", [embedding_links.PART_VECTORS, 25])
def test_embedding_links_match_all_pairs(spark, monkeypatch, part):
    monkeypatch.setattr(embedding_links, "PART_VECTORS", part)
    rnd = np.random.default_rng(4)
    centres = rnd.standard_normal((8, 32))
    rows = []
    for i in range(160):
        vector = centres[i % 8] + rnd.standard_normal(32) * rnd.choice([0.0, 0.15, 0.3])
        rows.append((i, [float(x) for x in np.float32(vector)], i % 3))
    rows += [(200, None, 1), (201, [0.0] * 32, 1), (202, [float("nan")] * 32, 1), (203, [None] * 32, 1), (204, rows[0][1], None), (205, [], 1)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    found = {r.vec_id: r for r in embedding_links.embedding_groups(spark, frame).collect()}
    unit = np.array([r[1] for r in rows[:160]])
    unit /= np.linalg.norm(unit, axis=1)[:, None]
    labels = np.arange(160) % 3
    near = (unit @ unit.T >= 0.93) & (labels[:, None] == labels)
    np.fill_diagonal(near, False)
    assert near.any()
    assert [found[i].n_links for i in range(160)] == near.sum(axis=1).tolist()
    expected = _components(list(range(160)), lambda a, b: near[a, b])
    assert {i: found[i].component_id for i in range(160)} == expected
    assert all(found[i].n_links == 0 and found[i].kept for i in range(200, 206))


def _without_repeats(texts: list[bytes], length: int) -> list[tuple]:
    places: dict[bytes, int] = {}
    for text in texts:
        for i in range(len(text) - length + 1):
            places[text[i : i + length]] = places.get(text[i : i + length], 0) + 1
    out = []
    for text in texts:
        gone = np.zeros(len(text), bool)
        for i in range(len(text) - length + 1):
            if places[text[i : i + length]] > 1:
                gone[i : i + length] = True
        kept = np.frombuffer(text, np.uint8)[~gone].tobytes()
        spans = int((np.diff(np.concatenate(([0], gone.astype(int)))) == 1).sum())
        out.append((len(text), int(gone.sum()), spans, hashlib.sha256(kept).hexdigest()))
    return out


@pytest.mark.parametrize(("group", "segment"), [(20_000, 1 << 19), (3, 64)])
def test_repeated_passages_match_all_stretches(spark, monkeypatch, group, segment):
    monkeypatch.setattr(repeats, "GROUP_RUNS", group)
    monkeypatch.setattr(repeats, "SEGMENT", segment)
    monkeypatch.setattr(repeats, "FREQUENT", group)
    rnd = random.Random(6)
    base = "".join(rnd.choice("ab") for _ in range(900))
    texts = ["", None, "a" * 100, "ab" * 60, "é" * 40, "é" * 40]
    for _ in range(150):
        a, b = rnd.randrange(850), rnd.randrange(850)
        texts.append(base[a : a + rnd.randrange(1, 80)] + rnd.choice(["", "x", "yz"]) + base[b : b + rnd.randrange(1, 60)])
    docs = spark.createDataFrame([(i // 2, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, print string")
    rows = repeats.remove_repeats(spark, docs.repartition(4), length=20).collect()
    found = sorted((r.n_bytes, r.n_removed, r.n_spans, hashlib.sha256(r.kept).hexdigest()) for r in rows)
    assert found == sorted(_without_repeats([(t or "").encode() for t in texts], 20))
    assert repeats.remove_repeats(spark, docs.limit(0)).count() == 0


def test_text_that_goes_on_repeating_makes_few_runs(spark):
    texts = [b"to and fro " * 3000, b"back " + b"to and fro " * 40 + b"again", b"fro and to " * 2 + b"x"]
    found = repeats.RunFinder(200).runs(texts)
    stretches = found["times"] * (found["high"] - found["low"] + 1)
    assert stretches[found["segment"] == 0].sum() == len(texts[0]) - 199
    assert (found["segment"] == 0).sum() <= 4
    docs = spark.createDataFrame([(i, t.decode()) for i, t in enumerate(texts[1:])], "doc_id long, text string")
    rows = repeats.remove_repeats(spark, docs, length=20).collect()
    found = sorted((r.n_bytes, r.n_removed, r.n_spans, hashlib.sha256(r.kept).hexdigest()) for r in rows)
    assert found == sorted(_without_repeats(texts[1:], 20))


def test_intervals_of_a_sorted_array():
    assert sorted(repeats.prefix_intervals([1, 3, 3, 0])) == [(0, 0, 4), (1, 0, 3), (3, 1, 3)]
