"""The secret ledger. All credentials here are made up for the tests."""

from __future__ import annotations

import hashlib

import pytest

from placekit.llm import jobs, secrets
from placekit.sources.versioned import new_run_folder

COLUMNS = "doc_id long, text string, blob string, path string, rules string, findings string"
HEX = "0123456789abcdef" * 2


def _table(spark, rows):
    return spark.createDataFrame([(i, text, "x", "x", "x", "x") for i, text in rows], COLUMNS)


def _spans(df):
    return sorted(((r.doc_id, r.spans) for r in df.select("doc_id", secrets.span_list("findings").alias("spans")).collect()), key=str)


@pytest.mark.parametrize("text, spans", [
    ("password=abcdefgh", "assign:0:17"),
    ("é PassWord\" : 'abcdefgh'", "assign:2:23"),
    ("api_key=short7x apikey:longer-8", "assign:16:31"),
    ("secret=token:abcdefghij", ""),
    ("paſsword=abcdefgh", ""),  # a letter that only Unicode takes for an s
    (f"token = {HEX}", "assign:0:40,hex:8:40"),
    ("AKIAAAAABBBBCCC AKIAAAAABBBBCCCC", "access:16:32"),
    (HEX[1:] + " " + HEX.upper(), ""),
    ("ftp://me:word@host", "url_password:3:14"),
    ("-----BEGIN RSA PRIVATE KEY-----\nMIIE\n", "private_key:0:37"),
    (None, ""),
])
def test_spans(spark, text, spans):
    found = sorted((s, i, e, rule.kind) for i, rule in enumerate(secrets.RULES) for s, e in rule.spans(text or ""))
    assert ",".join(f"{kind}:{s}:{e}" for s, _, e, kind in found) == spans


def test_only_unseen_texts_and_rules_are_scanned(spark):
    folder = new_run_folder(spark, "ledger")
    first = [(1, "password=abcdefgh"), (2, "password=abcdefgh"), (3, None), (3, ""), (None, f"x {HEX}"), (5, "é" * 3_000_000 + HEX)]
    ledger = secrets.SecretLedger(spark, folder, secrets.RULES[:2])
    found = ledger.scan("first", _table(spark, first + first[:1]))
    assert _spans(found) == sorted([(1, "assign:0:17")] * 2 + [(2, "assign:0:17"), (3, ""), (3, ""), (None, ""), (5, "")], key=str)
    assert ledger._log.read_batch("first").count() == 4  # seven rows hold four texts
    # A later version of document 2; the others keep their texts.
    later = [*first, (2, "AKIAAAAABBBBCCCC")]
    assert (2, "access:0:16") in _spans(ledger.scan("second", _table(spark, later)))
    assert ledger._log.read_batch("second").count() == 1
    # A new rule looks at all five texts again, the old rules at none.
    more = secrets.SecretLedger(spark, folder, secrets.RULES[:3])
    spans = _spans(more.scan("third", _table(spark, later)))
    assert (None, "hex:2:34") in spans and (5, "hex:3000000:3000032") in spans and (1, "assign:0:17") in spans
    assert {tuple(r.rules) for r in more._log.read_batch("third").collect()} == {(secrets.HEX_DIGITS.version,)}
    assert more._log.read_batch("third").count() == 5
    assert _spans(more.scan("third", _table(spark, later))) == spans
    assert more.scan("fourth", _table(spark, [])).count() == 0


def test_digests_of_the_documents(spark, tmp_path):
    texts = [(1, f"token = {HEX} ftp://me:word@host"), (2, None)]
    _table(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    one, two = sorted(jobs.leaked_secrets(spark, str(tmp_path)).collect())
    assert (one.n_assign, one.n_access, one.n_hex) == (1, 0, 1)
    assert one.base_sha256 == hashlib.sha256(b"assign:0:40,hex:8:40").hexdigest()
    assert one.spans == "assign:0:40,hex:8:40,url_password:44:55"
    assert (two.n_assign, two.spans, two.base_sha256) == (0, "", hashlib.sha256(b"").hexdigest())
