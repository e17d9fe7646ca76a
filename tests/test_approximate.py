"""Approximate jobs stay within their stated error bounds of the exact answers."""

from __future__ import annotations

import math
import os

import pytest

from placekit.plans import jobs
from tests.conftest import data_root
from tests.sqlcheck import duck

FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_addresses_edited_per_day_within_five_percent(spark, folder):
    d = os.path.join(data_root(), folder)
    exact = dict(
        duck(d).execute(
            "SELECT CAST(changed_at AT TIME ZONE 'UTC' AS DATE), count(DISTINCT address_code) "
            "FROM address_changes GROUP BY 1"
        ).fetchall()
    )
    got = {r.day: r.addresses_estimate for r in jobs.approx_addresses_edited_per_day(spark, d).collect()}
    assert set(got) == set(exact)
    for day, n in exact.items():
        assert abs(got[day] - n) <= 0.05 * n, (day, got[day], n)


@pytest.mark.parametrize("folder", FOLDERS)
def test_distinct_geocode_texts_within_bound(spark, folder):
    d = os.path.join(data_root(), folder)
    from placekit import checks_sql

    sql = checks_sql.load("address_catalog_texts")
    exact = {
        r[0]: (r[1], r[2])
        for r in duck(d).execute(
            f"SELECT area_region_code, count(*), count(DISTINCT query) FROM ({sql}) GROUP BY 1"
        ).fetchall()
    }
    got = {r.area_region_code: (r.addresses, r.est_texts) for r in jobs.approx_distinct_geocode_texts(spark, d).collect()}
    assert set(got) == set(exact)
    for k, (addresses, texts) in exact.items():
        assert got[k][0] == addresses
        bound = 1 if texts < 50 else 0.02 * texts
        assert abs(got[k][1] - texts) <= bound, (k, got[k], texts)


@pytest.mark.parametrize("folder", FOLDERS)
def test_delay_quantiles_within_rank_bound(spark, folder):
    d = os.path.join(data_root(), folder)
    rows = duck(d).execute(
        "SELECT CAST(received_at AT TIME ZONE 'UTC' AS DATE) AS day, "
        "CAST(trunc((epoch_us(received_at) - epoch_us(changed_at)) / 1000000) AS BIGINT) AS delay "
        "FROM (SELECT DISTINCT * FROM address_changes)"
    ).fetchall()
    by_day: dict = {}
    for day, delay in rows:
        by_day.setdefault(day, []).append(delay)
    got = {r.day: r for r in jobs.approx_edit_delay_quantiles(spark, d).collect()}
    assert set(got) == set(by_day)
    for day, delays in by_day.items():
        delays.sort()
        n = len(delays)
        r = got[day]
        assert r.edits == n
        for q, value in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(delays) if v == value]
            assert ranks, (day, q, value)
            assert min(abs(k - target) for k in ranks) <= 0.01 * n, (day, q, value)


@pytest.mark.parametrize("folder", FOLDERS)
def test_top_edited_streets_within_bounds(spark, folder):
    d = os.path.join(data_root(), folder)
    counts = dict(
        duck(d).execute(
            "SELECT street_code, count(*) FROM (SELECT DISTINCT * FROM address_changes) "
            "WHERE street_code IS NOT NULL GROUP BY 1"
        ).fetchall()
    )
    n = sum(counts.values())
    out = jobs.approx_top_edited_streets(spark, d).collect()
    assert len(out) <= 20
    est = [r.est_edits for r in out]
    assert est == sorted(est, reverse=True)
    seen = {r.street_code for r in out}
    for s, c in counts.items():
        if c > 0.01 * n:
            assert s in seen
    for r in out:
        assert abs(r.est_edits - counts[r.street_code]) <= 0.001 * n
        assert counts[r.street_code] >= 0.005 * n
