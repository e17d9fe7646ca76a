"""Properties over small random registries (invented rows, NULLs and repeats included), and
plan-level checks: no Python outside the provider backend, one provider call per text."""

from __future__ import annotations

import os
import tempfile

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from placekit.operators import changes, hierarchy, incremental
from placekit.plans import jobs, lookup
from placekit.sources import schemas
from placekit.sources.registry import Registry

NAMES = st.sampled_from(["Россия", "Россия  ", "россия", "Нижегородская обл.", "Кстовский р-н ", "Main",
                         "Old (не использовать)", "None", "", "A B", None])
CODES = st.one_of(st.none(), st.sampled_from(["012345", "", "600002", "99999", " 12345"]))


@st.composite
def registries(draw):
    n_streets = draw(st.integers(1, 6))
    towns = [(t, draw(st.sampled_from([1, 2, None])), draw(st.sampled_from([1, 2, None])),
              draw(st.sampled_from([1, 2, None])), draw(NAMES), draw(NAMES)) for t in range(1, 4)]
    streets = [(s, draw(st.sampled_from([1, 2, 3, 9])), draw(NAMES), draw(NAMES)) for s in range(1, n_streets + 1)]
    address = [(a, draw(st.sampled_from(list(range(1, n_streets + 1)) + [77])), draw(st.one_of(st.none(), st.integers(0, 12))),
                draw(st.one_of(st.none(), st.sampled_from(["", "А", "а "]))), draw(CODES)) for a in range(1, draw(st.integers(1, 25)))]
    coords = [(draw(st.integers(1, 30)), 44.0, 56.0) for _ in range(draw(st.integers(0, 8)))]
    export = [(r, draw(st.one_of(st.none(), st.integers(1, 30))), draw(CODES), None, None, None) for r in range(1, draw(st.integers(1, 12)))]
    return {
        "countries": [(1, draw(NAMES)), (2, "Россия")],
        "country_regions": [(1, draw(st.sampled_from([1, 2, None])), draw(NAMES)), (2, 1, "Нижегородская")],
        "area_regions": [(1, draw(st.sampled_from([1, 2, None])), draw(NAMES)), (2, 2, "Кстовский")],
        "towns": towns, "streets": streets, "address": address, "address_coords": coords,
        "address_export": export, "postal_misses": [], "address_changes": [],
    }


def _registry(spark, tables) -> Registry:
    folder = tempfile.mkdtemp(prefix="placekit-prop-")
    reg = Registry(spark, folder)
    return reg.with_tables(**{n: spark.createDataFrame(rows, schemas.REGISTRY[n]) for n, rows in tables.items()})


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(registries())
def test_scope_splits_into_pending_and_done(spark, tables):
    reg = _registry(spark, tables)
    scope = {r.address_code for r in hierarchy.geocode_scope(reg).collect()}
    pending = [r.address_code for r in incremental.pending_geocode_queries(reg).collect()]
    done = [r.address_code for r in incremental.already_geocoded(hierarchy.geocode_scope(reg), reg.address_coords).collect()]
    assert len(pending) == len(set(pending)) and len(done) == len(set(done))
    assert set(pending).isdisjoint(done)
    assert set(pending) | set(done) == scope
    assert pending == sorted(pending)


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(registries())
def test_backfill_keeps_rows_and_values(spark, tables):
    reg = _registry(spark, tables)
    before = {r.row_id: r.post_index for r in reg.address_export.collect()}
    after = {r.row_id: r.post_index for r in incremental.backfill_export(reg.address_export, reg.address).collect()}
    assert set(after) == set(before)
    for k, v in before.items():
        if v is not None:
            assert after[k] == v
    again = incremental.backfill_export(incremental.backfill_export(reg.address_export, reg.address), reg.address)
    assert {r.row_id: r.post_index for r in again.collect()} == after


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(registries(), st.lists(st.integers(1, 30), max_size=6))
def test_ledger_keys_stay_unique(spark, tables, missed):
    reg = _registry(spark, tables)
    ledger = spark.createDataFrame([(1, "a"), (2, "b")], schemas.POSTAL_MISSES)
    misses = spark.createDataFrame([(m, f"t{m}") for m in dict.fromkeys(missed)], schemas.POSTAL_MISSES)
    out = incremental.upsert_miss_ledger(ledger, misses)
    keys = [r.address_code for r in out.collect()]
    assert len(keys) == len(set(keys))
    assert set(keys) == {1, 2} | set(missed)


def test_repeated_edits_do_not_change_the_merge(spark, sf001):
    reg = Registry(spark, sf001)
    twice = reg.address_changes.unionByName(reg.address_changes)
    a = changes.apply_address_changes(reg.address, reg.address_changes)
    b = changes.apply_address_changes(reg.address, twice)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def _python_nodes(df) -> list[str]:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return [w for w in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas") if w in plan]


def test_no_python_in_the_plans(spark, sf001):
    for name in ("pending_geocode_queries", "pending_postal_lookups", "geocode_lookup", "postal_lookup",
                 "address_history", "editor_sessions", "nearby_duplicate_buildings", "district_enrichment_status",
                 "coords_conflicts", "normalized_street_names", "address_field_validation"):
        assert _python_nodes(getattr(jobs, name)(spark, sf001)) == [], name


def test_one_provider_call_per_distinct_text(spark, sf001):
    calls = spark.sparkContext.accumulator(0)

    def make_client():
        class Client:
            def postal_code(self, text):
                calls.add(1)
                raise lookup.NotFound(text)

        return Client()

    reg = Registry(spark, sf001)
    pending = incremental.pending_postal_lookups(reg)
    out = lookup.lookup_postal_codes(pending, lookup.CallableBackend(make_client, partitions=4))
    stored = os.path.join(tempfile.mkdtemp(prefix="placekit-calls-"), "outcomes")
    out.write.parquet(stored)
    assert calls.value == pending.select("query").distinct().count()
    assert spark.read.parquet(stored).count() == pending.count()
    assert spark.read.parquet(stored).where(F.col("status") != "not_found").count() == 0
