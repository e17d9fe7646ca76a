"""Two enrichment cycles over a hand-made registry of twelve addresses.

The registry below is invented for the test. It covers trailing blanks, NULL prefixes and
house numbers, a town name containing "None", a retired and an unnamed street, an orphan
address, a town without district, towns disagreeing with their district or province, an empty
postfix, an empty postal code and codes with a leading zero. A scripted provider (called
through ``mapInPandas``) answers a fixed list of texts.
"""

from __future__ import annotations

import os
import tempfile

import pytest

from placekit.operators import hierarchy, incremental
from placekit.plans import cycles, lookup
from placekit.sources import schemas
from placekit.sources.registry import load_registry

TABLES = {
    "countries": [(1, "Россия  "), (2, "Otherland")],
    "country_regions": [(10, 1, "Нижегородская  "), (20, 2, "North")],
    "area_regions": [(100, 10, "Кстовский р-н "), (200, 20, "Lakeside")],
    "towns": [
        (1, 100, 10, 1, "г. ", "Alpha  "),
        (2, 100, 10, 1, None, "Noneville"),
        (3, None, 10, 1, "д.", "Gamma"),
        (4, 200, 20, 1, "с.", "Delta"),
        (5, 100, 20, 1, "п.", "Echo"),
    ],
    "streets": [
        (1, 1, "ул.", "Main  "),
        (2, 1, "ул.", "Old (не использовать)"),
        (3, 1, "ул.", None),
        (4, 2, None, "Oak"),
        (5, 3, "ул.", "Elm"),
        (6, 4, "ул.", "Ash"),
        (7, 5, "ул.", "Fir"),
    ],
    "address": [
        (1, 1, 1, None, "012345"),
        (2, 1, 2, "A", None),
        (3, 2, 3, None, None),
        (4, 3, 4, None, None),
        (5, 4, 5, None, None),
        (6, 5, 6, None, None),
        (7, 6, 7, "", None),
        (8, 1, None, None, None),
        (9, 99, 9, None, None),
        (10, 7, 10, None, None),
        (11, 1, 11, None, ""),
        (12, 1, 12, None, "012345"),
    ],
    "address_coords": [(1, 44.5, 56.25)],
    "address_export": [
        (1, 1, None, None, None, None),
        (2, 1, "999999", None, None, None),
        (3, 2, None, None, None, None),
        (4, 3, None, None, None, None),
        (5, 11, None, None, None, None),
        (6, 404, None, None, None, None),
    ],
    "postal_misses": [
        (3, "Россия,Нижегородская,Кстовский р-н,г.Alpha,Old (не использовать),3"),
        (6, "old text"),
        (7, "old text"),
    ],
    "address_changes": [],
}

GEOCODE_TEXTS = {
    2: "Россия,Нижегородская,Кстовский р-н,г. Alpha,ул. Main,2A",
    5: "Россия,Нижегородская,Кстовский р-н,Noneville, Oak,5",
    8: "Россия,Нижегородская,Кстовский р-н,г. Alpha,ул. Main,",
    11: "Россия,Нижегородская,Кстовский р-н,г. Alpha,ул. Main,11",
    12: "Россия,Нижегородская,Кстовский р-н,г. Alpha,ул. Main,12",
}

POSTAL_TEXTS = {
    2: "Россия,Нижегородская,Кстовский р-н,г.Alpha,Main,2 корп.A",
    4: "Россия,Нижегородская,Кстовский р-н,г.Alpha,,4",
    5: "Россия,Нижегородская,Кстовский р-н,ville,Oak,5",
    6: "д.Gamma,Elm,6",
    7: "North,Lakeside,с.Delta,Ash,7 корп.",
    8: "Россия,Нижегородская,Кстовский р-н,г.Alpha,Main,",
    10: "Россия,Нижегородская,Кстовский р-н,п.Echo,Fir,10",
}


def scripted_backend() -> lookup.CallableBackend:
    coordinates = {GEOCODE_TEXTS[2]: (44.25, 56.125)}
    invalid = {GEOCODE_TEXTS[11]}
    broken = {GEOCODE_TEXTS[12]}
    codes = {POSTAL_TEXTS[2]: "600002", POSTAL_TEXTS[6]: "600006", POSTAL_TEXTS[10]: "600010"}

    def make_client():
        class Client:
            def coordinates(self, text):
                if text in invalid:
                    raise lookup.InvalidKey(text)
                if text in broken:
                    raise RuntimeError("provider unavailable")
                if text not in coordinates:
                    raise lookup.NotFound(text)
                return coordinates[text]

            def postal_code(self, text):
                if text not in codes:
                    raise lookup.NotFound(text)
                return codes[text]

        return Client()

    return lookup.CallableBackend(make_client, partitions=2)


@pytest.fixture()
def golden(spark):
    folder = tempfile.mkdtemp(prefix="placekit-golden-")
    for name, rows in TABLES.items():
        spark.createDataFrame(rows, schemas.REGISTRY[name]).coalesce(1).write.parquet(
            os.path.join(folder, f"{name}.parquet")
        )
    ws = cycles.Workspace(spark, folder, os.path.join(folder, "state"))
    return folder, ws


def as_dict(df, key, value):
    return {r[key]: r[value] for r in df.collect()}


def test_texts_follow_both_styles(spark, golden):
    folder, _ = golden
    reg = load_registry(spark, folder)
    scope = sorted(r.address_code for r in hierarchy.geocode_scope(reg).collect())
    assert scope == [1, 2, 5, 8, 11, 12]
    assert as_dict(incremental.pending_geocode_queries(reg), "address_code", "query") == GEOCODE_TEXTS
    candidates = as_dict(hierarchy.postal_candidates(reg), "address_code", "query")
    assert sorted(candidates) == [2, 3, 4, 5, 6, 7, 8, 10]
    pending = as_dict(incremental.pending_postal_lookups(reg), "address_code", "query")
    assert pending == POSTAL_TEXTS


def test_two_cycles(spark, golden):
    folder, ws = golden
    backend = scripted_backend()
    export = cycles.enrichment_cycle(ws, "c1", backend)

    g = ws.geocode_counters.read().collect()[0]
    assert (g.existing, g.added, g.not_found, g.failed, g.skipped_as_logged) == (1, 1, 2, 2, -1)
    p = ws.postal_counters.read().collect()[0]
    assert (p.pending, p.found, p.not_found, p.failed, p.updated) == (7, 3, 4, 0, 3)

    coords = sorted(tuple(r) for r in ws.coords.read().collect())
    assert coords == [(1, 44.5, 56.25), (2, 44.25, 56.125)]
    ledger = as_dict(ws.ledger.read(), "address_code", "query")
    assert sorted(ledger) == [3, 4, 5, 6, 7, 8]
    assert ledger[6] == "old text" and ledger[7] == POSTAL_TEXTS[7]
    codes = as_dict(ws.address.read(), "address_code", "post_index")
    assert (codes[2], codes[6], codes[10], codes[1], codes[11]) == ("600002", "600006", "600010", "012345", "")
    assert as_dict(export, "row_id", "post_index") == {
        1: "012345", 2: "999999", 3: "600002", 4: None, 5: "", 6: None,
    }
    failures = sorted((r.step, r.address_code, r.status) for r in ws.failures.read().collect())
    assert failures == [("geocode", 11, "invalid_key"), ("geocode", 12, "error")]

    # A second cycle asks the geocoder again for its misses and changes no table.
    before = {
        "coords": sorted(tuple(r) for r in ws.coords.read().collect()),
        "address": sorted(tuple(r) for r in ws.address.read().collect()),
        "ledger": sorted(tuple(r) for r in ws.ledger.read().collect()),
        "export": sorted(tuple(r) for r in ws.export.read().collect()),
    }
    cycles.enrichment_cycle(ws, "c2", backend)
    asked = sorted(r.address_code for r in ws.geocode_outcomes.read_batch("c2").collect())
    assert asked == [5, 8, 11, 12]
    assert ws.postal_outcomes.read_batch("c2").count() == 0
    after = {
        "coords": sorted(tuple(r) for r in ws.coords.read().collect()),
        "address": sorted(tuple(r) for r in ws.address.read().collect()),
        "ledger": sorted(tuple(r) for r in ws.ledger.read().collect()),
        "export": sorted(tuple(r) for r in ws.export.read().collect()),
    }
    assert after == before


def test_rerun_of_a_cycle_converges(spark, golden):
    """Running the same cycle id again (as after a crash) writes nothing new."""
    folder, ws = golden
    backend = scripted_backend()
    cycles.enrichment_cycle(ws, "c1", backend)
    counts = (ws.address.version_count(), ws.ledger.version_count(), ws.export.version_count())
    coords = ws.coords.read().count()
    cycles.enrichment_cycle(ws, "c1", backend)
    assert (ws.address.version_count(), ws.ledger.version_count(), ws.export.version_count()) == counts
    assert ws.coords.read().count() == coords


def test_lookup_table_backend_gives_the_same_hits(spark, golden):
    """A lookup table with the same answers yields the same 'ok' rows as the provider."""
    folder, ws = golden
    reg = load_registry(spark, folder)
    pending = incremental.pending_postal_lookups(reg)
    table = spark.createDataFrame(
        [(POSTAL_TEXTS[2], "600002"), (POSTAL_TEXTS[6], "600006"), (POSTAL_TEXTS[10], "600010")],
        "query string, post_index string",
    )
    via_table = lookup.lookup_postal_codes(pending, lookup.LookupTableBackend(postal_codes=table))
    via_provider = lookup.lookup_postal_codes(pending, scripted_backend())
    assert _ok_rows(via_table) == _ok_rows(via_provider)


def _ok_rows(df):
    return sorted(tuple(r) for r in df.where("status = 'ok'").collect())


def test_rerun_after_a_stop_between_writes(spark, golden):
    """A cycle stopped after its coordinate append reruns to the same tables and counters."""
    folder, ws = golden
    backend = scripted_backend()
    cycles.geocode_step(ws, "c1", backend)
    # Simulate the stop: forget the counters of the first attempt by using a fresh workspace
    # over the same state folder, then rerun the whole cycle.
    again = cycles.Workspace(spark, folder, ws.state_dir)
    cycles.enrichment_cycle(again, "c1", backend)
    g = again.geocode_counters.read().collect()
    assert len(g) == 1 and (g[0].existing, g[0].added) == (1, 1)
    assert again.coords.read().count() == 2
