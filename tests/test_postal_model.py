"""The postal code model learns codes that follow geography and predicts every unknown code
it can place."""

from __future__ import annotations

import os
import tempfile

from placekit.operators import model
from placekit.plans import jobs
from placekit.sources import schemas
from placekit.sources.registry import load_registry


def _registry(spark) -> str:
    """An invented registry whose codes follow streets: 8 streets in 4 towns of 2 districts,
    each street with one dominant code and a few strays, plus odd rows (unknown street,
    empty and malformed codes, NULL codes to predict)."""
    folder = tempfile.mkdtemp(prefix="placekit-model-")
    address = []
    code = 1
    for street in range(1, 9):
        for i in range(60):
            code += 1
            stray = i % 10 == 0
            value = f"{(street * 1000 + (i if stray else 0)):06d}"
            address.append((code, street, i + 1, None, value))
        address.append((code + 1000, street, 999, None, None))
    address += [(90001, 77, 1, None, None), (90002, 1, 2, None, ""), (90003, 2, 3, None, "12 345")]
    tables = {
        "countries": [(1, "Country")],
        "country_regions": [(10, 1, "Province")],
        "area_regions": [(100, 10, "District A"), (200, 10, "District B")],
        "towns": [(t, 100 if t <= 2 else 200, 10, 1, "г.", f"Town {t}") for t in range(1, 5)],
        "streets": [(s, (s + 1) // 2, "ул.", f"Street {s}") for s in range(1, 9)],
        "address": address,
        "address_coords": [],
        "address_export": [],
        "postal_misses": [],
        "address_changes": [],
    }
    for name, rows in tables.items():
        spark.createDataFrame(rows, schemas.REGISTRY[name]).coalesce(1).write.parquet(
            os.path.join(folder, f"{name}.parquet")
        )
    return folder


def test_held_out_accuracy_on_geographic_codes(spark):
    reg = load_registry(spark, _registry(spark))
    scores = {r.level: r for r in model.evaluate(reg).collect()}
    assert scores["all"].predicted > 50
    assert scores["all"].accuracy >= 0.8


def test_predicts_every_placeable_unknown_code(spark):
    folder = _registry(spark)
    predictions = {r.address_code: r for r in jobs.postal_code_model(spark, folder).collect()}
    # Eight NULL-code buildings on known streets; the one on an unknown street cannot be placed.
    assert len(predictions) == 8
    assert 90001 not in predictions
    for r in predictions.values():
        assert r.level == "street_code"
        assert len(r.predicted_post_index) == 6 and r.confidence >= 0.8


def test_runs_over_the_whole_registry(spark, sf001):
    out = jobs.postal_code_model(spark, sf001)
    reg = load_registry(spark, sf001)
    located = model.located_addresses(reg).where("post_index IS NULL").count()
    assert out.count() <= located
    assert out.select("address_code").distinct().count() == out.count()
