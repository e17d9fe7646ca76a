"""Overlapping sessions and bursts of edits against step-by-step versions. All edits are invented."""

from __future__ import annotations

import os
import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta, timezone

import pytest

from placekit.operators import activity
from placekit.plans import jobs
from placekit.sources.registry import load_registry
from placekit.sources.schemas import REGISTRY
from tests.conftest import data_root

START = datetime(2026, 1, 1, tzinfo=timezone.utc)


def _edits(changes) -> list:
    """Distinct edits as (changed_at in UTC, street, editor)."""
    rows = changes.selectExpr("change_id", "unix_micros(changed_at) AS at", "street_code", "editor").distinct().collect()
    return [(START + timedelta(microseconds=r.at - 1_767_225_600_000_000), r.street_code, r.editor) for r in rows]


def _sessions(edits, gap):
    times = defaultdict(list)
    for at, street, editor in edits:
        if street is not None and editor is not None:
            times[street, editor].append(at)
    for (street, editor), stamps in times.items():
        stamps.sort()
        first = last = stamps[0]
        for at in stamps[1:]:
            if at - last >= gap:
                yield street, editor, first, last
                first = at
            last = at
        yield street, editor, first, last


def _overlaps(edits, gap=timedelta(hours=4)):
    streets = defaultdict(list)
    for street, *session in _sessions(edits, gap):
        streets[street].append(session)
    return {
        (street, a, start_a, b, start_b, max(start_a, start_b), min(end_a, end_b))
        for street, found in streets.items() for a, start_a, end_a in found for b, start_b, end_b in found
        if a < b and start_a <= end_b and start_b <= end_a
    }


def _bursts(edits, towns, threshold=3):
    """The score hour by hour, hours without edits included."""
    hours = defaultdict(Counter)
    for at, street, _ in edits:
        if towns.get(street) is not None:
            hours[towns[street]][(at - START) // timedelta(hours=1)] += 1
    every = [h for found in hours.values() for h in found]
    out = set()
    for town, found in hours.items():
        allowance = 2 * sum(found.values()) // (max(every) - min(every) + 1) + 1
        score, run, hour = 0, None, min(found) - 1
        later = sorted(found)
        while score or later:
            # Nothing happens at a score of zero until the next edits.
            hour = hour + 1 if score or run else later[0]
            later = [h for h in later if h > hour] if later and later[0] <= hour else later
            score = max(0, score + found[hour] - allowance) if hour <= max(every) else 0
            if score == 0:
                if run and run[2] >= threshold:
                    out.add((town, START + timedelta(hours=run[0]), START + timedelta(hours=run[1]), run[2], run[4]))
                run = None
                continue
            start, peak, best, total, at_peak = run or (hour, hour, 0, 0, 0)
            total += found[hour]
            run = (start, hour, score, total, total) if score > best else (start, peak, best, total, at_peak)
    return out


def _rows(df) -> set:
    utc = lambda v: v.astimezone(timezone.utc) if isinstance(v, datetime) else v
    rows = [tuple(map(utc, r)) for r in df.collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


def _feed(spark):
    rnd = random.Random(7)
    rows = []
    for i in range(1500):
        hours = rnd.choice([rnd.uniform(0, 2000), rnd.gauss(300, 4), rnd.randrange(0, 2000, 4)])
        at = START + timedelta(seconds=round(abs(hours) * 3600))
        editor = rnd.choice(["a", "A", "b", "c", None])
        if editor == "c":  # one long session with edits every three hours
            at = START + timedelta(hours=3 * rnd.randrange(400))
        rows.append((i, i % 50, "U", rnd.choice([1, 1, 1, 2, 3, None]), 1, None, None, at, at, editor, None))
    return spark.createDataFrame(rows + rows[:40], REGISTRY["address_changes"])


def test_invented_edits(spark):
    changes = _feed(spark)
    edits = _edits(changes)
    for gap in (timedelta(hours=4), timedelta(minutes=1)):
        assert _rows(activity.overlapping_edit_sessions(changes, gap)) == _overlaps(edits, gap)
    streets = spark.createDataFrame([(1, 10, None, None), (2, 20, None, None), (3, None, None, None)], REGISTRY["streets"])
    expected = _bursts(edits, {1: 10, 2: 20, 3: None})
    assert expected and _rows(activity.edit_bursts(changes, streets)) == expected
    none = changes.limit(0)
    assert activity.overlapping_edit_sessions(none).count() == 0 and activity.edit_bursts(none, streets).count() == 0


def test_a_long_session_concerns_only_its_own_street(spark):
    """Sessions elsewhere are not copied to the widths of time that only a long session needs."""
    sessions = spark.createDataFrame([(1, "a", 7), (1, "b", 0), (1, "c", 3), (2, "b", 0), (3, "c", 2), (None, "d", 0)], "street_code long, editor string, own int")
    copies = activity._below_longer_ones(sessions).select("street_code", "editor", "level").collect()
    assert sorted(map(tuple, copies)) == [(1, "b", 3), (1, "b", 7), (1, "c", 7)]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_the_registrys_edits(spark, folder):
    folder = os.path.join(data_root(), folder)
    reg = load_registry(spark, folder)
    edits = _edits(reg.address_changes)
    assert _rows(jobs.overlapping_edit_sessions(spark, folder)) == _overlaps(edits)
    towns = {r.street_code: r.town_code for r in reg.streets.collect()}
    assert _rows(jobs.edit_bursts(spark, folder)) == _bursts(edits, towns)
