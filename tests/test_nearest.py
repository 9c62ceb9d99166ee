"""Nearest better rows against a plain comparison of all pairs."""

from __future__ import annotations

import math
import random
from collections import Counter

import pytest

from sparkfold.operators import nearest
from sparkfold.operators.nearest import nearest_better
from sparkfold.plans import vehicles


def check(rows, ratio):
    """``rows``: (place, measure, matched measure or None, distance or None)."""
    for place, own, matched, distance in rows:
        near = [math.dist(place, p) for p, m, *_ in rows if m > own and m >= ratio * own]
        if not near:
            assert matched is None and distance is None
            continue
        assert matched > own and matched >= ratio * own
        assert min(near) - 1e-9 <= distance <= 1.1 * min(near) + 1e-9
        assert any(m == matched and math.isclose(math.dist(place, p), distance, abs_tol=1e-9) for p, m, *_ in rows)


@pytest.mark.parametrize("folder", ["odd", "sf001"])
def test_every_vehicle_gets_a_near_thriftier_one(spark, request, folder):
    data = request.getfixturevalue(folder)
    found = vehicles.vehicle_thriftier_match(spark, data).collect()
    stored = vehicles.imputed(spark, data).collect()
    key = ("car_name", "model_year", "mpg")
    assert Counter(tuple(r[c] for c in key) for r in found) == Counter(tuple(r[c] for c in key) for r in stored)
    spread = {r["feature"]: r["stddev"] for r in vehicles.vehicle_scaler_stats(spark, data).collect()}
    place = {}
    for r in stored:
        place.setdefault(tuple(r[c] for c in key), []).append([r[c] / spread[c] for c in vehicles.SIMILARITY])
    every = [(p, k[2]) for k, held in place.items() for p in held]
    for r in found[::max(len(found) // 400, 1)]:
        # Vehicles of one name, year and mpg may differ in build: one of them has this result.
        own = place[tuple(r[c] for c in key)]
        near = [min((math.dist(o, p) for p, m in every if m > r.mpg and m >= 1.25 * r.mpg), default=None) for o in own]
        if r.distance is None:
            assert near == [None] * len(own) and r.match_name is None
        else:
            assert any(n - 1e-9 <= r.distance <= 1.1 * n + 1e-9 and any(
                math.isclose(math.dist(o, p), r.distance, abs_tol=1e-9)
                for p in place[r.match_name, r.match_year, r.match_mpg]) for o, n in zip(own, near))


def test_ties_clusters_and_negative_measures(spark):
    pick = random.Random(8)
    # Made-up places: tight clusters far apart, repeated places and equal measures.
    rows = [(pick.choice([0.0, 1e-4, 5.0, 1e3]) + pick.choice([0.0, 1e-6, 0.3]) * pick.randint(0, 9),
             pick.choice([-3.0, 0.0]) + pick.random() ** 9, float(pick.randint(-4, 30))) for _ in range(300)]
    found = nearest_better(spark.createDataFrame(rows, "x double, y double, m double"), ["x", "y"], "m", 1.5, ["m"]).collect()
    assert Counter((r.x, r.y, r.m) for r in found) == Counter(rows)
    check([((r.x, r.y), r.m, r.match and r.match.m, r.distance) for r in found], 1.5)


def test_rows_that_cannot_be_compared_match_nothing(spark):
    rows = [(1.0, 5.0), (1.0, 5.0), (None, 50.0), (math.nan, 50.0), (math.inf, 50.0), (2.0, None), (2.0, math.nan), (4.0, 7.0)]
    table = spark.createDataFrame(rows, "x double, m double")
    found = nearest_better(table, ["x"], "m", 1.2, ["x"]).collect()
    assert len(found) == len(rows)
    assert [(r.x, r.match.x, r.distance) for r in found if r.match] == [(1.0, 4.0, 3.0)] * 2
    assert nearest_better(table.where("false"), ["x"], "m", 1.2, ["x"]).collect() == []


def test_rows_look_into_few_places(spark, monkeypatch):
    asked, scratch_path = [], nearest.scratch_path

    def noted(session, name):
        path = scratch_path(session, name)
        asked.extend([path] if name == "nearest-asked" else [])
        return path

    monkeypatch.setattr(nearest, "scratch_path", noted)
    monkeypatch.setattr(nearest, "PLACES_A_BLOCK", 16)
    pick = random.Random(5)
    rows = [(pick.random(), pick.random(), pick.choice([0.0, 1.0]), pick.uniform(10, 40)) for _ in range(4000)]
    found = nearest_better(spark.createDataFrame(rows, "x double, y double, z double, m double"), ["x", "y", "z"], "m", 1.25, ["m"]).collect()
    assert len(found) == len(rows)
    looks = sum(spark.read.parquet(path).count() for path in asked)
    assert 0 < looks <= 25 * len(rows)
    near = [((r.x, r.y, r.z), r.m, r.match and r.match.m, r.distance) for r in found]
    for place, own, matched, distance in near[::20]:
        every = [math.dist(place, p) for p, m, *_ in near if m >= 1.25 * own]
        assert (matched is None) == (not every)
        assert not every or min(every) - 1e-9 <= distance <= 1.1 * min(every) + 1e-9
