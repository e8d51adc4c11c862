from __future__ import annotations

import math
import random

import pytest

from oracle import assert_matches_sql
from quarry.operators.nearest import nearest_neighbours
from quarry.plans.comparables import COMPARABLE_LISTINGS_SQL, comparable_listings_job


def metres(a, b):
    (la, lo), (lb, lp) = (map(math.radians, p) for p in (a, b))
    h = math.sin((la - lb) / 2) ** 2 + math.cos(la) * math.cos(lb) * math.sin((lo - lp) / 2) ** 2
    return math.floor(2 * 6371000 * math.asin(min(math.sqrt(h), 1)) + 0.5)


def test_matches_all_distances_across_seams_and_crowds(spark):
    rng = random.Random(2)
    spots = [(40.7 + rng.gauss(0, 0.01), -74 + rng.gauss(0, 0.01)) for _ in range(150)]  # a dense town
    spots += [(rng.uniform(-90, 90), rng.uniform(-180, 180)) for _ in range(40)]  # far and wide
    spots += [(0.0, 179.9999), (0.0, -179.9999), (90.0, 0.0), (89.9999, 120.0), (-90.0, 5.0)] + [(40.71, -74.01)] * 90
    rows = [(i * 7 % 1009, "ab"[i % 2] if i > 3 else "c" if i else "d", *spot) for i, spot in enumerate(spots)]
    got = {}
    for r in nearest_neighbours(spark.createDataFrame(rows, "id long, kind string, lat double, lon double"), 5, "kind").collect():
        got.setdefault(r.id, []).append((r.metres, r.neighbour))
    for i, kind, *spot in rows:
        want = sorted((metres(spot, other), j) for j, k, *other in rows if k == kind and j != i)[:5]
        assert sorted(got.get(i, [])) == want, (i, kind)


@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_listings_match_sql(spark, request, folder):
    root = request.getfixturevalue(folder)
    assert_matches_sql(comparable_listings_job(spark, root), COMPARABLE_LISTINGS_SQL, root)
