"""Nearest places against a comparison of all pairs."""

from __future__ import annotations

import math
import random

import pytest

from tallyhouse.operators.places import nearest_places
from tallyhouse.plans import branches
from tallyhouse.plans.star import Star
from tests.sqlcompare import assert_same_rows


def _brute_force(rows, k):
    def apart(a, b):
        (p, q), (r, s) = a, b
        half = math.sin(math.radians(r - p) / 2) ** 2
        half += math.cos(math.radians(p)) * math.cos(math.radians(r)) * math.sin(math.radians(s - q) / 2) ** 2
        return 2 * 6371 * math.asin(math.sqrt(min(1, half)))

    for code, *place in rows:
        near = sorted((apart(place, other), name) for name, *other in rows if name != code)
        yield from ((code, rank, round(distance, 6)) for rank, (distance, _) in enumerate(near[:k], start=1))


@pytest.mark.parametrize("count", [0, 1, 4, 300])
def test_nearest_places_match_brute_force(spark, count):
    """Made-up places: a crowded town, far islands, both poles, the 180th meridian and a pile at one point."""
    draw = random.Random(count)
    town = [(50 + draw.random() / 50, 8 + draw.random() / 50) for _ in range(count // 3)]
    anywhere = [(math.degrees(math.asin(draw.uniform(-1, 1))), draw.uniform(-180, 180)) for _ in range(count // 3)]
    edges = [(90.0, 0.0), (90.0, 100.0), (-90.0, 5.0), (10.0, 180.0), (10.0, -179.99), (10.0, -180.0)]
    places = (edges + town + anywhere + [(51.5, -0.1)] * count)[:count]
    rows = [(f"S-{number:03d}", *place) for number, place in enumerate(places)]
    found = nearest_places(spark.createDataFrame(rows, "code string, latitude double, longitude double"), "code", 5).collect()
    assert sorted((r["code"], r["rank"], round(r["distance_km"], 6)) for r in found) == sorted(_brute_force(rows, 5))
    pile = [code for code, *place in rows if place == [51.5, -0.1]]
    if pile:
        nearest = [r["other_code"] for r in sorted(found, key=lambda r: r["rank"]) if r["code"] == pile[-1]]
        assert nearest == pile[:5]


def test_nearest_stores_match_their_reference(spark, data_root):
    for scale in ("sf0.01", "odd"):
        folder = f"{data_root}/{scale}"
        assert_same_rows(branches.nearest_stores(Star.from_raw(spark, folder)), folder, branches.NEAREST_STORES_SQL)
