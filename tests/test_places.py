import numpy as np
import pytest

from plinth.operators import places


def on_a_globe(count):
    points = np.random.default_rng(3).normal(size=(count, 3))
    return points / np.linalg.norm(points, axis=1, keepdims=True)


def table(spark, points, totals):
    rows = [(i, *map(float, p), 1 + i % 3, int(t)) for i, (p, t) in enumerate(zip(points, totals))]
    return spark.createDataFrame(rows, "place long, x double, y double, z double, number long, total long")


@pytest.mark.parametrize("group_rows, reach", [(65_536, 0.1), (20, 0.1), (20, 2.0)])
def test_sums_match_comparing_all_pairs(spark, monkeypatch, group_rows, reach):
    monkeypatch.setattr(places, "GROUP_ROWS", group_rows)
    points = on_a_globe(400)
    points[:150] = points[0] + (points[:150] - points[0]) / 50      # a crowded place
    totals = np.random.default_rng(4).integers(-2 ** 54, 2 ** 54, 400)
    near = ((points[:, None] - points[None]) ** 2).sum(axis=2) <= reach ** 2
    found = places.sums_nearby(table(spark, points, totals), reach, 0.06).collect()
    assert {r["place"]: (r["near"], r["near_total"]) for r in found} == {
        i: (sum(1 + int(j) % 3 for j in np.flatnonzero(row)), sum(int(totals[j]) for j in np.flatnonzero(row)))
        for i, row in enumerate(near)}


def test_places_are_shown_in_few_cubes(spark):
    points = table(spark, on_a_globe(2_000), np.zeros(2_000))
    assert places.shown(points, 0.0157, 0.0628).count() < 4 * 2_000
