import numpy as np
import pytest

from plinth.operators import neighbours
from plinth.plans.vector_jobs import vector_nearest_neighbours
from plinth.sources.tables import load_table


def recall(found, rows, k):
    """Checks the rows found against all pairs; returns the share of true neighbours among them."""
    vectors = {i: np.array(v, dtype=float) for i, v in rows
               if v and all(x is not None and np.isfinite(x) for x in v) and any(v)}
    own = {i: v / np.linalg.norm(v) for i, v in vectors.items()}
    lists, hits, wanted = {}, 0, 0
    for row in found:
        lists.setdefault(row["vec_id"], []).append(row)
    assert set(lists) <= set(own)
    for i, vector in own.items():
        near = {j: float(vector @ other) for j, other in own.items() if j != i and len(other) == len(vector)}
        count = min(k, len(near))
        wanted += count
        mine = sorted(lists.get(i, []), key=lambda r: r["position"])
        assert [r["position"] for r in mine] == list(range(1, len(mine) + 1)) and len(mine) <= k
        assert len({r["neighbour_id"] for r in mine}) == len(mine)
        assert all(a["similarity"] >= b["similarity"] for a, b in zip(mine, mine[1:]))
        least = sorted(near.values())[-count] if count else 0
        for r in mine:
            assert r["similarity"] == pytest.approx(near[r["neighbour_id"]], abs=1e-6)
            hits += r["similarity"] >= least - 1e-5
    return hits / wanted


def sample_rows():
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(12, 8))
    rows = [(i, (centres[i % 12] + rng.normal(size=8) / 4).tolist()) for i in range(900)]
    rows += [(1000 + i, [1.0, 2.0] + [0.0] * 6) for i in range(60)]        # many equal vectors
    rows += [(2000 + i, [1.0, float(i)]) for i in range(4)]                # fewer than k of this length
    return rows + [(3000, None), (3001, []), (3002, [0.0] * 8), (3003, [1.0, None]), (3004, [float("nan"), 1.0]),
                   (3005, [float("inf"), 1.0]), (3006, [5.0]), (3007, [-0.0, 1.0])]


@pytest.mark.parametrize("cell_rows, least", [(4_096, 1.0), (40, 0.9)])
def test_neighbours_match_comparing_all_pairs(spark, monkeypatch, cell_rows, least):
    monkeypatch.setattr(neighbours, "CELL_ROWS", cell_rows)
    monkeypatch.setattr(neighbours, "LANE_ROWS", cell_rows)
    rows = sample_rows()
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    assert recall(neighbours.nearest_neighbours(table, 10).collect(), rows, 10) >= least


def test_crowded_regions_are_split(spark, monkeypatch):
    for name, value in {"CELL_ROWS": 40, "LANE_ROWS": 40, "REGION_CELLS": 1}.items():
        monkeypatch.setattr(neighbours, name, value)
    rows = sample_rows()
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    assert recall(neighbours.nearest_neighbours(table, 10).collect(), rows, 10) >= 0.9


@pytest.mark.parametrize("cells, regions", [(1, 1), (5, 5), (20, 8), (128, 8), (1_600, 100)])
def test_a_vector_is_sent_to_few_regions_even_if_it_visits_all_cells(cells, regions):
    pivots = np.random.default_rng(6).normal(size=(cells, 64))
    pivots /= np.linalg.norm(pivots, axis=1, keepdims=True)
    assert len(np.unique(neighbours._regions(pivots))) == regions


def test_no_vectors_have_no_neighbours(spark):
    table = spark.createDataFrame([(1, None)], "vec_id long, embedding array<float>")
    assert neighbours.nearest_neighbours(table).count() == 0


def test_stored_vectors(spark, odd):
    rows = [(r["vec_id"], r["embedding"]) for r in load_table(spark, odd, "embeddings").collect()]
    found = vector_nearest_neighbours(spark, odd)
    assert found.dtypes == [("vec_id", "bigint"), ("position", "int"), ("neighbour_id", "bigint"), ("similarity", "double")]
    assert recall(found.collect(), rows, 10) == 1
