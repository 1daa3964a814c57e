"""Airport importance against a linear solver, and the delay forecast's accuracy."""

import math

import numpy as np

from plinth.plans.airport_jobs import airport_importance, flight_delay_forecast

FIELDS = "date string, delay string, distance string, origin string, destination string"


def test_importance_solves_its_equations(spark, scratch):
    flights = [("A", "B"), ("A", "B"), ("A", "C"), ("B", "A"), ("C", "C"), ("C", "D"), ("E", "D")]
    spark.createDataFrame([(None, None, None, a, b) for a, b in flights], FIELDS) \
        .write.parquet(f"{scratch}/flight_delays.parquet")
    names = "ABCDE"
    counts = np.zeros((5, 5))
    for a, b in flights:
        counts[names.index(b), names.index(a)] += 1
    sent = counts.sum(axis=0)
    passed = np.where(sent > 0, counts / np.maximum(sent, 1), 1 / 5)
    expected = np.linalg.solve(np.eye(5) - 0.85 * passed, np.full(5, 0.15 / 5))
    rows = {r["iata"]: r for r in airport_importance(spark, scratch).collect()}
    assert sorted(rows) == list(names)
    assert np.allclose([rows[n]["importance"] for n in names], expected, rtol=1e-9)
    assert [rows[n]["departures"] for n in names] == sent.tolist()
    assert [rows[n]["arrivals"] for n in names] == counts.sum(axis=1).tolist()


def _loss(rows, chance):
    return -sum(math.log(chance(r) if r["late"] else 1 - chance(r)) for r in rows) / len(rows)


def test_forecast_learns_a_pattern_and_ignores_noise(spark, scratch):
    rng = np.random.default_rng(3)
    for name, depends in (("pattern", True), ("noise", False)):
        rows = []
        for i in range(6000):
            origin, day = int(rng.integers(20)), int(rng.integers(1, 29))
            late = origin % 3 == 0 if depends else bool(rng.random() < 0.3)
            # The distance carries the row's number, to find its outcome again.
            rows.append((f"01{day:02d}{int(rng.integers(24)):02d}{i % 60:02d}", "30" if late else "0", str(i),
                         f"O{origin}", f"D{int(rng.integers(300))}"))
        rows.append(("x", "5", "1", "O1", "D1"))
        folder = f"{scratch}/{name}"
        table = spark.createDataFrame(rows, FIELDS)
        table.write.parquet(f"{folder}/flight_delays.parquet")
        found = flight_delay_forecast(spark, folder).collect()
        asked = [r for r in rows if r[0][2:4] > "20" and len(r[0]) == 8]
        assert len(found) == len(asked)
        chances = {(r[0], r[1], r[2]): r[3] for r in found}
        share = np.mean([r[1] == "30" for r in rows if r[0][2:4] <= "20" and len(r[0]) == 8])
        scored = [{"late": r[1] == "30", "p": chances[(r[0], r[3], r[4])]} for r in asked]
        base, loss = _loss(scored, lambda r: share), _loss(scored, lambda r: r["p"])
        assert loss <= (0.5 * base + 0.01 if depends else 1.02 * base + 0.01)
