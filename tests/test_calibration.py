"""Calibrated scores and flags by month on small made-up rows."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from disruptext.operators.calibration import calibrate, pool
from disruptext.operators.results import apply_edits, flags_by_month


def best_fit(shares: list[tuple[int, int]]) -> list[float]:
    """The least-squares fit that never falls, by its max-min formula."""
    mean = lambda a, b: sum(p for p, _ in shares[a:b]) / sum(n for _, n in shares[a:b])
    n = len(shares)
    return [max(min(mean(a, b) for b in range(k + 1, n + 1)) for a in range(k + 1)) for k in range(n)]


def test_pooling_equals_the_formula_however_it_is_split():
    rng = random.Random(5)
    for _ in range(200):
        sizes = [rng.randint(1, 4) for _ in range(rng.randint(1, 14))]
        steps = [(float(k), float(k), rng.randint(0, n), n) for k, n in enumerate(sizes)]
        fitted = [p / n for low, high, p, n in pool(steps) for _ in range(int(high - low) + 1)]
        assert fitted == best_fit([s[2:] for s in steps])
        cut = rng.randint(0, len(steps))
        assert pool(pool(steps[:cut]) + pool(steps[cut:])) == pool(steps)
    assert pool([]) == []


def test_calibration_improves_crowded_scores(spark):
    rng = random.Random(6)
    rows = [("a", s, float(rng.random() < s * s)) for s in (rng.random() for _ in range(3000))]
    rows += [("crowded", 0.5, float(k % 4 == 0)) for k in range(2000)] + [("one", 0.2, 1.0)]
    found = calibrate(spark.createDataFrame(rows, "g string, score double, label double"), ["g"]).orderBy("g", "from_score").collect()
    a = [r for r in found if r["g"] == "a"]
    assert sum(r["n_rows"] for r in a) == 3000 and len(a) > 5
    assert all(x["probability"] < y["probability"] and x["to_score"] < y["from_score"] for x, y in zip(a, a[1:]))
    assert sum(r["error"] for r in a) < sum(r["raw_error"] for r in a)
    assert [(r["g"], r["n_rows"], r["probability"]) for r in found if r["g"] != "a"] == [("crowded", 2000, 0.25), ("one", 1, 1.0)]
    assert calibrate(spark.createDataFrame([], "g string, score double, label double"), ["g"]).count() == 0


def test_flags_by_month(spark):
    day = lambda month, d=15: dt.datetime(2020, month, d)
    history = spark.createDataFrame(
        [(1, False, True, day(1), day(1)), (2, False, None, day(2), day(2)), (3, True, True, day(1), day(1)), (4, True, True, None, None)],
        "id long, rain boolean, fault boolean, created_at timestamp_ntz, updated_at timestamp_ntz",
    )
    edits = spark.createDataFrame(
        [
            (1, 1, "PATCH", True, None, day(2, 3)),
            (2, 1, "PATCH", False, None, day(2, 3)),
            (2, 1, "PATCH", False, None, day(2, 3)),
            (3, 1, "PUT", True, False, day(4)),
            (4, 2, "PATCH", True, None, day(1)),
            (5, 3, "DELETE", None, None, day(3)),
            (6, 3, "PATCH", False, None, day(4)),
            (7, 99, "PATCH", True, True, day(4)),
        ],
        "edit_id long, classification_id long, method string, rain boolean, fault boolean, edited_at timestamp_ntz",
    )
    out = flags_by_month(history, edits, ["rain", "fault"])
    assert {(r["id"], r["month_end"].month): (r["rain"], r["fault"]) for r in out.collect()} == {
        (1, 1): (False, True), (1, 2): (False, True), (1, 3): (False, True), (1, 4): (True, False),
        (2, 2): (True, None), (2, 3): (True, None), (2, 4): (True, None),
        (3, 1): (True, True), (3, 2): (True, True),
    }
    # the last month holds what all edits leave
    now = apply_edits(history, edits, ["rain", "fault"]).where("created_at is not null").select("id", "rain", "fault")
    last = out.where(F.col("month_end") == dt.date(2020, 4, 30)).select("id", "rain", "fault")
    assert sorted(map(tuple, now.collect()), key=str) == sorted(map(tuple, last.collect()), key=str)
    assert flags_by_month(history.limit(0), edits.limit(0), ["rain", "fault"]).count() == 0
