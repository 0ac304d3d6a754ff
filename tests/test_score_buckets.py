"""AUC and thresholds on scores crowded in one place."""

from __future__ import annotations

import random
from itertools import groupby

import pytest

from disruptext.operators import metrics as M


def exact_auc(rows):
    rows = sorted(rows)
    wins = below = 0
    for _, same in groupby(rows, key=lambda r: r[0]):
        labels = [label for _, label in same]
        positive = sum(labels)
        wins += positive * (below + (len(labels) - positive) / 2)
        below += len(labels) - positive
    positive = len(rows) - below
    return wins / (positive * below)


@pytest.mark.parametrize("place", [0.0, 0.5, 1.0])
def test_crowded_scores_keep_their_ranking(spark, place):
    rng = random.Random(8)
    away = {0.0: 1e-300, 0.5: 1e-9, 1.0: 1e-13}[place]
    place -= 8000 * away if place == 1 else 0
    ranked = [(place + k * away, float(k >= 2000)) for k in range(4000)]
    noisy = [(place + (k + rng.randrange(3000)) * away, float(k >= 3900)) for k in range(4000)]
    tied = [(place, float(k % 50 == 0)) for k in range(3000)] + [(place + k * away, float(k % 4 > 0)) for k in range(1, 40)]
    groups = {"ranked": ranked, "noisy": noisy, "tied": tied}
    df = spark.createDataFrame([(name, *row) for name, rows in groups.items() for row in rows], "g string, score double, label double")
    exact = {r.g: r.auc for r in M.area_under_roc(df, ["g"]).collect()}
    near = {r.g: r.auc for r in M.approx_area_under_roc(df, ["g"]).collect()}
    for name, rows in groups.items():
        true = exact_auc(rows)
        assert exact[name] == pytest.approx(true, abs=1e-12)
        assert near[name] == pytest.approx(true, rel=0.01)
    buckets = M.with_score_buckets(df.where("g = 'ranked'").distinct(), ["g"], "score").groupBy("b").count().collect()
    assert max(r["count"] for r in buckets) < 40
    best = {r.g: r for r in M.best_thresholds(df, ["g"]).collect()}["ranked"]
    assert (best.threshold, best.f1) == (min(s for s, label in ranked if label), 1.0)
