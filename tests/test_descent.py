"""Models fitted side by side: the same as Spark ML's own fits, with one pass over the rows for all of them."""

from __future__ import annotations

import numpy as np
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.linalg import Vectors

from disruptext.operators import models as MD
from disruptext.operators import cross_validation


def labelled_rows(spark, n: int = 100):
    """Made-up term counts over eight buckets with two labels that depend on them."""
    counts = np.random.default_rng(7).poisson(1.0, (n, 8)).astype(float)
    rows = [(i, Vectors.dense(c), float(c[0] > c[1]), float(c[2] + c[3] > 2)) for i, c in enumerate(counts)]
    return spark.createDataFrame(rows, ["id", "features", "a", "b"])


def test_cross_validation_fits_all_points_in_shared_passes(spark, monkeypatch):
    rows, passes = labelled_rows(spark, 200).selectExpr("*", "cast(id % 2 as int) as fold").cache(), []
    summed = cross_validation.summed
    monkeypatch.setattr(cross_validation, "summed", lambda blocks, points, f: passes.append(len(points)) or summed(blocks, points, f))
    aucs = cross_validation.cross_validated_auc(rows, ["a", "b"], ["features"], [0.05, 0.2], [1, 5], 1e-3, 2)
    assert len(aucs) == 8 and passes[1] == 8 and len(passes) < 15
    evaluator = BinaryClassificationEvaluator(numBins=0)
    for (topic, features, reg, stop), auc in aucs.items():
        own = []
        for k in (0, 1):
            model = MD.logistic(reg_param=reg, max_iter=stop)(features, topic).fit(rows.where(f"fold != {k}"))
            own.append(evaluator.setLabelCol(topic).evaluate(model.transform(rows.where(f"fold = {k}"))))
        assert abs(auc - sum(own) / 2) < 2e-3
