"""Cross-validated AUC of logistic regressions for many labels and settings, fitted side by side.

The fits are those of Spark ML: L2 regularised on standardised features, with an intercept. A fit with a lower
iteration limit is the start of one with a higher limit, so it needs no search of its own.
"""

from __future__ import annotations

import sys
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from disruptext.operators import metrics as M
from disruptext.operators.descent import number_blocks, search, search_all, summed

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def losses_and_gradients(points: dict, x: dict[str, np.ndarray], labels: dict[str, np.ndarray], fold: np.ndarray) -> dict:
    """Log loss and gradient, summed over the rows outside a point's fold, for points keyed (label, fold, features, ...).

    A point is a weight per feature and then the intercept.
    """
    out = {}
    for features, matrix in x.items():
        keys = [key for key in points if key[2] == features]
        if not keys:
            continue
        weights = np.column_stack([points[key] for key in keys])
        margin = matrix @ weights[:-1].astype(np.float32) + weights[-1]
        label = np.column_stack([labels[key[0]] for key in keys])
        used = fold[:, None] != np.array([key[1] for key in keys])
        loss = np.where(used, np.logaddexp(0, margin) - label * margin, 0).sum(axis=0)
        with np.errstate(over="ignore"):
            error = np.where(used, 1 / (1 + np.exp(-margin)) - label, 0)
        gradient = np.vstack([matrix.T @ error.astype(np.float32), error.sum(axis=0)])
        out.update({key: (loss[i], gradient[:, i]) for i, key in enumerate(keys)})
    return out


def cross_validated_auc(data: DataFrame, topics: list[str], features: list[str], reg_params: list[float], max_iters: list[int],
                        tol: float, folds: int) -> dict[tuple, float]:
    """The mean AUC over all folds by (topic, features, reg_param, max_iter).

    data: fold, the vector columns ``features`` and a 0/1 column per topic, without nulls. A fold that lacks one class
    counts as in Spark ML's evaluator: 0 without positive rows, 1 without negative ones.
    """
    blocks = number_blocks(data, features, [*topics, "fold"])

    def parts(block: list) -> tuple:
        *x, numbers = block
        return dict(zip(features, x)), {topic: numbers[:, i] for i, topic in enumerate(topics)}, numbers[:, -1]

    def moments(wanted: dict, block: list) -> dict:
        x, labels, fold = parts(block)
        y = np.column_stack(list(labels.values())).astype(float)
        out = {}
        for k, name in wanted:
            rows = x[name][fold == k].astype(float)
            out[k, name] = np.array([len(rows), *y[fold == k].sum(axis=0)]), np.vstack([rows.sum(axis=0), (rows**2).sum(axis=0)])
        return out

    of_fold = summed(blocks, dict.fromkeys(product(range(folds), features)), moments)
    outside = {(k, name): [sum(of_fold[j, name][i] for j in range(folds) if j != k) for i in (0, 1)] for k, name in of_fold}
    scales, searches, weights = {}, {}, {}
    for (k, name), (counts, (total, squares)) in outside.items():
        n = counts[0]
        deviation = np.sqrt(np.maximum(squares - total**2 / n, 0) / max(n - 1, 1))
        scales[k, name] = n, total / n, np.divide(1, deviation, out=np.zeros_like(deviation), where=deviation > 0)
        for topic, positive in zip(topics, counts[1:]):
            for reg in reg_params:
                if 0 < positive < n:
                    start = np.append(np.zeros(len(total)), np.log(positive / (n - positive)))
                    searches[topic, k, name, reg] = search(start, max_iters, tol)
                else:
                    weights[topic, k, name, reg] = dict.fromkeys(max_iters, np.zeros(len(total) + 1))

    def raw(key: tuple, point: np.ndarray) -> np.ndarray:
        """Weights of standardised features as weights of the features themselves."""
        _, mean, scale = scales[key[1:3]]
        own = point[:-1] * scale
        return np.append(own, point[-1] - own @ mean)

    def evaluate(points: dict) -> dict:
        sums, out = summed(blocks, {key: raw(key, p) for key, p in points.items()}, lambda p, block: losses_and_gradients(p, *parts(block))), {}
        for key, (loss, gradient) in sums.items():
            n, mean, scale = scales[key[1:3]]
            own = points[key][:-1]
            slope = (gradient[:-1] - mean * gradient[-1]) * scale / n + key[3] * own
            out[key] = loss / n + key[3] / 2 * (own @ own), np.append(slope, gradient[-1] / n)
        return out

    for key, found in search_all(searches, evaluate).items():
        weights[key] = {stop: raw(key, point) for stop, point in found.items()}
    blocks.unpersist()

    points = list(product(topics, features, reg_params, max_iters))
    scores = _held_out_scores(data, topics, features, points, weights, folds)
    auc = {(r["point"], r["fold"]): r["auc"] for r in M.area_under_roc(scores, ["point", "fold"]).collect()}
    out = {}
    for i, point in enumerate(points):
        of_topic = 1 + topics.index(point[0])
        sizes = {k: of_fold[k, features[0]][0] for k in range(folds)}
        each = [auc[i, k] if auc.get((i, k)) is not None else float(n[of_topic] > 0) for k, n in sizes.items() if n[0]]
        out[point] = float(np.mean(each))
    return out


def _held_out_scores(data: DataFrame, topics: list[str], features: list[str], points: list[tuple], weights: dict, folds: int) -> DataFrame:
    """point, fold, label and score: every row scored at each point by the model that didn't see its fold."""
    shared = data.sparkSession.sparkContext.broadcast(weights)

    def scored(batches):
        for batch in batches:
            fold = batch.column("fold").to_numpy()
            for k in range(folds):
                rows = batch.filter(pa.array(fold == k))
                if not rows.num_rows:
                    continue
                x = {name: rows.column(name).flatten().to_numpy().reshape(rows.num_rows, -1) for name in features}
                for i, (topic, name, reg, stop) in enumerate(points):
                    w = shared.value[topic, k, name, reg][stop]
                    columns = [np.full(rows.num_rows, i, np.int32), np.full(rows.num_rows, k, np.int32), rows.column(topic).to_numpy(), x[name] @ w[:-1] + w[-1]]
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["point", "fold", "label", "score"])

    rows = data.select("fold", *[F.col(x).cast("double").alias(x) for x in topics], *[vector_to_array(x).alias(x) for x in features])
    return rows.mapInArrow(scored, "point int, fold int, label double, score double")
