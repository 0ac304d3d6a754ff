"""Scores turned into probabilities: among rows with such a score, how many are really positive.

The probabilities never fall as the score grows and fit the labels with the least squared error
(isotonic regression). Neighbouring scores whose shares of positives are out of order are pooled
until none are. Pooling first within ranges of scores and then across them gives the same result,
so no task needs all scores of a group.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from disruptext.operators.metrics import with_score_buckets

STEP = ["from_score", "to_score", "n_true", "n_rows"]


def pool(steps: list[tuple[float, float, int, int]]) -> list[tuple[float, float, int, int]]:
    """Steps (lowest score, highest score, positives, rows) in order of score, pooled until their shares strictly grow."""
    out: list[tuple[float, float, int, int]] = []
    for step in steps:
        # shares are compared as fractions of whole numbers, so equal ones are always pooled
        while out and out[-1][2] * step[3] >= step[2] * out[-1][3]:
            low, _, positives, rows = out.pop()
            step = (low, step[1], positives + step[2], rows + step[3])
        out.append(step)
    return out


def calibrate(df: DataFrame, by: list[str], score: str = "score", label: str = "label") -> DataFrame:
    """by, from_score, to_score, n_rows, n_true, probability, raw_error, error: the steps of each group's calibration.

    A score from from_score to to_score stands for ``probability``. raw_error and error are the summed
    squared differences of the step's labels from their scores and from the probability. Rows need a score and a label
    of 1.0 or 0.0. A score that many rows share is one row before anything is pooled.
    """

    def pooled(rows: pd.DataFrame) -> pd.DataFrame:
        steps = pool(list(rows.sort_values("from_score")[STEP].itertuples(index=False, name=None)))
        return pd.DataFrame(steps, columns=STEP).assign(**{c: rows[c].iloc[0] for c in by})[[*STEP, *by]]

    s = F.col(score)
    per_score = df.groupBy(*by, s.alias("from_score")).agg(F.count_if(F.col(label) == 1.0).alias("n_true"), F.count("*").alias("n_rows"))
    per_score = with_score_buckets(per_score, by, "from_score").withColumn("to_score", F.col("from_score"))
    schema = ", ".join(["from_score double, to_score double, n_true long, n_rows long", *[f"`{c}` {df.schema[c].dataType.simpleString()}" for c in by]])
    parts = per_score.groupBy(*by, "b").applyInPandas(pooled, schema)
    steps = parts.groupBy(*by).applyInPandas(pooled, schema).withColumn("probability", F.col("n_true") / F.col("n_rows"))

    # the raw scores' errors, summed over the step that each score lies in
    s, missed = F.col("from_score"), F.col("n_rows") - F.col("n_true")
    squares = per_score.select(*by, s.alias("_score"), (F.col("n_true") * (1 - s) ** 2 + missed * s**2).alias("_squares"))
    ladders = steps.groupBy(*by).agg(F.array_sort(F.collect_list(F.struct(*STEP, "probability"))).alias("_steps"))
    inside = F.element_at(F.filter("_steps", lambda x: x["from_score"] <= F.col("_score")), -1)
    found = squares.join(ladders, by).select(*by, inside.alias("_step"), "_squares").groupBy(*by, "_step").agg(F.sum("_squares").alias("_squares"))
    error = F.col("_step.n_true") * (1 - F.col("_step.probability"))
    return found.select(
        *by, "_step.from_score", "_step.to_score", "_step.n_rows", "_step.n_true", "_step.probability",
        F.col("_squares").alias("raw_error"), error.alias("error"),
    )
