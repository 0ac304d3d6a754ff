"""Evaluation jobs over the saved test-split predictions of earlier training runs.

The saved scores hold one row per alert, topic, model and corpus variant, plus exact copies that
count once. Every job groups by topic, model and variant.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from disruptext.functions.text import snippet
from disruptext.operators import metrics as M
from disruptext.operators.documents import distinct_alerts
from disruptext.operators.scoring import prediction_flags as flags_per_key
from disruptext.sources.tables import Tables
from disruptext.topics import MODELS, TOPICS

G = M.GROUP


def _scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return Tables(spark, data_dir).model_scores


def _counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.confusion_counts(M.usable(_scores(spark, data_dir), "label", "prediction"), G)


# Rows with a label and a prediction, exact copies once, counted per group and cell.
CONFUSION_COUNTS_SQL = """
SELECT topic, model, variant,
  count(*) FILTER (WHERE label = 1.0 AND prediction = 1.0) AS tp,
  count(*) FILTER (WHERE label = 0.0 AND prediction = 1.0) AS fp,
  count(*) FILTER (WHERE label = 1.0 AND prediction = 0.0) AS fn,
  count(*) FILTER (WHERE label = 0.0 AND prediction = 0.0) AS tn
FROM (SELECT DISTINCT * FROM model_scores) WHERE label IS NOT NULL AND prediction IS NOT NULL
GROUP BY topic, model, variant
"""


def confusion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """True and false positives and negatives per topic, model and variant."""
    return _counts(spark, data_dir)


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each group's confusion matrix, actual classes as rows."""
    return M.confusion_matrix(_counts(spark, data_dir), G)


CONFUSION_MATRIX_SQL = f"""
WITH c AS ({CONFUSION_COUNTS_SQL})
SELECT topic, model, variant, 0.0::DOUBLE AS label, tn AS pred_0, fp AS pred_1 FROM c
UNION ALL SELECT topic, model, variant, 1.0::DOUBLE, fn, tp FROM c
"""


def confusion_percent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each confusion cell as a percentage of its actual class."""
    return M.confusion_percent(_counts(spark, data_dir), G)


CONFUSION_PERCENT_SQL = f"""
WITH c AS ({CONFUSION_COUNTS_SQL})
SELECT topic, model, variant, 0.0::DOUBLE AS label, 0.0::DOUBLE AS prediction,
       CASE WHEN tn + fp > 0 THEN 100.0 * tn / (tn + fp) END AS percent FROM c
UNION ALL SELECT topic, model, variant, 0.0, 1.0, CASE WHEN tn + fp > 0 THEN 100.0 * fp / (tn + fp) END FROM c
UNION ALL SELECT topic, model, variant, 1.0, 0.0, CASE WHEN fn + tp > 0 THEN 100.0 * fn / (fn + tp) END FROM c
UNION ALL SELECT topic, model, variant, 1.0, 1.0, CASE WHEN fn + tp > 0 THEN 100.0 * tp / (fn + tp) END FROM c
"""


def _rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.with_rates(_counts(spark, data_dir))


def accuracy_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count and share of correct predictions per group."""
    return _rates(spark, data_dir).select(*G, "n", "accuracy")


ACCURACY_BY_GROUP_SQL = f"""
SELECT topic, model, variant, tp + fp + fn + tn AS n, (tp + tn) / (tp + fp + fn + tn) AS accuracy
FROM ({CONFUSION_COUNTS_SQL})
"""


def recall_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recall of class 1 and of class 0 per group."""
    return _rates(spark, data_dir).select(*G, "recall_1", "recall_0")


RECALL_BY_GROUP_SQL = f"""
SELECT topic, model, variant,
  CASE WHEN tp + fn > 0 THEN tp / (tp + fn) END AS recall_1,
  CASE WHEN tn + fp > 0 THEN tn / (tn + fp) END AS recall_0
FROM ({CONFUSION_COUNTS_SQL})
"""


def false_positive_rate_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """False-positive rate for class 1 and for class 0 per group."""
    return _rates(spark, data_dir).select(*G, "fpr_1", "fpr_0")


FALSE_POSITIVE_RATE_BY_GROUP_SQL = f"""
SELECT topic, model, variant,
  CASE WHEN fp + tn > 0 THEN fp / (fp + tn) END AS fpr_1,
  CASE WHEN fn + tp > 0 THEN fn / (fn + tp) END AS fpr_0
FROM ({CONFUSION_COUNTS_SQL})
"""


def weighted_f1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class-size weighted F1 per group."""
    return _rates(spark, data_dir).select(*G, "f1")


WEIGHTED_F1_SQL = f"""
WITH c AS ({CONFUSION_COUNTS_SQL}),
k AS (SELECT *,
  coalesce(CASE WHEN tp + fp > 0 THEN tp / (tp + fp) END, 0) AS p1, CASE WHEN tp + fn > 0 THEN tp / (tp + fn) END AS r1,
  coalesce(CASE WHEN tn + fn > 0 THEN tn / (tn + fn) END, 0) AS p0, CASE WHEN tn + fp > 0 THEN tn / (tn + fp) END AS r0
  FROM c)
SELECT topic, model, variant,
  (CASE WHEN tp + fn > 0 THEN (CASE WHEN p1 + r1 > 0 THEN 2 * p1 * r1 / (p1 + r1) ELSE 0 END) * (tp + fn) ELSE 0 END
 + CASE WHEN tn + fp > 0 THEN (CASE WHEN p0 + r0 > 0 THEN 2 * p0 * r0 / (p0 + r0) ELSE 0 END) * (tn + fp) ELSE 0 END)
 / (tp + fp + fn + tn) AS f1
FROM k
"""


def area_under_roc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact AUC of the saved scores per group, ties counting half."""
    return M.area_under_roc(M.usable(_scores(spark, data_dir), "score", "label"), G)


# Exact AUC by a running count of negatives over each group's distinct scores.
AREA_UNDER_ROC_SQL = """
WITH s AS (
  SELECT topic, model, variant, score, count(*) FILTER (WHERE label = 1.0) AS pos,
         count(*) FILTER (WHERE label = 0.0) AS neg
  FROM (SELECT DISTINCT * FROM model_scores) WHERE score IS NOT NULL AND label IS NOT NULL
  GROUP BY topic, model, variant, score),
r AS (SELECT *, coalesce(sum(neg) OVER (PARTITION BY topic, model, variant ORDER BY score
                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below FROM s)
SELECT topic, model, variant,
  CASE WHEN sum(pos) > 0 AND sum(neg) > 0 THEN sum(pos * (below + 0.5 * neg)) / (sum(pos) * sum(neg)) END AS auc
FROM r GROUP BY topic, model, variant
"""


def approx_area_under_roc(spark: SparkSession, data_dir: str) -> DataFrame:
    """AUC per group from score-bucket counts, without ranking every score."""
    return M.approx_area_under_roc(M.usable(_scores(spark, data_dir), "score", "label"), G)


def evaluation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, accuracy, class-1 recall and false-positive rate, and AUC per group."""
    return M.evaluation_report(_scores(spark, data_dir), G)


EVALUATION_REPORT_SQL = f"""
WITH g AS (SELECT DISTINCT topic, model, variant FROM model_scores),
c AS ({CONFUSION_COUNTS_SQL}), a AS ({AREA_UNDER_ROC_SQL})
SELECT g.topic, g.model, g.variant,
  coalesce(tp + fp + fn + tn, 0) AS n_rows, coalesce(tp, 0) AS tp, coalesce(fp, 0) AS fp,
  coalesce(fn, 0) AS fn, coalesce(tn, 0) AS tn,
  CASE WHEN tp + fp + fn + tn > 0 THEN (tp + tn) / (tp + fp + fn + tn) END AS accuracy,
  CASE WHEN tp + fn > 0 THEN tp / (tp + fn) END AS recall,
  CASE WHEN fp + tn > 0 THEN fp / (fp + tn) END AS fpr,
  a.auc
FROM g LEFT JOIN c USING (topic, model, variant) LEFT JOIN a USING (topic, model, variant)
"""


def confusion_cell_rows(spark: SparkSession, data_dir: str, label: float = 1.0, prediction: float = 0.0) -> DataFrame:
    """Saved predictions in one confusion cell, by default the false negatives."""
    rows = M.cell_rows(_scores(spark, data_dir), label, prediction)
    return rows.select("alert_id", "topic", "model", "variant", "score")


CONFUSION_CELL_ROWS_SQL = """
SELECT DISTINCT alert_id, topic, model, variant, score
FROM (SELECT DISTINCT * FROM model_scores) WHERE label = 1.0 AND prediction = 0.0
"""


def misclassified_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wrong saved predictions of the dictionary corpus with the alert's title, for error analysis."""
    t = Tables(spark, data_dir)
    wrong = M.usable(t.model_scores.where(F.col("variant") == "dictionary"), "label", "prediction").where(
        F.col("prediction") != F.col("label")
    )
    titles = distinct_alerts(t.alerts, "title")
    j = wrong.join(titles, "alert_id", "left")
    return j.select(
        "alert_id",
        "topic",
        "model",
        F.when(F.col("label") == 0.0, F.lit("false_positive")).otherwise(F.lit("false_negative")).alias("error"),
        "score",
        snippet("title", 150).alias("title_snippet"),
    )


MISCLASSIFIED_EXAMPLES_SQL = """
WITH w AS (SELECT DISTINCT * FROM model_scores
           WHERE variant = 'dictionary' AND label IS NOT NULL AND prediction IS NOT NULL AND prediction <> label),
t AS (SELECT alert_id, any_value(title) AS title FROM alerts GROUP BY alert_id)
SELECT w.alert_id, w.topic, w.model, CASE WHEN w.label = 0.0 THEN 'false_positive' ELSE 'false_negative' END AS error,
  w.score, CASE WHEN length(t.title) > 150 THEN substring(t.title, 1, 147) || '...' ELSE t.title END AS title_snippet
FROM w LEFT JOIN t USING (alert_id)
"""


def prediction_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """One boolean per topic and model for each alert, from the saved dictionary-corpus predictions."""
    scores = _scores(spark, data_dir).where(F.col("variant") == "dictionary").dropDuplicates()
    keys = [f"{t}_{m}" for m in MODELS for t in TOPICS]
    keyed = scores.select("alert_id", F.concat_ws("_", "topic", "model").alias("name"), "prediction")
    return flags_per_key(keyed, "alert_id", keys)


PREDICTION_FLAGS_SQL = "SELECT alert_id, " + ", ".join(
    f"bool_or(prediction = 1.0) FILTER (WHERE topic = '{t}' AND model = '{m}') AS {t}_{m}" for m in MODELS for t in TOPICS
) + " FROM (SELECT DISTINCT * FROM model_scores WHERE variant = 'dictionary') GROUP BY alert_id"
