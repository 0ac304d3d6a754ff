"""Evaluation metrics of binary predictions, grouped by any columns.

Every count-based metric derives from one aggregate of the four confusion cells, computed with
map-side partial aggregation, so a group holding a third of all rows costs no more than any
other. The area under the ROC curve needs a ranking of scores; it is computed exactly without
ever sorting a whole group in one task (see :func:`area_under_roc`).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

GROUP = ["topic", "model", "variant"]

# A group's scores are cut into so many ranges, each with about as many rows or distinct scores.
SCORE_RANGES = 400


def _c(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


def usable(df: DataFrame, *cols: str) -> DataFrame:
    """Distinct rows (exact copies once) whose given columns are all non-null."""
    out = df.dropDuplicates()
    for c in cols:
        out = out.where(F.col(c).isNotNull())
    return out


def confusion_counts(df: DataFrame, by: list[str], label: str = "label", prediction: str = "prediction") -> DataFrame:
    """by + tp, fp, fn, tn in one aggregation (positive class 1.0)."""
    lab, pre = F.col(label), F.col(prediction)
    return df.groupBy(*by).agg(
        F.count_if((lab == 1.0) & (pre == 1.0)).alias("tp"),
        F.count_if((lab == 0.0) & (pre == 1.0)).alias("fp"),
        F.count_if((lab == 1.0) & (pre == 0.0)).alias("fn"),
        F.count_if((lab == 0.0) & (pre == 0.0)).alias("tn"),
    )


def confusion_matrix(counts: DataFrame, by: list[str]) -> DataFrame:
    """Two rows per group, actual class as label 0.0 and 1.0, with pred_0 and pred_1 counts."""
    rows = F.explode(
        F.array(
            F.struct(F.lit(0.0).alias("label"), F.col("tn").alias("pred_0"), F.col("fp").alias("pred_1")),
            F.struct(F.lit(1.0).alias("label"), F.col("fn").alias("pred_0"), F.col("tp").alias("pred_1")),
        )
    )
    return counts.select(*by, rows.alias("r")).select(*by, "r.label", "r.pred_0", "r.pred_1")


def confusion_percent(counts: DataFrame, by: list[str]) -> DataFrame:
    """Four rows per group: each cell as a percentage of its actual class, null for an empty class."""
    neg, pos = F.col("tn") + F.col("fp"), F.col("fn") + F.col("tp")

    def cell(lab: float, pred: float, n: Column, total: Column):
        return F.struct(
            F.lit(lab).alias("label"),
            F.lit(pred).alias("prediction"),
            F.try_divide(100.0 * n, total).alias("percent"),
        )

    rows = F.explode(
        F.array(
            cell(0.0, 0.0, F.col("tn"), neg),
            cell(0.0, 1.0, F.col("fp"), neg),
            cell(1.0, 0.0, F.col("fn"), pos),
            cell(1.0, 1.0, F.col("tp"), pos),
        )
    )
    return counts.select(*by, rows.alias("r")).select(*by, "r.label", "r.prediction", "r.percent")


def with_rates(counts: DataFrame) -> DataFrame:
    """Counts plus n, accuracy, recall and false-positive rate of both classes, and weighted F1."""
    tp, fp, fn, tn = (F.col(c) for c in ("tp", "fp", "fn", "tn"))
    n = tp + fp + fn + tn

    def f1(hit, pred_total, label_total):
        p = F.coalesce(F.try_divide(hit, pred_total), F.lit(0.0))
        r = F.try_divide(hit, label_total)
        return F.when(p + r > 0, 2 * p * r / (p + r)).otherwise(F.lit(0.0))

    weighted = (
        F.when(tp + fn > 0, f1(tp, tp + fp, tp + fn) * (tp + fn)).otherwise(F.lit(0.0))
        + F.when(tn + fp > 0, f1(tn, tn + fn, tn + fp) * (tn + fp)).otherwise(F.lit(0.0))
    )
    return counts.select(
        "*",
        n.alias("n"),
        F.try_divide(tp + tn, n).alias("accuracy"),
        F.try_divide(tp, tp + fn).alias("recall_1"),
        F.try_divide(tn, tn + fp).alias("recall_0"),
        F.try_divide(fp, fp + tn).alias("fpr_1"),
        F.try_divide(fn, fn + tp).alias("fpr_0"),
        F.try_divide(weighted, n).alias("f1"),
    )


def accuracy(df: DataFrame, by: list[str]) -> DataFrame:
    """by, n, accuracy: the share of rows whose prediction equals the label."""
    return with_rates(confusion_counts(df, by)).select(*by, "n", "accuracy")


def recall(df: DataFrame, by: list[str], label: float = 1.0) -> DataFrame:
    """by, recall: correct rows of class ``label`` over all rows of that class."""
    col = "recall_1" if label == 1.0 else "recall_0"
    return with_rates(confusion_counts(df, by)).select(*by, F.col(col).alias("recall"))


def false_positive_rate(df: DataFrame, by: list[str], label: float = 1.0) -> DataFrame:
    """by, fpr: rows wrongly given class ``label`` over all rows outside that class."""
    col = "fpr_1" if label == 1.0 else "fpr_0"
    return with_rates(confusion_counts(df, by)).select(*by, F.col(col).alias("fpr"))


def weighted_f1(df: DataFrame, by: list[str]) -> DataFrame:
    """by, f1: per-class F1 weighted by class size, over the classes present as labels."""
    return with_rates(confusion_counts(df, by)).select(*by, "f1")


def with_score_buckets(df: DataFrame, by: list[str], score: str, out: str = "b", ranges: int = SCORE_RANGES) -> DataFrame:
    """``df`` with a bucket number that never decreases as the score grows.

    The cuts are approximate quantiles of the group's rows, so scores crowded anywhere still spread over all
    buckets. Every cut is a bucket of its own, so a score that very many rows share shares its bucket with no other.
    """
    step = 20
    quantiles = F.percentile_approx(score, [k / ranges for k in range(1, ranges)], ranges * 10)
    cuts = df.groupBy(*by).agg(F.array_sort(F.array_distinct(quantiles)).alias("_cuts"))
    cuts = cuts.withColumn("_coarse", F.filter("_cuts", lambda c, i: i % step == 0))
    s = F.col(score)
    lower = lambda some: F.size(F.filter(some, lambda c: c < s))
    start = F.greatest(lower("_coarse") - 1, F.lit(0)) * step
    found = df.join(cuts, by).withColumn("_lower", start + lower(F.slice("_cuts", start + 1, step)))
    bucket = 2 * F.col("_lower") + F.coalesce(F.get("_cuts", F.col("_lower")) == s, F.lit(False)).cast("int")
    return found.withColumn(out, bucket).drop("_cuts", "_coarse", "_lower")


def area_under_roc(df: DataFrame, by: list[str], score: str = "score", label: str = "label") -> DataFrame:
    """Exact AUC per group: the share of (positive, negative) pairs ranked right, ties half.

    Rows are first counted per distinct score. A running sum over a whole group would put all
    its distinct scores in one task, so the ranking is split: scores fall into monotone buckets,
    each bucket gets the count of negatives in all lower buckets (a window over bucket totals,
    at most 800 rows per group), and the running sum runs only inside a bucket. Groups lacking a
    class get null.
    """
    lab = F.col(label)
    per_score = df.groupBy(*by, score).agg(
        F.count_if(lab == 1.0).alias("pos"), F.count_if(lab == 0.0).alias("neg")
    )
    per_score = with_score_buckets(per_score, by, score)
    per_bucket = per_score.groupBy(*by, "b").agg(F.sum("neg").alias("bn"))
    below_bucket = Window.partitionBy(*by).orderBy("b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_bucket.select(*by, "b", F.coalesce(F.sum("bn").over(below_bucket), F.lit(0)).alias("off"))
    below_score = Window.partitionBy(*by, "b").orderBy(score).rowsBetween(Window.unboundedPreceding, -1)
    within = per_score.withColumn("inb", F.coalesce(F.sum("neg").over(below_score), F.lit(0)))
    j = within.join(offsets, [*by, "b"])
    return _auc_from_pairs(j, by, F.col("off") + F.col("inb"))


def approx_area_under_roc(df: DataFrame, by: list[str], score: str = "score", label: str = "label") -> DataFrame:
    """AUC per group from bucket counts alone: pairs inside one bucket count as ties.

    One aggregation to (group, bucket) and a window over the bucket totals; no per-score
    ranking. Only a bucket between two cuts holds different scores, and about one in 400 of the
    group's rows. The larger class has at most twice that share of its rows there, so the
    error is about a quarter of a hundredth at most.
    """
    lab = F.col(label)
    per_bucket = with_score_buckets(df, by, score).groupBy(*by, "b").agg(
        F.count_if(lab == 1.0).alias("pos"), F.count_if(lab == 0.0).alias("neg")
    )
    below = Window.partitionBy(*by).orderBy("b").rowsBetween(Window.unboundedPreceding, -1)
    j = per_bucket.withColumn("off", F.coalesce(F.sum("neg").over(below), F.lit(0)))
    return _auc_from_pairs(j, by, F.col("off"))


def _auc_from_pairs(j: DataFrame, by: list[str], neg_below: Column) -> DataFrame:
    # products of two counts are doubles: for large groups they exceed a bigint
    wins = F.col("pos").cast("double") * (neg_below + 0.5 * F.col("neg"))
    agg = j.groupBy(*by).agg(
        F.sum(wins).alias("w"), F.sum("pos").cast("double").alias("p"), F.sum("neg").cast("double").alias("q")
    )
    return agg.select(
        *by, F.when((F.col("p") > 0) & (F.col("q") > 0), F.col("w") / (F.col("p") * F.col("q"))).alias("auc")
    )


def best_thresholds(df: DataFrame, by: list[str], score: str = "score", label: str = "label") -> DataFrame:
    """by, threshold, f1, precision, recall, f1_default: the score from which on predicting 1 gives the best F1.

    Equal F1 values go to the highest score. f1_default is the F1 of predicting 1 above 0.5. Groups
    without a positive row are left out. As for the exact AUC, no group's scores are ranked in one
    task: rows are counted per score, and counts above a score are those of higher buckets plus a
    running sum inside its own.
    """
    s, lab = F.col(score), F.col(label)
    per_score = df.groupBy(*by, score).agg(F.count_if(lab == 1.0).alias("pos"), F.count("*").alias("n"))
    per_score = with_score_buckets(per_score, by, score)
    above = Window.partitionBy(*by).orderBy(F.desc("b")).rowsBetween(Window.unboundedPreceding, -1)
    buckets = per_score.groupBy(*by, "b").agg(
        F.sum("pos").alias("bp"), F.sum("n").alias("bn"),
        F.sum(F.when(s > 0.5, F.col("pos")).otherwise(0)).alias("dp"), F.sum(F.when(s > 0.5, F.col("n")).otherwise(0)).alias("dn"),
    )
    group = Window.partitionBy(*by)
    buckets = buckets.select(
        *by, "b", F.coalesce(F.sum("bp").over(above), F.lit(0)).alias("ap"), F.coalesce(F.sum("bn").over(above), F.lit(0)).alias("an"),
        F.sum("bp").over(group).alias("all_pos"), F.sum("dp").over(group).alias("dp"), F.sum("dn").over(group).alias("dn"),
    ).where("all_pos > 0")
    higher = Window.partitionBy(*by, "b").orderBy(F.desc(score)).rowsBetween(Window.unboundedPreceding, 0)
    ranked = per_score.withColumn("wp", F.sum("pos").over(higher)).withColumn("wn", F.sum("n").over(higher)).join(buckets, [*by, "b"])
    ranked = ranked.select(*by, score, "all_pos", "dp", "dn", (F.col("ap") + F.col("wp")).alias("tp"), (F.col("an") + F.col("wn")).alias("said"))
    # F1 as 36 decimal places in two whole numbers, so that close fractions of large counts compare exactly
    whole = "cast(2 * tp as decimal(19, 0)) * cast(1000000000000000000 as decimal(19, 0))"
    size = "cast(said + all_pos as decimal(19, 0))"
    rest = f"cast(({whole}) % {size} as decimal(19, 0)) * cast(1000000000000000000 as decimal(19, 0))"
    best = ranked.groupBy(*by).agg(F.max(F.struct(
        F.expr(f"({whole}) div {size}").alias("high"), F.expr(f"({rest}) div {size}").alias("low"), F.col(score).alias("threshold"),
        "tp", "said", "all_pos", "dp", "dn",
    )).alias("m")).select(*by, "m.*")
    return best.select(
        *by, "threshold",
        (2 * F.col("tp") / (F.col("said") + F.col("all_pos"))).alias("f1"),
        (F.col("tp") / F.col("said")).alias("precision"),
        (F.col("tp") / F.col("all_pos")).alias("recall"),
        (2 * F.col("dp") / (F.col("dn") + F.col("all_pos"))).alias("f1_default"),
    )


def evaluation_report(scores: DataFrame, by: list[str] = GROUP) -> DataFrame:
    """One row per group present in ``scores``: counts, accuracy, class-1 recall and FPR, AUC."""
    distinct = scores.dropDuplicates()
    groups = distinct.select(*by).distinct()
    counts = with_rates(confusion_counts(distinct.where(F.col("label").isNotNull() & F.col("prediction").isNotNull()), by))
    auc = area_under_roc(distinct.where(F.col("label").isNotNull() & F.col("score").isNotNull()), by)
    j = groups.join(counts, by, "left").join(auc, by, "left")
    zero = F.lit(0).cast("long")
    return j.select(
        *by,
        F.coalesce("n", zero).alias("n_rows"),
        F.coalesce("tp", zero).alias("tp"),
        F.coalesce("fp", zero).alias("fp"),
        F.coalesce("fn", zero).alias("fn"),
        F.coalesce("tn", zero).alias("tn"),
        "accuracy",
        F.col("recall_1").alias("recall"),
        F.col("fpr_1").alias("fpr"),
        "auc",
    )


def cell_rows(df: DataFrame, label: float = 1.0, prediction: float = 0.0) -> DataFrame:
    """Distinct rows of one confusion cell (by default the false negatives)."""
    return df.dropDuplicates().where((F.col("label") == label) & (F.col("prediction") == prediction))
