"""Per-topic text classifiers on hashed term counts, with Spark ML.

Each topic is an independent yes/no label of the same documents, so the text is featurised once
(tokeniser and HashingTF), written as a table and read back cached; then one distributed fit per
topic runs on it, several topics at a time from driver threads. The saved model of a topic is
the whole chain, tokeniser and hasher included, so scoring needs only the raw text.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.classification import (
    LinearSVC,
    LogisticRegression,
    MultilayerPerceptronClassifier,
)
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import HashingTF, RegexTokenizer, VectorAssembler, VectorSizeHint
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from disruptext.operators import metrics as M
from disruptext.operators.perceptrons import fit_perceptrons


@dataclass(frozen=True)
class Preset:
    """A classifier setting: hash width, estimator factory, training share of the split, shortest document."""

    name: str
    num_features: int
    make: Callable[[str, str], object]
    train_percent: int
    min_tokens: int = 1


def logistic(reg_param: float = 0.0028, max_iter: int = 10000, tol: float = 1e-3, threshold: float = 0.5):
    """Binary L2 logistic regression with intercept and standardised features."""

    def make(features: str, label: str):
        return LogisticRegression(
            featuresCol=features, labelCol=label, regParam=reg_param, elasticNetParam=0.0, maxIter=max_iter,
            tol=tol, threshold=threshold, fitIntercept=True, standardization=True,
        )

    return make


def perceptron(layers: list[int], block_size: int = 128, seed: int = 1234, max_iter: int = 5000):
    """Feed-forward network: sigmoid hidden layers, softmax output."""

    def make(features: str, label: str):
        return MultilayerPerceptronClassifier(
            featuresCol=features, labelCol=label, layers=layers, blockSize=block_size, seed=seed, maxIter=max_iter
        )

    return make


def linear_svm(reg_param: float = 0.01, max_iter: int = 100):
    """Hinge-loss linear SVM without intercept or standardisation; raw margins score AUC."""

    def make(features: str, label: str):
        return LinearSVC(
            featuresCol=features, labelCol=label, regParam=reg_param, maxIter=max_iter, fitIntercept=False,
            standardization=False,
        )

    return make


# The final settings of the two production models.
LOGISTIC_FINAL = Preset("logistic", 600, logistic(), 75)
PERCEPTRON_FINAL = Preset("perceptron", 246, perceptron([246, 500, 200, 70, 35, 10, 2]), 80)
SVM_DEFAULT = Preset("svm", 600, linear_svm(), 75)

# The settings that led to the final logistic one.
LOGISTIC_PRESETS = [
    Preset("first_trial", 5000, logistic(reg_param=0.01, max_iter=20, tol=1e-6), 75),
    Preset("second_trial", 5000, logistic(reg_param=0.1, max_iter=20, tol=1e-6), 75),
    Preset("long_documents", 498, logistic(), 75, min_tokens=31),
    Preset("final", 600, logistic(), 75),
]


def feature_stages(num_features: int, text: str = "text", features: str = "features"):
    """Tokeniser (split at whitespace runs, case kept) and raw term counts in hashed buckets."""
    tok = RegexTokenizer(inputCol=text, outputCol="_words", pattern="\\s+", gaps=True, toLowercase=False)
    tf = HashingTF(inputCol="_words", outputCol=features, numFeatures=num_features)
    return [tok, tf]


def featurize(df: DataFrame, num_features: int, text: str = "text", features: str = "features") -> DataFrame:
    """``df`` with a sparse vector of hashed term counts; null text counts as empty."""
    src = df.withColumn(text, F.coalesce(F.col(text), F.lit("")))
    for st in feature_stages(num_features, text, features):
        src = st.transform(src)
    return src.drop("_words")


def _filled_buckets(column: str, k: int):
    """The buckets of a vector with their counts, marked with the number k."""
    counts = F.transform(vector_to_array(column), lambda n, i: F.struct(F.lit(k).alias("k"), i.alias("bucket"), n.alias("n")))
    return F.filter(counts, lambda c: c["n"] > 0)


def _dense(cells, width: int):
    """An array of ``width`` numbers from sorted cells (bucket, n), with zeros in between."""
    before = lambda i: F.coalesce(F.get(cells, i - 1)["bucket"], F.lit(-1))
    filled = F.transform(cells, lambda c, i: F.concat(F.array_repeat(F.lit(0.0), c["bucket"] - before(i) - 1), F.array(c["n"])))
    return F.concat(F.flatten(filled), F.array_repeat(F.lit(0.0), width - 1 - F.element_at(cells, -1)["bucket"]))


def document_features(chunks: DataFrame, widths: dict[str, int], key: str = "alert_id") -> DataFrame:
    """key, n_tokens and one sparse vector of hashed term counts per entry of ``widths`` (column to width).

    A document comes as rows (key, text), each a piece of it. Pieces are hashed where they lie and only
    the buckets they fill are summed, so what is shuffled grows with the text, and the text of a document
    of any size is never put together. Documents without a token are left out.
    """
    hashed, filled = chunks, []
    for k, (column, width) in enumerate(widths.items()):
        hashed = featurize(hashed, width, features=column)
        filled.append(_filled_buckets(column, k))
    cells = hashed.select(key, F.inline(F.concat(*filled))).groupBy(key, "k", "bucket").agg(F.sum("n").alias("n"))
    of_width = lambda k: F.array_sort(F.collect_list(F.when(F.col("k") == k, F.struct("bucket", "n"))))
    tokens = F.sum(F.when(F.col("k") == 0, F.col("n"))).cast("long")
    out = cells.groupBy(key).agg(tokens.alias("n_tokens"), *[of_width(k).alias(f"_{column}") for k, column in enumerate(widths)])
    for column, width in widths.items():
        out = out.withColumn(f"_{column}", array_to_vector(_dense(F.col(f"_{column}"), width)))
        # told the size, the assembler needs no look at the data; it keeps whichever form of a vector is smaller
        out = VectorSizeHint(inputCol=f"_{column}", size=width, handleInvalid="optimistic").transform(out)
        out = VectorAssembler(inputCols=[f"_{column}"], outputCol=column).transform(out).drop(f"_{column}")
    return out


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet in the shared folder and read it back cached.

    This cuts the lineage before iterative fitting: a lost executor re-reads the files instead
    of recomputing the corpus.
    """
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path).cache()


def fit_topics(train: DataFrame, topics: list[str], make: Callable[[str, str], object], features: str = "features",
               parallelism: int = 8) -> dict[str, object]:
    """One fitted model per topic; each topic column holds a 0/1 label. Fits run concurrently.

    The perceptrons of all topics share each pass over the rows.
    """
    estimators = {topic: make(features, topic) for topic in topics}
    if all(isinstance(e, MultilayerPerceptronClassifier) for e in estimators.values()):
        return fit_perceptrons(train, estimators)

    def fit(topic: str):
        data = train.where(F.col(topic).isNotNull())
        return topic, estimators[topic].fit(data)

    with ThreadPoolExecutor(max_workers=max(1, min(parallelism, len(topics)))) as pool:
        return dict(pool.map(fit, topics))


def save_model(model: PipelineModel, root: str, topic: str, algo: str) -> str:
    """Store a topic's model under ``root/algo/topic``, replacing an earlier one; returns the path."""
    path = f"{root.rstrip('/')}/{algo}/{topic}"
    model.write().overwrite().save(path)
    return path


def load_model(root: str, topic: str, algo: str) -> PipelineModel:
    """The model stored by :func:`save_model`."""
    return PipelineModel.load(f"{root.rstrip('/')}/{algo}/{topic}")


def whole_chain(model, num_features: int, text: str = "text") -> PipelineModel:
    """The fitted classifier behind its feature stages, as one model that scores raw text."""
    return PipelineModel(stages=[*feature_stages(num_features, text, model.getFeaturesCol()), model])


def scored(model, df: DataFrame, topic: str, id_col: str = "id") -> DataFrame:
    """id, topic, label, prediction, score (class-1 probability, or the raw margin of an SVM)."""
    out = model.transform(df)
    if "probability" in out.columns:
        score = vector_to_array(F.col("probability"))[1]
    else:
        score = vector_to_array(F.col("rawPrediction"))[1]
    return out.select(
        id_col, F.lit(topic).alias("topic"), F.col(topic).alias("label"), F.col("prediction"), score.alias("score")
    )


def evaluate_topics(predictions: DataFrame, train_counts: DataFrame | None = None) -> DataFrame:
    """topic, n_test, tp, fp, fn, tn, accuracy, auc (and n_train when counts are given)."""
    counts = M.with_rates(M.confusion_counts(predictions, ["topic"]))
    auc = M.area_under_roc(predictions.where(F.col("score").isNotNull()), ["topic"])
    out = counts.join(auc, "topic", "left").select(
        "topic", F.col("n").alias("n_test"), "tp", "fp", "fn", "tn", "accuracy", "auc"
    )
    if train_counts is not None:
        out = out.join(train_counts, "topic", "left")
    return out


def naive_bayes(train_counts: DataFrame, test_counts: DataFrame, labels: DataFrame, topics: list[str],
                num_features: int, smoothing: float = 1.0) -> DataFrame:
    """Multinomial naive Bayes from aggregates: id, topic, label, prediction for the test rows.

    ``train_counts`` and ``test_counts`` hold (id, bucket, n) rows; ``labels`` holds id and a
    0/1 column per topic. Priors are class shares of the training rows; the probability of
    bucket j in class c is (count of j in c + smoothing) / (all counts of c + smoothing * width).
    The model (two rows per bucket and topic) is broadcast to score; a tie predicts 0.
    """
    long_labels = labels.select("id", F.explode(F.array(*[
        F.struct(F.lit(t).alias("topic"), F.col(t).cast("double").alias("label")) for t in topics
    ])).alias("l")).select("id", "l.topic", "l.label").where(F.col("label").isNotNull())
    train_ids = train_counts.select("id").distinct()
    tl = long_labels.join(train_ids, "id", "left_semi")
    prior = tl.groupBy("topic").agg(
        F.count_if(F.col("label") == 1.0).alias("n1"), F.count(F.lit(1)).alias("n")
    ).select(
        "topic",
        F.when(F.col("n1") > 0, F.log(F.col("n1") / F.col("n"))).otherwise(F.lit(float("-inf"))).alias("lp1"),
        F.when(F.col("n") - F.col("n1") > 0, F.log((F.col("n") - F.col("n1")) / F.col("n"))).otherwise(
            F.lit(float("-inf"))).alias("lp0"),
    )
    cell = train_counts.join(tl, "id").groupBy("topic", "bucket").agg(
        F.sum(F.when(F.col("label") == 1.0, F.col("n")).otherwise(0)).alias("c1"),
        F.sum(F.when(F.col("label") == 0.0, F.col("n")).otherwise(0)).alias("c0"),
    )
    totals = cell.groupBy("topic").agg(F.sum("c1").alias("t1"), F.sum("c0").alias("t0"))
    width = float(num_features)
    # Buckets never seen in a class still get the smoothed probability.
    theta = cell.join(totals, "topic").select(
        "topic", "bucket",
        F.log((F.col("c1") + smoothing) / (F.col("t1") + smoothing * width)).alias("lt1"),
        F.log((F.col("c0") + smoothing) / (F.col("t0") + smoothing * width)).alias("lt0"),
    )
    unseen = totals.select(
        "topic",
        F.log(F.lit(smoothing) / (F.col("t1") + smoothing * width)).alias("u1"),
        F.log(F.lit(smoothing) / (F.col("t0") + smoothing * width)).alias("u0"),
    )
    test_labels = long_labels.join(test_counts.select("id").distinct(), "id", "left_semi")
    tc = test_counts.join(test_labels.select("id", "topic"), "id")
    j = tc.join(F.broadcast(theta), ["topic", "bucket"], "left").join(F.broadcast(unseen), "topic")
    sums = j.groupBy("id", "topic").agg(
        F.sum(F.col("n") * F.coalesce("lt1", "u1")).alias("s1"),
        F.sum(F.col("n") * F.coalesce("lt0", "u0")).alias("s0"),
    )
    res = test_labels.join(sums, ["id", "topic"], "left").join(F.broadcast(prior), "topic")
    s1 = F.col("lp1") + F.coalesce("s1", F.lit(0.0))
    s0 = F.col("lp0") + F.coalesce("s0", F.lit(0.0))
    return res.select("id", "topic", "label", F.when(s1 > s0, F.lit(1.0)).otherwise(F.lit(0.0)).alias("prediction"))


def kmeans_clusters(points: DataFrame, k: int = 2, seed: int = 1, features: str = "features", max_iter: int = 10_000):
    """Fit k-means (squared Euclidean) and return (model, points with an int cluster column).

    ``max_iter`` only guards against endless runs; the fit ends when the centres stand still.
    """
    model = KMeans(k=k, seed=seed, featuresCol=features, predictionCol="cluster", maxIter=max_iter, tol=0.0).fit(points)
    return model, model.transform(points).withColumn("cluster", F.col("cluster").cast("int"))


def cluster_sse(assigned: DataFrame, key: str, cells: DataFrame) -> DataFrame:
    """cluster, n, sse, total_sse for a given assignment, from sparse counts (key, bucket, n).

    With S_j the sum of bucket j over a cluster's n points, the squared distances to the centre
    add up to sum(||x||^2) - sum_j S_j^2 / n, so only per-(cluster, bucket) sums are needed.
    """
    with_c = cells.join(assigned.select(key, "cluster"), key)
    n, s = F.col("n").cast("double"), F.col("s").cast("double")
    sq = with_c.groupBy("cluster").agg(F.sum(n * n).alias("sq"))
    sj = with_c.groupBy("cluster", "bucket").agg(F.sum("n").alias("s"))
    sizes = assigned.groupBy("cluster").agg(F.count(F.lit(1)).alias("n"))
    cent = sj.join(sizes, "cluster").groupBy("cluster").agg(F.sum(s * s / n).alias("c"))
    per = sizes.join(sq, "cluster", "left").join(cent, "cluster", "left").select(
        "cluster", "n", (F.coalesce("sq", F.lit(0.0)) - F.coalesce("c", F.lit(0.0))).cast("double").alias("sse")
    )
    # k rows, so the total is a window over the cluster rows themselves.
    return per.withColumn("total_sse", F.sum("sse").over(Window.partitionBy()))
