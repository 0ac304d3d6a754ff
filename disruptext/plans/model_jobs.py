"""Training and evaluation jobs: one independent binary classifier per topic.

Every job featurises its corpus once, writes the features to the run's folder and reads them
back cached, so the iterative fits re-read files rather than recompute the corpus. Models are
saved per topic as whole chains (tokeniser, hasher, classifier) under the run's folder.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from disruptext.operators import corpus as C
from disruptext.operators import metrics as M
from disruptext.operators import models as MD
from disruptext.operators.cross_validation import cross_validated_auc
from disruptext.operators.documents import topic_flags
from disruptext.operators.split import fold_column, hash_bucket
from disruptext.session import data_tag, run_dir
from disruptext.sources.csv import write_predictions, write_single_csv
from disruptext.sources.tables import Tables
from disruptext.topics import CAUSE_TOPICS, TOPICS

TRAIN_RESULT = ["topic", "n_train", "n_test", "tp", "fp", "fn", "tn", "accuracy", "auc"]


def _labelled_features(t: Tables, chunks: DataFrame, widths: dict[str, int]) -> DataFrame:
    """id, n_tokens, the feature columns of ``widths`` and a 0/1 label column per topic."""
    flagged = topic_flags(MD.document_features(chunks, widths), t.alert_categories, t.alert_infrastructures)
    return flagged.select(F.col("alert_id").alias("id"), "n_tokens", *widths, *[F.col(x).cast("double").alias(x) for x in TOPICS])


def dictionary_features(t: Tables, widths: dict[str, int]) -> DataFrame:
    """The labelled features of the dictionary corpus, built from bounded pieces of its documents."""
    chunks = C.dictionary_chunks(t.alerts, t.alert_entries, C.dictionary_lexicon(t.dictionary_pairs))
    return _labelled_features(t, chunks, widths)


def folder(spark: SparkSession, data_dir: str, *parts: str) -> str:
    """A folder of this run for one data folder's outputs."""
    return run_dir(spark, data_tag(data_dir), *parts)


def models_root(spark: SparkSession, data_dir: str) -> str:
    """Where the run keeps its saved models, one folder per algorithm and topic."""
    return folder(spark, data_dir, "models")


def model_path(spark: SparkSession, data_dir: str, algo: str, topic: str) -> str:
    """Where the run keeps the saved model of one topic and algorithm."""
    return f"{models_root(spark, data_dir)}/{algo}/{topic}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists on the cluster's file system."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def train_topics(spark: SparkSession, data_dir: str, corpus: DataFrame, preset: MD.Preset, topics: list[str],
                 name: str, save: bool = True) -> DataFrame:
    """Fit ``preset`` per topic on the hash split of ``corpus``; save models and test predictions.

    Returns one row per topic: n_train, n_test, the confusion cells, accuracy and AUC.
    """
    labelled = corpus.withColumn("bucket", hash_bucket("id", 1234))
    if "features" not in labelled.columns:
        labelled = MD.featurize(labelled, preset.num_features)
    feats = MD.materialize(labelled, folder(spark, data_dir, "features", name))
    train = feats.where(F.col("bucket") < preset.train_percent)
    test = feats.where(F.col("bucket") >= preset.train_percent)
    models = MD.fit_topics(train, topics, preset.make)
    if save:
        root = models_root(spark, data_dir)
        # Each save is a handful of small jobs; saving the topics side by side overlaps them.
        with ThreadPoolExecutor(max_workers=max(1, len(models))) as pool:
            list(pool.map(lambda kv: MD.save_model(MD.whole_chain(kv[1], preset.num_features), root, kv[0], name),
                          models.items()))
    preds = None
    for topic, m in models.items():
        p = MD.scored(m, test.where(F.col(topic).isNotNull()), topic)
        preds = p if preds is None else preds.unionByName(p)
    preds = MD.materialize(preds, folder(spark, data_dir, "predictions", name, "all"))
    if save:
        write_predictions(preds, folder(spark, data_dir, "predictions", name, "csv"), mode="overwrite", by="topic")
    n_train = train.select(F.explode(F.array(*[F.when(F.col(x).isNotNull(), F.lit(x)) for x in topics])).alias("topic"))
    n_train = n_train.where(F.col("topic").isNotNull()).groupBy("topic").agg(F.count(F.lit(1)).alias("n_train"))
    out = MD.evaluate_topics(preds, n_train).select(*TRAIN_RESULT)
    feats.unpersist()
    return out


def train_logistic_topics(spark: SparkSession, data_dir: str, topics: list[str] = TOPICS,
                          preset: MD.Preset = MD.LOGISTIC_FINAL) -> DataFrame:
    """One logistic regression per topic on the dictionary corpus, 600 buckets, 75/25 split."""
    corpus = dictionary_features(Tables(spark, data_dir), {"features": preset.num_features})
    return train_topics(spark, data_dir, corpus, preset, topics, "logistic")


def train_perceptron_topics(spark: SparkSession, data_dir: str, topics: list[str] = TOPICS,
                            preset: MD.Preset = MD.PERCEPTRON_FINAL) -> DataFrame:
    """One multilayer perceptron per topic on the dictionary corpus, 246 buckets, 80/20 split."""
    corpus = dictionary_features(Tables(spark, data_dir), {"features": preset.num_features})
    return train_topics(spark, data_dir, corpus, preset, topics, "perceptron")


def train_linear_svm(spark: SparkSession, data_dir: str, topics: list[str] = TOPICS,
                     preset: MD.Preset = MD.SVM_DEFAULT) -> DataFrame:
    """A linear SVM per topic, AUC on raw margins."""
    corpus = dictionary_features(Tables(spark, data_dir), {"features": preset.num_features})
    res = train_topics(spark, data_dir, corpus, preset, topics, "svm", save=False)
    return res.select("topic", "n_test", "accuracy", "auc")


# Cross-validation grid: hash width, regularisation, iteration limit, in tie-breaking order.
CV_NUM_FEATURES = [100, 1000]
CV_REG_PARAMS = [0.05, 0.2]
CV_MAX_ITERS = [5, 10, 15]


def cross_validate_logistic(spark: SparkSession, data_dir: str, topics: list[str] = TOPICS, folds: int = 10) -> DataFrame:
    """Ten-fold cross-validated AUC of a 12-point grid per topic; the best point is refit and saved.

    Both hash widths are computed once as two feature columns, and the models of all topics, folds and
    grid points are fitted in the same passes over them. Folds come from a hash of the id.
    """
    corpus = dictionary_features(Tables(spark, data_dir), {f"f{nf}": nf for nf in CV_NUM_FEATURES})
    corpus = corpus.where(hash_bucket("id", 1234) < 75)
    corpus = corpus.withColumn("fold", fold_column("id", folds))
    data = MD.materialize(corpus, folder(spark, data_dir, "features", "cv"))

    aucs = cross_validated_auc(data, topics, [f"f{nf}" for nf in CV_NUM_FEATURES], CV_REG_PARAMS, CV_MAX_ITERS,
                               MD.logistic()("f100", "label").getTol(), folds)
    rows = [(topic, int(features[1:]), reg, it, auc) for (topic, features, reg, it), auc in aucs.items()]

    def refit(topic: str) -> None:
        _, nf, reg, it, _ = min((r for r in rows if r[0] == topic), key=lambda r: (-r[4], *r[1:4]))
        best = MD.logistic(reg_param=reg, max_iter=it)(f"f{nf}", topic).fit(data)
        MD.save_model(MD.whole_chain(best, nf), models_root(spark, data_dir), topic, "cv_logistic")

    with ThreadPoolExecutor(max_workers=max(1, len(topics))) as pool:
        list(pool.map(refit, topics))
    data.unpersist()
    res = spark.createDataFrame(rows, "topic string, num_features int, reg_param double, max_iter int, mean_auc double")
    w = Window.partitionBy("topic").orderBy(F.desc("mean_auc"), "num_features", "reg_param", "max_iter")
    res = res.withColumn("best", F.row_number().over(w) == 1)
    write_single_csv(res, folder(spark, data_dir, "reports", "cross_validation"), mode="overwrite")
    return res


def train_naive_bayes(spark: SparkSession, data_dir: str, topics: list[str] = TOPICS, num_features: int = 10000) -> DataFrame:
    """Multinomial naive Bayes per topic on 10,000 hashed buckets, 80/20 split; test predictions."""
    t = Tables(spark, data_dir)
    terms = C.dictionary_term_counts(t.alerts, t.alert_entries, C.dictionary_lexicon(t.dictionary_pairs))
    counts = C.term_buckets(terms, num_features).withColumnRenamed("alert_id", "id")
    counts = MD.materialize(counts.withColumn("is_train", hash_bucket("id", 1234) < 80),
                            folder(spark, data_dir, "features", "naive_bayes"))
    ids = counts.select(F.col("id").alias("alert_id")).distinct()
    flags = topic_flags(ids, t.alert_categories, t.alert_infrastructures)
    labels = flags.select(F.col("alert_id").alias("id"), *[F.col(x).cast("double").alias(x) for x in topics])
    train = counts.where("is_train").drop("is_train")
    test = counts.where(~F.col("is_train")).drop("is_train")
    return MD.naive_bayes(train, test, labels, topics, num_features)


def cluster_kmeans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two k-means clusters of the corpus documents by their 600 hashed term counts.

    The assignment is kept in the run's folder, where cluster_summary finds it.
    """
    corpus = dictionary_features(Tables(spark, data_dir), {"features": 600}).select("id", "features")
    feats = MD.materialize(corpus, folder(spark, data_dir, "features", "kmeans"))
    _, assigned = MD.kmeans_clusters(feats, k=2, seed=1)
    kept = MD.materialize(assigned.select(F.col("id").alias("alert_id"), "cluster"), folder(spark, data_dir, "clusters"))
    feats.unpersist()
    return kept


def cluster_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size and within-cluster sum of squared errors of each cluster that cluster_kmeans found in this run."""
    t = Tables(spark, data_dir)
    saved = folder(spark, data_dir, "clusters")
    assigned = spark.read.parquet(saved) if path_exists(spark, f"{saved}/_SUCCESS") else cluster_kmeans(spark, data_dir)
    terms = C.dictionary_term_counts(t.alerts, t.alert_entries, C.dictionary_lexicon(t.dictionary_pairs))
    return MD.cluster_sse(assigned, "alert_id", C.term_buckets(terms, 600))


def corpus_variants(t: Tables, widths: dict[str, int]) -> dict[str, tuple[DataFrame, list[str]]]:
    """Every corpus recipe by name: its labelled documents with the feature columns of ``widths``, and its topics."""
    stop, causes = C.stop_lexicon(t.stop_words), list(CAUSE_TOPICS)
    reduced = dictionary_features(t, widths)

    def whole_texts(corpus: DataFrame) -> DataFrame:
        wide = C.wide_labels(corpus, causes)
        for column, width in widths.items():
            wide = MD.featurize(wide, width, features=column)
        return wide.drop("text")

    return {
        "build_dictionary_corpus": (reduced, TOPICS),
        "build_lemma_corpus": (_labelled_features(t, C.lemma_chunks(t.alerts, t.alert_entries, stop, C.lemma_lexicon(t.lemma_pairs)), widths), TOPICS),
        "build_html_corpus": (whole_texts(C.html_corpus(t.alerts, t.alert_categories, stop)), causes),
        "build_description_corpus": (whole_texts(C.description_corpus(t.alerts, t.alert_categories, stop)), causes),
        "dictionary_corpus_min_words": (reduced.where("n_tokens >= 11"), TOPICS),
    }


def compare_corpus_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """The final logistic setting trained on every corpus recipe, per variant and topic."""
    variants = corpus_variants(Tables(spark, data_dir), {"features": MD.LOGISTIC_FINAL.num_features})
    out = None
    for name, (wide, topics) in variants.items():
        res = train_topics(spark, data_dir, wide, MD.LOGISTIC_FINAL, topics, f"variant_{name}", save=False)
        res = res.select(F.lit(name).alias("variant"), "topic", "n_test", "accuracy", "auc")
        res = MD.materialize(res, folder(spark, data_dir, "reports", "variants", name))
        out = res if out is None else out.unionByName(res)
    return out


def compare_training_presets(spark: SparkSession, data_dir: str, topics: list[str] = TOPICS,
                             presets: list[MD.Preset] = MD.LOGISTIC_PRESETS) -> DataFrame:
    """Training and test AUC of successive logistic settings per topic, to show which of them overfit.

    A setting that leaves no documents to train on still has its rows, with no AUC.
    """
    widths = {f"f{p.num_features}": p.num_features for p in presets}
    corpus = dictionary_features(Tables(spark, data_dir), widths).withColumn("bucket", hash_bucket("id", 1234))
    data = MD.materialize(corpus, folder(spark, data_dir, "features", "presets"))
    preds = spark.createDataFrame([], "preset string, topic string, is_train boolean, label double, score double")
    for p in presets:
        rows = data.where(F.col("n_tokens") >= p.min_tokens).withColumnRenamed(f"f{p.num_features}", "features")
        is_train = F.col("bucket") < p.train_percent
        if rows.where(is_train).isEmpty():
            continue
        for topic, model in MD.fit_topics(rows.where(is_train), topics, p.make).items():
            scored = MD.scored(model, rows.withColumn("id", F.struct("id", is_train.alias("is_train"))), topic)
            preds = preds.union(scored.select(F.lit(p.name), "topic", "id.is_train", "label", "score"))
    preds = MD.materialize(preds, folder(spark, data_dir, "predictions", "presets"))
    counts = preds.groupBy("preset", "topic").agg(F.count_if("is_train").alias("n_train"), F.count_if(~F.col("is_train")).alias("n_test"))
    auc = M.area_under_roc(preds, ["preset", "topic", "is_train"]).groupBy("preset", "topic").agg(
        F.max(F.when(F.col("is_train"), F.col("auc"))).alias("auc_train"), F.max(F.when(~F.col("is_train"), F.col("auc"))).alias("auc_test")
    )
    every = spark.createDataFrame([(p.name, x) for p in presets for x in topics], "preset string, topic string")
    out = every.join(counts, ["preset", "topic"], "left").join(auc, ["preset", "topic"], "left")
    data.unpersist()
    return out.fillna(0, ["n_train", "n_test"]).select("preset", "topic", "n_train", "n_test", "auc_train", "auc_test")


def load_models(spark: SparkSession, data_dir: str, algo: str, topics: list[str] = TOPICS,
                saved: str | None = None) -> dict[str, PipelineModel]:
    """The whole-chain models of one algorithm saved in the folder ``saved``, such as an earlier run's ``models_root``.

    Without a folder they are this run's models, trained first if there are none.
    """
    if saved is not None:
        return {x: MD.load_model(saved, x, algo) for x in topics}
    paths = {x: model_path(spark, data_dir, algo, x) for x in topics}
    if not all(path_exists(spark, p) for p in paths.values()):
        trainer = {"logistic": train_logistic_topics, "perceptron": train_perceptron_topics}[algo]
        trainer(spark, data_dir, topics)
    return {x: MD.load_model(models_root(spark, data_dir), x, algo) for x in paths}
