"""Jobs that build on what an earlier job saved, and bounds that hold for any table folder."""

from __future__ import annotations

from pyspark.sql import functions as F

from disruptext.plans import lexicon_jobs, model_jobs
from disruptext.sources.csv import merge_shards, read_topic_corpora, write_topic_corpora


def test_merged_corpus_keeps_every_row_of_its_shards(spark, tmp_path):
    # Made-up rows; the first one stands in both shards.
    rows = [(1, "a, \"b\"\nc", True, "x"), (2, "d", False, "x"), (1, "a", False, "y")]
    frame = spark.createDataFrame(rows, "id long, text string, label boolean, topic string")
    write_topic_corpora(frame, f"{tmp_path}/shards/shard=0")
    write_topic_corpora(frame.where("id = 1"), f"{tmp_path}/shards/shard=1")
    merge_shards(spark, f"{tmp_path}/shards", f"{tmp_path}/merged")
    kept = read_topic_corpora(spark, f"{tmp_path}/merged").select("id", "text", "label", "topic").collect()
    assert sorted(map(tuple, kept)) == sorted(rows + [r for r in rows if r[0] == 1])


def test_cluster_summary_describes_the_saved_assignment(spark, sf0001):
    sizes = {r["cluster"]: r["count"] for r in model_jobs.cluster_kmeans(spark, sf0001).groupBy("cluster").count().collect()}
    summary = model_jobs.cluster_summary(spark, sf0001).collect()
    assert {r["cluster"]: r["n"] for r in summary} == sizes
    assert abs(sum(r["sse"] for r in summary) - summary[0]["total_sse"]) < 1e-6


def test_approximate_counts_stay_within_their_bound(spark, sf001):
    exact = {r["term"]: r["n"] for r in lexicon_jobs.term_frequencies(spark, sf001).where(F.col("term").isNotNull()).collect()}
    found = {r["term"]: r["n_est"] for r in lexicon_jobs.approx_term_frequencies(spark, sf001).collect()}
    total = sum(exact.values())
    assert all(term in found for term, n in exact.items() if n >= total / 1000)
    assert all(exact[term] >= total / 2000 and abs(n - exact[term]) <= total / 2000 for term, n in found.items())


def test_topic_corpora_take_less_room_than_their_texts(spark, tmp_path):
    """Every topic repeats the text of a document."""
    frame = spark.range(200).selectExpr("id", "'guasto' as topic", "repeat('acqua strada ', 500) as text", "true as label")
    write_topic_corpora(frame, f"{tmp_path}/corpora")
    assert sum(f.stat().st_size for f in tmp_path.rglob("part-*")) < 200 * 6500 / 5
    back = read_topic_corpora(spark, f"{tmp_path}/corpora")
    assert back.exceptAll(frame.select(back.columns)).count() == 0 and back.count() == 200
