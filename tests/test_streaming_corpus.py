"""The incremental corpus stream against the batch corpus, on hand-made rows with a restart."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from disruptext.operators import corpus as C
from disruptext.operators.lookup import first_line_wins, sized_for_join
from disruptext.streaming import corpus as SK


def test_stream_equals_batch_after_restart(spark, tmp_path):
    # Made-up alerts, entries, links and dictionary. Alert 4 has no entries, alert 9 is absent
    # from the alerts, alert 3's words are all outside the dictionary, entry 5 is copied, and
    # entry 4000 of alert 1 arrives in the second batch with an earlier timestamp.
    alerts = spark.createDataFrame(
        [(1, "Tubo rotto"), (2, None), (3, "niente"), (4, "acqua"), (1, "Tubo rotto")], "alert_id long, title string")
    entries = [
        (1, 1, "acqua in strada", "2018-01-02 10:00:00"),
        (2, 2, "guasto alla rete", "2018-01-02 11:00:00"),
        (3, 3, "nulla da dire", "2018-01-02 12:00:00"),
        (5, 2, "rete di nuovo", "2018-01-03 09:00:00"),
        (5, 2, "rete di nuovo", "2018-01-03 09:00:00"),
        (6, 9, "acqua", "2018-01-03 10:00:00"),
        (4000, 1, "tubo ancora", "2017-12-30 08:00:00"),
        (4001, 2, "", "2018-01-04 08:00:00"),
    ]
    schema = "entry_id long, alert_id long, entry string, created_at string"
    edf = spark.createDataFrame(entries, schema).withColumn("created_at", F.to_timestamp_ntz("created_at"))
    cats = spark.createDataFrame([(1, 101), (2, 102), (2, 102)], "alert_id long, category_id long")
    infs = spark.createDataFrame([(1, 48)], "alert_id long, infrastructure_id long")
    pairs = spark.createDataFrame(
        [(1, "tubo", "tubo"), (2, "acqua", "acqua"), (3, "strada", "strada"), (4, "rete", "rete"), (5, "guasto", "guasto")],
        "ord long, form string, lemma string")
    dictionary = sized_for_join(first_line_wins(pairs, "form", "lemma"))

    src, state, ckpt = (str(tmp_path / n) for n in ("src", "state", "ckpt"))
    for part, cond in ((0, F.col("entry_id") < 10), (1, F.col("entry_id") >= 10)):
        edf.where(cond).coalesce(1).write.parquet(os.path.join(src, f"part={part}"))
        stream = spark.readStream.schema(SK.ENTRY_STREAM_SCHEMA + ", part int").parquet(src).drop("part")
        SK.start_corpus_stream(stream, alerts, cats, infs, dictionary, state, ckpt).awaitTermination()
    got = sorted(tuple(r) for r in SK.current_corpus(spark, state).collect())

    batch = C.dictionary_corpus(alerts, edf, cats, infs, dictionary)
    with_entries = batch.join(edf.select(F.col("alert_id").alias("id")).distinct(), "id", "left_semi")
    expect = sorted(tuple(r) for r in with_entries.select("id", "topic", "text", "label").collect())
    assert got == expect
    texts = {r[0]: r[2] for r in got}
    assert texts == {1: "tubo acqua strada tubo", 2: "guasto rete rete"}
