"""History operators on hand-made records and edits."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from disruptext.operators import results as R

FLAGS = ["maltempo", "manutenzione", "guasto", "idrica", "stradale", "telecomunicazioni", "elettrica"]
SCHEMA = ("id long, notizia string, " + ", ".join(f"{f} boolean" for f in FLAGS) + ", "
          + ", ".join(f"{f}2 boolean" for f in FLAGS) + ", created_at timestamp_ntz, updated_at timestamp_ntz")
EDIT_SCHEMA = ("edit_id long, classification_id long, method string, notizia string, "
               + ", ".join(f"{f} boolean" for f in FLAGS) + ", edited_at timestamp_ntz")
T0 = dt.datetime(2018, 3, 1, 10, 0, 0, 123456)


def _record(i, text):
    return (i, text, *([False] * 7), *([True] * 7), T0, T0)


def _edit(eid, cid, method, text=None, maltempo=None, at=T0):
    return (eid, cid, method, text, maltempo, *([None] * 6), at)


def test_edits_apply_in_order_and_deletes_win(spark):
    # Made-up history and edit requests.
    history = spark.createDataFrame([_record(1, "a"), _record(2, "b"), _record(3, "c")], SCHEMA)
    later = T0 + dt.timedelta(days=1)
    edits = spark.createDataFrame([
        _edit(11, 1, "PATCH", "first", True, later),
        _edit(10, 1, "PUT", "second", None, later),          # same time, lower edit id: applied first
        _edit(11, 1, "PATCH", "first", True, later),         # exact copy
        _edit(12, 2, "DELETE", at=later),
        _edit(13, 2, "PATCH", "too late", True, later + dt.timedelta(hours=1)),
        _edit(14, 99, "PATCH", "absent", True, later),
    ], EDIT_SCHEMA)
    got = {r["id"]: r for r in R.apply_edits(history, edits).collect()}
    assert set(got) == {1, 3}
    assert got[1]["notizia"] == "first" and got[1]["maltempo"] is True and got[1]["updated_at"] == later
    assert got[1]["maltempo2"] is True and got[1]["created_at"] == T0
    assert got[3]["notizia"] == "c" and got[3]["updated_at"] == T0


def test_delete_results_and_listings(spark):
    history = spark.createDataFrame([_record(i, "x" * (140 + i)) for i in range(1, 31)], SCHEMA)
    ids = spark.createDataFrame([(5,), (5,), (None,), (77,)], "id long")
    assert R.delete_results(history, ids).count() == 29
    top = R.latest(history, 3).collect()
    assert [(r["position"], r["id"]) for r in top] == [(1, 30), (2, 29), (3, 28)]
    assert all(len(r["snippet"]) == 150 and r["snippet"].endswith("...") for r in top)
    page = R.page(history.select("id"), "id", 10, 5).collect()
    assert [(r["position"], r["id"]) for r in page] == [(11, 11), (12, 12), (13, 13), (14, 14), (15, 15)]
    assert [r["id"] for r in R.preview(history.select("id"), "id", 2).collect()] == [1, 2]
    assert R.find_result(history, 31).count() == 0


def test_json_times_are_utc_for_both_timestamp_types(spark):
    history = spark.createDataFrame([_record(1, 'say "hi"\n')], SCHEMA)
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Europe/Rome")
    try:
        ntz = json.loads(R.to_json_records(history).first()["json"])
        rome = history.withColumn("created_at", F.to_timestamp(F.lit("2018-03-01 11:00:00.123"), "yyyy-MM-dd HH:mm:ss.SSS"))
        ltz = json.loads(R.to_json_records(rome).first()["json"])
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert ntz["created_at"] == "2018-03-01T10:00:00.123Z" and ntz["notizia"] == 'say "hi"\n'
    assert ntz["maltempo"] is False and list(ntz)[0] == "id"
    # 11:00 in Rome's winter time is 10:00 UTC.
    assert ltz["created_at"] == "2018-03-01T10:00:00.123Z"
