"""Daily topic counts do not depend on how entries arrive."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from disruptext.streaming.activity import current_activity, update_activity


def test_late_and_repeated_entries_count_once_on_their_own_day(spark, tmp_path):
    # Made-up entries: alert 9 is unknown, alert 2 has two topics, one entry has no time.
    one, two = datetime(2017, 5, 1, 23, 59), datetime(2017, 5, 2)
    rows = [(1, 1, one), (2, 1, two), (3, 2, two), (4, 9, one), (5, 2, one), (6, 1, None), (7, 1, one)]
    alerts = spark.createDataFrame([(1,), (2,), (2,), (3,)], "alert_id long")
    causes = spark.createDataFrame([(1, 101), (1, 101), (2, 103)], "alert_id long, category_id long")
    networks = spark.createDataFrame([(2, 48)], "alert_id long, infrastructure_id long")
    d1, d2 = date(2017, 5, 1), date(2017, 5, 2)
    expected = {(d1, "guasto", 2, 1), (d1, "maltempo", 1, 1), (d1, "idrico", 1, 1),
                (d2, "guasto", 1, 1), (d2, "maltempo", 1, 1), (d2, "idrico", 1, 1)}
    for name, batches in {"a": [rows], "b": [rows[4:], rows[:5], [], rows[2:3]]}.items():
        for number, batch in enumerate([*batches, batches[-1]]):
            frame = spark.createDataFrame(batch, "entry_id long, alert_id long, created_at timestamp_ntz")
            # the last batch runs twice, as after a stop
            update_activity(spark, frame, min(number, len(batches) - 1), alerts, causes, networks, f"{tmp_path}/{name}")
        assert {tuple(r) for r in current_activity(spark, f"{tmp_path}/{name}").collect()} == expected


def test_a_batch_over_many_days_writes_few_files(spark, tmp_path):
    # Made-up entries: one a day for sixty days.
    rows = [(i, 1, datetime(2017, 5, 1) + timedelta(days=i)) for i in range(60)]
    entries = spark.createDataFrame(rows, "entry_id long, alert_id long, created_at timestamp_ntz")
    alerts = spark.createDataFrame([(1,)], "alert_id long")
    causes = spark.createDataFrame([(1, 101)], "alert_id long, category_id long")
    networks = spark.createDataFrame([], "alert_id long, infrastructure_id long")
    update_activity(spark, entries, 0, alerts, causes, networks, str(tmp_path))
    assert current_activity(spark, str(tmp_path)).count() == 60
    assert len(list(tmp_path.rglob("*.parquet"))) < 60
