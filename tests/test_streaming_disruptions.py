"""Periods of updates do not depend on how entries arrive."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

from disruptext.streaming.disruptions import current_disruptions, update_periods


def by_sorting(rows, known):
    """The periods of all updates at once."""
    updates = sorted({(alert, at, entry) for entry, alert, at in rows if at is not None and alert in known})
    latest, periods = max(at for _, at, _ in updates), []
    for alert, at, _ in updates:
        if periods and periods[-1][0] == alert and at - periods[-1][2] <= timedelta(hours=12):
            periods[-1][2:] = [at, periods[-1][3] + 1]
        else:
            periods.append([alert, at, at, 1])
    return {(*p, latest - p[2] <= timedelta(hours=12)) for p in periods}


def test_late_and_repeated_entries_join_periods(spark, tmp_path):
    """Made-up entries: gaps of exactly 12 hours and a little more, an unknown alert, one entry without a time."""
    rng = random.Random(2)
    start = datetime(2017, 5, 1)
    rows = [(k, rng.choice([1, 1, 1, 2, 3, 9]), start + timedelta(hours=rng.randrange(900))) for k in range(150)]
    rows += [(200, 4, start), (201, 4, start + timedelta(hours=12)), (202, 4, start + timedelta(hours=24, seconds=1)), (203, 4, None)]
    alerts = spark.createDataFrame([(1,), (2,), (2,), (3,), (4,)], "alert_id long")
    expected = by_sorting(rows, {1, 2, 3, 4})
    shuffled = rng.sample(rows, len(rows))
    for name, batches in {"once": [rows], "late": [shuffled[:40], [], shuffled[30:100], shuffled[90:]]}.items():
        for number, batch in enumerate([*batches, batches[-1]]):
            frame = spark.createDataFrame(batch, "entry_id long, alert_id long, created_at timestamp_ntz")
            # the last batch runs twice, as after a stop
            update_periods(spark, frame, min(number, len(batches) - 1), f"{tmp_path}/{name}")
        assert {tuple(r) for r in current_disruptions(spark, f"{tmp_path}/{name}", alerts).collect()} == expected
