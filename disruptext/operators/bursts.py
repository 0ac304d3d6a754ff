"""Periods in which something takes an unusually large share of all events.

Each day is either normal or part of a burst, in which the odds are twice the usual ones. The states are chosen
together, so that they explain the counts at the least cost; entering a burst costs extra, which keeps single
noisy days from counting.
"""

from __future__ import annotations

from math import log

import pandas as pd
from pyspark.sql import DataFrame

# Costs closer than this are equal but for rounding.
EQUAL = 1e-9


def burst_days(hits: list[int], events: list[int]) -> list[bool]:
    """For each day whether it belongs to a burst, by the path of least cost; of equal ones that with the fewest burst days.

    With p the overall share of hits, a day costs -log of its probability under the share p, or 2p / (1 + p) in a
    burst. A change from normal to burst costs the log of the number of days. Without hits, or with nothing else,
    no day is a burst.
    """
    share = sum(hits) / sum(events) if sum(events) else 0
    if share in (0, 1):
        return [False] * len(hits)
    states = (share, 2 * share / (1 + share))
    enter = log(len(hits))
    # cost and burst days of the best paths that end normal or in a burst, and where each came from
    paths, came = [(0.0, 0), (float("inf"), 0)], []
    for r, d in zip(hits, events, strict=True):
        steps, now = [], []
        for burst, s in enumerate(states):
            choices = [(cost + (enter if burst > before else 0), days, before) for before, (cost, days) in enumerate(paths)]
            least = min(cost for cost, _, _ in choices)
            cost, days, before = min((c for c in choices if c[0] <= least + EQUAL), key=lambda c: c[1])
            steps.append(before)
            now.append((cost - r * log(s) - (d - r) * log(1 - s), days + burst))
        came.append(steps)
        paths = now
    state = int(paths[1][0] < paths[0][0] - EQUAL or (abs(paths[1][0] - paths[0][0]) <= EQUAL and paths[1][1] < paths[0][1]))
    states_back = []
    for steps in reversed(came):
        states_back.append(bool(state))
        state = steps[state]
    return states_back[::-1]


def burst_periods(days: DataFrame) -> DataFrame:
    """topic, first_day, last_day and n_entries of each unbroken run of burst days.

    days: topic, day, r (the topic's entries) and d (all entries), one row for each topic and day with entries. A
    topic has one row a day, so its whole series fits a task.
    """

    def periods(series: pd.DataFrame) -> pd.DataFrame:
        series = series.sort_values("day")
        series["burst"] = burst_days(series["r"].tolist(), series["d"].tolist())
        series["run"] = (series["burst"] != series["burst"].shift()).cumsum()
        runs = series[series["burst"]].groupby(["topic", "run"], as_index=False).agg(first_day=("day", "min"), last_day=("day", "max"), n_entries=("r", "sum"))
        return runs[["topic", "first_day", "last_day", "n_entries"]]

    return days.groupBy("topic").applyInPandas(periods, "topic string, first_day date, last_day date, n_entries long")
