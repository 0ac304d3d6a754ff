"""When each disruption starts, falls silent and flares up again, followed from a stream of updates.

An alert's updates form periods: a gap longer than a given silence ends one. Periods are kept instead of
updates. A batch turns its new updates into short periods and joins those with the stored ones of the same
alerts, so a late update may lengthen a period or close the gap between two. Every write belongs to its batch and
replaces only that batch's files, so a batch that runs again after a stop changes nothing.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

DISRUPTION_STREAM_SCHEMA = "entry_id long, alert_id long, created_at timestamp_ntz"
SILENCE = "interval 12 hours"
# Known entry ids are stored in ranges of so many, and a batch reads only the ranges it touches.
ENTRY_RANGE = 1 << 20


def joined_periods(periods: DataFrame, keys: list[str], silence: str = SILENCE) -> DataFrame:
    """The periods of each group after joining all that lie no more than ``silence`` apart.

    periods: keys, started_at, last_update_at and n_updates.
    """
    order = Window.partitionBy(*keys).orderBy("started_at", "last_update_at")
    before = F.max("last_update_at").over(order.rowsBetween(Window.unboundedPreceding, -1))
    starts = F.coalesce(F.col("started_at") > before + F.expr(silence), F.lit(True)).cast("int")
    numbered = periods.withColumn("starts", starts).withColumn("period", F.sum("starts").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy(*keys, "period").agg(
        F.min("started_at").alias("started_at"), F.max("last_update_at").alias("last_update_at"), F.sum("n_updates").alias("n_updates")
    ).drop("period")


def periods_of(updates: DataFrame, silence: str = SILENCE) -> DataFrame:
    """alert_id, started_at, last_update_at and n_updates of each period of some updates (alert_id, created_at).

    Days are joined first, so that an alert with very many updates is spread over tasks.
    """
    moments = updates.groupBy("alert_id", F.to_date("created_at").alias("day"), F.col("created_at").alias("started_at")).agg(F.count("*").alias("n_updates"))
    daily = joined_periods(moments.withColumn("last_update_at", F.col("started_at")), ["alert_id", "day"], silence)
    return joined_periods(daily.drop("day"), ["alert_id"], silence)


def _read_before(spark: SparkSession, path: str, batch_id: int) -> DataFrame | None:
    """What earlier batches have written, or None if nothing."""
    try:
        return spark.read.parquet(path).where(F.col("batch_id") < batch_id)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def _latest(periods: DataFrame) -> DataFrame:
    """The stored periods of each alert as its last batch left them."""
    last = periods.groupBy("alert_id").agg(F.max("batch_id").alias("batch_id"))
    return periods.join(last, ["alert_id", "batch_id"], "left_semi").drop("batch_id")


def update_periods(spark: SparkSession, batch: DataFrame, batch_id: int, state: str, silence: str = SILENCE) -> None:
    """Apply one micro-batch of entries to the periods under ``state``.

    An entry counts once, however often it arrives; one without a time counts in no period.
    """
    entries = batch.select("entry_id", "alert_id", "created_at", F.floor(F.col("entry_id") / ENTRY_RANGE).alias("range")).where("created_at is not null").dropDuplicates(["entry_id"])
    ranges = [r["range"] for r in entries.select("range").distinct().collect()]
    if not ranges:
        return
    seen = _read_before(spark, f"{state}/entries", batch_id)
    if seen is not None:
        entries = entries.join(seen.where(F.col("range").isin(ranges)).select("entry_id"), "entry_id", "left_anti")
    folder = f"{state}/entries/batch_id={batch_id}"
    entries.write.mode("overwrite").partitionBy("range").parquet(folder)
    new = periods_of(spark.read.parquet(folder), silence)
    stored = _read_before(spark, f"{state}/periods", batch_id)
    if stored is not None:
        new = joined_periods(new.unionByName(_latest(stored).join(new.select("alert_id").distinct(), "alert_id", "left_semi")), ["alert_id"], silence)
    new.write.mode("overwrite").parquet(f"{state}/periods/batch_id={batch_id}")


def start_disruption_stream(entries: DataFrame, state: str, checkpoint: str, available_now: bool = True, silence: str = SILENCE) -> StreamingQuery:
    """Start following a streaming DataFrame of entries (entry_id, alert_id, created_at), with its results under ``state``."""
    spark = entries.sparkSession
    w = entries.writeStream.foreachBatch(lambda batch, batch_id: update_periods(spark, batch, batch_id, state, silence)).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="30 seconds")
    return w.start()


def current_disruptions(spark: SparkSession, state: str, alerts: DataFrame, silence: str = SILENCE) -> DataFrame:
    """alert_id, started_at, last_update_at, n_updates and is_open of every period of a known alert.

    A period is open if its last update is no older than ``silence``, seen from the latest update of all.
    """
    periods = _latest(spark.read.parquet(f"{state}/periods")).join(alerts.select("alert_id").distinct(), "alert_id", "left_semi")
    latest = periods.agg(F.max("last_update_at").alias("latest"))
    is_open = F.col("last_update_at") >= F.col("latest") - F.expr(silence)
    # one row with the latest time, so this is no product of tables
    return periods.crossJoin(F.broadcast(latest)).select("alert_id", "started_at", "last_update_at", "n_updates", is_open.alias("is_open"))
