"""The classification history: applying edits, exporting, listing and looking up records.

The history is an append-only table of classified items. Corrections never rewrite it in place:
they produce a new snapshot, so the previous one stays readable and a rerun after a stop writes
the same snapshot again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from disruptext.functions.text import snippet
from disruptext.topics import HISTORY_COLUMNS, HISTORY_FLAGS

UPDATE_METHODS = ["PATCH", "PUT"]
DELETE_METHOD = "DELETE"
EDITABLE = ["notizia", *HISTORY_FLAGS]

# Timestamps in exported JSON: UTC, milliseconds, a literal Z.
JSON_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'"


def latest_edits(edits: DataFrame, editable: list[str] = EDITABLE) -> DataFrame:
    """One row per edited record: id, _deleted, _edited_at and the last non-null value of each column as _new_<column>.

    Edits of a record count in order of (edited_at, edit_id); copies of an edit change nothing.
    """
    order = F.struct("edited_at", "edit_id")
    is_update = F.col("method").isin(UPDATE_METHODS)
    return edits.groupBy(F.col("classification_id").alias("id")).agg(
        F.coalesce(F.bool_or(F.col("method") == DELETE_METHOD), F.lit(False)).alias("_deleted"),
        F.max(F.when(is_update, F.col("edited_at"))).alias("_edited_at"),
        *[F.max_by(F.col(c), F.when(is_update & F.col(c).isNotNull(), order)).alias(f"_new_{c}") for c in editable],
    )


def apply_edits(history: DataFrame, edits: DataFrame, editable: list[str] = EDITABLE) -> DataFrame:
    """The history after a batch of edit requests, without scoring anything again.

    An update replaces each non-null value and sets updated_at to its edited_at; a delete removes
    the record, and later edits of it are ignored. The edits are aggregated per record (partially,
    map-side) before one join with the history, so a record with a great many edits is no special case.
    """
    per_record = latest_edits(edits, editable)
    j = history.join(per_record, "id", "left")
    out = j.where(~F.coalesce(F.col("_deleted"), F.lit(False)))
    cols = []
    for c in history.columns:
        if c in editable:
            cols.append(F.coalesce(F.col(f"_new_{c}"), F.col(c)).alias(c))
        elif c == "updated_at":
            cols.append(F.coalesce(F.col("_edited_at"), F.col(c)).alias(c))
        else:
            cols.append(F.col(c))
    return out.select(*cols)


def flags_by_month(history: DataFrame, edits: DataFrame, flags: list[str] = HISTORY_FLAGS) -> DataFrame:
    """id, month_end and the flags of every record as they stood at each month's end.

    A record has a row for each month from its creation to the last month in which anything was created or
    edited, or until it was deleted. ``history`` holds the records as first classified. Edits count in order of
    (edited_at, edit_id), those dated before their record from its first month on. Edits are first reduced to
    one change for each record and month, so a record with a great many edits is no special case. Records
    without a creation time belong to no month.
    """
    month = F.trunc(F.col("edited_at").cast("date"), "month")
    changes = edits.withColumn("_month", month).groupBy(F.col("classification_id").alias("id"), "_month")
    order, is_update = F.struct("edited_at", "edit_id"), F.col("method").isin(UPDATE_METHODS)
    monthly = changes.agg(
        F.coalesce(F.bool_or(F.col("method") == DELETE_METHOD), F.lit(False)).alias("_deleted"),
        *[F.max_by(F.col(c), F.when(is_update & F.col(c).isNotNull(), order)).alias(c) for c in flags],
    )
    per_record = monthly.groupBy("id").agg(
        F.array_sort(F.collect_list(F.struct("_month", *flags))).alias("_changes"),
        F.min(F.when(F.col("_deleted"), F.col("_month"))).alias("_gone"),
    )
    # one value: the last month of all
    ends = history.select(F.max("created_at").alias("t")).union(edits.select(F.max("edited_at")))
    last = ends.select(F.trunc(F.max("t").cast("date"), "month")).first()[0]
    first = F.trunc(F.col("created_at").cast("date"), "month")
    months = F.explode(F.sequence(first, F.lit(last).cast("date"), F.expr("interval 1 month")))
    rows = history.join(per_record, "id", "left").where("created_at is not null").withColumn("_at", months)

    def standing(flag: str):
        known = F.filter("_changes", lambda x: (x["_month"] <= F.col("_at")) & x[flag].isNotNull())
        return F.coalesce(F.try_element_at(known, F.lit(-1))[flag], F.col(flag)).alias(flag)

    alive = F.col("_gone").isNull() | (F.col("_at") < F.col("_gone"))
    return rows.where(alive).select("id", F.last_day("_at").alias("month_end"), *[standing(c) for c in flags])


def delete_results(history: DataFrame, ids: DataFrame, key: str = "id") -> DataFrame:
    """The history without the records whose id is listed."""
    listed = ids.select(F.col(key).alias("id")).where(F.col("id").isNotNull()).distinct()
    return history.join(listed, "id", "left_anti")


def utc_text(df: DataFrame, col: str, fmt: str = JSON_TIME_FORMAT):
    """A timestamp column as UTC text, whether it has no zone or is a session-zone timestamp."""
    c = F.col(col)
    if dict(df.dtypes).get(col) == "timestamp":
        tz = df.sparkSession.conf.get("spark.sql.session.timeZone")
        c = F.to_utc_timestamp(c, tz)
    return F.date_format(c, fmt)


def to_json_records(history: DataFrame, columns: list[str] = HISTORY_COLUMNS) -> DataFrame:
    """id, json: each record as one JSON object, nulls written as null, timestamps in UTC."""
    fields = []
    for c in columns:
        if c in ("created_at", "updated_at"):
            fields.append(utc_text(history, c).alias(c))
        else:
            fields.append(F.col(c))
    return history.select("id", F.to_json(F.struct(*fields), {"ignoreNullFields": "false"}).alias("json"))


def latest(history: DataFrame, n: int = 50, text: str = "notizia") -> DataFrame:
    """The n records with the highest id, newest first, with a 150-character preview.

    The sort and limit become a top-k per partition; the numbering window then sees n rows.
    """
    top = history.select("id", text, "created_at").orderBy(F.desc("id")).limit(n)
    w = Window.orderBy(F.desc("id"))
    return top.select(
        F.row_number().over(w).cast("int").alias("position"), "id", snippet(text, 150).alias("snippet"), "created_at"
    )


def find_result(history: DataFrame, record_id: int) -> DataFrame:
    """The record with this id (zero or one row); the filter reaches the Parquet scan."""
    return history.where(F.col("id") == F.lit(record_id))


def page(df: DataFrame, key: str, offset: int, limit: int) -> DataFrame:
    """Rows offset+1 .. offset+limit in ``key`` order, with their position in the whole order."""
    sl = df.orderBy(key).offset(offset).limit(limit)
    w = Window.orderBy(key)
    return sl.select((F.row_number().over(w) + F.lit(offset)).cast("long").alias("position"), *df.columns)


def preview(df: DataFrame, key: str, n: int = 20) -> DataFrame:
    """The first n rows in ``key`` order, numbered from 1."""
    top = df.orderBy(key).limit(n)
    w = Window.orderBy(key)
    return top.select(F.row_number().over(w).cast("int").alias("position"), *df.columns)

