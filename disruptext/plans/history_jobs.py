"""Jobs over the classification history and simple listings of alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from disruptext.operators import results as R
from disruptext.operators.documents import distinct_alerts
from disruptext.session import data_tag, run_dir
from disruptext.sources.snapshots import read_snapshot, write_json_lines, write_snapshot
from disruptext.sources.tables import Tables
from disruptext.topics import HISTORY_COLUMNS, HISTORY_FLAGS


def apply_classification_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """The history after its edit and delete requests, written as a new snapshot and read back.

    The table in ``data_dir`` stays untouched as the previous snapshot; the result is version 1
    under this run's folder, and a rerun replaces exactly that version.
    """
    t = Tables(spark, data_dir)
    edited = R.apply_edits(t.classifications, t.classification_edits)
    root = run_dir(spark, data_tag(data_dir), "classifications")
    write_snapshot(edited, root, 1)
    return read_snapshot(spark, root, 1).select(*HISTORY_COLUMNS)


_MERGED = ",\n  ".join(
    f"coalesce(max_by(e.{c}, (e.edited_at, e.edit_id)) FILTER (WHERE e.method IN ('PATCH', 'PUT') AND e.{c} IS NOT NULL), "
    f"h.{c}) AS {c}"
    for c in ["notizia", *HISTORY_FLAGS]
)
_HISTORY_KEYS = ", ".join(f"h.{c}" for c in HISTORY_COLUMNS)

# Edits applied per record: deletes remove it, updates replace non-null values in edit order.
APPLY_CLASSIFICATION_EDITS_SQL = f"""
WITH e AS (SELECT DISTINCT * FROM classification_edits),
gone AS (SELECT DISTINCT classification_id AS id FROM e WHERE method = 'DELETE')
SELECT h.id,
  {_MERGED},
  h.maltempo2, h.manutenzione2, h.guasto2, h.idrica2, h.stradale2, h.telecomunicazioni2, h.elettrica2,
  h.created_at,
  coalesce(max(e.edited_at) FILTER (WHERE e.method IN ('PATCH', 'PUT')), h.updated_at) AS updated_at
FROM classifications h LEFT JOIN e ON e.classification_id = h.id
WHERE h.id NOT IN (SELECT id FROM gone)
GROUP BY {_HISTORY_KEYS}
"""


def flags_at_month_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flags of every classified item as users had left them at the end of each month."""
    t = Tables(spark, data_dir)
    return R.flags_by_month(t.classifications, t.classification_edits)


_STANDING = ",\n  ".join(
    f"""coalesce((SELECT arg_max(e.{c}, (e.edited_at, e.edit_id)) FROM classification_edits e
    WHERE e.classification_id = h.id AND e.method <> 'DELETE' AND e.{c} IS NOT NULL AND e.edited_at < m.month + INTERVAL 1 MONTH), h.{c}) AS {c}"""
    for c in HISTORY_FLAGS
)

# Every edit replayed for every month from a record's creation on.
FLAGS_AT_MONTH_END_SQL = f"""
WITH t AS (SELECT created_at AS t FROM classifications UNION ALL SELECT edited_at FROM classification_edits),
m AS (SELECT unnest(generate_series(date_trunc('month', min(t))::TIMESTAMP, date_trunc('month', max(t))::TIMESTAMP, INTERVAL 1 MONTH)) AS month FROM t)
SELECT h.id, last_day(m.month) AS month_end,
  {_STANDING}
FROM classifications h JOIN m ON h.created_at < m.month + INTERVAL 1 MONTH
WHERE NOT EXISTS (SELECT 1 FROM classification_edits e
  WHERE e.classification_id = h.id AND e.method = 'DELETE' AND e.edited_at < m.month + INTERVAL 1 MONTH)
"""


def export_classifications_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every classified record as one JSON object, also written as JSON-lines files."""
    records = R.to_json_records(Tables(spark, data_dir).classifications)
    path = run_dir(spark, data_tag(data_dir), "export", "classifications_json")
    write_json_lines(records, path, mode="overwrite")
    return records


EXPORT_CLASSIFICATIONS_JSON_SQL = "SELECT id, to_json(struct_pack(" + ", ".join(
    [f"{c} := {c}" for c in HISTORY_COLUMNS if c not in ("created_at", "updated_at")]
    + [f"{c} := strftime({c}, '%Y-%m-%dT%H:%M:%S.%gZ')" for c in ("created_at", "updated_at")]
) + ")) AS json FROM classifications"


def latest_classifications(spark: SparkSession, data_dir: str, n: int = 50) -> DataFrame:
    """The most recent classified records, newest first, with a text preview."""
    return R.latest(Tables(spark, data_dir).classifications, n)


LATEST_CLASSIFICATIONS_SQL = """
SELECT (row_number() OVER (ORDER BY id DESC))::INTEGER AS position, id,
  CASE WHEN length(notizia) > 150 THEN substring(notizia, 1, 147) || '...' ELSE notizia END AS snippet, created_at
FROM classifications ORDER BY id DESC LIMIT 50
"""


def find_classification(spark: SparkSession, data_dir: str, record_id: int = 2) -> DataFrame:
    """One classified record by its id."""
    return R.find_result(Tables(spark, data_dir).classifications, record_id)


FIND_CLASSIFICATION_SQL = "SELECT * FROM classifications WHERE id = 2"


def preview_alerts(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The first alerts in id order."""
    return R.preview(distinct_alerts(Tables(spark, data_dir).alerts, "title", "source"), "alert_id", n)


PREVIEW_ALERTS_SQL = """
SELECT (row_number() OVER (ORDER BY alert_id))::INTEGER AS position, alert_id, title, source
FROM (SELECT alert_id, any_value(title) AS title, any_value(source) AS source FROM alerts GROUP BY alert_id)
ORDER BY alert_id LIMIT 20
"""


def page_alerts(spark: SparkSession, data_dir: str, offset: int = 100, limit: int = 50) -> DataFrame:
    """One page of alerts in id order, with positions in the whole order."""
    return R.page(distinct_alerts(Tables(spark, data_dir).alerts, "title"), "alert_id", offset, limit)


PAGE_ALERTS_SQL = """
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY alert_id) AS position, alert_id, title
  FROM (SELECT alert_id, any_value(title) AS title FROM alerts GROUP BY alert_id))
WHERE position BETWEEN 101 AND 150
"""

