"""WARC archives written and read by Spark, with record borders proved rather than guessed.

Archives are read in splits, so a task may start inside a record, and a page may quote a whole WARC
record. Every place that looks like a record is therefore only a candidate, with a link to where its
stated length says the next record begins. Pointer jumping from the start of each file keeps the
candidates that a chain of links reaches; all others lie inside a payload.
"""

from __future__ import annotations

from collections.abc import Iterator
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from disruptext.session import run_dir, shared_root

VERSION = "WARC/1."
# A record ends with two line breaks; before the next one's version they mark a candidate border.
BORDER = "\r\n\r\n" + VERSION
HTTP_HEADERS = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "
# Smaller payloads are stored again rather than referred to.
LEAST_REVISITED = 1000


def assign_types(pages: DataFrame, page_id: str = "page_id", payload: str = "payload", least: int = LEAST_REVISITED) -> DataFrame:
    """``pages`` with digest, payload_bytes and refers_to, the id of the response a page revisits.

    Of equal payloads of at least ``least`` bytes the page with the largest id is the response and
    has a null refers_to, as have all smaller payloads. Rows that repeat that id are responses too.

    The digests that occur more than once are written to the session's shared folder first. Spark then
    knows their size when it plans the join: few are broadcast, and no payload is shuffled; many are
    joined by a shuffle on the digest.
    """
    spark = pages.sparkSession
    told = pages.withColumns({"digest": F.sha1(payload), "payload_bytes": F.octet_length(payload).cast("long")})
    large = told.where(F.col("payload_bytes") >= least)
    copied = large.groupBy("digest").agg(F.max(page_id).alias("_response"), F.count("*").alias("_n")).where("_n > 1").drop("_n")
    place = run_dir(spark, "copied-payloads", uuid4().hex)
    copied.write.parquet(place)
    copied = spark.read.schema(copied.schema).parquet(place)
    return told.join(copied, "digest", "left").withColumn("refers_to", F.when(~F.col("_response").eqNullSafe(F.col(page_id)), F.col("_response"))).drop("_response")


def write_warc(pages: DataFrame, path: str, page_id: str = "page_id", url: str = "url", payload: str = "payload") -> None:
    """Write one record per row of ``assign_types`` as archives in the new folder ``path``.

    A response holds the HTTP headers and the payload; a revisit holds the headers alone, the digest of
    the full payload, and the id of the response.
    """

    def urn(column: Column) -> Column:
        return F.concat(F.lit("<urn:page:"), F.coalesce(column.cast("string"), F.lit("")), F.lit(">"))

    revisit = F.col("refers_to").isNotNull()
    # a line break in a URL would end its header
    target = F.regexp_replace(F.coalesce(F.col(url), F.lit("")), r"[\r\n]+", " ")
    http = F.concat(F.lit(HTTP_HEADERS), F.col("payload_bytes"), F.lit("\r\n\r\n"))
    stored = F.when(revisit, 0).otherwise(F.col("payload_bytes"))
    headers = F.concat_ws(
        "\r\n",
        F.lit("WARC/1.1"),
        F.concat(F.lit("WARC-Type: "), F.when(revisit, "revisit").otherwise("response")),
        F.concat(F.lit("WARC-Record-ID: "), urn(F.col(page_id))),
        F.concat(F.lit("WARC-Target-URI: "), target),
        F.when(revisit, F.concat(F.lit("WARC-Refers-To: "), urn(F.col("refers_to")))),
        F.when(revisit, F.lit("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), F.col("digest")),
        F.lit("Content-Type: application/http; msgtype=response"),
        F.concat(F.lit("Content-Length: "), F.octet_length(http) + stored),
    )
    # the writer ends each record with the two line breaks that close it
    pages.select(F.concat(headers, F.lit("\r\n\r\n"), http, F.when(revisit, "").otherwise(F.col(payload)))).write.option("lineSep", "\r\n\r\n").text(path)


def _placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds where each piece begins, counted from the first piece of its split."""
    current, at = None, 0
    for batch in batches:
        places = []
        for path, split, size in zip(*(batch.column(c).to_pylist() for c in ("path", "split", "size")), strict=True):
            if current != (path, split):
                current, at = (path, split), 0
            places.append(at)
            at += size + len(BORDER)
        yield batch.append_column("at", pa.array(places, pa.int64()))


def _pieces(spark: SparkSession, path: str) -> DataFrame:
    """The archives cut at every candidate border: path, split, value, size."""
    return spark.read.option("lineSep", BORDER).text(path).select(
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_block_start").alias("split"),
        F.col("value").cast("binary").alias("value"),
        F.octet_length("value").cast("long").alias("size"),
    )


def _with_places(pieces: DataFrame) -> DataFrame:
    """``pieces``, in the order in which their tasks read them, with at."""
    return pieces.mapInArrow(_placed, StructType([*pieces.schema.fields, StructField("at", LongType())]))


def _head(value: Column) -> Column:
    """A piece's headers, without the empty line after them."""
    return F.substring_index(value.cast("string"), "\r\n\r\n", 1)


def _field(head: Column, name: str) -> Column:
    """The value of a header field, null if there is none."""
    found = F.regexp_extract(head, rf"(?i)\r\n{name}:[ \t]*([^\r\n]*)", 1)
    return F.when(found != "", found)


def candidate_links(pieces: DataFrame) -> DataFrame:
    """Every candidate record of the archives: path, split, at, start in its file, and next.

    next is where the record's stated length puts its successor, null if it states none.
    """
    head = _head(F.col("value"))
    length = F.octet_length(head) + 4 + F.expr("try_cast(length as bigint)") + len(BORDER)
    # payloads stay behind: only their sizes are needed to place the pieces
    told = pieces.withColumn("length", _field(head, "Content-Length")).select("path", "split", "size", length.alias("length"))
    told = _with_places(told)
    before = Window.partitionBy("path").orderBy("split", "at").rowsBetween(Window.unboundedPreceding, -1)
    start = F.coalesce(F.sum(F.col("size") + len(BORDER)).over(before), F.lit(0))
    return told.withColumn("start", start).select("path", "split", "at", "start", (F.col("start") + F.col("length")).alias("next"))


def reachable(links: DataFrame) -> DataFrame:
    """``links`` with record, the start of the true record that each candidate is or lies in.

    Candidates that follow each other without a gap form one segment, cut wherever a link from
    further away arrives. The segments are few, and pointer jumping doubles the length of their links
    in each round until the chain from the start of every file is known.
    """
    order = Window.partitionBy("path").orderBy("start")
    told = links.withColumns({"follows": F.lag("next").over(order), "following": F.lead("start").over(order)})
    jumps = told.where(~F.col("next").eqNullSafe(F.col("following"))).select("path", F.col("next").alias("start"), F.lit(True).alias("target")).distinct()
    cut = F.col("target").isNotNull() | ~F.col("follows").eqNullSafe(F.col("start"))
    told = told.join(jumps, ["path", "start"], "left").withColumn("segment", F.max(F.when(cut, F.col("start"))).over(order)).checkpoint()

    segments = told.groupBy("path", "segment").agg(F.max_by("next", "start").alias("to")).withColumn("reached", F.col("segment") == 0).checkpoint()
    known, before = segments.where("reached").count(), 0
    while known > before:
        ahead = segments.select("path", F.col("segment").alias("to"), F.col("to").alias("further"))
        arrived = segments.where("reached and to is not null").select("path", F.col("to").alias("segment"), F.lit(True).alias("arrived"))
        segments = (
            segments.join(ahead, ["path", "to"], "left")
            .join(arrived.distinct(), ["path", "segment"], "left")
            .select("path", "segment", F.col("further").alias("to"), (F.col("reached") | F.col("arrived").isNotNull()).alias("reached"))
            .checkpoint()
        )
        known, before = segments.where("reached").count(), known
    true = told.join(segments.select("path", "segment", "reached"), ["path", "segment"])
    record = F.max(F.when(F.col("reached"), F.col("start"))).over(order)
    return true.select("path", "split", "at", "start", record.alias("record"))


def _records(whole: DataFrame) -> DataFrame:
    """Fields and payload of records whose bytes are in column value."""
    head = whole.withColumn("_head", _head(F.col("value")))
    begin = F.octet_length("_head") + 5
    length = _field(F.col("_head"), "Content-Length").cast("int")
    block = head.withColumn("_block", F.substring(F.col("value"), begin, length))
    http = _head(F.col("_block"))

    def bare(name: str, pattern: str) -> Column:
        return F.regexp_extract(_field(F.col("_head"), name), pattern, 1)

    return block.select(
        _field(F.col("_head"), "WARC-Type").alias("record_type"),
        bare("WARC-Record-ID", "^<?(?:urn:page:)?([^>]*)").alias("record_id"),
        F.coalesce(_field(F.col("_head"), "WARC-Target-URI"), F.lit("")).alias("url"),
        bare("WARC-Refers-To", "^<?(?:urn:page:)?([^>]*)").alias("refers_to"),
        bare("WARC-Payload-Digest", "^(?:sha1:)?(.*)").alias("digest"),
        _field(F.concat(F.lit("\r\n"), http), "Content-Length").cast("long").alias("payload_bytes"),
        F.substring(F.col("_block"), F.octet_length(http) + 5, F.octet_length("_block")).alias("payload"),
    )


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """All records of the uncompressed archives in ``path``: type, ids, url, digest, size and payload.

    payload_bytes is the size of the full payload as its HTTP headers state it, also for a revisit,
    whose own payload is empty. A payload may hold anything, WARC records included. What follows a
    record with a wrong length is part of that record. An empty folder gives no records.
    """
    shared_root(spark)
    known = reachable(candidate_links(_pieces(spark, path)).checkpoint())
    # records that a border inside their payload has cut into several pieces
    per_record = Window.partitionBy("path", "record")
    broken = known.withColumn("n", F.count("*").over(per_record)).where("n > 1").drop("n").checkpoint()
    pieces = _pieces(spark, path)
    if broken.isEmpty():
        # every piece is a record, so no payload needs to be shuffled
        return _records(pieces.select("value"))
    pieces = _with_places(pieces)
    key = ["path", "split", "at"]
    whole = pieces.join(broken.select(key), key, "left_anti").select("value")
    parts = pieces.join(broken, key).groupBy("path", "record").agg(F.sort_array(F.collect_list(F.struct("start", "value"))).alias("parts"))
    border = F.lit(BORDER).cast("binary")
    joined = F.aggregate("parts", F.lit(None).cast("binary"), lambda done, part: F.when(done.isNull(), part["value"]).otherwise(F.concat(done, border, part["value"])))
    return _records(whole.union(parts.select(joined.alias("value"))))
