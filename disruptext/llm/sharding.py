"""Shards of equal size by a histogram sort, in Spark's own functions.

Every document has a sort key: a hash of its text above a hash of its id, so that copies of a text stand
together. The borders between shards are searched for in the histogram of the keys: bytes are counted
between evenly spaced keys, then again only around the borders not yet found, each time a thousand times
finer. Once every border is found, the documents move to their shards in one exchange.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from disruptext.session import shared_root

# A key has so many bits of the text's hash above so many of the id's.
TEXT_BITS, ID_BITS = 40, 23
# Each count cuts the remaining ranges of keys into 2^10 pieces; the fourth one's pieces are whole texts.
PIECE_BITS = 10
# A border may miss its place by this share of a shard, so that copies of a text are seldom parted.
TOLERANCE = 0.005
# Besides its text, each document counts so many bytes.
OVERHEAD = 8
# Documents of one shard are numbered in cells of about so many bytes.
CELL_BYTES = 32 << 20


def byte_size(text: Column) -> Column:
    """The bytes a document counts: its text in UTF-8, none for a null one, plus a fixed overhead."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + OVERHEAD


def sort_key(doc_id: Column, text: Column) -> Column:
    """A number of 63 bits. Equal texts have neighbouring keys."""
    upper = F.xxhash64(text).bitwiseAND(F.lit((1 << TEXT_BITS) - 1))
    return F.shiftleft(upper, ID_BITS).bitwiseOR(F.xxhash64(doc_id).bitwiseAND(F.lit((1 << ID_BITS) - 1)))


def find_borders(sizes: DataFrame, shards: int, tolerance: float = TOLERANCE) -> list[int]:
    """The smallest key of each shard but the first, so that all shards have nearly equal sums of sizes.

    sizes: columns key and size. A border misses its ideal place by at most ``tolerance`` of a shard, or by half
    of the document that stands there. Each count brings at most 1024 numbers per open border to the driver.
    """
    total = sizes.agg(F.sum("size")).first()[0] or 0
    borders: dict[int, int] = {}
    # ranges of keys that hold an open border: the bytes below them and the shards that begin there
    shift = TEXT_BITS + ID_BITS
    ranges = {0: (0, list(range(1, shards)))} if total else {}
    while ranges:
        finer = max(shift - PIECE_BITS, 0)
        within = sizes.where(F.shiftright("key", shift).isin(list(ranges))) if shift < 63 else sizes
        pieces = within.groupBy(F.shiftright("key", finer).alias("piece")).agg(F.sum("size").alias("size"), F.count("*").alias("n"))
        counted: dict[int, list] = {}
        for piece in sorted(pieces.collect()):
            counted.setdefault(piece["piece"] >> (shift - finer), []).append(piece)
        open_ranges: dict[int, tuple[int, list[int]]] = {}
        for place, (below, firsts) in ranges.items():
            ends = list(accumulate((p["size"] for p in counted[place]), initial=below))
            k = 0
            for shard in firsts:
                ideal = total * shard / shards
                while ends[k + 1] < ideal:
                    k += 1
                piece, size, n = counted[place][k]
                before, after = ideal - ends[k], ends[k + 1] - ideal
                if min(before, after) > tolerance * total / shards and n > 1 and finer:
                    open_ranges.setdefault(piece, (ends[k], []))[1].append(shard)
                else:
                    borders[shard] = (piece if before <= after else piece + 1) << finer
        ranges, shift = open_ranges, finer
    return [borders.get(shard, 0) for shard in range(1, shards)]


def shard_of(key: Column, borders: list[int], first: int = 0) -> Column:
    """The number of borders at or below a key, found by halving."""
    if not borders:
        return F.lit(first)
    middle = len(borders) // 2
    return F.when(key < F.lit(borders[middle]), shard_of(key, borders[:middle], first)).otherwise(shard_of(key, borders[middle + 1 :], first + middle + 1))


def shard_documents(docs: DataFrame, shards: int, doc_id: str = "doc_id", text: str = "text", tolerance: float = TOLERANCE) -> DataFrame:
    """All rows with two more columns: shard, from 0, and slot, the row's place in its shard, from 0 without gaps.

    Shards have nearly equal bytes (see ``find_borders``). Copies of a text share a shard unless a border falls
    into a group of them that is too large to be moved to one side. A null text has no bytes but its overhead. Rows
    that repeat an id and text stay together. Columns named shard or slot are replaced.
    """
    shared_root(docs.sparkSession)
    key, size = sort_key(F.col(doc_id), F.col(text)), byte_size(F.col(text))
    sizes = docs.select(key.alias("key"), size.alias("size")).checkpoint()
    shard = shard_of(F.col("key"), find_borders(sizes, shards, tolerance))
    # A shard may outgrow a task, so its rows are numbered cell by cell.
    cells = max(1, (sizes.agg(F.sum("size")).first()[0] or 0) // shards // CELL_BYTES)
    cell = F.pmod(F.xxhash64("key"), F.lit(cells))
    counts = sizes.groupBy(shard.alias("shard"), cell.alias("cell")).agg(F.count("*").alias("n"))
    before = F.sum("n").over(Window.partitionBy("shard").orderBy("cell")) - F.col("n")
    starts = counts.select("shard", "cell", before.alias("start"))

    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns if c not in ("shard", "slot"))).alias("row"), key.alias("key"))
    dealt = rows.select("row", "key", shard.alias("shard"), cell.alias("cell")).join(starts, ["shard", "cell"])
    place = F.row_number().over(Window.partitionBy("shard", "cell").orderBy("key", F.col("row")[doc_id], F.col("row")[text]))
    return dealt.select("row.*", "shard", (F.col("start") + place - 1).alias("slot"))


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write each shard as a folder of Parquet files, ``shard=<number>``, under a new folder."""
    sharded.write.partitionBy("shard").parquet(path)
