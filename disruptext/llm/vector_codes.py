"""Short codes for vectors: product quantization, learned by Lloyd's method on cover trees.

A vector is cut into equal parts, and each part is replaced by the number of the nearest entry in that part's
codebook. Vectors are kept in blocks. Each block has a cover tree per part: a node's points lie within a radius
of its centre and stand next to each other, so that running sums give the sum of any subtree. If a centre is
nearer to one entry than to all others by more than twice the radius, the triangle inequality assigns the
whole subtree; only the points of other nodes are compared one by one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, LongType, StructField, StructType

from disruptext.session import shared_root

# Components are whole multiples of 1 / SCALE.
SCALE = 256
# Larger multiples count as this one, so that squared distances fit 64 bits.
LARGEST = 1 << 26
# Vectors with trees of their own.
BLOCK = 4096
# Nodes of so few points have no children.
LEAF = 8
NODE = np.dtype([("start", "i4"), ("end", "i4"), ("radius", "f8"), ("child", "i4"), ("children", "i4")])


def cover_tree(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The points' order in the tree, and its nodes, level by level.

    A node covers order[start:end], and its centre is the first of these. Its children's centres are more than half its
    radius apart, and every point lies within that distance of its child's centre.
    """
    order = np.arange(len(points), dtype=np.int32)
    place = points.astype(np.float64)
    away = np.sqrt(((place - place[0]) ** 2).sum(axis=1))
    nodes = [[0, len(points), float(away.max()), 0, 0]]
    for node in nodes:
        start, end, radius, _, _ = node
        if end - start <= LEAF or radius == 0:
            continue
        node[3], left = len(nodes), order[start:end].copy()
        while len(left):
            away = np.sqrt(((place[left] - place[left[0]]) ** 2).sum(axis=1))
            near = away <= radius / 2
            covered = left[near]
            order[start : start + len(covered)] = covered
            nodes.append([start, start + len(covered), float(away[near].max()), 0, 0])
            start, left = start + len(covered), left[~near]
        node[4] = len(nodes) - node[3]
    return order, np.array([tuple(node) for node in nodes], NODE)


def squared(points: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Exact squared distances of every point to every entry."""
    return ((points[:, None, :] - entries[None, :, :]) ** 2).sum(axis=2)


def _span(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """All numbers of some ranges."""
    sizes = ends - starts
    return np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


def nearest(points: np.ndarray, nodes: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ranges of points with the number of their nearest entry, the lowest of equally near ones.

    points: in the tree's order. Returns the ranges' starts, ends and entries.
    """
    found, level = [], np.zeros(1, np.int64)
    while len(level):
        node = nodes[level]
        distance = squared(points[node["start"]], entries)
        entry, radius = distance.argmin(axis=1), node["radius"]
        sure = radius == 0
        if len(entries) > 1:
            first, second = np.sqrt(np.partition(distance, 1, axis=1)[:, :2].astype(np.float64)).T
            # the margin is far above the rounding error of the roots
            sure |= second - first > 2 * radius + 1e-9 * (second + radius)
        else:
            sure[:] = True
        found.append((node["start"][sure], node["end"][sure], entry[sure]))
        leaf = ~sure & (node["children"] == 0)
        alone = _span(node["start"][leaf], node["end"][leaf])
        found.append((alone, alone + 1, squared(points[alone], entries).argmin(axis=1)))
        inner = node[~sure & ~leaf]
        level = _span(inner["child"], inner["child"] + inner["children"])
    return tuple(np.concatenate(parts) for parts in zip(*found, strict=True))


class Block:
    """Some vectors as integers, with a cover tree for each part."""

    def __init__(self, row: dict, parts: int):
        self.orders = [np.frombuffer(order, np.int32) for order in row["orders"]]
        self.nodes = [np.frombuffer(nodes, NODE) for nodes in row["nodes"]]
        self.parts = np.split(np.frombuffer(row["points"], np.int32).reshape(len(self.orders[0]), -1).astype(np.int64), parts, axis=1)

    def sums(self, codebooks: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each part the number of points nearest to each entry, and their sum."""
        for order, nodes, points, entries in zip(self.orders, self.nodes, self.parts, codebooks, strict=True):
            start, end, entry = nearest(points[order], nodes, entries)
            running = np.concatenate([np.zeros((1, points.shape[1]), np.int64), points[order].cumsum(axis=0)])
            count, total = np.zeros(len(entries), np.int64), np.zeros_like(entries)
            np.add.at(count, entry, end - start)
            np.add.at(total, entry, running[end] - running[start])
            yield count, total

    def codes(self, codebooks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each vector's entries, and its squared distance to them."""
        codes, errors = np.zeros((len(self.orders[0]), len(self.parts)), np.int32), np.zeros(len(self.orders[0]), np.int64)
        for part, (order, nodes, points, entries) in enumerate(zip(self.orders, self.nodes, self.parts, codebooks, strict=True)):
            start, end, entry = nearest(points[order], nodes, entries)
            codes[order[_span(start, end)], part] = np.repeat(entry, end - start)
            errors += ((points - entries[codes[:, part]]) ** 2).sum(axis=1)
        return codes, errors


def _plant(parts: int) -> callable:
    """Turns rows with a column of integer components into blocks with trees."""

    def block(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        rows = pa.Table.from_batches(batches).combine_chunks()
        points = np.array(rows["components"].combine_chunks().flatten(), np.int32).reshape(len(rows), -1)
        trees = [cover_tree(part) for part in np.split(points, parts, axis=1)]
        kept = rows["row"].combine_chunks()
        kept = kept.chunk(0) if isinstance(kept, pa.ChunkedArray) else kept
        columns = [
            pa.ListArray.from_arrays(pa.array([0, len(rows)], pa.int32()), kept),
            pa.array([points.tobytes()], pa.binary()),
            pa.array([[order.tobytes() for order, _ in trees]], pa.list_(pa.binary())),
            pa.array([[nodes.tobytes() for _, nodes in trees]], pa.list_(pa.binary())),
        ]
        return pa.RecordBatch.from_arrays(columns, ["rows", "points", "orders", "nodes"])

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, n = [], 0
        for batch in batches:
            for start in range(0, len(batch), BLOCK):
                some = batch.slice(start, BLOCK)
                if waiting and n + len(some) > BLOCK:
                    yield block(waiting)
                    waiting, n = [], 0
                waiting.append(some)
                n += len(some)
        if n:
            yield block(waiting)

    return task


def learn_codebooks(blocks: DataFrame, start: np.ndarray, rounds: int) -> np.ndarray:
    """Codebooks after some rounds of Lloyd's method: an array of parts, entries and components.

    In each round every entry becomes the mean of the parts nearest to it, rounded down; an entry without any stays.
    """
    codebooks = start
    for _ in range(rounds):

        def sums(batches: Iterator[pa.RecordBatch], codebooks: np.ndarray = codebooks) -> Iterator[pa.RecordBatch]:
            count, total = np.zeros(codebooks.shape[:2], np.int64), np.zeros_like(codebooks)
            for batch in batches:
                for row in batch.to_pylist():
                    for part, (n, some) in enumerate(Block(row, len(codebooks)).sums(codebooks)):
                        count[part] += n
                        total[part] += some
            both = np.concatenate([count[:, :, None], total], axis=2).ravel()
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(both))), pa.array(both)], ["place", "value"])

        summed = blocks.select("points", "orders", "nodes").mapInArrow(sums, "place long, value long").groupBy("place").agg(F.sum("value").alias("value"))
        both = np.zeros((*codebooks.shape[:2], codebooks.shape[2] + 1), np.int64)
        for place, value in summed.collect():
            both.flat[place] = value
        count, total = both[:, :, :1], both[:, :, 1:]
        codebooks = np.where(count > 0, total // np.maximum(count, 1), codebooks)
    return codebooks


def compress_vectors(vectors: DataFrame, vec_id: str = "vec_id", vector: str = "embedding", parts: int = 16, entries: int = 64, rounds: int = 2) -> tuple[DataFrame, np.ndarray]:
    """The rows with a code for each vector, and the codebooks.

    Instead of the vector, rows have two more columns: code, the number of the nearest entry for each part, and
    error, the squared distance between the vector and these entries, both in multiples of 1/256. The codebooks start
    as the vectors of the smallest ids. Left out are vectors that are null, hold null, NaN or infinite components, or
    differ in length from the first one that can be cut into equal parts. Columns named code or error are
    replaced. Without any vector the result is empty, and so are the codebooks.
    """
    shared_root(vectors.sparkSession)
    kept = [c for c in vectors.columns if c not in (vector, "code", "error")]
    as_integer = lambda x: F.greatest(F.least(F.floor(x.cast("double") * SCALE), F.lit(LARGEST)), F.lit(-LARGEST)).cast("int")
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.where(finite & (F.size(vector) > 0) & (F.size(vector) % parts == 0))
    rows = rows.select(F.struct(*(F.col(f"`{c}`") for c in kept)).alias("row"), F.transform(vector, as_integer).alias("components"))
    first = rows.orderBy(F.col("row")[vec_id], "components").select(F.size("components")).first()
    length = first[0] if first else parts
    rows = rows.where(F.size("components") == length)
    smallest = [r[0] for r in rows.orderBy(F.col("row")[vec_id], "components").select("components").limit(entries).collect()]
    start = np.array(smallest, np.int64).reshape(-1, parts, length // parts).swapaxes(0, 1)

    row = rows.schema["row"].dataType
    schema = StructType([StructField("rows", ArrayType(row)), StructField("points", BinaryType()), StructField("orders", ArrayType(BinaryType())), StructField("nodes", ArrayType(BinaryType()))])
    blocks = rows.mapInArrow(_plant(parts), schema).checkpoint()
    codebooks = learn_codebooks(blocks, start, rounds if smallest else 0)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(len(batch)):
                one = batch.slice(k, 1)
                codes, errors = Block(one.select(["points", "orders", "nodes"]).to_pylist()[0], parts).codes(codebooks)
                offsets = pa.array(np.arange(len(codes) + 1, dtype=np.int32) * parts)
                columns = [one["rows"].flatten(), pa.ListArray.from_arrays(offsets, pa.array(codes.ravel())), pa.array(errors)]
                yield pa.RecordBatch.from_arrays(columns, ["row", "code", "error"])

    out = StructType([StructField("row", row), StructField("code", ArrayType(IntegerType())), StructField("error", LongType())])
    return blocks.mapInArrow(encode, out).select("row.*", "code", "error"), codebooks
