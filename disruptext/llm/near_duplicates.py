"""Near-duplicate documents by a chosen-path similarity join over word shingles.

Each document is the set of its distinct five-word shingles. In each of several trees, documents
branch by a minwise token of their set, so similar documents tend to stay together. Within small nodes
all sets are compared in full. The members of a large node are compared with the most typical of them,
then branch again by a further token of that tree's own. A pair that one tree separates meets in
another, and the number of trees sets the recall: two documents of similarity s miss each other in all
nodes of level k with probability (1 - s^k)^trees. Members of a node first compare one byte of each
minwise token, so that only texts with a likely partner travel to be compared in full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from disruptext.llm.components import connected_components
from disruptext.session import shared_root

SHINGLE = 5
# Links need this many hundredths of the union in common.
PERCENT = 85
TREES = 10
# Minwise tokens of a document: one for each tree at each level.
TOKENS = 80
# Nodes of more documents branch again; smaller ones are compared in one task.
LEAF = 3000
# A longer document counts as one for each so many shingles, unless its node has only FEW.
LONG = 5000
FEW = 8

LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))
# One odd multiplier and one offset for each minwise token, from a fixed seed.
_SEEDS = np.random.default_rng(20).integers(0, 2**63, (2, TOKENS), dtype=np.uint64) | np.uint64(1)

SKETCH = "struct<n:long,key:binary,tokens:array<int>>"
_SKETCH = pa.struct([("n", pa.int64()), ("key", pa.binary()), ("tokens", pa.list_(pa.int32()))])


def shingles(text: str | None) -> np.ndarray:
    """The sorted hashes of a text's distinct shingles of words, in lower case for A-Z.

    A text of fewer words is one shingle; a text without words has none.
    """
    words = (text or "").encode().translate(LOWER).split()
    if not words:
        return np.zeros(0, np.uint64)
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    last = ends[min(SHINGLE, len(words)) - 1 :]
    first = np.concatenate([[0], ends[:-1] + 1])[: len(last)]
    return np.unique(np.fromiter((xxh3_64_intdigest(joined[a:b]) for a, b in zip(first.tolist(), last.tolist(), strict=True)), np.uint64, len(last)))


def minwise_tokens(hashes: np.ndarray) -> np.ndarray:
    """For each of TOKENS random orders of all shingles, the set's first one as a 32-bit number."""
    least = np.full(TOKENS, np.iinfo(np.uint64).max, np.uint64)
    for k in range(0, len(hashes), 4096):
        mixed = (hashes[k : k + 4096, None] ^ _SEEDS[1]) * _SEEDS[0]
        np.minimum(least, (mixed ^ (mixed >> np.uint64(29))).min(axis=0), out=least)
    return (least >> np.uint64(32)).astype(np.uint32).view(np.int32)


def _sketch(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for batch in batches:
        rows = []
        for text in batch:
            found = shingles(text.as_py())
            rows.append({"n": len(found), "key": xxh3_128_digest(found.tobytes()) if len(found) else None, "tokens": minwise_tokens(found).tolist() if len(found) else None})
        yield pa.array(rows, _SKETCH)


def typicality(sets: DataFrame) -> DataFrame:
    """How common the tokens of each set are: columns key and score.

    Among edited copies of one text, that text scores highest, because each edit replaces common tokens by rare ones.
    """
    tokens = sets.select("key", F.posexplode("tokens").alias("place", "token"))
    common = tokens.groupBy("place", "token").agg(F.count("*").alias("n")).where(F.col("n") > LEAF // 2)
    return tokens.join(common, ["place", "token"]).groupBy("key").agg(F.sum("n").alias("score"))


def candidate_groups(sets: DataFrame) -> DataFrame:
    """Small groups of sets that may be similar: columns cluster and key.

    sets: distinct sets with key, n and tokens. Equal groups of several trees are given once.
    """
    tree = F.posexplode(F.slice("tokens", 1, TREES)).alias("tree", "token")
    load = F.greatest(F.col("n") / LONG, F.lit(1.0)).alias("load")
    rows, typical, groups = sets.select("key", load, tree).select("key", "load", "tree", F.xxhash64("tree", "token").alias("node")), None, None
    for used in range(TREES, TOKENS + 1, TREES):
        sizes = rows.groupBy("node").agg(F.count("*").alias("members"), F.sum("load").alias("n")).where("members > 1")
        rows = rows.join(sizes, "node").checkpoint()
        fits = (F.col("n") <= LEAF) | (F.col("members") <= FEW)
        leaves = rows.where(fits).select("key", "node")
        large = rows.where(~fits)
        done = large.isEmpty()
        if not done:
            # A set that branches off alone would meet nobody, so all are first dealt out in parts, each with the node's centre.
            typical = typical or typicality(sets.join(large.select("key").distinct(), "key")).checkpoint()
            centres = large.join(typical, "key", "left").groupBy("node").agg(F.max(F.struct("score", "key"))["key"].alias("centre"))
            part = F.pmod(F.xxhash64("node", "key"), F.ceil(F.col("n") / (LEAF // 2)))
            parts = large.join(centres, "node").select("key", "centre", F.xxhash64("node", part).alias("node"))
            leaves = leaves.union(parts.select("key", "node")).union(parts.select("centre", "node")).distinct()
        members = leaves.groupBy("node").agg(F.sort_array(F.collect_list("key")).alias("keys")).select(F.xxhash64("keys").alias("cluster"), "keys")
        groups = members if groups is None else groups.union(members)
        if done:
            break
        token = F.get("tokens", F.col("tree") + used)
        rows = large.select("key", "load", "tree", "node").join(sets.select("key", "tokens"), "key").select("key", "load", "tree", F.xxhash64("node", token).alias("node"))
    return groups.dropDuplicates(["cluster"]).select("cluster", F.explode("keys").alias("key"))


def _first_of_group(linked: np.ndarray) -> list[int]:
    """For each row of a symmetric table of links, the first row of its group."""
    first = [-1] * len(linked)
    for k in range(len(linked)):
        if first[k] < 0:
            first[k], queue = k, [k]
            while queue:
                for j in np.flatnonzero(linked[queue.pop()]).tolist():
                    if first[j] < 0:
                        first[j] = k
                        queue.append(j)
    return first


def least_agreement(percent: int) -> int:
    """Minwise tokens on which two sets that are linked agree, but for one pair in some millions."""
    share = percent / 100
    return int(TOKENS * share - 5.6 * (TOKENS * share * (1 - share)) ** 0.5)


def likely_groups(tokens: np.ndarray, least: int) -> list[int]:
    """For each row of tokens the first row of its group: rows that agree in ``least`` places, directly or through others."""
    if len(tokens) == 2:
        return [0, int((tokens[0] == tokens[1]).sum() < least)]
    return _first_of_group(np.concatenate([(tokens[k : k + 32, None] == tokens).sum(axis=2, dtype=np.int32) >= least for k in range(0, len(tokens), 32)]))


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list, list]]:
    """Keys and values of each run of rows (cluster, key, value) with one cluster."""
    cluster, keys, values = None, [], []
    for batch in batches:
        for c, key, value in zip(*(batch.column(i).to_pylist() for i in range(3)), strict=True):
            if c != cluster:
                if len(keys) > 1:
                    yield keys, values
                cluster, keys, values = c, [], []
            keys.append(key)
            values.append(value)
    if len(keys) > 1:
        yield keys, values


def likely_clusters(groups: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The parts of each group whose members may be linked, by one byte of each minwise token: columns cluster and key."""
    least = least_agreement(percent)

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: list[list[bytes]] = []

        def rows() -> pa.RecordBatch:
            ids = [xxh3_64_intdigest(b"".join(keys)) - (1 << 63) for keys in found]
            return pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(found, pa.list_(pa.binary()))], ["cluster", "keys"])

        for keys, tokens in _runs(batches):
            parts: dict[int, list[bytes]] = {}
            for key, first in zip(keys, likely_groups(np.frombuffer(b"".join(tokens), np.uint8).reshape(len(keys), -1), least), strict=True):
                parts.setdefault(first, []).append(key)
            found += [sorted(part) for part in parts.values() if len(part) > 1]
            if len(found) > 4096:
                yield rows()
                found = []
        yield rows()

    short = sets.select("key", F.unhex(F.array_join(F.transform("tokens", lambda t: F.lpad(F.hex(t.bitwiseAND(255)), 2, "0")), "")).alias("short"))
    together = groups.join(short, "key").select("cluster", "key", "short").repartition("cluster").sortWithinPartitions("cluster")
    return together.mapInArrow(task, "cluster long, keys array<binary>").dropDuplicates(["cluster"]).select("cluster", F.explode("keys").alias("key"))


def similar(sets: list[np.ndarray], percent: int = PERCENT) -> list[int]:
    """For each set, the first set of its group: sets linked directly or through others."""
    n = len(sets)
    values, column, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    owner = np.repeat(np.arange(n), [len(s) for s in sets])
    shared = counts[column] > 1
    number = np.cumsum(counts > 1) - 1
    owner, column = owner[shared], number[column[shared]]
    common = np.zeros((n, n))
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    columns = int(column[-1]) + 1 if len(column) else 0
    for start in range(0, columns, 4096):
        width = min(4096, columns - start)
        a, b = np.searchsorted(column, [start, start + width])
        block = np.zeros((n, width), np.float32)
        block[owner[a:b], column[a:b] - start] = 1
        common += block @ block.T
    # common >= percent of the union, with the union written as both sizes less what is common; all are whole numbers
    sizes = np.array([len(s) for s in sets], np.float64)
    return _first_of_group((100 + percent) * common >= percent * (sizes[:, None] + sizes))


def links_within(together: DataFrame, percent: int) -> DataFrame:
    """Links within each cluster of rows (cluster, key, text) that stand one after another: columns a and b."""

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, texts in _runs(batches):
            pairs = [(keys[k], keys[f]) for k, f in enumerate(similar([shingles(t) for t in texts], percent)) if f != k]
            yield pa.RecordBatch.from_arrays([pa.array([p[k] for p in pairs], pa.binary()) for k in (0, 1)], ["a", "b"])

    return together.mapInArrow(task, "a binary, b binary")


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", percent: int = PERCENT) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id and kept.

    Documents are linked if their shingles have ``percent`` hundredths of their union in common. component_id is the
    smallest doc_id reachable over links, itself included; kept is true for that document. Copies of a
    set are compared once. A document without words is linked with nothing. One whose id is null has no
    component_id of its own, takes that of its group if there is one, and is kept if there is none.
    Rows that repeat an id are alike, so that all or none of them are kept.
    """
    shared_root(docs.sparkSession)
    source = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"), F.xxhash64(text).alias("hash"))
    sketch = F.arrow_udf(_sketch, SKETCH)
    rows = source.select("doc_id", "hash", sketch("text").alias("s")).select("doc_id", "hash", "s.*").checkpoint()

    # one document stands for all with the same set
    sets = rows.where("key is not null").groupBy("key").agg(F.min(F.struct("doc_id", "hash")).alias("one"), F.min("doc_id").alias("least"), F.any_value("n").alias("n"), F.any_value("tokens").alias("tokens")).checkpoint()
    groups = likely_clusters(candidate_groups(sets.select("key", "n", "tokens")), sets, percent).checkpoint()

    wanted = groups.select("key").distinct().join(sets.select("key", "one.*"), "key")
    texts = source.withColumnRenamed("doc_id", "id").join(wanted.withColumnRenamed("hash", "h"), F.col("id").eqNullSafe(F.col("doc_id")) & (F.col("hash") == F.col("h"))).select("key", "text")
    together = groups.join(texts, "key").select("cluster", "key", "text").repartition("cluster").sortWithinPartitions("cluster")
    roots = connected_components(links_within(together, percent)).select(F.col("vertex").alias("key"), "root")
    named = sets.select("key", "least").join(roots, "key", "left").withColumn("root", F.coalesce("root", "key"))
    smallest = named.groupBy("root").agg(F.min("least").alias("component_id"))
    found = rows.join(named.join(smallest, "root").select("key", "component_id"), "key", "left")
    component = F.coalesce("component_id", "doc_id")
    return found.select("doc_id", F.col("n").alias("n_shingles"), component.alias("component_id"), component.eqNullSafe(F.col("doc_id")).alias("kept"))
