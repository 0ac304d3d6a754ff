"""Benchmark decontamination: find passages of test questions and answers inside documents.

One Aho-Corasick automaton holds all windows of consecutive benchmark words. Its letters are whole
words, numbered by a dictionary, so a document is scanned once, word by word, and a match tells
directly which of the document's words, and which characters of its source, it covers.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WINDOW = 10
# Windows in one automaton, which bounds its memory; more windows take further scans.
WINDOWS_AT_ONCE = 200_000
WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
# Lower-cases A-Z and blanks every other ASCII character but digits and a-z; bytes of longer characters stay.
NORMAL = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c > 127 else 32 for c in range(256))

RESULT = "struct<n_words:int,n_hit:int,items:array<string>,passages:array<struct<first:int,last:int,start:int,end:int>>>"
_PASSAGE = pa.struct([(k, pa.int32()) for k in ("first", "last", "start", "end")])
_RESULT = pa.struct([("n_words", pa.int32()), ("n_hit", pa.int32()), ("items", pa.list_(pa.string())), ("passages", pa.list_(_PASSAGE))])


def words(text: str) -> list[bytes]:
    """The normalised words of a text in UTF-8."""
    return text.encode().translate(NORMAL).split()


def benchmark_windows(benchmark: DataFrame, text: str = "text", item: str = "item_id", window: int = WINDOW) -> DataFrame:
    """All distinct windows of the benchmark with the ids of the items that hold them.

    An item of fewer words than a window is one window; an item without words has none.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for item, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                w = words(text)
                rows += [(b" ".join(w[k : k + window]).decode(), item) for k in range(max(len(w) - window, 0) + 1) if w]
            yield pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], pa.string()) for k in (0, 1)], ["words", "item"])

    rows = benchmark.select(F.col(item).cast("string").alias("item"), F.col(text).alias("text")).where("text is not null")
    return rows.mapInArrow(cut, "words string, item string").groupBy("words").agg(F.collect_set("item").alias("items"))


class Windows:
    """The automaton over the word numbers of some windows."""

    def __init__(self, windows: list[tuple[str, list[str]]]):
        self.numbers: dict[bytes, int] = {}
        self.finder = ahocorasick.Automaton(ahocorasick.STORE_ANY, ahocorasick.KEY_SEQUENCE)
        for text, items in windows:
            key = tuple(self.numbers.setdefault(w, len(self.numbers) + 1) for w in text.encode().split(b" "))
            self.finder.add_word(key, (len(key), items))
        if windows:
            self.finder.make_automaton()

    def scan(self, text: str, before: dict | None = None) -> dict:
        """Which words of a text lie in a window, added to what a scan for other windows has found."""
        found = words(text)
        items = set(before["items"] if before else ())
        edges = [(p["first"], p["last"]) for p in before["passages"]] if before else []
        if found and self.numbers:
            get = self.numbers.get
            for last, (length, of) in self.finder.iter(tuple([get(w, 0) for w in found])):
                items.update(of)
                edges.append((last + 1 - length, last))
        passages = []
        if edges:
            hit = np.zeros(len(found) + 2, np.int32)
            np.add.at(hit, [first for first, _ in edges], 1)
            np.add.at(hit, [last + 1 for _, last in edges], -1)
            covered = np.cumsum(hit) > 0
            turns = np.flatnonzero(np.diff(np.concatenate([[False], covered])))
            spans = [m.span() for m in WORD.finditer(text)]
            passages = [{"first": a, "last": b - 1, "start": spans[a][0], "end": spans[b - 1][1]} for a, b in turns.reshape(-1, 2).tolist()]
        n_hit = sum(p["last"] - p["first"] + 1 for p in passages)
        return {"n_words": len(found), "n_hit": n_hit, "items": sorted(items), "passages": passages}


def _scanner(windows: Broadcast) -> Callable[[Column, Column], Column]:
    """A function of a text and what earlier scans found in it."""

    @F.arrow_udf(RESULT)
    def scan(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        finder = Windows(windows.value)
        for texts, before in batches:
            yield pa.array([finder.scan(t.as_py() or "", b.as_py()) for t, b in zip(texts, before, strict=True)], _RESULT)

    return scan


def find_contamination(docs: DataFrame, windows: DataFrame, text: str = "text", into: str = "contamination") -> DataFrame:
    """``docs`` with the struct column ``into``: what each document shares with a benchmark.

    Its fields: n_words; n_hit, the words inside any window; items, the sorted ids of the items
    concerned; passages, the covered stretches by first and last word and by start and end in code
    points of the source text. ``windows`` comes from ``benchmark_windows``. Whole texts are
    scanned; a null or empty text has no words, and without windows nothing is found. Items whose
    id is null cover words but are not listed. Repeated rows get equal results, other columns pass
    through, and a column that is already named ``into`` is replaced.

    One scan handles WINDOWS_AT_ONCE windows or a few more. A larger benchmark is dealt into that many
    automata, used one after another with a checkpoint between them.
    """
    windows = windows.persist()
    blocks = max(1, -(-windows.count() // WINDOWS_AT_ONCE))
    out = docs.withColumn(into, F.lit(None).cast(RESULT))
    for block in range(blocks):
        rows = [(r["words"], r["items"]) for r in windows.where(F.pmod(F.xxhash64("words"), F.lit(blocks)) == block).collect()]
        scan = _scanner(docs.sparkSession.sparkContext.broadcast(rows))
        out = out.withColumn(into, scan(F.col(text), F.col(into)))
        if block + 1 < blocks:
            out = out.checkpoint()
    windows.unpersist()
    return out
