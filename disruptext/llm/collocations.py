"""Collocations: phrases of two to four words that occur together more often than their parts suggest.

Phrases are counted in tries over word ids whose leaves are hash tables. A table that grows too large
bursts into one table for each next word. A task that holds too many phrases gives up its largest
subtrees as sorted runs, which Spark merges by phrase. Most phrases are rare, and no phrase is more frequent than
its parts. So words are counted first, then hashes of ever longer phrases whose parts are all frequent: tasks
write them as sorted runs, which are merged for one range of hashes at a time. The tries only get what is left.
"""

from __future__ import annotations

import re
from array import array
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from disruptext.session import shared_root

LONGEST = 4
# Bytes of text split into words at once.
CHUNK = 1 << 20
# Phrases in a hash table before it bursts, and in a task before it gives up subtrees.
BURST = 1 << 14
PHRASES = 1 << 20
# Hashes that a task gathers before it counts them, and about as many that are merged at once.
HASHES = 1 << 21
# Words that a task numbers before it starts again.
WORDS = 1 << 21
# Most bits of a filter, which is sent to every task: 16 MB.
FILTER_BITS = 1 << 27

WORD = (1 << 32) - 1
COUNTS = "lang string, phrase binary, n long"
# Lower case for A-Z, a space for a tab, and a line feed for every sign that ends a piece.
CLEAN = bytes(c + 32 if 65 <= c <= 90 else 32 if c == 9 else 10 if c in b".,;:!?\n\x0b\x0c\r" else c for c in range(256))
GAP = re.compile(rb"[ \n]")


class HashFilter:
    """A set of hashes in a fixed number of bits. It may seem to hold more, never less.

    With very many hashes it lets everything pass: counting then takes longer, with the same result.
    """

    def __init__(self, hashes: DataFrame):
        """hashes: one column, hash."""
        n = hashes.count()
        self.mask = min(max(1 << (16 * n).bit_length(), 1 << 12), FILTER_BITS) - 1
        place = F.explode(F.array(F.col("hash").bitwiseAND(self.mask), F.shiftrightunsigned("hash", 32).bitwiseAND(self.mask)))
        bits = hashes.select(place.alias("place")).groupBy(F.shiftright("place", 6).alias("slot")).agg(F.bit_or(F.expr("shiftleft(1L, cast(place & 63 as int))")).alias("bits")).toArrow()
        slots = np.zeros((self.mask + 1) // 64, np.int64)
        slots[bits["slot"].to_numpy()] = bits["bits"].to_numpy()
        self.bits = slots.tobytes()

    def having(self, hashes: np.ndarray) -> np.ndarray:
        """For each hash whether the set holds it."""
        bits, found = np.frombuffer(self.bits, np.uint8), np.ones(len(hashes), np.uint8)
        for place in (hashes & np.uint64(self.mask), hashes >> np.uint64(32) & np.uint64(self.mask)):
            found &= bits[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8)
        return (found & 1).astype(bool)


class Branch(dict):
    """A trie node: what follows, by the next word's id. Plain dicts are hash tables of phrase ends."""


class PhraseTrie:
    """Counts of phrases. A phrase is an integer with 32 bits for each word id, the first word lowest."""

    def __init__(self, longest: int):
        self.root, self.size, self.longest = {}, 0, longest

    def add(self, phrase: int, n: int) -> None:
        table, above, word, depth = self.root, None, 0, 1
        while type(table) is Branch:
            above, word, phrase, depth = table, phrase & WORD, phrase >> 32, depth + 1
            table = above.get(word)
            if table is None:
                table = above[word] = {}
        before = table.get(phrase)
        if before is not None:
            table[phrase] = before + n
            return
        table[phrase] = n
        self.size += 1
        if len(table) > BURST and depth < self.longest:
            branch = Branch()
            for rest, m in table.items():
                branch.setdefault(rest & WORD, {})[rest >> 32] = m
            if above is None:
                self.root = branch
            else:
                above[word] = branch

    def take(self, keep: int) -> Iterator[list[tuple[int, int]]]:
        """Remove the largest subtrees until at most ``keep`` phrases are left; each is a list of phrases and counts."""
        if type(self.root) is not Branch:
            yield list(self.root.items())
            self.root, self.size = {}, 0
            return
        for size, word in sorted(((_size(below), word) for word, below in self.root.items()), reverse=True):
            if self.size <= keep:
                break
            self.size -= size
            yield list(_phrases(self.root.pop(word), word, 32))


def _size(node: dict) -> int:
    return sum(map(_size, node.values())) if type(node) is Branch else len(node)


def _phrases(node: dict, prefix: int, shift: int) -> Iterator[tuple[int, int]]:
    if type(node) is Branch:
        for word, below in node.items():
            yield from _phrases(below, prefix | word << shift, shift + 32)
    else:
        for rest, n in node.items():
            yield prefix | rest << shift, n


@lru_cache(maxsize=4)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of an odd number modulo 2^64, and those of its inverse."""
    base = 0x9E3779B97F4A7C15
    return tuple(np.concatenate([np.ones(1, np.uint64), np.full(n - 1, x, np.uint64)]).cumprod(dtype=np.uint64) for x in (base, pow(base, -1, 1 << 64)))


def _mixed(a: np.ndarray, b: np.ndarray | np.uint64) -> np.ndarray:
    mixed = (a ^ (a >> np.uint64(31))) * np.uint64(0xD6E8FEB86659FD93) + b
    mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return mixed ^ (mixed >> np.uint64(32))


class Words:
    """The words of a stretch of cleaned text: where they stand, their hashes, and which follow each other in one piece.

    The first ``seen`` words were already part of the stretch before.
    """

    def __init__(self, lang: str, data: bytes, seen: int = 0):
        signs = np.frombuffer(data, np.uint8)
        gap = np.concatenate([[True], (signs == 32) | (signs == 10), [True]])
        edges = np.flatnonzero(gap[1:] != gap[:-1])
        self.lang, self.data, self.seen, self.starts, self.ends = lang, data, seen, edges[::2], edges[1::2]
        powers, inverses = _powers(1 << len(signs).bit_length())
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(signs * powers[: len(signs)], dtype=np.uint64)])
        self.hashes = _mixed((sums[self.ends] - sums[self.starts]) * inverses[self.starts], np.uint64(xxh3_64_intdigest(lang)))
        piece = np.searchsorted(np.flatnonzero(signs == 10), self.starts)
        self.linked = piece[1:] == piece[:-1]

    def phrases(self, filters: list[HashFilter | None]) -> list[tuple[np.ndarray, np.ndarray]]:
        """Where phrases begin, and their hashes: phrases of one word, of two and so on, as far as each length's filter has them.

        The last ones are a word longer than the filters reach. Without a filter (None) all phrases of a length count.
        """
        starts, hashes, found = np.arange(len(self.hashes)), self.hashes, []
        for length, known in enumerate(filters, 1):
            if known is not None:
                fits = known.having(hashes)
                starts, hashes = starts[fits], hashes[fits]
            found.append((starts, hashes))
            # two such phrases that overlap but for one word make a longer one
            begins = np.zeros(len(self.hashes) + 1, bool)
            begins[starts] = True
            both = np.flatnonzero(begins[starts + 1])
            both = both[self.linked[starts[both]]]
            starts, hashes = starts[both], _mixed(hashes[both], self.hashes[starts[both] + length])
        return [*found, (starts, hashes)]


def cleaned_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, bytes]]:
    """Joined texts of one language after another."""
    waiting, size = {}, 0
    for batch in batches:
        for lang, text in zip(batch.column(0), batch.column(1), strict=True):
            text = text.as_py()
            waiting.setdefault(lang.as_py(), []).append(text)
            size += len(text)
            if size > CHUNK:
                yield from ((k, b"\n".join(texts).translate(CLEAN)) for k, texts in waiting.items())
                waiting, size = {}, 0
    yield from ((k, b"\n".join(texts).translate(CLEAN)) for k, texts in waiting.items())


def stretches(lang: str, data: bytes, again: int) -> Iterator[Words]:
    """The words of a long text, cut between words. Each stretch repeats the last ``again`` words of the one before."""
    start = end = seen = 0
    while end < len(data):
        gap = GAP.search(data, end + CHUNK)
        end = gap.start() if gap else len(data)
        words = Words(lang, data[start:end], seen)
        yield words
        seen = min(again, len(words.starts))
        start = start + int(words.starts[-seen]) if seen else end


def _batch(rows: list[tuple[str, bytes, int]]) -> pa.RecordBatch:
    kinds = (pa.string(), pa.binary(), pa.int64())
    return pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], kind) for k, kind in enumerate(kinds)], ["lang", "phrase", "n"])


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: dict[str, Counter] = {}

    def rows() -> pa.RecordBatch:
        return _batch([(lang, word, n) for lang, count in counts.items() for word, n in count.items()])

    for lang, data in cleaned_texts(batches):
        start = 0
        while start < len(data):
            gap = GAP.search(data, start + CHUNK)
            end = gap.start() if gap else len(data)
            counts.setdefault(lang, Counter()).update(data[start:end].split())
            start = end
            if sum(map(len, counts.values())) > PHRASES:
                yield rows()
                counts.clear()
    yield rows()


class PhraseCounter:
    """Counts the phrases of two words or more that the filters of their lengths have, in bounded memory."""

    def __init__(self, filters: list[HashFilter | None]):
        """filters: for phrases of one word, of two and so on."""
        self.filters, self.trie = filters, PhraseTrie(len(filters))
        self.forget_words()

    def forget_words(self) -> None:
        self.ids: dict[str, dict[bytes, int]] = {}
        self.spelled, self.langs = [b""], [""]

    def number(self, words: Words, which: np.ndarray) -> list[int]:
        """The ids of some of the words, from 1, given as they are met."""
        ids, spelled, found = self.ids.setdefault(words.lang, {}), self.spelled, []
        for start, end in zip(words.starts[which].tolist(), words.ends[which].tolist(), strict=True):
            word = words.data[start:end]
            known = ids.get(word)
            if known is None:
                known = ids[word] = len(spelled)
                spelled.append(word)
                self.langs.append(words.lang)
            found.append(known)
        return found

    def read(self, lang: str, data: bytes) -> Iterator[pa.RecordBatch]:
        """Count the phrases of a cleaned text; yields what no longer fits."""
        for words in stretches(lang, data, len(self.filters) - 1):
            for length, (starts, hashes) in enumerate(words.phrases(self.filters)[1:-1], 2):
                new = starts + length > words.seen
                # equal phrases are spelled once
                _, one, counts = np.unique(hashes[new], return_index=True, return_counts=True)
                one = starts[new][one]
                phrases = self.number(words, one)
                for k in range(1, length):
                    phrases = [phrase | word << 32 * k for phrase, word in zip(phrases, self.number(words, one + k), strict=True)]
                for phrase, n in zip(phrases, counts.tolist(), strict=True):
                    self.trie.add(phrase, n)
            if self.trie.size > PHRASES:
                yield from self.give_up(PHRASES // 2)
            if len(self.spelled) > WORDS:
                yield from self.give_up(0)
                self.forget_words()

    def give_up(self, keep: int) -> Iterator[pa.RecordBatch]:
        """Subtrees of the trie as sorted runs of rows, until at most ``keep`` phrases are left."""
        rows: list[tuple[str, bytes, int]] = []
        for subtree in self.trie.take(keep):
            rows += sorted((self.langs[phrase & WORD], self.spell(phrase), n) for phrase, n in subtree)
            if len(rows) > BURST:
                yield _batch(rows)
                rows = []
        yield _batch(rows)

    def spell(self, phrase: int) -> bytes:
        words = []
        while phrase:
            words.append(self.spelled[phrase & WORD])
            phrase >>= 32
        return b" ".join(words)


def _summed(counts: DataFrame) -> DataFrame:
    return counts.groupBy("lang", F.col("phrase").cast("string").alias("phrase")).agg(F.sum("n").alias("n"))


def count_words(texts: DataFrame) -> DataFrame:
    """How often each word occurs: columns lang, phrase and n. texts: columns lang and text (binary)."""
    return _summed(texts.mapInArrow(_count_words, COUNTS))


def frequent_hashes(texts: DataFrame, filters: list[HashFilter], least: int, ranges: int) -> DataFrame:
    """The hashes of phrases, one word longer than the filters reach, that may occur ``least`` times: column hash.

    Phrases whose hashes are equal count as one, so the result may hold some phrases too many. Tasks count
    their hashes and write them as sorted runs, one for each of so many ranges, and each range is merged by itself.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, size = [], 0

        def runs() -> pa.RecordBatch:
            hashes, n = np.unique(np.concatenate([np.zeros(0, np.uint64), *waiting]), return_counts=True)
            borders = np.searchsorted((hashes >> np.uint64(32)) * np.uint64(ranges) >> np.uint64(32), np.arange(ranges + 1))
            filled = np.flatnonzero(np.diff(borders)).tolist()
            parts = [[values[borders[k] : borders[k + 1]].tobytes() for k in filled] for values in (hashes, n.astype(np.uint32))]
            return pa.RecordBatch.from_arrays([pa.array(filled, pa.int32()), *(pa.array(part, pa.binary()) for part in parts)], ["range", "hashes", "counts"])

        for lang, data in cleaned_texts(batches):
            for words in stretches(lang, data, len(filters)):
                starts, hashes = words.phrases(filters)[-1]
                waiting.append(hashes[starts + len(filters) + 1 > words.seen])
                size += len(waiting[-1])
                if size > HASHES:
                    yield runs()
                    waiting, size = [], 0
        yield runs()

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        here, hashes, counts = None, [], []

        def frequent() -> pa.RecordBatch:
            values, of = np.unique(np.frombuffer(b"".join(hashes), np.uint64), return_inverse=True)
            n = np.bincount(of, np.frombuffer(b"".join(counts), np.uint32), len(values))
            return pa.RecordBatch.from_arrays([pa.array(values[n >= least].view(np.int64))], ["hash"])

        for batch in batches:
            for k, some, n in zip(*(batch.column(i) for i in range(3)), strict=True):
                if k.as_py() != here:
                    yield frequent()
                    here, hashes, counts = k.as_py(), [], []
                hashes.append(some.as_py())
                counts.append(n.as_py())
        yield frequent()

    runs = texts.mapInArrow(count, "range int, hashes binary, counts binary")
    return runs.repartition("range").sortWithinPartitions("range").mapInArrow(merge, "hash long")


def count_phrases(texts: DataFrame, filters: list[HashFilter]) -> DataFrame:
    """How often each phrase of two words or more occurs that the filter of its length has: columns lang, phrase and n."""

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = PhraseCounter(filters)
        for lang, data in cleaned_texts(batches):
            yield from counter.read(lang, data)
        yield from counter.give_up(0)

    return _summed(texts.mapInArrow(task, COUNTS))


def _hash_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        hashes = [Words(lang, word).hashes[0] for lang, word in zip(*(batch.column(k).to_pylist() for k in (0, 1)), strict=True)]
        yield pa.RecordBatch.from_arrays([pa.array(np.array(hashes, np.uint64).view(np.int64))], ["hash"])


def _exact(column: Column | str) -> Column:
    return (F.col(column) if isinstance(column, str) else column).cast("decimal(25,0)")


def collocations(docs: DataFrame, text: str = "text", lang: str = "lang", least: int = 30, kept: int = 2000, covered: int = 80) -> DataFrame:
    """Each language's phrases of two to four words with the highest scores.

    Letters A-Z count as lower case. A phrase never spans one of ``.,;:!?`` or a line break. a is a phrase's
    number of occurrences, ``least`` or more. It is cut in two where its score, floor(2000000 a / (l + r)), is
    lowest, then where the first part is shortest; l and r are the parts' occurrences. A phrase is left out if
    a longer frequent one holds it and has ``covered`` or more hundredths of its occurrences. n counts all words
    of the language. rank goes by score, then a, both descending, then by the phrase's bytes.

    A null language is ``und``; a null or empty text has no words. Repeated rows count each time.
    """
    shared_root(docs.sparkSession)
    texts = docs.select(F.coalesce(F.col(lang).cast("string"), F.lit("und")).alias("lang"), F.col(text).cast("binary").alias("text")).where(F.length("text") > 0)
    words = count_words(texts).checkpoint()
    frequent_words = words.where(F.col("n") >= least)
    filters = [HashFilter(frequent_words.select("lang", F.col("phrase").cast("binary")).mapInArrow(_hash_words, "hash long"))]
    ranges = 64 + (words.agg(F.sum("n")).first()[0] or 0) // HASHES
    for _ in range(1, LONGEST):
        filters.append(HashFilter(frequent_hashes(texts, filters, least, ranges).checkpoint()))
    candidates = count_phrases(texts, filters).where(F.col("n") >= least).withColumn("words", F.split("phrase", " ")).checkpoint()
    counts = frequent_words.union(candidates.select("lang", "phrase", "n"))

    def joined(first: Column | int, length: Column) -> Column:
        return F.concat_ws(" ", F.slice("words", first, length))

    size = F.size("words")
    cuts = F.transform(F.sequence(F.lit(1), size - 1), lambda k: F.struct(k.alias("cut"), joined(1, k).alias("first"), joined(k + 1, size - k).alias("rest")))
    scored = (
        candidates.select("lang", "phrase", F.col("n").alias("a"), F.inline(cuts))
        .join(counts.select("lang", F.col("phrase").alias("first"), F.col("n").alias("l")), ["lang", "first"])
        .join(counts.select("lang", F.col("phrase").alias("rest"), F.col("n").alias("r")), ["lang", "rest"])
        .withColumn("parts", _exact("l") + _exact("r"))
        .withColumn("score", F.expr("cast(cast(a as decimal(25,0)) * 2000000 div parts as bigint)"))
        .groupBy("lang", "phrase", "a")
        .agg(F.min(F.struct("score", "cut", "l", "r")).alias("best"))
    )
    # every phrase inside a longer one, with the longer one's occurrences
    inner = F.flatten(F.transform(F.sequence(F.lit(2), size - 1), lambda k: F.transform(F.sequence(F.lit(1), size - k + 1), lambda i: joined(i, k))))
    inside = candidates.where(size > 2).select("lang", F.explode(F.array_distinct(inner)).alias("phrase"), "n").groupBy("lang", "phrase").agg(F.max("n").alias("longer"))
    alone = scored.join(inside, ["lang", "phrase"], "left").where(F.coalesce(_exact("longer"), F.lit(0)) * 100 < _exact("a") * covered)
    order = "row_number() over (partition by lang order by best.score desc, a desc, phrase)"
    ranked = alone.withColumn("rank", F.expr(order)).where(F.col("rank") <= kept)
    totals = words.groupBy("lang").agg(F.sum("n").alias("total"))
    return ranked.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "best.l", "best.r", F.col("total").alias("n"), F.col("best.score").alias("score"))
