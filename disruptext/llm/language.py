"""Language identification with rank-order profiles of character n-grams.

A language's profile lists its most frequent n-grams (one to three characters) by rank. A document
is ranked the same way and gets the language whose profile is nearest: the sum, over the
document's n-grams, of how many places each is out of place, where an n-gram that the profile lacks
counts as out of place by the whole profile.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

PROFILE_SIZE = 400
UNKNOWN = "und"
NO_LETTERS = re.compile(r"[\W\d_]+")
# Texts are counted together up to about this many characters when profiles are learned.
CHARS_AT_ONCE = 1_000_000


def ngrams(text: str) -> np.ndarray:
    """All one- to three-character n-grams of a text's words, as numbers of 21 bits a character.

    Words are runs of letters in lower case, with a space on either side; no n-gram reaches over a
    space. A text without letters has none.
    """
    words = NO_LETTERS.sub(" ", text.lower()).strip()
    if not any(map(str.isalpha, words)):
        return np.zeros(0, np.int64)
    one = np.frombuffer(f" {words} ".encode("utf-32-le"), np.uint32).astype(np.int64)
    two = one[:-1] << 21 | one[1:]
    three = two[:-1] << 21 | one[2:]
    return np.concatenate([one[one != 32], two, three[one[1:-1] != 32]])


def learn_profiles(labelled: DataFrame, text: str = "text", lang: str = "lang", size: int = PROFILE_SIZE) -> DataFrame:
    """The profile of every language: columns lang, gram, rank (from 0).

    All rows with a text and a language count. Ties in frequency go to the smaller n-gram.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def counted(lang: str, grams: list[np.ndarray]) -> pa.RecordBatch:
            values, n = np.unique(np.concatenate(grams), return_counts=True)
            return pa.RecordBatch.from_arrays([pa.array([lang] * len(values), pa.string()), pa.array(values), pa.array(n)], ["lang", "gram", "n"])

        for batch in batches:
            held: dict[str, list[np.ndarray]] = {}
            sizes: dict[str, int] = {}
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                held.setdefault(lang, []).append(ngrams(text))
                sizes[lang] = sizes.get(lang, 0) + len(text)
                if sizes[lang] > CHARS_AT_ONCE:
                    yield counted(lang, held.pop(lang))
                    del sizes[lang]
            for lang, grams in held.items():
                yield counted(lang, grams)

    rows = labelled.select(F.col(lang).cast("string").alias("lang"), F.col(text).alias("text")).dropna()
    counts = rows.mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram"))
    return counts.withColumn("rank", rank - 1).where(F.col("rank") < size).select("lang", "gram", "rank")


class Profiles:
    """Profiles of all languages side by side, to compare a document with all of them at once."""

    def __init__(self, rows: list[tuple[str, int, int]], size: int):
        self.size = size
        self.langs = sorted({lang for lang, _, _ in rows})
        self.grams = np.unique(np.array([gram for _, gram, _ in rows], np.int64))
        column = {lang: k for k, lang in enumerate(self.langs)}
        self.ranks = np.full((len(self.grams) + 1, len(self.langs)), -1)
        for lang, gram, rank in rows:
            self.ranks[np.searchsorted(self.grams, gram), column[lang]] = rank

    def nearest(self, text: str | None) -> tuple[str, float]:
        """The language and how near it is: 1 minus the distance as a share of the largest possible."""
        grams, counts = np.unique(ngrams(text or ""), return_counts=True)
        if not len(grams) or not self.langs:
            return UNKNOWN, 0.0
        top = grams[np.argsort(-counts, kind="stable")[: self.size]]
        at = np.searchsorted(self.grams, top)
        at[self.grams[np.minimum(at, len(self.grams) - 1)] != top] = len(self.grams)
        ranks = self.ranks[at]
        places = np.where(ranks < 0, self.size, np.abs(ranks - np.arange(len(top))[:, None])).sum(axis=0)
        best = int(places.argmin())
        return self.langs[best], 1 - float(places[best]) / (self.size * len(top))


def detect_language(docs: DataFrame, profiles: DataFrame, text: str = "text", into: str = "language", size: int = PROFILE_SIZE) -> DataFrame:
    """``docs`` with a struct column ``into`` of the nearest language and its score from 0 to 1.

    ``profiles`` comes from ``learn_profiles``; it has ``size`` rows per language, so it is small
    and sent to every task. The whole text counts. A null text, one without letters, or an empty
    set of profiles gives language "und" and score 0. Equally near languages go to the first by
    name. Rows are judged one by one: repeated rows get equal results, other columns pass through,
    and a column that is already named ``into`` is replaced.
    """
    rows = [tuple(r) for r in profiles.select("lang", "gram", "rank").collect()]

    @F.arrow_udf(T.StructType().add("lang", T.StringType()).add("score", T.DoubleType()))
    def nearest(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known = Profiles(rows, size)
        for batch in batches:
            found = [known.nearest(text.as_py()) for text in batch]
            langs, scores = zip(*found, strict=True) if found else ((), ())
            yield pa.StructArray.from_arrays([pa.array(langs, pa.string()), pa.array(scores, pa.float64())], ["lang", "score"])

    return docs.withColumn(into, nearest(F.col(text)))
