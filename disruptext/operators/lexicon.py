"""Vocabulary building: term and stem counts, ranked vocabularies and expanded dictionaries."""

from __future__ import annotations

import math
import re

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from disruptext.functions.text import split_words
from disruptext.operators.lookup import sized_for_join

# Suffixes the stemmer strips, longest match first; a stem keeps at least MIN_STEM characters.
STEM_SUFFIXES = ["are", "ando", "ano", "ato", "ati", "a", "e", "i", "o"]
MIN_STEM = 3


def term_frequencies(texts: DataFrame, text: str = "text") -> DataFrame:
    """term, n: occurrences of each space-separated token over all texts.

    The count is partially aggregated in every task before the shuffle, so very frequent terms
    cost no more than rare ones.
    """
    return count_terms(texts.select(F.explode(split_words(text)).alias("term")))


def count_terms(tokens: DataFrame) -> DataFrame:
    """term, n from one row per token."""
    return tokens.groupBy("term").agg(F.count(F.lit(1)).alias("n"))


def stem_frequencies(texts: DataFrame, text: str = "text", suffixes: list[str] = STEM_SUFFIXES,
                     min_stem: int = MIN_STEM) -> DataFrame:
    """stem, n: token counts merged by stem; stems are computed once per distinct token.

    The stem of a token drops its longest listed suffix when at least ``min_stem`` characters
    remain, and is the token itself otherwise.
    """
    counts = term_frequencies(texts, text)
    alternation = "|".join(re.escape(s) for s in sorted(set(suffixes), key=len, reverse=True))
    suffix = F.regexp_extract(F.col("term"), f"({alternation})$", 1)
    keep = F.length("term") - F.length(suffix)
    stem = F.when((F.length(suffix) > 0) & (keep >= min_stem), F.expr("substring(term, 1, length(term) - length(_suf))"))
    stems = counts.withColumn("_suf", suffix).select(F.coalesce(stem, F.col("term")).alias("stem"), "n")
    return stems.groupBy("stem").agg(F.sum("n").alias("n"))


def top_terms(freq: DataFrame, k: int = 245, min_count: int = 1, allow: DataFrame | None = None) -> DataFrame:
    """rank, term, n: the k most frequent terms, ties by term; an optional allow-list first.

    The order-and-limit runs as a top-k in every task, so only k rows per task move; the rank
    is numbered over those k rows.
    """
    f = freq.where(F.col("n") >= min_count)
    if allow is not None:
        f = f.join(allow.select(F.col(allow.columns[0]).alias("term")).distinct(), "term", "left_semi")
    top = f.orderBy(F.desc("n"), "term").limit(k)
    w = Window.orderBy(F.desc("n"), "term")
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "term", F.col("n").cast("long"))


def expand_dictionary(vocabulary: DataFrame, lemmas: DataFrame) -> DataFrame:
    """ord, form, lemma: each term (rank order) to itself, then each of its forms (lemma order).

    Nothing is deduplicated. The vocabulary is small and broadcast after a size check; the
    output numbering adds per-term offsets (a window over the vocabulary only) to a position
    inside each term, so no step orders the whole output in one task.
    """
    vocab = sized_for_join(vocabulary.select("rank", F.col("term")))
    v = F.broadcast(vocab.df) if vocab.broadcast else vocab.df
    forms = lemmas.select(F.col("ord").alias("lord"), "lemma", "form").join(v, F.col("lemma") == F.col("term"))
    per_term = forms.groupBy("term").agg(F.count(F.lit(1)).alias("k"))
    sizes = vocabulary.select("rank", "term").join(per_term, "term", "left").select(
        "rank", "term", (F.coalesce("k", F.lit(0)) + 1).alias("size")
    )
    before = Window.orderBy("rank").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("term", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("off"))
    within = Window.partitionBy("term").orderBy("lord")
    inflected = forms.select("term", "form", (F.row_number().over(within) + 1).alias("pos"))
    identity = vocabulary.select("term", F.col("term").alias("form"), F.lit(1).alias("pos"))
    rows = identity.unionByName(inflected).join(offsets, "term")
    return rows.select((F.col("off") + F.col("pos")).cast("long").alias("ord"), "form", F.col("term").alias("lemma"))


def heavy_hitters(texts: DataFrame, text: str = "text", support: float = 1e-3, error: float = 5e-4) -> DataFrame:
    """term, n_est for every term with count >= support * T among T tokens, n_est within error * T.

    Each task keeps a frequent-items sketch of bounded size, and only the sketches are shuffled,
    never a count for every term. A sketch overstates a count by at most 3.5 * T over its size, so
    no term below (support - error) * T is returned.
    """
    size = math.ceil(3.5 / error)
    most = math.ceil(1 / (support - error))
    terms = texts.select(F.explode(split_words(text)).alias("term"))
    sketch = terms.agg(F.expr(f"approx_top_k(term, {most}, {size})").alias("top"), F.count("*").alias("total"))
    found = sketch.select(F.explode("top").alias("top"), "total").where(F.col("top.count") >= support * F.col("total"))
    return found.select(F.col("top.item").alias("term"), F.col("top.count").alias("n_est"))
