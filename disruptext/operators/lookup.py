"""Token-level lookups against a lexicon: stop-word removal, lemmatisation, dictionary reduction.

A lookup keeps token order and repeats, because the features downstream are counts, so
``array_except`` and ``array_intersect`` (which deduplicate) are never used. The plan is:

1. ``posexplode_outer`` the token array, keeping rows whose array is empty or null;
2. join the lexicon: broadcast when its row count is within ``BROADCAST_ROWS`` (the lexicons
   have a fixed size, so this is the normal path), a shuffle join with adaptive skew handling
   otherwise;
3. regroup by the row key, sorting the surviving tokens by position.

The regroup needs no shuffle when the input is already hash-partitioned by its key, which is
the case after the deduplicating aggregations of the corpus plans. A map literal in the plan
would avoid the join, but Spark looks up map literals by a linear scan, so it only suits a few
dozen entries.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest lexicon, in rows, that is shipped to every task instead of shuffled.
BROADCAST_ROWS = 2_000_000

REPLACE = "replace"   # token -> its value, unknown tokens kept (lemmatisation)
LOOKUP = "lookup"     # token -> its value, unknown tokens dropped (dictionary reduction)
REMOVE = "remove"     # listed tokens dropped, others kept (stop words)
KEEP = "keep"         # listed tokens kept unchanged, others dropped (form filter)


def first_line_wins(lexicon: DataFrame, key: str, value: str, order: str = "ord") -> DataFrame:
    """One row per ``key`` with the ``value`` of its lowest ``order`` line, as columns token, value."""
    return lexicon.groupBy(F.col(key).alias("_lex_token")).agg(
        F.min_by(F.col(value), F.col(order)).alias("_lex_value")
    )


def word_set(words: DataFrame, col: str = "word", trim: bool = True) -> DataFrame:
    """Distinct words of a list, as columns token, value; values are trimmed of spaces by default."""
    w = F.trim(F.col(col)) if trim else F.col(col)
    return words.select(w.alias("_lex_token")).where(F.col("_lex_token").isNotNull()).distinct().select(
        "_lex_token", F.lit(True).alias("_lex_value")
    )


@dataclass(frozen=True)
class Lexicon:
    """A lexicon of (token, value) rows and whether its checked size allows a broadcast."""

    df: DataFrame
    broadcast: bool
    rows: int


def sized_for_join(lexicon: DataFrame, max_rows: int = BROADCAST_ROWS) -> Lexicon:
    """Count the lexicon once and decide between a broadcast and a shuffle join."""
    n = lexicon.count()
    return Lexicon(lexicon, n <= max_rows, n)


def map_tokens(df: DataFrame, keys: list[str], tokens, lexicon: Lexicon, mode: str, out: str = "tokens") -> DataFrame:
    """Apply a lexicon to the token array ``tokens`` of each row of ``df``.

    ``df`` must be unique on ``keys``; ``lexicon`` comes from :func:`first_line_wins` or
    :func:`word_set`, passed through :func:`sized_for_join`. Returns
    ``keys`` plus ``out``, the mapped tokens in their original order; a null array stays null.
    """
    return map_tokens_chain(df, keys, tokens, [(lexicon, mode)], out)


def apply_steps(exploded: DataFrame, steps: list[tuple[Lexicon, str]], token: str = "_t0") -> tuple[DataFrame, Column]:
    """Join a chain of lexicons to one-token-per-row data; returns it and the final token column.

    Each step sees the token the previous step produced; a token dropped by one step (null)
    is gone for the next, and a produced value is never looked up again by the same step.
    """
    cur, col = exploded, token
    for i, (lexicon, mode) in enumerate(steps):
        lex = lexicon.df.select(F.col("_lex_token").alias(f"_k{i}"), F.col("_lex_value").alias(f"_v{i}"))
        if lexicon.broadcast:
            lex = F.broadcast(lex)
        cur = cur.join(lex, cur[col] == lex[f"_k{i}"], "left")
        nxt = f"_s{i + 1}"
        cur = cur.withColumn(nxt, _mapped(mode, F.col(col), F.col(f"_v{i}"))).drop(f"_k{i}", f"_v{i}")
        col = nxt
    return cur, F.col(col)


def map_tokens_chain(df: DataFrame, keys: list[str], tokens, steps: list[tuple[Lexicon, str]], out: str = "tokens") -> DataFrame:
    """Apply several lookups in turn with one explode and one regroup."""
    tok = F.col(tokens) if isinstance(tokens, str) else tokens
    cur = df.select(*keys, tok.isNull().alias("_null"), F.posexplode_outer(tok).alias("_pos", "_t0"))
    cur, new = apply_steps(cur, steps)
    kept = F.when(new.isNotNull(), F.struct(F.col("_pos"), new.alias("t")))
    grouped = cur.groupBy(*keys).agg(
        F.first("_null").alias("_null"),
        F.sort_array(F.collect_list(kept)).alias("_kept"),
    )
    return grouped.select(*keys, F.when(~F.col("_null"), F.transform("_kept", lambda s: s["t"])).alias(out))


def remove_stop_words(df: DataFrame, keys: list[str], tokens, stop_words: Lexicon, out: str = "tokens") -> DataFrame:
    """Tokens without the listed stop words; the others keep their order and repeats."""
    return map_tokens(df, keys, tokens, stop_words, REMOVE, out)


def lemmatize(df: DataFrame, keys: list[str], tokens, lemmas: Lexicon, out: str = "tokens") -> DataFrame:
    """Each token replaced once by its first-listed lemma; unknown tokens kept."""
    return map_tokens(df, keys, tokens, lemmas, REPLACE, out)


def keep_dictionary_words(df: DataFrame, keys: list[str], tokens, forms: Lexicon, out: str = "tokens") -> DataFrame:
    """Only the tokens that are listed forms, unchanged."""
    return map_tokens(df, keys, tokens, forms, KEEP, out)


def reduce_to_dictionary(df: DataFrame, keys: list[str], tokens, dictionary: Lexicon, out: str = "tokens") -> DataFrame:
    """Listed tokens replaced by their lemma, every other token dropped."""
    return map_tokens(df, keys, tokens, dictionary, LOOKUP, out)


def _mapped(mode: str, tok: Column, val: Column) -> Column:
    if mode == REPLACE:
        return F.coalesce(val, tok)
    if mode == LOOKUP:
        return val
    if mode == REMOVE:
        return F.when(val.isNull(), tok)
    if mode == KEEP:
        return F.when(val.isNotNull(), tok)
    raise ValueError(f"unknown lookup mode {mode!r}")
