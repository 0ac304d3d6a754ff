"""Alert documents and topic flags.

An alert's document is its title followed by its entries in entry-id order. One alert may hold
a large share of all entries, so no step gathers an alert's raw entries into one task: entries
are first grouped by ``(alert_id, chunk)``, where a chunk is a fixed range of ``2**CHUNK_BITS``
entry ids, and only the per-chunk strings meet in the per-alert step. Copies of an entry row
(same ``entry_id``) are removed inside the chunk groups by a hashed set collection, and entries of
alerts missing from the alerts table fall away because their group has no title part.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from disruptext.functions.text import split_words
from disruptext.operators.lookup import KEEP, LOOKUP, Lexicon, apply_steps
from disruptext.topics import CAUSE_TOPICS, INFRASTRUCTURE_TOPICS

CHUNK_BITS = 10

TITLE, ENTRY = 0, 1


def pieces(alerts: DataFrame, entries: DataFrame, clean: Callable[[Column], Column] | None = None) -> DataFrame:
    """Titles and entries as one table of pieces: alert_id, kind, chunk, entry_id, piece.

    ``clean`` is applied to each piece before anything is shuffled, so the shuffle carries the
    cleaned text rather than the raw one.
    """
    titles = alerts.select(
        "alert_id",
        F.lit(TITLE).alias("kind"),
        F.lit(0).cast("long").alias("chunk"),
        F.lit(0).cast("long").alias("entry_id"),
        F.col("title").alias("piece"),
    )
    ents = entries.select(
        "alert_id",
        F.lit(ENTRY).alias("kind"),
        F.shiftright(F.col("entry_id"), CHUNK_BITS).alias("chunk"),
        "entry_id",
        F.col("entry").alias("piece"),
    )
    raw = titles.unionByName(ents)
    if clean is None:
        return raw
    return raw.select("alert_id", "kind", "chunk", "entry_id", clean(F.col("piece")).alias("piece"))


def _chunks(p: DataFrame) -> DataFrame:
    """One row per (alert_id, kind, chunk): its distinct pieces sorted by entry id."""
    return p.groupBy("alert_id", "kind", "chunk").agg(
        F.sort_array(F.collect_set(F.struct("entry_id", "piece"))).alias("items")
    )


def _join_non_null(items: Column, sep: str = " ") -> Column:
    vals = F.filter(F.transform(items, lambda s: s["piece"]), lambda v: v.isNotNull())
    return F.when(F.size(vals) > 0, F.array_join(vals, sep))


def _per_alert(chunks: DataFrame, part: Column, extra: list[Column] | None = None) -> DataFrame:
    """Gather the chunk strings of each alert in order; keep only alerts that have a title part."""
    agg = chunks.groupBy("alert_id").agg(
        F.array_sort(F.collect_list(F.struct("kind", "chunk", part.alias("s")))).alias("parts"),
        *(extra or []),
    )
    return agg.where(F.exists("parts", lambda s: s["kind"] == TITLE))


def assemble_documents(alerts: DataFrame, entries: DataFrame, sep: str = " ") -> DataFrame:
    """alert_id, document, n_entries for every distinct alert of ``alerts``.

    The document is the title, then each distinct entry by ascending entry_id, joined by
    ``sep``; null pieces are skipped, empty ones kept. n_entries counts distinct entry ids,
    null entries included.
    """
    ch = _chunks(pieces(alerts, entries))
    per = _per_alert(
        ch,
        _join_non_null(F.col("items"), sep),
        [F.sum(F.when(F.col("kind") == ENTRY, F.size("items")).otherwise(0)).alias("n_entries")],
    )
    return per.select(
        "alert_id",
        F.concat_ws(sep, F.transform("parts", lambda s: s["s"])).alias("document"),
        F.col("n_entries").cast("long").alias("n_entries"),
    )


def chunk_texts(
    alerts: DataFrame | None,
    entries: DataFrame | None,
    clean: Callable[[Column], Column],
    steps: list[tuple[Lexicon, str]],
) -> DataFrame:
    """alert_id, kind, chunk, text: the mapped tokens of each title and each chunk of entries.

    ``clean`` turns a piece into space-separated tokens (for example normalize_text); tokens
    never span pieces, so cleaning each piece alone equals cleaning the joined document. A title
    always leaves a row, so an alert whose tokens all drop still has its title part.

    Where the chain keeps only listed tokens, they are looked up before anything is shuffled, so the
    shuffle to the chunk groups carries only the few that survive. Otherwise nearly all survive, and
    whole pieces take far less room than rows of single tokens: they move first.
    """
    spark = (alerts if alerts is not None else entries).sparkSession
    if alerts is None:
        alerts = spark.createDataFrame([], "alert_id long, title string")
    if entries is None:
        entries = spark.createDataFrame([], "alert_id long, entry_id long, entry string")
    p = pieces(alerts, entries, clean)
    if any(mode in (LOOKUP, KEEP) for _, mode in steps):
        source, order, tokens = p, ["entry_id", "_pos"], split_words(F.col("piece"))
    else:
        source, order, tokens = _chunks(p), ["_pos"], split_words(F.array_join("items.piece", " "))
    exploded = source.select("alert_id", "kind", "chunk", *order[:-1], F.posexplode_outer(tokens).alias("_pos", "_t0"))
    cur, new = apply_steps(exploded, steps)
    kept = cur.where(new.isNotNull() | (F.col("kind") == TITLE))
    # copies of an entry row give identical items, which the set removes
    item = F.when(new.isNotNull(), F.struct(*order, new.alias("t")))
    grouped = kept.groupBy("alert_id", "kind", "chunk").agg(F.sort_array(F.collect_set(item)).alias("items"))
    return grouped.select("alert_id", "kind", "chunk", F.array_join("items.t", " ").alias("text"))


def piece_tokens(
    alerts: DataFrame,
    entries: DataFrame,
    clean: Callable[[Column], Column],
    steps: list[tuple[Lexicon, str]],
) -> DataFrame:
    """alert_id, term: the tokens of :func:`chunk_texts` one by one, to count them; no text is put together again."""
    distinct = pieces(alerts, entries, clean).groupBy("alert_id", "kind", "chunk").agg(F.collect_set(F.struct("entry_id", "piece")).alias("items"))
    tokens = distinct.select("alert_id", F.explode("items.piece").alias("piece")).select("alert_id", F.explode(split_words("piece")).alias("_t0"))
    cur, new = apply_steps(tokens, steps)
    # a lexicon may replace a token by several words
    return cur.select("alert_id", F.explode(split_words(new)).alias("term"))


def alert_texts(chunks: DataFrame) -> DataFrame:
    """alert_id, text: the chunk texts of each alert in order, for alerts that have a title part."""
    per = _per_alert(chunks, F.col("text"))
    return per.select(
        "alert_id",
        F.concat_ws(" ", F.filter(F.transform("parts", lambda s: s["s"]), lambda v: v != "")).alias("text"),
    )


def token_documents(
    alerts: DataFrame,
    entries: DataFrame | None,
    clean: Callable[[Column], Column],
    steps: list[tuple[Lexicon, str]],
) -> DataFrame:
    """alert_id, text: each distinct alert's cleaned document after a chain of lexicon lookups."""
    return alert_texts(chunk_texts(alerts, entries, clean, steps))


def dictionary_coverage(alerts: DataFrame, entries: DataFrame, forms: Lexicon) -> DataFrame:
    """alert_id, n_tokens, n_kept, coverage: how many normalised tokens are dictionary forms.

    Counts add up, so each chunk is counted where it was grouped and only the per-chunk counts
    meet per alert.
    """
    from disruptext.functions.text import normalize_text

    ch = _chunks(pieces(alerts, entries, lambda c: normalize_text(c)))
    tok = ch.select("alert_id", "kind", "chunk", F.explode_outer("items").alias("it")).select(
        "alert_id", "kind", "chunk", F.explode_outer(split_words(F.col("it.piece"))).alias("tok")
    )
    lex = forms.df.select(F.col("_lex_token").alias("_form"))
    lex = F.broadcast(lex) if forms.broadcast else lex
    j = tok.join(lex, tok["tok"] == lex["_form"], "left")
    per_chunk = j.groupBy("alert_id", "kind", "chunk").agg(
        F.count("tok").alias("n_tokens"), F.count("_form").alias("n_kept")
    )
    per_alert = per_chunk.groupBy("alert_id").agg(
        F.sum("n_tokens").alias("n_tokens"),
        F.sum("n_kept").alias("n_kept"),
        F.bool_or(F.col("kind") == TITLE).alias("_present"),
    ).where("_present")
    return per_alert.select(
        "alert_id",
        F.col("n_tokens").cast("long"),
        F.col("n_kept").cast("long"),
        F.try_divide(F.col("n_kept"), F.col("n_tokens")).cast("double").alias("coverage"),
    )


def distinct_alerts(alerts: DataFrame, *cols: str) -> DataFrame:
    """One row per alert_id; rows repeating an alert_id are exact copies."""
    return alerts.select("alert_id", *cols).dropDuplicates(["alert_id"])


def link_flags(links: DataFrame, id_col: str, topics: dict[str, int]) -> DataFrame:
    """alert_id and one boolean per topic, true when a link to the topic's id exists.

    Links are filtered to the topic ids at the scan and aggregated per alert before any join,
    so repeated links and other ids change nothing and rows never multiply.
    """
    ids = list(topics.values())
    rel = links.select("alert_id", id_col).where(F.col(id_col).isin(ids))
    return rel.groupBy("alert_id").agg(*[F.bool_or(F.col(id_col) == v).alias(t) for t, v in topics.items()])


def attach_flags(alert_ids: DataFrame, flags: DataFrame, topics: list[str]) -> DataFrame:
    """Left-join per-alert flags, reading a missing link as false."""
    j = alert_ids.join(flags, "alert_id", "left")
    return j.select(*[c for c in alert_ids.columns], *[F.coalesce(F.col(t), F.lit(False)).alias(t) for t in topics])


def category_flags(alert_ids: DataFrame, categories: DataFrame, topics: dict[str, int] = CAUSE_TOPICS) -> DataFrame:
    """The cause flags of each alert of ``alert_ids``."""
    return attach_flags(alert_ids, link_flags(categories, "category_id", topics), list(topics))


def infrastructure_flags(
    alert_ids: DataFrame, infrastructures: DataFrame, topics: dict[str, int] = INFRASTRUCTURE_TOPICS
) -> DataFrame:
    """The infrastructure flags of each alert of ``alert_ids``."""
    return attach_flags(alert_ids, link_flags(infrastructures, "infrastructure_id", topics), list(topics))


def topic_flags(alert_ids: DataFrame, categories: DataFrame, infrastructures: DataFrame | None) -> DataFrame:
    """All seven flags (or the three cause flags when ``infrastructures`` is None)."""
    out = category_flags(alert_ids, categories)
    if infrastructures is not None:
        out = infrastructure_flags(out, infrastructures)
    return out


def to_long(df: DataFrame, id_cols: list[str], topics: list[str], topic_col: str = "topic", value_col: str = "label") -> DataFrame:
    """One row per id and topic, from one flag column per topic."""
    return df.unpivot(id_cols, topics, topic_col, value_col)


def select_by_ids(df: DataFrame, ids: DataFrame, keep: bool = True, key: str = "alert_id") -> DataFrame:
    """Rows of ``df`` whose key is (``keep``) or is not on the id list; null ids match nothing.

    The list is deduplicated first (partially, map-side), so an id repeated many times does not
    skew the join.
    """
    lst = ids.select(F.col(key)).where(F.col(key).isNotNull()).distinct()
    return df.join(lst, key, "left_semi" if keep else "left_anti")
