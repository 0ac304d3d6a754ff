"""URL filtering by rules for hosts and paths, and by a weighted vocabulary.

One Aho-Corasick automaton finds all terms of the vocabulary in a URL. A term counts only as a
whole word, with no letter right before or after it, after percent signs are decoded. One strict
term, or several different soft terms, reject the URL. Forms of one word count as one term. Rules
that name a host and a path come first.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from urllib.parse import unquote

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Terms that reject a URL by themselves. Forms of one term are parted by slashes; an underscore is any gap between words.
STRICT = """
porn/porno/pornos/pornography xxx hentai milf/milfs camgirl/camgirls sexcam/sexcams livesex free_sex/sexo_gratis/sexe_gratuit
pornhub xvideos xhamster xnxx redtube youporn sexkontakte putas
casino/casinos/kasino onlinecasino/onlinecasinos casinoonline livecasino sportsbook/sportsbooks free_bet/free_bets free_spins
apuestas scommesse sportwetten paris_sportifs
viagra cialis levitra kamagra cheap_pills/diet_pills no_prescription
warez keygen/keygens link_farm/link_farms/linkfarm click_farm/click_farms spam_farm/spam_farms
""".split()
# Terms that reject a URL only together: each also has harmless uses.
SOFT = """
adult/adults sex/sexy/sexo/sexe nude/nudes/naked/nackt/desnuda/desnudas erotic/erotica/erotik/erotico/erotique escort/escorts
webcam/webcams dating/hookup/hookups
bet/bets/betting/wetten gambling poker roulette/ruleta slots jackpot/jackpots bonus/bonuses lottery/lotto/loteria/lotterie
ad/ads/adverts adserver affiliate/affiliates banner/banners popup/popups tracker/trackers/tracking/track spam
loan/loans payday replica/replicas
""".split()
SOFT_LIMIT = 2
GAP = re.compile(r"[\W_]+")


class Terms:
    """The automaton over both kinds of terms."""

    def __init__(self, strict: Sequence[str], soft: Sequence[str]):
        self.finder = ahocorasick.Automaton()
        for is_strict, terms in ((False, soft), (True, strict)):
            for term in terms:
                for form in term.lower().split("/"):
                    form = form.replace("_", " ")
                    self.finder.add_word(form, (form, term, is_strict))
        self.finder.make_automaton()

    def hits(self, url: str) -> tuple[int, int]:
        """How many different strict and soft terms stand in the URL as whole words."""
        url, found = GAP.sub(" ", unquote(url).lower()), set()
        for end, (form, term, is_strict) in self.finder.iter(url) if len(self.finder) else ():
            start = end + 1 - len(form)
            if not url[max(start - 1, 0) : start].isalpha() and not url[end + 1 : end + 2].isalpha():
                found.add((term, is_strict))
        strict = sum(is_strict for _, is_strict in found)
        return strict, len(found) - strict


def rule_for(host: Column, path: Column, rules: Sequence[tuple[str, str, str]]) -> Column:
    """The longest fitting rule as a struct of rule and action, or null.

    rules: (action, host, path). A rule fits its host and all subdomains if the path starts with the
    rule's. Of equally long rules the first wins.
    """
    fitting = [
        F.when(((host == h) | host.endswith("." + h)) & path.startswith(p), F.struct(F.lit(h + p).alias("rule"), F.lit(action).alias("action")))
        for action, h, p in sorted(rules, key=lambda r: -len(r[1] + r[2]))
    ]
    return F.coalesce(*fitting) if fitting else F.lit(None).cast("struct<rule:string,action:string>")


def judge_urls(
    pages: DataFrame,
    rules: Sequence[tuple[str, str, str]] = (),
    url: str = "url",
    strict: Sequence[str] = STRICT,
    soft: Sequence[str] = SOFT,
    soft_limit: int = SOFT_LIMIT,
) -> DataFrame:
    """``pages`` with columns host, path, rule, strict_hits, soft_hits and verdict (allow or block).

    The host is what follows the first "://", with A-Z in lower case, up to a slash, question mark
    or number sign; the path follows up to a question mark or number sign. A null URL or one
    without "://" has an empty host and path. A null URL has no terms and is allowed. The verdict is
    that of the longest fitting rule, else the vocabulary's. Terms are written as in ``STRICT``. Rows are judged one by one; columns
    with these names are replaced, others pass through.
    """

    @F.arrow_udf(T.StructType().add("strict", T.IntegerType()).add("soft", T.IntegerType()))
    def hits(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        terms = Terms(strict, soft)
        for batch in batches:
            found = [terms.hits(u.as_py() or "") for u in batch]
            yield pa.StructArray.from_arrays([pa.array([x[k] for x in found], pa.int32()) for k in (0, 1)], ["strict", "soft"])

    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    whole = F.coalesce(F.col(url), F.lit(""))
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    host, path = F.translate(F.regexp_extract(whole, parts, 1), upper, upper.lower()), F.regexp_extract(whole, parts, 2)
    # everything is taken from the URL before a column is replaced: the URL itself may be named "path"
    judged = pages.withColumns({"_hits": hits(F.col(url)), "host": host, "path": path})
    judged = judged.withColumn("_rule", rule_for(F.col("host"), F.col("path"), rules))
    by_terms = F.when((F.col("_hits.strict") > 0) | (F.col("_hits.soft") >= soft_limit), "block").otherwise("allow")
    return judged.withColumns(
        {
            "rule": F.col("_rule.rule"),
            "strict_hits": F.col("_hits.strict"),
            "soft_hits": F.col("_hits.soft"),
            "verdict": F.coalesce(F.col("_rule.action"), by_terms),
        }
    ).drop("_hits", "_rule")
