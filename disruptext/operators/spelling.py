"""Corrections of unknown words by the dictionary form one edit away.

Two words differ by one character only if leaving out at most one character of each can make them equal. So
words and forms meet in an equality join on what is left of them, and no word is compared with every form.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def shortened(word: Column) -> Column:
    """The word itself and every string that one left-out character makes of it, each once."""
    places = F.sequence(F.lit(1), F.greatest(F.length(word), F.lit(1)))
    return F.array_distinct(F.concat(F.array(word), F.transform(places, lambda i: F.concat(F.substring(word, F.lit(1), i - 1), F.substring(word, i + 1, F.length(word))))))


def one_edit_away(words: DataFrame, dictionary: DataFrame) -> DataFrame:
    """The words that have a dictionary form one inserted, deleted or replaced character away, with that form's line.

    words: distinct words in column word, with any other columns. dictionary: ord, form and lemma. Of several
    forms the one on the first line counts. Characters are Unicode code points. Words much longer than any form,
    and null ones, have none.
    """
    longest = dictionary.agg(F.max(F.length("form"))).first()[0] or 0
    forms = dictionary.select("ord", "form", "lemma", F.explode(shortened(F.col("form"))).alias("part"))
    asked = words.select("word").where(F.length("word") <= longest + 1).select("word", F.explode(shortened(F.col("word"))).alias("part"))
    near = asked.join(forms, "part").where(F.levenshtein("word", "form") == 1)
    best = near.groupBy("word").agg(F.min(F.struct("ord", "form", "lemma")).alias("line"))
    return words.join(best, "word").select(*words.columns, "line.form", "line.lemma")
