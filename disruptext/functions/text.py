"""Column expressions that clean and measure text.

Every function takes and returns a ``Column`` built only from Spark's native expressions, so the
work stays inside the JVM and whole-stage code generation. None of them needs a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII whitespace: space, tab, LF, CR, FF and VT; U+00A0 is not in it. Java's predefined
# classes are ASCII-only unless UNICODE_CHARACTER_CLASS is set, and they match faster than the
# same set spelled out: \s is [ \t\n\x0B\f\r] and \W is [^a-zA-Z0-9_].
ASCII_SPACE = "\\s"
NOT_ASCII_SPACE = "\\S"
NOT_ASCII_WORD = "\\W"

# HTML entities decoded by html_to_text, in the order they are applied; &amp; must come last
# so that an escaped entity such as &amp;lt; decodes once, to &lt;.
HTML_ENTITIES = [
    ("&lt;", "<"),
    ("&gt;", ">"),
    ("&quot;", '"'),
    ("&#39;", "'"),
    ("&nbsp;", "\u00a0"),
    ("&copy;", "\u00a9"),
    ("&middot;", "\u00b7"),
    ("&amp;", "&"),
]


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def html_to_text(c, tag_sep: str = " ") -> Column:
    """Visible text of an HTML page without a DOM parser.

    Scripts and styles go first, since a script string may hold a closing tag; then comments,
    then every remaining tag. Each removed piece becomes ``tag_sep``. Entities are decoded with
    ``&amp;`` last, ASCII whitespace runs become one space and the ends are trimmed.
    """
    c = _col(c)
    c = F.regexp_replace(c, r"(?is)<script\b[^>]*>.*?</script\s*>", tag_sep)
    c = F.regexp_replace(c, r"(?is)<style\b[^>]*>.*?</style\s*>", tag_sep)
    c = F.regexp_replace(c, r"(?s)<!--.*?-->", tag_sep)
    c = F.regexp_replace(c, r"<[^>]*>", tag_sep)
    for entity, char in HTML_ENTITIES:
        c = F.replace(c, F.lit(entity), F.lit(char))
    return F.trim(F.regexp_replace(c, ASCII_SPACE + "+", " "))


def squeeze_whitespace(c) -> Column:
    """Empty the blank lines, then turn runs of two or more whitespace characters into one space.

    Lines end only at LF (``(?d)``), a blank run may span several lines, and a lone whitespace
    character, a lone LF included, is kept.
    """
    c = F.regexp_replace(_col(c), "(?md)^" + ASCII_SPACE + "*$", "")
    return F.regexp_replace(c, ASCII_SPACE + "{2,}", " ")


def normalize_text(c, unicode: bool = False) -> Column:
    """Lower-case words separated by single spaces.

    ASCII mode keeps ``[a-z0-9_]`` only, so accented letters split words. Unicode mode keeps
    letters, digits and ``_`` of any script; it lower-cases first so that the result is stable
    under a second application.
    """
    c = _col(c)
    if unicode:
        return F.trim(F.regexp_replace(F.lower(c), r"[^\p{L}\p{N}_]+", " "))
    return F.trim(F.lower(F.regexp_replace(c, NOT_ASCII_WORD + "+", " ")))


def letters_only(c) -> Column:
    """Delete every character except ASCII letters and the space; nothing is inserted."""
    return F.regexp_replace(_col(c), r"[^\p{Alpha} ]", "")


def split_words(c) -> Column:
    """Tokens of a space-separated text; empty tokens are dropped, null stays null."""
    return F.filter(F.split(_col(c), " "), lambda t: t != "")


def join_words(c) -> Column:
    """Tokens joined by single spaces."""
    return F.array_join(_col(c), " ")


def word_count(c) -> Column:
    """Number of maximal runs of non-whitespace characters; null stays null."""
    return F.regexp_count(_col(c), F.lit(NOT_ASCII_SPACE + "+"))


def char_count(c) -> Column:
    """Length in Unicode code points."""
    return F.length(_col(c))


def concat_fields(*cols, sep: str = " ") -> Column:
    """Fields joined by ``sep``, nulls skipped, values not trimmed."""
    return F.concat_ws(sep, *[_col(c) for c in cols])


def snippet(c, n: int = 150) -> Column:
    """The text cut to ``n`` code points, the closing ``...`` included."""
    c = _col(c)
    return F.when(F.length(c) > n, F.concat(F.substring(c, 1, n - 3), F.lit("..."))).otherwise(c)


def to_double_or_zero(c) -> Column:
    """Parse a decimal, reading the empty string as 0.0."""
    c = _col(c)
    return F.when(c == "", F.lit(0.0)).otherwise(c.cast("double"))


def label_from_flag(c) -> Column:
    """1.0 when the flag text contains ``true`` (case-sensitive), 0.0 otherwise, null for null."""
    return _col(c).cast("string").contains("true").cast("double")


def token_count(c) -> Column:
    """Number of space-separated tokens of a normalised text."""
    return F.size(split_words(c))
