"""Personal data in text: e-mail and IP addresses, payment cards and phone numbers, also disguised.

Identifiers are found in the text as it stands and once more after transducers have undone common
disguises: look-alike letters and digits of other scripts, digits written as words, and "at" and
"dot" in place of the signs. Each transducer keeps the source position of every character, so what
is found in the rewritten text is reported, and can be removed, where it stands in the source.
"""

from __future__ import annotations

import re
from bisect import bisect_left
import unicodedata
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

KINDS = ("email", "ip", "card", "phone")
SPANS = T.ArrayType(T.StructType().add("kind", T.StringType()).add("start", T.LongType()).add("end", T.LongType()).add("disguised", T.BooleanType()))

LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
# A number starts where no digit stands before it: within a run of digits no later start can match either.
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

# Cyrillic and Greek letters that look like Latin ones, each above its look-alike.
LOOKALIKES = str.maketrans(
    "АВЕКМНОРСТХУаеорсухіјѕԁһΑΒΕΖΗΙΚΜΝΟΡΤΥΧοραν",
    "ABEKMHOPCTXYaeopcyxijsdhABEZHIKMNOPTYXopav",
)
# The digits 0 to 9 as words in English, German, French and Spanish.
DIGIT_WORDS = {
    word: str(digit)
    for words in (
        "zero one two three four five six seven eight nine",
        "null eins zwei drei vier fünf sechs sieben acht neun",
        "zéro un deux trois quatre cinq six sept huit neuf",
        "cero uno dos tres cuatro cinco seis siete ocho nueve",
    )
    for digit, word in enumerate(words.split())
}
_DIGIT = "(?:" + "|".join(sorted(DIGIT_WORDS, key=len, reverse=True)) + ")"
SPELLED = re.compile(rf"(?i)(?<!\w)(?:plus[ -]+)?{_DIGIT}(?:[ -]+(?:{_DIGIT}|[0-9]))+(?!\w)")
_AT, _DOT = "(?:at|ät|arroba|arobase)", "(?:dot|punkt|point|punto)"
BRACKETED_AT = re.compile(rf"(?i) ?[(\[{{<] ?(?:{_AT}|@) ?[)\]}}>] ?")
BRACKETED_DOT = re.compile(rf"(?i) ?[(\[{{<] ?(?:{_DOT}|\.) ?[)\]}}>] ?")
# Bare words are a disguise only as a whole address, name at host dot domain, under one of these domains.
_TOP = "(?:com|org|net|edu|gov|info|biz|eu|de|fr|es|uk|io)"
BARE_ADDRESS = re.compile(rf"(?i)(?<=[a-z0-9])(?: {_AT} |@)[a-z0-9-]+(?: {_DOT} [a-z0-9-]+)* {_DOT} {_TOP}(?!\w)")


def _foreign() -> dict[int, str]:
    """Look-alikes, full-width forms and the decimal digits of all scripts, with their ASCII characters."""
    table = {c: chr(to) for c, to in LOOKALIKES.items()}
    table |= {c: chr(c - 0xFEE0) for c in range(0xFF01, 0xFF5F)}
    return table | {c: str(unicodedata.decimal(chr(c))) for c in range(0x80, 0x110000) if unicodedata.category(chr(c)) == "Nd"}


FOREIGN = _foreign()
ANY_FOREIGN = re.compile("[" + "".join(map(chr, sorted(FOREIGN))) + "]")


def luhn(digits: str) -> bool:
    """Whether a number's last digit is its Luhn check digit."""
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    done, sign = 0, text.find("@")
    while sign >= 0:
        start = sign
        while start > done and text[start - 1] in LOCAL:
            start -= 1
        if start < sign and (found := DOMAIN.match(text, sign + 1)):
            yield start, (done := found.end())
        sign = text.find("@", max(sign + 1, done))


def identifiers(text: str) -> Iterator[tuple[str, int, int]]:
    """Identifiers that stand openly in a text: kind, start and end, by kind and then by place."""
    for start, end in _emails(text):
        yield "email", start, end
    for m in IP.finditer(text):
        if all(len(part) <= 3 and int(part or 0) <= 255 for part in (p.lstrip("0") for p in m[0].split("."))):
            yield "ip", *m.span()
    for m in CARD.finditer(text):
        if 16 <= len(digits := re.sub("[ -]", "", m[0])) <= 19 and luhn(digits):
            yield "card", *m.span()
    for m in PHONE.finditer(text):
        if 8 <= len(re.sub("[^0-9]", "", m[0])) <= 15:
            yield "phone", *m.span()


class Rewritten:
    """A text together with the source span of each of its characters."""

    def __init__(self, source: str):
        self.text = source
        self.starts = self.ends = None

    def replace(self, pattern: re.Pattern[str], change: Callable[[str], str]) -> None:
        """Rewrite every match; each new character stands for the whole match."""
        found = list(pattern.finditer(self.text))
        if not found:
            return
        if self.starts is None:
            self.starts = np.arange(len(self.text))
            self.ends = self.starts + 1
        texts, starts, ends, done = [], [], [], 0
        for m in found:
            new = change(m[0])
            texts += [self.text[done : m.start()], new]
            starts += [self.starts[done : m.start()], np.full(len(new), self.starts[m.start()])]
            ends += [self.ends[done : m.start()], np.full(len(new), self.ends[m.end() - 1])]
            done = m.end()
        self.text = "".join([*texts, self.text[done:]])
        self.starts = np.concatenate([*starts, self.starts[done:]])
        self.ends = np.concatenate([*ends, self.ends[done:]])

    def translate(self, table: dict[int, str]) -> None:
        """Exchange single characters, which moves nothing."""
        if self.starts is None:
            self.starts = np.arange(len(self.text))
            self.ends = self.starts + 1
        self.text = self.text.translate(table)


def _spelled(words: str) -> str:
    digits = "".join(DIGIT_WORDS.get(w, w) for w in re.split("[ -]+", words.lower()))
    return digits.replace("plus", "+")


def _address(words: str) -> str:
    return re.sub(f"(?i) {_DOT} ", ".", re.sub(f"(?i)^ {_AT} ", "@", words))


def undisguise(text: str) -> Rewritten:
    """The text with all known disguises undone."""
    out = Rewritten(text)
    if not text.isascii() and ANY_FOREIGN.search(text):
        out.translate(FOREIGN)
    out.replace(SPELLED, _spelled)
    if re.search(r"[(\[{<]", out.text):
        out.replace(BRACKETED_AT, lambda _: "@")
        out.replace(BRACKETED_DOT, lambda _: ".")
    out.replace(BARE_ADDRESS, _address)
    return out


def personal_spans(text: str) -> list[tuple[str, int, int, bool]]:
    """All identifiers of a text as kind, start, end, disguised; by kind and then by place.

    Those that stand openly are always kept; a disguised one is added where it overlaps none of its kind.
    """
    found = [(*x, False) for x in identifiers(text)]
    plain = undisguise(text)
    if plain.starts is not None:
        places = {kind: [(start, end) for k, start, end, _ in found if k == kind] for kind in KINDS}
        done = dict.fromkeys(KINDS, 0)
        for kind, start, end in identifiers(plain.text):
            start, end = int(plain.starts[start]), int(plain.ends[end - 1])
            # both lists are in order and free of overlaps, so one neighbour in each decides
            before = bisect_left(places[kind], (end,))
            if start >= done[kind] and not (before and places[kind][before - 1][1] > start):
                found.append((kind, start, end, True))
                done[kind] = end
        found.sort(key=lambda x: (KINDS.index(x[0]), x[1]))
    return found


def find_personal_data(docs: DataFrame, text: str = "text", into: str = "personal_data") -> DataFrame:
    """``docs`` with the array column ``into`` of all identifiers: kind, start, end, disguised.

    Positions count code points from 0, ends are exclusive. Whole texts are searched; a null or
    empty text has no identifiers. Rows are searched one by one: repeated rows get equal results,
    other columns pass through, and a column that is already named ``into`` is replaced.
    """

    @F.arrow_udf(SPANS)
    def spans_of(texts: pa.Array) -> pa.Array:
        fields = ("kind", "start", "end", "disguised")
        found = [[dict(zip(fields, x, strict=True)) for x in personal_spans(t.as_py() or "")] for t in texts]
        return pa.array(found, pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("disguised", pa.bool_())])))

    return docs.withColumn(into, spans_of(F.col(text)))


def redact(text: str) -> str:
    """The text with each identifier replaced by its kind in brackets, such as [EMAIL]."""
    parts, done = [], 0
    for kind, start, end, _ in sorted(personal_spans(text), key=lambda x: (x[1], -x[2])):
        if start >= done:
            parts += [text[done:start], f"[{kind.upper()}]"]
        done = max(done, end)
    return "".join([*parts, text[done:]])


def redact_personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with every identifier in column ``text`` replaced by its kind; a null text stays null."""

    @F.arrow_udf(T.StringType())
    def redacted(texts: pa.Array) -> pa.Array:
        return pa.array([None if (s := t.as_py()) is None else redact(s) for t in texts], pa.string())

    return docs.withColumn(text, redacted(F.col(text)))
