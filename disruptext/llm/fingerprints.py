"""Document fingerprints that follow edit distance: Order MinHash in Spark's own functions.

A text is cut into words, and each pair of neighbouring words is numbered by how often it has occurred
before, so repetitions count. Every numbered pair gets a random hash, which also deals it to one of 64
bins. The two pairs with the smallest hashes of a bin are put in the order in which they stand in the
text and hashed together. Two texts agree in a bin only if they share both pairs in the same order,
which makes the share of equal bins fall with moved passages as well as with exchanged words.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word is a run of signs without white space; signs of scripts without spaces are words of their own.
WORD = r"\p{IsIdeographic}|[^\s\p{IsIdeographic}]+"
# A number holds a hash in its upper bits and a position in the text in the lower ones.
POSITION_BITS = 28
BIN_BITS = 6


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often the body uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _hash(number: Column) -> Column:
    return F.shiftright(number, POSITION_BITS)


def _position(number: Column) -> Column:
    return number.bitwiseAND(F.lit((1 << POSITION_BITS) - 1))


def _number(hashed: Column, position: Column) -> Column:
    return F.shiftleft(_hash(hashed), POSITION_BITS).bitwiseOR(position.cast("long"))


def _bin(number: Column) -> Column:
    return F.shiftrightunsigned(number, 64 - BIN_BITS)


def _indices(array: Column) -> Column:
    return F.when(F.size(array) > 0, F.sequence(F.lit(0), F.size(array) - 1)).otherwise(F.array().cast("array<int>"))


def _word_pairs(words: Column) -> Column:
    """Every pair of neighbouring words as a number; a single word is its own pair."""
    starts = F.when(F.size(words) > 0, F.sequence(F.lit(0), F.greatest(F.size(words) - 2, F.lit(0)))).otherwise(F.array().cast("array<int>"))
    return F.transform(starts, lambda i: _number(F.xxhash64(F.get(words, i), F.get(words, i + 1)), i))


def _numbered(pairs: Column) -> Column:
    """Sorted pairs with repetitions hashed anew by their occurrence number."""

    def is_repeated(all_: Column) -> Callable[[Column, Column], Column]:
        return lambda x, i: (i > 0) & (_hash(F.get(all_, i - 1)) == _hash(x))

    def rehash(repeated: Column) -> Column:
        begins = F.filter(_indices(repeated), lambda i: (i == 0) | (_hash(F.get(repeated, i - 1)) != _hash(F.get(repeated, i))))

        def runs(starts: Column) -> Column:
            def run(start: Column, k: Column) -> Column:
                length = F.coalesce(F.get(starts, k + 1), F.size(repeated)) - start
                return F.transform(F.slice(repeated, start + 1, length), lambda x, n: _number(F.xxhash64(_hash(x), n), _position(x)))

            return F.flatten(F.transform(starts, run))

        return _let(begins, runs)

    return _let(
        pairs,
        lambda p: F.sort_array(F.concat(F.filter(p, lambda x, i: ~is_repeated(p)(x, i)), _let(F.filter(p, is_repeated(p)), rehash))),
    )


def _signature(numbers: Column) -> Column:
    """For each bin that has any, its two smallest pairs in text order, hashed to 16 bits after the bin's number."""

    def of_bin(chosen: Column) -> Callable[[Column], Column]:
        def code(i: Column) -> Column:
            x, y = F.get(chosen, i), F.get(chosen, i + 1)
            both = F.when(_position(x) < _position(y), F.xxhash64(_hash(x), _hash(y))).otherwise(F.xxhash64(_hash(y), _hash(x)))
            hashed = F.when(_bin(x) == _bin(y), both).otherwise(F.xxhash64(_hash(x)))
            return F.shiftleft(_bin(x), 16).bitwiseOR(hashed.bitwiseAND(F.lit(0xFFFF))).cast("int")

        return code

    def first_in_bin(all_: Column, i: Column) -> Column:
        return (i == 0) | (_bin(F.get(all_, i - 1)) != _bin(F.get(all_, i)))

    return _let(numbers, lambda s: F.transform(F.filter(_indices(s), lambda i: first_in_bin(s, i)), of_bin(s)))


def order_minhash(text: Column) -> Column:
    """The fingerprint of a text as an array of at most 64 integers.

    Equal texts have equal fingerprints; white space between words does not count. A null text, an empty
    one, and one of white space alone have an empty fingerprint. Texts of any length are read whole.
    """
    words = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD), F.lit(0))
    pairs = _let(words, _word_pairs)
    return _signature(_numbered(F.sort_array(pairs)))


def likeness(a: Column, b: Column) -> Column:
    """The share of bins in which two fingerprints agree, of those that either has; 1 for two empty ones."""
    bins = F.size(F.array_union(F.transform(a, lambda x: F.shiftright(x, 16)), F.transform(b, lambda x: F.shiftright(x, 16))))
    return F.when(bins == 0, 1.0).otherwise(F.size(F.array_intersect(a, b)) / bins)


def as_text(fingerprint: Column) -> Column:
    """A fingerprint as a string of six hexadecimal digits per bin."""
    return F.array_join(F.transform(fingerprint, lambda x: F.lpad(F.hex(x), 6, "0")), "")
