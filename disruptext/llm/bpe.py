"""Byte-level BPE encoding and decoding by speculation and verification.

Words are split into tokens by greedy longest match. That guess equals the true BPE result
exactly when every pair of neighbouring tokens is compatible, i.e. no merge would ever have
joined bytes across their border. The pairs of a whole batch are tested together in numpy; only
words with an incompatible pair are merged step by step.
"""

from __future__ import annotations

import heapq
import json
import os
import re
import unicodedata
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Texts are encoded in groups of about this many characters, which bounds a task's memory.
CHARS_AT_ONCE = 1_000_000
# Texts are decoded in groups of so many.
ROWS_AT_ONCE = 500
# Words of more bytes are merged one by one, shorter ones together.
LONG_WORD = 64
NEVER = np.int64(1 << 40)
SPACE, LETTER, DIGIT, OTHER = range(4)


def _byte_alphabet() -> dict[str, int]:
    """The printable stand-in character of each byte in a byte-level vocabulary file."""
    kept = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    moved = [b for b in range(256) if b not in set(kept)]
    return {chr(b): b for b in kept} | {chr(256 + i): b for i, b in enumerate(moved)}


@lru_cache(1)
def _kinds() -> np.ndarray:
    """SPACE, LETTER, DIGIT or OTHER of every code point."""
    by_category = {"L": LETTER, "N": DIGIT, "Z": SPACE}
    kinds = np.fromiter((by_category.get(unicodedata.category(chr(c))[0], OTHER) for c in range(0x110000)), np.uint8)
    kinds[[*range(9, 14), 0x85]] = SPACE
    return kinds


def word_starts(chars: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Where the words of byte-level BPE begin.

    Words are English clitics ('s 't 're 've 'm 'll 'd), runs of letters, of digits or of other
    signs, each with one plain space before it if there is one, and the remaining white space.

    chars: the code points of several texts in a row. first: where each text begins.
    """
    n = len(chars)
    kind = _kinds()[chars]
    new_text = np.zeros(n + 1, bool)
    new_text[first] = new_text[n] = True
    start = new_text[:-1].copy()
    start[1:] |= kind[1:] != kind[:-1]
    # the last white-space character before a word stands alone or, if a plain space, leads the word
    last = np.flatnonzero((kind[:-1] == SPACE) & (kind[1:] != SPACE) & ~new_text[1:-1])
    start[last] = True
    start[last[chars[last] == 32] + 1] = False
    # a lone apostrophe with no space before it takes the letters of a clitic
    marks = np.flatnonzero(start & (chars == 39))
    padded = np.concatenate([chars, np.zeros(3, chars.dtype)])
    whole = np.concatenate([new_text, np.ones(3, bool)])
    for ending in ("s", "t", "m", "d", "re", "ve", "ll"):
        fits = np.ones(len(marks), bool)
        for k, c in enumerate(ending, 1):
            fits &= (padded[marks + k] == ord(c)) & ~whole[marks + k]
        found = marks[fits]
        start[found + 1] = False
        after = found + 1 + len(ending)
        start[after[after < n]] |= kind[after[after < n]] == LETTER
    return np.flatnonzero(start)


def _ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Positions start, start + 1, ... of every slice, one slice after another."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + lengths, lengths)


class Vocabulary:
    """The tokens and merges of a byte-level BPE file in the format of the tokenizers library."""

    def __init__(self, content: str, merges: bool = True):
        """merges: False for a vocabulary that only decodes."""
        spec = json.loads(content)
        letters = _byte_alphabet()
        ids = spec["model"]["vocab"]
        self.specials = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        self.size = 1 + max([*ids.values(), *self.specials.values()])
        self.tokens = [b""] * self.size
        for token, i in ids.items():
            self.tokens[i] = bytes(letters[c] for c in token)
        for token, i in self.specials.items():
            self.tokens[i] = token.encode()
        if merges:
            self._read_merges(spec["model"]["merges"], ids, letters)

    def _read_merges(self, merges: list, ids: dict[str, int], letters: dict[str, int]) -> None:
        self.byte_ids = np.zeros(256, np.int64)
        for token, i in ids.items():
            if len(token) == 1:
                self.byte_ids[letters[token]] = i
        # rank and parts of the merge that makes each token; single bytes have rank -1
        self.rank = np.full(self.size, -1, np.int64)
        self.left = np.arange(self.size, dtype=np.int64)
        self.right = self.left.copy()
        self.merges: dict[tuple[int, int], tuple[int, int]] = {}
        for rank, merge in enumerate(merges):
            a, b = merge.split(" ") if isinstance(merge, str) else merge
            a, b, made = ids[a], ids[b], ids[a + b]
            if max(self.rank[a], self.rank[b]) >= rank or (self.rank[a] < 0) != (len(self.tokens[a]) == 1):
                raise ValueError(f"merge {rank} uses a token that no earlier merge makes")
            self.merges[a, b] = (rank, made)
            if self.rank[made] < 0:
                self.rank[made], self.left[made], self.right[made] = rank, a, b
        keys = np.array([a * self.size + b for a, b in self.merges], np.int64)
        order = np.argsort(keys)
        self.pair_keys = keys[order]
        self.pair_ranks, self.pair_made = np.array(list(self.merges.values()), np.int64)[order].T.copy()
        # only tokens that BPE itself makes of their own bytes may be proposed
        words = [self.tokens[i] for i in ids.values()]
        merged, counts = self.merge(words)
        alone = np.flatnonzero(counts == 1)
        self.proposed = [i for i, n in zip(ids.values(), counts, strict=True) if n == 1]
        assert (merged[np.cumsum(counts)[alone] - 1] == self.proposed).all()

    def _merge_long(self, word: bytes) -> list[int]:
        """BPE of one word with a queue of possible merges, for words of any length."""
        ids = self.byte_ids[np.frombuffer(word, np.uint8)].tolist()
        after, before = list(range(1, len(ids) + 1)), list(range(-1, len(ids) - 1))
        merges = self.merges
        queue = [(*found, i, i + 1) for i in range(len(ids) - 1) if (found := merges.get((ids[i], ids[i + 1])))]
        queue = [(rank, i, j, made) for rank, made, i, j in queue]
        heapq.heapify(queue)
        while queue:
            rank, i, j, made = heapq.heappop(queue)
            if after[i] != j or merges.get((ids[i], ids[j])) != (rank, made):
                continue
            ids[i], ids[j], after[i] = made, -1, after[j]
            if after[i] < len(ids):
                before[after[i]] = i
            for a, b in ((before[i], i), (i, after[i])):
                if a >= 0 and b < len(ids) and (found := merges.get((ids[a], ids[b]))):
                    heapq.heappush(queue, (found[0], a, b, found[1]))
        return [i for i in ids if i >= 0]

    def _pairs(self, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank of the merge of a and b (NEVER if there is none), and its place in the pair table."""
        key = a * self.size + b
        at = np.minimum(np.searchsorted(self.pair_keys, key), len(self.pair_keys) - 1)
        return np.where(self.pair_keys[at] == key, self.pair_ranks[at], NEVER), at

    def merge(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Exact BPE: the token ids of all words in a row, and the number of tokens of each word.

        Every round applies the lowest-ranked merge of each word wherever it occurs in the word.
        """
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        short = sizes <= LONG_WORD
        ids = self.byte_ids[np.frombuffer(b"".join(w for w in words if len(w) <= LONG_WORD), np.uint8)]
        of = np.repeat(np.flatnonzero(short), sizes[short])
        done = [(k, np.array(self._merge_long(words[k]), np.int64)) for k in np.flatnonzero(~short)]
        done = [(np.full(len(x), k), x) for k, x in done]
        while len(ids):
            rank = np.full(len(ids), NEVER)
            place = np.zeros(len(ids), np.int64)
            rank[:-1], place[:-1] = self._pairs(ids[:-1], ids[1:])
            rank[:-1][of[1:] != of[:-1]] = NEVER
            starts = np.flatnonzero(np.concatenate([[True], of[1:] != of[:-1]]))
            lengths = np.diff(np.append(starts, len(ids)))
            least = np.repeat(np.minimum.reduceat(rank, starts), lengths)
            over = least == NEVER
            if over.any():
                done.append((of[over], ids[over]))
            at = np.flatnonzero((rank == least) & ~over)
            # of overlapping occurrences every other one counts, from the left
            run = np.concatenate([[True], np.diff(at) != 1])[: len(at)]
            at = at[(at - np.repeat(at[run], np.diff(np.append(np.flatnonzero(run), len(at))))) % 2 == 0]
            ids[at] = self.pair_made[place[at]]
            keep = ~over
            keep[at + 1] = False
            ids, of = ids[keep], of[keep]
        of, ids = (np.concatenate(x) for x in zip(*done, strict=True)) if done else (np.zeros(0, np.int64),) * 2
        return ids[np.argsort(of, kind="stable")], np.bincount(of, minlength=len(words))

    def compatible(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether BPE leaves each pair of tokens a, b side by side.

        Merges are undone from the last one back on both sides of the border. If at any stage the
        two tokens that touch could merge earlier than the merge undone last, BPE had joined them.
        """
        a, b = a.copy(), b.copy()
        fine = np.ones(len(a), bool)
        before = np.full(len(a), NEVER)
        at = np.arange(len(a))
        while len(at):
            x, y = a[at], b[at]
            joined = self._pairs(x, y)[0] < before[at]
            fine[at[joined]] = False
            # of two merges with one rank the left one came first, so the right one is undone first
            undo_left = self.rank[x] > self.rank[y]
            undone = np.where(undo_left, self.rank[x], self.rank[y])
            a[at] = np.where(undo_left, self.right[x], x)
            b[at] = np.where(undo_left, y, self.left[y])
            before[at] = np.where(undo_left, undone, undone + 1)
            at = at[~joined & (undone >= 0)]
        return fine


class Encoder:
    """Encodes batches of texts with one vocabulary."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.finder = ahocorasick.Automaton()
        for i in vocabulary.proposed:
            if vocabulary.tokens[i] != b"\xff":  # never part of UTF-8, so it separates words
                self.finder.add_word(vocabulary.tokens[i].decode("latin-1"), i)
        self.finder.make_automaton()
        specials = sorted(vocabulary.specials, key=len, reverse=True)
        self.special = re.compile("(" + "|".join(map(re.escape, specials)) + ")") if specials else None

    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all words in a row, and the number of tokens of each word."""
        raw = [w.encode() for w in words]
        sizes = np.fromiter(map(len, raw), np.int64, len(raw))
        found = self.finder.iter_long(b"\xff".join(raw).decode("latin-1"))
        at, ids = np.fromiter(chain.from_iterable(found), np.int64).reshape(-1, 2).T
        of = np.searchsorted(np.cumsum(sizes + 1) - 1, at, "right")
        inside = np.flatnonzero(of[1:] == of[:-1])
        pairs, which = np.unique(ids[inside] * self.vocabulary.size + ids[inside + 1], return_inverse=True)
        fine = self.vocabulary.compatible(*np.divmod(pairs, self.vocabulary.size))
        failed = np.zeros(len(words), bool)
        failed[of[inside[~fine[which]]]] = True
        counts = np.bincount(of, minlength=len(words))
        if failed.any():
            merged, counts[failed] = self.vocabulary.merge([raw[k] for k in np.flatnonzero(failed)])
            keep = ~failed[of]
            ids = np.concatenate([ids[keep], merged])
            of = np.concatenate([of[keep], np.repeat(np.flatnonzero(failed), counts[failed])])
            ids = ids[np.argsort(of, kind="stable")]
        return ids, counts

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all texts in a row, and the number of tokens of each text."""
        # special tokens are pieces of their own: every second part of such a split
        pieces = [self.special.split(t) if self.special else [t] for t in texts]
        flat = list(chain.from_iterable(pieces))
        known = self.vocabulary.specials
        is_special = np.fromiter((k % 2 for p in pieces for k in range(len(p))), bool, len(flat))
        joined = "".join(flat)
        lengths = np.fromiter(map(len, flat), np.int64, len(flat))
        first = np.cumsum(lengths) - lengths
        starts = word_starts(np.frombuffer(joined.encode("utf-32-le"), np.uint32), first[lengths > 0]) if joined else np.zeros(0, np.int64)
        piece = np.searchsorted(first[lengths > 0], starts, "right") - 1
        piece = np.flatnonzero(lengths > 0)[piece]
        plain = ~is_special[piece]
        # a special token is one word, whatever it is made of
        keep = plain | (starts == first[piece])
        starts, piece, plain = starts[keep], piece[keep], plain[keep]
        bounds = np.append(starts, len(joined)).tolist()
        words = [joined[a:b] for a, b in zip(bounds, bounds[1:])]
        index = {w: k for k, w in enumerate(dict.fromkeys(words))}
        codes = np.fromiter(map(index.__getitem__, words), np.int64, len(words))
        ids, counts = self._encode_words(list(index))
        if not plain.all():
            # special tokens follow the ids of all words
            which = np.fromiter((known[words[k]] for k in np.flatnonzero(~plain)), np.int64)
            codes[~plain] = len(counts) + np.arange(len(which))
            ids, counts = np.concatenate([ids, which]), np.concatenate([counts, np.ones(len(which), np.int64)])
        each = counts[codes]
        text_of = np.repeat(np.arange(len(texts)), [len(p) for p in pieces])[piece]
        totals = np.bincount(text_of, each, len(texts)).astype(np.int64)
        return ids[_ragged((np.cumsum(counts) - counts)[codes], each)], totals


def _groups(texts: list[str]) -> Iterator[list[str]]:
    group, size = [], 0
    for t in texts:
        group.append(t)
        size += len(t)
        if size >= CHARS_AT_ONCE:
            yield group
            group, size = [], 0
    if group:
        yield group


def _load(tokenizer_file: str | None) -> str:
    with open(tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        return f.read()


# A worker process keeps what it has built of a vocabulary for its next tasks.
@lru_cache(2)
def _encoder(content: str) -> Encoder:
    return Encoder(Vocabulary(content))


@lru_cache(2)
def _spelled_tokens(content: str) -> pa.Array:
    """The bytes of every token, and an empty last one for ids that the vocabulary lacks."""
    return pa.array([*Vocabulary(content, merges=False).tokens, b""], pa.binary())


def decoded(rows: pa.ListArray, tokens: pa.Array) -> pa.Array:
    """The text of each row of token ids."""
    ids, lacking = rows.flatten().to_numpy(zero_copy_only=False), len(tokens) - 1
    spelled = tokens.take(pa.array(np.where((ids >= 0) & (ids < lacking), ids, lacking)))
    lengths = rows.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    _, offsets, data = spelled.buffers()
    ends = np.frombuffer(offsets, np.int32)[np.concatenate([[0], np.cumsum(lengths)])]
    data = memoryview(data or b"")[: ends[-1]]
    borders = np.frombuffer(data, np.uint8)[ends[:-1][ends[:-1] < ends[-1]]]
    try:
        # whole characters in every row: the bytes already are the texts
        str(data, "utf-8")
        whole = not ((borders & 0xC0) == 0x80).any()
    except UnicodeDecodeError:
        whole = False
    if whole:
        return pa.Array.from_buffers(pa.string(), len(rows), [None, pa.py_buffer(ends.tobytes()), pa.py_buffer(data)])
    return pa.array([str(data[a:b], "utf-8", "replace") for a, b in zip(ends.tolist(), ends[1:].tolist())], pa.string())


def encode(docs: DataFrame, tokenizer_file: str | None = None, text: str = "text", into: str = "token_ids") -> DataFrame:
    """``docs`` with the token ids of column ``text`` as the array column ``into``.

    The ids equal those of the tokenizers library for the same file, without special tokens added;
    a special token written out in a text becomes its own id. A null text has no tokens. Every
    row is encoded by itself, so repeated rows and other columns pass through unchanged; a column
    that is already named ``into`` is replaced.

    tokenizer_file: a byte-level BPE file, by default the 50k vocabulary in the folder that the
    environment variable TOKENIZER_DIR names. It is read here and sent to the tasks.
    """
    content = docs.sparkSession.sparkContext.broadcast(_load(tokenizer_file))

    @F.arrow_udf(T.ArrayType(T.IntegerType()))
    def ids_of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = _encoder(content.value)
        for batch in batches:
            parts, counts = [np.zeros(0, np.int32)], [[0]]
            for group in _groups([t or "" for t in batch.to_pylist()]):
                ids, n = encoder.encode(group)
                parts.append(ids.astype(np.int32))
                counts.append(n)
            offsets = np.cumsum(np.concatenate(counts)).astype(np.int32)
            yield pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(parts)))

    return docs.withColumn(into, ids_of(F.col(text)))


def decode(docs: DataFrame, tokenizer_file: str | None = None, ids: str = "token_ids", into: str = "decoded") -> DataFrame:
    """``docs`` with the text of the token ids in column ``ids`` as the string column ``into``.

    Special tokens are written out. Bytes that are no UTF-8 become replacement characters. Null
    or empty ids give an empty text; ids that the vocabulary lacks are left out.
    """
    content = docs.sparkSession.sparkContext.broadcast(_load(tokenizer_file))

    @F.arrow_udf(T.StringType())
    def text_of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokens = _spelled_tokens(content.value)
        for batch in batches:
            parts = [decoded(batch.slice(k, ROWS_AT_ONCE), tokens) for k in range(0, len(batch), ROWS_AT_ONCE)]
            yield pa.concat_arrays(parts) if parts else pa.array([], pa.string())

    return docs.withColumn(into, text_of(F.col(ids)))
