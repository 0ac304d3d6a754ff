"""Language, tokens, personal data and benchmark passages, on small rows with odd cases.

All identifiers and disguised or broken texts here are made up for the tests.
"""

from __future__ import annotations

import os
import random
import re
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from disruptext.llm import bpe, decontaminate, language, personal_data

ENGLISH = "the weather is cold and the road to the town is closed because of the snow"
GERMAN = "das wetter ist kalt und die strasse in die stadt ist wegen des schnees gesperrt"


@pytest.fixture(scope="module")
def tokenizer():
    from tokenizers import Tokenizer

    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def odd_texts(n: int) -> list[str]:
    rng = random.Random(7)
    parts = [*"ab 'st\n\t\r\x1c\x1f\x85\xa0 　é中1²Ⅷ٣😀_-=\0​", "<|endoftext|>", "'re", "the", " ing", "aaaa", "    "]
    return ["".join(rng.choices(parts, k=rng.randrange(50))) for _ in range(n)]


def test_encoding_equals_the_tokenizers_library(tokenizer):
    texts = [*odd_texts(3000), "", "x" * 5000, "=" * 3001, "ab" * 2000, " ".join([ENGLISH] * 50)]
    encoder = bpe.Encoder(bpe.Vocabulary(open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8").read()))
    ids, counts = encoder.encode(texts)
    expected = [e.ids for e in tokenizer.encode_batch(texts, add_special_tokens=False)]
    assert [x.tolist() for x in np.split(ids, np.cumsum(counts)[:-1])] == expected


def test_encoding_and_decoding_are_a_round_trip(spark):
    texts = [*odd_texts(200), None, "", "same", "same"]
    docs = spark.createDataFrame([(t, i % 3) for i, t in enumerate(texts)], "text string, decoded long")
    rows = bpe.decode(bpe.encode(docs)).collect()
    assert sorted(r["decoded"] for r in rows) == sorted(t or "" for t in texts)
    assert bpe.encode(docs.limit(0)).count() == 0


def test_language_by_nearest_profile(spark):
    labelled = spark.createDataFrame([(ENGLISH, "en"), (GERMAN, "de"), (None, "fr"), ("orphan", None)], "text string, lang string")
    profiles = language.learn_profiles(labelled)
    assert {r["lang"] for r in profiles.select("lang").distinct().collect()} == {"en", "de"}
    texts = ["THE ROAD is closed!", "die stadt ist kalt", None, "", "12 + ² 34", "die stadt ist kalt"]
    found = language.detect_language(spark.createDataFrame([(t, 1) for t in texts], "text string, language int"), profiles).collect()
    assert [r["language"]["lang"] for r in found] == ["en", "de", "und", "und", "und", "de"]
    assert all(0 <= r["language"]["score"] <= 1 for r in found)
    nobody = language.detect_language(labelled, profiles.limit(0)).collect()
    assert {r["language"]["lang"] for r in nobody} == {"und"}


def test_profiles_rank_by_frequency_then_by_ngram(spark):
    rows = language.learn_profiles(spark.createDataFrame([("ab ab", "x")], "text string, lang string"), size=3).orderBy("rank").collect()
    text = lambda gram: "".join(chr(gram >> s & 0x1FFFFF) for s in (42, 21, 0) if gram >> s & 0x1FFFFF)
    # each n-gram occurs twice, so the smallest numbers come first
    assert [text(r["gram"]) for r in rows] == ["a", "b", " a"]


def test_languages_of_held_out_documents(spark, sf001):
    from disruptext.llm import jobs

    found = jobs.document_languages(spark, sf001).where("held_out")
    truth = spark.read.parquet(os.path.join(sf001, "documents.parquet")).select("doc_id", "lang")
    right = found.join(truth, "doc_id").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("double"))).first()[0]
    assert right > 0.97


def plain_identifiers(text: str) -> list[tuple[str, int, int]]:
    """The definition, pattern by pattern."""
    patterns = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([\x20-]?[0-9])+",
        "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    }
    found = []
    for kind, pattern in patterns.items():
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            doubled = sum(int(d) if k % 2 == 0 else sum(divmod(2 * int(d), 10)) for k, d in enumerate(reversed(digits)))
            fine = {
                "email": True,
                "ip": kind == "ip" and max(map(int, m[0].split("."))) <= 255,
                "card": 16 <= len(digits) <= 19 and doubled % 10 == 0,
                "phone": 8 <= len(digits) <= 15,
            }
            if fine[kind]:
                found.append((kind, *m.span()))
    return found


def test_open_identifiers_equal_their_patterns():
    rng = random.Random(3)
    parts = [*"aZ09.@+-_% ()\n", "a@b.c", "4111 1111 1111 1111", "1.2.3.4", "+39 06 1234567", "255.0.0.256", "0001.1.1.1", "é", "x@y"]
    for _ in range(4000):
        text = "".join(rng.choices(parts, k=rng.randrange(14)))
        assert list(personal_data.identifiers(text)) == plain_identifiers(text), text


def test_disguised_identifiers_are_found_where_they_stand(spark):
    texts = {
        "write to joe (at) mail [dot] example.org now": ("email", "joe (at) mail [dot] example.org"),
        "joe at example dot org": ("email", "joe at example dot org"),
        "jоe@exаmple.org": ("email", "jоe@exаmple.org"),
        "call plus three nine zero six one two three four five": ("phone", "plus three nine zero six one two three four five"),
        "ip １０.0.0.1 up": ("ip", "１０.0.0.1"),
    }
    for text, (kind, part) in texts.items():
        start = text.index(part)
        assert (kind, start, start + len(part)) in [x[:3] for x in personal_data.personal_spans(text)], text
    for text in ("look at the dot on the page", "one two", "we met at noon", "a < b > c"):
        assert personal_data.personal_spans(text) == []
    rows = [(None, "k"), ("", "k"), ("a@b.cd and a@b.cd", "k")]
    docs = spark.createDataFrame(rows, "text string, kind string")
    assert [len(r["personal_data"]) for r in personal_data.find_personal_data(docs).collect()] == [0, 0, 2]
    assert [r["text"] for r in personal_data.redact_personal_data(docs).collect()] == [None, "", "[EMAIL] and [EMAIL]"]


def test_long_runs_take_linear_time():
    for text in ("1" * 200_000, "a" * 200_000 + "@", "1." * 100_000, "+1" + "(" * 200_000, "@" * 200_000):
        personal_data.personal_spans(text)


def test_benchmark_passages(spark, monkeypatch):
    rng = random.Random(5)
    vocabulary = [f"w{k}" for k in range(4)] + ["é", "X9"]
    items = [(str(k), " ".join(rng.choices(vocabulary, k=n))) for k, n in enumerate((12, 11, 10, 3, 2, 0))] + [("n", None), (None, "zz zz")]
    texts = [", ".join(rng.choices(vocabulary, k=rng.randrange(40))) for _ in range(60)] + [None, "", "zz zz!", "--"]
    words = lambda t: re.findall(r"[0-9a-z\x80-\U0010ffff]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    windows = {}
    for item, text in items:
        w = words(text)
        for k in range(max(len(w) - 10, 0) + 1 if w else 0):
            windows.setdefault(tuple(w[k : k + 10]), set()).add(item)
    expected = []
    for k, text in enumerate(texts):
        w, hit, found = words(text), set(), set()
        for window, of in windows.items():
            for at in range(len(w) - len(window) + 1):
                if tuple(w[at : at + len(window)]) == window:
                    hit.update(range(at, at + len(window)))
                    found |= of
        expected.append((k, len(w), len(hit), sorted(found - {None})))

    docs = spark.createDataFrame(list(enumerate(texts)), "words long, text string")
    benchmark = decontaminate.benchmark_windows(spark.createDataFrame(items, "item_id string, text string"))
    for at_once in (decontaminate.WINDOWS_AT_ONCE, 3):
        monkeypatch.setattr(decontaminate, "WINDOWS_AT_ONCE", at_once)
        rows = decontaminate.find_contamination(docs, benchmark).orderBy("words").collect()
        assert [(r["words"], r["contamination"]["n_words"], r["contamination"]["n_hit"], r["contamination"]["items"]) for r in rows] == expected
        for r in rows:
            for p in r["contamination"]["passages"]:
                assert words(r["text"][p["start"] : p["end"]]) == words(r["text"])[p["first"] : p["last"] + 1]
    assert decontaminate.find_contamination(docs, benchmark.limit(0)).where("contamination.n_hit > 0").count() == 0


def test_very_many_identifiers_take_seconds():
    """Made-up addresses, half of them disguised."""
    text = " ".join(f"user{k} (at) host{k} dot com and a{k}@b.org" for k in range(50_000))
    start = time.process_time()
    found = personal_data.personal_spans(text)
    assert len(found) == 100_000 and sum(disguised for *_, disguised in found) == 50_000
    assert time.process_time() - start < 60
