"""Collocations against a plain count of all phrases."""

import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from reelgraph.llm import phrases

SCHEMA = "doc_id long, lang string, text string, score string, n string"


def plain(rows, least, top):
    """(lang, rank, phrase, a, l, r, n, score) by counting everything."""
    counts, sizes = defaultdict(Counter), Counter()
    for _, lang, text, *_ in rows:
        lang = "und" if lang is None else lang
        sizes[lang] += 0
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", lower):
            words = re.findall("[^ \t]+", piece)
            sizes[lang] += len(words)
            for size in (1, 2, 3):
                counts[lang].update(" ".join(words[i:i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, f in counts.items():
        found = []
        for phrase, a in f.items():
            words = phrase.split(" ")
            if len(words) == 1 or a < least:
                continue
            if any(len(x.split(" ")) == 3 > len(words) and f" {phrase} " in f" {x} " and n >= least and 100 * n >= 50 * a for x, n in f.items()):
                continue
            cuts = [(f[" ".join(words[:k])], f[" ".join(words[k:])]) for k in range(1, len(words))]
            score, _, left, right = min((1_000_000 * a * a // (x * y), k, x, y) for k, (x, y) in enumerate(cuts))
            found.append((-score, -a, phrase.encode(), phrase, left, right))
        out += [(lang, i, p, -a, left, right, sizes[lang], -s) for i, (s, a, _, p, left, right) in enumerate(sorted(found)[:top], 1)]
    return sorted(out)


def rows():
    draw = random.Random(4)
    words = ["New", "York", "the", "city", "é", "of", "ſ", "São", "Paulo", "a\x1cb", "\xa0x"]
    text = lambda: "".join(draw.choice(words) + draw.choice([" ", " ", " ", "\t", ". ", "\n", ", "]) for _ in range(draw.randint(0, 60)))
    out = [(i, draw.choice(["en", "en", "pt", None, "und"]), text() + "New York City", "x", "y") for i in range(120)]
    return out + [(7, "en", None, None, None), (8, "en", "", "x", "y"), out[0], out[0], (9, "en", " ".join(["go", "on"] * 3000), "x", "y")]


@pytest.mark.parametrize("shard_words, long_text", [(1 << 22, 1 << 20), (50, 1 << 20), (300, 7)])
def test_phrases_equal_a_plain_count(spark, monkeypatch, shard_words, long_text):
    monkeypatch.setattr(phrases, "SHARD_WORDS", shard_words)
    monkeypatch.setattr(phrases, "SHARE_WORDS", shard_words)
    monkeypatch.setattr(phrases, "LONG_TEXT", long_text)
    made = rows()
    docs = spark.createDataFrame(made, SCHEMA).repartition(3)
    assert sorted(map(tuple, phrases.collocations(docs, 10, top=40).collect())) == plain(made, 10, 40)


def test_empty_table_and_large_counts(spark):
    docs = spark.createDataFrame(rows()[:1], SCHEMA)
    assert phrases.collocations(docs.filter(F.lit(False))).count() == 0
    big = 3_000_000_007  # its square has no room in 64 bits
    found = spark.createDataFrame([("en", "a", 1, big + 2), ("en", "b", 1, big + 5), ("en", "a b", 2, big)], "lang string, phrase string, size int, f long")
    row = phrases.ranked(found, spark.createDataFrame([("en", 10 * big)], "lang string, n long"), 5).first()
    assert row.score == 1_000_000 * big * big // ((big + 2) * (big + 5))
