"""Trained operators: exact counts, held-out accuracy and planted outliers on made-up texts."""

import math
import random
from collections import Counter

import numpy as np

from reelgraph.llm import language, lm_score, toxicity
from reelgraph.llm.ngram_trie import Rising


def sentence(draw, syllables, words):
    return " ".join("".join(draw.choices(syllables, k=draw.randint(1, 3))) for _ in range(words))


def test_rising_sequences_are_exact():
    draw = np.random.default_rng(1)
    for size, limit in ((1, 10), (5, 1000), (3000, 500), (2000, 1 << 40)):
        values = np.sort(draw.integers(0, limit, size))
        coded, asked = Rising(Rising.code(values, limit, "x"), "x"), draw.integers(0, limit, 500)
        assert (coded.get(np.arange(size)) == values).all()
        assert (coded.successor(asked) == np.searchsorted(values, asked)).all()


def test_language_model_counts_and_held_out_gain(spark):
    draw = random.Random(1)
    texts = [" ".join(draw.choice(["the red fox ran", "a dog sat down", "the cat slept"]) for _ in range(40)) for _ in range(60)]
    train, test = texts[:50], [*texts[50:], "never seen words"]
    schema = "doc_id long, text string"
    out = lm_score.score_texts(spark.createDataFrame(list(enumerate(test)), schema), spark.createDataFrame(list(enumerate(train)), schema)).collect()
    counts = Counter(w for t in train for w in [*t.split(), "\n"])
    total, distinct = sum(counts.values()), len(counts)
    for row in out:
        words = [*test[row.doc_id].split(), "\n"]
        base = sum(math.log10((counts[w] + 1) / (total + distinct + 1)) for w in words)
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(words), sum(w in counts for w in words), total)
        assert math.isclose(row.base_score, base, rel_tol=1e-9)
        if row.doc_id < 10:
            assert row.score > 0.6 * base  # word order tells


def test_languages_are_told_apart_on_held_out_texts(spark):
    draw = random.Random(5)
    syllables = {"aa": ["an", "the", "ti", "on"], "bb": ["sch", "ung", "ein", "ü"], "cc": ["ción", "es", "la", "do"]}
    rows = [(i, sentence(draw, syllables[lang], 30), lang) for i, lang in enumerate(list(syllables) * 40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    out = language.identify(docs.filter("doc_id >= 60"), docs.filter("doc_id < 60")).collect()
    assert all(r.lang_pred == r.lang and 0 <= r.score <= 1 for r in out)


def test_toxic_sentences_are_found_from_document_labels():
    draw = random.Random(7)
    insults = ["vilebad", "vileworse", "grubby"]  # made-up words
    rows = []
    for i in range(400):
        parts = [sentence(draw, ["an", "the", "ti", "on", "er", "ha"], 9) for _ in range(8)]
        if i % 4 == 0:
            parts[draw.randrange(8)] += " " + draw.choice(insults)
        rows.append((". ".join(parts) + ".", int(i % 4 == 0)))
    model = toxicity.fit(rows[:300])
    for text, label in rows[300:]:
        scores = model.sentence_scores(text)
        assert (1 - np.prod(1 - scores) >= 0.7) == bool(label)
        assert [any(w in s for w in insults) for s in toxicity.sentences(text)] == (scores >= 0.5).tolist()
