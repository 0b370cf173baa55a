import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelgraph.llm import lm_score
from reelgraph.llm.ngram_trie import Trie, build

AFTER_ONE, AFTER_TWO = lm_score.PRIOR


def plain_scores(train, asked):
    """The same model from three plain counters, with exact probabilities."""
    read = [[*t.lower().split(), "\n"] for t in train]
    grams = [Counter(tuple(t[i:i + n]) for t in read for i in range(len(t) - n + 1)) for n in (1, 2, 3)]
    total, distinct = grams[0].total(), len(grams[0])
    out = []
    for text in asked:
        words, score = [*text.lower().split(), "\n"], 0.0
        for i, word in enumerate(words):
            chance = (grams[0][word,] + 1) / (total + distinct + 1)
            if i:
                chance = (grams[1][words[i - 1], word] + AFTER_ONE * chance) / (grams[0][words[i - 1],] + AFTER_ONE)
            if i > 1:
                chance = (grams[2][words[i - 2], words[i - 1], word] + AFTER_TWO * chance) / (grams[1][words[i - 2], words[i - 1]] + AFTER_TWO)
            score += math.log10(chance)
        out.append((len(words), sum(grams[0][w,] > 0 for w in words), total, score))
    return out


@pytest.mark.parametrize("split_windows, batch_tokens", [(1 << 16, 1 << 21), (40, 300)])
def test_scores_equal_a_plain_model(spark, monkeypatch, split_windows, batch_tokens):
    """Also with many batches, and with common words and pairs dealt to several shards."""
    monkeypatch.setattr(lm_score, "SPLIT_WINDOWS", split_windows)
    monkeypatch.setattr(lm_score, "BATCH_TOKENS", batch_tokens)
    draw = random.Random(4)
    words = ["The", "red", "fox", "ran", "on", *(f"w{i}" for i in range(300))]
    texts = [" ".join(draw.choices(words, [200, 100, 50, 50, 50, *[1] * 300], k=draw.randint(0, 60))) for _ in range(200)]
    texts += [texts[0], texts[0], "", "the the the the", " ".join(["the red"] * 400)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    rows = lm_score.score_texts(docs, F.col("doc_id") % 5 != 2).orderBy("doc_id").collect()
    wanted = plain_scores([t for i, t in enumerate(texts) if i % 5 != 2], texts)
    assert [r.doc_id for r in rows] == list(range(len(texts)))
    for row, (n_tokens, n_known, total, score) in zip(rows, wanted):
        assert (row.n_tokens, row.n_known, row.train_tokens) == (n_tokens, n_known, total)
        # Stored probabilities are rounded to 1/32 of a decade.
        assert abs(row.score - score) <= n_tokens / lm_score.STEPS / 2 + 1e-9


def test_tries_take_large_vocabularies():
    size = 100_000
    context, word = np.arange(size, dtype=np.int32), np.arange(size, dtype=np.int32)[::-1]
    trie = Trie(build(size, [(context, word, np.full(size, -1.0), np.zeros(size))]))
    assert (trie.find(0, context, word) == context).all()
    assert (trie.find(0, context, (word + 1) % size) == -1).all()
