"""Toxicity of texts and of their sentences, learned from document labels.

A document is toxic if one of its sentences is (multiple-instance learning):
each sentence gets a logistic score from its words and their stems, and the document score is
their noisy-or. Only document labels are needed for training, yet the trained
weights also say which sentences offend.

Weights are fitted on the driver to at most ``examples`` labelled texts, half
of them toxic where there are as many, chosen by a hash of their id. Scoring
covers all sentences of all texts. Null and empty texts have no sentence and
score 0; without examples of both labels every text scores 0."""

from __future__ import annotations

import re
from array import array
from collections import Counter
from functools import cached_property
from math import log

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelgraph.llm.rows import Remembered, add_columns, fold, saved, table

EXAMPLES = 4_000
STEPS = 150
THRESHOLD = 0.7
SENTENCE_END = re.compile(r"(?<=[.!?\n])\s+|\n")
SIGNS = str.maketrans("", "", ".,;:!?'\"()[]{}")


def sentences(text: str) -> list[str]:
    return [x for x in SENTENCE_END.split(text) if x.strip()]


def words(sentence: str) -> set[str]:
    return set(sentence.lower().translate(SIGNS).split())


def features(word: str) -> set[str]:
    """The word and its first four and five letters, which inflected forms share."""
    return {word, word[:4] + "-", word[:5] + "-"}


class Model:
    """Weight of each feature that has one, and the sentence bias."""

    def __init__(self, weights: dict[str, float], bias: float):
        self.weights, self.bias = weights, bias

    @cached_property
    def words(self) -> Remembered:
        """Summed weights of the features of each word."""
        return Remembered(lambda word: sum(self.weights.get(x, 0.0) for x in features(word)))

    def sentence_scores(self, text: str) -> np.ndarray:
        sums = [sum(map(self.words.__getitem__, words(x))) for x in sentences(text)]
        return 1 / (1 + np.exp(-np.clip(np.array(sums, np.float64) + self.bias, -40, 40)))


def telling(rows: list[tuple[str, int]]) -> dict[str, int]:
    """Features commoner in toxic texts than chance allows, numbered: their
    log-likelihood ratio is beyond what the best of so many random features reaches."""
    counts = Counter(), Counter()
    for text, label in rows:
        counts[label].update(set().union(*map(features, set().union(*map(words, sentences(text))))))
    share = sum(y for _, y in rows) / len(rows)
    least = log(len(counts[0].keys() | counts[1].keys()) + 1) + 3

    def ratio(toxic: int, clean: int) -> float:
        own = toxic / (toxic + clean)
        return toxic * log(own / share) + (clean * log((1 - own) / (1 - share)) if clean else 0.0) if own > share else 0.0

    return {w: i for i, w in enumerate(sorted(w for w, n in counts[1].items() if ratio(n, counts[0][w]) > least))}


def fit(rows: list[tuple[str, int]], steps: int = STEPS) -> Model:
    """Minimise the log loss of the noisy-or by steps scaled to each weight."""
    labels = np.array([y for _, y in rows], np.float64)
    if len(set(labels.tolist())) < 2:
        return Model({}, -40.0)
    index = telling(rows)
    document, sentence, feature = array("i"), array("i"), array("i")  # of each sentence, then of each feature in one
    for i, (text, _) in enumerate(rows):
        for own in map(words, sentences(text)):
            found = [index[x] for x in set().union(*map(features, own)) if x in index]
            sentence.extend([len(document)] * len(found))
            feature.extend(found)
            document.append(i)
    document, sentence, feature = (np.array(x, np.int64) for x in (document, sentence, feature))
    weights, bias = np.zeros(len(index)), -6.0
    seen, seen_bias = np.full(len(index), 1e-8), 1e-8
    for _ in range(steps):
        z = np.bincount(sentence, weights[feature], len(document)) + bias
        total = np.bincount(document, np.logaddexp(0, z), len(labels))  # -log(1 - document score)
        pull = np.where(labels == 1, -1 / np.expm1(np.clip(total, 1e-9, 50)), 1.0)
        slope = pull[document] / (1 + np.exp(-z))
        down = np.bincount(feature, slope[sentence], len(index))
        seen, seen_bias = seen + down ** 2, seen_bias + slope.sum() ** 2
        weights -= 0.5 * down / np.sqrt(seen)
        bias -= 0.5 * slope.sum() / np.sqrt(seen_bias)
    return Model({w: float(weights[i]) for w, i in index.items()}, float(bias))


def train(labelled: DataFrame, text_col: str = "text", label_col: str = "toxic", examples: int = EXAMPLES) -> Model:
    """Fit to at most ``examples`` rows of ``labelled``, evenly from both labels."""
    rows = labelled.filter(F.col(text_col).isNotNull()).select(F.col(text_col).alias("text"), F.col(label_col).alias("label"))
    some = [rows.filter(F.col("label") == y).orderBy(F.xxhash64("text")).limit(examples // 2) for y in (0, 1)]
    return fit([(r["text"], r["label"]) for r in some[0].unionByName(some[1]).toLocalIterator()])


def choose(labels: DataFrame, id_col: str = "doc_id", label_col: str = "toxic", examples: int = EXAMPLES) -> DataFrame:
    """At most ``examples`` rows of ``labels``, evenly from both, so that only their texts need to be fetched."""
    some = [labels.filter(F.col(label_col) == y).orderBy(F.xxhash64(id_col), id_col).limit(examples // 2) for y in (0, 1)]
    return some[0].unionByName(some[1])


def score(docs: DataFrame, model: Model, text_col: str = "text") -> DataFrame:
    """``docs`` with the text's ``score`` and ``offending``, its sentences that alone are likelier toxic than not."""
    held = docs.sparkSession.sparkContext.broadcast(model)

    def compute(batch: pa.RecordBatch) -> list:
        scores, offending = [], []
        for text in batch.column(text_col).to_pylist():
            text = text or ""
            own = held.value.sentence_scores(text)
            scores.append(float(-np.expm1(np.log1p(-np.minimum(own, 1 - 1e-12)).sum())))
            found = np.flatnonzero(own >= 0.5)
            offending.append([sentences(text)[i] for i in found] if len(found) else [])
        return [scores, offending]

    return add_columns(docs, "score double, offending array<string>", compute)


def held_out() -> Column:
    return fold("doc_id", 3) == 1


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from the labels of two thirds of the ids."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    labels = table(spark, folder, "labels").select("doc_id", "toxic")
    chosen = choose(labels.filter(~held_out()))
    model = train(saved(docs.join(F.broadcast(chosen), "doc_id"), "toxicity-examples"))
    return score(docs.withColumn("held_out", held_out()), model).select(
        "doc_id", "held_out", "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"),
        F.size("offending").alias("offending_sentences"))
