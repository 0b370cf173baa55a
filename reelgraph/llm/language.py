"""Language identification with hyperdimensional profiles.

Every letter has a fixed random vector of +1 and -1. The vectors of a
trigram's letters are rotated by their place and multiplied (binding), and a
text is the sum of its trigrams' vectors (bundling). A language's prototype
bundles all its training texts; a text gets the language whose prototype has
the largest cosine with it.

Blanks and anything else that is no letter separate words and share one
vector. A null text, or one without a letter, is ``und`` with score 0. Rows
with a null language are no examples; without any example all texts are
``und``. Equal cosines go to the language first in order."""

from __future__ import annotations

from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelgraph.llm.rows import add_columns, fold, groups_of, table, texts

DIMENSIONS = 1024
#: Letter vectors: 0 for what is no letter, a to z, and the rest shared by all other letters.
LETTERS = 64
UNKNOWN = "und"


@cache
def letter_numbers() -> np.ndarray:
    """Number of the vector of every code point."""
    out = np.fromiter((27 + c % (LETTERS - 27) if chr(c).isalpha() else 0 for c in range(0x110000)), np.uint8, 0x110000)
    out[0x61:0x7B] = np.arange(1, 27)
    return out


@cache
def letter_vectors() -> tuple[np.ndarray, ...]:
    """The letters' vectors, rotated for the first, second and third place of a trigram."""
    signs = np.random.default_rng(11).choice(np.array([-1, 1], np.int8), (LETTERS, DIMENSIONS))
    return tuple(np.roll(signs, k, axis=1) for k in (2, 1, 0))


def trigrams(text: bytes) -> np.ndarray:
    """Numbers of the trigrams that hold a letter."""
    points = np.frombuffer((" " + text.decode("utf-8", "replace").lower() + " ").encode("utf-32-le"), np.uint32)
    letters = letter_numbers()[points].astype(np.int32)
    codes = (letters[:-2] * LETTERS + letters[1:-1]) * LETTERS + letters[2:]
    return codes[codes > 0]


def bundle(codes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Sum of the bound vectors of trigrams."""
    first, second, third = letter_vectors()
    out = np.zeros(DIMENSIONS, np.float64)
    for at in range(0, len(codes), 4096):
        some = codes[at: at + 4096]
        bound = first[some // LETTERS ** 2] * second[some // LETTERS % LETTERS] * third[some % LETTERS]
        out += counts[at: at + 4096].astype(np.float32) @ bound.astype(np.float32)
    return out


def prototypes(examples: DataFrame, lang_col: str = "lang", text_col: str = "text") -> tuple[list[str], np.ndarray]:
    """The languages and their vectors of length one. A task sends one vector a
    language, however many texts it holds."""
    def run(batches):
        counts: dict[str, np.ndarray] = {}
        for batch in batches:
            by_lang: dict[str, list[bytes]] = {}
            for lang, text in zip(batch.column(0).to_pylist(), texts(batch.column(1))):
                by_lang.setdefault(lang, []).append(text)
            for lang, own in by_lang.items():
                total = counts.setdefault(lang, np.zeros(LETTERS ** 3, np.int64))
                for some in groups_of(own, 1 << 20):
                    total += np.bincount(trigrams(b"\n\n".join(some)), minlength=len(total))
        for lang, total in counts.items():
            seen = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * DIMENSIONS), pa.array(range(DIMENSIONS)),
                                              pa.array(bundle(seen, total[seen]))], names=["lang", "place", "value"])

    rows = examples.filter(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull()).select(F.col(lang_col).cast("string"), text_col) \
        .mapInArrow(run, "lang string, place long, value double") \
        .groupBy("lang", "place").agg(F.sum("value").alias("value")).toPandas()
    wide = rows.pivot(index="lang", columns="place", values="value").sort_index()
    vectors = wide.to_numpy(np.float64)
    norms = np.linalg.norm(vectors, axis=1, keepdims=True) if len(vectors) else np.ones((0, 1))
    return [str(x) for x in wide.index], vectors / np.maximum(norms, 1e-12)


def identify(docs: DataFrame, examples: DataFrame, lang_col: str = "lang", text_col: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, the cosine where it is positive."""
    names, vectors = prototypes(examples, lang_col, text_col)
    known = docs.sparkSession.sparkContext.broadcast(vectors)

    def predict(text: bytes) -> tuple[str, float]:
        codes, counts = np.unique(trigrams(text), return_counts=True)
        if not len(codes) or not names:
            return UNKNOWN, 0.0
        own = bundle(codes, counts)
        cosines = known.value @ own / max(np.linalg.norm(own), 1e-12)
        best = int(cosines.argmax())
        return names[best], min(1.0, max(0.0, float(cosines[best])))

    def compute(batch: pa.RecordBatch) -> list:
        return list(zip(*map(predict, texts(batch.column(text_col))))) or [[], []]

    return add_columns(docs, "lang_pred string, score double", compute)


def held_out() -> Column:
    return fold("doc_id", 5) == 0


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from four fifths of the labelled ones."""
    docs = table(spark, folder, "documents")
    return identify(docs.select("doc_id", held_out().alias("held_out"), "text"), docs.filter(~held_out())).drop("text")
