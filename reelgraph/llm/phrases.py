"""Collocations: two or three words that stand together more often than their parts suggest.

Frequent phrases are mined in two passes. First every shard, a run of
documents that one task reads, is mined completely, at a support lowered to the
shard's share of all words: a phrase that is frequent in the corpus is frequent
in at least one shard. What any shard finds is a candidate. Then the candidates
are counted exactly, word by word, over all documents.

The first pass knows phrases by a 64-bit hash. Its result reaches the second one
as a bit set of fixed size. In a very large corpus the set lets more phrases
through that turn out to be rare; the counts stay the same. In a language of
some million words the lowered support is one; the shards' counts then add up to
the phrase's own, and what stays below ``least`` is no candidate.

Texts are read in lower case (A-Z). Punctuation and line breaks end a phrase;
blanks and tabs separate words. A null text is empty, a null language is
``und``. Rows count one by one, also repeated ones; other columns are not read."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelgraph.llm.rows import bit_set, in_set, saved, slices, table, texts

LEAST = 10
TOP = 2_000
#: A pair is no phrase of its own if a longer one makes up so many hundredths of it.
COVERED = 50
UNKNOWN = "und"
#: Words of a shard, and how many of them at most count towards its support.
SHARD_WORDS, SHARE_WORDS = 6 << 20, 1 << 18
#: Bits for the number of a word in a shard: three fit into one integer.
WORD_BITS = 21
#: A longer text is read in parts; a shard with so many different words is full.
LONG_TEXT = (1 << WORD_BITS - 1) - 4
#: Bits of a hash that tell candidates apart.
SET_BITS = 27
#: A to Z in lower case, and everything that ends a phrase as a byte that no text holds.
READ = bytes(0xFF if c in b".,;:!?\n\x0b\x0c\r" else c + 32 if 65 <= c <= 90 else c for c in range(256))
FACTORS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], np.uint64)


class Numbers(dict):
    """Numbers of the words of a shard in order of appearance; 0 ends a phrase."""

    def __init__(self):
        super().__init__({b"\xff": 0})

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number


class Shard:
    """A run of documents as word numbers, by language."""

    def __init__(self) -> None:
        self.numbers, self.read, self.size = Numbers(), {}, 0

    def add(self, lang: str, words: list[bytes], ahead: int) -> None:
        """Takes in words; with the last ``ahead`` of them no phrase begins, as they come again."""
        numbers = np.array([*map(self.numbers.__getitem__, words), 0], np.int32)
        begins = np.arange(len(numbers)) < len(words) - ahead
        self.read.setdefault(lang, []).append((numbers, begins))
        self.size += len(words)

    def full(self) -> bool:
        return self.size >= SHARD_WORDS or len(self.numbers) >= LONG_TEXT

    def phrases(self) -> Iterator[tuple[str, int, np.ndarray, np.ndarray]]:
        """For each language and length the distinct phrases, as packed word numbers, and their counts."""
        for lang, parts in self.read.items():
            words, begins = map(np.concatenate, zip(*parts))
            packed, whole = words.astype(np.int64), begins & (words > 0)
            for size in (1, 2, 3):
                if size > 1:
                    packed = packed[:-1]
                    packed <<= WORD_BITS
                    packed |= words[size - 1:]
                    whole = whole[:-1] & (words[size - 1:] > 0)
                yield lang, size, *np.unique(packed[whole], return_counts=True)

    def keys(self, lang: str, size: int, packed: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        """64-bit hashes that phrases of a language have in every shard."""
        out = np.full(len(packed), xxhash.xxh3_64_intdigest(lang.encode()) ^ size, np.uint64)
        for place in range(size):
            out ^= hashes[word_at(packed, size, place)]
            out *= FACTORS[place]
            out ^= out >> np.uint64(32)
        return out


def word_at(packed: np.ndarray, size: int, place: int) -> np.ndarray:
    return packed >> WORD_BITS * (size - 1 - place) & (1 << WORD_BITS) - 1


def by_shard(docs: DataFrame, schema: str, result: Callable[[Shard], Iterator[pa.RecordBatch]]) -> DataFrame:
    """What ``result`` makes of every shard of (language, text)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = Shard()
        for batch in slices(batches):
            for lang, text in zip(batch.column(0).to_pylist(), texts(batch.column(1))):
                words = text.translate(READ).replace(b"\xff", b" \xff ").split()
                for at in range(0, len(words), LONG_TEXT):
                    some = words[at: at + LONG_TEXT + 2]
                    shard.add(lang, some, max(0, len(some) - LONG_TEXT))
                    if shard.full():
                        yield from result(shard)
                        shard = Shard()
        yield from result(shard)

    return docs.mapInArrow(run, schema)


def count_words(docs: DataFrame) -> DataFrame:
    """(lang, n): all words of each language."""
    blank = bytes(32 if c == 0xFF else c for c in READ)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            sizes = [len(text.translate(blank).split()) for text in texts(batch.column(1))]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64())], names=["lang", "n"])

    return docs.mapInArrow(run, "lang string, n long").groupBy("lang").agg(F.sum("n").alias("n"))


def candidate_set(docs: DataFrame, words: dict[str, int], least: int) -> np.ndarray:
    """Bit set of the hashes of phrases that may occur ``least`` times."""
    def mine(shard: Shard) -> Iterator[pa.RecordBatch]:
        hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, shard.numbers), np.uint64, len(shard.numbers))
        for lang, size, phrases, counts in shard.phrases():
            if size == 1:
                own = min(SHARE_WORDS, int(counts.sum()))  # a lower support is complete as well
            often = counts >= -(-least * own // max(1, words[lang]))
            phrases, counts = phrases[often], counts[often]
            complete = words[lang] >= least * SHARE_WORDS  # no shard holds anything back
            reach = np.minimum(counts, least).astype(np.int32) if complete else np.full(len(counts), least, np.int32)
            for at in range(0, len(phrases), 1 << 16):
                keys = shard.keys(lang, size, phrases[at: at + (1 << 16)], hashes)
                yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(reach[at: at + (1 << 16)])], names=["key", "reach"])

    found = by_shard(docs, "key long, reach int", mine).repartition("key").groupBy("key").agg(F.sum("reach").alias("reach"))
    return bit_set(found.filter(F.col("reach") >= least), SET_BITS)


def frequent_phrases(docs: DataFrame, words: dict[str, int], least: int = LEAST) -> DataFrame:
    """(lang, phrase, size, f): every phrase of one to three words that occurs ``least`` times or more in its language."""
    held = docs.sparkSession.sparkContext.broadcast(candidate_set(docs, words, least))

    def count(shard: Shard) -> Iterator[pa.RecordBatch]:
        hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, shard.numbers), np.uint64, len(shard.numbers))
        names = np.array(list(shard.numbers), object)
        for lang, size, phrases, counts in shard.phrases():
            for at in range(0, len(phrases), 1 << 18):
                some, n = phrases[at: at + (1 << 18)], counts[at: at + (1 << 18)]
                there = in_set(held.value, shard.keys(lang, size, some, hashes))
                some, n = some[there], n[there]
                text = pa.array(map(b" ".join, zip(*(names[word_at(some, size, place)] for place in range(size)))), pa.binary())
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(n), pa.string()), text.cast(pa.string()),
                                                  pa.array(np.full(len(n), size, np.int32)), pa.array(n)], names=["lang", "phrase", "size", "n"])

    return by_shard(docs, "lang string, phrase string, size int, n long", count) \
        .groupBy("lang", "phrase", "size").agg(F.sum("n").alias("f")).filter(F.col("f") >= least)


def ranked(found: DataFrame, words: DataFrame, top: int) -> DataFrame:
    """The best phrases of each language by the score of their weakest cut: the
    millionths of a * a / (l * r), rounded down and exact beyond 64 bits."""
    longer = found.filter("size = 3").select("lang", "f", F.explode(F.array(
        F.substring_index("phrase", " ", 2), F.substring_index("phrase", " ", -2))).alias("phrase"))
    covered = longer.groupBy("lang", "phrase").agg(F.max("f").alias("longer"))
    cuts = found.filter("size > 1").select("lang", "phrase", "size", F.col("f").alias("a"), F.explode(F.expr("sequence(1, size - 1)")).alias("k")) \
        .withColumns({"left": F.expr("substring_index(phrase, ' ', k)"), "right": F.expr("substring_index(phrase, ' ', k - size)")})
    for side in ("left", "right"):
        cuts = cuts.join(found.select("lang", F.col("phrase").alias(side), F.col("f").alias(side[0])), ["lang", side])
    score = F.expr("(CAST(a AS DECIMAL(15)) * CAST(a AS DECIMAL(15)) * CAST(1000000 AS DECIMAL(7))) "
                   "div (CAST(l AS DECIMAL(15)) * CAST(r AS DECIMAL(15)))").alias("score")
    weakest = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score, "k", "l", "r")).alias("cut"))
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    return weakest.join(covered, ["lang", "phrase"], "left").filter(f"longer IS NULL OR 100 * longer < {COVERED} * a") \
        .withColumn("rank", F.row_number().over(order).cast("long")).filter(F.col("rank") <= top).join(words, "lang") \
        .select("lang", "rank", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def collocations(docs: DataFrame, least: int = LEAST, top: int = TOP, lang_col: str = "lang", text_col: str = "text") -> DataFrame:
    """Each language's first ``top`` phrases: lang, rank, phrase, ``a`` occurrences, ``l`` and ``r`` those of
    the parts at the weakest cut, ``n`` words of the language, and the score."""
    source = docs.select(F.coalesce(F.col(lang_col).cast("string"), F.lit(UNKNOWN)).alias("lang"), F.col(text_col).alias("text"))
    words = saved(count_words(source), "language-words")
    sizes = {r["lang"]: r["n"] for r in words.toLocalIterator()}
    found = saved(frequent_phrases(source, sizes, least), "frequent-phrases")
    return ranked(found, words, top)


def document_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The strongest collocations of each language in all documents."""
    return collocations(table(spark, folder, "documents"))
