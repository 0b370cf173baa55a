"""Benchmark passages inside documents, found by containment search.

Test items are short and documents long, so an item's MinHash says little
about a whole document. Items are therefore partitioned by size, and every
document is cut into overlapping windows of about the size of each partition:
a window that holds an item resembles it, and one of their minima is then
nearly always equal. Very short items seldom own a minimum of a window, so they
are looked up by every shingle instead. Items found either way are candidates; they
count if at least 80% of their five-word shingles occur in the document.

Items come in blocks of bounded size, each broadcast and held against all
documents, so the work needs no shuffle, whatever text is repeated how often.

Words are compared in lower case (A-Z) and without punctuation. Null texts and
items of under five words match nothing. Items with equal words are one class,
named by its smallest id."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from string import ascii_lowercase, ascii_uppercase
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelgraph.llm.rows import table, texts

SHINGLE = 5
CONTAINMENT = 0.8
#: Minima kept for each item and window: an item at 80% in the widest window is missed once in 10,000.
MINIMA = 40
#: Most shingles of an item that is looked up by all of them. The size partitions begin above; each holds items
#: up to twice as long as the one before.
SHORT = 8
ITEMS_PER_BLOCK = 20_000
LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))
PUNCTUATION = b".,;:!?'\"()[]{}-_*"
FACTORS = np.random.default_rng(7).integers(0, 1 << 63, (MINIMA, 1), np.uint64) * np.uint64(2) + np.uint64(1)


def normal_words(text: bytes) -> list[bytes]:
    return text.translate(LOWER, PUNCTUATION).split()


def shingle_hashes(words: list[bytes]) -> np.ndarray:
    """A 64-bit hash of each run of five words; only candidates depend on it."""
    of_words = np.fromiter(map(crc32, words), np.uint64, len(words))
    size = max(0, len(words) - SHINGLE + 1)
    out = np.zeros(size, np.uint64)
    for k in range(SHINGLE):
        out = (out ^ of_words[k: k + size]) * np.uint64(0x9E3779B97F4A7C15)
        out ^= out >> np.uint64(29)
    return out


def minima(hashes: np.ndarray, stride: int) -> np.ndarray:
    """One row per hash function, one column per window of two strides."""
    starts = np.arange(0, len(hashes), stride)
    out = np.empty((MINIMA, max(1, len(starts) - 1)), np.uint64)
    for k in range(MINIMA):
        blocks = np.minimum.reduceat(hashes * FACTORS[k], starts)
        out[k] = np.minimum(blocks[:-1], blocks[1:]) if len(blocks) > 1 else blocks
    return out


def partition_of(size: int) -> int:
    """Longest item, in shingles, of the size partition of an item; 0 for short items."""
    if size <= SHORT:
        return 0
    longest = 2 * SHORT
    while longest < size:
        longest *= 2
    return longest


class Items:
    """A block of benchmark items: sorted minima (or all hashes of short items) by size partition, and exact shingles."""

    def __init__(self, ids: list, words: list[list[bytes]]):
        self.ids = ids
        self.shingles = [frozenset(zip(*(w[k:] for k in range(SHINGLE)))) for w in words]
        found: dict[int, list[tuple[np.ndarray, int]]] = {}
        for at, w in enumerate(words):
            hashes = shingle_hashes(w)
            longest = partition_of(len(hashes))
            found.setdefault(longest, []).append(((hashes * FACTORS).min(axis=1) if longest else hashes, at))
        self.partitions = {}
        for longest, items in found.items():
            keys = np.concatenate([k for k, _ in items])
            order = np.argsort(keys, kind="stable")
            self.partitions[longest] = keys[order], np.repeat([at for _, at in items], [len(k) for k, _ in items])[order]

    def candidates(self, hashes: np.ndarray) -> set[int]:
        """Items that share a minimum with a window of their size, and short ones that share a shingle."""
        out: set[int] = set()
        for longest, (keys, items) in self.partitions.items():
            wanted = minima(hashes, longest).reshape(-1) if longest else hashes
            first = np.searchsorted(keys, wanted)
            hit = keys[np.minimum(first, len(keys) - 1)] == wanted
            for low, high in set(zip(first[hit].tolist(), np.searchsorted(keys, wanted[hit], "right").tolist())):
                out.update(items[low:high].tolist())
        return out

    def contained(self, text: bytes, least: float) -> list[tuple]:
        """(id, containment) of each item found in a text."""
        words = normal_words(text)
        if len(words) < SHINGLE or not (found := self.candidates(shingle_hashes(words))):
            return []
        there = set(zip(*(words[k:] for k in range(SHINGLE))))
        shares = ((self.ids[i], len(self.shingles[i] & there) / len(self.shingles[i])) for i in sorted(found))
        return [(i, share) for i, share in shares if share >= least]


def blocks(benchmark: DataFrame, id_col: str, text_col: str, size: int) -> Iterator[Items]:
    """The distinct items, ``size`` at a time; the driver holds one block."""
    ids, words = [], []
    plain = F.translate(text_col, ascii_uppercase + PUNCTUATION.decode(), ascii_lowercase)
    normal = F.array_join(F.filter(F.split(plain, "[ \\t-\\r]+"), lambda w: w != ""), " ")
    items = benchmark.withColumn("_words", normal).groupBy("_words").agg(F.min(id_col).alias("id"), F.min(text_col).alias("text"))
    for row in items.select("id", "text").toLocalIterator():
        found = normal_words((row["text"] or "").encode())
        if len(found) >= SHINGLE:
            ids.append(row["id"])
            words.append(found)
        if len(ids) == size:
            yield Items(ids, words)
            ids, words = [], []
    if ids:
        yield Items(ids, words)


def find_items(docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", item_id: str = "item_id",
               text_col: str = "text", least: float = CONTAINMENT, block: int = ITEMS_PER_BLOCK) -> DataFrame:
    """(doc_id, item_id, containment): every item class found in every document."""
    spark = docs.sparkSession
    kinds = f"{doc_id} {docs.schema[doc_id].dataType.simpleString()}, {item_id} {benchmark.schema[item_id].dataType.simpleString()}"
    source = docs.select(doc_id, text_col)

    def search(items: Items) -> DataFrame:
        held = spark.sparkContext.broadcast(items)

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                found = [held.value.contained(text, least) for text in texts(batch.column(1))]
                rows = np.repeat(np.arange(len(found)), [len(x) for x in found])
                pairs = [x for some in found for x in some]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(rows)), pa.array([i for i, _ in pairs]).cast(kind),
                     pa.array([share for _, share in pairs], pa.float64())], names=[doc_id, item_id, "containment"])

        kind = pa.array(items.ids).type
        return source.mapInArrow(run, f"{kinds}, containment double")

    parts = [search(items) for items in blocks(benchmark, item_id, text_col, block)]
    return reduce(DataFrame.unionByName, parts) if parts else spark.createDataFrame([], f"{kinds}, containment double")


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items found in documents, with the share of the item that is there."""
    return find_items(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
