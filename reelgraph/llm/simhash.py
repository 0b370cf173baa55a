"""Near-duplicate texts by SimHash, linked through BK-trees.

A text's 64-bit fingerprint takes the majority of its shingle hashes in every
bit. Fingerprints link if at most ``distance`` bits differ. Equal ones are one
to begin with, so a text with any number of copies is compared once.

To find the links, the 64 bits are cut into ``distance`` + 3 blocks: two linked
fingerprints agree in at least three of them. Every choice of three blocks deals
the fingerprints into groups that agree there, and a BK-tree in each group
links its members, following only edges that can lead to a match. A group
sends a chain through each set of linked members, not all pairs.

A null text counts as empty. An empty text has fingerprint zero and links like
any other; a text shorter than a shingle is one shingle. A text's component is
named by its smallest id; rows with equal ids are in one component only if
their texts are."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelgraph.llm.decontaminate import LOWER
from reelgraph.llm.rows import add_columns, saved, table, texts
from reelgraph.operators.network import connected_components

SHINGLE = 3
DISTANCE = 3
SEED = 42
BITS = 64


def fingerprint(text: bytes, shingle: int = SHINGLE) -> int:
    """SimHash of a text's word shingles, repeats included."""
    words = text.translate(LOWER).split()
    if not words:
        return 0
    joined, starts, at = b" ".join(words), [], 0
    for word in words:
        starts.append(at)
        at += len(word) + 1
    ends = [*starts[shingle:], at] if len(words) >= shingle else [at]
    hashes = np.array([xxhash.xxh64_intdigest(joined[a:b - 1], SEED) for a, b in zip(starts, ends)], "<u8")
    ones = np.zeros(BITS, np.int64)
    for some in np.array_split(hashes, len(hashes) // 65536 + 1):
        ones += np.unpackbits(some.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


class BKTree:
    """Fingerprints in a tree whose edges carry the distance of child and parent."""

    def __init__(self) -> None:
        self.root: tuple[int, dict] | None = None

    def add(self, value: int) -> None:
        if self.root is None:
            self.root = value, {}
            return
        node = self.root
        while (gap := (node[0] ^ value).bit_count()) in node[1]:
            node = node[1][gap]
        node[1][gap] = value, {}

    def within(self, value: int, distance: int) -> Iterator[int]:
        """All members at most ``distance`` bits from ``value``."""
        waiting = [self.root] if self.root else []
        while waiting:
            own, children = waiting.pop()
            gap = (own ^ value).bit_count()
            if gap <= distance:
                yield own
            if children:
                waiting += [child for edge, child in children.items() if -distance <= edge - gap <= distance]


def links(members: list[int], distance: int) -> Iterator[tuple[int, int]]:
    """Pairs that connect whatever is linked within a group, one fewer than each set's members."""
    tree, parent = BKTree(), {x: x for x in members}

    def top(x: int) -> int:
        while parent[x] != x:
            parent[x] = x = parent[parent[x]]
        return x

    for value in members:
        for other in tree.within(value, distance):
            if (a := top(value)) != (b := top(other)):
                parent[a] = b
                yield value, other
        tree.add(value)


def block_masks(distance: int) -> list[int]:
    """Masks of every choice of three blocks."""
    edges = [BITS * k // (distance + 3) for k in range(distance + 4)]
    blocks = [(1 << high) - (1 << low) for low, high in zip(edges, edges[1:])]
    return [a | b | c for a, b, c in combinations(blocks, 3)]


def signed(value: int) -> int:
    return value - (1 << BITS) if value >> (BITS - 1) else value


def linked_pairs(fingerprints: DataFrame, distance: int) -> DataFrame:
    """(a, b): links between distinct values of the column ``bits`` that join all linked ones."""
    masks = [signed(m) for m in block_masks(distance)]
    keys = F.explode(F.array(*[F.struct(F.lit(i).alias("choice"), F.col("bits").bitwiseAND(F.lit(m)).alias("value"))
                               for i, m in enumerate(masks)]))
    dealt = fingerprints.select("bits", keys.alias("key")).select("key.choice", "key.value", "bits") \
        .repartition("choice", "value").sortWithinPartitions("choice", "value")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [np.zeros(0, np.int64)] * 3  # the last group so far, which may go on
        for columns in (*([c.to_numpy(zero_copy_only=False) for c in b.columns] for b in batches), None):
            if columns:
                held = [np.concatenate(x) for x in zip(held, columns)]
            choice, value, bits = held
            if not len(bits):
                continue
            starts = np.flatnonzero(np.r_[True, (choice[1:] != choice[:-1]) | (value[1:] != value[:-1])])
            ends = np.r_[starts[1:], len(bits)]
            if columns:
                held = [x[starts[-1]:] for x in held]
                starts, ends = starts[:-1], ends[:-1]
            several = ends - starts > 1
            found = [(signed(a), signed(b)) for s, e in zip(starts[several], ends[several])
                     for a, b in links(bits[s:e].view(np.uint64).tolist(), distance)]
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*found)], names=["a", "b"])

    return dealt.mapInArrow(run, "a long, b long")


def near_duplicates(docs: DataFrame, shingle: int = SHINGLE, distance: int = DISTANCE, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """(id, bits, component_id) of every row of ``docs``."""
    def compute(batch: pa.RecordBatch) -> list:
        return [[signed(fingerprint(text, shingle)) for text in texts(batch.column(text_col))]]

    prints = saved(add_columns(docs.select(id_col, text_col), "bits long", compute).select(id_col, "bits"), "simhash")
    classes = saved(prints.groupBy("bits").agg(F.min(id_col).alias("id")), "simhash-classes")
    pairs = linked_pairs(classes, distance).distinct()
    ends = [classes.select(F.col("bits").alias(c), F.col("id").alias(name)) for c, name in (("a", "src"), ("b", "dst"))]
    edges = reduce(lambda df, end: df.join(end, end.columns[0]), ends, pairs).select("src", "dst")
    components = connected_components(edges.select(F.col("src").alias("id")).union(edges.select("dst")), edges)
    named = classes.join(components, "id", "left").select("bits", F.coalesce("component", "id").alias("component_id"))
    return prints.join(saved(named, "simhash-components"), "bits").select(id_col, "bits", "component_id")


def one_of_each(docs: DataFrame, shingle: int = SHINGLE, distance: int = DISTANCE, id_col: str = "doc_id") -> DataFrame:
    """``docs`` with one row of each component: that of the smallest id, and a single one if several have it.

    A row without an id stays if no other row of its component does; rows with an id go first."""
    rows = saved(docs.withColumn("_row", F.monotonically_increasing_id()), "numbered-rows")
    found = near_duplicates(rows, shingle, distance, "_row").join(rows.select("_row", id_col), "_row")
    least = F.min(F.struct(F.col(id_col).isNull().alias("no_id"), id_col, "_row")).alias("least")
    return rows.join(found.groupBy("component_id").agg(least).select("least._row"), "_row", "left_semi").drop("_row")


def document_components(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate component of every document."""
    found = near_duplicates(table(spark, folder, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")
