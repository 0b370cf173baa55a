"""A dataset manifest of hashes: one root for the whole table, and a proof for every row.

Rows are the leaves of a tree for each part of the dataset (such as its
source), in the order of their ids. Every ``FAN`` consecutive nodes are hashed
into one, until one is left; the parts' own roots form one more tree in the
same way. A row's proof is the hashes beside its path to the root. With it,
anyone can check that the row belongs to the dataset, without the other rows.

Nodes carry the interval of leaf ranks that they cover. A node's ancestor on
the level above is the one in the same bucket of ranks whose interval contains
its own. What is left of the ancestor's interval on both sides names the
siblings. Ranks come from a sort by range, so a part that holds most rows is
ranked, hashed and joined by many tasks.

A null id, part or value is a value of its own; a null part comes first.
Repeated rows are leaves of their own. An empty table has no nodes. The result
has no other columns than those described, whatever the table's are called."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelgraph.llm.rows import fold, saved, table

FAN = 16
NODES = ("tree", "size", "first", "last", "hash")
STEPS = "array<struct<before: string, after: string>>"


def row_hash(columns: Sequence[str | Column]) -> Column:
    """Hash of a row's values, each with its length, so that no two rows read the same."""
    values = [(F.col(f"`{c}`") if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values]), 256)


def ranked(leaves: DataFrame, order: list[str]) -> DataFrame:
    """Leaves (tree, hash, ...) with the interval of their rank in ``order`` and the ``size`` of their tree."""
    placed = saved(leaves.repartitionByRange("tree", *order, "hash").sortWithinPartitions("tree", *order, "hash")
                   .withColumn("_place", F.monotonically_increasing_id()).withColumn("_task", F.shiftright("_place", 33)), "manifest-leaves")
    runs = placed.groupBy("tree", "_task").agg(F.min("_place").alias("_start"), F.count("*").alias("n"))
    tree = Window.partitionBy("tree")
    earlier = F.coalesce(F.sum("n").over(tree.orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    runs = runs.select("tree", "_task", (earlier - F.col("_start")).alias("_shift"), F.sum("n").over(tree).alias("size"))
    rank = F.col("_place") + F.col("_shift")
    return placed.join(runs, ["tree", "_task"]).withColumns({"first": rank, "last": rank + 1}).drop("_place", "_task", "_shift")


def bucket(level: int) -> Column:
    """The bucket of ranks that holds a node of this level and its siblings."""
    return F.expr(f"first div {FAN ** (level + 1)}L").alias("bucket")


def has_parent(level: int) -> Column:
    return F.col("size") > FAN ** level


def grown(leaves: DataFrame) -> list[DataFrame]:
    """The nodes of every level, leaves first."""
    levels = [leaves]
    largest = leaves.agg(F.max("size")).first()[0] or 1
    while FAN ** (len(levels) - 1) < largest:
        level = len(levels) - 1
        members = F.array_sort(F.collect_list(F.struct("first", "last", "hash")))  # at most FAN
        above = levels[-1].filter(has_parent(level)).groupBy("tree", "size", bucket(level)).agg(members.alias("m"))
        levels.append(saved(above.select("tree", "size", F.col("m")[0]["first"].alias("first"), F.element_at("m", -1)["last"].alias("last"),
                                         F.sha2(F.array_join("m.hash", ""), 256).alias("hash")), f"manifest-level-{level + 1}"))
    return levels


def tops(levels: list[DataFrame]) -> DataFrame:
    """The root of every tree."""
    return reduce(DataFrame.unionByName, [nodes.filter(~has_parent(level)).select(*NODES) for level, nodes in enumerate(levels)])


def proven(levels: list[DataFrame], above: DataFrame) -> DataFrame:
    """The leaves with ``steps``, the hashes beside their path to the root, from
    the leaf up. ``above`` has the steps of each tree's own root, and columns that
    all leaves of the tree take over."""
    parents, taken = None, [c for c in above.columns if c not in ("tree", "steps")]
    for level in range(len(levels) - 1, -1, -1):
        nodes = levels[level]
        own = [c for c in nodes.columns if c not in ("tree", "size")]
        found = nodes.filter(~has_parent(level)).join(above, "tree")
        if parents is not None:
            families = nodes.filter(has_parent(level)).groupBy("tree", "size", bucket(level)) \
                .agg(F.collect_list(F.struct(*own)).alias("family"))
            ancestors = parents.select("tree", bucket(level), F.col("first").alias("_first"), F.col("last").alias("_last"), F.col("steps").alias("_steps"), *taken)
            contained = (F.array_min("family.first") >= F.col("_first")) & (F.array_max("family.last") <= F.col("_last"))
            both = families.join(ancestors, ["tree", "bucket"]).filter(contained).withColumn("node", F.explode("family"))
            siblings = F.array_sort(F.transform("family", lambda x: F.struct(x["first"], x["last"], x["hash"])))
            beside = [F.array_join(F.transform(F.filter(siblings, within), lambda x: x["hash"]), "") for within in (
                lambda x: (x["first"] >= F.col("_first")) & (x["last"] <= F.col("node.first")),
                lambda x: (x["first"] >= F.col("node.last")) & (x["last"] <= F.col("_last")))]
            step = F.array(F.struct(beside[0].alias("before"), beside[1].alias("after")))
            found = found.unionByName(both.select("tree", "size", "node.*", F.concat(step, "_steps").alias("steps"), *taken))
        parents = found if level == 0 else saved(found, f"manifest-steps-{level}")
    return parents


def folded(leaf: Column, steps: Column) -> Column:
    """The root that a leaf and the hashes beside its path lead to."""
    return F.aggregate(steps, leaf, lambda own, step: F.sha2(F.concat(step["before"], own, step["after"]), 256))


def build_manifest(docs: DataFrame, columns: Sequence[str], id_col: str = "doc_id", part_col: str = "source",
                   keep: dict[str, Column] | None = None) -> DataFrame:
    """For every row ``id``, its hash ``leaf``, the root ``subroot`` of its part, the ``root`` of all, and the
    ``steps`` from the leaf up, besides the columns ``keep``, which are made from the row as it is."""
    keep = keep or {}
    tree = F.coalesce(F.concat(F.lit(":"), F.col(part_col).cast("string")), F.lit(""))  # null comes first
    leaves = saved(docs.select(F.col(id_col).alias("id"), tree.alias("tree"), row_hash(columns).alias("hash"),
                               *[c.alias(name) for name, c in keep.items()]), "manifest-hashes")
    parts = grown(ranked(leaves, ["id"]))
    subroots = tops(parts).select(F.lit("").alias("tree"), F.col("tree").alias("part"), "hash")
    whole = grown(saved(ranked(subroots, ["part"]), "manifest-parts"))
    root = tops(whole).select("tree", F.expr(f"CAST(array() AS {STEPS})").alias("steps"), F.col("hash").alias("root"))
    above = proven(whole, root).select(F.col("part").alias("tree"), "steps", F.col("hash").alias("subroot"), "root")
    return proven(parts, saved(above, "manifest-subroots")).select("id", F.col("hash").alias("leaf"), "subroot", "root", "steps", *keep)


def document_proofs(spark: SparkSession, folder: str) -> DataFrame:
    """Manifest of the documents, and what each row's proof says of a copy in
    which every fifth text has been altered: its capital letters are small."""
    columns = ["doc_id", "source", "lang", "n_chars", "text"]
    altered = row_hash([*columns[:-1], F.translate("text", ascii_uppercase, ascii_lowercase)])
    made = build_manifest(table(spark, folder, "documents"), columns, keep={"altered": F.when(fold("doc_id", 5) == 0, altered)})
    beside = F.array_join(F.transform("steps", lambda x: F.concat(x["before"], x["after"])), "")
    return made.select(F.col("id").alias("doc_id"), "leaf", "subroot", "root", F.sha2(beside, 256).alias("proof_sha256"),
                       folded(F.coalesce("altered", "leaf"), F.col("steps")).alias("folded_root")) \
        .withColumn("verified", F.col("folded_root") == F.col("root"))
