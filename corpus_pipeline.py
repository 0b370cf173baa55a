"""From raw documents to training tokens.

Five stages, each a function of (spark, docs, folder) that works on all its
predecessor kept. Every stage's result is written to the shared checkpoint
folder before the next one reads it, so a lost executor costs one stage at most.

A null or empty text fails the quality rules. Rows without an id are judged like
any others. Columns beside id, text and language pass through unchanged, whatever
their names. An empty table gives an empty one."""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelgraph.llm.bpe import decode, encode
from reelgraph.llm.decontaminate import find_items
from reelgraph.llm.line_dedup import remove_repeated_passages
from reelgraph.llm.manifest import row_hash
from reelgraph.llm.quality import judge, measure
from reelgraph.llm.rows import saved, table
from reelgraph.llm.simhash import one_of_each

READ = ("doc_id", "text", "lang")
#: What a document must still hold after passages were removed from it: ten words.
SOME_WORDS = r"(\S+\s+){9}\S"


def apart(docs: DataFrame, change: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``docs`` after ``change``, which sees all columns that no operator reads as one."""
    others = [c for c in docs.columns if c not in READ]
    changed = change(docs.select(*READ, F.struct(F.lit(0).alias("_"), *[F.col(f"`{c}`") for c in others]).alias("others")))
    return changed.select(*[F.col(c) if c in READ else F.col("others").getField(c).alias(c) for c in docs.columns])


def quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the base rule and the perplexity bands of their language."""
    return apart(docs, lambda rows: judge(measure(rows)).filter("kept"))


def line_dedup(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without passages that earlier ones hold, as long as something is left of them."""
    return apart(docs, lambda rows: remove_repeated_passages(rows).filter((F.col("n_removed") == 0) | F.col("text").rlike(SOME_WORDS)))


def near_dedup(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return apart(docs, one_of_each)


def decontamination(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no benchmark item. Rows are told apart by their content, as ids may be missing."""
    def clean(rows: DataFrame) -> DataFrame:
        keyed = rows.withColumn("key", row_hash(["doc_id", "text"]))
        found = find_items(keyed, table(spark, folder, "benchmark"), doc_id="key").select("key").distinct()
        return keyed.join(found, "key", "left_anti")

    return apart(docs, clean)


def tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of each document, and the text they decode to."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return decode(encode(docs, tokenizer).drop("text"), tokenizer)


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", line_dedup),
    ("near dedup", near_dedup),
    ("decontamination", decontamination),
    ("tokens", tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
