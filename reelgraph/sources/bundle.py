"""Read a bulk-import bundle back as typed rows or as a property graph.

Each folder's ``header.csv`` gives the column names and import types; only
``part-*`` files are read as data. Quoted fields are unquoted and doubled
quotes undone, an empty field is null and ``""`` an empty string, so text
with commas, quotes and padding returns exactly. A part is split over several
tasks unless the folder holds texts with line breaks.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelgraph.operators.graph import NodeTable, PropertyGraph, RelTable
from reelgraph.sinks.bundle import ARRAY_DELIMITER, SINGLE_LINES, bundle_parts, data_lines, exists, read_text

# Spark type of each import type.
SPARK_TYPES = {
    "int": "int",
    "long": "bigint",
    "float": "float",
    "double": "double",
    "boolean": "boolean",
    "string": "string",
}
_SPECIAL = (":ID", ":START_ID", ":END_ID", ":LABEL", ":TYPE")


@dataclass(frozen=True)
class FolderHeader:
    folder: str
    kind: str
    columns: list[str]  # raw header names, in file order
    props: list[tuple[str, str]]  # (name, import type)


def parse_header(folder: str, line: str) -> FolderHeader:
    cols = line.strip().split(",")
    kind = "nodes" if ":ID" in cols else "relationships"
    props = []
    for c in cols:
        if c in _SPECIAL:
            continue
        name, _, typ = c.rpartition(":")
        props.append((name, typ))
    return FolderHeader(folder, kind, cols, props)


def _typed(c: Column, typ: str) -> Column:
    if typ.endswith("[]"):
        inner = SPARK_TYPES[typ[:-2]]
        return F.transform(F.split(c, "[" + ARRAY_DELIMITER + "]"), lambda x: x.cast(inner))
    return c.cast(SPARK_TYPES[typ])


def _raw(spark: SparkSession, folder_path: str, header: FolderHeader) -> DataFrame:
    names = [f"c{i}" for i in range(len(header.columns))]
    schema = ", ".join(f"{n} string" for n in names)
    return (
        spark.read.schema(schema)
        .option("header", False)
        .option("escape", '"')
        .option("multiLine", not exists(spark, f"{folder_path}/{SINGLE_LINES}"))
        .option("nullValue", "\u0001")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("mode", "FAILFAST")
        .option("pathGlobFilter", "part-*")
        .csv(folder_path)
    )


def read_folder(spark: SparkSession, folder: str, folder_path: str) -> tuple[FolderHeader, DataFrame]:
    """One folder as a DataFrame of typed columns named by the header:
    ``id`` or ``src``/``dst``, the properties, and ``tag``."""
    header = parse_header(folder, read_text(spark, f"{folder_path}/header.csv"))
    raw = _raw(spark, folder_path, header)
    cols = []
    for i, name in enumerate(header.columns):
        c = F.col(f"c{i}")
        if name == ":ID":
            cols.append(c.cast("bigint").alias("id"))
        elif name == ":START_ID":
            cols.append(c.cast("bigint").alias("src"))
        elif name == ":END_ID":
            cols.append(c.cast("bigint").alias("dst"))
        elif name in (":LABEL", ":TYPE"):
            cols.append(c.alias("tag"))
        else:
            pname, _, typ = name.rpartition(":")
            cols.append(_typed(c, typ).alias(pname))
    return header, raw.select(*cols)


def bundle_folders(spark: SparkSession, path: str) -> dict[str, str]:
    """The bundle's folders and where each of them lies."""
    return {name.removeprefix("csv/"): place for name, place in bundle_parts(spark, path).items() if name.startswith("csv/")}


def bundle_lines(spark: SparkSession, path: str) -> DataFrame:
    """(folder, line) of every data line, rendered anew from its typed values."""
    frames = []
    for folder, place in bundle_folders(spark, path).items():
        header, df = read_folder(spark, folder, place)
        lists = {n: F.nullif(F.array_join(F.col(f"`{n}`").cast("array<string>"), ARRAY_DELIMITER), F.lit(""))
                 for n, typ in header.props if typ.endswith("[]")}
        frames.append(data_lines(df.withColumns(lists) if lists else df, folder))
    return reduce(DataFrame.unionByName, frames)


def read_bundle_rows(spark: SparkSession, path: str) -> DataFrame:
    """Every data line of every folder as (folder, node_id, start_id, end_id,
    tag, props), props mapping each property to its typed value as text."""
    frames = []
    for folder, place in bundle_folders(spark, path).items():
        header, df = read_folder(spark, folder, place)
        if header.props:
            props = F.create_map(*[x for name, typ in header.props for x in (
                F.lit(name),
                F.array_join(F.col(f"`{name}`").cast("array<string>"), ARRAY_DELIMITER) if typ.endswith("[]")
                else F.col(f"`{name}`").cast("string"))])
        else:
            props = F.create_map().cast("map<string,string>")
        nodes = header.kind == "nodes"
        frames.append(df.select(
            F.lit(folder).alias("folder"),
            (F.col("id") if nodes else F.lit(None).cast("bigint")).alias("node_id"),
            (F.lit(None).cast("bigint") if nodes else F.col("src")).alias("start_id"),
            (F.lit(None).cast("bigint") if nodes else F.col("dst")).alias("end_id"),
            F.col("tag"),
            props.alias("props"),
        ))
    if not frames:
        raise FileNotFoundError(f"no bundle under {path}")
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def read_bundle(spark: SparkSession, path: str) -> PropertyGraph:
    """The bundle as a property graph. Label sets come from the folder's
    ``:LABEL`` values (one small lookup per folder); relationship ids are
    generated anew."""
    nodes, rels = [], []
    for folder, place in bundle_folders(spark, path).items():
        header, df = read_folder(spark, folder, place)
        if header.kind == "nodes":
            first = df.select("tag").limit(1).collect()
            labels = first[0][0].split(ARRAY_DELIMITER) if first else folder.split("_")
            nodes.append(NodeTable(tuple(sorted(labels)), df.drop("tag")))
        else:
            rels.append(RelTable(folder, df.drop("tag").withColumn("id", F.monotonically_increasing_id())
                                 .select("id", "src", "dst", *[n for n, _ in header.props])))
    return PropertyGraph(tuple(nodes), tuple(rels))
