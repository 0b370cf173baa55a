"""Bulk-import bundles: one CSV folder per label combination and per type.

A folder holds ``header.csv`` (column names with import types, comma-joined,
unquoted, no final newline) and headerless ``part-*`` files written in parallel
by Spark. Node folders have the columns ``:ID``, ``name:type`` per property
sorted by name, then ``:LABEL``; relationship folders ``:START_ID``,
``:END_ID``, properties, then ``:TYPE``.

Every export writes to new folders, ``<path>/csv/<version>/<folder>``, and then
publishes them with one small file under ``<path>/csv/_commits`` that names all
parts of the bundle. Readers follow the last complete commit, so a run that is
stopped at any step leaves the previous bundle as it was, also where folders
cannot be moved in one step. Earlier versions stay until someone removes them.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelgraph.functions import values as V
from reelgraph.operators.graph import REL_RESERVED, PropertyGraph

# Import type suffix of each supported Spark type.
IMPORT_TYPES = {
    T.IntegerType: "int",
    T.ShortType: "int",
    T.ByteType: "int",
    T.LongType: "long",
    T.FloatType: "float",
    T.DoubleType: "double",
    T.BooleanType: "boolean",
    T.StringType: "string",
}
ARRAY_DELIMITER = "|"
#: Quotes are doubled and padding is kept.
CSV_OPTIONS = {"escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
#: Data lines of one part file; the reader takes a task per file.
PART_LINES = 5_000_000
#: Marks a folder whose records are one line each, so that a part can be read by several tasks.
SINGLE_LINES = "_single_lines"
COMMITS = "csv/_commits"
_FORBIDDEN = (",", ":", "/", "|")


class BundleError(ValueError):
    """The graph cannot be written as a bundle; nothing was written."""


def import_type(dt: T.DataType) -> str:
    """Header type suffix of a Spark type; lists of primitives get ``[]``."""
    if isinstance(dt, T.ArrayType):
        inner = import_type(dt.elementType)
        if inner.endswith("[]"):
            raise BundleError(f"nested list {dt.simpleString()} is not supported")
        return inner + "[]"
    for cls, name in IMPORT_TYPES.items():
        if isinstance(dt, cls):
            return name
    raise BundleError(f"type {dt.simpleString()} cannot be exported")


@dataclass(frozen=True)
class FolderSpec:
    folder: str
    kind: str  # "nodes" or "relationships"
    header: str
    tag: str  # :LABEL or :TYPE value
    df: DataFrame  # columns in header order, lists flattened


@dataclass(frozen=True)
class ManifestEntry:
    folder: str
    kind: str
    header: str
    rows: int
    files: str


def _check_name(name: str, what: str) -> None:
    if not name or any(ch in name for ch in _FORBIDDEN):
        raise BundleError(f"{what} {name!r} is empty or contains one of {_FORBIDDEN}")


def _prop_columns(df: DataFrame, skip: tuple[str, ...], strip_json_marks: bool) -> tuple[list[str], list[Column]]:
    fields = sorted((f for f in df.schema.fields if f.name not in skip), key=lambda f: f.name)
    headers, cols = [], []
    for f in fields:
        _check_name(f.name, "property")
        headers.append(f"{f.name}:{import_type(f.dataType)}")
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, T.ArrayType):
            # An absent or empty list is an empty field, not a quoted "".
            c = F.nullif(V.flatten_list(c, strip_json_marks), F.lit(""))
        cols.append(c.alias(f.name))
    return headers, cols


def folder_specs(graph: PropertyGraph, strip_json_marks: bool = False) -> list[FolderSpec]:
    """Headers and write-ready DataFrames of every folder, checked before any
    write: names, folder collisions and column types."""
    specs: list[FolderSpec] = []
    for labels in graph.label_sets:
        if not labels:
            raise BundleError("a node table without labels cannot be exported")
        for lab in labels:
            _check_name(lab, "label")
        df = graph.nodes(labels)
        headers, cols = _prop_columns(df, ("id",), strip_json_marks)
        tag = ARRAY_DELIMITER.join(labels)
        out = df.select(F.col("id").alias("_id"), *cols, F.lit(tag).alias("_label"))
        specs.append(FolderSpec("_".join(labels), "nodes", ",".join([":ID", *headers, ":LABEL"]), tag, out))
    for rel_type in graph.rel_types:
        _check_name(rel_type, "relationship type")
        df = graph.relationships(rel_type)
        headers, cols = _prop_columns(df, REL_RESERVED, strip_json_marks)
        out = df.select(F.col("src").alias("_src"), F.col("dst").alias("_dst"), *cols,
                        F.lit(rel_type).alias("_type"))
        specs.append(FolderSpec(rel_type, "relationships",
                                ",".join([":START_ID", ":END_ID", *headers, ":TYPE"]), rel_type, out))
    seen: dict[str, str] = {}
    for s in specs:
        if s.folder in seen:
            raise BundleError(f"folder {s.folder!r} is claimed by two elements")
        seen[s.folder] = s.kind
    return specs


# ---------------------------------------------------------------- file system

def _jvm(spark: SparkSession):
    return spark.sparkContext._jvm


def _path(spark: SparkSession, path: str):
    jvm = _jvm(spark)
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _path(spark, path)
    return bool(fs.exists(p))


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path``."""
    fs, p = _path(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())


def listing(spark: SparkSession, path: str) -> str:
    """Name, size and time of every file or folder that matches a path pattern, as text."""
    fs, p = _path(spark, path)
    return "\n".join(sorted(f"{s.getPath()} {s.getLen()} {s.getModificationTime()}" for s in fs.globStatus(p) or []))


def write_text(spark: SparkSession, path: str, text: str, replace: bool = True) -> None:
    """Write a small text file on the data's file system (not the driver's disk)."""
    fs, p = _path(spark, path)
    out = fs.create(p, replace)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file from the data's file system."""
    fs, p = _path(spark, path)
    stream = fs.open(p)
    try:
        jvm = _jvm(spark)
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


def rename(spark: SparkSession, src: str, dst: str) -> None:
    fs, p = _path(spark, src)
    _, q = _path(spark, dst)
    parent = q.getParent()
    if parent is not None and not fs.exists(parent):
        fs.mkdirs(parent)
    if not fs.rename(p, q):
        raise OSError(f"could not move {src} to {dst}")


def remove_own(spark: SparkSession, path: str) -> None:
    """Remove a folder that this run created."""
    fs, p = _path(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


# ---------------------------------------------------------------- publishing

@dataclass
class Publication:
    """The parts of a bundle that are about to be published. Nothing reads them before."""

    root: str
    version: str
    parts: dict[str, str] = field(default_factory=dict)

    def folder(self, top: str, *names: str) -> str:
        """Where to write below ``top``, such as ``csv``; ``names`` become parts of the bundle."""
        for name in names:
            self.parts[f"{top}/{name}"] = f"{top}/{self.version}/{name}"
        return f"{self.root}/{top}/{self.version}"


def _last_commit(spark: SparkSession, root: str) -> tuple[int, dict[str, str]]:
    """Number and parts of the last complete commit. A file that a stopped run left unfinished doesn't count."""
    fs, p = _path(spark, f"{root}/{COMMITS}")
    names = sorted((s.getPath().getName() for s in fs.listStatus(p)), reverse=True) if fs.exists(p) else []
    names = [n for n in names if n.isdigit()]
    for name in names:
        try:
            return int(names[0]), json.loads(read_text(spark, f"{root}/{COMMITS}/{name}"))
        except json.JSONDecodeError:
            continue
    plain = [f"csv/{f}" for f in list_dirs(spark, f"{root}/csv") if exists(spark, f"{root}/csv/{f}/header.csv")]
    return int(names[0]) if names else 0, {f: f for f in plain}


def bundle_parts(spark: SparkSession, path: str) -> dict[str, str]:
    """Full path of every part of the bundle, such as ``csv/Movie``, as last
    published; folders right under ``csv`` where nothing was."""
    root = path.rstrip("/")
    return {name: f"{root}/{place}" for name, place in sorted(_last_commit(spark, root)[1].items())}


@contextmanager
def publication(spark: SparkSession, path: str, mode: str = "error") -> Iterator[Publication]:
    """Publish what is written inside the ``with`` block, all at once at its end.

    ``mode``: ``error`` if there is a bundle already, ``overwrite`` to take its
    place, ``update`` to keep its other parts. If the block fails, what it wrote goes."""
    if mode not in ("error", "overwrite", "update"):
        raise ValueError("mode must be 'error', 'overwrite' or 'update'")
    root = path.rstrip("/")
    number, before = _last_commit(spark, root)
    if before and mode == "error":
        raise FileExistsError(f"{path} holds a bundle; use mode='overwrite' to replace it")
    new = Publication(root, f"{number + 1:06d}-{uuid.uuid4().hex[:8]}")
    try:
        yield new
    except BaseException:
        for top in {name.split("/")[0] for name in new.parts}:
            remove_own(spark, f"{root}/{top}/{new.version}")
        raise
    # Fails if another run has published meanwhile.
    write_text(spark, f"{root}/{COMMITS}/{number + 1:06d}", json.dumps({**(before if mode == "update" else {}), **new.parts}), replace=False)


# ---------------------------------------------------------------- writing

def write_table(df: DataFrame, path: str, header: str) -> int:
    """Write headerless comma-separated parts (quotes doubled, padding kept,
    null as an empty field, ``""`` for an empty string) and then
    ``header.csv``. Returns the number of data lines."""
    obs = Observation(f"rows-{uuid.uuid4().hex[:8]}")
    breaks = [F.col(f"`{f.name}`").rlike("[\r\n]") for f in df.schema if isinstance(f.dataType, T.StringType)]
    (
        df.observe(obs, F.count(F.lit(1)).alias("rows"), F.count_if(F.greatest(F.lit(False), F.lit(False), *breaks)).alias("broken"))
        .write.mode("error").options(**CSV_OPTIONS, maxRecordsPerFile=PART_LINES)
        .csv(path)
    )
    if not obs.get["broken"]:
        write_text(df.sparkSession, f"{path}/{SINGLE_LINES}", "")
    write_text(df.sparkSession, f"{path}/header.csv", header)
    return int(obs.get["rows"])


def data_lines(df: DataFrame, folder: str) -> DataFrame:
    """(folder, line): the rows of a folder as the data lines that are written."""
    return df.select(F.lit(folder).alias("folder"), F.to_csv(F.struct(*[F.col(f"`{c}`") for c in df.columns]),
                                                             CSV_OPTIONS).alias("line"))


def write_folders(spark: SparkSession, specs: list[FolderSpec], root: str,
                  parallel: int = 4) -> dict[str, int]:
    """Write every folder under ``root``; independent folders are submitted
    as concurrent Spark jobs so small tables do not leave executors idle."""
    def one(spec: FolderSpec) -> tuple[str, int]:
        return spec.folder, write_table(spec.df, f"{root}/{spec.folder}", spec.header)

    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        return dict(pool.map(one, specs))


def write_split_folders(df: DataFrame, by: str, headers: dict[str, str], root: str) -> dict[str, int]:
    """Write several folders with one job: ``df`` holds the header columns of
    every folder (same layout) plus ``by``, the folder each row belongs to.
    Rows are written partitioned by ``by``; each partition is then moved to
    ``root/<folder>`` and given its ``header.csv``. A folder without rows is
    created empty. Returns the data lines per folder."""
    spark = df.sparkSession
    obs = Observation(f"split-rows-{uuid.uuid4().hex[:8]}")
    counted = df.observe(obs, *[F.count_if(F.col(by) == f).alias(f) for f in headers])
    tmp = f"{root.rstrip('/')}/_split-{uuid.uuid4().hex[:12]}"
    (
        counted.write.mode("error").partitionBy(by).options(**CSV_OPTIONS, maxRecordsPerFile=PART_LINES)
        .csv(tmp)
    )
    for folder, header in headers.items():
        part = f"{tmp}/{by}={folder}"
        target = f"{root.rstrip('/')}/{folder}"
        if exists(spark, part):
            rename(spark, part, target)
        else:
            fs, p = _path(spark, target)
            fs.mkdirs(p)
        write_text(spark, f"{target}/{SINGLE_LINES}", "")  # numbers and the type alone
        write_text(spark, f"{target}/header.csv", header)
    remove_own(spark, tmp)
    return {f: int(obs.get[f]) for f in headers}


def write_all(spark: SparkSession, specs: list[FolderSpec], root: str, parallel: int = 4,
              shared: tuple[DataFrame, list[str]] | None = None) -> dict[str, int]:
    """Write every folder of ``specs`` under ``root``; the types listed in
    ``shared`` come from its DataFrame in one partitioned write."""
    if not shared:
        return write_folders(spark, specs, root, parallel)
    df, types = shared
    own = [s for s in specs if s.folder not in types]
    headers = {s.folder: s.header for s in specs if s.folder in types}
    for s in specs:
        if s.folder in types and s.header != ":START_ID,:END_ID,:TYPE":
            raise BundleError(f"{s.folder} has properties and cannot share a write")
    rows = df.select(F.col("src").alias("_src"), F.col("dst").alias("_dst"), F.col("rel_type").alias("_type"),
                     F.col("rel_type").alias("_folder"))
    with ThreadPoolExecutor(max_workers=2) as pool:
        split = pool.submit(write_split_folders, rows, "_folder", headers, root)
        counts = write_folders(spark, own, root, parallel)
        counts.update(split.result())
    return counts


def export_nodes(graph: PropertyGraph, root: str, strip_json_marks: bool = False,
                 parallel: int = 4) -> dict[str, int]:
    """Write one folder per label set of ``graph`` directly under ``root``,
    without publishing them; returns the data lines per folder."""
    specs = [s for s in folder_specs(graph, strip_json_marks) if s.kind == "nodes"]
    return write_folders(_spark_of(graph), specs, root, parallel)


def export_rels(graph: PropertyGraph, root: str, strip_json_marks: bool = False,
                parallel: int = 4) -> dict[str, int]:
    """Write one folder per relationship type of ``graph`` directly under
    ``root`` (no staging); returns the data lines per folder."""
    specs = [s for s in folder_specs(graph, strip_json_marks) if s.kind == "relationships"]
    return write_folders(_spark_of(graph), specs, root, parallel)


def export_bundle(graph: PropertyGraph, path: str, mode: str = "error",
                  strip_json_marks: bool = False, parallel: int = 4,
                  shared: tuple[DataFrame, list[str]] | None = None) -> list[ManifestEntry]:
    """Publish all node folders and relationship folders of ``graph`` as the
    bundle of ``path`` and return the loader manifest, one entry per folder.

    Everything is checked before the first write. Duplicates and dangling
    relationships are written as they are; clean the graph first if the
    loader should not see them.

    ``shared`` optionally names relationship types without properties that
    one DataFrame provides together as (src, dst, rel_type) rows; those
    folders are written by a single partitioned job instead of one scan of
    the source per type."""
    spark = _spark_of(graph)
    with publication(spark, path, mode) as new:
        specs = folder_specs(graph, strip_json_marks)
        counts = write_all(spark, specs, new.folder("csv", *[s.folder for s in specs]), parallel, shared)
    return manifest_of(new, specs, counts)


def manifest_of(new: Publication, specs: list[FolderSpec], counts: dict[str, int]) -> list[ManifestEntry]:
    csv = new.folder("csv")
    return [ManifestEntry(s.folder, s.kind, s.header, counts[s.folder], f"{csv}/{s.folder}/header.csv,{csv}/{s.folder}/part-.*")
            for s in specs]


def _spark_of(graph: PropertyGraph) -> SparkSession:
    for labels in graph.label_sets:
        return graph.nodes(labels).sparkSession
    for t in graph.rel_types:
        return graph.relationships(t).sparkSession
    raise BundleError("the graph is empty")


def loader_arguments(manifest: list[ManifestEntry]) -> list[str]:
    """Command-line arguments a bulk loader needs for the manifest."""
    args = ["--array-delimiter", ARRAY_DELIMITER]
    for e in manifest:
        args += [f"--{e.kind}", e.files]
    return args


MANIFEST_SCHEMA = "folder string, kind string, header string, rows bigint"


def manifest_frame(spark: SparkSession, manifest: list[ManifestEntry]) -> DataFrame:
    """The manifest as a small DataFrame (one row per folder)."""
    return spark.createDataFrame([(e.folder, e.kind, e.header, e.rows) for e in manifest], MANIFEST_SCHEMA)
