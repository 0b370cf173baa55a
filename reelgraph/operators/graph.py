"""Property graphs held as DataFrames.

A node table is a DataFrame with a 64-bit ``id`` column plus property
columns, tagged with a set of labels. A relationship table has ``id``,
``src`` and ``dst`` columns plus properties, tagged with one type; it is
directed and its ends are not checked against any node. A graph is just a
collection of such lazy DataFrames: building one runs no Spark job.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

NODE_RESERVED = ("id",)
REL_RESERVED = ("id", "src", "dst")
_INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)


def _as_column(spec: Column | str) -> Column:
    return F.col(spec) if isinstance(spec, str) else spec


@dataclass(frozen=True)
class NodeTable:
    """Nodes carrying exactly ``labels``; ``df`` has ``id`` and properties."""

    labels: tuple[str, ...]
    df: DataFrame

    @property
    def properties(self) -> list[str]:
        return [c for c in self.df.columns if c != "id"]


@dataclass(frozen=True)
class RelTable:
    """Relationships of one type; ``df`` has ``id``, ``src``, ``dst`` and properties."""

    rel_type: str
    df: DataFrame

    @property
    def properties(self) -> list[str]:
        return [c for c in self.df.columns if c not in REL_RESERVED]


def node_table(
    df: DataFrame,
    id_col: Column | str,
    labels: Iterable[str],
    properties: Mapping[str, Column | str] | None = None,
) -> NodeTable:
    """Map any table to nodes: an integral id column, a label set and named
    property columns (``{name: column}``)."""
    properties = dict(properties or {})
    if not list(labels):
        raise ValueError("a node table needs at least one label")
    for name in properties:
        if name in NODE_RESERVED:
            raise ValueError(f"property name {name!r} is reserved")
    out = df.select(_as_column(id_col).alias("id"),
                    *[_as_column(c).alias(n) for n, c in properties.items()])
    id_type = out.schema["id"].dataType
    if not isinstance(id_type, _INTEGRAL):
        raise TypeError(f"node id must be integral, got {id_type.simpleString()}")
    return NodeTable(tuple(sorted(set(labels))), out.withColumn("id", F.col("id").cast("bigint")))


def rel_table(
    df: DataFrame,
    src: Column | str,
    dst: Column | str,
    rel_type: str,
    properties: Mapping[str, Column | str] | None = None,
    id_col: Column | str | None = None,
) -> RelTable:
    """Map any table to directed relationships of one type. Without an id
    column, each row gets a 64-bit id unique within this table (neither
    dense nor stable between runs)."""
    properties = dict(properties or {})
    for name in properties:
        if name in REL_RESERVED:
            raise ValueError(f"property name {name!r} is reserved")
    rid = F.monotonically_increasing_id() if id_col is None else _as_column(id_col).cast("bigint")
    out = df.select(rid.alias("id"), _as_column(src).cast("bigint").alias("src"),
                    _as_column(dst).cast("bigint").alias("dst"),
                    *[_as_column(c).alias(n) for n, c in properties.items()])
    return RelTable(rel_type, out)


def _union_all(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


@dataclass(frozen=True)
class PropertyGraph:
    """Node tables keyed by label set and relationship tables keyed by type.

    Tables sharing a label set or a type are concatenated lazily, so the
    properties of a key are the union of its tables' properties."""

    node_tables: tuple[NodeTable, ...] = ()
    rel_tables: tuple[RelTable, ...] = ()
    _nodes: dict = field(default_factory=dict, compare=False, repr=False)
    _rels: dict = field(default_factory=dict, compare=False, repr=False)

    def __post_init__(self) -> None:
        groups: dict[tuple[str, ...], list[DataFrame]] = {}
        for t in self.node_tables:
            groups.setdefault(t.labels, []).append(t.df)
        for k, frames in groups.items():
            self._nodes[k] = _union_all(frames)
        rgroups: dict[str, list[DataFrame]] = {}
        for t in self.rel_tables:
            rgroups.setdefault(t.rel_type, []).append(t.df)
        for k, frames in rgroups.items():
            self._rels[k] = _union_all(frames)

    @property
    def label_sets(self) -> list[tuple[str, ...]]:
        return sorted(self._nodes)

    @property
    def rel_types(self) -> list[str]:
        return list(self._rels)

    def nodes(self, labels: Iterable[str]) -> DataFrame:
        """Nodes whose label set equals ``labels`` exactly."""
        key = tuple(sorted(set(labels)))
        if key not in self._nodes:
            raise KeyError(f"no nodes labelled exactly {key}")
        return self._nodes[key]

    def relationships(self, rel_type: str) -> DataFrame:
        """All relationships of one type."""
        return self._rels[rel_type]

    def node_ids(self) -> DataFrame:
        """Distinct ids of all nodes, whatever their labels."""
        return _union_all([df.select("id") for df in self._nodes.values()]).distinct()

    def with_tables(self, nodes: Mapping[tuple[str, ...], DataFrame],
                    rels: Mapping[str, DataFrame]) -> PropertyGraph:
        """A graph with the same keys whose tables are replaced."""
        return PropertyGraph(
            tuple(NodeTable(k, nodes.get(k, self._nodes[k])) for k in self.label_sets),
            tuple(RelTable(k, rels.get(k, self._rels[k])) for k in self.rel_types),
        )

    def schema(self) -> list[tuple[str, str, str | None, T.DataType | None]]:
        """(kind, name, property, Spark type) per element property; an element
        without properties gives one row with property None. No Spark job."""
        rows: list[tuple[str, str, str | None, T.DataType | None]] = []
        for labels in self.label_sets:
            fields = [f for f in self._nodes[labels].schema.fields if f.name != "id"]
            name = "_".join(labels)
            rows += [("nodes", name, f.name, f.dataType) for f in sorted(fields, key=lambda f: f.name)] \
                or [("nodes", name, None, None)]
        for rel_type in self.rel_types:
            fields = [f for f in self._rels[rel_type].schema.fields if f.name not in REL_RESERVED]
            rows += [("relationships", rel_type, f.name, f.dataType)
                     for f in sorted(fields, key=lambda f: f.name)] \
                or [("relationships", rel_type, None, None)]
        return rows
