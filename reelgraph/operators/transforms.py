"""Table-level cleaning operators: typing, id derivation, list columns.

Each operator takes a DataFrame and returns a DataFrame built from one
``select``/``filter``/``explode``; nothing here shuffles except
``dimension`` (a distinct) and ``enrich`` (a join).
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelgraph.functions import values as V

# Converters of the dump value rules, by declared type.
CONVERTERS = {
    "key": lambda column: column,
    "string": V.to_text,
    "boolean": V.to_bool,
    "float": V.to_float,
    "int": V.to_int,
    "list": V.split_list,
}


def project(df: DataFrame, fields: Mapping[str, tuple[str, str]]) -> DataFrame:
    """Select, rename and type a raw table in one ``select``.

    ``fields`` maps an output name to ``(source column, type)`` with type one
    of ``key`` (text as it is), ``string``, ``boolean``, ``float``, ``int`` or
    ``list``. A malformed number fails the job."""
    return df.select(*[CONVERTERS[kind](F.col(src)).alias(out) for out, (src, kind) in fields.items()])


def with_prefixed_id(df: DataFrame, column: str, prefix: str, offset: int, out: str) -> DataFrame:
    """Add ``out``: the key's first ``prefix`` removed, read as an integer,
    plus ``offset``. A null or non-numeric key fails the job."""
    return df.withColumn(out, V.prefixed_id(F.col(column), prefix, offset))


def with_hashed_id(df: DataFrame, column: str, out: str) -> DataFrame:
    """Add ``out``: the Java string hash of ``column`` as a 64-bit id."""
    return df.withColumn(out, V.java_string_hash(F.col(column)))


def split_list(df: DataFrame, column: str, fmt: str = "comma", out: str | None = None) -> DataFrame:
    """Turn a list column into an array column: ``comma`` splits on commas by
    the dump rule; ``json`` parses a JSON array of strings."""
    fn = {"comma": V.split_list, "json": V.json_string_list}[fmt]
    return df.withColumn(out or column, fn(F.col(column)))


def explode_list(df: DataFrame, column: str, keep: Sequence[str] = (), out: str | None = None) -> DataFrame:
    """One row per list element, with the ``keep`` columns; a null or empty
    list emits nothing."""
    return df.select(*keep, F.explode(F.col(column)).alias(out or column))


def where_in(df: DataFrame, column: str, values: Iterable[str]) -> DataFrame:
    """Rows whose ``column`` equals one of ``values`` exactly; null and
    unlisted values are dropped. Pushed down to the file scan."""
    return df.filter(F.col(column).isin(list(values)))


def with_row_id(df: DataFrame, out: str = "id") -> DataFrame:
    """Add a 64-bit id unique within this table, neither dense nor stable."""
    return df.withColumn(out, F.monotonically_increasing_id())


def flatten_arrays(df: DataFrame, strip_json_marks: bool = False) -> DataFrame:
    """Replace every array column by its pipe-joined text (see
    ``values.flatten_list``)."""
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, T.ArrayType):
            cols.append(V.flatten_list(F.col(f"`{f.name}`"), strip_json_marks).alias(f.name))
        else:
            cols.append(F.col(f"`{f.name}`"))
    return df.select(*cols)


def enrich(df: DataFrame, other: DataFrame, on: str | Sequence[str]) -> DataFrame:
    """Left outer equi-join: unmatched rows get nulls, unmatched ``other``
    rows vanish and repeated keys on either side multiply rows."""
    return df.join(other, on=on, how="left")


def dimension(df: DataFrame, column: str, out_id: str = "id", out_name: str = "name") -> DataFrame:
    """An ``(id, name)`` table of the distinct elements of a list column.

    Distinct runs on the names (partial aggregation before the shuffle) and
    the hash is taken once per distinct name."""
    names = df.select(F.explode(F.col(column)).alias(out_name)).distinct()
    return names.select(V.java_string_hash(F.col(out_name)).alias(out_id), out_name)


def failures(checks: Mapping[str, Column]) -> Column:
    """Array of the names whose check column is false (a null check fails)."""
    return F.filter(
        F.array(*[F.when(~F.coalesce(ok, F.lit(False)), F.lit(name)) for name, ok in checks.items()]),
        lambda x: x.isNotNull(),
    )


def malformed_cells(df: DataFrame, table: str, key: Column, checks: Mapping[str, Column]) -> DataFrame:
    """One row per (input row, failing column): ``table_name``, ``row_key``,
    ``column_name`` and the offending ``value``. ``checks`` maps a column
    name to a column that is true when that cell converts."""
    bad = df.select(key.cast("string").alias("row_key"),
                    F.map_from_arrays(F.array(*[F.lit(c) for c in checks]),
                                      F.array(*[F.col(f"`{c}`").cast("string") for c in checks])).alias("_v"),
                    failures(checks).alias("_bad"))
    return bad.filter(F.size("_bad") > 0).select(
        F.lit(table).alias("table_name"), "row_key",
        F.explode("_bad").alias("column_name"), "_v",
    ).select("table_name", "row_key", "column_name", F.col("_v")[F.col("column_name")].alias("value"))
