"""Helpers shared by the text operators."""

from __future__ import annotations

import ctypes
import gc
from collections.abc import Callable, Iterator, Sequence
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reelgraph.session import scratch_dir


#: Words about which a worker remembers something at a time, in each of two generations.
REMEMBERED = 150_000
#: Rows that a worker has in Python's hands at a time.
ROWS = 500


class Remembered(dict):
    """Results of a function; those not asked for lately are forgotten."""

    def __init__(self, function: Callable):
        super().__init__()
        self.function, self.older = function, {}

    def __missing__(self, key):
        if len(self) >= REMEMBERED:
            self.older = dict(self)
            self.clear()
        out = self.older.get(key)
        self[key] = out = self.function(key) if out is None else out
        return out


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of a folder, through Spark's reader."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def fold(column: str, parts: int) -> Column:
    """Fold number of a row: CRC-32 of the id's text modulo ``parts``."""
    return F.crc32(F.col(column).cast("string").cast("binary")) % parts


def texts(column: pa.Array) -> list[bytes]:
    """A text column as UTF-8 bytes; null is empty."""
    return [x or b"" for x in column.cast(pa.binary()).to_pylist()]


def add_columns(docs: DataFrame, schema: str, compute: Callable[[pa.RecordBatch], Sequence]) -> DataFrame:
    """``docs`` with the columns that ``compute`` makes from each Arrow batch.

    A column of ``docs`` with the name of a new one (in any case) is replaced."""
    new = StructType.fromDDL(schema)
    taken = {f.name.lower() for f in new}
    old = [f for f in docs.schema if f.name.lower() not in taken]
    fields = to_arrow_schema(new)
    kept = [f.name for f in old]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            made = [values.cast(f.type) if isinstance(values, pa.Array) else pa.array(values, type=f.type)
                    for values, f in zip(compute(batch), fields, strict=True)]
            yield pa.RecordBatch.from_arrays([*(batch.column(n) for n in kept), *made], names=[*kept, *fields.names])

    return docs.mapInArrow(run, StructType([*old, *new]))


@cache
def _trim() -> Callable[[int], int]:
    """The C library's own way to give memory back, where it has one."""
    return getattr(ctypes.CDLL(None), "malloc_trim", lambda _: 0)


def give_back_memory() -> None:
    pa.default_memory_pool().release_unused()
    _trim()(0)


def slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ROWS; an empty batch stays.

    Memory of batches that are done goes back to the system, as workers live on
    between tasks and share the executor's memory with its JVM."""
    for batch in batches:
        for at in range(0, max(1, batch.num_rows), ROWS):
            yield batch.slice(at, ROWS)
        del batch
        give_back_memory()


#: Slices in which a bit set is made.
SLICE_BITS = 6


def bit_set(keys: DataFrame, size: int) -> np.ndarray:
    """Set of the lowest ``size`` bits of the column ``key``, made in Spark; the
    driver gets finished slices, which are as large for any number of keys."""
    inside = size - SLICE_BITS
    low = F.col("key").bitwiseAND(F.lit((1 << size) - 1))

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own: dict[int, np.ndarray] = {}
        for batch in batches:
            numbers, bits = (c.to_numpy() for c in batch.columns)
            for number in np.unique(numbers).tolist():
                own.setdefault(number, np.zeros(1 << inside, bool))[bits[numbers == number] & (1 << inside) - 1] = True
        yield pa.RecordBatch.from_arrays([pa.array(own, pa.int32()), pa.array([np.packbits(x, bitorder="little").tobytes() for x in own.values()], pa.binary())],
                                         names=["slice", "bits"])

    out = np.zeros((1 << SLICE_BITS, 1 << inside - 3), np.uint8)
    made = keys.select(F.shiftright(low, inside).cast("int").alias("slice"), low.alias("bit")).repartition(1 << SLICE_BITS, "slice")
    for row in made.mapInArrow(mark, "slice int, bits binary").toLocalIterator():
        out[row["slice"]] |= np.frombuffer(row["bits"], np.uint8)
    return out.reshape(-1)


def in_set(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Whether each key may be in a set of ``bit_set``; it is never false for one that is."""
    low = keys.view(np.uint64) & np.uint64(8 * len(bits) - 1)
    return bits[(low >> np.uint64(3)).astype(np.int64)] >> (low & np.uint64(7)).astype(np.uint8) & 1 == 1


def unused(docs: DataFrame, name: str) -> str:
    """``name``, made longer until no column of ``docs`` has it."""
    taken = {c.lower() for c in docs.columns}
    while name.lower() in taken:
        name += "_"
    return name


def groups_of(items: Sequence[bytes], size: int) -> Iterator[list[bytes]]:
    """Consecutive runs of ``items``, each closed once it holds ``size`` bytes."""
    run, held = [], 0
    for item in items:
        run.append(item)
        held += len(item)
        if held >= size:
            yield run
            run, held = [], 0
    if run:
        yield run


def forget_shuffles(spark: SparkSession) -> None:
    """Spark removes the shuffle files of finished jobs only once their tables are collected as garbage."""
    gc.collect()  # Python's tables hold those of the JVM
    spark.sparkContext._jvm.System.gc()


def saved(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once as Parquet to the shared checkpoint folder and read back,
    so that a lost executor never repeats the work behind it."""
    path = scratch_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
