"""Tab-separated dumps with a header row.

The dumps are plain text: a field may open with a lone double quote or be
fully quoted, and both must survive unchanged, so quoting is switched off.
Every column is read as text and bound by header name; typing happens later
by the value rules, never by schema inference (which would turn ``007`` into
``7`` and cost an extra pass over the file).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_tsv(
    spark: SparkSession,
    path: str,
    columns: Sequence[str] | None = None,
    quote: str = "",
    infer: bool = False,
) -> DataFrame:
    """Read a tab-separated file (or folder of files) with a header line.

    Columns are chosen by name, so extra columns in the file are ignored and
    their order does not matter; a missing column fails at analysis time. An
    empty field comes back as null. ``quote='"'`` restores CSV quoting for
    files that really use it; ``infer=True`` infers column types (an extra
    pass over the file, and ``007`` becomes ``7``).
    """
    df = (
        spark.read.option("sep", "\t")
        .option("header", True)
        .option("inferSchema", infer)
        .option("quote", quote)
        .option("escape", "\\" if quote else "\u0000")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("mode", "FAILFAST")
        .csv(path)
    )
    if columns is None:
        return df
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"{path}: missing columns {missing}")
    return df.select(*[F.col(f"`{c}`") for c in columns])


def write_tsv(df: DataFrame, path: str, mode: str = "error") -> None:
    """Write a table as an unquoted tab-separated dump with a header line.

    Nulls and empty texts become empty fields. The text must hold no tab or line break."""
    (
        df.write.mode(mode)
        .option("sep", "\t")
        .option("header", True)
        .option("quote", "\u0000")
        .option("escape", "\u0000")
        .option("emptyValue", "")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
