"""Dump loading, and text that goes through a tab-separated file."""

import os

from reelgraph.sources.dumps import COLUMNS, TITLES, read_table
from reelgraph.sources.tsv import read_tsv, write_tsv


def test_dump_has_its_columns(spark, data_dir):
    assert read_table(spark, os.path.join(data_dir, "sf0.001"), TITLES).columns == COLUMNS[TITLES]


def test_empty_text_comes_back_as_null(spark, tmp_path):
    path = str(tmp_path / "dump")
    write_tsv(spark.createDataFrame([("a", ""), ("b", None), ("c", '"x')], "k string, v string"), path)
    assert sorted(map(tuple, read_tsv(spark, path, ["k", "v"]).collect())) == [("a", None), ("b", None), ("c", '"x')]
