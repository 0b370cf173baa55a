"""Bundle exporter cases the film graph never reaches."""

import os

import pytest
from pyspark.sql import functions as F

from reelgraph.operators.graph import NodeTable, PropertyGraph, RelTable, node_table, rel_table
from reelgraph.sinks import bundle as B
from reelgraph.sinks.bundle import BundleError, export_bundle
from reelgraph.sources.bundle import read_bundle, read_bundle_rows
from reelgraph.sources.tsv import read_tsv

from film_fixture import folder_lines


def nodes(spark, rows, schema, labels):
    df = spark.createDataFrame(rows, schema)
    return node_table(df, "id", labels, {f.name: f.name for f in df.schema.fields if f.name != "id"})


def test_label_sets_get_their_own_folders(spark, tmp_path):
    a = nodes(spark, [(1, "x")], "id bigint, name string", ["A"])
    ab = nodes(spark, [(2, "y")], "id bigint, name string", ["B", "A"])
    manifest = export_bundle(PropertyGraph((a, ab), ()), str(tmp_path))
    assert {e.folder for e in manifest} == {"A", "A_B"}
    header, lines = folder_lines(str(tmp_path), "A_B")
    assert header == ":ID,name:string,:LABEL" and lines == ["2,y,A|B"]
    assert folder_lines(str(tmp_path), "A")[1] == ["1,x,A"]
    g = PropertyGraph((a, ab), ())
    assert g.nodes(["A"]).count() == 1 and g.nodes(["A", "B"]).count() == 1


def test_tables_sharing_a_label_are_merged(spark, tmp_path):
    t1 = nodes(spark, [(1, "x")], "id bigint, name string", ["A"])
    t2 = nodes(spark, [(2, 7)], "id bigint, size int", ["A"])
    export_bundle(PropertyGraph((t1, t2), ()), str(tmp_path))
    header, lines = folder_lines(str(tmp_path), "A")
    assert header == ":ID,name:string,size:int,:LABEL"
    assert sorted(lines) == ["1,x,,A", "2,,7,A"]


def test_typed_headers_and_lists(spark, tmp_path):
    df = spark.createDataFrame([(1, [1, 2], 5000000000, 0.25)], "id bigint, scores array<int>, big bigint, d double")
    export_bundle(PropertyGraph((node_table(df, "id", ["N"], {"scores": "scores", "big": "big", "d": "d"}),), ()),
                  str(tmp_path))
    header, lines = folder_lines(str(tmp_path), "N")
    assert header == ":ID,big:long,d:double,scores:int[],:LABEL"
    assert lines == ["1,5000000000,0.25,1|2,N"]
    back = read_bundle(spark, str(tmp_path)).nodes(["N"]).first()
    assert back.scores == [1, 2] and back.big == 5000000000


@pytest.mark.parametrize("kind", ["map<string,int>", "struct<a:int>", "timestamp"])
def test_unsupported_types_fail_before_writing(spark, tmp_path, kind):
    df = spark.sql(f"SELECT 1L AS id, CAST(NULL AS {kind}) AS p")
    with pytest.raises(BundleError):
        export_bundle(PropertyGraph((node_table(df, "id", ["N"], {"p": "p"}),), ()), str(tmp_path / "out"))
    assert not os.path.exists(tmp_path / "out")


def test_text_round_trips_exactly(spark, tmp_path):
    # Made-up values covering padding, quotes, commas, line breaks, "" and null.
    values = ["  padded  ", 'say "hi"', "a,b", "two\nlines", "", None, '"', "élan 日本"]
    df = spark.createDataFrame(list(enumerate(values)), "id bigint, s string")
    export_bundle(PropertyGraph((node_table(df, "id", ["T"], {"s": "s"}),), ()), str(tmp_path))
    got = {r.node_id: r.props["s"] for r in read_bundle_rows(spark, str(tmp_path)).collect()}
    assert got == dict(enumerate(values))


def test_label_and_type_with_one_name_are_rejected(spark, tmp_path):
    n = nodes(spark, [(1, "x")], "id bigint, name string", ["X"])
    r = rel_table(spark.createDataFrame([(1, 1)], "s bigint, d bigint"), "s", "d", "X")
    with pytest.raises(BundleError):
        export_bundle(PropertyGraph((n,), (r,)), str(tmp_path / "out"))
    assert not os.path.exists(tmp_path / "out")


@pytest.mark.parametrize("label", ["A,B", "A:B", "A/B", "A|B"])
def test_bad_label_names_are_rejected(spark, tmp_path, label):
    n = NodeTable((label,), spark.createDataFrame([(1,)], "id bigint"))
    with pytest.raises(BundleError):
        export_bundle(PropertyGraph((n,), ()), str(tmp_path / "out"))


def test_failed_overwrite_keeps_old_bundle(spark, tmp_path):
    good = nodes(spark, [(1, "x")], "id bigint, name string", ["A"])
    export_bundle(PropertyGraph((good,), ()), str(tmp_path))
    bad_df = spark.createDataFrame([("1",), ("oops",)], "v string").select(
        F.when(F.col("v") == "oops", F.raise_error(F.lit("boom"))).otherwise(F.col("v").cast("bigint")).alias("id"),
        F.lit("z").alias("name"))
    with pytest.raises(Exception):
        export_bundle(PropertyGraph((node_table(bad_df, "id", ["A"], {"name": "name"}),), ()), str(tmp_path),
                      mode="overwrite")
    assert folder_lines(str(tmp_path), "A")[1] == ["1,x,A"]
    assert not [n for n in os.listdir(tmp_path) if n.startswith("_staging")]


def test_relationship_folder_drops_ids(spark, tmp_path):
    r = rel_table(spark.createDataFrame([(1, 2, 0.5)], "s bigint, d bigint, w double"), "s", "d", "R", {"w": "w"})
    export_bundle(PropertyGraph((), (r,)), str(tmp_path))
    assert folder_lines(str(tmp_path), "R") == (":START_ID,:END_ID,w:double,:TYPE", ["1,2,0.5,R"])
    assert isinstance(r, RelTable)


def test_tsv_unclosed_quote_keeps_columns(spark, tmp_path):
    # A made-up dump line whose title opens a quote that never closes.
    path = tmp_path / "t.tsv"
    path.write_text('tconst\tprimaryTitle\tgenres\ntt1\t"Open quote\tDrama\ntt2\t"Closed"\tShort\n')
    rows = read_tsv(spark, str(path), ["genres", "tconst", "primaryTitle"]).collect()
    assert [tuple(r) for r in rows] == [("Drama", "tt1", '"Open quote'), ("Short", "tt2", '"Closed"')]


def test_export_nodes_and_rels_separately(spark, tmp_path):
    from reelgraph.sinks.bundle import export_nodes, export_rels
    n = nodes(spark, [(1, "x"), (2, "y")], "id bigint, name string", ["A"])
    r = rel_table(spark.createDataFrame([(1, 2)], "s bigint, d bigint"), "s", "d", "R")
    g = PropertyGraph((n,), (r,))
    assert export_nodes(g, str(tmp_path / "csv")) == {"A": 2}
    assert export_rels(g, str(tmp_path / "csv")) == {"R": 1}
    assert folder_lines(str(tmp_path), "R") == (":START_ID,:END_ID,:TYPE", ["1,2,R"])


def test_tsv_inference_is_opt_in(spark, tmp_path):
    path = tmp_path / "n.tsv"
    path.write_text("k\tv\na\t007\n")
    assert read_tsv(spark, str(path), ["v"]).first().v == "007"
    assert read_tsv(spark, str(path), ["v"], infer=True).first().v == 7


class Killed(BaseException):
    """Stands for the end of the process."""


@pytest.mark.parametrize("mode", ["overwrite", "update"])
def test_a_run_stopped_at_any_step_leaves_one_whole_bundle(spark, tmp_path, monkeypatch, mode):
    def publish(value):
        with B.publication(spark, str(tmp_path), mode) as new:
            csv, rejected = new.folder("csv", "A", "B"), new.folder("rejected", "nodes")
            for place in (f"{csv}/A", f"{csv}/B", f"{rejected}/nodes"):
                B.write_table(spark.createDataFrame([(value, value)], "id bigint, name string"), place, ":ID,name:string")

    def held():
        parts = B.bundle_parts(spark, str(tmp_path))
        assert sorted(parts) == ["csv/A", "csv/B", "rejected/nodes"]
        return {line for p in parts.values() for f in os.listdir(p) if f.startswith("part-") for line in open(f"{p}/{f}").read().split()}

    publish(0)
    real, steps = B.write_text, 7  # two small files for each part, then the commit
    monkeypatch.setattr(B, "remove_own", lambda *_: None)  # a dead process tidies nothing up
    for last in range(steps):
        calls = iter(range(steps))

        def stopped(session, path, text, replace=True):
            if next(calls) == last:
                real(session, path, text[: len(text) // 2], replace)
                raise Killed
            real(session, path, text, replace)

        monkeypatch.setattr(B, "write_text", stopped)
        with pytest.raises(Killed):
            publish(last + 1)
        assert held() == {"0,0"}
    monkeypatch.setattr(B, "write_text", real)
    publish(9)
    assert held() == {"9,9"}


def test_one_part_is_read_by_several_tasks_unless_texts_have_line_breaks(spark, tmp_path):
    rows = [(i, f'text "{i}", and more') for i in range(20_000)]
    for name, more in (("plain", []), ("broken", [(-1, "two\r\nlines"), (-2, "two\nlines")])):
        made = nodes(spark, rows + more, "id bigint, name string", ["A"])
        export_bundle(PropertyGraph((NodeTable(("A",), made.df.coalesce(1)),), ()), str(tmp_path / name))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", "100k")
        spark.conf.set("spark.sql.files.openCostInBytes", "1k")
        tables = [read_bundle(spark, str(tmp_path / name)).nodes(["A"]) for name in ("plain", "broken")]
        assert [t.select(F.spark_partition_id()).distinct().count() > 1 for t in tables] == [True, False]
        assert sorted(map(tuple, tables[0].collect())) == rows
        assert sorted(map(tuple, tables[1].collect())) == sorted(rows + [(-1, "two\r\nlines"), (-2, "two\nlines")])
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
        spark.conf.unset("spark.sql.files.openCostInBytes")
