"""Table operators on small rows made up for the tests."""

from reelgraph.functions import values as V
from reelgraph.operators import transforms as TR


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_ids(spark):
    df = spark.createDataFrame([("tt0000012", "Drama"), ("tt7", "")], "k string, name string")
    assert rows(TR.with_prefixed_id(df, "k", "tt", V.MOVIE_OFFSET, "id").select("id")) == [(100000007,), (100000012,)]
    assert rows(TR.with_hashed_id(df, "name", "id").select("id")) == [(0,), (66292295,)]


def test_lists(spark):
    df = spark.createDataFrame([(1, "a, b,,"), (2, "\\N"), (3, None), (4, ",")], "id int, x string")
    lists = TR.split_list(df, "x")
    assert rows(lists) == [(1, ["a", "b"]), (2, None), (3, None), (4, [])]
    assert rows(TR.explode_list(lists, "x", ["id"], "v")) == [(1, "a"), (1, "b")]
    assert rows(TR.flatten_arrays(lists.filter("id = 1"))) == [(1, "a|b")]
    json = spark.createDataFrame([('["a,b","c"]',), ("no list",)], "x string")
    assert rows(TR.split_list(json, "x", "json", "y").filter("x LIKE '[%'").select("y")) == [(["a,b", "c"],)]


def test_filter_enrich_dimension(spark):
    df = spark.createDataFrame([(1, "a"), (2, "A"), (3, None), (4, "b"), (4, "b")], "id int, c string")
    assert rows(TR.where_in(df, "c", ["a", "b"])) == [(1, "a"), (4, "b"), (4, "b")]
    other = spark.createDataFrame([(1, 10), (1, 11), (9, 12)], "id int, v int")
    assert rows(TR.enrich(df.filter("id < 3"), other, "id")) == [(1, "a", 10), (1, "a", 11), (2, "A", None)]
    genres = spark.createDataFrame([(["Drama", "Short"],), (["Drama"],), (None,)], "g array<string>")
    assert rows(TR.dimension(genres, "g")) == [(66292295, "Drama"), (79860828, "Short")]


def test_keys_stay_text_where_other_values_are_missing(spark):
    df = spark.createDataFrame([("\\N", "\\N"), (" tt1", "x")], "k string, t string")
    assert rows(TR.project(df, {"k": ("k", "key"), "t": ("t", "string")})) == [(" tt1", "x"), ("\\N", None)]
