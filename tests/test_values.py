"""The dump value rules, case by case, failures included."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from reelgraph.functions import values as V

N = "\\N"


def run(spark, fn, cases, in_type="string"):
    df = spark.createDataFrame([(i, c) for i, (c, _) in enumerate(cases)], f"i int, v {in_type}")
    out = {r.i: r.o for r in df.select("i", fn(F.col("v")).alias("o")).collect()}
    return [out[i] for i in range(len(cases))]


def expect_ok(spark, fn, cases, in_type="string"):
    got = run(spark, fn, cases, in_type)
    for (inp, want), g in zip(cases, got):
        if isinstance(want, float) and g is not None:
            assert g == pytest.approx(want), inp
        else:
            assert g == want, inp


def expect_error(spark, fn, value):
    df = spark.createDataFrame([(value,)], "v string")
    with pytest.raises(PySparkException):
        df.select(fn(F.col("v"))).collect()


def test_string_rule(spark):
    expect_ok(spark, V.to_text, [("a", "a"), (" a ", " a "), (N, None), (None, None)])


def test_boolean_rule(spark):
    expect_ok(spark, V.to_bool, [("1", True), ("0", False), ("2", False), ("true", False), (N, None), (None, None)])


def test_float_rule(spark):
    expect_ok(spark, V.to_float, [("8.5", 8.5), ("7", 7.0), (N, None)])
    expect_error(spark, V.to_float, "x")


def test_int_rule(spark):
    expect_ok(spark, V.to_int, [("1999", 1999), ("+7", 7), ("-3", -3), (N, None), (None, None)])
    for bad in [" 12", "1.0", "3000000000"]:
        expect_error(spark, V.to_int, bad)


def test_movie_key_rule(spark):
    expect_ok(spark, V.movie_id, [("tt0000001", 100000001), ("tt1", 100000001), ("12", 100000012),
                                  ("1tt2", 100000012), ("tt100000001", 200000001)])
    for bad in ["tttt1", N, None]:
        expect_error(spark, V.movie_id, bad)


def test_java_hash_rule(spark):
    expect_ok(spark, V.java_string_hash, [("Drama", 66292295), ("Sci-Fi", -1824145609), ("Talk-Show", 220161918),
                                          ("Aa", 2112), ("BB", 2112), ("", 0), ("é", 233), ("😀", 1772899),
                                          (None, None)])


def test_java_hash_matches_reference_algorithm(spark):
    # Brute force: Java's hash over UTF-16 code units, computed in Python.
    def java_hash(s):
        h = 0
        data = s.encode("utf-16-be")
        for i in range(0, len(data), 2):
            h = (31 * h + int.from_bytes(data[i:i + 2], "big")) & 0xFFFFFFFF
        return h - (1 << 32) if h >= (1 << 31) else h

    words = ["Film-Noir", "Reality-TV", "música", "日本映画", "a😀b😀", "x" * 300, " padded ", "Ω≈ç√∫"]
    expect_ok(spark, V.java_string_hash, [(w, java_hash(w)) for w in words])


def test_list_rule(spark):
    expect_ok(spark, V.split_list, [
        ("a,b,,", ["a", "b"]), ("a,,b", ["a", "", "b"]), (",a", ["", "a"]), (",", []), ("a, ", ["a", ""]),
        ("a," + N, ["a"]), ("a, " + N, ["a", N]), (" a\t, b", ["a", "b"]), (N, None), (None, None),
        ('["Self","Host"]', ['["Self"', '"Host"]']),
    ])


def test_flatten_rule(spark):
    cases = [(["a", "b"], "a|b"), (['["Self"]'], "Self"), (['["Self"', '"Host"]'], "Self|Host"),
             (["a", None], "a|null"), (None, ""), ([], ""), ([None], "null")]
    expect_ok(spark, lambda c: V.flatten_list(c, strip_json_marks=True), cases, "array<string>")


def test_json_roles(spark):
    expect_ok(spark, V.json_string_list, [
        ('["Smith, John"]', ["Smith, John"]), ('["Self","Host"]', ["Self", "Host"]),
        ('["say \\"hi\\""]', ['say "hi"']), (N, None), (None, None), ("not json", None)])


def test_utc_date_ignores_session_zone(spark):
    df = spark.createDataFrame([("2026-01-01 23:30:00",)], "s string").select(
        F.to_timestamp("s").alias("ts"))
    assert df.select(V.utc_date("ts")).first()[0].isoformat() == "2026-01-01"


def test_json_roles_need_string_elements(spark):
    # Made-up role texts: non-string elements and broken JSON give no list.
    expect_ok(spark, V.json_string_list, [
        ('[1, 2]', None), ('["a", null]', None), ('{"a": "b"}', None), ('["a"', None), ('[]', []),
        (' ["x" , "y"] ', ["x", "y"]), ('["a\\\\b"]', ["a\\b"])])


def test_json_role_lists_of_any_length(spark):
    import json

    roles = ["x" * 100_000, 'a "b", c'] + ["y"] * 20_000
    texts = [json.dumps(roles), "[]", "[null]", '["a", 1]', "{}", '["a"] x', "", None]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = {r.i: r.v for r in df.select("i", V.json_string_list("t").alias("v")).collect()}
    assert got == {0: roles, 1: [], 2: None, 3: None, 4: None, 5: None, 6: None, 7: None}
