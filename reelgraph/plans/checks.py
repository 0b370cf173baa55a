"""Checks of the raw dumps and of the assembled film graph.

These jobs answer "will the build succeed, and what will the loader drop?"
before anything is written: malformed cells, duplicate node ids, dangling
relationships, ids shared between labels and key texts that collapse to
one id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelgraph.functions import values as V
from reelgraph.operators import integrity
from reelgraph.operators.graph import PropertyGraph
from reelgraph.plans import film
from reelgraph.sinks.bundle import import_type
from reelgraph.sources.dumps import NAMES, PRINCIPALS, RATINGS, TITLES, FilmDumps, load_dumps, read_table

# Property shown for a node in integrity reports, by label set.
DISPLAY = {("Movie",): "title", ("Genre",): "name", ("Person",): "name"}

# Required columns, key column and prefix, and typed columns of each dump.
DUMP_RULES = {
    TITLES: (["tconst", "primaryTitle", "isAdult", "startYear", "endYear", "runtimeMinutes", "genres"],
             ("tconst", V.MOVIE_PREFIX), {"startYear": "int", "endYear": "int", "runtimeMinutes": "int"}),
    RATINGS: (["tconst", "averageRating", "numVotes"], ("tconst", V.MOVIE_PREFIX),
              {"averageRating": "float", "numVotes": "int"}),
    NAMES: (["nconst", "primaryName", "birthYear", "deathYear"], ("nconst", V.PERSON_PREFIX),
            {"birthYear": "int", "deathYear": "int"}),
    PRINCIPALS: (["tconst", "nconst", "category", "characters"], ("tconst", V.MOVIE_PREFIX), {}),
}


def _validate_table(name: str, df: DataFrame) -> DataFrame:
    required, (key, prefix), typed = DUMP_RULES[name]
    missing_cols = [c for c in required if c not in df.columns]
    # The checks of a missing column are listed too, as if it were all null.
    df = df.withColumns({c: F.lit(None).cast("string") for c in missing_cols})
    checks = {"key": ~V.key_ok(key, prefix)}
    if name == PRINCIPALS:
        checks["key"] = checks["key"] | ~V.key_ok("nconst", V.PERSON_PREFIX)
    for col, kind in typed.items():
        ok = V.is_int_text(col) if kind == "int" else V.is_float_text(col)
        checks[f"typed:{col}"] = ~(V.is_missing(col) | ok)
    aggs = [F.count(F.lit(1)).alias("rows")] + [
        F.count_if(F.coalesce(bad, F.lit(True))).alias(f"c{i}") for i, bad in enumerate(checks.values())]
    row = df.agg(*aggs)
    stack = [F.struct(F.lit("columns").alias("check"), F.lit(len(missing_cols)).cast("bigint").alias("failing"))]
    stack += [F.struct(F.lit(c).alias("check"), F.col(f"c{i}").alias("failing")) for i, c in enumerate(checks)]
    return row.select(F.lit(name).alias("table_name"), "rows", F.explode(F.array(*stack)).alias("s")) \
        .select("table_name", F.col("s.check").alias("check"), "rows", F.col("s.failing").alias("failing"))


def validate_dumps(dumps: FilmDumps) -> DataFrame:
    """(table_name, check, rows, failing) for every dump: required columns,
    key shape, and convertibility of each typed column. One scan per dump."""
    parts = [_validate_table(TITLES, dumps.titles), _validate_table(RATINGS, dumps.ratings),
             _validate_table(NAMES, dumps.names), _validate_table(PRINCIPALS, dumps.principals)]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


class InvalidDumps(ValueError):
    """The dumps hold values the build cannot convert."""


def require_valid(dumps: FilmDumps) -> None:
    """Stop the build before anything is written when any check fails."""
    bad = validate_dumps(dumps).filter(F.col("failing") > 0).collect()
    if bad:
        raise InvalidDumps("; ".join(f"{r.table_name} {r.check}: {r.failing} of {r.rows}" for r in bad))


def input_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Check the four dumps before a build; counts per check."""
    return validate_dumps(load_dumps(spark, folder))


def dangling_rels(spark: SparkSession, folder: str) -> DataFrame:
    """Relationships whose start or end is not a node id of any label. All
    relationship types come from one scan per dump. They are looked up in a
    bitmap of the node ids where that is small enough, else joined with the ids."""
    d = load_dumps(spark, folder)
    ids = integrity.node_id_set(film.node_ids(d))
    return integrity.rejects_of(integrity.flag_ends(film.all_relationships(d), ids, integrity.id_ranges(ids)))


def duplicate_nodes(spark: SparkSession, folder: str) -> DataFrame:
    """Node rows that lose when one node per id is kept across labels."""
    _, losers = integrity.dedupe_nodes(film.film_graph(load_dumps(spark, folder), with_ids=False), DISPLAY)
    return losers


def ignored_credit_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Credit rows whose category maps to no relationship type, by category."""
    p = read_table(spark, folder, PRINCIPALS)
    unmapped = p.filter(~F.coalesce(F.col("category").isin(list(film.CREDIT_TYPES)), F.lit(False)))
    return unmapped.groupBy("category").agg(F.count(F.lit(1)).alias("rows"),
                                            F.countDistinct("tconst").alias("titles"))


def keyed_nodes(dumps: FilmDumps) -> DataFrame:
    """(id, label, key) of every node with the source text it came from."""
    movies = dumps.titles.select(V.movie_id("tconst").alias("id"), F.lit("Movie").alias("label"),
                                 F.col("tconst").alias("key"))
    genres = dumps.titles.select(F.explode(V.split_list("genres")).alias("key")).distinct() \
        .select(V.java_string_hash("key").alias("id"), F.lit("Genre").alias("label"), "key")
    people = dumps.names.select(V.person_id("nconst").alias("id"), F.lit("Person").alias("label"),
                                F.col("nconst").alias("key"))
    return movies.unionByName(genres).unionByName(people)


def id_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Node ids claimed by nodes of different labels."""
    return integrity.id_collisions(keyed_nodes(load_dumps(spark, folder)))


def unpadded_key_clashes(spark: SparkSession, folder: str) -> DataFrame:
    """Different key texts that collapse to one node id."""
    d = load_dumps(spark, folder)
    texts = [
        d.titles.select(F.lit("title").alias("kind"), F.col("tconst").alias("key"), F.lit(TITLES).alias("tbl")),
        d.ratings.select(F.lit("title").alias("kind"), F.col("tconst").alias("key"), F.lit(RATINGS).alias("tbl")),
        d.principals.select(F.lit("title").alias("kind"), F.col("tconst").alias("key"),
                            F.lit(PRINCIPALS).alias("tbl")),
        d.names.select(F.lit("person").alias("kind"), F.col("nconst").alias("key"), F.lit(NAMES).alias("tbl")),
        d.principals.select(F.lit("person").alias("kind"), F.col("nconst").alias("key"),
                            F.lit(PRINCIPALS).alias("tbl")),
    ]
    allkeys = texts[0]
    for t in texts[1:]:
        allkeys = allkeys.unionByName(t)
    distinct = allkeys.distinct().withColumn(
        "id", F.when(F.col("kind") == "title", V.movie_id("key")).otherwise(V.person_id("key")))
    multi = distinct.groupBy("kind", "id").agg(F.countDistinct("key").alias("_n")).filter(F.col("_n") >= 2)
    return distinct.join(multi.select("kind", "id"), ["kind", "id"], "left_semi").groupBy("kind", "id").agg(
        F.array_sort(F.collect_set("key")).alias("keys"), F.array_sort(F.collect_set("tbl")).alias("tables"))


def schema_rows(graph: PropertyGraph) -> list[tuple[str, str, str | None, str | None]]:
    return [(kind, name, prop, import_type(dt) if dt is not None else None)
            for kind, name, prop, dt in graph.schema()]


def graph_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Label combinations and relationship types with each property and its
    import type. Derived from the DataFrame schemas; no Spark job."""
    g = film.film_graph(load_dumps(spark, folder))
    return spark.createDataFrame(schema_rows(g), "kind string, name string, property string, type string")


def relationship_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per relationship type, what a bulk load will see: rows, distinct
    start and end ids, parallel rows (copies of an earlier (start, end)
    pair) and rows whose start or end is no node id. One scan per dump; pairs
    are counted first, and their ends looked up afterwards."""
    d = load_dumps(spark, folder)
    pairs = film.all_relationships(d).groupBy("rel_type", "src", "dst").agg(F.count(F.lit(1)).alias("n"))
    ids = integrity.node_id_set(film.node_ids(d))
    flagged = integrity.flag_ends(pairs, ids, integrity.id_ranges(ids))
    starts = pairs.groupBy("rel_type", "src").agg(F.lit(1).alias("_s")).groupBy("rel_type") \
        .agg(F.count(F.lit(1)).alias("distinct_starts"))
    ends = pairs.groupBy("rel_type", "dst").agg(F.lit(1).alias("_e")).groupBy("rel_type") \
        .agg(F.count(F.lit(1)).alias("distinct_ends"))
    totals = flagged.groupBy("rel_type").agg(
        F.sum("n").alias("rows"), F.sum(F.col("n") - 1).alias("parallel"),
        F.sum(F.when(F.col("_src_ok").isNull() | F.col("_dst_ok").isNull(), F.col("n")).otherwise(0)).alias("dangling"))
    return totals.join(starts, "rel_type").join(ends, "rel_type").select(
        "rel_type", "rows", "distinct_starts", "distinct_ends", "parallel", "dangling")


def node_property_fill(spark: SparkSession, folder: str) -> DataFrame:
    """Per label and property, how many node rows there are and how many
    carry a value, so a load can be checked for unexpectedly empty columns."""
    g = film.film_graph(load_dumps(spark, folder))
    frames = []
    for labels in g.label_sets:
        df = g.nodes(labels)
        props = [c for c in df.columns if c != "id"]
        row = df.agg(F.count(F.lit(1)).alias("rows"), *[F.count(F.col(f"`{c}`")).alias(c) for c in props])
        frames.append(row.select(
            F.lit("_".join(labels)).alias("label"), "rows",
            F.explode(F.array(*[F.struct(F.lit(c).alias("property"), F.col(f"`{c}`").alias("filled"))
                                for c in props])).alias("p"))
            .select("label", F.col("p.property").alias("property"), "rows", F.col("p.filled").alias("filled")))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
