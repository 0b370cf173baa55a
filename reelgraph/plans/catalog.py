"""Graph-construction jobs over a folder of film dumps.

Each function takes a session and the folder holding the dumps and returns
the DataFrame of one node or relationship table, or of one table-level
operator, with plain columns (relationship ids left out where they carry no
meaning).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelgraph.functions import values as V
from reelgraph.operators.graph import NodeTable, PropertyGraph
from reelgraph.operators.transforms import malformed_cells, project, with_row_id
from reelgraph.plans import film
from reelgraph.sources.dumps import FEED, NAMES, PRINCIPALS, RATINGS, TITLES, load_dumps, read_table

# Typed form of title_basics, by the dump value rules.
TITLE_FIELDS = {
    "tconst": ("tconst", "key"),
    "titleType": ("titleType", "string"),
    "primaryTitle": ("primaryTitle", "string"),
    "originalTitle": ("originalTitle", "string"),
    "isAdult": ("isAdult", "boolean"),
    "startYear": ("startYear", "int"),
    "endYear": ("endYear", "int"),
    "runtimeMinutes": ("runtimeMinutes", "int"),
    "genres": ("genres", "list"),
}


def typed_titles(spark: SparkSession, folder: str) -> DataFrame:
    """title_basics with its columns typed; tconst stays text."""
    return project(read_table(spark, folder, TITLES), TITLE_FIELDS)


def namespaced_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct title and person key text with its node id."""
    titles = read_table(spark, folder, TITLES).select(F.lit("title").alias("kind"), F.col("tconst").alias("key"))
    names = read_table(spark, folder, NAMES).select(F.lit("person").alias("kind"), F.col("nconst").alias("key"))
    keys = titles.unionByName(names).distinct()
    return keys.select("kind", "key", F.when(F.col("kind") == "title", V.movie_id("key"))
                       .otherwise(V.person_id("key")).alias("id"))


def profession_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct profession name keyed by its Java string hash."""
    names = read_table(spark, folder, NAMES)
    profs = names.select(F.explode(V.split_list("primaryProfession")).alias("name")).distinct()
    return profs.select("name", V.java_string_hash("name").alias("id"))


def known_for_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """(person id, movie id) per element of each person's known-for list."""
    names = read_table(spark, folder, NAMES)
    return names.select(V.person_id("nconst").alias("person_id"),
                        F.explode(V.split_list("knownForTitles")).alias("t")) \
        .select("person_id", V.movie_id("t").alias("movie_id"))


def surrogate_rel_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Row and distinct-id counts of every relationship table, ids generated."""
    d = load_dumps(spark, folder)
    # One id generator over all relationship rows: unique overall, hence
    # unique within each type.
    rels = with_row_id(film.all_relationships(d), "id")
    return rels.groupBy("rel_type").agg(F.count(F.lit(1)).alias("rows"),
                                        F.countDistinct("id").alias("distinct_ids"))


def movie_nodes(spark: SparkSession, folder: str) -> DataFrame:
    """The Movie node table: titles left-joined to ratings, typed."""
    d = load_dumps(spark, folder)
    return film.movie_nodes(d.titles, d.ratings).df.select(
        "id", "released", "endDate", "isAdult", "title", "duration", "averageRating", "numVotes")


def genre_nodes(spark: SparkSession, folder: str) -> DataFrame:
    """The Genre node table: one row per distinct genre name."""
    return film.genre_nodes(read_table(spark, folder, TITLES)).df.select("id", "name")


def person_nodes(spark: SparkSession, folder: str) -> DataFrame:
    """The Person node table: one row per name row."""
    return film.person_nodes(read_table(spark, folder, NAMES)).df.select("id", "birth", "death", "name")


def in_genre_rels(spark: SparkSession, folder: str) -> DataFrame:
    """IN_GENRE relationships (movie id, genre id), without relationship ids."""
    return film.in_genre_rels(read_table(spark, folder, TITLES), with_id=False).df.select("src", "dst")


def acted_in_rels(spark: SparkSession, folder: str) -> DataFrame:
    """ACTED_IN relationships with roles split on commas."""
    return film.credit_rels(read_table(spark, folder, PRINCIPALS), film.ACTED_IN, with_id=False) \
        .df.select("src", "dst", "roles")


def acted_in_roles_json(spark: SparkSession, folder: str) -> DataFrame:
    """ACTED_IN relationships with roles parsed as a JSON array."""
    return film.credit_rels(read_table(spark, folder, PRINCIPALS), film.ACTED_IN, roles="json",
                            with_id=False).df.select("src", "dst", "roles")


def acted_in_roles_flat(spark: SparkSession, folder: str) -> DataFrame:
    """ACTED_IN relationships with roles rendered as the bundle's text field."""
    rels = acted_in_rels(spark, folder)
    return rels.select("src", "dst", V.flatten_list("roles", strip_json_marks=True).alias("roles"))


def crew_credit_rels(spark: SparkSession, folder: str) -> DataFrame:
    """The six crew relationship types in one table, from one credit scan."""
    credits = film.all_credits(read_table(spark, folder, PRINCIPALS))
    return credits.filter(F.col("rel_type") != film.ACTED_IN).select("rel_type", "src", "dst")


def _int_ok(c: str):
    return V.is_missing(c) | V.is_int_text(c)


def _float_ok(c: str):
    return V.is_missing(c) | V.is_float_text(c)


def _feed_ok(c: str, rule) -> object:
    v = F.col(c)
    return v.isNull() | (v == V.MISSING) | ((v != "") & rule(c))


def malformed_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Every cell whose typed conversion would fail, with its table, row key,
    column and text, so a build can be fixed instead of crashing."""
    t = read_table(spark, folder, TITLES)
    r = read_table(spark, folder, RATINGS)
    n = read_table(spark, folder, NAMES)
    p = read_table(spark, folder, PRINCIPALS)
    u = read_table(spark, folder, FEED)
    tt, nm = V.MOVIE_PREFIX, V.PERSON_PREFIX
    parts = [
        malformed_cells(t, TITLES, F.col("tconst"), {
            "tconst": V.key_ok("tconst", tt), "startYear": _int_ok("startYear"),
            "endYear": _int_ok("endYear"), "runtimeMinutes": _int_ok("runtimeMinutes")}),
        malformed_cells(r, RATINGS, F.col("tconst"), {
            "tconst": V.key_ok("tconst", tt), "averageRating": _float_ok("averageRating"),
            "numVotes": _int_ok("numVotes")}),
        malformed_cells(n, NAMES, F.col("nconst"), {
            "nconst": V.key_ok("nconst", nm), "birthYear": _int_ok("birthYear"),
            "deathYear": _int_ok("deathYear")}),
        malformed_cells(p, PRINCIPALS, F.col("tconst"), {
            "tconst": V.key_ok("tconst", tt), "nconst": V.key_ok("nconst", nm)}),
        malformed_cells(u, FEED, F.col("update_id"), {
            "tconst": V.key_ok("tconst", tt),
            "averageRating": _feed_ok("averageRating", V.is_float_text),
            "numVotes": _feed_ok("numVotes", V.is_int_text)}),
    ]
    out = parts[0]
    for x in parts[1:]:
        out = out.unionByName(x)
    return out


# Profession -> extra label of a profession-labelled Person node.
PROFESSION_LABELS = {"actor": "Actor", "actress": "Actor", "director": "Director", "writer": "Writer"}


def labelled_people(names: DataFrame) -> DataFrame:
    """Person rows with ``labels``: the sorted label set from their professions."""
    profs = V.split_list("primaryProfession")
    label_exprs = [F.lit("Person")] + [
        F.when(F.exists(profs, lambda x: x.isin([p for p, l in PROFESSION_LABELS.items() if l == lab])),
               F.lit(lab))
        for lab in sorted(set(PROFESSION_LABELS.values()))
    ]
    labels = F.array_sort(F.filter(F.array(*label_exprs), lambda x: x.isNotNull()))
    return names.select(
        V.person_id("nconst").alias("id"),
        V.to_int("birthYear").alias("birth"), V.to_int("deathYear").alias("death"),
        V.to_text("primaryName").alias("name"), labels.alias("labels"))


# Every label set a profession-labelled person can carry.
PERSON_LABEL_SETS = [
    tuple(sorted({"Person", *extra}))
    for extra in [(), ("Actor",), ("Director",), ("Writer",), ("Actor", "Director"), ("Actor", "Writer"),
                  ("Director", "Writer"), ("Actor", "Director", "Writer")]
]


def person_label_graph(names: DataFrame) -> PropertyGraph:
    """A graph of Person nodes split by exact label set (one lazy table per set)."""
    people = labelled_people(names)
    tables = []
    for labels in PERSON_LABEL_SETS:
        rows = people.filter(F.col("labels") == F.array(*[F.lit(x) for x in labels])).drop("labels")
        tables.append(NodeTable(labels, rows))
    return PropertyGraph(tuple(tables), ())


def profession_labelled_people(spark: SparkSession, folder: str) -> DataFrame:
    """Nodes whose label set is exactly {Actor, Person}; nodes with further
    labels are excluded."""
    g = person_label_graph(read_table(spark, folder, NAMES))
    return g.nodes(["Actor", "Person"]).select("id", "name")
