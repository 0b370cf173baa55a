"""The film graph declared over the four raw dumps.

Three node labels and eight relationship types:

* ``Movie``  - every title row, left-joined to its ratings;
* ``Genre``  - every distinct genre name, keyed by its Java string hash;
* ``Person`` - every name row, credited or not;
* ``IN_GENRE`` Movie -> Genre, one per listed genre;
* seven credit types Person -> Movie, chosen by the exact credit category.

Everything is a lazy DataFrame; nothing runs until a sink writes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelgraph.functions import values as V
from reelgraph.operators import transforms as TR
from reelgraph.operators.graph import NodeTable, PropertyGraph, RelTable, node_table, rel_table
from reelgraph.sources.dumps import FilmDumps

MOVIE, GENRE, PERSON = "Movie", "Genre", "Person"
IN_GENRE = "IN_GENRE"
ACTED_IN = "ACTED_IN"

# Credit category text -> relationship type; categories are compared exactly.
CREDIT_TYPES = {
    "actor": "ACTED_IN",
    "actress": "ACTED_IN",
    "self": "ACTED_IN",
    "producer": "PRODUCED",
    "director": "DIRECTED",
    "composer": "COMPOSED",
    "editor": "EDITED",
    "cinematographer": "CINEMATOGRAPHED",
    "writer": "WRITTEN",
}
CREW_TYPES = ["PRODUCED", "DIRECTED", "COMPOSED", "EDITED", "CINEMATOGRAPHED", "WRITTEN"]
REL_TYPES = [IN_GENRE, ACTED_IN] + CREW_TYPES


def categories_of(rel_type: str) -> list[str]:
    return [c for c, t in CREDIT_TYPES.items() if t == rel_type]


def movie_nodes(titles: DataFrame, ratings: DataFrame) -> NodeTable:
    """Every title row becomes a Movie carrying its rating; no filter on the
    kind of title. The join is on the exact key text."""
    joined = TR.enrich(titles.select("tconst", "startYear", "endYear", "isAdult", "primaryTitle", "runtimeMinutes"),
                       ratings.select("tconst", "averageRating", "numVotes"), "tconst")
    return node_table(joined, V.movie_id("tconst"), [MOVIE], {
        "released": V.to_int("startYear"),
        "endDate": V.to_int("endYear"),
        "isAdult": V.to_bool("isAdult"),
        "title": V.to_text("primaryTitle"),
        "duration": V.to_int("runtimeMinutes"),
        "averageRating": V.to_float("averageRating"),
        "numVotes": V.to_int("numVotes"),
    })


def genre_names(titles: DataFrame) -> DataFrame:
    """(tconst, genre) per listed genre per title row."""
    return TR.explode_list(TR.split_list(titles, "genres"), "genres", ["tconst"], "genre")


def genre_nodes(titles: DataFrame) -> NodeTable:
    """One Genre per distinct genre name (case-sensitive)."""
    names = TR.dimension(TR.split_list(titles, "genres"), "genres")
    return node_table(names, F.col("id"), [GENRE], {"name": F.col("name")})


def person_nodes(names: DataFrame) -> NodeTable:
    """Every name row becomes a Person, credited or not."""
    return node_table(names, V.person_id("nconst"), [PERSON], {
        "birth": V.to_int("birthYear"),
        "death": V.to_int("deathYear"),
        "name": V.to_text("primaryName"),
    })


def in_genre_rels(titles: DataFrame, with_id: bool = True) -> RelTable:
    """One IN_GENRE per listed genre per title row; repeats give parallel edges."""
    pairs = genre_names(titles)
    return rel_table(pairs, V.movie_id("tconst"), V.java_string_hash("genre"), IN_GENRE,
                     id_col=None if with_id else F.lit(None))


def credit_rels(principals: DataFrame, rel_type: str, roles: str = "comma",
                with_id: bool = True) -> RelTable:
    """Person -> Movie relationships of one credit type, one per matching
    credit row. ``ACTED_IN`` carries ``roles``: the characters text split on
    commas (``roles='comma'``) or parsed as JSON (``roles='json'``)."""
    rows = TR.where_in(principals, "category", categories_of(rel_type))
    props = {}
    if rel_type == ACTED_IN:
        fn = V.split_list if roles == "comma" else V.json_string_list
        props["roles"] = fn("characters")
    return rel_table(rows, V.person_id("nconst"), V.movie_id("tconst"), rel_type, props,
                     id_col=None if with_id else F.lit(None))


def all_credits(principals: DataFrame) -> DataFrame:
    """(rel_type, src, dst) of every mapped credit row, all types at once from
    a single scan of the credits."""
    mapping = F.create_map(*[x for c, t in CREDIT_TYPES.items() for x in (F.lit(c), F.lit(t))])
    return TR.where_in(principals, "category", CREDIT_TYPES).select(
        mapping[F.col("category")].alias("rel_type"),
        V.person_id("nconst").alias("src"),
        V.movie_id("tconst").alias("dst"),
    )


def film_graph(dumps: FilmDumps, with_ids: bool = True) -> PropertyGraph:
    """The whole film graph: 3 node tables and 8 relationship tables."""
    nodes = (movie_nodes(dumps.titles, dumps.ratings), genre_nodes(dumps.titles), person_nodes(dumps.names))
    rels = (in_genre_rels(dumps.titles, with_ids),) + tuple(
        credit_rels(dumps.principals, t, with_id=with_ids) for t in [ACTED_IN] + CREW_TYPES)
    return PropertyGraph(nodes, rels)


# Relationship types without properties, written together by the bundle build.
PLAIN_TYPES = [IN_GENRE] + CREW_TYPES


def plain_relationships(dumps: FilmDumps) -> DataFrame:
    """(rel_type, src, dst) of the relationship types without properties."""
    return all_relationships(dumps).filter(F.col("rel_type").isin(PLAIN_TYPES))


def all_relationships(dumps: FilmDumps) -> DataFrame:
    """(rel_type, src, dst) of every relationship of the film graph: genre
    links from one title scan, all credit types from one credit scan."""
    genres = genre_names(dumps.titles).select(F.lit(IN_GENRE).alias("rel_type"), V.movie_id("tconst").alias("src"),
                                             V.java_string_hash("genre").alias("dst"))
    return genres.unionByName(all_credits(dumps.principals))


def node_ids(dumps: FilmDumps) -> DataFrame:
    """Distinct ids of all film nodes. Movie ids come from the titles alone:
    the left join with ratings adds rows, never ids."""
    movies = dumps.titles.select(V.movie_id("tconst").alias("id"))
    genres = dumps.titles.select(F.explode(V.split_list("genres")).alias("g")).distinct() \
        .select(V.java_string_hash("g").alias("id"))
    people = dumps.names.select(V.person_id("nconst").alias("id"))
    return movies.unionByName(genres).unionByName(people).distinct()
