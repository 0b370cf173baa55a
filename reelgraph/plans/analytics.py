"""Catalogue analytics over the film graph's ids.

Movies are keyed by movie id (so an unpadded key and its padded form are
one movie) and people by person id. Credits are the rows of the seven
credit relationship types. Every job is a composition of aggregations and
equi-joins: Spark combines map-side before each shuffle, so a person or a
movie holding a large share of the credits is pre-aggregated instead of
sent whole to one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelgraph.functions import values as V
from reelgraph.plans import film
from reelgraph.sinks.bundle import exists
from reelgraph.sources.dumps import EPISODES, NAMES, PRINCIPALS, RATINGS, TITLES, read_table


# ---------------------------------------------------------------- building blocks

def movie_genres(titles: DataFrame) -> DataFrame:
    """Distinct (movie_id, genre): a movie has a genre if any of its title
    rows lists it."""
    return titles.select(V.movie_id("tconst").alias("movie_id"),
                         F.explode(V.split_list("genres")).alias("genre")).distinct()


def credits(principals: DataFrame) -> DataFrame:
    """(rel_type, person_id, movie_id) per mapped credit row, repeats kept."""
    return film.all_credits(principals).select("rel_type", F.col("src").alias("person_id"),
                                               F.col("dst").alias("movie_id"))


def acted(principals: DataFrame) -> DataFrame:
    """Distinct (person_id, movie_id) of acting credits."""
    return credits(principals).filter(F.col("rel_type") == film.ACTED_IN) \
        .select("person_id", "movie_id").distinct()


def credited_pairs(principals: DataFrame) -> DataFrame:
    """Distinct (person_id, movie_id) over credits of any type."""
    return credits(principals).select("person_id", "movie_id").distinct()


def typed_ratings(ratings: DataFrame) -> DataFrame:
    """(movie_id, rating float, votes int) of rating rows, values typed."""
    return ratings.select(V.movie_id("tconst").alias("movie_id"),
                          V.to_float("averageRating").alias("rating"), V.to_int("numVotes").alias("votes"))


# ---------------------------------------------------------------- genres

def genre_title_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct movies listed under each genre."""
    return movie_genres(read_table(spark, folder, TITLES)).groupBy("genre") \
        .agg(F.count(F.lit(1)).alias("titles"))


def genre_rating_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Vote-weighted and plain mean rating, rated titles and votes per genre.
    Each distinct (movie, rating, votes) counts once; missing values drop it."""
    r = typed_ratings(read_table(spark, folder, RATINGS)) \
        .filter(F.col("rating").isNotNull() & F.col("votes").isNotNull()).distinct()
    g = movie_genres(read_table(spark, folder, TITLES)).join(r, "movie_id")
    votes = F.sum(F.col("votes").cast("bigint"))
    return g.groupBy("genre").agg(
        F.countDistinct("movie_id").alias("rated_titles"),
        votes.alias("votes"),
        (F.sum(F.col("rating").cast("double") * F.col("votes")) / F.nullif(votes, F.lit(0))).alias("weighted_rating"),
        F.avg(F.col("rating").cast("double")).alias("mean_rating"))


def best_ratings(ratings: DataFrame) -> DataFrame:
    """Per movie id its best rating row: highest rating, then most votes."""
    r = typed_ratings(ratings).filter(F.col("rating").isNotNull())
    best = r.groupBy("movie_id").agg(F.max(F.struct("rating", "votes")).alias("b"))
    return best.select("movie_id", F.col("b.rating").alias("rating"), F.col("b.votes").alias("votes"))


def top_rated_per_genre(spark: SparkSession, folder: str, k: int = 10, min_votes: int = 1000) -> DataFrame:
    """The ``k`` best-rated movies of each genre among those with at least
    ``min_votes`` votes. The rank filter is applied per partition before the
    shuffle (window group limit), so each genre ships at most ``k`` rows per
    partition."""
    best = best_ratings(read_table(spark, folder, RATINGS)).filter(F.col("votes") >= min_votes)
    g = movie_genres(read_table(spark, folder, TITLES)).join(best, "movie_id")
    w = Window.partitionBy("genre").orderBy(F.desc("rating"), F.desc("votes"), F.asc("movie_id"))
    return g.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k).select(
        "genre", F.col("rank").cast("int"), "movie_id", F.col("rating").alias("averageRating"),
        F.col("votes").alias("numVotes"))


def decade_genre_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Movies per genre and release decade, and their share of the decade."""
    titles = read_table(spark, folder, TITLES)
    year = V.to_int("startYear")
    decades = titles.select(V.movie_id("tconst").alias("movie_id"), (year - F.pmod(year, F.lit(10))).alias("decade")) \
        .filter(F.col("decade").isNotNull()).distinct()
    per_decade = decades.groupBy("decade").agg(F.count(F.lit(1)).alias("_all"))
    counts = decades.join(movie_genres(titles), "movie_id").groupBy("decade", "genre") \
        .agg(F.countDistinct("movie_id").alias("titles"))
    return counts.join(per_decade, "decade").select(
        F.col("decade").cast("int"), "genre", "titles", (F.col("titles") / F.col("_all")).alias("share"))


def genre_cooccurrence(spark: SparkSession, folder: str) -> DataFrame:
    """How many movies list two genres together (each unordered pair once)."""
    mg = movie_genres(read_table(spark, folder, TITLES))
    a, b = mg.alias("a"), mg.alias("b")
    pairs = a.join(b, (F.col("a.movie_id") == F.col("b.movie_id")) & (F.col("a.genre") < F.col("b.genre")))
    return pairs.groupBy(F.col("a.genre").alias("genre_a"), F.col("b.genre").alias("genre_b")) \
        .agg(F.count(F.lit(1)).alias("titles"))


def people_per_genre(titles: DataFrame, principals: DataFrame) -> DataFrame:
    """Distinct (genre, person_id) of people credited on a movie of the genre."""
    return credited_pairs(principals).join(movie_genres(titles), "movie_id").select("genre", "person_id").distinct()


def genre_similarity(spark: SparkSession, folder: str) -> DataFrame:
    """Jaccard similarity of genres by the people credited in them."""
    pg = people_per_genre(read_table(spark, folder, TITLES), read_table(spark, folder, PRINCIPALS))
    sizes = pg.groupBy("genre").agg(F.count(F.lit(1)).alias("n"))
    a, b = pg.alias("a"), pg.alias("b")
    common = a.join(b, (F.col("a.person_id") == F.col("b.person_id")) & (F.col("a.genre") < F.col("b.genre"))) \
        .groupBy(F.col("a.genre").alias("genre_a"), F.col("b.genre").alias("genre_b")) \
        .agg(F.count(F.lit(1)).alias("common"))
    sa = sizes.select(F.col("genre").alias("genre_a"), F.col("n").alias("na"))
    sb = sizes.select(F.col("genre").alias("genre_b"), F.col("n").alias("nb"))
    return common.join(sa, "genre_a").join(sb, "genre_b").select(
        "genre_a", "genre_b", "common",
        (F.col("common") / (F.col("na") + F.col("nb") - F.col("common"))).alias("jaccard"))


def person_genre_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per person and genre, the distinct credited movies of that genre."""
    cp = credited_pairs(read_table(spark, folder, PRINCIPALS))
    return cp.join(movie_genres(read_table(spark, folder, TITLES)), "movie_id") \
        .groupBy("person_id", "genre").agg(F.count(F.lit(1)).alias("titles"))


# ---------------------------------------------------------------- credits

def person_credit_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Credits and distinct titles per person and relationship type."""
    c = credits(read_table(spark, folder, PRINCIPALS))
    per_movie = c.groupBy("person_id", "rel_type", "movie_id").agg(F.count(F.lit(1)).alias("n"))
    return per_movie.groupBy("person_id", "rel_type").agg(
        F.sum("n").alias("credits"), F.count(F.lit(1)).alias("titles"))


def movie_credit_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Cast and crew size of every credited movie."""
    c = credits(read_table(spark, folder, PRINCIPALS))
    per_person = c.groupBy("movie_id", "person_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.max((F.col("rel_type") == film.ACTED_IN).cast("int")).alias("is_cast"),
        F.max((F.col("rel_type") != film.ACTED_IN).cast("int")).alias("is_crew"))
    return per_person.groupBy("movie_id").agg(
        F.sum("n").alias("credits"), F.sum("is_cast").cast("bigint").alias("cast"),
        F.sum("is_crew").cast("bigint").alias("crew"), F.count(F.lit(1)).alias("people"))


def costar_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of people who acted in the same movie, with shared movie counts.

    The result is the co-star relation itself, so its size is the sum over
    movies of cast size squared; a very large cast is split across tasks by
    the adaptive skew-join handling rather than processed in one."""
    return costar_edges(read_table(spark, folder, PRINCIPALS))


def costar_edges(principals: DataFrame) -> DataFrame:
    """(person_a, person_b, shared) with person_a < person_b."""
    a = acted(principals)
    x, y = a.alias("x"), a.alias("y")
    return x.join(y, (F.col("x.movie_id") == F.col("y.movie_id")) & (F.col("x.person_id") < F.col("y.person_id"))) \
        .groupBy(F.col("x.person_id").alias("person_a"), F.col("y.person_id").alias("person_b")) \
        .agg(F.count(F.lit(1)).alias("shared"))


def director_actor_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Directors and the actors of their movies, with shared movie counts."""
    p = read_table(spark, folder, PRINCIPALS)
    c = credits(p)
    directors = c.filter(F.col("rel_type") == "DIRECTED").select(
        F.col("person_id").alias("director_id"), "movie_id").distinct()
    actors = acted(p).select(F.col("person_id").alias("actor_id"), "movie_id")
    return directors.join(actors, "movie_id").groupBy("director_id", "actor_id") \
        .agg(F.count(F.lit(1)).alias("shared"))


def career_spans(spark: SparkSession, folder: str) -> DataFrame:
    """First and last credited year and dated titles of every person.

    A movie's years are summed up before its credits meet them, so each of a
    person's movies is one row and is counted without gathering their ids."""
    year = V.to_int("startYear")
    years = read_table(spark, folder, TITLES).select(V.movie_id("tconst").alias("movie_id"), year.alias("year")) \
        .filter(F.col("year").isNotNull()).groupBy("movie_id").agg(F.min("year").alias("first"), F.max("year").alias("last"))
    cp = credited_pairs(read_table(spark, folder, PRINCIPALS))
    return cp.join(years, "movie_id").groupBy("person_id").agg(
        F.min("first").alias("first_year"), F.max("last").alias("last_year"), F.count(F.lit(1)).alias("titles")).withColumn(
        "span", (F.col("last_year") - F.col("first_year")).cast("int"))


def person_career_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Longest gap between neighbouring credited years of every person with two
    or more of them (the earliest one when equal), to find returns and credits
    that belong to somebody else of that name."""
    years = read_table(spark, folder, TITLES).select(
        V.movie_id("tconst").alias("movie_id"), V.to_int("startYear").alias("year")).dropna().distinct()
    active = credited_pairs(read_table(spark, folder, PRINCIPALS)).join(years, "movie_id") \
        .select("person_id", "year").distinct()
    before = F.lag("year").over(Window.partitionBy("person_id").orderBy("year"))
    gaps = active.withColumn("before", before).filter(F.col("before").isNotNull())
    longest = F.max(F.struct((F.col("year") - F.col("before")).alias("gap"), (-F.col("before")).alias("neg")))
    return gaps.groupBy("person_id").agg(longest.alias("g")).select(
        "person_id", "g.gap", (-F.col("g.neg")).alias("from_year"), (F.col("g.gap") - F.col("g.neg")).alias("to_year"))


def title_episode_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Credits of every series and its episodes, per title and rolled up to the
    series, where work on many episodes counts once. No rows without an episode
    list.

    Counts are taken per (series, person, type), then per (series, person), so a
    series with a large share of all episodes is combined map-side."""
    if not exists(spark, f"{folder}/{EPISODES}.parquet"):
        return spark.createDataFrame([], "series_id bigint, episodes bigint, title_credits bigint, "
                                         "series_credits bigint, people bigint")
    listed = read_table(spark, folder, EPISODES).select(
        V.movie_id("parentTconst").alias("series_id"), V.movie_id("tconst").alias("movie_id")).distinct()
    series = listed.groupBy("series_id").agg(F.count(F.lit(1)).alias("episodes"))
    titles = listed.unionByName(series.select("series_id", F.col("series_id").alias("movie_id"))).distinct()
    work = titles.join(credits(read_table(spark, folder, PRINCIPALS)).distinct(), "movie_id")
    counts = work.groupBy("series_id", "person_id", "rel_type").agg(F.count(F.lit(1)).alias("n")) \
        .groupBy("series_id", "person_id").agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("types")) \
        .groupBy("series_id").agg(F.sum("n").alias("title_credits"), F.sum("types").alias("series_credits"),
                                  F.count(F.lit(1)).alias("people"))
    return series.join(counts, "series_id", "left").fillna(0)


def heavy_hitter_people(spark: SparkSession, folder: str, share: float = 0.005) -> DataFrame:
    """People holding at least ``share`` of all credit rows, with exact
    counts. Counting is a map-side combined aggregation, so even a person
    holding a third of the rows costs one partial count per partition."""
    c = credits(read_table(spark, folder, PRINCIPALS))
    total = c.count()
    counts = c.groupBy("person_id").agg(F.count(F.lit(1)).alias("credits"))
    return counts.filter(F.col("credits") >= F.lit(share * total)).select(
        "person_id", "credits", (F.col("credits") / F.lit(float(total))).alias("share"))


def approx_people_per_genre(spark: SparkSession, folder: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct people per genre (HyperLogLog++, ``rsd`` relative
    standard deviation); fixed-size sketches are merged across partitions."""
    cp = credited_pairs(read_table(spark, folder, PRINCIPALS))
    return cp.join(movie_genres(read_table(spark, folder, TITLES)), "movie_id").groupBy("genre").agg(
        F.approx_count_distinct("person_id", rsd).cast("double").alias("people"))


def approx_rating_quantiles(spark: SparkSession, folder: str, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles of movie ratings per genre (each movie rated by
    its highest rating); rank error about 1/``accuracy``."""
    best = typed_ratings(read_table(spark, folder, RATINGS)).filter(F.col("rating").isNotNull()) \
        .groupBy("movie_id").agg(F.max("rating").alias("rating"))
    g = movie_genres(read_table(spark, folder, TITLES)).join(best, "movie_id")
    q = F.percentile_approx("rating", [0.25, 0.5, 0.75], accuracy)
    return g.groupBy("genre").agg(F.count(F.lit(1)).alias("rated_titles"), q.alias("q")).select(
        "genre", "rated_titles", F.col("q")[0].cast("float").alias("p25"),
        F.col("q")[1].cast("float").alias("p50"), F.col("q")[2].cast("float").alias("p75"))


# ---------------------------------------------------------------- coverage

def orphan_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Rating rows whose exact tconst text names no title row."""
    r = read_table(spark, folder, RATINGS).select("tconst", "averageRating", "numVotes")
    t = read_table(spark, folder, TITLES).select("tconst")
    return r.join(t, "tconst", "left_anti")


def unrated_title_share(spark: SparkSession, folder: str) -> DataFrame:
    """Per title type, titles with and without a rating."""
    t = read_table(spark, folder, TITLES).select("tconst", V.missing_to_null("titleType").alias("titleType")).distinct()
    rated = read_table(spark, folder, RATINGS).select("tconst").distinct().withColumn("_r", F.lit(1))
    j = t.join(rated, "tconst", "left")
    out = j.groupBy("titleType").agg(F.count(F.lit(1)).alias("titles"),
                                     F.count("_r").alias("rated"))
    return out.select("titleType", "titles", "rated", (F.col("titles") - F.col("rated")).alias("unrated"),
                      (F.col("rated") / F.col("titles")).alias("rated_share"))


def repeated_credit_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Credit rows occurring more than once (parallel relationships)."""
    p = read_table(spark, folder, PRINCIPALS)
    cols = ["tconst", "ordering", "nconst", "category", "job", "characters"]
    return p.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies")).filter(F.col("copies") >= 2)


def credit_starts(principals: DataFrame) -> DataFrame:
    return credits(principals).select("person_id").distinct()


def person_ids(names: DataFrame) -> DataFrame:
    """Distinct person ids with the smallest key text of each."""
    return names.groupBy(V.person_id("nconst").alias("id")).agg(F.min("nconst").alias("nconst"))


def degree_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """How many people have each number of credit rows, isolated people included."""
    people = person_ids(read_table(spark, folder, NAMES)).select("id")
    deg = credits(read_table(spark, folder, PRINCIPALS)).groupBy(F.col("person_id").alias("id")) \
        .agg(F.count(F.lit(1)).alias("degree"))
    return people.join(deg, "id", "left").select(F.coalesce("degree", F.lit(0)).alias("degree")) \
        .groupBy("degree").agg(F.count(F.lit(1)).alias("people"))


def isolated_people(spark: SparkSession, folder: str) -> DataFrame:
    """People no credit starts from."""
    people = person_ids(read_table(spark, folder, NAMES))
    starts = credit_starts(read_table(spark, folder, PRINCIPALS)).select(F.col("person_id").alias("id"))
    return people.join(starts, "id", "left_anti")


def titles_without_credits(spark: SparkSession, folder: str) -> DataFrame:
    """Movies no credit ends at, with their title type."""
    movies = read_table(spark, folder, TITLES).groupBy(V.movie_id("tconst").alias("id")) \
        .agg(F.min(V.missing_to_null("titleType")).alias("titleType"))
    ends = credits(read_table(spark, folder, PRINCIPALS)).select(F.col("movie_id").alias("id")).distinct()
    return movies.join(ends, "id", "left_anti")


def known_for_without_credit(spark: SparkSession, folder: str) -> DataFrame:
    """Known-for claims no credit row of any category supports."""
    names = read_table(spark, folder, NAMES)
    claims = names.select(V.person_id("nconst").alias("person_id"),
                          F.explode(V.split_list("knownForTitles")).alias("t")) \
        .select("person_id", V.movie_id("t").alias("movie_id")).distinct()
    support = read_table(spark, folder, PRINCIPALS).select(
        V.person_id("nconst").alias("person_id"), V.movie_id("tconst").alias("movie_id"))
    return claims.join(support, ["person_id", "movie_id"], "left_anti")
