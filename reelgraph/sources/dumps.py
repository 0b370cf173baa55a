"""The four film-catalogue dumps and the rating feed, loaded by name.

A loader receives the dumps either as tab-separated text or as Parquet
tables holding the same text columns. Only the columns a job uses are
selected, so a Parquet scan reads just those columns.
"""

from __future__ import annotations

import os
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from reelgraph.sources.tsv import read_tsv

TITLES = "title_basics"
RATINGS = "title_ratings"
NAMES = "name_basics"
PRINCIPALS = "title_principals"
FEED = "rating_updates"
EPISODES = "title_episode"
PARTNER_PEOPLE, PARTNER_CREDITS = "partner_people", "partner_credits"

# Columns of each dump that the film graph reads.
COLUMNS = {
    TITLES: ["tconst", "titleType", "primaryTitle", "originalTitle", "isAdult",
             "startYear", "endYear", "runtimeMinutes", "genres"],
    RATINGS: ["tconst", "averageRating", "numVotes"],
    NAMES: ["nconst", "primaryName", "birthYear", "deathYear", "primaryProfession", "knownForTitles"],
    PRINCIPALS: ["tconst", "ordering", "nconst", "category", "job", "characters"],
    FEED: ["update_id", "tconst", "averageRating", "numVotes", "observed_at", "received_at"],
}

# File names of the tab-separated form of each dump.
TSV_FILES = {
    TITLES: "title.basics.tsv",
    RATINGS: "title.ratings.tsv",
    NAMES: "name.basics.tsv",
    PRINCIPALS: "title.principals.tsv",
}


def read_table(spark: SparkSession, folder: str, name: str, fmt: str = "parquet") -> DataFrame:
    """One dump from ``folder``: ``<name>.parquet`` or its ``.tsv`` file."""
    if fmt == "parquet":
        return spark.read.parquet(os.path.join(folder, f"{name}.parquet"))
    if fmt == "tsv":
        df = read_tsv(spark, os.path.join(folder, TSV_FILES[name]))
        return df.select(*[c for c in COLUMNS[name] if c in df.columns])
    raise ValueError(f"unknown format {fmt!r}")


@dataclass(frozen=True)
class FilmDumps:
    """The four raw dumps as text DataFrames."""

    titles: DataFrame
    ratings: DataFrame
    names: DataFrame
    principals: DataFrame


def load_dumps(spark: SparkSession, folder: str, fmt: str = "parquet") -> FilmDumps:
    """Load the four dumps of one catalogue folder."""
    return FilmDumps(
        titles=read_table(spark, folder, TITLES, fmt),
        ratings=read_table(spark, folder, RATINGS, fmt),
        names=read_table(spark, folder, NAMES, fmt),
        principals=read_table(spark, folder, PRINCIPALS, fmt),
    )


def load_previous_dumps(spark: SparkSession, folder: str) -> FilmDumps:
    """The dumps as of the earlier release: titles and people from their
    ``_prev`` tables, ratings and credits as they are."""
    return replace(load_dumps(spark, folder), titles=read_table(spark, folder, f"{TITLES}_prev"),
                   names=read_table(spark, folder, f"{NAMES}_prev"))
