"""Four tiny film dumps with known output, written as tab-separated files.

The rows are made up for the tests. They plant missing values, a quoted
title with a comma, untidy genre lists, an unpadded duplicate person key,
a genre hash equal to a person id, ignored and misspelled categories and
credits whose ends do not exist.
"""

import json
import os

N = "\\N"

TITLES = [
    ["tconst", "primaryTitle", "isAdult", "startYear", "endYear", "runtimeMinutes", "genres"],
    ["tt0000001", "First Light", "0", "1894", N, "1", "Documentary,Short"],
    ["tt0000002", 'Say "Hi", Bob', "1", "1999", "2001", N, "Drama, Comedy,,"],
    ["tt0000003", N, N, N, N, "90", N],
    ["tt0000004", "Late Hour", "2", "2010", N, "45", "Talk-Show," + N],
]
RATINGS = [
    ["tconst", "averageRating", "numVotes"],
    ["tt0000001", "5.7", "1500"],
    ["tt0000002", "8.0", N],
    ["tt0000009", "6.1", "12"],
]
NAMES = [
    ["nconst", "primaryName", "birthYear", "deathYear"],
    ["nm0000001", "Ada Stone", "1899", "1987"],
    ["nm0000002", "Bo Reed", N, N],
    ["nm2", "Bo Reed (copy)", N, N],
    ["nm20161918", "Cy Vale", "1980", N],
]
PRINCIPALS = [
    ["tconst", "nconst", "category", "characters"],
    ["tt0000001", "nm0000001", "self", '["Self","Host"]'],
    ["tt0000002", "nm0000001", "actress", '["Smith, John"]'],
    ["tt0000002", "nm0000002", "actor", N],
    ["tt0000001", "nm0000002", "director", N],
    ["tt0000001", "nm0000002", "director", N],
    ["tt0000002", "nm0000002", "producer", N],
    ["tt0000002", "nm0000001", "composer", N],
    ["tt0000003", "nm0000001", "editor", N],
    ["tt0000003", "nm0000002", "cinematographer", N],
    ["tt0000004", "nm0000404", "writer", N],
    ["tt0000009", "nm0000001", "writer", N],
    ["tt0000004", "nm0000001", "archive_footage", N],
    ["tt0000004", "nm0000002", "Actor", N],
]

# Expected bundle: folder -> header line and data lines (any order).
EXPECTED = {
    "Movie": (":ID,averageRating:float,duration:int,endDate:int,isAdult:boolean,numVotes:int,released:int,"
              "title:string,:LABEL", [
                  "100000001,5.7,1,,false,1500,1894,First Light,Movie",
                  '100000002,8.0,,2001,true,,1999,"Say ""Hi"", Bob",Movie',
                  "100000003,,90,,,,,,Movie",
                  "100000004,,45,,false,,2010,Late Hour,Movie"]),
    "Genre": (":ID,name:string,:LABEL", [
        "-2120419507,Documentary,Genre", "79860828,Short,Genre", "66292295,Drama,Genre",
        "2024011449,Comedy,Genre", "220161918,Talk-Show,Genre"]),
    "Person": (":ID,birth:int,death:int,name:string,:LABEL", [
        "200000001,1899,1987,Ada Stone,Person", "200000002,,,Bo Reed,Person",
        "200000002,,,Bo Reed (copy),Person", "220161918,1980,,Cy Vale,Person"]),
    "IN_GENRE": (":START_ID,:END_ID,:TYPE", [
        "100000001,-2120419507,IN_GENRE", "100000001,79860828,IN_GENRE", "100000002,66292295,IN_GENRE",
        "100000002,2024011449,IN_GENRE", "100000004,220161918,IN_GENRE"]),
    "ACTED_IN": (":START_ID,:END_ID,roles:string[],:TYPE", [
        "200000001,100000001,Self|Host,ACTED_IN", "200000001,100000002,Smith|John,ACTED_IN",
        "200000002,100000002,,ACTED_IN"]),
    "DIRECTED": (":START_ID,:END_ID,:TYPE", ["200000002,100000001,DIRECTED", "200000002,100000001,DIRECTED"]),
    "PRODUCED": (":START_ID,:END_ID,:TYPE", ["200000002,100000002,PRODUCED"]),
    "COMPOSED": (":START_ID,:END_ID,:TYPE", ["200000001,100000002,COMPOSED"]),
    "EDITED": (":START_ID,:END_ID,:TYPE", ["200000001,100000003,EDITED"]),
    "CINEMATOGRAPHED": (":START_ID,:END_ID,:TYPE", ["200000002,100000003,CINEMATOGRAPHED"]),
    "WRITTEN": (":START_ID,:END_ID,:TYPE", ["200000404,100000004,WRITTEN", "200000001,100000009,WRITTEN"]),
}


def write_dumps(folder):
    for name, rows in [("title.basics.tsv", TITLES), ("title.ratings.tsv", RATINGS),
                       ("name.basics.tsv", NAMES), ("title.principals.tsv", PRINCIPALS)]:
        with open(os.path.join(folder, name), "w", encoding="utf-8") as f:
            f.write("\n".join("\t".join(r) for r in rows) + "\n")
    return folder


def part_dir(bundle_dir, part):
    """Where the last commit of a bundle says that a part lies; right in the bundle's folder where there is none."""
    commits = os.path.join(bundle_dir, "csv", "_commits")
    if not os.path.exists(commits):
        return os.path.join(bundle_dir, part)
    with open(os.path.join(commits, max(n for n in os.listdir(commits) if n.isdigit())), encoding="utf-8") as f:
        return os.path.join(bundle_dir, json.load(f)[part])


def folder_lines(bundle_dir, folder):
    base = part_dir(bundle_dir, f"csv/{folder}")
    with open(os.path.join(base, "header.csv"), encoding="utf-8") as f:
        header = f.read()
    lines = []
    for name in sorted(os.listdir(base)):
        if name.startswith("part-"):
            with open(os.path.join(base, name), encoding="utf-8") as f:
                lines += [x for x in f.read().split("\n") if x]
    return header, lines
