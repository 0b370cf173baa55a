"""Reference SQL for the jobs whose result can be stated exactly.

Each constant is DuckDB SQL over the dump tables registered as views under
their names (title_basics, title_ratings, name_basics, title_principals,
rating_updates). It restates what a job returns in plain relational terms,
independently of how the Spark job computes it, and the tests compare the
two on real and odd tables.
"""

from __future__ import annotations

import re

N = "'\\N'"  # the dump's missing-value marker as a SQL literal


def _miss(c: str) -> str:
    return f"nullif({c}, {N})"


def _int(c: str) -> str:
    return f"CAST({_miss(c)} AS INTEGER)"


def _float(c: str) -> str:
    return f"CAST({_miss(c)} AS FLOAT)"


def _bool(c: str) -> str:
    return f"({_miss(c)} = '1')"


def _key(c: str, prefix: str, offset: int) -> str:
    return f"(CAST(regexp_replace({c}, '^(.*?){prefix}', '\\1') AS BIGINT) + {offset})"


def _mid(c: str) -> str:
    return _key(c, "tt", 100000000)


def _pid(c: str) -> str:
    return _key(c, "nm", 200000000)


def _list(c: str) -> str:
    return (f"(CASE WHEN {_miss(c)} IS NULL THEN NULL "
            f"WHEN regexp_full_match({c}, ',+') THEN []::VARCHAR[] "
            f"ELSE list_transform(list_filter(string_split(regexp_replace({c}, ',+$', ''), ','), "
            f"lambda x: x <> {N}), lambda x: regexp_replace(x, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')) END)")


def _hash(c: str) -> str:
    """Java String.hashCode for text within the Basic Multilingual Plane."""
    return (f"(CASE WHEN {c} = '' THEN 0::BIGINT ELSE "
            f"(list_reduce(list_prepend(0::BIGINT, list_transform(string_split({c}, ''), "
            f"lambda ch: unicode(ch)::BIGINT)), lambda h, u: (h * 31 + u) % 4294967296) "
            f"+ 2147483648) % 4294967296 - 2147483648 END)")


def _int_ok(c: str) -> str:
    return (f"({_miss(c)} IS NULL OR (regexp_full_match({c}, '[+-]?[0-9]+') "
            f"AND TRY_CAST({c} AS INTEGER) IS NOT NULL))")


def _float_ok(c: str) -> str:
    return f"({_miss(c)} IS NULL OR regexp_full_match({c}, '[+-]?[0-9]+(\\.[0-9]+)?'))"


def _key_ok(c: str, prefix: str) -> str:
    d = f"regexp_replace({c}, '^(.*?){prefix}', '\\1')"
    return f"coalesce(regexp_full_match({d}, '[+-]?[0-9]+') AND TRY_CAST({d} AS BIGINT) IS NOT NULL, false)"


_CREDIT_TYPE = ("CASE category WHEN 'actor' THEN 'ACTED_IN' WHEN 'actress' THEN 'ACTED_IN' "
                "WHEN 'self' THEN 'ACTED_IN' WHEN 'producer' THEN 'PRODUCED' WHEN 'director' THEN 'DIRECTED' "
                "WHEN 'composer' THEN 'COMPOSED' WHEN 'editor' THEN 'EDITED' "
                "WHEN 'cinematographer' THEN 'CINEMATOGRAPHED' WHEN 'writer' THEN 'WRITTEN' END")
_MAPPED = "('actor','actress','self','producer','director','composer','editor','cinematographer','writer')"

CREDITS_CTE = (f"credits AS (SELECT {_CREDIT_TYPE} AS rel_type, {_pid('nconst')} AS person_id, "
               f"{_mid('tconst')} AS movie_id FROM title_principals WHERE category IN {_MAPPED})")
MOVIE_GENRES_CTE = (f"movie_genres AS (SELECT DISTINCT {_mid('tconst')} AS movie_id, g AS genre "
                    f"FROM title_basics, unnest({_list('genres')}) AS u(g))")
ACTED_CTE = "acted AS (SELECT DISTINCT person_id, movie_id FROM credits WHERE rel_type = 'ACTED_IN')"
CREDITED_CTE = "credited AS (SELECT DISTINCT person_id, movie_id FROM credits)"
IN_GENRE_CTE = (f"in_genre AS (SELECT 'IN_GENRE' AS rel_type, {_mid('tconst')} AS src, {_hash('g')} AS dst "
                f"FROM title_basics, unnest({_list('genres')}) AS u(g))")
MOVIES_CTE = (f"movies AS (SELECT {_mid('t.tconst')} AS id, {_int('startYear')} AS released, "
              f"{_int('endYear')} AS endDate, {_bool('isAdult')} AS isAdult, {_miss('primaryTitle')} AS title, "
              f"{_int('runtimeMinutes')} AS duration, {_float('r.averageRating')} AS averageRating, "
              f"{_int('r.numVotes')} AS numVotes FROM title_basics t LEFT JOIN title_ratings r ON t.tconst = r.tconst)")
GENRES_CTE = (f"genres AS (SELECT {_hash('g')} AS id, g AS name FROM "
              f"(SELECT DISTINCT g FROM title_basics, unnest({_list('genres')}) AS u(g)))")
PEOPLE_CTE = (f"people AS (SELECT {_pid('nconst')} AS id, {_int('birthYear')} AS birth, "
              f"{_int('deathYear')} AS death, {_miss('primaryName')} AS name FROM name_basics)")
NODE_IDS_CTE = ("node_ids AS (SELECT id FROM movies UNION SELECT id FROM genres UNION SELECT id FROM people)")
RELS_CTE = ("rels AS (SELECT rel_type, src, dst FROM in_genre UNION ALL "
            "SELECT rel_type, person_id, movie_id FROM credits)")
_VALID = ("coalesce(regexp_full_match(averageRating, '[0-9]+\\.[0-9]+') "
          "AND regexp_full_match(numVotes, '[0-9]+'), false)")
FEED_CTE = "feed AS (SELECT DISTINCT * FROM rating_updates)"
VALID_FEED_CTE = (f"valid AS (SELECT update_id, tconst, observed_at, received_at, "
                  f"CAST(averageRating AS FLOAT) AS rating, CAST(numVotes AS BIGINT) AS votes "
                  f"FROM feed WHERE {_VALID})")


def _utc_day(c: str) -> str:
    return f"CAST(timezone('UTC', {c}) AS DATE)"


TYPED_TITLES = f"""
SELECT tconst, {_miss('titleType')} AS titleType, {_miss('primaryTitle')} AS primaryTitle,
       {_miss('originalTitle')} AS originalTitle, {_bool('isAdult')} AS isAdult,
       {_int('startYear')} AS startYear, {_int('endYear')} AS endYear,
       {_int('runtimeMinutes')} AS runtimeMinutes, {_list('genres')} AS genres
FROM title_basics"""

NAMESPACED_IDS = f"""
SELECT DISTINCT 'title' AS kind, tconst AS key, {_mid('tconst')} AS id FROM title_basics
UNION
SELECT DISTINCT 'person', nconst, {_pid('nconst')} FROM name_basics"""

PROFESSION_IDS = f"""
SELECT name, {_hash('name')} AS id
FROM (SELECT DISTINCT g AS name FROM name_basics, unnest({_list('primaryProfession')}) AS u(g))"""

KNOWN_FOR_PAIRS = f"""
SELECT {_pid('nconst')} AS person_id, {_mid('t')} AS movie_id
FROM name_basics, unnest({_list('knownForTitles')}) AS u(t)"""

SURROGATE_REL_IDS = f"""
WITH {CREDITS_CTE}, {IN_GENRE_CTE}, {RELS_CTE}
SELECT rel_type, count(*) AS rows, count(*) AS distinct_ids FROM rels GROUP BY rel_type"""

MOVIE_NODES = f"WITH {MOVIES_CTE} SELECT * FROM movies"

GENRE_NODES = f"WITH {GENRES_CTE} SELECT * FROM genres"

PERSON_NODES = f"WITH {PEOPLE_CTE} SELECT * FROM people"

IN_GENRE_RELS = f"WITH {IN_GENRE_CTE} SELECT src, dst FROM in_genre"

ACTED_IN_RELS = f"""
SELECT {_pid('nconst')} AS src, {_mid('tconst')} AS dst, {_list('characters')} AS roles
FROM title_principals WHERE category IN ('actor', 'actress', 'self')"""

ACTED_IN_ROLES_FLAT = f"""
SELECT src, dst,
       replace(replace(replace(coalesce(array_to_string(list_transform(roles, lambda x: coalesce(x, 'null')), '|'), ''),
               '["', ''), '"]', ''), '"|"', '|') AS roles
FROM ({ACTED_IN_RELS})"""

ACTED_IN_ROLES_JSON = f"""
SELECT {_pid('nconst')} AS src, {_mid('tconst')} AS dst,
       CASE WHEN {_miss('characters')} IS NOT NULL AND json_valid(characters)
                 AND json_type(characters) = 'ARRAY'
                 AND list_bool_and(list_transform(json_type(characters, '$[*]'), lambda t: t = 'VARCHAR'))
                     IS NOT false
            THEN from_json(characters, '["VARCHAR"]') END AS roles
FROM title_principals WHERE category IN ('actor', 'actress', 'self')"""

CREW_CREDIT_RELS = f"""
WITH {CREDITS_CTE}
SELECT rel_type, person_id AS src, movie_id AS dst FROM credits WHERE rel_type <> 'ACTED_IN'"""

MALFORMED_ROWS = f"""
WITH cells AS (
  SELECT 'title_basics' AS table_name, tconst AS row_key, unnest([
      struct_pack(c := 'tconst', v := tconst, ok := {_key_ok('tconst', 'tt')}),
      struct_pack(c := 'startYear', v := startYear, ok := {_int_ok('startYear')}),
      struct_pack(c := 'endYear', v := endYear, ok := {_int_ok('endYear')}),
      struct_pack(c := 'runtimeMinutes', v := runtimeMinutes, ok := {_int_ok('runtimeMinutes')})]) AS s
  FROM title_basics
  UNION ALL
  SELECT 'title_ratings', tconst, unnest([
      struct_pack(c := 'tconst', v := tconst, ok := {_key_ok('tconst', 'tt')}),
      struct_pack(c := 'averageRating', v := averageRating, ok := {_float_ok('averageRating')}),
      struct_pack(c := 'numVotes', v := numVotes, ok := {_int_ok('numVotes')})])
  FROM title_ratings
  UNION ALL
  SELECT 'name_basics', nconst, unnest([
      struct_pack(c := 'nconst', v := nconst, ok := {_key_ok('nconst', 'nm')}),
      struct_pack(c := 'birthYear', v := birthYear, ok := {_int_ok('birthYear')}),
      struct_pack(c := 'deathYear', v := deathYear, ok := {_int_ok('deathYear')})])
  FROM name_basics
  UNION ALL
  SELECT 'title_principals', tconst, unnest([
      struct_pack(c := 'tconst', v := tconst, ok := {_key_ok('tconst', 'tt')}),
      struct_pack(c := 'nconst', v := nconst, ok := {_key_ok('nconst', 'nm')})])
  FROM title_principals
  UNION ALL
  SELECT 'rating_updates', CAST(update_id AS VARCHAR), unnest([
      struct_pack(c := 'tconst', v := tconst, ok := {_key_ok('tconst', 'tt')}),
      struct_pack(c := 'averageRating', v := averageRating,
                  ok := coalesce(averageRating <> '', true) AND {_float_ok('averageRating')}),
      struct_pack(c := 'numVotes', v := numVotes,
                  ok := coalesce(numVotes <> '', true) AND {_int_ok('numVotes')})])
  FROM rating_updates)
SELECT table_name, row_key, s.c AS column_name, s.v AS value FROM cells WHERE NOT coalesce(s.ok, false)"""

DANGLING_RELS = f"""
WITH {MOVIES_CTE}, {GENRES_CTE}, {PEOPLE_CTE}, {NODE_IDS_CTE}, {CREDITS_CTE}, {IN_GENRE_CTE}, {RELS_CTE}
SELECT r.rel_type, r.src, r.dst,
       CASE WHEN s.id IS NULL AND d.id IS NULL THEN 'both' WHEN s.id IS NULL THEN 'start' ELSE 'end' END
         AS missing_end
FROM rels r LEFT JOIN node_ids s ON r.src = s.id LEFT JOIN node_ids d ON r.dst = d.id
WHERE s.id IS NULL OR d.id IS NULL"""

_ALL_NODES_CTE = f"""all_nodes AS (
  SELECT id, 'Movie' AS label, title AS display, averageRating, NULL::INTEGER AS birth, NULL::INTEGER AS death,
         duration, endDate, isAdult, NULL::VARCHAR AS name, numVotes, released, title FROM movies
  UNION ALL
  SELECT id, 'Genre', name, NULL, NULL, NULL, NULL, NULL, NULL, name, NULL, NULL, NULL FROM genres
  UNION ALL
  SELECT id, 'Person', name, NULL, birth, death, NULL, NULL, NULL, name, NULL, NULL, NULL FROM people),
ranked AS (
  SELECT id, label, display,
         row_number() OVER w AS rn, first_value(label) OVER w AS winner_label
  FROM all_nodes
  WINDOW w AS (PARTITION BY id ORDER BY label, averageRating NULLS LAST, birth NULLS LAST, death NULLS LAST,
               duration NULLS LAST, endDate NULLS LAST, isAdult NULLS LAST, name NULLS LAST,
               numVotes NULLS LAST, released NULLS LAST, title NULLS LAST
               ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING))"""

DUPLICATE_NODES = f"""
WITH {MOVIES_CTE}, {GENRES_CTE}, {PEOPLE_CTE}, {_ALL_NODES_CTE}
SELECT id, label, display, winner_label, label <> winner_label AS cross_label FROM ranked WHERE rn > 1"""

IGNORED_CREDIT_CATEGORIES = f"""
SELECT category, count(*) AS rows, count(DISTINCT tconst) AS titles
FROM title_principals WHERE category IS NULL OR category NOT IN {_MAPPED} GROUP BY category"""

_KEYED_NODES_CTE = f"""keyed AS (
  SELECT DISTINCT {_mid('tconst')} AS id, 'Movie' AS label, tconst AS key FROM title_basics
  UNION
  SELECT {_hash('g')}, 'Genre', g FROM (SELECT DISTINCT g FROM title_basics, unnest({_list('genres')}) AS u(g))
  UNION
  SELECT DISTINCT {_pid('nconst')}, 'Person', nconst FROM name_basics)"""

ID_COLLISIONS = f"""
WITH {_KEYED_NODES_CTE}
SELECT id, list_sort(list(DISTINCT label)) AS labels, list_sort(list(DISTINCT key)) AS keys
FROM keyed GROUP BY id HAVING count(DISTINCT label) >= 2"""

UNPADDED_KEY_CLASHES = f"""
WITH texts AS (
  SELECT DISTINCT 'title' AS kind, tconst AS key, 'title_basics' AS tbl FROM title_basics
  UNION SELECT DISTINCT 'title', tconst, 'title_ratings' FROM title_ratings
  UNION SELECT DISTINCT 'title', tconst, 'title_principals' FROM title_principals
  UNION SELECT DISTINCT 'person', nconst, 'name_basics' FROM name_basics
  UNION SELECT DISTINCT 'person', nconst, 'title_principals' FROM title_principals),
ided AS (SELECT kind, key, tbl, CASE WHEN kind = 'title' THEN {_mid('key')} ELSE {_pid('key')} END AS id
         FROM texts)
SELECT kind, id, list_sort(list(DISTINCT key)) AS keys, list_sort(list(DISTINCT tbl)) AS tables
FROM ided GROUP BY kind, id HAVING count(DISTINCT key) >= 2"""

INPUT_VALIDATION = f"""
SELECT 'title_basics' AS table_name, unnest(['columns', 'key', 'typed:startYear', 'typed:endYear',
       'typed:runtimeMinutes']) AS "check", count(*) AS rows,
       unnest([0, count(*) FILTER (NOT {_key_ok('tconst', 'tt')}),
               count(*) FILTER (NOT {_int_ok('startYear')}), count(*) FILTER (NOT {_int_ok('endYear')}),
               count(*) FILTER (NOT {_int_ok('runtimeMinutes')})]) AS failing
FROM title_basics
UNION ALL
SELECT 'title_ratings', unnest(['columns', 'key', 'typed:averageRating', 'typed:numVotes']), count(*),
       unnest([0, count(*) FILTER (NOT {_key_ok('tconst', 'tt')}),
               count(*) FILTER (NOT {_float_ok('averageRating')}), count(*) FILTER (NOT {_int_ok('numVotes')})])
FROM title_ratings
UNION ALL
SELECT 'name_basics', unnest(['columns', 'key', 'typed:birthYear', 'typed:deathYear']), count(*),
       unnest([0, count(*) FILTER (NOT {_key_ok('nconst', 'nm')}),
               count(*) FILTER (NOT {_int_ok('birthYear')}), count(*) FILTER (NOT {_int_ok('deathYear')})])
FROM name_basics
UNION ALL
SELECT 'title_principals', unnest(['columns', 'key']), count(*),
       unnest([0, count(*) FILTER (NOT ({_key_ok('tconst', 'tt')} AND {_key_ok('nconst', 'nm')}))])
FROM title_principals"""

GRAPH_SCHEMA = """
SELECT * FROM (VALUES
  ('nodes', 'Movie', 'averageRating', 'float'), ('nodes', 'Movie', 'duration', 'int'),
  ('nodes', 'Movie', 'endDate', 'int'), ('nodes', 'Movie', 'isAdult', 'boolean'),
  ('nodes', 'Movie', 'numVotes', 'int'), ('nodes', 'Movie', 'released', 'int'),
  ('nodes', 'Movie', 'title', 'string'), ('nodes', 'Genre', 'name', 'string'),
  ('nodes', 'Person', 'birth', 'int'), ('nodes', 'Person', 'death', 'int'), ('nodes', 'Person', 'name', 'string'),
  ('relationships', 'ACTED_IN', 'roles', 'string[]'), ('relationships', 'IN_GENRE', NULL, NULL),
  ('relationships', 'PRODUCED', NULL, NULL), ('relationships', 'DIRECTED', NULL, NULL),
  ('relationships', 'COMPOSED', NULL, NULL), ('relationships', 'EDITED', NULL, NULL),
  ('relationships', 'CINEMATOGRAPHED', NULL, NULL), ('relationships', 'WRITTEN', NULL, NULL))
  AS t(kind, name, property, type)
WHERE (SELECT count(*) FROM title_basics) >= 0"""

_PERSON_LABELS = f"""labelled AS (
  SELECT {_pid('nconst')} AS id, {_miss('primaryName')} AS name, {_int('birthYear')} AS birth,
         list_filter(['Actor', 'Director', 'Person', 'Writer'], lambda l:
           l = 'Person'
           OR (l = 'Actor' AND coalesce(list_has_any({_list('primaryProfession')}, ['actor', 'actress']), false))
           OR (l = 'Director' AND coalesce(list_contains({_list('primaryProfession')}, 'director'), false))
           OR (l = 'Writer' AND coalesce(list_contains({_list('primaryProfession')}, 'writer'), false))) AS labels
  FROM name_basics)"""

PROFESSION_LABELLED_PEOPLE = f"""
WITH {_PERSON_LABELS}
SELECT id, name FROM labelled WHERE labels = ['Actor', 'Person']"""

MULTILABEL_PERSON_EXPORT = f"""
WITH {_PERSON_LABELS}
SELECT array_to_string(labels, '_') AS folder, array_to_string(labels, '|') AS labels, count(*) AS rows
FROM labelled GROUP BY labels"""

_HEADERS = {
    "Movie": ":ID,averageRating:float,duration:int,endDate:int,isAdult:boolean,numVotes:int,released:int,"
             "title:string,:LABEL",
    "Genre": ":ID,name:string,:LABEL",
    "Person": ":ID,birth:int,death:int,name:string,:LABEL",
    "ACTED_IN": ":START_ID,:END_ID,roles:string[],:TYPE",
}


def _header(folder: str) -> str:
    return _HEADERS.get(folder, ":START_ID,:END_ID,:TYPE")


_FOLDERS = ["Movie", "Genre", "Person", "IN_GENRE", "ACTED_IN", "PRODUCED", "DIRECTED", "COMPOSED", "EDITED",
            "CINEMATOGRAPHED", "WRITTEN"]
_FOLDER_VALUES = ", ".join(
    f"('{f}', '{'nodes' if f in ('Movie', 'Genre', 'Person') else 'relationships'}', '{_header(f)}')"
    for f in _FOLDERS)

FILM_GRAPH_BUNDLE = f"""
WITH {MOVIES_CTE}, {GENRES_CTE}, {PEOPLE_CTE}, {CREDITS_CTE}, {IN_GENRE_CTE}, {RELS_CTE},
counts AS (SELECT 'Movie' AS folder, count(*) AS n FROM movies UNION ALL SELECT 'Genre', count(*) FROM genres
           UNION ALL SELECT 'Person', count(*) FROM people
           UNION ALL SELECT rel_type, count(*) FROM rels GROUP BY rel_type),
folders AS (SELECT * FROM (VALUES {_FOLDER_VALUES}) AS t(folder, kind, header))
SELECT f.folder, f.kind, f.header, coalesce(c.n, 0) AS rows FROM folders f LEFT JOIN counts c USING (folder)"""

FILM_GRAPH_BUNDLE_CLEAN = f"""
WITH {MOVIES_CTE}, {GENRES_CTE}, {PEOPLE_CTE}, {NODE_IDS_CTE}, {CREDITS_CTE}, {IN_GENRE_CTE}, {RELS_CTE},
{_ALL_NODES_CTE.replace('all_nodes AS', 'all_nodes AS', 1)},
node_counts AS (SELECT label AS folder, count(*) FILTER (rn = 1) AS kept, count(*) FILTER (rn > 1) AS rejected
                FROM ranked GROUP BY label),
rel_counts AS (SELECT r.rel_type AS folder,
                      count(*) FILTER (s.id IS NOT NULL AND d.id IS NOT NULL) AS kept,
                      count(*) FILTER (s.id IS NULL OR d.id IS NULL) AS rejected
               FROM rels r LEFT JOIN node_ids s ON r.src = s.id LEFT JOIN node_ids d ON r.dst = d.id
               GROUP BY r.rel_type),
counts AS (SELECT * FROM node_counts UNION ALL SELECT * FROM rel_counts),
folders AS (SELECT * FROM (VALUES {_FOLDER_VALUES}) AS t(folder, kind, header))
SELECT f.folder, f.kind, f.header, coalesce(c.kept, 0) AS rows, coalesce(c.rejected, 0) AS rejected
FROM folders f LEFT JOIN counts c USING (folder)"""

BUNDLE_ROUNDTRIP_DIFF = """
SELECT CAST(NULL AS VARCHAR) AS side, CAST(NULL AS VARCHAR) AS folder, CAST(NULL AS VARCHAR) AS line
FROM title_basics WHERE false"""

# The same node and genre rows as of the earlier release, under names with old_.
_OLD = [(n, f"old_{n}") for n in ("movies", "genres", "people", "in_genre", "node_ids", "all_nodes", "ranked", "rels")]


def _earlier(ctes: str) -> str:
    for name, old in [("title_basics", "title_basics_prev"), ("name_basics", "name_basics_prev"), *_OLD]:
        column = "(?<!nullif[(])(?<!match[(])(?<!replace[(])" if name == "genres" else ""  # also a column's name
        ctes = re.sub(rf"{column}\b{name}\b", old, ctes)
    return ctes


_RELEASE = f"{MOVIES_CTE}, {GENRES_CTE}, {PEOPLE_CTE}, {IN_GENRE_CTE}, {RELS_CTE}, {NODE_IDS_CTE}, " + \
    _ALL_NODES_CTE.replace("SELECT id, label, display,", "SELECT *, CAST(all_nodes AS VARCHAR) AS line,")
_BOTH_RELEASES = f"{CREDITS_CTE}, {_RELEASE}, {_earlier(_RELEASE)}"

BUNDLE_CHANGED_FOLDERS = f"""
WITH {_BOTH_RELEASES},
lines AS (""" + " UNION ALL ".join(
    f"SELECT '{folder}' AS folder, CAST(x AS VARCHAR) AS line, {n} AS n FROM {old}{table} AS x"
    for folder, table in [("Movie", "movies"), ("Genre", "genres"), ("Person", "people"), ("IN_GENRE", "in_genre")]
    for n, old in [(1, ""), (-1, "old_")]) + f"""),
d AS (SELECT folder, line, sum(n) AS n FROM lines GROUP BY ALL),
folders AS (SELECT * FROM (VALUES {_FOLDER_VALUES}) AS t(folder, kind, header))
SELECT folder, coalesce(sum(abs(n)), 0) > 0 AS changed, CAST(coalesce(sum(greatest(n, 0)), 0) AS BIGINT) AS added,
       CAST(coalesce(sum(greatest(-n, 0)), 0) AS BIGINT) AS removed
FROM folders LEFT JOIN d USING (folder) GROUP BY folder"""

FILM_GRAPH_DELTA = f"""
WITH {_BOTH_RELEASES},
n AS (SELECT * FROM ranked WHERE rn = 1), o AS (SELECT * FROM old_ranked WHERE rn = 1),
r AS (SELECT rel_type, src, dst, sum(s) AS s FROM (
        SELECT *, 1 AS s FROM rels WHERE src IN (FROM node_ids) AND dst IN (FROM node_ids) UNION ALL
        SELECT *, -1 FROM old_rels WHERE src IN (FROM old_node_ids) AND dst IN (FROM old_node_ids)) GROUP BY ALL)
SELECT coalesce(n.label, o.label) AS folder,
       CASE WHEN o.id IS NULL THEN 'add' WHEN n.id IS NULL THEN 'remove' ELSE 'change' END AS action,
       coalesce(n.id, o.id) AS node_id, NULL::BIGINT AS start_id, NULL::BIGINT AS end_id
FROM n FULL JOIN o ON n.id = o.id AND n.label = o.label WHERE n.line IS DISTINCT FROM o.line
UNION ALL
SELECT rel_type, CASE WHEN s > 0 THEN 'add' ELSE 'remove' END, NULL, src, dst
FROM (SELECT *, unnest(range(CAST(abs(s) AS BIGINT))) FROM r WHERE s <> 0)"""

FEATURE_FILM_BUNDLE = f"""
WITH {CREDITS_CTE}, {_RELEASE},
n AS (SELECT id, label FROM ranked WHERE rn = 1),
films AS (SELECT id FROM n WHERE label = 'Movie'
          AND id IN (SELECT {_mid('tconst')} FROM title_basics WHERE titleType = 'movie')),
k AS (SELECT *, CASE rel_type WHEN 'IN_GENRE' THEN src ELSE dst END AS film,
             CASE rel_type WHEN 'IN_GENRE' THEN dst ELSE src END AS other FROM rels),
kept AS (SELECT * FROM k WHERE film IN (FROM films) AND other IN (SELECT id FROM n)),
counts AS (SELECT label AS folder, count(*) AS c FROM n
           WHERE id IN (FROM films) OR id IN (SELECT other FROM kept) GROUP BY label
           UNION ALL SELECT rel_type, count(*) FROM kept GROUP BY rel_type),
folders AS (SELECT * FROM (VALUES {_FOLDER_VALUES}) AS t(folder, kind, header))
SELECT folder, kind, header, coalesce(c, 0) AS rows FROM folders LEFT JOIN counts USING (folder)"""

PERSON_CAREER_GAPS = f"""
WITH {CREDITS_CTE},
y AS (SELECT DISTINCT person_id, {_int('startYear')} AS year
      FROM credits JOIN title_basics ON movie_id = {_mid('title_basics.tconst')} WHERE {_miss('startYear')} IS NOT NULL),
g AS (SELECT person_id, year AS to_year, lag(year) OVER (PARTITION BY person_id ORDER BY year) AS from_year FROM y)
SELECT person_id, to_year - from_year AS gap, from_year, to_year FROM g WHERE from_year IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY person_id ORDER BY to_year - from_year DESC, from_year) = 1"""

TITLE_EPISODE_ROLLUP = f"""
WITH {CREDITS_CTE},
e AS (SELECT DISTINCT {_mid('parentTconst')} AS series_id, {_mid('tconst')} AS movie_id FROM title_episode),
t AS (SELECT * FROM e UNION SELECT series_id, series_id FROM e),
c AS (SELECT series_id, count(DISTINCT (movie_id, person_id, rel_type)) AS title_credits,
             count(DISTINCT (person_id, rel_type)) AS series_credits, count(DISTINCT person_id) AS people
      FROM t JOIN credits USING (movie_id) GROUP BY series_id)
SELECT series_id, count(*) AS episodes, coalesce(any_value(title_credits), 0) AS title_credits,
       coalesce(any_value(series_credits), 0) AS series_credits, coalesce(any_value(people), 0) AS people
FROM e LEFT JOIN c USING (series_id) GROUP BY series_id"""

ORPHAN_RATINGS = """
SELECT r.tconst, r.averageRating, r.numVotes FROM title_ratings r
WHERE NOT EXISTS (SELECT 1 FROM title_basics t WHERE t.tconst = r.tconst)"""

UNRATED_TITLE_SHARE = f"""
WITH t AS (SELECT DISTINCT tconst, {_miss('titleType')} AS titleType FROM title_basics),
r AS (SELECT DISTINCT tconst FROM title_ratings)
SELECT titleType, count(*) AS titles, count(r.tconst) AS rated, count(*) - count(r.tconst) AS unrated,
       count(r.tconst) / count(*) AS rated_share
FROM t LEFT JOIN r USING (tconst) GROUP BY titleType"""

REPEATED_CREDIT_ROWS = """
SELECT tconst, ordering, nconst, category, job, characters, count(*) AS copies
FROM title_principals GROUP BY ALL HAVING count(*) >= 2"""

GENRE_COOCCURRENCE = f"""
WITH {MOVIE_GENRES_CTE}
SELECT a.genre AS genre_a, b.genre AS genre_b, count(*) AS titles
FROM movie_genres a JOIN movie_genres b ON a.movie_id = b.movie_id AND a.genre < b.genre
GROUP BY a.genre, b.genre"""

DEGREE_DISTRIBUTION = f"""
WITH {CREDITS_CTE},
p AS (SELECT DISTINCT {_pid('nconst')} AS id FROM name_basics),
d AS (SELECT person_id AS id, count(*) AS degree FROM credits GROUP BY person_id)
SELECT coalesce(d.degree, 0) AS degree, count(*) AS people FROM p LEFT JOIN d USING (id) GROUP BY 1"""

ISOLATED_PEOPLE = f"""
WITH {CREDITS_CTE}
SELECT {_pid('nconst')} AS id, min(nconst) AS nconst FROM name_basics GROUP BY 1
HAVING {_pid('min(nconst)')} NOT IN (SELECT person_id FROM credits)"""

TITLES_WITHOUT_CREDITS = f"""
WITH {CREDITS_CTE}
SELECT {_mid('tconst')} AS id, min({_miss('titleType')}) AS titleType FROM title_basics GROUP BY 1
HAVING {_mid('min(tconst)')} NOT IN (SELECT movie_id FROM credits)"""

KNOWN_FOR_WITHOUT_CREDIT = f"""
SELECT DISTINCT person_id, movie_id FROM ({KNOWN_FOR_PAIRS})
EXCEPT
SELECT {_pid('nconst')}, {_mid('tconst')} FROM title_principals"""

GENRE_TITLE_COUNTS = f"""
WITH {MOVIE_GENRES_CTE} SELECT genre, count(*) AS titles FROM movie_genres GROUP BY genre"""

GENRE_RATING_STATS = f"""
WITH {MOVIE_GENRES_CTE},
r AS (SELECT DISTINCT {_mid('tconst')} AS movie_id, {_float('averageRating')} AS rating,
             {_int('numVotes')} AS votes FROM title_ratings
      WHERE {_miss('averageRating')} IS NOT NULL AND {_miss('numVotes')} IS NOT NULL)
SELECT genre, count(DISTINCT movie_id) AS rated_titles, sum(votes) AS votes,
       sum(CAST(rating AS DOUBLE) * votes) / nullif(sum(votes), 0) AS weighted_rating,
       avg(CAST(rating AS DOUBLE)) AS mean_rating
FROM movie_genres JOIN r USING (movie_id) GROUP BY genre"""

TOP_RATED_PER_GENRE = f"""
WITH {MOVIE_GENRES_CTE},
r AS (SELECT {_mid('tconst')} AS movie_id, {_float('averageRating')} AS rating, {_int('numVotes')} AS votes
      FROM title_ratings WHERE {_miss('averageRating')} IS NOT NULL),
best AS (SELECT movie_id, rating, votes FROM (
           SELECT *, row_number() OVER (PARTITION BY movie_id ORDER BY rating DESC, votes DESC NULLS LAST) AS k
           FROM r) WHERE k = 1 AND votes >= 1000),
ranked AS (SELECT genre, movie_id, rating, votes,
                  row_number() OVER (PARTITION BY genre ORDER BY rating DESC, votes DESC, movie_id) AS rank
           FROM movie_genres JOIN best USING (movie_id))
SELECT genre, CAST(rank AS INTEGER) AS rank, movie_id, rating AS averageRating, votes AS numVotes
FROM ranked WHERE rank <= 10"""

PERSON_CREDIT_COUNTS = f"""
WITH {CREDITS_CTE}
SELECT person_id, rel_type, count(*) AS credits, count(DISTINCT movie_id) AS titles
FROM credits GROUP BY person_id, rel_type"""

MOVIE_CREDIT_COUNTS = f"""
WITH {CREDITS_CTE}
SELECT movie_id, count(*) AS credits,
       count(DISTINCT person_id) FILTER (rel_type = 'ACTED_IN') AS "cast",
       count(DISTINCT person_id) FILTER (rel_type <> 'ACTED_IN') AS crew,
       count(DISTINCT person_id) AS people
FROM credits GROUP BY movie_id"""

COSTAR_PAIRS = f"""
WITH {CREDITS_CTE}, {ACTED_CTE}
SELECT a.person_id AS person_a, b.person_id AS person_b, count(*) AS shared
FROM acted a JOIN acted b ON a.movie_id = b.movie_id AND a.person_id < b.person_id
GROUP BY 1, 2"""

DIRECTOR_ACTOR_PAIRS = f"""
WITH {CREDITS_CTE}, {ACTED_CTE},
d AS (SELECT DISTINCT person_id, movie_id FROM credits WHERE rel_type = 'DIRECTED')
SELECT d.person_id AS director_id, a.person_id AS actor_id, count(*) AS shared
FROM d JOIN acted a USING (movie_id) GROUP BY 1, 2"""

PERSON_GENRE_PROFILE = f"""
WITH {CREDITS_CTE}, {CREDITED_CTE}, {MOVIE_GENRES_CTE}
SELECT person_id, genre, count(*) AS titles FROM credited JOIN movie_genres USING (movie_id) GROUP BY 1, 2"""

CAREER_SPANS = f"""
WITH {CREDITS_CTE}, {CREDITED_CTE},
y AS (SELECT DISTINCT {_mid('tconst')} AS movie_id, {_int('startYear')} AS year FROM title_basics
      WHERE {_miss('startYear')} IS NOT NULL)
SELECT person_id, min(year) AS first_year, max(year) AS last_year, count(DISTINCT movie_id) AS titles,
       max(year) - min(year) AS span
FROM credited JOIN y USING (movie_id) GROUP BY person_id"""

DECADE_GENRE_TREND = f"""
WITH {MOVIE_GENRES_CTE},
d AS (SELECT DISTINCT {_mid('tconst')} AS movie_id, {_int('startYear')} - {_int('startYear')} % 10 AS decade
      FROM title_basics WHERE {_miss('startYear')} IS NOT NULL),
n AS (SELECT decade, count(DISTINCT movie_id) AS total FROM d GROUP BY decade)
SELECT decade, genre, count(DISTINCT movie_id) AS titles, count(DISTINCT movie_id) / any_value(total) AS share
FROM d JOIN movie_genres USING (movie_id) JOIN n USING (decade) GROUP BY decade, genre"""

GENRE_SIMILARITY = f"""
WITH {CREDITS_CTE}, {CREDITED_CTE}, {MOVIE_GENRES_CTE},
pg AS (SELECT DISTINCT genre, person_id FROM credited JOIN movie_genres USING (movie_id)),
sz AS (SELECT genre, count(*) AS n FROM pg GROUP BY genre),
c AS (SELECT a.genre AS genre_a, b.genre AS genre_b, count(*) AS common
      FROM pg a JOIN pg b ON a.person_id = b.person_id AND a.genre < b.genre GROUP BY 1, 2)
SELECT genre_a, genre_b, common, common / (sa.n + sb.n - common) AS jaccard
FROM c JOIN sz sa ON sa.genre = genre_a JOIN sz sb ON sb.genre = genre_b"""

HEAVY_HITTER_PEOPLE = f"""
WITH {CREDITS_CTE},
c AS (SELECT person_id, count(*) AS credits FROM credits GROUP BY person_id),
t AS (SELECT count(*) AS total FROM credits)
SELECT person_id, credits, credits / total AS share FROM c, t WHERE credits >= 0.005 * total"""

RATING_UPDATE_DEDUPE = f"WITH {FEED_CTE} SELECT * FROM feed"

RATING_UPDATES_DAILY = f"""
WITH {FEED_CTE}
SELECT {_utc_day('observed_at')} AS day, count(*) AS observations, count(DISTINCT tconst) AS titles,
       count(*) FILTER (NOT {_VALID}) AS invalid
FROM feed GROUP BY 1"""

LATE_UPDATES = f"""
WITH {FEED_CTE}
SELECT x.update_id, x.tconst, x.observed_at, x.received_at, count(*) AS overtaken
FROM feed x JOIN feed y ON x.tconst = y.tconst AND y.observed_at > x.observed_at AND y.received_at < x.received_at
GROUP BY x.update_id, x.tconst, x.observed_at, x.received_at"""

VOTE_GAIN_PER_TITLE = f"""
WITH {FEED_CTE}, {VALID_FEED_CTE},
o AS (SELECT *, row_number() OVER (PARTITION BY tconst ORDER BY observed_at, update_id) AS a,
             row_number() OVER (PARTITION BY tconst ORDER BY observed_at DESC, update_id DESC) AS z,
             count(*) OVER (PARTITION BY tconst) AS n FROM valid)
SELECT f.tconst, f.votes AS first_votes, l.votes AS last_votes, l.votes - f.votes AS gain, f.n AS observations,
       f.observed_at AS first_at, l.observed_at AS last_at
FROM o f JOIN o l ON f.tconst = l.tconst AND f.a = 1 AND l.z = 1 WHERE f.n >= 2"""

TRENDING_TITLES_DAILY = f"""
WITH {FEED_CTE}, {VALID_FEED_CTE},
g AS (SELECT {_utc_day('observed_at')} AS day, tconst, max(votes) - min(votes) AS gain FROM valid
      GROUP BY 1, 2 HAVING count(*) >= 2),
r AS (SELECT *, row_number() OVER (PARTITION BY day ORDER BY gain DESC, tconst) AS rank FROM g)
SELECT day, CAST(rank AS INTEGER) AS rank, tconst, gain FROM r WHERE rank <= 10"""

RATING_CHANGE_EVENTS = f"""
WITH {FEED_CTE}, {VALID_FEED_CTE},
l AS (SELECT *, lag(rating) OVER (PARTITION BY tconst ORDER BY observed_at, update_id) AS old_rating FROM valid)
SELECT update_id, tconst, observed_at, old_rating, rating AS new_rating FROM l
WHERE old_rating IS NOT NULL AND old_rating <> rating"""

RATING_UPDATE_STREAM = f"""
WITH {FEED_CTE}, {VALID_FEED_CTE},
o AS (SELECT *, row_number() OVER (PARTITION BY tconst ORDER BY observed_at DESC, update_id DESC) AS k,
             count(*) OVER (PARTITION BY tconst) AS n FROM valid)
SELECT tconst, {_mid('tconst')} AS movie_id, rating AS averageRating, CAST(votes AS INTEGER) AS numVotes,
       observed_at, n AS observations
FROM o WHERE k = 1"""

MOVIE_RATING_MERGE = f"""
WITH {MOVIES_CTE}, {FEED_CTE}, {VALID_FEED_CTE},
o AS (SELECT *, row_number() OVER (PARTITION BY tconst ORDER BY observed_at DESC, update_id DESC) AS k FROM valid),
s AS (SELECT {_mid('tconst')} AS id, observed_at, update_id, rating, CAST(votes AS INTEGER) AS votes FROM o WHERE k = 1),
b AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY observed_at DESC, update_id DESC) AS k
                     FROM s) WHERE k = 1)
SELECT m.id, released, endDate, isAdult, title, duration,
       CASE WHEN b.id IS NOT NULL THEN b.rating ELSE m.averageRating END AS averageRating,
       CASE WHEN b.id IS NOT NULL THEN b.votes ELSE m.numVotes END AS numVotes
FROM movies m LEFT JOIN b ON m.id = b.id"""

RATING_FEED_BACKFILL = f"""
WITH s AS ({RATING_UPDATE_STREAM})
SELECT tconst, averageRating, numVotes, observed_at, observations, averageRating AS state_averageRating,
       numVotes AS state_numVotes, observed_at AS state_observed_at, observations AS state_observations,
       false AS drifted
FROM s"""

BUNDLE_RATING_REFRESH = f"""
WITH {FEED_CTE}, {VALID_FEED_CTE}, {MOVIES_CTE},
s AS (SELECT {_mid('tconst')} AS id, rating, CAST(votes AS INTEGER) AS votes FROM valid
      QUALIFY row_number() OVER (PARTITION BY {_mid('tconst')} ORDER BY observed_at DESC, update_id DESC) = 1)
SELECT id AS movie_id, averageRating AS old_averageRating, numVotes AS old_numVotes, rating AS averageRating,
       votes AS numVotes
FROM movies JOIN s USING (id)
WHERE averageRating IS DISTINCT FROM rating OR numVotes IS DISTINCT FROM votes"""

TITLE_SIMILARITY_BY_CAST = f"""
WITH {CREDITS_CTE}, {ACTED_CTE},
size AS (SELECT movie_id, count(*) AS n FROM acted GROUP BY movie_id),
pairs AS (SELECT a.movie_id AS m, b.movie_id AS o, count(*) AS common
          FROM acted a JOIN acted b ON a.person_id = b.person_id AND a.movie_id <> b.movie_id GROUP BY 1, 2),
scored AS (SELECT m, o, common, common / (sm.n + so.n - common) AS jaccard
           FROM pairs JOIN size sm ON sm.movie_id = m JOIN size so ON so.movie_id = o),
ranked AS (SELECT *, row_number() OVER (PARTITION BY m ORDER BY jaccard DESC, o) AS rank FROM scored)
SELECT m AS movie_id, CAST(rank AS INTEGER) AS rank, o AS other_id, common, jaccard FROM ranked WHERE rank <= 5"""

COSTAR_TRIANGLES = f"""
WITH {CREDITS_CTE}, {ACTED_CTE},
e AS (SELECT DISTINCT a.person_id AS x, b.person_id AS y FROM acted a JOIN acted b
      ON a.movie_id = b.movie_id AND a.person_id < b.person_id),
nb AS (SELECT x AS u, y AS v FROM e UNION ALL SELECT y, x FROM e),
deg AS (SELECT u, count(*) AS degree FROM nb GROUP BY u),
tri AS (SELECT e1.x AS a, e1.y AS b, e2.y AS c FROM e e1 JOIN e e2 ON e1.x = e2.x AND e1.y < e2.y
        JOIN e e3 ON e3.x = e1.y AND e3.y = e2.y),
corners AS (SELECT a AS u FROM tri UNION ALL SELECT b FROM tri UNION ALL SELECT c FROM tri)
SELECT deg.u AS person_id, degree, coalesce(t.n, 0) AS triangles
FROM deg LEFT JOIN (SELECT u, count(*) AS n FROM corners GROUP BY u) t USING (u)"""

RELATIONSHIP_PROFILE = f"""
WITH {MOVIES_CTE}, {GENRES_CTE}, {PEOPLE_CTE}, {NODE_IDS_CTE}, {CREDITS_CTE}, {IN_GENRE_CTE}, {RELS_CTE},
f AS (SELECT r.rel_type, r.src, r.dst, s.id IS NULL OR d.id IS NULL AS dangling
      FROM rels r LEFT JOIN node_ids s ON r.src = s.id LEFT JOIN node_ids d ON r.dst = d.id)
SELECT rel_type, count(*) AS rows, count(DISTINCT src) AS distinct_starts, count(DISTINCT dst) AS distinct_ends,
       count(*) - count(DISTINCT (src, dst)) AS parallel, count(*) FILTER (dangling) AS dangling
FROM f GROUP BY rel_type"""

NODE_PROPERTY_FILL = f"""
WITH {MOVIES_CTE}, {GENRES_CTE}, {PEOPLE_CTE}
SELECT 'Movie' AS label, unnest(['released', 'endDate', 'isAdult', 'title', 'duration', 'averageRating',
       'numVotes']) AS property, count(*) AS rows,
       unnest([count(released), count(endDate), count(isAdult), count(title), count(duration),
               count(averageRating), count(numVotes)]) AS filled FROM movies
UNION ALL
SELECT 'Genre', 'name', count(*), count(name) FROM genres
UNION ALL
SELECT 'Person', unnest(['birth', 'death', 'name']), count(*), unnest([count(birth), count(death), count(name)])
FROM people"""

SEPARATION_DEGREES = f"""
WITH RECURSIVE {CREDITS_CTE},
links AS (SELECT DISTINCT person_id AS p, movie_id AS m FROM credits),
adj AS (SELECT DISTINCT a.p AS x, b.p AS y FROM links a JOIN links b ON a.m = b.m AND a.p <> b.p),
bfs(person_id, hops) USING KEY (person_id) AS (
  SELECT 200000001::BIGINT, 0
  UNION
  SELECT adj.y, min(bfs.hops) + 1 FROM bfs JOIN adj ON adj.x = bfs.person_id
  LEFT JOIN recurring.bfs AS seen ON seen.person_id = adj.y
  WHERE seen.person_id IS NULL GROUP BY adj.y)
SELECT person_id, CAST(hops AS INTEGER) AS hops FROM bfs"""

COLLABORATION_COMPONENTS = f"""
WITH RECURSIVE {CREDITS_CTE},
vertices AS (SELECT {_mid('tconst')} AS id FROM title_basics UNION SELECT {_pid('nconst')} FROM name_basics
             UNION SELECT person_id FROM credits UNION SELECT movie_id FROM credits),
edges AS (SELECT DISTINCT person_id AS u, movie_id AS v FROM credits
          UNION SELECT DISTINCT movie_id, person_id FROM credits),
cc(id, component) USING KEY (id) AS (
  SELECT id, id FROM vertices
  UNION
  SELECT e.v, min(cc.component) FROM cc JOIN edges e ON e.u = cc.id
  JOIN recurring.cc AS r ON r.id = e.v
  GROUP BY e.v HAVING min(cc.component) < min(r.component))
SELECT id, component FROM cc"""

# Query name -> reference SQL.
REFERENCE_SQL = {
    "typed_titles": TYPED_TITLES,
    "namespaced_ids": NAMESPACED_IDS,
    "profession_ids": PROFESSION_IDS,
    "known_for_pairs": KNOWN_FOR_PAIRS,
    "surrogate_rel_ids": SURROGATE_REL_IDS,
    "movie_nodes": MOVIE_NODES,
    "genre_nodes": GENRE_NODES,
    "person_nodes": PERSON_NODES,
    "in_genre_rels": IN_GENRE_RELS,
    "acted_in_rels": ACTED_IN_RELS,
    "acted_in_roles_flat": ACTED_IN_ROLES_FLAT,
    "acted_in_roles_json": ACTED_IN_ROLES_JSON,
    "crew_credit_rels": CREW_CREDIT_RELS,
    "malformed_rows": MALFORMED_ROWS,
    "dangling_rels": DANGLING_RELS,
    "duplicate_nodes": DUPLICATE_NODES,
    "ignored_credit_categories": IGNORED_CREDIT_CATEGORIES,
    "id_collisions": ID_COLLISIONS,
    "unpadded_key_clashes": UNPADDED_KEY_CLASHES,
    "input_validation": INPUT_VALIDATION,
    "graph_schema": GRAPH_SCHEMA,
    "profession_labelled_people": PROFESSION_LABELLED_PEOPLE,
    "person_career_gaps": PERSON_CAREER_GAPS,
    "title_episode_rollup": TITLE_EPISODE_ROLLUP,
    "orphan_ratings": ORPHAN_RATINGS,
    "unrated_title_share": UNRATED_TITLE_SHARE,
    "repeated_credit_rows": REPEATED_CREDIT_ROWS,
    "genre_cooccurrence": GENRE_COOCCURRENCE,
    "degree_distribution": DEGREE_DISTRIBUTION,
    "isolated_people": ISOLATED_PEOPLE,
    "titles_without_credits": TITLES_WITHOUT_CREDITS,
    "known_for_without_credit": KNOWN_FOR_WITHOUT_CREDIT,
    "genre_title_counts": GENRE_TITLE_COUNTS,
    "genre_rating_stats": GENRE_RATING_STATS,
    "top_rated_per_genre": TOP_RATED_PER_GENRE,
    "person_credit_counts": PERSON_CREDIT_COUNTS,
    "movie_credit_counts": MOVIE_CREDIT_COUNTS,
    "costar_pairs": COSTAR_PAIRS,
    "director_actor_pairs": DIRECTOR_ACTOR_PAIRS,
    "person_genre_profile": PERSON_GENRE_PROFILE,
    "career_spans": CAREER_SPANS,
    "decade_genre_trend": DECADE_GENRE_TREND,
    "genre_similarity": GENRE_SIMILARITY,
    "heavy_hitter_people": HEAVY_HITTER_PEOPLE,
    "relationship_profile": RELATIONSHIP_PROFILE,
    "node_property_fill": NODE_PROPERTY_FILL,
}
