"""Approximate jobs stay within their stated error against exact answers."""

import math
import os

import pytest

from reelgraph.plans import analytics
from reelgraph.plans.reference_sql import CREDITS_CTE, CREDITED_CTE, MOVIE_GENRES_CTE, _float, _mid

from compare import duck


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_dir):
    return os.path.join(data_dir, request.param)


def within_rank(value, sorted_values, q):
    n = len(sorted_values)
    lo = max(0, math.floor((q - 0.01) * n) - 1)
    hi = min(n - 1, math.ceil((q + 0.01) * n) - 1)
    return sorted_values[lo] - 1e-9 <= value <= sorted_values[hi] + 1e-9


def test_people_per_genre_within_five_percent(spark, folder):
    got = {r.genre: r.people for r in analytics.approx_people_per_genre(spark, folder).collect()}
    exact = dict(duck(folder).execute(f"""
        WITH {CREDITS_CTE}, {CREDITED_CTE}, {MOVIE_GENRES_CTE}
        SELECT genre, count(DISTINCT person_id) FROM credited JOIN movie_genres USING (movie_id) GROUP BY genre
    """).fetchall())
    assert set(got) == set(exact)
    for g, n in exact.items():
        assert abs(got[g] - n) <= 0.05 * n, g


def test_rating_quartiles_within_one_percent_rank(spark, folder):
    got = {r.genre: r for r in analytics.approx_rating_quantiles(spark, folder).collect()}
    rows = duck(folder).execute(f"""
        WITH {MOVIE_GENRES_CTE},
        r AS (SELECT {_mid('tconst')} AS movie_id, max({_float('averageRating')}) AS rating FROM title_ratings
              GROUP BY 1 HAVING max({_float('averageRating')}) IS NOT NULL)
        SELECT genre, list_sort(list(rating)) FROM movie_genres JOIN r USING (movie_id) GROUP BY genre
    """).fetchall()
    assert set(got) == {g for g, _ in rows}
    for g, ratings in rows:
        r = got[g]
        assert r.rated_titles == len(ratings)
        for q, v in [(0.25, r.p25), (0.5, r.p50), (0.75, r.p75)]:
            assert within_rank(v, ratings, q), (g, q)
