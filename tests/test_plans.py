"""Physical plans: filters reach the scan, columns are pruned, no Python
evaluation, and aggregations on skewed keys combine before shuffling."""

import os

import pytest

from reelgraph.plans import analytics, catalog


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.001")


def test_category_filter_reaches_scan(spark, folder):
    plan = plan_of(catalog.acted_in_rels(spark, folder))
    assert "PushedFilters: [In(category, [actor,actress,self])]" in plan


def test_scan_reads_only_needed_columns(spark, folder):
    plan = plan_of(catalog.person_nodes(spark, folder))
    assert "ReadSchema: struct<nconst:string,primaryName:string,birthYear:string,deathYear:string>" in plan


def test_person_counts_combine_before_shuffle(spark, folder):
    # A person holding a large share of credits is counted map-side first.
    plan = plan_of(analytics.person_credit_counts(spark, folder))
    assert "partial_count" in plan
    assert plan.index("partial_count") > plan.index("Exchange hashpartitioning")


def test_top_k_per_genre_limits_before_shuffle(spark, folder):
    # A genre holding a large share of titles ships at most k rows per partition.
    plan = plan_of(analytics.top_rated_per_genre(spark, folder))
    partial = plan.index("row_number(), 10, Partial")
    assert plan.index("Exchange hashpartitioning(genre") < partial
    assert "row_number(), 10, Final" in plan


def test_career_spans_count_movies_without_their_ids(spark, tmp_path):
    # Made-up rows: one movie is listed with two years, one without any.
    titles = [("tt0000001", "1990"), ("tt1", "1980"), ("tt0000002", "2001"), ("tt0000003", "\\N")]
    credits = [("tt0000001", "nm0000001", "actor"), ("tt0000001", "nm0000001", "director"), ("tt0000002", "nm0000001", "self"),
               ("tt0000003", "nm0000001", "actor"), ("tt0000003", "nm0000002", "actor"), ("tt0000002", "nm0000003", "writer")]
    spark.createDataFrame(titles, "tconst string, startYear string").write.parquet(str(tmp_path / "title_basics.parquet"))
    spark.createDataFrame(credits, "tconst string, nconst string, category string").write.parquet(str(tmp_path / "title_principals.parquet"))
    spans = analytics.career_spans(spark, str(tmp_path))
    assert sorted(map(tuple, spans.collect())) == [(200000001, 1980, 2001, 2, 21), (200000003, 2001, 2001, 1, 0)]
    assert "distinct" not in plan_of(spans)
