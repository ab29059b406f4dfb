"""Plan shape: pruned, pushed-down scans, one shuffle per aggregate, no Python."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from reelstats.operators import audience, networks, pages, quality, reports, reviews
from reelstats.plans import jobs
from reelstats.sources import catalogue as cat

from .conftest import table_dir

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture()
def tables(spark, data_dir):
    folder = table_dir(data_dir, "sf0.01")
    return {"m": cat.movies(spark, folder), "g": cat.movie_genres(spark, folder),
            "a": cat.movie_actors(spark, folder), "r": cat.movie_reviews(spark, folder)}


@pytest.fixture()
def written(monkeypatch):
    """The plans of all tables that are written as Parquet."""
    plans, write = [], DataFrameWriter.parquet

    def parquet(self, path, *args, **kwargs):
        plans.append(_plan(self._df))
        return write(self, path, *args, **kwargs)
    monkeypatch.setattr(DataFrameWriter, "parquet", parquet)
    return plans


@pytest.fixture()
def no_small_tables(spark):
    """Joins are planned as for tables too large to broadcast."""
    name = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(name)
    spark.conf.set(name, "-1")
    yield
    spark.conf.set(name, before)


def test_aggregates_shuffle_once_without_python(tables):
    for df in (reports.yearly_rating(tables["m"]), reports.director_stats(tables["m"]),
               reports.genre_count(tables["g"]), reports.user_rating_dist(tables["r"])):
        plan = _plan(df)
        assert not any(node in plan for node in PYTHON_NODES)
        assert plan.count("Exchange hashpartitioning") == 1
        assert "partial_" in plan  # aggregated before the shuffle


def test_scan_reads_only_needed_columns(tables):
    plan = _plan(reports.yearly_rating(tables["m"]))
    assert "ReadSchema: struct<year:int,rating:double>" in plan
    assert "PushedFilters: [IsNotNull(year)" in plan


def test_reviews_reduced_before_meeting_films(tables):
    df = reviews.director_review_stats(tables["m"], tables["r"])
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    join_at = plan.index("Join Inner")
    # The aggregate over reviews sits below the join (further down the tree text).
    assert plan.find("Aggregate [movie_id", join_at) > join_at


def test_results_do_not_depend_on_partitioning(tables):
    one = reports.director_stats(tables["m"].coalesce(1))
    many = reports.director_stats(tables["m"].repartition(7))
    assert sorted(map(tuple, one.collect())) == sorted(map(tuple, many.collect()))
    a = quality.duplicate_reviews(tables["r"].repartition(3))
    b = quality.duplicate_reviews(tables["r"].repartition(11))
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))


def test_orphan_check_does_not_shuffle_child_rows(tables):
    df = quality.orphan_rows(tables["r"], tables["m"], "movie_reviews")
    df.count()
    plan = _plan(df)
    # Only the distinct film ids are shuffled; the rows meet a broadcast set.
    assert plan.count("Exchange hashpartitioning") <= 1
    assert "BroadcastHashJoin" in plan


def test_copy_search_shuffles_hashes_before_text(tables):
    df = quality.duplicate_reviews(tables["r"])
    df.count()
    plan = _plan(df)
    # The first shuffle is of content hashes; the text is grouped only after
    # the rows were matched against the repeated hashes.
    assert "Exchange hashpartitioning(_h" in plan
    assert "LeftSemi" in plan


def test_review_texts_are_counted_by_genre_unsorted(tables, written, no_small_tables):
    pages.genre_keywords(tables["g"], tables["r"])
    texts = [plan for plan in written if "review_content" in plan]
    assert texts and not any("SortMergeJoin" in plan or "Sort [movie_id" in plan for plan in texts)


@pytest.mark.parametrize("few", [0, 1000])
def test_reviews_are_judged_and_written_unsorted(spark, data_dir, tables, written, no_small_tables, monkeypatch, few):
    monkeypatch.setattr(quality, "FEW_FILMS", few)
    verdicts = jobs.quarantine_reviews(spark, table_dir(data_dir, "sf0.01"))
    texts = [plan for plan in written if "review_content" in plan]
    assert texts and not any("Sort" in plan for plan in texts)
    films = {r.movie_id for r in tables["m"].select("movie_id").collect()}
    missing = {r.id for r in tables["r"].select("id", "movie_id").collect() if r.movie_id not in films}
    assert {r.id for r in verdicts.where("reason = 'movie_missing'").collect()} == missing
    assert verdicts.count() == tables["r"].count()


def test_centrality_broadcasts_no_table(tables, written):
    result = networks.actor_centrality(tables["a"])
    assert len(written) > 5 and not any("Broadcast" in plan for plan in [*written, _plan(result)])


def test_recommendations_have_a_task_for_every_pair_of_blocks(spark, monkeypatch):
    rows = [(i, f"user {i:02}", [1.0 + i % 3, 0.5]) for i in range(40)]
    reviewers = spark.createDataFrame(rows, "reviewer long, user_name string, vector array<float>")
    films = spark.createDataFrame([(i, 100 + i, [i % 7 / 4, i % 5 / 8]) for i in range(30)],
                                  "film long, movie_id long, vector array<float>")
    seen = spark.createDataFrame([(i, i % 30, 5.0) for i in range(40)], "reviewer int, film int, score float")
    whole = sorted(map(tuple, audience.recommended_films(reviewers, films, seen).collect()))
    monkeypatch.setattr(audience, "REVIEWER_BLOCK", 2)
    monkeypatch.setattr(audience, "FILM_BLOCK", 4)
    parts = audience.recommended_films(reviewers, films, seen)
    assert re.search(r"hashpartitioning\(crowd#\d+, shelf#\d+, 160\)", _plan(parts))
    assert sorted(map(tuple, parts.collect())) == whole and len(whole) == 400
