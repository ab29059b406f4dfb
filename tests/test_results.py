"""Results of jobs that have no SQL: small hand-made tables, or a recomputation in pandas."""

import numpy as np
import pandas as pd
import pytest

from reelstats.operators import prediction
from reelstats.plans import jobs
from reelstats.schemas import MOVIE_REVIEWS, MOVIES
from reelstats.sinks.publish import read_published
from reelstats.sources import catalogue as cat
from reelstats.sources import dump

from .conftest import table_dir
from .test_models import _ridge


@pytest.fixture()
def films(spark, tmp_path):
    """Nine made-up films in three clear groups, with ids against the order of the groups."""
    measures = [(8.8, 1000), (9.0, 1200), (8.6, 900), (8.9, 900000), (9.1, 950000), (8.7, 880000),
                (3.0, 2000), (3.4, 1500), (2.8, 2500)]
    rows = [(90 - i, "m", 2000, "d", None, None, None, None, r, n, None, None, None, None, None)
            for i, (r, n) in enumerate(measures)]
    spark.createDataFrame(rows, MOVIES).write.parquet(str(tmp_path / "movies.parquet"))
    return str(tmp_path), {90 - i: (r, n, i // 3) for i, (r, n) in enumerate(measures)}


def test_cluster_reports(spark, films):
    folder, expected = films
    names = ["niche_high", "popular_high", "low_rated"]
    points = [(i, k, *expected[k], names[expected[k][2]]) for i, k in enumerate(sorted(expected), 1)]
    assert sorted(map(tuple, jobs.cluster_scatter_series(spark, folder).collect())) == points
    assert sorted(map(tuple, jobs.cluster_preview(spark, folder).collect())) == [p[:5] for p in points]
    labelled = {r.movie_id: r.segment for r in jobs.labelled_clusters(spark, folder).collect()}
    assert labelled == {p[1]: p[5] for p in points}
    centres = {r.cluster: r for r in jobs.kmeans_centroids(spark, folder).collect()}
    for c in range(3):
        members = [v for v in expected.values() if v[2] == c]
        assert centres[c].films == 3
        assert centres[c].mean_rating == pytest.approx(np.mean([m[0] for m in members]))
        assert centres[c].mean_rating_count == pytest.approx(np.mean([m[1] for m in members]))


def test_loading_counts_rows_and_orphans(spark, tmp_path):
    # Made-up uploads: two films, one file sent twice, and children with and without a film.
    head = ("movie_name,year,director,screenwriter,country,language,release_date,rating,"
            "rating_count,synopsis,duration,image_url,detail_url,video_url\n")
    film = '"a",2000,"d","w","c","l",2000-01-01,7.0,5,"s",90,i,d,v\n'
    rows = [(1, "movies", "m_1.csv", head + film), (2, "movies", "m_0.csv", head + film),
            (3, "movies", "m_1.csv", head + film),
            (4, "movie_actors", "a.csv", "movie_id,actor\n1,x\n2,y\n3,z\n"),
            (5, "movie_genres", "g.csv", "movie_id,genre\n-1,x\n\\N,y\n"),
            (6, "movie_reviews", "r.csv", "movie_id,user_name,review_content,user_rating\n")]
    spark.createDataFrame(rows, "file_id long, target string, file_name string, body string").write.parquet(
        str(tmp_path / "upload_files.parquet"))
    got = {r.table_name: (r.row_count, r.orphan_rows) for r in jobs.load_catalogue(spark, str(tmp_path)).collect()}
    assert got == {"movies": (2, 0), "movie_actors": (3, 1), "movie_genres": (2, 1), "movie_reviews": (0, 0)}


def test_prediction_reports(spark, data_dir):
    folder = table_dir(data_dir, "sf0.001")
    predicted = jobs.rating_predictions(spark, folder).toPandas().sort_values("movie_id")
    first = jobs.first_predictions(spark, folder).toPandas().sort_values("position")
    columns = ["movie_id", "actual_rating", "predicted_rating"]
    assert first["position"].tolist() == list(range(1, len(first) + 1))
    assert first[columns].values.tolist() == predicted[columns].head(100).values.tolist()

    tags = pd.read_parquet(f"{folder}/movie_genres.parquet")[["movie_id", "genre"]].dropna()
    tags = tags[tags["genre"] != ""].drop_duplicates().astype({"movie_id": "int64"})
    joined = predicted.merge(tags, on="movie_id")
    joined["error"] = (joined["predicted_rating"] - joined["actual_rating"]).abs()
    expected = joined.groupby("genre")["error"].agg(["size", "mean"])
    got = {r.genre: (r.films, r.mae) for r in jobs.prediction_error_by_genre(spark, folder).collect()}
    assert got == {g: (n, pytest.approx(m)) for g, n, m in expected.itertuples()}


def test_model_metrics_match_the_closed_form(spark, data_dir):
    folder = table_dir(data_dir, "sf0.001")
    model = prediction.RatingModel(cat.movies(spark, folder), cat.movie_genres(spark, folder))
    train = model.train.select("features", "rating").toPandas()
    model.release()
    x, y = np.array([v.toArray() for v in train["features"]]), train["rating"].to_numpy()
    w, b = _ridge(x, y)
    residual = y - x @ w - b
    got = dict(jobs.rating_model_metrics(spark, folder).collect())
    assert got["RMSE"] == pytest.approx(np.sqrt((residual ** 2).mean()), abs=1e-6)
    assert got["R2"] == pytest.approx(1 - (residual ** 2).sum() / ((y - y.mean()) ** 2).sum(), abs=1e-6)


def test_quarantine_tables_split_the_reviews(spark, data_dir):
    folder = table_dir(data_dir, "odd")
    verdicts = jobs.quarantine_reviews(spark, folder).toPandas()
    reviews = pd.read_parquet(f"{folder}/movie_reviews.parquet")
    films = set(pd.read_parquet(f"{folder}/movies.parquet")["movie_id"].dropna())
    good = reviews["movie_id"].isin(films) & reviews["user_rating"].between(0, 10)
    assert len(verdicts) == len(reviews)
    assert sorted(r.id for r in read_published(spark, "reviews_clean").collect()) == sorted(reviews["id"][good])
    bad = read_published(spark, "reviews_quarantine").toPandas()
    assert sorted(bad["id"]) == sorted(reviews["id"][~good]) and bad["reason"].notna().all()


def test_quarantine_without_valid_reviews_leaves_an_empty_table(spark, films):
    folder, _ = films
    (spark.createDataFrame([(1, 5, "u", "text", 8.0, None)], MOVIE_REVIEWS)
     .write.parquet(f"{folder}/movie_reviews.parquet"))
    assert [r.reason for r in jobs.quarantine_reviews(spark, folder).collect()] == ["movie_missing"]
    assert read_published(spark, "reviews_clean").count() == 0


def test_text_jobs_scan_their_own_files_only(spark, data_dir):
    lines = cat.export_lines(spark, table_dir(data_dir, "sf0.001"))
    plan = dump.dump_fields(lines, "movies")._jdf.queryExecution().executedPlan().toString()
    assert "StringStartsWith(file,movies/)" in plan


def test_jobs_leave_nothing_cached(spark, data_dir):
    folder = table_dir(data_dir, "sf0.001")
    spark.catalog.clearCache()
    before = spark.sparkContext._jsc.getPersistentRDDs().size()
    for job in (jobs.labelled_clusters, jobs.first_predictions, jobs.prediction_error_by_genre,
                jobs.rating_model_coefficients, jobs.upload_file_checks, jobs.load_movie_genres_csv,
                jobs.save_and_reload_models, jobs.export_results_csv):
        job(spark, folder).collect()
        assert spark.sparkContext._jsc.getPersistentRDDs().size() <= before, job.__name__
