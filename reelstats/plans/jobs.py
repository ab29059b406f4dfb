"""Runnable jobs: each reads the catalogue under ``root`` and returns its result.

Every function here takes ``(spark, root)``, where ``root`` is the folder
holding the catalogue tables as ``<name>.parquet``. Jobs that publish or
save (result tables, models, text files) write below the shared folder
named by ``spark.checkpoint.dir`` and return what they wrote, read back.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.config import fresh_dir, shared_dir, subdir
from reelstats.functions.ids import small_positions, with_positions
from reelstats.operators import (approx, audience, copies, dump_reports, networks, pages, prediction, quality,
                                 reports, reviews, search, segmentation, sentiment, tuning)
from reelstats.plans import append, refresh
from reelstats.schemas import RESULTS, conform
from reelstats.sinks.publish import (current_folders, default_root, publish_outputs,
                                     publish_table, publish_tables, read_published)
from reelstats.sinks.text import write_tsv
from reelstats.sources import catalogue as cat
from reelstats.sources import dump, uploads


def _publish(spark: SparkSession, name: str, df: DataFrame) -> DataFrame:
    schema, keys = RESULTS[name]
    return publish_table(spark, name, conform(df, schema), keys)


# --- the published aggregates -------------------------------------------------

def yearly_rating(spark: SparkSession, root: str) -> DataFrame:
    """Mean rating per release year; published as table yearly_rating."""
    return _publish(spark, "yearly_rating", reports.yearly_rating(cat.movies(spark, root)))


def director_stats(spark: SparkSession, root: str) -> DataFrame:
    """Rated-film count and mean rating per director; published as director_stats."""
    return _publish(spark, "director_stats", reports.director_stats(cat.movies(spark, root)))


def genre_count(spark: SparkSession, root: str) -> DataFrame:
    """Tag count per genre; published as genre_count."""
    return _publish(spark, "genre_count", reports.genre_count(cat.movie_genres(spark, root)))


def user_rating_dist(spark: SparkSession, root: str) -> DataFrame:
    """Review-score histogram in half points; published as user_rating_dist."""
    return _publish(spark, "user_rating_dist",
                    reports.user_rating_dist(cat.movie_reviews(spark, root)))


# --- chart views ----------------------------------------------------------------

def genre_share(spark: SparkSession, root: str) -> DataFrame:
    """Each genre's share of all tags, in percent (the genre pie chart)."""
    return reports.genre_share(reports.genre_count(cat.movie_genres(spark, root)))


def directors_ranked(spark: SparkSession, root: str) -> DataFrame:
    """All directors by rated-film count, then name, numbered 1..n."""
    return reports.directors_ranked(reports.director_stats(cat.movies(spark, root)))


def top_directors(spark: SparkSession, root: str) -> DataFrame:
    """The ten directors with the most rated films."""
    return reports.top_directors(reports.director_stats(cat.movies(spark, root)))


def genres_ranked(spark: SparkSession, root: str) -> DataFrame:
    """All genres by tag count, then name, numbered 1..n."""
    return reports.genres_ranked(reports.genre_count(cat.movie_genres(spark, root)))


def yearly_rating_series(spark: SparkSession, root: str) -> DataFrame:
    """The yearly mean rating as a chart series ordered by year."""
    return reports.yearly_rating_series(reports.yearly_rating(cat.movies(spark, root)))


def rating_bin_series(spark: SparkSession, root: str) -> DataFrame:
    """The review-score histogram as a chart series ordered by bin."""
    return reports.rating_bin_series(reports.user_rating_dist(cat.movie_reviews(spark, root)))


# --- review, cast and genre statistics ------------------------------------------

def movie_review_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per reviewed film: review rows, rated reviews, mean score, catalogue rating."""
    return reviews.movie_review_stats(cat.movies(spark, root), cat.movie_reviews(spark, root))


def director_review_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per director: reviews of their films, rated reviews and mean score."""
    return reviews.director_review_stats(cat.movies(spark, root), cat.movie_reviews(spark, root))


def rating_dist_by_genre(spark: SparkSession, root: str) -> DataFrame:
    """Half-point review-score histogram per genre of the reviewed film."""
    return reviews.rating_dist_by_genre(cat.movie_genres(spark, root),
                                        cat.movie_reviews(spark, root))


def yearly_review_volume(spark: SparkSession, root: str) -> DataFrame:
    """Review rows and distinct reviewer names per UTC year of posting."""
    return reviews.yearly_review_volume(cat.movie_reviews(spark, root))


def top_reviewed_movies(spark: SparkSession, root: str) -> DataFrame:
    """The twenty films with the most review rows."""
    return reviews.top_reviewed_movies(cat.movies(spark, root), cat.movie_reviews(spark, root))


def actor_stats(spark: SparkSession, root: str) -> DataFrame:
    """Rated-film count and mean rating per actor."""
    return reviews.actor_stats(cat.movies(spark, root), cat.movie_actors(spark, root))


def genre_rating_stats(spark: SparkSession, root: str) -> DataFrame:
    """Rated-film count and mean rating per genre."""
    return reviews.genre_rating_stats(cat.movies(spark, root), cat.movie_genres(spark, root))


def genre_yearly_rating(spark: SparkSession, root: str) -> DataFrame:
    """Rated-film count and mean rating per genre and release year."""
    return reviews.genre_yearly_rating(cat.movies(spark, root), cat.movie_genres(spark, root))


def reviewer_activity(spark: SparkSession, root: str) -> DataFrame:
    """Per reviewer: reviews, films, rated reviews, mean score, first and last post."""
    return reviews.reviewer_activity(cat.movie_reviews(spark, root))


def review_sentiment_by_film(spark: SparkSession, root: str) -> DataFrame:
    """Per film: shares of high and low audience scores beside the catalogue rating."""
    return reviews.review_sentiment_by_film(cat.movies(spark, root), cat.movie_reviews(spark, root))


def monthly_review_volume(spark: SparkSession, root: str) -> DataFrame:
    """Review rows and distinct reviewer names per UTC month of posting."""
    return reviews.monthly_review_volume(cat.movie_reviews(spark, root))


def genre_share_by_year(spark: SparkSession, root: str) -> DataFrame:
    """Each genre's share of the tags on films of each release year."""
    return reviews.genre_share_by_year(cat.movies(spark, root), cat.movie_genres(spark, root))


def director_rating_spread(spark: SparkSession, root: str) -> DataFrame:
    """Per director with five or more rated films: films, rating range and spread."""
    return reviews.director_rating_spread(cat.movies(spark, root))


def director_yearly_rating(spark: SparkSession, root: str) -> DataFrame:
    """Rated-film count and mean rating per director and release year."""
    return reviews.director_yearly_rating(cat.movies(spark, root))


def actor_centrality(spark: SparkSession, root: str) -> DataFrame:
    """Actors' standing in the network of shared films, with their films and co-stars."""
    return networks.actor_centrality(cat.movie_actors(spark, root))


def adjusted_film_scores(spark: SparkSession, root: str) -> DataFrame:
    """Film scores without the strictness or leniency of the film's reviewers."""
    return audience.adjusted_film_scores(cat.movies(spark, root), cat.movie_reviews(spark, root))


def score_history_features(spark: SparkSession, root: str) -> DataFrame:
    """Every valid score with its film's and reviewer's scores so far; published under this name."""
    features = audience.score_history_features(cat.movies(spark, root), cat.movie_reviews(spark, root))
    return publish_table(spark, "score_history_features", features, ["id"])


def film_recommendations(spark: SparkSession, root: str) -> DataFrame:
    """Ten unseen films for every reviewer; the reviewer and film vectors are published."""
    reviewers, films, seen = audience.taste_vectors(cat.movies(spark, root), cat.movie_reviews(spark, root))
    publish_tables(spark, {"reviewer_vectors": reviewers, "film_vectors": films},
                   {"reviewer_vectors": ["user_name"], "film_vectors": ["movie_id"]})
    return audience.recommended_films(read_published(spark, "reviewer_vectors"),
                                      read_published(spark, "film_vectors"), seen)


def unscored_review_sentiment(spark: SparkSession, root: str) -> DataFrame:
    """Whether reviews without a valid score are favourable; the word weights are published."""
    scored = cat.movie_reviews(spark, root)
    weights = publish_table(spark, "sentiment_words", sentiment.word_weights(scored), ["word"])
    return sentiment.unscored_review_sentiment(scored, weights)


# --- film, genre and ranking pages ------------------------------------------------

def genre_keywords(spark: SparkSession, root: str) -> DataFrame:
    """The twenty words most typical of each genre's reviews."""
    return pages.genre_keywords(cat.movie_genres(spark, root), cat.movie_reviews(spark, root))


def film_profiles(spark: SparkSession, root: str) -> DataFrame:
    """One record per film from all four tables; published as film_profiles."""
    profiles = pages.film_profiles(cat.movies(spark, root), cat.movie_actors(spark, root),
                                   cat.movie_genres(spark, root), cat.movie_reviews(spark, root))
    return publish_table(spark, "film_profiles", profiles, ["movie_id"])


def film_search_index(spark: SparkSession, root: str) -> DataFrame:
    """For every word, the films it finds and how strongly; published as film_search_index."""
    index = search.film_search_index(cat.movies(spark, root), cat.movie_actors(spark, root))
    return publish_table(spark, "film_search_index", index, ["word", "movie_id"])


def catalogue_cube(spark: SparkSession, root: str) -> DataFrame:
    """Film counts and mean ratings by genre, country and decade, with every subtotal."""
    return pages.catalogue_cube(cat.movies(spark, root), cat.movie_genres(spark, root))


def top_rated_films(spark: SparkSession, root: str) -> DataFrame:
    """The 250 best films by rating, weighted by the votes behind it."""
    return pages.top_rated_films(cat.movies(spark, root))


# --- approximate aggregates -------------------------------------------------------

def approx_distinct_reviewers_per_movie(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct reviewers per film (HLL sketch)."""
    return approx.approx_distinct_reviewers_per_movie(cat.movie_reviews(spark, root))


def approx_rating_quantiles_by_year(spark: SparkSession, root: str) -> DataFrame:
    """Film count and approximate rating quartiles per release year."""
    return approx.approx_rating_quantiles_by_year(cat.movies(spark, root))


def approx_top_reviewers(spark: SparkSession, root: str) -> DataFrame:
    """Reviewers writing at least 0.1% of named reviews, with approximate counts."""
    return approx.approx_top_reviewers(cat.movie_reviews(spark, root))


# --- catalogue checks ---------------------------------------------------------------

def movie_validation_report(spark: SparkSession, root: str) -> DataFrame:
    """Film rows failing each check the rating jobs apply."""
    return quality.movie_validation_report(cat.movies(spark, root))


def rated_movies(spark: SparkSession, root: str) -> DataFrame:
    """Films with a rating in 0..10 and a vote count: the clustering input."""
    return quality.rated_movies(cat.movies(spark, root))


def orphan_child_rows(spark: SparkSession, root: str) -> DataFrame:
    """Cast, genre and review rows naming a film missing from the catalogue."""
    return quality.orphan_child_rows(cat.movies(spark, root), cat.movie_actors(spark, root),
                                     cat.movie_genres(spark, root), cat.movie_reviews(spark, root))


def duplicate_genre_tags(spark: SparkSession, root: str) -> DataFrame:
    """Films carrying the same trimmed genre tag more than once."""
    return quality.duplicate_genre_tags(cat.movie_genres(spark, root))


def duplicate_reviews(spark: SparkSession, root: str) -> DataFrame:
    """Groups of reviews equal in every column but the id: smallest id, size."""
    return quality.duplicate_reviews(cat.movie_reviews(spark, root))


def merge_duplicate_films(spark: SparkSession, root: str) -> DataFrame:
    """Merge films listed more than once; for every film the one that is kept.

    The merged tables become current together in the folder ``merged_catalogue``.
    The tables below ``root`` stay as they are.
    """
    films, path = cat.movies(spark, root), fresh_dir(spark, "kept_films")
    copies.kept_films(films).write.parquet(path)
    kept = spark.read.parquet(path)
    merged = copies.merged_tables(kept, films, {
        "movie_actors": cat.movie_actors(spark, root), "movie_genres": cat.movie_genres(spark, root),
        "movie_reviews": cat.movie_reviews(spark, root)})
    publish_outputs(spark, {name: df.write.parquet for name, df in merged.items()}, subdir(spark, "merged_catalogue"))
    return kept


def quarantine_reviews(spark: SparkSession, root: str) -> DataFrame:
    """Judge every review; write valid ones and quarantined ones (with reason).

    They become the tables reviews_clean and reviews_quarantine together. Each
    is written on its own, since one write split by status would sort the texts.
    """
    reviews_in = cat.movie_reviews(spark, root)
    verdicts = quality.review_verdicts(cat.movies(spark, root), reviews_in).select(
        *reviews_in.columns, "reason", "status")
    tables = {"reviews_clean": "valid", "reviews_quarantine": "quarantined"}
    folders = publish_outputs(spark, {
        name: verdicts.where(F.col("status") == status).drop("status").write.parquet for name, status in tables.items()},
        default_root(spark))
    return reduce(DataFrame.unionByName, [
        spark.read.parquet(folders[name]).select("id", F.lit(status).alias("status"), "reason")
        for name, status in tables.items()])


# --- segmentation -------------------------------------------------------------------

def _side_by_side(*steps):
    """Run independent steps (separate Spark jobs) concurrently; return their results."""
    with ThreadPoolExecutor(max_workers=len(steps)) as pool:
        futures = [pool.submit(step) for step in steps]
        return [f.result() for f in futures]


def _clusters(spark: SparkSession, root: str) -> DataFrame:
    return segmentation.cluster_movies(cat.movies(spark, root))[0]


def movie_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Three k-means segments; published as movie_clusters, model saved."""
    clusters, model, centres = segmentation.cluster_movies(cat.movies(spark, root))
    steps = [lambda: _publish(spark, "movie_clusters", clusters)]
    if model is not None:
        steps.append(lambda: publish_outputs(
            spark, {"movie_clusters": lambda path: segmentation.save_segments(model, clusters, centres, path)},
            subdir(spark, "models")))
    return _side_by_side(*steps)[0]


def standardized_measures(spark: SparkSession, root: str) -> DataFrame:
    """z-scores of rating and vote count over the rated films."""
    return segmentation.standardized_measures(cat.movies(spark, root))


def labelled_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Clustered films with their segment name."""
    return segmentation.label_clusters(_clusters(spark, root))


def kmeans_centroids(spark: SparkSession, root: str) -> DataFrame:
    """Size and mean unscaled rating and votes of each cluster."""
    return segmentation.kmeans_centroids(_clusters(spark, root))


def kmeans_cost_by_k(spark: SparkSession, root: str) -> DataFrame:
    """Within-cluster cost for k = 2..8, to choose the number of segments."""
    return segmentation.kmeans_cost_by_k(cat.movies(spark, root))


def cluster_preview(spark: SparkSession, root: str) -> DataFrame:
    """The ten clustered films with the smallest ids."""
    top = _clusters(spark, root).orderBy("movie_id").limit(10)
    return small_positions(top, [F.asc("movie_id")]).select(
        "position", "movie_id", "rating", "rating_count", "cluster")


def cluster_scatter_series(spark: SparkSession, root: str) -> DataFrame:
    """Every clustered film as a scatter point with its segment, by id."""
    labelled = segmentation.label_clusters(_clusters(spark, root))
    return with_positions(labelled, [F.asc("movie_id")]).select(
        "position", "movie_id", "rating", "rating_count", "cluster", "segment")


# --- prediction -----------------------------------------------------------------------

def genres_per_movie(spark: SparkSession, root: str) -> DataFrame:
    """Each film's genre tags as a sorted list, repeats kept."""
    return prediction.genres_per_movie(cat.movie_genres(spark, root))


def movie_genre_join(spark: SparkSession, root: str) -> DataFrame:
    """The regression's films with their genre lists."""
    return prediction.movie_genre_join(cat.movies(spark, root), cat.movie_genres(spark, root))


def director_index(spark: SparkSession, root: str) -> DataFrame:
    """Directors numbered by frequency among the regression's films."""
    return prediction.director_index(movie_genre_join(spark, root))


def genre_features(spark: SparkSession, root: str) -> DataFrame:
    """Per regression film and tag: how often the tag occurs on the film."""
    return prediction.genre_features(cat.movies(spark, root), cat.movie_genres(spark, root))


def train_test_split(spark: SparkSession, root: str) -> DataFrame:
    """Each regression film's split, from a seeded hash of its id."""
    return prediction.train_test_split(movie_genre_join(spark, root))


def _rating_model(spark: SparkSession, root: str) -> prediction.RatingModel:
    return prediction.RatingModel(cat.movies(spark, root), cat.movie_genres(spark, root))


def rating_predictions(spark: SparkSession, root: str) -> DataFrame:
    """Predict test films; publish predictions and metrics, save both models."""
    model = _rating_model(spark, root)
    schema, keys = RESULTS["rating_predictions"]
    _side_by_side(
        lambda: publish_outputs(
            spark, {"rating_prediction": lambda path: prediction.save_models(model, path)},
            subdir(spark, "models")),
        lambda: publish_tables(
            spark, {"rating_predictions": conform(model.predictions(), schema),
                    "model_metrics": model.metrics(),
                    "model_coefficients": model.coefficients()},
            {"rating_predictions": keys, "model_metrics": ["metric"],
             "model_coefficients": ["feature"]}))
    model.release()
    return read_published(spark, "rating_predictions")


def rating_model_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Training R2 and RMSE; written as model_metrics."""
    model = _rating_model(spark, root)
    published = publish_table(spark, "model_metrics", model.metrics(), ["metric"])
    model.release()
    return published


def rating_model_coefficients(spark: SparkSession, root: str) -> DataFrame:
    """Ridge coefficients by feature name, and the intercept."""
    model = _rating_model(spark, root)
    coefficients = model.coefficients()
    model.release()
    return coefficients


def rating_model_tuning(spark: SparkSession, root: str) -> DataFrame:
    """The regression's error for seven penalties in five-fold cross-validation."""
    return tuning.rating_model_tuning(cat.movies(spark, root), cat.movie_genres(spark, root))


def unrated_film_predictions(spark: SparkSession, root: str) -> DataFrame:
    """Predicted ratings of the films without a valid one; published under this name."""
    model = _rating_model(spark, root)
    predicted = prediction.unrated_film_predictions(model, cat.movies(spark, root), cat.movie_genres(spark, root))
    published = publish_table(spark, "unrated_film_predictions", predicted, ["movie_id"])
    model.release()
    return published


def model_drift_report(spark: SparkSession, root: str) -> DataFrame:
    """Refit the regression, publish its coefficients, compare with the last published ones."""
    model = _rating_model(spark, root)
    earlier = current_folders(spark, default_root(spark)).get("model_coefficients")
    previous = spark.read.parquet(earlier) if earlier else None
    publish_tables(spark, {"model_coefficients": model.coefficients()},
                   {"model_coefficients": ["feature"]})
    current = read_published(spark, "model_coefficients")
    model.release()
    return prediction.coefficient_drift(previous, current)


def _test_predictions(spark: SparkSession, root: str) -> DataFrame:
    """The test films' predictions, written before the model's caches are released."""
    shared_dir(spark)
    model = _rating_model(spark, root)
    predictions = model.predictions().checkpoint()
    model.release()
    return predictions


def first_predictions(spark: SparkSession, root: str) -> DataFrame:
    """The hundred test films with the smallest ids, actual and predicted."""
    return prediction.first_predictions(_test_predictions(spark, root))


def prediction_error_by_genre(spark: SparkSession, root: str) -> DataFrame:
    """Mean absolute prediction error per genre of the test films."""
    return prediction.prediction_error_by_genre(_test_predictions(spark, root), cat.movie_genres(spark, root))


def save_and_reload_models(spark: SparkSession, root: str) -> DataFrame:
    """Save the feature and regression models, load them back, score test films."""
    model = _rating_model(spark, root)
    paths = prediction.save_models(model, fresh_dir(spark, "models", "reload_check"))
    model.release()
    return prediction.reload_and_score(model.joined, *paths)


# --- the text dump ------------------------------------------------------------------

def parse_export_lines(spark: SparkSession, root: str) -> DataFrame:
    """Dump lines kept by the line parser, as field lists per source."""
    return dump.parse_export_lines(cat.export_lines(spark, root))


def dump_line_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Dump lines the line parser drops, with the reason."""
    return dump.dump_line_rejects(cat.export_lines(spark, root))


def scan_movie_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """The movies dump bound leniently to the 15 film columns."""
    return dump.scan_movie_snapshot(cat.export_lines(spark, root))


def _text_job(spark: SparkSession, name: str, result: DataFrame) -> DataFrame:
    """Write ``result`` as headerless tab-separated text as the new current version.

    The small aggregate is computed once, for the files and for the caller.
    """
    shared_dir(spark)
    result = result.checkpoint()
    publish_outputs(spark, {name: lambda path: write_tsv(result, path)}, subdir(spark, "text"))
    return result


def text_yearly_rating(spark: SparkSession, root: str) -> DataFrame:
    """Yearly mean rating from the movies dump; written as tab-separated text."""
    return _text_job(spark, "yearly_rating",
                     dump_reports.text_yearly_rating(cat.export_lines(spark, root)))


def text_director_stats(spark: SparkSession, root: str) -> DataFrame:
    """Rated-film count and mean per director from the dump; written as text."""
    return _text_job(spark, "director_stats",
                     dump_reports.text_director_stats(cat.export_lines(spark, root)))


def text_genre_count(spark: SparkSession, root: str) -> DataFrame:
    """Tag count per genre from the genre dump; written as text."""
    return _text_job(spark, "genre_count",
                     dump_reports.text_genre_count(cat.export_lines(spark, root)))


def text_user_rating_dist(spark: SparkSession, root: str) -> DataFrame:
    """Review-score histogram from the review dump; written as text."""
    return _text_job(spark, "user_rating_dist",
                     dump_reports.text_user_rating_dist(cat.export_lines(spark, root)))


# --- uploads --------------------------------------------------------------------------

def upload_file_checks(spark: SparkSession, root: str) -> DataFrame:
    """Per uploaded file: header check, data rows, rows of wrong width, copies."""
    return uploads.upload_file_checks(cat.upload_files(spark, root))


def _load(spark: SparkSession, root: str, target: str) -> DataFrame:
    """Load one target after its files pass the checks; publish it."""
    files = cat.upload_files(spark, root).where(F.col("target") == target)
    # Cut once for the checks and the load.
    records = uploads.upload_records(files).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        uploads.require_valid_uploads(files, [target], records)
        return publish_table(spark, target, uploads.load_uploads(files, target, records),
                             [uploads.UPLOAD_ID[target]], subdir(spark, "catalogue"))
    finally:
        records.unpersist()


def load_movies_csv(spark: SparkSession, root: str) -> DataFrame:
    """Load the uploaded film files into the movies table, numbered in load order."""
    return _load(spark, root, "movies")


def load_movie_actors_csv(spark: SparkSession, root: str) -> DataFrame:
    """Load the uploaded cast files into movie_actors, numbered in load order."""
    return _load(spark, root, "movie_actors")


def load_movie_genres_csv(spark: SparkSession, root: str) -> DataFrame:
    """Load the uploaded genre files into movie_genres, numbered in load order."""
    return _load(spark, root, "movie_genres")


def load_movie_reviews_csv(spark: SparkSession, root: str) -> DataFrame:
    """Load the uploaded review files into movie_reviews, numbered in load order."""
    return _load(spark, root, "movie_reviews")


def load_catalogue(spark: SparkSession, root: str) -> DataFrame:
    """Load all four uploaded tables together; report rows and orphans per table."""
    files = cat.upload_files(spark, root)
    target = subdir(spark, "catalogue")
    records = uploads.upload_records(files).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        uploads.require_valid_uploads(files, records=records)
        tables = uploads.load_all(files, records=records)
        counts = publish_tables(spark, tables, {t: [uploads.UPLOAD_ID[t]] for t in tables}, target)
    finally:
        records.unpersist()
    loaded = {t: read_published(spark, t, target) for t in tables}
    children = [quality.orphan_rows(df, loaded["movies"], t)
                for t, df in loaded.items() if t != "movies"]
    orphans = {r.child_table: r.n for r in reduce(DataFrame.unionByName, children)
               .groupBy("child_table").agg(F.count(F.lit(1)).alias("n")).collect()}
    rows = [(t, counts[t], orphans.get(t, 0)) for t in tables]
    return spark.createDataFrame(rows, "table_name string, row_count bigint, orphan_rows bigint")


def append_uploads(spark: SparkSession, root: str) -> DataFrame:
    """Add the uploads to the catalogue under new keys; children of unknown films are rejected."""
    return append.append_uploads(spark, root)


# --- refresh, exports and serving ----------------------------------------------------

def refresh_all(spark: SparkSession, root: str) -> DataFrame:
    """Recompute the six results, save the models and publish all six together."""
    return refresh.refresh_all(spark, root)


def export_results_csv(spark: SparkSession, root: str) -> DataFrame:
    """Write the six results as CSV folders; rows read back per table."""
    return refresh.export_results_csv(spark, root)


def formatted_result_lines(spark: SparkSession, root: str) -> DataFrame:
    """The four aggregates as tab-separated lines, also written as files."""
    return refresh.formatted_result_lines(spark, root)


def results_as_json(spark: SparkSession, root: str) -> DataFrame:
    """Every row of the four aggregates as a JSON object."""
    return refresh.results_as_json(spark, root)


def export_catalogue_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Write the catalogue as the headerless text snapshot; its lines."""
    return refresh.export_catalogue_snapshot(spark, root)


def read_published_table(spark: SparkSession, root: str) -> DataFrame:
    """Publish director_stats, then read the published table back whole.

    This is the chart server's read: the current version of a published
    table, ordered as its chart shows it.
    """
    director_stats(spark, root)
    return read_published(spark, "director_stats").orderBy(F.desc("movie_count"), "director")
