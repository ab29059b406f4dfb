"""Checks on the catalogue: validation counts, orphans, duplicates, quarantine.

These stand in for the key and foreign-key constraints of a relational
catalogue: instead of rejecting rows at insert time, each check is a
DataFrame that lists or counts the rows that break it, so a load can report
them and a publish can refuse them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstats.config import fresh_dir
from reelstats.functions import in_rating_range, is_finite, trimmed_or_null
from reelstats.functions.sqltext import in_range_sql, trimmed_or_null_sql


# So many ids of missing films are sent to every task; more are dealt out with the reviews.
FEW_FILMS = 1_000_000


def movie_checks() -> list[tuple[str, F.Column]]:
    """The checks the rating jobs apply to a film row: (name, failing condition)."""
    return [
        ("rating_null", F.col("rating").isNull()),
        ("rating_not_finite", F.col("rating").isNotNull() & ~is_finite("rating")),
        ("rating_out_of_range", is_finite("rating") & ((F.col("rating") < 0) | (F.col("rating") > 10))),
        ("rating_count_null", F.col("rating_count").isNull()),
        ("year_null", F.col("year").isNull()),
        ("director_blank", trimmed_or_null("director").isNull()),
    ]


def movie_validation_report(movies: DataFrame) -> DataFrame:
    """One row per check with the number of film rows failing it (one pass)."""
    checks = movie_checks()
    counts = movies.agg(*[F.count(F.when(cond, 1)).alias(name) for name, cond in checks])
    pairs = ", ".join(f"'{name}', `{name}`" for name, _ in checks)
    return counts.selectExpr(f"stack({len(checks)}, {pairs}) AS (check_name, failing_rows)")


MOVIE_VALIDATION_REPORT_SQL = f"""
SELECT 'rating_null' AS check_name, count(*) FILTER (WHERE rating IS NULL) AS failing_rows FROM movies
UNION ALL SELECT 'rating_not_finite', count(*) FILTER (WHERE rating IS NOT NULL AND NOT isfinite(rating)) FROM movies
UNION ALL SELECT 'rating_out_of_range', count(*) FILTER (WHERE isfinite(rating) AND (rating < 0 OR rating > 10)) FROM movies
UNION ALL SELECT 'rating_count_null', count(*) FILTER (WHERE rating_count IS NULL) FROM movies
UNION ALL SELECT 'year_null', count(*) FILTER (WHERE year IS NULL) FROM movies
UNION ALL SELECT 'director_blank', count(*) FILTER (WHERE {trimmed_or_null_sql('director')} IS NULL) FROM movies
"""


def rated_movies(movies: DataFrame) -> DataFrame:
    """Films the clustering job uses: rating in 0..10 and a vote count."""
    return (movies.where(in_rating_range("rating") & F.col("rating_count").isNotNull())
            .select("movie_id", "rating", "rating_count"))


RATED_MOVIES_SQL = f"""
SELECT movie_id, rating, rating_count FROM movies
WHERE {in_range_sql('rating')} AND rating_count IS NOT NULL
"""


def missing_film_ids(child: DataFrame, movies: DataFrame) -> DataFrame:
    """Distinct non-NULL ``movie_id`` values of ``child`` that name no film.

    The child is first reduced to its distinct film ids (a partial aggregate
    that reads one column), so only film-sized data meets the film keys.
    """
    ids = child.select("movie_id").where(F.col("movie_id").isNotNull()).distinct()
    return ids.join(movies.select("movie_id"), "movie_id", "left_anti")


def orphan_rows(child: DataFrame, movies: DataFrame, table_name: str) -> DataFrame:
    """Rows of ``child`` whose non-NULL ``movie_id`` names no film.

    The rows are matched against the missing ids, normally a small set that
    adaptive execution broadcasts, so the child table is not shuffled; a
    large set falls back to a sort-merge semi join with skew splitting.
    """
    return (child.join(missing_film_ids(child, movies), "movie_id", "left_semi")
            .select(F.lit(table_name).alias("child_table"), "id", "movie_id"))


def orphan_child_rows(movies: DataFrame, actors: DataFrame, genres: DataFrame,
                      reviews: DataFrame) -> DataFrame:
    """Cast, genre and review rows that name a film missing from ``movies``."""
    parts = [orphan_rows(actors, movies, "movie_actors"),
             orphan_rows(genres, movies, "movie_genres"),
             orphan_rows(reviews, movies, "movie_reviews")]
    return reduce(DataFrame.unionByName, parts)


ORPHAN_CHILD_ROWS_SQL = """
SELECT 'movie_actors' AS child_table, id, movie_id FROM movie_actors c
WHERE movie_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM movies m WHERE m.movie_id = c.movie_id)
UNION ALL
SELECT 'movie_genres', id, movie_id FROM movie_genres c
WHERE movie_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM movies m WHERE m.movie_id = c.movie_id)
UNION ALL
SELECT 'movie_reviews', id, movie_id FROM movie_reviews c
WHERE movie_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM movies m WHERE m.movie_id = c.movie_id)
"""


def duplicate_genre_tags(genres: DataFrame) -> DataFrame:
    """(film, trimmed genre) pairs held by two or more tag rows."""
    return (genres.select("movie_id", trimmed_or_null("genre").alias("genre"))
            .where(F.col("movie_id").isNotNull() & F.col("genre").isNotNull())
            .groupBy("movie_id", "genre").agg(F.count(F.lit(1)).alias("tag_rows"))
            .where(F.col("tag_rows") >= 2))


DUPLICATE_GENRE_TAGS_SQL = f"""
SELECT movie_id, {trimmed_or_null_sql('genre')} AS genre, count(*) AS tag_rows
FROM movie_genres
WHERE movie_id IS NOT NULL AND {trimmed_or_null_sql('genre')} IS NOT NULL
GROUP BY 1, 2 HAVING count(*) >= 2
"""

# Columns that make two review rows copies of each other (all but the id).
REVIEW_CONTENT_COLUMNS = ["movie_id", "user_name", "review_content", "user_rating", "review_time"]


def content_hash(columns: list[str], df: DataFrame) -> F.Column:
    """64-bit hash of the given columns, equal for rows that group together.

    Doubles are normalised first (-0.0 to 0.0; every NaN already hashes the
    same), so rows that grouping treats as equal always share a hash.
    """
    parts = []
    for c in columns:
        col = F.col(c)
        if df.schema[c].dataType.simpleString() in ("double", "float"):
            col = F.when(col == 0, F.lit(0.0)).otherwise(col)
        parts.append(col)
    return F.xxhash64(*parts)


def duplicate_reviews(reviews: DataFrame) -> DataFrame:
    """Groups of reviews equal in every column but ``id``: smallest id, size.

    Grouping treats NULL as equal to NULL and NaN as equal to NaN. Review
    text is the bulk of the table, so the work is done in two phases:
    first rows are counted per 64-bit hash of their content (a shuffle of a
    few bytes per row, partial before the shuffle, so a group of copies
    holding a third of all rows is one row per task); then only rows whose
    hash occurs twice or more are grouped exactly on their columns. A hash
    collision only adds candidates, which the exact grouping separates, so
    the result is exact. The candidate hashes are usually few enough for
    adaptive execution to broadcast them.
    """
    hashed = reviews.withColumn("_h", content_hash(REVIEW_CONTENT_COLUMNS, reviews))
    repeated = (hashed.groupBy("_h").agg(F.count(F.lit(1)).alias("_n"))
                .where(F.col("_n") >= 2).select("_h"))
    candidates = hashed.join(repeated, "_h", "left_semi")
    return (candidates.groupBy(*REVIEW_CONTENT_COLUMNS)
            .agg(F.min("id").alias("keep_id"), F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") >= 2)
            .select("keep_id", "copies"))


DUPLICATE_REVIEWS_SQL = """
SELECT min(id) AS keep_id, count(*) AS copies
FROM movie_reviews
GROUP BY movie_id, user_name, review_content, user_rating, review_time
HAVING count(*) >= 2
"""


def review_verdicts(movies: DataFrame, reviews: DataFrame) -> DataFrame:
    """Every review with ``status`` ('valid' or 'quarantined') and ``reason``.

    Reasons, first match wins: 'movie_missing' (NULL or unknown film),
    'rating_missing' (NULL score), 'rating_invalid' (NaN, infinite or
    outside 0..10). The reviews pass by the missing films' ids unsorted, so a
    film with a large part of all reviews needs no more memory.
    """
    path = fresh_dir(reviews.sparkSession, "missing_films")
    missing_film_ids(reviews, movies).withColumn("_missing", F.lit(True)).write.parquet(path)
    missing = reviews.sparkSession.read.parquet(path)
    joined = reviews.join(missing.hint("broadcast" if missing.count() <= FEW_FILMS else "shuffle_hash"), "movie_id", "left")
    rating = F.col("user_rating")
    reason = (F.when(F.col("movie_id").isNull() | F.col("_missing").isNotNull(), "movie_missing")
              .when(rating.isNull(), "rating_missing")
              .when(~in_rating_range(rating), "rating_invalid"))
    return (joined.withColumn("reason", reason)
            .withColumn("status", F.when(F.col("reason").isNull(), "valid")
                        .otherwise("quarantined"))
            .drop("_missing"))


def quarantine_reviews(movies: DataFrame, reviews: DataFrame) -> DataFrame:
    """Review ids with status and reason (see ``review_verdicts``)."""
    return review_verdicts(movies, reviews).select("id", "status", "reason")


QUARANTINE_REVIEWS_SQL = """
SELECT id,
       CASE WHEN reason IS NULL THEN 'valid' ELSE 'quarantined' END AS status, reason
FROM (SELECT r.id,
             CASE WHEN m.movie_id IS NULL THEN 'movie_missing'
                  WHEN r.user_rating IS NULL THEN 'rating_missing'
                  WHEN NOT (isfinite(r.user_rating) AND r.user_rating >= 0 AND r.user_rating <= 10)
                       THEN 'rating_invalid' END AS reason
      FROM movie_reviews r LEFT JOIN movies m ON r.movie_id = m.movie_id)
"""
