"""Statistics that combine reviews, cast and genres with the film table.

Reviews are the largest table and one film holds about a tenth of them, so
every join with films happens after the reviews are aggregated per film:
the shuffle carries one partial row per film and task, and the hot film is
one row like any other by the time it meets the join. Genre and cast rows
are reduced to distinct (film, name) pairs before joining for the same
reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstats.functions import (exact_mean_aggs, exact_value, in_rating_range, is_finite,
                                 mean_half_even, rating_bin, round_ratio_half_even,
                                 trimmed_or_null)
from reelstats.functions.ids import small_positions
from reelstats.functions.sqltext import (exact_sum_sql, in_range_sql, mean2_sql,
                                         ratio_half_even_sql, trimmed_or_null_sql)


def reviews_per_film(reviews: DataFrame) -> DataFrame:
    """Per film: all review rows, rated rows, and the exact sum of scores."""
    rated = in_rating_range("user_rating")
    return (reviews.where(F.col("movie_id").isNotNull())
            .groupBy("movie_id")
            .agg(F.count(F.lit(1)).alias("reviews"),
                 F.count(F.when(rated, 1)).alias("rated_reviews"),
                 F.sum(F.when(rated, exact_value("user_rating"))).alias("_score_sum")))


def movie_review_stats(movies: DataFrame, reviews: DataFrame) -> DataFrame:
    """Per reviewed film: review volume, mean audience score, catalogue rating."""
    per_film = reviews_per_film(reviews)
    return (per_film.join(movies.select("movie_id", "rating"), "movie_id")
            .select("movie_id", "reviews", "rated_reviews",
                    mean_half_even("_score_sum", "rated_reviews").alias("avg_user_rating"),
                    "rating"))


MOVIE_REVIEW_STATS_SQL = f"""
SELECT r.movie_id, r.reviews, r.rated_reviews, {mean2_sql('r.s', 'r.rated_reviews')} AS avg_user_rating,
       m.rating
FROM (SELECT movie_id, count(*) AS reviews,
             count(*) FILTER (WHERE {in_range_sql('user_rating')}) AS rated_reviews,
             CAST(sum(CASE WHEN {in_range_sql('user_rating')} THEN CAST(user_rating AS DECIMAL(28,6)) END)
                  * 1000000 AS HUGEINT) AS s
      FROM movie_reviews WHERE movie_id IS NOT NULL GROUP BY movie_id) r
JOIN movies m ON m.movie_id = r.movie_id
"""


def director_review_stats(movies: DataFrame, reviews: DataFrame) -> DataFrame:
    """Per director: reviews of their films and the mean audience score.

    Reviews are first reduced to one row per film, joined to the film's
    trimmed director, and the per-film partial sums are added up per
    director (exact decimals, so the order of addition does not matter).
    """
    per_film = reviews_per_film(reviews)
    films = (movies.select("movie_id", trimmed_or_null("director").alias("director"))
             .where(F.col("director").isNotNull()))
    agg = (per_film.join(films, "movie_id").groupBy("director")
           .agg(F.sum("reviews").alias("reviews"),
                F.sum("rated_reviews").alias("rated_reviews"),
                F.sum("_score_sum").alias("_score_sum")))
    return agg.select("director", "reviews", "rated_reviews",
                      mean_half_even("_score_sum", "rated_reviews").alias("avg_user_rating"))


DIRECTOR_REVIEW_STATS_SQL = f"""
SELECT director, count(*) AS reviews,
       count(*) FILTER (WHERE {in_range_sql('user_rating')}) AS rated_reviews,
       {mean2_sql('CAST(sum(CASE WHEN ' + in_range_sql('user_rating') + ' THEN CAST(user_rating AS DECIMAL(28,6)) END) * 1000000 AS HUGEINT)',
                  'count(*) FILTER (WHERE ' + in_range_sql('user_rating') + ')')} AS avg_user_rating
FROM (SELECT {trimmed_or_null_sql('m.director')} AS director, r.user_rating
      FROM movie_reviews r JOIN movies m ON m.movie_id = r.movie_id)
WHERE director IS NOT NULL
GROUP BY director
"""


def film_genre_pairs(genres: DataFrame) -> DataFrame:
    """Distinct (film, trimmed genre) pairs; blank genres and NULL films dropped."""
    return (genres.select("movie_id", trimmed_or_null("genre").alias("genre"))
            .where(F.col("movie_id").isNotNull() & F.col("genre").isNotNull())
            .distinct())


def rating_dist_by_genre(genres: DataFrame, reviews: DataFrame) -> DataFrame:
    """Half-point histogram of review scores per genre.

    Reviews become (film, bin, count) rows first: at most 21 per film, so
    the hot film is 21 rows when it meets the genre pairs.
    """
    per_film_bin = (reviews.where(F.col("movie_id").isNotNull() & in_rating_range("user_rating"))
                    .groupBy("movie_id", rating_bin("user_rating").alias("rating_bin"))
                    .agg(F.count(F.lit(1)).alias("_n")))
    return (per_film_bin.join(film_genre_pairs(genres), "movie_id")
            .groupBy("genre", "rating_bin").agg(F.sum("_n").alias("count")))


RATING_DIST_BY_GENRE_SQL = f"""
SELECT g.genre, floor(r.user_rating * 2) / 2 AS rating_bin, count(*) AS count
FROM movie_reviews r
JOIN (SELECT DISTINCT movie_id, {trimmed_or_null_sql('genre')} AS genre FROM movie_genres
      WHERE movie_id IS NOT NULL AND {trimmed_or_null_sql('genre')} IS NOT NULL) g
  ON g.movie_id = r.movie_id
WHERE {in_range_sql('r.user_rating')}
GROUP BY 1, 2
"""


def utc_year(ts_col: str) -> F.Column:
    """Calendar year of a timestamp in UTC, whatever the session time zone."""
    day = F.floor(F.unix_micros(F.col(ts_col)) / F.lit(86_400_000_000)).cast("int")
    return F.year(F.date_from_unix_date(day))


def yearly_review_volume(reviews: DataFrame) -> DataFrame:
    """Reviews and distinct reviewer names per UTC calendar year of posting.

    The distinct count is planned as two aggregations: first by (year,
    name), then by year, so no year's reviewers gather in one task.
    """
    return (reviews.where(F.col("review_time").isNotNull())
            .groupBy(utc_year("review_time").alias("review_year"))
            .agg(F.count(F.lit(1)).alias("reviews"),
                 F.countDistinct("user_name").alias("reviewers")))


YEARLY_REVIEW_VOLUME_SQL = """
SELECT CAST(year(review_time AT TIME ZONE 'UTC') AS INTEGER) AS review_year, count(*) AS reviews,
       count(DISTINCT user_name) AS reviewers
FROM movie_reviews WHERE review_time IS NOT NULL GROUP BY 1
"""


def top_reviewed_movies(movies: DataFrame, reviews: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` films with most review rows (ties by smaller id)."""
    per_film = (reviews.where(F.col("movie_id").isNotNull())
                .groupBy("movie_id").agg(F.count(F.lit(1)).alias("reviews")))
    order = [F.desc("reviews"), F.asc("movie_id")]
    top = (per_film.join(movies.select("movie_id", "movie_name"), "movie_id")
           .orderBy(*order).limit(n))
    return small_positions(top, order).select("position", "movie_id", "movie_name", "reviews")


TOP_REVIEWED_MOVIES_SQL = """
SELECT row_number() OVER (ORDER BY reviews DESC, movie_id) AS position, movie_id, movie_name, reviews
FROM (SELECT r.movie_id, m.movie_name, count(*) AS reviews
      FROM movie_reviews r JOIN movies m ON m.movie_id = r.movie_id GROUP BY 1, 2)
ORDER BY position LIMIT 20
"""


def _rated_films(movies: DataFrame) -> DataFrame:
    return movies.where(in_rating_range("rating")).select("movie_id", "rating", "year")


def _pair_stats(pairs: DataFrame, movies: DataFrame, keys: list[str]) -> DataFrame:
    joined = pairs.join(_rated_films(movies), "movie_id")
    if "year" in keys:
        joined = joined.where(F.col("year").isNotNull())
    v = exact_value("rating")
    agg = joined.groupBy(*keys).agg(F.count(v).alias("movie_count"), F.sum(v).alias("_sum"))
    return agg.select(*keys, "movie_count",
                      mean_half_even("_sum", "movie_count").alias("avg_rating"))


def actor_stats(movies: DataFrame, actors: DataFrame) -> DataFrame:
    """Rated-film count and mean rating per trimmed actor name."""
    pairs = (actors.select("movie_id", trimmed_or_null("actor").alias("actor"))
             .where(F.col("movie_id").isNotNull() & F.col("actor").isNotNull())
             .distinct())
    return _pair_stats(pairs, movies, ["actor"])


def genre_rating_stats(movies: DataFrame, genres: DataFrame) -> DataFrame:
    """Rated-film count and mean rating per trimmed genre."""
    return _pair_stats(film_genre_pairs(genres), movies, ["genre"])


def genre_yearly_rating(movies: DataFrame, genres: DataFrame) -> DataFrame:
    """As ``genre_rating_stats``, per (genre, release year)."""
    return _pair_stats(film_genre_pairs(genres), movies, ["genre", "year"])


def _pair_stats_sql(pairs: str, keys: list[str]) -> str:
    inner = ", ".join("m.year" if k == "year" else f"p.{k}" for k in keys)
    outer = ", ".join(keys)
    year_filter = "AND m.year IS NOT NULL" if "year" in keys else ""
    return f"""
SELECT {outer}, n AS movie_count, {mean2_sql('s', 'n')} AS avg_rating
FROM (SELECT {inner}, count(*) AS n, {exact_sum_sql('m.rating')} AS s
      FROM ({pairs}) p JOIN movies m ON m.movie_id = p.movie_id
      WHERE {in_range_sql('m.rating')} {year_filter}
      GROUP BY {inner})
"""


_GENRE_PAIRS_SQL = f"""SELECT DISTINCT movie_id, {trimmed_or_null_sql('genre')} AS genre FROM movie_genres
WHERE movie_id IS NOT NULL AND {trimmed_or_null_sql('genre')} IS NOT NULL"""

ACTOR_STATS_SQL = _pair_stats_sql(
    f"""SELECT DISTINCT movie_id, {trimmed_or_null_sql('actor')} AS actor FROM movie_actors
WHERE movie_id IS NOT NULL AND {trimmed_or_null_sql('actor')} IS NOT NULL""", ["actor"])
GENRE_RATING_STATS_SQL = _pair_stats_sql(_GENRE_PAIRS_SQL, ["genre"])
GENRE_YEARLY_RATING_SQL = _pair_stats_sql(_GENRE_PAIRS_SQL, ["genre", "year"])


def reviewer_activity(reviews: DataFrame) -> DataFrame:
    """Per reviewer name: reviews, films, rated reviews, mean score, first and last post.

    Names compare exactly; NULL names are left out. One name may hold a third
    of all rows: every aggregate here is partial before the shuffle, and the
    distinct film count is planned as a (name, film) aggregation first.
    """
    rated = in_rating_range("user_rating")
    agg = (reviews.where(F.col("user_name").isNotNull())
           .groupBy("user_name")
           .agg(F.count(F.lit(1)).alias("reviews"),
                F.countDistinct("movie_id").alias("films"),
                F.count(F.when(rated, 1)).alias("rated_reviews"),
                F.sum(F.when(rated, exact_value("user_rating"))).alias("_sum"),
                F.min("review_time").alias("first_review"),
                F.max("review_time").alias("last_review")))
    return agg.select("user_name", "reviews", "films", "rated_reviews",
                      mean_half_even("_sum", "rated_reviews").alias("avg_user_rating"),
                      "first_review", "last_review")


REVIEWER_ACTIVITY_SQL = f"""
SELECT user_name, count(*) AS reviews, count(DISTINCT movie_id) AS films,
       count(*) FILTER (WHERE {in_range_sql('user_rating')}) AS rated_reviews,
       {mean2_sql('CAST(sum(CASE WHEN ' + in_range_sql('user_rating') + ' THEN CAST(user_rating AS DECIMAL(28,6)) END) * 1000000 AS HUGEINT)',
                  'count(*) FILTER (WHERE ' + in_range_sql('user_rating') + ')')} AS avg_user_rating,
       timezone('UTC', min(review_time)) AS first_review,
       timezone('UTC', max(review_time)) AS last_review
FROM movie_reviews WHERE user_name IS NOT NULL GROUP BY user_name
"""


def director_yearly_rating(movies: DataFrame) -> DataFrame:
    """Rated-film count and mean rating per (trimmed director, release year).

    The rules of the director report (finite ratings, no range check,
    whole trimmed value as key) per year, for a director's trend over time.
    """
    rows = (movies.select(trimmed_or_null("director").alias("director"), "year", "rating")
            .where(F.col("director").isNotNull() & F.col("year").isNotNull()
                   & is_finite("rating")))
    agg = rows.groupBy("director", "year").agg(*exact_mean_aggs("rating"))
    return agg.select("director", "year", F.col("_n").alias("movie_count"),
                      mean_half_even("_sum", "_n").alias("avg_rating"))


DIRECTOR_YEARLY_RATING_SQL = f"""
SELECT director, year, n AS movie_count, {mean2_sql('s', 'n')} AS avg_rating
FROM (SELECT {trimmed_or_null_sql('director')} AS director, year,
             {exact_sum_sql('rating')} AS s, count(*) AS n
      FROM movies
      WHERE {trimmed_or_null_sql('director')} IS NOT NULL AND year IS NOT NULL
        AND rating IS NOT NULL AND isfinite(rating)
      GROUP BY 1, 2)
"""


def review_sentiment_by_film(movies: DataFrame, reviews: DataFrame, high: float = 8.0,
                             low: float = 4.0) -> DataFrame:
    """Per film with rated reviews: shares of high (>= 8) and low (<= 4) scores.

    Shares are of the film's rated reviews (finite, 0..10), as exact ratios
    rounded half-to-even to four decimals, beside the catalogue rating, to
    spot films whose audience disagrees with the site. Reviews are counted
    per film before meeting the film table.
    """
    score = F.col("user_rating")
    rated = in_rating_range(score)
    per_film = (reviews.where(F.col("movie_id").isNotNull() & rated)
                .groupBy("movie_id")
                .agg(F.count(F.lit(1)).alias("rated_reviews"),
                     F.count(F.when(score >= high, 1)).alias("_high"),
                     F.count(F.when(score <= low, 1)).alias("_low")))
    return (per_film.join(movies.select("movie_id", "rating"), "movie_id")
            .select("movie_id", "rated_reviews",
                    round_ratio_half_even(F.col("_high"), F.col("rated_reviews"), 4)
                    .alias("high_share"),
                    round_ratio_half_even(F.col("_low"), F.col("rated_reviews"), 4)
                    .alias("low_share"),
                    "rating"))


REVIEW_SENTIMENT_BY_FILM_SQL = f"""
SELECT r.movie_id, r.n AS rated_reviews,
       {ratio_half_even_sql('r.hi', 'r.n', 4)} AS high_share,
       {ratio_half_even_sql('r.lo', 'r.n', 4)} AS low_share,
       m.rating
FROM (SELECT movie_id, count(*) AS n,
             count(*) FILTER (WHERE user_rating >= 8) AS hi,
             count(*) FILTER (WHERE user_rating <= 4) AS lo
      FROM movie_reviews WHERE movie_id IS NOT NULL AND {in_range_sql('user_rating')}
      GROUP BY movie_id) r
JOIN movies m ON m.movie_id = r.movie_id
"""


def utc_month(ts_col: str) -> F.Column:
    """Calendar month (1-12) of a timestamp in UTC, whatever the session time zone."""
    day = F.floor(F.unix_micros(F.col(ts_col)) / F.lit(86_400_000_000)).cast("int")
    return F.month(F.date_from_unix_date(day))


def monthly_review_volume(reviews: DataFrame) -> DataFrame:
    """Review rows and distinct reviewer names per UTC calendar month of posting.

    The monthly companion of ``yearly_review_volume``; late rows count in
    the month of their own review time.
    """
    return (reviews.where(F.col("review_time").isNotNull())
            .groupBy(utc_year("review_time").alias("review_year"),
                     utc_month("review_time").alias("review_month"))
            .agg(F.count(F.lit(1)).alias("reviews"),
                 F.countDistinct("user_name").alias("reviewers")))


MONTHLY_REVIEW_VOLUME_SQL = """
SELECT CAST(year(review_time AT TIME ZONE 'UTC') AS INTEGER) AS review_year,
       CAST(month(review_time AT TIME ZONE 'UTC') AS INTEGER) AS review_month,
       count(*) AS reviews, count(DISTINCT user_name) AS reviewers
FROM movie_reviews WHERE review_time IS NOT NULL GROUP BY 1, 2
"""


def genre_share_by_year(movies: DataFrame, genres: DataFrame) -> DataFrame:
    """Each genre's share of the tags on films of each release year.

    Tags are trimmed (blank ones dropped) and counted as rows, repeats
    included, like the genre count; a tag counts in its film's year, so tags
    of unknown films or films without a year drop out. percent is the exact
    share of the year's tags, half-to-even to two decimals. The per-year
    totals are one row per year, joined back by year.
    """
    tags = (genres.select("movie_id", trimmed_or_null("genre").alias("genre"))
            .where(F.col("movie_id").isNotNull() & F.col("genre").isNotNull()))
    films = movies.select("movie_id", "year").where(F.col("year").isNotNull())
    counts = (tags.join(films, "movie_id").groupBy("year", "genre")
              .agg(F.count(F.lit(1)).alias("tags")))
    totals = counts.groupBy("year").agg(F.sum("tags").alias("_total"))
    return (counts.join(totals, "year")
            .select("year", "genre", "tags",
                    round_ratio_half_even(F.col("tags") * 100, F.col("_total")).alias("percent")))


GENRE_SHARE_BY_YEAR_SQL = f"""
WITH c AS (
  SELECT m.year, {trimmed_or_null_sql('g.genre')} AS genre, count(*) AS tags
  FROM movie_genres g JOIN movies m ON m.movie_id = g.movie_id
  WHERE m.year IS NOT NULL AND {trimmed_or_null_sql('g.genre')} IS NOT NULL
  GROUP BY 1, 2)
SELECT c.year, c.genre, c.tags,
       {ratio_half_even_sql('CAST(c.tags AS HUGEINT) * 100', 't.total')} AS percent
FROM c JOIN (SELECT year, sum(tags) AS total FROM c GROUP BY year) t ON t.year = c.year
"""


def director_rating_spread(movies: DataFrame, min_films: int = 5) -> DataFrame:
    """Per director with at least ``min_films`` rated films: range and spread of ratings.

    Directors as in the director report (whole trimmed value); a film counts
    when its rating is in 0..10. sd_rating is the sample standard deviation,
    from exact decimal sums of the ratings and their squares (so it does not
    depend on summation order), rounded half-to-even to four decimals.
    """
    rows = (movies.select(trimmed_or_null("director").alias("director"), "rating")
            .where(F.col("director").isNotNull() & in_rating_range("rating")))
    v = exact_value("rating")
    agg = (rows.groupBy("director")
           .agg(F.count(F.lit(1)).alias("films"), F.min("rating").alias("min_rating"),
                F.max("rating").alias("max_rating"), F.sum(v).alias("_s1"),
                F.sum(v * v).alias("_s2"))
           .where(F.col("films") >= min_films))
    n = F.col("films").cast("decimal(20,0)")
    variance = (n * F.col("_s2") - F.col("_s1") * F.col("_s1")) / (n * (n - 1))
    return agg.select("director", "films", "min_rating", "max_rating",
                      F.bround(F.sqrt(variance.cast("double")), 4).alias("sd_rating"))


DIRECTOR_RATING_SPREAD_SQL = f"""
SELECT director, films, min_rating, max_rating,
       round_even(sqrt(CAST((CAST(films AS DECIMAL(20,0)) * s2 - s1 * s1)
                            / (CAST(films AS DECIMAL(20,0)) * (films - 1)) AS DOUBLE)), 4) AS sd_rating
FROM (SELECT {trimmed_or_null_sql('director')} AS director, count(*) AS films,
             min(rating) AS min_rating, max(rating) AS max_rating,
             sum(CAST(rating AS DECIMAL(28,6))) AS s1,
             sum(CAST(rating AS DECIMAL(28,6)) * CAST(rating AS DECIMAL(28,6))) AS s2
      FROM movies
      WHERE {trimmed_or_null_sql('director')} IS NOT NULL AND {in_range_sql('rating')}
      GROUP BY 1)
WHERE films >= 5
"""
