"""The four published aggregates and the chart views built on them.

* ``yearly_rating``: mean catalogue rating per release year.
* ``director_stats``: rated-film count and mean rating per director.
* ``genre_count``: number of genre tags per genre.
* ``user_rating_dist``: review scores in half-point bins.
* ``genre_share``: each genre's percentage of all tags (the pie chart).
* Ranked and ordered views for the charts (directors, genres, series).

All aggregates are single ``groupBy`` passes: Spark runs a partial
aggregate before the shuffle, so a hot key (a director with a third of the
films) costs one partial row per task, not a third of the data in one task.
Means are exact decimals rounded half-to-even (see ``functions.numeric``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstats.functions import (exact_mean_aggs, in_rating_range, is_finite,
                                 mean_half_even, rating_bin, round_ratio_half_even,
                                 trimmed_or_null)
from reelstats.functions.ids import small_positions, with_positions
from reelstats.functions.sqltext import (exact_sum_sql, finite_sql, in_range_sql,
                                         mean2_sql, ratio_half_even_sql,
                                         trimmed_or_null_sql)


def yearly_rating(movies: DataFrame) -> DataFrame:
    """Mean rating per year over films with a year and a finite rating.

    No range check: 11.0 and -1.0 are averaged as they are. Years without a
    counting film are absent.
    """
    rows = movies.where(F.col("year").isNotNull() & is_finite("rating"))
    agg = rows.groupBy("year").agg(*exact_mean_aggs("rating"))
    return agg.select("year", mean_half_even("_sum", "_n").alias("avg_rating"))


YEARLY_RATING_SQL = f"""
SELECT year, {mean2_sql('s', 'n')} AS avg_rating
FROM (SELECT year, {exact_sum_sql('rating')} AS s, count(*) AS n
      FROM movies WHERE year IS NOT NULL AND {finite_sql('rating')}
      GROUP BY year)
"""


def director_stats(movies: DataFrame) -> DataFrame:
    """Rated-film count and mean rating per trimmed director value.

    The whole trimmed value is the key (co-directors stay one key); blank
    directors are dropped; ratings count when finite, with no range check.
    """
    rows = (movies.select(trimmed_or_null("director").alias("director"), "rating")
            .where(F.col("director").isNotNull() & is_finite("rating")))
    agg = rows.groupBy("director").agg(*exact_mean_aggs("rating"))
    return agg.select("director", F.col("_n").alias("movie_count"),
                      mean_half_even("_sum", "_n").alias("avg_rating"))


DIRECTOR_STATS_SQL = f"""
SELECT director, n AS movie_count, {mean2_sql('s', 'n')} AS avg_rating
FROM (SELECT {trimmed_or_null_sql('director')} AS director,
             {exact_sum_sql('rating')} AS s, count(*) AS n
      FROM movies
      WHERE {trimmed_or_null_sql('director')} IS NOT NULL AND {finite_sql('rating')}
      GROUP BY 1)
"""


def genre_count(genres: DataFrame) -> DataFrame:
    """Tag rows per trimmed, non-blank genre; repeats and orphans count."""
    return (genres.select(trimmed_or_null("genre").alias("genre"))
            .where(F.col("genre").isNotNull())
            .groupBy("genre").agg(F.count(F.lit(1)).alias("count")))


GENRE_COUNT_SQL = f"""
SELECT {trimmed_or_null_sql('genre')} AS genre, count(*) AS count
FROM movie_genres WHERE {trimmed_or_null_sql('genre')} IS NOT NULL
GROUP BY 1
"""


def user_rating_dist(reviews: DataFrame, width: float = 0.5) -> DataFrame:
    """Half-point histogram of review scores in 0..10; empty bins absent."""
    return (reviews.where(in_rating_range("user_rating"))
            .groupBy(rating_bin("user_rating", width).alias("rating_bin"))
            .agg(F.count(F.lit(1)).alias("count")))


USER_RATING_DIST_SQL = f"""
SELECT floor(user_rating * 2) / 2 AS rating_bin, count(*) AS count
FROM movie_reviews WHERE {in_range_sql('user_rating')}
GROUP BY 1
"""


def genre_share(counts: DataFrame) -> DataFrame:
    """Each genre's share of all tags in percent, exact, half-to-even.

    The total is a scalar subquery: Spark computes it once and passes the
    single value to the projection, so no row moves between partitions.
    """
    total = counts.select(F.sum("count")).scalar()
    return counts.select("genre", "count",
                         round_ratio_half_even(F.col("count") * 100, total).alias("percent"))


GENRE_SHARE_SQL = f"""
WITH gc AS ({GENRE_COUNT_SQL})
SELECT genre, count, {ratio_half_even_sql('CAST(count AS HUGEINT) * 100', '(SELECT sum(count) FROM gc)')} AS percent
FROM gc
"""


def directors_ranked(stats: DataFrame) -> DataFrame:
    """All directors by film count, descending, then name in code-point order."""
    ranked = with_positions(stats, [F.desc("movie_count"), F.asc("director")])
    return ranked.select("position", "director", "movie_count", "avg_rating")


DIRECTORS_RANKED_SQL = f"""
SELECT row_number() OVER (ORDER BY movie_count DESC, director COLLATE C) AS position,
       director, movie_count, avg_rating
FROM ({DIRECTOR_STATS_SQL})
"""


def top_directors(stats: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` rows of ``directors_ranked`` (a top-k, so one small sort)."""
    top = stats.orderBy(F.desc("movie_count"), F.asc("director")).limit(n)
    return small_positions(top, [F.desc("movie_count"), F.asc("director")]).select(
        "position", "director", "movie_count")


TOP_DIRECTORS_SQL = f"""
SELECT position, director, movie_count FROM ({DIRECTORS_RANKED_SQL}) WHERE position <= 10
"""


def genres_ranked(counts: DataFrame) -> DataFrame:
    """All genres by tag count, descending, then name in code-point order."""
    return with_positions(counts, [F.desc("count"), F.asc("genre")]).select(
        "position", "genre", "count")


GENRES_RANKED_SQL = f"""
SELECT row_number() OVER (ORDER BY count DESC, genre COLLATE C) AS position, genre, count
FROM ({GENRE_COUNT_SQL})
"""


def yearly_rating_series(yearly: DataFrame) -> DataFrame:
    """The yearly means ordered by year, numbered 1..n (one row per year)."""
    return small_positions(yearly, [F.asc("year")]).select("position", "year", "avg_rating")


YEARLY_RATING_SERIES_SQL = f"""
SELECT row_number() OVER (ORDER BY year) AS position, year, avg_rating
FROM ({YEARLY_RATING_SQL})
"""


def rating_bin_series(dist: DataFrame) -> DataFrame:
    """The histogram ordered by bin, numbered 1..n (at most 21 rows)."""
    return small_positions(dist, [F.asc("rating_bin")]).select("position", "rating_bin", "count")


RATING_BIN_SERIES_SQL = f"""
SELECT row_number() OVER (ORDER BY rating_bin) AS position, rating_bin, count
FROM ({USER_RATING_DIST_SQL})
"""
