"""The four aggregates computed from the text dump, as the line-based jobs do.

They mirror the published aggregates but take their fields from the
comma-split dump lines as they fall: a comma inside a name shifts the
year or rating, and the shifted value is used or dropped by its syntax.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstats.functions import (exact_mean_aggs, in_rating_range, mean_half_even,
                                 parse_decimal_text, parse_integer_text, rating_bin)
from reelstats.functions.sqltext import mean2_sql, trim_sql
from reelstats.functions.text import DECIMAL_PATTERN, INTEGER_PATTERN
from reelstats.sources.dump import dump_fields, field, present_text, utrim


def _rating(i: int):
    return parse_decimal_text(utrim(field(i)))


def text_yearly_rating(lines: DataFrame) -> DataFrame:
    """Mean rating per integer year field, no range check."""
    rows = dump_fields(lines, "movies").select(
        parse_integer_text(utrim(field(2)), "int").alias("year"), _rating(8).alias("rating"))
    agg = (rows.where(F.col("year").isNotNull() & F.col("rating").isNotNull())
           .groupBy("year").agg(*exact_mean_aggs("rating")))
    return agg.select("year", mean_half_even("_sum", "_n").alias("avg_rating"))


def text_director_stats(lines: DataFrame) -> DataFrame:
    """Count and mean rating per director field (the whole trimmed value)."""
    rows = dump_fields(lines, "movies").select(
        present_text(field(3)).alias("director"), _rating(8).alias("rating"))
    agg = (rows.where(F.col("director").isNotNull() & F.col("rating").isNotNull())
           .groupBy("director").agg(*exact_mean_aggs("rating")))
    return agg.select("director", F.col("_n").alias("movie_count"),
                      mean_half_even("_sum", "_n").alias("avg_rating"))


def text_genre_count(lines: DataFrame) -> DataFrame:
    """Lines per trimmed genre field (empty and 'null' dropped)."""
    return (dump_fields(lines, "movie_genres").select(present_text(field(2)).alias("genre"))
            .where(F.col("genre").isNotNull())
            .groupBy("genre").agg(F.count(F.lit(1)).alias("count")))


def text_user_rating_dist(lines: DataFrame) -> DataFrame:
    """Half-point histogram of the score field, kept when in 0..10."""
    return (dump_fields(lines, "movie_reviews").select(_rating(4).alias("score"))
            .where(in_rating_range("score"))
            .groupBy(rating_bin("score").alias("rating_bin"))
            .agg(F.count(F.lit(1)).alias("count")))


def _fields_sql(prefix: str, headers: list[str], min_fields: int) -> str:
    header = " OR ".join(f"starts_with(line, '{h}')" for h in headers)
    return f"""(SELECT f FROM (SELECT string_split({trim_sql('line')}, ',') AS f FROM export_lines
        WHERE starts_with(file, '{prefix}/') AND NOT ({header}))
      WHERE len(f) >= {min_fields})"""


def _num_sql(expr: str) -> str:
    t = trim_sql(expr)
    return (f"(CASE WHEN regexp_full_match({t}, '{DECIMAL_PATTERN[1:-1]}') "
            f"AND isfinite(TRY_CAST({t} AS DOUBLE)) THEN TRY_CAST({t} AS DOUBLE) END)")


_MOVIE_FIELDS = _fields_sql("movies", ["movie_id"], 14)

TEXT_YEARLY_RATING_SQL = f"""
SELECT year, {mean2_sql('s', 'n')} AS avg_rating FROM (
  SELECT year, CAST(sum(CAST(r AS DECIMAL(28,6))) * 1000000 AS HUGEINT) AS s, count(*) AS n
  FROM (SELECT CASE WHEN regexp_full_match({trim_sql('f[3]')}, '{INTEGER_PATTERN[1:-1]}')
                    THEN TRY_CAST({trim_sql('f[3]')} AS INTEGER) END AS year,
               {_num_sql('f[9]')} AS r FROM {_MOVIE_FIELDS})
  WHERE year IS NOT NULL AND r IS NOT NULL GROUP BY year)
"""

TEXT_DIRECTOR_STATS_SQL = f"""
SELECT director, n AS movie_count, {mean2_sql('s', 'n')} AS avg_rating FROM (
  SELECT director, CAST(sum(CAST(r AS DECIMAL(28,6))) * 1000000 AS HUGEINT) AS s, count(*) AS n
  FROM (SELECT {trim_sql('f[4]')} AS director, {_num_sql('f[9]')} AS r FROM {_MOVIE_FIELDS})
  WHERE director NOT IN ('', 'null') AND r IS NOT NULL GROUP BY director)
"""

TEXT_GENRE_COUNT_SQL = f"""
SELECT genre, count(*) AS count
FROM (SELECT {trim_sql('f[3]')} AS genre FROM {_fields_sql('movie_genres', ['id', 'movie_id'], 3)})
WHERE genre NOT IN ('', 'null') GROUP BY genre
"""

TEXT_USER_RATING_DIST_SQL = f"""
SELECT floor(s * 2) / 2 AS rating_bin, count(*) AS count
FROM (SELECT {_num_sql('f[5]')} AS s FROM {_fields_sql('movie_reviews', ['id'], 5)})
WHERE s >= 0 AND s <= 10 GROUP BY 1
"""
