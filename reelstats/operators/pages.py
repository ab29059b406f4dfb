"""What film, genre and ranking pages show: keywords, film profiles, the top list and drill-down counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelstats.config import fresh_dir
from reelstats.functions import exact_mean_aggs, in_rating_range, mean_half_even, trimmed_or_null, utrim
from reelstats.functions.ids import small_positions
from reelstats.functions.sqltext import exact_sum_sql, in_range_sql, mean2_sql, trimmed_or_null_sql
from reelstats.operators.quality import RATED_MOVIES_SQL


def genre_keywords(genres: DataFrame, reviews: DataFrame, count: int = 20) -> DataFrame:
    """(genre, position, word, reviews, score): the words most typical of each genre's reviews.

    A word is a run of letters, lower-cased, and counts once per review. Its
    score is the log-likelihood ratio of occurring in the genre's reviews and in
    the others; only words that are more frequent in the genre qualify. Each review
    is cut into words once and then counted in all genres of its film. Texts pass by a table of
    the films' genres unsorted, so a film with a large part of all reviews needs no more memory.
    """
    spark, folder = reviews.sparkSession, fresh_dir(reviews.sparkSession, "genre_keywords")
    tags = genres.select("movie_id", trimmed_or_null("genre").alias("genre")).where(
        F.col("movie_id").isNotNull() & F.col("genre").isNotNull()).groupBy("movie_id").agg(
            F.collect_set("genre").alias("genres"))
    words = F.array_distinct(F.transform(F.regexp_extract_all("review_content", F.lit(r"(\p{L}+)"), 1), F.lower))
    # The empty word stands for the review itself, the null genre for all reviews.
    (reviews.where(F.col("review_content").isNotNull()).select("movie_id", "review_content")
     .join(tags.hint("shuffle_hash"), "movie_id").select("genres", words.alias("words"))
     .select("words", F.explode(F.concat("genres", F.array(F.lit(None).cast("string")))).alias("genre"))
     .select("genre", F.explode(F.concat(F.array(F.lit("")), "words")).alias("word"))
     .groupBy("genre", "word").agg(F.count(F.lit(1)).alias("k")).write.parquet(f"{folder}/words"))
    counts = spark.read.parquet(f"{folder}/words")
    by_genre, by_word = counts.where("genre IS NOT NULL"), counts.where("genre IS NULL").select("word", F.col("k").alias("w"))
    total = F.lit(float(by_word.where("word = ''").agg(F.sum("w")).first()[0] or 0))
    rows = (by_genre.where("word <> ''").join(by_word, "word")
            .join(by_genre.where("word = ''").select("genre", F.col("k").alias("g")), "genre"))
    k, g, w = (F.col(c).cast("double") for c in "kgw")

    def part(seen: F.Column, expected: F.Column) -> F.Column:
        return F.when(seen > 0, seen * F.log(seen / expected)).otherwise(0.0)
    score = 2 * (part(k, g * w / total) + part(g - k, g * (total - w) / total) + part(w - k, (total - g) * w / total)
                 + part(total - g - w + k, (total - g) * (total - w) / total))
    best = Window.partitionBy("genre").orderBy(F.desc("score"), "word")
    return (rows.where(k * total > g * w).select("genre", "word", F.col("k").alias("reviews"), score.alias("score"))
            .withColumn("position", F.row_number().over(best).cast("long")).where(F.col("position") <= count)
            .select("genre", "position", "word", "reviews", "score"))


def _part_sql(seen: str, expected: str) -> str:
    return f"(CASE WHEN {seen} > 0 THEN {seen} * ln({seen} / ({expected})) ELSE 0 END)"


GENRE_KEYWORDS_SQL = f"""
WITH tags AS (SELECT DISTINCT movie_id, {trimmed_or_null_sql('genre')} AS genre FROM movie_genres
              WHERE movie_id IS NOT NULL AND {trimmed_or_null_sql('genre')} IS NOT NULL),
     texts AS (SELECT id, movie_id, list_distinct(list_transform(regexp_extract_all(review_content, '\\p{{L}}+'),
                                                             lambda x: lower(x))) AS words
               FROM movie_reviews WHERE review_content IS NOT NULL AND movie_id IN (SELECT movie_id FROM tags)),
     words AS (SELECT id, movie_id, unnest(words) AS word FROM texts),
     w AS (SELECT word, CAST(count(*) AS DOUBLE) AS w FROM words GROUP BY word),
     k AS (SELECT genre, word, CAST(count(*) AS DOUBLE) AS k FROM words JOIN tags USING (movie_id) GROUP BY 1, 2),
     g AS (SELECT genre, CAST(count(*) AS DOUBLE) AS g FROM texts JOIN tags USING (movie_id) GROUP BY 1),
     n AS (SELECT CAST(count(*) AS DOUBLE) AS n FROM texts),
     scored AS (SELECT genre, word, k, 2 * ({_part_sql('k', 'g * w / n')} + {_part_sql('(g - k)', 'g * (n - w) / n')}
                  + {_part_sql('(w - k)', '(n - g) * w / n')}
                  + {_part_sql('(n - g - w + k)', '(n - g) * (n - w) / n')}) AS score
                FROM k JOIN w USING (word) JOIN g USING (genre), n WHERE k * n > g * w)
SELECT genre, position, word, CAST(k AS BIGINT) AS reviews, score
FROM (SELECT *, row_number() OVER (PARTITION BY genre ORDER BY score DESC, word) AS position FROM scored)
WHERE position <= 20
"""


def film_profiles(movies: DataFrame, actors: DataFrame, genres: DataFrame, reviews: DataFrame) -> DataFrame:
    """One record per film: its measures, tags, cast in credit order, reviews and the latest review's text.

    Every child table is reduced to a row per film before it meets the films.
    The latest review is found by time and id alone; its text is fetched afterwards.
    """
    tags = (genres.select("movie_id", trimmed_or_null("genre").alias("genre")).where(F.col("genre").isNotNull())
            .groupBy("movie_id").agg(F.sort_array(F.collect_set("genre")).alias("genres")))
    cast = (actors.select("movie_id", "id", trimmed_or_null("actor").alias("actor")).where(F.col("actor").isNotNull())
            .groupBy("movie_id", "actor").agg(F.min("id").alias("id"))
            .groupBy("movie_id").agg(F.sort_array(F.collect_list(F.struct("id", "actor")))["actor"].alias("actors")))
    counts = reviews.groupBy("movie_id").agg(F.count(F.lit(1)).alias("reviews"))
    readable = reviews.where(F.col("review_time").isNotNull() & (utrim("review_content") != ""))
    latest = (readable.groupBy("movie_id").agg(F.max(F.struct("review_time", "id")).alias("last"))
              .select("movie_id", "last.id"))
    texts = (readable.select("movie_id", "id", "review_content").join(latest, ["movie_id", "id"])
             .groupBy("movie_id").agg(F.max("review_content").alias("latest_review")))
    out = movies.select("movie_id", "movie_name", "year", "director", "rating")
    for children in (tags, cast, counts, texts):
        out = out.join(children, "movie_id", "left")
    none = F.array().cast("array<string>")
    return out.select("movie_id", "movie_name", "year", "director", "rating", F.coalesce("genres", none).alias("genres"),
                      F.coalesce("actors", none).alias("actors"), F.coalesce("reviews", F.lit(0)).cast("long").alias("reviews"),
                      "latest_review")


FILM_PROFILES_SQL = f"""
SELECT m.movie_id, m.movie_name, m.year, m.director, m.rating, coalesce(g.genres, []::VARCHAR[]) AS genres,
       coalesce(a.actors, []::VARCHAR[]) AS actors, coalesce(r.reviews, 0) AS reviews, t.review_content AS latest_review
FROM movies m
LEFT JOIN (SELECT movie_id, list_sort(list(DISTINCT {trimmed_or_null_sql('genre')})) AS genres FROM movie_genres
           WHERE {trimmed_or_null_sql('genre')} IS NOT NULL GROUP BY movie_id) g ON g.movie_id = m.movie_id
LEFT JOIN (SELECT movie_id, list(name ORDER BY id) AS actors
           FROM (SELECT movie_id, {trimmed_or_null_sql('actor')} AS name, min(id) AS id FROM movie_actors GROUP BY 1, 2)
           WHERE name IS NOT NULL GROUP BY movie_id) a ON a.movie_id = m.movie_id
LEFT JOIN (SELECT movie_id, count(*) AS reviews FROM movie_reviews GROUP BY movie_id) r ON r.movie_id = m.movie_id
LEFT JOIN (SELECT * FROM movie_reviews WHERE review_time IS NOT NULL AND {trimmed_or_null_sql('review_content')} IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY review_time DESC, id DESC) = 1) t
  ON t.movie_id = m.movie_id
"""


def top_rated_films(movies: DataFrame, count: int = 250) -> DataFrame:
    """The best films by a rating that few votes pull towards the mean of all.

    The mean rating counts as many votes as a film has on average. Only the
    best ``count`` rows of each task are sorted together.
    """
    voted = movies.where(in_rating_range("rating") & (F.col("rating_count") > 0))
    means = voted.agg(F.avg("rating").alias("c"), F.avg("rating_count").alias("m"))
    votes = F.col("rating_count")
    weighted = (votes * F.col("rating") + F.col("m") * F.col("c")) / (votes + F.col("m"))
    order = [F.desc("weighted_rating"), F.desc("rating_count"), F.asc("movie_id")]
    best = voted.join(F.broadcast(means)).withColumn("weighted_rating", weighted).orderBy(*order).limit(count)
    return small_positions(best, order).select(
        "position", "movie_id", "movie_name", "rating", "rating_count", "weighted_rating")


TOP_RATED_FILMS_SQL = f"""
WITH voted AS (SELECT * FROM ({RATED_MOVIES_SQL}) WHERE rating_count > 0),
     means AS (SELECT avg(rating) AS c, avg(rating_count) AS m FROM voted),
     weighted AS (SELECT movie_id, v.rating, v.rating_count, movie_name,
                         (v.rating_count * v.rating + m * c) / (v.rating_count + m) AS weighted_rating
                  FROM voted v JOIN movies USING (movie_id), means)
SELECT row_number() OVER (ORDER BY weighted_rating DESC, rating_count DESC, movie_id) AS position,
       movie_id, movie_name, rating, rating_count, weighted_rating
FROM weighted ORDER BY position LIMIT 250
"""


def catalogue_cube(movies: DataFrame, genres: DataFrame) -> DataFrame:
    """(genre, country, decade, movie_count, avg_rating) of rated films, with every subtotal.

    A column that is left out is null. Each film lists its distinct genres and
    countries and adds "all" to each, so it counts once in every row, and one
    aggregation gives all levels.
    """
    tags = (genres.select("movie_id", trimmed_or_null("genre").alias("genre"))
            .groupBy("movie_id").agg(F.collect_set("genre").alias("genres")))
    every = F.array(F.lit(None).cast("string"))
    countries = F.array_distinct(F.filter(F.transform(F.split("country", "/"), trimmed_or_null), lambda c: c.isNotNull()))
    decade = (F.floor(F.col("year") / 10) * 10).cast("int")
    films = movies.where(in_rating_range("rating")).join(tags, "movie_id", "left").select(
        "rating", F.concat(F.coalesce("genres", F.array().cast("array<string>")), every).alias("genres"),
        F.concat(F.coalesce(countries, F.array().cast("array<string>")), every).alias("countries"),
        F.array_distinct(F.array(decade, F.lit(None).cast("int"))).alias("decades"))
    return (films.select("rating", "countries", "decades", F.explode("genres").alias("genre"))
            .select("rating", "genre", "decades", F.explode("countries").alias("country"))
            .select("rating", "genre", "country", F.explode("decades").alias("decade"))
            .groupBy("genre", "country", "decade").agg(*exact_mean_aggs("rating"))
            .select("genre", "country", "decade", F.col("_n").alias("movie_count"),
                    mean_half_even("_sum", "_n").alias("avg_rating")))


CATALOGUE_CUBE_SQL = f"""
WITH films AS (SELECT movie_id, rating, CAST(floor(year / 10.0) * 10 AS INTEGER) AS decade, country FROM movies
               WHERE {in_range_sql('rating')}),
     g AS (SELECT DISTINCT movie_id, {trimmed_or_null_sql('genre')} AS genre, 1 AS by_genre FROM movie_genres
           WHERE {trimmed_or_null_sql('genre')} IS NOT NULL
           UNION ALL SELECT movie_id, NULL, 0 FROM films),
     c AS (SELECT DISTINCT movie_id, {trimmed_or_null_sql('part')} AS country, 1 AS by_country
           FROM (SELECT movie_id, unnest(string_split(country, '/')) AS part FROM films)
           WHERE {trimmed_or_null_sql('part')} IS NOT NULL
           UNION ALL SELECT movie_id, NULL, 0 FROM films),
     d AS (SELECT movie_id, decade FROM films WHERE decade IS NOT NULL UNION ALL SELECT movie_id, NULL FROM films)
SELECT genre, c.country, d.decade, count(*) AS movie_count, {mean2_sql(exact_sum_sql('rating'), 'count(*)')} AS avg_rating
FROM films JOIN g USING (movie_id) JOIN c USING (movie_id) JOIN d USING (movie_id) GROUP BY 1, 2, 3
"""
