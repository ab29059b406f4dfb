"""Films that the catalogue lists more than once, and merging them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelstats.config import fresh_dir
from reelstats.functions import trimmed_or_null
from reelstats.functions.sqltext import trimmed_or_null_sql


def _smallest_ids(links: DataFrame) -> DataFrame:
    """(movie_id, first_id): the smallest id that a film is linked with, directly or through others.

    ``links`` has a row (movie_id, root) for every group of a film; films of one
    root belong together. Each step passes the smallest id on within the groups and
    then jumps to the id that this id has found itself, so long chains take few steps.
    """
    spark, folder = links.sparkSession, fresh_dir(links.sparkSession, "film_copies")
    links.write.parquet(f"{folder}/links")
    links = spark.read.parquet(f"{folder}/links")
    links.groupBy("movie_id").agg(F.min("root").alias("first_id")).write.parquet(f"{folder}/0")
    step, changed = 0, True
    while changed:
        found = spark.read.parquet(f"{folder}/{step}")
        roots = links.join(found, "movie_id").groupBy("root").agg(F.min("first_id").alias("first_id"))
        passed = links.join(roots, "root").groupBy("movie_id").agg(F.min("first_id").alias("near"))
        jump = found.select(F.col("movie_id").alias("near"), F.col("first_id").alias("far"))
        step += 1
        (passed.join(jump, "near").join(found, "movie_id")
         .select("movie_id", F.least("near", "far").alias("first_id"), (F.least("near", "far") < F.col("first_id")).alias("changed"))
         .write.parquet(f"{folder}/{step}"))
        changed = not spark.read.parquet(f"{folder}/{step}").where("changed").isEmpty()
    return spark.read.parquet(f"{folder}/{step}").select("movie_id", "first_id")


def kept_films(movies: DataFrame) -> DataFrame:
    """(movie_id, kept_id): for every film the one that stands for it and its copies.

    Copies share their title and a director, and their years differ by one at most;
    copies of copies count too. The film with the most votes stands for its group, then
    the one with the smallest id. Films are not compared in pairs: the films of a
    title and director belong together as long as no year is missing between them.
    """
    def plain(text: F.Column | str) -> F.Column:
        return F.lower(trimmed_or_null(text))
    keys = ["title", "director", "year"]
    listed = (movies.where(F.col("year").isNotNull())
              .select("movie_id", plain("movie_name").alias("title"), "year",
                      F.explode(F.array_distinct(F.transform(F.split("director", "/"), plain))).alias("director"))
              .where(F.col("title").isNotNull() & F.col("director").isNotNull()))
    by_year = Window.partitionBy("title", "director").orderBy("year")  # a row per year, however many films it has
    years = (listed.groupBy(*keys).agg(F.min("movie_id").alias("root"), F.count(F.lit(1)).alias("films"))
             .withColumn("starts", F.coalesce(F.col("year") - F.lag("year").over(by_year) > 1, F.lit(False)).cast("int"))
             .withColumn("run", F.sum("starts").over(by_year)))
    run = Window.partitionBy("title", "director", "run")
    shared = (years.withColumns({"root": F.min("root").over(run), "films": F.sum("films").over(run)})
              .where("films > 1").select(*keys, "root"))
    groups = _smallest_ids(listed.join(shared, keys).select("movie_id", "root").distinct())
    members = groups.join(movies.select("movie_id", "rating_count"), "movie_id")
    best = members.groupBy("first_id").agg(F.max(F.struct("rating_count", (-F.col("movie_id")).alias("minus_id"))).alias("best"))
    merged = groups.join(best.select("first_id", (-F.col("best.minus_id")).alias("kept_id")), "first_id").select("movie_id", "kept_id")
    return movies.select("movie_id").join(merged, "movie_id", "left").select(
        "movie_id", F.coalesce("kept_id", "movie_id").alias("kept_id"))


def merged_tables(kept: DataFrame, movies: DataFrame, children: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The catalogue with the kept films only, and child rows pointing to them.

    Child rows without a film, or with one that is not in ``movies``, stay as they are.
    """
    moved = kept.where("movie_id <> kept_id")
    return {"movies": movies.join(moved, "movie_id", "left_anti").select(movies.columns)} | {
        name: rows.join(moved, "movie_id", "left").withColumn("movie_id", F.coalesce("kept_id", "movie_id")).select(rows.columns)
        for name, rows in children.items()}


KEPT_FILMS_SQL = f"""
WITH RECURSIVE listed AS (
       SELECT DISTINCT movie_id, year, lower({trimmed_or_null_sql('movie_name')}) AS title, lower({trimmed_or_null_sql('part')}) AS name
       FROM (SELECT movie_id, year, movie_name, unnest(string_split(director, '/')) AS part FROM movies)),
     pairs AS (SELECT DISTINCT a.movie_id AS a, b.movie_id AS b FROM listed a JOIN listed b
               ON a.title = b.title AND a.name = b.name AND abs(a.year - b.year) <= 1),
     reached AS (SELECT movie_id AS a, movie_id AS b FROM movies
                 UNION SELECT r.a, p.b FROM reached r JOIN pairs p ON r.b = p.a)
SELECT a AS movie_id, b AS kept_id FROM reached JOIN movies m ON m.movie_id = b
QUALIFY row_number() OVER (PARTITION BY a ORDER BY rating_count DESC NULLS LAST, b) = 1
"""
