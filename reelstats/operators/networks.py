"""Actors' standing in the network of shared films."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstats.config import fresh_dir
from reelstats.functions import trimmed_or_null
from reelstats.operators.solver import solve_shared

# The share of an actor's standing that comes from co-actors.
DAMPING = 0.85


def distinct_credits(actors: DataFrame) -> DataFrame:
    """(movie_id, actor): every film's trimmed, non-empty names, each once."""
    return (actors.select("movie_id", trimmed_or_null("actor").alias("actor"))
            .where(F.col("movie_id").isNotNull() & F.col("actor").isNotNull()).distinct())


def co_star_counts(shared: DataFrame) -> DataFrame:
    """(actor, co_stars) from the credits (movie_id, actor, cast_size) of films with several actors.

    The cast of an actor's largest film is counted, not listed. Of the
    other films only names that aren't in it are added, so that one film with an
    enormous cast makes no pairs.
    """
    largest = shared.groupBy("actor").agg(
        F.max(F.struct("cast_size", "movie_id")).alias("top")).select("actor", "top.*").withColumnRenamed("movie_id", "top")
    met = (shared.select("actor", "movie_id").join(largest.select("actor", "top"), "actor").where("movie_id <> top")
           .join(shared.select("movie_id", F.col("actor").alias("other")), "movie_id").where("other <> actor")
           .select("actor", "top", "other").distinct())
    added = met.join(shared.select(F.col("movie_id").alias("top"), F.col("actor").alias("other")),
                     ["top", "other"], "left_anti").groupBy("actor").agg(F.count(F.lit(1)).alias("added"))
    return largest.join(added, "actor", "left").select(
        "actor", (F.col("cast_size") - 1 + F.coalesce("added", F.lit(0))).alias("co_stars"))


def actor_centrality(actors: DataFrame) -> DataFrame:
    """(actor, films, co_stars, centrality) of every actor who shares a film.

    Each pair of actors is linked as strongly as they share films. An actor passes
    85% of their centrality on to their co-actors, by the strength of the links,
    and everyone gets an equal part of the other 15%; centralities sum to 1.

    With c the centrality and w the strength of all links of an actor, x = c / w
    solves a system in which films pull on their casts: (w + 0.85 * films) * x -
    0.85 * (sum of x over the casts of all their films) = 0.15 / actors.
    """
    spark = actors.sparkSession
    path = fresh_dir(spark, "credits")
    # Names repeat, so files are much smaller than their rows: credits are merged, never broadcast.
    names = distinct_credits(actors).hint("merge")
    names.join(names.groupBy("movie_id").agg(F.count(F.lit(1)).alias("cast_size")), "movie_id").write.parquet(path)
    credits = spark.read.parquet(path).hint("merge")
    shared = credits.where("cast_size > 1")
    linked = credits.groupBy("actor").agg(
        F.count(F.lit(1)).alias("films"), F.count(F.when(F.col("cast_size") > 1, 1)).alias("shared"),
        F.sum(F.col("cast_size") - 1).cast("double").alias("strength")).where("shared > 0")
    number = linked.count()
    if not number:
        return linked.select("actor", "films", F.lit(0).cast("long").alias("co_stars"), F.lit(0.0).alias("centrality"))
    solved = solve_shared(
        shared.select(F.col("actor").alias("key"), F.col("movie_id").alias("group"), F.lit(1.0).alias("weight"),
                      F.lit(DAMPING).alias("pull")),
        linked.select(F.col("actor").alias("key"), (F.col("strength") + DAMPING * F.col("shared")).alias("diagonal"),
                      F.lit((1 - DAMPING) / number).alias("right")))
    return (linked.join(co_star_counts(shared), "actor").join(solved.withColumnRenamed("key", "actor"), "actor")
            .select("actor", "films", "co_stars", (F.col("strength") * F.col("x")).alias("centrality")))
