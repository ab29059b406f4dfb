"""Whether a review without a score is favourable, judged from its words."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstats.functions import in_rating_range
from reelstats.functions.sqltext import in_range_sql

# Scores from which a review is favourable, and up to which it is unfavourable.
GOOD, BAD = 8, 4


def _with_words(reviews: DataFrame) -> DataFrame:
    """One row per word occurrence; a word is a run of letters, lower-cased."""
    return reviews.withColumn("word", F.explode(F.regexp_extract_all("review_content", F.lit(r"(\p{L}+)"), 1))).withColumn(
        "word", F.lower("word"))


def _scored(reviews: DataFrame) -> DataFrame:
    """The reviews to learn from, with ``good``: whether they are favourable."""
    clear = in_rating_range("user_rating", GOOD, 10) | in_rating_range("user_rating", 0, BAD)
    return reviews.where(F.col("review_content").isNotNull() & clear).select(
        "review_content", (F.col("user_rating") >= GOOD).alias("good"))


def word_weights(reviews: DataFrame) -> DataFrame:
    """(word, weight): how much a word speaks for a favourable review, from the scored ones.

    The weight is the logarithm of the word's share of all words in favourable
    reviews over that in unfavourable ones, with one occurrence added to each count.
    """
    counts = _with_words(_scored(reviews)).groupBy("word").agg(
        F.count_if("good").alias("f"), F.count_if(~F.col("good")).alias("u"))
    totals = counts.agg(F.sum("f").alias("all_f"), F.sum("u").alias("all_u"), F.count(F.lit(1)).alias("v"))
    return counts.join(F.broadcast(totals)).select(
        "word", (F.log((F.col("f") + 1) / (F.col("all_f") + F.col("v")))
                 - F.log((F.col("u") + 1) / (F.col("all_u") + F.col("v")))).alias("weight"))


def unscored_review_sentiment(reviews: DataFrame, weights: DataFrame) -> DataFrame:
    """(id, probability) that a review with words but no valid score is favourable.

    Words without a weight say nothing. There are no rows unless reviews of both kinds exist.
    """
    good, bad = _scored(reviews).agg(F.count_if("good"), F.count_if(~F.col("good"))).first()
    unscored = reviews.where(~F.coalesce(in_rating_range("user_rating"), F.lit(False)) & F.lit(good > 0 and bad > 0))
    words = _with_words(unscored.select("id", "review_content")).groupBy("id", "word").agg(F.count(F.lit(1)).alias("n"))
    odds = F.log(F.lit(float(good)) / F.lit(float(bad or 1))) + F.sum(F.col("n") * F.coalesce("weight", F.lit(0.0)))
    return words.join(weights, "word", "left").groupBy("id").agg((1 / (1 + F.exp(-odds))).alias("probability"))


UNSCORED_REVIEW_SENTIMENT_SQL = rf"""
WITH reviews AS (SELECT id, regexp_extract_all(review_content, '\p{{L}}+') AS words, {in_range_sql('user_rating')} AS valid,
                        CASE WHEN NOT {in_range_sql('user_rating')} THEN NULL WHEN user_rating >= {GOOD} THEN 1
                             WHEN user_rating <= {BAD} THEN 0 END AS good
                 FROM movie_reviews WHERE review_content IS NOT NULL),
     words AS (SELECT id, valid, good, lower(unnest(words)) AS word FROM reviews),
     counts AS (SELECT word, count(*) FILTER (good = 1) AS f, count(*) FILTER (good = 0) AS u
                FROM words WHERE good IS NOT NULL GROUP BY word),
     totals AS (SELECT sum(f) AS all_f, sum(u) AS all_u, count(*) AS v FROM counts),
     weights AS (SELECT word, ln((f + 1) / (all_f + v)) - ln((u + 1) / (all_u + v)) AS weight FROM counts, totals),
     kinds AS (SELECT count(*) FILTER (good = 1) AS f, count(*) FILTER (good = 0) AS u FROM reviews)
SELECT id, 1 / (1 + exp(-(ln(any_value(k.f) / any_value(k.u)) + sum(coalesce(weight, 0))))) AS probability
FROM words LEFT JOIN weights USING (word), kinds k WHERE NOT valid AND k.f > 0 AND k.u > 0 GROUP BY id
"""
