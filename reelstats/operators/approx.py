"""Approximate aggregates: sketches that merge across partitions.

* Distinct reviewers per film: an HLL sketch per film (Apache DataSketches,
  built into Spark). Sketches are partial aggregates, so the hot film is a
  few kilobytes per task, not its reviews. For small counts the sketch keeps
  an exact list of hashed coupons, so the estimate of a handful of reviewers
  is exact.
* Rating quartiles per year: Spark's ``percentile_approx`` (a mergeable
  quantile summary).
* Heavy reviewers: exact counts per name by default; optionally Misra-Gries
  summaries computed per partition and added up, so each partition ships
  at most ``capacity`` candidates instead of one row per distinct user.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstats.functions import in_rating_range

# Sketch size for distinct counts: 2**12 buckets, about 1.6% standard error.
HLL_LG_K = 12
# Accuracy of the quantile summary: rank error at most n / 10000.
QUANTILE_ACCURACY = 10_000


def approx_distinct_reviewers_per_movie(reviews: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Estimated distinct non-NULL reviewer names per film.

    The sketch ignores empty strings, so every name is prefixed with one
    fixed character first: a one-to-one mapping that keeps '' countable.
    """
    name = F.concat(F.lit("u"), F.col("user_name"))
    return (reviews.where(F.col("movie_id").isNotNull())
            .groupBy("movie_id")
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg(name, lg_k))
                 .cast("double").alias("approx_reviewers")))


def approx_rating_quantiles_by_year(movies: DataFrame,
                                    accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per release year: film count and approximate rating quartiles."""
    rows = movies.where(F.col("year").isNotNull() & in_rating_range("rating"))
    q = F.percentile_approx("rating", [0.25, 0.5, 0.75], accuracy)
    agg = rows.groupBy("year").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return agg.select("year", "n", F.col("_q")[0].alias("q25"), F.col("_q")[1].alias("q50"),
                      F.col("_q")[2].alias("q75"))


def _misra_gries(capacity: int):
    """Per-partition Misra-Gries summary of the ``user_name`` column.

    Exact counts are reduced by the (capacity+1)-th largest count and only
    positive remainders are kept. Each kept estimate undercounts by at most
    rows / (capacity + 1) of the partition; summing partitions keeps the
    bound relative to all rows.
    """
    def summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: pd.Series | None = None
        for pdf in batches:
            vc = pdf["user_name"].value_counts(dropna=True)
            counts = vc if counts is None else counts.add(vc, fill_value=0)
            if len(counts) > 4 * capacity:
                counts = _reduce(counts, capacity)
        if counts is None or counts.empty:
            return
        counts = _reduce(counts, capacity)
        yield pd.DataFrame({"user_name": counts.index.astype(object),
                            "estimate": counts.values.astype("int64")})
    return summarise


def _reduce(counts: pd.Series, capacity: int) -> pd.Series:
    if len(counts) <= capacity:
        return counts
    threshold = counts.nlargest(capacity + 1).iloc[-1]
    kept = counts - threshold
    return kept[kept > 0]


def approx_top_reviewers(reviews: DataFrame, share: float = 0.001, error: float = 0.0001,
                         method: str = "count") -> DataFrame:
    """Users writing at least ``share`` of all reviews with a user name.

    ``method="count"`` (the default) counts rows per name with a partial
    aggregate in the JVM: exact, so within any error bound, and the fastest
    choice while the number of distinct names per task is moderate.
    ``method="misra_gries"`` bounds the shuffle instead: each partition
    ships at most ``ceil(1 / error)`` candidates, every estimate is within
    ``error * N`` below the true count, and keeping estimates of at least
    ``(share - error) * N`` reports every user at ``share`` and none below
    ``share - error``. It pays for this by passing the name column through
    Arrow to Python, so it is for name sets too large to aggregate.
    """
    named = reviews.select("user_name").where(F.col("user_name").isNotNull())
    total = named.select(F.count(F.lit(1))).scalar()
    if method == "count":
        counts = named.groupBy("user_name").agg(F.count(F.lit(1)).alias("_est"))
        threshold = total * F.lit(share)
    elif method == "misra_gries":
        capacity = int(-(-1 // error))
        # Ship this module's task code by value, so executors need no install.
        cloudpickle.register_pickle_by_value(sys.modules[__name__])
        summaries = named.mapInPandas(_misra_gries(capacity), "user_name string, estimate long")
        counts = summaries.groupBy("user_name").agg(F.sum("estimate").alias("_est"))
        threshold = total * F.lit(share - error)
    else:
        raise ValueError(f"unknown method {method!r}")
    return (counts.where(F.col("_est") >= threshold)
            .select("user_name", F.col("_est").cast("double").alias("approx_reviews")))
