"""Sparse linear systems over things that share groups, by conjugate gradients.

Actors share films, films share reviewers. Each thing has an unknown x, and
each group pulls on its members by their common total:

    diagonal * x - sum over its groups of weight * pull * total(group) = right
    total(group) = sum of weight * x over the group's members

Pairs of members are never made: a step takes each group's total and hands it
back to the members. Only a few sums reach the driver: tables are always merged,
since their small files hold far more than is fit to broadcast. Every step is
written to the shared folder, so a lost executor costs one step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from reelstats.config import fresh_dir

TOLERANCE = 1e-10
MAX_STEPS = 1000
# A group of more members gets its total in several tasks.
PART_ROWS = 1_000_000


def solve_shared(ties: DataFrame, unknowns: DataFrame, tolerance: float = TOLERANCE) -> DataFrame:
    """(key, x) of every row of ``unknowns``.

    ``ties`` has (key, group, weight, pull), at most one row for a key and
    group, and ``pull`` the same for all of a group. ``unknowns`` has (key,
    diagonal, right), one row per key. The system must be positive definite. The
    steps end when the residual, scaled by the diagonal, is ``tolerance``
    times that of x = 0.
    """
    spark, folder = ties.sparkSession, fresh_dir(ties.sparkSession, "solver")

    def saved(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.schema(df.schema).parquet(f"{folder}/{name}").hint("merge")

    sizes = ties.groupBy("group").agg(F.ceil(F.count(F.lit(1)) / F.lit(PART_ROWS)).cast("int").alias("parts"))
    ties = saved(ties.join(sizes, "group").withColumn("part", F.pmod(F.xxhash64("key"), "parts").cast("int")), "ties")
    state = unknowns.select("key", "diagonal", F.lit(0.0).alias("x"), F.col("right").alias("r"),
                            (F.col("right") / F.col("diagonal")).alias("p"))
    start = None
    for step in range(MAX_STEPS):
        totals = (ties.join(state.select("key", "p"), "key").groupBy("group").agg(
            (F.sum(F.col("weight") * F.col("p")) * F.first("pull")).alias("total"), F.first("parts").alias("parts"))
            .select("group", "total", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part")))
        drawn = (ties.join(totals, ["group", "part"]).groupBy("key")
                 .agg(F.sum(F.col("weight") * F.col("total")).alias("drawn")))
        r, q, d = F.col("r"), F.col("q"), F.col("diagonal")
        sums = Observation()
        here = saved(state.join(drawn, "key", "left").withColumn(
            "q", d * F.col("p") - F.coalesce("drawn", F.lit(0.0))).drop("drawn").observe(
                sums, F.sum(F.col("p") * q).alias("pq"), F.sum(r * r / d).alias("rr"),
                F.sum(r * q / d).alias("rq"), F.sum(q * q / d).alias("qq")), f"step-{step}")
        pq, rr, rq, qq = (sums.get[k] or 0.0 for k in ("pq", "rr", "rq", "qq"))
        start = rr if start is None else start
        if rr <= tolerance ** 2 * start:
            return here.select("key", "x")
        length = rr / pq
        turn = max(0.0, rr - 2 * length * rq + length ** 2 * qq) / rr
        state = here.select("key", "diagonal", (F.col("x") + F.lit(length) * F.col("p")).alias("x"),
                            (r - F.lit(length) * q).alias("r"),
                            ((r - F.lit(length) * q) / d + F.lit(turn) * F.col("p")).alias("p"))
    raise RuntimeError(f"no solution after {MAX_STEPS} steps")
