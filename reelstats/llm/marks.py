"""A bitmap of keys, of one fixed size, that tells tasks which rows can't be in a join."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BITS = 1 << 27


def _placed(rows: DataFrame, key: str) -> DataFrame:
    return rows.withColumn("_at", F.pmod(F.xxhash64(key), F.lit(BITS))).withColumn(
        "_bucket", F.bitmap_bucket_number("_at")).withColumn("_at", F.bitmap_bit_position("_at"))


def divided(rows: DataFrame, keys: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """The rows whose ``key`` may be in ``keys``, and those whose ``key`` is not.

    The first have all rows with such a key and perhaps a few others: the more
    keys there are, the more. So only they need to be shuffled to a join. The
    bitmap is broadcast; it takes 16 MB at most.
    """
    marks = (_placed(keys.select(key), key).repartition("_bucket").groupBy(F.col("_bucket").alias("_of"))
             .agg(F.bitmap_construct_agg("_at").alias("_bits")))
    byte = F.expr("cast(conv(hex(substring(_bits, cast(_at div 8 as int) + 1, 1)), 16, 10) as int)")
    same = (F.col("_bucket") == F.col("_of")) & (F.getbit(byte, F.expr("cast(_at % 8 as int)")) == 1)
    return tuple(_placed(rows, key).join(F.broadcast(marks), same, how).drop("_at", "_bucket")
                 for how in ("left_semi", "left_anti"))
