"""Compare rows within hash buckets of any size, in bounded pieces."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def paired_blocks(members: DataFrame, key: str, most: int) -> DataFrame:
    """Deal each bucket's members out so that every pair meets exactly once.

    ``members`` has a ``_bucket`` column; ``key`` tells members apart.  A bucket
    of more than ``most`` rows is cut into blocks by a hash of the key, and every two
    of its blocks (and each block with itself) form one row of the result,
    so no task has to hold a large bucket.  Buckets of one row have
    no pairs and are left out.

    Returns ``left`` and ``right`` arrays of members.  With a right side, only
    pairs across the two sides are new; without one, pairs within the left.
    """
    payload = F.struct(*[F.col(c) for c in members.columns if c != "_bucket"])
    sizes = members.groupBy("_bucket").agg(F.count("*").alias("_n")).where("_n > 1")
    dealt = members.join(sizes, "_bucket").select(
        "_bucket",
        payload.alias("_row"),
        F.ceil(F.col("_n") / most).alias("_blocks"),
        F.pmod(F.xxhash64(F.col(key), F.lit("block")), F.ceil(F.col("_n") / most)).alias("_own"),
    )
    met = dealt.withColumn("_other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("_blocks") - 1)))
    low, high = F.least("_own", "_other"), F.greatest("_own", "_other")
    return met.groupBy("_bucket", low.alias("_low"), high.alias("_high")).agg(
        F.collect_list(F.when(F.col("_own") <= F.col("_other"), F.col("_row"))).alias("left"),
        F.collect_list(F.when(F.col("_own") > F.col("_other"), F.col("_row"))).alias("right"),
    ).select("left", "right")
