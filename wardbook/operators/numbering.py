"""Consecutive numbering of rows without a single-partition window.

``row_number()`` over an unpartitioned window moves every row into one task.
Instead, rows are split into up to ``buckets`` value ranges cut at
approximate quantiles of the ordering column, numbered within each range,
and shifted by the number of rows in all earlier ranges.  Only the per-range
counts (at most ``buckets`` rows) are combined in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def consecutive_rank(df: DataFrame, order_col: str, out: str = "rank", buckets: int = 256) -> DataFrame:
    """Add ``out`` = 1-based position of each row when sorted by ``order_col``.

    ``order_col`` must be unique and not NULL.
    """
    fractions = [i / buckets for i in range(1, buckets)]
    # The cut points are one aggregate row of at most ``buckets - 1`` values.
    found = df.select(F.percentile_approx(order_col, fractions, 10000)).first()[0] or []
    cuts = F.array(*[F.lit(c) for c in sorted(set(found))]) if found else F.array().cast("array<bigint>")
    value = F.col(order_col)
    bucketed = df.withColumn("_bucket", F.size(F.filter(cuts, lambda c: c < value)))
    sizes = bucketed.groupBy("_bucket").agg(F.count("*").alias("_size"))
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_bucket", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    within = Window.partitionBy("_bucket").orderBy(order_col)
    return (
        bucketed.join(F.broadcast(offsets), "_bucket")
        .withColumn(out, F.col("_offset") + F.row_number().over(within))
        .drop("_bucket", "_offset")
    )
