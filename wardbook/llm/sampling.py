"""Draw a bounded training sample from a table of any size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def sample_per_class(docs: DataFrame, labels: DataFrame, per_class: int, key: str, salt: str = "sample") -> DataFrame:
    """At most ``per_class`` rows of ``docs`` for each value of ``label``, which is added as ``_class``.

    ``labels`` has a row (key, label) for each row that may be drawn.  Rows are picked by a
    hash of ``key``, so the sample does not depend on row order or partitioning.  Only keys
    and labels are counted and ranked; the chosen keys, few by construction, are then sent to
    the documents, so no text is shuffled.  Rows without a label or key are left out.
    """
    known = labels.select(F.col(key).alias("_key"), F.col("label").alias("_class")).where("_class IS NOT NULL AND _key IS NOT NULL").distinct()
    draw = F.xxhash64(F.col("_key"), F.lit(salt))
    # The smallest draws are chosen, so of each class only about twice as many rows as needed have to be ranked.
    sizes = known.groupBy("_class").agg(F.count("*").alias("_n"))
    early = known.join(F.broadcast(sizes), "_class").where((draw / F.lit(2.0**64) + 0.5) * F.col("_n") <= 2 * per_class + 50)
    place = F.row_number().over(Window.partitionBy("_class").orderBy(draw, "_key"))
    chosen = early.withColumn("_place", place).where(F.col("_place") <= per_class).select("_key", "_class")
    return docs.join(F.broadcast(chosen), F.col(key) == F.col("_key")).drop("_key")
