"""Drugs that are often prescribed together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardbook.plans.ward import Ward
from wardbook.sources.snapshots import SnapshotStore


def drug_combinations(ward: Ward, store: SnapshotStore, least: int = 20) -> DataFrame:
    """Every set of two or more drug names that are all prescribed in at least ``least`` visits.

    Sets grow by one name at a time.  A set can only be frequent if every part of it is, so each level
    extends just the frequent sets of the level before, visit by visit, by the visit's later names; pairs of rare names
    are never formed.  Each level is stored, so a lost executor costs one level.  Sets hold numbers in place of the names,
    which makes them a fraction of the size to sort, shuffle and store.

    Returns ``drug_names`` in code-point order, ``visits`` and ``lift``: how many times more visits have the
    set than would by chance, given how often each name is prescribed.
    """
    sid = store.new_id()

    def written(name: str, df: DataFrame) -> DataFrame:
        return store.spark.read.parquet(store.write(sid, name, df))

    # The numbers are stored, because they would be others if they were worked out again.
    numbers = written("numbers", ward.drugs.select("drug_name").distinct().withColumn("name", F.monotonically_increasing_id()))
    drugs = ward.small("drugs", ward.drugs.select("drug_id", "drug_name").join(numbers, "drug_name").select("drug_id", "name"))
    named = written("names", ward.prescriptions.select("visit_id", "drug_id").join(drugs, "drug_id").select("visit_id", "name").distinct())
    singles = written("singles", named.groupBy("name").agg(F.count("*").alias("with_name")).join(numbers, "name"))
    frequent = ward.small("drugs", singles.where(F.col("with_name") >= least).select("name"))
    baskets = named.join(frequent, "name").groupBy("visit_id").agg(F.array_sort(F.collect_list("name")).alias("names"))
    # A frequent set in a visit, and the visit's names that come after the set's last one.
    found = baskets.where(F.size("names") > 1).select(F.posexplode("names").alias("at", "name"), "names")
    found = found.select(F.array("name").alias("set"), F.slice("names", F.col("at") + 2, F.size("names")).alias("later"))
    levels = []
    while True:
        grown = found.where(F.size("later") > 0).select("set", "later", F.posexplode("later").alias("at", "name"))
        grown = grown.select(F.array_append("set", F.col("name")).alias("set"), F.slice("later", F.col("at") + 2, F.size("later")).alias("later"))
        grown = written(f"level_{len(levels)}", grown)
        counted = grown.groupBy("set").agg(F.count("*").alias("visits")).where(F.col("visits") >= least)
        levels.append(written(f"frequent_{len(levels)}", counted))
        if levels[-1].isEmpty():
            break
        found = grown.where(F.size("later") > 0).join(levels[-1].select("set"), "set", "left_semi")
    sets = levels[0]
    for level in levels[1:]:
        sets = sets.unionByName(level)
    visits = named.select(F.count_distinct("visit_id")).scalar()
    shares = sets.select("set", "visits", F.explode("set").alias("name")).join(ward.small("drugs", singles), "name")
    expected = shares.groupBy("set", "visits").agg(
        F.array_sort(F.collect_list("drug_name")).alias("drug_names"), F.product(F.col("with_name") / visits).alias("_chance")
    )
    return expected.select("drug_names", "visits", (F.col("visits") / visits / F.col("_chance")).alias("lift"))
