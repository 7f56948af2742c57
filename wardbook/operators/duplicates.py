"""People who are registered more than once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardbook.session import work_root

BLANK = "\0"  # stands for one character of a name, whichever it is


def similar_names(people: DataFrame) -> DataFrame:
    """Links between people born on one day whose names are one edit apart.

    ``people`` has ``person`` (an id), ``date_of_birth`` and ``name``, and each pair of the latter two once.  Names that
    differ in one character become equal when that character is blanked out, and a name with one character
    more becomes the other one without it, so equal keys give exactly the names to link and
    no two names are ever compared.  All names of a key are linked to the smallest id among them.
    """
    places = F.sequence(F.lit(1), F.length("name"))
    before, after = (lambda i: F.substring("name", F.lit(1), i - 1)), (lambda i: F.substring("name", i + 1, F.length("name")))
    blanked = people.select("person", "date_of_birth", F.explode(F.transform(places, lambda i: F.concat(before(i), F.lit(BLANK), after(i)))).alias("key"))
    alike = blanked.groupBy("date_of_birth", "key").agg(F.min("person").alias("to"), F.collect_set("person").alias("all")).where("size(all) > 1")
    replaced = alike.select(F.explode("all").alias("person"), "to")
    shorter = people.select("person", "date_of_birth", F.explode(F.array_distinct(F.transform(places, lambda i: F.concat(before(i), after(i))))).alias("name"))
    removed = shorter.join(people.withColumnRenamed("person", "to"), ["date_of_birth", "name"]).select("person", "to")
    return replaced.unionByName(removed).where("person <> to")


def smallest_reachable(links: DataFrame) -> DataFrame:
    """For every id in ``links`` (person, to), the smallest id that it hangs together with, as ``group_id``.

    Each round, every id takes the smallest group of its neighbours and then that group's own group, so
    the distance covered doubles.  Rounds are checkpointed in the session's shared folder.
    """
    work_root(links.sparkSession)
    both = links.unionByName(links.select(F.col("to").alias("person"), F.col("person").alias("to"))).distinct().checkpoint()
    groups = both.groupBy("person").agg(F.least(F.col("person"), F.min("to")).alias("group_id"))
    while True:
        groups = groups.checkpoint()
        near = both.join(groups.withColumnRenamed("person", "to"), "to").groupBy("person").agg(F.min("group_id").alias("near"))
        nearer = groups.join(near, "person").select("person", "group_id", F.least("group_id", "near").alias("to"))
        jumped = nearer.join(groups.select(F.col("person").alias("to"), F.col("group_id").alias("beyond")), "to")
        moved = jumped.select("person", "group_id", F.least("to", "beyond").alias("next")).checkpoint()
        if moved.where("next <> group_id").isEmpty():
            return groups
        groups = moved.select("person", F.col("next").alias("group_id"))


def duplicate_patients(patients: DataFrame) -> DataFrame:
    """Groups of current patients with one date of birth and the same name, give or take one character.

    Names are compared in lower case, without spaces at either end.  Patients linked through others belong to one group.
    Returns ``patient_id``, ``group_id`` (the smallest id of the group) and ``members``; patients without a
    date of birth or a full name, or with no double, are left out.
    """
    part = lambda c: F.trim(F.lower(F.col(c)))
    known = patients.where((part("first_name") != "") & (part("last_name") != "") & F.col("date_of_birth").isNotNull() & F.col("patient_id").isNotNull())
    named = known.select("patient_id", "date_of_birth", F.concat_ws(" ", part("first_name"), part("last_name")).alias("name"))
    # Namesakes born on one day count as one person, named by the smallest id, so many of them are no special case.
    people = named.groupBy("date_of_birth", "name").agg(F.min("patient_id").alias("person"), F.count("*").alias("ids")).checkpoint()
    groups = smallest_reachable(similar_names(people.drop("ids")))
    grouped = people.join(groups, "person", "left").withColumn("group_id", F.coalesce("group_id", "person"))
    sizes = grouped.groupBy("group_id").agg(F.sum("ids").alias("members")).where("members > 1")
    found = grouped.join(sizes, "group_id").select("date_of_birth", "name", "group_id", "members")
    return named.join(found, ["date_of_birth", "name"]).select("patient_id", "group_id", "members")
