"""Checks of recorded parents against the parents' own records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

UNKNOWN = "Unknown"


def pedigree_issues(animals: DataFrame) -> DataFrame:
    """Animals whose recorded parents cannot be right, with the codes of what is wrong.

    ``own_parent``: the animal names itself; ``same_parents``: sire and dam are
    one tag; ``sire_not_ram``, ``dam_not_ewe``: the parent's record has another
    sex; ``sire_too_young``, ``dam_too_young``: the parent was not born before
    the animal. Only known parents are joined, so missing ones form no hot key.
    """
    parents = F.array(
        F.struct(F.lit("sire").alias("role"), F.col("sire_id").alias("tag")),
        F.struct(F.lit("dam").alias("role"), F.col("dam_id").alias("tag")),
    )
    claims = animals.select("animal_id", "sire_id", "dam_id", "birth_date", F.explode(parents).alias("parent"))
    claims = claims.select("animal_id", "sire_id", "dam_id", "birth_date", "parent.*").where(F.col("tag") != UNKNOWN)
    records = animals.select(F.col("animal_id").alias("tag"), F.col("sex").alias("_sex"), F.col("birth_date").alias("_born"))
    sire = F.col("role") == "sire"
    both_known = (F.col("sire_id") != UNKNOWN) & (F.col("sire_id") == F.col("dam_id"))
    codes = F.array(
        F.when(F.col("tag") == F.col("animal_id"), "own_parent"),
        F.when(both_known, "same_parents"),
        F.when(sire & F.col("_sex").isin("Ewe", "Wether"), "sire_not_ram"),
        F.when(~sire & F.col("_sex").isin("Ram", "Wether"), "dam_not_ewe"),
        F.when(F.col("_born") >= F.col("birth_date"), F.concat("role", F.lit("_too_young"))),
    )
    found = claims.join(records, "tag", "left").withColumn("issue", F.explode(F.array_compact(codes)))
    return found.groupBy("animal_id", "sire_id", "dam_id").agg(F.array_sort(F.collect_set("issue")).alias("issues"))
