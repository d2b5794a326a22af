"""Close relatives among the animals that could be mated."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flockrank.operators.pedigree import UNKNOWN

PART = 2000  # ewes that share one relative with a ram and are compared with it in the same task


def related_pairs(rams: DataFrame, ewes: DataFrame, part: int = PART) -> DataFrame:
    """(ram_id, ewe_id, relation) of every ram and ewe too closely related to be mated.

    ``relation`` is the first that holds of dam, daughter, full_sib and
    half_sib. Both tables have animal_id, sire_id and dam_id, each animal once;
    a missing or unknown parent is no relative. Parents need no row of their
    own to make siblings.

    Animals meet on four keys: the sire, the dam, the ewe as the ram's dam and
    the ram as the ewe's sire. A pair that meets on several is kept on the
    first one, so no pair has to be made unique afterwards. The ewes of a
    popular parent are cut into parts of about ``part`` animals; the rams go to
    each part, so no task holds all offspring of one parent.
    """
    known = lambda tag: F.when(F.col(tag) != UNKNOWN, F.col(tag))
    side = lambda animals, name: animals.select(
        F.col("animal_id").alias(name), known("sire_id").alias(f"{name}_sire"), known("dam_id").alias(f"{name}_dam")
    )
    rams, ewes = side(rams, "ram"), side(ewes, "ewe")
    ways = [("ram_sire", "ewe_sire"), ("ram_dam", "ewe_dam"), ("ram_dam", "ewe"), ("ram", "ewe_sire")]

    def by_relative(animals: DataFrame, names: list[str]) -> DataFrame:
        keys = F.array(*[F.struct(F.lit(way).alias("way"), F.col(name).alias("relative")) for way, name in enumerate(names)])
        return animals.select("*", F.inline(keys)).where(F.col("relative").isNotNull())

    ram_keys, ewe_keys = by_relative(rams, [r for r, _ in ways]), by_relative(ewes, [e for _, e in ways])
    popular = ewe_keys.groupBy("way", "relative").count().where(F.col("count") > part)
    popular = popular.select("way", "relative", F.ceil(F.col("count") / part).cast("int").alias("parts"))
    parts = F.coalesce("parts", F.lit(1))
    ewe_parts = ewe_keys.join(popular, ["way", "relative"], "left").withColumn("part", F.pmod(F.hash("ewe"), parts)).drop("parts")
    ram_parts = ram_keys.join(popular, ["way", "relative"], "left").withColumn("part", F.explode(F.sequence(F.lit(0), parts - 1))).drop("parts")

    holds = [F.coalesce(F.col(r) == F.col(e), F.lit(False)) for r, e in ways]
    first = F.when(holds[0], 0).when(holds[1], 1).when(holds[2], 2).otherwise(3)
    same_sire, same_dam, is_dam, is_daughter = holds
    relation = F.when(is_dam, "dam").when(is_daughter, "daughter").when(same_sire & same_dam, "full_sib").otherwise("half_sib")
    met = ram_parts.join(ewe_parts, ["way", "relative", "part"]).where(F.col("way") == first)
    return met.select(F.col("ram").alias("ram_id"), F.col("ewe").alias("ewe_id"), relation.alias("relation"))
