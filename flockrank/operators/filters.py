"""Hard filters with per-rule accounting, and soft flags.

A hard rule removes an animal; every rule is counted on the whole input, so
the counts overlap. A null animal value fails its rule; a rule whose
threshold is null is not applied. Thresholds are Columns, so the same rules
run with one preset's literals or with the columns of a joined preset
table (all presets scored in one job).
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flockrank.operators.presets import Preset

HARD_RULES = ("birth", "footrot", "dag", "wean", "micron", "bse")
#: What the hard rules read of an animal.
FILTER_INPUTS = ("wt_birth", "footrot_score", "dag_score", "wt_wean", "micron", "bse_pass")
# Soft-flag thresholds: light 200- and 300-day weights, low weaning rate.
SOFT_200D = 40.0
SOFT_300D = 50.0
SOFT_WEANING = 0.5


def preset_thresholds(preset: Preset) -> dict[str, Column]:
    return {
        "min_birth_weight": F.lit(preset.min_birth_weight).cast("double"),
        "max_footrot_score": F.lit(preset.max_footrot_score).cast("int"),
        "max_dag_score": F.lit(preset.max_dag_score).cast("int"),
        "min_weaning_weight": F.lit(preset.min_weaning_weight).cast("double"),
        "max_micron": F.lit(preset.max_micron).cast("double"),
        "bse_pass_required": F.lit(preset.bse_pass_required).cast("boolean"),
    }


def column_thresholds(prefix: str = "") -> dict[str, Column]:
    names = (
        "min_birth_weight",
        "max_footrot_score",
        "max_dag_score",
        "min_weaning_weight",
        "max_micron",
        "bse_pass_required",
    )
    return {n: F.col(prefix + n) for n in names}


def hard_rules(t: Mapping[str, Column], with_bse: bool = True) -> dict[str, tuple[Column, Column]]:
    """Rule name -> (applied, passed) boolean columns."""
    c = F.col
    rules = {
        "birth": (t["min_birth_weight"].isNotNull(), F.coalesce(c("wt_birth") >= t["min_birth_weight"], F.lit(False))),
        "footrot": (t["max_footrot_score"].isNotNull(), F.coalesce(c("footrot_score") <= t["max_footrot_score"], F.lit(False))),
        "dag": (t["max_dag_score"].isNotNull(), F.coalesce(c("dag_score") <= t["max_dag_score"], F.lit(False))),
        "wean": (t["min_weaning_weight"].isNotNull(), F.coalesce(c("wt_wean") >= t["min_weaning_weight"], F.lit(False))),
        "micron": (t["max_micron"].isNotNull(), F.coalesce(c("micron") <= t["max_micron"], F.lit(False))),
    }
    if with_bse:
        rules["bse"] = (F.coalesce(t["bse_pass_required"], F.lit(False)), F.coalesce(c("bse_pass"), F.lit(False)))
    return rules


def passes_all(rules: Mapping[str, tuple[Column, Column]]) -> Column:
    ok = F.lit(True)
    for applied, passed in rules.values():
        ok = ok & (~applied | passed)
    return ok


def apply_hard_filters(df: DataFrame, t: Mapping[str, Column], with_bse: bool = True) -> DataFrame:
    """The animals passing every applied rule."""
    return df.where(passes_all(hard_rules(t, with_bse)))


def rule_failures(df: DataFrame, t: Mapping[str, Column], with_bse: bool = True, group_cols=()) -> DataFrame:
    """One aggregate: total, survivors and per-rule failures (0 when not applied)."""
    rules = hard_rules(t, with_bse)
    aggs = [F.count(F.lit(1)).alias("total"), F.count_if(passes_all(rules)).alias("survivors")]
    for name, (applied, passed) in rules.items():
        aggs.append(F.count_if(applied & ~passed).alias(f"removed_{name}"))
        aggs.append(F.max(applied.cast("int")).alias(f"applied_{name}"))
    if group_cols:
        return df.groupBy(*group_cols).agg(*aggs)
    return df.agg(*aggs)


def hard_filter_accounting(df: DataFrame, t: Mapping[str, Column], with_bse: bool = True) -> DataFrame:
    """One row per applied rule removing at least one animal: (rule, removed)."""
    counts = rule_failures(df, t, with_bse)
    names = [r for r in HARD_RULES if with_bse or r != "bse"]
    stacked = counts.select(
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(r).alias("rule"),
                        F.lit(i).alias("_pos"),
                        F.col(f"removed_{r}").cast("bigint").alias("removed"),
                        F.coalesce(F.col(f"applied_{r}"), F.lit(0)).alias("_applied"),
                    )
                    for i, r in enumerate(names)
                ]
            )
        ).alias("_r")
    ).select("_r.*")
    return stacked.where((F.col("_applied") == 1) & (F.col("removed") > 0)).orderBy("_pos").select("rule", "removed")


def add_soft_flags(df: DataFrame) -> DataFrame:
    c = F.col
    return df.withColumns(
        {
            "soft_filter_200d": F.coalesce(c("wt_200d") < SOFT_200D, F.lit(False)),
            "soft_filter_300d": F.coalesce(c("wt_300d") < SOFT_300D, F.lit(False)),
            "soft_filter_weaning": F.coalesce(c("weaning_rate") < SOFT_WEANING, F.lit(False)),
        }
    )


def filter_summary(df: DataFrame, t: Mapping[str, Column], with_bse: bool = True) -> DataFrame:
    """One row: total, survivors, removed and soft-flag counts among survivors."""
    flagged = add_soft_flags(df)
    ok = passes_all(hard_rules(t, with_bse))
    return flagged.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(ok).alias("survivors"),
        F.count_if(ok & F.col("soft_filter_200d")).alias("soft_200d"),
        F.count_if(ok & F.col("soft_filter_300d")).alias("soft_300d"),
        F.count_if(ok & F.col("soft_filter_weaning")).alias("soft_weaning"),
    ).select(
        F.col("total").cast("bigint"),
        F.col("survivors").cast("bigint"),
        (F.col("total") - F.col("survivors")).cast("bigint").alias("removed"),
        F.col("soft_200d").cast("bigint"),
        F.col("soft_300d").cast("bigint"),
        F.col("soft_weaning").cast("bigint"),
    )


def preset_filter_comparison(df: DataFrame, presets: DataFrame) -> DataFrame:
    """Per preset: survivors and per-rule removal counts on the same animals.

    The preset table is small configuration and is broadcast; each animal
    row is paired with every preset inside the scan stage and the counts are
    reduced map-side, so the data is never multiplied across a shuffle.
    """
    from flockrank.operators.presets import checked_broadcast

    p = presets.select(
        "preset_name",
        *[F.col(n).alias(f"p_{n}") for n in (
            "min_birth_weight",
            "max_footrot_score",
            "max_dag_score",
            "min_weaning_weight",
            "max_micron",
            "bse_pass_required",
        )],
    )
    paired = df.crossJoin(checked_broadcast(p))
    counts = rule_failures(paired, column_thresholds("p_"), True, group_cols=["preset_name"])
    return counts.select(
        "preset_name",
        F.col("survivors").cast("bigint"),
        *[F.col(f"removed_{r}").cast("bigint").alias(f"removed_{r}") for r in HARD_RULES],
    )
