"""Cull recommendations among surviving animals, with every reason that applies."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flockrank.operators.quantiles import quantile_column, quantiles

# Share of survivors below which a 300-day weight or health score is culled.
CULL_PERCENTILE = 0.10
POOR_REPRODUCTION_BELOW = 0.5
# Reasons, in the order they are listed.
REASON_FLAG = "Existing cull flag"
REASON_WEIGHT = "Low 300d weight"
REASON_HEALTH = "Poor health"
REASON_REPRO = "Poor reproduction"


def cull_thresholds(
    survivors: DataFrame,
    group_cols: Sequence[str] = (),
    approx: bool = False,
) -> DataFrame:
    """(group..., w10, h10): 10th percentiles of wt_300d and health_score."""
    q = quantiles(survivors, ["wt_300d", "health_score"], [CULL_PERCENTILE], group_cols, approx=approx)
    col = quantile_column(CULL_PERCENTILE)
    aggs = [
        F.max(F.when(F.col("column_name") == "wt_300d", F.col(col))).alias("w10"),
        F.max(F.when(F.col("column_name") == "health_score", F.col(col))).alias("h10"),
    ]
    if group_cols:
        return q.groupBy(*group_cols).agg(*aggs)
    return q.agg(*aggs)


def add_cull_reasons(
    survivors: DataFrame,
    group_cols: Sequence[str] = (),
    with_reproduction: bool = True,
    approx: bool = False,
    thresholds_from: DataFrame | None = None,
) -> DataFrame:
    """Survivors with ``reasons``, ``cull_recommended`` and ``cull_reasons`` text.

    Thresholds are one row per group (one row per preset at most), joined
    back by broadcast. ``thresholds_from`` names an equivalent, simpler
    frame of the same survivors to take the percentiles from.
    """
    base = survivors if thresholds_from is None else thresholds_from
    th = cull_thresholds(base, group_cols, approx)
    if group_cols:
        joined = survivors.join(F.broadcast(th), list(group_cols), "left")
    else:
        joined = survivors.crossJoin(F.broadcast(th))
    reasons = [
        F.when(F.col("cull_flag") == 1, F.lit(REASON_FLAG)),
        F.when(F.col("wt_300d") < F.col("w10"), F.lit(REASON_WEIGHT)),
        F.when(F.col("health_score") < F.col("h10"), F.lit(REASON_HEALTH)),
    ]
    if with_reproduction:
        reasons.append(F.when(F.col("weaning_rate") < POOR_REPRODUCTION_BELOW, F.lit(REASON_REPRO)))
    return (
        joined.withColumn("reasons", F.array_compact(F.array(*reasons)))
        .withColumn("cull_recommended", F.size("reasons") > 0)
        .withColumn("cull_reasons", F.array_join("reasons", "; "))
        .drop("w10", "h10")
    )


def reason_counts(culls: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """(reason, animals): recommended culls carrying each reason."""
    return (
        culls.where("cull_recommended")
        .select(*group_cols, F.explode("reasons").alias("reason"))
        .groupBy(*group_cols, "reason")
        .agg(F.count(F.lit(1)).alias("animals"))
    )
