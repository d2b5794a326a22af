"""Per-animal performance indicators and their distribution statistics."""

from __future__ import annotations

import datetime as dt
from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flockrank.functions.numeric import row_mean
from flockrank.functions.text import strip_ws
from flockrank.operators.quantiles import quantile_column, quantiles
from flockrank.schema import METRICS

# Clean fleece yield: share of the greasy fleece weight left after scouring.
WOOL_YIELD = 0.65
# Breeding soundness: minimum 300-day weight, worst accepted foot and dag
# scores, lowest accepted temperament.
BSE_MIN_WT_300D = 50.0
BSE_MAX_FOOTROT = 2
BSE_MAX_DAG = 2
BSE_MIN_TEMPERAMENT = 3
DEFAULT_AS_OF = dt.date(2026, 7, 1)
#: The record fields that each indicator is computed from.
KPI_INPUTS = {
    "adg_100_200d": ("wt_100d", "wt_200d"),
    "adg_200_300d": ("wt_200d", "wt_300d"),
    "adg_birth_200d": ("wt_birth", "wt_200d"),
    "cfw": ("gfw",),
    "micron_score": ("micron",),
    "staple_len_score": ("staple_len",),
    "weaning_rate": ("lambs_born", "lambs_weaned"),
    "pregnancy_success": ("preg_scan",),
    "reproductive_efficiency": ("lambs_weaned",),
    "fec_score": ("fec_count",),
    "health_score": ("footrot_score", "dag_score"),
    "temperament_score": ("temperament",),
    "bse_pass": ("wt_300d", "footrot_score", "dag_score", "temperament"),
    "wt_200d_adj": ("wt_200d",),
    "wt_300d_adj": ("wt_300d",),
    "age_200d": (),
    "age_300d": (),
}


def add_kpis(df: DataFrame, indicators: Collection[str] = tuple(KPI_INPUTS)) -> DataFrame:
    """Growth, wool, reproduction, health and soundness indicators as new columns.

    ``indicators`` chooses some of them; the table needs only their inputs.

    Any null operand makes an arithmetic result null; division by zero
    gives null instead of an error.
    """
    c = F.col
    bse = (
        F.coalesce(c("wt_300d") >= BSE_MIN_WT_300D, F.lit(False))
        & F.coalesce(c("footrot_score") <= BSE_MAX_FOOTROT, F.lit(True))
        & F.coalesce(c("dag_score") <= BSE_MAX_DAG, F.lit(True))
        & F.coalesce(c("temperament") >= BSE_MIN_TEMPERAMENT, F.lit(True))
    )
    columns = {
        "adg_100_200d": (c("wt_200d") - c("wt_100d")) / 100.0,
        "adg_200_300d": (c("wt_300d") - c("wt_200d")) / 100.0,
        "adg_birth_200d": (c("wt_200d") - c("wt_birth")) / 200.0,
        "cfw": c("gfw") * WOOL_YIELD,
        "micron_score": F.try_divide(F.lit(1.0), c("micron") + 0.1),
        "staple_len_score": c("staple_len"),
        "weaning_rate": F.when(c("lambs_born") > 0, c("lambs_weaned") / c("lambs_born")),
        "pregnancy_success": c("preg_scan"),
        "reproductive_efficiency": c("lambs_weaned"),
        "fec_score": F.try_divide(F.lit(1.0), c("fec_count") + 1.0),
        "health_score": row_mean([5 - c("footrot_score"), 5 - c("dag_score")]),
        "temperament_score": c("temperament").cast("double"),
        "bse_pass": bse,
        "wt_200d_adj": c("wt_200d"),
        "wt_300d_adj": c("wt_300d"),
        "age_200d": F.lit(200),
        "age_300d": F.lit(300),
    }
    return df.withColumns({name: value for name, value in columns.items() if name in indicators})


def age_in_days(df: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Whole days from birth_date to ``as_of`` (negative for future dates)."""
    return df.select("animal_id", "birth_date", F.datediff(F.lit(as_of), F.col("birth_date")).alias("age_days"))


def daily_gain(start: Column, end: Column, days: Column) -> Column:
    """Mean daily gain from one weight to another; null for a missing value and for 0 or fewer days."""
    return F.when(days > 0, (end - start) / days)


def at_age(weight: Column, age: Column, target: int) -> Column:
    """A weight taken at ``age`` days, scaled to the target age; null for an age of 0 or less."""
    return F.when(age == target, weight).when(age > 0, weight * F.lit(target) / age)


def usable_readings(weighings: DataFrame) -> DataFrame:
    """Scale readings with a finite weight above 0, their tags without surrounding white space."""
    usable = (F.col("weight_kg") > 0) & (F.col("weight_kg") < float("inf"))
    return weighings.where(usable).select(
        strip_ws(F.col("animal_id")).alias("animal_id"), "weighing_id", "weighed_on", "weight_kg"
    )


def gains_between_weighings(weighings: DataFrame) -> DataFrame:
    """Mean daily gain of each animal from one day of weighing to the next.

    Of several readings of a day the one with the largest weighing_id counts.
    An animal has at most one row a day before its days are put in order.
    """
    readings = usable_readings(weighings).where((F.col("animal_id") != "") & F.col("weighed_on").isNotNull())
    last = F.max(F.struct("weighing_id", "weight_kg"))["weight_kg"].alias("weight")
    daily = readings.groupBy("animal_id", F.col("weighed_on").alias("to_day")).agg(last)
    earlier = Window.partitionBy("animal_id").orderBy("to_day")
    pairs = daily.withColumns({"from_day": F.lag("to_day").over(earlier), "_from": F.lag("weight").over(earlier)})
    days = F.datediff("to_day", "from_day")
    return pairs.where(F.col("from_day").isNotNull()).select(
        "animal_id",
        "from_day",
        "to_day",
        days.alias("days"),
        (F.col("weight") - F.col("_from")).alias("gain_kg"),
        daily_gain(F.col("_from"), F.col("weight"), days).alias("daily_gain"),
    )


def soundness_exam(
    animals: DataFrame,
    min_weight: float = BSE_MIN_WT_300D,
    max_footrot: int = BSE_MAX_FOOTROT,
    max_dag: int = BSE_MAX_DAG,
    min_temperament: int = BSE_MIN_TEMPERAMENT,
) -> DataFrame:
    """Breeding-soundness criteria that each animal fails, and its health with temperament included.

    A missing weight fails; a missing score does not.
    """
    c = F.col
    failed = F.array_compact(
        F.array(
            F.when(c("wt_300d").isNull() | (c("wt_300d") < min_weight), "weight"),
            F.when(c("footrot_score") > max_footrot, "footrot"),
            F.when(c("dag_score") > max_dag, "dag"),
            F.when(c("temperament") < min_temperament, "temperament"),
        )
    )
    health = row_mean([5 - c("footrot_score"), 5 - c("dag_score"), c("temperament")])
    return animals.select(
        "animal_id", "sex", failed.alias("failed"), (F.size(failed) == 0).alias("bse_pass"), health.alias("health_score")
    )


def age_adjusted_weights(animals: DataFrame, weighings: DataFrame, targets: Sequence[int] = (200, 300)) -> DataFrame:
    """Each animal's weights nearest to the target ages, scaled to exactly these ages.

    One row per animal with ``weight_{T}d``, ``age_{T}d`` and ``wt_{T}d_adj``
    for every target age T. Of an animal's weighings the one with the age
    nearest to T counts, then the older age, then the larger weighing_id. Weighings
    with a missing tag, date or weight, a weight that is not above 0, or a date
    up to the day of birth are left out; animals without any other have nulls.
    """
    readings = usable_readings(weighings)
    age = F.datediff("weighed_on", "birth_date")
    aged = readings.join(animals.select("animal_id", "birth_date"), "animal_id").withColumn("age", age).where("age > 0")
    nearest = aged.groupBy("animal_id").agg(
        *[F.max(F.struct(-F.abs(F.col("age") - t), "age", "weighing_id", "weight_kg")).alias(f"_{t}") for t in targets]
    )
    columns = []
    for t in targets:
        weight, taken = F.col(f"_{t}.weight_kg"), F.col(f"_{t}.age")
        columns += [weight.alias(f"weight_{t}d"), taken.alias(f"age_{t}d"), at_age(weight, taken, t).alias(f"wt_{t}d_adj")]
    return animals.select("animal_id").join(nearest, "animal_id", "left").select("animal_id", *columns)


def metric_statistics(kpis: DataFrame, metrics: Sequence[str] = METRICS, approx: bool = False) -> DataFrame:
    """Per metric: count, mean, sample std, min, max, median, q25 and q75.

    All moments come from one aggregate over the table and all quantiles
    from one histogram pass (or one ``percentile_approx`` pass).
    """
    vals = kpis.select(*[F.col(m).cast("double").alias(m) for m in metrics])
    moments = vals.agg(
        *[
            F.struct(
                F.count(m).alias("count"),
                F.avg(m).alias("mean"),
                F.stddev_samp(m).alias("std"),
                F.min(m).alias("min"),
                F.max(m).alias("max"),
            ).alias(m)
            for m in metrics
        ]
    )
    stacked = moments.select(
        F.explode(F.array(*[F.struct(F.lit(m).alias("metric"), F.lit(i).alias("_pos"), F.col(m).alias("s")) for i, m in enumerate(metrics)])).alias("_m")
    ).select("_m.metric", "_m._pos", "_m.s.*")
    probs = [0.5, 0.25, 0.75]
    q = quantiles(vals, list(metrics), probs, approx=approx).select(
        F.col("column_name").alias("metric"),
        F.col(quantile_column(0.5)).alias("median"),
        F.col(quantile_column(0.25)).alias("q25"),
        F.col(quantile_column(0.75)).alias("q75"),
    )
    return (
        stacked.join(q, "metric", "left")
        .orderBy("_pos")
        .select(
            "metric",
            F.col("count").cast("bigint").alias("count"),
            F.when(F.col("count") > 0, F.col("mean")).alias("mean"),
            "std",
            "min",
            "max",
            "median",
            "q25",
            "q75",
        )
    )


def metrics_summary(kpis: DataFrame, metrics: Sequence[str] = METRICS) -> DataFrame:
    """Availability, count, mean, std, min and max of each indicator."""
    present = set(kpis.columns)
    cols = [m for m in metrics if m in present]
    vals = kpis.select(*[F.col(m).cast("double").alias(m) for m in cols])
    moments = vals.agg(
        *[
            F.struct(
                F.count(m).alias("count"),
                F.avg(m).alias("mean"),
                F.stddev_samp(m).alias("std"),
                F.min(m).alias("min"),
                F.max(m).alias("max"),
            ).alias(m)
            for m in cols
        ]
    )
    rows = []
    for i, m in enumerate(metrics):
        if m in present:
            rows.append(F.struct(F.lit(m).alias("metric"), F.lit(i).alias("_pos"), F.lit(True).alias("available"), F.col(m).alias("s")))
        else:
            empty = F.struct(
                F.lit(0).cast("bigint").alias("count"),
                *[F.lit(None).cast("double").alias(k) for k in ("mean", "std", "min", "max")],
            )
            rows.append(F.struct(F.lit(m).alias("metric"), F.lit(i).alias("_pos"), F.lit(False).alias("available"), empty.alias("s")))
    return (
        moments.select(F.explode(F.array(*rows)).alias("_m"))
        .select("_m.metric", "_m._pos", "_m.available", "_m.s.*")
        .orderBy("_pos")
        .select("metric", "available", F.col("count").cast("bigint"), "mean", "std", "min", "max")
    )


def kpi_sanity(kpis: DataFrame) -> DataFrame:
    """One row: gains and weaning rates out of [0, 1] and the soundness pass rate."""
    def out_unit(c: str):
        return F.col(c).isNotNull() & ((F.col(c) < 0) | (F.col(c) > 1))

    return kpis.agg(
        F.count_if(out_unit("adg_100_200d") | out_unit("adg_200_300d")).cast("bigint").alias("adg_out_of_range"),
        F.count_if(out_unit("weaning_rate")).cast("bigint").alias("weaning_rate_out_of_range"),
        F.try_divide(F.count_if(F.col("bse_pass")).cast("double"), F.count(F.lit(1))).alias("bse_pass_rate"),
    ).withColumn("bse_rate_low", F.col("bse_pass_rate") < 0.5)
