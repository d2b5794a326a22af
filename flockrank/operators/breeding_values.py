"""Breeding values of sires from the records of their progeny."""

from __future__ import annotations

from math import sqrt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flockrank.operators.pedigree import UNKNOWN
from flockrank.plans.stages import discard, materialize

ACCURACY = 5e-4


def _spread(cells: DataFrame, effects: DataFrame) -> DataFrame:
    """(sire, fitted): the records of each sire times the mean effect of their contemporary group."""
    group_means = (
        cells.join(effects, "sire").groupBy("cohort").agg((F.sum(F.col("n") * F.col("effect")) / F.max("cohort_n")).alias("mean_effect"))
    )
    return cells.join(group_means, "cohort").groupBy("sire").agg(F.sum(F.col("n") * F.col("mean_effect")).alias("fitted"))


def sire_breeding_values(animals: DataFrame, trait: str = "wt_200d", heritability: float = 0.3) -> DataFrame:
    """(sire_id, progeny, breeding_value) of every sire with recorded progeny.

    Each record is a group effect plus a sire effect; sire effects are drawn
    to zero the more, the fewer progeny a sire has and the lower the
    heritability. So a sire is not judged by the groups that its progeny grew
    up in, and sires of different groups compare through those they share. The
    value is twice the sire effect, in the unit of the trait, within 0.001.

    The records are summed to one row for each group and sire, and the effects
    solved for by conjugate gradients: a step costs two joins and two sums of
    these rows, and its vectors are stored tables, never held by the driver.
    The penalty gives a bound of the error from the residual, which ends the
    steps. A group or sire with a large share of all records is only a few rows
    here. Animals without the trait, a group or a known sire are left out.
    """
    if not 0 < heritability <= 1:
        raise ValueError("heritability must be above 0 and at most 1")
    penalty = (4 - heritability) / heritability
    records = animals.select(F.col("sire_id").alias("sire"), F.col("contemporary_group").alias("cohort"), F.col(trait).cast("double").alias("y"))
    records = records.where((F.col("sire") != UNKNOWN) & F.col("cohort").isNotNull() & F.col("y").isNotNull())
    sums = materialize(records.groupBy("cohort", "sire").agg(F.count("*").alias("n"), F.avg("y").alias("mean_y")), "progeny")
    cohorts = sums.groupBy("cohort").agg(F.sum("n").alias("cohort_n"), (F.sum(F.col("n") * F.col("mean_y")) / F.sum("n")).alias("cohort_y"))
    cells = materialize(sums.join(cohorts, "cohort"), "progeny-groups")

    # Residual of all effects at zero, and the diagonal of the system, which scales the steps.
    own_share = F.col("n") * F.col("n") / F.col("cohort_n")
    state = cells.groupBy("sire").agg(
        F.sum("n").alias("progeny"),
        (F.sum("n") - F.sum(own_share) + F.lit(penalty)).alias("scale"),
        F.sum(F.col("n") * (F.col("mean_y") - F.col("cohort_y"))).alias("residual"),
    )
    state = state.withColumn("value", F.lit(0.0)).withColumn("effect", F.col("residual") / F.col("scale"))
    state = stored = materialize(state, "sire-effects")
    while True:
        applied = (F.col("progeny") + F.lit(penalty)) * F.col("effect") - F.col("fitted")
        step = materialize(state.join(_spread(cells, state.select("sire", "effect")), "sire").withColumn("applied", applied).drop("fitted"), "step")
        r, a, scale = F.col("residual"), F.col("applied"), F.col("scale")
        left, rr, ra, aa, ea = step.agg(
            F.sum(r * r), F.sum(r * r / scale), F.sum(r * a / scale), F.sum(a * a / scale), F.sum(F.col("effect") * a)
        ).first()
        discard(stored)
        stored = step
        if not left or 2 * sqrt(left) / penalty <= ACCURACY:
            break
        length = rr / ea
        turn = max(0.0, rr - 2 * length * ra + length * length * aa) / rr
        residual = r - F.lit(length) * a
        state = step.select(
            "sire", "progeny", "scale", residual.alias("residual"),
            (F.col("value") + F.lit(length) * F.col("effect")).alias("value"),
            (residual / scale + F.lit(turn) * F.col("effect")).alias("effect"),
        )
    discard(sums, cells)
    return stored.select(F.col("sire").alias("sire_id"), "progeny", (2 * F.col("value")).alias("breeding_value"))
