"""Trait-weighted composite under each preset's own trait weights."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flockrank.operators.presets import checked_broadcast


def _summed_weight(trait: str | None = None) -> Column:
    """Sum of a preset's weights (null as 0), of one trait or of all."""
    listed = F.col("trait_weights")
    if trait is not None:
        listed = F.filter("trait_weights", lambda x: x["trait"] == trait)
    weights = F.transform(listed, lambda x: F.coalesce(x["weight"].cast("double"), F.lit(0.0)))
    return F.coalesce(F.aggregate(weights, F.lit(0.0), lambda a, b: a + b), F.lit(0.0))


def trait_weighted_composite(kpis: DataFrame, presets: DataFrame) -> DataFrame:
    """(preset_name, animal_id, trait_composite) for every preset and animal.

    W is the sum of all of a preset's trait weights (null as 0); an animal's
    composite is the sum over listed traits with a value of value * weight /
    W, 0 when W is 0 or the list is empty. Trait names that are not numeric
    columns of the animal table count as null. Each preset row carries one
    weight per column, so every animal row meets every preset in one stage.
    """
    traits = [f.name for f in kpis.schema if isinstance(f.dataType, (T.NumericType, T.BooleanType))]
    weights = presets.select(
        "preset_name", _summed_weight().alias("_w_total"), *[_summed_weight(t).alias(f"w_{t}") for t in traits]
    )
    paired = kpis.select("animal_id", *traits).crossJoin(checked_broadcast(weights))
    total = F.lit(0.0)
    for t in traits:
        total = total + F.coalesce(F.col(t).cast("double") * F.col(f"w_{t}"), F.lit(0.0))
    comp = F.when(F.col("_w_total") != 0, total / F.col("_w_total")).otherwise(F.lit(0.0))
    return paired.select("preset_name", "animal_id", comp.alias("trait_composite"))
