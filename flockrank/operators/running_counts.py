"""Running counts over sorted values, cut into bands that tasks share."""

from __future__ import annotations

from collections.abc import Sequence
from math import inf

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BAND_ROWS = 1_000_000


def with_rows_below(counts: DataFrame, keys: Sequence[str], value: str, band_rows: int = BAND_ROWS) -> DataFrame:
    """Add ``below``, the rows of the same keys with a smaller value, and ``total``, all rows of the keys.

    ``counts`` is a stored table with one row for each distinct value of the
    keys and its number of rows in ``n``; keys are not null. The values are cut
    into bands of about ``band_rows`` distinct ones over all keys together, so
    what one task sorts does not grow with the table. Rows are summed for each
    band first, which gives every band the rows below it. The edges are fixed
    before they are used: any edges give right counts, but a retried task has to
    find the same ones.
    """
    bands = 1 + counts.count() // band_rows
    edges = counts.approxQuantile(value, [i / bands for i in range(1, bands)], 0.25 / bands) if bands > 1 else []
    band = F.size(F.filter(F.lit([*edges, inf]), lambda edge: edge < F.col(value)))
    banded = counts.withColumn("_band", band)
    earlier = Window.partitionBy(*keys).orderBy("_band").rowsBetween(Window.unboundedPreceding, -1)
    offsets = banded.groupBy(*keys, "_band").agg(F.sum("n").alias("_rows")).select(
        *keys,
        "_band",
        F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_before"),
        F.sum("_rows").over(Window.partitionBy(*keys)).alias("total"),
    )
    smaller = Window.partitionBy(*keys, "_band").orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    within = banded.withColumn("_within", F.coalesce(F.sum("n").over(smaller), F.lit(0)))
    return within.join(offsets, [*keys, "_band"]).withColumn("below", F.col("_before") + F.col("_within")).drop("_band", "_before", "_within")
