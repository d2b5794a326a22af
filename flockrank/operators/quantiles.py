"""Quantiles of many columns in one pass, exact or approximate.

Exact quantiles are computed from a value histogram instead of sorting the
rows: the columns are unpivoted to (column, value), counted per distinct
value with a map-side partial aggregate, and the rows below each distinct
value locate the order statistics. The distinct values are cut into bands
that tasks share, so no task sorts a whole column, and a value that repeats
in a third of the rows is a single histogram row. Interpolation is linear
between the two neighbouring order statistics at position p * (n - 1).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flockrank.operators.running_counts import BAND_ROWS, with_rows_below
from flockrank.stored import materialize


def _qname(p: float) -> str:
    return "q" + f"{p:.6f}".rstrip("0").rstrip(".").replace(".", "_")


def long_values(df: DataFrame, columns: Sequence[str], group_cols: Sequence[str] = ()) -> DataFrame:
    """(group..., column_name, value) for every non-null value of the columns."""
    packed = F.explode(
        F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value")) for c in columns])
    ).alias("_kv")
    return (
        df.select(*group_cols, packed)
        .select(*group_cols, "_kv.column_name", "_kv.value")
        .where(F.col("value").isNotNull())
    )


def exact_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    probs: Sequence[float],
    group_cols: Sequence[str] = (),
    band_rows: int = BAND_ROWS,
) -> DataFrame:
    """Exact quantiles per (group..., column_name).

    Returns one row per group and column that has at least one non-null
    value, with ``n`` (non-null count) and one column per probability named
    by :func:`quantile_column`.
    """
    keys = [*group_cols, "column_name"]
    hist = materialize(long_values(df, columns, group_cols).groupBy(*keys, "value").agg(F.count(F.lit(1)).alias("n")), "values")
    hist = with_rows_below(hist, keys, "value", band_rows)
    aggs = [F.max("total").alias("n")]
    for i, p in enumerate(probs):
        pos = F.lit(float(p)) * (F.col("total") - 1)
        for name, place in (("_lo", F.floor(pos)), ("_hi", F.ceil(pos))):
            here = (F.col("below") <= place) & (place < F.col("below") + F.col("n"))
            aggs.append(F.max(F.when(here, F.col("value"))).alias(f"{name}{i}"))
    out = hist.groupBy(*keys).agg(*aggs)
    for i, p in enumerate(probs):
        pos = F.lit(float(p)) * (F.col("n") - 1)
        t = pos - F.floor(pos)
        a, b = F.col(f"_lo{i}"), F.col(f"_hi{i}")
        out = out.withColumn(quantile_column(p), a + (b - a) * t)
    return out.drop(*[f"_lo{i}" for i in range(len(probs))], *[f"_hi{i}" for i in range(len(probs))])


def approx_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    probs: Sequence[float],
    group_cols: Sequence[str] = (),
    accuracy: int = 10000,
) -> DataFrame:
    """Like :func:`exact_quantiles` with ``percentile_approx`` (rank error <= n / accuracy)."""
    keys = [*group_cols, "column_name"]
    agg = long_values(df, columns, group_cols).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("value", [float(p) for p in probs], accuracy).alias("_qs"),
    )
    for i, p in enumerate(probs):
        agg = agg.withColumn(quantile_column(p), F.col("_qs")[i])
    return agg.drop("_qs")


def quantile_column(p: float) -> str:
    """Name of the output column holding the p-quantile."""
    return _qname(p)


def quantiles(df, columns, probs, group_cols=(), approx: bool = False, accuracy: int = 10000) -> DataFrame:
    if approx:
        return approx_quantiles(df, columns, probs, group_cols, accuracy)
    return exact_quantiles(df, columns, probs, group_cols)
