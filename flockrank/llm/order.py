"""Number the rows of a table in a global order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flockrank.plans.stages import materialize

ROW_BITS = 33  # monotonically_increasing_id: partition number above, row number below


def with_positions(df: DataFrame, order: list[Column], position: str, total: str) -> DataFrame:
    """Add each row's place (from 0) in ``order`` and the number of rows.

    The rows are sorted by ranges and written once, with the number of their
    run and their place in it; the runs' lengths then give every row its place.
    The largest task holds one range. Rows that tie in ``order`` follow in an
    arbitrary order, fixed by the written table.
    """
    runs = materialize(
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumn("_row_id", F.monotonically_increasing_id()),
        "ordered",
    )
    run = F.shiftright("_row_id", ROW_BITS)
    within = F.col("_row_id").bitwiseAND(F.lit((1 << ROW_BITS) - 1))
    lengths = runs.groupBy(run.alias("_run")).agg((F.max(within) + 1).alias("_length"))
    # One row for each run, so these windows hold no more rows than the sort had tasks.
    earlier = Window.orderBy("_run").rowsBetween(Window.unboundedPreceding, -1)
    every = Window.orderBy("_run").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    offsets = lengths.select(
        "_run",
        F.coalesce(F.sum("_length").over(earlier), F.lit(0)).alias("_before"),
        F.sum("_length").over(every).alias(total),
    )
    return (
        runs.withColumn("_run", run)
        .join(F.broadcast(offsets), "_run")
        .withColumn(position, F.col("_before") + within)
        .drop("_run", "_row_id", "_before")
    )
