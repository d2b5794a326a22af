"""Competition rank ("ties share the best rank") without a single-task sort.

A plain ``rank() over (order by score desc)`` moves every row into one task.
Here the rank of a score is 1 + the number of rows with a greater score. Rows
are counted per distinct (group, score) with a map-side partial aggregate, so
heavy ties collapse to one row before any shuffle; the counts are stored and
summed over bands of scores that tasks share; and the rank of each distinct
score is joined back to the rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flockrank.operators.running_counts import BAND_ROWS, with_rows_below
from flockrank.stored import materialize


def score_ranks(df: DataFrame, score: str, group_cols: Sequence[str] = (), band_rows: int = BAND_ROWS) -> DataFrame:
    """(group..., score, rank) for every distinct non-null score, best = 1."""
    keys = list(group_cols)
    distinct = df.where(F.col(score).isNotNull()).groupBy(*keys, score).agg(F.count(F.lit(1)).alias("n"))
    ranked = with_rows_below(materialize(distinct, "scores"), keys, score, band_rows)
    return ranked.select(*keys, score, (F.col("total") - F.col("below") - F.col("n") + 1).cast("int").alias("rank"))


def add_rank(
    df: DataFrame,
    score: str,
    rank_col: str = "rank",
    group_cols: Sequence[str] = (),
    band_rows: int = BAND_ROWS,
) -> DataFrame:
    """The rows with ``rank_col`` = 1 + rows of the same group with a greater score.

    Rows with a null score get a null rank. ``df`` is read twice, so computed
    scores have to come from a stored table: worked out again, a mean could
    differ in its last digit from the score that has the rank.
    """
    ranks = score_ranks(df, score, group_cols, band_rows).withColumnRenamed("rank", rank_col)
    return df.join(ranks, [*group_cols, score], "left")
