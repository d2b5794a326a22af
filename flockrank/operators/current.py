"""Current record per animal: the latest received line of each tag wins."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flockrank.schema import RECORD_COLUMNS


def latest_per_key(records: DataFrame, key: str = "animal_id") -> DataFrame:
    """One row per non-null key: the row with the latest (received_at, record_id).

    Time and record id become one number, so the newest line of each tag is a
    plain maximum over two narrow columns, held in a hash table and reduced
    before the shuffle. The whole lines are then picked by a hash join on tag
    and number: they are shuffled once and never sorted, and the many lines of
    one tag differ in the number, so they spread over the tasks. The whole line
    wins; no field is merged from older lines. The result is the same whatever
    the arrival order, and lines that come again change nothing.
    """
    time = F.coalesce(F.unix_micros("received_at"), F.lit(-(1 << 62))).cast("decimal(19,0)")
    arrival = time * F.lit(Decimal(10**19)) + F.coalesce("record_id", F.lit(0))
    lines = records.where(F.col(key).isNotNull()).withColumn("_arrival", arrival.cast("decimal(38,0)"))
    newest = lines.groupBy(key).agg(F.max("_arrival").alias("_arrival"))
    return lines.join(newest.hint("shuffle_hash"), [key, "_arrival"]).distinct().drop("_arrival")


def current_animals(records: DataFrame) -> DataFrame:
    """Typed records, or some of their columns, reduced to the current record per animal tag."""
    return latest_per_key(records).select(*[c for c in RECORD_COLUMNS if c in records.columns])
