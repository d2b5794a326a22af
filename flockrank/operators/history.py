"""Versions that an animal's record went through."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flockrank.schema import UPLOAD_FIELDS

COMPARED = sorted(UPLOAD_FIELDS[1:])  # all but the tag itself


def record_versions(records: DataFrame) -> DataFrame:
    """One row per version of each animal's record: when it held, its lines and the columns that changed.

    Lines are taken in order of arrival. A line equal to the one before it
    continues that version; any other starts a new one, also if it returns to
    older values. Only neighbouring lines are compared, so a tag with very many
    lines is read as a stream, never held as a list.
    """
    arrival = Window.partitionBy("animal_id").orderBy("received_at", "record_id")
    lines = records.where(F.col("animal_id").isNotNull()).select(
        "animal_id", "received_at", "record_id", F.struct(*COMPARED).alias("now")
    )
    lines = lines.withColumn("before", F.lag("now").over(arrival))
    first = F.col("before").isNull()
    differs = [F.when(~first & ~F.col(f"now.{c}").eqNullSafe(F.col(f"before.{c}")), c) for c in COMPARED]
    marked = lines.withColumn("changed", F.array_compact(F.array(*differs))).select(
        "animal_id", "received_at", "record_id", "changed", (first | (F.size("changed") > 0)).cast("int").alias("starts")
    )
    # Within a version only the first line can have changes, so the greatest list is that line's.
    versions = marked.withColumn("version", F.sum("starts").over(arrival).cast("int")).groupBy("animal_id", "version").agg(
        F.min(F.struct("received_at", "record_id")).alias("first"), F.count("*").alias("lines"), F.max("changed").alias("changed")
    )
    following = F.lead("first.received_at").over(Window.partitionBy("animal_id").orderBy("version"))
    return versions.select(
        "animal_id",
        "version",
        "first.record_id",
        F.col("first.received_at").alias("valid_from"),
        following.alias("valid_to"),
        "lines",
        "changed",
    )
