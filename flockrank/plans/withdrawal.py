"""The current-animal table without the lines of withdrawn files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flockrank.operators.current import current_animals
from flockrank.schema import RECORD_COLUMNS
from flockrank.stored import materialize

BUSINESS_FIELDS = tuple(c for c in RECORD_COLUMNS if c not in ("record_id", "file_id", "animal_id", "received_at"))


def withdraw_files(typed_lines: DataFrame, files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Take back all lines of ``files`` (file_id); returns the table without them and its changes.

    The changes have a row for each animal whose current record came from such
    a file: ``removed`` when no other line of its tag is left, else
    ``reverted`` to the newest of those, with the names of the fields that
    differ. Only lines of tags that are touched are looked at for the older
    records; every other animal keeps the record it has. Repeated, null or
    unknown file ids change nothing.
    """
    withdrawn = files.select("file_id").distinct()
    before = materialize(current_animals(typed_lines), "current-before")
    lost = before.join(withdrawn, "file_id", "left_semi")
    older = typed_lines.join(lost.select("animal_id"), "animal_id", "left_semi").join(withdrawn, "file_id", "left_anti")
    fallback = materialize(current_animals(older), "fallback")
    after = materialize(before.join(withdrawn, "file_id", "left_anti").select(*RECORD_COLUMNS).unionByName(fallback), "current-after")

    old, new = lost.alias("old"), fallback.alias("new")
    gone = F.col("new.record_id").isNull()
    differs = [F.when(~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")), F.lit(c)) for c in BUSINESS_FIELDS]
    changes = old.join(new, F.col("old.animal_id") == F.col("new.animal_id"), "left").select(
        "old.animal_id",
        F.when(gone, "removed").otherwise("reverted").alias("effect"),
        F.col("old.record_id").alias("old_record_id"),
        F.col("new.record_id").alias("new_record_id"),
        F.when(~gone, F.array_sort(F.array_compact(F.array(*differs)))).alias("changed"),
    )
    return after, changes
