"""Which uploaded file re-sends which, by what files say and by what they hold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flockrank.functions.hashing import row_hash
from flockrank.plans.stages import materialize


def replacement_roots(files: DataFrame) -> DataFrame:
    """(file_id, root_file_id, steps): where the chain of replaced files ends.

    Every round doubles the steps that a file has looked back, so a chain of n
    files takes about log2(n) rounds. When a round settles no further file, those
    left run into a loop and have no root.
    """
    listed = files.select(F.col("file_id").alias("replaces_file_id"))
    known = files.join(listed, "replaces_file_id", "left_semi").select("file_id", F.col("replaces_file_id").alias("root"))
    first = files.select("file_id").join(known, "file_id", "left")
    chain = materialize(
        first.select("file_id", F.coalesce("root", "file_id").alias("root"), F.col("root").isNotNull().cast("int").alias("steps"), F.col("root").isNotNull().alias("open")),
        "chain",
    )
    unsettled = chain.where("open").count()
    while unsettled:
        further = chain.select(F.col("file_id").alias("root"), F.col("root").alias("_root"), F.col("steps").alias("_steps"), F.col("open").alias("_open"))
        moved = chain.where("open").join(further, "root").select(
            "file_id", F.col("_root").alias("root"), (F.col("steps") + F.col("_steps")).alias("steps"), F.col("_open").alias("open")
        )
        chain = materialize(chain.where("not open").unionByName(moved), "chain")
        before, unsettled = unsettled, chain.where("open").count()
        if unsettled == before:
            break
    settled = ~F.col("open")
    return chain.select("file_id", F.when(settled, F.col("root")).alias("root_file_id"), F.when(settled, F.col("steps")).alias("steps"))


def file_contents(uploads: DataFrame, files: DataFrame) -> DataFrame:
    """(file_id, content) of every listed file with lines; equal lines in any order give equal content."""
    lines = uploads.select("file_id", row_hash().alias("row_hash"))
    part = lambda seed: F.sum(F.xxhash64("row_hash", F.lit(seed)).cast("decimal(20,0)"))
    content = F.struct(F.count("*").alias("lines"), part(1).alias("a"), part(2).alias("b"))
    return lines.groupBy("file_id").agg(content.alias("content")).join(files.select("file_id"), "file_id", "left_semi")


def file_lineage(uploads: DataFrame, files: DataFrame) -> DataFrame:
    """Per file: the end of its chain of replaced files, and the first earlier file with the same lines.

    ``unnamed_repeat`` marks files that repeat an earlier one while
    ``replaces_file_id`` names no other file with the same lines.
    """
    held = materialize(file_contents(uploads, files), "contents")
    dated = held.join(files.select("file_id", "uploaded_at", "replaces_file_id"), "file_id")
    order = F.struct("uploaded_at", "file_id")
    first = dated.groupBy("content").agg(F.min(order).alias("first"), F.count("*").alias("n")).where("n > 1")
    repeats = dated.join(first, "content").where(F.col("first.file_id") != F.col("file_id"))
    repeats = repeats.select("file_id", F.col("first.file_id").alias("repeats_file_id"))
    replaced = held.select(F.col("file_id").alias("replaces_file_id"), "content")
    named = dated.join(replaced, ["replaces_file_id", "content"]).where("replaces_file_id <> file_id")
    named = named.select("file_id", F.lit(True).alias("named"))
    found = files.select("file_id", "replaces_file_id").join(replacement_roots(files), "file_id")
    return found.join(repeats, "file_id", "left").join(named, "file_id", "left").select(
        "file_id",
        "replaces_file_id",
        "root_file_id",
        "steps",
        "repeats_file_id",
        (F.col("repeats_file_id").isNotNull() & F.col("named").isNull()).alias("unnamed_repeat"),
    )
