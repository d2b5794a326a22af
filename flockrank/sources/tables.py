"""Readers of the landing tables, one Parquet dataset each."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """``<folder>/<name>.parquet`` as a DataFrame (a file or a dataset folder)."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def spread_small_scan(df: DataFrame) -> DataFrame:
    """Spread a scan that yields fewer splits than the cluster has cores.

    Parquet splits by row group, so a file written as one big row group is
    read by a single task and every per-line step after it would run on one
    core. Such a scan is redistributed round-robin once; a large table,
    which already arrives in many splits, is left as it is.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() * 2 <= cores:
        return df.repartition(cores)
    return df


def read_uploads(spark: SparkSession, folder: str) -> DataFrame:
    """Upload lines: one row per received line, every business field as text."""
    return spread_small_scan(read_table(spark, folder, "animal_uploads"))


def read_upload_files(spark: SparkSession, folder: str) -> DataFrame:
    """One row per uploaded file with its name, farm and declared line count."""
    return read_table(spark, folder, "upload_files")


def read_weighings(spark: SparkSession, folder: str) -> DataFrame:
    """Dated scale readings, one row each."""
    return read_table(spark, folder, "weighings")


def read_presets(spark: SparkSession, folder: str) -> DataFrame:
    """Named selection settings: thresholds, category weights, trait weights."""
    return read_table(spark, folder, "selection_presets")
