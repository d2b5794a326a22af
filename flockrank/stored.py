"""Intermediate tables, written under the checkpoint folder and read back."""

from __future__ import annotations

from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame

from flockrank.session import run_folder

#: Folder of every table that ``materialize`` wrote and that is still in use.
_written: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def materialize(df: DataFrame, label: str = "stage") -> DataFrame:
    """Write the table under the checkpoint folder and continue from the files.

    Cuts the lineage so later stages, and recovery after a lost executor,
    restart from stored Parquet files instead of recomputing the upstream
    shuffles. Parquet (rather than an RDD checkpoint) is written in one job
    and gives the optimizer real sizes for its join choices.
    """
    path = run_folder(df.sparkSession, label)
    df.write.parquet(path)
    stored = df.sparkSession.read.parquet(path)
    _written[stored] = path
    return stored


def discard(*tables: DataFrame) -> None:
    """Delete tables that ``materialize`` returned, once nothing reads them any more."""
    for table in tables:
        context = table.sparkSession.sparkContext
        path = context._jvm.org.apache.hadoop.fs.Path(_written.pop(table))
        path.getFileSystem(context._jsc.hadoopConfiguration()).delete(path, True)
