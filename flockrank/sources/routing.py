"""Pick the reader for an uploaded file from its name."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flockrank.schema import UPLOAD_FIELDS

# Suffix (lower case, with the dot) -> reader name.
READERS = {".csv": "csv", ".xlsx": "excel", ".xls": "excel", ".parquet": "parquet"}


def file_suffix(file_name: Column) -> Column:
    """Lower-cased suffix of the last path segment from its last '.', '' when none."""
    segment = F.regexp_extract(file_name, r"([^/\\]*)$", 1)
    return F.lower(F.regexp_extract(segment, r"(\.[^.]*)$", 1))


def reader_for(suffix: Column) -> Column:
    expr = None
    for sfx, reader in READERS.items():
        cond = suffix == F.lit(sfx)
        expr = F.when(cond, F.lit(reader)) if expr is None else expr.when(cond, F.lit(reader))
    return expr


def format_routing(files: DataFrame) -> DataFrame:
    """Per uploaded file: suffix, reader ('csv', 'excel', 'parquet') or an error."""
    suffix = file_suffix(F.col("file_name"))
    return (
        files.select("file_id", "file_name")
        .withColumn("suffix", suffix)
        .withColumn("reader", reader_for(F.col("suffix")))
        .withColumn(
            "error",
            F.when(F.col("reader").isNull(), F.concat(F.lit("Unsupported file format: "), F.col("suffix"))),
        )
    )


def read_upload_file(spark: SparkSession, path: str) -> DataFrame:
    """Read one uploaded file with the reader its suffix names, all fields as text.

    Raises ``FileNotFoundError`` for a missing path and ``ValueError`` for a
    suffix no reader handles. Excel workbooks need a single-machine parser
    and are refused here; convert them to CSV before loading.
    """
    import os

    from flockrank.session import local_path

    p = local_path(path)
    if "://" not in p and not os.path.exists(p):
        raise FileNotFoundError(path)
    suffix = os.path.splitext(p.rstrip("/"))[1].lower()
    reader = READERS.get(suffix)
    if reader == "csv":
        from flockrank.sources.csv_files import read_upload_csv_folder

        return read_upload_csv_folder(spark, path)
    if reader == "parquet":
        df = spark.read.parquet(path)
        return df.select(*[F.col(c).cast("string") if c in UPLOAD_FIELDS else F.col(c) for c in df.columns])
    raise ValueError(f"Unsupported file format: {suffix}")
