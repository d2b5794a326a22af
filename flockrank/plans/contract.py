"""Split upload lines by the animal-record contract."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flockrank.operators.kpis import DEFAULT_AS_OF
from flockrank.operators.validation import violation_codes, with_parsed
from flockrank.session import run_folder


def split_by_contract(uploads: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> tuple[DataFrame, DataFrame]:
    """The valid and the quarantine table: raw lines, parsed ``tag`` and broken rules (``violations``).

    The lines are parsed and written once, into one folder for each table.
    """
    spark = uploads.sparkSession
    folder = run_folder(spark, "contract")
    lines = with_parsed(uploads).select(
        *uploads.columns, F.col("p_animal_id").alias("tag"), violation_codes(as_of).alias("violations")
    )
    place = F.when(F.size("violations") == 0, "valid").otherwise("quarantine")
    lines.withColumn("state", place).write.partitionBy("state").parquet(folder)
    stored = spark.read.schema(lines.schema.add("state", "string")).parquet(folder)
    return tuple(stored.where(F.col("state") == x).drop("state") for x in ("valid", "quarantine"))
