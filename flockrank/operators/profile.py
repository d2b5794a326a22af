"""Data-quality profiles of the typed upload lines."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flockrank.operators.clean import iqr_fences
from flockrank.schema import UPLOAD_FIELDS

CATEGORICAL_FIELDS = ("sex", "mgmt_group", "cull_reason")
CRITICAL_FIELDS = ("animal_id", "sex", "birth_date", "mgmt_group")
EXTREME_FEC = 1000


def _stack(agg: DataFrame, names: Sequence[str], value: str) -> DataFrame:
    rows = F.array(*[F.struct(F.lit(n).alias("column_name"), F.lit(i).alias("_pos"), F.col(n).alias(value)) for i, n in enumerate(names)])
    return agg.select(F.explode(rows).alias("_r")).select("_r.*")


def missing_value_profile(typed: DataFrame) -> DataFrame:
    """Per column: null count and its share of lines (2 decimals, halves to even)."""
    cols = typed.columns
    agg = typed.agg(F.count(F.lit(1)).alias("__rows"), *[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
    stacked = _stack(agg.select("__rows", *cols), cols, "missing").crossJoin(agg.select("__rows"))
    return stacked.orderBy("_pos").select(
        "column_name",
        F.col("missing").cast("bigint"),
        F.bround(F.try_divide(F.col("missing") * 100.0, F.col("__rows")), 2).alias("missing_pct"),
    )


def column_type_profile(typed: DataFrame) -> DataFrame:
    """SQL type name of each column, read from the schema."""
    return typed.sparkSession.createDataFrame(list(typed.dtypes), "column_name string, data_type string")


def categorical_value_counts(typed: DataFrame, columns: Sequence[str] = CATEGORICAL_FIELDS) -> DataFrame:
    pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in columns]))
    return (
        typed.select(pairs.alias("_p"))
        .select("_p.*")
        .where(F.col("value").isNotNull())
        .groupBy("column_name", "value")
        .agg(F.count(F.lit(1)).alias("lines"))
    )


def table_totals(typed: DataFrame) -> DataFrame:
    cols = typed.columns
    missing = sum(F.count_if(F.col(c).isNull()) for c in cols)
    return typed.agg(F.count(F.lit(1)).alias("rows"), missing.alias("missing_cells")).select(
        F.col("rows").cast("bigint"),
        F.lit(len(cols)).alias("columns"),
        F.col("missing_cells").cast("bigint"),
        F.try_divide(F.col("missing_cells") * 100.0, F.col("rows") * len(cols)).alias("missing_pct"),
    )


def duplicate_row_count(uploads: DataFrame, fields: Sequence[str] = UPLOAD_FIELDS) -> DataFrame:
    """Lines repeating an earlier line in every business field (null equals null)."""
    groups = uploads.groupBy(*fields).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= 2)
    return groups.agg(
        F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).cast("bigint").alias("duplicate_rows"),
        F.count(F.lit(1)).cast("bigint").alias("groups"),
    )


def iqr_outlier_rows(typed: DataFrame, column: str = "wt_300d") -> DataFrame:
    fences = iqr_fences(typed, [column]).select("lower", "upper")
    v = F.col(column)
    return (
        typed.select("record_id", "animal_id", v.cast("double").alias("value"))
        .crossJoin(F.broadcast(fences))
        .where((F.col("value") < F.col("lower")) | (F.col("value") > F.col("upper")))
    )


def quality_issue_scan(typed: DataFrame) -> DataFrame:
    c = F.col
    progression = (c("wt_100d") < c("wt_birth")) | (c("wt_200d") < c("wt_100d"))
    agg = typed.agg(
        *[F.count_if(c(f).isNull()).alias(f) for f in CRITICAL_FIELDS],
        F.count_if(F.coalesce(progression, F.lit(False))).alias("_progression"),
        F.count_if(c("fec_count") > EXTREME_FEC).alias("_fec"),
    )
    rows = [F.struct(F.lit("missing_data").alias("category"), F.lit(f).alias("subject"), c(f).alias("n")) for f in CRITICAL_FIELDS]
    rows.append(F.struct(F.lit("inconsistencies").alias("category"), F.lit("weight_progression").alias("subject"), c("_progression").alias("n")))
    rows.append(F.struct(F.lit("outliers").alias("category"), F.lit("extreme_fec").alias("subject"), c("_fec").alias("n")))
    return agg.select(F.explode(F.array(*rows)).alias("_r")).select("_r.category", "_r.subject", F.col("_r.n").cast("bigint").alias("n")).where(F.col("n") > 0)
