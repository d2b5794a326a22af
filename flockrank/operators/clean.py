"""Cleaning of current animal records.

The steps run in a fixed order: defaults, text normalization, range clamps
and negative weights, then winsorizing of nine measured traits to their
whole-table 1.5 IQR fences. No animal is dropped and nulls stay null. A table
may hold only some of the fields; each step repairs those that it has.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flockrank.functions.numeric import clamp, null_if_negative
from flockrank.functions.text import first_upper_rest_lower, strip_ws
from flockrank.operators.quantiles import quantile_column, quantiles
from flockrank.schema import SEX_SYNONYMS, WEIGHT_FIELDS, WINSORIZED_FIELDS
from flockrank.stored import materialize

Q1, Q3 = 0.25, 0.75


def _replaced(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """The table with new values for those of the columns that it has."""
    return df.withColumns({name: value for name, value in columns.items() if name in df.columns})


def fill_missing_defaults(df: DataFrame) -> DataFrame:
    """Unknown parents and cull reason become 'Unknown'; a missing cull flag 0."""
    return _replaced(
        df,
        {
            "sire_id": F.coalesce("sire_id", F.lit("Unknown")),
            "dam_id": F.coalesce("dam_id", F.lit("Unknown")),
            "cull_reason": F.coalesce("cull_reason", F.lit("Unknown")),
            "cull_flag": F.coalesce("cull_flag", F.lit(0)),
        },
    )


def normalize_sex(c: Column) -> Column:
    """Stripped, first letter upper; Female/Male/Castrated mapped to Ewe/Ram/Wether."""
    s = first_upper_rest_lower(strip_ws(c))
    mapped = None
    for word, code in SEX_SYNONYMS.items():
        cond = s == F.lit(word)
        mapped = F.when(cond, F.lit(code)) if mapped is None else mapped.when(cond, F.lit(code))
    return mapped.otherwise(s)


def normalize_group(c: Column) -> Column:
    """Stripped of surrounding white space and upper-cased; inner spaces kept."""
    return F.upper(strip_ws(c))


def normalize_sex_and_group(df: DataFrame) -> DataFrame:
    return _replaced(df, {"sex": normalize_sex(F.col("sex")), "mgmt_group": normalize_group(F.col("mgmt_group"))})


def clamp_and_null_negative(df: DataFrame) -> DataFrame:
    """Scores and pregnancy scan clamped into range; negative weights set to null."""
    cols = {
        "footrot_score": clamp(F.col("footrot_score"), 0, 5),
        "dag_score": clamp(F.col("dag_score"), 0, 5),
        "temperament": clamp(F.col("temperament"), 1, 5),
        "preg_scan": clamp(F.col("preg_scan"), 0.0, 1.0),
    }
    for c in WEIGHT_FIELDS:
        cols[c] = null_if_negative(F.col(c))
    return _replaced(df, cols)


def iqr_fences(
    df: DataFrame,
    columns: Sequence[str] = WINSORIZED_FIELDS,
    approx: bool = False,
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Per column: q1, q3, lower = q1 - 1.5 IQR, upper = q3 + 1.5 IQR, n."""
    q = quantiles(df, columns, [Q1, Q3], group_cols, approx=approx)
    q1, q3 = F.col(quantile_column(Q1)), F.col(quantile_column(Q3))
    return q.select(
        *group_cols,
        "column_name",
        "n",
        q1.alias("q1"),
        q3.alias("q3"),
        (q1 - 1.5 * (q3 - q1)).alias("lower"),
        (q3 + 1.5 * (q3 - q1)).alias("upper"),
    )


def _wide_fences(fences: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row holding ``{column}_lower`` and ``{column}_upper`` for every column."""
    aggs = []
    for c in columns:
        for b in ("lower", "upper"):
            aggs.append(F.max(F.when(F.col("column_name") == c, F.col(b))).alias(f"{c}__{b}"))
    return fences.agg(*aggs)


def winsorize(
    df: DataFrame,
    columns: Sequence[str] = WINSORIZED_FIELDS,
    approx: bool = False,
) -> DataFrame:
    """Clip each column to its whole-table 1.5 IQR fences; nulls stay null.

    The fences are one row (two numbers per column), so joining them to the
    table is a broadcast of a single row whatever the table size. The rows are
    read for the fences and again to be clipped, so they are stored first.
    """
    df = materialize(df, "unclipped")
    fences = _wide_fences(iqr_fences(df, columns, approx=approx), columns)
    joined = df.crossJoin(F.broadcast(fences))
    clipped = {}
    for c in columns:
        lo, hi = F.col(f"{c}__lower"), F.col(f"{c}__upper")
        v = F.col(c)
        clipped[c] = (
            F.when(v.isNull() | lo.isNull(), v)
            .when(v < lo, lo)
            .when(v > hi, hi)
            .otherwise(v)
            .cast(df.schema[c].dataType)
        )
    return joined.withColumns(clipped).select(*df.columns)


def outlier_report(df: DataFrame, columns: Sequence[str] = WINSORIZED_FIELDS) -> DataFrame:
    """Per winsorized column: q1, q3, fences and the number of values outside them."""
    df = materialize(df.select(*columns), "unclipped")
    fences = iqr_fences(df, columns)
    names = df.sparkSession.createDataFrame([(c, i) for i, c in enumerate(columns)], "column_name string, _pos int")
    fences = names.join(F.broadcast(fences), "column_name", "left")
    wide = _wide_fences(fences, columns)
    counts = df.crossJoin(F.broadcast(wide)).agg(
        *[
            F.count_if((F.col(c) < F.col(f"{c}__lower")) | (F.col(c) > F.col(f"{c}__upper"))).alias(c)
            for c in columns
        ]
    )
    stacked = counts.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("outliers")) for c in columns])).alias("_o")
    ).select("_o.*")
    return (
        fences.join(stacked, "column_name")
        .orderBy("_pos")
        .select("column_name", "q1", "q3", "lower", "upper", F.coalesce("outliers", F.lit(0)).cast("bigint").alias("outliers"))
    )


def clean_animals(current: DataFrame, approx: bool = False) -> DataFrame:
    """Defaults, normalization, clamps, then winsorizing over the clamped table."""
    staged = current.transform(fill_missing_defaults).transform(normalize_sex_and_group).transform(clamp_and_null_negative)
    measured = [c for c in WINSORIZED_FIELDS if c in staged.columns]
    return winsorize(staged, measured, approx=approx) if measured else staged


def pre_winsor(current: DataFrame) -> DataFrame:
    """The table the winsorizing fences are taken from (steps 1 to 3)."""
    return current.transform(fill_missing_defaults).transform(normalize_sex_and_group).transform(clamp_and_null_negative)
