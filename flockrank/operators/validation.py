"""Checks of upload lines against the animal-record contract.

Table-level checks (columns, parse failures, ranges, duplicates) are each
one aggregate over the lines; the per-line check yields the list of rule
codes a line breaks, which splits the lines into valid and quarantined.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flockrank.operators.coerce import PARSED_FIELDS, parse_fields
from flockrank.schema import (
    UPLOAD_FIELDS,
    OPTIONAL_FIELDS,
    REQUIRED_FIELDS,
    SEX_CODES,
)

DEFAULT_AS_OF = dt.date(2026, 7, 1)

# Numeric range rules of an animal record: (column, rule text, lower, upper).
RANGE_RULES = (
    ("footrot_score", "0..5", 0, 5),
    ("dag_score", "0..5", 0, 5),
    ("temperament", "1..5", 1, 5),
    ("preg_scan", "0..1", 0, 1),
    ("wt_birth", ">= 0", 0, None),
    ("wt_100d", ">= 0", 0, None),
    ("wt_wean", ">= 0", 0, None),
    ("wt_200d", ">= 0", 0, None),
    ("wt_300d", ">= 0", 0, None),
    ("gfw", ">= 0", 0, None),
)
NON_NEGATIVE_FIELDS = (
    "wt_birth", "wt_100d", "wt_wean", "wt_200d", "wt_300d", "gfw", "micron",
    "staple_len", "fec_count", "lambs_born", "lambs_weaned",
)


def schema_findings(columns: Sequence[str]) -> list[tuple[str, str, str]]:
    """(column_name, severity, kind) for missing required and unexpected columns."""
    present = list(columns)
    known = set(REQUIRED_FIELDS) | set(OPTIONAL_FIELDS)
    out = [(c, "issue", "missing_required") for c in REQUIRED_FIELDS if c not in present]
    out += [(c, "warning", "unexpected") for c in present if c not in known]
    return out


def schema_column_check(uploads: DataFrame) -> DataFrame:
    """Missing required fields (issues) and unexpected columns (warnings).

    Decided from the table schema alone, without reading any row.
    """
    spark = uploads.sparkSession
    return spark.createDataFrame(schema_findings(uploads.columns), "column_name string, severity string, kind string")


def type_parse_failures(uploads: DataFrame) -> DataFrame:
    """Per parsed column: unparseable non-missing cells and the smallest of them."""
    parsed = parse_fields(uploads, failures=True)
    aggs = []
    for c in PARSED_FIELDS:
        bad = F.col(f"bad_{c}")
        aggs.append(F.struct(F.count_if(bad).alias("failures"), F.min(F.when(bad, F.col(c))).alias("sample")).alias(c))
    agg = parsed.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(c).alias("column_name"), F.lit(i).alias("_pos"), F.col(c).alias("s")) for i, c in enumerate(PARSED_FIELDS)])
    return (
        agg.select(F.explode(rows).alias("_r"))
        .select("_r.column_name", "_r._pos", F.col("_r.s.failures").cast("bigint").alias("failures"), "_r.s.sample")
        .orderBy("_pos")
        .drop("_pos")
    )


def invalid_sex_values(typed: DataFrame) -> DataFrame:
    """Distinct sex values outside the codes (null included) with their line counts."""
    bad = typed.where(F.col("sex").isNull() | ~F.col("sex").isin(*SEX_CODES))
    return bad.groupBy("sex").agg(F.count(F.lit(1)).alias("lines"))


def _outside(c: str, lo, hi) -> Column:
    v = F.col(c)
    cond = v < F.lit(lo)
    if hi is not None:
        cond = cond | (v > F.lit(hi))
    return v.isNotNull() & cond


def range_rule_counts(typed: DataFrame) -> DataFrame:
    agg = typed.agg(*[F.count_if(_outside(c, lo, hi)).alias(c) for c, _, lo, hi in RANGE_RULES])
    rows = F.array(
        *[
            F.struct(F.lit(c).alias("column_name"), F.lit(i).alias("_pos"), F.lit(rule).alias("rule"), F.col(c).cast("bigint").alias("violations"))
            for i, (c, rule, _, _) in enumerate(RANGE_RULES)
        ]
    )
    return agg.select(F.explode(rows).alias("_r")).select("_r.*").orderBy("_pos").drop("_pos")


def duplicate_animal_ids(typed: DataFrame) -> DataFrame:
    """Tags on two or more lines: lines, extra lines, files, and whether they disagree.

    Disagreement compares the parsed (sex, birth_date) of the lines with a
    null counting as a value; min and max of a null-tagged pair are equal
    exactly when all lines agree. Every aggregate combines map-side, so a
    tag repeated across a third of the table is no hot spot.
    """
    pair = F.struct(
        F.col("sex").isNull().alias("sn"),
        F.coalesce("sex", F.lit("")).alias("s"),
        F.col("birth_date").isNull().alias("dn"),
        F.coalesce("birth_date", F.lit(dt.date(1970, 1, 1))).alias("d"),
    )
    per_tag = (
        typed.where(F.col("animal_id").isNotNull())
        .groupBy("animal_id")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count_distinct("file_id").alias("files"),
            F.min(pair).alias("_lo"),
            F.max(pair).alias("_hi"),
        )
        .where(F.col("lines") >= 2)
    )
    return per_tag.select(
        "animal_id",
        F.col("lines").cast("bigint"),
        (F.col("lines") - 1).cast("bigint").alias("extra"),
        F.col("files").cast("bigint"),
        (F.col("_lo") != F.col("_hi")).alias("conflicting"),
    )


def with_parsed(uploads: DataFrame) -> DataFrame:
    """The raw lines plus parsed fields ``p_<name>`` and parse-failure flags ``bad_<name>``."""
    return parse_fields(uploads, failures=True)


def violation_codes(as_of: dt.date = DEFAULT_AS_OF, others: Mapping[str, Column] | None = None) -> Column:
    """Sorted distinct rule codes of a line from its raw and ``p_`` parsed fields.

    ``others`` adds codes with their conditions. The codes are listed in order
    and nulls are left out by ``array_except``: functions that take a lambda,
    as ``array_compact`` does, would have Spark interpret every condition.
    """

    def p(c: str) -> Column:
        return F.col(f"p_{c}")

    def both_nonzero(a: Column, b: Column) -> Column:
        return a.isNotNull() & b.isNotNull() & (a != 0) & (b != 0)

    birth = F.coalesce(p("wt_birth"), F.lit(0.0))
    regress = (
        (both_nonzero(p("wt_100d"), birth) & (p("wt_100d") < birth))
        | (both_nonzero(p("wt_200d"), p("wt_100d")) & (p("wt_200d") < p("wt_100d")))
        | (both_nonzero(p("wt_300d"), p("wt_200d")) & (p("wt_300d") < p("wt_200d")))
    )
    any_unparseable = F.lit(False)
    for c in PARSED_FIELDS:
        any_unparseable = any_unparseable | F.col(f"bad_{c}")
    negative = F.lit(False)
    for c in NON_NEGATIVE_FIELDS:
        negative = negative | F.coalesce(p(c) < 0, F.lit(False))
    score_range = (
        _outside("p_footrot_score", 0, 5)
        | _outside("p_dag_score", 0, 5)
        | _outside("p_temperament", 1, 5)
        | ~F.coalesce(p("cull_flag"), F.lit(0)).isin(0, 1)
    )
    broken = {
        "missing_animal_id": p("animal_id").isNull(),
        "missing_sex": p("sex").isNull(),
        "missing_birth_date": p("birth_date").isNull(),
        "missing_mgmt_group": p("mgmt_group").isNull(),
        "invalid_sex": p("sex").isNotNull() & ~p("sex").isin(*SEX_CODES),
        "future_birth_date": p("birth_date") > F.lit(as_of),
        "unparseable_value": any_unparseable,
        "negative_value": negative,
        "preg_scan_range": _outside("p_preg_scan", 0, 1),
        "score_range": score_range,
        "weight_regress": regress,
        **(others or {}),
    }
    codes = [F.when(broken[code], F.lit(code)) for code in sorted(broken)]
    return F.array_except(F.array(*codes), F.array(F.lit(None).cast("string")))


def row_contract_violations(uploads: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """(record_id, animal_id, violations) for every line; empty array when clean."""
    return with_parsed(uploads).select(
        "record_id", F.col("p_animal_id").alias("animal_id"), violation_codes(as_of).alias("violations")
    )


def typed_with_flags(uploads: DataFrame) -> DataFrame:
    """Typed fields under their own names plus the ``bad_*`` parse-failure flags."""
    parsed = parse_fields(uploads.select("record_id", "file_id", *UPLOAD_FIELDS), failures=True)
    typed = [F.col("record_id"), F.col("file_id")]
    for f in UPLOAD_FIELDS:
        v = F.col(f"p_{f}")
        typed.append((F.coalesce(v, F.lit(0)) if f == "cull_flag" else v).alias(f))
    return parsed.select(*typed, *[F.col(f"bad_{c}") for c in PARSED_FIELDS])


def validation_summary(lines: DataFrame, upload_columns) -> DataFrame:
    """One row: verdict and the counts behind it.

    ``lines`` holds the typed fields and the ``bad_*`` flags of every line
    (:func:`typed_with_flags`, or the lines an ingest wrote);
    ``upload_columns`` are the columns of the upload table as received.
    Line-level counts come from one aggregate; repeated tags need their own.
    """
    findings = schema_findings(upload_columns)
    missing_required = sum(1 for f in findings if f[1] == "issue")
    unexpected = sum(1 for f in findings if f[1] == "warning")
    invalid = F.col("sex").isNull() | ~F.col("sex").isin(*SEX_CODES)
    counts = lines.agg(
        F.count(F.lit(1)).alias("total_rows"),
        sum(F.count_if(_outside(c, lo, hi)) for c, _, lo, hi in RANGE_RULES).alias("range_violations"),
        sum(F.count_if(F.col(f"bad_{c}")) for c in PARSED_FIELDS).alias("unparseable_values"),
        (
            F.count_distinct(F.when(invalid, F.col("sex")))
            + F.coalesce(F.max(F.when(F.col("sex").isNull(), F.lit(1))), F.lit(0))
        ).alias("invalid_sex_values"),
    )
    dups = duplicate_animal_ids(lines).agg(F.coalesce(F.sum("extra"), F.lit(0)).alias("duplicate_ids"))
    row = counts.crossJoin(dups)
    return row.select(
        ((F.lit(missing_required) == 0) & (F.col("invalid_sex_values") == 0) & (F.col("range_violations") == 0)).alias("valid"),
        F.col("total_rows").cast("bigint"),
        F.lit(len(upload_columns)).alias("total_columns"),
        F.lit(missing_required).cast("bigint").alias("missing_required"),
        F.lit(unexpected).cast("bigint").alias("unexpected_columns"),
        F.col("invalid_sex_values").cast("bigint"),
        F.col("range_violations").cast("bigint"),
        F.col("duplicate_ids").cast("bigint"),
        F.col("unparseable_values").cast("bigint"),
    )


def validate_findings(uploads: DataFrame, typed: DataFrame) -> DataFrame:
    """All validation findings as (severity, rule, subject, n) rows."""
    spark = uploads.sparkSession
    schema_rows = [
        ("issue" if sev == "issue" else "warning", "missing_required" if kind == "missing_required" else "unexpected_column", col, 1)
        for col, sev, kind in schema_findings(uploads.columns)
    ]
    cols = spark.createDataFrame(schema_rows, "severity string, rule string, subject string, n bigint")
    sex = invalid_sex_values(typed).select(
        F.lit("issue").alias("severity"), F.lit("invalid_sex").alias("rule"), F.col("sex").alias("subject"), F.col("lines").cast("bigint").alias("n")
    )
    ranges = range_rule_counts(typed).where(F.col("violations") > 0).select(
        F.lit("issue").alias("severity"), F.lit("range").alias("rule"), F.col("column_name").alias("subject"), F.col("violations").alias("n")
    )
    dups = duplicate_animal_ids(typed).select(
        F.lit("warning").alias("severity"), F.lit("duplicate_id").alias("rule"), F.col("animal_id").alias("subject"), F.col("lines").alias("n")
    )
    return cols.unionByName(sex).unionByName(ranges).unionByName(dups)
