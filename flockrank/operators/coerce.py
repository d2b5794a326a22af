"""Parse raw upload lines into typed animal records.

Nothing is dropped or repaired here: every line yields one typed row, and a
cell that cannot be read becomes null. Range checks and repairs belong to
validation and cleaning, which both start from this typed view.

Parsing runs as three narrow projections (strip, convert, finish whole
numbers and failure flags). Each stage refers to the previous one's columns,
so the optimizer keeps the stages apart instead of inlining the stripping
expression into every place that reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flockrank.functions.numeric import parse_double
from flockrank.functions.text import MISSING_TOKENS, first_upper_rest_lower, is_missing_token, parse_date, strip_ws
from flockrank.schema import DOUBLE_FIELDS, INT_FIELDS, NUMERIC_FIELDS, RECORD_COLUMNS, UPLOAD_FIELDS
from flockrank.session import compile_wide_rows

# cull_reason keeps a lone '-' as written: it is the uploaders' "no reason".
REASON_TOKENS = tuple(t for t in MISSING_TOKENS if t != "-")
# Fields whose text must parse to a date or a number.
PARSED_FIELDS = ("birth_date",) + DOUBLE_FIELDS + INT_FIELDS


def _tokens(field: str):
    return REASON_TOKENS if field == "cull_reason" else MISSING_TOKENS


def parse_fields(uploads: DataFrame, prefix: str = "p_", failures: bool = False) -> DataFrame:
    """The lines with every business field parsed into ``{prefix}{field}``.

    The input columns are kept. ``cull_flag`` is parsed without its default
    here. With ``failures``, ``bad_{field}`` flags mark date and number cells
    that hold text (not a missing token) which does not parse.

    The code for so many cells is too long for one method, so the session is
    told to keep generated methods short enough to be compiled.
    """
    compile_wide_rows(uploads.sparkSession)
    keep = [F.col(c) for c in uploads.columns]
    stripped = uploads.select(*keep, *[strip_ws(F.col(f)).alias(f"_s_{f}") for f in UPLOAD_FIELDS])
    typed = []
    for f in UPLOAD_FIELDS:
        s = F.col(f"_s_{f}")
        # No missing token reads as a date or a number.
        if f == "birth_date":
            v = parse_date(s)
        elif f in NUMERIC_FIELDS:
            v = parse_double(s)
        else:
            v = F.when(~is_missing_token(s, _tokens(f)), first_upper_rest_lower(s) if f == "sex" else s)
        typed.append(v.alias(f"{prefix}{f}"))
    missing_flags = [is_missing_token(F.col(f"_s_{f}")).alias(f"_miss_{f}") for f in PARSED_FIELDS] if failures else []
    parsed = stripped.select(*keep, *typed, *missing_flags)

    def final(f: str):
        v = F.col(f"{prefix}{f}")
        return F.when(v == F.floor(v), v.try_cast("int")) if f in INT_FIELDS else v

    out = [F.col(c) for c in uploads.columns] + [final(f).alias(f"{prefix}{f}") for f in UPLOAD_FIELDS]
    if failures:
        out += [(~F.col(f"_miss_{f}") & final(f).isNull()).alias(f"bad_{f}") for f in PARSED_FIELDS]
    return parsed.select(*out)


def coerce_to_schema(uploads: DataFrame) -> DataFrame:
    """One typed record per upload line (columns of ``RECORD_COLUMNS``)."""
    parsed = parse_fields(uploads.select("record_id", "file_id", "received_at", *UPLOAD_FIELDS))
    cols = []
    for c in RECORD_COLUMNS:
        if c in ("record_id", "file_id", "received_at"):
            cols.append(F.col(c))
        elif c == "cull_flag":
            cols.append(F.coalesce(F.col("p_cull_flag"), F.lit(0)).alias(c))
        else:
            cols.append(F.col(f"p_{c}").alias(c))
    return parsed.select(*cols)


def typed_fields(parsed: DataFrame, keep=()) -> DataFrame:
    """The typed business fields of :func:`parse_fields` output, with defaults applied."""
    cols = [F.col(c) for c in keep]
    for f in UPLOAD_FIELDS:
        v = F.col(f"p_{f}")
        if f == "cull_flag":
            v = F.coalesce(v, F.lit(0))
        cols.append(v.alias(f))
    return parsed.select(*cols)
