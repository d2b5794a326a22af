"""Batch ingest of upload lines: provenance, validation, valid and quarantine tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flockrank.functions.hashing import row_hash
from flockrank.operators.coerce import PARSED_FIELDS
from flockrank.operators.validation import DEFAULT_AS_OF, validation_summary, violation_codes, with_parsed
from flockrank.schema import RECORD_COLUMNS, UPLOAD_FIELDS
from flockrank.session import settings
from flockrank.sources.routing import file_suffix, reader_for

INGEST_COLUMNS = ("record_id", "file_id", "source_file", "row_hash", "status", "reasons")
UNSUPPORTED = "unsupported_format"


def add_provenance(uploads: DataFrame, files: DataFrame, import_ts=None) -> DataFrame:
    """Lines with ``source_file``, ``import_timestamp`` and ``row_hash``.

    The file name comes from a join on file_id; the file table grows with
    the uploads (about one file per 200 lines), so it is an ordinary join
    that adaptive execution turns into a broadcast when it is small.
    """
    names = files.select("file_id", F.col("file_name").alias("source_file"))
    ts = F.current_timestamp() if import_ts is None else F.lit(import_ts).cast("timestamp")
    return (
        uploads.join(names, "file_id", "left")
        .withColumn("import_timestamp", ts)
        .withColumn("row_hash", row_hash(UPLOAD_FIELDS))
    )


def classify_lines(uploads: DataFrame, files: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Every line with provenance, parsed fields (``p_*``), reasons and status."""
    lines = with_parsed(add_provenance(uploads, files))
    supported = reader_for(file_suffix(F.col("source_file"))).isNotNull() & F.col("source_file").isNotNull()
    reasons = violation_codes(as_of, {UNSUPPORTED: ~supported})
    return lines.withColumn("reasons", reasons).withColumn(
        "status", F.when(F.size("reasons") == 0, F.lit("valid")).otherwise(F.lit("quarantined"))
    )


def typed_columns() -> list:
    """Typed record columns from the ``p_*`` parsed fields of a classified line."""
    out = []
    for c in RECORD_COLUMNS:
        if c in ("record_id", "file_id", "received_at"):
            out.append(F.col(c))
        elif c == "cull_flag":
            out.append(F.coalesce(F.col("p_cull_flag"), F.lit(0)).alias(c))
        else:
            out.append(F.col(f"p_{c}").alias(c))
    return out


def write_by_status(lines: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write classified lines with one folder for each status.

    Spark sorts rows by folder before it writes them. These have some 80
    columns, so the sort would take more memory than everything else and spill
    to disk; instead every task keeps the files of both folders open.
    """
    with settings(lines.sparkSession, {"spark.sql.maxConcurrentOutputFileWriters": "2"}):
        lines.write.mode(mode).partitionBy("status").parquet(path)


def write_ingest(spark: SparkSession, uploads: DataFrame, files: DataFrame, out: str, as_of: dt.date = DEFAULT_AS_OF) -> dict[str, str]:
    """Write the ingest tables under ``out`` and return their paths.

    ``lines`` holds every line once with its status and reasons, partitioned
    by status, so ``lines/status=valid`` is the typed animal-line table and
    ``lines/status=quarantined`` the quarantine with reasons and raw cells.
    ``validation_summary`` is the one-row verdict over all lines.
    """
    classified = classify_lines(uploads, files, as_of)
    select = [F.col(c) for c in ("record_id", "file_id", "line_no", "source_file", "import_timestamp", "row_hash", "reasons")]
    select += [F.col(c).alias(f"raw_{c}") for c in UPLOAD_FIELDS]
    select += [col for name, col in zip(RECORD_COLUMNS, typed_columns()) if name not in ("record_id", "file_id")]
    select += [F.col(f"bad_{c}") for c in PARSED_FIELDS]
    select.append(F.col("status"))
    paths = {"lines": f"{out}/lines", "summary": f"{out}/validation_summary"}
    write_by_status(classified.select(*select), paths["lines"])
    # The summary is taken from the written lines, not by parsing again.
    validation_summary(spark.read.parquet(paths["lines"]), uploads.columns).write.parquet(paths["summary"])
    return paths


def read_ingest_result(spark: SparkSession, lines_path: str) -> DataFrame:
    return spark.read.parquet(lines_path).select(*INGEST_COLUMNS)
