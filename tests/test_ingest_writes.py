"""What the ingest jobs keep and write, on lines made up for the test."""

import datetime as dt

from pyspark.sql import DataFrameWriter

from flockrank.plans.ingest import read_ingest_result, write_ingest
from flockrank.schema import UPLOAD_FIELDS, UPLOAD_SCHEMA

OPEN_FILES = "spark.sql.maxConcurrentOutputFileWriters"


def _tables(spark):
    rows = []
    for i in range(12):
        cells = dict.fromkeys(UPLOAD_FIELDS)
        cells |= {"animal_id": f"A{i}", "sex": "Ram" if i % 3 else "N/a", "birth_date": "2024-08-01", "mgmt_group": "MOB 1"}
        received = dt.datetime(2025, 1, 1 + i // 4, tzinfo=dt.timezone.utc)
        rows.append((i, 1, 2 + i, *[cells[c] for c in UPLOAD_FIELDS], received))
    return spark.createDataFrame(rows, UPLOAD_SCHEMA), spark.createDataFrame([(1, "farm.csv")], "file_id long, file_name string")


def test_lines_are_written_by_status_without_a_sort(spark, tmp_path, monkeypatch):
    seen, before, write = [], spark.conf.get(OPEN_FILES), DataFrameWriter.parquet
    monkeypatch.setattr(DataFrameWriter, "parquet", lambda self, *a, **b: seen.append(spark.conf.get(OPEN_FILES)) or write(self, *a, **b))
    lines, files = _tables(spark)
    paths = write_ingest(spark, lines, files, f"{tmp_path}/out")
    assert seen[0] == "2" and spark.conf.get(OPEN_FILES) == before
    counts = read_ingest_result(spark, paths["lines"]).groupBy("status").count().collect()
    assert dict(counts) == {"valid": 8, "quarantined": 4}
