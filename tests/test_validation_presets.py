"""Row contract, table checks, format routing and preset validation."""

import datetime as dt

from flockrank.operators.presets import validate_presets
from flockrank.operators.validation import row_contract_violations, schema_findings, type_parse_failures
from flockrank.schema import UPLOAD_FIELDS, UPLOAD_SCHEMA
from flockrank.sources.routing import format_routing


def _line(record_id, **cells):
    base = {"animal_id": f"T{record_id}", "sex": "Ewe", "birth_date": "2023-08-01", "mgmt_group": "MOB1"}
    base.update(cells)
    row = {"record_id": record_id, "file_id": 1, "line_no": 2, "received_at": dt.datetime(2024, 1, 1)}
    for f in UPLOAD_FIELDS:
        row[f] = base.get(f)
    return row


def _codes(spark, lines):
    df = spark.createDataFrame(lines, UPLOAD_SCHEMA)
    return {r["record_id"]: r["violations"] for r in row_contract_violations(df).collect()}


def test_contract_codes(spark):
    got = _codes(
        spark,
        [
            _line(1),
            _line(2, animal_id=" ", sex="Invalid", birth_date="2030-01-01"),
            _line(3, wt_birth="5.0", wt_100d="3.0"),
            _line(4, wt_200d="67", wt_300d="59"),
            _line(5, wt_birth=None, wt_100d="3", wt_200d="0", wt_300d="2"),
            _line(6, preg_scan="2", footrot_score="7", cull_flag="2", gfw="-1"),
            _line(7, wt_300d="31.2kg", birth_date="24/03/2019", temperament="2.5"),
            _line(8, sex=None, mgmt_group="n/a", cull_flag="Y"),
        ],
    )
    assert got[1] == []
    assert got[2] == ["future_birth_date", "invalid_sex", "missing_animal_id"]
    assert got[3] == ["weight_regress"]
    assert got[4] == ["weight_regress"]
    assert got[5] == []  # zero and missing weights are not compared
    assert got[6] == ["negative_value", "preg_scan_range", "score_range"]
    assert got[7] == ["missing_birth_date", "unparseable_value"]
    assert got[8] == ["missing_mgmt_group", "missing_sex", "unparseable_value"]


def test_parse_failures_count_and_sample(spark):
    df = spark.createDataFrame(
        [_line(1, wt_300d="b12"), _line(2, wt_300d="a7"), _line(3, wt_300d="NA"), _line(4, wt_300d=" 60 ")], UPLOAD_SCHEMA
    )
    got = {r["column_name"]: (r["failures"], r["sample"]) for r in type_parse_failures(df).collect()}
    assert got["wt_300d"] == (2, "a7")
    assert got["wt_birth"] == (0, None)
    assert got["birth_date"] == (0, None)


def test_schema_findings():
    found = schema_findings(["animal_id", "sex", "record_id", "gfw", "season"])
    assert ("birth_date", "issue", "missing_required") in found
    assert ("mgmt_group", "issue", "missing_required") in found
    assert ("record_id", "warning", "unexpected") in found and ("season", "warning", "unexpected") in found
    assert not any(c == "gfw" for c, _, _ in found)


def test_format_routing(spark):
    names = [
        (1, "FA1B_north_weights_20230912.csv"),
        (2, "uploads/F0RV/F0RV_hill_export.CSV"),
        (3, "flock.xlsx"),
        (4, "flock.XLS"),
        (5, "flock.parquet"),
        (6, "notes.txt"),
        (7, "no_suffix"),
        (8, "folder.v2/file"),
    ]
    df = spark.createDataFrame(names, "file_id long, file_name string")
    got = {r["file_id"]: (r["suffix"], r["reader"], r["error"]) for r in format_routing(df).collect()}
    assert got[1] == (".csv", "csv", None)
    assert got[2] == (".csv", "csv", None)
    assert got[3] == (".xlsx", "excel", None) and got[4] == (".xls", "excel", None)
    assert got[5] == (".parquet", "parquet", None)
    assert got[6] == (".txt", None, "Unsupported file format: .txt")
    assert got[7] == ("", None, "Unsupported file format: ")
    assert got[8] == ("", None, "Unsupported file format: ")


def test_preset_validation(spark):
    rows = [
        ("ok", "percentile", (0.5, 0.3, 0.2, 0.0, 0.0)),
        ("short", "zscore", (0.5, 0.3, 0.0, 0.0, 0.0)),
        ("nulls", "rank", (0.25, 0.25, 0.25, 0.25, None)),
        ("rounding", "percentile", (0.3, 0.2, 0.2, 0.2, 0.1)),
    ]
    df = spark.createDataFrame(
        [(n, m, {"growth": w[0], "wool": w[1], "reproduction": w[2], "health": w[3], "temperament": w[4]}) for n, m, w in rows],
        "preset_name string, normalization_method string, weights struct<growth:double,wool:double,reproduction:double,health:double,temperament:double>",
    )
    got = {r["preset_name"]: r for r in validate_presets(df).collect()}
    assert got["ok"]["valid"] and got["ok"]["errors"] == [] and got["ok"]["norm_growth"] == 0.5
    assert got["short"]["errors"] == ["weights_sum"] and not got["short"]["valid"]
    assert got["nulls"]["errors"] == ["null_weight", "unknown_method"] and got["nulls"]["weight_sum"] is None
    assert got["rounding"]["valid"]
