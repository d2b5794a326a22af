"""Cell parsing of upload lines, on small hand-made lines with awkward values."""

import datetime as dt

from flockrank.operators.coerce import coerce_to_schema
from flockrank.operators.validation import row_contract_violations
from flockrank.schema import RECORD_COLUMNS, UPLOAD_SCHEMA, UPLOAD_FIELDS
from flockrank.session import METHOD_LIMIT_CONF


def _line(record_id, **cells):
    row = {"record_id": record_id, "file_id": 1, "line_no": record_id + 1, "received_at": dt.datetime(2024, 1, 1)}
    for f in UPLOAD_FIELDS:
        row[f] = cells.get(f)
    return row


def _typed(spark, lines):
    df = spark.createDataFrame(lines, UPLOAD_SCHEMA)
    return {r["record_id"]: r for r in coerce_to_schema(df).collect()}


def test_columns_and_types(spark):
    out = coerce_to_schema(spark.createDataFrame([_line(1)], UPLOAD_SCHEMA))
    assert tuple(out.columns) == RECORD_COLUMNS
    types = dict(out.dtypes)
    assert types["birth_date"] == "date"
    assert types["wt_birth"] == "double"
    assert types["footrot_score"] == "int"
    assert types["record_id"] == "bigint"


def test_missing_tokens_and_stripping(spark):
    rows = _typed(
        spark,
        [
            _line(1, animal_id="  FA1B23-0001234\t", mgmt_group="NA", sire_id="n/a", dam_id="", cull_reason="-"),
            _line(2, animal_id="null", mgmt_group=" mob 1 ", sire_id="NaN", dam_id="-", cull_reason="N/A"),
            _line(3, animal_id=" A1 ", cull_reason="None"),
        ],
    )
    assert rows[1]["animal_id"] == "FA1B23-0001234"
    assert rows[1]["mgmt_group"] is None and rows[1]["sire_id"] is None and rows[1]["dam_id"] is None
    assert rows[1]["cull_reason"] == "-"  # a lone dash is kept for the reason
    assert rows[2]["animal_id"] is None
    assert rows[2]["mgmt_group"] == "mob 1"
    assert rows[2]["dam_id"] is None and rows[2]["cull_reason"] is None
    assert rows[3]["animal_id"] == "A1" and rows[3]["cull_reason"] == "None"


def test_numbers(spark):
    rows = _typed(
        spark,
        [
            _line(1, wt_birth=" 4.5 ", wt_100d="26,8", wt_wean="31.2kg", wt_200d="-60.9", wt_300d=".5", gfw="5."),
            _line(2, footrot_score="2.0", dag_score="2.5", temperament="7", cull_flag="Y"),
            _line(3, footrot_score="-1", dag_score="NA", temperament="+3", cull_flag=None),
            _line(4, fec_count="1e3", micron="Infinity", staple_len="88mm", cull_flag="1"),
        ],
    )
    r = rows[1]
    assert (r["wt_birth"], r["wt_100d"], r["wt_wean"], r["wt_200d"], r["wt_300d"], r["gfw"]) == (4.5, None, None, -60.9, 0.5, 5.0)
    r = rows[2]
    assert (r["footrot_score"], r["dag_score"], r["temperament"], r["cull_flag"]) == (2, None, 7, 0)
    r = rows[3]
    assert (r["footrot_score"], r["dag_score"], r["temperament"], r["cull_flag"]) == (-1, None, 3, 0)
    r = rows[4]
    assert (r["fec_count"], r["micron"], r["staple_len"], r["cull_flag"]) == (None, None, None, 1)


def test_dates_and_sex(spark):
    rows = _typed(
        spark,
        [
            _line(1, birth_date="2023-07-12 ", sex="ewe"),
            _line(2, birth_date="24/03/2019", sex="\tRAM"),
            _line(3, birth_date="2023-02-30", sex="female"),
            _line(4, birth_date="0000-00-00", sex="?"),
            _line(5, birth_date="2036-05-01", sex="unknown"),
            _line(6, birth_date="unknown", sex=""),
        ],
    )
    assert rows[1]["birth_date"] == dt.date(2023, 7, 12) and rows[1]["sex"] == "Ewe"
    assert rows[2]["birth_date"] is None and rows[2]["sex"] == "Ram"
    assert rows[3]["birth_date"] is None and rows[3]["sex"] == "Female"
    assert rows[4]["birth_date"] is None and rows[4]["sex"] == "?"
    assert rows[5]["birth_date"] == dt.date(2036, 5, 1) and rows[5]["sex"] == "Unknown"
    assert rows[6]["birth_date"] is None and rows[6]["sex"] is None


def test_white_space_of_any_script(spark):
    rows = _typed(
        spark,
        [
            _line(1, animal_id="　É12 ", mgmt_group="mob é", sire_id=" n/a", wt_birth=" 4.5 "),
            _line(2, animal_id=" \t ", mgmt_group=" ", sire_id="NULL\n", wt_birth="4.5\x85"),
        ],
    )
    assert (rows[1]["animal_id"], rows[1]["mgmt_group"], rows[1]["sire_id"], rows[1]["wt_birth"]) == ("É12", "mob é", None, 4.5)
    assert (rows[2]["animal_id"], rows[2]["mgmt_group"], rows[2]["sire_id"], rows[2]["wt_birth"]) == (None, None, None, 4.5)


def test_generated_methods_stay_short_enough_to_be_compiled(spark):
    for limit, kept in (("65535", 8000), ("4000", 4000)):
        spark.conf.set(METHOD_LIMIT_CONF, limit)
        coerce_to_schema(spark.createDataFrame([_line(1)], UPLOAD_SCHEMA))
        assert int(spark.conf.get(METHOD_LIMIT_CONF)) == kept
    spark.conf.unset(METHOD_LIMIT_CONF)


def test_rule_conditions_are_not_inside_a_lambda(spark, capsys):
    row_contract_violations(spark.createDataFrame([_line(1)], UPLOAD_SCHEMA)).explain()
    plan = capsys.readouterr().out
    assert "missing_animal_id" in plan and "lambda" not in plan
