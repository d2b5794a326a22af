"""Jobs carry only the fields that they read, and get the same values as from whole records."""

import datetime as dt

import pytest
from frames import first_difference, spark_rows

from flockrank.plans import stages
from flockrank.schema import UPLOAD_FIELDS, UPLOAD_SCHEMA


def _lines(spark):
    rows = []
    for i in range(40):
        cells = dict.fromkeys(UPLOAD_FIELDS)
        cells |= {
            "animal_id": f"A{i % 30:02d}", "sex": "ram", "birth_date": f"2024-08-{1 + i % 28:02d}", "sire_id": f"S{i % 3}", "mgmt_group": " mob 1",
            "wt_100d": str(20 + i % 7), "wt_200d": "900" if i == 35 else str(40 + i % 11), "lambs_born": "2", "lambs_weaned": str(i % 3), "cull_reason": "-",
        }
        received = dt.datetime(2025, 1, 1 + i // 10, tzinfo=dt.timezone.utc)
        rows.append((i, i // 10, 2 + i % 10, *[cells[c] for c in UPLOAD_FIELDS], received))
    return spark.createDataFrame(rows, UPLOAD_SCHEMA)


def test_chosen_columns_equal_those_of_the_whole_table(spark):
    lines = _lines(spark)
    wanted = ["animal_id", "sire_id", "wt_200d", "contemporary_group", "adg_100_200d", "weaning_rate"]
    chosen = stages.animal_kpis(lines, columns=wanted)
    assert chosen.columns == wanted
    assert chosen.count() == 30
    assert first_difference(spark_rows(chosen), spark_rows(stages.animal_kpis(lines).select(*wanted))) is None


def test_fields_that_nobody_reads_are_not_stored(spark, monkeypatch):
    from flockrank.operators import clean

    stored = []
    keep = clean.materialize
    monkeypatch.setattr(clean, "materialize", lambda df, label: stored.append(df.columns) or keep(df, label))
    stages.animal_kpis(_lines(spark), columns=["sire_id", "contemporary_group", "wt_200d"])
    assert stored == [["record_id", "animal_id", "birth_date", "sire_id", "mgmt_group", "wt_200d", "received_at"]]


def test_unknown_columns_are_refused(spark):
    with pytest.raises(ValueError, match="wool_colour"):
        stages.animal_kpis(_lines(spark), columns=["wool_colour"])
