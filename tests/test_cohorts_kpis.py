"""Cohorts, indicators and standardization on small hand-made tables."""

import datetime as dt

import pytest

from flockrank.operators.cohorts import anchored_cohorts, compose_group_key, merge_suggestions, cohort_statistics
from flockrank.operators.kpis import add_kpis

D = dt.date


def test_anchored_windows_are_inclusive_and_not_sliding(spark):
    rows = [
        ("a1", "MOB1", D(2023, 7, 12)),
        ("a2", "MOB1", D(2023, 8, 11)),  # 30 days after the anchor: joins
        ("a3", "MOB1", D(2023, 8, 12)),  # 31 days: opens G2 although 1 day after a2
        ("a4", "MOB1", D(2023, 9, 11)),  # 30 days after G2's anchor
        ("a5", "MOB2", D(2023, 7, 12)),
        ("a6", "MOB2", None),
        ("a7", None, D(2023, 7, 12)),
        ("a8", "MOB1", D(2023, 7, 12)),  # same date as a1: same cohort
    ]
    df = spark.createDataFrame(rows, "animal_id string, mgmt_group string, birth_date date")
    got = {r["animal_id"]: (r["contemporary_group"], r["cohort_anchor"]) for r in anchored_cohorts(df).collect()}
    assert got["a1"] == ("MOB1_G1", D(2023, 7, 12))
    assert got["a2"] == ("MOB1_G1", D(2023, 7, 12))
    assert got["a3"] == ("MOB1_G2", D(2023, 8, 12))
    assert got["a4"] == ("MOB1_G2", D(2023, 8, 12))
    assert got["a5"] == ("MOB2_G1", D(2023, 7, 12))
    assert got["a6"] == (None, None) and got["a7"] == (None, None)
    assert got["a8"] == got["a1"]


def test_merge_suggestions_compare_numbers(spark):
    stats = spark.createDataFrame(
        [("M_G2", "M", 1), ("M_G10", "M", 2), ("M_G3", "M", 9), ("M_G11", "M", 1), ("N_G1", "N", 1)],
        "contemporary_group string, mgmt_group string, animals long",
    )
    out = merge_suggestions(stats).collect()
    assert [(r["mgmt_group"], r["cohort_a"], r["cohort_b"], r["combined_size"]) for r in out] == [("M", "M_G2", "M_G10", 3)]


def test_group_key_skips_missing_parts(spark):
    df = spark.createDataFrame(
        [("a", "MOB 1", "2023-Spring", "Twin", "Dam"), ("b", "MOB 1", "2023-Spring", None, ""), ("c", None, None, None, None)],
        "animal_id string, mgmt_group string, season string, birth_type string, rear_type string",
    )
    got = {r["animal_id"]: r["group_key"] for r in compose_group_key(df).collect()}
    assert got == {"a": "MOB 1_2023-Spring_Twin_Dam", "b": "MOB 1_2023-Spring", "c": None}


def _kpi_frame(spark, rows):
    cols = "animal_id string, wt_birth double, wt_100d double, wt_200d double, wt_300d double, gfw double, micron double, staple_len double, lambs_born double, lambs_weaned double, preg_scan double, fec_count double, footrot_score int, dag_score int, temperament int"
    return add_kpis(spark.createDataFrame(rows, cols))


def test_indicator_formulas(spark):
    rows = [
        ("a", 5.0, 25.0, 45.0, 65.0, 5.0, 20.0, 90.0, 2.0, 2.0, 1.0, 100.0, 1, 2, 4),
        ("b", 6.0, 30.0, 50.0, 70.0, 6.0, 18.0, 95.0, 0.0, 0.0, None, -1.0, 3, None, 2),
        ("c", None, None, 40.0, 40.0, None, -0.1, None, 3.0, 2.0, None, None, None, None, None),
    ]
    got = {r["animal_id"]: r for r in _kpi_frame(spark, rows).collect()}
    a, b, c = got["a"], got["b"], got["c"]
    assert a["adg_100_200d"] == pytest.approx(0.2) and a["adg_200_300d"] == pytest.approx(0.2)
    assert a["adg_birth_200d"] == pytest.approx(0.2)
    assert a["cfw"] == pytest.approx(3.25) and b["cfw"] == pytest.approx(3.9)
    assert a["micron_score"] == pytest.approx(1 / 20.1)
    assert a["weaning_rate"] == 1.0 and b["weaning_rate"] is None and c["weaning_rate"] == pytest.approx(2 / 3)
    assert a["fec_score"] == pytest.approx(1 / 101) and b["fec_score"] is None
    assert a["health_score"] == pytest.approx(3.5) and b["health_score"] == 2.0 and c["health_score"] is None
    assert c["micron_score"] is None and c["adg_100_200d"] is None
    # Soundness: weight must be present; missing scores pass.
    assert a["bse_pass"] is True and b["bse_pass"] is False and c["bse_pass"] is False


def test_soundness_examples(spark):
    rows = [
        ("x", None, None, None, 60.0, None, None, None, None, None, None, None, 1, 2, 4),
        ("y", None, None, None, 40.0, None, None, None, None, None, None, None, 3, 1, 2),
        ("z", None, None, None, 55.0, None, None, None, None, None, None, None, 2, 3, 5),
        ("w", None, None, None, 55.0, None, None, None, None, None, None, None, None, None, None),
    ]
    got = {r["animal_id"]: r["bse_pass"] for r in _kpi_frame(spark, rows).collect()}
    assert got == {"x": True, "y": False, "z": False, "w": True}


def _std_frame(spark):
    rows = [(f"g1_{i}", "G1", float(v)) for i, v in enumerate([10, 20, 30, 40, 50])]
    rows += [("g2_0", "G2", 7.0), ("g2_1", "G2", 7.0), ("g2_2", "G2", None)]
    rows += [("g3_0", "G3", 1.0), ("g4_0", "G4", 3.0), ("g4_1", "G4", None), ("n_0", None, 5.0)]
    return spark.createDataFrame(rows, "animal_id string, contemporary_group string, t double")


def test_cohort_statistics_first_birth_is_anchor(spark):
    df = spark.createDataFrame(
        [("a", "M", D(2023, 1, 1)), ("b", "M", D(2023, 1, 20)), ("c", "M", D(2023, 3, 1))],
        "animal_id string, mgmt_group string, birth_date date",
    )
    stats = cohort_statistics(anchored_cohorts(df)).collect()
    for r in stats:
        assert r["first_birth"] == r["cohort_anchor"]
        assert (r["last_birth"] - r["first_birth"]).days <= 30
    assert sorted(r["animals"] for r in stats) == [1, 2]
