"""Scores where values tie, are all equal or are missing."""

import pytest

from flockrank.operators.composite import trait_weighted_composite
from flockrank.plans.reports import rank_breaks


def test_rank_break_after_a_long_tie_is_found(spark):
    tied = spark.range(10_000).selectExpr("id animal_id", "1L rank", "0.4D composite_score")
    better = spark.createDataFrame([(10_000, 10_001, 0.9)], "animal_id long, rank long, composite_score double")
    assert rank_breaks(tied.union(better)).first()[0] == 1


def test_composite_takes_any_number_of_presets(spark):
    kpis = spark.createDataFrame([("x", 2.0, 4.0, "text"), ("y", None, 1.0, "text")], "animal_id string, a double, b double, c string")
    kind = "preset_name string, trait_weights array<struct<category:string,trait:string,weight:double>>"
    listed = [("k", "a", 1.0), ("k", "b", 2.0), ("k", "b", 1.0), ("k", "none", None)]
    many = [(f"p{i}", listed) for i in range(10_050)] + [("empty", []), ("null", None)]
    found = {tuple(r[:2]): r[2] for r in trait_weighted_composite(kpis, spark.createDataFrame(many, kind)).collect()}
    assert len(found) == 2 * len(many)
    assert found["p7", "x"] == pytest.approx(14 / 4) and found["p7", "y"] == pytest.approx(3 / 4)
    assert found["empty", "x"] == found["null", "y"] == 0
