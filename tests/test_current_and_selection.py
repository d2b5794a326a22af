"""Current-record laws and the scoring pieces of a selection run."""

import datetime as dt
import os

import pytest

from flockrank.operators.coerce import coerce_to_schema
from flockrank.operators.scoring import add_category_scores, add_composite, explanation, literal_weights
from flockrank.plans.reports import score_histogram


def test_latest_line_wins_whole(spark):
    t0 = dt.datetime(2024, 1, 1)
    rows = [
        (1, 1, "A", "Ewe", 50.0, t0),
        (2, 1, "A", None, None, t0 + dt.timedelta(days=1)),  # newer line with empty cells wins whole
        (3, 2, "B", "Ram", 40.0, t0),
        (4, 2, "B", "Ewe", 41.0, t0),  # same time: larger record id wins
    ]
    df = spark.createDataFrame(rows, "record_id long, file_id long, animal_id string, sex string, wt_300d double, received_at timestamp")
    from flockrank.operators.current import latest_per_key

    got = {r["animal_id"]: r for r in latest_per_key(df).collect()}
    assert got["A"]["record_id"] == 2 and got["A"]["sex"] is None and got["A"]["wt_300d"] is None
    assert got["B"]["record_id"] == 4 and got["B"]["sex"] == "Ewe"


def test_composite_divides_by_positive_weights(spark):
    df = spark.createDataFrame(
        [("a", 1.0, 2.0, 3.0, None, 4.0, None, 1.0, 0.5, 0.8, 1.0, 3.0, 2.5, 3.0)],
        "animal_id string, adg_100_200d double, adg_200_300d double, wt_200d_adj double, wt_300d_adj double, gfw double, cfw double, micron_score double, staple_len_score double, weaning_rate double, lambs_weaned double, pregnancy_success double, health_score double, temperament_score double",
    )
    weights = {"growth": 0.5, "wool": 0.0, "reproduction": 0.2, "health": 0.3, "temperament": None}
    w, div = literal_weights(weights)
    r = add_composite(add_category_scores(df), w, div).collect()[0]
    assert r["growth_score"] == pytest.approx(2.0)
    assert r["wool_score"] == pytest.approx((4.0 + 1.0 + 0.5) / 3)
    assert r["reproduction_score"] == pytest.approx((0.8 + 1.0 + 3.0) / 3)
    assert r["composite_score"] == pytest.approx((0.5 * 2.0 + 0.2 * 1.6 + 0.3 * 2.5) / 1.0)


def test_explanations(spark):
    df = spark.createDataFrame(
        [(0.8, 0.1, 0.2, None, 0.5)],
        "growth_score double, wool_score double, reproduction_score double, health_score double, temperament_score double",
    )
    e = df.select(explanation().alias("e")).collect()[0]["e"]
    assert e["strengths"] == ["Strong growth performance"]
    assert e["weaknesses"] == ["Poor wool performance", "Poor reproduction performance"]
    assert e["recommendations"] == ["Improve reproductive performance"]


def test_histogram_bins(spark):
    df = spark.createDataFrame([(float(x),) for x in [0, 1, 2, 3, 4, 5, 6, 7, 8, 9, 10]], "composite_score double")
    rows = score_histogram(df, 5).collect()
    assert [r["bin"] for r in rows] == [1, 2, 3, 4, 5]
    assert [r["animals"] for r in rows] == [2, 2, 2, 2, 3]  # the maximum goes to the last bin
    assert rows[0]["lower"] == 0.0 and rows[-1]["upper"] == 10.0
    same = score_histogram(spark.createDataFrame([(2.0,), (2.0,)], "composite_score double"), 3).collect()
    assert [r["animals"] for r in same] == [2, 0, 0]
