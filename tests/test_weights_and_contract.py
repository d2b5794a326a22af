"""Weights at exact ages, and lines split by the record contract."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from flockrank.operators.kpis import age_adjusted_weights, daily_gain
from flockrank.operators.validation import row_contract_violations
from flockrank.plans.contract import split_by_contract
from flockrank.sources.tables import read_uploads

BORN = dt.date(2023, 1, 1)


def day(n):
    return BORN + dt.timedelta(days=n)


def test_weights_are_scaled_to_the_target_ages(spark):
    animals = spark.createDataFrame([("a", BORN), ("b", BORN), ("c", None)], "animal_id string, birth_date date")
    readings = [
        (1, " a\t", day(190), 38.0), (2, "a", day(210), 42.0), (3, "a", day(210), 44.1), (4, "a", day(300), 61.3),
        (5, "b", day(0), 4.0), (6, "b", day(100), -1.0), (7, "b", day(100), math.nan), (8, "b", None, 30.0),
        (9, "b", day(100), math.inf), (10, None, day(100), 30.0), (11, "c", day(100), 30.0), (12, "b", day(100), None),
    ]
    weighings = spark.createDataFrame(readings, "weighing_id long, animal_id string, weighed_on date, weight_kg double")
    found = {r[0]: tuple(r)[1:] for r in age_adjusted_weights(animals, weighings).collect()}
    assert found["a"] == (44.1, 210, pytest.approx(42.0), 61.3, 300, 61.3)
    assert found["b"] == found["c"] == (None,) * 6


def test_daily_gain_needs_days(spark):
    rows = spark.createDataFrame([(4.0, 24.0, 100), (4.0, 24.0, 0), (4.0, 24.0, -5), (None, 24.0, 100)], "a double, b double, n int")
    gains = [r[0] for r in rows.select(daily_gain(F.col("a"), F.col("b"), F.col("n"))).collect()]
    assert gains == [0.2, None, None, None]


def test_contract_splits_all_lines_into_two_tables(spark, data_root):
    uploads = read_uploads(spark, f"{data_root}/sf0.001")
    valid, quarantine = split_by_contract(uploads)
    assert valid.where(F.size("violations") > 0).count() == 0 and quarantine.where(F.size("violations") == 0).count() == 0
    split = valid.unionByName(quarantine).select("record_id", F.col("tag").alias("animal_id"), "violations")
    assert split.exceptAll(row_contract_violations(uploads)).count() == 0
    assert split.count() == uploads.count() and valid.count() > 0 and quarantine.count() > 0
