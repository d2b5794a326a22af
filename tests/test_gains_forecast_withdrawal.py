"""Trait gains, weight forecasts and withdrawn files against pandas and numpy."""

import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from flockrank.operators.current import current_animals
from flockrank.operators.forecast import linear_forecast
from flockrank.plans.selection import trait_gains
from flockrank.plans.stages import materialize
from flockrank.plans.withdrawal import BUSINESS_FIELDS, withdraw_files
from flockrank.queries import coerce_to_schema


def test_trait_gains(spark):
    rows = [("a", "Ram", 1.0, 5.0, None), ("b", "Ram", 3.0, 5.0, None), ("c", "Ram", None, 5.0, 2.0), ("d", "Ewe", 90.0, 9.0, 9.0), ("e", "Ram", 8.0, 5.0, None)]
    kpis = spark.createDataFrame(rows, "animal_id string, sex string, up double, same double, rare double")
    runs = spark.createDataFrame([("p", "a", False), ("p", "b", True), ("p", "e", True), ("p", "d", False), ("q", "c", True)], "preset_name string, animal_id string, selection_recommended boolean")
    presets = spark.createDataFrame([("p",), ("q",), ("none",)], "preset_name string")
    found = {(r.preset_name, r.trait): tuple(r)[2:] for r in trait_gains(kpis, runs, presets, ["up", "same", "rare"]).collect()}
    assert len(found) == 9
    assert found["p", "up"] == pytest.approx((2, 4.0, 5.5, 1.5 / np.std([1, 3, 8], ddof=1)))
    assert found["q", "up"] == (0, 4.0, None, None)
    assert found["p", "same"] == (2, 5.0, 5.0, None) and found["q", "rare"] == (1, 2.0, 2.0, None)
    assert found["none", "up"] == (0, 4.0, None, None)


def test_forecast_is_as_good_as_the_best_line(spark):
    draw = np.random.default_rng(6)
    early = draw.normal(25, 4, 3000)
    birth = np.where(draw.random(3000) < 0.3, np.nan, draw.normal(4, 1, 3000))
    final = 10 + 1.4 * early + 2 * np.nan_to_num(birth, nan=4) + draw.normal(0, 2, 3000)
    final[::7] = np.nan
    frame = pd.DataFrame({"early": early, "birth": birth, "never": np.nan, "constant": 1.0, "final": final})
    animals = spark.createDataFrame(frame.astype(object).where(frame.notna(), None).values.tolist(), "early double, birth double, never double, constant double, final double")
    expected = linear_forecast(animals, "final", ["early"], ["birth", "never", "constant"])
    found = animals.select(expected.alias("x"), "early", "final").toPandas()
    assert found.x.notna().all()
    both = found.dropna()
    line = np.polyval(np.polyfit(both.early, both.final, 1), both.early)
    error = lambda x: np.sqrt(np.mean((x - both.final) ** 2))
    assert error(both.x) < 0.95 * error(line)
    assert linear_forecast(animals.where("final is null"), "final", ["early"]) is None


def test_withdrawn_files(spark, data_root):
    typed = materialize(coerce_to_schema(spark, os.path.join(data_root, "odd")))
    lines = typed.toPandas()
    files = lines.file_id.drop_duplicates().sort_values()[::3].tolist()
    newest = lambda rows: rows.dropna(subset=["animal_id"]).sort_values(["received_at", "record_id"]).groupby("animal_id").tail(1).set_index("animal_id")
    before, after = newest(lines), newest(lines[~lines.file_id.isin(files)])
    table, changes = withdraw_files(typed, spark.createDataFrame([(f,) for f in [*files, files[0], None, -5]], "file_id long"))
    assert dict(table.select("animal_id", "record_id").collect()) == after.record_id.to_dict()
    found = {r.animal_id: r for r in changes.collect()}
    assert found.keys() == set(before.index[before.file_id.isin(files)])
    same = lambda a, b: (pd.isna(a) and pd.isna(b)) or a == b
    for tag, row in found.items():
        old = before.loc[tag]
        if tag in after.index:
            new = after.loc[tag]
            differ = sorted(c for c in BUSINESS_FIELDS if not same(old[c], new[c]))
            assert tuple(row)[1:] == ("reverted", old.record_id, new.record_id, differ)
        else:
            assert tuple(row)[1:] == ("removed", old.record_id, None, None)
    assert {r.effect for r in found.values()} == {"removed", "reverted"}
    assert withdraw_files(typed, spark.createDataFrame([], "file_id long"))[1].collect() == []
    everything = withdraw_files(typed, typed.select("file_id"))
    assert everything[0].count() == 0 and everything[1].where(F.col("effect") == "removed").count() == current_animals(typed).count()
