"""Breeding values against a dense solution of the same least-squares problem."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from flockrank.operators.breeding_values import sire_breeding_values

SCHEMA = "sire_id string, contemporary_group string, wt_200d double"


def dense(rows, heritability):
    rows = [r for r in rows if None not in r and r[0] != "Unknown"]
    sires, groups = sorted({r[0] for r in rows}), sorted({r[1] for r in rows})
    design = np.zeros((len(rows) + len(sires), len(groups) + len(sires)))
    y = np.zeros(len(design))
    for i, (sire, group, value) in enumerate(rows):
        design[i, groups.index(group)] = design[i, len(groups) + sires.index(sire)] = 1
        y[i] = value
    for i in range(len(sires)):
        design[len(rows) + i, len(groups) + i] = ((4 - heritability) / heritability) ** 0.5
    effects = np.linalg.lstsq(design, y, rcond=None)[0]
    return {s: (sum(r[0] == s for r in rows), 2 * effects[len(groups) + i]) for i, s in enumerate(sires)}


def progeny():
    """Made-up progeny: one very large sire, a chain of groups, groups that share no sire, and unusable rows."""
    draw = random.Random(2)
    rows = [("big", f"g{draw.randrange(8)}", 40 + draw.gauss(3, 5)) for _ in range(3000)]
    rows += [(f"s{i}", f"g{(i + draw.randrange(2)) % 40}", 30 + i % 7 + draw.gauss(0, 6)) for i in range(40) for _ in range(draw.randrange(1, 60))]
    rows += [(f"apart{i % 3}", f"far{i % 2}", 500.0 + i) for i in range(30)] + [("alone", "single", 12.5)]
    return rows + [("Unknown", "g1", 1.0), (None, "g1", 1.0), ("s1", None, 1.0), ("only null", "g1", None), ("s2", "g2", None)]


@pytest.mark.parametrize("heritability", [0.3, 1.0])
def test_equals_dense_solution(spark, heritability):
    rows = progeny()
    found = sire_breeding_values(spark.createDataFrame(rows, SCHEMA).repartition(4), heritability=heritability).collect()
    exact = dense(rows, heritability)
    assert {r.sire_id: r.progeny for r in found} == {s: n for s, (n, _) in exact.items()}
    for row in found:
        assert abs(row.breeding_value - exact[row.sire_id][1]) <= 1e-3 * max(1, abs(exact[row.sire_id][1]))


def test_shift_of_one_group_changes_nothing(spark):
    rows = spark.createDataFrame(progeny()[2500:3300], SCHEMA)
    shifted = rows.withColumn("wt_200d", F.col("wt_200d") + F.when(F.col("contemporary_group") == "g1", 100.0).otherwise(0.0))
    a, b = (dict(sire_breeding_values(x).select("sire_id", "breeding_value").collect()) for x in (rows, shifted))
    assert a.keys() == b.keys() and all(abs(a[s] - b[s]) < 2e-3 for s in a)
    assert abs(sum(a.values())) < 1e-2


def test_no_records(spark):
    assert sire_breeding_values(spark.createDataFrame([("Unknown", "g", 1.0)], SCHEMA)).collect() == []
    with pytest.raises(ValueError):
        sire_breeding_values(spark.createDataFrame([], SCHEMA), heritability=0)
