"""Distributed rank and histogram quantiles against brute-force versions."""

import random

import numpy as np
from pyspark.sql import Window
from pyspark.sql import functions as F

from flockrank.operators.quantiles import approx_quantiles, exact_quantiles, quantile_column
from flockrank.operators.ranking import add_rank
from flockrank.operators.running_counts import with_rows_below


def _scores(spark, n=3000, seed=3):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        g = rng.choice(["a", "b", "c"])
        # Heavy ties: a third of the rows share one score.
        s = 5.0 if i % 3 == 0 else round(rng.uniform(-10, 10), rng.choice([0, 1, 3]))
        if i % 97 == 0:
            s = None
        rows.append((f"id{i:05d}", g, s))
    return spark.createDataFrame(rows, "animal_id string, g string, s double")


def test_rank_equals_window_rank(spark):
    df = _scores(spark)
    got = {r["animal_id"]: r["rank"] for r in add_rank(df, "s", "rank", band_rows=200).collect()}
    w = Window.orderBy(F.col("s").desc())
    want = {
        r["animal_id"]: (r["r"] if r["s"] is not None else None)
        for r in df.withColumn("r", F.rank().over(w)).collect()
    }
    assert got == want


def test_grouped_rank_equals_window_rank(spark):
    df = _scores(spark, seed=11)
    got = {r["animal_id"]: r["rank"] for r in add_rank(df, "s", "rank", group_cols=["g"], band_rows=90).collect()}
    w = Window.partitionBy("g").orderBy(F.col("s").desc())
    want = {
        r["animal_id"]: (r["r"] if r["s"] is not None else None)
        for r in df.withColumn("r", F.rank().over(w)).collect()
    }
    assert got == want


def test_rank_is_one_plus_strictly_better(spark):
    df = _scores(spark, n=500, seed=5)
    rows = add_rank(df, "s", "rank").where(F.col("s").isNotNull()).collect()
    scores = [r["s"] for r in rows]
    for r in rows:
        assert r["rank"] == 1 + sum(1 for s in scores if s > r["s"])


def test_quantiles_of_distinct_values_in_many_bands(spark):
    values = np.random.default_rng(1).lognormal(0, 3, 4001)
    probs = [0.0, 0.1, 0.25, 0.5, 0.75, 1.0]
    found = exact_quantiles(spark.createDataFrame([(float(v), 1.0) for v in values], "v double, w double"), ["v", "w"], probs, band_rows=100)
    rows = {r["column_name"]: r for r in found.collect()}
    for p in probs:
        assert np.isclose(rows["v"][quantile_column(p)], np.percentile(values, p * 100), rtol=1e-12)
        assert rows["w"][quantile_column(p)] == 1.0


def test_no_task_counts_more_than_its_band(spark):
    counts = spark.createDataFrame([(i % 2, i * 0.5, 1 + i % 3) for i in range(3000)], "k int, v double, n long")
    found = with_rows_below(counts, ["k"], "v", band_rows=100)
    rows = sorted(map(tuple, found.select("k", "v", "n", "below", "total").collect()))
    for k in (0, 1):
        own = [r for r in rows if r[0] == k]
        assert [r[3] for r in own] == [sum(x[2] for x in own[:i]) for i in range(len(own))]
        assert {r[4] for r in own} == {sum(r[2] for r in own)}
    edges = counts.approxQuantile("v", [i / 31 for i in range(1, 31)], 0.25 / 31)
    assert max(np.histogram([r[1] for r in rows], [-1, *edges, 1e9])[0]) < 200


def test_exact_quantiles_match_numpy(spark):
    rng = np.random.default_rng(7)
    a = np.round(rng.normal(50, 10, 2001), 1)
    b = rng.integers(0, 5, 2001).astype(float)
    rows = [(float(x), float(y) if i % 5 else None) for i, (x, y) in enumerate(zip(a, b))]
    df = spark.createDataFrame(rows, "a double, b double")
    probs = [0.1, 0.25, 0.5, 0.75]
    out = {r["column_name"]: r for r in exact_quantiles(df, ["a", "b"], probs).collect()}
    bb = np.array([y for _, y in rows if y is not None])
    for p in probs:
        assert abs(out["a"][quantile_column(p)] - np.percentile(a, p * 100)) < 1e-9
        assert abs(out["b"][quantile_column(p)] - np.percentile(bb, p * 100)) < 1e-9
    assert out["b"]["n"] == len(bb)


def test_exact_quantiles_by_group_and_empty_column(spark):
    df = spark.createDataFrame(
        [("x", 1.0, None), ("x", 2.0, None), ("x", 4.0, None), ("y", 10.0, None)], "g string, v double, e double"
    )
    out = {(r["g"], r["column_name"]): r for r in exact_quantiles(df, ["v", "e"], [0.5], ["g"]).collect()}
    assert out[("x", "v")][quantile_column(0.5)] == 2.0
    assert out[("y", "v")][quantile_column(0.5)] == 10.0
    assert ("x", "e") not in out  # a column without values gives no row


def test_approx_quantiles_within_rank_bounds(spark):
    rng = np.random.default_rng(2)
    vals = rng.normal(0, 1, 5000)
    df = spark.createDataFrame([(float(v),) for v in vals], "v double")
    q = approx_quantiles(df, ["v"], [0.25, 0.75]).collect()[0]
    srt = np.sort(vals)
    n = len(srt)
    for p in (0.25, 0.75):
        lo, hi = srt[int((p - 0.01) * n)], srt[min(n - 1, int((p + 0.01) * n))]
        assert lo <= q[quantile_column(p)] <= hi
