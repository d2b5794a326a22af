"""Forecast of later weights from earlier ones."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def linear_forecast(animals: DataFrame, target: str, measured: Sequence[str], optional: Sequence[str] = ()) -> Column | None:
    """A column with the expected ``target``, from a least-squares line through complete animals.

    Learnt from the animals that have the target and all ``measured`` columns.
    An ``optional`` column may be missing: its mean stands in, together with a
    term for being missing, so that the others keep their weight. Spark sums
    the products of all pairs of terms in one pass, centred by the means of
    another, and only these few sums are solved here. None without animals to
    learn from; null where a measured column is.
    """
    needed = [target, *measured]
    known = animals.dropna(subset=needed)
    columns = [*needed, *optional]
    means = known.agg(*[F.avg(c).alias(c) for c in columns]).first()
    if means[target] is None:
        return None
    optional = [c for c in optional if means[c] is not None]
    centred = lambda c: F.col(c) - F.lit(means[c])
    terms = [*map(centred, measured), *[F.coalesce(centred(c), F.lit(0.0)) for c in optional], *[F.col(c).isNull().cast("double") for c in optional]]
    every = [F.lit(1.0), *terms, centred(target)]
    pairs = [(i, j) for i in range(len(every)) for j in range(i, len(every))]
    sums = known.agg(*[F.sum(every[i] * every[j]) for i, j in pairs]).first()
    products = np.zeros((len(every), len(every)))
    for (i, j), value in zip(pairs, sums):
        products[i, j] = products[j, i] = value
    # Terms that never vary leave the system singular; the smallest solution gives them no weight.
    weights = np.linalg.lstsq(products[:-1, :-1], products[:-1, -1], rcond=1e-12)[0]
    expected = F.lit(float(means[target] + weights[0]))
    for weight, term in zip(weights[1:], terms):
        expected = expected + F.lit(float(weight)) * term
    return expected
