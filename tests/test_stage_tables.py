"""Stored stage tables: written once, deleted only if this process wrote them."""

import pytest

from flockrank.plans.stages import discard, materialize


def test_only_own_tables_are_discarded(spark):
    stored = materialize(spark.range(5))
    again = spark.read.parquet(stored.inputFiles()[0].rsplit("/", 1)[0])
    assert stored.count() == again.count() == 5
    with pytest.raises(KeyError):
        discard(again)
    assert again.count() == 5
    discard(stored)
    with pytest.raises(Exception, match="(?i)not.exist|not.found"):
        spark.read.parquet(again.inputFiles()[0]).count()
