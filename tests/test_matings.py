"""Related rams and ewes against a comparison of every pair."""

import random

import pytest

from flockrank.operators.matings import related_pairs

SCHEMA = "animal_id string, sire_id string, dam_id string"


def relation(ram, ewe):
    known = lambda tag: tag not in (None, "Unknown")
    same = [known(ram[i]) and ram[i] == ewe[i] for i in (1, 2)]
    if known(ram[2]) and ewe[0] == ram[2]:
        return "dam"
    if known(ewe[1]) and ewe[1] == ram[0]:
        return "daughter"
    return "full_sib" if all(same) else "half_sib" if any(same) else None


@pytest.mark.parametrize("part", [7, 2000])
def test_equals_comparison_of_all_pairs(spark, part):
    # Made-up flock with close inbreeding, one popular sire, and unknown, missing and unrecorded parents.
    draw = random.Random(4)
    sire = lambda: draw.choice(["r1", "r1", "r1", "r2", "r3", "gone", "Unknown", None, f"r{draw.randrange(40)}"])
    dam = lambda: draw.choice(["e1", "e2", "lost", "Unknown", None, f"e{draw.randrange(90)}"])
    rams = [(f"r{i}", sire(), dam()) for i in range(40)]
    ewes = [(f"e{i}", sire(), dam()) for i in range(90)]
    found = related_pairs(spark.createDataFrame(rams, SCHEMA), spark.createDataFrame(ewes, SCHEMA), part).collect()
    expected = {(r[0], e[0], relation(r, e)) for r in rams for e in ewes if relation(r, e)}
    assert len(found) == len(expected) and set(map(tuple, found)) == expected
    assert {x[2] for x in expected} == {"dam", "daughter", "full_sib", "half_sib"}


def test_no_animals(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert related_pairs(none, none).collect() == []
