"""Recorded parents, repeated files, merged groups, gains and soundness on small made-up rows."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from flockrank.operators.cohorts import apply_merges, cohort_statistics, merge_suggestions
from flockrank.operators.history import record_versions
from flockrank.operators.kpis import gains_between_weighings, soundness_exam
from flockrank.operators.pedigree import pedigree_issues
from flockrank.plans.lineage import file_lineage
from flockrank.plans.selection import selection_changes, sire_summary
from flockrank.schema import UPLOAD_FIELDS

DAY = dt.date(2023, 1, 1)


def day(n):
    return DAY + dt.timedelta(days=n)


def test_impossible_parents_get_codes(spark):
    rows = [
        ("ram", "Unknown", "Unknown", "Ram", day(0)),
        ("ewe", "Unknown", "absent", "Ewe", day(0)),
        ("good", "ram", "ewe", "Ewe", day(400)),
        ("swapped", "ewe", "ram", "Ram", day(400)),
        ("self", "self", "ewe", "Ewe", day(400)),
        ("same", "absent", "absent", "Ram", None),
        ("older", "ram", "ewe", "Ram", day(0)),
        ("undated", "ram", None, "Ram", None),
    ]
    animals = spark.createDataFrame(rows, "animal_id string, sire_id string, dam_id string, sex string, birth_date date")
    assert {r.animal_id: r.issues for r in pedigree_issues(animals).collect()} == {
        "swapped": ["dam_not_ewe", "sire_not_ram"],
        "self": ["own_parent", "sire_not_ram", "sire_too_young"],
        "same": ["same_parents"],
        "older": ["dam_too_young", "sire_too_young"],
    }
    assert pedigree_issues(animals.limit(0)).count() == 0


def test_repeated_files_and_their_chains(spark):
    chain = [(i, i - 1 if i > 1 else None) for i in range(1, 8)]
    files = [*chain, (10, 11), (11, 12), (12, 10), (13, 13), (14, 10), (20, 99), (21, None), (22, 21), (23, 2)]
    rows = [(i, dt.datetime(2024, 1, 1) + dt.timedelta(hours=i), r) for i, r in files]
    listed = spark.createDataFrame(rows, "file_id long, uploaded_at timestamp, replaces_file_id long")
    held = {1: "ab", 2: "ba", 3: "aab", 20: "xyy", 21: "yxy", 22: "yyx", 23: "xyy", 98: "ab"}
    lines = [(i, *[x] * len(UPLOAD_FIELDS)) for i, text in held.items() for x in text]
    uploads = spark.createDataFrame(lines, "file_id long, " + ", ".join(f"{c} string" for c in UPLOAD_FIELDS))
    found = {r.file_id: tuple(r)[2:] for r in file_lineage(uploads, listed).collect()}
    assert len(found) == len(files)
    assert [found[i][:2] for i in range(1, 8)] == [(1, i) for i in range(7)]
    assert {found[i][:2] for i in (10, 11, 12, 13, 14)} == {(None, None)}
    assert found[2] == (1, 1, 1, False) and found[3][2:] == (None, False)
    assert found[20] == (20, 0, None, False) and found[21] == (21, 0, 20, True)
    assert found[22] == (21, 1, 20, False) and found[23] == (1, 2, 20, True)
    assert file_lineage(uploads, listed.limit(0)).count() == 0


def test_small_groups_are_merged_once(spark):
    sizes = {"M_G2": 3, "M_G10": 1, "M_G1": 6, "M_G11": 2, "N_G1": 2}
    rows = [(f"{g}-{i}", g[0], DAY, g, DAY) for g, n in sizes.items() for i in range(n)] + [("none", None, None, None, None)]
    cohorts = spark.createDataFrame(rows, "animal_id string, mgmt_group string, birth_date date, contemporary_group string, cohort_anchor date")
    stats = cohort_statistics(cohorts)
    found = apply_merges(cohorts, stats, merge_suggestions(stats)).collect()
    assert sorted(r.animal_id for r in found) == sorted(r[0] for r in rows)
    assert {r.contemporary_group: tuple(r)[3:] for r in found} == {
        "M_G2": ("M_G2", True, 4), "M_G10": ("M_G2", True, 4), "M_G1": ("M_G1", False, 6),
        "M_G11": ("M_G11", False, 2), "N_G1": ("N_G1", False, 2), None: (None, False, None),
    }


def test_gains_between_days_of_weighing(spark):
    readings = [
        (1, "a", day(0), 4.0), (2, " a ", day(10), 9.0), (3, "a", day(10), 7.0), (4, "a", day(30), 6.0), (5, "A", day(5), 5.0),
        (6, "a", day(20), -1.0), (7, "a", day(21), math.nan), (8, "a", None, 5.0), (9, " ", day(1), 5.0), (10, " ", day(2), 5.0),
        (11, None, day(1), 5.0), (12, None, day(2), 5.0), (13, "a", day(22), None),
    ]
    weighings = spark.createDataFrame(readings, "weighing_id long, animal_id string, weighed_on date, weight_kg double")
    found = sorted(tuple(r) for r in gains_between_weighings(weighings).collect())
    assert found == [("a", day(0), day(10), 10, 3.0, pytest.approx(0.3)), ("a", day(10), day(30), 20, -1.0, pytest.approx(-0.05))]


def test_soundness_with_other_thresholds(spark):
    rows = [("a", "Ram", 50.0, 2, 2, 3), ("b", "Ewe", None, 3, 3, 2), ("c", None, 49.0, None, None, None)]
    animals = spark.createDataFrame(rows, "animal_id string, sex string, wt_300d double, footrot_score int, dag_score int, temperament int")
    found = {r.animal_id: tuple(r)[2:] for r in soundness_exam(animals).collect()}
    assert found == {"a": ([], True, 3.0), "b": (["weight", "footrot", "dag", "temperament"], False, 2.0), "c": (["weight"], False, None)}
    loose = {r.animal_id: r.failed for r in soundness_exam(animals, 40, 3, 3, 2).collect()}
    assert loose == {"a": [], "b": ["weight"], "c": []}


def test_sires_are_ranked_within_each_preset(spark):
    rows = [("p", "x", 1.0), ("p", "x", 3.0), ("p", "y", 2.0), ("p", "z", 1.0), ("q", "x", 1.0), ("q", "y", 5.0), ("q", "Unknown", 9.0), ("q", None, 9.0)]
    scored = spark.createDataFrame(rows, "preset_name string, sire_id string, composite_score double")
    found = {tuple(r)[:2]: tuple(r)[2:] for r in sire_summary(scored, ["preset_name"]).collect()}
    assert found == {
        ("p", "x"): (2, 2.0, 3.0, 1), ("p", "y"): (1, 2.0, 2.0, 1), ("p", "z"): (1, 1.0, 1.0, 3),
        ("q", "y"): (1, 5.0, 5.0, 1), ("q", "x"): (1, 1.0, 1.0, 2),
    }


def test_record_versions_follow_arrival(spark):
    lines = [(1, "a", 1, 30.0), (2, "a", 2, 30.0), (3, "a", 3, None), (4, "a", 3, 30.0), (5, None, 1, 1.0), (6, "b", 9, None)]
    rows = [(i, x, dt.datetime(2024, 1, h), w) for i, x, h, w in reversed(lines)]
    typed = spark.createDataFrame(rows, "record_id long, animal_id string, received_at timestamp, wt_200d double")
    typed = typed.withColumns({c: F.lit("same") for c in UPLOAD_FIELDS if c not in typed.columns})
    found = {(r.animal_id, r.version): (r.record_id, r.valid_from.day, r.valid_to and r.valid_to.day, r.lines, r.changed) for r in record_versions(typed).collect()}
    assert found == {
        ("a", 1): (1, 1, 3, 2, []), ("a", 2): (3, 3, 3, 1, ["wt_200d"]), ("a", 3): (4, 3, None, 1, ["wt_200d"]),
        ("b", 1): (6, 9, None, 1, []),
    }


def test_changes_between_two_runs(spark):
    schema = "animal_id string, rank int, selection_recommended boolean, cull_recommended boolean"
    old = spark.createDataFrame([("a", 1, True, False), ("b", 2, False, True)], schema)
    new = spark.createDataFrame([("b", 1, True, False), ("c", 2, False, False)], schema)
    assert {tuple(r) for r in selection_changes(old, new).collect()} == {
        ("a", "left", 1, None, True, None, False, None),
        ("b", "stayed", 2, 1, False, True, True, False),
        ("c", "entered", None, 2, None, False, None, False),
    }
