"""Written results and summaries of jobs, worked out again with pandas from the animals and lines they come from."""

import json
import os
from glob import glob

import numpy as np
import pandas as pd
import pytest

from flockrank import queries
from flockrank.plans.selection import full_selection
from flockrank.plans.stages import materialize
from flockrank.schema import CATEGORIES
from flockrank.sources.tables import read_upload_files, read_uploads


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "odd")


@pytest.fixture(scope="module")
def typed(spark, folder):
    return materialize(queries.coerce_to_schema(spark, folder))


@pytest.fixture(scope="module")
def kpis(spark, folder):
    return queries.animal_kpis(spark, folder)


@pytest.fixture(scope="module")
def run(spark, folder, kpis):
    found = full_selection(kpis, queries._preset(spark, folder))
    found.survivors = materialize(found.survivors)
    return found


@pytest.fixture(autouse=True)
def stored(monkeypatch, kpis, run, typed):
    """The jobs start from the stored tables instead of working them out again."""
    monkeypatch.setattr(queries, "_kpis", lambda *_: kpis)
    monkeypatch.setattr(queries, "_typed", lambda *_: typed)
    monkeypatch.setattr(queries, "_full_run", lambda *_: run)
    monkeypatch.setattr(queries, "_survivors_scored", lambda *_: run.survivors.drop("rank", "ram_rank"))


@pytest.fixture(scope="module")
def survivors(run):
    """Survivors with ranks that pandas gives."""
    s = run.survivors.toPandas().set_index("animal_id")
    s["rank"] = s.composite_score.rank(method="min", ascending=False).astype(int)
    s["ram_rank"] = s.composite_score[s.sex == "Ram"].rank(method="min", ascending=False)
    return s


def json_lines(path):
    return [json.loads(line) for name in sorted(glob(f"{path}/*.json")) for line in open(name, encoding="utf-8")]


def csv_files(path):
    return pd.concat([pd.read_csv(name, keep_default_na=False) for name in sorted(glob(f"{path}/*.csv")) if os.path.getsize(name)])


def test_animal_lookup(spark, folder, survivors):
    best = survivors.sort_values(["rank", "animal_id"]).index[0]
    [row] = queries.animal_lookup(spark, folder).collect()
    assert (row.animal_id, row["rank"]) == (best, 1)
    tag = survivors.index[len(survivors) // 2]
    [row] = queries.animal_lookup(spark, folder, tag).collect()
    assert (row.animal_id, row["rank"], row.cull_reasons) == (tag, survivors["rank"][tag], survivors.cull_reasons[tag])
    assert queries.animal_lookup(spark, folder, tag.lower() + "?").collect() == []


def test_ranking_summary(spark, folder, survivors):
    [row] = queries.ranking_summary(spark, folder).collect()
    scores = survivors.composite_score
    found = [row[c] for c in ("ranked", "mean_composite", "std_composite", "min_composite", "max_composite")]
    assert found == pytest.approx([len(scores), scores.mean(), scores.std(), scores.min(), scores.max()])
    assert [row[f"avg_{c}"] for c in CATEGORIES] == pytest.approx([survivors[f"{c}_score"].mean() for c in CATEGORIES])
    assert row.top_performers == survivors.sort_values(["rank", "animal_id"]).index[:10].tolist()


def test_column_type_profile(spark, folder):
    found = dict(queries.column_type_profile(spark, folder).collect())
    doubles = "wt_birth wt_100d wt_wean wt_200d wt_300d preg_scan lambs_born lambs_weaned fec_count gfw micron staple_len"
    strings = "animal_id sex sire_id dam_id mgmt_group cull_reason birth_type rear_type season"
    expected = dict.fromkeys(doubles.split(), "double") | dict.fromkeys(strings.split(), "string")
    expected |= dict.fromkeys(("footrot_score", "dag_score", "temperament", "cull_flag"), "int")
    assert found == expected | {"record_id": "bigint", "file_id": "bigint", "birth_date": "date", "received_at": "timestamp"}


def test_kpi_job(spark, folder, kpis):
    animals = kpis.toPandas()
    for row in queries.kpi_only_run(spark, folder).collect():
        values = pd.to_numeric(animals[row.metric].dropna().astype(float)) if row.metric in animals else pd.Series(dtype=float)
        assert (row.available, row["count"]) == (len(values) > 0, len(values))
        if len(values):
            assert [row["mean"], row["min"], row["max"]] == pytest.approx([values.mean(), values.min(), values.max()])


def test_farm_progress(spark, folder, kpis, survivors):
    animals = kpis.toPandas().set_index("animal_id")
    farms = read_upload_files(spark, folder).toPandas().set_index("file_id").farm_code
    key = [animals.file_id.map(farms), pd.to_datetime(animals.birth_date, errors="coerce").dt.year]
    flag = lambda tags: animals.index.isin(tags).astype(int)
    counts = pd.DataFrame({"animals": 1, "survivors": flag(survivors.index), "culls": flag(survivors.index[survivors.cull_recommended]),
                           "selected_rams": flag(survivors.index[survivors.ram_rank <= 10])}, index=animals.index)
    expected = {tuple(None if pd.isna(k) else k for k in keys): tuple(row) for keys, row in counts.groupby(key, dropna=False).sum().iterrows()}
    found = {(r.farm_code, r.birth_year): (r.animals, r.survivors, r.culls, r.selected_rams) for r in queries.farm_progress_report(spark, folder).collect()}
    assert found == expected


def test_validation_findings(spark, folder, typed):
    found = queries.validate_command(spark, folder).toPandas()
    lines = typed.toPandas()
    tags = lines.animal_id.dropna().value_counts()
    repeated = found[found.rule == "duplicate_id"].set_index("subject").n
    assert repeated.to_dict() == tags[tags > 1].to_dict()
    odd = lines.sex[~lines.sex.isin(["Ewe", "Ram", "Wether"])]
    assert found[found.rule == "invalid_sex"].n.sum() == len(odd)
    assert set(found.severity[found.rule.isin(["range", "invalid_sex"])]) <= {"issue"}


def test_quality_page(spark, folder, typed):
    page = queries.quality_page_report(spark, folder).toPandas()
    lines = typed.toPandas()
    count = {(r.section, r.item): r.n for r in page[["section", "item", "count"]].rename(columns={"count": "n"}).itertuples()}
    assert (count["totals", "rows"], count["totals", "columns"]) == (len(lines), lines.shape[1])
    missing = page[page.section == "missing"].set_index("item")["count"]
    assert missing.to_dict() == lines.isna().sum().to_dict()
    assert count["duplicates", "repeated_tags"] == lines.animal_id.dropna().duplicated().sum()
    uploads = read_uploads(spark, folder).toPandas().drop(columns=["record_id", "file_id", "line_no", "received_at"])
    assert count["duplicates", "repeated_lines"] == uploads.duplicated().sum()


def near_quantile(value, values, p, share=0.02):
    low, high = np.quantile(values, [max(0, p - share), min(1, p + share)])
    return low <= value <= high


def test_approximate_statistics_are_near_the_exact_ones(spark, folder, kpis, survivors):
    animals = kpis.toPandas()
    rows = queries.approx_metric_statistics(spark, folder).collect()
    quartiles = {"q25": 0.25, "median": 0.5, "q75": 0.75}
    checked = 0
    for row in rows:
        for name, p in quartiles.items():
            if name in row and row[name] is not None:
                assert near_quantile(row[name], animals[row.metric].dropna().astype(float), p)
                checked += 1
    assert checked
    [row] = queries.approx_cull_thresholds(spark, folder).collect()
    assert row.survivors == len(survivors)
    assert near_quantile(row.w10, survivors.wt_300d.dropna(), 0.1) and near_quantile(row.h10, survivors.health_score.dropna(), 0.1)
