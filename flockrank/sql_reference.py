"""Reference SQL of the jobs whose result SQL can state exactly.

Each ``.sql`` file beside an operator or plan states one job's result in
plain SQL over the landing tables (``animal_uploads``, ``upload_files``,
``selection_presets``) and over the results of the jobs it builds on,
which are referred to by name. :func:`statement` chains a job's
prerequisites as common table expressions into one self-contained query.
The tests run these queries on an independent engine and compare.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent

# job -> (file, jobs it reads)
REFERENCES = {
    "coerce_to_schema": ("operators/coerce_to_schema.sql", ()),
    "current_animals": ("operators/current_animals.sql", ("coerce_to_schema",)),
    "clean_animals": ("operators/clean_animals.sql", ("current_animals",)),
    "anchored_cohorts": ("operators/anchored_cohorts.sql", ("clean_animals",)),
    "animal_kpis": ("operators/animal_kpis.sql", ("clean_animals", "anchored_cohorts")),
    "hard_filter_accounting": ("operators/hard_filter_accounting.sql", ("animal_kpis",)),
    "selection_scored": ("plans/selection_scored.sql", ("animal_kpis",)),
    "full_selection_run": ("plans/full_selection_run.sql", ("selection_scored",)),
    "global_rank": ("operators/global_rank.sql", ("selection_scored",)),
    "ram_selection_top10": ("operators/ram_selection_top10.sql", ("selection_scored",)),
    "cull_candidates": ("operators/cull_candidates.sql", ("selection_scored",)),
    "cohort_statistics": ("operators/cohort_statistics.sql", ("anchored_cohorts",)),
    "cohort_size_distribution": ("operators/cohort_size_distribution.sql", ("cohort_statistics",)),
    "cohort_sanity_checks": ("operators/cohort_sanity_checks.sql", ("anchored_cohorts",)),
    "cohort_merge_suggestions": ("operators/cohort_merge_suggestions.sql", ("cohort_statistics",)),
    "cohort_key_compose": ("operators/cohort_key_compose.sql", ("clean_animals",)),
    "age_in_days": ("operators/age_in_days.sql", ("current_animals",)),
    "invalid_sex_values": ("operators/invalid_sex_values.sql", ("coerce_to_schema",)),
    "range_rule_counts": ("operators/range_rule_counts.sql", ("coerce_to_schema",)),
    "duplicate_animal_ids": ("operators/duplicate_animal_ids.sql", ("coerce_to_schema",)),
    "categorical_value_counts": ("operators/categorical_value_counts.sql", ("coerce_to_schema",)),
    "duplicate_row_count": ("operators/duplicate_row_count.sql", ()),
    "quality_issue_scan": ("operators/quality_issue_scan.sql", ("coerce_to_schema",)),
    "table_totals": ("operators/table_totals.sql", ("coerce_to_schema",)),
    "missing_value_profile": ("operators/missing_value_profile.sql", ("coerce_to_schema",)),
    "upload_format_routing": ("operators/upload_format_routing.sql", ()),
    "declared_row_mismatch": ("operators/declared_row_mismatch.sql", ()),
    "preset_weight_validation": ("operators/preset_weight_validation.sql", ()),
    "list_presets": ("operators/list_presets.sql", ()),
    "category_and_composite_scores": ("operators/category_and_composite_scores.sql", ("animal_kpis",)),
    "soft_flags": ("operators/soft_flags.sql", ("selection_scored",)),
    "filter_summary": ("operators/filter_summary.sql", ("selection_scored", "animal_kpis")),
    "cull_reason_counts": ("operators/cull_reason_counts.sql", ("selection_scored",)),
    "top_n_ranked": ("operators/top_n_ranked.sql", ("selection_scored",)),
    "kpi_sanity_checks": ("operators/kpi_sanity_checks.sql", ("animal_kpis",)),
    "run_summary": ("plans/run_summary.sql", ("selection_scored", "animal_kpis")),
    "retention_rates": ("plans/retention_rates.sql", ("selection_scored", "animal_kpis")),
    "report_headline_counts": ("plans/report_headline_counts.sql", ("selection_scored",)),
    "ranked_summary_table": ("plans/ranked_summary_table.sql", ("selection_scored", "animal_kpis")),
    "cull_summary_table": ("plans/cull_summary_table.sql", ("selection_scored",)),
    "cohort_percentiles": ("operators/cohort_percentiles.sql", ("animal_kpis",)),
    "cohort_zscores": ("operators/cohort_zscores.sql", ("animal_kpis",)),
    "metric_statistics": ("operators/metric_statistics.sql", ("animal_kpis",)),
    "metrics_summary": ("operators/metrics_summary.sql", ("animal_kpis",)),
    "cleaning_outlier_report": ("operators/cleaning_outlier_report.sql", ("current_animals",)),
    "iqr_outlier_rows": ("operators/iqr_outlier_rows.sql", ("coerce_to_schema",)),
    "sire_progeny_summary": ("operators/sire_progeny_summary.sql", ("category_and_composite_scores", "animal_kpis")),
    "preset_filter_comparison": ("operators/preset_filter_comparison.sql", ("animal_kpis",)),
    "row_contract_violations": ("operators/row_contract_violations.sql", ("coerce_to_schema",)),
    "ingest_uploads": ("plans/ingest_uploads.sql", ("row_contract_violations",)),
    "upload_quality_by_file": ("plans/upload_quality_by_file.sql", ("ingest_uploads",)),
    "type_parse_failures": ("operators/type_parse_failures.sql", ("coerce_to_schema",)),
    "raw_selection_run": ("plans/raw_selection_run.sql", ("current_animals",)),
    "fill_missing_defaults": ("operators/fill_missing_defaults.sql", ("current_animals",)),
    "normalize_sex_and_group": ("operators/normalize_sex_and_group.sql", ("current_animals",)),
    "clamp_and_null_negative": ("operators/clamp_and_null_negative.sql", ("current_animals",)),
    "report_config_rows": ("operators/report_config_rows.sql", ()),
    "standardized_category_scores": ("operators/standardized_category_scores.sql", ("cohort_percentiles",)),
    "top_profile": ("operators/top_profile.sql", ("selection_scored",)),
    "explanations": ("operators/explanations.sql", ("selection_scored",)),
    "upload_quality_by_day": ("plans/upload_quality_by_day.sql", ("ingest_uploads",)),
    "iqr_winsorize": ("operators/iqr_winsorize.sql", ("clamp_and_null_negative",)),
    "score_histogram": ("operators/score_histogram.sql", ("selection_scored",)),
    "trait_score_map": ("operators/trait_score_map.sql", ("selection_scored",)),
    "multi_preset_run": ("plans/multi_preset_run.sql", ("animal_kpis",)),
    "cohort_adjusted_selection": ("plans/cohort_adjusted_selection.sql", ("animal_kpis", "standardized_category_scores")),
    "weighted_composite_general": ("operators/weighted_composite_general.sql", ("animal_kpis",)),
    "validation_summary": (
        "operators/validation_summary.sql",
        ("invalid_sex_values", "range_rule_counts", "duplicate_animal_ids", "type_parse_failures"),
    ),
}
# Building blocks that are not jobs of their own.
INTERNAL = {"selection_scored"}


def body(name: str) -> str:
    return (_HERE / REFERENCES[name][0]).read_text().strip().rstrip(";")


def _order(name: str, seen: list[str]) -> list[str]:
    for dep in REFERENCES[name][1]:
        _order(dep, seen)
    if name not in seen:
        seen.append(name)
    return seen


def statement(name: str) -> str:
    """One query computing ``name`` from the landing tables."""
    chain = _order(name, [])
    ctes = ",\n".join(f"{n} AS (\n{body(n)}\n)" for n in chain)
    return f"WITH RECURSIVE {ctes}\nSELECT * FROM {name}"


def statements() -> dict[str, str]:
    return {n: statement(n) for n in REFERENCES if n not in INTERNAL}
