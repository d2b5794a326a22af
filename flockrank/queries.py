"""Named jobs over a folder of landing tables.

Every function takes a SparkSession and the folder holding
``animal_uploads``, ``upload_files`` and ``selection_presets`` (one Parquet
dataset each) and returns the job's result as a lazy DataFrame. Jobs that
write tables put them in a fresh run folder under ``spark.checkpoint.dir``
and return what they wrote, read back from storage.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flockrank.operators import clean as clean_ops
from flockrank.operators import cohorts as cohort_ops
from flockrank.operators import culling, filters, kpis as kpi_ops, presets as preset_ops
from flockrank.operators import profile, scoring, validation
from flockrank.operators.breeding_values import sire_breeding_values as breeding_values_of
from flockrank.operators.forecast import linear_forecast
from flockrank.operators.history import record_versions
from flockrank.operators.matings import related_pairs
from flockrank.operators.pedigree import pedigree_issues
from flockrank.plans import selection
from flockrank.plans.contract import split_by_contract
from flockrank.plans.lineage import file_lineage
from flockrank.plans.stages import (
    ANIMAL_KPI_COLUMNS,
    animal_kpis as kpis_of,
    clean_from_uploads,
    current_from_uploads,
    materialize,
    typed_lines,
)
from flockrank.plans.withdrawal import withdraw_files
from flockrank.schema import CATEGORIES, STD_TRAITS, WINSORIZED_FIELDS
from flockrank.sources.routing import format_routing
from flockrank.sources.tables import read_presets, read_upload_files, read_uploads, read_weighings

DEFAULT_PRESET = "balanced"
AS_OF = dt.date(2026, 7, 1)
CHANGES_SINCE = dt.datetime(2025, 7, 1, tzinfo=dt.timezone.utc)


# ---------------------------------------------------------------- shared inputs
def _uploads(spark, d):
    return read_uploads(spark, d)


def _typed(spark, d):
    return typed_lines(_uploads(spark, d))


def _current(spark, d):
    return current_from_uploads(_uploads(spark, d))


def _clean(spark, d, approx=False):
    return clean_from_uploads(_uploads(spark, d), approx=approx)


def _kpis(spark, d, columns=ANIMAL_KPI_COLUMNS):
    """The KPI table with the columns that a job reads, written to the checkpoint folder once per job."""
    return materialize(kpis_of(_uploads(spark, d), columns=columns))


def _preset(spark, d, name=DEFAULT_PRESET):
    return preset_ops.load_preset(read_presets(spark, d), name)


def _thresholds(spark, d, name=DEFAULT_PRESET):
    return filters.preset_thresholds(_preset(spark, d, name))


def _survivors_scored(spark, d, name=DEFAULT_PRESET):
    """Hard-filter survivors with soft flags, category and composite scores."""
    p = _preset(spark, d, name)
    surv = filters.apply_hard_filters(_kpis(spark, d, selection.SELECTION_INPUTS), filters.preset_thresholds(p))
    surv = filters.add_soft_flags(surv).transform(scoring.add_category_scores)
    weights, divisor = scoring.literal_weights(p.weights)
    return materialize(scoring.add_composite(surv, weights, divisor), "scored")


def _full_run(spark, d, name=DEFAULT_PRESET, columns=selection.SELECTION_INPUTS):
    return selection.full_selection(_kpis(spark, d, columns), _preset(spark, d, name))


# ---------------------------------------------------------------- typing and current records
def coerce_to_schema(spark: SparkSession, d: str) -> DataFrame:
    """Every upload line parsed into typed animal-record columns."""
    return _typed(spark, d)


# ---------------------------------------------------------------- cleaning
def clean_animals(spark, d):
    """Current animals with defaults, normalized text, clamps and winsorized traits."""
    return _clean(spark, d)


def fill_missing_defaults(spark, d):
    return clean_ops.fill_missing_defaults(_current(spark, d))


def normalize_sex_and_group(spark, d):
    return clean_ops.normalize_sex_and_group(_current(spark, d))


def clamp_and_null_negative(spark, d):
    return clean_ops.clamp_and_null_negative(_current(spark, d))


def iqr_winsorize(spark, d):
    return clean_ops.winsorize(clean_ops.clamp_and_null_negative(_current(spark, d)), WINSORIZED_FIELDS)


def approx_iqr_winsorize(spark, d):
    return clean_ops.winsorize(clean_ops.clamp_and_null_negative(_current(spark, d)), WINSORIZED_FIELDS, approx=True)


def cleaning_outlier_report(spark, d):
    return clean_ops.outlier_report(clean_ops.clamp_and_null_negative(_current(spark, d)))


def age_in_days(spark, d, as_of: dt.date = AS_OF):
    return kpi_ops.age_in_days(_current(spark, d), as_of)


# ---------------------------------------------------------------- cohorts
def _cohorts(spark, d, window_days=30):
    return cohort_ops.anchored_cohorts(materialize(_clean(spark, d)), window_days)


def anchored_cohorts(spark, d, window_days: int = 30):
    return _cohorts(spark, d, window_days)


def cohort_key_compose(spark, d):
    return cohort_ops.compose_group_key(_clean(spark, d))


def cohort_statistics(spark, d):
    return cohort_ops.cohort_statistics(_cohorts(spark, d))


def cohort_size_distribution(spark, d):
    return cohort_ops.cohort_size_distribution(cohort_ops.cohort_statistics(_cohorts(spark, d)))


def cohort_sanity_checks(spark, d):
    return cohort_ops.cohort_sanity(_cohorts(spark, d))


def cohort_merge_suggestions(spark, d, min_size: int = 5):
    return cohort_ops.merge_suggestions(cohort_ops.cohort_statistics(_cohorts(spark, d)), min_size)


def cohort_merge_apply(spark, d, min_size: int = 5):
    """Every animal with its contemporary group after the suggested merges."""
    cohorts = materialize(_cohorts(spark, d))
    stats = cohort_ops.cohort_statistics(cohorts)
    return cohort_ops.apply_merges(cohorts, stats, cohort_ops.merge_suggestions(stats, min_size))


# ---------------------------------------------------------------- indicators
def animal_kpis(spark, d):
    return _kpis(spark, d)


def age_adjusted_weights(spark, d):
    animals = materialize(_current(spark, d).select("animal_id", "birth_date"))
    return kpi_ops.age_adjusted_weights(animals, read_weighings(spark, d))


def gains_between_weighings(spark, d):
    """Daily gain of each animal between successive days of weighing."""
    return kpi_ops.gains_between_weighings(read_weighings(spark, d))


def soundness_exam(spark, d):
    """Breeding-soundness criteria that each animal fails."""
    return kpi_ops.soundness_exam(_kpis(spark, d))


def metric_statistics(spark, d):
    return kpi_ops.metric_statistics(_kpis(spark, d))


def approx_metric_statistics(spark, d):
    return kpi_ops.metric_statistics(_kpis(spark, d), approx=True)


def metrics_summary(spark, d):
    return kpi_ops.metrics_summary(_kpis(spark, d))


def kpi_sanity_checks(spark, d):
    return kpi_ops.kpi_sanity(_kpis(spark, d))


# ---------------------------------------------------------------- presets
def list_presets(spark, d):
    return preset_ops.list_presets(read_presets(spark, d))


def preset_weight_validation(spark, d):
    return preset_ops.validate_presets(read_presets(spark, d))


def report_config_rows(spark, d, preset: str = DEFAULT_PRESET):
    return preset_ops.config_rows(read_presets(spark, d), preset)


# ---------------------------------------------------------------- filters
def hard_filter_accounting(spark, d, preset: str = DEFAULT_PRESET):
    return filters.hard_filter_accounting(_kpis(spark, d), _thresholds(spark, d, preset))


def soft_flags(spark, d, preset: str = DEFAULT_PRESET):
    surv = filters.apply_hard_filters(_kpis(spark, d), _thresholds(spark, d, preset))
    return filters.add_soft_flags(surv).select("animal_id", "soft_filter_200d", "soft_filter_300d", "soft_filter_weaning")


def filter_summary(spark, d, preset: str = DEFAULT_PRESET):
    return filters.filter_summary(_kpis(spark, d), _thresholds(spark, d, preset))


def preset_filter_comparison(spark, d):
    return filters.preset_filter_comparison(_kpis(spark, d, filters.FILTER_INPUTS), read_presets(spark, d))


# ---------------------------------------------------------------- culling
def cull_candidates(spark, d, preset: str = DEFAULT_PRESET):
    surv = filters.apply_hard_filters(_kpis(spark, d), _thresholds(spark, d, preset))
    return culling.add_cull_reasons(surv).where("cull_recommended").select("animal_id", "sex", "reasons", "cull_reasons")


def approx_cull_thresholds(spark, d, preset: str = DEFAULT_PRESET):
    surv = filters.apply_hard_filters(_kpis(spark, d), _thresholds(spark, d, preset))
    th = culling.cull_thresholds(surv, approx=True)
    return surv.agg(F.count(F.lit(1)).alias("survivors")).crossJoin(th).select(
        F.col("survivors").cast("bigint"), "w10", "h10"
    )


def cull_reason_counts(spark, d, preset: str = DEFAULT_PRESET):
    surv = filters.apply_hard_filters(_kpis(spark, d), _thresholds(spark, d, preset))
    return culling.reason_counts(culling.add_cull_reasons(surv)).select("reason", F.col("animals").cast("bigint"))


def retention_rates(spark, d, preset: str = DEFAULT_PRESET):
    run = _full_run(spark, d, preset)
    counts = run.survivors.agg(
        F.count(F.lit(1)).alias("survivors"),
        F.count_if(F.col("ram_rank").isNotNull()).alias("rams"),
        F.count_if("cull_recommended").alias("culls"),
    )
    total = run.processed.agg(F.count(F.lit(1)).alias("total"))
    return counts.crossJoin(total).select(
        F.try_divide(F.col("survivors").cast("double"), F.col("total")).alias("survivor_share"),
        (F.lit(1.0) - F.try_divide(F.col("culls").cast("double"), F.col("survivors"))).alias("kept_share"),
        F.try_divide((F.col("rams") - F.col("culls")).cast("double"), F.col("rams")).alias("ram_retention"),
    )


# ---------------------------------------------------------------- scoring and ranking
def category_and_composite_scores(spark, d, preset: str = DEFAULT_PRESET):
    p = _preset(spark, d, preset)
    scored = scoring.add_category_scores(_kpis(spark, d))
    weights, divisor = scoring.literal_weights(p.weights)
    return scoring.add_composite(scored, weights, divisor).select(
        "animal_id", "sex", *[f"{c}_score" for c in CATEGORIES], "composite_score"
    )


def global_rank(spark, d, preset: str = DEFAULT_PRESET):
    return scoring.rank_survivors(_survivors_scored(spark, d, preset)).select("animal_id", "composite_score", "rank")


def ram_selection_top10(spark, d, preset: str = DEFAULT_PRESET):
    return scoring.rank_rams(_survivors_scored(spark, d, preset)).select(
        "animal_id", "composite_score", F.col("ram_rank").alias("rank"), "selection_recommended"
    )


def top_n_ranked(spark, d, n: int = 20, preset: str = DEFAULT_PRESET):
    ranked = scoring.rank_survivors(_survivors_scored(spark, d, preset))
    return scoring.top_n(ranked.select("animal_id", "composite_score", "rank"), n)


def trait_score_map(spark, d, preset: str = DEFAULT_PRESET):
    surv = filters.apply_hard_filters(_kpis(spark, d), _thresholds(spark, d, preset))
    return surv.select("animal_id", scoring.trait_scores(surv).alias("trait_scores"))


def explanations(spark, d, preset: str = DEFAULT_PRESET):
    e = scoring.explanation()
    return _survivors_scored(spark, d, preset).select(
        "animal_id", e["strengths"].alias("strengths"), e["weaknesses"].alias("weaknesses"), e["recommendations"].alias("recommendations")
    )


def animal_lookup(spark, d, animal_id: str | None = None, preset: str = DEFAULT_PRESET):
    """Detailed result of one tag; without a tag, of the best-ranked animal."""
    s = _full_run(spark, d, preset).survivors
    if animal_id is None:
        wanted = scoring.top_n(s.select("animal_id", "rank"), 1).select("animal_id")
        s = s.join(wanted, "animal_id")
    else:
        s = s.where(F.col("animal_id") == animal_id)
    return s.select("animal_id", "composite_score", "rank", "cull_recommended", "cull_reasons")


def ranking_summary(spark, d, preset: str = DEFAULT_PRESET):
    from flockrank.plans.reports import ranking_summary_of

    return ranking_summary_of(scoring.rank_survivors(_survivors_scored(spark, d, preset)))


def run_summary(spark, d, preset: str = DEFAULT_PRESET):
    from flockrank.plans.reports import run_summary_of

    return run_summary_of(_full_run(spark, d, preset))


def multi_preset_run(spark, d):
    from flockrank.session import run_folder

    out = run_folder(spark, "multi-preset")
    rows = selection.multi_preset_selection(_kpis(spark, d, selection.SELECTION_INPUTS), read_presets(spark, d))
    rows.hint("rebalance", "preset_name").write.partitionBy("preset_name").parquet(f"{out}/runs")
    skipped = preset_ops.validate_presets(read_presets(spark, d)).where(~F.col("valid")).select("preset_name", "errors")
    skipped.write.parquet(f"{out}/skipped_presets")
    # Names are read as text, also where all of them look like numbers.
    return spark.read.schema(rows.schema).parquet(f"{out}/runs").select("preset_name", *selection.RUN_COLUMNS)


def weighted_composite_general(spark, d):
    from flockrank.operators.composite import trait_weighted_composite

    return trait_weighted_composite(_kpis(spark, d), read_presets(spark, d))


def sire_progeny_summary(spark, d, preset: str = DEFAULT_PRESET):
    p = _preset(spark, d, preset)
    scored = scoring.add_category_scores(_kpis(spark, d, ("sire_id", *selection.SCORE_INPUTS)))
    weights, divisor = scoring.literal_weights(p.weights)
    scored = scoring.add_composite(scored, weights, divisor)
    return selection.sire_summary(scored)


def sire_progeny_summary_by_preset(spark, d):
    """Sires ranked by their progeny under every valid preset."""
    return selection.sires_by_preset(_kpis(spark, d, ("sire_id", *selection.SCORE_INPUTS)), read_presets(spark, d))


def ram_mating_exclusions(spark, d, preset: str = DEFAULT_PRESET):
    """For every surviving ram the surviving ewes too closely related to it."""
    survivors = filters.apply_hard_filters(_kpis(spark, d), _thresholds(spark, d, preset))
    survivors = materialize(survivors.where(F.col("sex").isin("Ram", "Ewe")).select("animal_id", "sex", "sire_id", "dam_id"), "breeders")
    return related_pairs(survivors.where("sex = 'Ram'"), survivors.where("sex = 'Ewe'"))


def preset_trait_gains(spark, d):
    """What each preset's selection gains or gives up in every trait, against all rams."""
    kpis, presets = _kpis(spark, d), read_presets(spark, d)
    return selection.trait_gains(kpis, selection.multi_preset_selection(kpis, presets), preset_ops.valid_presets(presets))


def weight_forecast(spark, d):
    """Expected 300-day weight of every animal from what is known at 100 and at 200 days."""
    animals = materialize(_clean(spark, d).select("animal_id", "wt_birth", "wt_100d", "wt_wean", "wt_200d", "wt_300d"))
    weighed = animals.dropna(subset=["wt_100d", "wt_200d", "wt_300d"])  # both forecasts learn from the same animals
    early = linear_forecast(weighed, "wt_300d", ["wt_100d"], ["wt_birth"])
    late = linear_forecast(weighed, "wt_300d", ["wt_100d", "wt_200d"], ["wt_birth", "wt_wean"])
    unknown = F.lit(None).cast("double")
    return animals.where(F.col("wt_100d").isNotNull()).select(
        "animal_id", "wt_300d", (unknown if early is None else early).alias("from_100d"), (unknown if late is None else late).alias("from_200d")
    )


def withdraw_uploads(spark, d, file_ids: list[int] | None = None):
    """Animals whose record goes or falls back once faulty files are withdrawn (default: files with a wrong line count)."""
    files = declared_row_mismatch(spark, d) if file_ids is None else spark.createDataFrame([(i,) for i in file_ids], "file_id long")
    return withdraw_files(_typed(spark, d), files)[1]


def selection_changes(spark, d, preset: str = DEFAULT_PRESET, cutoff: dt.datetime = CHANGES_SINCE):
    """What the lines received since ``cutoff`` changed in the selection."""
    chosen, uploads = _preset(spark, d, preset), _uploads(spark, d)
    runs = [
        selection.full_selection(materialize(kpis_of(lines, columns=selection.SELECTION_INPUTS)), chosen).survivors
        for lines in (uploads.where(F.col("received_at") < F.lit(cutoff)), uploads)
    ]
    return selection.selection_changes(*runs)


def farm_progress_report(spark, d, preset: str = DEFAULT_PRESET):
    """Flock progress of every farm and birth year under a preset."""
    return selection.farm_progress(_kpis(spark, d), _preset(spark, d, preset), read_upload_files(spark, d))


def animal_record_history(spark, d):
    """Every version of each animal's record."""
    return record_versions(_typed(spark, d))


def pedigree_check(spark, d):
    """Animals whose recorded parents cannot be right."""
    return pedigree_issues(materialize(_clean(spark, d).select("animal_id", "sire_id", "dam_id", "sex", "birth_date")))


def upload_file_lineage(spark, d):
    """Which file re-sends which, and repeats that do not name the file they repeat."""
    return file_lineage(_uploads(spark, d), read_upload_files(spark, d))


def score_histogram(spark, d, bins: int = 20, preset: str = DEFAULT_PRESET):
    from flockrank.plans.reports import score_histogram as hist

    return hist(_survivors_scored(spark, d, preset), bins)


def top_profile(spark, d, preset: str = DEFAULT_PRESET):
    ranked = scoring.rank_survivors(_survivors_scored(spark, d, preset))
    best = scoring.top_n(ranked, 1)
    rows = F.array(*[F.struct(F.lit(c).alias("category"), F.lit(i).alias("_pos"), F.col(f"{c}_score").alias("score")) for i, c in enumerate(CATEGORIES)])
    return best.select("animal_id", F.explode(rows).alias("_r")).select("_r.category", "animal_id", "_r.score", "_r._pos").orderBy("_pos").drop("_pos")


def ranked_summary_table(spark, d, preset: str = DEFAULT_PRESET):
    run = _full_run(spark, d, preset)
    s = run.survivors
    rams = s.agg(
        F.count_if(F.col("ram_rank").isNotNull()).cast("bigint").alias("ranked_rams"),
        F.avg(F.when(F.col("ram_rank").isNotNull(), F.col("composite_score"))).alias("mean_score"),
        F.min(F.when(F.col("ram_rank").isNotNull(), F.col("composite_score"))).alias("min_score"),
        F.max(F.when(F.col("ram_rank").isNotNull(), F.col("composite_score"))).alias("max_score"),
        F.count(F.lit(1)).cast("bigint").alias("passed"),
    )
    total = run.processed.agg(F.count(F.lit(1)).cast("bigint").alias("evaluated"))
    return rams.crossJoin(total)


def cull_summary_table(spark, d, preset: str = DEFAULT_PRESET):
    surv = filters.apply_hard_filters(_kpis(spark, d), _thresholds(spark, d, preset))
    culls = culling.add_cull_reasons(surv).where("cull_recommended")
    total = culls.agg(F.lit("total").alias("item"), F.count(F.lit(1)).cast("bigint").alias("animals"))
    per = culling.reason_counts(culls).select(F.col("reason").alias("item"), F.col("animals").cast("bigint"))
    return total.unionByName(per)


def report_headline_counts(spark, d, preset: str = DEFAULT_PRESET):
    run = _full_run(spark, d, preset)
    c = run.survivors.agg(
        F.count_if(F.col("ram_rank").isNotNull()).cast("bigint").alias("rams"),
        F.count_if("cull_recommended").cast("bigint").alias("culls"),
    )
    return c.select("rams", "culls", F.try_divide((F.col("rams") - F.col("culls")) * 100.0, F.col("rams")).alias("retention_pct"))


def score_sanity_checks(spark, d, preset: str = DEFAULT_PRESET):
    from flockrank.plans.reports import score_sanity

    run = _full_run(spark, d, preset)
    return score_sanity(run.processed, run.survivors)


# ---------------------------------------------------------------- validation and quality
def row_contract_violations(spark, d, as_of: dt.date = AS_OF):
    """Rule codes of every line, read back from the valid and the quarantine table."""
    valid, quarantine = split_by_contract(_uploads(spark, d), as_of)
    return valid.unionByName(quarantine).select("record_id", F.col("tag").alias("animal_id"), "violations")


def schema_column_check(spark, d):
    return validation.schema_column_check(_uploads(spark, d))


def type_parse_failures(spark, d):
    return validation.type_parse_failures(_uploads(spark, d))


def invalid_sex_values(spark, d):
    return validation.invalid_sex_values(_typed(spark, d)).select("sex", F.col("lines").cast("bigint"))


def range_rule_counts(spark, d):
    return validation.range_rule_counts(_typed(spark, d))


def duplicate_animal_ids(spark, d):
    return validation.duplicate_animal_ids(_typed(spark, d))


def validation_summary(spark, d):
    uploads = _uploads(spark, d)
    return validation.validation_summary(validation.typed_with_flags(uploads), uploads.columns)


def validate_command(spark, d):
    return validation.validate_findings(_uploads(spark, d), _typed(spark, d))


def missing_value_profile(spark, d):
    return profile.missing_value_profile(_typed(spark, d))


def column_type_profile(spark, d):
    return profile.column_type_profile(_typed(spark, d))


def categorical_value_counts(spark, d):
    return profile.categorical_value_counts(_typed(spark, d))


def table_totals(spark, d):
    return profile.table_totals(_typed(spark, d))


def duplicate_row_count(spark, d):
    return profile.duplicate_row_count(_uploads(spark, d))


def iqr_outlier_rows(spark, d, column_name: str = "wt_300d"):
    return profile.iqr_outlier_rows(_typed(spark, d), column_name)


def quality_issue_scan(spark, d):
    return profile.quality_issue_scan(_typed(spark, d))


def quality_page_report(spark, d):
    from flockrank.plans.reports import quality_page

    return quality_page(_uploads(spark, d), _typed(spark, d))


# ---------------------------------------------------------------- ingest and files
def upload_format_routing(spark, d):
    return format_routing(read_upload_files(spark, d))


def row_hash_provenance(spark, d):
    from flockrank.plans.ingest import add_provenance

    lines = add_provenance(_uploads(spark, d), read_upload_files(spark, d))
    return lines.select("record_id", "source_file", "import_timestamp", "row_hash")


def ingest_uploads(spark, d):
    from flockrank.plans.ingest import read_ingest_result, write_ingest
    from flockrank.session import run_folder

    paths = write_ingest(spark, _uploads(spark, d), read_upload_files(spark, d), run_folder(spark, "ingest"))
    return read_ingest_result(spark, paths["lines"])


def upload_quality_by_file(spark, d):
    from flockrank.plans.ingest import classify_lines
    from flockrank.plans.reports import quality_by_file

    classified = classify_lines(_uploads(spark, d), read_upload_files(spark, d))
    return quality_by_file(classified)


def upload_quality_by_day(spark, d):
    """Per UTC day of arrival: lines received, valid and quarantined (batch form of the stream counts)."""
    from flockrank.plans.ingest import classify_lines
    from flockrank.plans.reports import quality_by_day

    return quality_by_day(classify_lines(_uploads(spark, d), read_upload_files(spark, d)))


def declared_row_mismatch(spark, d):
    from flockrank.plans.reports import declared_row_mismatch as mismatch

    return mismatch(_uploads(spark, d), read_upload_files(spark, d))


def kpi_only_run(spark, d):
    from flockrank.plans.kpi_job import run_kpi_job
    from flockrank.session import run_folder

    paths = run_kpi_job(spark, _uploads(spark, d), run_folder(spark, "kpi-job"))
    return spark.read.parquet(paths["summary"])
