"""Selection runs: filter, score, rank rams and recommend culls.

Three variants share the same stages:

* full: clean records with contemporary groups and indicators, scored on
  raw-unit category means (the default);
* raw: typed records as loaded, scored from a few raw columns, for a quick
  look before cleaning;
* cohort-adjusted: category scores from traits standardized within
  contemporary groups.

``multi_preset_run`` scores every valid preset in one job: the preset table
is broadcast, each animal row is paired with the presets inside the scan
stage, and the preset name joins every group key (ranks, cull thresholds).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flockrank.operators.culling import add_cull_reasons
from flockrank.operators.filters import (
    FILTER_INPUTS,
    add_soft_flags,
    apply_hard_filters,
    column_thresholds,
    preset_thresholds,
)
from flockrank.operators.presets import Preset, checked_broadcast, valid_presets
from flockrank.operators.quantiles import long_values
from flockrank.operators.ranking import add_rank, score_ranks
from flockrank.operators.scoring import (
    add_category_scores,
    add_composite,
    add_raw_scores,
    column_weights,
    component_scores,
    explanation,
    literal_weights,
    trait_scores,
)
from flockrank.operators.standardize import category_scores_from_std, standardize
from flockrank.plans.stages import materialize
from flockrank.schema import CATEGORIES, RAW_TRAITS_BY_CATEGORY, STD_TRAITS, TRAIT_MAP_FIELDS

RUN_COLUMNS = (
    "animal_id", "sex", "contemporary_group", "composite_score", "rank",
    "ram_rank", "selection_recommended", "cull_recommended", "cull_reasons",
)
#: What the category scores are computed from.
SCORE_INPUTS = tuple(t for traits in RAW_TRAITS_BY_CATEGORY.values() for t in traits) + ("health_score", "temperament_score")
#: What filtering, scoring, ranking, culling and explaining read of an animal.
SELECTION_INPUTS = ("animal_id", "sex", "contemporary_group", "cull_flag", "wt_200d", "wt_300d") + FILTER_INPUTS + SCORE_INPUTS + TRAIT_MAP_FIELDS
TOP_SELECTION = 10


@dataclass
class SelectionResult:
    """Lazy tables of one selection run."""

    processed: DataFrame  # every animal that entered the filters
    survivors: DataFrame  # scored, ranked, flagged survivors (one row each)

    def run_rows(self) -> DataFrame:
        return self.survivors.select(*RUN_COLUMNS)

    def ranked_rams(self) -> DataFrame:
        return self.survivors.where(F.col("ram_rank").isNotNull()).select(
            "animal_id", "composite_score", F.col("ram_rank").alias("rank"), "selection_recommended"
        )

    def culls(self) -> DataFrame:
        return self.survivors.where("cull_recommended").select("animal_id", "sex", "reasons", "cull_reasons")


def _ranks_and_culls(scored: DataFrame, group_cols=(), with_reproduction: bool = True, top: int = TOP_SELECTION) -> DataFrame:
    """Global rank, ram rank, selection flag and cull reasons on scored survivors.

    The rank tables (one row per distinct score) and the cull thresholds
    (one row per group) are each derived from the scored rows and joined
    back once, so the scored rows are stored first.
    """
    keys = list(group_cols)
    scored = materialize(scored, "scored")
    overall = score_ranks(scored, "composite_score", keys)
    rams = score_ranks(scored.where(F.col("sex") == F.lit("Ram")), "composite_score", keys).withColumnRenamed(
        "rank", "ram_rank"
    )
    ranked = (
        scored.join(overall, [*keys, "composite_score"], "left")
        .withColumn("_ram", F.col("sex") == F.lit("Ram"))
        .join(rams.withColumn("_ram", F.lit(True)), [*keys, "composite_score", "_ram"], "left")
        .drop("_ram")
        .withColumn("selection_recommended", F.coalesce(F.col("ram_rank") <= top, F.lit(False)))
    )
    return add_cull_reasons(ranked, keys, with_reproduction=with_reproduction, thresholds_from=scored)


def full_selection(kpis: DataFrame, preset: Preset) -> SelectionResult:
    """Hard filters, soft flags, raw-unit category scores, ranks and culls."""
    survivors = apply_hard_filters(kpis, preset_thresholds(preset))
    survivors = add_soft_flags(survivors).transform(add_category_scores)
    weights, divisor = literal_weights(preset.weights)
    survivors = add_composite(survivors, weights, divisor)
    return SelectionResult(kpis, _ranks_and_culls(survivors))


def raw_selection(records: DataFrame, preset: Preset) -> SelectionResult:
    """Quick run on typed records: no cleaning, cohorts or indicators."""
    base = records.withColumn("contemporary_group", F.lit(None).cast("string"))
    survivors = apply_hard_filters(base, preset_thresholds(preset), with_bse=False)
    survivors = add_soft_flags(survivors.withColumn("weaning_rate", F.lit(None).cast("double")))
    survivors = add_raw_scores(survivors)
    weights, divisor = literal_weights(preset.weights)
    survivors = add_composite(survivors, weights, divisor)
    return SelectionResult(base, _ranks_and_culls(survivors, with_reproduction=False))


def cohort_adjusted_selection(kpis: DataFrame, preset: Preset) -> DataFrame:
    """Rams ranked on category scores standardized within contemporary groups."""
    method = preset.normalization_method if preset.normalization_method in ("percentile", "zscore") else "percentile"
    std = standardize(kpis, method)
    scores = category_scores_from_std(std, preset.weights).select(
        "animal_id", *[f"{c}_score" for c in CATEGORIES]
    )
    survivors = apply_hard_filters(kpis, preset_thresholds(preset)).select("animal_id", "sex", "contemporary_group")
    total = sum(preset.weight(c) for c in CATEGORIES)
    weights, _ = literal_weights(preset.weights)
    scored = add_composite(survivors.join(scores, "animal_id"), weights, F.lit(total))
    rams = materialize(scored.where(F.col("sex") == "Ram"), "scored-rams")
    return add_rank(rams, "composite_score", "rank").select(
        "animal_id",
        "contemporary_group",
        "composite_score",
        "rank",
        (F.col("rank") <= TOP_SELECTION).alias("selection_recommended"),
    )


def multi_preset_selection(kpis: DataFrame, presets: DataFrame) -> DataFrame:
    """Full selection under every valid preset, rows tagged by preset_name."""
    p = valid_presets(presets).select(
        "preset_name",
        *[F.col(n) for n in (
            "min_birth_weight",
            "max_footrot_score",
            "max_dag_score",
            "min_weaning_weight",
            "max_micron",
            "bse_pass_required",
        )],
        *[F.col(f"weights.{c}").alias(f"w_{c}") for c in CATEGORIES],
    )
    paired = kpis.crossJoin(checked_broadcast(p))
    survivors = apply_hard_filters(paired, column_thresholds())
    survivors = add_soft_flags(survivors).transform(add_category_scores)
    weights, divisor = column_weights("w_")
    survivors = add_composite(survivors, weights, divisor)
    out = _ranks_and_culls(survivors, group_cols=["preset_name"])
    return out.select("preset_name", *RUN_COLUMNS)


def trait_gains(kpis: DataFrame, runs: DataFrame, presets: DataFrame, traits: Sequence[str] = STD_TRAITS) -> DataFrame:
    """Means of every trait over all rams and over the rams that each preset selects.

    ``gain`` is their difference in standard deviations of all rams; traits
    where less is better are not turned round. Every preset has a row for every
    trait, also when it selects no ram. The rams are summed once for all
    presets; each run adds its few selected ones.
    """
    chosen = runs.where("selection_recommended").select("preset_name", "animal_id")
    rams = kpis.where(F.col("sex") == "Ram").select("animal_id", *traits)
    long = long_values(rams, traits, ["animal_id"]).withColumnRenamed("column_name", "trait")
    of_all = long.groupBy("trait").agg(
        F.avg("value").alias("mean_all"), F.stddev_samp("value").alias("_sd"), (F.min("value") < F.max("value")).alias("_differ")
    )
    of_chosen = long.join(chosen, "animal_id").groupBy("preset_name", "trait").agg(
        F.count("*").alias("selected"), F.avg("value").alias("mean_selected")
    )
    rows = presets.select("preset_name", F.explode(F.array(*map(F.lit, traits))).alias("trait"))
    gain = F.when(F.col("_differ"), (F.col("mean_selected") - F.col("mean_all")) / F.col("_sd"))
    return rows.join(of_all, "trait", "left").join(of_chosen, ["preset_name", "trait"], "left").select(
        "preset_name", "trait", F.coalesce("selected", F.lit(0)).alias("selected"), "mean_all", "mean_selected", gain.alias("gain")
    )


def sire_summary(scored: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Sires ranked by the mean composite score of their progeny, within each group.

    The means are stored before they are ranked: computed twice they could
    differ in the last digit, and ranks are looked up by them.
    """
    sires = scored.where(F.col("sire_id") != "Unknown").groupBy(*group_cols, "sire_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("progeny"),
        F.avg("composite_score").alias("mean_composite"),
        F.max("composite_score").alias("best_composite"),
    )
    return add_rank(materialize(sires, "sires"), "mean_composite", "sire_rank", group_cols).select(
        *group_cols, "sire_id", "progeny", "mean_composite", "best_composite", "sire_rank"
    )


def sires_by_preset(kpis: DataFrame, presets: DataFrame) -> DataFrame:
    """The sire summary under the weights of every valid preset."""
    scores = add_category_scores(kpis).select("sire_id", *[f"{c}_score" for c in CATEGORIES])
    p = valid_presets(presets).select("preset_name", *[F.col(f"weights.{c}").alias(f"w_{c}") for c in CATEGORIES])
    weights, divisor = column_weights("w_")
    return sire_summary(add_composite(scores.crossJoin(checked_broadcast(p)), weights, divisor), ["preset_name"])


def selection_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Survivors of either of two runs, with their rank and recommendations in both.

    ``change`` tells who entered, left or stayed.
    """
    run = lambda rows, name: rows.select(
        "animal_id",
        F.lit(True).alias(f"_{name}"),
        F.col("rank").alias(f"{name}_rank"),
        F.col("selection_recommended").alias(f"{name}_selected"),
        F.col("cull_recommended").alias(f"{name}_cull"),
    )
    change = F.when(F.col("_old").isNull(), "entered").when(F.col("_new").isNull(), "left").otherwise("stayed")
    return run(old, "old").join(run(new, "new"), "animal_id", "full").select(
        "animal_id", change.alias("change"), "old_rank", "new_rank", "old_selected", "new_selected", "old_cull", "new_cull"
    )


def farm_progress(kpis: DataFrame, preset: Preset, files: DataFrame) -> DataFrame:
    """Animals, scores, survivors, selected rams and culls of every farm and birth year.

    An animal counts for the farm that uploaded its current record.
    """
    weights, divisor = literal_weights(preset.weights)
    scored = add_composite(add_category_scores(kpis), weights, divisor)
    scored = scored.select("animal_id", "file_id", F.year("birth_date").alias("birth_year"), "composite_score")
    outcome = full_selection(kpis, preset).survivors.select(
        "animal_id", F.lit(True).alias("survived"), "selection_recommended", "cull_recommended"
    )
    rows = scored.join(outcome, "animal_id", "left").join(files.select("file_id", "farm_code"), "file_id", "left")
    return rows.groupBy("farm_code", "birth_year").agg(
        F.count("*").alias("animals"),
        F.avg("composite_score").alias("mean_composite"),
        F.count_if("survived").alias("survivors"),
        F.count_if("selection_recommended").alias("selected_rams"),
        F.count_if("cull_recommended").alias("culls"),
    )


def detail_records(survivors: DataFrame) -> DataFrame:
    """One nested record per survivor: scores, ranks, filters, culling, explanation."""
    return survivors.select(
        "animal_id",
        "composite_score",
        "rank",
        component_scores().alias("component_scores"),
        trait_scores(survivors).alias("trait_scores"),
        F.lit(True).alias("hard_filters_passed"),
        "soft_filter_200d",
        "soft_filter_300d",
        "soft_filter_weaning",
        "cull_recommended",
        "cull_reasons",
        explanation().alias("explanation"),
    )
