"""Contemporary groups: animals of one management group born close together.

Per management group the distinct birth dates are walked in order: the
first date opens cohort 1 and anchors it, a later date joins the open cohort
while it lies at most ``window_days`` after the anchor, else it opens the
next cohort anchored at itself. No window function expresses an anchored
(non-sliding) window, so the walk is a fold over the sorted distinct dates
of each group. The fold only sees distinct dates, which are bounded by the
calendar span of the data rather than by the number of animals, so a huge
management group is no hot spot: its rows are reduced to dates map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

COHORT_COLUMNS = ("contemporary_group", "cohort_anchor", "cohort_no")


def cohort_table(animals: DataFrame, window_days: int = 30, group_col: str = "mgmt_group", date_col: str = "birth_date") -> DataFrame:
    """One row per (group, date) present: cohort number, label and anchor date."""
    dates = (
        animals.where(F.col(group_col).isNotNull() & F.col(date_col).isNotNull())
        .groupBy(group_col)
        .agg(F.array_sort(F.collect_set(date_col)).alias("_dates"))
    )
    empty = F.array().cast("array<date>")
    anchors = F.aggregate(
        "_dates",
        empty,
        lambda acc, d: F.when(
            (F.size(acc) == 0) | (F.datediff(d, F.element_at(acc, -1)) > F.lit(window_days)),
            F.concat(acc, F.array(d)),
        ).otherwise(acc),
    )
    return (
        dates.withColumn("_anchors", anchors)
        .select(group_col, "_anchors", F.explode("_dates").alias(date_col))
        .withColumn("cohort_no", F.size(F.filter("_anchors", lambda a: a <= F.col(date_col))))
        .select(
            group_col,
            date_col,
            F.concat(F.col(group_col), F.lit("_G"), F.col("cohort_no").cast("string")).alias("contemporary_group"),
            F.element_at("_anchors", F.col("cohort_no")).alias("cohort_anchor"),
            "cohort_no",
        )
    )


def assign_cohorts(animals: DataFrame, window_days: int = 30, keep_number: bool = False) -> DataFrame:
    """The animals with ``contemporary_group`` and ``cohort_anchor`` added.

    Animals with no group or no birth date get nulls. The (group, date)
    table is joined back on both keys; its size is bounded by groups times
    calendar days, and adaptive execution broadcasts it when it is small.
    """
    table = cohort_table(animals, window_days)
    out = animals.join(table, ["mgmt_group", "birth_date"], "left")
    cols = list(animals.columns) + ["contemporary_group", "cohort_anchor"] + (["cohort_no"] if keep_number else [])
    return out.select(*cols)


def anchored_cohorts(clean: DataFrame, window_days: int = 30) -> DataFrame:
    return assign_cohorts(clean, window_days).select(
        "animal_id", "mgmt_group", "birth_date", "contemporary_group", "cohort_anchor"
    )


def compose_group_key(df: DataFrame) -> DataFrame:
    """Contemporary-group key from management group, season, birth and rearing type."""
    parts = [F.when(F.col(c) != F.lit(""), F.col(c)) for c in ("mgmt_group", "season", "birth_type", "rear_type")]
    key = F.concat_ws("_", *parts)
    return df.select("animal_id", F.when(key != F.lit(""), key).alias("group_key"))


def cohort_statistics(cohorts: DataFrame) -> DataFrame:
    """Per contemporary group: management group, anchor, size and birth-date span."""
    return (
        cohorts.where(F.col("contemporary_group").isNotNull())
        .groupBy("contemporary_group")
        .agg(
            F.first("mgmt_group").alias("mgmt_group"),
            F.min("cohort_anchor").alias("cohort_anchor"),
            F.count(F.lit(1)).alias("animals"),
            F.min("birth_date").alias("first_birth"),
            F.max("birth_date").alias("last_birth"),
        )
    )


def cohort_size_distribution(stats: DataFrame) -> DataFrame:
    return stats.groupBy(F.col("animals").alias("cohort_size")).agg(F.count(F.lit(1)).alias("cohorts"))


def cohort_sanity(cohorts: DataFrame, small: int = 3, large: int = 50) -> DataFrame:
    """One row: group count, size range and mean, small and large groups, unassigned animals."""
    sizes = cohorts.groupBy("contemporary_group").agg(F.count(F.lit(1)).alias("n"))
    assigned = F.col("contemporary_group").isNotNull()
    return sizes.agg(
        F.count_if(assigned).alias("cohorts"),
        F.min(F.when(assigned, F.col("n"))).alias("min_size"),
        F.max(F.when(assigned, F.col("n"))).alias("max_size"),
        F.avg(F.when(assigned, F.col("n")).cast("double")).alias("avg_size"),
        F.count_if(assigned & (F.col("n") < small)).alias("small_cohorts"),
        F.count_if(assigned & (F.col("n") > large)).alias("large_cohorts"),
        F.coalesce(F.sum(F.when(~assigned, F.col("n"))), F.lit(0)).alias("unassigned"),
    ).select(
        F.col("cohorts").cast("bigint"),
        F.col("min_size").cast("bigint"),
        F.col("max_size").cast("bigint"),
        "avg_size",
        F.col("small_cohorts").cast("bigint"),
        F.col("large_cohorts").cast("bigint"),
        F.col("unassigned").cast("bigint"),
    )


def merge_suggestions(stats: DataFrame, min_size: int = 5) -> DataFrame:
    """Per management group with two or more small groups: the two lowest-numbered ones."""
    small = stats.where(F.col("animals") < min_size).withColumn(
        "_no", F.regexp_extract("contemporary_group", r"_G([0-9]+)$", 1).cast("int")
    )
    ranked = small.groupBy("mgmt_group").agg(
        F.count(F.lit(1)).alias("_small"),
        F.array_sort(F.collect_list(F.struct("_no", "contemporary_group", "animals"))).alias("_all"),
    )
    # collect_list sees only undersized groups of one management group; the
    # two lowest are kept.
    return ranked.where(F.col("_small") >= 2).select(
        "mgmt_group",
        F.col("_all")[0]["contemporary_group"].alias("cohort_a"),
        F.col("_all")[1]["contemporary_group"].alias("cohort_b"),
        (F.col("_all")[0]["animals"] + F.col("_all")[1]["animals"]).cast("bigint").alias("combined_size"),
    )


def apply_merges(cohorts: DataFrame, stats: DataFrame, suggestions: DataFrame) -> DataFrame:
    """Every animal with its group after the suggested merges, and that group's size.

    Both groups of a suggestion take the label of the first. Animals without a
    group keep none; they stay out of the join, where they would share one key.
    """
    pair = F.explode(F.array("cohort_a", "cohort_b")).alias("contemporary_group")
    merges = suggestions.select(pair, F.col("cohort_a").alias("_label"), F.col("combined_size").alias("_size"))
    labels = stats.select("contemporary_group", "animals").join(merges, "contemporary_group", "left").select(
        "contemporary_group",
        F.coalesce("_label", "contemporary_group").alias("merged_group"),
        F.col("_label").isNotNull().alias("merged"),
        F.coalesce("_size", "animals").cast("bigint").alias("merged_size"),
    )
    animals = cohorts.select("animal_id", "mgmt_group", "contemporary_group")
    grouped = animals.where(F.col("contemporary_group").isNotNull()).join(labels, "contemporary_group")
    alone = animals.where(F.col("contemporary_group").isNull()).withColumns(
        {"merged_group": F.lit(None).cast("string"), "merged": F.lit(False), "merged_size": F.lit(None).cast("bigint")}
    )
    return grouped.unionByName(alone).select(
        "animal_id", "mgmt_group", "contemporary_group", "merged_group", "merged", "merged_size"
    )
