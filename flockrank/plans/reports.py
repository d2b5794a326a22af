"""Report tables: summaries of a selection run and of upload quality."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flockrank.operators import profile, scoring
from flockrank.plans.selection import SelectionResult
from flockrank.schema import CATEGORIES

RANK_BAND = 4096


def filter_summary_of(run: SelectionResult) -> DataFrame:
    s = run.survivors.agg(
        F.count(F.lit(1)).alias("survivors"),
        F.count_if("soft_filter_200d").alias("soft_200d"),
        F.count_if("soft_filter_300d").alias("soft_300d"),
        F.count_if("soft_filter_weaning").alias("soft_weaning"),
    )
    t = run.processed.agg(F.count(F.lit(1)).alias("total"))
    return t.crossJoin(s).select(
        F.col("total").cast("bigint"),
        F.col("survivors").cast("bigint"),
        (F.col("total") - F.col("survivors")).cast("bigint").alias("removed"),
        F.col("soft_200d").cast("bigint"),
        F.col("soft_300d").cast("bigint"),
        F.col("soft_weaning").cast("bigint"),
    )


def ranking_summary_of(ranked: DataFrame) -> DataFrame:
    """Score statistics, category averages and the ten best tags in rank order."""
    stats = ranked.agg(
        F.count(F.lit(1)).cast("bigint").alias("ranked"),
        F.avg("composite_score").alias("mean_composite"),
        F.stddev_samp("composite_score").alias("std_composite"),
        F.min("composite_score").alias("min_composite"),
        F.max("composite_score").alias("max_composite"),
        *[F.avg(f"{c}_score").alias(f"avg_{c}") for c in CATEGORIES],
    )
    top = scoring.top_n(ranked.select("animal_id", "rank"), 10).agg(
        F.transform(
            F.array_sort(F.collect_list(F.struct("rank", "animal_id"))), lambda x: x["animal_id"]
        ).alias("top_performers")
    )
    return stats.crossJoin(top)


def run_summary_of(run: SelectionResult) -> DataFrame:
    counts = run.survivors.agg(
        F.count(F.lit(1)).alias("survivors"),
        F.count_if(F.col("ram_rank").isNotNull()).alias("ranked_rams"),
        F.count_if("selection_recommended").alias("selected_rams"),
        F.count_if("cull_recommended").alias("culls"),
    )
    total = run.processed.agg(F.count(F.lit(1)).alias("processed"))
    return total.crossJoin(counts).select(
        F.col("processed").cast("bigint"),
        F.col("survivors").cast("bigint"),
        F.col("ranked_rams").cast("bigint"),
        F.col("selected_rams").cast("bigint"),
        F.col("culls").cast("bigint"),
        F.try_divide(F.col("survivors").cast("double"), F.col("processed")).alias("retention"),
    )


def score_histogram(scored: DataFrame, bins: int = 20) -> DataFrame:
    """Equal-width bins between the lowest and highest composite, empty bins as 0."""
    spark = scored.sparkSession
    bounds = scored.agg(F.min("composite_score").alias("_lo"), F.max("composite_score").alias("_hi"))
    width = (F.col("_hi") - F.col("_lo")) / F.lit(float(bins))

    def lower_of(k):
        return F.col("_lo") + (k - 1) * width

    x = F.col("composite_score")
    guess = F.least(F.greatest(F.floor((x - F.col("_lo")) / width) + 1, F.lit(1)), F.lit(bins)).cast("int")
    # The division can land one bin off at a boundary; settle it against the
    # same bound expressions the bin table reports.
    settled = (
        F.when(F.col("_hi") == F.col("_lo"), F.lit(1))
        .when(x < lower_of(F.col("_g")), F.col("_g") - 1)
        .when((F.col("_g") < bins) & (x >= lower_of(F.col("_g") + 1)), F.col("_g") + 1)
        .otherwise(F.col("_g"))
    )
    counts = (
        scored.select("composite_score")
        .where(x.isNotNull())
        .crossJoin(F.broadcast(bounds))
        .withColumn("_g", F.when(F.col("_hi") == F.col("_lo"), F.lit(1)).otherwise(guess))
        .withColumn("bin", settled.cast("int"))
        .groupBy("bin")
        .agg(F.count(F.lit(1)).alias("animals"))
    )
    table = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin")).crossJoin(bounds)
    table = table.select(
        "bin",
        lower_of(F.col("bin")).alias("lower"),
        F.when(F.col("bin") == bins, F.col("_hi")).otherwise(lower_of(F.col("bin") + 1)).alias("upper"),
    )
    return (
        table.join(F.broadcast(counts), "bin", "left")
        .select("bin", "lower", "upper", F.coalesce("animals", F.lit(0)).cast("bigint").alias("animals"))
        .orderBy("bin")
    )


def rank_breaks(ranked: DataFrame) -> DataFrame:
    """Adjacent pairs in (rank, tag) order where the better one scores lower.

    Rows are first reduced to one row per rank (its lowest and highest
    score and the scores of its first and last tag), which collapses ties
    map-side. Consecutive ranks are then compared inside fixed bands of
    ranks, and the last rank of a band against the first of the next band that
    has any; that step sees one row per band.
    """
    per_rank = ranked.groupBy("rank").agg(
        F.min("composite_score").alias("_min"),
        F.max("composite_score").alias("_max"),
        F.min_by("composite_score", "animal_id").alias("_first"),
        F.max_by("composite_score", "animal_id").alias("_last"),
    )
    # Tied animals share a rank and should share a score; a rank holding two
    # different scores is counted as one break.
    inside = per_rank.agg(F.count_if(F.col("_min") != F.col("_max")).alias("n"))
    banded = per_rank.withColumn("_band", F.floor(F.col("rank") / RANK_BAND))
    w = Window.partitionBy("_band").orderBy("rank")
    within = banded.withColumn("_prev_last", F.lag("_last").over(w)).agg(
        F.count_if(F.col("_prev_last") < F.col("_first")).alias("n")
    )
    edges = banded.groupBy("_band").agg(
        F.min_by("_first", "rank").alias("_first_of_band"), F.max_by("_last", "rank").alias("_last_of_band")
    )
    # Ties leave gaps in the ranks, so the band before may be any number of bands away.
    before = F.lag("_last_of_band").over(Window.orderBy("_band"))
    across = edges.withColumn("_before", before).agg(F.count_if(F.col("_before") < F.col("_first_of_band")).alias("n"))
    return inside.unionByName(within).unionByName(across).agg(F.sum("n").cast("bigint").alias("rank_breaks"))


def score_sanity(processed: DataFrame, survivors: DataFrame, lo: float = 0.0, hi: float = 1.0) -> DataFrame:
    """One row: counts, composite range, composites outside [lo, hi], rank breaks."""
    orig = processed.agg(F.count(F.lit(1)).cast("bigint").alias("original"))
    s = survivors.agg(
        F.count(F.lit(1)).cast("bigint").alias("filtered"),
        F.min("composite_score").alias("min_composite"),
        F.max("composite_score").alias("max_composite"),
        F.count_if((F.col("composite_score") < lo) | (F.col("composite_score") > hi)).cast("bigint").alias("outside_unit"),
    )
    return orig.crossJoin(s).crossJoin(rank_breaks(survivors)).select(
        "original",
        "filtered",
        (F.col("filtered") <= F.col("original")).alias("filtered_ok"),
        "min_composite",
        "max_composite",
        "outside_unit",
        "rank_breaks",
    )


def quality_by_file(classified: DataFrame) -> DataFrame:
    """Per file: lines, valid, quarantined and repeated lines, quarantined share."""
    return (
        classified.groupBy("file_id")
        .agg(
            F.max("source_file").alias("file_name"),
            F.count(F.lit(1)).alias("lines"),
            F.count_if(F.col("status") == "valid").alias("valid_lines"),
            F.count_if(F.col("status") == "quarantined").alias("quarantined_lines"),
            F.count_distinct("row_hash").alias("_hashes"),
        )
        .select(
            "file_id",
            "file_name",
            F.col("lines").cast("bigint"),
            F.col("valid_lines").cast("bigint"),
            F.col("quarantined_lines").cast("bigint"),
            (F.col("lines") - F.col("_hashes")).cast("bigint").alias("repeated_lines"),
            (F.col("quarantined_lines") / F.col("lines")).alias("share_quarantined"),
        )
    )


def declared_row_mismatch(uploads: DataFrame, files: DataFrame) -> DataFrame:
    received = uploads.groupBy("file_id").agg(F.count(F.lit(1)).alias("received_lines"))
    return (
        files.where(F.col("declared_rows").isNotNull())
        .select("file_id", "declared_rows")
        .join(received, "file_id", "left")
        .select(
            "file_id",
            "declared_rows",
            F.coalesce("received_lines", F.lit(0)).cast("bigint").alias("received_lines"),
        )
        .withColumn("difference", (F.col("received_lines") - F.col("declared_rows")).cast("bigint"))
        .where(F.col("difference") != 0)
    )


def quality_page(uploads: DataFrame, typed: DataFrame, outlier_column: str = "wt_300d") -> DataFrame:
    """The data-quality page as one long table of (section, item, value, count, share).

    Sections: totals, missing (per column), types, values (categorical
    counts), duplicates (repeated lines and repeated tags) and outliers of
    one column.
    """
    def rows(df, section, item, count=None, share=None, value=None):
        return df.select(
            F.lit(section).alias("section"),
            item.cast("string").alias("item"),
            (value if value is not None else F.lit(None)).cast("string").alias("value"),
            (count if count is not None else F.lit(None)).cast("bigint").alias("count"),
            (share if share is not None else F.lit(None)).cast("double").alias("share"),
        )

    totals = profile.table_totals(typed)
    parts = [
        rows(totals, "totals", F.lit("rows"), count=F.col("rows")),
        rows(totals, "totals", F.lit("columns"), count=F.col("columns")),
        rows(totals, "totals", F.lit("missing_cells"), count=F.col("missing_cells"), share=F.col("missing_pct")),
    ]
    miss = profile.missing_value_profile(typed)
    parts.append(rows(miss, "missing", F.col("column_name"), count=F.col("missing"), share=F.col("missing_pct")))
    types = profile.column_type_profile(typed)
    parts.append(rows(types, "types", F.col("column_name"), value=F.col("data_type")))
    vals = profile.categorical_value_counts(typed)
    parts.append(rows(vals, "values", F.col("column_name"), value=F.col("value"), count=F.col("lines")))
    dup_rows = profile.duplicate_row_count(uploads)
    parts.append(rows(dup_rows, "duplicates", F.lit("repeated_lines"), count=F.col("duplicate_rows")))
    from flockrank.operators.validation import duplicate_animal_ids

    dup_ids = duplicate_animal_ids(typed).agg(F.coalesce(F.sum("extra"), F.lit(0)).alias("n"))
    parts.append(rows(dup_ids, "duplicates", F.lit("repeated_tags"), count=F.col("n")))
    outliers = profile.iqr_outlier_rows(typed, outlier_column).agg(
        F.count(F.lit(1)).alias("n"), F.first("lower").alias("lo"), F.first("upper").alias("hi")
    )
    parts.append(
        rows(
            outliers,
            "outliers",
            F.lit(outlier_column),
            count=F.col("n"),
            value=F.concat_ws(" .. ", F.col("lo").cast("string"), F.col("hi").cast("string")),
        )
    )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def quality_by_day(classified: DataFrame) -> DataFrame:
    """Per UTC calendar day of arrival: lines, valid lines and quarantined lines."""
    day = F.date_from_unix_date(F.floor(F.unix_micros("received_at") / F.lit(86_400_000_000)).cast("int"))
    return classified.groupBy(day.alias("received_day")).agg(
        F.count(F.lit(1)).cast("bigint").alias("lines"),
        F.count_if(F.col("status") == "valid").cast("bigint").alias("valid_lines"),
        F.count_if(F.col("status") == "quarantined").cast("bigint").alias("quarantined_lines"),
    )
