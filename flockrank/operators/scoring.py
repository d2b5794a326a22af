"""Category scores, weighted composites, rankings and per-animal explanations."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flockrank.functions.numeric import row_mean
from flockrank.operators.ranking import add_rank
from flockrank.schema import CATEGORIES, RAW_TRAITS_BY_CATEGORY, TRAIT_MAP_FIELDS

SCORE_COLUMNS = tuple(f"{c}_score" for c in CATEGORIES)
# Explanation thresholds on category scores.
STRENGTH_ABOVE = 0.7
WEAKNESS_BELOW = 0.3
# Advice given when a category score is below WEAKNESS_BELOW, in order.
RECOMMENDATIONS = (
    ("growth", "Focus on improving growth performance"),
    ("health", "Address health issues"),
    ("reproduction", "Improve reproductive performance"),
)
TOP_SELECTION = 10


def add_category_scores(kpis: DataFrame) -> DataFrame:
    """growth, wool and reproduction as row means of raw traits (0 when none).

    health_score and temperament_score are the indicator columns already on
    the table and may be null.
    """
    cols = {
        f"{cat}_score": F.coalesce(row_mean([F.col(t) for t in traits]), F.lit(0.0))
        for cat, traits in RAW_TRAITS_BY_CATEGORY.items()
    }
    return kpis.withColumns(cols)


def add_raw_scores(records: DataFrame) -> DataFrame:
    """Scores of typed records with no derived indicators (quick analysis).

    growth 0, wool = greasy fleece weight, reproduction = lambs weaned,
    health = mean of (5 - footrot, 5 - dag), temperament = temperament;
    every null becomes 0.
    """
    c = F.col
    return records.withColumns(
        {
            "growth_score": F.lit(0.0),
            "wool_score": F.coalesce(c("gfw"), F.lit(0.0)),
            "reproduction_score": F.coalesce(c("lambs_weaned"), F.lit(0.0)),
            "health_score": F.coalesce(row_mean([5 - c("footrot_score"), 5 - c("dag_score")]), F.lit(0.0)),
            "temperament_score": F.coalesce(c("temperament").cast("double"), F.lit(0.0)),
        }
    )


def composite(weights: Mapping[str, Column], divisor: Column) -> Column:
    """Sum of weight * category score (null adds 0) over the fixed divisor."""
    total = F.lit(0.0)
    for cat in CATEGORIES:
        total = total + F.coalesce(F.col(f"{cat}_score") * F.coalesce(weights[cat], F.lit(0.0)), F.lit(0.0))
    return F.try_divide(total, divisor)


def literal_weights(weights: Mapping[str, float | None]) -> tuple[dict[str, Column], Column]:
    """Preset weights as literal columns, and the sum of the positive ones."""
    cols = {c: F.lit(weights.get(c)).cast("double") for c in CATEGORIES}
    pos = sum(float(w) for w in weights.values() if w is not None and float(w) > 0)
    return cols, F.lit(pos)


def column_weights(prefix: str = "w_") -> tuple[dict[str, Column], Column]:
    """Preset weights read from joined columns ``{prefix}{category}``."""
    cols = {c: F.col(f"{prefix}{c}") for c in CATEGORIES}
    pos = F.lit(0.0)
    for c in CATEGORIES:
        pos = pos + F.when(F.col(f"{prefix}{c}") > 0, F.col(f"{prefix}{c}")).otherwise(F.lit(0.0))
    return cols, pos


def add_composite(df: DataFrame, weights: Mapping[str, Column], divisor: Column) -> DataFrame:
    return df.withColumn("composite_score", composite(weights, divisor))


def rank_survivors(df: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Global competition rank by composite score, best first."""
    return add_rank(df, "composite_score", "rank", group_cols)


def rank_rams(df: DataFrame, group_cols: Sequence[str] = (), top: int = TOP_SELECTION) -> DataFrame:
    """Rams only, ranked among themselves; the best ``top`` recommended, ties included."""
    rams = df.where(F.col("sex") == "Ram")
    return add_rank(rams, "composite_score", "ram_rank", group_cols).withColumn(
        "selection_recommended", F.col("ram_rank") <= top
    )


def top_n(ranked: DataFrame, n: int = 20) -> DataFrame:
    """First n rows by rank, then tag (a bounded top-k, reduced per partition)."""
    return ranked.orderBy(F.col("rank").asc(), F.col("animal_id").asc()).limit(n)


def trait_scores(df: DataFrame, traits: Sequence[str] = TRAIT_MAP_FIELDS) -> Column:
    """Map of trait name -> value over the traits the animal has."""
    present = [t for t in traits if t in df.columns]
    entries = F.array(*[F.struct(F.lit(t).alias("k"), F.col(t).cast("double").alias("v")) for t in present])
    kept = F.filter(entries, lambda e: e["v"].isNotNull())
    return F.map_from_entries(kept)


def component_scores() -> Column:
    entries = F.array(*[F.struct(F.lit(c).alias("k"), F.col(f"{c}_score").cast("double").alias("v")) for c in CATEGORIES])
    return F.map_from_entries(F.filter(entries, lambda e: e["v"].isNotNull()))


def explanation() -> Column:
    """Strengths, weaknesses and advice from the category scores."""
    strengths = F.array_compact(
        F.array(*[F.when(F.col(f"{c}_score") > STRENGTH_ABOVE, F.lit(f"Strong {c} performance")) for c in CATEGORIES])
    )
    weaknesses = F.array_compact(
        F.array(*[F.when(F.col(f"{c}_score") < WEAKNESS_BELOW, F.lit(f"Poor {c} performance")) for c in CATEGORIES])
    )
    advice = F.array_compact(
        F.array(*[F.when(F.col(f"{c}_score") < WEAKNESS_BELOW, F.lit(text)) for c, text in RECOMMENDATIONS])
    )
    return F.struct(strengths.alias("strengths"), weaknesses.alias("weaknesses"), advice.alias("recommendations"))
