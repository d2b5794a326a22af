"""Selection presets: named thresholds and category weights.

The preset table is configuration, a handful of rows that does not grow
with the animal data. Single-preset jobs read their one row as driver-side
settings; multi-preset jobs join the (size-checked) table to the animals.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flockrank.schema import CATEGORIES

KNOWN_METHODS = ("percentile", "zscore")
WEIGHT_TOLERANCE = 0.001
# Largest preset table joined to the animals by broadcast.
MAX_BROADCAST_PRESETS = 10_000

THRESHOLD_FIELDS = (
    "min_birth_weight",
    "max_footrot_score",
    "max_dag_score",
    "min_weaning_weight",
    "max_micron",
    "bse_pass_required",
)


@dataclass(frozen=True)
class Preset:
    """One selection setting as plain values."""

    name: str
    window_days: int = 30
    normalization_method: str = "percentile"
    min_birth_weight: float | None = None
    max_footrot_score: int | None = None
    max_dag_score: int | None = None
    min_weaning_weight: float | None = None
    max_micron: float | None = None
    bse_pass_required: bool | None = None
    weights: dict = field(default_factory=dict)
    trait_weights: tuple = ()

    def weight(self, category: str) -> float:
        w = self.weights.get(category)
        return 0.0 if w is None else float(w)

    def positive_weight_total(self) -> float:
        return sum(self.weight(c) for c in CATEGORIES if self.weight(c) > 0)


def load_preset(presets: DataFrame, name: str) -> Preset:
    """The named preset row as a :class:`Preset` (one row read on the driver)."""
    rows = presets.where(F.col("preset_name") == name).limit(2).collect()
    if not rows:
        raise KeyError(f"unknown preset: {name}")
    r = rows[0].asDict(recursive=True)
    weights = r.get("weights") or {}
    trait_weights = tuple(
        (t.get("category"), t.get("trait"), t.get("weight")) for t in (r.get("trait_weights") or [])
    )
    return Preset(
        name=r["preset_name"],
        window_days=r.get("window_days") if r.get("window_days") is not None else 30,
        normalization_method=r.get("normalization_method") or "percentile",
        min_birth_weight=r.get("min_birth_weight"),
        max_footrot_score=r.get("max_footrot_score"),
        max_dag_score=r.get("max_dag_score"),
        min_weaning_weight=r.get("min_weaning_weight"),
        max_micron=r.get("max_micron"),
        bse_pass_required=r.get("bse_pass_required"),
        weights={c: weights.get(c) for c in CATEGORIES},
        trait_weights=trait_weights,
    )


def list_presets(presets: DataFrame) -> DataFrame:
    return presets.select(
        "preset_name",
        "description",
        "window_days",
        "normalization_method",
        *[F.col(f"weights.{c}").alias(c) for c in CATEGORIES],
    )


def validate_presets(presets: DataFrame) -> DataFrame:
    """Per preset: weight sum, error codes, validity and normalized weights."""
    ws = [F.col(f"weights.{c}") for c in CATEGORIES]
    total = ws[0]
    for w in ws[1:]:
        total = total + w
    any_null = F.lit(False)
    for w in ws:
        any_null = any_null | w.isNull()
    errors = F.array_sort(
        F.array_compact(
            F.array(
                F.when(any_null, F.lit("null_weight")),
                F.when(F.abs(F.col("weight_sum") - 1.0) > WEIGHT_TOLERANCE, F.lit("weights_sum")),
                F.when(
                    ~F.coalesce(F.col("normalization_method").isin(*KNOWN_METHODS), F.lit(False)),
                    F.lit("unknown_method"),
                ),
            )
        )
    )
    out = presets.withColumn("weight_sum", total).withColumn("errors", errors)
    return out.select(
        "preset_name",
        "weight_sum",
        (F.size("errors") == 0).alias("valid"),
        "errors",
        *[
            F.when(F.col("weight_sum") > 0, F.col(f"weights.{c}") / F.col("weight_sum")).alias(f"norm_{c}")
            for c in CATEGORIES
        ],
    )


def valid_presets(presets: DataFrame) -> DataFrame:
    """Preset rows whose weights and method pass validation."""
    ok = validate_presets(presets).where("valid").select("preset_name")
    return presets.join(ok, "preset_name", "left_semi")


def config_rows(presets: DataFrame, name: str) -> DataFrame:
    """The named preset as (setting, value) text rows."""
    one = presets.where(F.col("preset_name") == name)
    settings = [
        ("preset_name", F.col("preset_name")),
        ("window_days", F.col("window_days")),
        ("normalization_method", F.col("normalization_method")),
        ("min_birth_weight", F.col("min_birth_weight")),
        ("max_footrot_score", F.col("max_footrot_score")),
        ("max_dag_score", F.col("max_dag_score")),
        ("min_weaning_weight", F.col("min_weaning_weight")),
        ("max_micron", F.col("max_micron")),
        ("bse_pass_required", F.col("bse_pass_required")),
    ] + [(f"weight_{c}", F.col(f"weights.{c}")) for c in CATEGORIES]
    return one.select(
        F.explode(
            F.array(*[F.struct(F.lit(k).alias("setting"), v.cast("string").alias("value")) for k, v in settings])
        ).alias("_s")
    ).select("_s.*")


def checked_broadcast(presets: DataFrame) -> DataFrame:
    """The preset table marked for broadcast after checking its row count."""
    n = presets.count()
    if n > MAX_BROADCAST_PRESETS:
        return presets
    return F.broadcast(presets)
