"""The shared front of every job: typed lines -> current animals -> clean -> KPIs."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame

from flockrank.operators.clean import clean_animals
from flockrank.operators.coerce import coerce_to_schema
from flockrank.operators.cohorts import assign_cohorts
from flockrank.operators.current import current_animals
from flockrank.operators.kpis import KPI_INPUTS, add_kpis
from flockrank.schema import RECORD_COLUMNS
from flockrank.stored import discard, materialize

__all__ = ["animal_kpis", "clean_from_uploads", "current_from_uploads", "discard", "kpis_from_clean", "materialize", "typed_lines"]

ANIMAL_KPI_COLUMNS = RECORD_COLUMNS + ("contemporary_group",) + tuple(KPI_INPUTS)
LINE_KEYS = ("animal_id", "received_at", "record_id")  # tell which line of a tag is the newest
GROUP_FIELDS = ("mgmt_group", "birth_date")  # decide the contemporary group


def typed_lines(uploads: DataFrame) -> DataFrame:
    return coerce_to_schema(uploads)


def current_from_uploads(uploads: DataFrame, columns: Collection[str] = RECORD_COLUMNS) -> DataFrame:
    """The current record of each animal: its key columns and those of the others that are asked for."""
    lines = coerce_to_schema(uploads).select(*[c for c in RECORD_COLUMNS if c in {*columns, *LINE_KEYS}])
    return current_animals(lines)


def clean_from_uploads(uploads: DataFrame, approx: bool = False) -> DataFrame:
    return clean_animals(current_from_uploads(uploads), approx=approx)


def kpis_from_clean(clean: DataFrame, window_days: int = 30, columns: Collection[str] = ANIMAL_KPI_COLUMNS) -> DataFrame:
    with_groups = assign_cohorts(clean, window_days)
    return add_kpis(with_groups, columns).select(*[c for c in ANIMAL_KPI_COLUMNS if c in columns])


def animal_kpis(
    uploads: DataFrame, window_days: int = 30, approx: bool = False, columns: Collection[str] = ANIMAL_KPI_COLUMNS
) -> DataFrame:
    """Clean current animals with contemporary groups and derived indicators.

    ``columns`` names those that the caller reads. The records are shuffled and
    stored on the way, which hides from the optimizer what is read later; so
    fields that no such column depends on are left out from the first step on.
    """
    unknown = set(columns) - set(ANIMAL_KPI_COLUMNS)
    if unknown:
        raise ValueError(f"unknown columns: {', '.join(sorted(unknown))}")
    fields = {*columns, *GROUP_FIELDS}.union(*[KPI_INPUTS[c] for c in columns if c in KPI_INPUTS])
    clean = clean_animals(current_from_uploads(uploads, fields), approx=approx)
    return kpis_from_clean(clean, window_days, columns)
