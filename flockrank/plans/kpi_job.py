"""KPI job: clean the current animals, assign groups, derive indicators, summarize."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flockrank.operators.clean import outlier_report, pre_winsor, winsorize
from flockrank.operators.kpis import metrics_summary
from flockrank.plans.stages import current_from_uploads, kpis_from_clean


def run_kpi_job(spark: SparkSession, uploads: DataFrame, out: str, window_days: int = 30) -> dict[str, str]:
    """Write the cleaned table, the cleaning report, the KPI table and its summary.

    Each table is read back from storage before the next step uses it, so
    the KPI table is built from the written cleaned table, not by re-running
    the cleaning.
    """
    paths = {
        "clean": f"{out}/clean_animals",
        "cleaning_report": f"{out}/cleaning_report",
        "kpis": f"{out}/animal_kpis",
        "summary": f"{out}/metrics_summary",
    }
    staged = pre_winsor(current_from_uploads(uploads))
    winsorize(staged).write.parquet(paths["clean"])
    clean = spark.read.parquet(paths["clean"])
    # The report needs the values before clipping, so it is computed from
    # the clamped table, which is cheap to rebuild from the uploads.
    outlier_report(staged).write.parquet(paths["cleaning_report"])
    kpis_from_clean(clean, window_days).write.parquet(paths["kpis"])
    metrics_summary(spark.read.parquet(paths["kpis"])).write.parquet(paths["summary"])
    return paths
