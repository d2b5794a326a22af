"""Column vocabulary of the animal-record tables.

Every operator in the package refers to columns through the names defined
here, so the lists below are the single place that says which fields an
upload line carries, how each is typed once parsed, and which traits feed
each scoring category.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 26 business fields of an upload line, in file order.
UPLOAD_FIELDS = (
    "animal_id", "sex", "birth_date", "sire_id", "dam_id", "mgmt_group",
    "wt_birth", "wt_100d", "wt_wean", "wt_200d", "wt_300d",
    "preg_scan", "lambs_born", "lambs_weaned", "fec_count",
    "footrot_score", "dag_score", "gfw", "micron", "staple_len",
    "temperament", "cull_flag", "cull_reason",
    "birth_type", "rear_type", "season",
)

# Landing columns that accompany the business fields of every line.
LANDING_FIELDS = ("record_id", "file_id", "line_no", "received_at")

# Parsed types of the business fields.
TEXT_FIELDS = (
    "animal_id", "sire_id", "dam_id", "mgmt_group", "cull_reason",
    "birth_type", "rear_type", "season",
)
DOUBLE_FIELDS = (
    "wt_birth", "wt_100d", "wt_wean", "wt_200d", "wt_300d",
    "preg_scan", "lambs_born", "lambs_weaned", "fec_count",
    "gfw", "micron", "staple_len",
)
INT_FIELDS = ("footrot_score", "dag_score", "temperament", "cull_flag")
DATE_FIELDS = ("birth_date",)
NUMERIC_FIELDS = DOUBLE_FIELDS + INT_FIELDS

# Column order of a typed animal record (one parsed upload line).
RECORD_COLUMNS = (
    "record_id", "file_id", "animal_id", "sex", "birth_date", "sire_id",
    "dam_id", "mgmt_group", "wt_birth", "wt_100d", "wt_wean", "wt_200d",
    "wt_300d", "preg_scan", "lambs_born", "lambs_weaned", "fec_count",
    "footrot_score", "dag_score", "gfw", "micron", "staple_len",
    "temperament", "cull_flag", "cull_reason", "birth_type", "rear_type",
    "season", "received_at",
)


def _type_of(name: str) -> T.DataType:
    if name in ("record_id", "file_id"):
        return T.LongType()
    if name == "received_at":
        return T.TimestampType()
    if name in DATE_FIELDS:
        return T.DateType()
    if name in DOUBLE_FIELDS:
        return T.DoubleType()
    if name in INT_FIELDS:
        return T.IntegerType()
    return T.StringType()


RECORD_SCHEMA = T.StructType([T.StructField(c, _type_of(c), True) for c in RECORD_COLUMNS])

# Raw landing schema: every business field arrives as text.
UPLOAD_SCHEMA = T.StructType(
    [
        T.StructField("record_id", T.LongType(), False),
        T.StructField("file_id", T.LongType(), False),
        T.StructField("line_no", T.IntegerType(), False),
    ]
    + [T.StructField(c, T.StringType(), True) for c in UPLOAD_FIELDS]
    + [T.StructField("received_at", T.TimestampType(), False)]
)

# Fields an animal record must have, and the ones it may have.
REQUIRED_FIELDS = ("animal_id", "sex", "birth_date", "mgmt_group")
OPTIONAL_FIELDS = (
    "sire_id", "dam_id", "wt_birth", "wt_100d", "wt_wean", "wt_200d",
    "wt_300d", "preg_scan", "lambs_born", "lambs_weaned", "fec_count",
    "footrot_score", "dag_score", "gfw", "micron", "staple_len",
    "temperament", "cull_flag", "cull_reason",
)

# Valid sex codes after normalization.
SEX_CODES = ("Ewe", "Ram", "Wether")
# Synonyms mapped to sex codes while cleaning.
SEX_SYNONYMS = {"Female": "Ewe", "Male": "Ram", "Castrated": "Wether"}

# Live weights and fleece weight: negative values are impossible.
WEIGHT_FIELDS = ("wt_birth", "wt_100d", "wt_wean", "wt_200d", "wt_300d", "gfw")
# Traits clipped to their 1.5 IQR fences while cleaning.
WINSORIZED_FIELDS = (
    "wt_birth", "wt_100d", "wt_wean", "wt_200d", "wt_300d",
    "fec_count", "gfw", "micron", "staple_len",
)

CATEGORIES = ("growth", "wool", "reproduction", "health", "temperament")

# Traits standardized within contemporary groups, by category.
STD_TRAITS_BY_CATEGORY = {
    "growth": ("wt_200d", "wt_300d", "adg_100_200d", "adg_200_300d"),
    "wool": ("gfw", "cfw", "micron", "staple_len"),
    "reproduction": ("weaning_rate", "lambs_weaned"),
    "health": ("fec_count", "footrot_score", "dag_score"),
    "temperament": ("temperament",),
}
STD_TRAITS = tuple(t for c in CATEGORIES for t in STD_TRAITS_BY_CATEGORY[c])

# Derived indicators reported by the metric statistics.
METRICS = (
    "adg_100_200d", "adg_200_300d", "adg_birth_200d", "cfw", "micron_score",
    "staple_len_score", "weaning_rate", "pregnancy_success",
    "reproductive_efficiency", "fec_score", "health_score",
    "temperament_score", "bse_pass", "wt_200d_adj", "wt_300d_adj",
)

# Raw-unit traits averaged into each category score.
RAW_TRAITS_BY_CATEGORY = {
    "growth": ("adg_100_200d", "adg_200_300d", "wt_200d_adj", "wt_300d_adj"),
    "wool": ("gfw", "cfw", "micron_score", "staple_len_score"),
    "reproduction": ("weaning_rate", "lambs_weaned", "pregnancy_success"),
}

# Traits shown in an animal's trait-score map, in display order.
TRAIT_MAP_FIELDS = (
    "adg_100_200d", "adg_200_300d", "wt_200d_adj", "wt_300d_adj", "gfw",
    "cfw", "micron_score", "staple_len_score", "weaning_rate",
    "lambs_weaned", "pregnancy_success", "fec_score", "footrot_score",
    "dag_score", "temperament",
)
