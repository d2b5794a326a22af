"""From raw documents to shuffled training shards, stage by stage.

Every stage reads what the one before has kept and returns the columns of
``documents``; the last one adds the shard and the place in it.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flockrank.llm.decontamination import benchmark_matches
from flockrank.llm.hilbert_sharding import hilbert_shards
from flockrank.llm.jaccard_join import near_duplicates, small
from flockrank.llm.perplexity import quality_rules
from flockrank.llm.source_mixing import mix_sources, repeat_documents
from flockrank.plans.stages import materialize

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]
#: The columns of documents that the stages read.
READ = ("doc_id", "text", "lang", "source", "n_chars")


def apart(stage: Stage) -> Stage:
    """The stage with input columns that it does not read out of the way of those that it adds.

    They get names of their own meanwhile, so a table may have columns of any names.
    """

    @wraps(stage)
    def run_apart(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
        away = {name: f"_given_{i}" for i, name in enumerate(docs.columns) if name not in READ}
        result = stage(spark, docs.withColumnsRenamed(away), folder)
        return result.withColumnsRenamed({new: name for name, new in away.items()})

    return run_apart


@apart
def drop_low_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the word rules and lie in the perplexity band of their language."""
    return quality_rules(docs, columns=tuple(docs.columns)).filter("kept").select(*docs.columns)


@apart
def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each component of similar documents: that with the smallest id.

    Documents without words are similar to none and all stay.
    """
    ids = ["doc_id", "text_key"]
    found = materialize(near_duplicates(docs), "components")
    grouped = found.filter("n_shingles > 0").groupBy("component_id", *ids).agg(F.count("*").alias("n"))
    # Ids may be null or repeat with other texts: the text decides then.
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "text_key", "n")).alias("first")
    stays = grouped.groupBy("component_id").agg(first).select("first.doc_id", "first.text_key", "first.n")
    blank = found.filter("n_shingles = 0").select(*ids, F.lit(1).alias("n")).distinct()
    keys = materialize(stays.unionByName(blank).toDF("_id", "_key", "_n"), "stays")
    matched = docs.withColumn("_text_key", F.xxhash64("text")).join(
        small(keys), F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("_text_key") == F.col("_key"))
    )
    repeated = matched.filter("_n > 1").dropDuplicates(["_id", "_key"])
    return matched.filter("_n = 1").unionByName(repeated).select(*docs.columns)


@apart
def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without a passage of the benchmark."""
    return docs.filter(F.size(benchmark_matches(spark.read.parquet(f"{folder}/benchmark.parquet"))) == 0)


@apart
def mix_to_targets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents repeated or thinned so that their sources reach their target sizes."""
    return repeat_documents(mix_sources(docs)).select(*docs.columns)


def cut_into_shards(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with their shard and slot in the Hilbert order of their metadata."""
    return hilbert_shards(docs)


STAGES = [
    ("quality rules", drop_low_quality),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mixing", mix_to_targets),
    ("sharding", cut_into_shards),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the ``documents`` table of a folder; each result is stored before the next stage."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
