"""The corpus jobs as functions of a session and the folder that holds the tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flockrank.llm.chunk_dedup import remove_repeated_chunks
from flockrank.llm.cotraining import quality_scores
from flockrank.llm.decontamination import benchmark_matches
from flockrank.llm.hilbert_sharding import hilbert_shards
from flockrank.llm.jaccard_join import near_duplicates
from flockrank.llm.lexical_search import search
from flockrank.llm.masked_lm import pseudo_likelihood
from flockrank.llm.perplexity import quality_rules
from flockrank.llm.source_divergence import source_divergence
from flockrank.llm.source_mixing import mix_sources
from flockrank.llm.suffix_dedup import remove_repeated_strings
from flockrank.llm.url_templates import url_verdicts

URL_RULES = {
    "org/": "allow",
    "example.org/es/": "block",
    "example.org/en/1": "block",
    "com/fr/": "allow",
    "com/de/": "block",
}


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def perplexity_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Word statistics, perplexity and verdict of every document."""
    return quality_rules(table(spark, folder, "documents"))


def curve_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and slot of every document in the Hilbert order of its metadata."""
    text = F.encode(F.coalesce("text", F.lit("")), "utf-8")
    sized = table(spark, folder, "documents").select(
        "doc_id", "lang", "source", "n_chars", (F.length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32")
    )
    placed = hilbert_shards(sized, tie_breakers=("text_crc32", "doc_id"))
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that the mix takes from every document, repeats counted."""
    mixed = mix_sources(table(spark, folder, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def shingle_components(spark: SparkSession, folder: str) -> DataFrame:
    """Component of every document under links of similar shingle sets."""
    return near_duplicates(table(spark, folder, "documents")).select("doc_id", "n_shingles", "component_id")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the benchmark regions found in it."""
    matches = benchmark_matches(table(spark, folder, "benchmark"))
    found = table(spark, folder, "documents").select("doc_id", matches.alias("matches"))
    return found.select("doc_id", (F.size("matches") > 0).alias("contaminated"), "matches")


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Rule and verdict of every page's url."""
    pages = url_verdicts(table(spark, folder, "pages").select("page_id", "url"), URL_RULES)
    return pages.select("page_id", "host", "path", "rule", "verdict")


def chunk_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document once repeated chunks are removed."""
    cleaned = remove_repeated_chunks(table(spark, folder, "documents").select("doc_id", "text"))
    return cleaned.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("text", 256).alias("kept_sha256"))


def masked_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Pseudo-log-likelihood of every document."""
    return pseudo_likelihood(table(spark, folder, "documents").select("doc_id", "lang", "text")).drop("text")


def cotrained_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Chance of every document to be good: of high quality and not toxic."""
    good = (F.col("quality") == 1) & (F.col("toxic") == 0)
    labels = table(spark, folder, "labels").select("doc_id", good.cast("int").alias("label"))
    return quality_scores(table(spark, folder, "documents"), labels).select("doc_id", "text_score", "page_score", "score", "kept")


def suffix_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the 100-byte strings that occur earlier."""
    return remove_repeated_strings(table(spark, folder, "documents"))


def source_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Distances between the sources of every language, and the terms typical of each."""
    return source_divergence(table(spark, folder, "documents"))


def benchmark_search(spark: SparkSession, folder: str) -> DataFrame:
    """The best documents for every benchmark item."""
    return search(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
