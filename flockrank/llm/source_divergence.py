"""How far the word use of the sources of each language lies apart."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flockrank.plans.stages import materialize

TERM = re.compile(rb"[^\x00-\x40\x5b-\x60\x7b-\x7f]+")
MIN_DOCUMENTS = 30
TOP_TERMS = 50
SMOOTHING = 5
HELD_TERMS = 1 << 19  # counts that a task holds before it passes them on


def term_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences and documents of every term by language and source, summed over stretches of rows."""

    def passed_on() -> pa.RecordBatch:
        rows = [(*group, term, n, in_documents[group][term]) for group, terms in occurrences.items() for term, n in terms.items()]
        lang, source, term, n, documents = zip(*rows) if rows else [()] * 5
        return pa.record_batch(
            {"lang": pa.array(lang, pa.string()), "source": pa.array(source, pa.string()),
             "term": pa.array(term, pa.binary()).cast(pa.string()), "n": pa.array(n, pa.int64()), "documents": pa.array(documents, pa.int64())}
        )

    occurrences, in_documents = defaultdict(Counter), defaultdict(Counter)
    for batch in batches:
        texts = batch["text"].cast(pa.binary())
        for lang, source, text in zip(batch["lang"].to_pylist(), batch["source"].to_pylist(), texts):
            terms = TERM.findall(text.as_py().lower())
            occurrences[lang, source].update(terms)
            in_documents[lang, source].update(set(terms))
            if sum(map(len, occurrences.values())) > HELD_TERMS:
                yield passed_on()
                occurrences.clear()
                in_documents.clear()
    yield passed_on()


def smoothed_share(counts: np.ndarray, total: int) -> np.ndarray:
    """1 + floor(10^9 * counts / total), by long division in steps of three digits, so that nothing overflows."""
    share, rest = counts // total, counts % total
    for _ in range(3):
        share, rest = share * 1000 + rest * 1000 // total, rest * 1000 % total
    return share + 1


def block_distances(totals: dict[str, dict[str, int]], kept: dict[str, int]):
    """A function from blocks of the ordered vocabulary to distances of sources and terms.

    Every batch is a block. A source's counts in it become runs of equal
    counts; for two sources the places where either's run begins cut the block
    into stretches on which both are constant, so one difference serves all
    terms of a stretch.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs = np.asarray(batch["lang"].to_pylist(), dtype=object)
            for lang in dict.fromkeys(langs):
                block = batch.filter(pa.array(langs == lang))
                yield from distances(lang, block["term"].to_pylist(), block["counts"])

    def distances(lang: str, terms: list[str], counts: pa.Array) -> Iterator[pa.RecordBatch]:
        places = np.repeat(np.arange(len(terms)), np.diff(counts.offsets.to_numpy()))
        entries = counts.flatten()
        sources, n = np.asarray(entries.field("source").to_pylist(), dtype=object), entries.field("n").to_numpy()
        smoothing = SMOOTHING * kept[lang]
        whole = np.zeros(len(terms), dtype=np.int64)
        np.add.at(whole, places, n)
        usual = smoothed_share(whole + SMOOTHING, sum(totals[lang].values()) + smoothing)

        rows, runs = [], {}
        for source, total in totals[lang].items():
            column = np.zeros(len(terms), dtype=np.int64)
            own = sources == source
            column[places[own]] = n[own]
            begin = np.flatnonzero(np.diff(column, prepend=-1))
            share = smoothed_share(column[begin] + SMOOTHING, total + smoothing)
            runs[source] = begin, share
            above = np.repeat(share, np.diff(begin, append=len(terms))) - usual
            rows += [(source, "term", terms[i], int(above[i])) for i in np.flatnonzero((column > 0) & (above > 0))]
        for (a, (begin_a, share_a)), (b, (begin_b, share_b)) in combinations(runs.items(), 2):
            cuts = np.union1d(begin_a, begin_b)
            apart = np.abs(share_a[np.searchsorted(begin_a, cuts, "right") - 1] - share_b[np.searchsorted(begin_b, cuts, "right") - 1])
            value = int(apart @ np.diff(cuts, append=len(terms)))
            rows += [(a, "pair", b, value), (b, "pair", a, value)]
        if rows:
            yield pa.record_batch([pa.array([lang] * len(rows)), *map(pa.array, zip(*rows))], names=["lang", "source", "part", "item", "value"])

    return run


def source_divergence(docs: DataFrame) -> DataFrame:
    """Distances between the sources of each language, and each source's most typical terms.

    Terms are runs of letters, A to Z lower-cased; a language's vocabulary are
    the terms in at least 30 of its documents. A term's share in a source is
    smoothed by 5 occurrences for every term. Returns (lang, source, part,
    item, value, rank): part ``pair`` has the summed differences of the shares
    to every other source of the language, part ``term`` the 50 terms whose
    share lies furthest above that in the whole language, in billionths.

    The vocabulary is sorted by its counts in the sources, so that equal counts
    stand together, and is worked on in blocks as runs of equal counts. The
    result has a row for each pair of sources, so the totals of all sources
    (collected here) are small beside it.

    Null texts, languages and sources count as empty ones. Repeated rows count
    each time. A source without terms still has its distances; where a language
    has no vocabulary they are 0. Ties are ranked by the item. Further columns
    are ignored; an empty table gives no rows.
    """
    docs = docs.select(*(F.coalesce(c, F.lit("")).alias(c) for c in ("text", "lang", "source")))
    counted = docs.mapInArrow(term_counts, "lang string, source string, term string, n long, documents long")
    # Dealt by term once: both sums below find their rows together.
    by_source = (
        counted.repartition("lang", "term").groupBy("lang", "term", "source").agg(F.sum("n").alias("n"), F.sum("documents").alias("documents"))
    )
    vocabulary = materialize(
        by_source.groupBy("lang", "term")
        .agg(F.array_sort(F.collect_list(F.struct("source", "n"))).alias("counts"), F.sum("documents").alias("documents"))
        .filter(F.col("documents") >= MIN_DOCUMENTS)
        .drop("documents"),
        "vocabulary",
    )
    found = vocabulary.select("lang", F.inline("counts")).groupBy("lang", "source").agg(F.sum("n").alias("n"))
    groups = materialize(docs.select("lang", "source").distinct().join(found, ["lang", "source"], "left").fillna(0, ["n"]), "sources")
    totals = defaultdict(dict)
    for row in groups.sort("lang", "source").collect():
        totals[row.lang][row.source] = row.n
    kept = {row.lang: row.n for row in vocabulary.groupBy("lang").agg(F.count("*").alias("n")).collect()}

    # The ranges are told from the first counts only: Spark samples them through its driver.
    rows = materialize(
        vocabulary.repartitionByRange("lang", F.slice("counts", 1, 2), "term")
        .sortWithinPartitions("lang", "counts", "term")
        .mapInArrow(block_distances(dict(totals), kept), "lang string, source string, part string, item string, value long"),
        "distances",
    )
    alike = groups.select("lang", "source").join(vocabulary, "lang", "left_anti")  # languages without a vocabulary
    alike = alike.join(alike.withColumnRenamed("source", "item"), "lang").filter("source <> item")
    pairs = rows.filter("part = 'pair'").unionByName(alike.select("*", F.lit("pair").alias("part"), F.lit(0).alias("value")))
    pairs = pairs.groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
    best_first = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    terms = rows.filter("part = 'term'").withColumn("rank", F.row_number().over(best_first)).filter(F.col("rank") <= TOP_TERMS)
    return pairs.withColumn("rank", F.row_number().over(best_first)).union(terms)
