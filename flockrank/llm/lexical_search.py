"""The best documents for each of a set of queries, by weighted terms."""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from flockrank.plans.stages import materialize

TERM = re.compile(rb"[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")
QUERY_BYTES = 1 << 23  # text of the queries that are searched for in one pass
SHORT = 16  # a list is short if it holds at most one in so many documents
NO_ID = np.iinfo(np.int64).max  # stands for a null id, so that it comes last among equal scores

INDEX = "doc_id long, length long, terms array<int>, counts array<long>"
HITS = "query int, doc_id long, score long"


def index_terms(numbers: dict[bytes, int]):
    """A function from documents to their number of terms and the counts of the terms in ``numbers``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths, terms, counts = [], [], []
            for text in batch["text"].cast(pa.binary()):
                found = TERM.findall((text.as_py() or b"").lower())
                known = Counter(map(numbers.get, found))
                known.pop(None, None)
                lengths.append(len(found))
                terms.append(list(known))
                counts.append(list(known.values()))
            columns = [batch["doc_id"], pa.array(lengths, pa.int64()), pa.array(terms, pa.list_(pa.int32())), pa.array(counts, pa.list_(pa.int64()))]
            yield pa.record_batch(columns, names=["doc_id", "length", "terms", "counts"]).filter(pa.array(np.array(lengths, dtype=int) > 0))

    return run


def complete_scores(lists: list[tuple[np.ndarray, np.ndarray]], n: int, floor: int, top: int) -> np.ndarray:
    """Scores of n documents as far as they can reach the floor or the best ``top``.

    ``lists`` hold places and gains. The short ones are summed first; their
    accumulators then act as one more list with a bound of its own. Lists are
    read from the highest bound down. Once a document new to the scores cannot
    reach the floor any more, the longer lists are only looked up at documents
    that still can.
    """
    score = np.zeros(n, dtype=np.int64)
    short, long = [x for x in lists if len(x[0]) * SHORT <= n], [x for x in lists if len(x[0]) * SHORT > n]
    for places, gains in short:
        score[places] += gains
    summed = np.flatnonzero(score)
    if len(summed) >= top:
        floor = max(floor, int(np.partition(score[summed], -top)[-top]))
    long += [(summed, score[summed])] * bool(len(summed))
    score[:] = 0
    long.sort(key=lambda x: -int(x[1].max()))
    left = sum(int(gains.max()) for _, gains in long)  # what the lists not read yet can add
    for places, gains in long:
        if left < floor:
            hopeful = np.flatnonzero(score + left >= floor)
            at = np.searchsorted(places, hopeful)
            there = at < len(places)
            there[there] = places[at[there]] == hopeful[there]
            score[hopeful[there]] += gains[at[there]]
        else:
            score[places] += gains
        left -= int(gains.max())
    score[score < floor] = 0
    return score


def best_documents(queries: list[Counter], weights: np.ndarray, n_documents: int, n_terms: int, top: int):
    """A function from indexed documents to the best ``top`` of its task for each query."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(queries)  # scores and ids
        for batch in batches:
            n = len(batch)
            if not n:
                continue
            ids = batch["doc_id"].fill_null(NO_ID).to_numpy()
            places = np.repeat(np.arange(n), np.diff(batch["terms"].offsets.to_numpy()))
            terms, counts = batch["terms"].flatten().to_numpy(), batch["counts"].flatten().to_numpy()
            norm = 75 + 25 * batch["length"].to_numpy() * n_documents // n_terms
            gains = weights[terms] * (10**9 * counts // (1000 * counts + 12 * norm[places]))
            by_term = np.argsort(terms, kind="stable")
            places, gains = places[by_term], gains[by_term]
            begin = np.searchsorted(terms[by_term], np.arange(len(weights) + 1))
            for query, wanted in enumerate(queries):
                lists = [(places[begin[t] : begin[t + 1]], gains[begin[t] : begin[t + 1]] * times) for t, times in wanted.items() if begin[t] < begin[t + 1]]
                scores, found = best[query]
                score = complete_scores(lists, n, int(scores[-1]) if len(scores) == top else 1, top)
                hits = np.flatnonzero(score)
                scores, found = np.concatenate([scores, score[hits]]), np.concatenate([found, ids[hits]])
                first = np.lexsort([found, -scores])[:top]
                best[query] = scores[first], found[first]
        query = np.repeat(np.arange(len(queries), dtype=np.int32), [len(scores) for scores, _ in best])
        scores, found = (np.concatenate([np.zeros(0, np.int64), *x]) for x in zip(*best))
        yield pa.record_batch([pa.array(query), pa.array(found, mask=found == NO_ID), pa.array(scores)], names=["query", "doc_id", "score"])

    return run


def _search(docs: DataFrame, queries: list[Row], top: int) -> DataFrame:
    wanted = [Counter(t for text in row.texts for t in TERM.findall(text.encode().lower())) for row in queries]
    numbers = {term: i for i, term in enumerate(sorted(set().union(*wanted)))}
    index = materialize(docs.select("doc_id", "text").mapInArrow(index_terms(numbers), INDEX), "index")
    n_documents, n_terms = index.agg(F.count("*"), F.coalesce(F.sum("length"), F.lit(0))).first()
    holders = dict(index.select(F.explode("terms").alias("term")).groupBy("term").count().collect())
    # A term that no document holds has no list; its weight is never used.
    weights = np.array([math.floor(1000 * math.log((2 * n_documents + 2) / (2 * holders.get(i, 0) + 1))) for i in range(len(numbers))], dtype=np.int64)
    numbered = [Counter({numbers[t]: n for t, n in terms.items()}) for terms in wanted]
    hits = index.mapInArrow(best_documents(numbered, weights, n_documents, n_terms, top), HITS)
    # Every task has up to ``top`` rows for a query: groups of documents are cut first, so that no task gets all of them.
    for groups in (["query", F.pmod(F.xxhash64("doc_id"), F.lit(256))], ["query"]):
        best_first = Window.partitionBy(*groups).orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
        hits = hits.withColumn("rank", F.row_number().over(best_first)).filter(F.col("rank") <= top)
    names = docs.sparkSession.createDataFrame([(i, row.item_id) for i, row in enumerate(queries)], f"query int, item_id {queries[0].kind}")
    return hits.join(names, "query").select("item_id", "rank", "doc_id", "score")


def search(docs: DataFrame, queries: DataFrame, top: int = 20) -> DataFrame:
    """The ``top`` best documents of each query: (item_id, rank, doc_id, score).

    ``docs`` has doc_id and text, ``queries`` item_id and text. Terms are runs
    of letters and digits, A to Z lower-cased. Rare terms weigh more, repeats
    in a document add less and less, and long documents count less. Equal
    scores are ranked by ascending doc_id; documents that share no weighty term
    with a query are left out.

    Spark indexes the terms of the queries once for all documents. Each task
    then completes the scores of one block of documents after another and keeps
    the best of each query; the score of the last of these lets it skip most of
    the long lists of common terms in later blocks. The queries are sent to
    all tasks, 8 MB of their text in one pass; more text takes more passes.

    Null and empty texts have no terms and do not count as documents. A null
    doc_id comes last among equal scores. Repeated documents are each ranked.
    Rows of ``queries`` with the same item_id are one query; repeats of the
    same text in it count once. Empty tables give no rows; further columns are
    ignored.
    """
    kind = dict(queries.dtypes)["item_id"]
    texts = queries.select("item_id", F.coalesce("text", F.lit("")).alias("text"))
    passes = 1 + (texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // QUERY_BYTES
    grouped = texts.groupBy("item_id").agg(F.array_sort(F.collect_set("text")).alias("texts"), F.lit(kind).alias("kind"))
    blocks = (grouped.filter(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == i).collect() for i in range(passes))
    found = [_search(docs, block, top) for block in blocks if block]
    if not found:
        return docs.sparkSession.createDataFrame([], f"item_id {kind}, rank int, doc_id long, score long")
    return reduce(DataFrame.unionByName, found)
