"""Search against scoring every document for every query."""

import math
import random
import re
from collections import Counter

import pytest

from flockrank.llm import lexical_search
from flockrank.llm.lexical_search import search

DOCS, QUERIES = "doc_id long, text string, score string", "item_id string, text string, rank int"


def terms(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force(docs, queries, top):
    counted = [(i, Counter(terms(text))) for i, text, _ in docs if terms(text)]
    n, total = len(counted), sum(c.total() for _, c in counted)
    holders = Counter(t for _, c in counted for t in c)
    result = []
    for item, text in queries.items():
        scores = []
        for i, c in counted:
            m = 100 - 25 + 25 * c.total() * n // total
            weight = lambda t: math.floor(1000 * math.log((2 * n + 2) / (2 * holders[t] + 1)))
            scores.append((-sum(weight(t) * (10**9 * c[t] // (1000 * c[t] + 12 * m)) for t in terms(text)), i is None, i))
        result += [(item, rank, i, -s) for rank, (s, _, i) in enumerate(sorted(x for x in scores if x[0] < 0)[:top], 1)]
    return sorted(result, key=str)


def documents(n):
    """Made-up documents of few words, so that scores tie; nulls, blanks, repeated rows and a long text among them."""
    draw = random.Random(3)
    words = [f"{a}{b}" for a in ("the", "Of", "é", "x1", "zu") for b in range(60)]
    often = [1 / (1 + i) for i in range(len(words))]
    text = lambda k: draw.choice([" ", ", ", "-"]).join(draw.choices(words, often, k=k))
    rows = [(i * 7 % n, text(draw.randrange(1, 30)), "x") for i in range(n)]
    asked = {f"q{i}": text(12) for i in range(25)} | {None: "the0 the0 x11", "none": "unheard of", "blank": ""}
    return [*rows, *rows[:5], (None, rows[0][1], None), (None, None, None), (n, "", ""), (n + 1, text(20_000), "")], asked


@pytest.mark.parametrize("query_bytes", [1 << 23, 700])
def test_equals_scoring_every_document(spark, monkeypatch, query_bytes):
    monkeypatch.setattr(lexical_search, "QUERY_BYTES", query_bytes)
    docs, asked = documents(900)
    queries = [(k, v, 0) for k, v in asked.items()]
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "60")  # many blocks
    try:
        found = search(spark.createDataFrame(docs, DOCS).repartition(3), spark.createDataFrame([*queries, queries[1], ("none", None, 1)], QUERIES), 8)
        assert sorted(map(tuple, found.collect()), key=str) == brute_force(docs, asked, 8)
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_empty_tables(spark):
    docs, queries = spark.createDataFrame([(1, "some words", "")], DOCS), spark.createDataFrame([("a", "some words", 0)], QUERIES)
    assert search(docs, queries.limit(0)).collect() == []
    assert search(docs.limit(0), queries).collect() == []
    assert search(docs.limit(0), queries).schema.names == search(docs, queries).schema.names == ["item_id", "rank", "doc_id", "score"]
