"""Distances between sources against the same sums over dictionaries."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from flockrank.llm.source_divergence import smoothed_share, source_divergence

SCHEMA = "doc_id long, text string, lang string, source string, value long"


def brute_force(rows):
    groups, documents = defaultdict(Counter), defaultdict(Counter)
    for _, text, lang, source, _ in rows:
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        groups[lang or "", source or ""].update(terms)
        documents[lang or ""].update(set(terms))
    result = set()
    for (lang, source), own in groups.items():
        kept = [t for t, n in documents[lang].items() if n >= 30]
        share = lambda counts: {t: 1 + 10**9 * (counts[t] + 5) // (sum(counts[x] for x in kept) + 5 * len(kept)) for t in kept}
        p, q = share(own), share(sum((c for (l, _), c in groups.items() if l == lang), Counter()))
        others = {s: share(c) for (l, s), c in groups.items() if l == lang and s != source}
        parts = {
            "pair": [(-sum(abs(p[t] - o[t]) for t in kept), s.encode(), s) for s, o in others.items()],
            "term": sorted((q[t] - p[t], t.encode(), t) for t in kept if own[t] and p[t] > q[t])[:50],
        }
        for part, found in parts.items():
            result |= {(lang, source, part, item, -value, i) for i, (value, _, item) in enumerate(sorted(found), 1)}
    return result


def documents(n):
    """Made-up documents of sources that prefer different words; nulls, blanks and repeated rows among them."""
    draw = random.Random(5)
    words = [f"{a}{b}" for a in ("ka", "Lo", "mí", "nu", "", "zza") for b in ("ra", "te", "SI", "ño", "bu", "b", "dé", "x", "yo", "q", "ll", "r")]
    rows = []
    for i in range(n):
        k = draw.randrange(4)
        text = draw.choice([" ", "-", "1"]).join(draw.choices(words[k * 9 : k * 9 + 45], k=draw.randrange(1, 60)))
        rows.append((i, text, ("en", "de", None)[i % 7 % 3], (None, "a", "B", "ä")[k], i))
    return [*rows, *rows[:9], (None, None, "en", "only nulls", None), (1, "", "fr", "", 0), (1, "few words", "fr", "z", 0), (2, None, "fr", None, 0)]


@pytest.mark.parametrize("n", [0, 800])
def test_equals_sums_over_dictionaries(spark, n):
    rows = documents(n)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "13")  # many blocks
    try:
        found = source_divergence(spark.createDataFrame(rows, SCHEMA).repartition(3)).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert len(found) == len(set(found)) and set(map(tuple, found)) == brute_force(rows)
    assert not n or {r.part for r in found} == {"pair", "term"}


def test_empty_table(spark):
    assert source_divergence(spark.createDataFrame([], SCHEMA)).collect() == []


def test_shares_of_very_large_counts():
    counts, total = [5, 10**13 + 7, 9 * 10**14], 10**15 - 1
    assert smoothed_share(np.array(counts), total).tolist() == [1 + 10**9 * c // total for c in counts]
