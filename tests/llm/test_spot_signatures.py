"""Signatures and their likeness against a version that walks through the words."""

import random
import re

import pytest
from pyspark.sql import functions as F

from flockrank.llm.spot_signatures import COMMON_WORDS, add_signatures, fingerprint, likeness


def chains(text):
    """The signatures of a text as words."""
    words = [w.lower() for w in re.findall(r"[^\W_]+", text or "")]
    content = [i for i, w in enumerate(words) if w not in COMMON_WORDS]
    spots = {(words[a], words[b]) for a, b in zip(content, content[1:]) if a and words[a - 1] in COMMON_WORDS}
    return spots or set(zip(words, words[1:])) or {(w,) for w in words}


def texts():
    """Made-up texts: sentences, edits of them, other languages, nulls, blanks, signs and one long text."""
    draw = random.Random(8)
    sentence = lambda n: " ".join(draw.choice([draw.choice(COMMON_WORDS), f"w{draw.randrange(400)}"]) for _ in range(n))
    made = [sentence(n) for n in (1, 2, 5, 20, 80, 300, 9000)]
    return [*made, made[4].replace("w1", "v1"), made[4].upper().replace(" ", ", "), made[5][:900], "кошка сидит на окне", "кошка",
            "The * of the * house * stood", "the of", "Größe der Öfen im alten Haus", None, "", " \n\t", "?!"]


@pytest.fixture(scope="module")
def signed(spark):
    rows = [(i, text, 5) for i, text in enumerate(texts())]
    return add_signatures(spark.createDataFrame(rows, "doc_id int, text string, signatures int").repartition(2), {"signatures": "text"})


@pytest.mark.parametrize("least", [0.75, 0.05])
def test_likeness_equals_sets_of_words(signed, least):
    a, b = signed.select("doc_id", "signatures"), signed.select(F.col("doc_id").alias("other"), F.col("signatures").alias("theirs"))
    found = a.crossJoin(b).select("doc_id", "other", likeness(F.col("signatures"), F.col("theirs"), least))
    sets = list(map(chains, texts()))
    for i, j, value in found.collect():
        union = len(sets[i] | sets[j])
        exact = len(sets[i] & sets[j]) / union if union else 1.0
        assert value == pytest.approx(exact if exact >= least else 0.0)


def test_fingerprints_tell_sets_apart(signed):
    found = dict(signed.select("doc_id", fingerprint(F.col("signatures"))).collect())
    sets = list(map(chains, texts()))
    assert all(len(found[i]) == 8 * len(sets[i]) for i in found)
    assert all((found[i] == found[j]) == (sets[i] == sets[j]) for i in found for j in found)


def test_empty_table(spark):
    none = add_signatures(spark.createDataFrame([], "text string"), {"signatures": "text"})
    assert none.columns == ["text", "signatures"] and none.collect() == []
