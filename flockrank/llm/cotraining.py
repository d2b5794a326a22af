"""Quality classifier trained on two views of a document that teach each other.

One classifier sees the words of the text, the other what is known about the
page: source, language, length and layout. In each round both label a pool of
unlabelled documents, and each passes the labels it is surest of to the other.
Both are then calibrated on held-out labels and combined to score every document.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flockrank.llm.words import LOWER, mix, span_hashes, text_runs, word_spans

DIMENSIONS = 1 << 22
LEAST_Z = 4.0  # standard errors between the classes from which a feature is used
STOPS = np.isin(np.arange(256), list(b".,;:!?"))
Features = tuple[np.ndarray, np.ndarray]  # feature numbers of all documents, and where each document's begin


def word_features(column: pa.Array) -> list[np.ndarray]:
    """Distinct words of every text, without stops after them, as feature numbers."""
    found = []
    for _, text, offsets in text_runs(column):
        text = LOWER[text]
        begin, end, first = word_spans(text, offsets)
        # A full stop or comma after a word does not make another word of it.
        while (bare := (end - begin > 1) & STOPS[text[end - 1]]).any():
            end = end - bare
        hashes = (span_hashes(text, begin, end) % np.uint64(DIMENSIONS)).astype(np.int32)
        found += [np.unique(hashes[a:b]) for a, b in zip(first[:-1], first[1:], strict=True)]
    return found


def page_features(batch: pa.RecordBatch) -> list[np.ndarray]:
    """Source, language, length and layout of every document, each as one of a few levels."""
    columns = [[hash_of(f"{name}={x}") for x in batch.column(name).to_pylist()] for name in ("source", "lang")]
    layout = []
    for _, text, offsets in text_runs(batch.column("text")):
        sizes = np.maximum(np.diff(offsets), 1)
        counts = lambda marks: np.diff(np.concatenate([[0], np.cumsum(marks)])[offsets])
        upper = (text >= 65) & (text < 91)
        marks = (text > 32) & (text < 127) & ~upper & ~((text >= 97) & (text < 123))
        shares = [counts(x) / sizes for x in (marks, upper, text == 10, (text >= 48) & (text < 58))]
        levels = [np.log2(sizes).astype(int), *(np.clip(np.log2(x + 2**-10) * 2 + 20, 0, 20).astype(int) for x in shares)]
        layout += [[hash_of(f"{i}:{x}") for i, x in enumerate(row)] for row in zip(*levels, strict=True)]
    return [np.unique(np.array([*a, *b], dtype=np.int32)) for a, b in zip(zip(*columns, strict=True), layout, strict=True)]


def hash_of(value: str) -> int:
    data = value.encode()
    number = np.frombuffer(data.ljust(max(-len(data) // 64 * -64, 64), b"\0"), np.uint64)
    total = np.zeros(1, np.uint64)
    for x in number:
        total = mix(total ^ x)
    return int(total[0] % np.uint64(DIMENSIONS))


def joined(rows: list[np.ndarray]) -> Features:
    ends = np.cumsum([0, *map(len, rows)])
    return np.concatenate([np.zeros(0, np.int32), *rows]), ends


@dataclass
class View:
    """Logistic regression on present features, followed by its calibration."""

    weights: np.ndarray
    bias: float = 0.0
    slope: float = 1.0
    shift: float = 0.0

    def raw(self, features: Features) -> np.ndarray:
        numbers, ends = features
        sums = np.concatenate([[0.0], np.cumsum(self.weights[numbers], dtype=np.float64)])
        return sums[ends[1:]] - sums[ends[:-1]] + self.bias

    def log_odds(self, features: Features) -> np.ndarray:
        return np.clip(self.slope * self.raw(features) + self.shift, -8, 8)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit(rows: list[np.ndarray], labels: np.ndarray, steps: int = 150, penalty: float = 1e-4) -> View:
    """AdaGrad on the log-loss, both classes weighing the same.

    Only features that differ clearly between the classes are used: most words
    are rare, and what they seem to say about a few documents is chance.
    """
    numbers, ends = joined(rows)
    used, column, times = np.unique(numbers, return_inverse=True, return_counts=True)
    of = np.repeat(np.arange(len(rows)), np.diff(ends))
    n_good = max(labels.sum(), 1)
    n_bad = max(len(labels) - labels.sum(), 1)
    good = np.bincount(column, labels[of], len(used))
    share = times / len(rows)
    error = np.sqrt(np.maximum(share * (1 - share), 1e-12) * (1 / n_good + 1 / n_bad))
    common = np.abs(good / n_good - (times - good) / n_bad) >= LEAST_Z * error
    known = common[column]
    of, column = of[known], (np.cumsum(common) - 1)[column[known]]
    balance = np.where(labels == 1, 0.5 / max(labels.mean(), 1e-6), 0.5 / max(1 - labels.mean(), 1e-6))
    n = int(common.sum())
    weights, squares, bias, bias_squares = np.zeros(n), np.full(n, 1e-8), 0.0, 1e-8
    for _ in range(steps):
        raw = np.bincount(of, weights[column], len(rows)) + bias
        error = (sigmoid(raw) - labels) * balance / len(rows)
        step = np.bincount(column, error[of], n) + penalty * weights
        squares += step * step
        weights -= 0.1 * step / np.sqrt(squares)
        bias_squares += error.sum() ** 2
        bias -= 0.1 * error.sum() / np.sqrt(bias_squares)
    view = View(np.zeros(DIMENSIONS, np.float32), bias)
    view.weights[used[common]] = weights
    return view


def calibrate(view: View, rows: list[np.ndarray], labels: np.ndarray) -> None:
    """Platt scaling: slope and shift that fit the held-out labels best."""
    raw = view.raw(joined(rows))
    target = np.where(labels == 1, (labels.sum() + 1) / (labels.sum() + 2), 1 / ((1 - labels).sum() + 2))
    design = np.stack([raw, np.ones_like(raw)], axis=1)
    found = np.array([1.0, 0.0])
    for _ in range(50):
        p = sigmoid(design @ found)
        hessian = (design * (p * (1 - p))[:, None]).T @ design + 1e-3 * np.eye(2)
        found = found - np.clip(np.linalg.solve(hessian, design.T @ (p - target) + 1e-3 * (found - [1.0, 0.0])), -1, 1)
    view.slope, view.shift = max(float(found[0]), 0.0), float(found[1])


def co_train(views: tuple[list, list], labels: np.ndarray, pools: tuple[list, list], rounds: int, passed: float) -> tuple[View, View]:
    """Train both views; labels are 0 or 1, pools hold the same unlabelled documents in both views."""
    held = np.arange(len(labels)) % 5 == 0
    own = [([r for r, h in zip(v, held, strict=True) if not h], labels[~held]) for v in views]
    models = [fit(*x) for x in own]
    left = np.arange(len(pools[0]))
    for _ in range(rounds):
        n = int(passed * len(pools[0]) / 2)
        if not n or len(left) < 4 * n:
            break
        taken = set()
        for teacher, student in ((0, 1), (1, 0)):
            scores = models[teacher].raw(joined([pools[teacher][i] for i in left]))
            order = np.argsort(scores)
            # As many of each class as the labelled documents have.
            good = int(round(2 * n * labels.mean()))
            sure = np.concatenate([order[: 2 * n - good], order[len(order) - good :]])
            rows, known = own[student]
            own[student] = (rows + [pools[student][i] for i in left[sure]], np.append(known, (np.arange(len(sure)) >= 2 * n - good).astype(int)))
            taken |= set(left[sure].tolist())
        left = np.array([i for i in left if i not in taken])
        models = [fit(*x) for x in own]
    for model, view in zip(models, views, strict=True):
        calibrate(model, [r for r, h in zip(view, held, strict=True) if h], labels[held])
    return models[0], models[1]


def quality_scores(
    docs: DataFrame, labels: DataFrame, sample: int = 8_000, rounds: int = 3, passed: float = 0.1, threshold: float = 0.5
) -> DataFrame:
    """Add ``text_score``, ``page_score``, ``score`` (chance of a good document) and ``kept``.

    ``labels`` holds doc_id and label (1 good, 0 bad). The classifiers train on
    at most ``sample`` labelled and as many unlabelled documents, the first by
    a hash of their ids; every document is scored. With labels of one kind only
    every score is 0.5 and every document kept. Null and empty texts are scored by
    their page alone. Repeated rows score alike; columns with added names are replaced.
    """
    docs = docs.drop("text_score", "page_score", "score", "kept")
    chosen = labels.filter("doc_id is not null and label is not null").groupBy("doc_id").agg(F.min("label").alias("label"))
    known = chosen.orderBy(F.xxhash64("doc_id")).limit(sample)
    others = docs.select("doc_id").join(chosen, "doc_id", "left_anti").filter("doc_id is not null").distinct()
    pool = others.orderBy(F.xxhash64("doc_id")).limit(sample).withColumn("label", F.lit(-1).cast("int"))
    wanted = known.select("doc_id", F.col("label").cast("int").alias("label")).unionByName(pool)

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [pa.array(x, pa.list_(pa.int32())) for x in (word_features(batch.column("text")), page_features(batch))]
            yield pa.RecordBatch.from_arrays([batch.column("label"), *rows], names=["label", "words", "page"])

    picked = docs.join(F.broadcast(wanted), "doc_id").orderBy(F.xxhash64("doc_id", "text")).select("label", "source", "lang", "text")
    table = picked.mapInArrow(features, "label int, words array<int>, page array<int>").toArrow().to_pydict()
    label = np.array(table["label"], dtype=int)
    split = lambda name, use: [np.array(x, np.int32) for x, u in zip(table[name], use, strict=True) if u]
    if len(set(label[label >= 0])) < 2:
        models = (View(np.zeros(DIMENSIONS, np.float32)), View(np.zeros(DIMENSIONS, np.float32)))
        prior = 0.0
    else:
        labelled = (split("words", label >= 0), split("page", label >= 0))
        good = float((label == 1).sum() / (label >= 0).sum())
        prior = float(np.log(good / (1 - good)))
        models = co_train(labelled, label[label >= 0], (split("words", label < 0), split("page", label < 0)), rounds, passed)
    shared = docs.sparkSession.sparkContext.broadcast([vars(x) for x in models])

    @F.arrow_udf("struct<words:double,page:double>")
    def score(source: pa.Array, lang: pa.Array, text: pa.Array) -> pa.Array:
        words, page = (View(**x) for x in shared.value)
        batch = pa.RecordBatch.from_arrays([source, lang, text], names=["source", "lang", "text"])
        found = words.log_odds(joined(word_features(text))), page.log_odds(joined(page_features(batch)))
        return pa.StructArray.from_arrays([pa.array(x) for x in found], names=["words", "page"])

    odds = docs.withColumn("_odds", score("source", "lang", "text"))
    chance = lambda x: 1 / (1 + F.exp(-x))
    return (
        odds.withColumn("text_score", chance(F.col("_odds.words")))
        .withColumn("page_score", chance(F.col("_odds.page")))
        .withColumn("score", chance(F.col("_odds.words") + F.col("_odds.page") - prior))
        .withColumn("kept", F.col("score") >= threshold)
        .drop("_odds")
    )
