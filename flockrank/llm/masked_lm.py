"""Score documents by masked pseudo-likelihood: every word predicted from both sides.

The network looks at the words around a gap through one embedding table per
place, and predicts the missing word in two steps: its group among the
vocabulary, then its place in the group. Rare words share an entry with others
of the same ending; their share of it comes from word counts and spelling. The
network is trained by all tasks at once, each on its own documents; their
parameters are averaged between rounds.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flockrank.llm.words import LOWER, SPACE, span_hashes, text_runs, word_spans
from flockrank.plans.stages import materialize

GROUP = 32
VOCABULARY = GROUP * GROUP
FREQUENT = 768  # the other entries stand for rare words, by their last two bytes
ENDINGS = VOCABULARY - FREQUENT
KNOWN_WORDS = 1 << 17  # words with a count of their own; the spelling tells the others apart
DISCOUNT = 0.75  # taken from every such count for words that have none
EDGE = 32  # stands before the first letter of a word
HELD_WORDS = 1 << 20  # words that a task adds up before it passes them on
PLACES = (-3, -2, -1, 1, 2, 3)
HIDDEN = 32
BATCH = 4096
RATE = 0.05

Parameters = dict[str, np.ndarray]


def ending(last: np.ndarray, before: np.ndarray) -> np.ndarray:
    """Number of a word's ending, from its last letter and the one before, or EDGE."""
    last = last.astype(np.int64)
    return (last * 31 + np.where(before == EDGE, last, before)) % ENDINGS


def letter_pairs(text: np.ndarray, begin: np.ndarray) -> np.ndarray:
    """Every byte with the one before it in its word, or with EDGE, as one number."""
    before = np.concatenate([text[:1], text[:-1]])
    before[begin] = EDGE
    return text.astype(np.int64) * 256 + before


def word_counts(docs: DataFrame) -> DataFrame:
    """How often each word, last pair of letters and other pair of letters occurs in all documents.

    The column ``kind`` is 0 for words, given by ``item``, their hash, and
    their ``ending``; 1 for the last pairs of words; 2 for all other pairs.
    """
    names = ["kind", "ending", "item", "n"]

    def rows(kind: int, endings: np.ndarray, items: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
        columns = [np.full(len(n), kind, np.int32), endings.astype(np.int32), items.view(np.int64), n.astype(np.int64)]
        return pa.RecordBatch.from_arrays([pa.array(x) for x in columns], names=names)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, ends, times = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        pairs = np.zeros((2, 1 << 16), np.int64)
        for batch in batches:
            for _, text, offsets in text_runs(batch.column("text")):
                text = LOWER[text]
                begin, end, _ = word_spans(text, offsets)
                if not len(begin):
                    continue
                pair = letter_pairs(text, begin)
                last = pair[end - 1]
                pairs[0] += np.bincount(last, minlength=1 << 16)
                inner = ~SPACE[text]
                inner[end - 1] = False
                pairs[1] += np.bincount(pair[inner], minlength=1 << 16)
                new, at, n = np.unique(span_hashes(text, begin, end), return_index=True, return_counts=True)
                ends = np.concatenate([ends, ending(last >> 8, last & 255)[at]])
                words, at, to = np.unique(np.concatenate([words, new]), return_index=True, return_inverse=True)
                ends, times = ends[at], np.bincount(to, np.concatenate([times, n])).astype(np.int64)
                if len(words) > HELD_WORDS:
                    yield rows(0, ends, words, times)
                    words, ends, times = words[:0], ends[:0], times[:0]
        yield rows(0, ends, words, times)
        for kind in (1, 2):
            found = np.flatnonzero(pairs[kind - 1])
            yield rows(kind, np.zeros(len(found)), found, pairs[kind - 1][found])

    counts = docs.select("text").mapInArrow(count, "kind int, ending int, item long, n long")
    return counts.groupBy("kind", "ending", "item").agg(F.sum("n").alias("n"))


def word_shares(docs: DataFrame) -> tuple[np.ndarray, tuple[np.ndarray, ...]]:
    """Sorted hashes of the most frequent words, and what the other words' shares of their endings follow from.

    The latter are the hashes of about KNOWN_WORDS words, or all if fewer, with their shares, the
    share that each ending leaves to spelling, and the log-probabilities of the
    last pair of letters in an ending and of a letter before another.
    """
    counts = materialize(word_counts(docs), "words")
    known, held = F.lit(True), 0
    for n, words in counts.filter("kind = 0").groupBy("n").count().orderBy(F.desc("n")).collect():
        if held + words > KNOWN_WORDS:
            # Of the words that tie here, those with the lowest hashes fill the places left.
            highest = int((KNOWN_WORDS - held) / words * 2**64) - 2**63
            known = (F.col("n") > n) | ((F.col("n") == n) & (F.col("item") < highest))
            break
        held += words
    table = counts.filter((F.col("kind") > 0) | known).toArrow()
    kind, ends, items, n = (table[x].to_numpy() for x in ("kind", "ending", "item", "n"))
    pairs = [np.bincount(items[kind == k], n[kind == k], 1 << 16) for k in (1, 2)]
    ends, items, n = (x[kind == 0] for x in (ends, items, n))
    order = np.lexsort((items, -n))
    top, rest = order[:FREQUENT], order[FREQUENT:]

    codes = np.arange(1 << 16)
    of = ending(codes >> 8, codes & 255)
    total = np.bincount(of, pairs[0], ENDINGS) - np.bincount(ends[top], n[top], ENDINGS)
    rest = rest[np.argsort(items[rest].view(np.uint64))]
    shares = (n[rest] - DISCOUNT) / total[ends[rest]]
    left = 1 - np.bincount(ends[rest], shares, ENDINGS)
    smooth = [x + 0.1 for x in pairs]
    last = np.log(smooth[0] / np.bincount(of, smooth[0], ENDINGS)[of])
    before = np.log(smooth[1] / np.repeat(smooth[1].reshape(256, 256).sum(axis=1), 256))
    return np.sort(items[top].view(np.uint64)), (items[rest].view(np.uint64), shares, left, last, before)


def log_shares(text: np.ndarray, begin: np.ndarray, end: np.ndarray, hashes: np.ndarray, model: tuple[np.ndarray, ...]) -> np.ndarray:
    """Log-probability of each word among the rare words of its ending."""
    known, shares, left, last, before = model
    pair = letter_pairs(text, begin)
    sums = np.concatenate([[0], np.cumsum(before[pair])])
    final = pair[end - 1]
    spelling = last[final] + sums[end - 1] - sums[begin]
    # Kept above zero: rounding may leave an ending nothing, and long words have tiny probabilities.
    spelt = np.log(np.maximum(left[ending(final >> 8, final & 255)], 1e-12)) + spelling
    if not len(known):
        return spelt
    at = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
    own = np.log(np.where(known[at] == hashes, shares[at], 1))
    return np.where(known[at] == hashes, np.logaddexp(own, spelt), spelt)


def token_runs(column: pa.Array, frequent: np.ndarray, model: tuple | None = None) -> Iterator[tuple]:
    """(first row, tokens, offsets of the texts' tokens, log-probability of each word given its token) for runs of texts.

    The last is 0 without a model of the rare words.
    """
    for row, text, offsets in text_runs(column):
        text = LOWER[text]
        begin, end, first = word_spans(text, offsets)
        hashes = span_hashes(text, begin, end)
        pair = letter_pairs(text, begin)[end - 1]
        tokens = FREQUENT + ending(pair >> 8, pair & 255)
        if len(frequent):
            at = np.minimum(np.searchsorted(frequent, hashes), len(frequent) - 1)
            tokens = np.where(frequent[at] == hashes, at, tokens)
        within = np.zeros(len(tokens))
        if model is not None and len(tokens):
            rare = tokens >= FREQUENT
            within[rare] = log_shares(text, begin, end, hashes, model)[rare]
        yield row, tokens, first, within


def spaced(tokens: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The tokens with VOCABULARY around every text, as far as PLACES reach, and the place of each token there."""
    gap = max(PLACES)
    places = np.arange(len(tokens)) + gap * np.repeat(np.arange(1, len(first)), np.diff(first))
    apart = np.full(len(tokens) + gap * len(first), VOCABULARY)
    apart[places] = tokens
    return apart, places


def contexts(apart: np.ndarray, places: np.ndarray) -> np.ndarray:
    """A row for each of PLACES: the tokens there around the given places among spaced tokens."""
    return np.take(apart, places + np.array(PLACES)[:, None])


def fresh_parameters() -> Parameters:
    draw = np.random.default_rng(3)
    normal = lambda *shape: (draw.normal(size=shape) * 0.1).astype(np.float32)
    return {
        "embed": normal(len(PLACES), VOCABULARY + 1, HIDDEN), "group": normal(HIDDEN, GROUP), "group_bias": np.zeros(GROUP, np.float32),
        "member": normal(HIDDEN, GROUP), "member_bias": np.zeros((GROUP, GROUP), np.float32),
    }


def log_softmax(x: np.ndarray) -> np.ndarray:
    highest = x
    while highest.shape[1] > 1:  # halving is faster than a maximum along short rows
        half = highest.shape[1] // 2
        highest = np.maximum(highest[:, :half], highest[:, half:])
    x = x - highest
    return x - np.log(np.exp(x).sum(axis=1, keepdims=True))


def predict(p: Parameters, around: np.ndarray, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hidden layer, and log-probabilities of all groups and of all members of the token's group."""
    hidden = np.take(p["embed"][0], around[0], axis=0)
    for i in range(1, len(PLACES)):
        hidden += np.take(p["embed"][i], around[i], axis=0)
    hidden = np.tanh(hidden)
    return hidden, log_softmax(hidden @ p["group"] + p["group_bias"]), log_softmax(hidden @ p["member"] + np.take(p["member_bias"], tokens // GROUP, axis=0))


def train_step(p: Parameters, squares: Parameters, around: np.ndarray, tokens: np.ndarray) -> None:
    """One AdaGrad step on the mean log-probability of the tokens."""
    rows = np.arange(len(tokens))
    group, member = tokens // GROUP, tokens % GROUP
    hidden, log_group, log_member = predict(p, around, tokens)
    d_group, d_member = np.exp(log_group), np.exp(log_member)
    d_group[rows, group] -= 1
    d_member[rows, member] -= 1
    d_hidden = (d_group @ p["group"].T + d_member @ p["member"].T) * (1 - hidden * hidden) / len(tokens)
    d_group, d_member = d_group / len(tokens), d_member / len(tokens)
    one_hot = np.zeros((len(tokens), GROUP), np.float32)
    one_hot[rows, group] = 1
    for i in range(len(PLACES)):
        order = np.argsort(around[i].astype(np.int16), kind="stable")  # a radix sort
        near = around[i][order]
        starts = np.flatnonzero(np.diff(near, prepend=-1))
        words, step = near[starts], np.add.reduceat(np.take(d_hidden, order, axis=0), starts)
        square = np.take(squares["embed"][i], words, axis=0) + step * step
        squares["embed"][i, words] = square
        p["embed"][i, words] -= (RATE * step / (np.sqrt(square) + 1e-8)).astype(np.float32)
    steps = {
        "group": hidden.T @ d_group, "group_bias": d_group.sum(axis=0),
        "member": hidden.T @ d_member, "member_bias": one_hot.T @ d_member,
    }
    for name, step in steps.items():
        squares[name] += step * step
        p[name] -= (RATE * step / (np.sqrt(squares[name]) + 1e-8)).astype(np.float32)


def flat(p: Parameters) -> np.ndarray:
    return np.concatenate([p[x].ravel() for x in sorted(p)])


def shaped(values: np.ndarray) -> Parameters:
    """The inverse of ``flat``."""
    like, out, at = fresh_parameters(), {}, 0
    for name in sorted(like):
        out[name] = values[at : at + like[name].size].reshape(like[name].shape).astype(np.float32)
        at += like[name].size
    return out


def round_places(n: int, number: int, rounds: int) -> np.ndarray:
    """The places of n words that a round predicts, in random order; the rounds together predict each once."""
    return np.random.default_rng(number).permutation(np.arange(number, n, rounds))


def train_round(docs: DataFrame, frequent, start: Parameters, number: int, rounds: int) -> Parameters:
    """Train in every task on the round's share of all words, then average by the words seen."""
    context = docs.sparkSession.sparkContext
    shared = context.broadcast((frequent, flat(start)))
    blocks = 64

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, values = shared.value
        p = shaped(values)
        squares = {x: np.full_like(v, 1e-6) for x, v in p.items()}
        seen = 0
        for batch in batches:
            for _, tokens, first, _ in token_runs(batch.column("text"), words):
                chosen = round_places(len(tokens), number, rounds)
                apart, places = spaced(tokens, first)
                for i in range(0, len(chosen), BATCH):
                    at = chosen[i : i + BATCH]
                    train_step(p, squares, contexts(apart, places[at]), tokens[at])
                seen += len(chosen)
        if seen:
            parts = np.array_split(flat(p) * np.float64(seen), blocks)
            yield pa.RecordBatch.from_arrays(
                [pa.array(range(blocks), pa.int32()), pa.array([seen] * blocks, pa.int64()), pa.array([x.tobytes() for x in parts], pa.binary())],
                names=["block", "seen", "total"],
            )

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, list] = {}
        for batch in batches:
            for block, seen, total in zip(*(batch.column(x).to_pylist() for x in ("block", "seen", "total")), strict=True):
                held = sums.setdefault(block, [0, 0.0])
                held[0] += seen
                held[1] = held[1] + np.frombuffer(total)
        for block, (seen, total) in sums.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array([block], pa.int32()), pa.array([seen], pa.int64()), pa.array([total.tobytes()], pa.binary())], names=["block", "seen", "total"]
            )

    kind = "block int, seen long, total binary"
    summed = docs.select("text").mapInArrow(train, kind).repartition("block").mapInArrow(add, kind).orderBy("block").toPandas()
    return shaped(np.concatenate([np.frombuffer(t) / n for t, n in zip(summed.total, summed.seen, strict=True)])) if len(summed) else start


def pseudo_likelihood(docs: DataFrame, rounds: int = 2) -> DataFrame:
    """Add ``n_tokens``, ``log_likelihood`` (summed over the words) and ``mean_log_likelihood``.

    The vocabulary is counted over all documents, and every word of every
    document is predicted once in training. Null and empty texts have no tokens, a sum of 0 and no mean.
    Repeated rows score alike; input columns with added names are replaced.
    """
    spark: SparkSession = docs.sparkSession
    docs = docs.drop("n_tokens", "log_likelihood", "mean_log_likelihood")
    frequent, rare = word_shares(docs)
    parameters = fresh_parameters()
    for number in range(rounds):
        parameters = train_round(docs, frequent, parameters, number, rounds)
    shared = spark.sparkContext.broadcast((frequent, rare, parameters))

    @F.arrow_udf("struct<n:long,total:double>")
    def score(texts: pa.Array) -> pa.Array:
        words, rare, p = shared.value
        counts, totals = [np.zeros(0, np.int64)], [np.zeros(0)]
        for _, tokens, first, within in token_runs(texts, words, rare):
            logp = np.zeros(len(tokens) + 1)
            apart, places = spaced(tokens, first)
            for i in range(0, len(tokens), 2 * BATCH):
                at = np.arange(i, min(i + 2 * BATCH, len(tokens)))
                _, group, member = predict(p, contexts(apart, places[at]), tokens[at])
                rows = np.arange(len(at))
                logp[at + 1] = group[rows, tokens[at] // GROUP] + member[rows, tokens[at] % GROUP]
            logp[1:] += within
            counts.append(np.diff(first))
            totals.append(np.diff(np.cumsum(logp)[first]))
        return pa.StructArray.from_arrays([pa.array(np.concatenate(counts)), pa.array(np.concatenate(totals))], names=["n", "total"])

    scored = docs.withColumn("_score", score("text"))
    return scored.withColumns(
        {
            "n_tokens": F.col("_score.n"),
            "log_likelihood": F.col("_score.total"),
            "mean_log_likelihood": F.when(F.col("_score.n") > 0, F.col("_score.total") / F.col("_score.n")),
        }
    ).drop("_score")
