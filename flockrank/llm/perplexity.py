"""Quality rules: word statistics of a text and its perplexity under an n-gram model.

The model is a modified Kneser-Ney model of four symbols, one per language.
Symbols are the 72 classes of UTF-8 bytes below, so a language has at most
72**4 n-grams however large the corpus is, and its model can be sent to every
task. Spark counts the n-grams of all plain texts, those with few signs such as
``#`` and ``|``: a model that also learns from texts full of signs finds these
predictable. Every document is scored, and rejected when its perplexity leaves
the band that the documents of its language span.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flockrank.llm.words import ngram_hashes, span_hashes, text_runs, word_spans
from flockrank.plans.stages import materialize

SYMBOLS = 72
ORDER = 4
#: A broadcast holds the models of as many languages as stay below this number of n-grams.
MODEL_NGRAMS = 1 << 23
SIGNS = list(b"#*$%&|<>")
MARKS = np.isin(np.arange(256), SIGNS)
PLAIN_PERCENT = 10  # a plain text has at most so many signs for 100 words
STATISTICS = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"


def byte_classes() -> np.ndarray:
    """Class of every byte: letters and SIGNS by themselves, other ASCII and UTF-8 bytes in groups."""
    table = np.full(256, 57, dtype=np.uint32)  # control characters and other signs
    table[97:123] = np.arange(26)
    table[65:91] = np.arange(26, 52)
    table[[9, 10, 11, 12, 13, 32]] = 52
    table[48:58] = 53
    table[list(b".,;:!?")] = 54
    table[list(b"'\"()-")] = 55
    table[SIGNS] = 64 + np.arange(len(SIGNS))
    table[128:192] = 58 + np.arange(64) % 4
    table[192:224] = 62
    table[224:] = 63
    return table


CLASS = byte_classes()


def language(name: str = "lang"):
    """Two or three letters of a language code in lower case; anything else is 'und'."""
    code = F.lower(F.trim(F.col(name)))
    return F.when(code.rlike("^[a-z]{2,3}$"), code).otherwise(F.lit("und"))


def text_ngrams(text: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The n-gram that ends at each byte, and which of them lie within one text."""
    symbol = CLASS[text]
    grams = np.zeros(max(len(text) - ORDER + 1, 0), dtype=np.uint32)
    for i in range(ORDER):
        grams = grams * np.uint32(SYMBOLS) + symbol[i : len(symbol) - ORDER + 1 + i] if len(grams) else grams
    whole = np.ones(len(grams), dtype=bool)
    for i in range(1, ORDER):
        cut = offsets[1:-1] - i
        whole[cut[(cut >= 0) & (cut < len(grams))]] = False
    return grams, whole


def plain_texts(text: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Which texts of a run have few signs for their words."""
    _, _, first = word_spans(text, offsets)
    signs = np.diff(np.concatenate([[0], np.cumsum(MARKS[text])])[offsets])
    return 100 * signs <= PLAIN_PERCENT * np.diff(first)


def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(lang, plain, gram, n) of the texts of one task, added up before they are shuffled."""
    held: dict[tuple[str, bool], list[tuple[np.ndarray, np.ndarray]]] = {}

    def merged(parts):
        grams, at = np.unique(np.concatenate([g for g, _ in parts]), return_inverse=True)
        return grams, np.bincount(at, np.concatenate([n for _, n in parts])).astype(np.int64)

    for batch in batches:
        table = pa.table({"lang": batch.column("lang"), "text": batch.column("text")})
        for lang in table["lang"].unique().to_pylist():
            texts = table.filter(pc.equal(table["lang"], lang))["text"].combine_chunks()
            for _, text, offsets in text_runs(texts):
                grams, whole = text_ngrams(text, offsets)
                of_plain = np.repeat(plain_texts(text, offsets), np.diff(offsets))[: len(grams)]
                for plain in (True, False):
                    own = grams[whole & (of_plain == plain)]
                    if not len(own):
                        continue
                    parts = held.setdefault((lang, plain), [])
                    parts.append(np.unique(own, return_counts=True))
                    if len(parts) >= 16:
                        held[lang, plain] = [merged(parts)]
    for (lang, plain), parts in held.items():
        grams, n = merged(parts)
        for i in range(0, len(grams), 1 << 18):
            part = grams[i : i + (1 << 18)]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([lang] * len(part), pa.string()),
                    pa.array([plain] * len(part), pa.bool_()),
                    pa.array(part.astype(np.int32)),
                    pa.array(n[i : i + (1 << 18)]),
                ],
                names=["lang", "plain", "gram", "n"],
            )


def learnt_ngrams(counts: DataFrame) -> DataFrame:
    """(lang, gram, n) that the models learn from: plain texts, or all where these hold under half of a language."""
    share = counts.groupBy("lang").agg((2 * F.sum(F.when(F.col("plain"), F.col("n")).otherwise(0)) >= F.sum("n")).alias("_mostly"))
    learnt = counts.join(F.broadcast(share), "lang").filter(F.col("plain") | ~F.col("_mostly"))
    return learnt.groupBy("lang", "gram").agg(F.sum("n").alias("n"))


def discounts(counts: np.ndarray) -> np.ndarray:
    """Modified Kneser-Ney discounts for counts 0, 1, 2 and 3 or more."""
    n1, n2, n3, n4 = (max(int((counts == k).sum()), 1) for k in (1, 2, 3, 4))
    y = n1 / (n1 + 2 * n2)
    found = np.array([0, 1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3])
    return np.clip(found, [0, 0.1, 0.1, 0.1], [0, 0.9, 1.9, 2.9])


def kneser_ney(grams: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, ...]:
    """Model of one language from its sorted n-grams and their counts.

    Returns the n-grams and their log-probabilities, then what an n-gram never
    seen gets: the log of the share that its context leaves, and the
    log-probabilities of the next lower order. Lower orders count the
    different symbols seen before an n-gram, not its occurrences.
    """
    lower = np.full(SYMBOLS, 1 / SYMBOLS)
    for order in range(1, ORDER + 1):
        keys, n = grams, counts
        if order < ORDER:
            keys, n = np.unique(np.unique(grams % SYMBOLS ** (order + 1)) % SYMBOLS**order, return_counts=True)
        off = discounts(n)[np.minimum(n, 3)]
        context = keys // SYMBOLS
        contexts = SYMBOLS ** (order - 1)
        total = np.bincount(context, n, contexts)
        share = np.divide(np.bincount(context, off, contexts), total, out=np.ones(contexts), where=total > 0)
        own = (n - off) / total[context]
        if order == ORDER:
            seen = np.log(own + share[context] * lower[keys % len(lower)])
            return keys.astype(np.uint32), *(x.astype(np.float32) for x in (seen, np.log(share), np.log(lower)))
        base = np.tile(lower, SYMBOLS if order > 1 else 1) * np.repeat(share, SYMBOLS)
        base[keys] += own
        lower = base
    raise AssertionError


def log_probabilities(model: tuple[np.ndarray, ...], grams: np.ndarray) -> np.ndarray:
    """Log-probability of the last symbol of each n-gram after the others."""
    keys, seen, share, lower = model
    at = np.minimum(np.searchsorted(keys, grams), len(keys) - 1)
    return np.where(keys[at] == grams, seen[at], share[grams // SYMBOLS] + lower[grams % len(lower)])


def line_repeats(text: bytes) -> int:
    """Lines with a word that equal an earlier line of the text."""
    lines = [x for x in text.split(b"\n") if x.strip(b" \t\n\v\f\r")]
    return len(lines) - len(set(lines))


def window_repeats(words: np.ndarray, n: int = 3) -> int:
    """Words covered by n-word windows that are found twice or more."""
    grams = ngram_hashes(words, n)
    if not len(grams):
        return 0
    _, at, times = np.unique(grams, return_inverse=True, return_counts=True)
    covered = np.zeros(len(words) + 1, dtype=np.int64)
    places = np.flatnonzero(times[at] > 1)
    np.add.at(covered, places, 1)
    np.add.at(covered, places + n, -1)
    return int((np.cumsum(covered) > 0).sum())


def text_statistics(text: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    """The columns of STATISTICS for every text of a run."""
    begin, end, first = word_spans(text, offsets)
    hashes = span_hashes(text, begin, end)

    def within(marks: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate([[0], np.cumsum(marks)])[offsets])

    space = np.isin(text, [9, 10, 11, 12, 13, 32])
    chars = within(((text & 0xC0) != 0x80) & ~space)
    whole = text.tobytes()
    bounds = list(zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True))
    lines = np.array([line_repeats(whole[a:b]) for a, b in bounds])
    repeats = np.array([window_repeats(hashes[a:b]) for a, b in zip(first[:-1], first[1:], strict=True)])
    return [np.diff(first), chars, within(MARKS[text]), lines, repeats]


def with_text_statistics(docs: DataFrame, models: dict[str, tuple]) -> DataFrame:
    """Replace the ``_text`` column by word statistics and the mean log-probability of a symbol.

    The mean is null for texts shorter than an n-gram.
    """
    shared = docs.sparkSession.sparkContext.broadcast(models)
    kept = [x for x in docs.schema.names if x != "_text"]
    names = [*kept, *[x.split()[0] for x in STATISTICS.split(", ")], "_mean"]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs = np.array(batch.column("_lang").to_pylist(), dtype=object)
            for row, text, offsets in text_runs(batch.column("_text")):
                n_texts = len(offsets) - 1
                grams, whole = text_ngrams(text, offsets)
                of = np.repeat(np.arange(n_texts), np.diff(offsets))[: len(grams)]
                own = langs[row : row + n_texts]
                sums, n = np.zeros(n_texts), np.bincount(of[whole], minlength=n_texts)
                for lang in set(own) & set(shared.value):
                    use = np.flatnonzero(whole & (own == lang)[of])
                    sums += np.bincount(of[use], log_probabilities(shared.value[lang], grams[use]), n_texts)
                mean = np.divide(sums, n, out=np.full(n_texts, np.nan), where=n > 0)
                part = batch.slice(row, n_texts)
                columns = [pa.array(x.astype(np.int64)) for x in text_statistics(text, offsets)]
                yield pa.RecordBatch.from_arrays(
                    [*(part.column(x) for x in kept), *columns, pa.array(mean, from_pandas=True)], names=names
                )

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema if f.name != "_text")
    return docs.mapInArrow(score, f"{fields}, {STATISTICS}, _mean double")


def language_groups(counts: DataFrame) -> list[list[str]]:
    """Languages in groups whose models stay below MODEL_NGRAMS together, where one does not exceed it alone."""
    groups: list[list[str]] = [[]]
    held = 0
    for lang, n in counts.groupBy("lang").count().orderBy("lang").collect():
        if groups[-1] and held + n > MODEL_NGRAMS:
            groups.append([])
            held = 0
        groups[-1].append(lang)
        held += n
    return groups


def language_models(counts: DataFrame, langs: list[str]) -> dict[str, tuple]:
    """Kneser-Ney models of the given languages, built from their counted n-grams."""
    table = counts.filter(F.col("lang").isin(langs)).toArrow()
    models = {}
    for lang in langs:
        own = table.filter(pc.equal(table["lang"], lang))
        grams = own["gram"].to_numpy().astype(np.int64)
        order = np.argsort(grams)
        models[lang] = kneser_ney(grams[order], own["n"].to_numpy()[order])
    return models


def quality_rules(
    docs: DataFrame,
    columns: tuple[str, ...] = ("doc_id",),
    min_words: int = 50,
    max_repeat_percent: int = 50,
    spread: float = 8.0,
) -> DataFrame:
    """Judge every document by its words and by its perplexity.

    Returns ``columns`` with the word statistics, the ``perplexity`` of a
    symbol, ``base_failed`` and ``kept``. A document fails the base rules with
    fewer than ``min_words`` words or with more than ``max_repeat_percent`` of
    them in repeated three-word windows. The others are kept if their
    log-perplexity lies in the band of their language: ``spread`` times the
    distance from the median to the quartile on that side. Equal texts count
    once for it, so that a language made up of copies keeps its other documents.
    The copies are the most predictable texts then; they stay because the upper
    end also covers the band in which every copy counts.

    Null and empty texts fail the base rules; a text shorter than an n-gram
    has no perplexity. Repeated rows are judged alike. Codes that are not two
    or three letters, and nulls, form one language.
    """
    source = docs.select(*columns, language().alias("_lang"), F.col("text").alias("_text"))
    counts = materialize(
        source.select(F.col("_lang").alias("lang"), F.col("_text").alias("text"))
        .mapInArrow(count_ngrams, "lang string, plain boolean, gram int, n long")
        .groupBy("lang", "plain", "gram")
        .agg(F.sum("n").alias("n")),
        "ngrams",
    )
    counts = materialize(learnt_ngrams(counts), "learnt-ngrams")
    groups = language_groups(counts)
    later = [x for group in groups[1:] for x in group]
    parts = []
    for group in groups:
        # The first group also takes the languages without any n-gram.
        own = F.col("_lang").isin(group) if group is not groups[0] else ~F.col("_lang").isin(later) if later else F.lit(True)
        parts.append(with_text_statistics(source.filter(own), language_models(counts, group)))
    scored = materialize(reduce(DataFrame.unionByName, parts), "scored")

    base_failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))
    middle = F.percentile_approx("_mean", [0.25, 0.5, 0.75], 10_000)
    passed = scored.filter(~base_failed).select("_lang", "_mean")
    once, all_rows = (x.groupBy("_lang").agg(middle.alias(q)) for x, q in ((passed.distinct(), "_q"), (passed, "_all")))
    above = lambda q: F.col(q)[1] + spread * (F.col(q)[2] - F.col(q)[1])
    bands = once.join(F.broadcast(all_rows), "_lang").select(
        "_lang",
        (F.col("_q")[1] - spread * (F.col("_q")[1] - F.col("_q")[0])).alias("_low"),
        F.greatest(above("_q"), above("_all")).alias("_high"),
    )
    in_band = F.coalesce(F.col("_mean").between(F.col("_low"), F.col("_high")), F.lit(True))
    return scored.join(F.broadcast(bands), "_lang", "left").select(
        *columns,
        *[x.split()[0] for x in STATISTICS.split(", ")],
        F.exp(-F.col("_mean")).alias("perplexity"),
        base_failed.alias("base_failed"),
        (~base_failed & in_band).alias("kept"),
    )
