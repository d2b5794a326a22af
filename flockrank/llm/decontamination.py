"""Find benchmark passages in documents, small edits included.

Benchmark texts are cut into overlapping windows. By the q-gram lemma a region
within k edits of a window of m bytes shares at least m + 1 - q(k + 1) of its
q-grams with it, on diagonals at most k apart. Shared q-grams are counted in
overlapping diagonal bands; only bands that reach the bound are aligned.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flockrank.llm.words import LOWER, SPACE, text_runs

Q = 12
WINDOW = 100
STEP = 25  # bytes from one window to the next
EDIT_SHARE = 0.05
FOLD = np.where(SPACE, np.uint8(32), LOWER)
BAND = 2 * (int(WINDOW * EDIT_SHARE) + 1)
#: Benchmark windows searched for in one pass; a larger benchmark takes more passes.
BLOCK_WINDOWS = 200_000
MATCHES = "array<struct<item_id:long,start:long,end:long,edits:int>>"
_STEP = np.uint32(0x9E3779B1)


def folded(text: np.ndarray) -> np.ndarray:
    """Letters in lower case, those of Latin-1 included, and white space as spaces."""
    text = FOLD[text]
    accented = np.flatnonzero(text[:-1] == 0xC3) + 1  # the second byte of À to Þ
    text[accented] += np.where((text[accented] < 0x9F) & (text[accented] != 0x97), np.uint8(32), np.uint8(0))
    return text


def qgrams(text: np.ndarray) -> np.ndarray:
    """32-bit hash of the q-gram that starts at each byte, built from halves."""
    if len(text) < Q:
        return np.zeros(0, dtype=np.uint32)
    power = lambda n: np.uint32(pow(int(_STEP), n, 1 << 32))
    one = text.astype(np.uint32) + np.uint32(1)
    two = one[:-1] * power(1) + one[1:]
    four = two[:-2] * power(2) + two[2:]
    eight = four[:-4] * power(4) + four[4:]
    whole = eight[:-4] * power(4) + four[8:]
    return (whole ^ (whole >> np.uint32(15))) * np.uint32(0x2C1B3C6D)


def allowed_edits(lengths: np.ndarray) -> np.ndarray:
    """Edits that a window may have; of a short one, no more than leave a q-gram whole."""
    return np.minimum((lengths * EDIT_SHARE).astype(np.int64), lengths // Q - 1)


@dataclass
class WindowIndex:
    """Windows of a block of the benchmark, with the places of every q-gram in them."""

    items: np.ndarray
    texts: np.ndarray  # one padded window in each row
    lengths: np.ndarray
    grams: np.ndarray  # distinct q-grams, sorted
    first: np.ndarray  # entries of each q-gram in the next two arrays
    window: np.ndarray
    offset: np.ndarray
    present: np.ndarray  # by the upper 22 bits of a q-gram

    @classmethod
    def of(cls, windows: list[tuple[int, bytes]]) -> WindowIndex:
        texts = np.zeros((len(windows), WINDOW), dtype=np.uint8)
        parts = []
        for i, (_, text) in enumerate(windows):
            texts[i, : len(text)] = np.frombuffer(text, np.uint8)
            parts.append(qgrams(texts[i, : len(text)]))
        counts = [len(x) for x in parts]
        all_grams = np.concatenate([np.zeros(0, np.uint32), *parts])
        order = np.argsort(all_grams, kind="stable")
        grams, first = np.unique(all_grams[order], return_index=True)
        present = np.zeros(1 << 22, dtype=bool)
        present[grams >> np.uint32(10)] = True
        window = np.repeat(np.arange(len(windows)), counts)
        offset = np.concatenate([np.zeros(0, np.int64), *map(np.arange, counts)])
        return cls(
            np.array([x for x, _ in windows], dtype=np.int64), texts, np.array([len(x) for _, x in windows], dtype=np.int64),
            grams, np.append(first, len(all_grams)), window[order], offset[order], present,
        )


def windows_of(item: int, text: str) -> list[tuple[int, bytes]]:
    """Overlapping windows that cover a benchmark text; none where it is shorter than a q-gram."""
    data = folded(np.frombuffer(text.strip().encode(), np.uint8)).tobytes()
    if len(data) <= WINDOW:
        return [(item, data)] if len(data) >= Q else []
    starts = [*range(0, len(data) - WINDOW, STEP), len(data) - WINDOW]
    return [(item, data[x : x + WINDOW]) for x in starts]


def likely_bands(index: WindowIndex, text: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, window and first diagonal of every band that shares enough q-grams."""
    grams = qgrams(text)
    places = np.flatnonzero(index.present[grams >> np.uint32(10)])
    at = np.minimum(np.searchsorted(index.grams, grams[places]), len(index.grams) - 1)
    found = index.grams[at] == grams[places]
    places, at = places[found], at[found]
    times = index.first[at + 1] - index.first[at]
    entry = np.repeat(index.first[at] - np.concatenate([[0], np.cumsum(times)[:-1]]), times) + np.arange(times.sum())
    places = np.repeat(places, times)
    window = index.window[entry]
    diagonal = places - index.offset[entry] + WINDOW  # never negative
    document = np.searchsorted(offsets, places, "right") - 1
    needed = index.lengths + 1 - Q * (allowed_edits(index.lengths) + 1)
    found = []
    for shift in (0, BAND // 2):
        rows = np.stack([document, window, (diagonal + shift) // BAND])
        order = np.lexsort(rows)
        rows = rows[:, order]
        new = np.flatnonzero(np.append(True, (np.diff(rows) != 0).any(axis=0))) if rows.shape[1] else np.zeros(0, np.int64)
        counts = np.diff(np.append(new, rows.shape[1]))
        keep = new[counts >= needed[rows[1, new]]]
        found.append(np.stack([rows[0, keep], rows[1, keep], rows[2, keep] * BAND - shift - WINDOW]))
    return tuple(np.concatenate(found, axis=1))


def banded_edits(
    index: WindowIndex, text: np.ndarray, offsets: np.ndarray, document: np.ndarray, window: np.ndarray, start: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Fewest edits between each window and a region on its band's diagonals, and where that region ends."""
    steps = np.arange(BAND)
    cost = np.zeros((len(window), BAND), dtype=np.int32)
    edits, ends = np.full(len(window), WINDOW), np.zeros(len(window), dtype=np.int64)
    low, high = offsets[document][:, None], offsets[document + 1][:, None]
    for i in range(WINDOW):
        places = start[:, None] + steps + i
        inside = (places >= low) & (places < high)
        same = inside & (text[np.clip(places, 0, len(text) - 1)] == index.texts[window, i][:, None])
        new = cost + ~same
        new[:, :-1] = np.minimum(new[:, :-1], cost[:, 1:] + 1)
        cost = np.minimum.accumulate(new - steps, axis=1) + steps
        done = index.lengths[window] == i + 1
        edits[done] = cost[done].min(axis=1)
        ends[done] = start[done] + cost[done].argmin(axis=1) + i + 1
    return edits, ends


def text_matches(index: WindowIndex, column: pa.Array) -> pa.Array:
    """Benchmark regions of every text: item, first and last byte of what matches, fewest edits of a window."""
    result = []
    for _, text, offsets in text_runs(column):
        text = folded(text)
        matches: list[dict[int, list[int]]] = [{} for _ in offsets[1:]]
        bands = likely_bands(index, text, offsets)
        for at in range(0, len(bands[0]), 4096):
            document, window, start = (x[at : at + 4096] for x in bands)
            edits, ends = banded_edits(index, text, offsets, document, window, start)
            good = np.flatnonzero(edits <= allowed_edits(index.lengths[window]))
            for i in good.tolist():
                end = int(ends[i] - offsets[document[i]])
                begin, item = max(end - int(index.lengths[window[i]]), 0), int(index.items[window[i]])
                old = matches[document[i]].setdefault(item, [begin, end, int(edits[i])])
                old[:] = min(old[0], begin), max(old[1], end), min(old[2], int(edits[i]))
        result += [[{"item_id": k, "start": a, "end": b, "edits": e} for k, (a, b, e) in sorted(x.items())] for x in matches]
    kind = pa.struct([("item_id", pa.int64()), ("start", pa.int64()), ("end", pa.int64()), ("edits", pa.int32())])
    return pa.array(result, pa.list_(kind))


def benchmark_matches(benchmark: DataFrame, text: str = "text") -> Column:
    """Column of the benchmark regions found in a text (see ``MATCHES``), empty for null and clean texts.

    Upper and lower case, and kinds of white space, count as equal. Of a
    benchmark text, any 125 bytes in a row are found when at most 5% are
    edited. Shorter benchmark texts are found as a whole; those below 12 bytes,
    a word or two, are too short to tell. Texts of any length are searched to
    their end, and repeated rows alike. The benchmark goes through the driver
    and to the tasks in blocks of bounded size.
    """
    context = benchmark.sparkSession.sparkContext
    found, block = [], []

    def search(windows: list[tuple[int, bytes]]) -> Column:
        index = context.broadcast(vars(WindowIndex.of(windows)))

        @F.arrow_udf(MATCHES)
        def matches(texts: pa.Array) -> pa.Array:
            return text_matches(WindowIndex(**index.value), texts)

        return matches(F.col(text))

    for item_id, words in benchmark.filter("item_id is not null and text is not null").select("item_id", "text").distinct().toLocalIterator():
        block += windows_of(item_id, words)
        if len(block) >= BLOCK_WINDOWS:
            found.append(search(block))
            block = []
    if block:
        found.append(search(block))
    return F.concat(*found) if found else F.array().cast(MATCHES)
