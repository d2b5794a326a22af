"""Remove every byte covered by a 100-byte string that starts earlier in the corpus.

Strings are compared by the names of suffixes in a difference cover modulo 3:
suffixes at places that leave 1 or 2 get names from their first 24 bytes, then
from triples of names, sorted, so that a name stands for 72 bytes. Any two places
reach sampled ones after at most two bytes, so what remains is merged in by those
bytes and the name that follows.

Only stretches that can repeat in part are named. The 37 bytes with the lowest hash
inside a string are its anchor, and equal strings have equal anchors. The strings on
one anchor form a run. If its anchor occurs once, none of them repeats; if the whole
run occurs earlier, all of them do. Open are the others: the first of each kind of
run, where one anchor has several kinds. They hold the first place of every string
that they share, so they can be judged by themselves: once more by anchors of 85
bytes, whose runs are shorter, and what is open then by names.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flockrank.llm.chunk_dedup import without_spans
from flockrank.llm.order import with_positions
from flockrank.llm.words import span_hashes, text_runs
from flockrank.plans.stages import discard, materialize

LENGTH = 100
CHOICES = (64, 16)  # places in a string that its anchor may take, in each pass
ANCHORS = "anchor long, run long, id long, row_key long, start long, length long"
SUFFIXES = "id long, row_key long, stretch long, stop long, place long, a long, b long, c long, edge long"


def lowest_places(values: np.ndarray, choices: int) -> np.ndarray:
    """Place of the first lowest value among every ``choices`` (a power of two) values in a row."""
    at = np.arange(len(values))
    step = 1
    while step < choices:
        left, right = at[:-step], at[step:]
        at = np.where(values[left] <= values[right], left, right)
        step *= 2
    return at


def listed_places(spans: pa.ListArray, offsets: np.ndarray) -> np.ndarray:
    """The places of a run of texts that lie in the spans (start, length) of their text."""
    of = np.repeat(offsets[:-1], spans.value_lengths().to_numpy())
    starts, lengths = (spans.flatten().field(x).to_numpy() for x in ("start", "length"))
    change = np.zeros(offsets[-1] + 1, np.int64)
    np.add.at(change, of + starts, 1)
    np.add.at(change, of + starts + lengths, -1)
    return np.flatnonzero(np.cumsum(change) > 0)


def anchor_runs(texts: DataFrame, choices: int) -> DataFrame:
    """(anchor, run, id, row_key, start, length): the strings that start in ``length`` places from ``start`` share an anchor.

    ``run`` is the hash of all bytes that they cover. Only strings that start in ``spans`` are listed.
    """
    width = LENGTH + 1 - choices

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, keys = (batch.column(x).to_numpy() for x in ("id", "row_key"))
            for row, text, offsets in text_runs(batch.column("text")):
                places = listed_places(batch.column("spans").slice(row, len(offsets) - 1), offsets)
                if not len(places):
                    continue
                begin = np.arange(len(text) + 1 - width)
                hashes = span_hashes(text, begin, begin + width)
                lowest = lowest_places(hashes, choices)[places]
                of = np.searchsorted(offsets, places, "right") - 1
                breaks = (np.diff(lowest) != 0) | (np.diff(of) != 0) | (np.diff(places) != 1)
                first = np.flatnonzero(np.append(True, breaks))
                of, start, length = of[first], places[first], np.diff(np.append(first, len(places)))
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(hashes[lowest[first]].view(np.int64)),
                        pa.array(span_hashes(text, start, start + length + LENGTH - 1).view(np.int64)),
                        pa.array(ids[row + of]),
                        pa.array(keys[row + of]),
                        pa.array(start - offsets[of]),
                        pa.array(length),
                    ],
                    names=["anchor", "run", "id", "row_key", "start", "length"],
                )

    return texts.select("id", "row_key", "text", "spans").mapInArrow(listed, ANCHORS)


def judged_runs(anchors: DataFrame) -> DataFrame:
    """(row_key, start, length, later) of the runs that occur earlier as a whole, and of the open ones."""
    shared = anchors.groupBy("anchor").agg(F.count("*").alias("n")).filter("n > 1").select("anchor")
    runs = materialize(anchors.join(shared, "anchor"), "runs")
    kinds = runs.groupBy("anchor", "run").agg(F.min(F.struct("id", "start")).alias("first"))
    several = kinds.groupBy("anchor").agg((F.count("*") > 1).alias("several"))
    kinds = kinds.join(several, "anchor").select("anchor", "run", "several", F.col("first.id").alias("first_id"), F.col("first.start").alias("first_start"))
    is_later = (F.col("id") > F.col("first_id")) | (F.col("start") > F.col("first_start"))
    judged = runs.join(kinds, ["anchor", "run"]).withColumn("later", is_later).filter("later or several")
    stored = materialize(judged.select("row_key", "start", "length", "later"), "judged")
    discard(runs)
    return stored


def list_suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sampled suffixes of the stretches that may repeat, with their first 24 bytes as three numbers.

    ``edge`` holds the bytes 2 and 1 before it and 96, 97 and 99 after it, 0 where there are none.
    """
    for batch in batches:
        ids, keys = (batch.column(x).to_numpy() for x in ("id", "row_key"))
        spans = batch.column("spans")
        for row, text, offsets in text_runs(batch.column("text"), 1 << 18):
            for i, (a, b) in enumerate(zip(offsets[:-1], offsets[1:], strict=True), row):
                size = int(b - a)
                own = np.concatenate([np.zeros(2, np.int64), text[a:b], np.zeros(LENGTH, np.int64)])
                change = np.zeros(size + 1, np.int64)
                listed = spans[i].values
                starts, lengths = (listed.field(x).to_numpy() for x in ("start", "length"))
                np.add.at(change, starts, 1)
                np.add.at(change, starts + lengths + LENGTH - 1, -1)
                inside = np.cumsum(change) > 0
                edges = np.flatnonzero(np.diff(np.concatenate([[False], inside])))
                begin, stop = edges[::2], edges[1::2]
                place = np.flatnonzero(inside[:-1] & (np.arange(size) % 3 > 0))
                of = np.searchsorted(begin, place, "right") - 1
                known = place + 24 <= stop[of]
                place, of = place[known], of[known]
                eight = own
                for width in (1, 2, 4):
                    eight = eight[:-width] << 8 * width | eight[width:]
                edge = np.zeros(len(place), np.int64)
                for shift in (-2, -1, 96, 97, 99):
                    edge = edge << 8 | own[place + 2 + shift]
                constant = [np.full(len(place), x) for x in (ids[i], keys[i])]
                triple = [eight[place + 2 + x] for x in (0, 8, 16)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x) for x in (*constant, begin[of], stop[of], place, *triple, edge)],
                    names=["id", "row_key", "stretch", "stop", "place", "a", "b", "c", "edge"],
                )


def along() -> Window:
    """Sampled suffixes three bytes apart, in each stretch."""
    return Window.partitionBy("row_key", "stretch", F.col("place") % 3).orderBy("place")


def named(triples: DataFrame) -> DataFrame:
    """Name every suffix by the place of its triple (a, b, c) in their sorted order; the triples are read twice."""
    names = with_positions(triples.select("a", "b", "c").distinct(), [F.col("a"), F.col("b"), F.col("c")], "name", "_names")
    return triples.join(names.drop("_names"), ["a", "b", "c"]).drop("a", "b", "c")


def repeated_strings(suffixes: DataFrame) -> DataFrame:
    """(row_key, place) of the 100-byte strings that also start earlier."""
    after = suffixes.withColumns({"after24": F.lead("name", 8).over(along()), "after27": F.lead("name", 9).over(along())})
    byte = lambda k: F.shiftright("edge", 8 * k).bitwiseAND(255)
    # The same string is named from itself, from its second byte or from its third; two places share one of these.
    form = lambda number, back, around, after: F.struct(
        F.lit(number).alias("form"), (F.col("place") - back).alias("start"), around.cast("long").alias("bytes"), F.col(after).alias("next")
    )
    before = F.shiftright("edge", 24) * 65536 + F.shiftright("edge", 8).bitwiseAND(65535)
    forms = F.explode(F.array(form(0, 0, byte(0), "after27"), form(1, 1, byte(3), "after27"), form(2, 2, before, "after24")))
    listed = after.select("id", "row_key", "stretch", "stop", "name", forms.alias("f")).select("id", "row_key", "stretch", "stop", "name", "f.*")
    listed = listed.filter(f"next is not null and start >= stretch and start + {LENGTH} <= stop").drop("stretch", "stop")
    listed = materialize(listed, "strings")
    key = ["form", "name", "next", "bytes"]
    # Null ids have the lowest number, so the first of (id, start) is the earliest place.
    first = listed.groupBy(*key).agg(F.count("*").alias("n"), F.min(F.struct("id", "start")).alias("first")).filter("n > 1")
    later = listed.join(first.select(*key, "first.id", "first.start").toDF(*key, "first_id", "first_start"), key)
    return later.filter("id > first_id or start > first_start").select("row_key", F.col("start").alias("place")).distinct()


def remove_repeated_strings(docs: DataFrame) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept_sha256) of every document.

    A byte goes if a string of 100 bytes over it also starts in a document with
    a smaller doc_id, or further up in the same document; null ids come first,
    and rows that repeat an id count as the same document. Texts are UTF-8
    bytes, a null text is empty, and matches never cross documents.
    """
    rank = F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63)))
    keyed = docs.select("doc_id", "text", rank.alias("id"), F.xxhash64("text").alias("text_key"))
    keyed = keyed.withColumn("row_key", F.xxhash64("id", "text_key"))
    # Of equal texts the first stands for all: the others go as a whole.
    long = keyed.filter(F.octet_length("text") >= LENGTH)
    texts = materialize(long.groupBy("text_key").agg(F.min("id").alias("id"), F.first("text").alias("text")), "texts")
    texts = texts.withColumn("row_key", F.xxhash64("id", "text_key"))
    sizes = long.select("id", "text_key", "row_key", F.octet_length("text").cast("long").alias("length")).distinct()
    copies = sizes.join(texts.select("text_key", F.col("id").alias("first_id")), "text_key").filter("id > first_id")

    strings = F.struct(F.lit(0).cast("long").alias("start"), (F.octet_length("text") - LENGTH + 1).cast("long").alias("length"))
    still = texts.withColumn("spans", F.array(strings))
    repeats = copies.select("row_key", F.lit(0).cast("long").alias("start"), "length")
    for choices in CHOICES:
        judged = judged_runs(anchor_runs(still, choices))
        repeats = repeats.unionByName(judged.filter("later").select("row_key", "start", (F.col("length") + LENGTH - 1).alias("length")))
        spans = judged.filter("not later").groupBy("row_key").agg(F.collect_list(F.struct("start", "length")).alias("spans"))
        still = texts.join(spans, "row_key")
    suffixes = materialize(still.select("id", "row_key", "text", "spans").mapInArrow(list_suffixes, SUFFIXES), "suffixes")
    triples = named(suffixes).withColumns({"b": F.lead("name", 8).over(along()), "c": F.lead("name", 16).over(along())})
    triples = materialize(triples.withColumnRenamed("name", "a").filter("c is not null"), "triples")
    discard(suffixes)
    places = repeated_strings(named(triples))
    discard(triples)

    run = F.col("place") - F.row_number().over(Window.partitionBy("row_key").orderBy("place"))
    runs = places.withColumn("run", run).groupBy("row_key", "run").agg(F.min("place").alias("start"), (F.max("place") - F.min("place") + LENGTH).alias("length"))
    runs = runs.drop("run").unionByName(repeats)
    spans = runs.groupBy("row_key").agg(F.collect_list(F.struct("start", "length")).alias("spans"))

    @F.arrow_udf("struct<n_bytes:long,n_removed:long,n_spans:long,kept_sha256:string>")
    def cut(texts: pa.Array, starts: pa.Array, lengths: pa.Array) -> pa.Array:
        rows = []
        for text, a, b in zip(texts.cast(pa.binary()), starts.to_pylist(), lengths.to_pylist(), strict=True):
            text = text.as_py() or b""
            kept, removed, n = without_spans(text, a or [], b or [], 1)
            rows.append({"n_bytes": len(text), "n_removed": removed, "n_spans": n, "kept_sha256": sha256(kept).hexdigest()})
        return pa.array(rows)

    found = keyed.join(spans, "row_key", "left")
    return found.select("doc_id", cut("text", F.col("spans.start"), F.col("spans.length")).alias("c")).select("doc_id", "c.*")
