"""Remove text that an earlier document already holds, by content-defined chunks.

A gear hash of the last 16 bytes decides where a chunk ends, so the cuts inside
a passage are the same wherever it stands, also after insertions before it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flockrank.llm.words import span_hashes, text_runs
from flockrank.plans.stages import materialize

GEAR = np.random.default_rng(7_919).integers(0, 1 << 16, 256, dtype=np.uint16)
REACH = 16  # bytes that a 16-bit gear hash depends on
MEAN_CHUNK = 48
MAX_CHUNK = 1024
CLEANED = "text string, n_bytes long, n_removed long, n_spans long"


def chunk_ends(text: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Ends of the chunks of all texts of a run; every text's end is one."""
    gear = GEAR[text]
    for step in (1, 2, 4, 8):  # after each step a hash reaches twice as far back
        gear[step:] = gear[step:] + (gear[:-step] << np.uint16(step))
    cut = gear < (1 << 16) // MEAN_CHUNK
    for i in range(REACH - 1):  # these hashes reach into the text before
        early = offsets[:-1] + i
        cut[early[early < offsets[1:]]] = False
    ends = np.union1d(np.flatnonzero(cut) + 1, offsets[1:])
    starts = np.concatenate([[0], ends[:-1]])
    extra = np.maximum((ends - starts - 1) // MAX_CHUNK, 0)
    if extra.any():  # long stretches without a cut, such as one repeated character
        of = np.repeat(np.arange(len(ends)), extra)
        nth = np.arange(extra.sum()) - np.repeat(np.cumsum(extra) - extra, extra) + 1
        ends = np.union1d(ends, starts[of] + nth * MAX_CHUNK)
    return ends[ends > 0]


def list_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(digest, id, row_key, start, length) of every chunk."""
    for batch in batches:
        ids, keys = (batch.column(x).to_numpy() for x in ("id", "row_key"))
        for row, text, offsets in text_runs(batch.column("text")):
            if not len(text):
                continue
            ends = chunk_ends(text, offsets)
            starts = np.concatenate([[0], ends[:-1]])
            of = np.searchsorted(offsets, starts, "right") - 1
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(span_hashes(text, starts, ends).view(np.int64)),
                    pa.array(ids[row + of]),
                    pa.array(keys[row + of]),
                    pa.array(starts - offsets[of]),
                    pa.array((ends - starts).astype(np.int32)),
                ],
                names=["digest", "id", "row_key", "start", "length"],
            )


def without_spans(text: bytes, starts: list[int], lengths: list[int], least: int) -> tuple[bytes, int, int]:
    """The text without its runs of at least ``least`` listed bytes, how many bytes went, and in how many runs."""
    runs: list[list[int]] = []
    for start, length in sorted(zip(starts, lengths, strict=True)):
        if runs and start <= runs[-1][1]:
            runs[-1][1] = max(runs[-1][1], start + length)
        else:
            runs.append([start, start + length])
    runs = [x for x in runs if x[1] - x[0] >= least]
    kept = b"".join(text[a:b] for a, b in zip([0, *(x[1] for x in runs)], [*(x[0] for x in runs), len(text)], strict=True))
    return kept, sum(b - a for a, b in runs), len(runs)


def remove_repeated_chunks(docs: DataFrame, least: int = 64) -> DataFrame:
    """Cut out of every text the chunks that occur earlier.

    Earlier means in a document with a smaller doc_id, or further up in the
    same one; null ids come first. Rows that repeat an id count as the same
    document. Runs of repeated chunks below ``least`` bytes stay. Replaces
    ``text`` and adds ``n_bytes`` (of the input), ``n_removed`` and ``n_spans``;
    bytes of a character cut in two are dropped from the text. A null text
    becomes empty. Input columns with these names are replaced.
    """
    keyed = docs.drop("n_bytes", "n_removed", "n_spans").withColumn("_row_key", F.xxhash64("doc_id", "text"))
    rank = F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63)))
    chunks = keyed.select(rank.alias("id"), F.col("_row_key").alias("row_key"), "text").mapInArrow(
        list_chunks, "digest long, id long, row_key long, start long, length int"
    )
    repeated = chunks.groupBy("digest").agg(F.count("*").alias("n"), F.min("id").alias("first_id")).filter("n > 1")
    found = materialize(chunks.join(repeated.drop("n"), "digest"), "chunks")
    first = found.filter("id = first_id").groupBy("digest").agg(F.min("start").alias("first_start"))
    later = found.join(first, "digest").filter("id > first_id or start > first_start")
    spans = later.groupBy("row_key").agg(F.collect_set(F.struct("start", "length")).alias("_spans"))

    @F.arrow_udf(f"struct<{CLEANED.replace(' string', ':string').replace(' long', ':long')}>")
    def cleaned(texts: pa.Array, starts: pa.Array, lengths: pa.Array) -> pa.Array:
        rows = []
        for text, a, b in zip(texts.cast(pa.binary()), starts.to_pylist(), lengths.to_pylist(), strict=True):
            text = text.as_py() or b""
            kept, removed, n = without_spans(text, a or [], b or [], least)
            rows.append((kept.decode("utf-8", "ignore"), len(text), removed, n))
        return pa.StructArray.from_arrays(
            [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), (pa.string(), *[pa.int64()] * 3), strict=True)],
            names=["text", "n_bytes", "n_removed", "n_spans"],
        )

    joined = keyed.join(spans.withColumnRenamed("row_key", "_row_key"), "_row_key", "left")
    result = joined.withColumn("_clean", cleaned("text", F.col("_spans.start"), F.col("_spans.length")))
    names = ("text", "n_bytes", "n_removed", "n_spans")
    return result.withColumns({x: F.col(f"_clean.{x}") for x in names}).drop("_row_key", "_spans", "_clean")
