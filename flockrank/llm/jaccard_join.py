"""Similarity join of documents on word n-grams, by vertical partitioning.

N-grams are ordered by their hash and the order is cut into fragments. The
first fragment, thinner for longer documents, finds candidate pairs; the
overlap of a pair is counted in each fragment by itself and summed.

Only classes of equal n-gram sets take part, so copies cost nothing, and the
join looks for what connects documents: each set is first compared with the
set it meets most often; after that only n-grams that occur in different
components count, and only sets made up of such n-grams are compared further,
turn by turn with a few partners each, and in the end with all that are left.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flockrank.llm.components import connected_components
from flockrank.llm.words import LOWER, ngram_hashes, span_hashes, text_runs, word_spans
from flockrank.plans.stages import discard, materialize

#: A document shows 64 to 128 of its n-grams in the first fragment, or all when it has fewer.
SHOWN = 64
#: Two linked documents share at least this part of what they show there. For 48 n-grams, of
#: which three quarters are shared on average, fewer are shared once in 10**11 pairs.
SHOWN_SHARE = 0.25
CLASS_MASK = 63
FRAGMENTS = 4
#: Keys up to this number are sent to every task; more are joined by a shuffle.
BROADCAST_ROWS = 2_000_000
#: N-gram lists with up to this many n-grams in all (16 MB) are sent to every task.
BROADCAST_NGRAMS = 2_000_000
#: Sets are compared with so many partners at a time, as long as more than this part of the pairs are linked.
PARTNERS = 32
LINKING_SHARE = 0.01


def ngram_sets(column: pa.Array, n: int) -> Iterator[np.ndarray]:
    """The sorted distinct n-gram hashes of every text, A-Z in lower case.

    A text with fewer words has its whole sequence as its only n-gram, one
    without words has none.
    """
    for _, text, offsets in text_runs(column):
        text = LOWER[text]
        begin, end, first = word_spans(text, offsets)
        words = span_hashes(text, begin, end)
        for a, b in zip(first[:-1].tolist(), first[1:].tolist(), strict=True):
            size = min(n, b - a)
            grams = ngram_hashes(words[a:b], size) if size else words[:0]
            yield np.unique(grams + np.uint64(n - size))


def set_key(grams: np.ndarray) -> int | None:
    """64-bit name of an n-gram set; none for the empty set."""
    return int.from_bytes(blake2b(grams.tobytes(), digest_size=8).digest(), "little", signed=True) if len(grams) else None


def shown(grams: np.ndarray, threshold: float) -> Iterator[np.ndarray]:
    """What a set shows in the first fragment, once for each class of sizes it may have partners in.

    Class c takes the n-grams whose hash lies in the lowest 2**-c part of the
    order. Its number replaces their last six bits, so that classes never meet.
    """
    own = max(0, int(np.log2(max(len(grams), 1) / SHOWN)))
    classes = [own, own + 1] if len(grams) >= threshold * SHOWN * 2 ** (own + 1) else [own]
    for c in classes:
        part = grams[: np.searchsorted(grams, np.uint64((1 << (64 - c)) - 1), "right")]
        yield np.unique((part & np.uint64(~CLASS_MASK & (2**64 - 1))) | np.uint64(c)).view(np.int64)


def keyed_sets(docs: DataFrame, n: int, threshold: float) -> DataFrame:
    """(doc_id, text_key, set, size, shown) of every document."""

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, sizes, parts = [], [], []
            for grams in ngram_sets(batch.column("text"), n):
                keys.append(set_key(grams))
                sizes.append(len(grams))
                parts.append(np.concatenate(list(shown(grams, threshold))) if len(grams) else [])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("text_key"), pa.array(keys, pa.int64()), pa.array(sizes, pa.int64()),
                 pa.array(parts, pa.list_(pa.int64()))],
                names=["doc_id", "text_key", "set", "size", "shown"],
            )

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.xxhash64("text").alias("text_key"), "text").mapInArrow(
        keyed, f"doc_id {id_type}, text_key long, set long, size long, shown array<long>"
    )


def sizes_by_class(keyed: DataFrame) -> DataFrame:
    """(set, class, k): how many n-grams each set shows in each class."""
    one = keyed.filter("set is not null").select("set", F.expr(f"transform(shown, x -> x & {CLASS_MASK})").alias("classes"))
    each = one.select("set", "classes", F.explode(F.array_distinct("classes")).alias("class"))
    return each.select("set", "class", F.size(F.filter("classes", lambda x: x == F.col("class"))).alias("k")).distinct()


def small(df: DataFrame) -> DataFrame:
    """The table marked for broadcast if it has few rows, so that joins need not gather hot keys."""
    return F.broadcast(df) if df.count() <= BROADCAST_ROWS else df


def meeting_points(rows: DataFrame, sizes: DataFrame, share: float, by: list[str]) -> DataFrame:
    """The rows (gram, set, part) through which a set can reach sets of other parts.

    ``sizes`` holds the number ``k`` of n-grams that a set has for each value of
    ``by``. A linked set shares at least ``share`` of them. Sets with fewer
    n-grams that occur in another part drop out. Of the others' n-grams the
    most frequent are marked not ``rare``: as many as cannot be all that is shared.
    """
    spread = rows.groupBy("gram").agg(F.count("*").alias("n"), F.min("part").alias("low"), F.max("part").alias("high"))
    shared = rows.join(spread.filter("low <> high").select("gram", "n"), "gram").withColumn("class", F.col("gram").bitwiseAND(CLASS_MASK))
    own = Window.partitionBy(*by)
    needed = F.ceil(F.col("k") * share)
    return (
        shared.withColumn("common", F.count("*").over(own))
        .withColumn("place", F.row_number().over(own.orderBy("n", "gram")))
        .join(sizes, by)
        .filter(F.col("common") >= needed)
        .select("gram", "set", "part", "n", "common", "place", (F.col("place") <= F.col("common") - needed + 1).alias("rare"))
    )


def likeliest_partners(meeting: DataFrame) -> DataFrame:
    """Pairs (a, b) of every set b and the set a that leads most of its n-grams.

    The leader of an n-gram is the set whose n-grams are the most frequent in
    sum: in a family of edited copies that is the text closest to all of them.
    Rare n-grams count more, as copies of an edited copy share its edits.
    """
    weights = meeting.groupBy("set").agg(F.sum("n").alias("weight"))
    leaders = meeting.join(weights, "set").groupBy("gram").agg(F.max(F.struct("weight", "set")).alias("leader"))
    pairs = meeting.join(leaders.select("gram", F.col("leader.set").alias("a")), "gram").filter("a <> set")
    best = pairs.groupBy("set", "a").agg(F.sum(1 / F.col("n")).alias("n")).groupBy("set").agg(F.max(F.struct("n", "a")).alias("best"))
    return best.select(F.col("best.a").alias("a"), F.col("set").alias("b"))


def fragment_table(docs: DataFrame, wanted: DataFrame, n: int) -> DataFrame:
    """(set, fragment, grams) of the wanted sets, read again from one text of each."""
    texts = docs.select(F.xxhash64("text").alias("text_key"), "text").join(small(wanted), "text_key")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bounds = np.array([(i << 64) // FRAGMENTS for i in range(1, FRAGMENTS)], dtype=np.uint64)
        for batch in batches:
            for at in range(0, len(batch), 512):
                part = batch.slice(at, 512)
                rows = [
                    (key, f, grams)
                    for key, whole in zip(part.column("set").to_pylist(), ngram_sets(part.column("text"), n), strict=True)
                    for f, grams in enumerate(np.split(whole.view(np.int64), np.searchsorted(whole, bounds)))
                    if len(grams)
                ]
                kinds = (pa.int64(), pa.int32(), pa.list_(pa.int64()))
                columns = zip(*rows, strict=True) if rows else ([], [], [])
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds, strict=True)], names=["set", "fragment", "grams"])

    # Texts that repeat have equal rows here.
    return texts.mapInArrow(cut, "set long, fragment int, grams array<long>").dropDuplicates(["set", "fragment"])


def light(fragments: DataFrame) -> DataFrame:
    """The lists marked for broadcast if they are short in sum: sets near many others then need no copy for each pair."""
    total = fragments.agg(F.sum(F.size("grams"))).first()[0] or 0
    return F.broadcast(fragments) if total <= BROADCAST_NGRAMS else fragments


def linked_pairs(pairs: DataFrame, fragments: DataFrame, sizes: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose intersection is at least ``percent`` of their union."""
    x = fragments.select(F.col("set").alias("a"), "fragment", F.col("grams").alias("x"))
    y = fragments.select(F.col("set").alias("b"), "fragment", F.col("grams").alias("y"))
    partial = pairs.join(x, "a").join(y, ["b", "fragment"]).select("a", "b", F.size(F.array_intersect("x", "y")).alias("common"))
    summed = partial.groupBy("a", "b").agg(F.sum("common").alias("common"))
    union = F.col("size_a") + F.col("size_b") - F.col("common")
    return (
        summed.join(sizes.toDF("a", "size_a"), "a")
        .join(sizes.toDF("b", "size_b"), "b")
        .filter(100 * F.col("common") >= percent * union)
        .select("a", "b")
    )


def with_parts(rows: DataFrame, parts: DataFrame) -> DataFrame:
    """(gram, set, part) with the component of each set, or the set itself where it has no link."""
    placed = rows.select("gram", "set").join(small(parts.withColumnRenamed("node", "set")), "set", "left")
    return placed.select("gram", "set", F.coalesce("component", "set").alias("part"))


def bounded(rows: DataFrame, sizes: DataFrame) -> DataFrame:
    """(gram, set, part, after, size) of the rare n-grams; ``after`` counts those from here on that occur in other parts."""
    columns = ["gram", "set", "part", "after", "size"]
    return rows.filter("rare").withColumn("after", F.col("common") - F.col("place") + 1).select(*columns[:-1]).join(sizes, "set").select(*columns)


def may_link(after_a: str, after_b: str, size_a: str, size_b: str, percent: int) -> Column:
    """Whether two sets can be similar enough if they share only n-grams from this one on."""
    most = F.least(after_a, after_b)
    return 100 * most >= percent * (F.col(size_a) + F.col(size_b) - most)


def next_partners(rows: DataFrame, sizes: DataFrame, percent: int, turn: int) -> DataFrame:
    """Up to PARTNERS pairs (a, b) for every set, with likely partners from other parts; each turn draws others.

    At each n-gram up to PARTNERS sets, drawn by hash, stand for all that hold it,
    so what a set is compared with does not grow with the number of sets like it.
    """
    sized = bounded(rows, sizes)
    draw = F.xxhash64(F.lit(turn), "gram", "set")
    slots = sized.groupBy("gram", F.pmod(draw, F.lit(PARTNERS)).alias("slot")).agg(F.max(F.struct(draw.alias("draw"), "set", "part", "after", "size")).alias("of"))
    drawn = slots.select("gram", *[F.col(f"of.{x}").alias(f"{x}_b") for x in ("set", "part", "after", "size")])
    met = sized.join(drawn, "gram").filter(F.col("part") != F.col("part_b")).filter(may_link("after", "after_b", "size", "size_b", percent))
    often = met.groupBy("set", "set_b").agg(F.count("*").alias("n"))
    first = Window.partitionBy("set").orderBy(F.desc("n"), F.xxhash64(F.lit(turn), "set", "set_b"))
    best = often.withColumn("place", F.row_number().over(first)).filter(F.col("place") <= PARTNERS)
    return best.select(F.least("set", "set_b").alias("a"), F.greatest("set", "set_b").alias("b")).distinct()


def open_pairs(rows: DataFrame, sizes: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) from different parts that meet at a rare n-gram and may be similar enough.

    From the first n-gram that two sets have in common on, each still has so many
    that occur in other parts; the pair is formed only where these suffice. Sets
    with too much of their own never pair, and others at few n-grams.
    """
    sized = bounded(rows, sizes)
    a, b = sized.toDF("gram", "a", "part_a", "after_a", "size_a"), sized.toDF("gram", "b", "part_b", "after_b", "size_b")
    alike = may_link("after_a", "after_b", "size_a", "size_b", percent)
    return a.join(b, "gram").filter((F.col("part_a") != F.col("part_b")) & (F.col("a") < F.col("b")) & alike).select("a", "b").distinct()


def near_duplicates(docs: DataFrame, n: int = 5, percent: int = 75) -> DataFrame:
    """Component of every document under links of similar n-gram sets.

    Two documents are linked when the intersection of their sets of distinct
    ``n``-word shingles is at least ``percent`` of the union. Returns doc_id,
    text_key (hash of the text), n_shingles and component_id, the smallest
    doc_id reachable by links. Documents without words have no shingles and
    no links; null ids count only where a component has no other. N-grams and
    sets are compared by 64-bit hashes.
    """
    keyed = materialize(keyed_sets(docs, n, percent / 100).withColumn("row", F.monotonically_increasing_id()), "sets")
    # One row of each set, found without moving what the sets show.
    sets = keyed.join(small(keyed.filter("set is not null").groupBy("set").agg(F.min("row").alias("row")).select("row")), "row", "left_semi")
    sizes = keyed.filter("set is not null").select("set", "size").distinct()
    by_class = sizes_by_class(keyed)
    rows = sets.select("set", F.explode("shown").alias("gram")).select("gram", "set", F.col("set").alias("part"))
    meeting = materialize(meeting_points(rows, by_class, SHOWN_SHARE, ["set", "class"]), "meeting")
    wanted = keyed.join(meeting.select("set").distinct(), "set", "left_semi").groupBy("set").agg(F.min("text_key").alias("text_key"))
    fragments = materialize(fragment_table(docs, wanted, n), "fragments")

    links = materialize(linked_pairs(likeliest_partners(meeting), fragments, sizes, percent), "pairs")
    parts = connected_components(links)
    # Sets that still share enough with other components, first by what they show, then by all they have.
    left = meeting_points(with_parts(meeting, parts), by_class, SHOWN_SHARE, ["set", "class"]).select("set").distinct()
    whole = fragments.join(left, "set", "left_semi").select("set", F.explode("grams").alias("gram"))
    every = sizes.select("set", F.col("size").alias("k"))
    still = materialize(meeting_points(with_parts(whole, parts), every, percent / 100, ["set"]), "open")
    discard(meeting)
    compared = light(materialize(fragments.join(still.select("set").distinct(), "set", "left_semi"), "compared"))
    # Each turn joins components, and what lies within one need not be compared any more.
    turn, tried, new = 0, 1, 1
    while new > LINKING_SHARE * tried:
        turn += 1
        partners = materialize(next_partners(still, sizes, percent, turn), "partners")
        found = materialize(linked_pairs(partners, compared, sizes, percent), "pairs")
        tried, new = partners.count(), found.count()
        links = links.union(found)
        joined = connected_components(found.union(still.select("set", "part").distinct()))
        fewer = materialize(meeting_points(with_parts(still, joined), every, percent / 100, ["set"]), "open")
        discard(still, partners)
        still = fewer
    more = linked_pairs(open_pairs(still, sizes, percent), compared, sizes, percent)
    every_link = materialize(links.union(more), "pairs")
    discard(fragments, still)
    parts = materialize(connected_components(every_link), "parts")

    named = keyed.join(small(parts.withColumnRenamed("node", "set")), "set", "left").withColumn("part", F.coalesce("component", "set"))
    lowest = materialize(named.filter("part is not null").groupBy("part").agg(F.min("doc_id").alias("lowest")), "lowest")
    return named.join(small(lowest), "part", "left").select(
        "doc_id", "text_key", F.col("size").alias("n_shingles"), F.when(F.col("part").isNull(), F.col("doc_id")).otherwise(F.col("lowest")).alias("component_id")
    )
