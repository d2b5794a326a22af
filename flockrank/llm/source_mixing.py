"""Mix sources to target shares by repeating or thinning their documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flockrank.llm.order import with_positions
from flockrank.plans.stages import materialize

WORD = r"[^\x20\x09-\x0D]+"
#: Draws are numbers of so many bits, so the sums behind the levels have at most 4,096 rows for each source.
DRAW_BITS = 12
ADDED = ("size", "source_size", "target", "copies")


def word_count(text: Column) -> Column:
    """Number of words of a text; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...], most: int) -> DataFrame:
    """Target size of every source: (source, source_size, target).

    Sources in code point order, null last, weigh ``weights`` in turn. They
    share the sum of all sizes by weight; a target stops at ``most`` times its
    source's size and the excess is shared again by weight among the others.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    placed = with_positions(totals, [F.col("source").asc_nulls_last()], "_place", "_sources")
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.col("_place") % len(weights) + 1).cast("int"))
    weighed = materialize(placed.select("source", "source_size", weight.cast("long").alias("_weight")), "sources")
    limit = F.col("source_size") * most
    level = 0.0
    while True:
        full = limit <= level * F.col("_weight")
        total, fixed, free = weighed.agg(
            F.sum("source_size"),
            F.coalesce(F.sum(F.when(full, limit)), F.lit(0)),
            F.coalesce(F.sum(F.when(~full, F.col("_weight"))), F.lit(0)),
        ).first()
        shared = (total - fixed) / free if total and free else level
        if shared <= level:
            break
        level = shared
    target = F.least(limit.cast("double"), F.col("_weight") * F.lit(level))
    return weighed.select("source", "source_size", target.alias("target"))


def draw_levels(sums: DataFrame, targets: DataFrame) -> DataFrame:
    """Add to every source how many copies each document gets, and below which draw it gets one more.

    ``sums`` holds the words of each source by draw. The level is the one at
    which the words drawn come closest to what whole copies leave of the target.
    """
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    wanted = F.col("target") - F.floor(rate) * F.col("source_size")
    # At most 2 ** DRAW_BITS rows of each source.
    running = F.sum("size").over(Window.partitionBy("source").orderBy("_draw"))
    drawn = sums.withColumn("_words", running).withColumnsRenamed({"source": "_of"})
    miss = lambda words, level: F.struct(F.abs(words - wanted).alias("miss"), level.cast("int").alias("level"))
    best = F.least(F.min(miss(F.col("_words"), F.col("_draw") + 1)), F.first(miss(F.lit(0), F.lit(0))))
    return (
        targets.join(drawn, F.col("source").eqNullSafe(F.col("_of")))
        .groupBy(F.col("source").alias("_source"), "source_size", "target")
        .agg(F.first(F.floor(rate)).alias("_whole"), best["level"].alias("_level"))
    )


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = (1, 2, 3), most: int = 3, seed: int = 17) -> DataFrame:
    """Add each document's size, its source's size and target, and its number of copies.

    A source's documents are wanted ``target / source_size`` times on average:
    each is taken that many times rounded down, and once more if its draw, a
    hash of the seed, its id and its text, is low enough. The chance of that is
    the remaining fraction, set right for the sizes of the documents drawn, so
    that a few long ones do not carry a source away from its target.

    Null or empty texts have size 0; a source without words has target 0 and
    gets no copies. Reruns agree; rows with the same id and text draw alike.
    Input columns with the names of added ones are replaced.
    """
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text"), 64 - DRAW_BITS).cast("int")
    sized = docs.drop(*ADDED).withColumn("size", word_count(F.col("text"))).withColumn("_draw", draw)
    sums = materialize(sized.groupBy("source", "_draw").agg(F.sum("size").alias("size")), "draws")
    levels = materialize(draw_levels(sums, source_targets(sums, weights, most)), "levels")
    copies = F.when(F.col("source_size") > 0, F.col("_whole") + (F.col("_draw") < F.col("_level")).cast("long")).otherwise(0)
    mixed = sized.join(levels, F.col("source").eqNullSafe(F.col("_source"))).withColumn("copies", copies)
    return mixed.drop("_source", "_draw", "_whole", "_level")


def repeat_documents(mixed: DataFrame) -> DataFrame:
    """One row for every copy that the mix takes, without the added columns."""
    times = F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int")))
    return mixed.select("*", times.alias("_copy")).drop("_copy", *ADDED)
