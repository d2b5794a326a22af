"""Order documents along a Hilbert curve over their metadata and cut the order into shards.

Files written from such runs cover small boxes in every chosen dimension, so a
reader that filters on any of them skips most files by their column statistics.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flockrank.llm.order import with_positions

DIMENSIONS = ("lang", "source", "n_chars")
BITS = 5


def string_edges(df: DataFrame, name: str, steps: int, tie_breakers: tuple[str, ...]) -> list[str]:
    """Up to ``steps`` values that cut the rows, sorted by one text column, into runs of equal length.

    The rows are sorted with their tie breakers, so that a value with a third
    of all rows is shared by several tasks.
    """
    order = list(dict.fromkeys([name, *tie_breakers]))
    placed = with_positions(df.select(*order).dropna(subset=[name]), list(map(F.col, order)), "_place", "_rows")
    cuts = placed.filter("_place > 0").filter(f"(_place * {steps}) div _rows > ((_place - 1) * {steps}) div _rows")
    return sorted((row[0] for row in cuts.select(name).distinct().collect()), key=str.encode)


def levels(df: DataFrame, dimensions: tuple[str, ...], bits: int, tie_breakers: tuple[str, ...]) -> list[Column]:
    """Quantise each dimension into at most 2**bits levels of about equal row counts."""
    steps = 1 << bits
    numbers = [d for d in dimensions if not isinstance(df.schema[d].dataType, T.StringType)]
    shares = [i / steps for i in range(1, steps)]
    edges = df.agg(F.lit(0), *[F.percentile_approx(F.col(d).cast("double"), shares, 10_000).alias(d) for d in numbers]).first().asDict()

    def level(name: str) -> Column:
        value = F.col(name).cast("double") if name in numbers else F.col(name)
        cuts = edges[name] if name in numbers else string_edges(df, name, steps, tie_breakers)
        reached = F.size(F.filter(F.array(*map(F.lit, cuts)), lambda edge: edge <= value)) if cuts else F.lit(0)
        return F.when(value.isNull(), 0).otherwise(reached).cast("long")

    return [level(name) for name in dimensions]


def named(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often it is used."""
    return F.element_at(F.transform(F.array(value), use), 1)


def curve_index(axes: list[Column], bits: int) -> Column:
    """Place on the Hilbert curve of a cell given by its level in each dimension.

    Skilling, "Programming the Hilbert curve" (2004): undo the rotations of
    each bit level, Gray-code the axes, then interleave their bits.
    """
    n = len(axes)
    zero = F.lit(0).cast("long")
    turns = [(1 << q, i) for q in range(bits - 1, -1, -1) for i in range(n)]
    steps = F.array(*[F.struct(F.lit(q).cast("long").alias("q"), F.lit(i).alias("i")) for q, i in turns])

    def turn(x: Column, step: Column) -> Column:
        low = step["q"] - 1
        axis = F.element_at(x, step["i"] + 1)
        inverted = axis.bitwiseAND(step["q"]) != 0
        swap = F.element_at(x, 1).bitwiseXOR(axis).bitwiseAND(low)
        return F.transform(
            x,
            lambda v, at: v.bitwiseXOR(
                F.when(at == 0, F.when(inverted, low).otherwise(swap))
                .when((at == step["i"]) & ~inverted, swap)
                .otherwise(F.lit(0).cast("long"))
            ),
        )

    def gray_coded(x: Column) -> Column:
        return F.transform(x, lambda v, at: F.aggregate(F.slice(x, 1, at + 1), zero, lambda a, b: a.bitwiseXOR(b)))

    def interleaved(x: Column) -> Column:
        last = F.element_at(x, n)
        flips = F.aggregate(
            F.array(*[F.lit(1 << q).cast("long") for q in range(bits)]),
            zero,
            lambda a, q: F.when(last.bitwiseAND(q) != 0, a.bitwiseXOR(q - 1)).otherwise(a),
        )
        places = [F.struct(F.lit(1 << b).cast("long").alias("q"), F.lit(i + 1).alias("i")) for b in range(bits - 1, -1, -1) for i in range(n)]
        return named(
            flips,
            lambda t: F.aggregate(
                F.array(*places),
                zero,
                lambda a, p: a * 2 + F.when(F.element_at(x, p["i"]).bitwiseXOR(t).bitwiseAND(p["q"]) != 0, 1).otherwise(0),
            ),
        )

    return named(named(F.aggregate(steps, F.array(*axes), turn), gray_coded), interleaved)


def hilbert_shards(
    docs: DataFrame,
    n_shards: int = 8,
    dimensions: tuple[str, ...] = DIMENSIONS,
    bits: int = BITS,
    tie_breakers: tuple[str, ...] = ("doc_id",),
) -> DataFrame:
    """Add ``shard`` (0 to n_shards - 1) and ``slot`` (place in the shard, from 0).

    The shards are runs of the Hilbert order over ``dimensions`` with row
    counts at most one apart. Nulls share the lowest level of a dimension;
    rows of one cell follow by ``tie_breakers``, and rows that agree in these
    too are placed one after the other. With fewer rows than shards some
    shards stay empty. Columns named shard or slot in the input are replaced.
    """
    docs = docs.drop("shard", "slot")
    keyed = docs.withColumn("_curve", curve_index(levels(docs, dimensions, bits, tie_breakers), bits))
    placed = with_positions(keyed, [F.col("_curve"), *map(F.col, tie_breakers)], "_position", "_rows")
    shard = F.expr(f"(_position * {n_shards}) div _rows")
    first = F.expr(f"(_shard * _rows + {n_shards - 1}) div {n_shards}")
    return (
        placed.withColumn("_shard", shard)
        .withColumn("slot", F.col("_position") - first)
        .withColumn("shard", F.col("_shard").cast("int"))
        .drop("_curve", "_position", "_rows", "_shard")
    )
