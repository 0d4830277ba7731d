"""Ordered positions and top-k without pulling a whole table into one task.

``Window.orderBy`` without ``partitionBy`` sends every row to one task. For a
total order over a table that grows with the data (samples, for instance),
:func:`ordered_positions` sorts the table by ranges instead, counts each range
(one tiny row per partition), and turns the counts into offsets. Top-k lists
use ``orderBy().limit(k)``, which Spark runs as a per-partition top-k followed
by a merge of k rows per partition.

An order is a list of ``(expression, descending)`` pairs and must be total
(end it with a unique column).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SCORE_DECIMALS = 9
# monotonically_increasing_id counts the rows of a partition in its lower bits.
ROW_BITS = 33

Order = list[tuple[Column, bool]]


def score_order(score: str, tiebreak: str) -> Order:
    """Descending score rounded to nine places, then ascending tiebreak.

    Rounding keeps the order independent of the summation order that produced
    the score.
    """
    return [(F.round(F.col(score), SCORE_DECIMALS), True), (F.col(tiebreak), False)]


def column_order(*names: str) -> Order:
    """Ascending order on the named columns."""
    return [(F.col(n), False) for n in names]


def sort_columns(order: Order) -> list[Column]:
    """Sort expressions for ``orderBy`` / ``Window.orderBy``.

    Descending keys are negated, as in :func:`ordered_positions`, so that both
    put NaN last.
    """
    return [(-e if desc else e).asc() for e, desc in order]


def ordered_positions(df: DataFrame, order: Order, name: str) -> DataFrame:
    """Add ``name`` = 1..n following ``order``.

    The sorted rows carry their partition and their place in it. They are
    checkpointed, so that the counts and the numbering read the same ranges
    even if an executor is lost in between. Descending keys must be numeric
    (they are negated).
    """
    ranged = df.orderBy(*sort_columns(order)).withColumn("_id", F.monotonically_increasing_id()).checkpoint()
    ranged = ranged.withColumn("_range", F.shiftright("_id", ROW_BITS))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = ranged.groupBy("_range").agg(F.count(F.lit(1)).alias("_n")).select(
        "_range", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset")
    )
    place = F.col("_id").bitwiseAND(F.lit((1 << ROW_BITS) - 1))
    return (
        ranged.join(F.broadcast(offsets), "_range")
        .withColumn(name, (F.col("_offset") + place + 1).cast("bigint"))
        .drop("_range", "_offset", "_id")
    )


def top_k(df: DataFrame, order: Order, k: int, name: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order`` with positions 1..k (k bounds the single window)."""
    cols = sort_columns(order)
    head = df.orderBy(*cols).limit(k)
    return head.withColumn(name, F.row_number().over(Window.orderBy(*cols)).cast("bigint"))
