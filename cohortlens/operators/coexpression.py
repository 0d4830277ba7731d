"""Modules of genes whose expression rises and falls together over the cohort.

A correlation of two genes counts the samples that have both, so each pair has sums
of its own. They come from matrix products: genes are cut into tiles, and every pair
of tiles adds up its products over slices of the samples. What a task holds is bounded
by the size of a tile, whatever the number of samples or genes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.operators.prediction import SAMPLE, sample_values
from cohortlens.operators.ranking import SCORE_DECIMALS, column_order, ordered_positions
from cohortlens.session import broadcast_if_small

GENES_PER_TILE = 640
SAMPLES_PER_SLICE = 20_000
ROWS_AT_ONCE = 1_000
MIN_VARIANCE = 1e-9
MAX_BROADCAST_GENES = 1_000_000
SUMS = ["n", "x", "y", "xx", "yy", "xy"]


def _dense(cells: pa.ListArray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Values (0 where absent) and presence (0 or 1) of rows of (``at``, ``x``) cells."""
    row = np.repeat(np.arange(len(cells)), np.diff(cells.offsets.to_numpy()))
    flat = cells.flatten()
    values, present = np.zeros((2, len(cells), width))
    at = flat.field("at").to_numpy()
    values[row, at], present[row, at] = flat.field("x").to_numpy(), 1
    return values, present


def pair_sums(values: DataFrame, genes: DataFrame, tile: int = GENES_PER_TILE, slice_samples: int = SAMPLES_PER_SLICE) -> DataFrame:
    """For each pair of genes that share samples, positions ``i`` < ``j`` and the sums over these samples.

    ``values`` has a row for each sample and gene, ``genes`` the position (from 0) and
    the ``centre`` that is taken off a gene's values so that the sums keep their digits.
    """
    slices = 1 + values.select(*SAMPLE).distinct().count() // slice_samples
    cells = values.join(genes, "gene_id").select(*SAMPLE, (F.col("position") / tile).cast("int").alias("tile"),
                                                F.struct((F.col("position") % tile).cast("int").alias("at"), (F.col("x") - F.col("centre")).alias("x")).alias("cell"))
    tiles = cells.groupBy(*SAMPLE, "tile").agg(F.collect_list("cell").alias("cells")).groupBy(*SAMPLE).agg(F.collect_list(F.struct("tile", "cells")).alias("tiles"))
    first = tiles.select(F.pmod(F.xxhash64(*SAMPLE), F.lit(slices)).alias("slice"), "tiles", F.explode("tiles").alias("a"))
    pairs = first.select("slice", "a", F.explode(F.filter("tiles", lambda t: t["tile"] >= F.col("a.tile"))).alias("b")).select(
        "slice", F.col("a.tile").alias("a"), F.col("b.tile").alias("b"), F.col("a.cells").alias("left"), F.col("b.cells").alias("right"))

    def add_up(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        a, b = key[0].as_py(), key[1].as_py()
        sums = np.zeros((len(SUMS), tile, tile))
        for batch in batches:
            for begin in range(0, len(batch), ROWS_AT_ONCE):
                part = batch.slice(begin, ROWS_AT_ONCE)
                (x, has_x), (y, has_y) = (_dense(pa.array(part.column(side).to_pylist(), part.schema.field(side).type), tile) for side in ("left", "right"))
                for total, (u, v) in zip(sums, ((has_x, has_y), (x, has_y), (has_x, y), (x * x, has_y), (has_x, y * y), (x, y))):
                    total += u.T @ v
        i, j = np.nonzero(sums[0])
        if a == b:
            i, j = i[i < j], j[i < j]
        yield pa.RecordBatch.from_arrays([pa.array(a * tile + i), pa.array(b * tile + j), *(pa.array(s[i, j]) for s in sums)], ["i", "j", *SUMS])

    summed = pairs.groupBy("a", "b", "slice").applyInArrow(add_up, "i long, j long, " + ", ".join(f"{s} double" for s in SUMS))
    return summed if slices == 1 else summed.groupBy("i", "j").agg(*(F.sum(s).alias(s) for s in SUMS))


def lowest_reachable(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """``node`` and ``lowest``, the smallest node that a chain of links leads to; ``links`` has both directions.

    Every round takes the lowest of the neighbours' and then follows it one step
    further, so long chains shrink fast. Rounds are checkpointed.
    """
    found = nodes.select("node", F.col("node").alias("lowest"))
    while True:
        near = links.join(found.withColumnRenamed("node", "other"), "other").groupBy("node").agg(F.min("lowest").alias("near"))
        nearer = found.join(near, "node", "left").select("node", F.col("lowest").alias("before"), F.least("lowest", "near").alias("via"))
        further = found.select(F.col("node").alias("via"), F.col("lowest").alias("beyond"))
        after = nearer.join(further, "via").select("node", "before", F.least("via", "beyond").alias("lowest")).checkpoint()
        if after.where("lowest < before").isEmpty():
            return after.select("node", "lowest")
        found = after.select("node", "lowest")


def gene_modules(logged: DataFrame, min_correlation: float = 0.6, min_samples: int = 10) -> DataFrame:
    """Every gene with its module (the module's lowest gene id), the module's size and the gene's own partners.

    Partners correlate by ``min_correlation`` or more over the samples that have both
    genes, ``min_samples`` at least; a gene that hardly varies over them has no
    partner there. Infinite and missing values take no part.
    """
    values = sample_values(logged).where("x is not null").persist(StorageLevel.MEMORY_AND_DISK)
    placed = ordered_positions(values.groupBy("gene_id").agg(F.avg("x").alias("centre")), column_order("gene_id"), "position")
    genes = broadcast_if_small(placed.withColumn("position", F.col("position") - 1), MAX_BROADCAST_GENES)
    n = F.col("n")
    x, y, both = (F.col(square) - F.col(a) * F.col(b) / n for square, a, b in (("xx", "x", "x"), ("yy", "y", "y"), ("xy", "x", "y")))
    varied = (n >= max(2, min_samples)) & (F.least(x, y) >= MIN_VARIANCE * (n - 1))
    partners = pair_sums(values, genes).where(F.when(varied, F.round(F.try_divide(both, F.sqrt(x * y)), SCORE_DECIMALS) >= min_correlation)).select("i", "j")
    ends = partners.select(F.explode(F.array(F.struct(F.col("i").alias("node"), F.col("j").alias("other")), F.struct(F.col("j").alias("node"), F.col("i").alias("other")))).alias("e"))
    links = ends.select("e.*").checkpoint()
    modules = lowest_reachable(genes.select(F.col("position").alias("node")), links)
    sizes = modules.groupBy("lowest").agg(F.count(F.lit(1)).alias("module_size"))
    counts = links.groupBy("node").agg(F.count(F.lit(1)).alias("partners"))
    names = genes.select("gene_id", F.col("position").alias("node"))
    # Positions follow gene ids, so the lowest position is the lowest gene id.
    return modules.join(sizes, "lowest").join(counts, "node", "left").join(names, "node").join(
        names.select(F.col("gene_id").alias("module"), F.col("node").alias("lowest")), "lowest").select(
        "gene_id", "module", "module_size", F.coalesce("partners", F.lit(0)).alias("partners"))
