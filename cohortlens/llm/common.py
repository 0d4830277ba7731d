"""Helpers shared by the text operators: stored intermediates, hot-key joins and components."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.session import scratch_path


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """The rows written to the cluster's shared folder and read back.

    Cuts the lineage: a lost executor costs nothing that was computed before,
    and several readers don't compute the rows again.
    """
    spark = df.sparkSession
    path = scratch_path(spark, purpose)
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def in_share(id_column: Column, parts: int, part: int) -> Column:
    """Whether a row's CRC-32 of its id as text leaves ``part`` modulo ``parts``; null ids never do."""
    return F.coalesce(F.crc32(id_column.cast("string").cast("binary")) % parts == part, F.lit(False))


def lookup_counted(rows: DataFrame, table: DataFrame, key: str, count: str, share: float = 0.001) -> DataFrame:
    """Left join ``rows`` to ``table`` on ``key``, safe for keys that hold a large part of all rows.

    ``table`` has one row per key and in ``count`` the number of rows with that
    key. Keys with at least ``share`` of all rows number ``1 / share`` at most,
    so they are broadcast; the rest are joined by a shuffle in which no key is
    large. ``rows`` is read twice and should be stored. Null keys match nothing.
    """
    total = table.agg(F.coalesce(F.sum(count), F.lit(0)).alias("n")).first()["n"]
    hot = F.col(count) >= max(1.0, total * share)
    frequent = F.broadcast(table.where(hot).drop(count))
    rare = table.where(~hot).drop(count)
    return rows.join(frequent, key).unionByName(
        rows.join(F.broadcast(table.where(hot).select(key)), key, "left_anti").join(rare, key, "left"))


def connected_components(edges: DataFrame) -> DataFrame:
    """Connected components of an undirected graph: ``node``, ``component`` (its smallest node).

    ``edges`` has the columns ``a`` and ``b``; nodes without an edge to another
    node don't appear. Alternates two steps until nothing changes: every node
    hands its larger neighbours to its smallest one, then its smaller ones.
    Each step is a grouped minimum and a join, and every round is checkpointed.
    """
    links = edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    links = links.checkpoint()
    before = None
    while True:
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a != b")
        links = small.union(least).distinct().checkpoint()
        state = tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())
        if state == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = state
