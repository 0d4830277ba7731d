"""Exact top-k search by inner product.

Queries and candidates are packed into matrices: blocks of queries and shards
of candidates. Each tile, a block times a shard, is one matrix product, from
which only the k best of each query leave. Their lists are merged in a tree:
each level joins a bounded number of lists into one, until a query has one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SHARD_ROWS = 16384
BLOCK_ROWS = 1024
FAN_IN = 16


def finite(vector: Column) -> Column:
    """Whether a vector is there and has only finite components."""
    return F.coalesce(F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False))


def _packed(rows: DataFrame, parts: int) -> DataFrame:
    """``part``, ``width``, ``ids`` and ``matrix``: the rows dealt to numbered parts of equal vector length."""
    dealt = rows.select("id", "vector", F.size("vector").alias("width"), F.pmod(F.xxhash64("id", "vector"), F.lit(parts)).cast("int").alias("part"))

    def pack(key: tuple, table: pa.Table) -> pa.Table:
        ids = table.column("id").to_numpy()
        matrix = table.column("vector").combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
        order = np.argsort(ids, kind="stable")
        return pa.table({"part": [key[0].as_py()], "width": [key[1].as_py()], "ids": [ids[order].tobytes()], "matrix": [matrix[order].tobytes()]},
                        schema=pa.schema([("part", pa.int32()), ("width", pa.int32()), ("ids", pa.binary()), ("matrix", pa.binary())]))

    return dealt.groupBy("part", "width").applyInArrow(pack, "part int, width int, ids binary, matrix binary")


def best_of_tile(scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Columns and values of each row's k largest scores, ties to the earlier column; -inf is no score."""
    rows = np.arange(len(scores))
    columns, values = [], []
    for _ in range(min(k, scores.shape[1])):
        at = scores.argmax(axis=1)
        columns.append(at), values.append(scores[rows, at])
        scores[rows, at] = -np.inf
    return np.column_stack(columns), np.column_stack(values)


def exact_topk(queries: DataFrame, candidates: DataFrame, k: int = 5, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``id`` and ``score`` of each query's k best candidates.

    Both sides have ``id`` (long) and ``vector`` (array of double). A candidate
    with the query's id is left out; ties go to the smaller id. Vectors that are
    null, empty or hold null or non-finite components take no part, and only
    vectors of the same length are compared. Rows that repeat an id and a vector
    count once.
    """
    queries, candidates = (d.select("id", "vector").where("id is not null and size(vector) > 0").where(finite(F.col("vector"))).distinct()
                           for d in (queries, candidates))
    blocks, shards = 1 + queries.count() // BLOCK_ROWS, 1 + candidates.count() // shard_rows
    left = _packed(queries, blocks).select("width", F.col("part").alias("block"), F.col("ids").alias("query_ids"), F.col("matrix").alias("query_matrix"))
    left = left.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))))
    # Spark takes the repeated blocks for as small as the queries and would broadcast them, so the join is told to shuffle.
    tiles = left.join(_packed(candidates, shards).hint("merge"), ["part", "width"]).select("part", "width", "query_ids", "query_matrix", "ids", "matrix")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                part, width, *blobs = (c[i].as_py() for c in batch.columns)
                query_ids, ids = np.frombuffer(blobs[0], np.int64), np.frombuffer(blobs[2], np.int64)
                scores = np.frombuffer(blobs[1]).reshape(-1, width) @ np.frombuffer(blobs[3]).reshape(-1, width).T
                # The query's own rows stand together, as the ids are sorted.
                first, last = np.searchsorted(ids, query_ids, "left"), np.searchsorted(ids, query_ids, "right")
                for row in np.flatnonzero(last > first):
                    scores[row, first[row]:last[row]] = -np.inf
                columns, values = best_of_tile(scores, k)
                row, place = np.nonzero(values > -np.inf)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(query_ids[row]), pa.array(np.full(len(row), part, np.int32)), pa.array(-values[row, place]), pa.array(ids[columns[row, place]])],
                    ["query_id", "part", "lost", "id"])

    found = tiles.mapInArrow(search, "query_id long, part int, lost double, id long")
    lists = found.groupBy("query_id", "part").agg(F.sort_array(F.collect_list(F.struct("lost", "id"))).alias("best"))
    while shards > 1:
        shards = -(-shards // FAN_IN)
        merged = F.slice(F.sort_array(F.flatten(F.collect_list("best"))), 1, k)
        lists = lists.groupBy("query_id", F.floor(F.col("part") / FAN_IN).alias("part")).agg(merged.alias("best"))
    return lists.select("query_id", F.posexplode("best").alias("place", "one")).select(
        "query_id", (F.col("place") + 1).alias("rank"), F.col("one.id").alias("id"), (-F.col("one.lost")).alias("score"))
