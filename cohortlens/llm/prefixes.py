"""The trie of conversations: which beginnings they share, and what sharing them saves.

A digest chained over the turns names every prefix. A count-min sketch of all
digests screens them: it never counts too few, so an estimate of one proves that
a single conversation begins like that. Those tails are written where they lie;
only prefixes that may be shared are shuffled, to be grouped exactly.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlens.llm.common import lookup_counted, stored

WORD = r"[^\x20\x09-\x0D]+"
ROOT = bytes(16)
SKETCH_ROWS = 4
# A sketch has four cells a row for each prefix, up to 64 MB in all: what is
# broadcast stays bounded. Beyond, more prefixes are grouped exactly.
CELLS_PER_PREFIX = 4
MAX_CELLS = 1 << 24
BLOCK = 1 << 16


def chained_prefixes(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """Every prefix of every conversation: ``conv_id``, ``depth``, ``node``, ``parent``, ``words``, ``last``.

    Only a digest of each turn is shuffled. A conversation is read as a stream,
    so that a long one needs no more memory than a short one.
    """
    role, text = (F.coalesce(turns[c].cast("string"), F.lit("")) for c in ("role", "text"))
    rows = turns.select("conv_id", F.lit(1).alias("real"), "turn", F.unhex(F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text))).alias("mark"),
                        F.regexp_count(text, F.lit(WORD)).cast("long").alias("words"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select("conv_id", F.lit(0).alias("real")), allowMissingColumns=True)
    schema = T.StructType([turns.schema["conv_id"], T.StructField("depth", T.LongType()), T.StructField("node", T.BinaryType()),
                           T.StructField("parent", T.BinaryType()), T.StructField("words", T.LongType()), T.StructField("last", T.BooleanType())])

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: tuple | None = None
        kind = None

        def written(done: list[tuple]) -> pa.RecordBatch:
            columns = list(zip(*done)) or [[]] * 6
            kinds = [kind, pa.int64(), pa.binary(), pa.binary(), pa.int64(), pa.bool_()]
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], schema.names)

        for batch in batches:
            kind, done = batch.column(0).type, []
            for conversation, real, mark, words in zip(*(c.to_pylist() for c in batch.columns)):
                if held is None or held[0] != conversation:
                    if held is not None:
                        done.append((*held, True))
                    held = (conversation, 0, ROOT, None, 0)
                if real:
                    done.append((*held, False))
                    held = (conversation, held[1] + 1, hashlib.md5(held[2] + mark).digest(), held[2], words)
            yield written(done)
        if held is not None:
            yield written([(*held, True)])

    ordered = rows.repartition("conv_id").sortWithinPartitions("conv_id", "real", "turn", "mark")
    return ordered.select("conv_id", "real", "mark", "words").mapInArrow(convert, schema)


def cells_of(digests: pa.Array, cells: int) -> np.ndarray:
    """The sketch cell of each 16-byte digest in each row."""
    first, second = np.frombuffer(b"".join(digests.to_pylist()), np.uint64).reshape(-1, 2).T
    return np.stack([(first + np.uint64(i) * (second | np.uint64(1))) % np.uint64(cells) for i in range(SKETCH_ROWS)]).astype(np.int64)


def count_min(prefixes: DataFrame, cells: int) -> np.ndarray:
    """The count-min sketch of the column ``node``: 0, 1 or 2 (for more) in each cell.

    Tasks sketch their own rows, and the sketches are added up block by block.
    """
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = np.zeros((SKETCH_ROWS, cells), np.uint8)
        for batch in batches:
            for row, at in zip(own, cells_of(batch.column(0), cells)):
                cell, n = np.unique(at, return_counts=True)
                row[cell] = np.minimum(row[cell] + n, 2)
        blocks = own.reshape(-1, min(BLOCK, own.size))
        used = np.flatnonzero(blocks.any(axis=1))
        if len(used):
            yield pa.RecordBatch.from_arrays([pa.array(used), pa.array([zstandard.compress(blocks[b].tobytes()) for b in used], pa.binary())], ["block", "counts"])

    def add(parts: pa.Table) -> pa.Table:
        total: np.ndarray | int = 0
        for part in parts.column("counts"):
            total = np.minimum(total + np.frombuffer(zstandard.decompress(part.as_py()), np.uint8), 2).astype(np.uint8)
        return pa.table({"block": parts.column("block")[:1], "counts": pa.array([zstandard.compress(total.tobytes())], pa.binary())})

    schema = "block long, counts binary"
    merged = np.zeros((SKETCH_ROWS, cells), np.uint8)
    blocks = merged.reshape(-1, min(BLOCK, merged.size))
    for row in prefixes.select("node").mapInArrow(sketch, schema).groupBy("block").applyInArrow(add, schema).toLocalIterator():
        blocks[row["block"]] = np.frombuffer(zstandard.decompress(row["counts"]), np.uint8)
    return merged


def screened(prefixes: DataFrame) -> DataFrame:
    """Adds ``single`` and ``parent_single``: whether the prefix, or the one before, is proven to occur once."""
    n = prefixes.count()
    cells = min(MAX_CELLS, 1 << max(10, (CELLS_PER_PREFIX * n).bit_length()))
    sketch = prefixes.sparkSession.sparkContext.broadcast(zstandard.compress(count_min(prefixes, cells).tobytes()))
    schema = T.StructType([*prefixes.schema.fields, T.StructField("single", T.BooleanType()), T.StructField("parent_single", T.BooleanType())])

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.frombuffer(zstandard.decompress(sketch.value), np.uint8).reshape(SKETCH_ROWS, cells)

        def single(digests: pa.Array) -> pa.Array:
            return pa.array(np.min([row[at] for row, at in zip(counts, cells_of(digests, cells))], axis=0) == 1)

        for batch in batches:
            node, parent = batch.column("node"), batch.column("parent")
            yield pa.RecordBatch.from_arrays([*batch.columns, single(node), single(parent.fill_null(ROOT))], schema.names)

    return prefixes.mapInArrow(convert, schema)


def id_text(column: str = "conv_id") -> Column:
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def listed_digests(ends: DataFrame) -> DataFrame:
    """SHA-256 of the ascending, comma-joined ``conv_id`` of every ``node``.

    Sorted ranges join their ids to texts first, so that what meets for the
    digest of a large group is a few long texts, which are read as a stream.
    """
    id_field = ends.schema["conv_id"]
    joined = T.StructType([T.StructField("node", T.BinaryType()), id_field, T.StructField("ids", T.StringType())])

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes, texts = batch.column(0).to_pylist(), batch.column(2).to_pylist()
            begins = [i for i, n in enumerate(nodes) if i == 0 or n != nodes[i - 1]]
            parts = [",".join(texts[i:j]) for i, j in zip(begins, begins[1:] + [len(nodes)])]
            at = pa.array(begins, pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0).take(at), batch.column(1).take(at), pa.array(parts, pa.string())], joined.names)

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, ids = None, None

        def written(done: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([d[0] for d in done], pa.binary()), pa.array([d[1] for d in done], pa.string())], ["node", "ends_sha256"])

        for batch in batches:
            done = []
            for key, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if key == node:
                    ids.update(b"," + text.encode())
                    continue
                if node is not None:
                    done.append((node, ids.hexdigest()))
                node, ids = key, hashlib.sha256(text.encode())
            yield written(done)
        if node is not None:
            yield written([(node, ids.hexdigest())])

    order = [F.col("node"), F.asc_nulls_last("conv_id")]
    texts = ends.select("node", "conv_id", id_text().alias("ids")).repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(join, joined)
    return texts.repartition("node").sortWithinPartitions(*order).select("node", "ids").mapInArrow(digest, "node binary, ends_sha256 string")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per node of the trie of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    A node is a distinct sequence of first turns, from the root without any; its
    members are the conversations that begin with it. Returns ``conv_id`` (the
    smallest member), ``depth``, ``parent_conv_id`` (null at the root),
    ``n_convs``, ``n_children``, ``n_leaves`` (childless nodes in its subtree,
    itself included), ``saved_tokens`` (words that its subtree stores once and
    not for each member) and ``ends_sha256`` (digest of the ids of the members
    that end here). ``conversations`` lists further ``conv_id``, whose
    conversations may have no turn. Null roles and texts are empty; a null
    ``turn`` comes first, and equal turn numbers follow each other in a fixed
    order. A null ``conv_id`` is one conversation, after all others in order,
    and an empty string in digests. Other columns are ignored; without any row
    there is no node.
    """
    rows = stored(screened(stored(chained_prefixes(turns, conversations), "prefixes")), "screened-prefixes")
    tail = F.col("single") & F.col("parent_single")
    nothing = F.sha2(F.lit(""), 256)
    tails = rows.where(tail).select(
        "conv_id", "depth", F.when(F.col("depth") > 0, F.col("conv_id")).alias("parent_conv_id"), F.lit(1).cast("long").alias("n_convs"),
        (~F.col("last")).cast("long").alias("n_children"), F.lit(1).cast("long").alias("n_leaves"), F.lit(0).cast("long").alias("saved_tokens"),
        F.when(F.col("last"), F.sha2(id_text(), 256)).otherwise(nothing).alias("ends_sha256"))

    # Prefixes that may be shared are grouped; the first of a tail only needs its parent.
    shared = rows.where(~F.col("single"))
    groups = stored(shared.groupBy("node").agg(
        F.min("conv_id").alias("first"), F.count(F.lit(1)).alias("members"), F.count_if("last").alias("ends")), "shared-prefixes")
    placed = lookup_counted(shared, groups.withColumn("n", F.col("members")), "node", "n").unionByName(
        rows.where(F.col("single") & ~F.col("parent_single")).withColumns(
            {"first": F.col("conv_id"), "members": F.lit(1).cast("long"), "ends": F.col("last").cast("long")}))

    # From the deepest row of a conversation up: what it repeats below each prefix, and whether it stands for a leaf.
    upward = Window.partitionBy("conv_id").orderBy(F.desc("depth"))
    below = upward.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    leads = F.col("conv_id").eqNullSafe(F.col("first"))
    leaf = ~F.col("last") | (leads & (F.col("ends") == F.col("members")))
    paths = placed.withColumn("leads", leads).withColumn("leaf", leaf).select(
        "node", "conv_id", "first", "depth", "members", "ends",
        F.when(F.col("parent_single") & (F.col("depth") > 0), F.col("conv_id")).otherwise(F.lead("first").over(upward)).alias("parent_conv_id"),
        F.when(F.col("last"), False).when(F.lag("depth").over(upward) == F.col("depth") + 1, F.lag("leads").over(upward)).otherwise(True).alias("child"),
        F.first("leaf").over(below).alias("leaf"), F.sum(F.when(F.col("leads"), 0).otherwise(F.col("words"))).over(below).alias("repeated"))
    nodes = paths.groupBy("node").agg(
        F.first("first").alias("conv_id"), F.first("depth").alias("depth"), F.min("parent_conv_id").alias("parent_conv_id"),
        F.first("members").alias("n_convs"), F.count_if("child").alias("n_children"), F.count_if("leaf").alias("n_leaves"),
        F.sum("repeated").alias("saved_tokens"))
    ends = listed_digests(rows.where(F.col("last") & ~tail).select("node", "conv_id"))
    return nodes.join(ends, "node", "left").select(
        *tails.columns[:-1], F.coalesce("ends_sha256", nothing).alias("ends_sha256")).unionByName(tails)
