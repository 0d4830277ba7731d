"""Near-duplicate documents by SimHash fingerprints and a Gray-order hierarchical index.

A fingerprint has a bit for each bit position of the 64-bit hashes of a
document's shingles: the majority's value. Documents are linked when their
fingerprints differ in few bits.

The index has three levels. Its upper nodes are bit patterns under a mask that
fingerprints share: fingerprints within ``k`` bits of each other agree on at
least one of ``k + 1`` blocks of bits, so each is filed under its ``k + 1``
blocks and close ones meet in a node. Nodes with too many fingerprints are
divided by blocks of their remaining bits, in the same way. Below a node,
fingerprints are sorted by Gray rank, which puts similar ones side by side, and
packed into groups that keep the bits all members agree on. Two groups are
compared by those bits first; if these alone differ by more than ``k``, all
pairs between the groups are pruned.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlens.llm.common import connected_components, lookup_counted, stored

HASH_SEED = 42
NODE_ROWS = 4096
GROUP_ROWS = 16
MAX_DEPTH = 4


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """Signed 64-bit SimHash of a text's word shingles; 0 for a text without words."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    size = min(shingle, len(words))
    line = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = [0, *ends[:-1].tolist()]
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter(
        (digest(line[a:b], HASH_SEED) for a, b in zip(starts, (ends[size - 1:] - 1).tolist())), "<u8", len(words) - size + 1)
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * bits > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", shingle: int = 3) -> DataFrame:
    """``id`` and ``fp`` (signed 64-bit fingerprint) of every row; a null text counts as empty."""

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            marks = [fingerprint(t.as_py(), shingle) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(marks, pa.int64())], ["id", "fp"])

    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    return rows.mapInArrow(convert, T.StructType([rows.schema["id"], T.StructField("fp", T.LongType())]))


def gray_rank(fps: np.ndarray) -> np.ndarray:
    """Position of each 64-bit pattern in the Gray code sequence."""
    rank = fps.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


def _blocks(free: int, parts: int) -> list[int]:
    """The set bits of ``free``, dealt to ``parts`` masks of neighbouring bits."""
    bits = [i for i in range(64) if free >> i & 1]
    return [sum(1 << int(i) for i in part) for part in np.array_split(bits, parts)]


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def _merge(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Join the trees of the paired rows in ``root``, in place; the smaller row becomes the root."""
    while True:
        x, y = root[a], root[b]
        apart = x != y
        if not apart.any():
            return
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        np.minimum.at(root, np.maximum(x, y), np.minimum(x, y))
        while not np.array_equal(up := root[root], root):
            root[:] = up


def link_nodes(node: np.ndarray, fps: np.ndarray, max_bits: int) -> np.ndarray:
    """For each fingerprint, a row of its own node that it is linked to, directly or through others.

    ``node`` numbers the nodes; rows must be sorted by node and, in a node, by
    Gray rank. A row that starts its component points to itself.
    """
    n = len(fps)
    root = np.arange(n)
    begins = np.flatnonzero(np.r_[True, node[1:] != node[:-1]])
    sizes = np.diff(np.r_[begins, n])
    within = np.arange(n) - np.repeat(begins, sizes)
    first = np.flatnonzero(within % GROUP_ROWS == 0)
    length = np.diff(np.r_[first, n])
    owner = node[first]
    same = np.bitwise_and.reduceat(fps, first) | ~np.bitwise_or.reduceat(fps, first)
    shared = fps[first] & same
    member = first[:, None] + np.arange(GROUP_ROWS)
    valid = np.arange(GROUP_ROWS) < length[:, None]
    member = np.where(valid, member, 0)

    def compare(x: np.ndarray, y: np.ndarray) -> None:
        for at in range(0, len(x), 4096):
            i, j = x[at:at + 4096], y[at:at + 4096]
            near = np.bitwise_count(fps[member[i]][:, :, None] ^ fps[member[j]][:, None, :]) <= max_bits
            near &= valid[i][:, :, None] & valid[j][:, None, :]
            pair, p, q = np.nonzero(near)
            _merge(root, member[i[pair], p], member[j[pair], q])

    several = np.flatnonzero(length > 1)
    compare(several, several)
    left = np.arange(len(first))
    for step in range(1, len(first)):
        left = left[left + step < len(first)]
        left = left[owner[left] == owner[left + step]]
        if not len(left):
            break
        other = left + step
        differing = np.bitwise_count((shared[left] ^ shared[other]) & same[left] & same[other])
        open_pairs = differing <= max_bits
        compare(left[open_pairs], other[open_pairs])
    return root


def _filed(fps: DataFrame, max_bits: int, node_rows: int) -> DataFrame:
    """``fp``, ``mask`` and ``pattern``: each fingerprint under every upper node it belongs to."""
    parts = max_bits + 1
    full = (1 << 64) - 1
    masks = _blocks(full, parts)
    rows = fps.select("fp", F.explode(F.array(*(F.lit(_signed(m)) for m in masks))).alias("mask"))
    done: DataFrame | None = None
    for depth in range(MAX_DEPTH):
        rows = rows.withColumn("pattern", F.col("fp").bitwiseAND(F.col("mask")))
        if depth == MAX_DEPTH - 1:
            break
        large = rows.groupBy("mask", "pattern").count().where(F.col("count") > node_rows).drop("count").checkpoint()
        if large.isEmpty():
            break
        fine = rows.join(large, ["mask", "pattern"], "left_anti").select("fp", "mask", "pattern")
        done = fine if done is None else done.union(fine)
        below = {m: [m | b for b in _blocks(full & ~m, parts)] for m in masks}
        masks = [c for children in below.values() for c in children]
        children = F.create_map(*(
            x for m, cs in below.items() for x in (F.lit(_signed(m)), F.array(*(F.lit(_signed(c)) for c in cs)))))
        rows = rows.join(large, ["mask", "pattern"], "left_semi").select("fp", F.explode(children[F.col("mask")]).alias("mask"))
    rows = rows.select("fp", "mask", "pattern")
    return rows if done is None else done.union(rows)


def link_fingerprints(fps: DataFrame, max_bits: int = 3, node_rows: int = NODE_ROWS) -> DataFrame:
    """Links ``a``, ``b`` that connect all fingerprints within ``max_bits`` of each other.

    ``fps`` has distinct values in ``fp``. The links span the components rather
    than listing every close pair, so a dense cluster costs one link a member
    and node.
    """

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [np.empty(0, np.int64)] * 3

        def links(rows: list[np.ndarray]) -> pa.RecordBatch:
            fp, mask, pattern = rows
            node = np.cumsum(np.r_[0, (mask[1:] != mask[:-1]) | (pattern[1:] != pattern[:-1])])
            bits = fp.view(np.uint64)
            order = np.lexsort((gray_rank(bits), node))
            fp, bits = fp[order], bits[order]
            root = link_nodes(node, bits, max_bits)
            linked = np.flatnonzero(root != np.arange(len(root)))
            return pa.RecordBatch.from_arrays([pa.array(fp[linked]), pa.array(fp[root[linked]])], ["a", "b"])

        for batch in batches:
            held = [np.concatenate([h, c.to_numpy(zero_copy_only=False)]) for h, c in zip(held, batch.columns)]
            _, mask, pattern = held
            if len(mask) == 0:
                continue
            last = np.flatnonzero((mask != mask[-1]) | (pattern != pattern[-1]))
            cut = int(last[-1]) + 1 if len(last) else 0
            if cut:
                yield links([h[:cut] for h in held])
                held = [h[cut:] for h in held]
        if len(held[0]):
            yield links(held)

    filed = _filed(fps, max_bits, node_rows)
    return filed.repartition("mask", "pattern").sortWithinPartitions("mask", "pattern").mapInArrow(convert, "a long, b long")


def near_duplicates(marks: DataFrame, max_bits: int = 3) -> DataFrame:
    """``id``, ``fp``, ``component`` and ``root`` for stored rows of ``fingerprints``.

    ``component`` is the smallest id that can be reached over links, the row's
    own included, and ``root`` a fingerprint that stands for the component.
    Rows with equal fingerprints are linked; ``component`` is null only where
    no linked row has an id.
    """
    values = marks.groupBy("fp").agg(F.min("id").alias("least"), F.count("*").alias("n")).checkpoint()
    components = connected_components(link_fingerprints(values.select("fp"), max_bits))
    member = values.join(components.withColumnRenamed("node", "fp"), "fp", "left").withColumn(
        "root", F.coalesce("component", "fp")).drop("component").checkpoint()
    smallest = member.groupBy("root").agg(F.min("least").alias("component")).checkpoint()
    table = member.join(smallest, "root").select("fp", "component", "root", "n").checkpoint()
    return lookup_counted(marks, table, "fp", "n").select("id", "fp", "component", "root")


def drop_near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                         shingle: int = 3, max_bits: int = 3) -> DataFrame:
    """One document of each group of near duplicates: the one with the smallest id.

    All columns of ``docs`` are kept. Rows that repeat an id and a fingerprint
    count as one document, of which one row stays; a group without any id keeps
    one row. Documents without words are one group.
    """
    marks = stored(fingerprints(docs, id_column, text_column, shingle), "fingerprints")
    chosen = near_duplicates(marks, max_bits).where(F.col("id").eqNullSafe(F.col("component")))
    name = F.coalesce(F.concat(F.lit("="), F.col("id").cast("string")), F.lit("")).alias("name")
    chosen = chosen.groupBy("root", "id").agg(F.min("fp").alias("fp")).select(name, "fp")
    names = docs.columns

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(0).field(names.index(text_column))
            fp = pa.array([fingerprint(t.as_py(), shingle) for t in texts], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), fp], ["doc", "id", "fp"])

    rows = docs.select(F.struct(*(docs[c] for c in names)).alias("doc"), F.col(id_column).alias("id"))
    marked = rows.mapInArrow(convert, T.StructType([*rows.schema.fields, T.StructField("fp", T.LongType())]))
    return marked.select("doc", name, "fp").join(chosen, ["name", "fp"], "left_semi").dropDuplicates(["name", "fp"]).select("doc.*")
