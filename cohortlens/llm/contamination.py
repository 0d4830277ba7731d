"""Benchmark decontamination by size-partitioned MinHash containment search.

A short test item inside a long document has a tiny Jaccard similarity to it,
so plain MinHash banding would miss it. Documents are partitioned by size, in
powers of two, and each partition has a MinHash of its own: the range of
shingle hashes is cut into about as many bins as its documents have shingles,
and the smallest hash of each bin is kept. A shingle of a test item is then the
smallest of its bin about as often in long documents as in short ones, and an
item that is contained at all agrees in many bins. Documents that agree with an
item in a bin are candidates; the share of the item's shingles that the
document holds, compared word for word, decides. Items of few shingles could
miss every bin, so all shingles of a document are looked up for them.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from cohortlens.llm.common import stored
from cohortlens.session import scratch_path

WORD = re.compile(r"\w+")
FACTORS = np.random.default_rng(5).integers(1 << 62, size=64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
BLOCK_WORDS = 2_000_000
WORDS_KEPT = 1_000_000
FEW_SHINGLES = 16
EVERY_HASH = 64


class WordHashes(dict):
    """64-bit hashes of words, remembered."""

    def __missing__(self, word: str) -> int:
        if len(self) >= WORDS_KEPT:
            self.clear()
        self[word] = value = xxhash.xxh64_intdigest(word.encode("utf-8", "surrogatepass"))
        return value


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``size`` words."""
    n = len(words) - size + 1
    if n < 1:
        return np.empty(0, np.uint64)
    value = np.zeros(n, np.uint64)
    for i in range(size):
        value += words[i:i + n] * FACTORS[i]
        value ^= value >> np.uint64(31)
    value *= np.uint64(0x9E3779B97F4A7C15)
    value ^= value >> np.uint64(32)
    return np.unique(value)


def signature(hashes: np.ndarray, bits: int) -> np.ndarray:
    """The smallest of the sorted distinct hashes in each of ``2 ** bits`` equal bins; all of them for 64 bits."""
    bins = hashes >> np.uint64(64 - bits)
    return hashes[np.r_[True, bins[1:] != bins[:-1]]] if len(hashes) else hashes


def size_class(n: int) -> int:
    """Bits that number the bins for documents of ``n`` shingles."""
    return max(1, int(n).bit_length())


class ItemIndex:
    """Test items by the MinHash values that they would have in each size partition."""

    def __init__(self, items: list[tuple[object, str | None]], shingle: int, threshold: float) -> None:
        self.threshold = threshold
        self.hashes = WordHashes()
        self.items: list[tuple[object, set[tuple[str, ...]]]] = []
        self.members: dict[tuple[int, bool], list[tuple[int, np.ndarray]]] = {}
        self.partitions: dict[tuple[int, bool, int], tuple[np.ndarray, np.ndarray]] = {}
        for key, text in items:
            words = WORD.findall((text or "").lower())
            if words:
                size = min(shingle, len(words))
                hashes = shingle_hashes(self.ids(words), size)
                self.members.setdefault((size, len(hashes) < FEW_SHINGLES), []).append((len(self.items), hashes))
                self.items.append((key, set(zip(*(words[i:] for i in range(size))))))

    def ids(self, words: list[str]) -> np.ndarray:
        return np.fromiter(map(self.hashes.__getitem__, words), np.uint64, len(words))

    def partition(self, size: int, few: bool, bits: int) -> tuple[np.ndarray, np.ndarray]:
        if (size, few, bits) not in self.partitions:
            marks = [(signature(h, bits), i) for i, h in self.members[size, few]]
            value = np.concatenate([m for m, _ in marks])
            item = np.repeat([i for _, i in marks], [len(m) for m, _ in marks])
            order = np.argsort(value, kind="stable")
            self.partitions[size, few, bits] = value[order], item[order]
        return self.partitions[size, few, bits]

    def search(self, text: str | None) -> list[tuple[object, float]]:
        """Items held by the text, with the share of their shingles that it holds."""
        words = WORD.findall((text or "").lower())
        found = []
        ids = self.ids(words)
        shingles = {size: shingle_hashes(ids, size) for size in {size for size, _ in self.members}}
        for size, few in self.members:
            hashes = shingles[size]
            if not len(hashes):
                continue
            bits = EVERY_HASH if few else size_class(len(hashes))
            value, item = self.partition(size, few, bits)
            marks = signature(hashes, bits)
            low, high = np.searchsorted(value, marks, "left"), np.searchsorted(value, marks, "right")
            hit = high > low
            if hit.any():
                held = set(zip(*(words[i:] for i in range(size))))
                for i in sorted({int(j) for a, b in zip(low[hit], high[hit]) for j in item[a:b]}):
                    key, wanted = self.items[i]
                    share = len(wanted & held) / len(wanted)
                    if share >= self.threshold:
                        found.append((key, share))
        return found


def _item_blocks(benchmark: DataFrame, item_column: str, text_column: str) -> list[DataFrame]:
    """``item`` and ``text`` of the test items in blocks of bounded length, each small enough to send to every worker.

    The items are stored by block, so that each search reads no other block.
    """
    items = benchmark.select(F.col(item_column).alias("item"), F.col(text_column).alias("text")).distinct()
    length = items.agg(F.coalesce(F.sum(F.length("text")), F.lit(0)).alias("n")).first()["n"]
    blocks = 1 + length // (6 * BLOCK_WORDS)
    if blocks == 1:
        return [items]
    path = scratch_path(benchmark.sparkSession, "test-items")
    numbered = items.withColumn("block", F.pmod(F.xxhash64("item", "text"), F.lit(blocks)))
    numbered.repartition("block").write.partitionBy("block").parquet(path)
    kept = benchmark.sparkSession.read.schema(numbered.schema).parquet(path)
    return [kept.where(F.col("block") == b).drop("block") for b in range(blocks)]


def _searched(docs: DataFrame, column: str, block: DataFrame, shingle: int, threshold: float, schema: T.StructType,
              answer: Callable[[pa.RecordBatch, list[list[tuple[object, float]]]], pa.RecordBatch]) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast([tuple(r) for r in block.collect()])

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = ItemIndex(shared.value, shingle, threshold)
        for batch in batches:
            yield answer(batch, [index.search(t.as_py()) for t in batch.column(column)])

    return docs.mapInArrow(convert, schema)


def contained_items(docs: DataFrame, benchmark: DataFrame, shingle: int = 5, threshold: float = 0.8, id_column: str = "doc_id",
                    item_column: str = "item_id", text_column: str = "text") -> DataFrame:
    """``doc_id``, ``item_id`` and ``containment`` of every test item that a document holds.

    An item is held when the document has at least ``threshold`` of its word
    shingles; letter case and punctuation don't matter. Items with fewer words
    than a shingle count as one shingle; items and texts without words match
    nothing. Repeated documents are reported each, repeated items once. A
    benchmark of many millions of words is searched in blocks, each of which
    reads the documents once.
    """
    rows = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    schema = T.StructType([T.StructField("doc_id", docs.schema[id_column].dataType),
                           T.StructField("item_id", benchmark.schema[item_column].dataType), T.StructField("containment", T.DoubleType())])

    def answer(batch: pa.RecordBatch, found: list[list[tuple[object, float]]]) -> pa.RecordBatch:
        at = np.repeat(np.arange(len(found)), [len(f) for f in found])
        pairs = [p for f in found for p in f]
        return pa.RecordBatch.from_arrays(
            [batch.column(0).take(pa.array(at)), pa.array([p[0] for p in pairs], kind), pa.array([p[1] for p in pairs], pa.float64())],
            schema.names)

    kind = to_arrow_type(schema["item_id"].dataType)
    blocks = _item_blocks(benchmark, item_column, text_column)
    return reduce(DataFrame.union, (_searched(rows, "text", block, shingle, threshold, schema, answer) for block in blocks))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, shingle: int = 5, threshold: float = 0.8,
                      item_column: str = "item_id", text_column: str = "text") -> DataFrame:
    """The documents that hold no test item, with all their columns.

    Null and empty texts hold none and stay; documents that repeat stay or go together.
    """

    def answer(batch: pa.RecordBatch, found: list[list[tuple[object, float]]]) -> pa.RecordBatch:
        return batch.filter(pa.array([not f for f in found], pa.bool_()))

    *earlier, last = _item_blocks(benchmark, item_column, text_column)
    for block in earlier:  # stored, so that no task holds two blocks at once
        docs = stored(_searched(docs, text_column, block, shingle, threshold, docs.schema, answer), "uncontaminated")
    return _searched(docs, text_column, last, shingle, threshold, docs.schema, answer)
