"""Best-fit packing of tokenized documents into training sequences.

Documents are sorted by length over all tasks, and a round for each length, from
the longest to the shortest, puts its documents into the tightest gaps that
hold them. Equal documents and equal gaps are runs: documents i to j of a length
take the gaps k to l of a size, in that order, so that a round settles all of
its conflicts by rank, and what the rounds have to know is bounded by the
length of a sequence, not by the corpus. Each task then sweeps its sorted
documents along the list of runs to find their places.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator, Mapping
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlens.llm.common import stored
from cohortlens.llm.tokens import WordCache, encode_words, kept_in_worker
from cohortlens.operators.ranking import ordered_positions

TASK_ROWS = 500
# Characters of cached words, of which there are about a million.
CACHED = 60_000_000
# A space put in here changes no token, and leaves fewer different words.
BEFORE_STOP = re.compile(r"(?<=[a-zA-Z])(?=[.,])")


def word_tokenizer(file: bytes) -> tuple[Any, WordCache]:
    """A tokenizer from its JSON file, and an empty cache for the ids of its words."""
    from tokenizers import Tokenizer

    return Tokenizer.from_str(file.decode()), WordCache(CACHED)


def token_pieces(docs: DataFrame, tokenizer: bytes, capacity: int = 2048, end_id: int = 0,
                 id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The token ids of every document, closed by ``end_id`` and cut where they exceed ``capacity``.

    Returns the id column, ``piece`` (from 0), ``start`` (ids of the document
    before it), ``length`` and ``ids``, the piece's ids as little-endian
    unsigned 32-bit numbers. The tokenizer must drop white space and keep
    letters apart from punctuation. A null or empty text has the end id only; rows that repeat are
    documents of their own, and other columns are left out.
    """
    schema = T.StructType([T.StructField(id_column, docs.schema[id_column].dataType), T.StructField("piece", T.IntegerType()),
                           T.StructField("start", T.LongType()), T.StructField("length", T.LongType()), T.StructField("ids", T.BinaryType())])
    closing = int(end_id).to_bytes(4, "little")

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, cache = kept_in_worker(word_tokenizer, tokenizer)

        def encode(words: list[str]) -> Iterator[tuple[str, bytes]]:
            for some, ids, counts in encode_words(model, words, " \x01 "):
                data, ends = ids.astype("<u4").tobytes(), np.cumsum(4 * counts).tolist()
                yield from zip(some, map(data.__getitem__, map(slice, [0, *ends], ends)))

        for whole in batches:
            for at in range(0, whole.num_rows, TASK_ROWS):
                batch = whole.slice(at, TASK_ROWS)
                texts = [BEFORE_STOP.sub(" ", t or "").replace("\n", " ").split(" ") for t in batch.column(1).to_pylist()]
                cache.fill((w for t in texts for w in t), encode)
                rows, pieces, starts, ids = [], [], [], []
                for row, words in enumerate(texts):
                    own = b"".join(map(cache.__getitem__, words)) + closing
                    for piece, start in enumerate(range(0, len(own), 4 * capacity)):
                        rows.append(row)
                        pieces.append(piece)
                        starts.append(start // 4)
                        ids.append(own[start:start + 4 * capacity])
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).take(pa.array(rows, pa.int64())), pa.array(pieces, pa.int32()), pa.array(starts, pa.int64()),
                    pa.array([len(i) // 4 for i in ids], pa.int64()), pa.array(ids, pa.binary())], schema.names)

    return docs.select(id_column, text_column).mapInArrow(convert, schema)


class Run(NamedTuple):
    """Documents from ``position`` on: ``each`` of them in every sequence from ``sequence`` on, from ``offset`` on."""

    position: int
    sequence: int
    each: int
    offset: int


def best_fit(counts: Mapping[int, int], capacity: int) -> list[Run]:
    """Where best fit puts ``counts[n]`` documents of each length n, taken from the longest to the shortest.

    Every document goes to the smallest gap that holds it, or opens a sequence.
    The runs follow the documents' positions. Each length splits at most two runs
    of gaps, so their number depends on ``capacity`` alone.
    """
    runs: list[Run] = []
    gaps: dict[int, list[tuple[int, int]]] = defaultdict(list)
    position = opened = 0
    for length in sorted(counts, reverse=True):
        left, size = counts[length], length
        while left:
            while size < capacity and not gaps[size]:
                size += 1
            each = size // length
            if gaps[size]:
                first, n = gaps[size].pop()
            else:
                first, n = opened, -(-left // each)
                opened += n
            full = min(n, left // each)
            rest = min(left - full * each, each) if full < n else 0
            for begin, sequences, held in ((first, full, each), (first + full, 1, rest)):
                if sequences and held:
                    runs.append(Run(position, begin, held, capacity - size))
                    gaps[size - held * length].append((begin, sequences))
                    position += sequences * held
                    left -= sequences * held
            used = full + (rest > 0)
            if used < n:
                gaps[size].append((first + used, n - used))
    return runs


def pack(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Adds ``sequence_id`` and ``offset`` to pieces with a ``length`` from 1 to ``capacity``.

    A sequence's pieces lie end to end from offset 0. Rows that repeat are
    packed each; an empty table stays empty. All other columns are kept, but for
    those that are called like the new ones.
    """
    names = [c for c in pieces.columns if c.lower() not in ("sequence_id", "offset", "_position")]
    rows = stored(pieces.select(*names), "pieces")
    counts = {r["length"]: r["n"] for r in rows.groupBy("length").agg(F.count(F.lit(1)).alias("n")).collect()}
    if any(n is None or not 1 <= n <= capacity for n in counts):
        raise ValueError(f"lengths must be from 1 to {capacity}")
    runs = np.array(best_fit(counts, capacity), np.int64).reshape(-1, 4)
    sortable = [c for c in names if c != "length" and isinstance(rows.schema[c].dataType, T.AtomicType)]
    placed = ordered_positions(rows, [(F.col("length"), True), *((F.col(c), False) for c in sortable)], "_position")
    schema = T.StructType([*rows.schema.fields, T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())])

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            position = batch.column(len(names)).to_numpy() - 1
            first, sequence, each, offset = runs[np.searchsorted(runs[:, 0], position, "right") - 1].T
            beside = (position - first) % each
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(sequence + (position - first) // each),
                                              pa.array(offset + beside * batch.column(names.index("length")).to_numpy())], schema.names)

    return placed.select(*names, "_position").mapInArrow(convert, schema)


def sequences(packed: DataFrame) -> DataFrame:
    """The token ids of every sequence, ``sequence_id`` and ``ids``, from packed pieces that still hold theirs."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    joined = F.aggregate(parts, F.lit(b"").cast("binary"), lambda ids, part: F.concat(ids, part["ids"]))
    return packed.groupBy("sequence_id").agg(joined.alias("ids"))
