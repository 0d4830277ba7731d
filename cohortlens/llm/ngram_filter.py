"""Language-model scores from n-gram counts in a log-frequency Bloom filter.

Counts are quantised on a log scale. A Bloom filter holds an n-gram once for
every level up to its own, so the highest level that it is found at gives its
count back; the chance to read a level too much falls with every level. It is
probed level by level, for words and word pairs, and the two relative
frequencies are interpolated.

The filter holds every n-gram of the corpus, so it grows with the corpus and no
worker could hold it whole. It stays in a stored table, in parts of bounded
size. Runs of texts send the n-grams that they ask for to the parts, and the
answers meet again with the run's tokens, which are then scored.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlens.llm.common import stored

END = 0x2545F4914F6CDD1D
LOG_BASE = 1.5
BITS_PER_LEVEL = 8
PROBES = 4
PART_TOKENS = 2_000_000
SLICE_TOKENS = 1_500_000
WORDS_KEPT = 500_000


class TokenIds(dict):
    """64-bit ids of words given as bytes, remembered."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= WORDS_KEPT:
            self.clear()
        self[word] = value = xxhash.xxh64_intdigest(word)
        return value


def token_slices(batch: pa.RecordBatch, column: int, ids: TokenIds) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """First row, token ids and token counts of runs of texts; every text ends with the end token."""
    first, parts, held = 0, [], 0
    for i, text in enumerate(batch.column(column)):
        words = (text.as_py() or "").encode("utf-8", "surrogatepass").lower().split()
        tokens = np.empty(len(words) + 1, np.uint64)
        tokens[:-1] = np.fromiter(map(ids.__getitem__, words), np.uint64, len(words))
        tokens[-1] = END
        parts.append(tokens)
        held += len(tokens)
        if held >= SLICE_TOKENS:
            yield first, np.concatenate(parts), np.array([len(p) for p in parts])
            first, parts, held = i + 1, [], 0
    if parts:
        yield first, np.concatenate(parts), np.array([len(p) for p in parts])


def _mixed(value: np.ndarray) -> np.ndarray:
    value = (value ^ (value >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    value = (value ^ (value >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return value ^ (value >> np.uint64(32))


def word_grams(tokens: np.ndarray) -> np.ndarray:
    """Keys of single words in the filter."""
    return _mixed(tokens + np.uint64(0x9E3779B97F4A7C15))


def pair_grams(tokens: np.ndarray) -> np.ndarray:
    """Keys of each token with the one before; a text's first word follows an end token."""
    before = np.empty_like(tokens)
    before[0], before[1:] = END, tokens[:-1]
    return _mixed(before * np.uint64(0xC2B2AE3D27D4EB4F) + tokens)


def by_part(grams: np.ndarray, parts: int) -> np.ndarray:
    """The filter part of each n-gram in the upper half, its key in that part in the lower."""
    return (grams & np.uint64(parts - 1)) << np.uint64(32) | grams >> np.uint64(32)


def part_cuts(packed: np.ndarray, parts: int) -> np.ndarray:
    """Where each part begins and ends among sorted values of ``by_part``."""
    return np.searchsorted(packed, np.arange(parts + 1, dtype=np.uint64) << np.uint64(32))


def squeezed(values: np.ndarray) -> bytes:
    """32-bit numbers as compressed bytes; bytes of equal weight stand together, so small numbers take little room."""
    planes = np.ascontiguousarray(values.astype(np.uint32).view(np.uint8).reshape(-1, 4).T)
    return len(values).to_bytes(4, "little") + pa.compress(planes.tobytes(), "zstd", asbytes=True)


def unsqueezed(data: bytes) -> np.ndarray:
    """The numbers that ``squeezed`` was given."""
    planes = np.frombuffer(pa.decompress(data[4:], 4 * int.from_bytes(data[:4], "little"), "zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(planes.reshape(4, -1).T).view(np.uint32).ravel()


def squeezed_keys(keys: np.ndarray) -> bytes:
    """Rising 32-bit keys, compressed by their differences."""
    return squeezed(np.diff(keys, prepend=np.uint32(0)))


def unsqueezed_keys(data: bytes) -> np.ndarray:
    """The keys that ``squeezed_keys`` was given."""
    return np.cumsum(unsqueezed(data), dtype=np.uint32)


def _positions(keys: np.ndarray, level: int, sizes: np.ndarray) -> Iterator[np.ndarray]:
    """Bit positions that stand for the keys at a level, in bit arrays of the given sizes."""
    mixed = _mixed(keys + np.uint64(level << 40))
    step = (mixed >> np.uint64(32)) | np.uint64(1)
    for i in range(PROBES):
        yield (mixed + np.uint64(i) * step) % sizes


def filter_part(keys: np.ndarray, counts: np.ndarray, least: float) -> np.ndarray:
    """Bit array (bytes, little bit order) of distinct keys with their counts of at least ``least``."""
    levels = 1 + np.floor(np.log(counts / least) / math.log(LOG_BASE) + 1e-9).astype(np.int64)
    size = max(64, -(-int(levels.sum()) * BITS_PER_LEVEL // 64) * 64)
    bits = np.zeros(size, np.bool_)
    for level in range(1, int(levels.max(initial=0)) + 1):
        for position in _positions(keys[levels >= level], level, np.uint64(size)):
            bits[position] = True
    return np.packbits(bits, bitorder="little")


def level_counts(levels: np.ndarray, least: float) -> np.ndarray:
    """The counts that levels of the filter stand for."""
    return np.where(levels == 0, 0.0, np.where(levels == 1, least, least * LOG_BASE ** (levels - 0.5)))


@dataclass(frozen=True)
class CountFilter:
    """Parts of the filter, one after another, and the smallest count that they hold."""

    bits: np.ndarray
    begins: np.ndarray
    least: float

    def levels(self, grams: np.ndarray) -> np.ndarray:
        """The highest level at which each n-gram is found; 0 for those that aren't."""
        part = (grams & np.uint64(len(self.begins) - 2)).astype(np.int64)
        keys, sizes = grams >> np.uint64(32), (np.diff(self.begins) * 8).astype(np.uint64)
        level, alive, reached = np.zeros(len(grams), np.int64), np.arange(len(grams)), 0
        while len(alive):
            reached += 1
            begins, found = self.begins[part[alive]], np.ones(len(alive), np.bool_)
            for position in _positions(keys[alive], reached, sizes[part[alive]]):
                at = position.astype(np.int64)
                found &= (self.bits[begins + (at >> 3)] >> (at & 7).astype(np.uint8) & 1).astype(np.bool_)
            alive = alive[found]
            level[alive] = reached
        return level

    def counts(self, grams: np.ndarray) -> np.ndarray:
        """Approximate counts; 0 for n-grams that aren't found."""
        return level_counts(self.levels(grams), self.least)


@dataclass(frozen=True)
class NgramModel:
    """Corpus totals, the frequent words' exact counts, and stored tables of all words' counts and of the filter's ``parts``."""

    tokens: int
    vocabulary: int
    frequent: np.ndarray
    frequent_counts: np.ndarray
    words: DataFrame
    filter: DataFrame
    parts: int


def known(tokens: np.ndarray, frequent: np.ndarray, frequent_counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Whether each token is a frequent word, and its exact count if so."""
    if not len(frequent):
        return np.zeros(len(tokens), np.bool_), np.zeros(len(tokens))
    at = np.minimum(np.searchsorted(frequent, tokens), len(frequent) - 1)
    found = frequent[at] == tokens
    return found, np.where(found, frequent_counts[at], 0).astype(float)


def fit_ngrams(docs: DataFrame, text_column: str = "text", frequent_share: float = 1e-6) -> NgramModel:
    """Count the words and word pairs of all texts; a null text counts as empty.

    Words that make up ``frequent_share`` of all tokens, so ``1 /
    frequent_share`` at the most, are sent to the workers with exact counts, which
    only the exact columns of a score use.
    """
    texts = docs.select(F.col(text_column).alias("text"))

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids = TokenIds()
        for batch in batches:
            for _, tokens, _ in token_slices(batch, 0, ids):
                word, n = np.unique(tokens, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(word.view(np.int64)), pa.array(n)], ["word", "n"])

    words = stored(texts.mapInArrow(count_words, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")), "word-counts")
    total = words.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.count("*").alias("words")).first()
    parts = 1 << max(2, (total["n"] // PART_TOKENS).bit_length())

    def count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Keys and counts of a slice's n-grams, packed by filter part."""
        ids = TokenIds()
        for batch in batches:
            for _, tokens, _ in token_slices(batch, 0, ids):
                grams = np.concatenate([pair_grams(tokens), word_grams(tokens)])
                key, n = np.unique(by_part(grams, parts), return_counts=True)
                cuts = part_cuts(key, parts)
                keys, n = key.astype(np.uint32), np.minimum(n, 0xFFFFFFFF).astype(np.uint32)
                filled = np.flatnonzero(np.diff(cuts))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(filled.astype(np.int32)), *(pa.array([pack(x[cuts[i]:cuts[i + 1]]) for i in filled], pa.binary()) for pack, x in ((squeezed_keys, keys), (squeezed, n)))],
                    ["part", "keys", "counts"])

    def build(key: tuple, table: pa.Table) -> pa.Table:
        keys, at = np.unique(np.concatenate([unsqueezed_keys(k.as_py()) for k in table.column("keys")]), return_inverse=True)
        counts = np.bincount(at, np.concatenate([unsqueezed(c.as_py()) for c in table.column("counts")]), len(keys))
        return pa.table({"part": pa.array([key[0].as_py()], pa.int32()), "bits": [filter_part(keys.astype(np.uint64), counts, 1.0).tobytes()]})

    held = stored(texts.mapInArrow(count_grams, "part int, keys binary, counts binary").groupBy("part").applyInArrow(build, "part int, bits binary"), "ngram-filter")
    frequent = words.where(F.col("n") >= max(1.0, frequent_share * total["n"])).toArrow()
    ids, counts = frequent.column("word").to_numpy().view(np.uint64), frequent.column("n").to_numpy()
    order = np.argsort(ids)
    return NgramModel(total["n"], total["words"], ids[order], counts[order], words, held, parts)


def _answered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Questions with the keys in ``data`` replaced by their levels, which take less room than counts; rows come by part, its filter (without a run) first."""
    part, held = None, None
    for batch in batches:
        data = []
        for run, number, value in zip(*(batch.column(i) for i in range(3))):
            if number.as_py() < 0:
                data.append(value.as_py())
                continue
            if number.as_py() != part:
                part, held = number.as_py(), None
            if run.as_py() is None:
                bits = np.frombuffer(value.as_py(), np.uint8)
                held = CountFilter(bits, np.array([0, len(bits)]), 1.0)
                data.append(None)
            else:
                keys = unsqueezed_keys(value.as_py()).astype(np.uint64) << np.uint64(32)
                data.append(squeezed(held.levels(keys) if held else np.zeros(len(keys))))
        columns = [*batch.columns[:2], pa.array(data, pa.binary()), *batch.columns[3:]]
        yield pa.RecordBatch.from_arrays(columns, batch.schema.names).filter(batch.column(0).is_valid())


def score_ngrams(docs: DataFrame, model: NgramModel, id_column: str = "doc_id", text_column: str = "text", pair_weight: float = 0.25) -> DataFrame:
    """``doc_id``, ``n_tokens``, ``n_known``, ``base_score`` and ``score`` of every whole text.

    ``base_score`` is the log10 probability under exact word counts with one
    added to each; ``n_known`` counts tokens seen in training. ``score`` is the
    model's log10 probability: ``pair_weight`` of it follows the counts of word
    pairs after words that training has seen. The end of a text is a token; a
    null text counts as empty. Repeated rows are scored each.
    """
    total, parts = model.tokens + model.vocabulary + 1, model.parts
    shared = docs.sparkSession.sparkContext.broadcast((model.frequent, model.frequent_counts))
    rows = docs.select(F.xxhash64(docs[id_column], docs[text_column]).alias("key"), F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))

    def asked(word: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        """The n-grams to look up for a run: all its pairs, then its distinct words."""
        return by_part(np.concatenate([pair_grams(tokens), word_grams(word)]), parts)

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """For each run of texts its tokens, under a negative part of its own, and the keys to look up in each part that has some."""
        ids, run = TokenIds(), TaskContext.get().partitionId() << 32
        for batch in batches:
            for first, tokens, lengths in token_slices(batch, 2, ids):
                word, at, n = np.unique(tokens, return_inverse=True, return_counts=True)
                # Common words get small numbers, which compress well.
                order = np.argsort(-n, kind="stable")
                rank = np.empty(len(order), np.uint32)
                rank[order] = np.arange(len(order), dtype=np.uint32)
                word = word[order]
                key = np.unique(asked(word, tokens))
                cuts, keys = part_cuts(key, parts), key.astype(np.uint32)
                filled = np.flatnonzero(np.diff(cuts))
                of_run = batch.slice(first, len(lengths))
                texts = pa.StructArray.from_arrays([*of_run.columns[:2], pa.array(lengths, pa.int64())], ["key", "doc_id", "n_tokens"])
                offsets = pa.array([0] + [len(lengths)] * (len(filled) + 1), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [pa.array([run] * (len(filled) + 1), pa.int64()), pa.array([-1 - run, *filled.tolist()], pa.int64()),
                     pa.array([squeezed(rank[at]), *(squeezed_keys(keys[cuts[i]:cuts[i + 1]]) for i in filled)], pa.binary()),
                     pa.array([word.tobytes()] + [None] * len(filled), pa.binary()), pa.ListArray.from_arrays(offsets, texts)], questions.names)
                run += 1

    def score(table: pa.Table) -> pa.Table:
        """Scores of a run's texts from its tokens and the levels that the parts gave, in their order."""
        table = table.take(pc.sort_indices(table.column("part")))
        numbers, *levels = table.column("data").to_pylist()
        texts = table.column("texts")[0].values
        lengths = texts.field("n_tokens").to_numpy()
        at = unsqueezed(numbers)
        word = np.frombuffer(table.column("words")[0].as_py(), np.uint64)
        exact, count = known(word, *shared.value)
        base = np.where(exact, np.log10((count + 1) / total), 0.0)
        tokens = word[at]
        levels = np.concatenate([unsqueezed(x) for x in levels])
        count_of = level_counts(np.arange(levels.max() + 1.0), 1.0).astype(np.float32).astype(float)
        found = count_of[levels[np.unique(asked(word, tokens), return_inverse=True)[1]]]
        rough = found[len(tokens):]
        alone = ((rough + 1) / total)[at]
        # The last token of a run ends a text, as does what stands before the first.
        before = np.r_[rough[at[-1]], rough[at[:-1]]]
        after = np.minimum(found[:len(tokens)] / np.maximum(before, 1), 1.0)
        chance = np.where(before > 0, pair_weight * after + (1 - pair_weight) * alone, alone)
        begins = np.r_[0, np.cumsum(lengths)[:-1]]
        sums = [np.add.reduceat(x, begins) for x in (exact[at].astype(np.int64), base[at], np.log10(np.minimum(chance, 1.0)))]
        return pa.Table.from_arrays([*texts.flatten(), *map(pa.array, sums)], scored.names)

    def rare_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids = TokenIds()
        for batch in batches:
            for first, tokens, lengths in token_slices(batch, 1, ids):
                keys = np.repeat(batch.column(0).slice(first, len(lengths)).to_numpy(), lengths)
                rare = ~known(tokens, *shared.value)[0]
                yield pa.RecordBatch.from_arrays([pa.array(keys[rare]), pa.array(tokens[rare].view(np.int64))], ["key", "word"])

    scored = T.StructType([rows.schema["key"], rows.schema["doc_id"], T.StructField("n_tokens", T.LongType()), T.StructField("n_known", T.LongType()),
                           T.StructField("base_score", T.DoubleType()), T.StructField("score", T.DoubleType())])
    text = T.StructType([rows.schema["key"], rows.schema["doc_id"], T.StructField("n_tokens", T.LongType())])
    questions = T.StructType([T.StructField("run", T.LongType()), T.StructField("part", T.LongType()), T.StructField("data", T.BinaryType()),
                              T.StructField("words", T.BinaryType()), T.StructField("texts", T.ArrayType(text))])
    held = model.filter.select(F.lit(None).cast("long").alias("run"), F.col("part").cast("long").alias("part"), F.col("bits").alias("data"))
    answers = rows.mapInArrow(ask, questions).unionByName(held, allowMissingColumns=True).repartition("part").sortWithinPartitions(
        "part", F.col("run").asc_nulls_first()).mapInArrow(_answered, questions)
    # Words that aren't frequent get their exact counts by a join in which no word is common.
    rare = rows.select("key", "text").mapInArrow(rare_words, "key long, word long").join(model.words, "word", "left")
    n = F.coalesce("n", F.lit(0))
    rare = rare.groupBy("key").agg(F.sum((n > 0).cast("long")).alias("n_known"), F.sum(F.log10((n + 1) / F.lit(float(total)))).alias("base_score"))
    both = answers.groupBy("run").applyInArrow(score, scored).withColumn("copies", F.lit(1)).unionByName(rare, allowMissingColumns=True)
    sums = both.groupBy("key").agg(F.max("doc_id").alias("doc_id"), F.sum("copies").cast("int").alias("copies"),
                                   *(F.sum(c).alias(c) for c in ("n_tokens", "n_known", "base_score", "score")))
    # Rows with equal id and text have one key, so their sums are shared out again.
    one = sums.withColumn("copy", F.explode(F.sequence(F.lit(1), "copies")))
    return one.select("doc_id", *((F.col(c) / F.col("copies")).cast("long").alias(c) for c in ("n_tokens", "n_known")),
                      *((F.col(c) / F.col("copies")).alias(c) for c in ("base_score", "score")))
