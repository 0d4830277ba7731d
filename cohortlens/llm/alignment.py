"""Alignment of two tokenizers, and how often the corpus links each pair of their tokens.

Both tokenizers cut the same bytes, so tokens whose bytes overlap are linked.
Each batch of documents becomes a run: its pair-document records, sorted by the
second side's token first and compressed. The runs' pairs are dealt by their
bits to merging tasks, which count them over all runs by a k-way heap merge and,
as pairs come in order of their side, note each token's highest count on the
way. The counts go back to the runs they came from, where the records turn them
into sums per document. A pair travels once a run, however often it occurs.
"""

from __future__ import annotations

import heapq
import re
from collections.abc import Callable, Iterable, Iterator
from itertools import chain, compress, groupby, islice, repeat
from typing import Any

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlens.llm.common import stored
from cohortlens.llm.tokens import TEXTS_AT_ONCE, WordCache, encode_words, kept_in_worker

# Texts are cut before their spaces: no token of either side reaches across.
PIECE = re.compile(r" +[^ ]+(?: +\Z)?| +\Z")
# White space before several spaces may belong to one token with them.
JOINED_SPACE = re.compile(r"[^\S ]  ")
RUN_BYTES = 2_000_000
# Characters of cached pieces, of which there are about three hundred thousand.
CACHED = 20_000_000
PAIRS_PER_PART = 1_000_000
ID_BITS = 20
NO_TOKENS = (0, 0, 0, "", b"")


def byte_alphabet() -> dict[str, int]:
    """The byte behind each character of a byte-level vocabulary: printable ones stand for themselves, the rest follow from U+0100."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(0x100 + i): b for i, b in enumerate(hidden)}


def unchanged(pieces: list[bytes], ids: np.ndarray, counts: np.ndarray, spelling: list[bytes]) -> np.ndarray:
    """Whether the tokens of each piece, ``counts`` of ``ids`` in turn, spell it."""
    tokens = [spelling[i] for i in ids.tolist()]
    whole, ends = b"".join(tokens), np.cumsum([0, *map(len, tokens)])[np.cumsum([0, *counts])].tolist()
    return np.array([whole[i:j] == p for p, i, j in zip(pieces, ends, ends[1:])], np.bool_)


class Aligner:
    """Aligns pieces of text between a byte-level and a SentencePiece tokenizer."""

    def __init__(self, byte_level: bytes, pieces: bytes):
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self.a, self.b, self.cache = Tokenizer.from_str(byte_level.decode()), SentencePieceProcessor(model_proto=pieces), WordCache(CACHED)
        self.a.encode_special_tokens = True
        alphabet = byte_alphabet()
        self.a_bytes = [bytes(alphabet.get(c, 0x3F) for c in self.a.id_to_token(i) or "") for i in range(self.a.get_vocab_size())]
        names = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        if max(len(self.a_bytes), len(names)) >> ID_BITS or any(re.search("[^▁]▁", n) for n in names):
            raise ValueError("a vocabulary is too large, or has tokens that reach over a space")
        self.b_bytes = [bytes([int(n[3:5], 16)]) if self.b.is_byte(i) else n.replace("▁", " ").encode() for i, n in enumerate(names)]
        self.a_sizes, self.b_sizes = (np.array([len(t) for t in side]) for side in (self.a_bytes, self.b_bytes))
        ids = range(max(len(self.a_bytes), len(names)))
        self.shown = np.array([[f"{i}{sign}" for i in ids] for sign in ",|;"], object)
        self.widths = np.array([len(i) for i in self.shown[0]])

    def align(self, pieces: list[str]) -> Iterator[tuple[str, tuple | None]]:
        """Numbers of A tokens, B tokens and groups, the groups as text and the links, of each piece; None where bytes differ."""
        encoded = encode_words(self.a, pieces, "\n")
        while part := list(islice(encoded, TEXTS_AT_ONCE)):
            some = [p for words, _, _ in part for p in words]
            a, counts_a = (np.concatenate([p[i] for p in part]) for i in (1, 2))
            ids_b = self.b.encode([p[1:] for p in some], num_threads=1)
            b, counts_b = np.array(list(chain.from_iterable(ids_b)), np.int64), np.array(list(map(len, ids_b)), np.int64)
            # Pieces that a tokenizer alters are left out; the others lie end to end.
            spelt = [p.encode() for p in some]
            same = unchanged(spelt, a, counts_a, self.a_bytes) & unchanged(spelt, b, counts_b, self.b_bytes)
            yield from ((p, None) for p, kept in zip(some, same) if not kept)
            a, b, ends = a[np.repeat(same, counts_a)], b[np.repeat(same, counts_b)], np.cumsum(np.array(list(map(len, spelt)))[same])
            if not len(a):
                continue
            ends_a, ends_b = np.cumsum(self.a_sizes[a]), np.cumsum(self.b_sizes[b])
            cut_a, cut_b = np.zeros((2, ends[-1] + 1), np.bool_)
            cut_a[ends_a] = cut_b[ends_b] = True
            # Two tokens overlap in one stretch, which ends where one of them does.
            stretches, groups = np.flatnonzero(cut_a | cut_b), np.flatnonzero(cut_a & cut_b)
            links = (b[np.searchsorted(ends_b, stretches)] << ID_BITS | a[np.searchsorted(ends_a, stretches)]).tobytes()
            # A group's A tokens are followed by its B tokens; both kinds know how they end.
            of_a, of_b = np.searchsorted(groups, ends_a), np.searchsorted(groups, ends_b)
            shown, widths = np.empty(len(a) + len(b), object), np.empty(len(a) + len(b), np.int64)
            for at, ids, signs in ((np.arange(len(a)) + np.searchsorted(of_b, of_a), a, cut_b[ends_a].astype(int)),
                                   (np.arange(len(b)) + np.searchsorted(of_a, of_b, "right"), b, 2 * cut_a[ends_b])):
                shown[at], widths[at] = self.shown[signs, ids], self.widths[ids]
            text = "".join(shown.tolist())
            cuts = [np.searchsorted(x, ends, "right") for x in (ends_a, ends_b, groups, stretches)]
            numbers = zip(*(np.diff(c, prepend=0).tolist() for c in cuts[:3]))
            to_text, to_link = np.cumsum(widths)[cuts[0] + cuts[1] - 1].tolist(), (8 * cuts[3]).tolist()
            yield from ((piece, (*n, text[i:j - 1], links[k:m])) for piece, n, i, j, k, m in zip(
                compress(some, same), numbers, [0, *to_text], to_text, [0, *to_link], to_link))

    def documents(self, texts: list[str]) -> Iterator[tuple]:
        """The same for whole texts, each encoded with a space before it."""
        cut = [[] if not t else [" " + t] if JOINED_SPACE.search(t) else PIECE.findall(" " + t) for t in texts]
        self.cache.fill((p for pieces in cut for p in pieces), self.align)
        for pieces in cut:
            found = [self.cache[p] for p in pieces]
            if not found or None in found:
                yield NO_TOKENS
            else:
                a, b, groups, shown, links = zip(*found)
                yield sum(a), sum(b), sum(groups), ";".join(shown), b"".join(links)


def pack_numbers(values: np.ndarray) -> bytes:
    """Numbers below 2^63 in as few bytes as the largest needs, compressed; ascending ones by their steps."""
    ascending = len(values) > 1 and bool((values[1:] >= values[:-1]).all())
    steps = np.diff(values, prepend=0) if ascending else values
    kind = np.min_scalar_type(int(steps.max(initial=0)))
    return bytes([kind.itemsize, ascending]) + zstandard.compress(steps.astype(kind).tobytes(), 1)


def unpack_numbers(data: bytes) -> np.ndarray:
    steps = np.frombuffer(zstandard.decompress(data[2:]), f"<u{data[0]}").astype(np.int64)
    return np.cumsum(steps) if data[1] else steps


def part_of(pairs: np.ndarray, parts: int) -> np.ndarray:
    """The merging task of each pair, from its mixed bits: pairs of one frequent token spread over all tasks."""
    mixed = (pairs.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(32)
    return (mixed % np.uint64(parts)).astype(np.int64)


def runs_of(docs: DataFrame, byte_level: bytes, pieces: bytes, id_column: str, text_column: str) -> DataFrame:
    """Runs of documents: ``run``, ``docs`` with their token and link numbers and groups, and their sorted records.

    ``pairs`` has the run's distinct pairs, ``links`` how many links each has, and
    ``owners`` the documents (by place in ``docs``) of all links in that order.
    """
    doc = T.StructType([T.StructField("id", docs.schema[id_column].dataType), *(T.StructField(n, T.LongType()) for n in ("n_a", "n_b", "n_groups", "n_links")),
                        T.StructField("groups", T.StringType())])
    schema = T.StructType([T.StructField("run", T.LongType()), T.StructField("docs", T.ArrayType(doc)), T.StructField("n_pairs", T.LongType()),
                           *(T.StructField(n, T.BinaryType()) for n in ("pairs", "links", "owners"))])

    def run(number: int, ids: pa.Array, found: list[tuple]) -> pa.RecordBatch:
        a, b, groups, shown, links = zip(*found)
        sizes = np.array([len(x) // 8 for x in links], np.int64)
        keys = np.frombuffer(b"".join(links), np.int64)
        order = np.argsort(keys, kind="stable")
        pairs, counts = np.unique(keys[order], return_counts=True)
        owners = np.repeat(np.arange(len(found)), sizes)[order]
        columns = [ids, *(pa.array(np.array(x, np.int64)) for x in (a, b, groups, sizes)), pa.array(shown, pa.string())]
        listed = pa.ListArray.from_arrays(pa.array([0, len(found)], pa.int32()), pa.StructArray.from_arrays(columns, doc.names))
        blobs = [pa.array([zstandard.compress(owners.astype(np.uint32 if len(found) > 0xFFFF else np.uint16).tobytes(), 1)], pa.binary())]
        return pa.RecordBatch.from_arrays([pa.array([number]), listed, pa.array([len(pairs)]), pa.array([pack_numbers(pairs)], pa.binary()),
                                           pa.array([pack_numbers(counts)], pa.binary()), *blobs], schema.names)

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, number = kept_in_worker(Aligner, byte_level, pieces), TaskContext.get().partitionId() << 32
        for batch in batches:
            texts = [t or "" for t in batch.column(1).to_pylist()]
            begin = size = 0
            for at, text in enumerate(texts, 1):
                size += len(text)
                if size >= RUN_BYTES or at == len(texts):
                    yield run(number, batch.column(0)[begin:at], list(aligner.documents(texts[begin:at])))
                    begin, size, number = at, 0, number + 1

    return docs.select(id_column, text_column).mapInArrow(convert, schema)


def merged(streams: list[Iterable[int]], counts: list[Iterator[int]], totals: list[list[int]]) -> Iterator[tuple[int, int]]:
    """Each pair with its count over all runs, ascending; a run's ``totals`` receive the counts of its pairs in order.

    A stream's entries are pairs followed by the run's place in the lower bits.
    """
    bits = len(streams).bit_length()
    for pair, entries in groupby(heapq.merge(*streams), lambda e: e >> bits):
        holders = [e & ((1 << bits) - 1) for e in entries]
        total = sum(next(counts[h]) for h in holders)
        for h in holders:
            totals[h].append(total)
        yield pair, total


def count_pairs(runs: DataFrame, parts: int) -> DataFrame:
    """The corpus-wide count of every run's pairs: ``run``, ``part``, ``totals``.

    Rows without a run hold in ``tops`` the highest count that the part found for
    each token of the second side.
    """
    dealt, schema = "part long, run long, pairs binary, links binary", "run long, part long, totals binary, tops array<struct<id:long,n:long>>"

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for run, pairs, links in zip(*(c.to_pylist() for c in batch.columns)):
                pairs, links = unpack_numbers(pairs), unpack_numbers(links)
                part = part_of(pairs, parts)
                held = [(p, run, pack_numbers(pairs[part == p]), pack_numbers(links[part == p])) for p in np.unique(part).tolist()]
                if held:
                    yield pa.RecordBatch.from_pylist([dict(zip(("part", "run", "pairs", "links"), h)) for h in held],
                                                     pa.schema([("part", pa.int64()), ("run", pa.int64()), ("pairs", pa.binary()), ("links", pa.binary())]))

    def merge(table: pa.Table) -> pa.Table:
        bits = table.num_rows.bit_length()
        streams = [((unpack_numbers(p.as_py()) << bits) | i).tolist() for i, p in enumerate(table.column("pairs"))]
        counts = [iter(unpack_numbers(n.as_py()).tolist()) for n in table.column("links")]
        totals: list[list[int]] = [[] for _ in streams]
        tops = [{"id": side, "n": max(n for _, n in pairs)} for side, pairs in groupby(merged(streams, counts, totals), lambda p: p[0] >> ID_BITS)]
        part = table.column("part")[0].as_py()
        top = pa.list_(pa.struct([("id", pa.int64()), ("n", pa.int64())]))
        return pa.table({"run": pa.array([*table.column("run").to_pylist(), None], pa.int64()), "part": pa.array([part] * (len(totals) + 1)),
                         "totals": pa.array([*(pack_numbers(np.array(t, np.int64)) for t in totals), None], pa.binary()), "tops": pa.array([*repeat(None, len(totals)), tops], top)})

    return runs.select("run", "pairs", "links").mapInArrow(deal, dealt).groupBy("part").applyInArrow(merge, schema)


def align_tokenizers(docs: DataFrame, byte_level: bytes, pieces: bytes, describe: Callable[[Column], Column] = lambda groups: groups,
                     id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """How two tokenizers cut every document, and how common the links between their tokens are.

    ``byte_level`` is the JSON file of a byte-level BPE tokenizer (A) whose words
    begin with their space, ``pieces`` a SentencePiece model (B). A text is
    encoded with a space before it, without special tokens. Returns ``id``,
    ``n_a`` and ``n_b`` (tokens), ``n_groups``, ``n_links``, ``groups`` (as
    ``a1,a2|b1;a3|b2,b3``, passed through ``describe`` before it is stored),
    ``n_best`` (links whose pair is the most frequent one of its B token, ties
    included) and ``count_sum`` (the links' corpus-wide counts). Null and empty
    texts, and those that a tokenizer alters, have no tokens: zeros and empty
    groups. Rows that repeat count each time; other columns are ignored.
    """
    runs = runs_of(docs, byte_level, pieces, id_column, text_column)
    runs = stored(runs.withColumn("docs", F.transform("docs", lambda d: d.withField("groups", describe(d["groups"])))), "alignment-runs")
    pairs = runs.agg(F.coalesce(F.sum("n_pairs"), F.lit(0)).alias("n")).first()["n"]
    parts = pairs // PAIRS_PER_PART + 1
    counted = stored(count_pairs(runs, parts), "pair-counts")
    # One row for each token of the second vocabulary at most.
    tops = {r["id"]: r["n"] for r in counted.where("run is null").select(F.explode("tops").alias("t")).groupBy("t.id").agg(F.max("t.n").alias("n")).collect()}
    best = np.zeros(max(tops, default=0) + 1, np.int64)
    best[list(tops)] = list(tops.values())
    doc = runs.schema["docs"].dataType.elementType
    schema = T.StructType([*doc.fields, T.StructField("n_best", T.LongType()), T.StructField("count_sum", T.LongType())])

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                listed, pairs, links, owners, found = (c[row] for c in batch.columns)
                pairs, links = unpack_numbers(pairs.as_py()), unpack_numbers(links.as_py())
                part, totals = part_of(pairs, parts), np.zeros(len(pairs), np.int64)
                for one in found.as_py() or []:
                    totals[part == one["part"]] = unpack_numbers(one["totals"])
                owner = np.frombuffer(zstandard.decompress(owners.as_py()), np.uint32 if len(listed) > 0xFFFF else np.uint16)
                sums = np.zeros((2, len(listed)), np.int64)
                np.add.at(sums[0], owner, np.repeat((totals == best[pairs >> ID_BITS]).astype(np.int64), links))
                np.add.at(sums[1], owner, np.repeat(totals, links))
                yield pa.RecordBatch.from_arrays([*listed.values.flatten(), *map(pa.array, sums)], schema.names)

    returned = counted.where("run is not null").groupBy("run").agg(F.collect_list(F.struct("part", "totals")).alias("found"))
    return runs.join(returned, "run", "left").select("docs", "pairs", "links", "owners", "found").mapInArrow(convert, schema)
