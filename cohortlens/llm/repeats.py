"""Passages that occur more than once in a corpus, found by prefix-free parsing.

Every text is cut into phrases at triggers: positions where a rolling hash of
the next few bytes is the smallest within ``reach`` positions. A trigger
depends on nearby bytes only, so equal passages are cut alike wherever they
stand. Each window of ``length`` bytes belongs to the first trigger that it
selects, and a phrase is the run of windows of one trigger.

The parse is then ordered by content. Phrases in equal context fall together,
which settles all windows of a phrase at once:

* the bytes common to all its windows occur once: no window repeats;
* the bytes spanned by all its windows occur again: every window repeats;
* otherwise the phrase is open. It enters the dictionary, as does one copy of
  each repeated phrase that shares its common bytes. The windows of dictionary
  entries are split into shorter runs, and those still open into single
  windows, which are settled in the same way.

Only whether contexts are equal matters here, not which comes first, so
contexts are ordered by fingerprint, by a grouped count in which no common
passage gathers in one task. Rows that are found once carry their own position,
so nothing is joined back on a fingerprint.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlens.llm.common import stored

WINDOW = 8
RUN = 16
SPANS = T.ArrayType(T.LongType())
ROWS = "digest long, owner long, code int"


def phrases(data: bytes, length: int, reach: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Trigger position, first window start and last window start of each phrase, in text order."""
    n = len(data)
    if n < length:
        return (np.empty(0, np.int64),) * 3
    raw = np.frombuffer(data, np.uint8)
    value = np.zeros(n - WINDOW + 1, np.uint64)
    for i in range(WINDOW):
        value |= raw[i:n - WINDOW + 1 + i].astype(np.uint64) << np.uint64(8 * i)
    value *= np.uint64(0x9E3779B97F4A7C15)
    value ^= value >> np.uint64(29)
    value *= np.uint64(0xBF58476D1CE4E5B9)
    low = np.uint64(0xFFFFFFFF)
    least = (value & ~low) | (low - np.arange(len(value), dtype=np.uint64))
    width = 1
    while width * 2 <= reach:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    if width < reach:
        least = np.minimum(least[:width - reach], least[reach - width:])
    trigger = (low - (least & low)).astype(np.int64)[:n - length + 1]
    cut = np.flatnonzero(np.diff(trigger)) + 1
    first = np.r_[0, cut]
    return trigger[first], first, np.r_[cut, len(trigger)] - 1


def _digest(data: bytes, kind: int, signed: bool = False) -> int:
    value = xxhash.xxh3_64_intdigest(data, kind)
    return value - (1 << 64) if signed and value >> 63 else value


def _parsed(data: bytes, length: int, reach: int) -> tuple[list[int], list[int]]:
    """Digests of the bytes common to a phrase's windows and of those they span, for each phrase."""
    trigger, first, last = phrases(data, length, reach)
    common = length - reach + 1
    return ([_digest(data[a:a + common], 0) for a in trigger.tolist()],
            [_digest(data[a:b + length], 1) for a, b in zip(first.tolist(), last.tolist())])


def _runs(trigger: int, first: int, last: int) -> list[tuple[int, int, int]]:
    """Number, first and last start of each run of a phrase's windows, counted back from the trigger."""
    return [(i, trigger - RUN * (i + 1) + 1, trigger - RUN * i) for i in range((trigger - last) // RUN, (trigger - first) // RUN + 1)]


def _rows(digest: list[np.ndarray], owner: list[np.ndarray], code: list[np.ndarray]) -> pa.RecordBatch:
    flat = [np.concatenate(x) if x else np.empty(0) for x in (digest, owner, code)]
    return pa.RecordBatch.from_arrays(
        [pa.array(flat[0].astype(np.uint64).view(np.int64)), pa.array(flat[1].astype(np.int64)), pa.array(flat[2].astype(np.int32))],
        ["digest", "owner", "code"])


def _ordered(rows: DataFrame, chosen: bool) -> DataFrame:
    """What each ``owner`` needs to know of its rows: ``codes`` of those whose digest no other row has.

    With ``chosen``, also the ``chosen`` digests of odd codes that several rows
    have; each is reported to one owner, which then stands for all of them.
    """
    order = rows.groupBy("digest").agg(F.count("*").alias("n"), F.min("owner").alias("owner"), F.min("code").alias("code"))
    if not chosen:
        return order.where("n = 1").groupBy("owner").agg(F.collect_list("code").alias("codes"))
    order = order.where("n = 1 or code % 2 = 1").select(
        "owner", F.when(F.col("n") == 1, F.col("code")).alias("code"), F.when(F.col("n") > 1, F.col("digest")).alias("digest"))
    return order.groupBy("owner").agg(F.collect_list("code").alias("codes"), F.collect_list("digest").alias("chosen"))


def _merged(starts: np.ndarray, length: int) -> list[int]:
    """Alternating begin and end of the maximal runs covered by windows at the sorted ``starts``."""
    if not len(starts):
        return []
    gap = np.flatnonzero(np.diff(starts) > length)
    return np.column_stack([starts[np.r_[0, gap + 1]], starts[np.r_[gap, len(starts) - 1]] + length]).ravel().tolist()


def _map(df: DataFrame, schema: str | T.StructType, work: Callable[[pa.RecordBatch], pa.RecordBatch]) -> DataFrame:
    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield work(batch)

    return df.mapInArrow(convert, schema)


def _packed(docs: DataFrame, id_column: str, text_column: str, rest: list[str]) -> DataFrame:
    """``owner`` (a hash of id and text), ``rest`` (a struct of those columns) and the compressed text."""
    rows = docs.select(
        F.xxhash64(docs[id_column], docs[text_column]).alias("owner"),
        F.struct(F.lit(0).alias("_"), *(docs[c] for c in rest)).alias("rest"),
        F.coalesce(docs[text_column], F.lit("")).cast("binary").alias("text"))

    def pack(batch: pa.RecordBatch) -> pa.RecordBatch:
        squeeze = zstandard.ZstdCompressor(level=3).compress
        return pa.RecordBatch.from_arrays(
            [batch.column(0), batch.column(1), pa.array([squeeze(t.as_py()) for t in batch.column(2)], pa.binary())], batch.schema.names)

    return _map(rows, rows.schema, pack)


def repeated_spans(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", length: int = 200) -> DataFrame:
    """``owner`` and ``spans``: the bytes covered by strings of ``length`` bytes that start more than once.

    ``owner`` is the hash of a document's id and text. ``spans`` alternates the
    begins and ends of runs of windows; runs of one document may overlap.
    Documents without a repeated string don't appear. Strings don't cross
    documents; rows that repeat an id and a text count as two documents.
    """
    reach = length * 3 // 4
    if length - reach + 1 < WINDOW:
        raise ValueError(f"length must be at least {4 * WINDOW} bytes")

    def parse(batch: pa.RecordBatch) -> pa.RecordBatch:
        digest, owner, code = [], [], []
        for key, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            common, spanned = _parsed(text.as_py(), length, reach)
            digest.append(np.array(common + spanned, np.uint64))
            owner.append(np.full(2 * len(common), key))
            code.append(np.r_[np.arange(len(common)) * 2, np.arange(len(common)) * 2 + 1])
        return _rows(digest, owner, code)

    texts = docs.select(
        F.xxhash64(docs[id_column], docs[text_column]).alias("owner"),
        F.coalesce(docs[text_column], F.lit("")).cast("binary").alias("text"))
    order = _ordered(_map(texts, ROWS, parse), chosen=True)

    def settle(batch: pa.RecordBatch) -> pa.RecordBatch:
        """Spans of the phrases that repeat as a whole, and the phrases that may enter the dictionary."""
        out: list[tuple] = []
        for key, blob, codes, chosen in zip(batch.column(0).to_pylist(), *batch.columns[1:3], batch.column(3).to_pylist()):
            data = zstandard.decompress(blob.as_py())
            trigger, first, last = phrases(data, length, reach)
            if not len(trigger):
                continue
            single = np.zeros(2 * len(trigger), bool)
            if codes.is_valid:
                single[codes.values.to_numpy()] = True
            again = np.flatnonzero(~single[1::2])
            starts = [np.arange(a, b + 1) for a, b in zip(first[again], last[again])]
            spans = _merged(np.concatenate(starts), length) if starts else []
            if spans:
                out.append((key, spans, *[None] * 7))
            wanted = set(chosen or ())
            copies = []
            for i in again.tolist() if wanted else ():
                if (digest := _digest(data[first[i]:last[i] + length], 1, signed=True)) in wanted:
                    wanted.remove(digest)
                    copies.append(i)
            undecided = np.flatnonzero(single[1::2] & ~single[::2]).tolist()
            for i in undecided + copies:
                begin, at = max(0, int(first[i]) - RUN), int(trigger[i])
                out.append((key, None, bool(single[2 * i + 1]), _digest(data[at:at + length - reach + 1], 0, signed=True),
                            begin, at - begin, int(first[i]) - begin, int(last[i]) - begin, data[begin:int(last[i]) + RUN + length]))
        columns = list(zip(*out)) or [[]] * 9
        kinds = [pa.int64(), pa.list_(pa.int64()), pa.bool_(), *[pa.int64()] * 5, pa.binary()]
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], schema.names)

    schema = T.StructType([
        T.StructField("owner", T.LongType()), T.StructField("spans", SPANS), T.StructField("open", T.BooleanType()),
        *(T.StructField(c, T.LongType()) for c in ("common", "begin", "trigger", "first", "last")), T.StructField("entry", T.BinaryType())])
    packed = _packed(docs, id_column, text_column, []).select("owner", "text")
    parsed = stored(_map(packed.join(order, "owner", "left"), schema, settle), "phrases")

    undecided = parsed.where("open")
    copies = parsed.where("not open").join(undecided.select("common").distinct(), "common", "left_semi").select(*parsed.columns)
    entries = undecided.union(copies).select(
        F.xxhash64("owner", "begin", "trigger").alias("id"), "owner", "open", "begin", "trigger", "first", "last", "entry")
    fields = entries.columns

    def split(batch: pa.RecordBatch) -> pa.RecordBatch:
        digest, owner, code = [], [], []
        for r in batch.to_pylist():
            data = r["entry"]
            for i, a, b in _runs(r["trigger"], r["first"], r["last"]):
                if a + length > b:
                    digest.append(_digest(data[b:a + length], 2 * i + 2)), owner.append(r["id"]), code.append(2 * i)
                if a >= 0 and b + length <= len(data):
                    digest.append(_digest(data[a:b + length], 2 * i + 3)), owner.append(r["id"]), code.append(2 * i + 1)
        return _rows([np.array(digest, np.uint64)], [np.array(owner, np.int64)], [np.array(code, np.int64)])

    def open_windows(r: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Window starts known to repeat, those that need a look of their own, and known ones to compare them with."""
        single, chosen = set(r["codes"] or ()), set(r["chosen"] or ())
        known, unclear, copies = ([np.empty(0, np.int64)] for _ in range(3))
        for i, a, b in _runs(r["trigger"], r["first"], r["last"]):
            starts = np.arange(max(a, r["first"]), min(b, r["last"]) + 1)
            if a >= 0 and b + length <= len(r["entry"]) and 2 * i + 1 not in single:
                known.append(starts)
                if (digest := _digest(r["entry"][a:b + length], 2 * i + 3, signed=True)) in chosen:
                    chosen.remove(digest)
                    copies.append(starts)
            elif 2 * i not in single:
                unclear.append(starts)
        return np.concatenate(known), np.concatenate(unclear), np.concatenate(copies)

    def windows(batch: pa.RecordBatch) -> pa.RecordBatch:
        digest, owner, code = [], [], []
        for r in batch.to_pylist():
            starts = np.concatenate(open_windows(r)[1:])
            digest.append(np.array([_digest(r["entry"][s:s + length], 0) for s in starts.tolist()], np.uint64))
            owner.append(np.full(len(starts), r["id"])), code.append(starts)
        return _rows(digest, owner, code)

    def close(batch: pa.RecordBatch) -> pa.RecordBatch:
        owner, spans = [], []
        for r in batch.to_pylist():
            known, unclear, _ = open_windows(r)
            again = np.setdiff1d(unclear, np.array(r["starts"] or [], np.int64))
            owner.append(r["owner"])
            spans.append(_merged(np.union1d(known, again) + r["begin"], length))
        return pa.RecordBatch.from_arrays([pa.array(owner, pa.int64()), pa.array(spans, pa.list_(pa.int64()))], ["owner", "spans"])

    runs = _ordered(_map(entries, ROWS, split), chosen=True).withColumnRenamed("owner", "id")
    entries = stored(entries.join(runs, "id", "left").select(*fields, "codes", "chosen"), "phrase-runs")
    starts = _ordered(_map(entries, ROWS, windows), chosen=False).select(F.col("owner").alias("id"), F.col("codes").alias("starts"))
    closed = _map(entries.where("open").join(starts, "id", "left"), "owner long, spans array<long>", close)
    spans = parsed.where("spans is not null").select("owner", "spans").union(closed.where(F.size("spans") > 0))
    return spans.groupBy("owner").agg(F.flatten(F.collect_list("spans")).alias("spans"))


def _cut(data: bytes, spans: list[int] | None) -> tuple[list[bytes], int]:
    """The pieces of ``data`` outside the spans, and the number of maximal runs taken out."""
    if not spans:
        return [data], 0
    kept, runs, at = [], 0, -1
    for begin, end in sorted(zip(spans[::2], spans[1::2])):
        if begin > at:
            kept.append(data[max(at, 0):begin])
            runs += 1
        at = max(at, end)
    return [*kept, data[at:]], runs


def removal_report(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", length: int = 200) -> DataFrame:
    """Per document what taking out its repeated strings removes, and the SHA-256 of the bytes that stay.

    Columns ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` and
    ``kept_sha256``. A null text counts as empty; texts shorter than ``length``
    bytes lose nothing.
    """
    import hashlib

    def report(batch: pa.RecordBatch) -> pa.RecordBatch:
        sizes, removed, runs, digests = [], [], [], []
        for blob, spans in zip(batch.column(1), batch.column(2).to_pylist()):
            data = zstandard.decompress(blob.as_py())
            kept, n = _cut(data, spans)
            sizes.append(len(data)), removed.append(len(data) - sum(map(len, kept))), runs.append(n)
            digests.append(hashlib.sha256(b"".join(kept)).hexdigest())
        return pa.RecordBatch.from_arrays(
            [batch.column(0), *(pa.array(x, pa.int64()) for x in (sizes, removed, runs)), pa.array(digests, pa.string())],
            ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])

    spans = repeated_spans(docs, id_column, text_column, length)
    rows = _packed(docs, id_column, text_column, [id_column]).join(spans, "owner", "left")
    schema = T.StructType([T.StructField("doc_id", docs.schema[id_column].dataType), *(
        T.StructField(c, T.LongType()) for c in ("n_bytes", "n_removed", "n_spans")), T.StructField("kept_sha256", T.StringType())])
    return _map(rows.select(F.col("rest").getField(id_column).alias("doc_id"), "text", "spans"), schema, report)


def drop_repeats(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", length: int = 200) -> DataFrame:
    """``docs`` with every repeated string of ``length`` bytes taken out of the texts.

    All columns and rows stay; a character that is cut in part goes as a whole,
    and a null text stays null.
    """

    def clean(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = []
        for blob, spans in zip(batch.column(1), batch.column(2).to_pylist()):
            kept, _ = _cut(zstandard.decompress(blob.as_py()), spans)
            texts.append("".join(piece.decode("utf-8", "ignore") for piece in kept))
        return pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], ["rest", "text"])

    others = [c for c in docs.columns if c != text_column]
    no_text = "no_text" + "_" * max(map(len, docs.columns))  # longer than any column's name
    rows = _packed(docs.withColumn(no_text, docs[text_column].isNull()), id_column, text_column, [*others, no_text])
    rows = rows.join(repeated_spans(docs, id_column, text_column, length), "owner", "left").select("rest", "text", "spans")
    cleaned = _map(rows, T.StructType([rows.schema["rest"], T.StructField("text", T.StringType())]), clean)
    rest = F.col("rest")
    return cleaned.select(*(
        F.when(~rest.getField(no_text), F.col("text")).alias(c) if c == text_column else rest.getField(c).alias(c) for c in docs.columns))
