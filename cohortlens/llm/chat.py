"""Chat formatting with a grammar round trip.

Turns are written between control strings. Texts may hold those strings too, so
each rendered turn is parsed again: if the recovered role and text differ from
the source, the conflicting strings are escaped by a backslash, until the turn
comes back unchanged. The loss mask covers the texts of assistant turns.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

CONTROL = r"<s>|</s>|\[INST\]|\[/INST\]|\[ROLE\]|\[/ROLE\]"
MARK = re.compile(rf"(?<!\\)(?:{CONTROL})")


def escape(text: str) -> str:
    """One more backslash before every control string."""
    return re.sub(rf"\\*(?:{CONTROL})", lambda m: "\\" + m[0], text)


def unescape(text: str) -> str:
    """One backslash less before every escaped control string."""
    return re.sub(rf"\\(\\*(?:{CONTROL}))", r"\1", text)


def render(role: str, text: str) -> str:
    """One turn in the template; a space keeps texts apart from the control strings."""
    if role == "user":
        return f"<s>[INST] {text} [/INST]"
    if role == "assistant":
        return f" {text} </s>"
    return f"<s>[ROLE] {escape(json.dumps(role))}\n{text} [/ROLE]"


def parse(line: str) -> Iterator[tuple[str, str, int, int]]:
    """Role, unescaped text, and begin and end of the text in ``line``, for each turn in it."""
    at = 0
    while at < len(line):
        role, opening, closing = next(
            (r for r in (("user", "<s>[INST] ", " [/INST]"), ("", "<s>[ROLE] ", " [/ROLE]"), ("assistant", " ", " </s>")) if line.startswith(r[1], at)),
            (None, "", ""))
        if role is None:
            raise ValueError(f"no turn begins at {at}")
        begin = at + len(opening)
        mark = MARK.search(line, begin)
        if not mark or mark.start() - 1 < begin or line[mark.start() - 1:mark.end()] != closing:
            raise ValueError(f"the turn at {at} isn't closed")
        if not role:
            head = line.index("\n", begin)
            role, begin = json.loads(unescape(line[begin:head])), head + 1
        end = mark.start() - 1
        yield role, unescape(line[begin:end]), begin, end
        at = mark.end()


def formatted(role: str, text: str) -> str:
    """The rendered turn, escaped as far as it must be to be read back unchanged."""
    shown = text
    while True:
        line = render(role, shown)
        try:
            if [t[:2] for t in parse(line)] == [(role, text)]:
                return line
        except ValueError:
            pass
        shown = escape(shown)


def format_turns(turns: DataFrame) -> DataFrame:
    """``conv_id``, ``turn``, ``role``, ``formatted``, ``loss_begin`` and ``loss_end`` of every row.

    A conversation's training text is its turns' ``formatted`` in order of
    ``turn``. The loss covers the characters from ``loss_begin`` to ``loss_end``;
    both are 0 for turns that no loss is taken on. A null role or text counts as
    empty.
    """
    rows = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            roles = batch.column(2).to_pylist()
            lines = [formatted(r, t) for r, t in zip(roles, batch.column(3).to_pylist())]
            masks = [(1, len(x) - 5) if r == "assistant" else (0, 0) for r, x in zip(roles, lines)]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:3], pa.array(lines, pa.string()), *(pa.array([m[i] for m in masks], pa.int32()) for i in (0, 1))], schema.names)

    schema = T.StructType([*rows.schema.fields[:3], T.StructField("formatted", T.StringType()),
                           T.StructField("loss_begin", T.IntegerType()), T.StructField("loss_end", T.IntegerType())])
    return rows.mapInArrow(convert, schema)


def read_back(lines: DataFrame) -> DataFrame:
    """What the formatted text of each conversation holds, read from the text alone.

    Returns ``conv_id``, ``n_turns``, ``turns_sha256``, ``loss_chars``,
    ``loss_sha256`` and ``formatted_chars``. Conversations are read as streams,
    a row at a time, so that a long one needs no more memory than a short one.
    Rows that repeat a turn number follow each other by role and text; a null
    ``conv_id`` is a conversation of its own.
    """
    schema = T.StructType([lines.schema["conv_id"], *(
        T.StructField(n, k()) for n, k in (("n_turns", T.LongType), ("turns_sha256", T.StringType), ("loss_chars", T.LongType),
                                           ("loss_sha256", T.StringType), ("formatted_chars", T.LongType)))])

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current: tuple | None = None

        def closed(rows: list[tuple]) -> pa.RecordBatch:
            columns = list(zip(*((k, n, turns.hexdigest(), chars, loss.hexdigest(), size) for k, n, turns, chars, loss, size in rows))) or [[]] * 6
            kinds = [ids, pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], schema.names)

        for batch in batches:
            ids, done = batch.column(0).type, []
            for key, line, begin, end in zip(*(c.to_pylist() for c in batch.columns)):
                if current is None or current[0] != key:
                    if current is not None:
                        done.append(current)
                    current = (key, 0, hashlib.sha256(), 0, hashlib.sha256(), 0)
                _, n, turns, chars, loss, size = current
                for role, text, _, _ in parse(line):
                    turns.update(f"{role}\n{text}\n".encode("utf-8", "surrogatepass"))
                    n += 1
                masked = unescape(line[begin:end])
                loss.update(masked.encode("utf-8", "surrogatepass"))
                current = (key, n, turns, chars + len(masked), loss, size + len(line))
            yield closed(done)
        if current is not None:
            yield closed([current])

    ordered = lines.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "formatted")
    return ordered.select("conv_id", "formatted", "loss_begin", "loss_end").mapInArrow(convert, schema)
