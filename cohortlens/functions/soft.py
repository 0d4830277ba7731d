"""Parsing of SOFT sample records into named fields, as column expressions.

A record body is a block of lines: ``^SAMPLE = <id>`` followed by
``!Sample_<key> = <value>`` lines. Parsing runs inside each row with Spark's
array functions, so it needs no shuffle and no Python.

* The n-th ``!Sample_characteristics_ch1 = <tag>: <value>`` line (n from 0)
  becomes the field ``characteristics_ch1.<n>.<tag>`` with value ``<value>``.
* Any other key becomes one field; repeated keys join their values with ``,``
  in body order.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SAMPLE_PREFIX = "!Sample_"
KEY_SEPARATOR = " = "
CHARACTERISTICS = "characteristics_ch1"
TAG_SEPARATOR = ": "
REPEAT_JOINER = ","

FIELD_TYPE = "array<struct<field:string,value:string>>"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def body_lines(body: Column | str) -> Column:
    """Lines of a body split at LF, each with one trailing CR removed."""
    lines = F.split(_col(body), "\n")
    return F.transform(
        lines,
        lambda s: F.when(s.endswith("\r"), F.substr(s, F.lit(1), F.length(s) - 1)).otherwise(s),
    )


def sample_lines(body: Column | str) -> Column:
    """``!Sample_`` lines of a body as ``STRUCT<k, v>``, in body order."""
    prefix_len = len(SAMPLE_PREFIX)

    def parse(s: Column) -> Column:
        at = F.instr(s, KEY_SEPARATOR)
        return F.struct(
            F.substr(s, F.lit(prefix_len + 1), at - prefix_len - 1).alias("k"),
            F.substr(s, at + len(KEY_SEPARATOR)).alias("v"),
            (s.startswith(SAMPLE_PREFIX) & (at > 0)).alias("ok"),
        )

    parsed = F.transform(body_lines(body), parse)
    return F.transform(F.filter(parsed, lambda x: x["ok"]), lambda x: F.struct(x["k"].alias("k"), x["v"].alias("v")))


def characteristics_fields(lines: Column) -> Column:
    """Positional characteristics fields from parsed sample lines."""
    chars = F.filter(lines, lambda x: x["k"] == CHARACTERISTICS)

    def name(x: Column, i: Column) -> Column:
        v = x["v"]
        at = F.instr(v, TAG_SEPARATOR)
        tag = F.when(at > 0, F.substr(v, F.lit(1), at - 1)).otherwise(v)
        value = F.when(at > 0, F.substr(v, at + len(TAG_SEPARATOR))).otherwise(F.lit(""))
        return F.struct(
            F.concat(F.lit(CHARACTERISTICS + "."), i.cast("string"), F.lit("."), tag).alias("field"),
            value.alias("value"),
        )

    return F.transform(chars, name)


def plain_fields(lines: Column) -> Column:
    """Non-characteristics fields, repeated keys joined in body order."""
    others = F.filter(lines, lambda x: x["k"] != CHARACTERISTICS)
    keys = F.array_distinct(F.transform(others, lambda x: x["k"]))
    return F.transform(
        keys,
        lambda key: F.struct(
            key.alias("field"),
            F.array_join(F.transform(F.filter(others, lambda y: y["k"] == key), lambda y: y["v"]), REPEAT_JOINER).alias(
                "value"
            ),
        ),
    )


def soft_fields(body: Column | str) -> Column:
    """All fields of a SOFT sample record as ``ARRAY<STRUCT<field, value>>``."""
    lines = sample_lines(body)
    return F.concat(characteristics_fields(lines), plain_fields(lines))


# One value of a key line: text after "!Sample_<key> = " up to the end of the
# line (LF), without one trailing CR. Lines split at LF only.
_LINE_START = r"(?:\A|\n)"
_LINE_VALUE = r"([^\n]*?)\r?(?=\n|\z)"
_CHARACTERISTICS_PATTERN = _LINE_START + "!Sample_" + CHARACTERISTICS + KEY_SEPARATOR + _LINE_VALUE
_POSITIONAL = r"^" + CHARACTERISTICS + r"\.([0-9]+)\.(.*)$"


def characteristics_values(body: Column | str) -> Column:
    """Raw values of the characteristics lines, in body order (position n at index n + 1)."""
    return F.regexp_extract_all(_col(body), F.lit(_CHARACTERISTICS_PATTERN), 1)


def lookup_field(body: Column | str, characteristics: Column, name: Column) -> Column:
    """Value of one named field of a record, without parsing the other fields.

    ``characteristics_ch1.<n>.<tag>`` reads the n-th characteristics line and
    requires its tag to be ``<tag>``; any other name reads the lines of that
    key, joining repeated values with ``,``. Null when the record lacks it.
    """
    position = F.regexp_extract(name, _POSITIONAL, 1)
    tag = F.regexp_extract(name, _POSITIONAL, 2)
    raw = F.try_element_at(characteristics, position.try_cast("int") + 1)
    at = F.instr(raw, TAG_SEPARATOR)
    raw_tag = F.when(at > 0, F.substr(raw, F.lit(1), at - 1)).otherwise(raw)
    raw_value = F.when(at > 0, F.substr(raw, at + len(TAG_SEPARATOR))).otherwise(F.lit(""))
    positional = F.when(raw_tag == tag, raw_value)
    pattern = F.concat(F.lit(_LINE_START + "!Sample_\\Q"), name, F.lit("\\E" + KEY_SEPARATOR + _LINE_VALUE))
    values = F.regexp_extract_all(_col(body), pattern, 1)
    plain = F.when(F.size(values) > 0, F.array_join(values, REPEAT_JOINER))
    return F.when(name.rlike(_POSITIONAL), positional).otherwise(plain)
