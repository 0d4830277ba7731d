"""Scalar expressions: stripping, number parsing, logs, labels and keys."""

import math

from pyspark.sql import functions as F

from cohortlens.functions import (
    coerce_numeric,
    first_available,
    log2p1,
    map_response,
    normalize_text,
    normalize_timepoint,
    sample_key,
    soft_fields,
    strip_ws,
)


def _one(spark, expr, value, schema="s string"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("r")).first()["r"]


def test_strip_matches_python_strip(spark):
    samples = ["　 Pt1\t\xa0\r", "\x1c a b \x1f", "é x é", "​zero-width stays​", ""]
    rows = spark.createDataFrame([(s,) for s in samples], "s string").select(strip_ws("s").alias("t")).collect()
    assert [r["t"] for r in rows] == [s.strip() for s in samples]


def test_normalize_text_blank_is_null(spark):
    assert _one(spark, normalize_text("s"), " \t ") is None
    assert _one(spark, normalize_text("s"), None) is None


def test_coerce_numeric(spark):
    cases = {" 2 ": 2.0, "1e3": 1000.0, "+.5": 0.5, "5.": 5.0, "1d": None, "1,000": None, "NaN": None,
             "NA": None, "−1": None, "0x1p3": None, "inf": math.inf, "-Infinity": -math.inf, "": None}
    rows = spark.createDataFrame([(k,) for k in cases], "s string").select("s", coerce_numeric("s").alias("v"))
    assert {r["s"]: r["v"] for r in rows.collect()} == cases


def test_log2p1_guards(spark):
    rows = spark.createDataFrame([(x,) for x in [0.0, 3.0, -1.0, -2.0, math.inf]], "x double")
    got = [r["v"] for r in rows.select(log2p1("x").alias("v")).collect()]
    assert got[:2] == [0.0, 2.0] and got[2] is None and got[3] is None and got[4] == math.inf


def test_map_response_is_exact(spark):
    df = spark.createDataFrame(
        [("Complete Response",), ("complete response",), ("Complete",), (None,)], "raw string"
    ).withColumn("m", F.array(F.struct(F.lit("Complete Response").alias("raw"), F.lit("responder").alias("label"))))
    assert [r["l"] for r in df.select(map_response("raw", "m").alias("l")).collect()] == ["responder", None, None, None]


def test_timepoint_and_key(spark):
    df = spark.createDataFrame(
        [("Pt1", "pre"), ("Pt2", "on-treatment"), ("Pt3", "on treatment"), (None, "pre"), ("Pt5", None)],
        "p string, t string",
    ).withColumn("tp", normalize_timepoint("t", F.array(F.lit("pre"))))
    got = [(r["tp"], r["k"]) for r in df.select("tp", sample_key("p", "tp").alias("k")).collect()]
    assert got == [("baseline", "Pt1.baseline"), ("on-treatment", "Pt2.OnTx"), ("on treatment", None),
                   ("baseline", None), (None, None)]


def test_soft_fields_positions_repeats_and_crlf(spark):
    # a made-up SOFT sample record
    body = "\r\n".join([
        "^SAMPLE = S1",
        "!Sample_title =  Pt 1 ",
        "!Sample_characteristics_ch1 = age: 61",
        "!Sample_characteristics_ch1 = response: Complete Response",
        "!Sample_characteristics_ch1 = no tag here",
        "!Sample_extract_protocol_ch1 = first part",
        "!Sample_extract_protocol_ch1 = second = part",
        "not a field line",
    ])
    rows = spark.createDataFrame([(body,)], "b string").select(F.explode(soft_fields("b")).alias("f")).collect()
    fields = {r["f"]["field"]: r["f"]["value"] for r in rows}
    assert fields == {
        "characteristics_ch1.0.age": "61",
        "characteristics_ch1.1.response": "Complete Response",
        "characteristics_ch1.2.no tag here": "",
        "title": " Pt 1 ",
        "extract_protocol_ch1": "first part,second = part",
    }


def test_first_available_skips_blank_and_absent(spark):
    df = spark.createDataFrame([(1,)], "x int").select(
        F.array(
            F.struct(F.lit("a").alias("field"), F.lit("  ").alias("value")),
            F.struct(F.lit("c").alias("field"), F.lit(" yes ").alias("value")),
        ).alias("fields"),
        F.array(F.lit("a"), F.lit("b"), F.lit("c")).alias("names"),
        F.array().cast("array<string>").alias("none"),
    )
    r = df.select(first_available("fields", "names").alias("v"), first_available("fields", "none").alias("e")).first()
    assert r["v"] == "yes" and r["e"] is None
