"""Ordered positions against a brute-force sort; box-plot numbers on known examples."""

import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from cohortlens.operators.ranking import column_order, ordered_positions, score_order, top_k
from cohortlens.operators.summaries import boxplot_stats, exact_quantiles


def test_ordered_positions_match_sorted_order(spark):
    rng = random.Random(3)
    rows = [(f"g{i:04d}", rng.choice([0.5, 1.0, 1.0 + 1e-12, 2.0, rng.random()])) for i in range(1500)]
    df = spark.createDataFrame(rows, "gene_id string, score double").repartition(7)
    got = {r["gene_id"]: r["rank"] for r in ordered_positions(df, score_order("score", "gene_id"), "rank").collect()}
    expected = sorted(rows, key=lambda r: (-round(r[1], 9), r[0]))
    assert got == {g: i + 1 for i, (g, _) in enumerate(expected)}


def test_ordered_positions_on_two_text_keys(spark):
    rows = [(random.Random(i).choice(["non_responder", "responder"]), f"S{i:03d}") for i in range(300)]
    df = spark.createDataFrame(rows, "label string, sample_id string")
    got = {r["sample_id"]: r["p"] for r in ordered_positions(df, column_order("label", "sample_id"), "p").collect()}
    assert got == {s: i + 1 for i, (_, s) in enumerate(sorted(rows))}


def test_top_k(spark):
    df = spark.createDataFrame([(f"g{i}", float(i % 5)) for i in range(20)], "gene_id string, v double")
    got = [(r["gene_id"], r["rank"]) for r in top_k(df, score_order("v", "gene_id"), 3).orderBy("rank").collect()]
    assert got == [("g14", 1), ("g19", 2), ("g4", 3)]


def _groups(spark, groups):
    rows = [(g, "responder", float(v)) for g, vals in groups.items() for v in vals]
    return spark.createDataFrame(rows, "gene_id string, response_label string, log2_expression double")


def test_boxplot_examples(spark):
    df = _groups(spark, {"A": [1, 2, 3, 4, 100], "B": [0, 0, 0, 100], "C": [5]})
    got = {r["gene_id"]: tuple(r)[2:] for r in boxplot_stats(df).collect()}
    assert got["A"] == (5, 2.0, 3.0, 4.0, 1.0, 4.0, 1)
    assert got["B"] == (4, 0.0, 0.0, 25.0, 0.0, 25.0, 1)
    assert got["C"] == (1, 5.0, 5.0, 5.0, 5.0, 5.0, 0)


@pytest.fixture(scope="module")
def uneven_groups():
    """Groups of one to five values, heavy ties, and a large group whose brackets hold few of its values."""
    rng = np.random.default_rng(11)
    groups = {f"tiny{n}": rng.normal(size=n).round(3) for n in range(1, 6)}
    groups["ties"] = rng.integers(0, 4, size=4000).astype(float)
    groups["equal"] = np.full(500, 2.5)
    groups["large"] = np.r_[rng.lognormal(size=150_000), np.zeros(30_000)]
    return groups


def test_exact_quantiles_match_numpy(spark, uneven_groups):
    frame = pd.DataFrame([(g, v) for g, values in uneven_groups.items() for v in values], columns=["g", "v"])
    df = spark.createDataFrame(frame).union(spark.createDataFrame([("nulls", None)], "g string, v double")).repartition(5)
    probs = [0.0, 0.1, 0.25, 0.5, 0.75, 0.9, 1.0]
    got = {r["g"]: (r["n"], r["_q"]) for r in exact_quantiles(df, ["g"], "v", probs).collect()}
    assert set(got) == set(uneven_groups)
    for g, values in uneven_groups.items():
        assert got[g][0] == len(values)
        assert np.allclose(got[g][1], np.quantile(values, probs), rtol=1e-12, atol=1e-12), g


def test_positions_do_not_depend_on_the_partition_count(spark):
    rows = spark.range(20_000).select(F.xxhash64("id").alias("key"))
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "2000")
    try:
        got = ordered_positions(rows, column_order("key"), "p").toPandas().sort_values("key")
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert got["p"].tolist() == list(range(1, 20_001))
