"""Gene modules and the prediction of responses against plain recounts, on small tables made up for the tests."""

import itertools

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortlens.operators import coexpression, prediction

LOGS = "gene_id string, sample_id string, log2_expression double, response_label string, dataset_accession string"


@pytest.fixture(scope="module")
def logs(spark):
    rnd = np.random.default_rng(8)
    rows = []
    for s in range(60):
        label, study, shared, other = ["responder", "non_responder"][s % 2], f"study{s % 4}", rnd.normal(), rnd.normal()
        x = {f"a{g}": shared + rnd.normal(0, 0.2 + 0.3 * g) for g in range(4)} | {f"b{g}": other + rnd.normal(0, 0.3) for g in range(2)}
        x |= {"marker": 3.0 * (s % 2) + rnd.normal(), "against": -shared, "flat": 2.0} | {f"noise{g}": rnd.normal() for g in range(5)}
        # Samples of different studies may share an id.
        rows += [(g, f"s{s // 4}", float(v), label, study) for g, v in x.items() if rnd.random() < 0.85]
        if s < 9:
            rows.append(("rare", f"s{s // 4}", shared, label, study))
    rows += [("a1", "s0", float("inf"), "responder", "study0"), ("a2", "s1", None, "responder", "study0"), ("b1", "s2", 9.0, "responder", "study0"), *rows[:5],
             ("marker", "empty", float("inf"), "responder", "study0")]
    return spark.createDataFrame(rows, LOGS).cache()


def samples_of(logs):
    cells, labels = {}, {}
    for r in logs.collect():
        sample = (r["dataset_accession"], r["sample_id"])
        labels[sample] = r["response_label"]
        if r["log2_expression"] is not None and np.isfinite(r["log2_expression"]):
            cells.setdefault(r["gene_id"], {}).setdefault(sample, []).append(r["log2_expression"])
    return {g: {s: float(np.mean(v)) for s, v in c.items()} for g, c in cells.items()}, labels


def test_modules_equal_a_plain_recount(logs):
    genes, _ = samples_of(logs)
    partners = {g: set() for g in genes}
    for a, b in itertools.combinations(genes, 2):
        both = sorted(genes[a].keys() & genes[b].keys())
        x, y = ([genes[g][s] for s in both] for g in (a, b))
        if len(both) >= 10 and min(np.var(x, ddof=1), np.var(y, ddof=1)) >= 1e-9 and round(np.corrcoef(x, y)[0, 1], 9) >= 0.6:
            partners[a].add(b)
            partners[b].add(a)
    expected = {}
    for g in genes:
        module, edge = {g}, {g}
        while edge := set().union(*(partners[e] for e in edge)) - module:
            module |= edge
        expected[g] = (min(module), len(module), len(partners[g]))
    assert {r["gene_id"]: tuple(r)[1:] for r in coexpression.gene_modules(logs).collect()} == expected
    assert expected["a0"][1] >= 3 and expected["b1"][:2] == ("b0", 2) and expected["rare"][1] == 1


def test_sums_do_not_depend_on_tiles_and_slices(logs):
    values = prediction.sample_values(logs).where("x is not null")
    names = sorted(r[0] for r in values.select("gene_id").distinct().collect())
    genes = logs.sparkSession.createDataFrame([(g, i, 0.5) for i, g in enumerate(names)], "gene_id string, position long, centre double")
    whole, cut = ({(r["i"], r["j"]): tuple(r)[2:] for r in coexpression.pair_sums(values, genes, *sizes).collect()} for sizes in ((640, 1000), (4, 7)))
    assert whole.keys() == cut.keys() and all(i < j for i, j in whole)
    assert all(np.allclose(whole[k], cut[k]) for k in whole)


def test_a_chain_of_links_is_one_module(spark):
    nodes = spark.range(12).select(F.col("id").alias("node"))
    chain = [(i, i + 1) for i in range(2, 9)]
    links = spark.createDataFrame(chain + [(b, a) for a, b in chain], "node long, other long")
    assert {r["node"]: r["lowest"] for r in coexpression.lowest_reachable(nodes, links).collect()} == {i: 2 if 2 <= i <= 9 else i for i in range(12)}


def scores(rows):
    return {(r["dataset_accession"], r["sample_id"]): r["score"] for r in prediction.response_prediction(rows).collect()}


def test_scores_equal_a_model_fitted_to_the_other_studies(logs):
    genes, labels = samples_of(logs)
    found = scores(logs)
    assert found.keys() == labels.keys() and found["study0", "empty"] == 0.5
    for sample, score in found.items():
        evidence = spread = 0.0
        for cells in genes.values():
            r, n = ([v for s, v in cells.items() if s[0] != sample[0] and labels[s] == label] for label in ("responder", "non_responder"))
            if sample not in cells or not r or not n:
                continue
            variance = (np.var(r) * len(r) + np.var(n) * len(n)) / max(1, len(r) + len(n) - 2)
            if variance < 1e-9:
                continue
            error = np.sqrt(variance * (1 / len(r) + 1 / len(n)))
            signal = (np.mean(r) - np.mean(n)) / error
            weight = np.sign(signal) * max(abs(signal) - 2, 0) * error / variance
            evidence += weight * (cells[sample] - (np.mean(r) + np.mean(n)) / 2)
            spread += weight ** 2 * variance
        assert score == pytest.approx(1 / (1 + np.exp(-evidence / np.sqrt(spread))) if spread else 0.5)


def test_own_labels_and_neighbours_have_no_influence(logs):
    found = scores(logs)
    own = F.col("dataset_accession") == "study1"
    swapped = scores(logs.withColumn("response_label", F.when(own, F.lit("responder")).otherwise(F.col("response_label"))))
    alone = scores(logs.where(~own | (F.col("sample_id") == "s3")))
    assert all(swapped[s] == pytest.approx(v) for s, v in found.items() if s[0] == "study1")
    assert alone["study1", "s3"] == pytest.approx(found["study1", "s3"])
    assert set(scores(logs.where("dataset_accession in ('study0', 'study1') and (dataset_accession = 'study0' or response_label = 'responder')")).values()) >= {None}


def test_empty_cohort(logs):
    none = logs.limit(0)
    assert coexpression.gene_modules(none).count() == 0 and prediction.response_prediction(none).count() == 0
