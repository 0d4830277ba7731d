"""Histories, attrition, onboarding, stability, paired changes, TPM, outliers and variance shares against plain recounts.

The small tables are made up for the tests.
"""

import datetime as dt
import random
import statistics
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortlens.operators import cohort as co
from cohortlens.operators import differential, matrix, membership, metadata, onboarding, registry, robustness
from cohortlens.plans import jobs, queries
from cohortlens.plans.build import CohortBuild

from cohort_fixture import ACCESSION, RECORD_SCHEMA, SAMPLES, _body, inputs

LOGS = "gene_id string, sample_id string, log2_expression double, response_label string, dataset_accession string"


@pytest.fixture(scope="module")
def raw(spark, data_root):
    return CohortBuild.from_dir(spark, f"{data_root}/odd")


@pytest.fixture(scope="module")
def logs(spark):
    rnd = np.random.default_rng(4)
    rows = [(f"g{g}", f"s{s}", float(rnd.normal(g * (s % 2), 1)), ["responder", "non_responder"][s % 2], f"study{s % 5}")
            for g in range(6) for s in range(30) if rnd.random() < 0.8]
    rows += [("g1", "s2", float("inf"), "responder", "study2"), ("g2", "s0", None, "responder", "study0"), ("only", "s0", 1.0, "responder", "study0"),
             ("one", "s0", 5.0, "responder", "study0"), ("one", "s1", 2.0, "non_responder", "study1"), ("g3", "s4", 7.0, "responder", "study4")]
    return spark.createDataFrame(rows, LOGS).cache()


def close(a, b):
    return (a is None) == (b is None) and (a is None or a == b or abs(a - b) < 1e-8 or (a != a and b != b))


def test_rank_stability_equals_real_runs(logs):
    def run(rows):
        return {r["gene_id"]: r for r in differential.differential_genes(rows).collect()}

    full = run(logs)
    runs = {s: run(logs.where(F.col("dataset_accession") != s)) for s in [f"study{i}" for i in range(5)]}
    sign = lambda r: 0 if abs(d := r["responder_mean"] - r["non_responder_mean"]) <= 1e-9 else np.sign(d)
    found = {r["gene_id"]: r for r in robustness.gene_rank_stability(logs).collect()}
    assert found.keys() == full.keys()
    for gene, r in found.items():
        own = {s: v[gene] for s, v in runs.items() if gene in v}
        weakest = min(own, key=lambda s: (round(own[s]["abs_mean_diff"], 9), s), default=None)
        assert (r["rank"], r["runs"], r["best_rank"], r["worst_rank"], r["weakest_without"]) == (
            full[gene]["rank"], len(own), min((v["rank"] for v in own.values()), default=None), max((v["rank"] for v in own.values()), default=None), weakest)
        assert close(r["abs_mean_diff"], full[gene]["abs_mean_diff"]) and close(r["min_abs_mean_diff"], min((v["abs_mean_diff"] for v in own.values()), default=None))
        assert r["direction_kept"] == (all(sign(v) == sign(full[gene]) for v in own.values()) if own else None)


def test_variance_shares_equal_a_plain_recount(logs):
    values = defaultdict(list)
    for r in logs.collect():
        if r.log2_expression is not None and np.isfinite(r.log2_expression):
            values[r.gene_id, r.dataset_accession, r.response_label, r.sample_id].append(r.log2_expression)
    found = {r["gene_id"]: r for r in robustness.gene_variance_sources(logs).collect()}
    genes = {k[0] for k in values}
    assert found.keys() == {g for g in genes if sum(k[0] == g for k in values) > 1}
    for gene, r in found.items():
        x = {k[1:]: statistics.fmean(v) for k, v in values.items() if k[0] == gene}
        m = statistics.fmean(x.values())
        s = {k: statistics.fmean(v for j, v in x.items() if j[0] == k[0]) for k in x}
        g = {k: statistics.fmean(v for j, v in x.items() if j[:2] == k[:2]) for k in x}
        total = sum((v - m) ** 2 for v in x.values())
        shares = [sum((s[k] - m) ** 2 for k in x), sum((g[k] - s[k]) ** 2 for k in x), sum((x[k] - g[k]) ** 2 for k in x)]
        assert (r["samples"], r["studies"]) == (len(x), len({k[0] for k in x})) and close(r["variance"], total / (len(x) - 1))
        assert all(close(a, b / total) for a, b in zip((r["study_share"], r["response_share"], r["residual_share"]), shares))


def test_every_value_has_its_place_in_its_group(logs):
    found = defaultdict(list)
    for r in robustness.ranked_group_values(logs).collect():
        found[r["gene_id"], r["response_label"]].append((r["position"], r["log2_expression"]))
    expected = defaultdict(list)
    for r in logs.where("log2_expression is not null").collect():
        expected[r.gene_id, r.response_label].append(r.log2_expression)
    assert {k: sorted(v) for k, v in found.items()} == {k: list(enumerate(sorted(v), 1)) for k, v in expected.items()}


def test_history_joins_equal_versions_and_separates_returning_values(spark):
    day = lambda n: dt.datetime(2025, 1, n, tzinfo=dt.timezone.utc)
    response = lambda r: _body("P1", "Pt1", r, "pre-treatment", None, None)
    rows = [("f", 0, ACCESSION, day(1), response("Partial Response")), ("f", 0, ACCESSION, day(1), response("Partial Response")),
            ("f", 0, ACCESSION, day(2), response("Partial Response")), ("f", 0, ACCESSION, day(3), response("Progressive Disease")),
            ("f", 0, ACCESSION, day(4), response("Stable Disease")), ("f", 1, ACCESSION, day(4), response("Partial Response")), ("e", 9, ACCESSION, day(4), response("x"))]
    raw = inputs(spark)
    rules = registry.registry_rules(raw.registry)
    found = membership.sample_metadata_history(rules, spark.createDataFrame(rows, RECORD_SCHEMA)).orderBy("valid_from").collect()
    assert [(r["response_raw"], r["valid_from"].day, r["valid_to"] and r["valid_to"].day, r["versions"]) for r in found] == [
        ("Partial Response", 1, 3, 2), ("Progressive Disease", 3, 4, 1), ("Partial Response", 4, None, 1)]


def test_open_periods_are_the_prepared_metadata(spark, raw):
    periods = membership.sample_metadata_history(raw.rules, raw.soft_records)
    now = periods.where("valid_to is null").select(*metadata.PREPARED_COLUMNS)
    assert now.exceptAll(raw.prepared).count() == 0 == raw.prepared.exceptAll(now).count()


def test_every_sample_has_one_outcome(spark, raw):
    rows = membership.sample_attrition(raw.rules, raw.soft_records, raw.unmatched, raw.validation, raw.cohort).collect()
    assert len({(r["dataset_accession"], r["sample_id"]) for r in rows}) == len(rows)
    members = Counter(map(tuple, raw.cohort.select("dataset_accession", "sample_id").collect()))
    assert {(r["dataset_accession"], r["sample_id"]): r["cohort_rows"] for r in rows if r["outcome"] == "in_cohort"} == members
    assert sum(r["cohort_rows"] for r in rows) == raw.cohort.count()
    hand = CohortBuild(inputs(spark))
    found = membership.sample_attrition(hand.rules, hand.soft_records, hand.unmatched, hand.validation, hand.cohort)
    assert {r["sample_id"]: r["outcome"] for r in found.collect()} == {
        **{f"P{i}": "in_cohort" for i in range(1, 6)}, "P6": "not_baseline", "P7": "no_label", "P8": "no_key"}


def test_a_new_study_gets_a_draft_rule_that_reads_its_labels(spark):
    raw = inputs(spark)
    rows = [("n", i, "GSX9", dt.datetime(2025, 1, 1), _body(*s)) for i, s in enumerate(SAMPLES)]
    records = raw.soft_records.union(spark.createDataFrame(rows, RECORD_SCHEMA))
    rules = registry.registry_rules(raw.registry)
    known = onboarding.known_fields(rules, records)
    report = {(r["dataset_accession"], r["role"], r["field"].split(".")[1]): tuple(r)[3:] for r in onboarding.onboarding_report(rules, known).collect()}
    assert report[ACCESSION, "response", "1"] == (True, True, 7, 3, 0) and report["GSX9", "response", "1"] == (False, False, 7, 3, 7)
    assert report["GSX9", "timepoint", "12"] == (False, False, 5, 2, 5)
    drafted = raw.registry.union(onboarding.draft_rules(raw.registry, rules, records, known))
    both = metadata.current_sample_metadata(registry.registry_rules(drafted), records).select("dataset_accession", "sample_id", "response_label", "timepoint").collect()
    labels = {study: {r["sample_id"]: r["response_label"] for r in both if r["dataset_accession"] == study} for study in (ACCESSION, "GSX9")}
    assert labels["GSX9"] == labels[ACCESSION]


def test_paired_changes_equal_a_plain_recount(spark):
    prepared = [("A", "b1", "p1", "responder", "baseline", "p1.baseline"), ("A", "t1", "p1", None, "on-treatment", "p1.OnTx"),
                ("A", "b2", "p2", "responder", "baseline", "p2.baseline"), ("A", "t2", "p2", "non_responder", "on-treatment", "p2.OnTx"),
                ("B", "b3", "p1", "non_responder", "baseline", "p1.baseline"), ("A", "b4", "p4", "responder", "baseline", "p4.baseline"),
                ("A", "b5", "p4", "non_responder", "baseline", "p4.baseline"), ("A", "t4", "p4", None, "on-treatment", "p4.OnTx"),
                ("C", "b6", "p1", "responder", "baseline", "p1.baseline"), ("C", "t6", "p1", "responder", "on-treatment", "p1.OnTx")]
    meta = spark.createDataFrame(prepared, "dataset_accession string, sample_id string, patient_label string, response_label string, timepoint string, expression_sample_key string")
    cells = [("A", "g", "p1.baseline", 1.0), ("A", "g", "p1.baseline", 3.0), ("A", "g", "p1.OnTx", 7.0), ("A", "g", "p2.baseline", 0.0), ("A", "g", "p2.OnTx", 1.0),
             ("B", "g", "p1.baseline", 63.0), ("A", "g", "p4.baseline", 1.0), ("A", "g", "p4.OnTx", 1.0), ("A", "h", "p1.baseline", 1.0),
             ("C", "g", "p1.baseline", 1.0), ("C", "g", "p1.OnTx", 1.0), ("A", None, "p1.OnTx", 1.0), ("A", "g", "p1.OnTx", -1.0)]
    long = spark.createDataFrame(cells, "dataset_accession string, gene_id string, expression_sample_key string, expression double")
    passed = spark.createDataFrame([("A", True), ("B", True), ("C", False)], "dataset_accession string, passed boolean")
    [row] = robustness.paired_treatment_change(robustness.patient_changes(long, meta, passed)).collect()
    assert tuple(row)[:6] == ("g", "responder", 2, 0.75, 2.0, 1.25) and close(row["std_change"], statistics.stdev([1.5, 1.0]))


def test_tpm_sums_to_a_million_and_ignores_scale(spark, raw):
    tpm = robustness.tpm_expression(raw.cohort)
    assert all(close(r["t"], 1e6) or abs(r["t"] - 1e6) < 1e-3 for r in tpm.groupBy("dataset_accession", "sample_id").agg(F.sum("tpm").alias("t")).collect())
    scaled = robustness.tpm_expression(raw.cohort.withColumn("expression", F.col("expression") * 4))
    keys = ["dataset_accession", "sample_id", "gene_id"]
    assert tpm.join(scaled.select(*keys, F.col("tpm").alias("other")), keys).where("abs(tpm - other) > 1e-6").count() == 0
    none = raw.cohort.limit(1).withColumn("expression", F.lit(0.0))
    assert [tuple(r) for r in robustness.tpm_expression(none).select("tpm", "log2_tpm").collect()] == [(None, None)]


def test_outliers_lie_outside_the_fences_of_their_study(spark):
    rows = [(f"g{g}", "k", float(1 + s % 3 + 100 * (s == 7)), f"s{s}", "p", "responder", "baseline", "A") for s in range(12) for g in range(4 + (s == 3) * 5)]
    rows += [("g0", "k", 1e6, "s0", "p", "responder", "baseline", "B")]
    cohort = spark.createDataFrame(rows, "gene_id string, expression_sample_key string, expression double, sample_id string, patient_label string, "
                                         "response_label string, timepoint string, dataset_accession string")
    found = {(r["sample_id"], r["metric"]): (r["value"], r["lower_limit"], r["upper_limit"]) for r in robustness.outlier_samples(cohort).collect()}
    means = [1 + s % 3 + 100 * (s == 7) for s in range(12)]
    q1, q3 = np.quantile(means, [0.25, 0.75])
    fences = (q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1))
    assert found == {("s7", "mean_expression"): (102.0, *fences), ("s7", "median_expression"): (102.0, *fences), ("s3", "n_genes"): (9.0, 4.0, 4.0)}


def test_outliers_survive_the_loss_of_cached_rows(spark, monkeypatch):
    """A mean that is computed again can differ in its last digits, as its rows are added up in another order."""
    mean = F.udf(lambda: 5 + random.random() * 1e-12, "double").asNondeterministic()
    metrics = spark.range(60).select(F.lit("A").alias("dataset_accession"), F.concat(F.lit("s"), "id").alias("sample_id"), F.lit("responder").alias("response_label"),
                                     F.lit(9).alias("n_genes"), mean().alias("mean_expression"), F.lit(4.0).alias("median_expression"), F.lit(0.0).alias("zero_fraction"))
    monkeypatch.setattr(robustness, "sample_metrics", lambda *_: metrics)
    found = robustness.outlier_samples(metrics)
    spark.catalog.clearCache()
    assert found.collect() == []


def test_only_columns_of_cohort_samples_are_unpivoted(spark, raw):
    headers = matrix.headers_of_keys(raw.headers, co.cohort_metadata(raw.prepared, raw.validation))
    kept = matrix.cells_of_headers(raw.workbook_cells, headers)
    assert 0 < kept.count() < raw.workbook_cells.count()
    whole = co.baseline_cohort(raw.long, raw.prepared, raw.validation)
    assert Counter(map(str, raw.cohort_rows.collect())) == Counter(map(str, whole.collect()))


def test_response_counts_read_the_cohort_once_and_keep_no_copy(spark, data_root):
    build = CohortBuild.from_dir(spark, f"{data_root}/odd")
    counts = queries.study_response_counts(spark, build)
    assert counts.count() and "cohort" not in vars(build)


def test_cohort_changes_since_the_future_and_since_before_the_first_record(spark, raw, data_root):
    folder = f"{data_root}/odd"
    assert jobs.cohort_changes(spark, folder, dt.datetime(2100, 1, 1)).count() == 0
    rows = jobs.cohort_changes(spark, folder, dt.datetime(1990, 1, 1)).collect()
    now = Counter(map(tuple, raw.cohort.select("dataset_accession", "sample_id").collect()))
    assert {(r["dataset_accession"], r["sample_id"]): r["rows_now"] for r in rows} == now and {r["rows_then"] for r in rows} <= {0}


def test_changed_rows_are_told_apart_whatever_their_order(spark, raw):
    cohort = raw.cohort
    one = cohort.select("dataset_accession", "sample_id").first()
    own = (F.col("dataset_accession") == one[0]) & (F.col("sample_id") == one[1])
    changed = cohort.withColumn("expression", F.when(own, F.col("expression") + 1).otherwise(F.col("expression")))
    assert [tuple(r)[:2] for r in membership.cohort_changes(changed, cohort).collect()] == [tuple(one)]
    assert membership.cohort_changes(cohort.orderBy("expression"), cohort).count() == 0
