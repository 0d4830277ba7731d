"""The hand-sized study end to end: labels, keys, QC counts, statistics, summaries and PCA."""

import math

import pytest
from pyspark.sql import functions as F

from cohortlens.operators import cohort as co
from cohortlens.operators import decomposition as dc
from cohortlens.operators import differential as dif
from cohortlens.operators import quality as qa
from cohortlens.operators import summaries as sm
from cohortlens.plans.build import CohortBuild

from cohort_fixture import inputs


@pytest.fixture(scope="module")
def build(spark):
    return CohortBuild(inputs(spark))


def test_labels_and_keys(build):
    rows = {r["sample_id"]: r for r in build.prepared.collect()}
    assert {k: (r["response_label"], r["expression_sample_key"]) for k, r in rows.items()} == {
        "P1": ("responder", "Pt1.baseline"),
        "P2": ("responder", "Pt2.baseline"),
        "P3": ("responder", "Pt3.baseline"),
        "P4": ("non_responder", "Pt4.baseline"),
        "P5": ("non_responder", "Pt5A.baseline"),
        "P6": ("non_responder", "Pt6.OnTx"),
        "P7": (None, "Pt7.baseline"),
        "P8": ("responder", None),
    }
    assert rows["P2"]["patient_label"] == "Pt2"


def test_validation_counts(build):
    (v,) = build.validation.collect()
    assert (v["none_key_count"], v["valid_key_count"], v["unmatched_count"], v["passed"]) == (1, 7, 0, True)


def test_qc_summary(build):
    got = [r["value"] for r in qa.qc_summary(build.prepared, build.flagged).orderBy("ord").collect()]
    assert got == [8, 8, 7, 48, 8, 6, 48, 7, 12, 6, 26, 5, 6, 0]


def test_run_summary_matches_qc(build):
    (r,) = qa.run_summary(build.prepared, build.flagged).collect()
    assert tuple(r) == (8, 48, 26, 5, 6)


def test_response_counts(build):
    got = {r["response_label"]: (r["samples"], r["position"]) for r in sm.response_counts(build.labels).collect()}
    assert got == {"responder": (3, 1), "non_responder": (2, 2)}


def test_group_stats_and_mart(build):
    stats = {(r["gene_id"], r["response_label"]): r for r in dif.gene_group_stats(build.logged).collect()}
    ga_r, ga_n = stats[("GA", "responder")], stats[("GA", "non_responder")]
    assert (ga_r["sample_count"], ga_r["mean_log2_expression"], ga_r["std_log2_expression"]) == (3, 4.0, 1.0)
    assert ga_n["sample_count"] == 2 and ga_n["mean_log2_expression"] == 0.5
    assert math.isclose(ga_n["std_log2_expression"], math.sqrt(0.5))
    assert stats[("GE", "non_responder")]["std_log2_expression"] is None
    mart = [(r["gene_id"], r["abs_mean_diff"], r["rank"]) for r in build.mart.orderBy("rank").collect()]
    assert mart == [("GA", 3.5, 1), ("GE", 3.0, 2), ("GC", 2.0, 3), ("GD", 2.0, 4), ("GB", 0.0, 5)]


def test_group_contrast_keeps_both_counts(build):
    rows = {r["gene_id"]: r for r in dif.group_contrast(dif.gene_group_stats(build.logged)).collect()}
    assert "GF" not in rows
    assert (rows["GE"]["responder_count"], rows["GE"]["non_responder_count"]) == (2, 1)


def test_zero_filled_variance(build):
    got = {r["gene_id"]: r["variance"] for r in build.variances.collect()}
    expected = {"GA": 4.3, "GE": 6.8, "GC": 1.2, "GD": 1.2, "GB": 0.0, "GF": 1.7}
    assert got.keys() == expected.keys()
    for g, v in expected.items():
        assert math.isclose(got[g], v, abs_tol=1e-12)


def test_sample_summary(build):
    rows = sm.sample_summary(build.cohort).orderBy("position").collect()
    got = [(r["sample_id"], r["n_genes"], round(r["mean_expression"], 6), r["median_expression"],
            round(r["zero_fraction"], 6)) for r in rows]
    assert got == [
        ("P4", 4, 2.0, 0.5, 0.5),
        ("P5", 5, 14.4, 1.0, 0.2),
        ("P1", 6, 3.166667, 2.0, 0.166667),
        ("P2", 5, 5.2, 3.0, 0.2),
        ("P3", 6, 10.166667, 7.0, 0.166667),
    ]


def test_pca_scores_and_signs(build):
    matrix = build.log_matrix()
    scores = {r["sample_id"]: (r["PC1"], r["PC2"]) for r in dc.pca_coordinates(matrix, build.labels).collect()}
    expected = {
        "P4": (-2.359819, -1.182661),
        "P5": (-2.280880, 1.401408),
        "P1": (0.861172, -0.289117),
        "P2": (1.611195, -0.900984),
        "P3": (2.168332, 0.971354),
    }
    for s, (a, b) in expected.items():
        assert math.isclose(scores[s][0], a, abs_tol=1e-6) and math.isclose(scores[s][1], b, abs_tol=1e-6)
    ratios = [r["explained_variance_ratio"] for r in dc.pca_explained_variance(matrix).orderBy("component").collect()]
    assert [round(x, 6) for x in ratios] == [0.752416, 0.208061]


def test_standardized_columns(build):
    z = dc.standardize(build.log_matrix())
    stats = z.groupBy("gene_id").agg(F.avg("z").alias("m"), F.var_pop("z").alias("v")).collect()
    for r in stats:
        assert abs(r["m"]) < 1e-12
        assert abs(r["v"] - 1.0) < 1e-12 or abs(r["v"]) < 1e-12


def test_heatmap_grid(build):
    cells = dc.heatmap_matrix(build.log_cells, build.labels, build.top_genes(30)).collect()
    assert len(cells) == 5 * 5
    first = sorted((r["row_pos"], r["sample_id"]) for r in cells if r["col_pos"] == 1)
    assert [s for _, s in first] == ["P4", "P5", "P1", "P2", "P3"]
    cols = sorted({(r["col_pos"], r["gene_id"]) for r in cells})
    assert [g for _, g in cols] == ["GA", "GB", "GC", "GD", "GE"]


def test_unmatched_key_fails_the_study(spark):
    from cohort_fixture import cell_rows, COLUMNS, MATRIX

    columns = [c for c in COLUMNS if c != "Pt3.baseline"]
    matrix = {g: [v for c, v in zip(COLUMNS, vals) if c != "Pt3.baseline"] for g, vals in MATRIX.items()}
    b = CohortBuild(inputs(spark, cells=cell_rows(columns, matrix)))
    (v,) = b.validation.collect()
    assert not v["passed"] and v["unmatched_count"] == 1
    with pytest.raises(co.UnmatchedKeysError, match="P3"):
        co.check_unmatched(b.unmatched, v["dataset_accession"])
    assert b.cohort.count() == 0


def test_shared_key_multiplies_rows(spark):
    from cohort_fixture import SAMPLES, record_rows

    extra = ("P9", "Pt1", "Complete Response", "pre-treatment", None, None)
    b = CohortBuild(inputs(spark, records=record_rows(SAMPLES + [extra])))
    got = [r["value"] for r in qa.qc_summary(b.prepared, b.flagged).orderBy("ord").collect()]
    assert got[6] == 54 and got[3] == 48


def test_missing_timepoint_field_gives_null_key(spark):
    from cohort_fixture import TIMEPOINT_FIELDS, registry_rows

    b = CohortBuild(inputs(spark, registry=registry_rows(fields=TIMEPOINT_FIELDS[:2])))
    rows = {r["sample_id"]: r["expression_sample_key"] for r in b.prepared.collect()}
    assert rows["P3"] is None and rows["P1"] == "Pt1.baseline"
