"""Reports on the hand-sized study; every expected row is worked out by hand from its made-up records."""

import pytest

from cohortlens.operators import decomposition as dc
from cohortlens.operators import differential as dif
from cohortlens.operators import matrix as mx
from cohortlens.operators import metadata as md
from cohortlens.operators import quality as qa
from cohortlens.operators import summaries as sm
from cohortlens.plans.build import CohortBuild

from cohort_fixture import ACCESSION, MATRIX, SAMPLES, cell_rows, inputs, record_rows


@pytest.fixture(scope="module")
def build(spark):
    return CohortBuild(inputs(spark))


def _rows(df, *columns):
    return sorted((tuple(r) for r in (df.select(*columns) if columns else df).collect()), key=str)


def test_candidate_report(build):
    got = {(r["gene_id"], r["response_label"]): tuple(r)[6:] for r in sm.candidate_report(build.logged, build.top_genes(2)).collect()}
    assert got == {
        ("GA", "responder"): (3, 3.5, 4.0, 4.5, 3.0, 5.0, 0),
        ("GA", "non_responder"): (2, 0.25, 0.5, 0.75, 0.0, 1.0, 0),
        ("GE", "responder"): (2, 2.5, 3.0, 3.5, 2.0, 4.0, 0),
        ("GE", "non_responder"): (1, 6.0, 6.0, 6.0, 6.0, 6.0, 0),
    }


def test_select_genes(build):
    got = _rows(dif.select_genes(build.logged, build.top_genes(1)), "gene_id", "rank", "sample_id", "log2_expression")
    assert got == [("GA", 1, f"P{i}", v) for i, v in enumerate([3.0, 4.0, 5.0, 0.0, 1.0], 1)]


def test_data_tests_count_violations(spark):
    staged = spark.createDataFrame([(None, "s", "responder"), ("g", None, "Responder"), (None, None, "Responder"), ("g", "s", None)],
                                   "gene_id string, sample_id string, response_label string")
    logged = spark.createDataFrame([(None,), (1.0,)], "log2_expression double")
    mart = spark.createDataFrame([("g", None)], "gene_id string, abs_mean_diff double")
    assert _rows(qa.check_not_null(staged, logged, mart)) == [
        ("differential_genes", "abs_mean_diff", 1, False), ("differential_genes", "gene_id", 0, True),
        ("log_expression", "log2_expression", 1, False), ("stage_expression", "gene_id", 2, False),
        ("stage_expression", "sample_id", 2, False)]
    assert _rows(qa.check_accepted_values(staged)) == [("Responder", 2)]


def test_pivot_matrix(spark):
    cells = spark.createDataFrame([("S2", "gB", 2.0), ("S1", "gA", 1.0), ("S1", "gC", 9.0)], "sample_id string, gene_id string, value double")
    genes = spark.createDataFrame([("gB",), ("gA",)], "gene_id string")
    assert _rows(dc.pivot_matrix(cells, genes)) == [
        ("S1", "gA", 1.0, 1, 1), ("S1", "gB", 0.0, 1, 2), ("S2", "gA", 0.0, 2, 1), ("S2", "gB", 2.0, 2, 2)]


def test_study_counts(build):
    qc = [r["value"] for r in qa.study_qc_summary(build.rules, build.prepared, build.flagged).orderBy("ord").collect()]
    assert qc == [8, 8, 7, 48, 8, 6, 48, 7, 12, 6, 26, 5, 6, 0]
    assert [r["value"] for r in qa.approx_qc_summary(build.prepared, build.flagged).orderBy("ord").collect()] == qc
    assert _rows(qa.study_gene_coverage(build.flagged)) == [(ACCESSION, 1, 6, 44, 5, 6, 26)]
    assert _rows(qa.sample_key_coverage(build.prepared, build.matrix_keys)) == [(ACCESSION, 7, 8, 7, 0, 1, 1)]


def test_long_rows_are_made_once_and_reduced_before_a_shuffle(build):
    execution = qa._long_counts(build.flagged, [])._jdf.queryExecution()
    assert execution.optimizedPlan().toString().count("explode(sample_cols") == 1
    # The copies that grouping sets make (Expand) go straight into a partial aggregate.
    above, copies, _ = execution.sparkPlan().toString().partition("Expand")
    assert copies and "Aggregate" in above.splitlines()[-2] + above.splitlines()[-3]


def test_estimated_sample_summary_agrees(build):
    assert _rows(sm.approx_sample_summary(build.cohort)) == _rows(sm.sample_summary(build.cohort))


def test_metadata_profiles(build):
    assert _rows(md.response_value_profile(build.parsed), "response_raw", "samples", "response_label", "mapped") == [
        ("Complete Response", 2, "responder", True), ("Partial Response", 2, "responder", True),
        ("Progressive Disease", 3, "non_responder", True), ("Stable Disease", 1, None, False)]
    assert _rows(md.timepoint_profile(build.prepared), "timepoint_raw", "samples", "timepoint", "keyed") == [
        ("on-treatment", 1, "on-treatment", 1), ("pre-treatment", 6, "baseline", 6), (None, 1, None, 0)]
    assert _rows(md.null_key_samples(build.prepared), "sample_id", "patient_label", "reason") == [("P8", "Pt8", "no_timepoint")]


def test_quarantined_cells(build):
    assert _rows(mx.quarantine_bad_cells(build.long_cells), "gene_id", "col_idx", "raw_text", "reason") == [
        ("GE", 2, "junk", "not_a_number"), ("GE", 4, None, "absent"), ("GF", 4, None, "absent"), ("GF", 5, None, "absent")]


def test_repeated_genes_and_records(spark):
    revised = ("P1", "Pt1", "Progressive Disease", "pre-treatment", None, None)
    b = CohortBuild(inputs(spark, records=record_rows([*SAMPLES, revised]), cells=cell_rows(matrix=MATRIX | {"GA ": [1.0] * 8})))
    assert _rows(mx.duplicate_gene_rows(b.rules, b.workbook_cells), "gene_id", "rows", "row_idxs") == [("GA", 2, [1, 7])]
    assert _rows(md.duplicate_sample_records(b.rules, b.soft_records), "sample_id", "versions", "distinct_bodies", "response_changed") == [
        ("P1", 2, 2, True)]


def test_keys_shared_by_studies(spark):
    keys = spark.createDataFrame([("B", "k"), ("A", "k"), ("A", "K")], "dataset_accession string, expression_sample_key string")
    assert _rows(mx.key_collisions(keys)) == [("k", 2, ["A", "B"])]
