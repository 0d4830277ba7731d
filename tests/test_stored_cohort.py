"""Analyses from a stored cohort: the same rows as from raw cells, without reading these, and gene statistics without a shuffle."""

import pytest
from pyspark.sql import functions as F

from cohortlens.plans import jobs, queries as q, release, stored
from cohortlens.plans.build import CohortBuild

ANALYSES = [
    "baseline_cohort", "stage_expression", "log_expression", "check_not_null", "check_accepted_values", "gene_group_stats", "group_contrast",
    "differential_genes", "top_differential_genes", "per_study_differential_genes", "select_genes", "sample_labels", "response_counts",
    "study_response_counts", "sample_summary", "approx_sample_summary", "group_values", "boxplot_stats", "approx_boxplot_stats", "candidate_report",
    "gene_variance", "top_variable_genes", "exploratory_top_variance", "pivot_matrix", "heatmap_matrix", "standardize", "pca_scores",
    "pca_explained_variance", "pca_report", "exploratory_pca", "gene_rank_stability", "tpm_expression", "outlier_samples", "gene_variance_sources",
    "ranked_group_values",
]


@pytest.fixture(scope="module")
def raw(spark, data_root):
    return CohortBuild.from_dir(spark, f"{data_root}/sf0.001")


@pytest.fixture(scope="module")
def cohort(raw, tmp_path_factory):
    return stored.store_cohort(raw.cohort, str(tmp_path_factory.mktemp("stored")), buckets=4)


def rounded(df):
    def value(v):
        if isinstance(v, float):
            return round(v, 6) + 0.0
        return tuple(map(value, v)) if isinstance(v, (list, tuple)) else v

    return sorted((tuple(map(value, r)) for r in df.select(*sorted(df.columns)).collect()), key=str)


@pytest.mark.parametrize("name", ANALYSES)
def test_a_stored_cohort_gives_the_same_rows(spark, raw, cohort, name):
    query = getattr(q, name)
    assert rounded(query(spark, cohort)) == rounded(query(spark, raw))


def test_gene_statistics_read_buckets_without_a_shuffle(spark, cohort):
    from io import StringIO
    from contextlib import redirect_stdout

    shown = StringIO()
    with redirect_stdout(shown):
        cohort.logged.groupBy("gene_id").agg(F.avg("log2_expression")).explain()
    assert "Bucketed: true" in shown.getvalue() and "Exchange" not in shown.getvalue() and "workbook_cells" not in shown.getvalue()


def test_a_later_session_opens_it_and_raw_inputs_are_refused(spark, cohort, raw, tmp_path):
    path = str(tmp_path / "own")
    stored.store_cohort(raw.cohort, path, buckets=2)
    other = spark.newSession()
    other.sql(f"DROP TABLE {stored._table_name(path)}")
    again = stored.open_cohort(other, path)
    assert rounded(again.cohort) == rounded(raw.cohort)
    other.sql(f"DROP TABLE {stored._table_name(path)}")
    fewer = stored.store_cohort(raw.cohort.where("gene_id > 'GX5'"), path, buckets=3)
    assert 0 < fewer.cohort.count() < raw.cohort.count()
    with pytest.raises(ValueError):
        again.prepared


def test_a_release_stores_its_tables_and_a_second_one_replaces_them(spark, data_root, raw, tmp_path):
    folder = f"{data_root}/sf0.001"
    first = release.run_release(spark, folder, str(tmp_path))
    sizes = rounded(release.table_sizes(first.tables))
    first = release.run_release(spark, folder, str(tmp_path))
    assert rounded(release.table_sizes(first.tables)) == sizes
    assert len(sizes) == 11 and rounded(first.tables["differential_genes"]) == rounded(raw.mart)
    assert first.failed_studies == sorted(r[0] for r in raw.validation.where("not passed").select("dataset_accession").collect())
    assert [r["null_rows"] for r in first.not_null] == [r["null_rows"] for r in q.check_not_null(spark, raw).collect()]
    reopened = stored.open_cohort(spark, f"{tmp_path}/{release.COHORT}")
    assert rounded(q.candidate_report(spark, reopened)) == rounded(first.tables["candidate_report"])


def test_model_run_publishes_views_and_the_mart_and_reports_failing_tests(spark, data_root, raw, tmp_path):
    run = jobs.run_differential_models(spark, f"{data_root}/sf0.001", str(tmp_path / "models"))
    assert rounded(spark.table("differential_genes")) == rounded(raw.mart) == rounded(spark.read.parquet(run.mart_path))
    assert spark.table("stage_expression").count() == raw.staged.count() and spark.table("log_expression").count() == raw.logged.count()
    nulls = raw.logged.where("log2_expression is null").count()
    assert run.passed == (nulls == 0) and {r["column_name"]: r["null_rows"] for r in run.not_null}["log2_expression"] == nulls
