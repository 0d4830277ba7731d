"""Named queries over a data folder holding the raw inputs as Parquet tables.

Each function takes a session and the folder holding ``study_registry``,
``soft_records`` and ``workbook_cells`` and returns a DataFrame; jobs that
write their outputs live in :mod:`cohortlens.plans.jobs`. In place of the folder,
queries over the cohort take a build too, such as a stored cohort
(:func:`cohortlens.plans.stored.open_cohort`), and then read no raw cells.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.operators import coexpression as cx
from cohortlens.operators import cohort as co
from cohortlens.operators import decomposition as dc
from cohortlens.operators import differential as dif
from cohortlens.operators import matrix as mx
from cohortlens.operators import membership as mb
from cohortlens.operators import metadata as md
from cohortlens.operators import prediction as pr
from cohortlens.operators import quality as qa
from cohortlens.operators import registry as rg
from cohortlens.operators import robustness as rb
from cohortlens.operators import summaries as sm
from cohortlens.plans.build import CohortBuild
from cohortlens.sources.tables import read_inputs

log = logging.getLogger(__name__)


def _build(spark: SparkSession, source: str | CohortBuild) -> CohortBuild:
    return source if isinstance(source, CohortBuild) else CohortBuild.from_dir(spark, source)


# metadata
def registry_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = read_inputs(spark, data_dir)
    return rg.registry_lookup(raw.registry, raw.soft_records, raw.workbook_cells)


def sample_metadata_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    return md.sample_metadata_scan(read_inputs(spark, data_dir).soft_records)


def parse_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    return _build(spark, data_dir).parsed


def prepare_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    return _build(spark, data_dir).prepared


def current_sample_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    return _build(spark, data_dir).current_metadata


def phenotype_table(spark: SparkSession, data_dir: str) -> DataFrame:
    b = _build(spark, data_dir)
    return md.phenotype_table(b.rules, b.soft_records)


def duplicate_sample_records(spark: SparkSession, data_dir: str) -> DataFrame:
    b = _build(spark, data_dir)
    return md.duplicate_sample_records(b.rules, b.soft_records)


def metadata_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    b = _build(spark, data_dir)
    return md.metadata_field_profile(b.rules, b.soft_records)


def response_value_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return md.response_value_profile(_build(spark, data_dir).parsed)


def timepoint_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return md.timepoint_profile(_build(spark, data_dir).prepared)


def null_key_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return md.null_key_samples(_build(spark, data_dir).prepared)


# matrix
def workbook_sheet_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return _build(spark, data_dir).sheet_check


def unpivot_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return _build(spark, data_dir).long


def quarantine_bad_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return mx.quarantine_bad_cells(_build(spark, data_dir).long_cells)


def duplicate_gene_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    b = _build(spark, data_dir)
    return mx.duplicate_gene_rows(b.rules, b.workbook_cells)


def key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    return mx.key_collisions(_build(spark, data_dir).matrix_keys)


# join, validation, cohort
def annotate_expression(spark: SparkSession, data_dir: str) -> DataFrame:
    return _build(spark, data_dir).annotated


def unmatched_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return _build(spark, data_dir).unmatched


def validate_join_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return _build(spark, data_dir).validation


def baseline_cohort(spark: SparkSession, data_dir: str | CohortBuild) -> DataFrame:
    return _build(spark, data_dir).cohort


def stage_expression(spark: SparkSession, data_dir: str | CohortBuild) -> DataFrame:
    return _build(spark, data_dir).staged


def log_expression(spark: SparkSession, data_dir: str | CohortBuild) -> DataFrame:
    return _build(spark, data_dir).logged


# quality
def qc_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    b = _build(spark, data_dir)
    return qa.qc_summary(b.prepared, b.flagged)


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    b = _build(spark, data_dir)
    return qa.approx_qc_summary(b.prepared, b.flagged)


def study_qc_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    b = _build(spark, data_dir)
    return qa.study_qc_summary(b.rules, b.prepared, b.flagged)


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    b = _build(spark, data_dir)
    return qa.run_summary(b.prepared, b.flagged)


def sample_key_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    b = _build(spark, data_dir)
    return qa.sample_key_coverage(b.prepared, b.matrix_keys)


def study_gene_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return qa.study_gene_coverage(_build(spark, data_dir).flagged)


def check_not_null(spark: SparkSession, data_dir: str | CohortBuild) -> DataFrame:
    b = _build(spark, data_dir)
    return qa.check_not_null(b.staged, b.logged, b.mart)


def check_accepted_values(spark: SparkSession, data_dir: str | CohortBuild) -> DataFrame:
    return qa.check_accepted_values(_build(spark, data_dir).staged)


# groups and ranking
def gene_group_stats(spark: SparkSession, data_dir: str | CohortBuild) -> DataFrame:
    return dif.gene_group_stats(_build(spark, data_dir).logged)


def group_contrast(spark: SparkSession, data_dir: str | CohortBuild) -> DataFrame:
    return dif.group_contrast(dif.gene_group_stats(_build(spark, data_dir).logged))


def differential_genes(spark: SparkSession, data_dir: str | CohortBuild) -> DataFrame:
    return _build(spark, data_dir).mart


def top_differential_genes(spark: SparkSession, data_dir: str | CohortBuild, k: int = 30) -> DataFrame:
    return _build(spark, data_dir).top_genes(k)


def per_study_differential_genes(spark: SparkSession, data_dir: str | CohortBuild) -> DataFrame:
    return dif.per_study_differential_genes(_build(spark, data_dir).logged)


def select_genes(spark: SparkSession, data_dir: str | CohortBuild, k: int = 30) -> DataFrame:
    b = _build(spark, data_dir)
    return dif.select_genes(b.logged, b.top_genes(k))


# summaries
def sample_labels(spark: SparkSession, data_dir: str | CohortBuild) -> DataFrame:
    return _build(spark, data_dir).labels


def response_counts(spark: SparkSession, data_dir: str | CohortBuild) -> DataFrame:
    return sm.response_counts(_build(spark, data_dir).labels)


def study_response_counts(spark: SparkSession, data_dir: str | CohortBuild) -> DataFrame:
    return sm.study_response_counts(_build(spark, data_dir).cohort_rows)


def sample_summary(spark: SparkSession, data_dir: str | CohortBuild) -> DataFrame:
    return sm.sample_summary(_build(spark, data_dir).cohort)


def approx_sample_summary(spark: SparkSession, data_dir: str | CohortBuild) -> DataFrame:
    return sm.approx_sample_summary(_build(spark, data_dir).cohort)


def group_values(spark: SparkSession, data_dir: str | CohortBuild) -> DataFrame:
    return sm.group_values(_build(spark, data_dir).logged)


def boxplot_stats(spark: SparkSession, data_dir: str | CohortBuild) -> DataFrame:
    return sm.boxplot_stats(_build(spark, data_dir).logged)


def approx_boxplot_stats(spark: SparkSession, data_dir: str | CohortBuild) -> DataFrame:
    """Box plots that may be approximate; exact quantiles hold for groups of any size, so these are exact."""
    return boxplot_stats(spark, data_dir)


def candidate_report(spark: SparkSession, data_dir: str | CohortBuild, k: int = 5) -> DataFrame:
    b = _build(spark, data_dir)
    return sm.candidate_report(b.logged, b.top_genes(k))


# matrices and components
def gene_variance(spark: SparkSession, data_dir: str | CohortBuild) -> DataFrame:
    return _build(spark, data_dir).variances


def top_variable_genes(spark: SparkSession, data_dir: str | CohortBuild, k: int = dc.PCA_GENES) -> DataFrame:
    return dc.top_variable_genes(_build(spark, data_dir).variances, k)


def exploratory_top_variance(spark: SparkSession, data_dir: str | CohortBuild, k: int = dc.EXPLORATORY_TOP) -> DataFrame:
    return dc.top_variable_genes(_build(spark, data_dir).exploratory_variances, k)


def pivot_matrix(spark: SparkSession, data_dir: str | CohortBuild, k: int = dc.PCA_GENES) -> DataFrame:
    b = _build(spark, data_dir)
    return dc.pivot_matrix(b.log_cells, dc.top_variable_genes(b.variances, k))


def heatmap_matrix(spark: SparkSession, data_dir: str | CohortBuild, k: int = 30) -> DataFrame:
    b = _build(spark, data_dir)
    return dc.heatmap_matrix(b.log_cells, b.labels, b.top_genes(k))


def standardize(spark: SparkSession, data_dir: str | CohortBuild) -> DataFrame:
    return dc.standardize(_build(spark, data_dir).log_matrix())


def pca_scores(spark: SparkSession, data_dir: str | CohortBuild, components: int = 2) -> DataFrame:
    return dc.pca_scores(_build(spark, data_dir).log_matrix(), components)


def pca_explained_variance(spark: SparkSession, data_dir: str | CohortBuild) -> DataFrame:
    return dc.pca_explained_variance(_build(spark, data_dir).log_matrix())


def pca_report(spark: SparkSession, data_dir: str | CohortBuild) -> DataFrame:
    b = _build(spark, data_dir)
    return dc.pca_coordinates(b.log_matrix(), b.labels)


def exploratory_pca(spark: SparkSession, data_dir: str | CohortBuild) -> DataFrame:
    b = _build(spark, data_dir)
    return dc.pca_coordinates(b.exploratory_matrix(), b.labels)


# who is in the cohort
def sample_metadata_history(spark: SparkSession, data_dir: str) -> DataFrame:
    b = _build(spark, data_dir)
    return mb.sample_metadata_history(b.rules, b.soft_records)


def sample_attrition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every fetched sample with its outcome; warns with the number left out for each reason."""
    b = _build(spark, data_dir)
    outcomes = mb.sample_attrition(b.rules, b.soft_records, b.unmatched, b.validation, b.cohort).persist()
    left_out = {r["outcome"]: r["count"] for r in outcomes.where("outcome <> 'in_cohort'").groupBy("outcome").count().collect()}
    if left_out:
        log.warning("samples left out of the cohort: %s", ", ".join(f"{n} {reason}" for reason, n in sorted(left_out.items())))
    return outcomes


# how far findings hold
def gene_rank_stability(spark: SparkSession, data_dir: str | CohortBuild) -> DataFrame:
    return rb.gene_rank_stability(_build(spark, data_dir).logged)


def paired_treatment_change(spark: SparkSession, data_dir: str) -> DataFrame:
    return rb.paired_treatment_change(_build(spark, data_dir).patient_changes)


def tpm_expression(spark: SparkSession, data_dir: str | CohortBuild) -> DataFrame:
    return rb.tpm_expression(_build(spark, data_dir).cohort)


def outlier_samples(spark: SparkSession, data_dir: str | CohortBuild) -> DataFrame:
    return rb.outlier_samples(_build(spark, data_dir).cohort)


def gene_variance_sources(spark: SparkSession, data_dir: str | CohortBuild) -> DataFrame:
    return rb.gene_variance_sources(_build(spark, data_dir).logged)


def ranked_group_values(spark: SparkSession, data_dir: str | CohortBuild) -> DataFrame:
    return rb.ranked_group_values(_build(spark, data_dir).logged)


def response_prediction(spark: SparkSession, data_dir: str | CohortBuild) -> DataFrame:
    return pr.response_prediction(_build(spark, data_dir).logged)


def gene_modules(spark: SparkSession, data_dir: str | CohortBuild, min_correlation: float = 0.6, min_samples: int = 10) -> DataFrame:
    return cx.gene_modules(_build(spark, data_dir).logged, min_correlation, min_samples)


__all__ = [name for name in dir() if not name.startswith("_") and name not in {
    "DataFrame", "SparkSession", "F", "co", "cx", "pr", "log", "logging", "mb", "rb", "dc", "dif", "mx", "md", "qa", "rg", "sm", "CohortBuild", "read_inputs",
    "annotations",
}]
