"""The cohort build as a set of lazily defined DataFrames over the raw inputs.

Each property is a DataFrame plan, defined on first use and shared by the
properties built on it; nothing runs until an action. A study subset can be
chosen with ``accessions``; the rules are then restricted before any scan, so
the filters reach the Parquet readers.
"""

from __future__ import annotations

from functools import cached_property

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.operators import cohort as co
from cohortlens.operators import decomposition as dc
from cohortlens.operators import differential as df_
from cohortlens.operators import matrix as mx
from cohortlens.operators import metadata as md
from cohortlens.operators import quality as qa
from cohortlens.operators import registry as rg
from cohortlens.operators import robustness as rb
from cohortlens.operators import summaries as sm
from cohortlens.sources.tables import RawInputs, read_inputs


class CohortBuild:
    """Every intermediate table of a cohort build, defined over the raw inputs."""

    def __init__(self, inputs: RawInputs, accessions: list[str] | None = None):
        self.inputs = inputs
        self.accessions = accessions
        self._cached: list[DataFrame] = []

    @classmethod
    def from_dir(cls, spark: SparkSession, data_dir: str, accessions: list[str] | None = None) -> "CohortBuild":
        return cls(read_inputs(spark, data_dir), accessions)

    def _kept(self, df: DataFrame) -> DataFrame:
        self._cached.append(df.persist(StorageLevel.MEMORY_AND_DISK))
        return df

    def release(self) -> None:
        """Drop the cached tables of this build, once its results are written."""
        for df in self._cached:
            df.unpersist()
        self._cached.clear()

    def _studies(self, df: DataFrame, column: str = "accession") -> DataFrame:
        if self.accessions is None:
            return df
        return df.filter(F.col(column).isin(*self.accessions))

    @cached_property
    def soft_records(self) -> DataFrame:
        return self._studies(self.inputs.soft_records)

    @cached_property
    def workbook_cells(self) -> DataFrame:
        return self._studies(self.inputs.workbook_cells)

    @cached_property
    def rules(self) -> DataFrame:
        return rg.broadcast_if_small(
            self._studies(rg.registry_rules(self.inputs.registry)), rg.MAX_BROADCAST_RULES
        )

    # metadata
    @cached_property
    def current_metadata(self) -> DataFrame:
        """One row per sample, reused by most tables of the build, so it is cached."""
        return self._kept(md.current_sample_metadata(self.rules, self.soft_records))

    @cached_property
    def prepared(self) -> DataFrame:
        return self.current_metadata.select(*md.PREPARED_COLUMNS)

    @cached_property
    def parsed(self) -> DataFrame:
        return self.current_metadata.select(*md.PARSED_COLUMNS)

    # matrix
    @cached_property
    def sheet_check(self) -> DataFrame:
        return mx.workbook_sheet_check(self.rules, self.workbook_cells)

    @cached_property
    def headers(self) -> DataFrame:
        """One row per readable workbook, shared by the unpivot and the key validation."""
        return mx.broadcast_headers(self.rules, self.workbook_cells)

    @cached_property
    def long_cells(self) -> DataFrame:
        return mx.long_cells(self.rules, self.workbook_cells, self.headers)

    @cached_property
    def long(self) -> DataFrame:
        return self.long_cells.select(*mx.LONG_COLUMNS)

    @cached_property
    def matrix_keys(self) -> DataFrame:
        """Distinct (study, key) pairs of the matrices: small and reused, so cached."""
        return self._kept(mx.matrix_keys(self.headers))

    # join and validation
    @cached_property
    def annotated(self) -> DataFrame:
        return co.annotate_expression(self.long, self.prepared)

    @cached_property
    def unmatched(self) -> DataFrame:
        return co.unmatched_keys(self.prepared, self.matrix_keys)

    @cached_property
    def validation(self) -> DataFrame:
        """One row per study, cached."""
        return self._kept(co.validate_join_keys(self.prepared, self.matrix_keys))

    @cached_property
    def cohort_rows(self) -> DataFrame:
        """The baseline cohort for a single reader, not cached. Only the matrix columns of its samples are unpivoted."""
        headers = mx.headers_of_keys(self.headers, co.cohort_metadata(self.prepared, self.validation))
        long = mx.long_cells(self.rules, mx.cells_of_headers(self.workbook_cells, headers), headers)
        return co.baseline_cohort(long.select(*mx.LONG_COLUMNS), self.prepared, self.validation)

    @cached_property
    def cohort(self) -> DataFrame:
        """The baseline cohort, cached: the analysis queries read it in several jobs
        (top-k lists, range bounds, statistics), and recomputing it would repeat
        the unpivot each time. Lost cache blocks are recomputed from lineage."""
        return self._kept(self.cohort_rows)

    @cached_property
    def flagged(self) -> DataFrame:
        return qa.flagged_annotation(self.long, self.prepared, self.validation)

    @cached_property
    def patient_changes(self) -> DataFrame:
        """One row per patient and gene, read for the labels and for the changes, so cached."""
        return self._kept(rb.patient_changes(self.long, self.prepared, self.validation))

    # models
    @cached_property
    def staged(self) -> DataFrame:
        return co.stage_expression(self.cohort)

    @cached_property
    def logged(self) -> DataFrame:
        return co.log_expression(self.staged)

    @cached_property
    def labels(self) -> DataFrame:
        return sm.sample_labels(self.cohort)

    @cached_property
    def mart(self) -> DataFrame:
        return df_.differential_genes(self.logged)

    def top_genes(self, k: int = 30) -> DataFrame:
        return df_.top_differential_genes(self.logged, k)

    # matrices
    @cached_property
    def log_cells(self) -> DataFrame:
        """Mean log2 value per sample and gene, cached: every matrix query reads it several times."""
        return self._kept(dc.log_cells(self.logged))

    @cached_property
    def n_samples(self) -> int:
        return dc.sample_count(self.log_cells)

    @cached_property
    def variances(self) -> DataFrame:
        return dc.gene_variance(self.log_cells, self.n_samples)

    def log_matrix(self, k: int = dc.PCA_GENES) -> dc.StandardizedMatrix:
        """Standardised log2 matrix of the k most variable genes."""
        genes = dc.top_variable_genes(self.variances, k)
        samples = self.log_cells.select("sample_id").distinct()
        return dc.standardized_matrix(self.log_cells, samples, genes, self.n_samples)

    @cached_property
    def raw_cells(self) -> DataFrame:
        """ln(1 + mean raw value) per sample and gene, cached like :attr:`log_cells`."""
        return self._kept(dc.exploratory_cells(self.cohort))

    @cached_property
    def exploratory_variances(self) -> DataFrame:
        return dc.gene_variance(self.raw_cells, dc.sample_count(self.raw_cells))

    def exploratory_matrix(self, k: int = dc.PCA_GENES) -> dc.StandardizedMatrix:
        """Standardised ln(1 + mean raw) matrix of the k most variable genes."""
        n = dc.sample_count(self.raw_cells)
        genes = dc.top_variable_genes(self.exploratory_variances, k)
        samples = self.raw_cells.select("sample_id").distinct()
        return dc.standardized_matrix(self.raw_cells, samples, genes, n)
