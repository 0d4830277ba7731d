"""The whole project in one run: build and store the cohort, test it, and publish every analysis table.

Analyses read the stored cohort only, so they agree with each other and can be
repeated later from the same rows, whatever has happened to the raw tables.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.operators import cohort as co
from cohortlens.operators import quality as qa
from cohortlens.plans import queries as q
from cohortlens.plans.build import CohortBuild
from cohortlens.plans.stored import StoredCohort, store_cohort
from cohortlens.session import output_path
from cohortlens.sources.sinks import write_csv, write_parquet

log = logging.getLogger(__name__)

COHORT = "baseline_cohort"
QC_REPORT = "qc_summary.csv"
FAILED_STUDIES = "failed_studies"
# Tables made from the stored cohort, by the query that defines them.
ANALYSES = {
    "log_expression": q.log_expression,
    "gene_group_stats": q.gene_group_stats,
    "differential_genes": q.differential_genes,
    "sample_summary": q.sample_summary,
    "pca_report": q.pca_report,
    "heatmap_matrix": q.heatmap_matrix,
    "candidate_report": q.candidate_report,
}


@dataclass
class Release:
    """Where a release lies, the outcome of its data tests, and its tables as stored."""

    output_dir: str
    not_null: list[dict]
    accepted_values: list[dict]
    failed_studies: list[str]
    tables: dict[str, DataFrame] = field(default_factory=dict)

    @property
    def passed(self) -> bool:
        return all(r["passed"] for r in self.not_null) and not self.accepted_values


def analyse_cohort(spark: SparkSession, cohort: StoredCohort, output_dir: str) -> dict[str, DataFrame]:
    """Write every analysis table from a stored cohort, replacing earlier ones, and read them back."""
    tables = {}
    for name, query in ANALYSES.items():
        result = query(spark, cohort)
        write_parquet(result, f"{output_dir}/{name}")
        tables[name] = spark.read.schema(result.schema).parquet(f"{output_dir}/{name}")
    cohort.release()
    return tables


def run_release(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> Release:
    """Build, store, test and analyse the cohort of all registered studies.

    Without ``output_dir``, releases of one data folder share a folder, so that a
    re-run replaces every table. Studies whose keys fail validation are left out
    of the cohort and reported.
    """
    out = output_dir or output_path(spark, "release", data_dir)
    build = CohortBuild.from_dir(spark, data_dir)
    tables = {}
    for name, rows in (("prepare_metadata", build.prepared), ("unpivot_matrix", build.long)):
        write_parquet(rows, f"{out}/{name}")
        tables[name] = spark.read.schema(rows.schema).parquet(f"{out}/{name}")
    prepared, long = tables["prepare_metadata"], tables["unpivot_matrix"]
    validation = build.validation
    failed = validation.where(~F.col("passed"))
    write_parquet(failed, f"{out}/{FAILED_STUDIES}")
    names = [r["dataset_accession"] for r in failed.orderBy("dataset_accession").collect()]
    if names:
        log.warning("left out, as sample keys are missing from their matrices: %s", ", ".join(names))

    cohort = store_cohort(co.baseline_cohort(long, prepared, validation), f"{out}/{COHORT}")
    tables[COHORT] = cohort.cohort
    counts = qa.qc_summary(prepared, qa.flagged_annotation(long, prepared, validation))
    write_parquet(counts, f"{out}/qc_summary")
    tables["qc_summary"] = spark.read.schema(counts.schema).parquet(f"{out}/qc_summary")
    write_csv(tables["qc_summary"].orderBy("ord"), f"{out}/{QC_REPORT}")
    build.release()

    tables |= analyse_cohort(spark, cohort, out)
    not_null = qa.check_not_null(cohort.staged, tables["log_expression"], tables["differential_genes"])
    result = Release(out, [r.asDict() for r in not_null.collect()], [r.asDict() for r in qa.check_accepted_values(cohort.staged).collect()], names, tables)
    if not result.passed:
        log.warning("data tests failed: %s", [r for r in result.not_null if not r["passed"]] + result.accepted_values)
    return result


def table_sizes(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows, distinct samples and distinct genes of each table; null where it has no such column."""
    parts = []
    for name, table in tables.items():
        distinct = [(F.count_distinct(c) if c in table.columns else F.lit(None).cast("long")).alias(n) for c, n in (("sample_id", "samples"), ("gene_id", "genes"))]
        parts.append(table.agg(F.count(F.lit(1)).alias("rows"), *distinct).select(F.lit(name).alias("table_name"), "rows", "samples", "genes"))
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result


def analysis_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the whole project and return the size of every table that it stored."""
    return table_sizes(run_release(spark, data_dir).tables)
