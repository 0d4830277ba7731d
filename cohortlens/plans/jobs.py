"""Jobs that build and write the cohort tables and reports.

A job validates before it writes anything. It writes the long expression
table once and builds the cohort and the QC counts from the written copy,
so the workbook decoding and the large shuffle run a single time and later
steps start from a short lineage. Outputs go to ``output_dir``; without one, the
builds use one folder for each data folder and study under the cluster's shared
folder (``spark.checkpoint.dir``), and reports a new one.
Every write overwrites, so a re-run replaces all outputs.
"""

from __future__ import annotations

import datetime as dt
import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.operators import cohort as co
from cohortlens.operators import matrix as mx
from cohortlens.operators import membership as mb
from cohortlens.operators import metadata as md
from cohortlens.operators import onboarding as ob
from cohortlens.operators import quality as qa
from cohortlens.operators import registry as rg
from cohortlens.plans.build import CohortBuild
from cohortlens.session import output_path, scratch_path
from cohortlens.sources.sinks import write_csv, write_parquet
from cohortlens.sources.tables import RawInputs, read_inputs

log = logging.getLogger(__name__)

PARSED_METADATA = "parsed_metadata"
EXPRESSION_LONG = "expression_long"
BASELINE_COHORT = "baseline_cohort"
QC_SUMMARY = "qc_summary.csv"
STUDY_QC_SUMMARY = "study_qc_summary"
QUARANTINED = "quarantined_studies"
UNKNOWN_STUDIES = "unknown_accessions"
REJECTED_WORKBOOKS = "rejected_workbooks"


@dataclass
class BuildOutputs:
    """Where a job wrote its tables, and the cohort read back from them."""

    output_dir: str
    cohort: DataFrame
    warnings: list[str]


def lasting(df: DataFrame, purpose: str) -> DataFrame:
    """The rows stored in a new folder and read back: a later run, which replaces the outputs, leaves them alone."""
    path = scratch_path(df.sparkSession, purpose)
    write_parquet(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def first_rule_accession(spark: SparkSession, data_dir: str) -> str:
    """Accession of the registry's first rule (lowest rule number)."""
    registry = read_inputs(spark, data_dir).registry
    row = registry.orderBy("rule_no").select("accession").first()
    if row is None:
        raise rg.UnknownStudyError("the registry holds no rule")
    return row["accession"]


def run_build_baseline_dataset(
    spark: SparkSession, data_dir: str, accession: str | None = None, output_dir: str | None = None
) -> BuildOutputs:
    """Build one study: parsed metadata, long expression, baseline cohort and QC counts.

    Fails with :class:`UnknownStudyError` for an accession no rule names, and
    with :class:`UnmatchedKeysError` (naming the pairs) when metadata keys are
    missing from the study's matrix; in both cases nothing is written.
    """
    accession = accession or first_rule_accession(spark, data_dir)
    build = CohortBuild.from_dir(spark, data_dir, accessions=[accession])
    rg.require_known(build.rules, accession)
    co.check_unmatched(build.unmatched, accession)
    warnings = []
    missing = build.prepared.filter(F.col("expression_sample_key").isNull()).count()
    if missing:
        message = f"{accession}: {missing} samples have no sample key and are left out of the join"
        log.warning(message)
        warnings.append(message)
    out = output_dir or output_path(spark, f"baseline-{accession}", data_dir)
    write_parquet(build.prepared, f"{out}/{PARSED_METADATA}")
    write_parquet(build.long, f"{out}/{EXPRESSION_LONG}")
    prepared = spark.read.parquet(f"{out}/{PARSED_METADATA}")
    long = spark.read.parquet(f"{out}/{EXPRESSION_LONG}")
    validation = co.validate_join_keys(prepared, build.matrix_keys)
    write_parquet(co.baseline_cohort(long, prepared, validation), f"{out}/{BASELINE_COHORT}")
    flagged = qa.flagged_annotation(long, prepared, validation)
    write_csv(qa.qc_summary(prepared, flagged).orderBy("ord"), f"{out}/{QC_SUMMARY}")
    return BuildOutputs(out, spark.read.parquet(f"{out}/{BASELINE_COHORT}"), warnings)


def build_baseline_dataset(spark: SparkSession, data_dir: str, accession: str | None = None) -> DataFrame:
    """The cohort rows of one study (by default the registry's first), after writing all outputs."""
    return lasting(run_build_baseline_dataset(spark, data_dir, accession).cohort, "baseline-rows")


def run_build_all_baselines(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> BuildOutputs:
    """Build every registered study in one run, setting aside studies that fail validation.

    Writes the parsed metadata, long expression and cohort tables partitioned
    by accession, the per-study QC counts, the quarantined studies with their
    unmatched (sample, key) pairs, the accessions no rule covers and the
    workbooks that cannot be read.
    """
    build = CohortBuild.from_dir(spark, data_dir)
    raw = build.inputs
    out = output_dir or output_path(spark, "baselines", data_dir)
    by_study = ["dataset_accession"]
    write_parquet(build.prepared, f"{out}/{PARSED_METADATA}", partition_by=by_study)
    write_parquet(build.long, f"{out}/{EXPRESSION_LONG}", partition_by=by_study)
    # A partitioned table without rows has no files to infer a schema from.
    prepared = spark.read.schema(build.prepared.schema).parquet(f"{out}/{PARSED_METADATA}")
    long = spark.read.schema(build.long.schema).parquet(f"{out}/{EXPRESSION_LONG}")
    keys = build.matrix_keys
    validation = co.validate_join_keys(prepared, keys)
    write_parquet(
        co.unmatched_keys(prepared, keys).join(validation.filter(~F.col("passed")).select(*by_study), by_study),
        f"{out}/{QUARANTINED}",
    )
    lookup = rg.registry_lookup(raw.registry, raw.soft_records, raw.workbook_cells)
    write_parquet(lookup.filter(~F.col("known")), f"{out}/{UNKNOWN_STUDIES}")
    write_parquet(build.sheet_check, f"{out}/{REJECTED_WORKBOOKS}")
    baseline = co.baseline_cohort(long, prepared, validation)
    write_parquet(baseline, f"{out}/{BASELINE_COHORT}", partition_by=by_study)
    flagged = qa.flagged_annotation(long, prepared, validation)
    write_parquet(qa.study_qc_summary(build.rules, prepared, flagged), f"{out}/{STUDY_QC_SUMMARY}")
    cohort = spark.read.schema(baseline.schema).parquet(f"{out}/{BASELINE_COHORT}").select(*co.COHORT_COLUMNS)
    return BuildOutputs(out, cohort, [])


def build_all_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cohort rows of every study that validates, after writing all outputs."""
    return lasting(run_build_all_baselines(spark, data_dir).cohort, "baselines-rows")


def quarantine_bad_cells_job(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> str:
    """Write the long rows with a problem to their own table; returns its path."""
    build = CohortBuild.from_dir(spark, data_dir)
    path = output_dir or scratch_path(spark, "quarantined-cells")
    write_parquet(mx.quarantine_bad_cells(build.long_cells), path, partition_by=["dataset_accession"])
    return path


def upsert_current_metadata(spark: SparkSession, records: DataFrame, registry: DataFrame, table_dir: str) -> int:
    """Merge new metadata records into the current-metadata table kept under ``table_dir``.

    The table is stored as numbered snapshots; a merge reads the latest one,
    keeps for each (study, sample) the version with the greatest fetched_at
    (then source_file, then record_no), so an older fetch never replaces a
    newer one, and writes the next snapshot only when some row changed. A
    re-run with no new records changes nothing. Returns the snapshot number.
    """
    from cohortlens.sources.snapshots import latest_snapshot, write_snapshot

    rules = rg.broadcast_rules(registry)
    incoming = md.current_versions(md.parsed_versions(rules, records))
    version, current = latest_snapshot(spark, table_dir)
    if current is None:
        merged = incoming
    else:
        merged = md.current_versions(current.unionByName(incoming.select(*current.columns)))
    merged = merged.select(*md.CURRENT_COLUMNS)
    if current is not None:
        changed = merged.exceptAll(current.select(*md.CURRENT_COLUMNS)).limit(1).count()
        if not changed:
            return version
    return write_snapshot(merged, table_dir, (version or 0) + 1)


@dataclass
class ModelRun:
    """Outcome of the model build: data-test results and where the mart was stored."""

    not_null: list[dict]
    accepted_values: list[dict]
    mart_path: str

    @property
    def passed(self) -> bool:
        return all(r["passed"] for r in self.not_null) and not self.accepted_values


def run_differential_models(spark: SparkSession, data_dir: str, location: str | None = None) -> ModelRun:
    """Build the staged, log and mart models, run their data tests and publish them.

    ``stage_expression`` and ``log_expression`` become temporary views and the
    ranked mart ``differential_genes`` a stored table. A failing test is
    reported, never hidden, and does not stop the other tests.
    """
    from cohortlens.sources.sinks import publish_models

    build = CohortBuild.from_dir(spark, data_dir)
    out = location or scratch_path(spark, "models")
    publish_models(
        views={"stage_expression": build.staged, "log_expression": build.logged},
        tables={"differential_genes": build.mart},
        location=out,
    )
    mart = spark.read.parquet(f"{out}/differential_genes")
    not_null = [r.asDict() for r in qa.check_not_null(build.staged, build.logged, mart).collect()]
    accepted = [r.asDict() for r in qa.check_accepted_values(build.staged).collect()]
    for r in not_null:
        if not r["passed"]:
            log.warning("not_null failed: %s.%s has %d null rows", r["model"], r["column_name"], r["null_rows"])
    return ModelRun(not_null, accepted, f"{out}/differential_genes")


def write_heatmap_report(spark: SparkSession, data_dir: str, path: str, k: int = 30) -> None:
    """Write the heatmap as a wide headed CSV: one row per sample, one column per gene in id order."""
    from cohortlens.operators import decomposition as dc

    build = CohortBuild.from_dir(spark, data_dir)
    cells = dc.heatmap_matrix(build.log_cells, build.labels, build.top_genes(k))
    genes = sorted(r["gene_id"] for r in cells.select("gene_id").distinct().collect())
    wide = dc.wide_matrix(cells, ["row_pos", "sample_id", "response_label"], genes).orderBy("row_pos")
    write_csv(wide.drop("row_pos"), path, single_file=False)


def write_candidate_report(spark: SparkSession, data_dir: str, path: str, k: int = 5) -> None:
    """Write the top-k candidate genes with their box-plot numbers as a headed CSV."""
    from cohortlens.operators import summaries as sm

    build = CohortBuild.from_dir(spark, data_dir)
    write_csv(sm.candidate_report(build.logged, build.top_genes(k)).orderBy("rank", "response_label"), path)


def write_pca_report(spark: SparkSession, data_dir: str, path: str) -> list[float]:
    """Write labelled PC1/PC2 coordinates as a headed CSV; returns the explained-variance ratios."""
    from cohortlens.operators import decomposition as dc

    build = CohortBuild.from_dir(spark, data_dir)
    matrix = build.log_matrix()
    write_csv(dc.pca_coordinates(matrix, build.labels).orderBy("sample_id"), path, single_file=False)
    return [r["explained_variance_ratio"] for r in dc.pca_explained_variance(matrix).orderBy("component").collect()]


DRAFT_RULES = "draft_rules"


def run_study_onboarding(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> tuple[DataFrame, str]:
    """The onboarding report, and where the draft rules of studies without a rule are stored as registry rows."""
    build = CohortBuild.from_dir(spark, data_dir)
    known = ob.known_fields(build.rules, build.soft_records).persist()
    path = f"{output_dir or output_path(spark, 'onboarding', data_dir)}/{DRAFT_RULES}"
    write_parquet(ob.draft_rules(build.inputs.registry, build.rules, build.soft_records, known), path)
    return ob.onboarding_report(build.rules, known), path


def study_onboarding_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per study, the fields that hold responses and timepoints, after writing draft rules for new studies."""
    return run_study_onboarding(spark, data_dir)[0]


EARLIER_COHORT = "earlier_cohort"
DEFAULT_AS_OF = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)


def run_cohort_as_of(spark: SparkSession, data_dir: str, as_of: dt.datetime, output_dir: str | None = None) -> DataFrame:
    """The cohort from what had been fetched and loaded by ``as_of``, written as a table and read back."""
    raw = read_inputs(spark, data_dir)
    then = RawInputs(raw.registry, raw.soft_records.where(F.col("fetched_at") <= F.lit(as_of)), raw.workbook_cells.where(F.col("loaded_at") <= F.lit(as_of)))
    cohort = CohortBuild(then).cohort_rows
    path = f"{output_dir or output_path(spark, 'as-of', data_dir)}/{EARLIER_COHORT}"
    write_parquet(cohort, path)
    return spark.read.schema(cohort.schema).parquet(path)


def cohort_changes(spark: SparkSession, data_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Samples whose cohort rows have changed since ``as_of``, after writing the cohort of that time."""
    changes = mb.cohort_changes(run_cohort_as_of(spark, data_dir, as_of), CohortBuild.from_dir(spark, data_dir).cohort_rows)
    return lasting(changes, "cohort-changes")
