"""Joining long expression rows to sample metadata, key validation and the cohort.

Keys are matched within a study: the join is on (dataset_accession,
expression_sample_key), because patient labels restart in every study. The
metadata side is one row per sample; it is broadcast only after its row count
is checked, otherwise both sides shuffle on the study and key (adaptive
execution splits a skewed key).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.functions.metadata import BASELINE, RESPONSE_LABELS
from cohortlens.functions.numeric import log2p1
from cohortlens.session import broadcast_if_small

JOIN_KEYS = ["dataset_accession", "expression_sample_key"]
META_COLUMNS = ["sample_id", "patient_label", "response_label", "timepoint"]
ANNOTATED_COLUMNS = [
    "source_file",
    "row_idx",
    "col_idx",
    "gene_id",
    "expression_sample_key",
    "expression",
    "sample_id",
    "patient_label",
    "response_label",
    "timepoint",
    "dataset_accession",
]
COHORT_COLUMNS = [
    "gene_id",
    "expression_sample_key",
    "expression",
    "sample_id",
    "patient_label",
    "response_label",
    "timepoint",
    "dataset_accession",
]
STAGED_COLUMNS = ["gene_id", "sample_id", "expression", "response_label", "timepoint", "dataset_accession"]
LOG_COLUMNS = ["gene_id", "sample_id", "expression", "log2_expression", "response_label", "timepoint", "dataset_accession"]

# Sample metadata is one row per sample; up to this many rows it is broadcast.
MAX_BROADCAST_SAMPLES = 2_000_000


class UnmatchedKeysError(ValueError):
    """Metadata sample keys are missing from the study's expression matrix."""

    def __init__(self, accession: str, pairs: list[tuple[str, str]], total: int):
        self.accession = accession
        self.pairs = pairs
        self.total = total
        shown = ", ".join(f"({s}, {k})" for s, k in pairs)
        more = "" if total <= len(pairs) else f" and {total - len(pairs)} more"
        super().__init__(f"{accession}: {total} metadata sample keys missing from the matrix: {shown}{more}")


def _keyed_metadata(prepared: DataFrame) -> DataFrame:
    meta = prepared.filter(F.col("expression_sample_key").isNotNull()).select(*JOIN_KEYS, *META_COLUMNS)
    return broadcast_if_small(meta, MAX_BROADCAST_SAMPLES)


def annotate_expression(long: DataFrame, prepared: DataFrame) -> DataFrame:
    """Left join of long rows to sample metadata on study and key.

    Matrix columns without metadata survive with null metadata; a key held by
    several samples multiplies its rows.
    """
    return long.join(_keyed_metadata(prepared), JOIN_KEYS, "left").select(*ANNOTATED_COLUMNS)


def unmatched_keys(prepared: DataFrame, keys: DataFrame) -> DataFrame:
    """Samples whose key heads no column of a readable workbook of their study."""
    return (
        prepared.filter(F.col("expression_sample_key").isNotNull())
        .join(keys, JOIN_KEYS, "left_anti")
        .select("dataset_accession", "sample_id", "expression_sample_key")
    )


def validate_join_keys(prepared: DataFrame, keys: DataFrame) -> DataFrame:
    """Per study: samples without a key, with one, and with one missing from the matrix."""
    flagged = prepared.join(
        keys.withColumn("_in_matrix", F.lit(True)), JOIN_KEYS, "left"
    )
    return (
        flagged.groupBy("dataset_accession")
        .agg(
            F.count_if(F.col("expression_sample_key").isNull()).alias("none_key_count"),
            F.count_if(F.col("expression_sample_key").isNotNull()).alias("valid_key_count"),
            F.count_if(F.col("expression_sample_key").isNotNull() & F.col("_in_matrix").isNull()).alias(
                "unmatched_count"
            ),
        )
        .withColumn("passed", F.col("unmatched_count") == 0)
    )


def cohort_metadata(prepared: DataFrame, validation: DataFrame) -> DataFrame:
    """Metadata rows that can enter the cohort: baseline, labelled, in a passing study."""
    passing = validation.filter("passed").select("dataset_accession")
    return (
        prepared.filter(
            (F.col("timepoint") == BASELINE)
            & F.col("response_label").isin(*RESPONSE_LABELS)
            & F.col("expression_sample_key").isNotNull()
        )
        .join(passing, "dataset_accession", "left_semi")
    )


def baseline_cohort(long: DataFrame, prepared: DataFrame, validation: DataFrame) -> DataFrame:
    """Annotated rows that are baseline, labelled, valued and from a validated study.

    The cohort's filters reject null metadata, so the left join of
    :func:`annotate_expression` becomes an inner join to the eligible samples.
    """
    meta = broadcast_if_small(
        cohort_metadata(prepared, validation).select(*JOIN_KEYS, *META_COLUMNS), MAX_BROADCAST_SAMPLES
    )
    return long.filter(F.col("expression").isNotNull()).join(meta, JOIN_KEYS).select(*COHORT_COLUMNS)


def stage_expression(cohort: DataFrame) -> DataFrame:
    """Typed staging rows: cohort rows with a gene, a sample and a value."""
    return cohort.filter(
        F.col("gene_id").isNotNull() & F.col("sample_id").isNotNull() & F.col("expression").isNotNull()
    ).select(*STAGED_COLUMNS)


def log_expression(staged: DataFrame) -> DataFrame:
    """Staged baseline, labelled rows with ``log2(expression + 1)``; null where x <= -1."""
    return staged.filter(
        (F.col("timepoint") == BASELINE) & F.col("response_label").isin(*RESPONSE_LABELS)
    ).select(
        "gene_id",
        "sample_id",
        "expression",
        log2p1("expression").alias("log2_expression"),
        "response_label",
        "timepoint",
        "dataset_accession",
    )


def check_unmatched(unmatched: DataFrame, accession: str) -> None:
    """Raise :class:`UnmatchedKeysError` listing a study's unmatched (sample, key) pairs."""
    own = unmatched.filter(F.col("dataset_accession") == accession)
    pairs = [(r["sample_id"], r["expression_sample_key"]) for r in own.orderBy("sample_id").collect()]
    if pairs:
        raise UnmatchedKeysError(accession, pairs, len(pairs))
