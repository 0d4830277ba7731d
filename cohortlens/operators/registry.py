"""The study registry: one governing rule per accession."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.session import broadcast_if_small

RULE_FIELDS = [
    "rule_no",
    "accession",
    "sample_id_field",
    "title_field",
    "response_fields",
    "timepoint_fields",
    "response_mapping",
    "baseline_values",
    "sheet_name",
    "gene_column",
]

# The registry is configuration: one row per study, so a broadcast of it is
# checked against this many rows before it is hinted.
MAX_BROADCAST_RULES = 100_000


class UnknownStudyError(ValueError):
    """A job was asked for an accession that no registry rule names."""


def registry_rules(registry: DataFrame) -> DataFrame:
    """The governing rule of each accession: the one with the lowest ``rule_no``.

    Missing field lists and baseline values become empty arrays, so that a study
    without them yields null responses or passes timepoints through unchanged.
    """
    winners = registry.groupBy("accession").agg(
        F.min_by(F.struct(*[F.col(c) for c in RULE_FIELDS]), F.col("rule_no")).alias("r")
    )
    empty_strings = F.array().cast("array<string>")
    return winners.select(
        F.col("r.rule_no").alias("rule_no"),
        F.col("accession"),
        F.col("r.sample_id_field").alias("sample_id_field"),
        F.col("r.title_field").alias("title_field"),
        F.coalesce(F.col("r.response_fields"), empty_strings).alias("response_fields"),
        F.coalesce(F.col("r.timepoint_fields"), empty_strings).alias("timepoint_fields"),
        F.coalesce(
            F.col("r.response_mapping"), F.array().cast("array<struct<raw:string,label:string>>")
        ).alias("response_mapping"),
        F.coalesce(F.col("r.baseline_values"), empty_strings).alias("baseline_values"),
        F.col("r.sheet_name").alias("sheet_name"),
        F.col("r.gene_column").alias("gene_column"),
    )


def broadcast_rules(registry: DataFrame) -> DataFrame:
    """Governing rules, hinted for broadcast once their count is checked."""
    return broadcast_if_small(registry_rules(registry), MAX_BROADCAST_RULES)


def registry_lookup(registry: DataFrame, soft_records: DataFrame, workbook_cells: DataFrame) -> DataFrame:
    """Every accession seen in the registry or the data, with its governing rule.

    ``rule_no`` is null and ``known`` false for a study no rule covers;
    ``metadata_records`` counts distinct record versions and ``workbooks``
    distinct workbook files.
    """
    rules = registry.groupBy("accession").agg(
        F.min("rule_no").alias("rule_no"), F.count(F.lit(1)).alias("rules")
    )
    records = (
        soft_records.select("accession", "source_file", "record_no", "fetched_at")
        .distinct()
        .groupBy("accession")
        .agg(F.count(F.lit(1)).alias("metadata_records"))
    )
    workbooks = (
        workbook_cells.select("accession", "source_file")
        .distinct()
        .groupBy("accession")
        .agg(F.count(F.lit(1)).alias("workbooks"))
    )
    zero = F.lit(0).cast("bigint")
    parts = (
        rules.select("accession", "rule_no", "rules", zero.alias("metadata_records"), zero.alias("workbooks"))
        .unionByName(
            records.select(
                "accession", F.lit(None).cast("bigint").alias("rule_no"), zero.alias("rules"), "metadata_records",
                zero.alias("workbooks"),
            )
        )
        .unionByName(
            workbooks.select(
                "accession", F.lit(None).cast("bigint").alias("rule_no"), zero.alias("rules"),
                zero.alias("metadata_records"), "workbooks",
            )
        )
    )
    return (
        parts.groupBy("accession")
        .agg(
            F.min("rule_no").alias("rule_no"),
            F.sum("rules").cast("bigint").alias("rules"),
            F.sum("metadata_records").cast("bigint").alias("metadata_records"),
            F.sum("workbooks").cast("bigint").alias("workbooks"),
        )
        .withColumn("known", F.col("rule_no").isNotNull())
    )


def require_known(rules: DataFrame, accession: str) -> None:
    """Raise :class:`UnknownStudyError` unless a rule names ``accession``."""
    if rules.filter(F.col("accession") == accession).limit(1).count() == 0:
        raise UnknownStudyError(f"no registry rule names accession {accession!r}")
