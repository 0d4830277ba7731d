"""Who is in the cohort: how labels changed over time, why samples are left out, and what a date changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.functions.metadata import BASELINE, RESPONSE_LABELS
from cohortlens.operators.cohort import COHORT_COLUMNS
from cohortlens.operators.metadata import PREPARED_COLUMNS, current_versions, parsed_versions
from cohortlens.operators.onboarding import rules_for_all

SAMPLE = ["dataset_accession", "sample_id"]


def sample_metadata_history(rules: DataFrame, soft_records: DataFrame) -> DataFrame:
    """The periods in which a sample's parsed metadata stayed the same, from one fetch to the next change.

    Of the records fetched at one time the last one counts, by file and position.
    Values that return after a change begin a new period; the open one has no
    ``valid_to``.
    """
    versions = parsed_versions(rules, soft_records)
    payload = [c for c in PREPARED_COLUMNS if c not in SAMPLE]
    fetched = versions.groupBy(*SAMPLE, "fetched_at").agg(F.max_by(F.struct(*payload), F.struct("source_file", "record_no")).alias("v"))
    in_time = Window.partitionBy(*SAMPLE).orderBy("fetched_at")
    changed = F.lag("fetched_at").over(in_time).isNull() | ~F.lag("v").over(in_time).eqNullSafe(F.col("v"))
    periods = fetched.withColumn("changed", changed).withColumn("period", F.count_if("changed").over(in_time))
    spans = periods.groupBy(*SAMPLE, "period").agg(F.first("v").alias("v"), F.min("fetched_at").alias("valid_from"), F.count(F.lit(1)).alias("versions"))
    valid_to = F.lead("valid_from").over(Window.partitionBy(*SAMPLE).orderBy("period"))
    return spans.select(*SAMPLE, "v.*", "valid_from", valid_to.alias("valid_to"), "versions").select(*PREPARED_COLUMNS, "valid_from", "valid_to", "versions")


def sample_attrition(rules: DataFrame, soft_records: DataFrame, unmatched: DataFrame, validation: DataFrame, cohort: DataFrame) -> DataFrame:
    """Every fetched sample with its cohort rows, or the first reason why it has none."""
    samples = current_versions(parsed_versions(rules_for_all(rules, soft_records), soft_records))
    facts = (
        samples.join(rules.select(F.col("accession").alias("dataset_accession"), F.lit(True).alias("ruled")), "dataset_accession", "left")
        .join(unmatched.select(*SAMPLE, F.lit(True).alias("unmatched")).distinct(), SAMPLE, "left")
        .join(validation.select("dataset_accession", "passed"), "dataset_accession", "left")
        .join(cohort.groupBy(*SAMPLE).agg(F.count(F.lit(1)).alias("rows")), SAMPLE, "left")
    )
    outcome = (
        F.when(F.col("ruled").isNull(), "no_rule")
        .when(F.col("expression_sample_key").isNull(), "no_key")
        .when(F.col("unmatched"), "key_not_in_matrix")
        .when(~F.col("passed"), "study_failed")
        .when(~F.col("timepoint").eqNullSafe(F.lit(BASELINE)), "not_baseline")
        .when(~F.coalesce(F.col("response_label").isin(*RESPONSE_LABELS), F.lit(False)), "no_label")
        .when(F.col("rows").isNull(), "no_value")
        .otherwise("in_cohort")
    )
    return facts.select(*SAMPLE, outcome.alias("outcome"), F.coalesce("rows", F.lit(0)).cast("bigint").alias("cohort_rows"))


def _sample_content(cohort: DataFrame, when: str) -> DataFrame:
    """Per sample its label, its number of rows, and two sums of row hashes that tell equal rows in any order."""
    row = [F.col(c) for c in COHORT_COLUMNS]
    return cohort.groupBy(*SAMPLE).agg(
        F.max("response_label").alias(f"label_{when}"), F.count(F.lit(1)).alias(f"rows_{when}"),
        F.struct(*[F.sum(F.xxhash64(F.lit(salt), *row).cast("decimal(38,0)")).alias(f"s{salt}") for salt in (1, 2)]).alias(f"content_{when}"))


def cohort_changes(earlier: DataFrame, today: DataFrame) -> DataFrame:
    """Samples whose rows differ between two cohorts in any column or in number."""
    both = _sample_content(earlier, "then").join(_sample_content(today, "now"), SAMPLE, "full")
    rows = [F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("rows_then", "rows_now")]
    return both.where(~F.col("content_then").eqNullSafe(F.col("content_now"))).select(*SAMPLE, "label_then", "label_now", *rows)
