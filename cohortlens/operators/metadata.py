"""Sample metadata: SOFT records to parsed, keyed sample rows.

Every record version is parsed where it lies (array expressions, no shuffle);
the only shuffle picks each sample's current version, keyed by study and
sample id, with partial aggregation so a study of any size spreads evenly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.functions.metadata import (
    first_in_body,
    map_response,
    normalize_timepoint,
    sample_key,
)
from cohortlens.functions.soft import characteristics_values, lookup_field, soft_fields
from cohortlens.functions.text import normalize_text, strip_ws

RECORD_ID = ["source_file", "record_no", "fetched_at"]

PARSED_COLUMNS = [
    "dataset_accession",
    "sample_id",
    "response_raw",
    "response_label",
    "timepoint_raw",
    "timepoint",
]
PREPARED_COLUMNS = PARSED_COLUMNS + ["patient_label", "expression_sample_key"]
CURRENT_COLUMNS = PREPARED_COLUMNS + RECORD_ID


def sample_metadata_scan(soft_records: DataFrame) -> DataFrame:
    """One row per record version and field, characteristics named by position and tag.

    Identical repeated records count once.
    """
    versions = soft_records.dropDuplicates(RECORD_ID)
    return versions.select(
        "source_file", "record_no", "fetched_at", "accession", F.explode(soft_fields("body")).alias("f")
    ).select("source_file", "record_no", "fetched_at", "accession", F.col("f.field").alias("field"),
             F.col("f.value").alias("value"))


def parsed_versions(rules: DataFrame, soft_records: DataFrame, keep_fields: bool = False) -> DataFrame:
    """Every record version of a registered study, parsed by its study's rule.

    Only the fields the rule names are read, by regular expressions on the body
    (no per-line work). Versions whose sample id is blank or absent are left
    out. With ``keep_fields`` the body is carried along.
    """
    with_rule = soft_records.join(rules, "accession").select(
        F.col("accession").alias("dataset_accession"),
        *RECORD_ID,
        "body",
        characteristics_values("body").alias("_chars"),
        "sample_id_field",
        "title_field",
        "response_fields",
        "timepoint_fields",
        "response_mapping",
        "baseline_values",
    )
    chars = F.col("_chars")
    parsed = with_rule.select(
        "dataset_accession",
        normalize_text(lookup_field("body", chars, F.col("sample_id_field"))).alias("sample_id"),
        first_in_body("body", chars, "response_fields").alias("response_raw"),
        first_in_body("body", chars, "timepoint_fields").alias("timepoint_raw"),
        normalize_text(lookup_field("body", chars, F.col("title_field"))).alias("patient_label"),
        "response_mapping",
        "baseline_values",
        *RECORD_ID,
        *(["body"] if keep_fields else []),
    ).filter(F.col("sample_id").isNotNull())
    labelled = parsed.select(
        "dataset_accession",
        "sample_id",
        "response_raw",
        map_response("response_raw", "response_mapping").alias("response_label"),
        "timepoint_raw",
        normalize_timepoint("timepoint_raw", "baseline_values").alias("timepoint"),
        "patient_label",
        *RECORD_ID,
        *(["body"] if keep_fields else []),
    )
    return labelled.withColumn("expression_sample_key", sample_key("patient_label", "timepoint"))


def current_versions(versions: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Each sample's current version: greatest fetched_at, then source_file, then record_no."""
    payload = CURRENT_COLUMNS + (extra or [])
    ordering = F.struct("fetched_at", "source_file", "record_no")
    picked = versions.groupBy("dataset_accession", "sample_id").agg(
        F.max_by(F.struct(*[c for c in payload if c not in ("dataset_accession", "sample_id")]), ordering).alias("v")
    )
    return picked.select("dataset_accession", "sample_id", *[F.col(f"v.{c}").alias(c) for c in payload[2:]])


def current_sample_metadata(rules: DataFrame, soft_records: DataFrame) -> DataFrame:
    """One current row per study and sample with labels, key and the chosen record."""
    return current_versions(parsed_versions(rules, soft_records)).select(*CURRENT_COLUMNS)


def prepare_metadata(rules: DataFrame, soft_records: DataFrame) -> DataFrame:
    """Parsed metadata with the patient label and the sample's matrix column key."""
    return current_sample_metadata(rules, soft_records).select(*PREPARED_COLUMNS)


def parse_metadata(rules: DataFrame, soft_records: DataFrame) -> DataFrame:
    """The six parsed columns of each registered study's current sample records."""
    return current_sample_metadata(rules, soft_records).select(*PARSED_COLUMNS)


def current_fields(rules: DataFrame, soft_records: DataFrame) -> DataFrame:
    """The parsed fields of each sample's current record, one row per field."""
    current = current_versions(parsed_versions(rules, soft_records, keep_fields=True), extra=["body"])
    return current.select("dataset_accession", "sample_id", F.explode(soft_fields("body")).alias("f")).select(
        "dataset_accession", "sample_id", F.col("f.field").alias("field"), F.col("f.value").alias("value")
    )


def phenotype_table(rules: DataFrame, soft_records: DataFrame, fields: list[str] | None = None) -> DataFrame:
    """Wide phenotype table: one row per current sample, one string column per field.

    Without ``fields`` the columns are every field name found in the current
    records (a list bounded by the record layout, not by the number of samples).
    """
    long = current_fields(rules, soft_records)
    if fields is None:
        fields = sorted(r["field"] for r in long.select("field").distinct().collect())
    return long.groupBy("dataset_accession", "sample_id").pivot("field", fields).agg(F.first("value"))


def duplicate_sample_records(rules: DataFrame, soft_records: DataFrame) -> DataFrame:
    """Samples fetched in several record versions, and whether their raw responses differ."""
    versions = parsed_versions(rules, soft_records, keep_fields=True).dropDuplicates(
        ["dataset_accession", *RECORD_ID]
    )
    return (
        versions.groupBy("dataset_accession", "sample_id")
        .agg(
            F.count(F.lit(1)).alias("versions"),
            F.count_distinct("body").alias("distinct_bodies"),
            F.min("fetched_at").alias("first_fetched_at"),
            F.max("fetched_at").alias("last_fetched_at"),
            (
                F.count_distinct("response_raw")
                + F.max(F.col("response_raw").isNull().cast("int"))
            ).alias("_responses"),
        )
        .filter(F.col("versions") >= 2)
        .select(
            "dataset_accession",
            "sample_id",
            "versions",
            "distinct_bodies",
            "first_fetched_at",
            "last_fetched_at",
            (F.col("_responses") > 1).alias("response_changed"),
        )
    )


def metadata_field_profile(rules: DataFrame, soft_records: DataFrame) -> DataFrame:
    """Per study and field: current records carrying it, with a value, and distinct values."""
    fields = current_fields(rules, soft_records).withColumn("_v", F.nullif(strip_ws("value"), F.lit("")))
    return fields.groupBy("dataset_accession", "field").agg(
        F.count(F.lit(1)).alias("records"),
        F.count("_v").alias("non_blank"),
        F.count_distinct("_v").alias("distinct_values"),
    )


def response_value_profile(parsed: DataFrame) -> DataFrame:
    """Observed raw responses per study with sample counts and the mapped label."""
    return parsed.groupBy("dataset_accession", "response_raw").agg(
        F.count(F.lit(1)).alias("samples"),
        F.first("response_label", ignorenulls=True).alias("response_label"),
    ).withColumn("mapped", F.col("response_label").isNotNull())


def timepoint_profile(prepared: DataFrame) -> DataFrame:
    """Observed raw timepoints per study with the normalised value and keyed samples."""
    return prepared.groupBy("dataset_accession", "timepoint_raw").agg(
        F.count(F.lit(1)).alias("samples"),
        F.first("timepoint", ignorenulls=True).alias("timepoint"),
        F.count("expression_sample_key").alias("keyed"),
    )


def null_key_samples(prepared: DataFrame) -> DataFrame:
    """Samples without a matrix key, with the reason they have none."""
    reason = (
        F.when(F.col("patient_label").isNull(), F.lit("no_title"))
        .when(F.col("timepoint").isNull(), F.lit("no_timepoint"))
        .otherwise(F.lit("timepoint_not_keyed"))
    )
    return prepared.filter(F.col("expression_sample_key").isNull()).select(
        "dataset_accession", "sample_id", "patient_label", "timepoint_raw", "timepoint", reason.alias("reason")
    )
