"""Bringing new studies in: which metadata fields hold what is needed, and a first rule to read them.

A field's role shows in its values: those that some study's rule already maps to
a response label, or knows as a timepoint. What the rules know is configuration,
so it is broadcast to the fields after its size is checked.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.functions.metadata import BASELINE, ON_TREATMENT
from cohortlens.functions.soft import soft_fields
from cohortlens.functions.text import strip_ws
from cohortlens.operators.metadata import current_versions, parsed_versions
from cohortlens.operators.registry import MAX_BROADCAST_RULES
from cohortlens.session import broadcast_if_small

RESPONSE, TIMEPOINT = "response", "timepoint"
SAMPLE_ID_FIELD, TITLE_FIELD = "geo_accession", "title"


def rules_for_all(rules: DataFrame, soft_records: DataFrame) -> DataFrame:
    """The governing rules, and for every study without one a rule that reads nothing but sample ids and titles."""
    missing = soft_records.select("accession").distinct().join(rules.select("accession"), "accession", "left_anti")
    plain = missing.select("accession", F.lit(SAMPLE_ID_FIELD).alias("sample_id_field"), F.lit(TITLE_FIELD).alias("title_field"))
    filled = rules.unionByName(plain, allowMissingColumns=True)
    return filled.select(*[F.coalesce(F.col(f.name), F.array().cast(f.dataType)).alias(f.name) if f.dataType.typeName() == "array" else f.name
                           for f in rules.schema])


def known_values(rules: DataFrame) -> DataFrame:
    """Every value that some rule knows, by ``role``; responses with the ``label`` of the first rule that maps them."""
    responses = rules.select("rule_no", F.explode("response_mapping").alias("m")).groupBy("m.raw").agg(F.min_by("m.label", "rule_no").alias("label"))
    timepoints = rules.select(F.explode(F.concat("baseline_values", F.array(F.lit(BASELINE), F.lit(ON_TREATMENT)))).alias("value")).distinct()
    return responses.select(F.lit(RESPONSE).alias("role"), F.col("raw").alias("value"), "label").unionByName(
        timepoints.select(F.lit(TIMEPOINT).alias("role"), "value", F.lit(None).cast("string").alias("label")))


def known_fields(rules: DataFrame, soft_records: DataFrame) -> DataFrame:
    """One row per current record and field with a known value; ``unread`` where the study's rule finds none for the role."""
    versions = parsed_versions(rules_for_all(rules, soft_records), soft_records, keep_fields=True)
    fields = current_versions(versions, extra=["body"]).select(
        "dataset_accession", "sample_id", "response_raw", "timepoint_raw", F.explode(soft_fields("body")).alias("f")
    ).withColumn("value", strip_ws("f.value"))
    known = broadcast_if_small(known_values(rules), MAX_BROADCAST_RULES)
    unread = F.when(F.col("role") == RESPONSE, F.col("response_raw").isNull()).otherwise(F.col("timepoint_raw").isNull())
    return fields.join(known, "value").select("dataset_accession", "sample_id", "role", F.col("f.field").alias("field"), "value", "label", unread.alias("unread"))


def onboarding_report(rules: DataFrame, known: DataFrame) -> DataFrame:
    """Per study, role and field: whether the study's rule reads it, and how many records hold known values there.

    ``unread_samples`` are those for which the rule finds no value of the role at all.
    """
    counts = known.groupBy("dataset_accession", "role", "field").agg(
        F.count_distinct("sample_id").alias("samples"), F.count_distinct("value").alias("distinct_values"),
        F.count_distinct(F.when(F.col("unread"), F.col("sample_id"))).alias("unread_samples"))
    listed = rules.select(F.col("accession").alias("dataset_accession"), "response_fields", "timepoint_fields")
    names = F.when(F.col("role") == RESPONSE, F.col("response_fields")).otherwise(F.col("timepoint_fields"))
    return counts.join(listed, "dataset_accession", "left").select(
        "dataset_accession", "role", "field", F.col("response_fields").isNotNull().alias("registered"),
        F.coalesce(F.array_contains(names, F.col("field")), F.lit(False)).alias("listed"), "samples", "distinct_values", "unread_samples")


def draft_rules(registry: DataFrame, rules: DataFrame, soft_records: DataFrame, known: DataFrame) -> DataFrame:
    """A registry row for every study without one, numbered after the last rule, for review before it is used.

    Fields come in the order of how many records hold known values there. Values
    are mapped as other studies map them; the sheet and the gene column are those
    that most rules name.
    """
    new = soft_records.select("accession").distinct().join(rules.select("accession"), "accession", "left_anti")
    fields = known.groupBy(F.col("dataset_accession").alias("accession"), "role", "field").agg(
        F.count_distinct("sample_id").alias("n"), F.collect_set(F.struct(F.col("value").alias("raw"), "label")).alias("values"))

    def of(role: str, column: str) -> F.Column:
        return F.collect_list(F.when(F.col("role") == role, F.struct(-F.col("n"), "field", column)))

    found = fields.groupBy("accession").agg(of(RESPONSE, "values").alias("r"), of(TIMEPOINT, "values").alias("t"))
    usual = {r["c"]: r["v"] for r in rules.agg(F.mode("sheet_name", True).alias("sheet_name"), F.mode("gene_column", True).alias("gene_column"))
             .unpivot([], ["sheet_name", "gene_column"], "c", "v").collect()}
    last = F.lit(registry.agg(F.coalesce(F.max("rule_no"), F.lit(0))).first()[0])
    baseline = F.array_except(F.transform(F.flatten(F.array_sort("t")["values"]), lambda v: v["raw"]), F.array(F.lit(BASELINE), F.lit(ON_TREATMENT)))
    columns = {
        "rule_no": last + F.row_number().over(Window.orderBy("accession")),
        "sample_id_field": F.lit(SAMPLE_ID_FIELD), "title_field": F.lit(TITLE_FIELD),
        "response_fields": F.array_sort("r")["field"], "timepoint_fields": F.array_sort("t")["field"],
        "response_mapping": F.array_sort(F.array_distinct(F.flatten(F.col("r")["values"]))), "baseline_values": F.array_sort(baseline),
        **{c: F.lit(v) for c, v in usual.items()}, "updated_at": F.current_timestamp(),
    }
    return new.join(found, "accession", "left").select("accession", *[c.alias(n) for n, c in columns.items()]).select(
        *[F.col(f.name).cast(f.dataType).alias(f.name) for f in registry.schema])
