"""Quality counts over the cohort build, and the data tests of the staged tables.

The fourteen QC metrics come from the (small) parsed metadata and the annotated
rows. Those are first reduced to a row per sample and a row per gene in one
pass, so that distinct counts never shuffle the annotated rows themselves. They
carry two flags — ``long_once`` marks one copy of each long row (a key shared
by several samples repeats its rows), ``in_cohort`` marks cohort rows — so
the long-expression, annotated and cohort metrics need no second join.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.functions.metadata import BASELINE, RESPONSE_LABELS
from cohortlens.operators.cohort import JOIN_KEYS, MAX_BROADCAST_SAMPLES, META_COLUMNS
from cohortlens.session import broadcast_if_small

METRICS = [
    "parsed_metadata_rows",
    "parsed_metadata_unique_samples",
    "parsed_metadata_unique_expression_keys",
    "expression_long_rows",
    "expression_unique_expression_keys",
    "expression_unique_genes",
    "merged_rows",
    "merged_unique_samples",
    "merged_null_response_label_rows",
    "merged_null_timepoint_rows",
    "baseline_rows",
    "baseline_unique_samples",
    "baseline_unique_genes",
    "baseline_null_expression_rows",
]


def flagged_annotation(long: DataFrame, prepared: DataFrame, validation: DataFrame) -> DataFrame:
    """Annotated rows with ``long_once`` and ``in_cohort`` flags (see module notes)."""
    first = Window.partitionBy(*JOIN_KEYS).orderBy("sample_id")
    meta = (
        prepared.filter(F.col("expression_sample_key").isNotNull())
        .join(validation.select("dataset_accession", "passed"), "dataset_accession", "left")
        .select(
            *JOIN_KEYS,
            *META_COLUMNS,
            (F.row_number().over(first) == 1).alias("_first"),
            F.coalesce(F.col("passed"), F.lit(False)).alias("_passed"),
        )
    )
    joined = long.join(broadcast_if_small(meta, MAX_BROADCAST_SAMPLES), JOIN_KEYS, "left")
    in_cohort = (
        F.coalesce(F.col("_passed"), F.lit(False))
        & (F.col("timepoint") == BASELINE)
        & F.col("response_label").isin(*RESPONSE_LABELS)
        & F.col("expression").isNotNull()
    )
    return joined.select(
        "*",
        F.coalesce(F.col("_first"), F.lit(True)).alias("long_once"),
        F.coalesce(in_cohort, F.lit(False)).alias("in_cohort"),
    ).drop("_first", "_passed")


def _metadata_aggs(distinct: Callable[[str], Column] = F.count_distinct) -> list[Column]:
    return [
        F.count(F.lit(1)).alias("parsed_metadata_rows"),
        distinct("sample_id").alias("parsed_metadata_unique_samples"),
        distinct("expression_sample_key").alias("parsed_metadata_unique_expression_keys"),
    ]


def _row_aggs() -> list[Column]:
    cohort = F.col("in_cohort")
    return [
        F.count_if("long_once").alias("expression_long_rows"),
        F.count(F.lit(1)).alias("merged_rows"),
        F.count_if(F.col("response_label").isNull()).alias("merged_null_response_label_rows"),
        F.count_if(F.col("timepoint").isNull()).alias("merged_null_timepoint_rows"),
        F.count_if(cohort).alias("baseline_rows"),
        F.count_if(cohort & F.col("expression").isNull()).alias("baseline_null_expression_rows"),
    ]


ROW_COUNTS = [
    "expression_long_rows", "merged_rows", "merged_null_response_label_rows", "merged_null_timepoint_rows",
    "baseline_rows", "baseline_null_expression_rows",
]


def _long_counts(flagged: DataFrame, keys: list[str]) -> DataFrame:
    """Row counts, and distinct samples, keys and genes, from one pass over the annotated rows.

    Grouping sets reduce them to a row per sample and key and a row per gene
    before anything is shuffled.
    """
    names = ["expression_sample_key", "sample_id", "gene_id"]
    small = flagged.groupingSets([[*keys, *names[:2]], [*keys, names[2]]], *keys, *names).agg(
        *_row_aggs(), F.bool_or("in_cohort").alias("in_cohort"), (F.grouping("gene_id") == 1).alias("per_sample"))
    sample, gene, cohort = F.col("per_sample"), ~F.col("per_sample"), F.col("in_cohort")
    return small.groupBy(*keys).agg(
        *[F.coalesce(F.sum(F.when(sample, F.col(c))), F.lit(0)).alias(c) for c in ROW_COUNTS],
        F.count_distinct(F.when(sample, F.col("expression_sample_key"))).alias("expression_unique_expression_keys"),
        F.count_distinct(F.when(sample, F.col("sample_id"))).alias("merged_unique_samples"),
        F.count_distinct(F.when(sample & cohort, F.col("sample_id"))).alias("baseline_unique_samples"),
        F.count(F.when(gene, F.col("gene_id"))).alias("expression_unique_genes"),
        F.count(F.when(gene & cohort, F.col("gene_id"))).alias("baseline_unique_genes"),
    )


def _as_metric_rows(wide: DataFrame, keys: list[str], value_type: str, names: list[str] | None = None) -> DataFrame:
    names = names or METRICS
    stacked = wide.select(
        *keys,
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(METRICS.index(m) + 1).cast("bigint").alias("ord"), F.lit(m).alias("metric"),
                             F.col(m).cast(value_type).alias("value"))
                    for m in names
                ]
            )
        ).alias("m"),
    )
    return stacked.select(*keys, "m.ord", "m.metric", "m.value")


def qc_summary(prepared: DataFrame, flagged: DataFrame) -> DataFrame:
    """The fourteen QC counts, all studies pooled, as (ord, metric, value) rows."""
    return (
        _as_metric_rows(prepared.agg(*_metadata_aggs()), [], "bigint", METRICS[:3])
        .unionByName(_as_metric_rows(_long_counts(flagged, []), [], "bigint", METRICS[3:]))
    )


def approx_qc_summary(prepared: DataFrame, flagged: DataFrame) -> DataFrame:
    """The QC counts with distinct counts estimated by sketches, in one pass over the annotated rows."""

    def distinct(column: str | Column) -> Column:
        return F.approx_count_distinct(column, rsd=0.01)

    cohort = F.col("in_cohort")
    rows = flagged.agg(
        *_row_aggs(),
        distinct("expression_sample_key").alias("expression_unique_expression_keys"),
        distinct("gene_id").alias("expression_unique_genes"),
        distinct("sample_id").alias("merged_unique_samples"),
        distinct(F.when(cohort, F.col("sample_id"))).alias("baseline_unique_samples"),
        distinct(F.when(cohort, F.col("gene_id"))).alias("baseline_unique_genes"),
    )
    return _as_metric_rows(prepared.agg(*_metadata_aggs(distinct)), [], "double", METRICS[:3]).unionByName(
        _as_metric_rows(rows, [], "double", METRICS[3:])
    )


def study_qc_summary(rules: DataFrame, prepared: DataFrame, flagged: DataFrame) -> DataFrame:
    """The fourteen QC counts per registered study; a study absent from a table gets 0."""
    study = ["dataset_accession"]
    wide = rules.select(F.col("accession").alias("dataset_accession"))
    for counts in (prepared.groupBy(*study).agg(*_metadata_aggs()), _long_counts(flagged, study)):
        wide = wide.join(counts, study, "left")
    return _as_metric_rows(wide.na.fill(0, METRICS), study, "bigint")


def run_summary(prepared: DataFrame, flagged: DataFrame) -> DataFrame:
    """One row: sizes of the three written tables and the cohort's samples and genes."""
    names = {
        "parsed_metadata_rows": "parsed_metadata_rows",
        "expression_long_rows": "expression_long_rows",
        "baseline_rows": "baseline_rows",
        "baseline_unique_samples": "baseline_samples",
        "baseline_unique_genes": "baseline_genes",
    }
    return qc_summary(prepared, flagged).agg(
        *[F.max(F.when(F.col("metric") == m, F.col("value"))).alias(name) for m, name in names.items()]
    )


def sample_key_coverage(prepared: DataFrame, keys: DataFrame) -> DataFrame:
    """Per study: metadata keys, matrix keys, their overlap and samples without a key."""
    meta_keys = prepared.filter(F.col("expression_sample_key").isNotNull()).select(
        *JOIN_KEYS, F.lit(True).alias("in_meta"), F.lit(False).alias("in_matrix")
    )
    mat_keys = keys.select(*JOIN_KEYS, F.lit(False).alias("in_meta"), F.lit(True).alias("in_matrix"))
    per_key = meta_keys.unionByName(mat_keys).groupBy(*JOIN_KEYS).agg(
        F.bool_or("in_meta").alias("m"), F.bool_or("in_matrix").alias("x")
    )
    per_study = per_key.groupBy("dataset_accession").agg(
        F.count_if("m").alias("metadata_keys"),
        F.count_if("x").alias("matrix_keys"),
        F.count_if(F.col("m") & F.col("x")).alias("matched"),
        F.count_if(F.col("m") & ~F.col("x")).alias("metadata_only"),
        F.count_if(~F.col("m") & F.col("x")).alias("matrix_only"),
    )
    null_keys = prepared.groupBy("dataset_accession").agg(
        F.count_if(F.col("expression_sample_key").isNull()).alias("null_key_samples")
    )
    counts = ["metadata_keys", "matrix_keys", "matched", "metadata_only", "matrix_only", "null_key_samples"]
    return (
        per_study.join(null_keys, "dataset_accession", "full")
        .na.fill(0, counts)
        .select("dataset_accession", *[F.col(c).cast("bigint").alias(c) for c in counts])
    )


def study_gene_coverage(flagged: DataFrame) -> DataFrame:
    """Per study with long rows: workbooks, genes, valued cells and what reaches the cohort."""
    study, names = ["dataset_accession"], ["source_file", "sample_id", "gene_id"]
    small = flagged.groupingSets([[*study, *names[:2]], [*study, names[2]]], *study, *names).agg(
        F.count_if(F.col("long_once") & F.col("expression").isNotNull()).alias("valued_cells"),
        F.count_if("in_cohort").alias("cohort_rows"),
        (F.grouping("gene_id") == 1).alias("per_sample"),
    )
    sample, gene, cohort = F.col("per_sample"), ~F.col("per_sample"), F.col("cohort_rows") > 0
    return small.groupBy(*study).agg(
        F.count_distinct(F.when(sample, F.col("source_file"))).alias("workbooks"),
        F.count(F.when(gene, F.col("gene_id"))).alias("genes"),
        F.sum(F.when(sample, F.col("valued_cells"))).alias("valued_cells"),
        F.count_distinct(F.when(sample & cohort, F.col("sample_id"))).alias("cohort_samples"),
        F.count(F.when(gene & cohort, F.col("gene_id"))).alias("cohort_genes"),
        F.sum(F.when(sample, F.col("cohort_rows"))).alias("cohort_rows"),
    )


def check_not_null(staged: DataFrame, logged: DataFrame, mart: DataFrame) -> DataFrame:
    """The five not-null data tests with their violating row counts.

    Each test is a null count of one column; the three tables are tagged and
    unioned so that the five counts come from one aggregate, and a failing
    test never stops the others.
    """
    checks = [
        ("stage_expression", "gene_id"),
        ("stage_expression", "sample_id"),
        ("log_expression", "log2_expression"),
        ("differential_genes", "gene_id"),
        ("differential_genes", "abs_mean_diff"),
    ]
    sources = {"stage_expression": staged, "log_expression": logged, "differential_genes": mart}
    flags = None
    for model, df in sources.items():
        part = df.select(
            *[
                (F.col(col).isNull() if m == model else F.lit(False)).alias(f"_{i}")
                for i, (m, col) in enumerate(checks)
            ]
        )
        flags = part if flags is None else flags.unionByName(part)
    counts = flags.agg(*[F.count_if(f"_{i}").alias(f"_{i}") for i in range(len(checks))])
    rows = F.explode(
        F.array(
            *[
                F.struct(F.lit(model).alias("model"), F.lit(col).alias("column_name"),
                         F.col(f"_{i}").cast("bigint").alias("null_rows"))
                for i, (model, col) in enumerate(checks)
            ]
        )
    )
    return counts.select(rows.alias("r")).select("r.*").withColumn("passed", F.col("null_rows") == 0)


def check_accepted_values(staged: DataFrame, accepted: tuple[str, ...] = RESPONSE_LABELS) -> DataFrame:
    """Staged response labels outside the accepted values, with their row counts."""
    return (
        staged.filter(F.col("response_label").isNotNull() & ~F.col("response_label").isin(*accepted))
        .groupBy("response_label")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
