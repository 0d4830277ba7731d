"""Per-gene group statistics and the responder / non-responder contrast.

Studies pool: the study is not a grouping key unless asked for. The contrast
is one aggregation per gene with two conditional means, not a self-join of
two filtered statistics tables, so the log rows are read and shuffled once
(partial aggregates only).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.functions.metadata import NON_RESPONDER, RESPONDER
from cohortlens.functions.numeric import abs_difference
from cohortlens.operators.ranking import ordered_positions, score_order, sort_columns, top_k

MART_COLUMNS = ["gene_id", "responder_mean", "non_responder_mean", "abs_mean_diff"]


def gene_group_stats(logged: DataFrame) -> DataFrame:
    """Per gene and label: distinct samples, mean and sample deviation of log2 values."""
    return logged.groupBy("gene_id", "response_label").agg(
        F.count_distinct("sample_id").alias("sample_count"),
        F.avg("log2_expression").alias("mean_log2_expression"),
        F.stddev_samp("log2_expression").alias("std_log2_expression"),
    )


def group_contrast(stats: DataFrame) -> DataFrame:
    """Responder and non-responder statistics side by side for genes seen in both groups."""
    r = F.col("response_label") == RESPONDER
    n = F.col("response_label") == NON_RESPONDER
    per_gene = stats.groupBy("gene_id").agg(
        F.count_if(r).alias("_r"),
        F.count_if(n).alias("_n"),
        F.max(F.when(r, F.col("sample_count"))).alias("responder_count"),
        F.max(F.when(n, F.col("sample_count"))).alias("non_responder_count"),
        F.max(F.when(r, F.col("mean_log2_expression"))).alias("responder_mean"),
        F.max(F.when(n, F.col("mean_log2_expression"))).alias("non_responder_mean"),
    )
    return per_gene.filter((F.col("_r") > 0) & (F.col("_n") > 0)).select(
        "gene_id",
        "responder_count",
        "non_responder_count",
        "responder_mean",
        "non_responder_mean",
        abs_difference("responder_mean", "non_responder_mean").alias("abs_mean_diff"),
    )


def gene_means(logged: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Responder and non-responder means per gene (and ``by``), genes with both only."""
    keys = (by or []) + ["gene_id"]
    means = logged.groupBy(*keys).agg(
        F.avg(F.when(F.col("response_label") == RESPONDER, F.col("log2_expression"))).alias("responder_mean"),
        F.avg(F.when(F.col("response_label") == NON_RESPONDER, F.col("log2_expression"))).alias(
            "non_responder_mean"
        ),
    )
    return means.filter(F.col("responder_mean").isNotNull() & F.col("non_responder_mean").isNotNull()).select(
        *keys,
        "responder_mean",
        "non_responder_mean",
        abs_difference("responder_mean", "non_responder_mean").alias("abs_mean_diff"),
    )


def differential_genes(logged: DataFrame) -> DataFrame:
    """Every gene measured in both groups, ranked by absolute difference of group means."""
    return ordered_positions(gene_means(logged), score_order("abs_mean_diff", "gene_id"), "rank")


def top_differential_genes(logged: DataFrame, k: int = 30) -> DataFrame:
    """The k genes with the largest absolute mean difference, ranked 1..k."""
    return top_k(gene_means(logged), score_order("abs_mean_diff", "gene_id"), k)


def per_study_differential_genes(logged: DataFrame) -> DataFrame:
    """The differential ranking computed within each study.

    The window is per study; a study holds at most one row per gene.
    """
    means = gene_means(logged, by=["dataset_accession"])
    w = Window.partitionBy("dataset_accession").orderBy(*sort_columns(score_order("abs_mean_diff", "gene_id")))
    return means.withColumn("rank", F.row_number().over(w).cast("bigint"))


def select_genes(logged: DataFrame, genes: DataFrame) -> DataFrame:
    """Log rows restricted to a ranked gene list (a top-k list: its size is bounded by k)."""
    return logged.join(F.broadcast(genes.select("gene_id", "rank")), "gene_id").select(
        "gene_id", "rank", "sample_id", "log2_expression", "response_label", "dataset_accession"
    )
