"""Per-sample and per-group summaries of the cohort, and box-plot numbers.

Quantiles are exact for groups of any size and interpolate linearly at
p * (n - 1) of the sorted values, as NumPy does. No task holds a group's values:
an approximate sketch brackets each quantile, and only the distinct values
inside the brackets are counted one by one (:func:`exact_quantiles`).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.operators.ranking import column_order, ordered_positions
from cohortlens.session import broadcast_if_small

QUARTILES = [0.25, 0.5, 0.75]
WHISKER_SPAN = 1.5
# The sketch's rank error is at most n / SKETCH_ACCURACY; brackets reach BRACKET
# of a group's ranks to either side, several times that error.
SKETCH_ACCURACY = 10_000
BRACKET = 5 / SKETCH_ACCURACY
# Size of the distinct-count sketches, as a power of two: a relative error of about 0.4 %.
SKETCH_BITS = 16
# Groups of gene and label are bounded by the gene universe; up to this many
# group rows are broadcast back to the values.
MAX_BROADCAST_GROUPS = 1_000_000
GROUP_KEYS = ["gene_id", "response_label"]
BOX_COLUMNS = ["n", "q1", "median", "q3", "whisker_low", "whisker_high", "n_outliers"]


def sample_labels(cohort: DataFrame) -> DataFrame:
    """Distinct sample and label pairs of the cohort, with the sample's study."""
    return cohort.filter(F.col("sample_id").isNotNull()).select(
        "sample_id", "response_label", "dataset_accession"
    ).distinct()


def response_counts(labels: DataFrame) -> DataFrame:
    """Samples per label, largest first (at most two labels, so one small window)."""
    counts = labels.groupBy("response_label").agg(F.count_distinct("sample_id").alias("samples"))
    w = Window.orderBy(F.col("samples").desc(), F.col("response_label").asc())
    return counts.withColumn("position", F.row_number().over(w).cast("bigint"))


def study_response_counts(cohort: DataFrame) -> DataFrame:
    """Samples per study and label."""
    return cohort.groupBy("dataset_accession", "response_label").agg(
        F.count_distinct("sample_id").alias("samples")
    )


def _summary_rows(cohort: DataFrame) -> DataFrame:
    return cohort.filter(F.col("sample_id").isNotNull() & F.col("response_label").isNotNull())


def sample_metrics(cohort: DataFrame, keys: list[str], n_genes: Column) -> DataFrame:
    """Per ``keys`` of a sample on raw values: genes, mean, exact median and share of zeros."""
    rows = _summary_rows(cohort)
    stats = rows.groupBy(*keys).agg(
        n_genes.alias("n_genes"),
        F.avg("expression").alias("mean_expression"),
        (F.count_if(F.col("expression") == 0) / F.count(F.lit(1))).alias("zero_fraction"),
    )
    medians = exact_quantiles(rows, keys, "expression", [0.5]).select(
        *keys, F.col("_q")[0].alias("median_expression")
    )
    return stats.join(medians, keys, "left").select(
        *keys, "n_genes", "mean_expression", "median_expression", "zero_fraction"
    )


def _sample_summary(cohort: DataFrame, n_genes: Column) -> DataFrame:
    per_sample = sample_metrics(cohort, ["sample_id", "response_label"], n_genes)
    return ordered_positions(per_sample, column_order("response_label", "sample_id"), "position")


def sample_summary(cohort: DataFrame) -> DataFrame:
    """Per sample on raw values: distinct genes, mean, exact median, share of zeros."""
    return _sample_summary(cohort, F.count_distinct("gene_id"))


def approx_sample_summary(cohort: DataFrame) -> DataFrame:
    """The sample summary with the distinct genes estimated by a sketch, which spares a shuffle of all pairs."""
    genes = F.hll_sketch_estimate(F.hll_sketch_agg("gene_id", F.lit(SKETCH_BITS)))
    return _sample_summary(cohort, F.coalesce(genes, F.lit(0)).cast("bigint"))


def _brackets(rows: DataFrame, keys: list[str], value: str, probs: list[float]) -> DataFrame:
    """Per group: its size ``n`` and in ``_edges`` a low and a high value around each quantile."""
    edges = [min(1.0, max(0.0, p + side)) for p in probs for side in (-BRACKET, BRACKET)]
    return rows.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"), F.percentile_approx(value, edges, SKETCH_ACCURACY).alias("_edges")
    )


def exact_quantiles(values: DataFrame, keys: list[str], value: str, probs: list[float]) -> DataFrame:
    """Per group of ``keys``: ``n`` non-null values and their exact quantiles ``_q``.

    The brackets cut a group's values into runs: one for each distinct value
    inside a bracket, and one for each stretch between brackets, of which the
    count and both ends are kept. A quantile's neighbours are values inside its
    bracket or the ends of the runs beside it. Groups without a value are absent.
    """
    rows = values.filter(F.col(value).isNotNull()).select(*keys, value)
    brackets = broadcast_if_small(_brackets(rows, keys, value, probs), MAX_BROADCAST_GROUPS)
    v, edges = F.col(value), F.col("_edges")
    inside, passed = F.lit(False), F.lit(0)
    for i in range(0, 2 * len(probs), 2):
        inside = inside | v.between(edges[i], edges[i + 1])
        passed = passed + (v >= edges[i]).cast("int") + (v > edges[i + 1]).cast("int")
    runs = rows.join(brackets, keys).groupBy(*keys, passed.alias("_stretch"), F.when(inside, v).alias("_value")).agg(
        F.first("n").alias("n"), F.count(F.lit(1)).alias("_count"), F.min(v).alias("_low"), F.max(v).alias("_high")
    )
    upto = Window.partitionBy(*keys).orderBy("_low").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    runs = runs.withColumn("_end", F.sum("_count").over(upto)).withColumn("_begin", F.col("_end") - F.col("_count"))

    def at(rank: Column) -> Column:
        holds = (F.col("_begin") <= rank) & (rank < F.col("_end"))
        end = F.when((rank == F.col("_begin")) | (F.col("_low") == F.col("_high")), F.col("_low")).when(
            rank == F.col("_end") - 1, F.col("_high")
        )
        lost = F.raise_error(F.lit("a quantile lies outside its bracket")).cast("double")
        return F.max(F.when(holds, F.when(end.isNotNull(), end).otherwise(lost)))

    places = [F.lit(p) * (F.col("n") - 1) for p in probs]
    found = runs.groupBy(*keys).agg(
        F.first("n").alias("n"),
        *[at(F.floor(h)).alias(f"_floor{i}") for i, h in enumerate(places)],
        *[at(F.ceil(h)).alias(f"_ceil{i}") for i, h in enumerate(places)],
    )
    return found.select(
        *keys, "n",
        F.array(*[_interpolate(F.col(f"_floor{i}"), F.col(f"_ceil{i}"), h) for i, h in enumerate(places)]).alias("_q"),
    )


def _interpolate(low: Column, high: Column, place: Column) -> Column:
    """The value at ``place`` between the values at the whole places below and above it."""
    share = place - F.floor(place)
    return F.when(low == high, low).otherwise((1 - share) * low + share * high)


def group_values(logged: DataFrame) -> DataFrame:
    """All non-null log2 values of each gene and label as a sorted list.

    The list is the output itself, so each group's values meet in one row.
    """
    return (
        logged.filter(F.col("log2_expression").isNotNull())
        .groupBy(*GROUP_KEYS)
        .agg(F.count(F.lit(1)).alias("n"), F.array_sort(F.collect_list("log2_expression")).alias("values"))
    )


def _box_from_quartiles(values: DataFrame, quartiles: DataFrame, keys: list[str], value: str) -> DataFrame:
    """Whiskers and outliers from given quartiles over the exact values.

    whisker_low = min(q1, smallest value >= q1 - 1.5 IQR) and whisker_high =
    max(q3, largest value <= q3 + 1.5 IQR). A value lies outside the whiskers
    exactly when it lies outside the fences, so one pass counts outliers.
    """
    iqr = F.col("q3") - F.col("q1")
    fenced = quartiles.select(
        *keys, "n", "q1", "median", "q3",
        (F.col("q1") - F.lit(WHISKER_SPAN) * iqr).alias("_lo"),
        (F.col("q3") + F.lit(WHISKER_SPAN) * iqr).alias("_hi"),
    )
    v = F.col(value)
    joined = values.join(broadcast_if_small(fenced, MAX_BROADCAST_GROUPS), keys)
    per_group = joined.groupBy(*keys).agg(
        F.first("n").alias("n"),
        F.first("q1").alias("q1"),
        F.first("median").alias("median"),
        F.first("q3").alias("q3"),
        F.min(F.when(v >= F.col("_lo"), v)).alias("_in_low"),
        F.max(F.when(v <= F.col("_hi"), v)).alias("_in_high"),
        (F.count_if(v < F.col("_lo")) + F.count_if(v > F.col("_hi"))).alias("n_outliers"),
    )
    return per_group.select(
        *keys,
        F.col("n").cast("bigint").alias("n"),
        "q1",
        "median",
        "q3",
        F.least("q1", "_in_low").alias("whisker_low"),
        F.greatest("q3", "_in_high").alias("whisker_high"),
        F.col("n_outliers").cast("bigint").alias("n_outliers"),
    )


def boxplot_stats(logged: DataFrame, keys: list[str] | None = None, value: str = "log2_expression") -> DataFrame:
    """Quartiles, whiskers and outlier count per gene and label, with exact quantiles."""
    keys = keys or GROUP_KEYS
    values = logged.filter(F.col(value).isNotNull()).select(*keys, value)
    q = exact_quantiles(values, keys, value, QUARTILES)
    quartiles = q.select(*keys, "n", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"),
                         F.col("_q")[2].alias("q3"))
    return _box_from_quartiles(values, quartiles, keys, value)


def candidate_report(logged: DataFrame, top: DataFrame) -> DataFrame:
    """Top-ranked genes with their box-plot numbers per label (top is a bounded top-k list)."""
    genes = F.broadcast(top.select("gene_id", "rank", "abs_mean_diff", "responder_mean", "non_responder_mean"))
    chosen = logged.join(genes.select("gene_id"), "gene_id", "left_semi")
    box = boxplot_stats(chosen)
    return box.join(genes, "gene_id").select(
        "gene_id", "rank", "abs_mean_diff", "responder_mean", "non_responder_mean", "response_label", *BOX_COLUMNS
    )
