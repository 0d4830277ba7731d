"""How far findings of the pooled cohort hold: across studies, within patients, and against unusual samples."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.functions.metadata import BASELINE, NON_RESPONDER, ON_TREATMENT, RESPONDER, RESPONSE_LABELS
from cohortlens.functions.numeric import log2p1
from cohortlens.operators.cohort import JOIN_KEYS, MAX_BROADCAST_SAMPLES
from cohortlens.operators.ranking import SCORE_DECIMALS, column_order, ordered_positions, score_order, sort_columns
from cohortlens.operators.summaries import MAX_BROADCAST_GROUPS, WHISKER_SPAN, exact_quantiles, sample_metrics
from cohortlens.session import broadcast_if_small

TOLERANCE = 1e-9
INFINITE = float("inf")
SAMPLE = ["dataset_accession", "sample_id"]
METRICS = ["n_genes", "mean_expression", "median_expression", "zero_fraction"]


def gene_rank_stability(logged: DataFrame) -> DataFrame:
    """The differential ranking with each study left out in turn, against the full one.

    The log rows are read once: sums per gene, study and label are taken off the
    gene's totals to give the means of each run. Infinite values are counted apart,
    as they could not be taken off. Runs times genes are ranked, each run by itself;
    the studies are as many as the registry has.
    """
    def sums(label: str) -> Column:
        value = F.when(F.col("response_label") == label, F.col("log2_expression"))
        infinite = value == INFINITE
        return F.struct(F.coalesce(F.sum(F.when(~infinite, value)), F.lit(0.0)).alias("total"), F.count(value).alias("n"), F.count_if(infinite).alias("infinite"))

    per_study = logged.groupBy("gene_id", "dataset_accession").agg(sums(RESPONDER).alias("r"), sums(NON_RESPONDER).alias("n"))
    studies = sorted(r[0] for r in logged.select("dataset_accession").distinct().collect())
    genes = per_study.groupBy("gene_id").agg(
        F.map_from_entries(F.collect_list(F.struct("dataset_accession", F.struct("r", "n")))).alias("own"),
        *[F.sum(f"{side}.{part}").alias(f"{side}_{part}") for side in "rn" for part in ("total", "n", "infinite")])
    runs = genes.withColumn("without", F.explode(F.array(F.lit(None).cast("string"), *map(F.lit, studies)))).withColumn(
        "left_out", F.when(F.col("without").isNotNull(), F.try_element_at("own", F.col("without"))))

    def mean(side: str) -> Column:
        total, n, infinite = (F.col(f"{side}_{part}") - F.coalesce(F.col("left_out")[side][part], F.lit(0)) for part in ("total", "n", "infinite"))
        return F.when(infinite > 0, F.lit(INFINITE)).when(n > 0, total / n)

    difference = F.col("responder_mean") - F.col("non_responder_mean")
    ranked = runs.select("gene_id", "without", mean("r").alias("responder_mean"), mean("n").alias("non_responder_mean")).where(difference.isNotNull()).select(
        "gene_id", "without", F.abs(difference).alias("abs_mean_diff"), F.when(F.abs(difference) <= TOLERANCE, 0.0).otherwise(F.signum(difference)).alias("sign"))
    by_score = Window.partitionBy("without").orderBy(*sort_columns(score_order("abs_mean_diff", "gene_id")))
    ranked = ranked.withColumn("rank", F.row_number().over(by_score).cast("bigint"))
    full, run = F.col("without").isNull(), F.col("without").isNotNull()
    score = F.col("abs_mean_diff")
    return ranked.groupBy("gene_id").agg(
        F.max(F.when(full, F.col("rank"))).alias("rank"), F.max(F.when(full, score)).alias("abs_mean_diff"), F.count_if(run).alias("runs"),
        F.min(F.when(run, F.col("rank"))).alias("best_rank"), F.max(F.when(run, F.col("rank"))).alias("worst_rank"),
        F.min(F.when(run, score)).alias("min_abs_mean_diff"),
        F.min_by("without", F.when(run, F.struct(F.round(score, SCORE_DECIMALS), "without"))).alias("weakest_without"),
        F.min(F.when(run, F.col("sign"))).alias("_low"), F.max(F.when(run, F.col("sign"))).alias("_high"), F.max(F.when(full, F.col("sign"))).alias("_sign"),
    ).where(F.col("rank").isNotNull()).withColumn("direction_kept", (F.col("_low") == F.col("_sign")) & (F.col("_high") == F.col("_sign"))).drop("_low", "_high", "_sign")


def patient_changes(long: DataFrame, prepared: DataFrame, validation: DataFrame) -> DataFrame:
    """Per patient and gene: mean log2 value at baseline and on treatment, in studies whose keys validate.

    A patient is a study and a patient label. Only baseline samples need a
    response label; ``low_label`` and ``high_label`` are the first and the last of them.
    """
    baseline = (F.col("timepoint") == BASELINE) & F.col("response_label").isin(*RESPONSE_LABELS)
    meta = prepared.where(F.col("expression_sample_key").isNotNull() & F.col("sample_id").isNotNull() & (baseline | (F.col("timepoint") == ON_TREATMENT))).join(
        validation.where("passed").select("dataset_accession"), "dataset_accession", "left_semi")
    meta = broadcast_if_small(meta.select(*JOIN_KEYS, "patient_label", "response_label", "timepoint"), MAX_BROADCAST_SAMPLES)
    rows = long.where("gene_id is not null and expression is not null").join(meta, JOIN_KEYS).withColumn("value", log2p1("expression"))
    before = F.col("timepoint") == BASELINE
    return rows.groupBy("dataset_accession", "patient_label", "gene_id").agg(
        F.avg(F.when(before, F.col("value"))).alias("baseline"), F.avg(F.when(~before, F.col("value"))).alias("on_treatment"),
        F.min(F.when(before, F.col("response_label"))).alias("low_label"), F.max(F.when(before, F.col("response_label"))).alias("high_label"))


def paired_treatment_change(changes: DataFrame) -> DataFrame:
    """Per gene and response label: how patients change from baseline to treatment, each weighing the same.

    Patients whose baseline rows carry both labels are left out, as are those
    without a value on either side. ``changes`` is read twice.
    """
    patient = ["dataset_accession", "patient_label"]
    labels = changes.groupBy(*patient).agg(F.min("low_label").alias("response_label"), F.max("high_label").alias("other")).where("response_label = other")
    pairs = changes.where("baseline is not null and on_treatment is not null").join(labels.drop("other"), patient)
    change = F.col("on_treatment") - F.col("baseline")
    return pairs.groupBy("gene_id", "response_label").agg(
        F.count(F.lit(1)).alias("patients"), F.avg("baseline").alias("mean_baseline"), F.avg("on_treatment").alias("mean_on_treatment"),
        F.avg(change).alias("mean_change"), F.stddev_samp(change).alias("std_change"))


def tpm_expression(cohort: DataFrame) -> DataFrame:
    """Every sample's expression as transcripts per million of its total, which no other sample influences.

    Negative, infinite and missing values take no part; repeated rows of a gene are averaged.
    """
    usable = cohort.where("sample_id is not null and gene_id is not null").where((F.col("expression") >= 0) & (F.col("expression") < INFINITE))
    genes = usable.groupBy(*SAMPLE, "gene_id").agg(F.first("response_label").alias("response_label"), F.avg("expression").alias("expression"))
    totals = broadcast_if_small(genes.groupBy(*SAMPLE).agg(F.sum("expression").alias("total")), MAX_BROADCAST_SAMPLES)
    tpm = F.when(F.col("total") > 0, F.col("expression") / F.col("total") * 1_000_000)
    return genes.join(totals, SAMPLE).select(*SAMPLE, "gene_id", "response_label", "expression", tpm.alias("tpm"), log2p1(tpm).alias("log2_tpm"))


def outlier_samples(cohort: DataFrame) -> DataFrame:
    """Samples whose gene count, mean, median or share of zeros lies outside the box-plot fences of their study.

    The metrics, one row per sample, are checkpointed: a mean computed again can
    differ in its last digits, and exact quantiles read their values several times.
    """
    keys = [*SAMPLE, "response_label"]
    metrics = sample_metrics(cohort, keys, F.count_distinct("gene_id")).select(*keys, *[F.col(m).cast("double").alias(m) for m in METRICS]).checkpoint()
    values = metrics.unpivot(keys, METRICS, "metric", "value")
    quartiles = exact_quantiles(values, ["dataset_accession", "metric"], "value", [0.25, 0.75])
    spread = (F.col("_q")[1] - F.col("_q")[0]) * WHISKER_SPAN
    fences = quartiles.select("dataset_accession", "metric", (F.col("_q")[0] - spread).alias("lower_limit"), (F.col("_q")[1] + spread).alias("upper_limit"))
    outside = (F.col("value") < F.col("lower_limit") - TOLERANCE) | (F.col("value") > F.col("upper_limit") + TOLERANCE)
    return values.join(fences, ["dataset_accession", "metric"]).where(outside).select(*keys, "metric", "value", "lower_limit", "upper_limit")


def gene_variance_sources(logged: DataFrame) -> DataFrame:
    """Each gene's variance over samples, split into studies, response labels within studies, and the rest.

    Sums of squares come from counts, means and variances per gene, study and
    label, so that the samples are grouped once.
    """
    finite = logged.where(F.abs("log2_expression") < INFINITE)
    samples = finite.groupBy("gene_id", *SAMPLE).agg(F.first("response_label").alias("response_label"), F.avg("log2_expression").alias("x"))
    groups = samples.groupBy("gene_id", "dataset_accession", "response_label").agg(
        F.count(F.lit(1)).alias("n"), F.avg("x").alias("g"), (F.var_pop("x") * F.count(F.lit(1))).alias("within"))

    def joined(parts: DataFrame, keys: list[str], mean: str, name: str) -> DataFrame:
        """Counts and means of groups of groups, and the squares between a group's parts."""
        total = F.sum("n")
        centre = F.sum(F.col("n") * F.col(mean)) / total
        listed = parts.groupBy(*keys).agg(total.alias("n"), centre.alias("m"), F.collect_list(F.struct(F.col("n"), F.col(mean).alias("v"))).alias("p"),
                                          *[F.sum(c).alias(c) for c in parts.columns if c in ("within", "labels")], F.count(F.lit(1)).alias("parts"))
        squares = F.aggregate("p", F.lit(0.0), lambda s, p: s + p["n"] * (p["v"] - F.col("m")) * (p["v"] - F.col("m")))
        return listed.withColumn(name, squares).drop("p")

    studies = joined(groups, ["gene_id", "dataset_accession"], "g", "labels").drop("parts").withColumnRenamed("m", "s")
    genes = joined(studies, ["gene_id"], "s", "studies").where("n >= 2")
    total = F.col("within") + F.col("labels") + F.col("studies")
    variance = total / (F.col("n") - 1)
    return genes.select("gene_id", F.col("n").alias("samples"), F.col("parts").alias("studies"), variance.alias("variance"),
                        *[F.when(variance >= TOLERANCE, F.col(c) / total).alias(name)
                          for c, name in (("studies", "study_share"), ("labels", "response_share"), ("within", "residual_share"))])


def ranked_group_values(logged: DataFrame) -> DataFrame:
    """Every log2 value with its place in its gene and label, from 1, the smallest first.

    One range sort numbers all values, and the first number of each group is taken
    off, so that a group of any size spreads over many tasks.
    """
    keys = ["gene_id", "response_label"]
    values = logged.where("log2_expression is not null").select(*keys, "sample_id", "dataset_accession", "log2_expression")
    placed = ordered_positions(values, column_order(*keys, "log2_expression", "dataset_accession", "sample_id"), "place")
    first = broadcast_if_small(placed.groupBy(*keys).agg(F.min("place").alias("first")), MAX_BROADCAST_GROUPS)
    return placed.join(first, keys).select(*keys, (F.col("place") - F.col("first") + 1).alias("position"), "log2_expression", "sample_id", "dataset_accession")
