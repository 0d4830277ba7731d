"""Whether expression tells responders apart in studies that a model has never seen.

Each study's samples are scored by a discriminant fitted to all other studies. Its
weights need only counts, sums and sums of squares per gene, study and label, so one
pass over the values serves every model: a study's own sums are taken off the totals.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.functions.metadata import NON_RESPONDER, RESPONDER
from cohortlens.session import broadcast_if_small

SAMPLE = ["dataset_accession", "sample_id"]
SIDES = {"r": RESPONDER, "n": NON_RESPONDER}
PARTS = ["n", "total", "squares"]
INFINITE = float("inf")
MIN_VARIANCE = 1e-9
MAX_BROADCAST_WEIGHTS = 1_000_000


def sample_values(logged: DataFrame) -> DataFrame:
    """Mean finite log2 value ``x`` of each sample and gene with the sample's label; null without one."""
    finite = F.when(F.abs("log2_expression") < INFINITE, F.col("log2_expression"))
    return logged.groupBy("gene_id", *SAMPLE).agg(F.min("response_label").alias("response_label"), F.avg(finite).alias("x"))


def gene_weights(values: DataFrame, min_signal: float) -> DataFrame:
    """For each study and gene: the weight, middle and variance that all other studies give the gene.

    A gene's signal is the difference of its label means in standard errors. It is
    shrunk by ``min_signal``, and genes with less get no row.
    """
    def sums(side: str) -> list[Column]:
        x = F.when(F.col("response_label") == SIDES[side], F.col("x"))
        return [F.count(x).alias(f"{side}_n"), F.coalesce(F.sum(x), F.lit(0.0)).alias(f"{side}_total"), F.coalesce(F.sum(x * x), F.lit(0.0)).alias(f"{side}_squares")]

    names = [f"{side}_{part}" for side in SIDES for part in PARTS]
    own = values.groupBy("gene_id", "dataset_accession").agg(*sums("r"), *sums("n"))
    genes = own.groupBy("gene_id").agg(*(F.sum(c).alias(f"all_{c}") for c in names))
    others = own.join(genes, "gene_id").select("gene_id", "dataset_accession", *((F.col(f"all_{c}") - F.col(c)).alias(c) for c in names))
    others = others.where("r_n > 0 and n_n > 0 and r_n + n_n > 2").withColumns({s: F.try_divide(f"{s}_total", f"{s}_n") for s in SIDES})
    within = sum(F.col(f"{s}_squares") - F.col(f"{s}_total") * F.col(s) for s in SIDES)
    others = others.withColumn("variance", F.try_divide(within, F.col("r_n") + F.col("n_n") - 2)).where(F.col("variance") >= MIN_VARIANCE)
    error = F.sqrt(F.col("variance") * (F.try_divide(F.lit(1), "r_n") + F.try_divide(F.lit(1), "n_n")))
    signal = F.try_divide(F.col("r") - F.col("n"), error)
    shrunk = F.signum(signal) * (F.abs(signal) - min_signal)
    return others.where(F.abs(signal) > min_signal).select(
        "gene_id", "dataset_accession", F.try_divide(shrunk * error, "variance").alias("weight"), ((F.col("r") + F.col("n")) / 2).alias("middle"), "variance")


def response_prediction(logged: DataFrame, min_signal: float = 2.0) -> DataFrame:
    """Every cohort sample's likeness to a responder, from 0 to 1, by a model of all other studies.

    A gene that the sample or the other studies lack takes no part, and the evidence
    is measured against its spread, so that samples with few genes compare with
    others. A sample without any telling gene scores 0.5; the score is null where the
    other studies don't hold both labels. Neither a study's labels nor a sample's
    neighbours in its study influence a score.
    """
    values = sample_values(logged).persist(StorageLevel.MEMORY_AND_DISK)
    weights = broadcast_if_small(gene_weights(values, min_signal), MAX_BROADCAST_WEIGHTS)
    evidence = F.sum(F.col("weight") * (F.col("x") - F.col("middle"))) / F.sqrt(F.sum(F.col("weight") * F.col("weight") * F.col("variance")))
    scores = values.where("x is not null").join(weights, ["gene_id", "dataset_accession"]).groupBy(*SAMPLE).agg((1 / (1 + F.exp(-evidence))).alias("_score"))
    samples = values.groupBy(*SAMPLE).agg(F.min("response_label").alias("response_label"))
    studies = samples.groupBy("dataset_accession").agg(*(F.count_if(F.col("response_label") == label).alias(side) for side, label in SIDES.items()))
    totals = studies.agg(*(F.sum(side).alias(f"all_{side}") for side in SIDES))
    known = studies.join(F.broadcast(totals), F.lit(True)).select("dataset_accession", ((F.col("all_r") > F.col("r")) & (F.col("all_n") > F.col("n"))).alias("_known"))
    return samples.join(known, "dataset_accession").join(scores, SAMPLE, "left").select(
        *SAMPLE, "response_label", F.when(F.col("_known"), F.coalesce("_score", F.lit(0.5))).alias("score"))
