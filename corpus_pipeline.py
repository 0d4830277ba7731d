"""A training corpus from raw documents: filter, deduplicate, decontaminate and mix.

Every stage takes (spark, docs, data_dir) and returns the documents that it
keeps; the last returns them in training order. ``run`` writes the documents
between stages to the cluster's shared folder, from where the next stage reads them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm import contamination, mixing, quality, repeats, simhash
from cohortlens.llm.common import stored
from cohortlens.llm.queries import CURRICULUM, KEEP_QUALITY
from cohortlens.sources.tables import read_table


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts, trained on the labels of all of them."""
    model = quality.fit_quality(docs, read_table(spark, data_dir, "labels"))
    return quality.score_quality(docs, model, docs.columns).where(F.col("score") >= KEEP_QUALITY).select("doc.*")


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return simhash.drop_near_duplicates(docs, shingle=3, max_bits=3)


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, without the strings of 200 bytes that occur more than once."""
    return repeats.drop_repeats(docs, length=200).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return contamination.drop_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def mix_in_training_order(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents mixed to the curriculum's weights, a row per use, by training position."""
    return mixing.training_order(docs, CURRICULUM, share=1.5, most=2.0)


STAGES = [
    ("quality classifier", keep_good_quality),
    ("SimHash near-dedup", keep_one_of_near_duplicates),
    ("suffix-array dedup", remove_repeated_passages),
    ("benchmark decontamination", keep_uncontaminated),
    ("mixing sources to target weights", mix_in_training_order),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents stored under ``data_dir``."""
    docs = read_table(spark, data_dir, "documents")
    for number, (_, stage) in enumerate(STAGES[:-1], 1):
        docs = stored(stage(spark, docs, data_dir), f"corpus-{number}")
    # Files are not read back in their order, so the last stage's rows are returned as they are sorted.
    return STAGES[-1][1](spark, docs, data_dir)
