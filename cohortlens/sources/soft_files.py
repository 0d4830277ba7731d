"""SOFT family files (plain or gzipped text) to one row per sample record.

A family file is a sequence of entities, each opened by a line starting with
``^`` (``^DATABASE``, ``^SERIES``, ``^PLATFORM``, ``^SAMPLE``...). Spark's text
source splits the files at ``\\n^`` so each row is one entity; gzipped files
are decompressed by the reader, one task per file, and plain files split
like any text file. Only ``^SAMPLE`` entities are kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

ENTITY_SEPARATOR = "\n^"
SAMPLE_ENTITY = "^SAMPLE"
# Study accession in the name of a family file or of the folder that holds its parts, e.g. GSX562420_family_p000.soft.gz.
ACCESSION_IN_NAME = r"([A-Za-z]+[0-9]+)_family"


def read_soft_family_files(spark: SparkSession, path: str) -> DataFrame:
    """Sample records of the SOFT family files under ``path`` (a folder or glob).

    Columns: source_file (the file's path), record_no (position of the record
    among the file's samples, from 0), accession (from the name of the file or its folder),
    fetched_at (the file's modification time) and body (the record's text).
    """
    raw = (
        spark.read.option("lineSep", ENTITY_SEPARATOR)
        .option("recursiveFileLookup", "true")
        .text(path)
        .select(
            "value",
            F.col("_metadata.file_path").alias("source_file"),
            F.col("_metadata.file_modification_time").alias("fetched_at"),
            F.monotonically_increasing_id().alias("_pos"),
        )
    )
    text = F.when(F.col("value").startswith("^"), F.col("value")).otherwise(F.concat(F.lit("^"), F.col("value")))
    body = F.regexp_replace(text, r"\n+\z", "")
    samples = raw.select("source_file", "fetched_at", "_pos", body.alias("body")).filter(
        F.col("body").startswith(SAMPLE_ENTITY)
    )
    in_file = Window.partitionBy("source_file").orderBy("_pos")
    return samples.select(
        "source_file",
        (F.row_number().over(in_file) - 1).cast("int").alias("record_no"),
        F.regexp_extract("source_file", ACCESSION_IN_NAME, 1).alias("accession"),
        "fetched_at",
        "body",
    )
