"""A table kept as numbered snapshots in one Parquet folder, partitioned by snapshot.

Writing snapshot n replaces only partition ``snapshot=n`` (dynamic partition
overwrite), so writing the same snapshot again, for instance when a stream
re-runs a batch after a failure, gives the same table. Readers take the
highest snapshot; partition pruning keeps them from reading older ones.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SNAPSHOT = "snapshot"


def write_snapshot(df: DataFrame, table_dir: str, number: int, partition_by: list[str] | None = None) -> int:
    """Write ``df`` as snapshot ``number`` of the table; returns the number."""
    (
        df.withColumn(SNAPSHOT, F.lit(number).cast("bigint"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(SNAPSHOT, *(partition_by or []))
        .parquet(table_dir)
    )
    return number


def latest_snapshot(spark: SparkSession, table_dir: str) -> tuple[int | None, DataFrame | None]:
    """The highest snapshot number and its rows, or (None, None) for a new table."""
    try:
        table = spark.read.parquet(table_dir)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None, None
    number = table.agg(F.max(SNAPSHOT)).first()[0]
    if number is None:
        return None, None
    return int(number), table.filter(F.col(SNAPSHOT) == number).drop(SNAPSHOT)


def read_latest(spark: SparkSession, table_dir: str) -> DataFrame | None:
    """Rows of the highest snapshot (None for a table not yet written)."""
    return latest_snapshot(spark, table_dir)[1]
