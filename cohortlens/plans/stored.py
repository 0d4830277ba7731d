"""A stored cohort: the table that analyses start from, instead of the raw cells.

The cohort is written once, with its log2 values, in buckets by gene. Statistics
per gene then read each bucket where it lies, without a shuffle, and no analysis
decodes a workbook again. The table can be opened by any later session.
"""

from __future__ import annotations

import hashlib
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from cohortlens.functions.numeric import log2p1
from cohortlens.operators import cohort as co
from cohortlens.plans.build import CohortBuild
from cohortlens.sources.sinks import write_parquet
from cohortlens.sources.tables import RawInputs

ROWS, LAYOUT = "rows", "layout"
# A bucket is one task's share of a gene query.
ROWS_PER_BUCKET = 5_000_000
MAX_BUCKETS = 4096


class StoredCohort(CohortBuild):
    """The analyses of a cohort build, over a stored cohort table."""

    def __init__(self, table: DataFrame):
        super().__init__(inputs=None)
        self.table = table

    @property
    def inputs(self) -> RawInputs:
        raise ValueError("a stored cohort holds no raw inputs; start this query from the data folder")

    @inputs.setter
    def inputs(self, value: RawInputs | None) -> None:
        pass

    @cached_property
    def cohort_rows(self) -> DataFrame:
        return self.table.select(*co.COHORT_COLUMNS)

    @cached_property
    def cohort(self) -> DataFrame:
        return self.cohort_rows

    @cached_property
    def logged(self) -> DataFrame:
        """The stored log2 rows: those with a gene and a sample."""
        return self.table.where("gene_id is not null and sample_id is not null and expression is not null").select(*co.LOG_COLUMNS)


def _table_name(path: str) -> str:
    return f"cohort_{hashlib.md5(path.encode()).hexdigest()}"


def store_cohort(cohort: DataFrame, path: str, buckets: int | None = None) -> StoredCohort:
    """Write cohort rows under ``path``, replacing a cohort stored there, and open them.

    Without ``buckets``, their number follows the number of rows.
    """
    spark = cohort.sparkSession
    n = buckets or min(MAX_BUCKETS, cohort.count() // ROWS_PER_BUCKET + 8)
    rows = cohort.select(*co.COHORT_COLUMNS, log2p1("expression").alias("log2_expression"))
    (rows.repartition(n, "gene_id").write.mode("overwrite").bucketBy(n, "gene_id").sortBy("gene_id")
     .option("path", f"{path}/{ROWS}").saveAsTable(_table_name(path)))
    write_parquet(spark.createDataFrame([(n, ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema))],
                                        "buckets int, columns string"), f"{path}/{LAYOUT}")
    return open_cohort(spark, path)


def open_cohort(spark: SparkSession, path: str) -> StoredCohort:
    """The cohort stored under ``path``, also by an earlier session."""
    layout = spark.read.parquet(f"{path}/{LAYOUT}").first()
    name = _table_name(path)
    location = f"{path}/{ROWS}".replace("'", "\\'")
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({layout['columns']}) USING parquet "
              f"CLUSTERED BY (gene_id) SORTED BY (gene_id) INTO {layout['buckets']} BUCKETS LOCATION '{location}'")
    spark.catalog.refreshTable(name)
    return StoredCohort(spark.table(name))
