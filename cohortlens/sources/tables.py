"""Reading the workload's stored tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

REGISTRY = "study_registry"
SOFT_RECORDS = "soft_records"
WORKBOOK_CELLS = "workbook_cells"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A Parquet table stored as ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


@dataclass(frozen=True)
class RawInputs:
    """The three raw inputs of a cohort build."""

    registry: DataFrame
    soft_records: DataFrame
    workbook_cells: DataFrame


def read_inputs(spark: SparkSession, data_dir: str) -> RawInputs:
    """Registry, metadata records and workbook cells stored under ``data_dir``."""
    return RawInputs(
        registry=read_table(spark, data_dir, REGISTRY),
        soft_records=read_table(spark, data_dir, SOFT_RECORDS),
        workbook_cells=read_table(spark, data_dir, WORKBOOK_CELLS),
    )
