"""Keeping the published tables current while metadata records and workbook cells stream in.

One Structured Streaming query reads both file sources (metadata records and
decoded workbook cells, each a folder of Parquet files), unions them into one
envelope and hands every micro-batch to ``foreachBatch``, which only works on
what has arrived:

1. the batch's rows land in two landing tables, from where they are then read:
   a task so reads file splits of bounded size, however large the batch is;
2. its records are parsed and added to the sample versions;
3. the workbooks it touched are brought into long form, and their headers and
   long rows are added. A workbook that arrives in several batches is made anew
   from the landed cells of just these batches.

All tables are partitioned by study and batch; a replayed batch overwrites its
own partitions, so nothing doubles. Readers merge by key: of a sample the latest
fetch counts, whatever the arrival order, and of a workbook the last batch that
touched it. Keys are validated as the cohort is read, so a study whose keys fail
is withheld until they pass. A study's history is thus never built again for a
small batch, however large the study is.

The stream's checkpoint records which files were consumed and which batch
committed, so a restart after a stop neither loses nor repeats input. Records
are parsed by the registry that the stream was started with.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from cohortlens.operators import cohort as co
from cohortlens.operators import matrix as mx
from cohortlens.operators import metadata as md
from cohortlens.operators import quality as qa
from cohortlens.operators.registry import registry_rules
from cohortlens.session import broadcast_if_small

RECORD_SCHEMA = T.StructType([
    T.StructField("source_file", T.StringType()),
    T.StructField("record_no", T.IntegerType()),
    T.StructField("accession", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
])
CELL_SCHEMA = T.StructType([
    T.StructField("source_file", T.StringType()),
    T.StructField("sheet", T.StringType()),
    T.StructField("row_idx", T.IntegerType()),
    T.StructField("col_idx", T.IntegerType()),
    T.StructField("num_value", T.DoubleType()),
    T.StructField("text_value", T.StringType()),
    T.StructField("accession", T.StringType()),
    T.StructField("loaded_at", T.TimestampType()),
])

RECORDS = "records"
CELLS = "cells"
BATCH = "batch"
VERSIONS, HEADERS, LONG, WORKBOOKS = "versions", "headers", "long", "workbooks"
METADATA, COHORT, STUDY_QC = OUTPUTS = "current_metadata", "cohort", "study_qc"

STUDY = "dataset_accession"
TABLES = {
    VERSIONS: (
        "dataset_accession string, sample_id string, response_raw string, response_label string, timepoint_raw string, "
        "timepoint string, patient_label string, expression_sample_key string, source_file string, record_no int, "
        "fetched_at timestamp"
    ),
    WORKBOOKS: "dataset_accession string, source_file string",
    HEADERS: (
        "dataset_accession string, source_file string, gene_col int, sample_cols array<struct<col_idx:int,key:string>>, "
        "has_rows boolean"
    ),
    LONG: (
        "dataset_accession string, source_file string, row_idx int, col_idx int, gene_id string, "
        "expression_sample_key string, expression double"
    ),
}
# Workbooks number far fewer than their cells; up to this many are broadcast to the long rows.
MAX_BROADCAST_WORKBOOKS = 1_000_000


@dataclass
class IngestPaths:
    """Folders of one ingestion: its checkpoint, landing tables and keyed tables."""

    state_dir: str

    @property
    def checkpoint(self) -> str:
        return f"{self.state_dir}/checkpoint"

    def landing(self, kind: str) -> str:
        return f"{self.state_dir}/landing/{kind}"

    def table(self, name: str) -> str:
        return f"{self.state_dir}/tables/{name}"


def _envelope(records: DataFrame | None, cells: DataFrame | None) -> DataFrame:
    parts = []
    if records is not None:
        parts.append(records.select(F.lit(RECORDS).alias("kind"), F.struct(*records.columns).alias(RECORDS),
                                    F.lit(None).cast(CELL_SCHEMA).alias(CELLS)))
    if cells is not None:
        parts.append(cells.select(F.lit(CELLS).alias("kind"), F.lit(None).cast(RECORD_SCHEMA).alias(RECORDS),
                                  F.struct(*cells.columns).alias(CELLS)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _write_batch(rows: DataFrame, path: str, study: str, batch_id: int) -> None:
    """Write a batch's rows as partitions of their own, replacing those of an earlier try."""
    (
        rows.withColumn(BATCH, F.lit(batch_id).cast("bigint"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(study, BATCH)
        .parquet(path)
    )


def _read_batches(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """All rows of a table written by batches, with their batch; no rows before the first one."""
    full = T.StructType([*schema.fields, T.StructField(BATCH, T.LongType())])
    try:
        return spark.read.schema(full).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], full)


def _landed(spark: SparkSession, paths: IngestPaths, kind: str, schema: T.StructType, batch_id: int) -> DataFrame:
    """One batch's rows of a landing table; only the files of that batch are listed and read."""
    full, path = T.StructType([*schema.fields, T.StructField(BATCH, T.LongType())]), paths.landing(kind)
    try:
        rows = spark.read.schema(full).option("basePath", path).parquet(f"{path}/accession=*/{BATCH}={batch_id}")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)
    return rows.select(*schema.names)


def _table(spark: SparkSession, paths: IngestPaths, name: str) -> DataFrame:
    return _read_batches(spark, paths.table(name), T.StructType.fromDDL(TABLES[name]))


def _whole_workbooks(spark: SparkSession, paths: IngestPaths, cells: DataFrame, touched: DataFrame, batch_id: int) -> DataFrame:
    """The cells of the touched workbooks: the batch's own, and those landed before for the same workbooks."""
    files = F.broadcast(touched.withColumnRenamed(STUDY, "accession"))
    before = [r[BATCH] for r in _table(spark, paths, WORKBOOKS).where(F.col(BATCH) < batch_id)
              .join(F.broadcast(touched), [STUDY, "source_file"], "left_semi").select(BATCH).distinct().collect()]
    if not before:
        return cells
    landed = _read_batches(spark, paths.landing(CELLS), CELL_SCHEMA).where(F.col(BATCH).isin(before))
    return cells.unionByName(landed.join(files, ["accession", "source_file"], "left_semi").select(*cells.columns))


def process_batch(spark: SparkSession, registry: DataFrame, paths: IngestPaths, outputs: list[str],
                  batch: DataFrame, batch_id: int) -> None:
    """Add one micro-batch to the tables that ``outputs`` are read from."""
    for kind in (RECORDS, CELLS):
        _write_batch(batch.where(F.col("kind") == kind).select(f"{kind}.*"), paths.landing(kind), "accession", batch_id)
    records, cells = (_landed(spark, paths, kind, schema, batch_id) for kind, schema in ((RECORDS, RECORD_SCHEMA), (CELLS, CELL_SCHEMA)))
    rules = registry_rules(registry).persist()
    _write_batch(md.parsed_versions(rules, records).select(*md.CURRENT_COLUMNS), paths.table(VERSIONS), STUDY, batch_id)
    if set(outputs) & {COHORT, STUDY_QC}:
        # The files of one batch: their number is bounded by what a trigger takes.
        touched = cells.select(F.col("accession").alias(STUDY), "source_file").distinct().persist()
        whole = _whole_workbooks(spark, paths, cells, touched, batch_id)
        headers = mx.matrix_headers(rules, whole).persist()
        _write_batch(headers.withColumnRenamed("accession", STUDY), paths.table(HEADERS), STUDY, batch_id)
        _write_batch(mx.long_cells(rules, whole, headers).select(*mx.LONG_COLUMNS), paths.table(LONG), STUDY, batch_id)
        _write_batch(touched, paths.table(WORKBOOKS), STUDY, batch_id)
        headers.unpersist()
        touched.unpersist()
    rules.unpersist()


def start_ingest(
    spark: SparkSession,
    registry: DataFrame,
    state_dir: str,
    records_source: str | None = None,
    cells_source: str | None = None,
    outputs: list[str] | None = None,
    files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the ingestion stream over the given sources; returns the running query."""
    outputs = outputs or list(OUTPUTS)
    paths = IngestPaths(state_dir)

    def source(path: str | None, schema: T.StructType) -> DataFrame | None:
        if path is None:
            return None
        reader = spark.readStream.schema(schema)
        if files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", files_per_trigger)
        return reader.parquet(path)

    stream = _envelope(source(records_source, RECORD_SCHEMA), source(cells_source, CELL_SCHEMA))
    writer = stream.writeStream.option("checkpointLocation", paths.checkpoint).foreachBatch(
        lambda df, batch_id: process_batch(spark, registry, paths, outputs, df, batch_id)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def run_ingest(spark: SparkSession, registry: DataFrame, state_dir: str, records_source: str | None,
               cells_source: str | None, outputs: list[str], files_per_trigger: int | None = None) -> None:
    """Consume everything available now, then stop (a restartable catch-up run)."""
    query = start_ingest(spark, registry, state_dir, records_source, cells_source, outputs, files_per_trigger)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def published_metadata(spark: SparkSession, state_dir: str) -> DataFrame:
    """The current version of every sample that has arrived (empty before anything has)."""
    return md.current_versions(_table(spark, IngestPaths(state_dir), VERSIONS).drop(BATCH)).select(*md.CURRENT_COLUMNS)


def _matrices(spark: SparkSession, state_dir: str) -> tuple[DataFrame, DataFrame]:
    """The long rows and the sample keys of all workbooks, each as its last batch left it."""
    paths = IngestPaths(state_dir)
    last = _table(spark, paths, WORKBOOKS).groupBy(STUDY, "source_file").agg(F.max(BATCH).alias(BATCH))
    last = broadcast_if_small(last, MAX_BROADCAST_WORKBOOKS)
    long, headers = (_table(spark, paths, name).join(last, [STUDY, "source_file", BATCH], "left_semi").drop(BATCH) for name in (LONG, HEADERS))
    return long, mx.matrix_keys(headers.withColumnRenamed(STUDY, "accession"))


def published_cohort(spark: SparkSession, state_dir: str) -> DataFrame:
    """The cohort of everything that has arrived: rows of the studies whose keys currently validate."""
    long, keys = _matrices(spark, state_dir)
    prepared = published_metadata(spark, state_dir).select(*md.PREPARED_COLUMNS).persist()
    return co.baseline_cohort(long, prepared, co.validate_join_keys(prepared, keys))


def published_study_qc(spark: SparkSession, state_dir: str, registry: DataFrame) -> DataFrame:
    """Per-study QC counts; registered studies that never received data count zero."""
    long, keys = _matrices(spark, state_dir)
    prepared = published_metadata(spark, state_dir).select(*md.PREPARED_COLUMNS).persist()
    return qa.study_qc_summary(registry_rules(registry), prepared, qa.flagged_annotation(long, prepared, co.validate_join_keys(prepared, keys)))
