"""Workbook matrices: decoded cells to long expression rows.

A workbook sheet holds a genes-by-samples matrix: row 0 is the header (the
gene column's name and one sample key per other column), every later row is
one gene. The long form has one row per data row and sample column, also
where the cell is absent or blank.

Plan shape, for the largest table of the workload:

* cells are filtered to each study's configured sheet with a broadcast join to
  the (configuration-sized) rules, so no shuffle happens before the filter;
* headers and the presence of data rows come from one scan that hash
  aggregation reduces to the header cells, then to one small row per file;
* data cells shuffle exactly once, on (study, file, row), and are gathered per
  sheet row (bounded by the columns of one workbook); a workbook holding a
  large share of all cells is thereby spread over many tasks, row by row;
* the per-file headers join the rows by broadcast once their total number of
  header cells is checked; beyond that bound the join shuffles and adaptive
  execution splits the partitions of outsized files;
* the grid is produced by exploding each row against its file's sample
  columns, so absent cells appear without any join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.functions.numeric import cell_value
from cohortlens.functions.text import normalize_text, strip_ws
from cohortlens.session import broadcast_if_small

CELL_ID = ["source_file", "sheet", "row_idx", "col_idx"]
LONG_COLUMNS = [
    "dataset_accession",
    "source_file",
    "row_idx",
    "col_idx",
    "gene_id",
    "expression_sample_key",
    "expression",
]
SHEET_MISSING = "sheet_missing"
# Header cells (sample columns over all readable workbooks) up to which the
# per-file headers are broadcast to the data rows.
MAX_BROADCAST_HEADER_CELLS = 2_000_000
GENE_COLUMN_MISSING = "gene_column_missing"


def _rule_sheet_cells(rules: DataFrame, cells: DataFrame) -> DataFrame:
    """Cells of registered studies that lie in their rule's sheet."""
    r = rules.select(
        F.col("accession").alias("_acc"), F.col("sheet_name").alias("_sheet"), F.col("gene_column").alias("_gene_col")
    )
    return cells.join(r, (cells["accession"] == r["_acc"]) & (cells["sheet"] == r["_sheet"])).drop("_acc", "_sheet")


def workbook_sheet_check(rules: DataFrame, cells: DataFrame) -> DataFrame:
    """Workbooks of registered studies that cannot be read as a matrix, with the reason."""
    r = rules.select(
        F.col("accession").alias("_acc"), F.col("sheet_name").alias("_sheet"), F.col("gene_column").alias("_gene_col")
    )
    in_sheet = F.coalesce(F.col("sheet") == F.col("_sheet"), F.lit(False))
    is_gene_header = F.coalesce(F.col("text_value") == F.col("_gene_col"), F.lit(False))
    per_file = (
        cells.select("accession", "source_file", "sheet", "row_idx", "text_value")
        .join(r, F.col("accession") == F.col("_acc"))
        .groupBy("accession", "source_file")
        .agg(
            F.bool_or(in_sheet).alias("has_sheet"),
            F.bool_or(in_sheet & (F.col("row_idx") == 0) & is_gene_header).alias(
                "has_gene_column"
            ),
        )
    )
    reason = F.when(~F.col("has_sheet"), F.lit(SHEET_MISSING)).when(
        ~F.col("has_gene_column"), F.lit(GENE_COLUMN_MISSING)
    )
    return per_file.select(
        F.col("accession").alias("dataset_accession"), "source_file", reason.alias("reason")
    ).filter(F.col("reason").isNotNull())


def matrix_headers(rules: DataFrame, cells: DataFrame) -> DataFrame:
    """Per readable workbook: the gene column, the sample columns with their keys, and ``has_rows``.

    Files whose configured sheet lacks the gene column header yield no row.
    ``has_rows`` tells whether any data row follows the header.
    """
    wanted = cells.select("accession", "source_file", "sheet", "row_idx", "col_idx", "text_value").filter(F.col("row_idx") >= 0)
    # All data cells of a file fold into one row, whose header cell is null.
    header = (
        _rule_sheet_cells(rules, wanted)
        .select("accession", "source_file", "_gene_col",
                F.when(F.col("row_idx") == 0, F.struct("col_idx", "text_value")).alias("cell"))
        .distinct()
    )
    column = F.struct(F.col("cell.col_idx").alias("col_idx"), normalize_text("cell.text_value").alias("key"))
    per_file = header.groupBy("accession", "source_file").agg(
        F.min(F.when(F.col("cell.text_value") == F.col("_gene_col"), F.col("cell.col_idx"))).alias("gene_col"),
        F.array_distinct(F.collect_list(F.when(F.col("cell").isNotNull(), column))).alias("_cols"),
        F.bool_or(F.col("cell").isNull()).alias("has_rows"),
    )
    return per_file.filter(F.col("gene_col").isNotNull()).select(
        "accession",
        "source_file",
        "gene_col",
        F.array_sort(
            F.filter("_cols", lambda c: c["key"].isNotNull() & (c["col_idx"] != F.col("gene_col")))
        ).alias("sample_cols"),
        "has_rows",
    )


def broadcast_headers(rules: DataFrame, cells: DataFrame) -> DataFrame:
    """The file headers, hinted for broadcast when their header cells are few enough."""
    return broadcast_if_small(
        matrix_headers(rules, cells), MAX_BROADCAST_HEADER_CELLS, F.size("sample_cols") + F.lit(1)
    )


def headers_of_keys(headers: DataFrame, keys: DataFrame) -> DataFrame:
    """The file headers with only those sample columns whose study and key are in ``keys``; files without any are left out."""
    columns = headers.select("accession", "source_file", "gene_col", "has_rows", F.explode("sample_cols").alias("column"))
    wanted = keys.select(F.col("dataset_accession").alias("accession"), F.col("expression_sample_key").alias("_key"))
    kept = columns.withColumn("_key", F.col("column.key")).join(wanted, ["accession", "_key"], "left_semi")
    per_file = kept.groupBy("accession", "source_file", "gene_col", "has_rows").agg(F.array_sort(F.collect_list("column")).alias("sample_cols"))
    return broadcast_if_small(per_file, MAX_BROADCAST_HEADER_CELLS, F.size("sample_cols") + F.lit(1))


def cells_of_headers(cells: DataFrame, headers: DataFrame) -> DataFrame:
    """The cells in the gene columns and sample columns of ``headers``, so that no others are shuffled."""
    columns = headers.select("accession", "source_file", F.explode(F.concat(F.array("gene_col"), F.col("sample_cols.col_idx"))).alias("col_idx"))
    return cells.join(broadcast_if_small(columns, MAX_BROADCAST_HEADER_CELLS), ["accession", "source_file", "col_idx"], "left_semi")


def matrix_rows(rules: DataFrame, cells: DataFrame) -> DataFrame:
    """Data rows of the configured sheets, each with its cells in a map by column.

    Cells shuffle once, on the full row key, so one large workbook does not
    land in a single task; identical repeated cells count once.
    """
    data = _rule_sheet_cells(
        rules,
        cells.select("accession", "source_file", "sheet", "row_idx", "col_idx", "num_value", "text_value").filter(
            F.col("row_idx") >= 1
        ),
    )
    return (
        data.groupBy("accession", "source_file", "row_idx")
        .agg(
            F.map_from_entries(
                F.collect_set(F.struct("col_idx", F.struct("num_value", "text_value")))
            ).alias("cells")
        )
    )


def long_cells(rules: DataFrame, cells: DataFrame, headers: DataFrame | None = None) -> DataFrame:
    """The long grid with the raw cell carried along (``cell_present``, ``num_value``, ``raw_text``).

    ``headers`` are the workbooks' headers, if the caller has them already.
    """
    rows = matrix_rows(rules, cells)
    joined = rows.join(broadcast_headers(rules, cells) if headers is None else headers, ["accession", "source_file"])
    with_gene = joined.select(
        "accession",
        "source_file",
        "row_idx",
        "cells",
        normalize_text(F.element_at("cells", F.col("gene_col"))["text_value"]).alias("gene_id"),
        F.explode("sample_cols").alias("sc"),
    )
    cell = F.element_at("cells", F.col("sc.col_idx"))
    return with_gene.select(
        F.col("accession").alias("dataset_accession"),
        "source_file",
        "row_idx",
        F.col("sc.col_idx").alias("col_idx"),
        "gene_id",
        F.col("sc.key").alias("expression_sample_key"),
        cell_value(cell["num_value"], cell["text_value"]).alias("expression"),
        cell.isNotNull().alias("cell_present"),
        cell["num_value"].alias("num_value"),
        cell["text_value"].alias("raw_text"),
    )


def unpivot_matrix(rules: DataFrame, cells: DataFrame) -> DataFrame:
    """Long expression rows: gene id, sample key and value per data row and sample column."""
    return long_cells(rules, cells).select(*LONG_COLUMNS)


def matrix_keys(headers: DataFrame) -> DataFrame:
    """Distinct (study, sample key) of the long rows, from the headers alone.

    A header column contributes its key only when its file has a data row, which
    is exactly when the long form holds rows with that key.
    """
    return (
        headers.filter("has_rows")
        .select(F.col("accession").alias("dataset_accession"), F.explode("sample_cols.key").alias("expression_sample_key"))
        .distinct()
    )


def quarantine_bad_cells(long: DataFrame) -> DataFrame:
    """Long rows with a problem and the first reason that applies."""
    blank_text = F.col("raw_text").isNull() | (strip_ws("raw_text") == "")
    reason = (
        F.when(F.col("gene_id").isNull(), F.lit("no_gene_id"))
        .when(~F.col("cell_present"), F.lit("absent"))
        .when(F.col("num_value").isNull() & blank_text, F.lit("blank"))
        .when(F.col("expression").isNull(), F.lit("not_a_number"))
        .when(F.col("expression") < 0, F.lit("negative"))
    )
    return long.select(
        "dataset_accession",
        "source_file",
        "row_idx",
        "col_idx",
        "gene_id",
        "expression_sample_key",
        "raw_text",
        "expression",
        reason.alias("reason"),
    ).filter(F.col("reason").isNotNull())


def duplicate_gene_rows(rules: DataFrame, cells: DataFrame) -> DataFrame:
    """Genes that occupy more than one data row of the same workbook."""
    headers = broadcast_headers(rules, cells).filter(F.size("sample_cols") > 0)
    data = _rule_sheet_cells(
        rules,
        cells.select("accession", "source_file", "sheet", "row_idx", "col_idx", "text_value").filter(F.col("row_idx") >= 1),
    )
    genes = data.join(headers, ["accession", "source_file"]).filter(F.col("col_idx") == F.col("gene_col")).select(
        "accession", "source_file", "row_idx", normalize_text("text_value").alias("gene_id")
    ).filter(F.col("gene_id").isNotNull())
    return (
        genes.groupBy("accession", "source_file", "gene_id")
        .agg(F.array_sort(F.collect_set("row_idx")).alias("row_idxs"))
        .filter(F.size("row_idxs") > 1)
        .select(
            F.col("accession").alias("dataset_accession"),
            "source_file",
            "gene_id",
            F.size("row_idxs").cast("bigint").alias("rows"),
            "row_idxs",
        )
    )


def key_collisions(keys: DataFrame) -> DataFrame:
    """Sample keys that head matrix columns in more than one study."""
    return (
        keys.groupBy("expression_sample_key")
        .agg(F.array_sort(F.collect_set("dataset_accession")).alias("accessions"))
        .filter(F.size("accessions") >= 2)
        .select("expression_sample_key", F.size("accessions").cast("bigint").alias("studies"), "accessions")
    )
