"""Expression workbooks (.xlsx) to decoded cells, one row per cell.

There is no built-in Excel source, so workbooks are read with the
``binaryFile`` source and decoded on the executors with ``mapInArrow``: each
file is opened whole by one task (a zip archive of XML parts), its sheets
are streamed with ``iterparse`` and every cell becomes a row. Shared strings,
inline strings, formula strings, booleans and numbers are handled; a cell
element without a value is a blank cell (both values null), and cells the
sheet leaves out produce no row.
"""

from __future__ import annotations

import io
import posixpath
import re
import zipfile
from collections.abc import Iterator
from functools import cache
from itertools import islice
from xml.etree import ElementTree as ET

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CELL_SCHEMA = (
    "source_file string, sheet string, row_idx int, col_idx int, num_value double, text_value string, "
    "loaded_at timestamp"
)
# Decoded cells that a task holds before it hands them on.
CELLS_PER_BATCH = 50_000
ACCESSION_IN_NAME = r"([A-Za-z]+[0-9]+)_"

_NS_MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_NS_REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
_NS_PKG_REL = "{http://schemas.openxmlformats.org/package/2006/relationships}"
_ROW, _CELL, _VALUE, _INLINE = (_NS_MAIN + tag for tag in ("row", "c", "v", "is"))
_REF = re.compile(r"^([A-Z]+)([0-9]+)$")


@cache
def _column_index(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _text_of(elem: ET.Element) -> str:
    return "".join(t.text or "" for t in elem.iter(f"{_NS_MAIN}t"))


def _sheet_parts(zf: zipfile.ZipFile) -> list[tuple[str, str]]:
    """(sheet name, part path) in workbook order."""
    wb = ET.fromstring(zf.read("xl/workbook.xml"))
    rels = ET.fromstring(zf.read("xl/_rels/workbook.xml.rels"))
    targets = {r.get("Id"): r.get("Target") for r in rels.iter(f"{_NS_PKG_REL}Relationship")}
    parts = []
    for s in wb.iter(f"{_NS_MAIN}sheet"):
        target = targets[s.get(f"{_NS_REL}id")]
        path = target.lstrip("/") if target.startswith("/") else posixpath.normpath(posixpath.join("xl", target))
        parts.append((s.get("name"), path))
    return parts


def _shared_strings(zf: zipfile.ZipFile) -> list[str]:
    if "xl/sharedStrings.xml" not in zf.namelist():
        return []
    root = ET.fromstring(zf.read("xl/sharedStrings.xml"))
    return [_text_of(si) for si in root.iter(f"{_NS_MAIN}si")]


def decode_workbook(content: bytes, sheets: set[str] | None = None) -> Iterator[tuple]:
    """Cells of one workbook as (sheet, row_idx, col_idx, num_value, text_value)."""
    with zipfile.ZipFile(io.BytesIO(content)) as zf:
        strings = _shared_strings(zf)
        for name, part in _sheet_parts(zf):
            if sheets is not None and name not in sheets:
                continue
            with zf.open(part) as fh:
                row_no = -1
                for _, row in ET.iterparse(fh):
                    if row.tag != _ROW:
                        continue
                    row_no, col = int(row.get("r") or row_no + 2) - 1, -1
                    for elem in row.iter(_CELL):
                        ref = _REF.match(elem.get("r") or "")
                        if ref:
                            col, row_no = _column_index(ref.group(1)), int(ref.group(2)) - 1
                        else:  # cells and rows may leave their reference out; they then follow the one before
                            col += 1
                        kind = elem.get("t", "n")
                        v = elem.find(_VALUE)
                        num, text = None, None
                        if kind == "s" and v is not None:
                            text = strings[int(v.text)]
                        elif kind == "inlineStr":
                            is_ = elem.find(_INLINE)
                            text = _text_of(is_) if is_ is not None else ""
                        elif kind in ("str", "e") and v is not None:
                            text = v.text or ""
                        elif kind == "b" and v is not None:
                            num = float(v.text)
                        elif v is not None and v.text is not None:
                            num = float(v.text)
                        yield name, row_no, col, num, text
                    row.clear()


def _decode_batches(batches: Iterator[pa.RecordBatch], sheets: set[str] | None,
                    most: int = CELLS_PER_BATCH) -> Iterator[pa.RecordBatch]:
    """The cells of all workbooks, one workbook after the other, in batches of ``most`` cells at the most."""
    for batch in batches:
        stamp_type = batch.schema.field("modificationTime").type
        for path, stamp, content in zip(*(batch.column(c) for c in ("path", "modificationTime", "content"))):
            cells = decode_workbook(content.as_py(), sheets)
            while part := list(islice(cells, most)):
                sheet, row, col, num, text = zip(*part)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([path.as_py()] * len(part), pa.string()), pa.array(sheet, pa.string()),
                        pa.array(row, pa.int32()), pa.array(col, pa.int32()), pa.array(num, pa.float64()),
                        pa.array(text, pa.string()), pa.array([stamp.as_py()] * len(part), stamp_type),
                    ],
                    ["source_file", "sheet", "row_idx", "col_idx", "num_value", "text_value", "loaded_at"],
                )


def read_workbooks(spark: SparkSession, path: str, sheets: list[str] | None = None) -> DataFrame:
    """Decoded cells of the ``.xlsx`` workbooks under ``path`` (all sheets, or ``sheets``).

    Adds accession (from the file name) and loaded_at (the file's
    modification time), matching the layout of the stored cell table.
    """
    wanted = set(sheets) if sheets else None
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.xlsx")
        .option("recursiveFileLookup", "true")
        .load(path)
    )
    cells = files.select("path", "modificationTime", "content").mapInArrow(
        lambda it: _decode_batches(it, wanted), CELL_SCHEMA
    )
    return cells.select(
        "source_file",
        "sheet",
        "row_idx",
        "col_idx",
        "num_value",
        "text_value",
        F.regexp_extract(F.element_at(F.split("source_file", "/"), -1), ACCESSION_IN_NAME, 1).alias("accession"),
        "loaded_at",
    )
