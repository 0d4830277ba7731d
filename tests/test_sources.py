"""File sources: decoding made-up workbooks and SOFT family files."""

import gzip
import io
import os
import zipfile

import pyarrow as pa

from cohortlens.sources.soft_files import read_soft_family_files
from cohortlens.sources.workbooks import _decode_batches, decode_workbook, read_workbooks

WORKBOOK_XML = (
    '<?xml version="1.0" encoding="UTF-8"?><workbook xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main" '
    'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"><sheets>'
    '<sheet name="FPKM" sheetId="1" r:id="rId1"/><sheet name="README" sheetId="2" r:id="rId2"/></sheets></workbook>'
)
RELS_XML = (
    '<?xml version="1.0" encoding="UTF-8"?><Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
    '<Relationship Id="rId1" Type="worksheet" Target="worksheets/sheet1.xml"/>'
    '<Relationship Id="rId2" Type="worksheet" Target="/xl/worksheets/sheet2.xml"/></Relationships>'
)
SHARED_XML = (
    '<?xml version="1.0" encoding="UTF-8"?><sst xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main">'
    '<si><t>Gene</t></si><si><r><t>Pt1.</t></r><r><t>baseline</t></r></si></sst>'
)
SHEET1_XML = (
    '<?xml version="1.0" encoding="UTF-8"?><worksheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main">'
    '<sheetData><row r="1"><c r="A1" t="s"><v>0</v></c><c r="B1" t="s"><v>1</v></c>'
    '<c r="AA1" t="inlineStr"><is><t> Pt2.baseline </t></is></c></row>'
    '<row r="2"><c r="A2" t="str"><v>GA</v></c><c r="B2"><v>7.5</v></c><c r="AA2"/></row>'
    '<row r="4"><c r="A4" t="inlineStr"><is><t>GB</t></is></c><c r="B4" t="b"><v>1</v></c></row></sheetData></worksheet>'
)
SHEET2_XML = (
    '<?xml version="1.0" encoding="UTF-8"?><worksheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main">'
    '<sheetData><row r="1"><c r="A1" t="inlineStr"><is><t>made-up notes</t></is></c></row></sheetData></worksheet>'
)


def _workbook() -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        zf.writestr("xl/workbook.xml", WORKBOOK_XML)
        zf.writestr("xl/_rels/workbook.xml.rels", RELS_XML)
        zf.writestr("xl/sharedStrings.xml", SHARED_XML)
        zf.writestr("xl/worksheets/sheet1.xml", SHEET1_XML)
        zf.writestr("xl/worksheets/sheet2.xml", SHEET2_XML)
    return buf.getvalue()


def test_decode_workbook_cells():
    cells = list(decode_workbook(_workbook()))
    assert cells == [
        ("FPKM", 0, 0, None, "Gene"),
        ("FPKM", 0, 1, None, "Pt1.baseline"),
        ("FPKM", 0, 26, None, " Pt2.baseline "),
        ("FPKM", 1, 0, None, "GA"),
        ("FPKM", 1, 1, 7.5, None),
        ("FPKM", 1, 26, None, None),
        ("FPKM", 3, 0, None, "GB"),
        ("FPKM", 3, 1, 1.0, None),
        ("README", 0, 0, None, "made-up notes"),
    ]


def test_read_workbooks_distributed(spark, tmp_path):
    folder = tmp_path / "landing" / "GSX000001"
    folder.mkdir(parents=True)
    for i in range(3):
        (folder / f"GSX000001_FPKM_p00{i}.xlsx").write_bytes(_workbook())
    df = read_workbooks(spark, str(tmp_path), sheets=["FPKM"])
    rows = df.collect()
    assert len(rows) == 3 * 8
    assert {r["accession"] for r in rows} == {"GSX000001"}
    assert all(r["loaded_at"] is not None for r in rows)


def test_read_soft_family_files(spark, tmp_path):
    # a made-up family file: a series header and two sample records, one with CR LF lines
    text = (
        "^SERIES = GSX000002\n!Series_title = made up\n"
        "^SAMPLE = S1\n!Sample_title = Pt1\n!Sample_geo_accession = S1\n"
        "^SAMPLE = S2\r\n!Sample_title = Pt2\r\n!Sample_geo_accession = S2\n"
    )
    path = tmp_path / "GSX000002_family_p000.soft.gz"
    with gzip.open(path, "wt", newline="") as fh:
        fh.write(text)
    rows = read_soft_family_files(spark, str(tmp_path)).orderBy("record_no").collect()
    assert [(r["record_no"], r["accession"], r["body"]) for r in rows] == [
        (0, "GSX000002", "^SAMPLE = S1\n!Sample_title = Pt1\n!Sample_geo_accession = S1"),
        (1, "GSX000002", "^SAMPLE = S2\r\n!Sample_title = Pt2\r\n!Sample_geo_accession = S2"),
    ]
    assert os.path.basename(rows[0]["source_file"]) == path.name


def test_cells_without_references_follow_the_one_before():
    sheet = (
        '<worksheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"><sheetData>'
        '<row><c><v>1</v></c><c><v>2</v></c></row><row><c><v>3</v></c><c r="D2"><v>4</v></c><c><v>5</v></c></row></sheetData></worksheet>'
    )
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        zf.writestr("xl/workbook.xml", WORKBOOK_XML)
        zf.writestr("xl/_rels/workbook.xml.rels", RELS_XML)
        zf.writestr("xl/worksheets/sheet1.xml", sheet)
        zf.writestr("xl/worksheets/sheet2.xml", SHEET2_XML)
    cells = [c[1:4] for c in decode_workbook(buf.getvalue(), {"FPKM"})]
    assert cells == [(0, 0, 1.0), (0, 1, 2.0), (1, 0, 3.0), (1, 3, 4.0), (1, 4, 5.0)]


def test_accession_from_the_folder_of_a_family_file(spark, tmp_path):
    folder = tmp_path / "name=fetch17_GSX000003_family_p000"
    folder.mkdir()
    (folder / "part-0.txt").write_text("^SAMPLE = S1\n!Sample_title = made up\n")
    assert [r["accession"] for r in read_soft_family_files(spark, str(tmp_path)).collect()] == ["GSX000003"]


def test_cells_leave_the_decoder_in_bounded_batches():
    content = _workbook()
    cells = list(decode_workbook(content))
    files = pa.RecordBatch.from_pydict({
        "path": ["a.xlsx", "b.xlsx"], "modificationTime": pa.array([0, 1], pa.timestamp("us")), "content": [content, content]})
    parts = list(_decode_batches(iter([files]), None, most=2))
    assert len(parts) == 2 * -(-len(cells) // 2) > 2 and max(p.num_rows for p in parts) == 2
    rows = [tuple(r.values()) for p in parts for r in p.to_pylist()]
    assert [r[1:6] for r in rows] == cells * 2 and {r[0] for r in rows} == {"a.xlsx", "b.xlsx"}
