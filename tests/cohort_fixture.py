"""A hand-sized study: eight samples with known labels and keys, six genes.

Every record, label and value here is made up for the tests. Values are
2**k - 1, so their log2(x + 1) are whole numbers and group statistics can be
worked out by hand.
"""

from __future__ import annotations

import datetime as dt

ACCESSION = "GSX000001"
RESPONSE_FIELD = "characteristics_ch1.1.anti-pd-1 response"
TIMEPOINT_FIELDS = [
    "characteristics_ch1.12.biopsy time",
    "characteristics_ch1.13.biopsy time",
    "characteristics_ch1.11.biopsy time",
]
MAPPING = [
    ("Complete Response", "responder"),
    ("Partial Response", "responder"),
    ("Progressive Disease", "non_responder"),
]

# id, title, response, T12, T13, T11 (None: the field is absent)
SAMPLES = [
    ("P1", "Pt1", "Complete Response", "pre-treatment", None, None),
    ("P2", " Pt2\t", "Partial Response", "", "pre-treatment", None),
    ("P3", "Pt3", "Partial Response", None, None, "pre-treatment"),
    ("P4", "Pt4", "Progressive Disease", "pre-treatment", "on-treatment", None),
    ("P5", "Pt5A", "Progressive Disease", "pre-treatment", None, None),
    ("P6", "Pt6", "Progressive Disease", "on-treatment", None, None),
    ("P7", "Pt7", "Stable Disease", "pre-treatment", None, None),
    ("P8", "Pt8", "Complete Response", None, None, None),
]

COLUMNS = ["Pt1.baseline", "Pt2.baseline", "Pt3.baseline", "Pt4.baseline", "Pt5A.baseline", "Pt6.OnTx",
           "Pt7.baseline", "Pt99.baseline"]
# gene -> values per column; a string is a text cell, None an absent cell
MATRIX = {
    "GA": [7, 15, 31, 0, 1, 3, 3, 3],
    "GB": [0, 0, 0, 0, 0, 3, 3, 3],
    "GC": [1, 1, 1, 7, 7, 3, 3, 3],
    "GD": [7, 7, 7, 1, 1, 3, 3, 3],
    "GE": [3, "junk", 15, None, 63, 3, 3, 3],
    "GF": [1, 3, 7, None, None, 3, 3, 3],
}

FETCHED = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
LOADED = dt.datetime(2025, 2, 1, tzinfo=dt.timezone.utc)


def _body(sid, title, response, t12, t13, t11) -> str:
    chars = [f"tag {i}: v{i}" for i in range(14)]
    chars[1] = f"anti-pd-1 response: {response}"
    for pos, value in ((12, t12), (13, t13), (11, t11)):
        chars[pos] = f"biopsy time: {value}" if value is not None else f"other: x{pos}"
    lines = [f"^SAMPLE = {sid}", f"!Sample_title = {title}", f"!Sample_geo_accession = {sid}"]
    lines += [f"!Sample_characteristics_ch1 = {c}" for c in chars]
    return "\n".join(lines)


def registry_rows(sheet: str = "FPKM", gene_column: str = "Gene", fields=None):
    return [(
        10, ACCESSION, "geo_accession", "title", [RESPONSE_FIELD], fields if fields is not None else TIMEPOINT_FIELDS,
        [{"raw": r, "label": label} for r, label in MAPPING], ["pre-treatment"], sheet, gene_column, FETCHED,
    )]


REGISTRY_SCHEMA = (
    "rule_no bigint, accession string, sample_id_field string, title_field string, response_fields array<string>, "
    "timepoint_fields array<string>, response_mapping array<struct<raw:string,label:string>>, "
    "baseline_values array<string>, sheet_name string, gene_column string, updated_at timestamp"
)
RECORD_SCHEMA = "source_file string, record_no int, accession string, fetched_at timestamp, body string"
CELL_SCHEMA = (
    "source_file string, sheet string, row_idx int, col_idx int, num_value double, text_value string, "
    "accession string, loaded_at timestamp"
)


def record_rows(samples=SAMPLES):
    f = f"landing/soft/{ACCESSION}/{ACCESSION}_family_p000.soft.gz"
    return [(f, i, ACCESSION, FETCHED, _body(*s)) for i, s in enumerate(samples)]


def cell_rows(columns=COLUMNS, matrix=MATRIX, sheet="FPKM"):
    f = f"landing/workbooks/{ACCESSION}/{ACCESSION}_FPKM_p000.xlsx"
    rows = [(f, sheet, 0, 0, None, "Gene", ACCESSION, LOADED)]
    rows += [(f, sheet, 0, j + 1, None, c, ACCESSION, LOADED) for j, c in enumerate(columns)]
    for i, (gene, values) in enumerate(matrix.items(), start=1):
        rows.append((f, sheet, i, 0, None, gene, ACCESSION, LOADED))
        for j, v in enumerate(values, start=1):
            if v is None:
                continue
            if isinstance(v, str):
                rows.append((f, sheet, i, j, None, v, ACCESSION, LOADED))
            else:
                rows.append((f, sheet, i, j, float(v), None, ACCESSION, LOADED))
    return rows


def inputs(spark, registry=None, records=None, cells=None):
    from cohortlens.sources.tables import RawInputs

    return RawInputs(
        registry=spark.createDataFrame(registry or registry_rows(), REGISTRY_SCHEMA),
        soft_records=spark.createDataFrame(records or record_rows(), RECORD_SCHEMA),
        workbook_cells=spark.createDataFrame(cells or cell_rows(), CELL_SCHEMA),
    )
