"""Each query with a reference SQL formulation equals it on the stored test tables.

The SQL (DuckDB) and the DataFrame plans are separate formulations of the
same definitions; rows are compared as multisets, doubles to 1e-9 relative.
"""

import math

import duckdb
import pytest

from cohortlens.plans import queries as q
from cohortlens.plans.queries_sql import QUERY_SQL

FOLDERS = ["sf0.001", "odd"]


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v) or math.isinf(v):
            return repr(v)
        return float(f"{v:.9g}") + 0.0
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def _sorted(rows):
    return sorted(rows, key=lambda r: tuple((x is None, str(x)) for x in r))


@pytest.fixture(scope="module", params=FOLDERS)
def folder(request, data_root):
    path = f"{data_root}/{request.param}"
    con = duckdb.connect()
    con.sql("SET TimeZone='UTC'")
    for t in ["study_registry", "soft_records", "workbook_cells"]:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}/{t}.parquet')")
    yield path, con
    con.close()


@pytest.mark.parametrize("name", sorted(QUERY_SQL))
def test_matches_reference_sql(spark, folder, name):
    path, con = folder
    df = getattr(q, name)(spark, path)
    got = _sorted([tuple(_norm(x) for x in r) for r in df.collect()])
    rel = con.sql(QUERY_SQL[name])
    want = _sorted([tuple(_norm(x) for x in r) for r in rel.select(*[f'"{c}"' for c in df.columns]).fetchall()])
    assert got == want
