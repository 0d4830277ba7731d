"""Upserts and streaming ingestion: late and revised records, restarts, withheld studies."""

import datetime as dt

from cohortlens.operators import metadata as md
from cohortlens.operators import quality as qa
from cohortlens.plans.build import CohortBuild
from cohortlens.plans.jobs import upsert_current_metadata
from cohortlens.sources.snapshots import latest_snapshot
from cohortlens.sources.tables import RawInputs
from cohortlens.streaming import ingest

from cohort_fixture import (
    CELL_SCHEMA, FETCHED, RECORD_SCHEMA, REGISTRY_SCHEMA, SAMPLES, _body, cell_rows, record_rows, registry_rows,
)

LATER = FETCHED + dt.timedelta(days=30)
EARLIER = FETCHED - dt.timedelta(days=30)


def _revisions():
    """A later fetch that labels P7, and an older fetch of P1 that must not win (made up)."""
    p7 = ("P7", "Pt7", "Partial Response", "pre-treatment", None, None)
    p1_old = ("P1", "Pt1", "Progressive Disease", "pre-treatment", None, None)
    f = "landing/soft/GSX000001/GSX000001_family_p000.soft.gz"
    return [(f, 6, "GSX000001", LATER, _body(*p7)), (f, 0, "GSX000001", EARLIER, _body(*p1_old))]


def _expected_metadata(spark, records):
    b = CohortBuild(RawInputs(spark.createDataFrame(registry_rows(), REGISTRY_SCHEMA),
                              spark.createDataFrame(records, RECORD_SCHEMA),
                              spark.createDataFrame(cell_rows(), CELL_SCHEMA)))
    return b


def test_upsert_keeps_latest_and_is_idempotent(spark, tmp_path):
    registry = spark.createDataFrame(registry_rows(), REGISTRY_SCHEMA)
    table = str(tmp_path / "current")
    v1 = upsert_current_metadata(spark, spark.createDataFrame(record_rows(), RECORD_SCHEMA), registry, table)
    v2 = upsert_current_metadata(spark, spark.createDataFrame(_revisions(), RECORD_SCHEMA), registry, table)
    v3 = upsert_current_metadata(spark, spark.createDataFrame(_revisions(), RECORD_SCHEMA), registry, table)
    assert (v1, v2, v3) == (1, 2, 2)
    _, current = latest_snapshot(spark, table)
    rows = {r["sample_id"]: r for r in current.collect()}
    assert rows["P7"]["response_label"] == "responder"
    assert rows["P1"]["response_raw"] == "Complete Response"
    expected = _expected_metadata(spark, record_rows() + _revisions()).current_metadata
    assert sorted(map(tuple, current.select(*md.CURRENT_COLUMNS).collect())) == sorted(map(tuple, expected.collect()))


def _write(spark, rows, schema, folder):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)


def test_stream_restart_matches_batch(spark, tmp_path):
    registry = spark.createDataFrame(registry_rows(), REGISTRY_SCHEMA)
    records_dir, cells_dir, state = str(tmp_path / "rec"), str(tmp_path / "cells"), str(tmp_path / "state")
    missing_p3 = [r for r in record_rows() if "P3" not in r[4]]
    _write(spark, missing_p3, RECORD_SCHEMA, records_dir)
    _write(spark, cell_rows(), CELL_SCHEMA, cells_dir)
    ingest.run_ingest(spark, registry, state, records_dir, cells_dir, ["cohort", "current_metadata"], 1)
    first = ingest.published_cohort(spark, state)
    batch_first = _expected_metadata(spark, missing_p3).cohort
    assert sorted(map(tuple, first.collect())) == sorted(map(tuple, batch_first.collect()))

    # the stream stops; more records arrive (P3, a revision, a stale older fetch), then it restarts
    _write(spark, [r for r in record_rows() if "P3" in r[4]], RECORD_SCHEMA, records_dir)
    _write(spark, _revisions(), RECORD_SCHEMA, records_dir)
    ingest.run_ingest(spark, registry, state, records_dir, cells_dir, ["cohort", "current_metadata"], 1)
    everything = _expected_metadata(spark, record_rows() + _revisions())
    got = ingest.published_cohort(spark, state)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, everything.cohort.collect()))
    meta = ingest.published_metadata(spark, state)
    assert sorted(map(tuple, meta.collect())) == sorted(map(tuple, everything.current_metadata.collect()))
    landed = spark.read.parquet(f"{state}/landing/records").count()
    assert landed == len(record_rows()) + len(_revisions())


def test_failing_study_is_withheld(spark, tmp_path):
    registry = spark.createDataFrame(registry_rows(), REGISTRY_SCHEMA)
    records_dir, cells_dir, state = str(tmp_path / "rec"), str(tmp_path / "cells"), str(tmp_path / "state")
    extra = ("P10", "Pt10", "Complete Response", "pre-treatment", None, None)
    f = "landing/soft/GSX000001/GSX000001_family_p001.soft.gz"
    _write(spark, record_rows() + [(f, 0, "GSX000001", FETCHED, _body(*extra))], RECORD_SCHEMA, records_dir)
    _write(spark, cell_rows(), CELL_SCHEMA, cells_dir)
    ingest.run_ingest(spark, registry, state, records_dir, cells_dir, ["cohort"], None)
    assert ingest.published_cohort(spark, state).count() == 0
    assert len(SAMPLES) == 8


def test_cells_without_metadata_publish_an_empty_cohort(spark, tmp_path):
    registry = spark.createDataFrame(registry_rows(), REGISTRY_SCHEMA)
    cells_dir, state = str(tmp_path / "cells"), str(tmp_path / "state")
    _write(spark, cell_rows(), CELL_SCHEMA, cells_dir)
    ingest.run_ingest(spark, registry, state, None, cells_dir, ["cohort"], None)
    assert ingest.published_cohort(spark, state).count() == 0


def test_a_small_batch_reads_no_history_and_a_split_workbook_is_made_whole(spark, tmp_path, monkeypatch):
    """The cells of a workbook arrive in two batches, then a record alone; the landed cells are read for the former only."""
    registry = spark.createDataFrame(registry_rows(), REGISTRY_SCHEMA)
    records_dir, cells_dir, state = str(tmp_path / "rec"), str(tmp_path / "cells"), str(tmp_path / "state")
    cells, reads = cell_rows(), []
    original = ingest._read_batches

    def counted(spark, path, schema):
        reads.append(path)
        return original(spark, path, schema)

    _write(spark, record_rows(), RECORD_SCHEMA, records_dir)
    _write(spark, cells[::2], CELL_SCHEMA, cells_dir)
    ingest.run_ingest(spark, registry, state, records_dir, cells_dir, ["cohort", "study_qc"])
    _write(spark, cells[1::2], CELL_SCHEMA, cells_dir)
    ingest.run_ingest(spark, registry, state, records_dir, cells_dir, ["cohort", "study_qc"])
    expected = _expected_metadata(spark, record_rows())
    assert sorted(map(tuple, ingest.published_cohort(spark, state).collect())) == sorted(map(tuple, expected.cohort.collect()))

    monkeypatch.setattr(ingest, "_read_batches", counted)
    _write(spark, _revisions(), RECORD_SCHEMA, records_dir)
    ingest.run_ingest(spark, registry, state, records_dir, cells_dir, ["cohort", "study_qc"])
    assert not [p for p in reads if "landing" in p or p.endswith(("/long", "/versions"))]
    after = _expected_metadata(spark, record_rows() + _revisions())
    assert sorted(map(tuple, ingest.published_cohort(spark, state).collect())) == sorted(map(tuple, after.cohort.collect()))
    qc = ingest.published_study_qc(spark, state, registry)
    assert sorted(map(tuple, qc.collect())) == sorted(map(tuple, qa.study_qc_summary(after.rules, after.prepared, after.flagged).collect()))


def test_a_batch_is_read_from_where_it_landed_and_not_held_in_memory(spark, tmp_path, monkeypatch):
    registry = spark.createDataFrame(registry_rows(), REGISTRY_SCHEMA)
    records_dir, cells_dir, state = str(tmp_path / "rec"), str(tmp_path / "cells"), str(tmp_path / "state")
    _write(spark, record_rows(), RECORD_SCHEMA, records_dir)
    _write(spark, cell_rows(), CELL_SCHEMA, cells_dir)
    held, frame = [], type(registry)
    original = frame.persist

    def noted(df, *args):
        held.extend(df.columns)
        return original(df, *args)

    monkeypatch.setattr(frame, "persist", noted)
    ingest.run_ingest(spark, registry, state, records_dir, cells_dir, ["cohort", "study_qc"])
    assert held and not {"records", "cells", "body", "num_value"} & set(held)
    monkeypatch.undo()
    expected = _expected_metadata(spark, record_rows()).cohort
    assert sorted(map(tuple, ingest.published_cohort(spark, state).collect())) == sorted(map(tuple, expected.collect()))


def test_only_the_rows_of_one_batch_are_read_back(spark, tmp_path):
    paths, cells = ingest.IngestPaths(str(tmp_path / "state")), cell_rows()
    batches = [spark.createDataFrame(part, CELL_SCHEMA) for part in (cells[::2], cells[1::2])]
    for batch_id, batch in enumerate(batches):
        ingest._write_batch(batch, paths.landing(ingest.CELLS), "accession", batch_id)
    for batch_id, batch in enumerate([*batches, batches[0].limit(0)]):
        found = ingest._landed(spark, paths, ingest.CELLS, ingest.CELL_SCHEMA, batch_id)
        assert sorted(map(str, found.collect())) == sorted(map(str, batch.select(*found.columns).collect()))
    assert ingest._landed(spark, paths, ingest.RECORDS, ingest.RECORD_SCHEMA, 0).isEmpty()
