"""The jobs that write files, on the hand-sized study: contents, overwriting, and nothing written on failure."""

from collections import Counter

import pytest

from cohortlens.operators import cohort as co
from cohortlens.operators import registry as rg
from cohortlens.plans import jobs

from cohort_fixture import (ACCESSION, CELL_SCHEMA, FETCHED, MATRIX, RECORD_SCHEMA, REGISTRY_SCHEMA, _body, cell_rows, record_rows,
                            registry_rows)


@pytest.fixture(scope="module")
def store(spark, tmp_path_factory):
    def write(records=None, cells=None) -> str:
        folder = tmp_path_factory.mktemp("study")
        tables = {
            "study_registry": (registry_rows(), REGISTRY_SCHEMA),
            "soft_records": (records or record_rows(), RECORD_SCHEMA),
            "workbook_cells": (cells or cell_rows(), CELL_SCHEMA),
        }
        for name, (rows, schema) in tables.items():
            spark.createDataFrame(rows, schema).write.parquet(str(folder / f"{name}.parquet"))
        return str(folder)

    return write


@pytest.fixture(scope="module")
def study(store):
    return store()


def csv_lines(path) -> list[str]:
    """Header and data lines of a report, its files taken in name order."""
    parts = [p.read_text().splitlines() for p in sorted(path.glob("part-*"))]
    return parts[0][:1] + [line for part in parts for line in part[1:]]


def test_a_build_writes_all_outputs_and_a_second_one_replaces_them(spark, store, study, tmp_path):
    out = str(tmp_path / "out")
    built = jobs.run_build_baseline_dataset(spark, study, ACCESSION, out)
    assert len(built.warnings) == 1 and built.cohort.count() == 26
    assert spark.read.parquet(f"{out}/{jobs.PARSED_METADATA}").count() == 8
    assert spark.read.parquet(f"{out}/{jobs.EXPRESSION_LONG}").count() == 48
    counts = [line.split(",")[-1] for line in csv_lines(tmp_path / "out" / jobs.QC_SUMMARY)[1:]]
    assert counts == ["8", "8", "7", "48", "8", "6", "48", "7", "12", "6", "26", "5", "6", "0"]

    fewer = {gene: values for gene, values in MATRIX.items() if gene in ("GA", "GB")}
    again = jobs.run_build_baseline_dataset(spark, store(cells=cell_rows(matrix=fewer)), ACCESSION, out)
    assert again.cohort.count() == 10
    assert spark.read.parquet(f"{out}/{jobs.EXPRESSION_LONG}").count() == 16


@pytest.mark.parametrize("job", [jobs.build_baseline_dataset, jobs.build_all_baselines, jobs.cohort_changes])
def test_returned_rows_outlive_a_second_run(spark, study, job):
    first, second = job(spark, study), job(spark, study)
    assert Counter(first.collect()) == Counter(second.collect())


def test_a_failing_build_writes_nothing(spark, store, study, tmp_path):
    out = tmp_path / "out"
    with pytest.raises(rg.UnknownStudyError):
        jobs.run_build_baseline_dataset(spark, study, "GSX999999", str(out))
    extra = _body("P10", "Pt10", "Complete Response", "pre-treatment", None, None)
    file = f"landing/soft/{ACCESSION}/{ACCESSION}_family_p001.soft.gz"
    unmatched = store(records=record_rows() + [(file, 0, ACCESSION, FETCHED, extra)])
    with pytest.raises(co.UnmatchedKeysError, match="Pt10.baseline"):
        jobs.run_build_baseline_dataset(spark, unmatched, ACCESSION, str(out))
    assert not out.exists()


def test_heatmap_report_has_a_line_per_sample(spark, study, tmp_path):
    jobs.write_heatmap_report(spark, study, str(tmp_path / "heatmap"), k=2)
    assert csv_lines(tmp_path / "heatmap") == [
        "sample_id,response_label,GA,GE",
        "P4,non_responder,0.0,0.0",
        "P5,non_responder,1.0,6.0",
        "P1,responder,3.0,2.0",
        "P2,responder,4.0,0.0",
        "P3,responder,5.0,4.0",
    ]


def test_candidate_report_has_a_line_per_gene_and_label(spark, study, tmp_path):
    jobs.write_candidate_report(spark, study, str(tmp_path / "candidates"), k=1)
    header, *lines = csv_lines(tmp_path / "candidates")
    rows = [dict(zip(header.split(","), line.split(","))) for line in lines]
    assert [(r["gene_id"], r["response_label"], float(r["median"])) for r in rows] == [("GA", "non_responder", 0.5), ("GA", "responder", 4.0)]


def test_pca_report_lists_samples_in_order(spark, study, tmp_path):
    shares = jobs.write_pca_report(spark, study, str(tmp_path / "pca"))
    header, *lines = csv_lines(tmp_path / "pca")
    assert header == "sample_id,response_label,PC1,PC2"
    assert [line.split(",")[0] for line in lines] == ["P1", "P2", "P3", "P4", "P5"]
    assert len(shares) == 2 and shares[0] >= shares[1] > 0 and sum(shares) <= 1


def test_quarantined_cells_are_written_with_their_reason(spark, study, tmp_path):
    path = jobs.quarantine_bad_cells_job(spark, study, str(tmp_path / "cells"))
    found = {(r.gene_id, r.expression_sample_key, r.reason) for r in spark.read.parquet(path).collect()}
    assert found == {("GE", "Pt2.baseline", "not_a_number"), ("GE", "Pt4.baseline", "absent"), ("GF", "Pt4.baseline", "absent"),
                     ("GF", "Pt5A.baseline", "absent")}
