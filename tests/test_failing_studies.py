"""What happens when metadata keys are missing from the matrices, and how undefined scores rank."""

import pytest
from pyspark.sql import functions as F

from cohortlens.operators import cohort as co
from cohortlens.operators.ranking import ordered_positions, sort_columns
from cohortlens.plans.jobs import run_build_all_baselines

from cohort_fixture import CELL_SCHEMA, FETCHED, RECORD_SCHEMA, REGISTRY_SCHEMA, _body, cell_rows, record_rows, registry_rows


def test_all_baselines_are_empty_when_no_study_passes(spark, tmp_path):
    extra = _body("P10", "Pt10", "Complete Response", "pre-treatment", None, None)
    file = "landing/soft/GSX000001/GSX000001_family_p001.soft.gz"
    tables = {
        "study_registry": (registry_rows(), REGISTRY_SCHEMA),
        "soft_records": (record_rows() + [(file, 0, "GSX000001", FETCHED, extra)], RECORD_SCHEMA),
        "workbook_cells": (cell_rows(), CELL_SCHEMA),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / f"{name}.parquet"))
    cohort = run_build_all_baselines(spark, str(tmp_path), str(tmp_path / "out")).cohort
    assert cohort.columns == co.COHORT_COLUMNS and cohort.count() == 0


def test_every_unmatched_pair_is_named(spark):
    rows = [("GSX1", f"S{i:03}", f"Pt{i}.baseline") for i in range(45)]
    unmatched = spark.createDataFrame(rows, "dataset_accession string, sample_id string, expression_sample_key string")
    with pytest.raises(co.UnmatchedKeysError) as error:
        co.check_unmatched(unmatched, "GSX1")
    assert error.value.pairs == [r[1:] for r in rows] and "Pt44.baseline" in str(error.value)


def test_undefined_scores_rank_last_everywhere(spark):
    rows = spark.createDataFrame([("a", 1.0), ("b", float("nan")), ("c", 3.0)], "gene string, score double")
    order = [(F.col("score"), True), (F.col("gene"), False)]
    ranked = ordered_positions(rows, order, "rank").orderBy("rank").select("gene").collect()
    assert [r.gene for r in ranked] == [r.gene for r in rows.orderBy(*sort_columns(order)).collect()] == ["c", "a", "b"]
