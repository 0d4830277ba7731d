"""Joins behind a size-checked broadcast give the same rows when the check fails.

With every limit set to zero no side is hinted for broadcast and (with the
automatic threshold off) the planner joins by shuffle; the results must not
change.
"""

import pytest

from cohortlens.operators import cohort, matrix, quality, registry, summaries
from cohortlens.plans import queries as q

LIMITS = [
    (matrix, "MAX_BROADCAST_HEADER_CELLS"),
    (cohort, "MAX_BROADCAST_SAMPLES"),
    (quality, "MAX_BROADCAST_SAMPLES"),
    (registry, "MAX_BROADCAST_RULES"),
    (summaries, "MAX_BROADCAST_GROUPS"),
]


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple((x is None, str(x)) for x in r))


@pytest.mark.parametrize("name", ["unpivot_matrix", "baseline_cohort", "qc_summary", "boxplot_stats"])
def test_shuffle_fallback_matches_broadcast(spark, data_root, monkeypatch, name):
    folder = f"{data_root}/odd"
    expected = _rows(getattr(q, name)(spark, folder))
    spark.catalog.clearCache()
    for module, limit in LIMITS:
        if hasattr(module, limit):
            monkeypatch.setattr(module, limit, 0)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        df = getattr(q, name)(spark, folder)
        assert "BroadcastHashJoin" not in df._jdf.queryExecution().executedPlan().toString()
        got = _rows(df)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.catalog.clearCache()
    assert got == expected
