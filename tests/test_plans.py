"""Plan shape: search jobs stay in the JVM and never read geometry; jobs that need a flag or box never shuffle it."""

from __future__ import annotations

import re

from rangekit.plans import exports, search


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_coverage_plan_stays_in_the_jvm_and_prunes_geometry(spark, tiny):
    for job in (search.coverage_report, search.coverage_summary, search.unmatched_species):
        plan = _plan(job(spark, tiny))
        for operator in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
            assert operator not in plan, (job.__name__, operator)
        assert "geometry" not in plan, job.__name__


def test_primary_exports_do_not_read_the_secondary_layer(spark, tiny):
    for job in (exports.resume_primary_export, exports.extract_primary_ranges, exports.stale_exports):
        assert "range_secondary" not in "".join(job(spark, tiny).inputFiles()), job.__name__
