"""Plan shape: pruned scans, partial aggregation, no Python outside the parse stage."""

from __future__ import annotations

import os

from bidsift import queries
from bidsift.operators import merge


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_cleaning_stays_in_the_jvm(spark, data_root):
    plan = plan_of(queries.cleaned_records(spark, os.path.join(data_root, "odd")))
    for python_node in ("ArrowEvalPython", "BatchEvalPython", "MapInArrow", "MapInPandas", "FlatMapGroupsInPandas"):
        assert python_node not in plan
    assert "partial_" in plan
    assert "Window" not in plan


def test_statistics_read_only_needed_columns(spark, data_root):
    plan = plan_of(queries.bid_statistics(spark, os.path.join(data_root, "odd")))
    assert "ReadSchema: struct<bid_id:string>" in plan or "struct<bid_id:string>" in plan


def test_one_python_stage_for_result_pages(spark, data_root):
    parsed = queries._parsed(spark, os.path.join(data_root, "odd"))
    plan = plan_of(merge.result_page_rows(parsed))
    assert plan.count("BatchEvalPython") == 1 and "MapInArrow" not in plan
    assert "SortMergeJoin" not in plan and "BroadcastHashJoin" not in plan


def test_per_bid_facts_are_pre_aggregated(spark, data_root):
    plan = plan_of(queries.detect_anomalies(spark, os.path.join(data_root, "odd")))
    assert "partial_min" in plan and "partial_max" in plan
