"""Plan checks: Python only where models run, every window partitioned, filters at the scan."""

from __future__ import annotations

import re

import pytest

from fluxcast.plans import archive, feed, forecasts, uploads


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_time_range_reaches_the_scan(spark, sf01):
    plan = plan_of(archive.time_range(spark, sf01))
    assert re.search(r"PushedFilters: \[[^\]]*GreaterThanOrEqual\(timestamp", plan)
    assert "ReadSchema: struct<series_id:string,timestamp:timestamp,xrsa:double,xrsb:double>" in plan


def test_feed_minute_means_shuffle_once(spark, sf01):
    plan = plan_of(forecasts.class_accuracy(spark, sf01))
    feed_side = plan[plan.index("REPARTITION_BY_COL") - 200:]
    assert plan.count("REPARTITION_BY_COL") == 1
    assert "ReadSchema: struct<series_id:string,snapshot_at:timestamp,time_tag:string,energy:string,flux:double>" in feed_side


@pytest.mark.parametrize("job", [uploads.one_step_samples, uploads.multi_step_samples, uploads.scaled_multi_step_samples])
def test_sample_windows_run_by_day(spark, sf01, job):
    plan = plan_of(job(spark, sf01))
    windows = re.findall(r"Window \[.*\], \[([^]]*)\], \[([^]]*)\]", plan)
    assert windows or job is uploads.scaled_multi_step_samples
    assert all("_chunk" in keys or order.startswith("_chunk") for keys, order in windows), "only the table of one row per day may meet whole"


@pytest.mark.parametrize("job", [archive.interpolate_time, archive.forward_fill, archive.backward_fill, uploads.clean_series])
def test_fills_compute_the_grid_once(spark, sf01, job):
    filled = job(spark, sf01)
    filled.collect()
    final = plan_of(filled).split("== Initial Plan ==")[0]
    assert final.count("FileScan") == 2 and "ReusedExchange" in final
