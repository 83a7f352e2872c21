"""Long series are dealt over the tasks by day, however well their rows compress, and stay off the driver."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F
from fluxcast.operators.grid import fill_gaps, regular_grid, with_borders

KEYS = ["series_id"]


@pytest.fixture
def minutes(spark):
    """Thirty days of one stream's minutes."""
    time = F.timestamp_micros(F.lit(1_717_200_000_000_000) + F.col("id") * 60_000_000)
    return spark.range(30 * 1440).select(F.lit("a").alias("series_id"), time.alias("timestamp"), F.lit(1e-6).alias("long_flux"))


def largest_task_share(rows) -> float:
    counts = [r["count"] for r in rows.groupBy(F.spark_partition_id().alias("task")).count().collect()]
    return max(counts) / sum(counts)


def test_filled_grid_is_spread(minutes):
    grid = regular_grid(minutes, KEYS, ["long_flux"])
    assert largest_task_share(fill_gaps(grid, KEYS, ["long_flux"], "interpolate")) < 0.5


def test_day_chunks_with_borders_are_spread(minutes):
    assert largest_task_share(with_borders(minutes, KEYS, 15, 15)) < 0.5
