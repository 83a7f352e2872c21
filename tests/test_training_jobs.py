"""The training jobs end to end on small uploads, one of them with an empty channel. All readings are made up for the tests."""

from __future__ import annotations

from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from fluxcast.operators import series
from fluxcast.operators.grid import CHUNK
from fluxcast.plans import uploads


@pytest.fixture(scope="module")
def small_uploads(spark, tmp_path_factory) -> str:
    """Training, seed and actual files of two streams, and a training file without any short flux."""
    rows = []
    for name, stream, first, count in [
        ("training_data_a_1", "a", 0, 900), ("training_data_b_1", "b", 100, 700), ("training_data_c_1", "c", 0, 300),
        ("prediction_seed_a_2024_06_02-2024_06_02.csv", "a", 900, 200), ("actual_a_2024_06_03-2024_06_03.csv", "a", 1100, 60),
        ("prediction_seed_b_2024_06_02-2024_06_02.csv", "b", 900, 5),
    ]:
        for i in range(first, first + count):
            long = 10 ** (-6 + 0.6 * np.sin(i / 40.0))
            time = datetime(2024, 6, 1, 20) + timedelta(minutes=i)
            rows.append((name, stream, time.strftime("%Y-%m-%d %H:%M:%S"), str(float(long)), "n/a" if stream == "c" else str(float(long / 40)), "C"))
    path = tmp_path_factory.mktemp("uploads")
    names = "file_name string, series_id string, timestamp string, long_flux string, short_flux string, goes_class string"
    spark.createDataFrame(rows, names).write.parquet(f"{path}/flux_uploads.parquet")
    return str(path)


def samples_of(spark, folder: str) -> dict:
    clean = series.clean_series(series.files_of_role(spark.read.parquet(f"{folder}/flux_uploads.parquet"), series.TRAINING))
    return {(r["file_name"], r["anchor"]): r["label"] for r in series.one_step_samples(clean.where("series_id != 'c'"), 6).collect()}


def test_long_streams_spread_over_tasks(spark):
    start = F.unix_micros(F.lit("2024-01-01").cast("timestamp"))
    rows = spark.range(60 * 1440).select(F.lit("f").alias("file_name"), F.lit("s").alias("series_id"), F.timestamp_micros(start + F.col("id") * 60_000_000).alias("timestamp"), (F.col("id") % 97 + 1.0).alias("long_flux"), F.lit(1.0).alias("short_flux"))
    days = series.day_arrays(rows, 30, 5)
    assert days.count() == 60 and days.agg(F.max(F.size("minutes"))).first()[0] == 2 * (1440 + 35)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        spread = series.one_step_samples(rows, 30).groupBy(F.spark_partition_id().alias("task")).count().collect()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert len(spread) > 4 and sum(r["count"] for r in spread) == 60 * 1440 - 31
    assert CHUNK not in series.one_step_samples(rows, 30).columns


def test_uploaded_actuals_are_scored(spark, small_uploads, sf01):
    spark.read.parquet(f"{sf01}/model_params.parquet").write.mode("ignore").parquet(f"{small_uploads}/model_params.parquet")
    found = uploads.score_uploaded_actuals(spark, small_uploads).collect()
    assert [(r["seed_file"][:17], r["actual_file"][:8], r["n"]) for r in found] == [("prediction_seed_a", "actual_a", 60)]
    assert 0 <= found[0]["accuracy"] <= 1
