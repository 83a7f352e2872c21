"""Model checks: exported trees, bundle round trips, the block model's loss, recursion."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F
from fluxcast.operators.forecast import bundle_from_rows, load_bundle, recursive_forecast, run_recursion
from fluxcast.sources import tables


def learnable(spark, n=600, files=2):
    """A smooth synthetic signal that a model can learn, made up for the test."""
    rows = []
    for f in range(files):
        for i in range(n):
            t = f"2024-06-0{f + 1} {i // 60:02d}:{i % 60:02d}:00"
            long = 10 ** (-6 + 0.5 * np.sin(i / 25.0 + f))
            rows.append((f"training_data_s{f}.csv", f"s{f}", t, str(float(long)), str(float(long / 50)), "C"))
    return spark.createDataFrame(rows, "file_name string, series_id string, timestamp string, long_flux string, short_flux string, goes_class string")


def test_recursion_independent_of_batching(spark, sf01):
    bundle = load_bundle(tables.model_params(spark, sf01), "ridge_w12")
    rng = np.random.default_rng(5)
    windows = rng.normal(-6, 0.3, (9, 12, 2))
    together = run_recursion(bundle, windows, 50, "floor")
    alone = np.vstack([run_recursion(bundle, windows[i:i + 1], 50, "floor") for i in range(9)])
    assert np.allclose(together, alone, rtol=1e-12)
    rows = [(f"f{i}", "s", None, [list(map(float, r)) for r in w]) for i, w in enumerate(windows)]
    seeds = spark.createDataFrame(rows, "file_name string, series_id string, last_time timestamp, buffer array<array<double>>").withColumn(
        "last_time", F.to_timestamp(F.lit("2024-06-01 00:00:00"))
    )
    out = recursive_forecast(seeds.repartition(3), bundle, ["file_name", "series_id"], 50, chunk_seeds=2)
    got = out.orderBy("file_name", "step").select("log_pred").toPandas()["log_pred"].to_numpy().reshape(9, 50)
    order = np.argsort([f"f{i}" for i in range(9)])
    assert np.allclose(got, together[order], rtol=1e-12)


def test_one_step_bundle_rows_round_trip():
    rows = [
        {"model_id": "m", "window_rows": 1, "block_steps": 1, "role": r, "step": 0, "position": p, "value": v}
        for r, p, v in [("x_mean", 0, 1.0), ("x_mean", 1, 2.0), ("x_scale", 0, 2.0), ("x_scale", 1, 4.0), ("y_mean", 0, 0.5), ("y_scale", 0, 2.0), ("bias", 0, 0.1), ("weight", 0, 1.0), ("weight", 1, -1.0)]
    ]
    b = bundle_from_rows(rows)
    y = b.predict(np.array([[3.0, 6.0]]))
    assert np.allclose(y, 0.5 + 2.0 * (0.1 + (3 - 1) / 2 - (6 - 2) / 4))
