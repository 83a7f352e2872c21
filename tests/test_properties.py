"""Properties: chunked fills equal whole-series fills, and forecasts equal a plain loop."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pandas as pd
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fluxcast.operators.forecast import load_bundle
from fluxcast.operators.grid import fill_gaps, regular_grid
from fluxcast.plans import uploads
from fluxcast.sources import tables

T0 = dt.datetime(2024, 6, 1, 22, 0)
DAY = 24 * 60

# Random series: minute offsets spread over several days (so gaps cross
# midnight) with values that may be missing.
points = st.lists(
    st.tuples(st.integers(0, 4 * DAY), st.one_of(st.none(), st.floats(1e-9, 1e-3))),
    min_size=1, max_size=40, unique_by=lambda p: p[0],
)


def pandas_fill(pts: list[tuple[int, float | None]], method: str) -> pd.Series:
    s = pd.Series({T0 + dt.timedelta(minutes=k): v for k, v in pts}, dtype=float).sort_index()
    s = s.reindex(pd.date_range(s.index.min(), s.index.max(), freq="1min"))
    if method == "interpolate":
        return s.interpolate(method="time", limit_area="inside")
    if method == "ffill":
        return s.ffill()
    if method == "bfill":
        return s.bfill()
    return s.interpolate(method="time", limit_area="inside").ffill().bfill()


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(pts=points, method=st.sampled_from(["interpolate", "ffill", "bfill", "clean"]))
def test_chunked_fill_equals_whole_series_fill(spark, pts, method):
    rows = [("a", T0 + dt.timedelta(minutes=k), v, v) for k, v in pts]
    df = spark.createDataFrame(rows, "series_id string, timestamp timestamp, long_flux double, short_flux double")
    got = fill_gaps(regular_grid(df, ["series_id"], ["long_flux", "short_flux"]), ["series_id"], ["long_flux", "short_flux"], method)
    got = got.orderBy("timestamp").toPandas()
    want = pandas_fill(pts, method)
    assert len(got) == len(want)
    for a, b in zip(got["long_flux"], want.to_numpy()):
        if b is None or (isinstance(b, float) and math.isnan(b)):
            assert a is None or math.isnan(a)
        else:
            assert math.isclose(a, b, rel_tol=1e-9)


def test_fill_does_not_depend_on_other_series_or_partitions(spark):
    rng = np.random.default_rng(7)
    rows = []
    for s in ["a", "b", "c"]:
        for k in sorted(rng.choice(3 * DAY, 60, replace=False)):
            rows.append((s, T0 + dt.timedelta(minutes=int(k)), float(rng.uniform(1e-8, 1e-5)) if rng.random() > 0.3 else None, None))
    df = spark.createDataFrame(rows, "series_id string, timestamp timestamp, long_flux double, short_flux double")
    cols = ["long_flux", "short_flux"]
    together = fill_gaps(regular_grid(df.repartition(5), ["series_id"], cols), ["series_id"], cols, "clean").where(F.col("series_id") == "b")
    alone = fill_gaps(regular_grid(df.where(F.col("series_id") == "b").coalesce(1), ["series_id"], cols), ["series_id"], cols, "clean")
    a = together.orderBy("timestamp").select("timestamp", "long_flux", "short_flux").collect()
    b = alone.orderBy("timestamp").select("timestamp", "long_flux", "short_flux").collect()
    assert a == b


def plain_forecast(buffer, params, horizon, feedback):
    """The forecast loop written out step by step from the bundle formula."""
    w, b = params["w"], params["b"]
    buf = [list(r) for r in buffer]
    last_short = buf[-1][1]
    out = []
    while len(out) < horizon:
        x = [v for row in buf for v in row]
        ys = []
        for s in range(b):
            acc = 0.0
            for p in range(2 * w):
                m, sc = params["x"][p if params["per_position"] else p % 2]
                acc += params["weight"][s][p] * (x[p] - m) / sc
            ys.append(params["y_mean"][s] + params["y_scale"][s] * (params["bias"][s] + acc))
        out.extend(ys)
        if feedback == "floor":
            new = [[max(y, -12.0), -12.0] for y in ys]
        else:
            new = [[y, last_short] for y in ys]
        buf = (buf + new)[-w:]
    return out[:horizon]


def params_of(bundle_rows):
    rows = [r.asDict() for r in bundle_rows]
    w, b = rows[0]["window_rows"], rows[0]["block_steps"]
    xm = {r["position"]: r["value"] for r in rows if r["role"] == "x_mean"}
    xs = {r["position"]: r["value"] for r in rows if r["role"] == "x_scale"}
    weight = [[0.0] * (2 * w) for _ in range(b)]
    for r in rows:
        if r["role"] == "weight":
            weight[r["step"]][r["position"]] = r["value"]
    def by_step(role):
        return [next(r["value"] for r in rows if r["role"] == role and r["step"] == s) for s in range(b)]

    return {
        "w": w, "b": b, "per_position": len(xm) == 2 * w,
        "x": {p: (xm[p], xs[p]) for p in xm}, "weight": weight,
        "y_mean": by_step("y_mean"), "y_scale": by_step("y_scale"), "bias": by_step("bias"),
    }


def test_forecasts_equal_a_plain_loop(spark, sf01):
    params = tables.model_params(spark, sf01)
    for job, model_id, feedback in [(uploads.recursive_forecast, "ridge_w12", "floor"), (uploads.block_forecast, "block_w12_b3", "hold")]:
        p = params_of(params.where(F.col("model_id") == model_id).collect())
        seeds = uploads.seed_buffer(spark, sf01, p["w"]).collect()
        got = job(spark, sf01).toPandas().sort_values(["file_name", "step"])
        assert len(got) == 1440 * len(seeds) and len(seeds) > 0
        for seed in seeds:
            want = plain_forecast(seed.buffer, p, 1440, feedback)
            mine = got[got.file_name == seed.file_name]
            assert np.allclose(np.log10(mine.long_flux_pred.to_numpy()), want, rtol=1e-9, atol=1e-9)
            stamps = mine.timestamp.to_numpy()
            assert pd.Timestamp(stamps[0]) == pd.Timestamp(seed.last_time) + pd.Timedelta(minutes=1)
    assert load_bundle(params, "ridge_w12").window == 12
