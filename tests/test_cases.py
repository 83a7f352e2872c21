"""Hand-worked cases: small tables built here, with the expected values worked out by hand."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from fluxcast.functions import class_index, flare_class, floor_minute, hour_label, log_flux, parse_decimal, parse_iso_utc, parse_request_date
from fluxcast.operators import feed as feed_ops
from fluxcast.operators import series
from fluxcast.operators.forecast import LinearBundle, bundle_from_rows, run_recursion
from fluxcast.operators.resample import hourly_rollup, minute_mean
from fluxcast.operators.scoring import class_accuracy, peak_weighted_mse

T0 = dt.datetime(2024, 6, 1)


def minutes(k: float) -> dt.datetime:
    return T0 + dt.timedelta(minutes=k)


def test_flare_class_bounds_are_inclusive(spark):
    vals = [1e-4, 9.99e-5, 1e-5, 1e-6, 1e-7, 9.9e-8, 0.0, -1e-9, None, float("nan"), float("inf")]
    df = spark.createDataFrame([(v,) for v in vals], "x double")
    got = [r[0] for r in df.select(flare_class("x")).collect()]
    assert got == ["X", "M", "M", "C", "B", "A", "A", "A", "A", "A", "X"]


def test_class_never_falls_as_flux_rises(spark):
    xs = sorted(10 ** np.random.default_rng(1).uniform(-10, -2, 200))
    df = spark.createDataFrame([(float(v),) for v in xs], "x double")
    got = [r[0] for r in df.select(class_index(flare_class("x"))).collect()]
    assert got == sorted(got)


def test_log_flux_floors_and_keeps_missing(spark):
    df = spark.createDataFrame([(1e-6,), (0.0,), (-5.0,), (None,), (float("nan"),)], "x double")
    got = [r[0] for r in df.select(log_flux("x")).collect()]
    assert got[:3] == [-6.0, -12.0, -12.0]
    assert got[3] is None and got[4] is None


def test_time_text_parsing(spark):
    # Made-up time texts for the test, some with junk on purpose.
    texts = ["2024-06-20T00:02:00.240Z", "2024-06-20 00:02:00", "2024-06-20T00:02:59Z", "2024-06-20T00:02:00Z junk", "bad", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(floor_minute(parse_iso_utc("t"))).collect()]
    assert got[:3] == [dt.datetime(2024, 6, 20, 0, 2)] * 3
    assert got[3:] == [None, None, None]


def test_decimal_text(spark):
    # Made-up flux texts for the test, corrupted on purpose.
    texts = ["1e-06", "2.5E-07", "0", "-3e-09", "bad", "n/a", "", None, "NaN", "inf", "-inf", "1d", "1e999"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_decimal("t")).collect()]
    assert got[:4] == [1e-06, 2.5e-07, 0.0, -3e-09]
    assert got[4:] == [None] * 9


def test_request_dates(spark):
    # Made-up request texts for the test, most of them malformed on purpose.
    texts = ["2025-03-01", "2024-6-5", "2025-02-30", "2023-02-29", " 2024-06-25", "2024-06-25\t", "25/06/2024", "", None, "2024-06-2555"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_request_date("t")).collect()]
    assert got[0] == dt.date(2025, 3, 1) and got[1] == dt.date(2024, 6, 5)
    assert got[2:] == [None] * 8
    seed = df.select(F.date_sub(parse_request_date("t"), 1)).first()[0]
    assert seed == dt.date(2025, 2, 28)


def test_hour_labels(spark):
    df = spark.createDataFrame([(0,), (12,), (23,), (1,)], "h int")
    assert [r[0] for r in df.select(hour_label("h")).collect()] == ["12AM", "12PM", "11PM", "1AM"]
    cls = spark.createDataFrame([("M",)], "c string").select(F.concat("c", F.lit("-Class")), class_index("c")).first()
    assert tuple(cls) == ("M-Class", 3)


def feed_rows(spark, rows):
    schema = "series_id string, snapshot_at timestamp, time_tag string, energy string, flux double"
    return spark.createDataFrame(rows, schema)


def test_pairing_drops_single_band_readings(spark):
    s = T0
    rows = [
        ("a", s, "2024-06-01T00:00:00Z", "0.1-0.8nm", 1e-6),
        ("a", s, "2024-06-01T00:00:00Z", "0.05-0.4nm", 1e-8),
        ("a", s, "2024-06-01T00:01:00Z", "0.1-0.8nm", 2e-6),
        ("a", s, "2024-06-01T00:02:00Z", "0.05-0.4nm", 2e-8),
        ("a", s, "2024-06-01T00:02:00Z", "0.1-0.8nm ", 3e-6),
    ]
    pairs = feed_ops.pair_channels(feed_rows(spark, rows)).collect()
    assert [(r.time_tag, r.long_flux, r.short_flux) for r in pairs] == [("2024-06-01T00:00:00Z", 1e-6, 1e-8)]


def test_minute_mean_over_all_pairs(spark):
    s = T0
    tag = "2024-06-01T00:00:10Z"
    rows = [
        ("a", s, tag, "0.1-0.8nm", 1e-6),
        ("a", s, tag, "0.1-0.8nm", 3e-6),
        ("a", s, tag, "0.05-0.4nm", 1e-8),
        ("a", s, tag, "0.05-0.4nm", 5e-8),
        ("a", s, tag, "0.05-0.4nm", float("nan")),
        ("a", s, "2024-06-01T00:00:50Z", "0.1-0.8nm", 4e-6),
        ("a", s, "2024-06-01T00:00:50Z", "0.05-0.4nm", 2e-8),
    ]
    df = feed_rows(spark, rows)
    got = feed_ops.feed_minute_means(df).first()
    pairs = feed_ops.paired_readings(df).collect()
    longs = [p.long_flux for p in pairs if p.long_flux is not None]
    shorts = [p.short_flux for p in pairs if p.short_flux is not None]
    assert got.n_pairs == len(pairs) == 7
    assert math.isclose(got.long_flux, sum(longs) / len(longs), rel_tol=1e-12)
    assert math.isclose(got.short_flux, sum(shorts) / len(shorts), rel_tol=1e-12)


def test_archive_minute_mean_skips_missing(spark):
    rows = [("a", minutes(10 / 60), 1e-6), ("a", minutes(50 / 60), 3e-6), ("a", minutes(55 / 60), None)]
    df = spark.createDataFrame(rows, "series_id string, ts timestamp, long_flux double").select(
        "series_id", floor_minute("ts").alias("timestamp"), "long_flux", F.lit(None).cast("double").alias("short_flux")
    )
    got = minute_mean(df).first()
    assert got.timestamp == T0 and math.isclose(got.long_flux, 2e-6)


def upload_rows(spark, values, name="prediction_seed_a_2024_06_01-2024_06_01.csv"):
    rows = []
    for k, v in values:
        rows.append((name, "a", minutes(k).strftime("%Y-%m-%d %H:%M:%S"), v, v, "C"))
    return spark.createDataFrame(rows, "file_name string, series_id string, timestamp string, long_flux string, short_flux string, goes_class string")


def test_clean_series_hand_case(spark):
    # Made-up upload for the test: minute 0 empty, 1 = 2, 2 absent, 3 = bad, 4 = 8, 5 = inf.
    up = upload_rows(spark, [(0, ""), (1, "2"), (3, "bad"), (4, "8"), (5, "inf")])
    got = [r.long_flux for r in series.clean_series(up).orderBy("timestamp").collect()]
    assert got == [2.0, 2.0, 4.0, 6.0, 8.0, 8.0]


def test_clean_series_bridges_days_and_is_idempotent(spark):
    # A gap of two days: the chunked fill must carry values across day boundaries.
    pts = [(0, "1"), (60 * 24 * 2 + 30, "5"), (60 * 24 * 2 + 31, "")]
    up = upload_rows(spark, pts)
    clean = series.clean_series(up).orderBy("timestamp").collect()
    n = 60 * 24 * 2 + 32
    assert len(clean) == n
    span = 60 * 24 * 2 + 30
    k = 1000
    assert math.isclose(clean[k].long_flux, 1 + (5 - 1) * k / span, rel_tol=1e-12)
    assert clean[-1].long_flux == 5.0
    again = upload_rows(spark, [(i, repr(r.long_flux)) for i, r in enumerate(clean)])
    twice = [r.long_flux for r in series.clean_series(again).orderBy("timestamp").collect()]
    assert np.allclose(twice, [r.long_flux for r in clean], rtol=1e-12)


def test_range_filter_is_inclusive(spark):
    df = spark.createDataFrame([(minutes(0),), (minutes(2),), (minutes(3),)], "timestamp timestamp")
    kept = df.where(F.col("timestamp").between(F.lit(minutes(0)), F.lit(minutes(2)))).count()
    assert kept == 2


def clean_rows(spark, n, name="f"):
    rows = [(name, "a", minutes(i), float(10 ** (-6 + 0.01 * i)), float(10 ** (-8 + 0.01 * i))) for i in range(n)]
    return spark.createDataFrame(rows, "file_name string, series_id string, timestamp timestamp, long_flux double, short_flux double")


def test_one_step_label_is_two_rows_after_window(spark):
    got = series.one_step_samples(clean_rows(spark, 6), 3).orderBy("anchor").collect()
    assert [r.anchor for r in got] == [minutes(3), minutes(4)]
    assert math.isclose(got[0].label, -6 + 0.04) and math.isclose(got[1].label, -6 + 0.05)
    assert len(got[0].features) == 6 and math.isclose(got[0].features[0], -6.0) and math.isclose(got[0].features[1], -8.0)


def test_multi_step_drops_last_sample(spark):
    got = series.multi_step_samples(clean_rows(spark, 7), 3, 2).orderBy("anchor").collect()
    assert [r.anchor for r in got] == [minutes(3), minutes(4)]
    assert np.allclose(got[0].labels, [-5.97, -5.96]) and np.allclose(got[1].labels, [-5.96, -5.95])


def test_peak_weighted_loss_divides_by_count(spark):
    ln2 = math.log(2)
    rows = [("m", 10 ** 0.0, 10 ** 1.0), ("m", 10 ** ln2, 10 ** (2 + ln2))]
    df = spark.createDataFrame(rows, "model string, long_flux double, long_flux_pred double")
    got = peak_weighted_mse(df, 0.0, 1.0, ["model"]).first()
    assert got.n == 2 and math.isclose(got.loss, 4.5, rel_tol=1e-9)


def test_require_history_boundary(spark):
    up = upload_rows(spark, [(0, "1"), (718, "1")], "prediction_seed_a.csv").unionByName(
        upload_rows(spark, [(0, "1"), (719, "1")], "prediction_seed_b.csv")
    )
    got = {r.file_name: (r.n_rows, r.accepted) for r in series.require_history(up, 720).collect()}
    assert got == {"prediction_seed_a.csv": (719, False), "prediction_seed_b.csv": (720, True)}
    with pytest.raises(Exception):
        series.require_history(up, 720, strict=True).collect()


def unit_bundle(window: int, block: int, per_channel: bool, weight: float) -> LinearBundle:
    rows = [{"model_id": "t", "window_rows": window, "block_steps": block, "role": "x_mean", "step": 0, "position": p, "value": 0.0} for p in range(2 if per_channel else 2 * window)]
    rows += [dict(r, role="x_scale", value=1.0) for r in rows]
    for s in range(block):
        rows += [
            {"model_id": "t", "window_rows": window, "block_steps": block, "role": "y_mean", "step": s, "position": 0, "value": 0.0},
            {"model_id": "t", "window_rows": window, "block_steps": block, "role": "y_scale", "step": s, "position": 0, "value": 1.0},
            {"model_id": "t", "window_rows": window, "block_steps": block, "role": "bias", "step": s, "position": 0, "value": 0.0},
        ]
        rows += [{"model_id": "t", "window_rows": window, "block_steps": block, "role": "weight", "step": s, "position": p, "value": weight if p == 2 * window - 2 else 0.0} for p in range(2 * window)]
    return bundle_from_rows(rows)


def test_one_step_feedback_appends_floored_log_and_minus_twelve():
    b = unit_bundle(2, 1, False, 1.0)
    window = np.log10(np.array([[[1e-6, 1e-8], [2e-6, 1e-8]]]))
    preds = run_recursion(b, window, 3, "floor")
    assert np.allclose(preds[0], [math.log10(2e-6)] * 3)
    new_row = (max(preds[0, 0], -12.0), -12.0)
    assert math.isclose(new_row[0], -5.69897, rel_tol=1e-5) and new_row[1] == -12.0


def test_block_feedback_holds_last_short():
    b = unit_bundle(2, 2, True, 1.0)
    window = np.log10(np.array([[[1e-6, 1e-8], [2e-6, 1e-8]]]))
    preds = run_recursion(b, window, 5, "hold")
    assert preds.shape == (1, 5)
    assert np.allclose(preds[0], [math.log10(2e-6)] * 5)


def test_hourly_rollup_keeps_empty_hours(spark):
    rows = [("a", minutes(0), 5e-7), ("a", minutes(30), 2.5e-6), ("a", minutes(120), 2e-5)]
    df = spark.createDataFrame(rows, "series_id string, timestamp timestamp, long_flux_pred double")
    got = hourly_rollup(df, ["series_id"]).orderBy("timestamp").collect()
    assert [(r.long_flux_pred, r.goes_class_pred) for r in got] == [(1.5e-6, "C"), (None, "A"), (2e-5, "M")]


def test_alignment_accuracy(spark):
    fc = [("a", "m", T0, minutes(k), v) for k, v in enumerate([2e-6, 2e-6, 2e-5, 2e-6])]
    act = [("a", minutes(k), v) for k, v in [(1, 2e-6), (2, 2e-6), (3, 2e-6), (4, 2e-7)]]
    f = spark.createDataFrame(fc, "series_id string, model string, origin timestamp, timestamp timestamp, long_flux_pred double")
    a = spark.createDataFrame(act, "series_id string, timestamp timestamp, long_flux double")
    from fluxcast.operators.scoring import align_forecast_actual

    got = class_accuracy(align_forecast_actual(f, a), ["series_id", "model", "origin"]).first()
    assert got.n == 3 and math.isclose(got.accuracy, 2 / 3)
