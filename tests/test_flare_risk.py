"""Flare probabilities and input drift: against plain rebuilds, and on small made-up streams."""

from __future__ import annotations

from datetime import datetime, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from fluxcast.functions import flare_class
from fluxcast.operators import drift, flare_risk

DAY = pd.Timedelta(days=1)
SPLIT = pd.Timestamp("2024-06-26")


def plain_samples(observations: pd.DataFrame) -> dict:
    samples = {}
    for stream, rows in observations.groupby("series_id"):
        times, strong = rows["timestamp"], rows["goes_class"].isin(["M", "X"])
        end = times.max()
        for t in pd.date_range(times.min().floor("h"), end.floor("h") + pd.Timedelta(hours=1), freq="h"):
            after = (times >= t) & (times < t + DAY)
            if not ((times >= t - DAY) & (times < t)).any():
                continue
            if t > end:
                samples[stream, t] = ("next", None)
            elif after.any() and t + DAY <= end and (t + DAY <= SPLIT or t >= SPLIT):
                samples[stream, t] = ("train" if t + DAY <= SPLIT else "test", bool(strong[after].any()))
    return samples


def log_loss(label: pd.Series, chance) -> float:
    return float(-np.log(np.where(label.astype(bool), chance, 1 - chance)).mean())


def minutes(spark, flux: dict[str, list[float | None]], step: int = 30):
    """Made-up observations: one value every ``step`` minutes per stream."""
    start = datetime(2024, 6, 1)
    rows = [(s, start + timedelta(minutes=step * i), v) for s, values in flux.items() for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "series_id string, timestamp timestamp, long_flux double").withColumn("goes_class", flare_class("long_flux"))


def test_later_flux_never_changes_earlier_features(spark):
    rng = np.random.default_rng(3)
    flux = (10 ** rng.uniform(-7, -4.5, 300)).tolist()
    changed = flux[:200] + [1e-3] * 100
    split = F.lit("2024-06-03").cast("timestamp")
    rows = [flare_risk.hourly_samples(minutes(spark, {"a": f}), split).where("hour_start <= '2024-06-05 04:00:00'").select("hour_start", *flare_risk.FEATURES).orderBy("hour_start").collect() for f in (flux, changed)]
    assert rows[0] == rows[1] and len(rows[0]) > 50


def test_quiet_missing_and_absent_streams(spark):
    split = F.lit("2024-06-09").cast("timestamp")
    calm = flare_risk.hourly_samples(minutes(spark, {"calm": [1e-7] * 200, "blind": [None, float("nan")] * 100}), split)
    found = flare_risk.probabilities(calm, flare_risk.fit(calm)).toPandas()
    assert set(found["series_id"]) == {"calm", "blind"} and (found["probability"] < 1e-6).all()
    assert not found["label"].dropna().any()
    none = flare_risk.hourly_samples(minutes(spark, {}), split)
    assert flare_risk.probabilities(none, None).collect() == []


def test_drift_of_a_jump_and_under_scaling(spark):
    rng = np.random.default_rng(4)
    values = np.concatenate([rng.uniform(1e-7, 2e-7, 48 * 20), rng.uniform(1e-5, 2e-5, 48)])
    found, doubled = (drift.input_drift(minutes(spark, {"a": (f * values).tolist(), "alone": [1e-6], "empty": [None, None]})).orderBy("day").toPandas() for f in (1, 8))
    assert len(found) == 20 and set(found["series_id"]) == {"a"}
    assert found["ks"].tolist() == doubled["ks"].tolist()
    assert found["ks"].iloc[-1] == 1 and found["ks"].iloc[:-1].max() < 0.5 and found["log_shift"].iloc[-1] == pytest.approx(2, abs=0.1)
    assert found["n_past"].tolist() == [48 * min(d, 14) for d in range(1, 21)]
