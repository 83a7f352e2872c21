"""Forecast ranges against exact quantiles of past errors. All readings are made up for the tests."""

from __future__ import annotations

from datetime import datetime, timedelta

import numpy as np
import pandas as pd

from fluxcast.operators.ranges import coverage, forecast_ranges

START = datetime(2024, 6, 1, 0, 30)


def test_ranges_hold_past_errors_only(spark):
    rng = np.random.default_rng(3)
    runs, minutes = [], [(s, START + timedelta(minutes=i), float(10 ** (-6 + 0.3 * rng.standard_normal()))) for s in "abcdefgh" for i in range(2400)]
    minutes = [(s, t, None if i % 50 == 0 else x) for i, (s, t, x) in enumerate(minutes)]
    for s in "abcdefgh":
        for hours in (0, 7, 14, 30):
            origin = START + timedelta(hours=hours)
            runs += [(s, "m", origin, origin + timedelta(minutes=i), 10 ** (-6 + 0.001 * (i // 60))) for i in range(120 if hours == 7 else 480)]
    runs += runs[:50] + [("a", "m", START, START + timedelta(minutes=500), float("nan")), ("a", "m", START, START + timedelta(minutes=501), None)]
    observed = spark.createDataFrame(minutes, "series_id string, timestamp timestamp, long_flux double")
    ranges = forecast_ranges(spark.createDataFrame(runs, "series_id string, model string, origin timestamp, timestamp timestamp, long_flux_pred double"), observed)
    found = ranges.toPandas()
    assert len(found) == 8 * (3 * 480 + 120)
    both = found.merge(pd.DataFrame(minutes, columns=["series_id", "timestamp", "long_flux"]).dropna(), on=["series_id", "timestamp"])
    both["error"] = np.log10(both["long_flux"]) - np.log10(both["long_flux_pred"])
    for (lead, origin), cell in found.groupby(["lead_hour", "origin"]):
        past = np.sort(both[(both["lead_hour"] == lead) & (both["timestamp"] < origin)]["error"].to_numpy())
        assert (cell["n_errors"] == len(past)).all()
        for name, q in (("low_flux", 0.05), ("high_flux", 0.95)):
            if not len(past):
                assert cell[name].isna().all()
                continue
            error = (np.log10(cell[name]) - np.log10(cell["long_flux_pred"])).to_numpy()
            assert np.ptp(error) < 1e-9 and abs(past - error[0]).min() < 1e-9
            assert abs(np.searchsorted(past, error[0] - 1e-9) + 1 - q * len(past)) <= 1 + len(past) / 100
    shares = coverage(ranges, observed).collect()
    total = sum(r["n"] for r in shares)
    assert 0.85 < sum(r["n"] * r["inside"] for r in shares) / total < 0.95
