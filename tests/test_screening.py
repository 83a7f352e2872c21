"""Spike removal and forecasts from similar days against plain versions. All readings are made up for the tests."""

from __future__ import annotations

from datetime import datetime, timedelta

import numpy as np
from fluxcast.operators.spikes import remove_spikes

START = datetime(2024, 6, 1, 20)


def rows_of(values: dict[int, tuple], name: str = "a") -> list[tuple]:
    return [(name, START + timedelta(minutes=i), *v) for i, v in values.items()]


SCHEMA = "series_id string, timestamp timestamp, long_flux double, short_flux double"


def test_spikes_equal_a_plain_filter(spark):
    rng = np.random.default_rng(1)
    flux = {i: [10 ** (-6 + 0.02 * rng.standard_normal() + (1.5 if 200 <= i < 240 else 0)), 10 ** (-8 + 0.3 * rng.standard_normal())] for i in range(600) if rng.random() > 0.2}
    for i in rng.choice(list(flux), 25, replace=False):
        flux[i][0] = [0.0, -1e-7, 1e-3, None, float("nan")][i % 5]
    found = {int((r["timestamp"] - START).total_seconds() // 60): r for r in remove_spikes(spark.createDataFrame(rows_of(flux), SCHEMA), ["series_id"]).collect()}
    assert found.keys() == flux.keys()
    for c, name in enumerate(("long", "short")):
        x = {i: np.log10(max(v[c], 1e-12)) for i, v in flux.items() if v[c] is not None and not np.isnan(v[c])}
        for i, row in found.items():
            near = np.array([x[j] for j in range(i - 15, i + 16) if j in x])
            jump = abs(x[i] - np.median(near)) if i in x else 0
            spike = jump > 0.3 and jump > 15 * np.median(abs(near - np.median(near)))
            assert row[f"{name}_spike"] == spike and (row[f"{name}_flux"] is None) >= spike
    assert sum(r["long_spike"] for r in found.values()) > 8 and not any(found[i]["long_spike"] for i in found if 203 <= i < 237 and flux[i][0] and flux[i][0] > 1e-5 and flux[i][0] < 1e-4)


def test_a_lasting_step_is_kept(spark):
    steps = {i: (1e-6 if i < 100 or i >= 116 else 1e-4, 1e-8) for i in range(200)}
    assert remove_spikes(spark.createDataFrame(rows_of(steps), SCHEMA), ["series_id"]).where("long_spike OR short_spike").count() == 0
