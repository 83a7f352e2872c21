"""File sinks: one time-ordered CSV per run, named after the run, under its stream's folder."""

from __future__ import annotations

from pathlib import Path

from fluxcast.plans import archive, forecasts
from fluxcast.session import scratch_path


def csv_files(root: str) -> list[Path]:
    return sorted(p for p in Path(root.removeprefix("file://")).rglob("*.csv") if p.is_file())


def test_forecast_files_per_run(spark, sf01):
    out = scratch_path(spark, "test-forecast")
    report = forecasts.write_forecast(spark, sf01, out_dir=out).collect()
    files = csv_files(out)
    assert len(files) == len(report) > 0
    for r in report:
        (file,) = [f for f in files if f.parent.name == f"series_id={r.series_id}" and f.name == r.file_name]
        lines = file.read_text().splitlines()
        assert lines[0] == "timestamp,long_flux_pred,goes_class_pred"
        times = [line.split(",")[0] for line in lines[1:]]
        assert times == sorted(times) and len(times) == r.n_rows
        assert r.file_name == f"forecast_{r.model}_{r.first_time:%Y_%m_%d}-{r.last_time:%Y_%m_%d}.csv"


def test_hourly_files_are_prefixed(spark, sf01):
    out = scratch_path(spark, "test-hourly")
    hours = forecasts.hourly_rollup(spark, sf01, out_dir=out)
    named = {(p.parent.name, p.name) for p in csv_files(f"{out}/csv")}
    runs = hours.select("series_id", "model", "origin").distinct().count()
    assert len(named) == runs and all(n.startswith("processed_forecast_") for _, n in named)


def test_observation_files_are_time_ordered(spark, sf01):
    out = scratch_path(spark, "test-observations")
    back = archive.write_observations(spark, sf01, out_dir=out)
    assert back.count() == archive.observations(spark, sf01).count()
    for f in csv_files(out):
        lines = f.read_text().splitlines()
        assert lines[0] == "timestamp,long_flux,short_flux,goes_class"
        times = [line.split(",")[0] for line in lines[1:]]
        assert times == sorted(times)
