"""Time-bucket aggregates: archive minute means and hourly roll-ups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fluxcast.functions import flare_class, floor_hour, floor_minute, nan_to_null
from fluxcast.operators.grid import hour_span


def archive_readings(archive: DataFrame) -> DataFrame:
    """Archive rows as observations: minute-floored time, long = xrsb, short = xrsa, NaN as NULL."""
    return archive.select(
        "series_id",
        floor_minute("timestamp").alias("timestamp"),
        nan_to_null("xrsb").alias("long_flux"),
        nan_to_null("xrsa").alias("short_flux"),
    )


def minute_mean(readings: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Mean of each channel per key and minute, NULL and NaN skipped (NULL if none).

    ``readings`` has ``timestamp`` already floored. Partial aggregation runs
    before the shuffle, so re-delivered file versions merge map-side.
    """
    keys = keys or ["series_id"]
    return readings.groupBy(*keys, "timestamp").agg(
        F.avg(nan_to_null("long_flux")).alias("long_flux"),
        F.avg(nan_to_null("short_flux")).alias("short_flux"),
    )


def archive_minute_means(archive: DataFrame) -> DataFrame:
    return minute_mean(archive_readings(archive))


def hourly_mean(minutes: DataFrame, keys: list[str], value: str, out: str) -> DataFrame:
    """Mean of ``value`` per key and clock hour over the rows present (NULL and NaN skipped)."""
    return minutes.groupBy(*keys, floor_hour("timestamp").alias("timestamp")).agg(
        F.avg(nan_to_null(value)).alias(out)
    )


def hourly_rollup(
    rows: DataFrame,
    keys: list[str],
    value: str = "long_flux_pred",
    class_col: str = "goes_class_pred",
    keep_empty_hours: bool = True,
    missing_class: str | None = "A",
) -> DataFrame:
    """Hourly mean of linear flux per key with the class of the mean.

    With ``keep_empty_hours`` every clock hour between a key's first and last
    hour appears; an hour without any value has a NULL mean and
    ``missing_class``. The span is generated from a per-key (min, max) and
    joined back on (key, hour), so no key is collected into one task.
    """
    hours = hourly_mean(rows, keys, value, value)
    if keep_empty_hours:
        span = hour_span(hours, keys)
        hours = span.join(hours, [*keys, "timestamp"], "left")
    return hours.select(*keys, "timestamp", value, flare_class(value, missing_class).alias(class_col))
