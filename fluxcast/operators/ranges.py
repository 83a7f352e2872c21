"""Ranges around forecasts, from the errors the same model made before at the same lead.

Errors are summed up in mergeable quantile sketches, one per model, lead hour
and stretch of time between two forecast origins. A running merge over the
origins then gives, for each of them, the quantiles of all errors known by
then. A sketch has a bounded size, so no task sees the errors themselves twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fluxcast.functions import is_finite, linear_flux, log_flux
from fluxcast.operators.grid import HOUR_MICROS
from fluxcast.operators.scoring import RUN_KEYS
from fluxcast.session import stored

#: Size of a sketch: ranks are right within about 0.4% of the number of errors.
SKETCH_SIZE = 800
CELL = ["model", "lead_hour", "origin"]


def led_minutes(runs: DataFrame) -> DataFrame:
    """Forecast minutes with a prediction, each once, with the whole hours since their origin."""
    once = runs.where(is_finite("long_flux_pred")).select(*RUN_KEYS, "timestamp", "long_flux_pred").dropDuplicates([*RUN_KEYS, "timestamp"])
    return once.withColumn("lead_hour", F.floor((F.unix_micros("timestamp") - F.unix_micros("origin")) / HOUR_MICROS))


def past_errors(forecast: DataFrame, minutes: DataFrame, low: float, high: float) -> DataFrame:
    """(model, lead_hour, origin, low_error, high_error, n_errors) from all minutes before each origin."""
    origins = forecast.groupBy("model").agg(F.array_sort(F.collect_set("origin")).alias("origins"))
    times = forecast.select("model", "timestamp").distinct().join(origins, "model")
    known_by = times.select("model", "timestamp", F.get(F.filter("origins", lambda o: o > F.col("timestamp")), F.lit(0)).alias("known_by"))
    actual = minutes.where(F.col("long_flux").isNotNull()).select("series_id", "timestamp", "long_flux")
    error = log_flux("long_flux") - log_flux("long_flux_pred")
    errors = forecast.join(actual, ["series_id", "timestamp"]).select("model", "lead_hour", "timestamp", error.alias("error"))
    sketches = errors.join(known_by.where("known_by IS NOT NULL"), ["model", "timestamp"]).groupBy("model", "lead_hour", F.col("known_by").alias("origin")).agg(
        F.kll_sketch_agg_double("error", SKETCH_SIZE).alias("sketch"), F.count("*").alias("n")
    )
    until = Window.partitionBy("model", "lead_hour").orderBy("origin").rowsBetween(Window.unboundedPreceding, 0)
    merged = forecast.select(*CELL).distinct().join(sketches, CELL, "full").select(
        *CELL, F.kll_merge_agg_double("sketch").over(until).alias("sketch"), F.coalesce(F.sum("n").over(until), F.lit(0)).alias("n_errors")
    )
    at = lambda q: F.when(F.col("n_errors") > 0, F.kll_sketch_get_quantile_double("sketch", F.lit(q)))
    return merged.select(*CELL, at(low).alias("low_error"), at(high).alias("high_error"), "n_errors")


def forecast_ranges(runs: DataFrame, minutes: DataFrame, low: float = 0.05, high: float = 0.95) -> DataFrame:
    """Every forecast minute with the range that its flux should lie in, and the number of errors behind it.

    Ranges are NULL for a model's first origins, before any of its minutes was observed.
    """
    forecast = stored(led_minutes(runs), "led-minutes")
    errors = stored(past_errors(forecast, minutes, low, high), "past-errors")
    flux = lambda e: linear_flux(log_flux("long_flux_pred") + F.col(e))
    return forecast.join(errors, CELL).select(
        *RUN_KEYS, "timestamp", "lead_hour", "long_flux_pred", flux("low_error").alias("low_flux"), flux("high_error").alias("high_flux"), "n_errors"
    )


def coverage(ranges: DataFrame, minutes: DataFrame) -> DataFrame:
    """Per model and lead hour: observed minutes with a range, and the share inside it."""
    both = ranges.where("n_errors > 0").join(minutes.where(F.col("long_flux").isNotNull()).select("series_id", "timestamp", "long_flux"), ["series_id", "timestamp"])
    log = lambda c: log_flux(c)
    inside = (log("long_flux") >= log("low_flux") - 1e-12) & (log("long_flux") <= log("high_flux") + 1e-12)
    return both.groupBy("model", "lead_hour").agg(F.count("*").alias("n"), F.avg(inside.cast("double")).alias("inside"))
