"""Aligning forecasts with observations and scoring them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fluxcast.functions import flare_class, floor_hour, is_finite, log_flux, nan_to_null
from fluxcast.operators.grid import HOUR_MICROS
from fluxcast.operators.resample import hourly_rollup

RUN_KEYS = ["series_id", "model", "origin"]


def align_forecast_actual(forecast: DataFrame, minutes: DataFrame) -> DataFrame:
    """Inner join of forecast rows to observed minute means on stream and exact time.

    Every forecast row that finds its minute is kept, repeats included, with
    the observed long flux and both classes.
    """
    actual = minutes.select("series_id", "timestamp", "long_flux")
    return forecast.join(actual, ["series_id", "timestamp"], "inner").select(
        *RUN_KEYS,
        "timestamp",
        "long_flux_pred",
        "long_flux",
        flare_class("long_flux_pred").alias("goes_class_pred"),
        flare_class("long_flux").alias("goes_class"),
    )


def share_equal(a: Column | str, b: Column | str) -> Column:
    a = F.col(a) if isinstance(a, str) else a
    b = F.col(b) if isinstance(b, str) else b
    return F.avg((a == b).cast("double"))


def class_accuracy(aligned: DataFrame, keys: list[str], pred: str = "goes_class_pred", actual: str = "goes_class") -> DataFrame:
    """Aligned rows per key and the share whose classes match; keys without rows give none."""
    return aligned.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), share_equal(pred, actual).alias("accuracy"))


def class_confusion(aligned: DataFrame) -> DataFrame:
    return aligned.groupBy(
        "model", F.col("goes_class").alias("actual_class"), F.col("goes_class_pred").alias("pred_class")
    ).agg(F.count(F.lit(1)).alias("n"))


def error_by_lead(aligned: DataFrame) -> DataFrame:
    """Mean absolute error of log flux by model and whole hours of lead after the origin."""
    ok = aligned.where(is_finite_or_inf("long_flux_pred") & is_finite_or_inf("long_flux"))
    lead = F.floor((F.unix_micros("timestamp") - F.unix_micros("origin")) / F.lit(HOUR_MICROS)).cast("int")
    err = F.abs(log_flux("long_flux_pred") - log_flux("long_flux"))
    return ok.groupBy("model", lead.alias("lead_hour")).agg(F.count(F.lit(1)).alias("n"), F.avg(err).alias("mae_log"))


def is_finite_or_inf(c: str) -> Column:
    """Not NULL and not NaN (infinities are values)."""
    return F.col(c).isNotNull() & ~F.isnan(F.col(c))


def peak_weighted_mse(aligned: DataFrame, y_mean: float, y_scale: float, keys: list[str]) -> DataFrame:
    """``sum(exp(t) * (u - t)^2) / n`` on standardized log targets ``t`` and predictions ``u``.

    Divides by the number of rows, not by the sum of the weights, so flare
    level targets weigh exponentially more.
    """
    ok = aligned.where(is_finite_or_inf("long_flux_pred") & is_finite_or_inf("long_flux"))
    t = (log_flux("long_flux") - F.lit(y_mean)) / F.lit(y_scale)
    u = (log_flux("long_flux_pred") - F.lit(y_mean)) / F.lit(y_scale)
    return ok.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        (F.sum(F.exp(t) * F.pow(u - t, 2)) / F.count(F.lit(1))).alias("loss"),
    )


def forecast_hours(forecast: DataFrame) -> DataFrame:
    """Hourly roll-up of each forecast run, empty hours inside the run kept."""
    return hourly_rollup(forecast, RUN_KEYS, "long_flux_pred", "goes_class_pred")


def actual_hours(minutes: DataFrame) -> DataFrame:
    """Mean of the long minute means per stream and clock hour with minute rows."""
    return minutes.groupBy("series_id", floor_hour("timestamp").alias("timestamp")).agg(
        F.avg(nan_to_null("long_flux")).alias("long_flux")
    ).withColumn("goes_class", flare_class("long_flux"))


def hourly_class_accuracy(forecast: DataFrame, minutes: DataFrame) -> DataFrame:
    hours = forecast_hours(forecast)
    actual = actual_hours(minutes)
    aligned = hours.join(actual, ["series_id", "timestamp"], "inner")
    return class_accuracy(aligned, RUN_KEYS)


__all__ = [
    "RUN_KEYS",
    "actual_hours",
    "align_forecast_actual",
    "class_accuracy",
    "class_confusion",
    "error_by_lead",
    "forecast_hours",
    "hourly_class_accuracy",
    "is_finite",
    "peak_weighted_mse",
]
