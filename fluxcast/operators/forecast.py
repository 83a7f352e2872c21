"""Linear model bundles, batch scoring and recursive forecasting.

A bundle maps a window of ``W`` rows of log flux (long, short), oldest first,
to ``B`` future values of log long flux:

    z_p = (x_p - x_mean_p) / x_scale_p
    y_s = y_mean_s + y_scale_s * (bias_s + sum_p weight_{s,p} * z_p)

with ``p = 2r + c`` for row ``r`` and channel ``c``. One-step bundles scale
each position, block bundles each channel. Bundles are small and of fixed
size (``B x 2W`` weights), so they are collected once and shipped with the
tasks; series data never leaves the executors.

Forecasts recurse: each call's output is appended to the buffer and the
oldest rows drop out. Steps depend on each other, so parallelism is across
seeds: ``mapInPandas`` advances every seed of an Arrow batch together with
one matrix product per step.
"""

from __future__ import annotations

import math
import sys
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fluxcast.functions import LOG_FLOOR, flare_class, linear_flux, nan_to_null
from fluxcast.operators.grid import MINUTE_MICROS

# Ship this module's code with the tasks that score, so executors need no
# installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

LOG_MIN = math.log10(LOG_FLOOR)
PARAM_ROLES = ("x_mean", "x_scale", "y_mean", "y_scale", "weight", "bias")


@dataclass(frozen=True)
class LinearBundle:
    model_id: str
    window: int
    block: int
    x_mean: np.ndarray  # (2W,) per position
    x_scale: np.ndarray  # (2W,)
    y_mean: np.ndarray  # (B,)
    y_scale: np.ndarray  # (B,)
    weight: np.ndarray  # (B, 2W)
    bias: np.ndarray  # (B,)

    def predict(self, x: np.ndarray) -> np.ndarray:
        """Log predictions ``(n, B)`` for flattened buffers ``x`` of shape ``(n, 2W)``."""
        z = (x - self.x_mean) / self.x_scale
        return self.y_mean + self.y_scale * (self.bias + z @ self.weight.T)


def bundle_from_rows(rows: list) -> LinearBundle:
    """Builds a bundle from its parameter rows (model_id, window_rows, block_steps, role, step, position, value)."""
    if not rows:
        raise ValueError("no parameter rows for the bundle")
    model_id = rows[0]["model_id"]
    w, b = int(rows[0]["window_rows"]), int(rows[0]["block_steps"])
    width = 2 * w
    x_mean, x_scale = {}, {}
    y_mean, y_scale, bias = np.zeros(b), np.ones(b), np.zeros(b)
    weight = np.zeros((b, width))
    for r in rows:
        role, s, p, v = r["role"], int(r["step"]), int(r["position"]), float(r["value"])
        if role == "x_mean":
            x_mean[p] = v
        elif role == "x_scale":
            x_scale[p] = v
        elif role == "y_mean":
            y_mean[s] = v
        elif role == "y_scale":
            y_scale[s] = v
        elif role == "bias":
            bias[s] = v
        elif role == "weight":
            weight[s, p] = v
    per_channel = len(x_mean) == 2 and width > 2
    positions = np.arange(width)
    src = positions % 2 if per_channel else positions
    xm = np.array([x_mean[int(i)] for i in src])
    xs = np.array([x_scale[int(i)] for i in src])
    return LinearBundle(model_id, w, b, xm, xs, y_mean, y_scale, weight, bias)


def load_bundle(params: DataFrame, model_id: str) -> LinearBundle:
    """Collects one bundle's parameters (a fixed-size table) from the parameter table."""
    rows = params.where(F.col("model_id") == F.lit(model_id)).collect()
    return bundle_from_rows([r.asDict() for r in rows])


def _stack(buffers: pd.Series, window: int) -> np.ndarray:
    """Stacks buffers (arrays of [long, short]) into ``(n, W, 2)``; missing values become NaN."""
    flat = np.concatenate([np.concatenate(list(b)[-window:]) for b in buffers]) if len(buffers) else np.zeros(0)
    return flat.astype(float).reshape(len(buffers), window, 2)


def run_recursion(bundle: LinearBundle, windows: np.ndarray, horizon: int, feedback: str) -> np.ndarray:
    """Log forecasts ``(n, horizon)`` from ``(n, W, 2)`` windows.

    ``feedback`` decides the rows appended after each call:
    ``floor`` (the one-step default) appends ``(max(y, -12), -12)``: the
    prediction at the log floor or above, and the log floor in place of the
    short channel, which is what flooring and logging a value that is already
    a log gives; ``hold`` appends ``(y, last observed log short)`` unfloored.
    ``ceil(horizon / B)`` calls are made and the output is trimmed.
    """
    n, w, _ = windows.shape
    buf = windows.copy()
    hold_short = windows[:, -1, 1].copy()
    calls = math.ceil(horizon / bundle.block)
    out = np.empty((n, calls * bundle.block))
    for k in range(calls):
        y = bundle.predict(buf.reshape(n, 2 * w))
        out[:, k * bundle.block:(k + 1) * bundle.block] = y
        new = np.empty((n, bundle.block, 2))
        if feedback == "floor":
            new[:, :, 0] = np.maximum(y, LOG_MIN)
            new[:, :, 1] = LOG_MIN
        elif feedback == "hold":
            new[:, :, 0] = y
            new[:, :, 1] = hold_short[:, None]
        else:
            raise ValueError(f"unknown feedback: {feedback}")
        buf = np.concatenate([buf[:, bundle.block:, :], new], axis=1)[:, -w:, :]
    return out[:, :horizon]


def spread(seeds: DataFrame) -> DataFrame:
    """Seeds dealt evenly over as many tasks as a shuffle has.

    Seeds are small and their forecasts take long; adaptive execution leaves
    an explicit number of partitions alone.
    """
    return seeds.repartition(int(seeds.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def recursive_forecast(
    seeds: DataFrame,
    bundle: LinearBundle,
    id_cols: list[str],
    horizon: int,
    feedback: str = "floor",
    start_col: str = "last_time",
    start_offset_minutes: int = 1,
    chunk_seeds: int = 256,
) -> DataFrame:
    """Forecast ``horizon`` minutes from each seed buffer.

    ``seeds`` holds ``id_cols``, ``buffer`` (exactly ``W`` rows) and
    ``start_col``. Step ``k`` is stamped ``start + (k + offset)`` minutes.
    Output: ids, ``step``, ``timestamp``, ``log_pred``, ``long_flux_pred``
    and ``goes_class_pred``.
    """
    window = bundle.window
    # The start time rides along as an id column so the stamp is computed in Spark.
    ids = id_cols if start_col in id_cols else [*id_cols, start_col]
    schema = T.StructType(
        [seeds.schema[c] for c in ids]
        + [T.StructField("step", T.IntegerType()), T.StructField("log_pred", T.DoubleType())]
    )

    def run_ids(batches):
        for pdf in batches:
            for lo in range(0, len(pdf), chunk_seeds):
                part = pdf.iloc[lo:lo + chunk_seeds]
                preds = run_recursion(bundle, _stack(part["buffer"], window), horizon, feedback)
                n = len(part)
                out = {c: np.repeat(part[c].to_numpy(), horizon) for c in ids}
                out["step"] = np.tile(np.arange(horizon, dtype=np.int32), n)
                out["log_pred"] = preds.reshape(-1)
                yield pd.DataFrame(out)

    ready = spread(seeds.where(F.size("buffer") == F.lit(window)).select(*ids, "buffer"))
    steps = ready.mapInPandas(run_ids, schema)
    stamp = F.timestamp_micros(F.unix_micros(F.col(start_col)) + (F.col("step").cast("long") + start_offset_minutes) * F.lit(MINUTE_MICROS))
    log_pred = nan_to_null("log_pred")
    return steps.select(
        *id_cols,
        "step",
        stamp.alias("timestamp"),
        log_pred.alias("log_pred"),
        linear_flux(log_pred).alias("long_flux_pred"),
        flare_class(linear_flux(log_pred)).alias("goes_class_pred"),
    )


def score_once(seeds: DataFrame, bundle: LinearBundle, id_cols: list[str]) -> DataFrame:
    """One model call per seed: ``B`` log predictions as rows ``(ids, step, log_pred)``."""
    schema = T.StructType(
        [seeds.schema[c] for c in id_cols]
        + [T.StructField("step", T.IntegerType()), T.StructField("log_pred", T.DoubleType())]
    )
    window, block = bundle.window, bundle.block

    def run(batches):
        for pdf in batches:
            if pdf.empty:
                continue
            x = _stack(pdf["buffer"], window).reshape(len(pdf), 2 * window)
            y = bundle.predict(x)
            out = {c: np.repeat(pdf[c].to_numpy(), block) for c in id_cols}
            out["step"] = np.tile(np.arange(block, dtype=np.int32), len(pdf))
            out["log_pred"] = y.reshape(-1)
            yield pd.DataFrame(out)

    ready = spread(seeds.where(F.size("buffer") == F.lit(window)).select(*id_cols, "buffer"))
    return ready.mapInPandas(run, schema).withColumn("log_pred", nan_to_null("log_pred"))
