"""Brief dropouts and spikes, told from flares by the values around them.

A value is judged against the median of the half hour around it and the median
deviation from that. A flare lasts longer than a few minutes, so it moves the
median along; a glitch does not. Days are judged apart, each with the minutes
next to it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fluxcast.functions import is_finite, log_flux
from fluxcast.operators.grid import CHUNK, with_borders

REACH = 15
LEAST_JUMP = 0.3
DEVIATIONS = 15


def _median(values: str) -> F.Column:
    """Median of a sorted array; an even number takes the mean of the middle two."""
    size = F.size(values)
    return (F.get(values, F.floor((size - 1) / 2).cast("int")) + F.get(values, F.floor(size / 2).cast("int"))) / 2


def remove_spikes(observations: DataFrame, keys: list[str], channels: tuple[str, ...] = ("long_flux", "short_flux")) -> DataFrame:
    """The observations with spikes set to NULL, and ``<channel>_spike`` for each channel.

    A spike's log flux is more than 0.3, and more than 15 median deviations,
    away from the median within 15 minutes to either side. All values are
    judged by the original data; missing ones are no spikes and take no part.
    """
    rows = with_borders(observations.select(*keys, "timestamp", *channels), keys, REACH, REACH)
    minute = F.floor(F.unix_micros("timestamp") / 60_000_000)
    near = Window.partitionBy(*keys, CHUNK).orderBy(minute).rangeBetween(-REACH, REACH)
    names = [c.removesuffix("_flux") for c in channels]
    for c, name in zip(channels, names):
        rows = rows.withColumn(f"_x_{name}", F.when(is_finite(c), log_flux(c)))
    for name in names:
        rows = rows.withColumn(f"_near_{name}", F.collect_list(f"_x_{name}").over(near))
    rows = rows.where("_core")
    for name in names:
        rows = rows.withColumn(f"_near_{name}", F.array_sort(f"_near_{name}"))
    rows = rows.select("*", *(_median(f"_near_{name}").alias(f"_m_{name}") for name in names))
    off = lambda name: F.array_sort(F.transform(f"_near_{name}", lambda x: F.abs(x - F.col(f"_m_{name}"))))
    jump = lambda name: F.abs(F.col(f"_x_{name}") - F.col(f"_m_{name}"))
    rows = rows.select("*", *(off(name).alias(f"_off_{name}") for name in names), *(jump(name).alias(f"_jump_{name}") for name in names))
    spike = {n: F.coalesce((F.col(f"_jump_{n}") > LEAST_JUMP) & (F.col(f"_jump_{n}") > DEVIATIONS * _median(f"_off_{n}")), F.lit(False)) for n in names}
    return rows.select(
        *keys, "timestamp", *(F.when(~spike[n], F.col(c)).alias(c) for c, n in zip(channels, names)), *(spike[n].alias(f"{n}_spike") for n in names)
    )
