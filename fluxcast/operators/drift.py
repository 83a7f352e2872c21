"""How far each day's flux has moved from the days before it.

A day's values are compared with those of the two weeks before: by the
largest difference between their cumulative shares (the Kolmogorov-Smirnov
distance) and by the shift of their mean log.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fluxcast.functions import log_flux


def distance(own: np.ndarray, past: np.ndarray) -> float:
    """Largest difference between the shares of two sorted samples at or below any of their values."""
    at = np.concatenate([own, past])
    return float(np.abs(np.searchsorted(own, at, "right") / len(own) - np.searchsorted(past, at, "right") / len(past)).max())


def input_drift(observations: DataFrame, span: int = 14) -> DataFrame:
    """(series_id, day, n_day, n_past, ks, log_shift) for every stream and UTC day with values on it and in the ``span`` days before.

    Takes one row per stream and minute; missing flux doesn't count. Days are
    dealt in blocks of ``span``, and each day also goes to the block after its
    own, so a task holds two blocks of one stream, however long that is.
    """
    day = F.unix_date(F.to_date("timestamp"))
    days = observations.where(F.col("long_flux").isNotNull() & ~F.isnan("long_flux")).groupBy("series_id", day.alias("day")).agg(
        F.sort_array(F.collect_list("long_flux")).alias("flux"), F.sum(log_flux("long_flux")).alias("logs")
    )
    own = F.floor(F.col("day") / span)
    dealt = days.withColumn("block", F.explode(F.array(own, own + 1)))

    def compare(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = pd.concat(list(parts)).set_index("day").sort_index()
        block, rows = int(held["block"].iloc[0]), []
        for day, row in held.loc[block * span :].iterrows():
            past = held.loc[day - span : day - 1]
            if len(past):
                flux = np.sort(np.concatenate(past["flux"].to_list()))
                shift = row["logs"] / len(row["flux"]) - past["logs"].sum() / len(flux)
                rows.append((row["series_id"], day, len(row["flux"]), len(flux), distance(row["flux"], flux), shift))
        yield pd.DataFrame(rows, columns=["series_id", "day", "n_day", "n_past", "ks", "log_shift"])

    found = dealt.groupBy("series_id", "block").applyInPandas(compare, "series_id string, day int, n_day long, n_past long, ks double, log_shift double")
    return found.withColumn("day", F.date_from_unix_date("day"))
