"""Seed buffers as keyed streaming state: each stream's latest minutes, ready to start a forecast.

The minute table's changes are a stream of their own. Per instrument stream,
Spark keeps the last ``W`` minutes in its state store; a changed minute
replaces its earlier value or enters the buffer, and the oldest drops out. State and
progress live in the query's checkpoint, so a restart neither loses nor repeats
a minute.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from fluxcast.streaming.versioned import write_batch

cloudpickle.register_pickle_by_value(sys.modules[__name__])

PROVIDER = "spark.sql.streaming.stateStore.providerClass"
ROCKS = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
COLUMNS = ["time", "version", "long_flux", "short_flux"]
ROWS = "time array<long>, version array<long>, long_flux array<double>, short_flux array<double>"


class LastMinutes(StatefulProcessor):
    """Holds the last ``window`` minutes of one stream; of a minute's versions, the latest counts."""

    def __init__(self, window: int):
        self.window = window

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.held = handle.getValueState("minutes", ROWS)

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timer_values) -> Iterator[pd.DataFrame]:
        known = [pd.DataFrame(dict(zip(COLUMNS, map(list, self.held.get()))))] if self.held.exists() else []
        for new in rows:
            known.append(new[COLUMNS])
            merged = pd.concat(known).sort_values(["time", "version"]).drop_duplicates("time", keep="last").tail(self.window)
            known = [merged]
        values = [[None if pd.isna(v) else v for v in merged[c].tolist()] for c in COLUMNS]
        self.held.update(tuple(values))
        yield pd.DataFrame({"series_id": [key[0]], **{c: [v] for c, v in zip(COLUMNS, values)}})

    def close(self) -> None:
        pass


def follow_minutes(spark: SparkSession, minutes: str, schema: str, seeds: str, checkpoint: str, window: int) -> None:
    """Brings the buffers up to the minute table's last change and writes those that moved under ``seeds``."""
    changes = spark.readStream.schema(f"{schema}, date date, batch_id long").option("maxFileAge", "36500d").parquet(minutes)
    rows = changes.selectExpr("series_id", "unix_micros(timestamp) AS time", "batch_id AS version", "long_flux", "short_flux")
    buffers = rows.groupBy("series_id").transformWithStateInPandas(LastMinutes(window), f"series_id string, {ROWS}", "Update", "None")

    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, seeds, batch_id)

    before = spark.conf.get(PROVIDER)
    spark.conf.set(PROVIDER, ROCKS)
    try:
        query = buffers.writeStream.foreachBatch(write).outputMode("update").option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    finally:
        spark.conf.set(PROVIDER, before)
    query.awaitTermination()
