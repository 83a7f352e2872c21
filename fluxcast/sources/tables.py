"""Access to the stored tables a job reads.

Each table is one Parquet dataset named ``<name>.parquet`` in a data folder.
Reads are lazy, so filters and column choices of a job reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from fluxcast.sources.files import ARCHIVE_SCHEMA, FEED_SCHEMA

FLUX_FEED = "flux_feed"
FLUX_ARCHIVE = "flux_archive"
FLUX_UPLOADS = "flux_uploads"
FORECAST_MINUTES = "forecast_minutes"
FORECAST_REQUESTS = "forecast_requests"
MODEL_PARAMS = "model_params"


def read_table(spark: SparkSession, data_dir: str, name: str, schema: T.StructType | None = None, skip_unreadable: bool = False) -> DataFrame:
    """A stored table. Times in the tables are UTC, so the session reads and truncates them in UTC.

    With a schema no file is opened for inference. ``skip_unreadable`` lets
    files that cannot be decoded add no rows instead of failing the job.
    """
    if spark.conf.get("spark.sql.session.timeZone", "UTC") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    reader = spark.read.option("ignoreCorruptFiles", skip_unreadable)
    return (reader.schema(schema) if schema else reader).parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, FLUX_FEED, FEED_SCHEMA)


def archive(spark: SparkSession, data_dir: str, skip_unreadable: bool = False) -> DataFrame:
    return read_table(spark, data_dir, FLUX_ARCHIVE, ARCHIVE_SCHEMA, skip_unreadable)


def uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, FLUX_UPLOADS)


def forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, FORECAST_MINUTES)


def requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, FORECAST_REQUESTS)


def model_params(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, MODEL_PARAMS)
