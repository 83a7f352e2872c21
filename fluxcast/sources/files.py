"""Readers and writers of landed files: feed JSON, archive files, observation and forecast CSV.

Every reader declares its schema; nothing is inferred, so a malformed file
cannot change a column's type and no pass over the data is spent on
inference.
"""

from __future__ import annotations

import uuid
from urllib.parse import quote

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fluxcast.functions import flare_class, floor_minute, format_time, nan_to_null, parse_iso_utc

FEED_SCHEMA = T.StructType(
    [
        T.StructField("series_id", T.StringType()),
        T.StructField("snapshot_at", T.TimestampType()),
        T.StructField("time_tag", T.StringType()),
        T.StructField("satellite", T.IntegerType()),
        T.StructField("energy", T.StringType()),
        T.StructField("flux", T.DoubleType()),
    ]
)

ARCHIVE_SCHEMA = T.StructType(
    [
        T.StructField("series_id", T.StringType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("xrsa", T.DoubleType()),
        T.StructField("xrsb", T.DoubleType()),
        T.StructField("quality_flag", T.IntegerType()),
    ]
)

# Observation CSV: the header of uploaded files; flux and class stay text.
OBSERVATION_TEXT_SCHEMA = T.StructType(
    [
        T.StructField("timestamp", T.StringType()),
        T.StructField("long_flux", T.StringType()),
        T.StructField("short_flux", T.StringType()),
        T.StructField("goes_class", T.StringType()),
    ]
)

OBSERVATION_SCHEMA = T.StructType(
    [
        T.StructField("timestamp", T.StringType()),
        T.StructField("long_flux", T.DoubleType()),
        T.StructField("short_flux", T.DoubleType()),
        T.StructField("goes_class", T.StringType()),
    ]
)


def read_feed_json(spark: SparkSession, path: str) -> DataFrame:
    """Feed snapshots written as JSON arrays of records, read with ``FEED_SCHEMA``.

    Each file holds one JSON array (``multiLine``); an empty array adds no
    rows. Fields outside the schema are ignored and missing fields are NULL.
    NaN flux reads as NULL.
    """
    df = (
        spark.read.schema(FEED_SCHEMA)
        .option("multiLine", True)
        .option("mode", "PERMISSIVE")
        .option("allowNonNumericNumbers", True)
        .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS][XXX]")
        .option("recursiveFileLookup", True)
        .json(path)
    )
    return df.withColumn("flux", nan_to_null("flux"))


def read_archive(spark: SparkSession, path: str, report_path: str | None = None) -> DataFrame:
    """Decoded archive files (Parquet, any folder depth), skipping unreadable files.

    With ``report_path``, the skipped files are written there as a table.

    ``ignoreCorruptFiles`` makes a file that cannot be decoded add no rows
    instead of failing the job. Output: ``series_id``, minute-floored
    ``timestamp``, ``long_flux`` (xrsb) and ``short_flux`` (xrsa), NaN as NULL.
    """
    if report_path:
        unreadable_files(spark, path).write.mode("errorifexists").parquet(report_path)
    df = (
        spark.read.schema(ARCHIVE_SCHEMA)
        .option("ignoreCorruptFiles", True)
        .option("recursiveFileLookup", True)
        .option("pathGlobFilter", "*.parquet")
        .parquet(path)
    )
    return df.select(
        "series_id",
        floor_minute("timestamp").alias("timestamp"),
        nan_to_null("xrsb").alias("long_flux"),
        nan_to_null("xrsa").alias("short_flux"),
    )


def unreadable_files(spark: SparkSession, path: str) -> DataFrame:
    """Archive files under ``path`` that cannot be decoded in full, as ``(path, reason)``.

    Files are listed without their content and dealt over the executors,
    which decode the archive columns one row group at a time, so damage inside
    a file is found too.
    """
    columns = ARCHIVE_SCHEMA.fieldNames()

    def decode(batches):
        for batch in batches:
            found = []
            for name in batch["path"]:
                store, file = fs.FileSystem.from_uri(name if "://" in name else name.replace("file:", "file://", 1))
                try:
                    with store.open_input_file(file) as source:
                        content = pq.ParquetFile(source)
                        for group in range(content.num_row_groups):
                            content.read_row_group(group, columns=columns)
                except (pa.ArrowException, OSError) as error:
                    found.append((name, str(error)))
            yield pd.DataFrame(found, columns=["path", "reason"])

    listed = spark.read.format("binaryFile").option("recursiveFileLookup", True).option("pathGlobFilter", "*.parquet").load(path)
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return listed.select("path").repartition(tasks).mapInPandas(decode, "path string, reason string")


def read_series_csv(spark: SparkSession, path: str) -> DataFrame:
    """Observation CSV files with a header: file name, parsed timestamp, flux and class as text.

    Times read as ``YYYY-MM-DD HH:MM:SS`` or with ``T`` (UTC). An empty field
    is NULL; repeated lines stay.
    """
    df = (
        spark.read.schema(OBSERVATION_TEXT_SCHEMA)
        .option("header", True)
        .option("mode", "PERMISSIVE")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("recursiveFileLookup", True)
        .csv(path)
    )
    return df.select(
        F.col("_metadata.file_name").alias("file_name"),
        parse_iso_utc("timestamp").alias("timestamp"),
        "long_flux",
        "short_flux",
        "goes_class",
    )


def remove_own_output(spark: SparkSession, path: str) -> None:
    """Deletes a folder this run has just written (used only on output the caller created)."""
    jvm = spark.sparkContext._jvm
    target = jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(target, True)


def write_observations(observations: DataFrame, path: str) -> bool:
    """Writes minute observations as CSV with a header, one folder per stream.

    Rows are hashed on (stream, day) and sorted within each task, so every
    file is time-ordered, a busy stream spreads over one task per day, and no
    sampling pass over the input is needed (as range partitioning would). The plan runs once; if it produced no rows, the folder
    just written is removed again, so nothing is left, and False is returned.
    """
    spark = observations.sparkSession
    out = observations.select(
        "series_id",
        format_time("timestamp").alias("timestamp"),
        "long_flux",
        "short_flux",
        F.coalesce(F.col("goes_class"), flare_class("long_flux")).alias("goes_class"),
    )
    (
        out.repartition("series_id", F.substring("timestamp", 1, 10))
        .sortWithinPartitions("series_id", "timestamp")
        .write.mode("errorifexists")
        .partitionBy("series_id")
        .option("header", True)
        .csv(path)
    )
    if read_observations(spark, path).isEmpty():
        remove_own_output(spark, path)
        return False
    return True


def read_observations(spark: SparkSession, path: str) -> DataFrame:
    """Reads observations written by ``write_observations`` back with typed columns."""
    schema = T.StructType([*OBSERVATION_SCHEMA.fields, T.StructField("series_id", T.StringType())])
    df = spark.read.schema(schema).option("header", True).csv(path)
    return df.select(
        "series_id",
        F.to_timestamp("timestamp", "yyyy-MM-dd HH:mm:ss").alias("timestamp"),
        "long_flux",
        "short_flux",
        "goes_class",
    )


def write_run_csv(runs: DataFrame, path: str, run_keys: list[str], name_col: str, columns: list[str]) -> None:
    """Writes one CSV file per run, under its stream's folder and the name in ``name_col``.

    A run covers at most a day of minutes and is written by one task, in order
    of time; a repeated task writes the same file again. Times are written as
    ``YYYY-MM-DD HH:MM:SS``. Two runs with one file name are an error.
    ``path`` must be a folder that all executors share.
    """

    def write(run: pd.DataFrame) -> pd.DataFrame:
        name = run[name_col].iloc[0]
        if len(run[run_keys].drop_duplicates()) > 1:
            raise ValueError(f"several runs would be written to {name}")
        store, folder = fs.FileSystem.from_uri(f"{path}/series_id={quote(str(run['series_id'].iloc[0]), safe='-_. ')}")
        store.create_dir(folder, recursive=True)
        unfinished = f"{folder}/.{uuid.uuid4().hex}"
        with store.open_output_stream(unfinished) as out:
            out.write(run.sort_values("timestamp")[columns].to_csv(index=False).encode())
        store.move(unfinished, f"{folder}/{name}")
        return pd.DataFrame({"file": [name]})

    other = [k for k in run_keys if k != "series_id"]
    out = runs.select("series_id", name_col, *other, *[format_time(c).alias(c) if c == "timestamp" else F.col(c) for c in columns])
    out.groupBy("series_id", name_col).applyInPandas(write, "file string").write.format("noop").mode("overwrite").save()


def read_run_csv(spark: SparkSession, path: str, name_col: str) -> DataFrame:
    """Reads run CSV files back: the stream, the file name and the timestamps written."""
    schema = "timestamp string, long_flux_pred double, goes_class_pred string, series_id string"
    df = spark.read.schema(schema).option("header", True).csv(path)
    return df.select("*", F.col("_metadata.file_name").alias(name_col)).withColumn("timestamp", F.to_timestamp("timestamp", "yyyy-MM-dd HH:mm:ss"))
