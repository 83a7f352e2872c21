"""Operators on uploaded observation files: parsing, cleaning, windows and seeds.

An uploaded file holds one stream's minutes in one role (training data, a
prediction seed or the actual day). Files are the unit of cleaning: each is
sanitized, put on a regular minute grid and filled without looking at any
other file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fluxcast.functions import log_flux, parse_decimal, parse_iso_utc
from fluxcast.operators.grid import CHUNK, MINUTE_MICROS, fill_gaps, regular_grid, with_borders

FILE_KEYS = ["file_name", "series_id"]
CHANNELS = ["long_flux", "short_flux"]
TRAINING = "training_data"
SEED = "prediction_seed"
ACTUAL = "actual"


def files_of_role(uploads: DataFrame, role: str) -> DataFrame:
    """Rows of the files whose name starts with ``<role>_``."""
    return uploads.where(F.col("file_name").startswith(role + "_"))


def sanitize_uploads(uploads: DataFrame) -> DataFrame:
    """Flux text as finite doubles; unparseable text and infinities become NULL."""
    return uploads.select(
        "file_name", "series_id", "timestamp",
        parse_decimal("long_flux").alias("long_flux"),
        parse_decimal("short_flux").alias("short_flux"),
    )


def parsed_uploads(uploads: DataFrame) -> DataFrame:
    """Sanitized rows with the timestamp text parsed as UTC (space or 'T')."""
    s = sanitize_uploads(uploads)
    return s.withColumn("timestamp", parse_iso_utc("timestamp")).where(F.col("timestamp").isNotNull())


def clean_series(uploads: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Each file as a gap-free minute series with filled channels.

    Sanitize, average repeated timestamps, regrid from the first to the last
    timestamp, interpolate linearly in time, then carry values forward and
    backward. Zero is a value. A channel without any valid value in its file
    stays NULL. Output: file keys, ``timestamp``, ``long_flux``, ``short_flux``
    and the ``_chunk`` day index used for partitioning.
    """
    return clean_readings(parsed_uploads(uploads), keys or FILE_KEYS)


def clean_readings(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Numeric readings cleaned per series the way ``clean_series`` cleans a file."""
    means = rows.groupBy(*keys, "timestamp").agg(
        F.avg("long_flux").alias("long_flux"), F.avg("short_flux").alias("short_flux")
    )
    grid = regular_grid(means, keys, CHANNELS)
    return fill_gaps(grid, keys, CHANNELS, "clean")


def log_rows(clean: DataFrame) -> DataFrame:
    """Adds log long and log short flux (floored at 1e-12; NULL stays NULL)."""
    return clean.withColumn("log_long", log_flux("long_flux")).withColumn("log_short", log_flux("short_flux"))


def complete_series(clean: DataFrame) -> DataFrame:
    """Leaves out series with a channel that has no valid value; cleaning fills all others throughout."""
    return clean.where(F.col("long_flux").isNotNull() & F.col("short_flux").isNotNull())


def one_step_samples(clean: DataFrame, window: int, lead: int = 2, keys: list[str] | None = None) -> DataFrame:
    """One-step samples of each file.

    For row ``i`` from ``W`` to ``n - lead``: features are the logs of rows
    ``i-W .. i-1``, oldest first, long then short (``2W`` values); the label
    is log long flux of row ``i + lead - 1``. The default ``lead=2`` places the
    label two rows after the last feature row; ``lead=1`` is the next row.
    Windows run per file and day, each day with the rows around it that its
    samples reach.
    """
    keys = keys or FILE_KEYS
    w = Window.partitionBy(*keys, CHUNK).orderBy("timestamp")
    past = F.collect_list(F.array("log_long", "log_short")).over(w.rowsBetween(-window, -1))
    return (
        with_borders(log_rows(clean), keys, window, lead - 1)
        .select(
            *keys, "_core", F.col("timestamp").alias("anchor"), F.flatten(past).alias("features"),
            F.lead(F.struct("log_long"), lead - 1).over(w).alias("_label"),
        )
        .where(F.col("_core") & (F.size("features") == 2 * window) & F.col("_label").isNotNull())
        .select(*keys, "anchor", "features", F.col("_label.log_long").alias("label"))
    )


def multi_step_samples(
    clean: DataFrame, window: int, block: int, drop_last: bool = True, keys: list[str] | None = None
) -> DataFrame:
    """Multi-step samples of each file.

    For row ``i`` from ``W`` to ``n - B - 1`` (``n - B`` without
    ``drop_last``): features are ``W`` pairs [log long, log short] of rows
    ``i-W .. i-1``; labels are log long flux of rows ``i .. i+B-1``. Windows
    run per file and day, as those of the one-step samples.
    """
    keys = keys or FILE_KEYS
    w = Window.partitionBy(*keys, CHUNK).orderBy("timestamp")
    reach = block if drop_last else block - 1
    return (
        with_borders(log_rows(clean), keys, window, reach)
        .select(
            *keys, "_core", F.col("timestamp").alias("anchor"),
            F.collect_list(F.array("log_long", "log_short")).over(w.rowsBetween(-window, -1)).alias("features"),
            F.flatten(F.collect_list(F.array("log_long")).over(w.rowsBetween(0, block - 1))).alias("labels"),
            F.lead("timestamp", reach).over(w).alias("_last"),
        )
        .where(F.col("_core") & (F.size("features") == window) & F.col("_last").isNotNull())
        .select(*keys, "anchor", "features", "labels")
    )


def day_arrays(
    clean: DataFrame, before: int, after: int, keys: list[str] | None = None, columns: tuple[str, ...] = ("log_long", "log_short")
) -> DataFrame:
    """One row per series and day: its log minutes and those around it as one array.

    ``minutes`` alternates the columns (log long and log short flux), oldest first. It holds
    ``before`` rows ahead of the day's own and ``after`` behind them, fewer
    where the series ends; ``first`` is the place of the day's first row,
    ``count`` their number and ``start`` its time. Windowed samples are slices
    of it, so a job over them reads the series once, not once per lag.
    """
    keys = keys or FILE_KEYS
    row = F.struct("timestamp", F.array(*columns).alias("x"))
    own = F.col("_core")
    days = with_borders(log_rows(clean), keys, before, after).groupBy(*keys, CHUNK).agg(
        F.min(F.when(own, F.col("timestamp"))).alias("start"), F.count(F.when(own, 1)).alias("count"),
        F.array_sort(F.collect_list(row)).alias("_rows"),
    )
    ahead = F.size(F.filter("_rows", lambda r: r["timestamp"] < F.col("start")))
    return days.where("count > 0").select(*keys, "start", ahead.alias("first"), "count", F.flatten(F.transform("_rows", lambda r: r["x"])).alias("minutes"))


def indexed_rows(clean: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Adds the zero-based row index ``_j`` and file length ``_n`` of a regular minute series.

    On a regular grid the index follows from the time, so a small per-file
    (first, last) table replaces a sort over the whole file.
    """
    keys = keys or FILE_KEYS
    bounds = clean.groupBy(*keys).agg(
        F.unix_micros(F.min("timestamp")).alias("_lo"), F.unix_micros(F.max("timestamp")).alias("_hi")
    )
    return (
        clean.join(bounds, keys)
        .withColumn("_j", ((F.unix_micros("timestamp") - F.col("_lo")) / MINUTE_MICROS).cast("long"))
        .withColumn("_n", ((F.col("_hi") - F.col("_lo")) / MINUTE_MICROS).cast("long") + 1)
        .drop("_lo", "_hi")
    )


def seed_buffer(clean: DataFrame, window: int, keys: list[str] | None = None) -> DataFrame:
    """The last ``min(W, n)`` rows of each series as [log long, log short], oldest first.

    Only the last ``W`` rows of each file are grouped, so a group never holds
    more than ``W`` rows. Output: keys, ``last_time``, ``buffer``.
    """
    keys = keys or FILE_KEYS
    rows = log_rows(indexed_rows(clean, keys)).where(F.col("_j") >= F.col("_n") - window)
    grouped = rows.groupBy(*keys).agg(
        F.max("timestamp").alias("last_time"),
        F.array_sort(F.collect_list(F.struct("timestamp", F.array("log_long", "log_short").alias("x")))).alias("_rows"),
    )
    return grouped.select(*keys, "last_time", F.transform("_rows", lambda r: r["x"]).alias("buffer"))


def history_length(uploads: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Rows of each file's cleaned minute series: whole minutes from first to last timestamp, plus one."""
    keys = keys or FILE_KEYS
    rows = uploads.select(*keys, parse_iso_utc("timestamp").alias("timestamp")).where(F.col("timestamp").isNotNull())
    return rows.groupBy(*keys).agg(
        (F.floor((F.unix_micros(F.max("timestamp")) - F.unix_micros(F.min("timestamp"))) / MINUTE_MICROS) + 1).alias("n_rows")
    )


def require_history(uploads: DataFrame, window: int, strict: bool = False, keys: list[str] | None = None) -> DataFrame:
    """Accepts a file only if its cleaned series holds at least ``window`` rows.

    Refused files are reported with ``accepted = false``. In strict mode the
    job fails at the first refused file instead.
    """
    keys = keys or FILE_KEYS
    out = history_length(uploads, keys).withColumn("accepted", F.col("n_rows") >= F.lit(window))
    if strict:
        out = out.withColumn(
            "accepted",
            F.when(F.col("accepted"), F.lit(True)).otherwise(
                F.raise_error(F.concat(F.lit("seed file refused, too little history: "), F.col("file_name")))
            ),
        )
    return out
