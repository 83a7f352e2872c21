"""Jobs over the decoded archive: classes, logs, minute means, grids, fills and events.

Each job takes a session and the folder holding the tables and returns a
lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fluxcast.functions import flare_class as flare_class_of
from fluxcast.functions import floor_minute, log_flux as log_of
from fluxcast.operators.events import daily_peak, flare_episodes as episodes_of, gap_runs as gaps_of, numbered_by_time
from fluxcast.operators.forecast import load_bundle
from fluxcast.operators.grid import fill_gaps, regular_grid as grid_of
from fluxcast.operators.resample import archive_minute_means, archive_readings, hourly_rollup
from fluxcast.plans.sql_parts import ARCHIVE_MINUTES, cls, filled, grid, log, neighbours
from fluxcast.session import scratch_path
from fluxcast.sources import files, tables

CHANNELS = ["long_flux", "short_flux"]
KEYS = ["series_id"]


def flare_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every archive reading labelled with the flare class of its long-band flux."""
    a = tables.archive(spark, data_dir)
    return a.select("source_file", "timestamp", "xrsb", flare_class_of("xrsb").alias("goes_class"))


def log_flux(spark: SparkSession, data_dir: str) -> DataFrame:
    """Floored base-10 logs of both archive channels (zero and negatives give -12)."""
    a = tables.archive(spark, data_dir)
    return a.select("source_file", "timestamp", log_of("xrsb").alias("log_long"), log_of("xrsa").alias("log_short"))


def standardize(spark: SparkSession, data_dir: str, model_id: str = "block_w12_b3") -> DataFrame:
    """Archive log flux scaled by a stored per-channel input scaler, and scaled back."""
    bundle = load_bundle(tables.model_params(spark, data_dir), model_id)
    m0, m1 = float(bundle.x_mean[0]), float(bundle.x_mean[1])
    s0, s1 = float(bundle.x_scale[0]), float(bundle.x_scale[1])
    a = tables.archive(spark, data_dir)
    z_long = (log_of("xrsb") - F.lit(m0)) / F.lit(s0)
    z_short = (log_of("xrsa") - F.lit(m1)) / F.lit(s1)
    return a.select(
        "source_file", "timestamp",
        z_long.alias("z_long"), z_short.alias("z_short"),
        (z_long * F.lit(s0) + F.lit(m0)).alias("back_long"),
        (z_short * F.lit(s1) + F.lit(m1)).alias("back_short"),
    )


def minute_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean of each channel per stream and minute over all file versions."""
    return archive_minute_means(tables.archive(spark, data_dir))


def regular_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive minute means on a gap-free minute grid from each stream's first to last minute."""
    grid = grid_of(archive_minute_means(tables.archive(spark, data_dir)), KEYS, CHANNELS)
    return grid.select("series_id", "timestamp", *CHANNELS)


def _filled(spark: SparkSession, data_dir: str, method: str) -> DataFrame:
    grid = grid_of(archive_minute_means(tables.archive(spark, data_dir)), KEYS, CHANNELS)
    return fill_gaps(grid, KEYS, CHANNELS, method).select("series_id", "timestamp", *CHANNELS)


def interpolate_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaps of the archive minute grid filled linearly in time; the ends stay NULL."""
    return _filled(spark, data_dir, "interpolate")


def forward_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each channel's last valid value carried forward over the archive minute grid."""
    return _filled(spark, data_dir, "ffill")


def backward_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each channel's next valid value carried backward over the archive minute grid."""
    return _filled(spark, data_dir, "bfill")


def gap_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of minutes without any archive reading between each stream's first and last reading."""
    a = tables.archive(spark, data_dir)
    observed = a.select("series_id", floor_minute("timestamp").alias("timestamp")).distinct()
    return gaps_of(observed)


def daily_peak_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each stream's daily peak minute-mean long flux, when it happened and its class."""
    return daily_peak(archive_minute_means(tables.archive(spark, data_dir)))


def flare_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of consecutive minutes at class M or X per stream, with their peak."""
    return episodes_of(archive_minute_means(tables.archive(spark, data_dir)))


def flux_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Daily approximate percentiles (50, 90, 99) of long-band flux per stream.

    ``percentile_approx`` keeps a mergeable sketch per group, so the
    aggregation is partial before the shuffle and its memory is bounded by
    ``accuracy``, not by the rows of a day.
    """
    a = tables.archive(spark, data_dir)
    x = F.col("xrsb")
    vals = a.where(x.isNotNull() & ~F.isnan(x))
    q = F.percentile_approx(x, [0.5, 0.9, 0.99], accuracy)
    return vals.groupBy("series_id", F.to_date("timestamp").alias("day")).agg(
        F.count(F.lit(1)).alias("n"), q.alias("_q")
    ).select("series_id", "day", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"))


def hourly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly mean long flux and class per stream and UTC day, from archive minute means."""
    minutes = archive_minute_means(tables.archive(spark, data_dir)).withColumn("day", F.to_date("timestamp"))
    hours = hourly_rollup(minutes, ["series_id", "day"], "long_flux", "class")
    return hours.select("series_id", "day", F.hour("timestamp").alias("hour"), "long_flux", "class")


def seasonal_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each stream's mean log flux by minute of day, every day with a reading weighing the same."""
    minutes = archive_minute_means(tables.archive(spark, data_dir)).where(F.col("long_flux").isNotNull())
    minute = (F.hour("timestamp") * 60 + F.minute("timestamp")).alias("minute_of_day")
    profile = minutes.groupBy("series_id", minute).agg(F.count(F.lit(1)).alias("n_days"), F.avg(log_of("long_flux")).alias("mean_log"))
    bounds = ((-4, "X"), (-5, "M"), (-6, "C"), (-7, "B"))
    cls_of = F.coalesce(*(F.when(F.col("mean_log") >= low, F.lit(name)) for low, name in bounds), F.lit("A"))
    return profile.withColumn("goes_class_pred", cls_of)


def order_by_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive readings numbered by time within each stream (ties by source file)."""
    a = tables.archive(spark, data_dir).select("series_id", "timestamp", "source_file", "xrsa", "xrsb")
    numbered = numbered_by_time(a, KEYS, ["timestamp", "source_file"])
    return numbered.select("series_id", "rn", "timestamp", "source_file", "xrsa", "xrsb")


def time_range(spark: SparkSession, data_dir: str, start: str = "2024-06-10 00:00:00", end: str = "2024-06-12 00:00:00") -> DataFrame:
    """Archive readings whose minute lies in ``[start, end]``, both inclusive.

    The raw timestamp is bounded too (``< end + 1 minute``) so the filter
    reaches the Parquet scan; the floored minute alone would not.
    """
    a = tables.archive(spark, data_dir)
    lo, hi = F.to_timestamp(F.lit(start)), F.to_timestamp(F.lit(end))
    raw = a.where((F.col("timestamp") >= lo) & (F.col("timestamp") < hi + F.expr("INTERVAL 1 MINUTE")))
    rows = archive_readings(raw)
    return rows.where(F.col("timestamp").between(lo, hi))


def observations(spark: SparkSession, data_dir: str) -> DataFrame:
    minutes = archive_minute_means(tables.archive(spark, data_dir))
    return minutes.withColumn("goes_class", flare_class_of("long_flux"))


def write_observations(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Writes archive minute observations as time-ordered CSV per stream and reads them back."""
    path = out_dir or scratch_path(spark, "observations")
    obs = observations(spark, data_dir)
    if not files.write_observations(obs, path):
        return obs.where(F.lit(False))
    return files.read_observations(spark, path).select("series_id", "timestamp", "long_flux", "short_flux", "goes_class")


# Reference SQL (DuckDB) restating each job's result, compared with the jobs in tests.

FLARE_CLASS_SQL = f"""WITH {ARCHIVE_MINUTES}
SELECT source_file, ts AS "timestamp", xrsb, {cls('xrsb')} AS goes_class FROM archive"""

LOG_FLUX_SQL = f"""WITH {ARCHIVE_MINUTES}
SELECT source_file, ts AS "timestamp", {log('xrsb')} AS log_long, {log('xrsa')} AS log_short FROM archive"""

STANDARDIZE_SQL = f"""WITH {ARCHIVE_MINUTES},
sc AS (
  SELECT max(CASE WHEN role = 'x_mean' AND position = 0 THEN value END) AS m0,
         max(CASE WHEN role = 'x_scale' AND position = 0 THEN value END) AS s0,
         max(CASE WHEN role = 'x_mean' AND position = 1 THEN value END) AS m1,
         max(CASE WHEN role = 'x_scale' AND position = 1 THEN value END) AS s1
  FROM model_params WHERE model_id = 'block_w12_b3'
),
z AS (SELECT source_file, ts, ({log('xrsb')} - m0) / s0 AS z_long, ({log('xrsa')} - m1) / s1 AS z_short, m0, s0, m1, s1 FROM archive, sc)
SELECT source_file, ts AS "timestamp", z_long, z_short, z_long * s0 + m0 AS back_long, z_short * s1 + m1 AS back_short FROM z"""

MINUTE_MEAN_SQL = f"""WITH {ARCHIVE_MINUTES}
SELECT series_id, ts AS "timestamp", long_flux, short_flux FROM archive_minutes"""

REGULAR_GRID_SQL = f"""WITH {ARCHIVE_MINUTES},{grid('archive_minutes', 'series_id')}
SELECT series_id, ts AS "timestamp", long_flux, short_flux FROM grid"""


def _fill_sql(method: str) -> str:
    return f"""WITH {ARCHIVE_MINUTES},{grid('archive_minutes', 'series_id')},{neighbours('grid', 'series_id')}
SELECT series_id, ts AS "timestamp", {filled('long_flux', 'l', method)} AS long_flux, {filled('short_flux', 's', method)} AS short_flux FROM nb"""


INTERPOLATE_TIME_SQL = _fill_sql("interpolate")
FORWARD_FILL_SQL = _fill_sql("ffill")
BACKWARD_FILL_SQL = _fill_sql("bfill")

GAP_RUNS_SQL = f"""WITH {ARCHIVE_MINUTES},
obs AS (SELECT DISTINCT series_id, date_trunc('minute', ts) AS ts FROM archive),
prev AS (SELECT series_id, ts, lag(ts) OVER (PARTITION BY series_id ORDER BY ts) AS p FROM obs)
SELECT series_id, p + INTERVAL 1 MINUTE AS gap_start, ts - INTERVAL 1 MINUTE AS gap_end,
       CAST((epoch_us(ts) - epoch_us(p)) / 60000000 AS BIGINT) - 1 AS minutes
FROM prev WHERE p IS NOT NULL AND epoch_us(ts) - epoch_us(p) > 60000000"""

DAILY_PEAK_CLASS_SQL = f"""WITH {ARCHIVE_MINUTES},
ranked AS (
  SELECT series_id, CAST(ts AS DATE) AS day, ts, long_flux,
         row_number() OVER (PARTITION BY series_id, CAST(ts AS DATE) ORDER BY long_flux DESC, ts) AS r
  FROM archive_minutes WHERE long_flux IS NOT NULL
)
SELECT series_id, day, long_flux AS peak_flux, ts AS peak_time, {cls('long_flux')} AS peak_class FROM ranked WHERE r = 1"""

FLARE_EPISODES_SQL = f"""WITH {ARCHIVE_MINUTES},
mx AS (
  SELECT series_id, ts, long_flux,
         epoch_us(ts) // 60000000 - row_number() OVER (PARTITION BY series_id ORDER BY ts) AS island
  FROM archive_minutes WHERE {cls('long_flux')} IN ('M', 'X')
),
ep AS (SELECT series_id, min(ts) AS episode_start, max(ts) AS episode_end, count(*) AS minutes, max(long_flux) AS peak_flux FROM mx GROUP BY series_id, island)
SELECT series_id, episode_start, episode_end, minutes, peak_flux, {cls('peak_flux')} AS peak_class FROM ep"""

HOURLY_PROFILE_SQL = f"""WITH {ARCHIVE_MINUTES},
hm AS (SELECT series_id, CAST(ts AS DATE) AS day, date_trunc('hour', ts) AS h, avg(long_flux) AS long_flux FROM archive_minutes GROUP BY ALL),
hb AS (SELECT series_id, day, min(h) AS lo, max(h) AS hi FROM hm GROUP BY ALL),
span AS (SELECT series_id, day, unnest(generate_series(lo, hi, INTERVAL 1 HOUR)) AS h FROM hb)
SELECT s.series_id, s.day, CAST(hour(s.h) AS INTEGER) AS hour, hm.long_flux, {cls('hm.long_flux')} AS class
FROM span s LEFT JOIN hm USING (series_id, day, h)"""

ORDER_BY_TIME_SQL = f"""WITH {ARCHIVE_MINUTES}
SELECT series_id, row_number() OVER (PARTITION BY series_id ORDER BY ts, source_file) AS rn, ts AS "timestamp", source_file, xrsa, xrsb FROM archive"""

TIME_RANGE_SQL = f"""WITH {ARCHIVE_MINUTES}
SELECT series_id, date_trunc('minute', ts) AS "timestamp", xrsb AS long_flux, xrsa AS short_flux FROM archive
WHERE date_trunc('minute', ts) BETWEEN TIMESTAMP '2024-06-10 00:00:00' AND TIMESTAMP '2024-06-12 00:00:00'"""

OBSERVATIONS_SQL = f"""WITH {ARCHIVE_MINUTES}
SELECT series_id, ts AS "timestamp", long_flux, short_flux, {cls('long_flux')} AS goes_class FROM archive_minutes"""

SEASONAL_PROFILE_SQL = f"""WITH {ARCHIVE_MINUTES},
p AS (SELECT series_id, CAST(hour(ts) * 60 + minute(ts) AS INTEGER) AS minute_of_day, count(*) AS n_days, avg({log('long_flux')}) AS mean_log
      FROM archive_minutes WHERE long_flux IS NOT NULL GROUP BY ALL)
SELECT *, CASE WHEN mean_log >= -4 THEN 'X' WHEN mean_log >= -5 THEN 'M' WHEN mean_log >= -6 THEN 'C' WHEN mean_log >= -7 THEN 'B' ELSE 'A' END AS goes_class_pred FROM p"""
