"""Jobs over the landed feed snapshots, alone or together with the archive."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fluxcast.functions import flare_class, floor_minute as floor_to_minute, log_flux, parse_iso_utc
from fluxcast.operators import feed as feed_ops
from fluxcast.operators.resample import archive_minute_means, archive_readings, minute_mean
from fluxcast.plans.sql_parts import ARCHIVE_MINUTES, FEED_PAIRS, cls, is_nan, iso, log, nn, utc
from fluxcast.session import scratch_path
from fluxcast.sources import files, tables

DAY = timedelta(days=1)


def select_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed records of the long band (exact label) with flux named ``long_flux``."""
    return feed_ops.select_channel(tables.feed(spark, data_dir))


def pair_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long and short records joined on stream, snapshot and exact time text."""
    return feed_ops.pair_channels(tables.feed(spark, data_dir))


def floor_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each feed record's time text parsed as UTC and floored to the minute (NULL if it does not parse)."""
    f = tables.feed(spark, data_dir)
    return f.select("series_id", "snapshot_at", "time_tag", "energy", floor_to_minute(parse_iso_utc("time_tag")).alias("minute"))


def day_slice(spark: SparkSession, data_dir: str, day: str = "2024-06-25") -> DataFrame:
    """One UTC day of paired, classified feed readings per stream."""
    return feed_ops.day_slice(tables.feed(spark, data_dir), day)


def quarantine(feed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Splits feed records into (quarantined with reason, passing records)."""
    checked = feed_ops.validate_feed_records(feed)
    bad = checked.where(F.col("reason").isNotNull())
    good = checked.where(F.col("reason").isNull()).drop("reason")
    return bad, good


def validate_feed_records(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Feed records that cannot become paired readings, with the first reason that applies.

    Three tables are written under one folder: the quarantined records, which
    the job returns, the records that pass, and the counts per reason.
    """
    bad, good = quarantine(tables.feed(spark, data_dir))
    path = out_dir or scratch_path(spark, "quarantine")
    bad.write.mode("errorifexists").partitionBy("reason").parquet(f"{path}/quarantined")
    good.write.mode("errorifexists").parquet(f"{path}/passed")
    quarantined = spark.read.schema(bad.schema).parquet(f"{path}/quarantined")
    quarantine_counts(quarantined).write.mode("errorifexists").parquet(f"{path}/counts")
    return quarantined.select("series_id", "snapshot_at", "time_tag", "energy", "flux", "reason")


def quarantine_counts(quarantined: DataFrame) -> DataFrame:
    return quarantined.groupBy("reason").agg(F.count(F.lit(1)).alias("n"))


def feed_latest_revision(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest landed copy of each stream, time text and band, with its number of copies."""
    return feed_ops.feed_latest_revision(tables.feed(spark, data_dir))


def arrival_delay_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """How late feed records land after their reading time, per stream, in seconds."""
    f = tables.feed(spark, data_dir)
    t = parse_iso_utc("time_tag")
    delay = (F.unix_micros("snapshot_at") - F.unix_micros(t)) / F.lit(1e6)
    rows = f.select("series_id", delay.alias("d")).where(F.col("d").isNotNull())
    q = F.percentile_approx("d", [0.5, 0.99], accuracy)
    return rows.groupBy("series_id").agg(
        F.count(F.lit(1)).alias("n"), q.alias("_q"), F.max("d").alias("max_delay_s")
    ).select("series_id", "n", F.col("_q")[0].alias("p50_delay_s"), F.col("_q")[1].alias("p99_delay_s"), "max_delay_s")


def feed_readings(feed: DataFrame) -> DataFrame:
    """Paired feed readings as observation rows: stream, floored minute, both channels."""
    pairs = feed_ops.paired_readings(feed)
    return pairs.select("series_id", floor_to_minute("timestamp").alias("timestamp"), "long_flux", "short_flux")


def union_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive rows and paired feed readings in one observation-shaped table, duplicates kept."""
    arch = archive_readings(tables.archive(spark, data_dir))
    live = feed_readings(tables.feed(spark, data_dir))
    return arch.unionByName(live)


def _ts(text: str) -> datetime:
    return datetime.fromisoformat(text)


def ts_lit(value: datetime):
    """A timestamp literal read in the session time zone (UTC), independent of the local clock zone."""
    return F.to_timestamp(F.lit(value.strftime("%Y-%m-%d %H:%M:%S")))


def route(start: str, end: str, now: str, feed_days: int = 7) -> dict:
    """The routing decision for a requested range: archive days and feed window.

    Raises ``ValueError`` when ``end`` is before ``start``. ``end`` above
    ``now`` becomes ``now``; the cutoff is ``now - feed_days``. The archive
    serves whole days from ``start``'s day to the day of ``cutoff - 1 s``
    when ``start < cutoff``; the feed serves minutes from
    ``max(start, cutoff)`` to ``end`` when ``end >= cutoff``.
    """
    s, e, n = _ts(start), _ts(end), _ts(now)
    if e < s:
        raise ValueError(f"end {end} is before start {start}")
    e = min(e, n)
    cutoff = n - timedelta(days=feed_days)
    plan = {"start": s, "end": e, "cutoff": cutoff, "archive": None, "feed": None}
    if s < cutoff:
        first_day = datetime(s.year, s.month, s.day)
        last = cutoff - timedelta(seconds=1)
        plan["archive"] = (first_day, datetime(last.year, last.month, last.day) + DAY)
    if e >= cutoff:
        plan["feed"] = (max(s, cutoff), e)
    return plan


def routed_rows(spark: SparkSession, data_dir: str, start: str, end: str, now: str) -> DataFrame:
    """Observation rows of both sources, each scanned only over the range it serves."""
    plan = route(start, end, now)
    parts = []
    if plan["archive"]:
        lo, hi = plan["archive"]
        a = tables.archive(spark, data_dir, skip_unreadable=True)
        a = a.where((F.col("timestamp") >= ts_lit(lo)) & (F.col("timestamp") < ts_lit(hi)))
        parts.append(archive_readings(a).withColumn("source", F.lit("archive")))
    if plan["feed"]:
        lo, hi = plan["feed"]
        # Reading times are text that begins with the day, so this bound is exact and reaches the scan.
        landed = tables.feed(spark, data_dir).where(F.col("time_tag") >= F.lit(f"{lo:%Y-%m-%d}"))
        rows = feed_readings(landed)
        rows = rows.where(F.col("timestamp").between(ts_lit(lo), ts_lit(hi)))
        parts.append(rows.withColumn("source", F.lit("feed")))
    if not parts:
        raise ValueError("the requested range maps to no source")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("source", "series_id", "timestamp", "long_flux", "short_flux")


def route_sources(
    spark: SparkSession, data_dir: str,
    start: str = "2024-06-15 00:00:00", end: str = "2024-06-30 00:00:00", now: str = "2024-06-28 12:00:00",
) -> DataFrame:
    """A requested range split between archive and feed at a cutoff seven days before now, rows tagged by source."""
    return routed_rows(spark, data_dir, start, end, now)


def ingest(spark: SparkSession, data_dir: str, start: str, end: str, now: str) -> DataFrame:
    plan = route(start, end, now)
    rows = routed_rows(spark, data_dir, start, end, now)
    means = minute_mean(rows)
    means = means.where(F.col("timestamp").between(ts_lit(plan["start"]), ts_lit(plan["end"])))
    return means.withColumn("goes_class", flare_class("long_flux"))


def write_observation_table(obs: DataFrame, path: str) -> bool:
    """Writes observations as Parquet partitioned by date, time-ordered per stream.

    Hashing on (date, stream) and sorting within tasks keeps each file
    time-ordered, bounds a task by one stream-day, and needs no sampling pass
    over the input (as range partitioning would). The plan runs once; when it produced no
    rows the folder just written is removed, so nothing is left behind.
    """
    out = obs.withColumn("date", F.to_date("timestamp"))
    (
        out.repartition("date", "series_id")
        .sortWithinPartitions("date", "series_id", "timestamp")
        .write.mode("errorifexists")
        .partitionBy("date")
        .parquet(path)
    )
    if obs.sparkSession.read.schema(out.schema).parquet(path).isEmpty():
        files.remove_own_output(obs.sparkSession, path)
        return False
    return True


def ingest_observations(
    spark: SparkSession, data_dir: str,
    start: str = "2024-06-01 00:00:00", end: str = "2024-06-30 00:00:00", now: str = "2024-06-28 12:00:00",
    out_dir: str | None = None,
) -> DataFrame:
    """The minute observation table per stream from archive files and feed snapshots, routed at a cutoff.

    Archive files that cannot be decoded add no rows; ``files.unreadable_files`` names them.
    The table is written partitioned by date and the written table is returned.
    """
    obs = ingest(spark, data_dir, start, end, now)
    path = out_dir or scratch_path(spark, "observations")
    if not write_observation_table(obs, path):
        return obs.where(F.lit(False))
    return spark.read.parquet(path).select("series_id", "timestamp", "long_flux", "short_flux", "goes_class")


def source_overlap_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where archive and feed both cover a stream minute: how far apart their long flux is, in log10."""
    arch = archive_minute_means(tables.archive(spark, data_dir)).select(
        "series_id", "timestamp", F.col("long_flux").alias("a")
    ).where(F.col("a").isNotNull())
    live = feed_ops.feed_minute_means(tables.feed(spark, data_dir)).select(
        "series_id", "timestamp", F.col("long_flux").alias("f")
    ).where(F.col("f").isNotNull())
    d = F.abs(log_flux("a") - log_flux("f"))
    both = arch.join(live, ["series_id", "timestamp"], "inner").select("series_id", d.alias("d"))
    return both.groupBy("series_id").agg(
        F.count(F.lit(1)).alias("n_minutes"), F.avg("d").alias("mean_abs_log_diff"), F.max("d").alias("max_abs_log_diff")
    )


SELECT_CHANNEL_SQL = f"""
SELECT series_id, {utc('snapshot_at')} AS snapshot_at, time_tag, flux AS long_flux FROM flux_feed WHERE energy = '0.1-0.8nm'"""

PAIR_CHANNELS_SQL = f"""
SELECT l.series_id, {utc('l.snapshot_at')} AS snapshot_at, l.time_tag, l.flux AS long_flux, s.flux AS short_flux
FROM flux_feed l JOIN flux_feed s ON l.series_id = s.series_id AND l.snapshot_at = s.snapshot_at AND l.time_tag = s.time_tag
WHERE l.energy = '0.1-0.8nm' AND s.energy = '0.05-0.4nm'"""

FLOOR_MINUTE_SQL = f"""
SELECT series_id, {utc('snapshot_at')} AS snapshot_at, time_tag, energy, date_trunc('minute', {iso('time_tag')}) AS minute FROM flux_feed"""

DAY_SLICE_SQL = f"""WITH {FEED_PAIRS}
SELECT series_id, reading_time AS "timestamp", long_flux, short_flux, {cls('long_flux')} AS goes_class FROM feed_pairs
WHERE reading_time BETWEEN TIMESTAMP '2024-06-25 00:00:00' AND TIMESTAMP '2024-06-25 23:59:59'"""

VALIDATE_FEED_RECORDS_SQL = f"""WITH r AS (
  SELECT series_id, {utc('snapshot_at')} AS snapshot_at, time_tag, energy, flux,
         max(CASE WHEN energy = '0.1-0.8nm' THEN 1 ELSE 0 END) OVER k AS has_long,
         max(CASE WHEN energy = '0.05-0.4nm' THEN 1 ELSE 0 END) OVER k AS has_short
  FROM flux_feed WINDOW k AS (PARTITION BY series_id, snapshot_at, time_tag)
),
c AS (
  SELECT *, CASE
    WHEN energy NOT IN ('0.1-0.8nm', '0.05-0.4nm') THEN 'band'
    WHEN {iso('time_tag')} IS NULL THEN 'time'
    WHEN flux IS NULL OR {is_nan('flux')} THEN 'missing'
    WHEN flux < 0 THEN 'negative'
    WHEN (energy = '0.1-0.8nm' AND has_short = 0) OR (energy = '0.05-0.4nm' AND has_long = 0) THEN 'unpaired'
  END AS reason FROM r
)
SELECT series_id, snapshot_at, time_tag, energy, flux, reason FROM c WHERE reason IS NOT NULL"""

FEED_LATEST_REVISION_SQL = f"""WITH r AS (
  SELECT series_id, time_tag, energy, {utc('snapshot_at')} AS snapshot_at, flux,
         row_number() OVER (PARTITION BY series_id, time_tag, energy ORDER BY snapshot_at DESC) AS k,
         count(*) OVER (PARTITION BY series_id, time_tag, energy) AS n_copies
  FROM flux_feed
)
SELECT series_id, time_tag, energy, snapshot_at, flux, n_copies FROM r WHERE k = 1"""

UNION_SOURCES_SQL = f"""WITH {FEED_PAIRS}, {ARCHIVE_MINUTES}
SELECT series_id, date_trunc('minute', ts) AS "timestamp", {nn('xrsb')} AS long_flux, {nn('xrsa')} AS short_flux FROM archive
UNION ALL
SELECT series_id, date_trunc('minute', reading_time), long_flux, short_flux FROM feed_pairs"""

_ROUTED_TEMPLATE = f"""{FEED_PAIRS}, {ARCHIVE_MINUTES},
routed AS (
  SELECT 'archive' AS source, series_id, date_trunc('minute', ts) AS ts, {nn('xrsb')} AS long_flux, {nn('xrsa')} AS short_flux
  FROM archive WHERE CAST(ts AS DATE) BETWEEN CAST(TIMESTAMP '@start' AS DATE) AND CAST(TIMESTAMP '@cutoff' - INTERVAL 1 SECOND AS DATE)
    AND TIMESTAMP '@start' < TIMESTAMP '@cutoff'
  UNION ALL
  SELECT 'feed', series_id, date_trunc('minute', reading_time), long_flux, short_flux FROM feed_pairs
  WHERE date_trunc('minute', reading_time) BETWEEN greatest(TIMESTAMP '@start', TIMESTAMP '@cutoff') AND TIMESTAMP '@end'
    AND TIMESTAMP '@end' >= TIMESTAMP '@cutoff'
)"""



def _routed(start: str, end: str, cutoff: str) -> str:
    return _ROUTED_TEMPLATE.replace("@start", start).replace("@end", end).replace("@cutoff", cutoff)


ROUTE_SOURCES_SQL = f"""WITH {_routed('2024-06-15 00:00:00', '2024-06-28 12:00:00', '2024-06-21 12:00:00')}
SELECT source, series_id, ts AS "timestamp", long_flux, short_flux FROM routed"""

INGEST_OBSERVATIONS_SQL = f"""WITH {_routed('2024-06-01 00:00:00', '2024-06-28 12:00:00', '2024-06-21 12:00:00')},
m AS (SELECT series_id, ts, avg(long_flux) AS long_flux, avg(short_flux) AS short_flux FROM routed GROUP BY ALL)
SELECT series_id, ts AS "timestamp", long_flux, short_flux, {cls('long_flux')} AS goes_class FROM m
WHERE ts BETWEEN TIMESTAMP '2024-06-01 00:00:00' AND TIMESTAMP '2024-06-28 12:00:00'"""

SOURCE_OVERLAP_DIFF_SQL = f"""WITH {FEED_PAIRS}, {ARCHIVE_MINUTES},
d AS (
  SELECT a.series_id, abs({log('a.long_flux')} - {log('f.long_flux')}) AS d
  FROM archive_minutes a JOIN feed_minutes f ON a.series_id = f.series_id AND a.ts = f.ts
  WHERE a.long_flux IS NOT NULL AND f.long_flux IS NOT NULL
)
SELECT series_id, count(*) AS n_minutes, avg(d) AS mean_abs_log_diff, max(d) AS max_abs_log_diff FROM d GROUP BY series_id"""
