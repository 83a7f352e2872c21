"""Jobs over stored minute forecasts: roll-ups, labels, alignment and scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fluxcast.functions import (
    class_index,
    day_label,
    flare_class,
    format_time as format_time_text,
    hour_label,
    is_finite,
    linear_flux as linear_of,
    log_flux,
)
from fluxcast.operators import ranges, scoring
from fluxcast.operators.feed import feed_minute_means
from fluxcast.operators.forecast import load_bundle
from fluxcast.operators.scoring import RUN_KEYS
from fluxcast.plans.sql_parts import FEED_PAIRS, FORECASTS, cls, is_nan, log, nn
from fluxcast.session import scratch_path
from fluxcast.sources import files, tables

def one_day():
    return F.expr("INTERVAL 1 DAY")


def _runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.forecasts(spark, data_dir)


def _feed_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed_minute_means(tables.feed(spark, data_dir))


def rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return scoring.forecast_hours(_runs(spark, data_dir)).select(*RUN_KEYS, "timestamp", "long_flux_pred", "goes_class_pred")


def run_file_name(prefix: str = "") -> F.Column:
    """``<prefix>forecast_<model>_<first>-<last>.csv`` from a run's first and last timestamp."""
    return F.concat(
        F.lit(prefix + "forecast_"), F.col("model"), F.lit("_"),
        day_label(F.col("_first")), F.lit("-"), day_label(F.col("_last")), F.lit(".csv"),
    )


def _named(runs: DataFrame, prefix: str = "") -> DataFrame:
    bounds = runs.groupBy(*RUN_KEYS).agg(F.min("timestamp").alias("_first"), F.max("timestamp").alias("_last"))
    return runs.join(bounds.withColumn("file_name", run_file_name(prefix)).drop("_first", "_last"), RUN_KEYS)


def hourly_rollup(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Each minute forecast run rolled up to hourly mean flux and class, empty hours kept.

    The roll-up is stored once as a table; each run's hourly CSV, prefixed
    ``processed_``, is then written from that table, which is also what the
    job returns, so nothing is computed twice.
    """
    root = out_dir or scratch_path(spark, "hourly")
    rollup(spark, data_dir).write.mode("errorifexists").parquet(f"{root}/table")
    hours = spark.read.parquet(f"{root}/table")
    files.write_run_csv(_named(hours, "processed_"), f"{root}/csv", RUN_KEYS, "file_name", ["timestamp", "long_flux_pred", "goes_class_pred"])
    return hours


def hourly_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hour labels, class labels and class ordinals of each run that covers exactly 24 hours."""
    hours = rollup(spark, data_dir)
    counts = hours.groupBy(*RUN_KEYS).agg(F.count(F.lit(1)).alias("_hours")).where(F.col("_hours") == 24)
    full = hours.join(counts, RUN_KEYS, "left_semi")
    h = F.hour("timestamp")
    return full.select(
        *RUN_KEYS,
        h.alias("hour"),
        hour_label(h).alias("time_label"),
        F.concat(F.col("goes_class_pred"), F.lit("-Class")).alias("level"),
        class_index("goes_class_pred").alias("class_index"),
    )


def format_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast times as file text and as the date label of file names."""
    f = _runs(spark, data_dir)
    return f.select("series_id", "model", "timestamp", format_time_text("timestamp").alias("time_text"), day_label("timestamp").alias("day_label"))


def linear_flux(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positive finite predictions taken to log10 and back to linear flux."""
    f = _runs(spark, data_dir)
    p = F.col("long_flux_pred")
    ok = f.where(is_finite(p) & (p > 0))
    return ok.select("series_id", "model", "timestamp", F.log10(p).alias("log_pred"), linear_of(F.log10(p)).alias("linear"))


def aligned(spark: SparkSession, data_dir: str) -> DataFrame:
    return scoring.align_forecast_actual(_runs(spark, data_dir), _feed_minutes(spark, data_dir))


def align_forecast_actual(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each forecast minute with the observed feed minute of the same stream and time."""
    return aligned(spark, data_dir)


def class_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run: aligned minutes and the share whose predicted class matches the observed class."""
    return scoring.class_accuracy(aligned(spark, data_dir), RUN_KEYS)


def class_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aligned forecast minutes counted by model, observed class and predicted class."""
    return scoring.class_confusion(aligned(spark, data_dir))


def forecast_error_by_lead(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean absolute log-flux error by model and whole hours after the origin."""
    return scoring.error_by_lead(aligned(spark, data_dir))


def hourly_class_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run: hourly classes of the forecast against hourly classes of the feed."""
    return scoring.hourly_class_accuracy(_runs(spark, data_dir), _feed_minutes(spark, data_dir))


def peak_weighted_mse(spark: SparkSession, data_dir: str, model_id: str = "ridge_w12") -> DataFrame:
    """The peak-weighted training loss of each model's forecasts against the feed."""
    bundle = load_bundle(tables.model_params(spark, data_dir), model_id)
    return scoring.peak_weighted_mse(aligned(spark, data_dir), float(bundle.y_mean[0]), float(bundle.y_scale[0]), ["model"])


def held_values(forecast: DataFrame, minutes: DataFrame) -> DataFrame:
    """The latest valid long mean before each forecast origin.

    It comes from the origin's own day, or else from the last earlier day
    that has one: a running maximum over a summary of one row per day.
    """
    origins = forecast.select("series_id", "origin").distinct().withColumn("_oday", F.to_date("origin"))
    valid = minutes.where(F.col("long_flux").isNotNull()).select(
        "series_id", "timestamp", "long_flux", F.to_date("timestamp").alias("_day")
    )
    point = F.struct(F.col("timestamp").alias("t"), F.col("long_flux").alias("v"))
    per_day = valid.groupBy("series_id", "_day").agg(F.max(point).alias("_last"))
    marks = per_day.select("series_id", "_day", "_last", F.lit(None).cast("timestamp").alias("origin")).unionByName(
        origins.select("series_id", F.col("_oday").alias("_day"), "origin"), allowMissingColumns=True
    )
    before = Window.partitionBy("series_id").orderBy(F.unix_date("_day")).rangeBetween(Window.unboundedPreceding, -1)
    earlier = marks.withColumn("_held", F.max("_last").over(before)).where(F.col("origin").isNotNull() & F.col("_held").isNotNull()).select("series_id", "origin", "_held")
    same_day = (
        origins.join(valid, (origins.series_id == valid.series_id) & (origins._oday == valid._day), "inner")
        .where(F.col("timestamp") < F.col("origin"))
        .groupBy(origins.series_id, "origin")
        .agg(F.max(point).alias("_held"))
    )
    return (
        earlier.unionByName(same_day)
        .groupBy("series_id", "origin")
        .agg(F.max("_held").alias("_held"))
        .select("series_id", "origin", F.col("_held.v").alias("held_flux"))
    )


def persistence(forecast: DataFrame, minutes: DataFrame) -> DataFrame:
    """Accuracy of holding the last observed class for the day after each origin.

    Actual minutes are those of ``[origin, origin + 1 day)``, matched by day
    keys, so every join is an equi-join.
    """
    held = held_values(forecast, minutes).select("series_id", "origin", flare_class("held_flux").alias("held_class"))
    days = held.select("series_id", "origin", "held_class", F.explode(F.array(F.to_date("origin"), F.date_add(F.to_date("origin"), 1))).alias("_day"))
    actual = minutes.select("series_id", "timestamp", flare_class("long_flux").alias("cls"), F.to_date("timestamp").alias("_day"))
    scored = days.join(actual, ["series_id", "_day"]).where(
        (F.col("timestamp") >= F.col("origin")) & (F.col("timestamp") < F.col("origin") + one_day())
    )
    return scored.groupBy("series_id", "origin").agg(
        F.count(F.lit(1)).alias("n"), scoring.share_equal("cls", "held_class").alias("accuracy")
    )


def persistence_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hold-last-class baseline scored for each stream and forecast origin."""
    return persistence(_runs(spark, data_dir), _feed_minutes(spark, data_dir))


def skill(forecast: DataFrame, minutes: DataFrame) -> DataFrame:
    """Squared log error of each run and of holding the last value, over the run's aligned minutes."""
    runs = forecast.where(is_finite("long_flux_pred")).select(*RUN_KEYS, "timestamp", "long_flux_pred").distinct()
    actual = minutes.where(F.col("long_flux").isNotNull()).select("series_id", "timestamp", "long_flux")
    joined = runs.join(actual, ["series_id", "timestamp"]).join(held_values(forecast, minutes), ["series_id", "origin"])
    error = lambda c: F.avg(F.pow(log_flux("long_flux") - log_flux(c), F.lit(2)))
    scored = joined.groupBy(*RUN_KEYS).agg(F.count(F.lit(1)).alias("n"), error("long_flux_pred").alias("mse_log"), error("held_flux").alias("held_mse_log"))
    return scored.withColumn("skill", F.when(F.col("held_mse_log") != 0, 1 - F.col("mse_log") / F.col("held_mse_log")))


def forecast_skill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each forecast run's skill against the persistence baseline; negative when persistence is better."""
    return skill(_runs(spark, data_dir), _feed_minutes(spark, data_dir))


def forecast_ranges(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every forecast minute with a 90% flux range from the model's earlier errors at the same lead.

    How often observed flux lay inside, per model and lead hour, is written under ``out_dir``.
    """
    path = out_dir or scratch_path(spark, "ranges")
    minutes = _feed_minutes(spark, data_dir)
    ranges.forecast_ranges(_runs(spark, data_dir), minutes).write.mode("errorifexists").parquet(f"{path}/ranges")
    found = spark.read.parquet(f"{path}/ranges")
    ranges.coverage(found, minutes).write.mode("errorifexists").parquet(f"{path}/coverage")
    return found.drop("lead_hour")


def overlay(forecast: DataFrame, minutes: DataFrame) -> DataFrame:
    """Forecast and observed flux of each run on one minute axis, in log10.

    Observed minutes are matched to the runs covering them through the days
    of each run's span, then a full outer join on (run, minute) puts both
    sides on one axis.
    """
    runs = forecast.dropDuplicates([*RUN_KEYS, "timestamp", "long_flux_pred"])
    spans = runs.groupBy(*RUN_KEYS).agg(F.min("timestamp").alias("_first"), F.max("timestamp").alias("_last"))
    span_days = spans.select(*RUN_KEYS, "_first", "_last", F.explode(F.sequence(F.to_date("_first"), F.to_date("_last"))).alias("_day"))
    actual = minutes.where(F.col("long_flux").isNotNull()).select(
        "series_id", "timestamp", "long_flux", F.to_date("timestamp").alias("_day")
    )
    covered = span_days.join(actual, ["series_id", "_day"]).where(
        F.col("timestamp").between(F.col("_first"), F.col("_last"))
    ).select(*RUN_KEYS, "timestamp", "long_flux")
    both = runs.select(*RUN_KEYS, "timestamp", "long_flux_pred").join(covered, [*RUN_KEYS, "timestamp"], "full_outer")
    return both.select(*RUN_KEYS, "timestamp", log_flux("long_flux_pred").alias("log_pred"), log_flux("long_flux").alias("log_actual"))


def overlay_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each forecast run and the observed feed flux on one minute axis at log scale."""
    return overlay(_runs(spark, data_dir), _feed_minutes(spark, data_dir))


def write_runs(runs: DataFrame, path: str) -> DataFrame:
    """Writes each run's minutes and classes as one named CSV; returns the rows with their ``file_name``."""
    named = _named(runs)
    files.write_run_csv(named, path, RUN_KEYS, "file_name", ["timestamp", "long_flux_pred", "goes_class_pred"])
    return named


def write_forecast(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Writes each forecast run as one named CSV under its stream's folder and reports the files.

    Identical repeated rows are written once. The report is read back from
    the written files, so it states what was written.
    """
    root = out_dir or scratch_path(spark, "forecast")
    runs = _runs(spark, data_dir).dropDuplicates().withColumn("goes_class_pred", flare_class("long_flux_pred"))
    named = write_runs(runs, root)
    written = files.read_run_csv(spark, root, "file_name").groupBy("series_id", "file_name").agg(
        F.count(F.lit(1)).alias("n_rows"), F.min("timestamp").alias("first_time"), F.max("timestamp").alias("last_time")
    )
    names = named.select(*RUN_KEYS, "file_name").distinct()
    return names.join(written, ["series_id", "file_name"]).select(*RUN_KEYS, "file_name", "n_rows", "first_time", "last_time")


_HOURS = f"""{FORECASTS},
hm AS (SELECT series_id, model, origin, date_trunc('hour', ts) AS h, avg({nn('long_flux_pred')}) AS p FROM fc GROUP BY ALL),
hb AS (SELECT series_id, model, origin, min(h) AS lo, max(h) AS hi FROM hm GROUP BY ALL),
span AS (SELECT series_id, model, origin, unnest(generate_series(lo, hi, INTERVAL 1 HOUR)) AS h FROM hb),
hours AS (SELECT s.series_id, s.model, s.origin, s.h, hm.p, {cls('hm.p')} AS c FROM span s LEFT JOIN hm USING (series_id, model, origin, h))"""

HOURLY_ROLLUP_SQL = f"""WITH {_HOURS}
SELECT series_id, model, origin, h AS "timestamp", p AS long_flux_pred, c AS goes_class_pred FROM hours"""

HOURLY_LABELS_SQL = f"""WITH {_HOURS},
full_runs AS (SELECT series_id, model, origin FROM hours GROUP BY ALL HAVING count(*) = 24)
SELECT series_id, model, origin, CAST(hour(h) AS INTEGER) AS hour,
       CAST(CASE WHEN hour(h) % 12 = 0 THEN 12 ELSE hour(h) % 12 END AS VARCHAR) || CASE WHEN hour(h) < 12 THEN 'AM' ELSE 'PM' END AS time_label,
       c || '-Class' AS level, CAST(list_position(['A', 'B', 'C', 'M', 'X'], c) - 1 AS INTEGER) AS class_index
FROM hours JOIN full_runs USING (series_id, model, origin)"""

FORMAT_TIME_SQL = f"""WITH {FORECASTS}
SELECT series_id, model, ts AS "timestamp", strftime(ts, '%Y-%m-%d %H:%M:%S') AS time_text, strftime(ts, '%Y_%m_%d') AS day_label FROM fc"""

LINEAR_FLUX_SQL = f"""WITH {FORECASTS}
SELECT series_id, model, ts AS "timestamp", log10(long_flux_pred) AS log_pred, pow(10, log10(long_flux_pred)) AS linear
FROM fc WHERE isfinite(long_flux_pred) AND long_flux_pred > 0"""

_ALIGNED = f"""{FORECASTS}, {FEED_PAIRS},
al AS (
  SELECT fc.series_id, fc.model, fc.origin, fc.ts, fc.long_flux_pred, m.long_flux,
         {cls('fc.long_flux_pred')} AS goes_class_pred, {cls('m.long_flux')} AS goes_class
  FROM fc JOIN feed_minutes m ON fc.series_id = m.series_id AND fc.ts = m.ts
)"""

ALIGN_FORECAST_ACTUAL_SQL = f"""WITH {_ALIGNED}
SELECT series_id, model, origin, ts AS "timestamp", long_flux_pred, long_flux, goes_class_pred, goes_class FROM al"""

CLASS_ACCURACY_SQL = f"""WITH {_ALIGNED}
SELECT series_id, model, origin, count(*) AS n, avg(CASE WHEN goes_class_pred = goes_class THEN 1.0 ELSE 0.0 END) AS accuracy FROM al GROUP BY ALL"""

CLASS_CONFUSION_SQL = f"""WITH {_ALIGNED}
SELECT model, goes_class AS actual_class, goes_class_pred AS pred_class, count(*) AS n FROM al GROUP BY ALL"""

FORECAST_ERROR_BY_LEAD_SQL = f"""WITH {_ALIGNED}
SELECT model, CAST(floor((epoch_us(ts) - epoch_us(origin)) / 3600000000) AS INTEGER) AS lead_hour, count(*) AS n,
       avg(abs({log('long_flux_pred')} - {log('long_flux')})) AS mae_log
FROM al WHERE long_flux_pred IS NOT NULL AND NOT {is_nan('long_flux_pred')} AND long_flux IS NOT NULL GROUP BY ALL"""

HOURLY_CLASS_ACCURACY_SQL = f"""WITH {_HOURS}, {FEED_PAIRS},
ah AS (SELECT series_id, date_trunc('hour', ts) AS h, avg(long_flux) AS a FROM feed_minutes GROUP BY ALL)
SELECT series_id, model, origin, count(*) AS n, avg(CASE WHEN c = {cls('a')} THEN 1.0 ELSE 0.0 END) AS accuracy
FROM hours JOIN ah USING (series_id, h) GROUP BY ALL"""

PEAK_WEIGHTED_MSE_SQL = f"""WITH {_ALIGNED},
ys AS (SELECT max(CASE WHEN role = 'y_mean' THEN value END) AS ym, max(CASE WHEN role = 'y_scale' THEN value END) AS ysc
       FROM model_params WHERE model_id = 'ridge_w12'),
tu AS (SELECT model, ({log('long_flux')} - ym) / ysc AS t, ({log('long_flux_pred')} - ym) / ysc AS u
       FROM al, ys WHERE long_flux_pred IS NOT NULL AND NOT {is_nan('long_flux_pred')} AND long_flux IS NOT NULL)
SELECT model, count(*) AS n, sum(exp(t) * pow(u - t, 2)) / count(*) AS loss FROM tu GROUP BY model"""

PERSISTENCE_ACCURACY_SQL = f"""WITH {FORECASTS}, {FEED_PAIRS},
o AS (SELECT DISTINCT series_id, origin FROM fc),
held AS (
  SELECT o.series_id, o.origin, arg_max(m.long_flux, m.ts) AS v
  FROM o JOIN feed_minutes m ON m.series_id = o.series_id AND m.ts < o.origin AND m.long_flux IS NOT NULL GROUP BY ALL
),
act AS (
  SELECT h.series_id, h.origin, {cls('h.v')} AS hc, {cls('m.long_flux')} AS c
  FROM held h JOIN feed_minutes m ON m.series_id = h.series_id AND m.ts >= h.origin AND m.ts < h.origin + INTERVAL 1 DAY
)
SELECT series_id, origin, count(*) AS n, avg(CASE WHEN c = hc THEN 1.0 ELSE 0.0 END) AS accuracy FROM act GROUP BY ALL"""

_DISTINCT_RUNS = """
r AS (SELECT series_id, model, origin, ts, first(long_flux_pred) AS long_flux_pred FROM fc GROUP BY series_id, model, origin, ts)"""

OVERLAY_SERIES_SQL = f"""WITH {FORECASTS}, {FEED_PAIRS}, {_DISTINCT_RUNS},
sp AS (SELECT series_id, model, origin, min(ts) AS lo, max(ts) AS hi FROM r GROUP BY ALL),
a AS (
  SELECT sp.series_id, sp.model, sp.origin, m.ts, m.long_flux
  FROM sp JOIN feed_minutes m ON m.series_id = sp.series_id AND m.ts BETWEEN sp.lo AND sp.hi WHERE m.long_flux IS NOT NULL
)
SELECT series_id, model, origin, ts AS "timestamp", {log('r.long_flux_pred')} AS log_pred, {log('a.long_flux')} AS log_actual
FROM r FULL OUTER JOIN a USING (series_id, model, origin, ts)"""

WRITE_FORECAST_SQL = f"""WITH {FORECASTS}, {_DISTINCT_RUNS}
SELECT series_id, model, origin,
       'forecast_' || model || '_' || strftime(min(ts), '%Y_%m_%d') || '-' || strftime(max(ts), '%Y_%m_%d') || '.csv' AS file_name,
       count(*) AS n_rows, min(ts) AS first_time, max(ts) AS last_time
FROM r GROUP BY series_id, model, origin"""

FORECAST_SKILL_SQL = f"""WITH {FEED_PAIRS}, {FORECASTS},
r AS (SELECT DISTINCT series_id, model, origin, ts, long_flux_pred AS p FROM fc WHERE {nn('long_flux_pred')} IS NOT NULL),
m AS (SELECT series_id, ts, long_flux FROM feed_minutes WHERE long_flux IS NOT NULL),
h AS (SELECT o.series_id, o.origin, max_by(m.long_flux, m.ts) AS held
      FROM (SELECT DISTINCT series_id, origin FROM r) o JOIN m ON m.series_id = o.series_id AND m.ts < o.origin GROUP BY ALL),
e AS (SELECT r.series_id, r.model, r.origin, count(*) AS n, avg(({log('m.long_flux')} - {log('p')}) ** 2) AS mse_log, avg(({log('m.long_flux')} - {log('held')}) ** 2) AS held_mse_log
      FROM r JOIN m USING (series_id, ts) JOIN h ON h.series_id = r.series_id AND h.origin = r.origin GROUP BY ALL)
SELECT *, CASE WHEN held_mse_log <> 0 THEN 1 - mse_log / held_mse_log END AS skill FROM e"""
