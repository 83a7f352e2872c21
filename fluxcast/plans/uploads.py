"""Jobs over uploaded observation files: cleaning, samples, scalers, seeds and forecasts.

Window sizes default to the small bundles stored with the tables (``W`` 12,
``B`` 3); the full production sizes (``W`` 720 or 1440, ``B`` 60) are the same
jobs with other arguments.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fluxcast.functions import flare_class, linear_flux as linear_of, parse_iso_utc
from fluxcast.operators import scaling, series
from fluxcast.operators.forecast import load_bundle, recursive_forecast as forecast_from, score_once
from fluxcast.plans.sql_parts import UPLOADS, clean_files, cls, dec, logged
from fluxcast.session import scratch_path
from fluxcast.sources import tables

HORIZON = 1440


def _cleaned(spark: SparkSession, data_dir: str, role: str) -> DataFrame:
    return series.clean_series(series.files_of_role(tables.uploads(spark, data_dir), role))


def sanitize_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flux text of every upload row as finite doubles; anything else is NULL."""
    return series.sanitize_uploads(tables.uploads(spark, data_dir))


def clean_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every uploaded file as a gap-free, filled minute series."""
    clean = series.clean_series(tables.uploads(spark, data_dir))
    return clean.select("file_name", "series_id", "timestamp", "long_flux", "short_flux")


def require_history(spark: SparkSession, data_dir: str, window: int = 60, strict: bool = False) -> DataFrame:
    """Seed files accepted only with at least ``window`` cleaned minutes; refused files reported."""
    seeds = series.files_of_role(tables.uploads(spark, data_dir), series.SEED)
    return series.require_history(seeds, window, strict).select("file_name", "series_id", "n_rows", "accepted")


def seed_buffer(spark: SparkSession, data_dir: str, window: int = 12) -> DataFrame:
    """The last ``window`` cleaned minutes of each seed file as a log-space buffer."""
    return series.seed_buffer(_cleaned(spark, data_dir, series.SEED), window).select("file_name", "series_id", "last_time", "buffer")


def one_step_samples(spark: SparkSession, data_dir: str, window: int = 12) -> DataFrame:
    """One-step training samples of every training file."""
    samples = series.one_step_samples(_cleaned(spark, data_dir, series.TRAINING), window)
    return samples.select("file_name", "anchor", "features", "label")


def multi_step_samples(spark: SparkSession, data_dir: str, window: int = 12, block: int = 3) -> DataFrame:
    """Multi-step training samples of every training file."""
    samples = series.multi_step_samples(_cleaned(spark, data_dir, series.TRAINING), window, block)
    return samples.select("file_name", "anchor", "features", "labels")


def fit_position_scaler(spark: SparkSession, data_dir: str, window: int = 12) -> DataFrame:
    """Mean and population deviation of each lag position of the one-step samples."""
    return scaling.fit_position_scaler(_cleaned(spark, data_dir, series.TRAINING), window)


def fit_channel_scaler(spark: SparkSession, data_dir: str, window: int = 12, block: int = 3) -> DataFrame:
    """Mean and population deviation per channel over every row of every multi-step window."""
    return scaling.fit_channel_scaler(_cleaned(spark, data_dir, series.TRAINING), window, block)


def fit_target_scaler(spark: SparkSession, data_dir: str, window: int = 12, block: int = 3) -> DataFrame:
    """Label scalers of one-step and multi-step samples."""
    return scaling.fit_target_scaler(_cleaned(spark, data_dir, series.TRAINING), window, block)


def scale_multi_step(samples: DataFrame, channel: DataFrame, target: DataFrame) -> DataFrame:
    """Standardizes multi-step samples: features per channel, labels per step.

    The scalers are fitted statistics of a fixed size (2 and ``B`` rows); they
    are collected and applied as literals inside one projection.
    """
    ch = {r["channel"]: (r["mean"], r["scale"]) for r in channel.collect()}
    steps = sorted((r["step"], r["mean"], r["scale"]) for r in target.where(F.col("kind") == "multi_step").collect())
    m = F.array(*[F.lit(float(v[1])) for v in steps])
    s = F.array(*[F.lit(float(v[2])) for v in steps])
    m0, s0 = float(ch[0][0]), float(ch[0][1])
    m1, s1 = float(ch[1][0]), float(ch[1][1])
    feats = F.transform(
        "features", lambda row: F.array((row[0] - F.lit(m0)) / F.lit(s0), (row[1] - F.lit(m1)) / F.lit(s1))
    )
    labels = F.transform("labels", lambda y, i: (y - m[i]) / s[i])
    return samples.select("file_name", "anchor", feats.alias("features"), labels.alias("labels"))


def scaled_multi_step_samples(
    spark: SparkSession, data_dir: str, window: int = 12, block: int = 3, out_dir: str | None = None
) -> DataFrame:
    """The standardized multi-step sample table, written with both fitted scalers."""
    clean = _cleaned(spark, data_dir, series.TRAINING)
    root = out_dir or scratch_path(spark, "scaled-samples")
    scaling.fit_channel_scaler(clean, window, block).write.mode("errorifexists").parquet(f"{root}/channel_scaler")
    scaling.fit_target_scaler(clean, window, block).write.mode("errorifexists").parquet(f"{root}/target_scaler")
    channel = spark.read.parquet(f"{root}/channel_scaler")
    target = spark.read.parquet(f"{root}/target_scaler")
    samples = series.multi_step_samples(clean, window, block)
    scale_multi_step(samples, channel, target).write.mode("errorifexists").parquet(f"{root}/samples")
    return spark.read.parquet(f"{root}/samples")


def _seeds(spark: SparkSession, data_dir: str, window: int) -> DataFrame:
    clean = _cleaned(spark, data_dir, series.SEED)
    return series.seed_buffer(clean, window)


def score_one_step(spark: SparkSession, data_dir: str, model_id: str = "ridge_w12") -> DataFrame:
    """The next long flux of each seed buffer from a fixed one-step linear bundle."""
    bundle = load_bundle(tables.model_params(spark, data_dir), model_id)
    pred = score_once(_seeds(spark, data_dir, bundle.window), bundle, ["file_name", "series_id"])
    flux = linear_of("log_pred")
    return pred.select("file_name", "series_id", "log_pred", flux.alias("long_flux_pred"), flare_class(flux).alias("goes_class_pred"))


def score_block(spark: SparkSession, data_dir: str, model_id: str = "block_w12_b3") -> DataFrame:
    """The next ``B`` long-flux values of each seed buffer from one call of a block bundle."""
    bundle = load_bundle(tables.model_params(spark, data_dir), model_id)
    pred = score_once(_seeds(spark, data_dir, bundle.window), bundle, ["file_name"])
    return pred.select("file_name", "step", linear_of("log_pred").alias("long_flux_pred"))


def _forecast(spark: SparkSession, data_dir: str, model_id: str, feedback: str, horizon: int) -> DataFrame:
    bundle = load_bundle(tables.model_params(spark, data_dir), model_id)
    seeds = _seeds(spark, data_dir, bundle.window)
    out = forecast_from(seeds, bundle, ["file_name", "series_id"], horizon, feedback, "last_time", 1)
    return out.select("file_name", "series_id", "step", "timestamp", "long_flux_pred", "goes_class_pred")


def recursive_forecast(spark: SparkSession, data_dir: str, model_id: str = "ridge_w12", horizon: int = HORIZON) -> DataFrame:
    """A day of minute forecasts from each seed file, a one-step bundle fed its own predictions."""
    return _forecast(spark, data_dir, model_id, "floor", horizon)


def block_forecast(spark: SparkSession, data_dir: str, model_id: str = "block_w12_b3", horizon: int = HORIZON) -> DataFrame:
    """A day of minute forecasts from each seed file, ``B`` steps per call, short flux held."""
    return _forecast(spark, data_dir, model_id, "hold", horizon)


def score_uploaded_actuals(spark: SparkSession, data_dir: str, model_id: str = "block_w60_b60") -> DataFrame:
    """Accuracy of each seed file's forecast against the classes that uploaded files of actual values state.

    Classes count as written, in case and blanks; a missing one is a miss.
    """
    actual = series.files_of_role(tables.uploads(spark, data_dir), series.ACTUAL).select(
        F.col("file_name").alias("actual_file"), "series_id", parse_iso_utc("timestamp").alias("timestamp"), "goes_class"
    )
    forecast = block_forecast(spark, data_dir, model_id).withColumnRenamed("file_name", "seed_file")
    hit = F.coalesce((F.col("goes_class") == F.col("goes_class_pred")).cast("double"), F.lit(0.0))
    # Far more minutes than the planner expects from the seeds, so they are not to be broadcast.
    return forecast.hint("merge").join(actual, ["series_id", "timestamp"]).groupBy("seed_file", "actual_file", "series_id").agg(
        F.count(F.lit(1)).alias("n"), F.avg(hit).alias("accuracy")
    )


SANITIZE_NUMERIC_SQL = f"""
SELECT file_name, series_id, "timestamp", {dec('long_flux')} AS long_flux, {dec('short_flux')} AS short_flux FROM flux_uploads"""

CLEAN_SERIES_SQL = f"""WITH {clean_files(None)}
SELECT file_name, series_id, ts AS "timestamp", long_flux, short_flux FROM clean"""

REQUIRE_HISTORY_SQL = f"""WITH {UPLOADS}
SELECT file_name, series_id, CAST((epoch_us(max(ts)) - epoch_us(min(ts))) // 60000000 + 1 AS BIGINT) AS n_rows,
       (epoch_us(max(ts)) - epoch_us(min(ts))) // 60000000 + 1 >= 60 AS accepted
FROM up WHERE ts IS NOT NULL AND starts_with(file_name, 'prediction_seed_') GROUP BY file_name, series_id"""

SEED_BUFFER_SQL = f"""WITH {clean_files('prediction_seed')},{logged('clean', 'lg')}
SELECT file_name, series_id, max(ts) AS last_time, list([ll, ls] ORDER BY ts) AS buffer
FROM lg WHERE i >= n - 12 GROUP BY file_name, series_id"""

_ONE_STEP = f"""{clean_files('training_data')},{logged('clean', 'lg')},
one AS (
  SELECT file_name, ts AS anchor, i, n,
         flatten(list([ll, ls]) OVER (PARTITION BY file_name ORDER BY ts ROWS BETWEEN 12 PRECEDING AND 1 PRECEDING)) AS features,
         lead(ll, 1) OVER (PARTITION BY file_name ORDER BY ts) AS label
  FROM lg
),
one_step AS (SELECT file_name, anchor, features, label FROM one WHERE i >= 12 AND i <= n - 2)"""

_MULTI_STEP = f"""
multi AS (
  SELECT file_name, ts AS anchor, i, n,
         list([ll, ls]) OVER (PARTITION BY file_name ORDER BY ts ROWS BETWEEN 12 PRECEDING AND 1 PRECEDING) AS features,
         list(ll) OVER (PARTITION BY file_name ORDER BY ts ROWS BETWEEN CURRENT ROW AND 2 FOLLOWING) AS labels
  FROM lg
),
multi_step AS (SELECT file_name, anchor, features, labels FROM multi WHERE i >= 12 AND i <= n - 3 - 1)"""

ONE_STEP_SAMPLES_SQL = f"""WITH {_ONE_STEP}
SELECT file_name, anchor, features, label FROM one_step"""

MULTI_STEP_SAMPLES_SQL = f"""WITH {_ONE_STEP},{_MULTI_STEP}
SELECT file_name, anchor, features, labels FROM multi_step"""

FIT_POSITION_SCALER_SQL = f"""WITH {_ONE_STEP},
pos AS (SELECT unnest(generate_series(0, len(features) - 1)) AS position, unnest(features) AS x FROM one_step),
st AS (SELECT position, avg(x) AS mean, stddev_pop(x) AS sd FROM pos GROUP BY position)
SELECT CAST(position AS INTEGER) AS position, mean, CASE WHEN sd > 0 THEN sd ELSE 1.0 END AS scale FROM st"""

FIT_CHANNEL_SCALER_SQL = f"""WITH {_ONE_STEP},{_MULTI_STEP},
rws AS (SELECT unnest(features) AS r FROM multi_step),
ch AS (SELECT 0 AS channel, r[1] AS x FROM rws UNION ALL SELECT 1, r[2] FROM rws),
st AS (SELECT channel, avg(x) AS mean, stddev_pop(x) AS sd FROM ch GROUP BY channel)
SELECT CAST(channel AS INTEGER) AS channel, mean, CASE WHEN sd > 0 THEN sd ELSE 1.0 END AS scale FROM st"""

FIT_TARGET_SCALER_SQL = f"""WITH {_ONE_STEP},{_MULTI_STEP},
ms AS (SELECT unnest(generate_series(0, len(labels) - 1)) AS step, unnest(labels) AS y FROM multi_step),
st AS (
  SELECT 'one_step' AS kind, 0 AS step, avg(label) AS mean, stddev_pop(label) AS sd FROM one_step
  UNION ALL
  SELECT 'multi_step', step, avg(y), stddev_pop(y) FROM ms GROUP BY step
)
SELECT kind, CAST(step AS INTEGER) AS step, mean, CASE WHEN sd > 0 THEN sd ELSE 1.0 END AS scale FROM st"""


def _score_sql(model_id: str, per_channel: bool) -> str:
    xpos = "x.p % 2" if per_channel else "x.p"
    return f"""WITH {clean_files('prediction_seed')},{logged('clean', 'lg')},
bundle AS (SELECT * FROM model_params WHERE model_id = '{model_id}'),
w AS (SELECT any_value(window_rows) AS w FROM bundle),
buf AS (SELECT lg.* FROM lg, w WHERE lg.n >= w.w AND lg.i >= lg.n - w.w),
x AS (
  SELECT b.file_name, b.series_id, 2 * (b.i - (b.n - w.w)) + c.c AS p, CASE WHEN c.c = 0 THEN b.ll ELSE b.ls END AS v
  FROM buf b, w, (SELECT 0 AS c UNION ALL SELECT 1) c
),
z AS (
  SELECT x.file_name, x.series_id, x.p, (x.v - m.value) / s.value AS z
  FROM x JOIN bundle m ON m.role = 'x_mean' AND m.position = {xpos}
         JOIN bundle s ON s.role = 'x_scale' AND s.position = {xpos}
),
lin AS (
  SELECT z.file_name, z.series_id, wt.step, sum(wt.value * z.z) AS s
  FROM z JOIN bundle wt ON wt.role = 'weight' AND wt.position = z.p GROUP BY ALL
),
y AS (
  SELECT lin.file_name, lin.series_id, lin.step, ym.value + ys.value * (bi.value + lin.s) AS y
  FROM lin JOIN bundle ym ON ym.role = 'y_mean' AND ym.step = lin.step
           JOIN bundle ys ON ys.role = 'y_scale' AND ys.step = lin.step
           JOIN bundle bi ON bi.role = 'bias' AND bi.step = lin.step
)"""


SCORE_ONE_STEP_SQL = f"""{_score_sql('ridge_w12', False)}
SELECT file_name, series_id, y AS log_pred, pow(10, y) AS long_flux_pred, {cls('pow(10, y)')} AS goes_class_pred FROM y"""

SCORE_BLOCK_SQL = f"""{_score_sql('block_w12_b3', True)}
SELECT file_name, step, pow(10, y) AS long_flux_pred FROM y"""


def recursion_ctes(model_id: str, feedback: str, seeds: str, ids: list[str], horizon: int = 1440) -> str:
    """CTEs ``pw`` (the bundle as lists) and ``steps`` (one row per call) for seeds in CTE ``seeds``.

    ``seeds`` holds the id columns, ``start`` (the time step 0 is measured
    from), ``buf`` (the flattened buffer, oldest first) and ``hold`` (the
    last log short value). Each recursion scores the buffer, then shifts it.
    """
    per_channel = feedback == "hold"
    mean_at = "m[(p - 1) % 2 + 1]" if per_channel else "m[p]"
    scale_at = "sd[(p - 1) % 2 + 1]" if per_channel else "sd[p]"
    if feedback == "floor":
        appended, keep = "[CASE WHEN y1s[1] IS NULL THEN NULL ELSE greatest(y1s[1], -12.0) END, -12.0]", "buf[3:]"
    else:
        appended, keep = "flatten(list_transform(y1s, lambda v: [v, hold]))", "buf[2 * blk + 1:]"
    weights = "list_transform(range(1, blk + 1), lambda s: ws[(s - 1) * 2 * win + 1:s * 2 * win])"
    total = f"list_reduce(list_transform(range(1, 2 * win + 1), lambda p: wm[s][p] * (buf[p] - {mean_at}) / {scale_at}), lambda a, b: a + b)"
    # A missing buffer value makes the prediction missing, and it stays missing as it feeds back.
    score = f"list_transform(range(1, blk + 1), lambda s: CASE WHEN list_count(buf) < len(buf) THEN NULL ELSE ym[s] + ysc[s] * (bi[s] + {total}) END)"
    cols = ", ".join(ids)
    return f"""
bundle AS (SELECT * FROM model_params WHERE model_id = '{model_id}'),
par AS (
  SELECT any_value(window_rows) AS win, any_value(block_steps) AS blk,
         list(value ORDER BY position) FILTER (WHERE role = 'x_mean') AS m,
         list(value ORDER BY position) FILTER (WHERE role = 'x_scale') AS sd,
         list(value ORDER BY step, position) FILTER (WHERE role = 'weight') AS ws,
         list(value ORDER BY step) FILTER (WHERE role = 'y_mean') AS ym,
         list(value ORDER BY step) FILTER (WHERE role = 'y_scale') AS ysc,
         list(value ORDER BY step) FILTER (WHERE role = 'bias') AS bi
  FROM bundle
),
pw AS (SELECT *, {weights} AS wm FROM par),
steps({cols}, start, hold, k, buf, y) AS (
  SELECT {cols}, start, hold, 0, buf, CAST(NULL AS DOUBLE[]) FROM {seeds}
  UNION ALL
  SELECT {cols}, start, hold, k + 1, list_concat({keep}, {appended}), y1s
  FROM (SELECT st.*, pw.blk, {score} AS y1s FROM steps st, pw WHERE st.k * pw.blk < {horizon}) q
),
preds AS (
  SELECT {cols}, start, CAST((k - 1) * blk + j - 1 AS INTEGER) AS step, y[j] AS y
  FROM steps, pw, LATERAL (SELECT unnest(range(1, blk + 1)) AS j)
  WHERE k >= 1 AND (k - 1) * blk + j - 1 < {horizon}
)"""


def _recursive_sql(model_id: str, feedback: str) -> str:
    return f"""WITH RECURSIVE {clean_files('prediction_seed')},{logged('clean', 'lg')},
wsize AS (SELECT any_value(window_rows) AS win FROM model_params WHERE model_id = '{model_id}'),
seeds AS (
  SELECT file_name, series_id, max(ts) + INTERVAL 1 MINUTE AS start, flatten(list([ll, ls] ORDER BY ts)) AS buf, arg_max(ls, ts) AS hold
  FROM lg, wsize WHERE n >= win AND i >= n - win GROUP BY file_name, series_id
),{recursion_ctes(model_id, feedback, 'seeds', ['file_name', 'series_id'])}
SELECT file_name, series_id, step, start + step * INTERVAL 1 MINUTE AS "timestamp",
       pow(10, y) AS long_flux_pred, {cls('pow(10, y)')} AS goes_class_pred
FROM preds"""


RECURSIVE_FORECAST_SQL = _recursive_sql("ridge_w12", "floor")
BLOCK_FORECAST_SQL = _recursive_sql("block_w12_b3", "hold")


SCALED_MULTI_STEP_SAMPLES_SQL = f"""WITH {_ONE_STEP},{_MULTI_STEP},
rws AS (SELECT unnest(features) AS r FROM multi_step),
chv AS (SELECT 0 AS channel, r[1] AS x FROM rws UNION ALL SELECT 1, r[2] FROM rws),
chs AS (SELECT channel, avg(x) AS mean, stddev_pop(x) AS sd FROM chv GROUP BY channel),
ch AS (SELECT list(mean ORDER BY channel) AS m, list(CASE WHEN sd > 0 THEN sd ELSE 1.0 END ORDER BY channel) AS s FROM chs),
lab AS (SELECT unnest(generate_series(1, len(labels))) AS step, unnest(labels) AS y FROM multi_step),
tgs AS (SELECT step, avg(y) AS mean, stddev_pop(y) AS sd FROM lab GROUP BY step),
tg AS (SELECT list(mean ORDER BY step) AS m, list(CASE WHEN sd > 0 THEN sd ELSE 1.0 END ORDER BY step) AS s FROM tgs)
SELECT file_name, anchor,
       list_transform(features, lambda r: [(r[1] - ch.m[1]) / ch.s[1], (r[2] - ch.m[2]) / ch.s[2]]) AS features,
       list_transform(labels, lambda y, i: (y - tg.m[i]) / tg.s[i]) AS labels
FROM multi_step, ch, tg"""
