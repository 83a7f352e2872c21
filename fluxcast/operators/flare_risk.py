"""The probability of a strong flare within the next 24 hours, from the 24 hours before.

Observations are summed up per stream and clock hour. Each such hour then
counts toward the samples of the 24 hours after it, as history, and toward
those of the hours up to it, as outcome. Samples are grouped by stream and hour, so a
long stream spreads over all tasks.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fluxcast.functions import is_finite, log_flux

STRONG = ("M", "X")
SPAN = 24
FEATURES = ["peak_1h", "peak_6h", "peak_24h", "mean_24h", "latest", "strong_hours"]
#: Stands for the log flux of a time without valid readings: a quiet sun.
QUIET = -7.0


def hourly_samples(observations: DataFrame, test_from: Column) -> DataFrame:
    """(series_id, hour_start, role, label, features) of every hour with an observation in the 24 hours before it.

    ``label`` tells whether a class M or X minute follows within 24 hours.
    Samples whose 24 hours end by ``test_from`` have the role train, those
    that start there or later test. The hour after a stream's last observation
    has the role next and no label. Other hours whose outcome isn't fully
    known, or lies on both sides of ``test_from``, are left out.
    """
    log = log_flux(F.when(is_finite("long_flux"), F.col("long_flux")))
    hours = observations.groupBy("series_id", F.date_trunc("hour", "timestamp").alias("hour")).agg(
        F.max(log).alias("peak"), F.sum(log).alias("total"), F.count(log).alias("n"), F.max_by(log, F.when(log.isNotNull(), F.col("timestamp"))).alias("latest"),
        F.max(F.col("goes_class").isin(*STRONG)).alias("strong"), F.max("timestamp").alias("last"),
    )
    ends = hours.groupBy("series_id").agg(F.max("last").alias("end"))
    spread = hours.withColumn("ago", F.explode(F.sequence(F.lit(1 - SPAN), F.lit(SPAN)))).withColumn("hour_start", F.col("hour") + F.make_dt_interval(hours=F.col("ago")))
    before = F.col("ago") > 0
    peak = lambda reach: F.coalesce(F.max(F.when(F.col("ago").between(1, reach), F.col("peak"))), F.lit(QUIET))
    valid = before & (F.col("n") > 0)
    samples = spread.groupBy("series_id", "hour_start").agg(
        F.max(F.when(~before, F.col("strong"))).alias("label"), F.count(F.when(before, 1)).alias("seen"),
        peak(1).alias("peak_1h"), peak(6).alias("peak_6h"), peak(SPAN).alias("peak_24h"),
        F.coalesce(F.try_divide(F.sum(F.when(valid, F.col("total"))), F.sum(F.when(valid, F.col("n")))), F.lit(QUIET)).alias("mean_24h"),
        F.coalesce(F.max_by("latest", F.when(valid, F.col("hour"))), F.lit(QUIET)).alias("latest"),
        F.count(F.when(before & F.col("strong"), 1)).cast("double").alias("strong_hours"),
    ).where("seen > 0").join(ends, "series_id")
    until = F.col("hour_start") + F.make_dt_interval(hours=F.lit(SPAN))
    upcoming = F.col("hour_start") == F.date_trunc("hour", "end") + F.make_dt_interval(hours=F.lit(1))
    known = F.col("label").isNotNull() & (until <= F.col("end"))
    role = F.when(upcoming, "next").when(known & (until <= test_from), "train").when(known & (F.col("hour_start") >= test_from), "test")
    return samples.withColumn("role", role).where("role IS NOT NULL").select("series_id", "hour_start", "role", "label", *FEATURES)


def fit(samples: DataFrame) -> PipelineModel:
    """One logistic model over all streams' training samples."""
    train = samples.where("role = 'train'").withColumn("outcome", F.col("label").cast("double"))
    regression = LogisticRegression(labelCol="outcome", regParam=1e-4, maxIter=100, probabilityCol="chances")
    return Pipeline(stages=[VectorAssembler(inputCols=FEATURES, outputCol="features"), regression]).fit(train)


def probabilities(samples: DataFrame, model: PipelineModel | None) -> DataFrame:
    """The samples with the model's probability of a strong flare, NULL without a model."""
    if model is None:
        scored = samples.withColumn("probability", F.lit(None).cast("double"))
    else:
        scored = model.transform(samples).withColumn("probability", vector_to_array("chances")[1])
    return scored.select("series_id", "hour_start", "role", "label", "probability")
