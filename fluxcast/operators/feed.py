"""Operators on feed records: band selection, pairing, minute means, validation.

A feed record is one reading of one band: ``series_id, snapshot_at, time_tag,
energy, flux``. A reading becomes usable once its long and short band records
are paired on the exact time text within one snapshot.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fluxcast.functions import flare_class, floor_minute, nan_to_null, parse_iso_utc
from fluxcast.functions.text import ISO_UTC_PATTERN

# Band labels of the feed, matched exactly: long is the forecast target.
LONG_BAND = "0.1-0.8nm"
SHORT_BAND = "0.05-0.4nm"
PAIR_KEY = ["series_id", "snapshot_at", "time_tag"]


def select_channel(feed: DataFrame, band: str = LONG_BAND, name: str = "long_flux") -> DataFrame:
    """Records of one band by exact label, with ``flux`` renamed to the channel."""
    return feed.where(F.col("energy") == F.lit(band)).select(
        "series_id", "snapshot_at", "time_tag", F.col("flux").alias(name)
    )


def pair_channels(feed: DataFrame) -> DataFrame:
    """Inner join of long and short records on series, snapshot and exact time text.

    Every combination counts: a band repeated k times in a snapshot yields k
    rows per record of the other band. Flux is kept as stored.
    """
    long = select_channel(feed, LONG_BAND, "long_flux")
    short = select_channel(feed, SHORT_BAND, "short_flux")
    return long.join(short, PAIR_KEY, "inner").select(*PAIR_KEY, "long_flux", "short_flux")


def paired_readings(feed: DataFrame) -> DataFrame:
    """Pairs whose time text parses, with ``timestamp`` (parsed) and NaN flux as NULL.

    The same pairs as ``pair_channels``, from one scan and one shuffle: each
    reading's long and short records meet in one small group and every
    combination is unfolded. Jobs that use the pairs twice share the shuffle.
    """
    usable = feed.where(F.col("energy").isin(LONG_BAND, SHORT_BAND) & F.col("time_tag").rlike(ISO_UTC_PATTERN))
    for key in PAIR_KEY:
        usable = usable.where(F.col(key).isNotNull())

    def records(band: str) -> Column:
        return F.collect_list(F.when(F.col("energy") == F.lit(band), F.struct(nan_to_null("flux").alias("flux"))))

    readings = (
        usable.select(*PAIR_KEY, "energy", "flux").repartition(*PAIR_KEY)
        .groupBy(*PAIR_KEY).agg(records(LONG_BAND).alias("_long"), records(SHORT_BAND).alias("_short"))
    )
    pairs = readings.select(*PAIR_KEY, F.explode("_long").alias("_long"), "_short").select(*PAIR_KEY, "_long", F.explode("_short").alias("_short"))
    return pairs.select(
        *PAIR_KEY,
        parse_iso_utc("time_tag").alias("timestamp"),
        F.col("_long.flux").alias("long_flux"),
        F.col("_short.flux").alias("short_flux"),
    ).where(F.col("timestamp").isNotNull())


def band_records(feed: DataFrame) -> DataFrame:
    """Records of either band with a parsed minute: the input of the minute means."""
    return (
        feed.where(F.col("energy").isin(LONG_BAND, SHORT_BAND) & F.col("time_tag").rlike(ISO_UTC_PATTERN))
        .select(
            "series_id",
            "snapshot_at",
            "time_tag",
            (F.col("energy") == F.lit(LONG_BAND)).alias("is_long"),
            nan_to_null("flux").alias("flux"),
            floor_minute(parse_iso_utc("time_tag")).alias("timestamp"),
        )
        .where(F.col("timestamp").isNotNull())
    )


def _pair_counts(records: DataFrame) -> DataFrame:
    """Per reading (series, snapshot, time text): band counts and sums of valid flux."""
    is_long = F.col("is_long")
    return records.groupBy("series_id", "timestamp", "snapshot_at", "time_tag").agg(
        F.sum(is_long.cast("long")).alias("n_long"),
        F.sum((~is_long).cast("long")).alias("n_short"),
        F.count(F.when(is_long, F.col("flux"))).alias("v_long"),
        F.count(F.when(~is_long, F.col("flux"))).alias("v_short"),
        F.sum(F.when(is_long, F.col("flux"))).alias("s_long"),
        F.sum(F.when(~is_long, F.col("flux"))).alias("s_short"),
    )


def feed_minute_means(feed: DataFrame) -> DataFrame:
    """Mean long and short flux per series and floored minute over all band pairs.

    Equal to pairing the bands and averaging the pairs (NULL and NaN skipped),
    but computed without materializing the pairs: a reading with ``a`` long
    and ``b`` short records forms ``a*b`` pairs, so its long values enter the
    pair mean ``b`` times each. Sums and counts per reading are therefore
    weighted by the other band's count. Records are hash-partitioned once on
    (series, minute); both aggregations reuse that partitioning, so the whole
    operator costs one shuffle and a hot stream spreads over its minutes.

    Output: ``series_id, timestamp, long_flux, short_flux, n_pairs``.
    """
    records = band_records(feed).repartition("series_id", "timestamp")
    per_reading = _pair_counts(records).where((F.col("n_long") > 0) & (F.col("n_short") > 0))
    agg = per_reading.groupBy("series_id", "timestamp").agg(
        F.sum(F.col("s_long") * F.col("n_short")).alias("s_long"),
        F.sum(F.col("v_long") * F.col("n_short")).alias("c_long"),
        F.sum(F.col("s_short") * F.col("n_long")).alias("s_short"),
        F.sum(F.col("v_short") * F.col("n_long")).alias("c_short"),
        F.sum(F.col("n_long") * F.col("n_short")).alias("n_pairs"),
    )
    return agg.select(
        "series_id",
        "timestamp",
        F.when(F.col("c_long") > 0, F.col("s_long") / F.col("c_long")).alias("long_flux"),
        F.when(F.col("c_short") > 0, F.col("s_short") / F.col("c_short")).alias("short_flux"),
        "n_pairs",
    )


def classify_minutes(minutes: DataFrame, flux_col: str = "long_flux", class_col: str = "goes_class") -> DataFrame:
    return minutes.withColumn(class_col, flare_class(flux_col))


def day_slice(feed: DataFrame, day: str | Column) -> DataFrame:
    """Paired, classified readings of one UTC day per stream.

    Keeps parsed times from 00:00:00 to 23:59:59 inclusive, so a reading in
    the day's last fraction of a second is dropped. Repeats are kept.
    """
    start = F.to_timestamp(F.lit(day)) if isinstance(day, str) else day.cast("timestamp")
    end = start + F.expr("INTERVAL 23 HOURS 59 MINUTES 59 SECONDS")
    pairs = paired_readings(feed)
    return pairs.where(F.col("timestamp").between(start, end)).select(
        "series_id", "timestamp", "long_flux", "short_flux", flare_class("long_flux").alias("goes_class")
    )


# Quarantine reasons in the order they are checked.
REASONS = ("band", "time", "missing", "negative", "unpaired")


def validate_feed_records(feed: DataFrame) -> DataFrame:
    """Each record with the first reason it cannot become a paired reading, or NULL.

    The reasons are checked in the order of ``REASONS``. Whether the other band
    exists is a window count over the reading key, so the check costs one
    shuffle on (series, snapshot, time text) and no join.
    """
    by_reading = Window.partitionBy(*PAIR_KEY)
    is_long = F.col("energy") == F.lit(LONG_BAND)
    is_short = F.col("energy") == F.lit(SHORT_BAND)
    has_long = F.max(is_long.cast("int")).over(by_reading) == 1
    has_short = F.max(is_short.cast("int")).over(by_reading) == 1
    flux = F.col("flux")
    reason = (
        F.when(~(is_long | is_short), F.lit("band"))
        .when(parse_iso_utc("time_tag").isNull(), F.lit("time"))
        .when(flux.isNull() | F.isnan(flux), F.lit("missing"))
        .when(flux < 0, F.lit("negative"))
        .when((is_long & ~has_short) | (is_short & ~has_long), F.lit("unpaired"))
    )
    return feed.select("series_id", "snapshot_at", "time_tag", "energy", "flux", reason.alias("reason"))


def feed_latest_revision(feed: DataFrame) -> DataFrame:
    """The latest landed copy of each (series, time text, band), with its copy count.

    One aggregation: ``max_by`` picks the flux of the latest snapshot, so no
    window sort is needed and partial aggregation shrinks the shuffle.
    """
    return feed.groupBy("series_id", "time_tag", "energy").agg(
        F.max("snapshot_at").alias("snapshot_at"),
        F.max_by("flux", "snapshot_at").alias("flux"),
        F.count(F.lit(1)).alias("n_copies"),
    )


def first_landed_copy(feed: DataFrame) -> DataFrame:
    """The earliest landed copy of each (series, time text, band)."""
    return feed.groupBy("series_id", "time_tag", "energy").agg(
        F.min("snapshot_at").alias("snapshot_at"),
        F.min_by("flux", "snapshot_at").alias("flux"),
    )
