"""Regular time grids and gap filling that scale with long, hot series.

A series can hold a large share of all rows, so no operator here partitions
by the series key alone. Rows are split into day chunks ``(key, day)``.
Each window runs inside a chunk, and what must cross a chunk boundary (the
last valid value before it, the first one after it) travels through a small
per-chunk summary table of one row per key and day. That table is the only
place a whole series meets, and its size is days, not readings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MINUTE_MICROS = 60_000_000
HOUR_MICROS = 3_600_000_000
DAY_MICROS = 86_400_000_000
CHUNK = "_chunk"


def day_chunk(ts: Column | str) -> Column:
    """Day index of a timestamp, the chunk a row belongs to."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.floor(F.unix_micros(c) / F.lit(DAY_MICROS))


def by_chunk(df: DataFrame, keys: list[str]) -> DataFrame:
    """Hash-partitions rows that carry ``_chunk`` on (keys, chunk), over as many tasks as a shuffle has.

    Minute grids compress so well that adaptive execution, which goes by the
    compressed size, would put far more of them into one task than its windows
    and sorts can hold; it leaves an explicit number of partitions alone.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys, CHUNK)


def with_chunks(df: DataFrame, keys: list[str], time_col: str = "timestamp") -> DataFrame:
    """Adds the day chunk and hash-partitions on (keys, chunk) for chunk-local windows."""
    return by_chunk(df.withColumn(CHUNK, day_chunk(time_col)), keys)


def with_borders(df: DataFrame, keys: list[str], before: int, after: int, time_col: str = "timestamp", step_micros: int = MINUTE_MICROS) -> DataFrame:
    """Day chunks that also hold the ``before`` steps ahead of the day and the ``after`` steps behind it.

    Border rows are copied into the neighbouring chunks, where ``_core`` is
    false. A window of that reach then runs inside (keys, chunk), so a long
    series spreads over as many tasks as it has days. Replaces ``_chunk``.
    """
    t = F.unix_micros(F.col(time_col))
    first, last = F.floor((t - after * step_micros) / DAY_MICROS), F.floor((t + before * step_micros) / DAY_MICROS)
    copies = by_chunk(df.drop(CHUNK).withColumn(CHUNK, F.explode(F.sequence(first, last))), keys)
    return copies.withColumn("_core", F.col(CHUNK) == day_chunk(time_col))


def regular_grid(
    df: DataFrame,
    keys: list[str],
    value_cols: list[str],
    time_col: str = "timestamp",
    step_micros: int = MINUTE_MICROS,
) -> DataFrame:
    """One row per key and grid step from the key's first to its last time.

    The grid is anchored at each key's first time. Values come from ``df``
    (one row per key and time, e.g. minute means); grid steps without a row,
    or whose row holds NULL, are NULL. Rows of ``df`` off the grid are dropped,
    and so are rows without a key, which belong to no series. Stating that
    here gives every branch of a later join the same filter, so the branches
    share one exchange instead of computing the grid again.

    The grid is built in two levels, day chunks and then steps, and merged
    with the data by a union and an aggregate on (key, chunk, time) after a
    single hash partitioning on (key, chunk). The result keeps that
    partitioning, so chunk windows that follow need no further shuffle.
    Output columns: keys, ``time_col``, value columns and ``_chunk``.
    """
    t = F.col(time_col)
    for key in keys:
        df = df.where(F.col(key).isNotNull())
    bounds = df.groupBy(*keys).agg(F.unix_micros(F.min(t)).alias("_lo"), F.unix_micros(F.max(t)).alias("_hi"))
    days = bounds.select(
        *keys, "_lo", "_hi",
        F.explode(F.sequence(F.floor(F.col("_lo") / DAY_MICROS), F.floor(F.col("_hi") / DAY_MICROS))).alias(CHUNK),
    )
    k_first = F.greatest(F.lit(0).cast("long"), F.ceil((F.col(CHUNK) * DAY_MICROS - F.col("_lo")) / step_micros))
    k_last = F.least(
        F.floor((F.col("_hi") - F.col("_lo")) / step_micros),
        F.ceil(((F.col(CHUNK) + 1) * DAY_MICROS - F.col("_lo")) / step_micros) - 1,
    )
    steps = days.select(
        *keys, CHUNK, "_lo",
        F.explode(F.when(k_first <= k_last, F.sequence(k_first, k_last)).otherwise(F.array().cast("array<long>"))).alias("_k"),
    )
    grid = steps.select(
        *keys,
        F.timestamp_micros(F.col("_lo") + F.col("_k") * step_micros).alias(time_col),
        CHUNK,
        F.lit(1).alias("_on_grid"),
        *[F.lit(None).cast("double").alias(c) for c in value_cols],
    )
    data = df.select(
        *keys, time_col, day_chunk(time_col).alias(CHUNK), F.lit(0).alias("_on_grid"),
        *[F.col(c).cast("double").alias(c) for c in value_cols],
    )
    merged = by_chunk(grid.unionByName(data), keys)
    out = merged.groupBy(*keys, CHUNK, time_col).agg(
        F.max("_on_grid").alias("_on_grid"), *[F.max(c).alias(c) for c in value_cols]
    )
    return out.where(F.col("_on_grid") == 1).select(*keys, time_col, *value_cols, CHUNK)


def _point(time_col: str, value: str) -> Column:
    return F.when(F.col(value).isNotNull(), F.struct(F.unix_micros(F.col(time_col)).alias("t"), F.col(value).alias("v")))


def nearest_valid(
    grid: DataFrame, keys: list[str], value_cols: list[str], time_col: str = "timestamp"
) -> DataFrame:
    """Adds ``_prev_<c>`` and ``_next_<c>``: the nearest valid (t, v) at or before and at or after each row.

    ``grid`` carries ``_chunk`` and is partitioned by (keys, chunk). Within a
    chunk a running ``last`` in each direction finds the neighbour; across
    chunks the per-chunk first and last valid points are carried over the
    small chunk table and joined back. Gaps of any length are bridged.
    """
    part = Window.partitionBy(*keys, CHUNK)
    up = part.orderBy(F.col(time_col)).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    down = part.orderBy(F.col(time_col).desc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    out = grid
    for c in value_cols:
        p = _point(time_col, c)
        out = out.withColumn(f"_in_prev_{c}", F.last(p, True).over(up)).withColumn(f"_in_next_{c}", F.last(p, True).over(down))

    summary = grid.groupBy(*keys, CHUNK).agg(
        *[F.max(_point(time_col, c)).alias(f"_last_{c}") for c in value_cols],
        *[F.min(_point(time_col, c)).alias(f"_first_{c}") for c in value_cols],
    )
    over_chunks = Window.partitionBy(*keys)
    before = over_chunks.orderBy(F.col(CHUNK)).rowsBetween(Window.unboundedPreceding, -1)
    after = over_chunks.orderBy(F.col(CHUNK).desc()).rowsBetween(Window.unboundedPreceding, -1)
    carry = summary.select(
        *keys, CHUNK,
        *[F.last(f"_last_{c}", True).over(before).alias(f"_carry_prev_{c}") for c in value_cols],
        *[F.last(f"_first_{c}", True).over(after).alias(f"_carry_next_{c}") for c in value_cols],
    )
    out = out.join(carry, [*keys, CHUNK], "left")
    for c in value_cols:
        out = (
            out.withColumn(f"_prev_{c}", F.coalesce(f"_in_prev_{c}", f"_carry_prev_{c}"))
            .withColumn(f"_next_{c}", F.coalesce(f"_in_next_{c}", f"_carry_next_{c}"))
            .drop(f"_in_prev_{c}", f"_in_next_{c}", f"_carry_prev_{c}", f"_carry_next_{c}")
        )
    return out


def interpolated(c: str, time_col: str = "timestamp") -> Column:
    """Linear interpolation in time between ``_prev_<c>`` and ``_next_<c>``; NULL at the ends."""
    p, n = F.col(f"_prev_{c}"), F.col(f"_next_{c}")
    t = F.unix_micros(F.col(time_col))
    span = n["t"] - p["t"]
    value = p["v"] + (n["v"] - p["v"]) * (t - p["t"]) / span
    return F.coalesce(F.col(c), F.when(p.isNotNull() & n.isNotNull() & (span > 0), value))


def forward_filled(c: str) -> Column:
    return F.coalesce(F.col(c), F.col(f"_prev_{c}")["v"])


def backward_filled(c: str) -> Column:
    return F.coalesce(F.col(c), F.col(f"_next_{c}")["v"])


def fill_gaps(
    grid: DataFrame, keys: list[str], value_cols: list[str], method: str, time_col: str = "timestamp"
) -> DataFrame:
    """Fills NULLs of each value column on a regular grid.

    ``method`` is ``interpolate`` (linear in time, ends left NULL), ``ffill``,
    ``bfill`` or ``clean`` (interpolate, then carry the last value forward and
    the first value backward, so only an all-NULL channel stays NULL).
    """
    rows = nearest_valid(grid, keys, value_cols, time_col)
    exprs = {}
    for c in value_cols:
        if method == "interpolate":
            exprs[c] = interpolated(c, time_col)
        elif method == "ffill":
            exprs[c] = forward_filled(c)
        elif method == "bfill":
            exprs[c] = backward_filled(c)
        elif method == "clean":
            exprs[c] = F.coalesce(interpolated(c, time_col), F.col(f"_prev_{c}")["v"], F.col(f"_next_{c}")["v"])
        else:
            raise ValueError(f"unknown fill method: {method}")
    others = [x for x in grid.columns if x not in value_cols]
    return rows.select(*others, *[exprs[c].alias(c) for c in value_cols])


def previous_row_time(df: DataFrame, keys: list[str], time_col: str = "timestamp", out: str = "_prev_time") -> DataFrame:
    """Adds the time of the previous row of the same key (NULL for the first row).

    ``df`` carries ``_chunk`` and is partitioned by (keys, chunk); the first
    row of a chunk takes the last time of the nearest earlier chunk.
    """
    within = F.lag(time_col, 1).over(Window.partitionBy(*keys, CHUNK).orderBy(time_col))
    summary = df.groupBy(*keys, CHUNK).agg(F.max(time_col).alias("_chunk_last"))
    carry = summary.select(
        *keys, CHUNK,
        F.last("_chunk_last", True).over(Window.partitionBy(*keys).orderBy(CHUNK).rowsBetween(Window.unboundedPreceding, -1)).alias("_carry_time"),
    )
    return (
        df.withColumn("_within_prev", within)
        .join(carry, [*keys, CHUNK], "left")
        .withColumn(out, F.coalesce("_within_prev", "_carry_time"))
        .drop("_within_prev", "_carry_time")
    )


def running_last(df: DataFrame, keys: list[str], value: str, out: str, time_col: str = "timestamp") -> DataFrame:
    """Adds the latest non-NULL ``value`` at or before each row of the same key, across chunks."""
    within = F.last(value, True).over(
        Window.partitionBy(*keys, CHUNK).orderBy(time_col).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    summary = df.groupBy(*keys, CHUNK).agg(
        F.max(F.when(F.col(value).isNotNull(), F.struct(F.col(time_col).alias("t"), F.col(value).alias("v")))).alias("_chunk_last")
    )
    carry = summary.select(
        *keys, CHUNK,
        F.last("_chunk_last", True).over(Window.partitionBy(*keys).orderBy(CHUNK).rowsBetween(Window.unboundedPreceding, -1))["v"].alias("_carry_last"),
    )
    return (
        df.withColumn("_within_last", within)
        .join(carry, [*keys, CHUNK], "left")
        .withColumn(out, F.coalesce("_within_last", "_carry_last"))
        .drop("_within_last", "_carry_last")
    )


def hour_span(hours: DataFrame, keys: list[str], time_col: str = "timestamp") -> DataFrame:
    """Every clock hour from each key's first to its last hour in ``hours``."""
    bounds = hours.groupBy(*keys).agg(F.min(time_col).alias("_lo"), F.max(time_col).alias("_hi"))
    return bounds.select(*keys, F.explode(F.sequence("_lo", "_hi", F.expr("INTERVAL 1 HOUR"))).alias(time_col))
