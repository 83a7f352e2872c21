"""Mix sources to target weights by capped water-filling.

Every source gets words in proportion to its weight, but never more than a
number of epochs over itself; what it cannot take is shared among the others
by weight, until none is above its cap. Documents then repeat whole epochs, and
a seeded draw picks those that repeat once more. In sources of few, long
documents a few of these choices are turned around to come nearer to the target.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fluxcast.session import stored

WORDS = r"[^\x20\x09-\x0D]+"
CELL_BITS = 50
TURNS = 4


def cycled_weights(sources: DataFrame, cycle: int = 3) -> DataFrame:
    """Weights 1, 2, 3, 1, ... for the sources in code-point order, null last. One row per source, so one task orders them."""
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    return sources.select("source", ((rank - 1) % cycle + 1).cast("double").alias("weight"))


def fill_level(sources: DataFrame, total: float) -> float:
    """Words per unit of weight at which the capped sources hold `total` words together.

    Each step clamps the sources above their cap and shares the rest among the
    others; only sums come to the driver.
    """
    level, clamped = 0.0, -1
    while True:
        full = F.col("weight") * level >= F.col("cap")
        cap, weight, count = sources.agg(F.sum(F.when(full, F.col("cap"))), F.sum(F.when(~full, F.col("weight"))), F.count(F.when(full, 1))).first()
        if not weight or count == clamped:
            return level
        level, clamped = max(level, (total - (cap or 0.0)) / weight), count


def _extra() -> F.Column:
    """Whether a document repeats once more than its whole source does."""
    return F.coalesce(F.col("draw") < F.col("bound"), F.lit(False)) != F.array_contains("turned", F.col("draw"))


def turn_nearer(sized: DataFrame, plan: DataFrame, max_epochs: int, turns: int = TURNS) -> DataFrame:
    """The plan with up to `turns` draws per source whose choice is turned around (`turned`).

    Each time it is the draw that brings the source's words nearest to its
    target; only the best one per source leaves a task. A source ends early
    where no single draw would bring it nearer.
    """
    drawn = stored(sized.groupBy("key", "draw").agg(F.sum("size").alias("size")), "draws")
    plan = plan.withColumn("turned", F.array().cast("array<long>"))
    held = drawn.join(plan.select("key", "bound", "turned"), "key").groupBy("key").agg(F.sum(F.when(_extra(), F.col("size")).otherwise(0)).alias("held"))
    plan = stored(plan.join(held, "key").withColumn("off", F.col("held") - F.col("rest")).drop("held", "rest"), "mix-plan")
    after = F.col("off") + F.when(_extra(), -F.col("size")).otherwise(F.col("size"))
    for _ in range(turns):
        free = (_extra() | (F.col("whole") < max_epochs)) & ~F.array_contains("turned", F.col("draw"))
        nearer = drawn.join(plan.select("key", "bound", "turned", "whole", "off"), "key").where(free & (F.abs(after) < F.abs("off")))
        best = nearer.groupBy("key").agg(F.min(F.struct(F.abs(after).alias("distance"), "draw", after.alias("after"))).alias("best"))
        turned = F.when(F.col("best").isNull(), F.col("turned")).otherwise(F.concat("turned", F.array("best.draw")))
        plan = stored(plan.join(best, "key", "left").withColumn("turned", turned).withColumn("off", F.coalesce("best.after", "off")).drop("best"), "mix-plan")
    return plan.drop("off")


def plan_mix(
    docs: DataFrame, weights=cycled_weights, id_column: str = "doc_id", text_column: str = "text", source_column: str = "source",
    max_epochs: int = 3, share: float = 1.0, seed: int = 42,
) -> tuple[DataFrame, DataFrame]:
    """(sized documents, plan per source) for a mix of `share` times all words.

    `weights` maps the table of sources to (source, weight). Documents of a
    source are ordered by a seeded hash of id and text; `whole` repetitions go
    to all of them and one more to those whose `draw` is below `bound`, chosen
    so that their words come near the target, except that the few draws in
    `turned` are decided the other way to come nearer. The bound comes from sums
    over cells of the hash range and a running sum within one cell, so no task
    holds a whole source. Null texts have size 0, a null source is a source,
    and equal rows draw alike.
    """
    size = F.coalesce(F.regexp_count(F.col(text_column), F.lit(WORDS)), F.lit(0)).cast("long")
    draw = F.shiftright(F.xxhash64(F.lit(seed), F.col(id_column), F.col(text_column)), 2)
    name = F.col(source_column)
    key = F.when(name.isNull(), F.lit("")).otherwise(F.concat(F.lit("="), name))
    sized = stored(docs.select(F.col(id_column).alias("id"), name.alias("source"), key.alias("key"), size.alias("size"), draw.alias("draw")), "sizes")
    totals = sized.groupBy("key", "source").agg(F.sum("size").alias("source_size"))
    weighed = weights(totals.select("source")).withColumnRenamed("source", "weighed")
    sources = stored(
        totals.join(weighed, totals["source"].eqNullSafe(weighed["weighed"])).drop("weighed").withColumn("cap", F.col("source_size") * float(max_epochs)), "sources"
    )
    total = (sources.agg(F.sum("source_size")).first()[0] or 0) * share
    target = F.least(F.col("weight") * fill_level(sources, total), F.col("cap"))
    wanted = (
        sources.withColumn("target", target)
        .withColumn("whole", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0).cast("int"))
        .withColumn("rest", F.col("target") - F.col("whole") * F.col("source_size"))
    )
    cell = F.shiftright("draw", CELL_BITS)
    below = Window.partitionBy("key").orderBy("cell")
    edges = (
        sized.groupBy("key", cell.alias("cell")).agg(F.sum("size").alias("held"))
        .withColumn("before", F.sum("held").over(below) - F.col("held"))
        .join(wanted.select("key", "rest"), "key").where("before < rest and rest <= before + held")
    )
    within = Window.partitionBy("key").orderBy("draw")
    bounds = (
        sized.withColumn("cell", cell).join(stored(edges, "edges"), ["key", "cell"])
        .withColumn("upto", F.col("before") + F.sum("size").over(within))
        .groupBy("key").agg(
            F.min(F.when(F.col("upto") - F.col("size") / 2 > F.col("rest"), F.col("draw"))).alias("first_left"),
            F.max("draw").alias("last"),
        )
        .select("key", F.coalesce("first_left", F.col("last") + 1).alias("bound"))
    )
    plan = stored(wanted.join(bounds, "key", "left").drop("weight", "cap"), "mix-plan")
    return sized, turn_nearer(sized, plan, max_epochs)


def _repeats() -> F.Column:
    return F.col("whole") + F.when(_extra(), 1).otherwise(0)


def mix(docs: DataFrame, id_column: str = "doc_id", **options) -> DataFrame:
    """One row per document: its size in words, its source's size and target, and the words the mix takes from it."""
    sized, plan = plan_mix(docs, id_column=id_column, **options)
    return sized.drop("source").join(plan, "key").select(
        F.col("id").alias(id_column), "size", "source_size", "target", (_repeats() * F.col("size")).cast("long").alias("taken")
    )


def mixed_documents(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", source_column: str = "source", seed: int = 42, **options) -> DataFrame:
    """The mix itself: every document as often as it is taken, with all its columns, whatever their names."""
    _, plan = plan_mix(docs, id_column=id_column, text_column=text_column, source_column=source_column, seed=seed, **options)
    row = F.struct(*docs.columns)
    drawn = docs.select(row.alias("row"), F.col(source_column).alias("of"), F.shiftright(F.xxhash64(F.lit(seed), F.col(id_column), F.col(text_column)), 2).alias("draw"))
    return drawn.join(plan, drawn["of"].eqNullSafe(plan["source"])).select("row", F.explode(F.array_repeat(F.lit(0), _repeats().cast("int")))).select("row.*")


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix the whole corpus, every source at its weight."""
    return mix(spark.read.parquet(f"{data_dir}/documents.parquet"))
