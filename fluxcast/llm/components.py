"""Connected components of a link table that no machine holds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fluxcast.session import stored


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every linked node, the root being the component's smallest node.

    `links` has two columns of one comparable type. Alternates two steps until
    nothing changes: each node ties its larger neighbours to its smallest one,
    then itself and its smaller ones too. Nulls and self-links are ignored.
    """
    a, b = links.columns
    now = stored(links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b))).distinct(), "links")
    before = None
    while True:
        state = now.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()
        if state == before:
            return now.select(F.col("u").alias("node"), F.col("v").alias("root"))
        before = state
        both = now.unionByName(now.select(F.col("v").alias("u"), F.col("u").alias("v")))
        lowest = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.where("v > u").join(lowest, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        large = stored(large, "links")
        smallest = large.groupBy("u").agg(F.min("v").alias("m"))
        moved = large.join(smallest, "u").where("v > m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        now = stored(moved.unionByName(smallest.select("u", F.col("m").alias("v"))).distinct(), "links")
