"""A Merkle manifest of a dataset: one root digest that vouches for every row.

Rows are leaves, ordered within their group; runs of `FANOUT` neighbours become
one node, level by level, up to a root per group, and the groups' roots
likewise up to the dataset's. The manifest stores each node once, as a record
from its digest to its children. A leaf's path is found by descending from the
root: the digits of its rank select a child at every record, and the others are
the siblings that a proof needs. Requests that share leading digits descend as
one row, so no level holds more rows than the tree has nodes there.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fluxcast.session import stored

FANOUT = 16


def digest_of(*parts) -> F.Column:
    """Lowercase hex SHA-256 of the parts' text, one after another."""
    return F.sha2(F.concat(*parts), 256)


def row_digest(columns: list) -> F.Column:
    """Digest of a row: each value as its length in UTF-8 bytes, a colon and its text; `-` for null."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return digest_of(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts))


def numbered(frame: DataFrame, name: str, *order: str) -> DataFrame:
    """The rows with their place (0, 1, ...) in ascending order, nulls first.

    Rows are dealt by ranges of the order, and every range is counted once, so
    no task orders them all. One count per range comes to the driver.
    """
    ranges = frame.repartitionByRange(*order).sortWithinPartitions(*order)
    kept = stored(ranges.select("*", F.spark_partition_id().alias("range"), F.monotonically_increasing_id().alias("at")), name)
    shift, before = [], 0
    for part, first, count in sorted(tuple(r) for r in kept.groupBy("range").agg(F.min("at"), F.count("*")).collect()):
        shift.append((part, before - first))
        before += count
    shifts = frame.sparkSession.createDataFrame(shift, "range int, shift long")
    return kept.join(F.broadcast(shifts), "range").withColumn("place", F.col("at") + F.col("shift")).drop("range", "at", "shift")


@dataclass(frozen=True)
class Manifest:
    """`leaves`: the rows with their group's number and their rank in it. `groups`: each group's root and size.

    `records` map a node's digest to those of its children; `root` vouches for all.
    """

    leaves: DataFrame
    groups: DataFrame
    records: DataFrame
    root: str


def _levels(size: int) -> int:
    levels = 0
    while size > 1:
        size, levels = -(-size // FANOUT), levels + 1
    return levels


def _climb(nodes: DataFrame, name: str) -> tuple[DataFrame, list[DataFrame]]:
    """Roots (tree, digest) and the stored records of all trees in `nodes` (tree, place, size, digest)."""
    roots, records = nodes.where("size = 1"), []
    for _ in range(_levels(nodes.agg(F.max("size")).first()[0] or 0)):
        run = nodes.where("size > 1").groupBy("tree", F.floor(F.col("place") / FANOUT).alias("place"), F.ceil(F.col("size") / FANOUT).alias("size"))
        children = F.transform(F.array_sort(F.collect_list(F.struct("place", "digest"))), lambda c: c["digest"])
        nodes = stored(run.agg(children.alias("children")).withColumn("digest", F.sha2(F.array_join("children", ""), 256)), name)
        records.append(nodes.select("digest", "children"))
        roots = roots.unionByName(nodes.drop("children").where("size = 1"))
    return roots.select("tree", "digest"), records


def build_manifest(docs: DataFrame, columns: list[str], group_column: str, id_column: str, extra: dict[str, F.Column] | None = None) -> Manifest:
    """Manifest of all rows of `docs` over the values of `columns`.

    Within a group, leaves ascend by id and then by digest; groups ascend by
    UTF-8 bytes. A null group or id comes first, and rows that repeat are
    leaves of their own. An empty table has the digest of an empty text as its
    root. Columns outside `columns` don't matter; `extra` ones are computed
    from the row and kept with its leaf.
    """
    plain = docs.select(F.col(group_column).alias("group"), F.col(id_column).alias("id"), row_digest(columns).alias("leaf"), *(c.alias(n) for n, c in (extra or {}).items()))
    leaves = numbered(stored(plain.withColumn("row", F.monotonically_increasing_id()), "leaves"), "leaf-order", "group", "id", "leaf", "row")
    sizes = leaves.groupBy("group").agg(F.min("place").alias("first"), F.count("*").alias("size"))
    groups = stored(numbered(sizes, "group-order", "group").withColumnRenamed("place", "tree"), "groups")
    mine = groups.select("tree", "first", "size", F.col("group").alias("named"))
    ranked = leaves.join(mine, leaves["group"].eqNullSafe(mine["named"])).withColumn("rank", F.col("place") - F.col("first")).drop("place", "first", "named", "row")
    ranked = stored(ranked, "ranked-leaves")

    roots, records = _climb(ranked.select("tree", F.col("rank").alias("place"), "size", F.col("leaf").alias("digest")), "nodes")
    groups = stored(groups.join(roots, "tree").withColumnRenamed("digest", "group_root").drop("first"), "group-roots")
    count = groups.count()
    top, more = _climb(groups.select(F.lit(0).alias("tree"), F.col("tree").alias("place"), F.lit(count).alias("size"), F.col("group_root").alias("digest")), "top-nodes")
    root = top.first()
    empty = docs.sparkSession.createDataFrame([], "digest string, children array<string>")
    for record in records + more:
        empty = empty.unionByName(record)
    found = docs.sparkSession.range(1).select(digest_of(F.lit(""))).first()[0] if root is None else root["digest"]
    return Manifest(ranked, groups, empty.dropDuplicates(["digest"]), found)


def _beside(digit: F.Column) -> F.Column:
    """The digests left and right of the child that a digit selects."""
    left, right = F.slice("children", F.lit(1), digit), F.slice("children", digit + 2, F.lit(FANOUT))
    return F.struct(F.array_join(left, "").alias("left"), F.array_join(right, "").alias("right"))


def _descend(nodes: DataFrame, records: DataFrame) -> DataFrame:
    """The children of `nodes` (place, digest, path and others), each with its siblings added to its path."""
    others = [c for c in nodes.columns if c not in ("place", "digest", "path")]
    return nodes.join(records, "digest").select("*", F.posexplode("children").alias("digit", "child")).select(
        *others, (F.col("place") * FANOUT + F.col("digit")).alias("place"), F.col("child").alias("digest"),
        F.concat("path", F.array(_beside(F.col("digit")))).alias("path"),
    )


def open_paths(manifest: Manifest, requests: DataFrame | None = None) -> DataFrame:
    """The requested leaves (all by default) with `group_root` and `path`, their siblings from the leaf up to the root.

    `requests` are rows of `manifest.leaves`. A path has a pair of texts per
    level: the digests left of the node, joined, and those right of it.
    """
    spark = manifest.leaves.sparkSession
    requests = manifest.leaves if requests is None else requests
    records = manifest.records
    nodes = spark.createDataFrame([(0, manifest.root, [])], "place long, digest string, path array<struct<left string, right string>>")
    for _ in range(_levels(manifest.groups.count())):
        nodes = stored(_descend(nodes, records), "paths")
    sizes = manifest.groups.select("tree", "size")
    here = nodes.withColumnRenamed("place", "tree").join(manifest.groups.select("tree", "size"), "tree").select(
        "tree", "digest", "path", F.col("digest").alias("group_root"), F.lit(0).cast("long").alias("place"),
        sum((F.col("size") > FANOUT**level).cast("int") for level in range(15)).alias("height"),
    )

    # A node of height h covers the ranks that share all digits but the last h.
    wanted = stored(requests.select("tree", F.floor(F.col("rank") / FANOUT).alias("place")).distinct(), "wanted")
    for height in range(here.agg(F.max("height")).first()[0] or 0, 1, -1):
        below = wanted.select("tree", F.floor(F.col("place") / FANOUT ** (height - 2)).alias("place")).distinct()
        deeper = _descend(here.where(f"height = {height}"), records).withColumn("height", F.lit(height - 1)).join(below, ["tree", "place"], "left_semi")
        here = stored(here.where(f"height < {height}").unionByName(deeper), "paths")

    parents = here.join(records, "digest", "left").select("tree", F.col("place").alias("parent"), "height", "children", "path", "group_root")
    last = F.array(_beside((F.col("rank") % FANOUT).cast("int")))
    path = F.reverse(F.when(F.col("height") == 0, F.col("path")).otherwise(F.concat("path", last)))
    asked = requests.withColumn("parent", F.floor(F.col("rank") / FANOUT))
    return asked.join(parents, ["tree", "parent"]).withColumn("path", path).drop("parent", "height", "children")


def fold(leaf: str, path: str = "path") -> F.Column:
    """The root that a leaf's digest leads to, hashed level by level with its siblings."""
    return F.aggregate(path, F.col(leaf), lambda node, beside: digest_of(beside["left"], node, beside["right"]))


def proof_digest(path: str = "path") -> F.Column:
    """Digest of all siblings of a path, from the leaf's level up, left to right."""
    return F.sha2(F.array_join(F.transform(path, lambda beside: F.concat(beside["left"], beside["right"])), ""), 256)


def audit(docs: DataFrame, columns: list[str], received: dict[str, F.Column], group_column: str = "source", id_column: str = "doc_id") -> DataFrame:
    """Check received copies of rows against a manifest of the originals.

    `received` gives, for columns that went through other hands, the value that
    arrived. One row per document: id, `leaf`, `subroot` (its group's root),
    `root`, `proof_sha256`, `folded_root` (from what arrived and the original's
    siblings) and `verified`, whether that is the root. Repeated rows and null
    values are as `build_manifest` says; an empty table gives no rows.
    """
    claim = row_digest([received.get(c, F.col(c)) for c in columns])
    manifest = build_manifest(docs, columns, group_column, id_column, {"claim": claim})
    root = F.lit(manifest.root)
    opened = open_paths(manifest).select(
        F.col("id").alias(id_column), "leaf", F.col("group_root").alias("subroot"), root.alias("root"), proof_digest().alias("proof_sha256"), fold("claim").alias("folded_root")
    )
    return opened.withColumn("verified", F.col("folded_root") == root)
