"""SimHash near-duplicates: fingerprints within a few bits, found by joining binary tries with themselves.

With at most k differing bits, two of k + 2 blocks of a fingerprint are equal;
every pair of blocks deals the distinct fingerprints into buckets. Within a
bucket the sorted fingerprints are a binary trie. The self-join walks pairs of
trie nodes together, counts the bits in which their known prefixes differ, and
prunes a pair beyond the budget, or one whose leaves are all linked already.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fluxcast.llm.components import connected_components
from fluxcast.llm.text_arrays import slices
from fluxcast.session import stored

NODE_PAIRS = 1 << 18


def fingerprint(text: str | None, shingle: int = 4) -> int:
    """64 bits, each set if over half of the text's word shingles have it set in their hash; 0 without words."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    width = min(shingle, len(words))
    count = len(words) - width + 1
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(line[s:e], 42) for s, e in zip(starts[:count].tolist(), ends[width - 1 :].tolist())), "<u8", count)
    ones = sum(np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64) for part in np.split(hashes, range(1 << 16, count, 1 << 16)))
    return int(np.packbits(2 * ones > count, bitorder="little").view("<u8")[0])


def _below(bits: np.ndarray) -> np.ndarray:
    """All bits up to the highest one that is set."""
    for shift in (1, 2, 4, 8, 16, 32):
        bits = bits | (bits >> np.uint64(shift))
    return bits


def _middle(values: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Where each node's second child begins: the first leaf that has the node's highest open bit."""
    open_bits = _below(values[low] ^ values[high - 1])
    top = open_bits ^ (open_bits >> np.uint64(1))
    low, high = low.copy(), high - 1
    while (low < high).any():
        at = (low + high) // 2
        right = (values[at] & top) == 0
        low, high = np.where(right & (low < high), at + 1, low), np.where(right | (low >= high), high, at)
    return low


def _merge(root: np.ndarray, i: np.ndarray, j: np.ndarray) -> None:
    """Give linked leaves the smaller of their roots, and everything below the same."""
    while (apart := root[i] != root[j]).any():
        a, b = root[i[apart]], root[j[apart]]
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while (root != root[root]).any():
            root[:] = root[root]


def trie_components(values: np.ndarray, edges: np.ndarray, budget: int) -> np.ndarray:
    """For each leaf, the first leaf of its bucket that it is linked to, directly or through others.

    `values` are distinct and ascending within each bucket; `edges` are the
    buckets' bounds. Close leaves are linked first, so that dense groups melt
    into one before farther pairs are looked at.
    """
    root = np.arange(len(values))
    tries = np.stack([edges[:-1], edges[1:]], 1)[np.diff(edges) > 1]
    for limit in sorted({1, (budget + 1) // 2, budget} - {0}):
        breaks = np.concatenate([[0], np.cumsum(root[1:] != root[:-1])])
        stack = [np.concatenate([tries, tries], 1)]
        while stack:
            pairs = stack.pop()
            if len(pairs) > NODE_PAIRS:
                stack += [pairs[NODE_PAIRS:], pairs[:NODE_PAIRS]]
                continue
            a, a_end, b, b_end = pairs.T
            one = (breaks[a] == breaks[a_end - 1]) & (breaks[b] == breaks[b_end - 1]) & (root[a] == root[b])
            open_a, open_b = _below(values[a] ^ values[a_end - 1]), _below(values[b] ^ values[b_end - 1])
            apart = np.bitwise_count((values[a] ^ values[b]) & ~(open_a | open_b))
            pairs, open_a, open_b = (x[~one & (apart <= limit)] for x in (pairs, open_a, open_b))
            leaves = (open_a | open_b) == 0
            _merge(root, pairs[leaves, 0], pairs[leaves, 2])
            pairs, left = pairs[~leaves], (open_a >= open_b)[~leaves]
            same = pairs[:, 0] == pairs[:, 2]
            same &= pairs[:, 1] == pairs[:, 3]
            pairs[~left] = pairs[~left][:, [2, 3, 0, 1]]
            if not len(pairs):
                continue
            a, a_end, b, b_end = pairs.T
            cut = _middle(values, a, a_end)
            first, second = np.stack([a, cut], 1), np.stack([cut, a_end], 1)
            other = pairs[~same, 2:]
            stack.append(np.concatenate([
                np.concatenate([first[~same], other], 1), np.concatenate([second[~same], other], 1),
                np.concatenate([first[same], first[same]], 1), np.concatenate([second[same], second[same]], 1), np.concatenate([first[same], second[same]], 1),
            ]))
    return root


def _bucket_links(budget: int):
    def links(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come sorted by bucket; the last bucket of a batch waits for its rest."""
        rest = np.zeros((2, 0), np.int64)
        for batch in _with_end(batches):
            new = rest[:, :0] if batch is None else np.stack([c.to_numpy() for c in batch.columns])
            rows = np.concatenate([rest, new], 1)
            cut = rows.shape[1] if batch is None else int(np.searchsorted(rows[0], rows[0, -1])) if rows.shape[1] else 0
            rows, rest = rows[:, :cut], rows[:, cut:]
            order = np.lexsort((rows[1].view(np.uint64), rows[0]))
            bucket, value = rows[0][order], rows[1][order]
            edges = np.concatenate([[0], np.flatnonzero(bucket[1:] != bucket[:-1]) + 1, [len(bucket)]]) if len(bucket) else np.zeros(1, np.int64)
            root = trie_components(value.view(np.uint64), edges, budget)
            linked = np.flatnonzero(root != np.arange(len(root)))
            yield pa.RecordBatch.from_arrays([pa.array(value[linked]), pa.array(value[root[linked]])], ["a", "b"])

    return links


def _with_end(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    yield from batches
    yield None


def close_fingerprints(fingerprints: DataFrame, budget: int) -> DataFrame:
    """Links (a, b) that connect all fingerprints at most `budget` bits apart, at most one per fingerprint and bucket.

    The one column must hold distinct 64-bit values.
    """
    (column,) = fingerprints.columns
    bounds = [round(i * 64 / (budget + 2)) for i in range(budget + 3)]
    blocks = [(1 << high) - (1 << low) for low, high in zip(bounds, bounds[1:])]
    masks = [m - (1 << 64) if (m := x | y) >> 63 else m for x, y in combinations(blocks, 2)]
    keys = F.array(*(F.xxhash64(F.lit(n), F.col(column).bitwiseAND(F.lit(mask).cast("long"))) for n, mask in enumerate(masks)))
    dealt = fingerprints.select(F.explode(keys).alias("bucket"), F.col(column).alias("value"))
    return dealt.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(_bucket_links(budget), "a long, b long").distinct()


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", shingle: int = 4, budget: int = 4) -> DataFrame:
    """(id, fingerprint, component_id) of every document.

    Documents whose fingerprints differ in at most `budget` bits are linked; a
    component is named by its smallest id. Null texts and texts without words
    have fingerprint 0 and are linked like others. Repeated rows get a row
    each; rows with a null id take part, and name no component unless all its
    ids are null.
    """

    def mark(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            marks = np.array([fingerprint(t, shingle) for t in batch.column("text").to_pylist()], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(marks.view(np.int64))], ["id", "mark"])

    plain = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    marked = stored(plain.mapInArrow(mark, f"id {plain.schema['id'].dataType.simpleString()}, mark long"), "fingerprints")
    distinct = stored(marked.groupBy("mark").agg(F.min("id").alias("first")), "distinct-fingerprints")
    roots = connected_components(close_fingerprints(distinct.select("mark"), budget))
    rooted = distinct.join(roots, distinct["mark"] == roots["node"], "left").select("mark", "first", F.coalesce("root", "mark").alias("root"))
    named = rooted.join(rooted.groupBy("root").agg(F.min("first").alias("component_id")), "root").select("mark", "component_id")
    return marked.join(named, "mark").select(F.col("id").alias(id_column), F.lower(F.lpad(F.hex("mark"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", **options) -> DataFrame:
    """One row of each group of near-duplicates, with all its columns: the one with the smallest id.

    Of rows that share that id, the text with the smallest hash stays, and of
    rows equal in both, one. Groups whose ids are all null keep a row as well.
    """
    name = F.struct(F.col(id_column).isNull().alias("unnamed"), F.col(id_column).alias("id"), F.xxhash64(text_column).alias("text"))
    found = near_duplicates(docs.select(name.alias("name"), text_column), "name", text_column, **options)
    names = found.groupBy("name").agg(F.count("*").alias("rows"), F.min("component_id").alias("kept"))
    judged = stored(names.where((F.col("name") != F.col("kept")) | (F.col("rows") > 1)), "near-duplicates")
    rest = docs.join(judged, name.eqNullSafe(judged["name"]), "left_anti")
    repeated = judged.where(F.col("name") == F.col("kept")).select("name")
    if repeated.isEmpty():
        return rest
    rows = docs.select(name.alias("name"), F.struct(*docs.columns).alias("row")).join(repeated, "name", "left_semi")
    return rest.unionByName(rows.groupBy("name").agg(F.first("row").alias("row")).select("row.*"))


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the near-duplicates of the whole corpus."""
    return near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"))
