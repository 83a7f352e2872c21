"""Remove repeated strings of a fixed length across a corpus, with sharded suffix arrays.

A window of `length` bytes that also starts earlier in the corpus is removed.
To bring equal windows together, each window has an anchor: its 32-byte string
with the smallest hash, which equal windows share. A segment is a run of
windows with one anchor; segments are dealt by it. Equal segments are settled
by their digests. Where different segments share an anchor, at the edges of
copied passages, a suffix array over the shard's segments finds the equal
windows. A passage that very many documents share gives one anchor as many
segments: these are dealt over several shards, and the windows that each shard
leaves meet once more by their digests.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fluxcast.llm.suffix_array import SEPARATOR, common_prefixes, suffix_array
from fluxcast.llm.text_arrays import mixed, slices, utf8
from fluxcast.session import stored

ANCHOR = 32
SHARD_BYTES = 1 << 19
CROWD = 1024
_PLACE = np.uint64((1 << 28) - 1)
_WIDTH = 1 << 20


def segments(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of each run of windows with one anchor, and the anchor's hash. Rows are kept apart."""
    size, windows = int(offsets[-1]), length - ANCHOR + 1
    if size < length:
        return (np.zeros(0, np.int64),) * 2 + (np.zeros(0, np.uint64),)
    loads = np.ndarray((size,), "<u8", data, strides=(1,)) * np.uint64(0x9E3779B97F4A7C15)
    hashes = loads[: size - ANCHOR + 1].copy()
    for at in range(8, ANCHOR, 8):
        hashes ^= hashes >> np.uint64(29)
        hashes *= np.uint64(0xD6E8FEB86659FD93)
        hashes += loads[at : at + len(hashes)]
    hashes = mixed(hashes)
    least, span = (hashes & ~_PLACE) | (np.arange(len(hashes), dtype=np.uint64) & _PLACE), 1
    while 2 * span <= windows:
        least, span = np.minimum(least[:-span], least[span:]), 2 * span
    if span < windows:
        least = np.minimum(least[: span - windows], least[windows - span :])
    whole = np.zeros(len(least) + 1, np.int32)
    long = np.diff(offsets) >= length
    np.add.at(whole, offsets[:-1][long], 1)
    np.add.at(whole, np.minimum(offsets[1:][long] - length + 1, len(least)), -1)
    whole = np.cumsum(whole[:-1]) > 0
    edge = np.flatnonzero(np.concatenate([[True], (least[1:] != least[:-1]) | (whole[1:] != whole[:-1]), [True]]))
    starts, ends = edge[:-1], edge[1:]
    starts, ends = starts[whole[starts]], ends[whole[starts]]
    anchor = starts + ((least[starts].astype(np.int64) - starts) & int(_PLACE))
    return starts, ends + length - 1, hashes[anchor]


def _later(*keys: np.ndarray) -> np.ndarray:
    """Which rows equal the one before them in all keys."""
    same = np.zeros(len(keys[0]), bool)
    same[1:] = np.logical_and.reduce([k[1:] == k[:-1] for k in keys])
    return same


def _copies(doc: np.ndarray, place: np.ndarray, *keys: np.ndarray) -> np.ndarray:
    """Which sorted rows equal an earlier row in the keys and stand elsewhere than the first such row."""
    later = _later(*keys)
    head = np.maximum.accumulate(np.where(later, 0, np.arange(len(later))))
    return later & ((doc != doc[head]) | (place != place[head]))


def _cut(length: int):
    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """One row per segment: its anchor and digest, and start * _WIDTH + size as its place.

        Where a slice has a segment before, it is a repeat whatever else the
        corpus holds. Its place is negative and it is dealt by a hash of its
        own, so that no anchor gathers more rows than there are slices.
        """
        for batch in slices(batches, "text"):
            data, offsets = utf8(batch.column("text"))
            starts, ends, anchor = segments(data, offsets, length)
            view, digest = memoryview(data), xxhash.xxh3_64_intdigest
            content = np.fromiter((digest(view[s:e]) for s, e in zip(starts.tolist(), ends.tolist())), np.uint64, len(starts))
            row = np.searchsorted(offsets, starts, "right") - 1
            doc = batch.column("id").to_numpy()[row]
            place = (starts - offsets[row]) * _WIDTH + (ends - starts)
            order = np.lexsort((place, doc, content, anchor))
            again = order[_copies(doc[order], place[order], anchor[order], content[order])]
            anchor[again] = mixed(doc[again].view(np.uint64) ^ mixed(place[again].view(np.uint64)))
            place[again] *= -1
            yield pa.RecordBatch.from_arrays([pa.array(anchor.view(np.int64)), pa.array(content.view(np.int64)), pa.array(doc), pa.array(place)], ["anchor", "content", "id", "place"])

    return cut


def whole_groups(batches: Iterable[pa.RecordBatch], column: str, least: int) -> Iterator[pa.Table]:
    """Cut batches sorted by the column into tables of at least so many bytes that split none of its values."""
    rest, size, last = [], 0, None
    for batch in batches:
        if not batch.num_rows:
            continue
        values = batch.column(column).to_numpy()
        heads = np.flatnonzero(np.append(last is not None and values[0] != last, values[1:] != values[:-1]))
        width, at, last = batch.nbytes / batch.num_rows, 0, values[-1]
        while (next_head := np.searchsorted(heads, at + max(0 if rest else 1, (least - size) / width))) < len(heads):
            cut = int(heads[next_head])
            yield pa.Table.from_batches([*rest, batch.slice(at, cut - at)])
            rest, size, at = [], 0, cut
        rest.append(batch.slice(at))
        size += rest[-1].num_rows * width
    if rest:
        yield pa.Table.from_batches(rest)


def _settle(crowd: int):
    def settle(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Ranges to remove (shard null), and the first copies of segments that must be compared.

        Rows come sorted by anchor and content, and a table may end within an
        anchor. Such an anchor counts as crowded, as does one with more than
        `crowd` different segments; every `crowd` of them make a shard.
        """
        last, before = None, 0
        for table in whole_groups(batches, "content", 8 * SHARD_BYTES):
            anchor, content, doc, place = (c.to_numpy() for c in table.columns)
            order = np.lexsort((place, doc, content, anchor, place > 0))
            anchor, content, doc, place = anchor[order], content[order], doc[order], place[order]
            known = place < 0
            again = known | _copies(doc, place, anchor, content, known)
            heads = np.flatnonzero(~_later(anchor, known))
            members = np.diff(np.append(heads, len(anchor)))
            kinds = np.add.reduceat(~again, heads, dtype=np.int64)
            rank = np.cumsum(~again) - 1 - np.repeat(np.cumsum(kinds) - kinds, members)
            cut = np.zeros(len(heads), bool)
            if not known[-1]:
                first = np.searchsorted(heads, np.count_nonzero(known))
                cut[-1] = True
                if anchor[heads[first]] == last:
                    cut[first] = True
                    rank[heads[first] : heads[first] + members[first]] += before
                last, before = anchor[-1], kinds[-1] + (before if first == len(heads) - 1 and anchor[-1] == last else 0)
            crowded = np.repeat(cut | (kinds > crowd), members)
            told = again | crowded | np.repeat(kinds > 1, members)
            shard = np.where(crowded, anchor ^ mixed((rank // crowd + 1).astype(np.uint64)).view(np.int64), anchor)
            start, size = np.divmod(np.abs(place[told]), _WIDTH)
            yield pa.RecordBatch.from_arrays(
                [pa.array(doc[told]), pa.array(start), pa.array(start + size), pa.array(shard[told], mask=again[told]), pa.array(crowded[told])], ["id", "start", "stop", "shard", "crowded"]
            )

    return settle


def _contested(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of the segments to compare."""
    for batch in slices(batches, "text"):
        rows = []
        for number, (doc, ranges) in enumerate(zip(batch.column("id").to_pylist(), batch.column("ranges").to_pylist())):
            if ranges and any(r["shard"] is not None for r in ranges):
                text = (batch.column("text")[number].as_py() or "").encode()
                rows += [(r["shard"], r["crowded"], doc, r["start"], text[r["start"] : r["stop"]]) for r in ranges if r["shard"] is not None]
        columns = list(zip(*rows)) or [[]] * 5
        kinds = (pa.int64(), pa.bool_(), pa.int64(), pa.int64(), pa.binary())
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["shard", "crowded", "id", "start", "bytes"])


def repeats(texts: list[bytes], docs: np.ndarray, starts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ranges (text, start, stop) of windows that another text has earlier, by document and start."""
    text = np.frombuffer(b"".join(t + bytes([SEPARATOR]) for t in texts), np.uint8)
    sizes = np.fromiter(map(len, texts), np.int64, len(texts)) + 1
    begins = np.cumsum(sizes) - sizes
    sa = suffix_array(text)
    joined = common_prefixes(text, sa, length)[sa] >= length
    member = np.flatnonzero(joined | np.append(joined[1:], False))
    owner = np.repeat(np.arange(len(texts)), sizes)[sa[member]]
    offset = sa[member] - begins[owner]
    group = np.cumsum(~joined[member])
    inside = offset + length < sizes[owner]  # all of a group or none: equal strings have their separators in one place
    member, owner, offset, group = member[inside], owner[inside], offset[inside], group[inside]
    order = np.lexsort((starts[owner] + offset, docs[owner], group))
    head = order[~_later(group[order])]
    first = np.zeros(len(member), np.int64)
    first[order] = np.repeat(head, np.diff(np.append(np.flatnonzero(~_later(group[order])), len(order)))) if len(order) else 0
    gone = (docs[owner] != docs[owner[first]]) | (starts[owner] + offset != starts[owner[first]] + offset[first]) if len(member) else np.zeros(0, bool)
    place = np.sort(sa[member][gone])
    runs = np.flatnonzero(np.concatenate([[True], np.diff(place) != 1])) if len(place) else np.zeros(0, np.int64)
    low, high = place[runs], place[np.append(runs[1:], len(place)) - 1] if len(place) else place
    which = np.searchsorted(begins, low, "right") - 1
    return which, low - begins[which], high - begins[which] + length


def _compare(length: int):
    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Ranges to remove (window null), and the digests of the windows that crowded shards leave."""
        names = ["id", "start", "stop", "window"]
        for table in whole_groups(batches, "shard", SHARD_BYTES):
            docs, starts, texts = table.column("id").to_numpy(), table.column("start").to_numpy(), table.column("bytes").to_pylist()
            which, low, high = repeats(texts, docs, starts, length)
            yield pa.RecordBatch.from_arrays([pa.array(docs[which]), pa.array(starts[which] + low), pa.array(starts[which] + high), pa.nulls(len(which), pa.binary())], names)
            left = {n: np.ones(len(texts[n]) - length + 1, bool) for n, crowded in enumerate(table.column("crowded").to_pylist()) if crowded}
            for n, start, stop in zip(which.tolist(), low.tolist(), high.tolist()):
                if n in left:
                    left[n][start : stop - length + 1] = False
            places = [(n, at) for n, stays in left.items() for at in np.flatnonzero(stays).tolist()]
            owner, at = np.array(places, np.int64).reshape(-1, 2).T
            windows = [xxhash.xxh3_128_digest(texts[n][at : at + length]) for n, at in places]
            yield pa.RecordBatch.from_arrays([pa.array(docs[owner]), pa.array(starts[owner] + at), pa.array(starts[owner] + at + length), pa.array(windows, pa.binary())], names)

    return compare


def remaining(text: bytes, ranges: list[tuple[int, int]]) -> tuple[bytes, int]:
    """The bytes outside all ranges, and the number of runs removed."""
    kept, at, runs = [], 0, 0
    for start, stop in sorted(ranges):
        if start > at or not runs:
            kept.append(text[at:start])
            runs += start < len(text)
        at = max(at, stop)
    return b"".join([*kept, text[at:]]), runs


def _finish(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        rows = []
        for text, ranges, more in zip(*(batch.column(c).to_pylist() for c in ("text", "ranges", "more"))):
            text = (text or "").encode()
            spans = [(r["start"], r["stop"]) for r in ranges or () if r["shard"] is None] + [(r["start"], r["stop"]) for r in more or ()]
            kept, runs = remaining(text, spans)
            rows.append((kept, len(text), len(text) - len(kept), runs))
        columns = list(zip(*rows))
        yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(columns[0], pa.binary()), *(pa.array(c, pa.int64()) for c in columns[1:])], ["id", "kept", "n_bytes", "n_removed", "n_spans"])


def repeated_ranges(docs: DataFrame, id_column: str, text_column: str, length: int, crowd: int = CROWD) -> DataFrame:
    """(id, text, ranges, more): every document with its byte ranges that stand earlier in the corpus."""
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    known = texts.select(F.coalesce("id", F.lit(-(1 << 63))).alias("id"), "text")
    cut = known.mapInArrow(_cut(length), "anchor long, content long, id long, place long")
    dealt = cut.repartition("anchor").sortWithinPartitions("anchor", "content")
    settled = stored(dealt.mapInArrow(_settle(crowd), "id long, start long, stop long, shard long, crowded boolean"), "segments")
    ranges = settled.groupBy("id").agg(F.collect_list(F.struct("start", "stop", "shard", "crowded")).alias("ranges"))
    told = known.join(ranges, "id", "left")
    contested = told.mapInArrow(_contested, "shard long, crowded boolean, id long, start long, bytes binary").repartition("shard").sortWithinPartitions("shard")
    compared = stored(contested.mapInArrow(_compare(length), "id long, start long, stop long, window binary"), "compared")
    first = F.min(F.struct("id", "start")).over(Window.partitionBy("window"))
    across = compared.where("window IS NOT NULL").withColumn("first", first).where(F.struct("id", "start") != F.col("first")).drop("first")
    more = compared.where("window IS NULL").unionByName(across).groupBy("id").agg(F.collect_list(F.struct("start", "stop")).alias("more"))
    return told.join(more, "id", "left")


def remove_repeats(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", length: int = 100, crowd: int = CROWD) -> DataFrame:
    """One row per document: the bytes that stay (`kept`), its bytes before, and how many are removed in how many runs.

    A byte goes if a string of `length` bytes that covers it also starts
    earlier: in a smaller id, or before in the same text. Null texts are empty.
    Ids are integers; null counts as the smallest. Rows that share an id share
    their removed ranges, cut to each text. `crowd` bounds how many different
    segments around one shared passage are compared in one shard; it doesn't
    change the result.
    """
    found = repeated_ranges(docs, id_column, text_column, length, crowd)
    out = found.mapInArrow(_finish, "id long, kept binary, n_bytes long, n_removed long, n_spans long")
    return out.select(F.when(F.col("id") > -(1 << 63), F.col("id")).alias(id_column), "kept", "n_bytes", "n_removed", "n_spans")


def repeated_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove strings of 100 bytes that stand earlier in the corpus; a digest stands for the rest."""
    found = remove_repeats(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
