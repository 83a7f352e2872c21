"""Periodic runs: stretches of words that repeat with some period three times or more.

Periods are split into octaves. For each octave, a text is laid out in tiles of
`TILE` blocks as long as the octave's least period, overlapping by as much as
one longest period. A tile is solved alone: a block that equals the text one
period later marks a repetition, and Z-functions at the marked blocks' ends say
how far it reaches to both sides. What a tile can't see to the end leaves it as
a fragment. Fragments are shuffled by document and period, stitched, and judged
by their whole length.

Every run of period q is at least 3q words long, so words equal to those q
later stand in a stretch of 2q or more, which holds one of the octave's blocks
whole. No run is missed, and the work is the text's length per octave.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fluxcast.llm.text_arrays import hash_spans, list_column, mixed, slices, utf8, words
from fluxcast.session import stored

LEAST_WORDS = 24
LEAST_PERIODS = 3
FIRST = 8
TILE = 64
COMPARED = 1 << 20
_ODD = np.uint64(0x9E3779B97F4A7C15)


def _doubled(names: np.ndarray, size: int) -> np.ndarray:
    """Hashes of stretches of twice the size, from those of `size` words. Stretches beyond the end count zeros."""
    later = np.zeros_like(names)
    later[: len(names) - size] = names[size:]
    return mixed(names * _ODD + later)


def _reach(names: dict[int, np.ndarray], at: np.ndarray, period: np.ndarray, edge: np.ndarray, forward: bool) -> np.ndarray:
    """The Z-function at `at`: how many words from there on (or before there) equal those a period later, up to the text's edge."""
    length = np.zeros(len(at), np.int64)
    for size in sorted(names, reverse=True):
        todo = np.arange(len(at))
        for _ in range(FIRST):
            here = at[todo] + length[todo] if forward else at[todo] - length[todo] - size
            inside = here + period[todo] + size <= edge[todo] if forward else here >= edge[todo]
            todo, here = todo[inside], here[inside]
            same = names[size][here] == names[size][here + period[todo]]
            todo = todo[same]
            length[todo] += size
            if not len(todo):
                break
    return length


def fragments(codes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Rows (text, period, from, to): words from..to-1 of the text equal those a period later.

    `codes` are word hashes of all texts, `first` each text's first word. What
    ends inside its tile is left out if too short for a run.
    """
    names = {1: codes}
    block, size, found = codes, 1, []
    longest = int(np.diff(first).max(initial=0))
    while size < FIRST:
        block, size = _doubled(block, size), 2 * size
    while LEAST_PERIODS * (1 if size == FIRST else size) <= longest:
        low = 1 if size == FIRST else size
        text = np.flatnonzero(np.diff(first) >= max(LEAST_WORDS, LEAST_PERIODS * low))
        blocks = np.diff(first)[text] // size
        text = np.repeat(text, blocks)
        number = np.arange(len(text)) - np.repeat(np.cumsum(blocks) - blocks, blocks)
        begin = first[text] + number * size
        padded = np.concatenate([block, np.zeros(2 * size, np.uint64)])
        later = np.lib.stride_tricks.sliding_window_view(padded, 2 * size - low)
        marks = []
        for part in np.array_split(np.arange(len(begin)), len(begin) * size // COMPARED + 1):
            row, shift = np.nonzero(later[begin[part] + low] == block[begin[part], None])
            marks.append(np.stack([part[row], shift + low]))
        row, period = np.concatenate(marks, 1)
        inside = begin[row] + period + size <= first[text[row] + 1]
        row, period = row[inside], period[inside]
        order = np.lexsort((row, period, text[row]))
        row, period = row[order], period[order]
        tile = number[row] // TILE
        new = np.ones(len(row) + 1, bool)
        new[1:-1] = (row[1:] != row[:-1] + 1) | (period[1:] != period[:-1]) | (text[row[1:]] != text[row[:-1]]) | (tile[1:] != tile[:-1])
        heads, tails = np.flatnonzero(new[:-1]), np.flatnonzero(new[1:])
        mine, q = text[row[heads]], period[heads]
        start, end = begin[row[heads]], begin[row[tails]] + size
        start = start - _reach(names, start, q, first[mine], False)
        end = end + _reach(names, end, q, first[mine + 1], True)
        tile_start = first[mine] + tile[heads] * TILE * size
        tile_end = tile_start + TILE * size
        open_ended = ((start <= tile_start) & (tile_start > first[mine])) | (end >= tile_end)
        keep = open_ended | (end - start + q >= np.maximum(LEAST_WORDS, LEAST_PERIODS * q))
        found.append(np.stack([mine, q, start - first[mine], end - first[mine]])[:, keep])
        if size == FIRST * max(names):
            names[size] = block
        block, size = _doubled(block, size), 2 * size
    return np.concatenate(found, 1) if found else np.zeros((4, 0), np.int64)


def _solve(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        data, offsets = utf8(batch.column("text"))
        starts, ends, first = words(data, offsets)
        text, *parts = fragments(hash_spans(data, starts, ends), first)
        order = np.argsort(text, kind="stable")
        count = np.bincount(text, minlength=batch.num_rows)
        parts = pa.StructArray.from_arrays([pa.array(p[order]) for p in parts], ["period", "start", "end"])
        texts = batch.column("text").to_pylist()
        digests = [sha256(b" ".join((t or "").encode().split())).hexdigest() for t in texts]
        looping = pa.array([t if c else None for t, c in zip(texts, count.tolist())], pa.string())
        columns = [batch.column("id"), pa.array(np.diff(first)), pa.array(digests, pa.string()), looping, list_column(parts, count)]
        yield pa.RecordBatch.from_arrays(columns, ["id", "n_words", "words_sha256", "text", "parts"])


def stitched(parts: DataFrame) -> DataFrame:
    """(row, runs) from fragments (row, period, start, end): those of a period that overlap are one stretch.

    A stretch that repeats with several periods is a run of the least. Runs
    ascend by start, then period.
    """
    of_period = Window.partitionBy("row", "period").orderBy("start")
    before = F.max("end").over(of_period.rowsBetween(Window.unboundedPreceding, -1))
    stretch = F.sum(F.when(F.col("start") <= F.col("before"), 0).otherwise(1)).over(of_period.rowsBetween(Window.unboundedPreceding, 0))
    whole = parts.withColumn("before", before).withColumn("stretch", stretch).groupBy("row", "period", "stretch").agg(F.min("start").alias("start"), F.max("end").alias("end"))
    runs = whole.withColumn("length", F.col("end") - F.col("start") + F.col("period"))
    runs = runs.where(F.col("length") >= F.greatest(F.lit(LEAST_WORDS), LEAST_PERIODS * F.col("period")))
    least = runs.groupBy("row", "start", "length").agg(F.min("period").alias("period"))
    return least.groupBy("row").agg(F.array_sort(F.collect_list(F.struct("start", "period", "length"))).alias("runs"))


def collapse(text: str, runs: list[tuple[int, int, int]]) -> str:
    """The words that belong to no run's repetitions: each run (start, period, length) keeps its first period."""
    kept = text.encode().split()
    gone = np.zeros(len(kept) + 1, np.int64)
    for start, period, length in runs:
        gone[start + period] += 1
        gone[start + length] -= 1
    return b" ".join(w for w, g in zip(kept, np.cumsum(gone).tolist()) if not g).decode()


def find_runs(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: id, `n_words`, `words_sha256`, `runs` and `collapsed`.

    `runs` lists (start, period, length) in words: maximal stretches of at
    least 24 words and three periods. `collapsed` is the text with each run
    cut down to its first period and words joined by single spaces; it is null
    for texts without runs, whose words joined alike have the digest
    `words_sha256`. Null texts have no words. Repeated rows and null ids get a
    row each; other columns are ignored.
    """
    plain = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    kind = plain.schema["id"].dataType.simpleString()
    parts = "array<struct<period: long, start: long, end: long>>"
    solved = plain.mapInArrow(_solve, f"id {kind}, n_words long, words_sha256 string, text string, parts {parts}")
    solved = stored(solved.withColumn("row", F.monotonically_increasing_id()), "fragments")
    runs = stitched(solved.select("row", F.inline("parts")))
    joined = solved.join(runs, "row", "left").select("id", "n_words", "words_sha256", F.coalesce("runs", F.array()).alias("runs"), "text")

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(batch.column("text").to_pylist(), batch.column("runs").to_pylist())
            short = [collapse(text, [(r["start"], r["period"], r["length"]) for r in mine]) if mine else None for text, mine in rows]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(short, pa.string())], [*batch.schema.names[:-1], "collapsed"])

    runs_kind = "array<struct<start: long, period: long, length: long>>"
    return joined.mapInArrow(cut, f"id {kind}, n_words long, words_sha256 string, runs {runs_kind}, collapsed string").withColumnRenamed("id", id_column)


def run_report(docs: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """Per document: number of runs, the one with most periods (the earliest of equals), and digests of all runs and of the collapsed text."""
    line = lambda r: F.concat(r["start"].cast("string"), F.lit(","), r["length"].cast("string"), F.lit(","), r["period"].cast("string"), F.lit("\n"))
    more = lambda best, r: F.when(best.isNull() | (r["length"] * best["period"] > best["length"] * r["period"]), r).otherwise(best)
    best = F.aggregate("runs", F.lit(None).cast("struct<start: bigint, period: bigint, length: bigint>"), more)
    found = find_runs(docs, id_column).withColumn("best", best)
    return found.select(
        id_column, F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
        F.floor(1000 * F.col("best.length") / F.col("best.period")).alias("exponent_milli"),
        F.sha2(F.array_join(F.transform("runs", line), ""), 256).alias("runs_sha256"),
        F.coalesce(F.sha2("collapsed", 256), "words_sha256").alias("collapsed_sha256"),
    )
