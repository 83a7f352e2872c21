"""Quality rules: counts within a text, and lines that too many documents of a host share.

Each document's lines are hashed after normalization (lower case, single
spaces). Lines that more documents of one host hold than the limit are
boilerplate and removed; a document that has little left is rejected, and so
is one that fails the rules on its own text. Copies of a text count as one
document, so that a page isn't boilerplate because it was crawled often.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fluxcast.llm.text_arrays import LOWER, SPACE, counts_between, hash_spans, list_column, mixed, slices, utf8, words
from fluxcast.session import stored

SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
WINDOW = 8
_POWER = np.uint64(0x9E3779B97F4A7C15)

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
MEASURES = ", ".join(f"{name} bigint" for name in COUNTS) + ", lines array<struct<line: bigint, n: bigint>>"


def _repeat_words(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Per text, the words that lie in a window of eight words found twice or more in it."""
    n = len(hashes)
    covered = np.zeros(n + 1, np.int64)
    if n >= WINDOW:
        row = np.repeat(np.arange(len(first) - 1), np.diff(first))
        window = mixed(row[: n - WINDOW + 1].astype(np.uint64))
        for j in range(WINDOW):
            window = window * _POWER + hashes[j : n - WINDOW + 1 + j]
        whole = np.flatnonzero(row[: n - WINDOW + 1] == row[WINDOW - 1 :])
        order = whole[np.argsort(window[whole])]
        same = window[order][1:] == window[order][:-1]
        again = order[np.concatenate([[False], same]) | np.concatenate([same, [False]])] if len(order) else order
        np.add.at(covered, again, 1)
        np.add.at(covered, again + WINDOW, -1)
    return counts_between(np.cumsum(covered[:-1]) > 0, first)


def _lines(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every newline-separated line, rows kept apart."""
    breaks = np.flatnonzero(data[: offsets[-1]] == 10)
    return np.sort(np.concatenate([offsets[:-1], breaks + 1]), kind="stable"), np.sort(np.concatenate([breaks, offsets[1:]]), kind="stable")


def _normal_lines(data: np.ndarray, offsets: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, ...]:
    """Row, start, end, number of words and normalized hash of every line that has a word; words are given by start and end."""
    line_starts, line_ends = _lines(data, offsets)
    low, high = np.searchsorted(starts, line_starts), np.searchsorted(starts, line_ends)
    full = high > low
    line_starts, line_ends, low, high = line_starts[full], line_ends[full], low[full], high[full]
    row = np.searchsorted(offsets, line_starts, "right") - 1
    if not len(low):
        return row, line_starts, line_ends, high - low, np.zeros(0, np.uint64)
    place = np.arange(len(starts)) - np.repeat(low, high - low)
    key = mixed(np.add.reduceat(mixed(hash_spans(LOWER[data], starts, ends) ^ (place.astype(np.uint64) * _POWER)), low))
    return row, line_starts, line_ends, high - low, key


def without_lines(texts: pa.Array, gone: pa.Array) -> pa.Array:
    """The texts without the lines whose normalized hashes are listed for them, line ends included."""
    data, offsets = utf8(texts)
    starts, ends, _ = words(data, offsets)
    row, line_starts, line_ends, _, key = _normal_lines(data, offsets, starts, ends)
    listed = mixed(pc.list_flatten(gone).to_numpy().view(np.uint64)) ^ pc.list_parent_indices(gone).to_numpy().astype(np.uint64)
    drop = np.isin(mixed(key) ^ row.astype(np.uint64), listed)
    edges = np.zeros(offsets[-1] + 1, np.int64)
    np.add.at(edges, line_starts[drop], 1)
    np.add.at(edges, np.minimum(line_ends[drop] + 1, offsets[row[drop] + 1]), -1)
    stay = np.cumsum(edges[:-1]) == 0
    ends = np.concatenate([[0], np.cumsum(counts_between(stay, offsets))])
    return pa.LargeStringArray.from_buffers(len(texts), pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(data[: offsets[-1]][stay])).cast(pa.string())


def measure(batches: Iterable[pa.RecordBatch], text: str) -> Iterator[pa.RecordBatch]:
    """Append each text's counts and its distinct normalized lines with their numbers of words."""
    for batch in slices(batches, text):
        data, offsets = utf8(batch.column(text))
        starts, ends, first = words(data, offsets)
        inside = ~SPACE[data[: offsets[-1]]]
        row, line_starts, line_ends, size, key = _normal_lines(data, offsets, starts, ends)
        view = memoryview(data)
        raw = {(r, xxhash.xxh3_128_digest(view[s:e])) for r, s, e in zip(row.tolist(), line_starts.tolist(), line_ends.tolist())}
        distinct = np.bincount(np.fromiter((r for r, _ in raw), np.int64, len(raw)), minlength=batch.num_rows)
        order = np.lexsort((key, row))
        new = np.ones(len(order), bool)
        new[1:] = (key[order][1:] != key[order][:-1]) | (row[order][1:] != row[order][:-1])
        heads = np.flatnonzero(new)
        lines = pa.StructArray.from_arrays(
            [pa.array(key[order][heads].view(np.int64)), pa.array(np.add.reduceat(size[order], heads) if len(heads) else np.zeros(0, np.int64))], ["line", "n"]
        )
        columns = [
            np.diff(first),
            counts_between(inside & ((data[: offsets[-1]] & 0xC0) != 0x80), offsets),
            counts_between(SYMBOLS[data[: offsets[-1]]], offsets),
            np.bincount(row, minlength=batch.num_rows) - distinct,
            _repeat_words(hash_spans(data, starts, ends), first),
        ]
        yield pa.RecordBatch.from_arrays(
            [*(c for n, c in zip(batch.schema.names, batch.columns) if n != text), *(pa.array(c.astype(np.int64)) for c in columns), list_column(lines, np.bincount(row[order][heads], minlength=batch.num_rows))],
            [*(n for n in batch.schema.names if n != text), *COUNTS, "lines"],
        )


def _judged(
    docs: DataFrame, id_column: str, text_column: str, host_column: str,
    least_words: int = 20, repeat_percent: int = 30, line_docs: int = 10, least_left: float = 0.2,
) -> DataFrame:
    """Every row's id, host and text hash (`content`), with its counts, shared lines and verdict."""
    text = F.col(text_column)
    plain = docs.select(F.col(id_column).alias("id"), F.coalesce(host_column, F.lit("")).alias("host"), F.xxhash64(text).alias("content"), text.alias("text"))
    kind = plain.schema["id"].dataType.simpleString()
    counted = plain.mapInArrow(lambda batches: measure(batches, "text"), f"id {kind}, host string, content bigint, {MEASURES}")
    measured = stored(counted.withColumn("row", F.monotonically_increasing_id()), "line-counts")
    lines = measured.select("row", "host", "content", F.explode("lines").alias("l")).select("row", "host", "content", "l.line", "l.n")
    shared = lines.groupBy("host", "line").agg(F.countDistinct("content").alias("held")).where(F.col("held") > line_docs).select("host", "line")
    removed = lines.join(stored(shared, "shared-lines"), ["host", "line"]).groupBy("row").agg(F.sum("n").alias("n_shared_words"), F.collect_list("line").alias("shared_lines"))
    failed = (F.col("n_words") < least_words) | (100 * F.col("n_repeat_words") > repeat_percent * F.col("n_words"))
    left = F.col("n_words") - F.col("n_shared_words")
    return (
        measured.drop("lines").join(removed, "row", "left").fillna(0, ["n_shared_words"])
        .withColumn("base_failed", failed).withColumn("kept", ~failed & (left >= least_left * F.col("n_words")))
    )


def judge(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", host_column: str = "source", **limits) -> DataFrame:
    """One row per document: its counts, `base_failed`, words on shared lines (`n_shared_words`) and `kept`.

    A text fails on its own with fewer than `least_words` words or more than
    `repeat_percent` percent of them in repeated eight-word windows. A line is
    shared when more than `line_docs` different texts of a host hold it, however
    large the host; a document is depleted when less than `least_left` of its
    words are on other lines.

    Null and empty texts have no words and fail. Documents without a host form
    one host. Rows with the same id are judged separately, each as a document.
    Other columns are ignored.
    """
    found = _judged(docs, id_column, text_column, host_column, **limits)
    return found.select(F.col("id").alias(id_column), *COUNTS, "base_failed", "n_shared_words", "kept")


def keep_good(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", host_column: str = "source", **limits) -> DataFrame:
    """The documents that pass `judge`, with all their columns; shared lines are removed from their texts."""

    @F.arrow_udf("string")
    def stripped(texts: pa.Array, gone: pa.Array) -> pa.Array:
        table = pa.RecordBatch.from_arrays([texts, gone], ["text", "gone"])
        return pa.concat_arrays([pa.array([], pa.string()), *(without_lines(*part.columns) for part in slices([table], "text"))])

    found = _judged(docs, id_column, text_column, host_column, **limits).where("not kept or shared_lines is not null")
    marks = stored(found.select("id", "host", "content", "kept", "shared_lines").dropDuplicates(["id", "host", "content"]), "line-verdicts")
    text, gone = docs[text_column], marks["shared_lines"]
    same = docs[id_column].eqNullSafe(marks["id"]) & (F.coalesce(docs[host_column], F.lit("")) == marks["host"]) & (F.xxhash64(text) == marks["content"])
    left = F.when(gone.isNull(), text).otherwise(stripped(F.when(gone.isNotNull(), text), gone))
    return docs.join(marks, same, "left").where(F.coalesce(marks["kept"], F.lit(True))).select(*(left.alias(c) if c == text_column else docs[c] for c in docs.columns))


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge every document of the corpus."""
    return judge(spark.read.parquet(f"{data_dir}/documents.parquet"))
