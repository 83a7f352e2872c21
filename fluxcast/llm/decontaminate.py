"""Benchmark decontamination by latent semantic retrieval.

Passages of the corpus are TF-IDF vectors over the benchmark's words. A
randomised decomposition, summed over the whole corpus in one pass, gives a
space of few dimensions. Passages close to a benchmark passage there are
candidates; the longest common subsequence of words with the whole item, and
with its answer, decides. Small edits and inserted words therefore don't hide a
leak.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from fluxcast.llm.text_arrays import LOWER, hash_spans, slices, utf8, words
from fluxcast.session import stored

#: Words are runs of letters, digits and non-ASCII characters.
BREAKS = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
BLOCK = 6
PASSAGE = 2 * BLOCK

#: Cosines computed at a time, whatever the size of the benchmark.
COSINES = 1 << 22

#: Least weight of a benchmark word, however many documents hold it: a passage that many share is a leak too.
LEAST_WEIGHT = 1.0


def word_keys(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all lower-cased words, and each row's first word."""
    data, offsets = utf8(column)
    lower = LOWER[data]
    starts, ends, first = words(lower, offsets, BREAKS)
    return hash_spans(lower, starts, ends), first


def common_words(a: np.ndarray, b: np.ndarray) -> int:
    """Length of the longest common subsequence, all columns of a row at once as bits of a number."""
    where: dict[int, int] = {}
    for i, key in enumerate(a.tolist()):
        where[key] = where.get(key, 0) | 1 << i
    full = (1 << len(a)) - 1
    row = full
    for key in b.tolist():
        hit = row & where.get(key, 0)
        row = ((row + hit) | (row - hit)) & full
    return len(a) - row.bit_count()


@dataclass(frozen=True)
class Benchmark:
    """The benchmark's items as word hashes, and their sorted vocabulary. A benchmark is a fixed set that fits each worker."""

    names: list
    items: list[np.ndarray]
    answers: list[np.ndarray]
    vocabulary: np.ndarray

    @classmethod
    def read(cls, table: DataFrame, id_column: str, text_column: str, answer_column: str | None) -> Benchmark:
        """Without answers, an item's last sentence stands for its answer. Items without words are left out."""
        rows = [r for r in table.select(id_column, text_column, *([answer_column] if answer_column else [])).distinct().collect() if r[1]]
        tail = [r[2] if answer_column else r[1].rstrip(" .!?\n").replace("\n", " ").rpartition(". ")[2] for r in rows]
        keys, first = word_keys(pa.array([r[1] for r in rows], pa.string()))
        more, start = word_keys(pa.array(tail, pa.string()))
        full = [i for i in range(len(rows)) if first[i + 1] > first[i]]
        return cls([rows[i][0] for i in full], [keys[first[i] : first[i + 1]] for i in full], [more[start[i] : start[i + 1]] for i in full], np.unique(keys))

    def terms(self, keys: np.ndarray) -> np.ndarray:
        """Places in the vocabulary; its length for words that the benchmark lacks."""
        at = np.searchsorted(self.vocabulary, keys)
        at[at == len(self.vocabulary)] = 0
        return np.where(self.vocabulary[at] == keys, at, len(self.vocabulary)) if len(self.vocabulary) else at


def _passages(first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of all passages: every block of six words with the next one of its text."""
    count = np.diff(first)
    blocks = np.maximum(-(-count // BLOCK) - 1, (count > 0).astype(np.int64))
    number = np.arange(blocks.sum()) - np.repeat(np.cumsum(blocks) - blocks, blocks)
    start = np.repeat(first[:-1], blocks) + BLOCK * number
    return start, np.minimum(start + PASSAGE, np.repeat(first[1:], blocks))


def _sums(values: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Sum of the values from each start to its end."""
    padded = np.concatenate([values, np.zeros((1, *values.shape[1:]), values.dtype)])
    out = np.zeros((len(start), *values.shape[1:]), values.dtype)
    for step in range(int((end - start).max(initial=0))):
        out += padded[np.where(start + step < end, start + step, len(values))]
    return out


def document_counts(texts: DataFrame, benchmark: Benchmark) -> tuple[int, np.ndarray]:
    """Number of texts, and how many of them have each word of the benchmark."""
    size = len(benchmark.vocabulary)

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros(size + 1, np.int64)
        for batch in slices(batches, "text"):
            keys, first = word_keys(batch.column("text"))
            term, row = benchmark.terms(keys), np.repeat(np.arange(batch.num_rows), np.diff(first))
            known = term < size
            held[:size] += np.bincount(np.unique(row[known] * size + term[known]) % max(size, 1), minlength=size)[:size]
            held[size] += batch.num_rows
        used = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(held[used])], ["term", "held"])

    out = np.zeros(size + 1, np.int64)
    for r in texts.mapInArrow(count, "term long, held long").groupBy("term").agg(F.sum("held").alias("held")).collect():
        out[r["term"]] = r["held"]
    return int(out[size]), out[:size]


def latent_space(texts: DataFrame, benchmark: Benchmark, weight: np.ndarray, rank: int, seed: int) -> np.ndarray:
    """Main directions of all passages' vectors, a row for each word.

    Random test vectors go through the passages' co-occurrence matrix once;
    each task returns its part of the product, a matrix of fixed size, and
    the sum gives the decomposition.
    """
    size = len(benchmark.vocabulary)
    test = np.random.default_rng(seed).standard_normal((size, rank)).astype(np.float32)

    def project(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        product = np.zeros((size, rank))
        for batch in slices(batches, "text"):
            keys, first = word_keys(batch.column("text"))
            term = benchmark.terms(keys)
            start, end = _passages(first)
            norm = np.maximum(_sums(weight[term] ** 2, start, end), 1e-9)
            place = np.flatnonzero(term < size)
            if not len(place):
                continue
            mine = term[place]
            seen = (_sums(test[mine] * weight[mine, None], np.searchsorted(place, start), np.searchsorted(place, end)) / norm[:, None]).astype(np.float32)
            order = np.argsort(mine, kind="stable")
            last = np.searchsorted(start, place[order], "right") - 1  # a word lies in this passage, and mostly in the one before
            both = seen + np.concatenate([np.zeros((1, rank), np.float32), seen[:-1]])
            around = np.where(((last > 0) & (end[last - 1] > place[order]))[:, None], both[last], seen[last])
            heads = np.flatnonzero(np.append(True, mine[order][1:] != mine[order][:-1]))
            terms = mine[order][heads]
            product[terms] += np.add.reduceat(around, heads, axis=0) * weight[terms, None]
        used = np.flatnonzero(product.any(1))
        yield pa.RecordBatch.from_arrays([pa.array(used), *(pa.array(product[used, i]) for i in range(rank))], ["term", *(f"d{i}" for i in range(rank))])

    names = [f"d{i}" for i in range(rank)]
    summed = texts.mapInArrow(project, "term long, " + ", ".join(f"{n} double" for n in names)).groupBy("term").agg(*(F.sum(n).alias(n) for n in names))
    product = np.zeros((size, rank))
    for r in summed.collect():
        product[r[0]] = r[1:]
    left, scale, _ = np.linalg.svd(product, full_matrices=False)
    return (left * (scale > 1e-9 * scale.max(initial=0))).astype(np.float32)


@dataclass(frozen=True)
class Telling:
    """Each item's rarer words, sorted by word: a text that holds `least_common` of the item must hold `least` of them close together."""

    term: np.ndarray
    item: np.ndarray
    least: np.ndarray
    length: np.ndarray

    @classmethod
    def choose(cls, benchmark: Benchmark, held: np.ndarray, least_common: float) -> Telling:
        """Leave out an item's most frequent words, up to half as many as a text must have in common with it."""
        length = np.array([len(i) for i in benchmark.items])
        common = np.maximum(np.ceil(least_common * length - 1e-9).astype(np.int64), 1)
        terms = [benchmark.terms(i) for i in benchmark.items]
        rare = [np.unique(t[np.argsort(held[t], kind="stable")][: len(t) - c // 2]) for t, c in zip(terms, common)]
        term, item = np.concatenate(rare), np.repeat(np.arange(len(rare)), [len(r) for r in rare])
        order = np.argsort(term, kind="stable")
        return cls(term[order], item[order], common - common // 2, length)

    def near(self, term: np.ndarray, first: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Pairs passage * items + item, ascending, where enough of the item's words stand around the passage; no other passage can hold it."""
        low, high = np.searchsorted(self.term, term), np.searchsorted(self.term, term, "right")
        place = np.repeat(np.arange(len(term)), high - low)
        item = self.item[np.arange(len(place)) + np.repeat(low - np.cumsum(high - low) + (high - low), high - low)]
        order = np.argsort(item, kind="stable")
        place, item = place[order], item[order]
        begin = np.arange(len(place))
        until = begin + self.least[item] - 1
        begin, until = begin[until < len(place)], until[until < len(place)]
        row = np.searchsorted(first, place, "right")
        reach = self.length[item]
        close = (item[begin] == item[until]) & (row[begin] == row[until]) & (place[until] - place[begin] < 2 * reach[begin] + PASSAGE)
        begin, until = begin[close], until[close]
        from_passage = np.searchsorted(end, place[until] - reach[begin], "right")
        to_passage = np.maximum(np.searchsorted(start, place[begin] + reach[begin], "right"), from_passage)
        spans = np.unique(np.stack([item[begin], from_passage, to_passage]), axis=1)
        count = spans[2] - spans[1]
        passage = np.arange(count.sum()) + np.repeat(spans[1] - np.cumsum(count) + count, count)
        return np.unique(passage * len(self.length) + np.repeat(spans[0], count))


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text", item_column: str = "item_id", item_text: str = "text",
    answer_column: str | None = None, least_cosine: float = 0.4, least_common: float = 0.8, least_answer: float = 0.5, rank: int = 48, seed: int = 7,
) -> DataFrame:
    """(id, item, cosine, common) for every document and benchmark item that it holds.

    `common` is the share of the item's words, in order, in the document around
    the passage. Frequent words weigh less, but none of the benchmark's weighs
    nothing, so items that many documents share are found. Null texts hold
    nothing; repeated rows are reported each; an empty benchmark finds nothing.
    """
    fixed = Benchmark.read(benchmark, item_column, item_text, answer_column)
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    item_kind = benchmark.schema[item_column].dataType
    schema = f"id {texts.schema['id'].dataType.simpleString()}, item {item_kind.simpleString()}, cosine double, common double"
    names = {"id": id_column, "item": item_column}
    if not fixed.items:
        return docs.sparkSession.createDataFrame([], schema).withColumnsRenamed(names)
    total, held = document_counts(texts.select("text"), fixed)
    telling, size = Telling.choose(fixed, held, least_common), len(fixed.vocabulary)
    weight = np.append(np.maximum(np.log((1 + total) / (1 + held)), LEAST_WEIGHT), np.log(1 + total)).astype(np.float32)
    space = np.vstack([latent_space(texts.select("text"), fixed, weight, min(rank, size), seed), np.zeros((1, min(rank, size)), np.float32)]) * weight[:, None]

    queries, owner = [], []
    for number, item in enumerate(fixed.items):
        start = np.arange(max(1, len(item) - PASSAGE + 1))
        vectors = _sums(space[fixed.terms(item)], start, np.minimum(start + PASSAGE, len(item)))
        length = np.linalg.norm(vectors, axis=1)
        queries.append((vectors[length > 1e-6] / length[length > 1e-6, None]).astype(np.float32))
        owner.append(np.full(len(queries[-1]), number))
    wanted, owner = np.concatenate(queries), np.concatenate(owner)

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            keys, first = word_keys(batch.column("text"))
            term = fixed.terms(keys)
            start, end = _passages(first)
            likely = telling.near(term, first, start, end)
            near = np.unique(likely // len(fixed.items))
            best: dict[tuple[int, int], tuple[float, float]] = {}
            for part in np.array_split(near, len(near) * len(wanted) // COSINES + 1):
                vectors = np.zeros((len(part), space.shape[1]), np.float32)
                for at in range(PASSAGE):
                    here = start[part] + at
                    vectors += np.where((here < end[part])[:, None], space[term[np.minimum(here, len(term) - 1)]], 0)
                cosine = vectors @ wanted.T / np.maximum(np.linalg.norm(vectors, axis=1), 1e-6)[:, None]
                at, query = np.nonzero(cosine >= least_cosine)
                pair = part[at] * len(fixed.items) + owner[query]
                there = likely[np.minimum(np.searchsorted(likely, pair), len(likely) - 1)] == pair
                at, query = at[there], query[there]
                rising = np.argsort(cosine[at, query], kind="stable")
                at, query = at[rising], query[rising]
                pairs = {(int(part[a]), int(owner[q])): float(cosine[a, q]) for a, q in zip(at, query)}
                for (passage, item), value in sorted(pairs.items()):
                    row = int(np.searchsorted(first, start[passage], "right")) - 1
                    known = best.get((row, item))
                    if known and known[1] == 1:
                        continue
                    length = len(fixed.items[item])
                    around = keys[max(first[row], start[passage] - length) : min(first[row + 1], end[passage] + length)]
                    common = common_words(fixed.items[item], around) / length
                    answer = fixed.answers[item]
                    if common >= least_common and common_words(answer, around) >= least_answer * len(answer):
                        best[row, item] = max(known or (0.0, 0.0), (value, common), key=lambda b: b[::-1])
            found = [(row, fixed.names[item], *values) for (row, item), values in sorted(best.items())]
            rows = np.array([f[0] for f in found], np.int64)
            yield pa.RecordBatch.from_arrays([batch.column("id").take(pa.array(rows)), *(pa.array([f[i] for f in found], kind) for i, kind in ((1, to_arrow_type(item_kind)), (2, pa.float64()), (3, pa.float64())))], ["id", "item", "cosine", "common"])

    return texts.mapInArrow(search, schema).withColumnsRenamed(names)


def drop_leaks(docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", **options) -> DataFrame:
    """The documents that hold no benchmark item, with all their columns; rows with one id stay or go together."""
    leaked = stored(find_leaks(docs, benchmark, id_column, **options).select(F.col(id_column).alias("leaked_id")).distinct(), "leaks")
    return docs.join(leaked, docs[id_column].eqNullSafe(leaked["leaked_id"]), "left_anti")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that holds an item of the benchmark, with the item."""
    return find_leaks(spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
