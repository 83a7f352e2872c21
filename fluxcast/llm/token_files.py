"""Token-ID files: one zstandard frame per document and a seek table at the end.

A file is a run of independent zstandard frames, each the ids of one document
as little-endian unsigned 32-bit integers, then two skippable frames that any
zstandard reader passes over: the document ids with their validity bytes, and
a seek table in the public seekable format (compressed size, size and checksum
of each frame). A reader fetches the tables and then only the frames it needs.
"""

from __future__ import annotations

import os
import struct
import unicodedata
import uuid
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fluxcast.llm.text_arrays import LOWER, SPACE, hash_spans, slices, utf8
from fluxcast.session import scratch_path

IDS_FRAME, TABLE_FRAME, TABLE_END = 0x184D2A50, 0x184D2A5E, 0x8F92EAB1
_ENTRY = np.dtype([("packed", "<u4"), ("size", "<u4"), ("checksum", "<u4")])

_LETTER = np.isin(np.arange(256), [*range(65, 91), *range(97, 123)])
_MARK = (np.arange(256) < 128) & ~_LETTER & ~SPACE & (np.arange(256) != ord("'"))

#: Byte-level vocabularies write a printable byte as itself and the others as the characters from 256 on.
_PRINTABLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
_BYTE_CHARS = dict(zip([b for b in range(256) if b not in _PRINTABLE], range(256, 512)))


class WordCache:
    """Encodes texts by looking their words up; each new word goes to the tokenizer once.

    Only for tokenizers that lower-case, drop white space and never join
    letters with ASCII marks: their ids of a text are those of its pieces, one
    after the other. Texts with a special token in them are encoded whole.
    """

    MOST = 1 << 19

    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer = tokenizer
        self.special = [t.content for t in tokenizer.get_added_tokens_decoder().values()]
        self.clear()

    def clear(self) -> None:
        self.known = [pd.Index(np.zeros(0, np.uint64)), pd.Index(np.zeros(0, np.uint64))]
        self.ids, self.lengths, self.used, self.pieces = np.zeros(1 << 16, np.uint32), np.zeros(0, np.int64), 0, 0

    def _find(self, keys: np.ndarray) -> np.ndarray:
        at = self.known[0].get_indexer(keys)
        missing = np.flatnonzero(at < 0)
        late = self.known[1].get_indexer(keys[missing])
        at[missing] = np.where(late < 0, -1, late + len(self.known[0]))
        return at

    def _learn(self, keys: np.ndarray, pieces: list[str]) -> None:
        model = self.tokenizer.model
        plain = [p.isalpha() and p.lower() == p and unicodedata.is_normalized("NFC", p) for p in pieces]
        rest = iter(self.tokenizer.encode_batch_fast([p for p, simple in zip(pieces, plain) if not simple], add_special_tokens=False))
        ids = [
            [t.id for t in model.tokenize(p if p.isascii() else p.encode().decode("latin-1").translate(_BYTE_CHARS))] if simple else next(rest).ids
            for p, simple in zip(pieces, plain)
        ]
        lengths = np.fromiter(map(len, ids), np.int64, len(ids))
        new = np.fromiter((i for x in ids for i in x), np.uint32, int(lengths.sum()))
        if self.used + len(new) > len(self.ids):
            self.ids = np.concatenate([self.ids[: self.used], new, np.zeros(self.used + len(new), np.uint32)])
        else:
            self.ids[self.used : self.used + len(new)] = new
        self.used += len(new)
        self.lengths = np.concatenate([self.lengths, lengths])
        old, late = self.known[0], self.known[1].append(pd.Index(keys))
        self.known = [old.append(late), late[:0]] if 4 * len(late) > len(old) else [old, late]

    def encode(self, column: pa.Array) -> list[np.ndarray]:
        data, offsets = utf8(column)
        text = LOWER[data]
        body = text[: offsets[-1]]
        inside, letter, mark = ~SPACE[body], _LETTER[body], _MARK[body]
        first = inside.copy()
        first[1:] &= ~inside[:-1] | (letter[1:] & mark[:-1]) | (mark[1:] & letter[:-1])
        edges = offsets[offsets < len(body)]
        first[edges] = inside[edges]
        starts = np.flatnonzero(first)
        last = np.empty(len(body) + 1, bool)
        last[1:] = inside
        last[0] = False
        stop = np.ones(len(body) + 1, bool)
        stop[:-1] = first | ~inside
        stop[edges] = True
        ends = np.flatnonzero(last & stop)
        keys = hash_spans(text, starts, ends)
        if self.known[0].size + self.known[1].size > self.MOST:
            self.clear()
        at = self._find(keys)
        if (new := np.flatnonzero(at < 0)).size:
            fresh, where = np.unique(keys[new], return_index=True)
            where = new[where]
            view = text.tobytes()
            self._learn(fresh, [view[s:e].decode() for s, e in zip(starts[where].tolist(), ends[where].tolist())])
            at[new] = self._find(keys[new])
        begin = np.cumsum(self.lengths) - self.lengths
        count = self.lengths[at]
        total = np.cumsum(count)
        flat = self.ids[np.repeat(begin[at] - total + count, count) + np.arange(total[-1] if len(total) else 0)]
        cuts = np.concatenate([[0], total])[np.searchsorted(starts, offsets)]
        out = [flat[a:b] for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist())]
        raw = data[: offsets[-1]].tobytes()
        for token in self.special:
            found = raw.find(token.encode())
            while found >= 0:
                row = int(np.searchsorted(offsets, found, "right")) - 1
                out[row] = np.array(self.tokenizer.encode(column[row].as_py(), add_special_tokens=False).ids, np.uint32)
                found = raw.find(token.encode(), int(offsets[row + 1]))
        return out


_caches: dict[int, WordCache] = {}


def _encoder(model: str, by_words: bool):
    """The task's tokenizer; word caches live as long as the Python worker."""
    key = hash(model)
    if key not in _caches:
        _caches[key] = WordCache(Tokenizer.from_str(model))
    cache = _caches[key]
    if by_words:
        return cache.encode
    return lambda column: [np.array(e.ids, np.uint32) for e in cache.tokenizer.encode_batch_fast(["" if t is None else t for t in column.to_pylist()], add_special_tokens=False)]


def write_file(path: str, documents: Iterable[tuple[int | None, np.ndarray]], level: int = 3) -> tuple[int, int]:
    """Write one file; returns its numbers of documents and ids. A reader never sees half a file."""
    store, place = fs.FileSystem.from_uri(path)
    compressor = zstandard.ZstdCompressor(level=level, write_checksum=True)
    entries, names, total = [], [], 0
    unfinished = f"{place}.{uuid.uuid4().hex}.tmp"
    with store.open_output_stream(unfinished) as out:
        for name, ids in documents:
            raw = ids.astype("<u4").tobytes()
            frame = compressor.compress(raw)
            out.write(frame)
            entries.append((len(frame), len(raw), xxhash.xxh64_intdigest(raw) & 0xFFFFFFFF))
            names.append(name)
            total += len(ids)
        known = np.array([n is not None for n in names], np.uint8)
        table = np.array([n or 0 for n in names], "<i8").tobytes() + known.tobytes()
        out.write(struct.pack("<II", IDS_FRAME, len(table)) + table)
        seek = np.array(entries, _ENTRY).tobytes() + struct.pack("<IBI", len(entries), 0x80, TABLE_END)
        out.write(struct.pack("<II", TABLE_FRAME, len(seek)) + seek)
    store.move(unfinished, place)
    return len(entries), total


class TokenFile:
    """Random access to one file: reads its tables, then only the frames asked for."""

    def __init__(self, path: str):
        store, place = fs.FileSystem.from_uri(path)
        self.source = store.open_input_file(place)
        end = self.source.size()
        count, flags, magic = struct.unpack("<IBI", self._at(end - 9, 9))
        if magic != TABLE_END or flags != 0x80:
            raise ValueError(f"{path} has no seek table with checksums")
        table = end - 9 - count * _ENTRY.itemsize
        self.entries = np.frombuffer(self._at(table, count * _ENTRY.itemsize), _ENTRY)
        self.starts = np.concatenate([[0], np.cumsum(self.entries["packed"], dtype=np.int64)])
        names = self._at(table - 8 - 9 * count, 9 * count)
        known = np.frombuffer(names, np.uint8, count, 8 * count)
        self.names = [int(n) if k else None for n, k in zip(np.frombuffer(names, "<i8", count), known)]

    def _at(self, start: int, size: int) -> bytes:
        self.source.seek(int(start))
        return self.source.read(int(size))

    def read(self, number: int) -> np.ndarray:
        """The ids of the file's document of this number, checked against its checksum."""
        entry = self.entries[number]
        raw = zstandard.ZstdDecompressor().decompress(self._at(self.starts[number], entry["packed"]), max_output_size=max(1, int(entry["size"])))
        if xxhash.xxh64_intdigest(raw) & 0xFFFFFFFF != entry["checksum"]:
            raise ValueError(f"document {number} is damaged")
        return np.frombuffer(raw, "<u4")


def write_tokens(
    docs: DataFrame, folder: str, tokenizer_file: str, id_column: str = "doc_id", text_column: str = "text",
    end_id: int | None = 1, by_words: bool = False,
) -> list[tuple[str, int, int]]:
    """Encode every text and write files in ascending id order; returns (path, first id's place, documents) of each file.

    `folder` must be one that all executors share; only the list of files comes
    to the driver. Null and empty texts hold the end id alone; rows with equal
    ids are written each, ordered by text; null ids come first. Ids must be
    integers. `by_words` encodes through `WordCache`. A lost task writes its
    file again, under the same name.
    """
    spark = docs.sparkSession
    with open(tokenizer_file, encoding="utf-8") as f:
        model = spark.sparkContext.broadcast(f.read())
    store, place = fs.FileSystem.from_uri(folder)
    store.create_dir(place, recursive=True)
    end = np.array([] if end_id is None else [end_id], np.uint32)

    def encoded(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[int | None, np.ndarray]]:
        encode = _encoder(model.value, by_words)
        for batch in slices(batches, "text"):
            for name, ids in zip(batch.column("id").to_pylist(), encode(batch.column("text"))):
                yield name, np.concatenate([ids, end])

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        path = f"{folder}/tokens-{part:06d}.zst"
        count, total = write_file(path, encoded(batches))
        yield pa.RecordBatch.from_pydict({"part": [part], "path": [path], "docs": [count], "ids": [total]})

    rows = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    files = (
        rows.repartitionByRange(F.col("id").asc_nulls_first()).sortWithinPartitions(F.col("id").asc_nulls_first(), "text")
        .mapInArrow(write, "part long, path string, docs long, ids long").collect()
    )
    out, start = [], 0
    for f in sorted(files):
        out.append((f["path"], start, f["docs"]))
        start += f["ids"]
    return out


def _digests(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, start in zip(*(c.to_pylist() for c in batch.columns)):
            file = TokenFile(path)
            rows = []
            for number, name in enumerate(file.names):
                ids = file.read(number)
                rows.append((name, start, len(ids), zlib.crc32(ids.tobytes())))
                start += len(ids)
            columns = list(zip(*rows)) or [[]] * 4
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["doc_id", "start", "n_tokens", "ids_crc32"])


def read_digests(spark: SparkSession, files: list[tuple[str, int, int]]) -> DataFrame:
    """Read the files back: each document's place among all ids, its number of ids and their checksum."""
    if not files:
        return spark.createDataFrame([], "doc_id long, start long, n_tokens long, ids_crc32 long")
    listed = spark.createDataFrame([(p, s) for p, s, _ in files], "path string, start long").repartition(len(files))
    return listed.mapInArrow(_digests, "doc_id long, start long, n_tokens long, ids_crc32 long")


def tokenize_documents(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Write all documents as token files in the shared scratch folder and return what they hold."""
    spark = docs.sparkSession
    return read_digests(spark, write_tokens(docs, scratch_path(spark, "tokens"), tokenizer_file, by_words=True))


def corpus_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize every document with the word vocabulary in the folder that TOKENIZER_DIR names."""
    return tokenize_documents(spark.read.parquet(f"{data_dir}/documents.parquet"), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
