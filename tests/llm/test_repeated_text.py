"""Repeated strings and suffix arrays against plain rebuilds."""

from __future__ import annotations

import os
import random

import numpy as np
import pyarrow as pa

from fluxcast.llm.repeated_text import _settle, remove_repeats, repeated_ranges
from fluxcast.llm.suffix_array import SEPARATOR, common_prefixes, suffix_array


def plain_removal(rows: list[tuple[int | None, str | None]], length: int = 100) -> list[tuple]:
    seen, out = set(), []
    for doc, text in sorted(rows, key=lambda r: (r[0] is not None, r[0])):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for at in range(len(data) - length + 1):
            window = data[at : at + length]
            if window in seen:
                gone[at : at + length] = b"\1" * length
            seen.add(window)
        runs = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        out.append((doc, bytes(b for b, g in zip(data, gone) if not g), len(data), sum(gone), runs))
    return out


def test_suffix_array_equals_sorting():
    rng = np.random.default_rng(0)
    for _ in range(200):
        text = rng.integers(0, rng.integers(1, 4), rng.integers(1, 60)).astype(np.uint8)
        text[rng.random(len(text)) < 0.15] = SEPARATOR
        text = np.append(text, np.uint8(SEPARATOR))
        raw = (text + np.uint8(1)).tobytes()
        plain = sorted(range(len(raw)), key=lambda i: raw[i:])
        assert suffix_array(text).tolist() == plain
        shared = [0] * len(raw)
        for a, b in zip(plain, plain[1:]):
            shared[b] = len(os.path.commonprefix([raw[a:], raw[b:]]))
        assert common_prefixes(text, np.array(plain), 1000).tolist() == shared


def test_removes_what_stands_earlier(spark):
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("abcdeé") for _ in range(rng.randint(1, 8)))
    prose = lambda n: " ".join(word() for _ in range(n))
    passage, long = prose(60), prose(400)
    rows = [(0, None), (1, ""), (2, passage), (3, prose(20) + passage + prose(30)), (4, long), (5, long), (6, "a" * 350), (7, long[:700] + "X" + long[701:]), (8, passage[3:] + passage), (9, "x" * 99), (10, "x" * 99)]
    for i in range(11, 60):
        near = list(long)
        for _ in range(rng.randint(0, 6)):
            near[rng.randrange(len(near))] = "#"
        rows.append((i, "".join(near[rng.randrange(300) :]) + (passage if i % 3 else "")))
    rng.shuffle(rows)
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("doc_id", "text", "1 AS start", "'x' AS anchor").repartition(5)
    found = sorted(map(tuple, remove_repeats(docs).collect()))
    assert [(a, bytes(b), *rest) for a, b, *rest in found] == plain_removal(rows)


def test_a_passage_in_a_third_of_all_documents_is_dealt_over_many_shards(spark):
    rng = random.Random(8)
    prose = lambda n: "".join(rng.choice("abcdefgh ") for _ in range(n))
    passage = prose(300)
    rows = [(i, prose(rng.randint(0, 150)) + (passage if i % 3 == 0 else "") + prose(rng.randint(0, 150))) for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(7)
    crowd = 16
    found = sorted(map(tuple, remove_repeats(docs, crowd=crowd).collect()))
    assert [(a, bytes(b), *rest) for a, b, *rest in found] == plain_removal(rows)
    segments = repeated_ranges(docs, "doc_id", "text", 100, crowd).selectExpr("explode(ranges) AS r").where("r.shard IS NOT NULL")
    shards = [r["count"] for r in segments.groupBy("r.shard").count().collect()]
    assert sum(shards) > 200 and max(shards) <= crowd


def test_crowded_anchors_stay_split_where_tables_end_within_them():
    contents = np.arange(300_000)
    anchors = np.where(contents < 10, contents, 50)
    columns = [pa.array(c) for c in (anchors, contents, contents, np.full(len(contents), 7 * (1 << 20) + 120))]
    batches = pa.Table.from_arrays(columns, ["anchor", "content", "id", "place"]).to_batches(10_000)
    out = pa.Table.from_batches(_settle(1000)(batches))
    shards = np.unique(out["shard"].to_numpy(), return_counts=True)[1]
    assert sorted(out["id"].to_pylist()) == list(range(10, 300_000)) and all(out["crowded"].to_pylist())
    assert max(shards) == 1000 and len(shards) == 300


def test_empty_table_null_ids_and_repeated_rows(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert remove_repeats(empty).collect() == []
    text = "0123456789" * 20
    rows = spark.createDataFrame([(None, text), (3, "a" + text), (3, "a" + text)], "doc_id long, text string")
    found = sorted((r["doc_id"] or -1, r["n_removed"]) for r in remove_repeats(rows).collect())
    assert [f[0] for f in found] == [-1, 3, 3] and found[1] == found[2] == (3, 200)
