"""Jobs over whole corpora, against brute force, exact round trips or held-out labels. All texts are made up for the tests."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pytest
import xxhash
from tokenizers import Tokenizer

from fluxcast.llm.decontaminate import common_words, drop_leaks, find_leaks
from fluxcast.llm.mixing import mix, mixed_documents
from fluxcast.llm.simhash import drop_near_duplicates, near_duplicates, trie_components
from fluxcast.llm.site_quality import score_quality
from fluxcast.llm.token_files import TokenFile, read_digests, write_file, write_tokens

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def prose(rng: random.Random, words: int, letters: str = "abcdefghij") -> list[str]:
    return ["".join(rng.choice(letters) for _ in range(rng.randint(2, 9))) for _ in range(words)]


def grouped(marks: np.ndarray, budget: int) -> list[int]:
    near = np.bitwise_count(marks[:, None] ^ marks[None, :]) <= budget
    root = np.arange(len(marks))
    while (new := np.array([root[row].min() for row in near])).tolist() != root.tolist():
        root = new
    return root.tolist()


def plain_fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i : i + 4]), 42) for i in range(max(1, len(words) - 3))] if words else []
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("places", [64, 12])
def test_trie_join_equals_all_pairs(places):
    rng = np.random.default_rng(places)
    marks = rng.integers(0, 2**64, 40, dtype=np.uint64)[rng.integers(0, 40, 400)]
    for _ in range(4):
        marks = marks ^ np.where(rng.random(400) < 0.8, np.uint64(1) << rng.integers(0, places, 400).astype(np.uint64), np.uint64(0))
    marks = np.unique(marks)
    assert trie_components(marks, np.array([0, len(marks)]), 4).tolist() == grouped(marks, 4)


def test_near_duplicate_groups(spark):
    rng = random.Random(6)
    texts = [None, "", "\t", "one", "One", "one two three"]
    for _ in range(12):
        words = prose(rng, 300)
        for _ in range(rng.randint(1, 6)):
            words[rng.randrange(300)] = "changed"
            texts.append(" ".join(words))
    rng.shuffle(texts)
    docs = spark.createDataFrame([(i * 3 % len(texts) if len(texts) % 3 else i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, mark string").repartition(4)
    rows = sorted((r["doc_id"], r["text"]) for r in docs.collect())
    marks = np.array([plain_fingerprint(t) for _, t in rows], np.uint64)
    names = [rows[root][0] for root in grouped(marks, 4)]
    found = sorted(map(tuple, near_duplicates(docs).collect()))
    assert found == [(d, f"{int(m):016x}", n) for (d, _), m, n in zip(rows, marks, names)]
    assert sorted(r["doc_id"] for r in drop_near_duplicates(docs).collect()) == sorted(set(names))
    assert near_duplicates(docs.limit(0)).count() == 0


def test_token_files_round_trip(spark, tmp_path):
    rng = random.Random(7)
    odd = [None, "", "It's THE dog's, isn't it?!", "a<|endoftext|>b C", "e\u0301 \u00c9 İI ß ΑΣ Σ. ½ x²3 a=\u0338b", "tab\tnew\x0bline\x85nbsp\xa0x\u2003y", "12,345.67 it's'll 'S ,'s a's,b", "日本語テキスト👍🏽 ok", "'" * 50, "a" * 3000]
    texts = odd + ["".join(rng.choice("aAbé'.,!3 \n<|-ß") for _ in range(rng.randint(0, 300))) for _ in range(150)] + [" ".join(prose(rng, 200)) for _ in range(20)]
    docs = spark.createDataFrame([(i * 7 - 50, t) for i, t in enumerate(texts)] + [(None, "null id")], "doc_id long, text string").repartition(3)
    files = write_tokens(docs, f"file://{tmp_path}/out", TOKENIZER, by_words=True)
    plain = Tokenizer.from_file(TOKENIZER)
    want, start = [], 0
    for doc, text in [(None, "null id"), *((i * 7 - 50, t) for i, t in enumerate(texts))]:
        ids = [*plain.encode(text or "", add_special_tokens=False).ids, 1]
        want.append((doc, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    assert sorted(map(tuple, read_digests(spark, files).collect()), key=lambda r: r[1]) == want


def test_token_file_reads_single_documents(tmp_path):
    path = f"{tmp_path}/one.zst"
    assert write_file(path, [(5, np.arange(1000)), (None, np.zeros(0)), (9, np.array([7]))]) == (3, 1001)
    file = TokenFile(path)
    assert file.names == [5, None, 9] and file.read(2).tolist() == [7] and file.read(1).size == 0 and file.read(0).sum() == 499500
    damaged = bytearray(open(path, "rb").read())
    damaged[int(file.starts[2]) + 9] ^= 1
    open(path, "wb").write(damaged)
    with pytest.raises(Exception):
        TokenFile(path).read(2)


def test_mix_fills_to_the_caps(spark):
    rng = random.Random(8)
    sizes = {"big": 900, "mid": 200, "tiny": 10, None: 300, "": 50}
    rows = [(i, " ".join(["w"] * rng.randint(1, 40)), s, 1) for i, s in enumerate(s for s, n in sizes.items() for _ in range(n))] + [(5000, None, "void", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, size int").repartition(4)
    found = mix(docs).collect()
    source = {r[0]: r[2] for r in rows}
    words = {s: sum(r["size"] for r in found if source[r["doc_id"]] == s) for s in {*source.values()}}
    weight = {s: i % 3 + 1 for i, s in enumerate([*sorted(s for s in words if s is not None), None])}
    target = {source[r["doc_id"]]: r["target"] for r in found}
    level = max(target[s] / weight[s] for s in words)
    assert sum(target.values()) == pytest.approx(sum(words.values()))
    assert all(target[s] == pytest.approx(min(3 * words[s], level * weight[s])) for s in words)
    for s in words:
        assert abs(sum(r["taken"] for r in found if source[r["doc_id"]] == s) - target[s]) <= 40
    assert all(r["taken"] <= 3 * r["size"] and r["source_size"] == words[source[r["doc_id"]]] for r in found)
    assert sorted(map(tuple, mix(docs.repartition(2)).collect())) == sorted(map(tuple, found))
    copies = [r["doc_id"] for r in mixed_documents(docs).collect()]
    assert all(copies.count(r["doc_id"]) * r["size"] == r["taken"] for r in found[::50])
    assert mix(docs.limit(0)).count() == 0


def test_common_words_equals_dynamic_programming():
    rng = np.random.default_rng(9)
    for _ in range(100):
        a, b = rng.integers(0, 6, rng.integers(0, 80)), rng.integers(0, 6, rng.integers(0, 80))
        row = [0] * (len(b) + 1)
        for x in a:
            row = [0, *np.maximum.accumulate([max(row[j + 1], row[j] + 1 if x == y else 0) for j, y in enumerate(b)]).tolist()] if len(b) else row
        assert common_words(a, b) == row[-1]


def test_leaks_are_found_through_edits(spark):
    rng = random.Random(10)
    items = [prose(rng, rng.randint(15, 60)) for _ in range(30)]
    rows, leaked = [], set()
    for i in range(300):
        words = prose(rng, rng.randint(0, 300))
        if i % 5 == 0:
            item = list(items[rng.randrange(30)])
            for _ in range(rng.randint(0, len(item) // 12)):
                item[rng.randrange(len(item) - 5)] = "edited"
            words[len(words) // 2 : len(words) // 2] = item
            leaked.add(i)
        rows.append((i, " ".join(words).upper() if i % 2 else " ".join(words), 0))
    docs = spark.createDataFrame([*rows, (300, None, 0)], "doc_id long, text string, item long").repartition(4)
    benchmark = spark.createDataFrame([(i, " ".join(t) + ".") for i, t in enumerate(items)] + [(98, None), (99, "")], "item_id long, text string")
    assert {r["doc_id"] for r in find_leaks(docs, benchmark).collect()} == leaked
    assert drop_leaks(docs, benchmark).count() == 301 - len(leaked)
    assert find_leaks(docs, benchmark.limit(0)).count() == 0 and find_leaks(docs.limit(0), benchmark).count() == 0


@pytest.mark.parametrize("size", [15, 40])
def test_leaks_that_many_documents_share_are_found(spark, size):
    rng = random.Random(size)
    items = [prose(rng, size) for _ in range(10)]
    rows = []
    for i in range(300):
        words = prose(rng, 40) + rng.sample(sum(items, []), 20)
        rng.shuffle(words)
        if i % 3 == 0:
            at = rng.randrange(60)
            words[at:at] = items[0]
        rows.append((i, " ".join(words)))
    benchmark = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)], "item_id long, text string")
    found = find_leaks(spark.createDataFrame(rows, "doc_id long, text string"), benchmark).collect()
    assert sorted((r["doc_id"], r["item_id"]) for r in found) == [(i, 0) for i in range(0, 300, 3)]


def test_leaks_are_found_between_unknown_words(spark):
    rng = random.Random(13)
    usual = prose(rng, 300)
    items = [rng.sample(usual, 40) for _ in range(10)]
    rows = [(i, " ".join(rng.sample(usual, 12))) for i in range(1000)]
    rows += [(1000 + i, " ".join(w if j % 2 else f"{w} new{i}x{j}" for j, w in enumerate(item))) for i, item in enumerate(items)]
    benchmark = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)], "item_id long, text string")
    found = find_leaks(spark.createDataFrame(rows, "doc_id long, text string"), benchmark).collect()
    assert sorted((r["doc_id"], r["item_id"]) for r in found) == [(1000 + i, i) for i in range(10)]


def test_quality_on_held_out_documents(spark):
    rng = random.Random(11)
    rows, good = [], {}
    for i in range(600):
        good[i] = int(rng.random() < 0.8)
        words = prose(rng, rng.randint(20, 80))
        rows.append((i, " ".join(words) if good[i] else " ".join(w.upper() + "!!" for w in words), f"h{i % 7}", None if i % 2 else "en"))
    docs = spark.createDataFrame([*rows, (600, None, None, None)], "doc_id long, text string, source string, lang string")
    labels = spark.createDataFrame([(i, g) for i, g in good.items() if i < 300], "id long, good int")
    found = {r["doc_id"]: r for r in score_quality(docs, labels).collect()}
    assert len(found) == 601
    assert sum(found[i]["kept"] == bool(good[i]) for i in range(300, 600)) >= 295
    assert score_quality(docs, labels.limit(0)).count() == 601


def test_sparse_sites_shrink_toward_the_corpus(spark):
    bad, fine = "AAA!! BBB!! CCC!! " * 10, "some plain words about a thing " * 5
    rows = [(i, bad if i % 10 else fine, "poor", "en") for i in range(200)] + [(i, fine, "rich", "en") for i in range(200, 400)] + [(400, bad, "new", "en")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string")
    labels = spark.createDataFrame([(i, int(rows[i][1] == fine)) for i in range(400)], "id long, good int")
    found = {r["doc_id"]: r for r in score_quality(docs, labels).collect()}
    assert found[0]["site_quality"] < 0.2 and found[200]["site_quality"] > 0.8
    assert 2 * found[400]["text_quality"] < found[400]["site_quality"] < 0.5


def test_leaks_equal_a_search_over_all_passages_and_items(spark):
    rng = random.Random(21)
    word = lambda: f"w{min(int(rng.expovariate(0.02)), 400)}"
    items = [[word() for _ in range(rng.randint(8, 40))] for _ in range(25)]
    texts = []
    for _ in range(150):
        text = [word() for _ in range(rng.randint(0, 120))]
        for item in rng.sample(items, rng.choice([0, 1, 2])):
            at = rng.randint(0, len(text))
            text[at:at] = [word() if rng.random() < rng.choice([0, 0.1, 0.3]) else w for w in item]
        texts.append(text)

    def common(a: list[str], b: list[str]) -> int:
        row = [0] * (len(b) + 1)
        for x in a:
            last = 0
            for i, y in enumerate(b, 1):
                last, row[i] = row[i], max(row[i], row[i - 1], last + (x == y))
        return row[-1]

    def holds(text: list[str], item: list[str]) -> bool:
        arounds = {(max(0, s - len(item)), min(s + 12, len(text)) + len(item)) for s in range(0, max(len(text) - 6, 1), 6)} if len(set(text) & set(item)) >= 0.5 * len(set(item)) else []
        return any(common(item, text[a:b]) >= 0.8 * len(item) for a, b in arounds)

    want = {(i, j) for i, text in enumerate(texts) for j, item in enumerate(items) if holds(text, item)}
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    benchmark = spark.createDataFrame([(j, " ".join(t)) for j, t in enumerate(items)], "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]) for r in find_leaks(docs, benchmark, least_cosine=0.0).collect()}
    assert len(want) > 50 and found == want


def test_one_row_of_each_group_stays(spark):
    rng = random.Random(22)
    copy, other, alone = (" ".join(prose(rng, 60)) for _ in range(3))
    rows = [(1, copy, "a"), (1, copy, "a"), (1, copy, "b"), (None, copy, "c"), (None, other, "d"), (None, other, "d"), (2, alone, "e"), (1, alone + " x", "f"), (None, None, "g"), (3, "", "h")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, name string").repartition(3)
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted((r["doc_id"] or 0, r["text"]) for r in kept.collect()) == sorted([(1, copy), (0, other), (1, alone + " x"), (3, "")])


def test_sources_of_few_long_documents_come_near_their_targets(spark):
    rng = random.Random(6)
    rows = [(i, "w " * int(10 ** rng.uniform(1, 3.5)), f"s{i % 12:02d}") for i in range(480)]
    rows += [(1000 + i // 3, f"x{i // 3} " * (50 + i // 3), "twice") for i in range(120)]
    found = mix(spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(3)).toPandas()
    assert len(found) == len(rows) and (found["taken"] <= 3 * found["size"]).all()
    misses = []
    for (total, target), source in found.groupby(["source_size", "target"]):
        rows_of_one = source.groupby("doc_id")[["size", "taken"]].sum()
        more = rows_of_one["taken"] > target // total * rows_of_one["size"]
        off = source["taken"].sum() - target
        nearer = (off + rows_of_one["size"].where(~more, -rows_of_one["size"])).abs().min()
        assert abs(off) < 0.002 * target or abs(off) <= nearer  # no other choice for a single document would do better
        misses.append(abs(off) / target)
    assert sorted(misses)[len(misses) // 2] < 0.001 and max(misses) < 0.05


def test_mixing_keeps_clashing_columns(spark):
    rng = random.Random(23)
    rows = [(i, " ".join(prose(rng, 20)), f"s{i % 3}", i, i, i) for i in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, draw long, whole long, bound long")
    mixed = mixed_documents(docs)
    assert mixed.columns == docs.columns and set(map(tuple, mixed.collect())) <= set(rows)
