"""The manifest and its paths against a plain tree built in memory."""

from __future__ import annotations

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from fluxcast.llm.merkle import audit, build_manifest, fold, open_paths

COLUMNS = ["doc_id", "source", "text"]


def h(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def leaf(values: tuple) -> str:
    return h(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def climb(nodes: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The root, and every node's siblings (left, right) from its own level up."""
    paths, owner = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, at in enumerate(owner):
            run = nodes[at // 16 * 16 : at // 16 * 16 + 16]
            paths[i].append(("".join(run[: at % 16]), "".join(run[at % 16 + 1 :])))
        owner = [at // 16 for at in owner]
        nodes = [h(*nodes[i : i + 16]) for i in range(0, len(nodes), 16)]
    return nodes[0], paths


def plain_audit(rows: list[tuple], arrived) -> list[tuple]:
    groups = {s: sorted((r for r in rows if r[1] == s), key=lambda r: (r[0] is not None, r[0] or 0, leaf(r))) for s in {r[1] for r in rows}}
    names = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = [climb([leaf(r) for r in groups[s]]) for s in names]
    root, tops = climb([t[0] for t in trees])
    out = []
    for name, (subroot, paths), top in zip(names, trees, tops):
        for row, path in zip(groups[name], paths):
            node = leaf((*row[:2], arrived(row)))
            for left, right in path + top:
                node = h(left, node, right)
            out.append((row[0], leaf(row), subroot, root, h(*(left + right for left, right in path + top)), node, node == root))
    return out


def tables() -> list[list[tuple]]:
    many = [(i * 7 % 5000, "hot" if i % 3 else f"s{i % 40}", f"Text É {i}") for i in range(700)]
    odd = [(None, None, None), (None, None, None), (1, "", "A"), (1, "", "A"), (2, "", ""), (3, "é", "B"), (3, "z", "b")]
    return [[(5, "only", "One")], many[:17], [(i, "a", "T") for i in range(16)], many + odd, [(4, "a", "same")] * 40]


@pytest.mark.parametrize("rows", tables())
def test_audit_equals_a_plain_tree(spark, rows):
    docs = spark.createDataFrame([(*r, "clash") for r in rows], "doc_id long, source string, text string, leaf string").repartition(4)
    low = F.when(F.col("doc_id") % 2 == 0, F.lower("text")).otherwise(F.col("text"))
    found = audit(docs, COLUMNS, {"text": low})
    want = plain_audit(rows, lambda r: r[2].lower() if r[2] and r[0] is not None and r[0] % 2 == 0 else r[2])
    key = lambda r: tuple((v is not None, v) for v in r)
    assert sorted((tuple(r) for r in found.collect()), key=key) == sorted(want, key=key)


def test_single_requests(spark):
    docs = spark.createDataFrame(tables()[3], "doc_id long, source string, text string")
    manifest = build_manifest(docs, COLUMNS, "source", "doc_id")
    asked = manifest.leaves.where("id in (7, 14) or rank = 300")
    assert {r["found"] for r in open_paths(manifest, asked).select(fold("leaf").alias("found")).collect()} == {manifest.root}
    assert open_paths(manifest, asked).count() == asked.count() > 2


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, source string, text string")
    assert audit(docs, COLUMNS, {}).count() == 0 and build_manifest(docs, COLUMNS, "source", "doc_id").root == h("")
