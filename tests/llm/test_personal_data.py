"""Added personal data spans on made-up labelled texts."""

from __future__ import annotations

import pytest

from fluxcast.llm.personal_data import ACCOUNT_SIZES, account_checks, find_personal_data
from labelled_spans import labelled

ADDED = ("secret", "local_phone", "account", "written_email")


def test_added_spans_are_found_and_look_alikes_left(spark):
    docs, real, alike = labelled(seed=2, count=2000)
    rows = find_personal_data(spark.createDataFrame(docs, "doc_id long, text string").repartition(4)).collect()
    found = {(r["doc_id"], k, int(s), int(e)) for r in rows for k, s, e in (x.split(":") for x in r["spans"].split(",") if x)}
    for kind in ADDED:
        got, own = ({x for x in spans if x[1] == kind} for spans in (found, real))
        assert len(got & own) >= 0.9 * len(own) > 100, kind
        assert len(got & own) >= 0.9 * len(got), kind
    assert len(found & alike) <= 0.05 * len(alike)


@pytest.mark.parametrize("number", ["GB82WEST12345698765432", "DE89370400440532013000", "NO9386011117947"])
def test_published_example_accounts_pass_their_check(number):
    assert account_checks(number) and ACCOUNT_SIZES[number[:2]] == len(number)
    assert not account_checks(number[:-1] + str((int(number[-1]) + 1) % 10))


def test_empty_table_and_clashing_columns(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert find_personal_data(empty).collect() == []
    rows = spark.createDataFrame([(1, "phone (212) 664-7665.", "x", 5)], "doc_id long, text string, spans string, id int")
    assert [(r["doc_id"], r["n_phone"]) for r in find_personal_data(rows).collect()] == [(1, 0)]
