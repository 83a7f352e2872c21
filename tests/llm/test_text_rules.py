"""Rules on single texts and lines, against plain versions. All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import pyarrow as pa
import pytest

from fluxcast.llm.license_scan import FAMILIES, PHRASES, TEXTS, detect, scan, scan_text
from fluxcast.llm.personal_data import KINDS, base_spans, find_personal_data, luhn
from fluxcast.llm.quality_rules import judge, keep_good, measure, without_lines
from fluxcast.llm.text_arrays import utf8
from fluxcast.llm.url_filter import GlobAutomaton, GlobRule, filter_urls

WORD = r"[^\x20\x09-\x0D]+"


def noise(rng: random.Random, alphabet: str, size: int) -> str:
    return "".join(rng.choice(alphabet) for _ in range(size))


def plain_counts(text: str | None) -> tuple:
    text = text or ""
    words = re.findall(WORD, text)
    lines = [x for x in text.split("\n") if re.search(WORD, x)]
    windows = Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7))
    covered = {j for i in range(len(words) - 7) if windows[tuple(words[i : i + 8])] > 1 for j in range(i, i + 8)}
    failed = len(words) < 20 or 100 * len(covered) > 30 * len(words)
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(covered), failed


def test_quality_counts(spark):
    rng = random.Random(1)
    texts = [None, "", " \n\t", "é" * 200, *(noise(rng, "ab \n\té#\x0b\x1c|", rng.randint(0, 400)) for _ in range(80)), "one two three four five six seven eight " * 4, "x " * 30000]
    rows = [(i, t, None if i % 3 else "h", "clash") for i, t in enumerate(texts)]
    found = judge(spark.createDataFrame(rows, "doc_id long, text string, source string, lines string").repartition(3))
    got = {r["doc_id"]: tuple(r[c] for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed")) for r in found.collect()}
    assert got == {i: plain_counts(t) for i, t in enumerate(texts)}


def test_shared_lines_deplete_documents(spark):
    own = lambda i: " ".join(f"w{i}x{j}" for j in range(30))
    banner = " ".join(f"menu{j}" for j in range(40))
    rows = [(i, f"{own(i)}\n{banner}" if i % 2 else own(i), "a") for i in range(60)] + [(100 + i, f"{banner.upper()}\n {banner}  \nhi", "a") for i in range(5)] + [(200, banner, "b")]
    docs = spark.createDataFrame([(*r, True) for r in rows], "doc_id long, text string, source string, kept boolean")
    good = keep_good(docs)
    assert good.columns == docs.columns
    assert {r["doc_id"]: r["text"] for r in good.collect()} == {**{i: f"{own(i)}\n" if i % 2 else own(i) for i in range(60)}, 200: banner}
    assert keep_good(docs.limit(0)).count() == 0


def test_lines_are_shared_on_large_hosts_too(spark):
    own = lambda i: " ".join(f"w{i}x{j}" for j in range(30))
    docs = spark.createDataFrame([(i, f"{own(i)}\nsign in here" if i < 11 else f"{own(i)}\nread on" if i < 21 else own(i), "a") for i in range(400)], "doc_id long, text string, source string")
    assert {r["doc_id"] for r in judge(docs).where("n_shared_words > 0").collect()} == set(range(11))


def test_copies_of_a_text_are_one_document(spark):
    page = " ".join(f"w{j}" for j in range(40))
    docs = spark.createDataFrame([(i % 90 or None, page, None) for i in range(100)], "doc_id long, text string, source string")
    assert keep_good(docs).count() == 100


def test_lines_are_cut_out_of_texts():
    texts = pa.array(["é one\n\n Menu  HERE \nlast", "menu here", "", "menu here\nother", "a\nmenu here"])
    key = next(measure([pa.RecordBatch.from_pydict({"text": ["menu here"]})], "text")).column("lines")[0].as_py()[0]["line"]
    gone = pa.array([[key, 5], [key], [key], [], [key]], pa.list_(pa.int64()))
    assert without_lines(texts, gone).to_pylist() == ["é one\n\nlast", "", "", "menu here\nother", "a\n"]


@pytest.mark.parametrize("seed", range(20))
def test_certain_spans_equal_plain_patterns(seed):
    rng = random.Random(seed)
    text = noise(rng, "a1.@+-_ 5", 3000) + "user@a.io_b@c.de " + "4111 1111 1111 1111" + " +1 (212) 555-0100." + "1.2.3.400 9.9.9.9.9"
    keep = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda t: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda t: all(int(p) <= 255 for p in t.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda t: 16 <= len(d := re.sub(r"\D", "", t)) <= 19 and luhn(d)),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda t: 8 <= len(re.sub(r"\D", "", t)) <= 15),
    }
    plain = [(k, *m.span()) for k, (p, good) in keep.items() for m in re.finditer(p, text) if good(m[0])]
    assert sorted(base_spans(text)) == sorted(plain)


def test_access_tokens_are_found_and_prose_is_not(spark):
    rng = random.Random(2)
    secret = lambda: noise(rng, "0123456789abcdef", 40)
    rows = [(i, f'Some prose. token = "{secret()}" more é' if i % 2 else "Plain prose with 12 numbers and longwordswithoutanydigitsinthem") for i in range(60)]
    rows += [(100, None), (101, "mail a@b.org now"), (101, "mail a@b.org now"), (None, "")]
    found = find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len(found) == len(rows)
    spans = {r["doc_id"]: r["spans"] for r in found}
    assert all((spans[i] == "secret:21:61") == bool(i % 2) and (spans[i] == "") == (not i % 2) for i in range(60))
    assert spans[101] == "email:5:12" and [r["base_sha256"] for r in found if r["doc_id"] == 101] == [hashlib.sha256(b"email:5:12").hexdigest()] * 2
    assert KINDS[:4] == ("email", "ip", "card", "phone")


def test_license_phrases_equal_a_word_scan(spark):
    rng = random.Random(3)
    parts = ["gnu", "General", "PUBLIC", "license", "apache", "cc", "by", "mit", "é", "x9", "-", ",\n", "©"]
    texts = [None, "", *(" ".join(rng.choice(parts) for _ in range(rng.randint(1, 60))) for _ in range(200)), "CC-BY-NC 4.0"]

    def plain(text):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        at = [(i, label) for phrase, label in PHRASES.items() for i in range(len(words)) if words[i : i + len(phrase.split())] == phrase.split()]
        places = [i for i, _ in at]
        return len(words), len(at), min(places, default=None), max(places, default=None), ",".join(sorted({x for _, x in at}))

    found = scan(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r["doc_id"]: tuple(r)[1:6] for r in found} == {i: plain(t) for i, t in enumerate(texts)}
    assert all(0 <= r["score"] <= 1 and set(filter(None, r["base_labels"].split(","))) <= set(r["labels"].split(",")) for r in found)


def test_license_detections_do_not_nest():
    assert scan_text("SPDX-License-Identifier: LGPL-2.1")[5] == "lgpl"
    assert scan_text("Licensed under the GNU Lesser General Public License, version 3")[5] == "lgpl"
    assert scan_text("licensed under CC BY-NC-SA 4.0")[5] == "cc-by,cc-by-nc-sa"
    spans = detect(b" " + b"licensed under the mit license see the mit license all rights reserved " * 50)
    assert len(spans) == 150 and all(a[1] <= b[0] + 1 for a, b in zip(spans, spans[1:]))


def forms(pattern: str) -> list[str]:
    """All strings that a pattern of groups, options, choices and single-letter sets matches."""
    if choice := re.search(r"\(\?:([^()]*)\)(\??)|\[([^]]*)\]|(.)\?", pattern):
        group, maybe, letters, letter = choice.groups()
        options = [*(group.split("|") if group is not None else letters or letter), *([""] if maybe or letter else [])]
        return [f for o in options for f in forms(pattern[: choice.start()] + o + pattern[choice.end() :])]
    return pattern.split("|")


def test_every_form_of_a_license_name_is_found_alone():
    missed = [(label, form) for label, _, name in FAMILIES for form in forms(name) if label not in scan_text(f"SPDX-License-Identifier: {form}")[5].split(",")]
    assert missed == []
    texts = {"SPDX-License-Identifier: AGPL-3.0-only": "agpl", "GNU Library General Public License": "lgpl", "under the Expat license": "mit", "SPDX-License-Identifier: ODbL-1.0": "odbl", "licensed under Creative Commons Zero": "cc0"}
    assert {t: scan_text(t)[5] for t in texts} == texts


def test_ordinary_uses_of_license_names_are_left_alone():
    plain = [
        "The study was published by MIT", "See PHP 8 or read Ruby 3", "Provided by Apache Tours", "Available under X11 on old machines", "Read Vim 9 tips",
        "Distributed by Apache Trading Company", "Covered by ISC 2 training", "See the MIT campus", "Accept MIT 2024 offers", "a copy of Ruby 5 novels",
        "Released by Boost Mobile", "Published by W3C 3 years ago", "Available under PostgreSQL 9", "Provided by OpenSSL 3", "See zlib 1 2 for speed",
        "Licensed by MIT to a start-up", "Subject to Apache 2 helicopters arriving", "The Apache people", "read MIT news", "See Ruby run",
        "Published by the Apache Museum", "Distributed under X11 forwarding", "available by PHP script", "copy of Vim", "covered by MIT researchers",
        "See W3C 2 drafts", "read the PHP manual", "Provided by Ruby Tuesday", "released under ISC 1 command", "See the Apache 2 server page", "accept Boost 5 coupons",
    ]
    assert {t: scan_text(t)[5] for t in plain if scan_text(t)[5]} == {}
    named = {
        "Licensed under the MIT": "mit", "licensed under Apache 2.0": "apache", "Released under the Apache License, Version 2.0": "apache", "see the PHP License": "php",
        "distributed under the terms of the Boost Software License": "boost", "Provided under the ISC license": "isc", "the Ruby license": "ruby",
    }
    assert {t: scan_text(t)[5] for t in named} == named


def test_license_texts_are_known_without_their_names():
    assert [(label, form) for label, _, text in TEXTS for form in forms(text) if scan_text(form)[5] != label] == []
    assert scan_text("Permission is hereby granted, free of charge, to any person")[5] == "mit"
    assert scan_text("Redistribution and use in source and binary forms, with or without\n * modification, are permitted")[5] == "bsd"


def test_globs_equal_regular_expressions():
    rng = random.Random(4)
    globs = ["*.a/**", "**/b", "a*b", "**.aa**", "ab/*", "*", "**", "", *("".join(rng.choice(["a", "b", "/", ".", "*", "**"]) for _ in range(rng.randint(1, 30))) for _ in range(60))]
    plain = [re.compile("(?s)" + "".join({"**": ".*", "*": "[^/]*"}.get(p, re.escape(p)) for p in re.findall(r"\*\*|.", g))) for g in globs]
    texts = ["", *(noise(rng, "ab/.", rng.randint(0, 12)) for _ in range(300))]
    assert GlobAutomaton(globs).match(*utf8(pa.array(texts))).tolist() == [[bool(p.fullmatch(t)) for p in plain] for t in texts]


def test_urls(spark):
    cases = {
        "http://X.Example.ORG/es/1?q": ("x.example.org", "/es/1", "example.org/es/", "block"), "https://org/en/1": ("org", "/en/1", "org/", "allow"),
        "http://example.org/en/12#t": ("example.org", "/en/12", "example.org/en/1", "block"), "http://a.com/de/": ("a.com", "/de/", "com/de/", "block"),
        "http://acom/de/": ("acom", "/de/", None, "allow"), "http://a.net/x.com/de/1": ("a.net", "/x.com/de/1", None, "allow"), "http://b.org": ("b.org", "", None, "allow"),
        "http://a.net/shop/cart": ("a.net", "/shop/cart", None, "block"), "nothing": ("", "", None, "allow"), None: ("", "", None, "allow"), "a://b://c/d": ("b:", "//c/d", None, "allow"),
    }
    pages = spark.createDataFrame([(u, "old") for u in cases], "url string, rule string")
    found = {r["url"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in filter_urls(pages).collect()}
    assert found == cases
    assert filter_urls(pages.limit(0), globs=(GlobRule("block", "**"),)).count() == 0
