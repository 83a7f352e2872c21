"""License scan: signature rules in order of priority, gated by keywords.

Texts are reduced to their words. A family of licenses has a keyword; only
where it occurs do the family's signatures run: an identifier line, a grant
("licensed under ..."), a reference and the bare name. Sentences of license
texts are signatures too, each with a keyword of its own. A detection that lies within one
of higher priority, or of a longer one of the same, or around it, is dropped.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fluxcast.llm.text_arrays import slices

#: Everything but a-z, digits and non-ASCII characters separates words.
_FOLD = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256))

PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}

#: Label, keyword and name of each family, as words; a version may follow the name. The keyword stands in every form of the name.
FAMILIES = (
    ("agpl", "affero", r"(?:gnu )?affero general public license"), ("agpl", "agpl", r"agpl"),
    ("lgpl", "lesser", r"(?:gnu )?lesser general public license"),
    ("lgpl", "library general", r"(?:gnu )?library general public license"), ("lgpl", "lgpl", r"lgpl"),
    ("gpl", "general public", r"(?:gnu )?general public license"), ("gpl", "gpl", r"gpl|gplv[23]"),
    ("gfdl", "free documentation", r"(?:gnu )?free documentation license"),
    ("apache", "apache", r"apache(?: software)?(?: license)?"), ("mit", "mit", r"mit"), ("mit", "expat", r"expat"),
    ("bsd-3-clause", "bsd", r"(?:3 clause|new|modified|revised) bsd|bsd 3 clause"),
    ("bsd-2-clause", "bsd", r"(?:2 clause|simplified|freebsd) bsd|bsd 2 clause"),
    ("bsd", "bsd", r"bsd"), ("isc", "isc", r"isc"), ("mpl", "mozilla", r"mozilla public license"), ("mpl", "mpl", r"mpl"),
    ("epl", "eclipse", r"eclipse public license"), ("epl", "epl", r"epl"), ("cddl", "cddl", r"cddl"),
    ("cddl", "common development", r"common development and distribution license"), ("eupl", "european union", r"european union public licen[cs]e"),
    ("artistic", "artistic", r"artistic license"), ("zlib", "zlib", r"zlib(?: libpng)?"), ("boost", "boost", r"boost software license"), ("boost", "bsl", r"bsl"),
    ("unlicense", "unlicense", r"(?:the )?unlicense"), ("wtfpl", "wtfpl", r"wtfpl"), ("psf", "python software", r"python software foundation license"),
    ("ofl", "open font", r"(?:sil )?open font license"), ("odbl", "database license", r"open (?:data commons )?(?:open )?database license"), ("odbl", "odbl", r"odbl"),
    ("cc0", "cc0", r"cc0"), ("cc0", "commons zero", r"creative commons zero"), ("cc0", "universal", r"creative commons cc0 1 0 universal"),
    *((f"cc-by{tail}", f"cc by{tail.replace('-', ' ')}", rf"cc by{tail.replace('-', ' ')}") for tail in ("-nc-sa", "-nc-nd", "-nc", "-nd", "-sa", "")),
    ("cc-by", "creative commons", r"creative commons attribution"),
    ("cc-by-sa", "share", r"creative commons attribution share ?alike"),
    ("cc-by-nc", "non", r"creative commons attribution non ?commercial"),
    ("cc-by-nd", "deriv", r"creative commons attribution no ?deriv(?:ative)?s?"),
    ("ms-pl", "microsoft public", r"microsoft public license"), ("ecl", "educational community", r"educational community license"),
    ("osl", "open software", r"open software license"), ("afl", "academic free", r"academic free license"), ("ibm-pl", "ibm public", r"ibm public license"),
    ("cpl", "common public", r"common public license"), ("qpl", "q public", r"q public license"), ("postgresql", "postgresql", r"postgresql"),
    ("openssl", "openssl", r"openssl"), ("php", "php", r"php"), ("ruby", "ruby", r"ruby"), ("vim", "vim", r"vim"), ("w3c", "w3c", r"w3c"), ("x11", "x11", r"x11"),
)

#: Shapes of a signature, with priority and confidence; {name} is the family's.
SHAPES = (
    (4, 1.0, r"spdx license identifier (?:{name}){version}"),
    (3, 0.95, r"(?:licen[cs]ed|released|distributed|available|published|provided|covered) (?:to you )?(?:under|by) (?:the )?(?:terms of )?(?:the )?(?:{name})(?: licen[cs]e)?{version}"),
    (2, 0.8, r"(?:see|read|accept|subject to|copy of) (?:the )?(?:{name})(?: licen[cs]e)?{version}"),
    (1, 0.6, r"(?:{name}) licen[cs]e{version}|(?:{name})(?<=licen[cs]e){version}"),
)
#: Names that are also organisations, products or everyday words. By themselves they name a license only after "licensed under".
ORDINARY = {"apache", "mit", "isc", "zlib", "boost", "postgresql", "openssl", "php", "ruby", "vim", "w3c", "x11"}
ORDINARY_SHAPES = (
    SHAPES[0],
    (3, 0.95, r"licen[cs]ed (?:to you )?under (?:the )?(?:terms of )?(?:the )?(?:{name})(?: licen[cs]e)?{version}"),
    (3, 0.95, r"(?:released|distributed|available|published|provided|covered) (?:to you )?(?:under|by) (?:the )?(?:terms of )?(?:the )?(?:{name})(?: licen[cs]e)?(?<=licen[cs]e){version}"),
    (2, 0.8, r"(?:see|read|accept|subject to|copy of) (?:the )?(?:{name})(?: licen[cs]e)?(?<=licen[cs]e){version}"),
    SHAPES[3],
)
VERSION = r"(?: (?:version |v)?[1-9](?: [0-9])?(?: or later| only)?)?"

#: Label, keyword and pattern of sentences that mark the text of a license, which need not name it.
TEXTS = (
    ("mit", "hereby granted free of charge", r"permission is hereby granted free of charge"),
    ("mit", "and associated documentation files", r"permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files"),
    ("mit", "this permission notice shall be included", r"the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software"),
    ("isc", "with or without fee is hereby granted", r"permission to use copy modify and(?: or)? distribute this software for any purpose with or without fee is hereby granted"),
    ("hpnd", "without fee is hereby granted", r"permission to use copy modify and distribute this software and its documentation for any purpose (?:and )?without fee is hereby granted"),
    ("postgresql", "without a written agreement is hereby granted", r"permission to use copy modify and distribute this software and its documentation for any purpose without fee and without a written agreement is hereby granted"),
    ("w3c", "without fee or royalty is hereby granted", r"permission to copy modify and distribute this work with or without modification for any purpose and without fee or royalty is hereby granted"),
    ("bsd", "in source and binary forms", r"redistribution and use in source and binary forms"),
    ("bsd", "redistributions of source code must retain", r"redistributions of source code must retain the above copyright notice"),
    ("bsd", "redistributions in binary form must reproduce", r"redistributions in binary form must reproduce the above copyright notice"),
    ("bsd-3-clause", "to endorse or promote products derived", r"may be used to endorse or promote products derived from this software without specific prior written permission"),
    ("bsd-4-clause", "all advertising materials mentioning", r"all advertising materials mentioning features or use of this software must display the following acknowledge?ment"),
    ("ncsa", "to deal with the software", r"to deal with the software without restriction"),
    ("boost", "any person or organization obtaining", r"permission is hereby granted free of charge to any person or organization obtaining a copy of the software and accompanying documentation covered by this license"),
    ("ofl", "a copy of the font software", r"permission is hereby granted free of charge to any person obtaining a copy of the font software"),
    ("ofl", "neither the font software", r"neither the font software nor any of its individual components in original or modified versions may be sold by itself"),
    ("unicode", "the unicode data files", r"permission is hereby granted free of charge to any person obtaining a copy of the unicode data files"),
    ("apache", "agreed to in writing software distributed", r"unless required by applicable law or agreed to in writing software distributed under the license is distributed on an as is basis"),
    ("apache", "may not be called apache", r"products derived from this software may not be called apache"),
    ("php", "may not be called php", r"products derived from this software may not be called php"),
    ("openssl", "developed by the openssl project", r"this product includes software developed by the openssl project"),
    ("gpl", "copies of the program s source code", r"you may (?:convey|copy and distribute) verbatim copies of the program s source code as you receive it"),
    ("lgpl", "copies of the library s complete source code", r"you may copy and distribute verbatim copies of the library s complete source code as you receive it"),
    ("agpl", "remotely through a computer network", r"your modified version must prominently offer all users interacting with it remotely through a computer network"),
    ("gfdl", "functional and useful document", r"to make a manual textbook or other functional and useful document free in the sense of freedom"),
    ("mpl", "to some or all of the covered", r"if it is impossible for you to comply with any of the terms of this license with respect to some or all of the covered (?:software|code)"),
    ("epl", "the eclipse foundation is the initial", r"the eclipse foundation is the initial agreement steward"),
    ("cpl", "ibm is the initial", r"ibm is the initial agreement steward"),
    ("cddl", "is the initial license steward", r"sun microsystems inc is the initial license steward"),
    ("artistic", "semblance of artistic control", r"the copyright holder maintains some semblance of artistic control"),
    ("artistic", "given free software package", r"this license establishes the terms under which a given free software package may be copied modified distributed and or redistributed"),
    ("artistic", "source form of the standard version", r"you may make and give away verbatim copies of the source form of the standard version of this package"),
    ("zlib", "in no event will the authors be held", r"in no event will the authors be held liable for any damages arising from the use of this software"),
    ("zlib", "origin of this software must not be", r"the origin of this software must not be misrepresented"),
    ("zlib", "altered source versions must be", r"altered source versions must be plainly marked as such"),
    ("unlicense", "free and unencumbered software", r"this is free and unencumbered software released into the public domain"),
    ("unlicense", "anyone is free to copy modify", r"anyone is free to copy modify publish use compile sell or distribute this software"),
    ("wtfpl", "changing it is allowed as long as", r"changing it is allowed as long as the name is changed"),
    ("psf", "psf hereby grants", r"psf hereby grants licensee a nonexclusive royalty free world wide license"),
    ("cc0", "laws of most jurisdictions", r"the laws of most jurisdictions throughout the world automatically confer exclusive copyright and related rights"),
    ("ms-pl", "governs use of the accompanying software", r"this license governs use of the accompanying software if you use the software you accept this license"),
    ("json", "be used for good not evil", r"the software shall be used for good not evil"),
    ("vim", "distributing unmodified copies of vim", r"there are no restrictions on distributing unmodified copies of vim"),
    ("beerware", "you can buy me a beer", r"if we meet some day and you think this stuff is worth it you can buy me a beer in return"),
)

#: Statements that name no license.
NOTICES = (
    ("public-domain", "public domain", 2, 0.7, r"(?:in|into|to) the public domain"),
    ("all-rights-reserved", "rights reserved", 2, 0.7, r"all rights reserved"),
    ("proprietary", "proprietary", 2, 0.7, r"proprietary and confidential|proprietary software license"),
)


@dataclass(frozen=True)
class Signature:
    label: str
    keyword: bytes
    priority: int
    confidence: float
    pattern: re.Pattern


@cache
def signatures() -> tuple[Signature, ...]:
    """All rules: every family in every shape, the sentences of license texts, and the notices."""
    made = ((label, word, p, c, shape.format(name=name, version=VERSION)) for label, word, name in FAMILIES for p, c, shape in (ORDINARY_SHAPES if label in ORDINARY else SHAPES))
    told = ((label, word, 3, 0.9, text) for label, word, text in TEXTS)
    return tuple(Signature(label, word.encode(), p, c, re.compile(f"(?<![^ ])(?:{text})(?![^ ])".encode())) for label, word, p, c, text in (*made, *told, *NOTICES))


def detect(text: bytes) -> list[tuple[int, int, str, float]]:
    """(start, end, label, confidence) of what stands in a text of words; nothing lies within another."""
    found, present = [], {}
    for s in signatures():
        if s.keyword not in present:
            present[s.keyword] = s.keyword in text
        if present[s.keyword]:
            found += [(-s.priority, m.start() - m.end(), m.start(), m.end(), s) for m in s.pattern.finditer(text)]
    kept: list[tuple[int, int, str, float]] = []  # none within another, so in the order of their starts and of their ends
    for _, _, start, end, s in sorted(found, key=lambda f: (*f[:4], f[4].label)):
        at = bisect_left(kept, (start,))
        within = at and end <= kept[at - 1][1] or at < len(kept) and start == kept[at][0]
        if not within and not (at < len(kept) and kept[at][1] <= end):
            kept.insert(at, (start, end, s.label, s.confidence))
    return kept


def _places(text: bytes, phrase: bytes) -> Iterator[int]:
    at, before, word = text.find(phrase), 0, 0
    while at >= 0:
        word += text.count(b" ", before, at)
        yield word
        before, at = at, text.find(phrase, at + 1)


def scan_text(text: str | None) -> tuple:
    """Words, phrase places, first and last place, phrase labels, all labels and score of one text."""
    folded = (text or "").encode().translate(_FOLD).split()
    line = b" " + b" ".join(folded) + b" "
    places = [(at, label) for phrase, label in PHRASES.items() for at in _places(line, f" {phrase} ".encode())]
    base = {label for _, label in places}
    spans = detect(line)
    doubt = 0.5 if base else 1.0
    for *_, confidence in spans:
        doubt *= 1 - confidence
    at = [p for p, _ in places]
    return len(folded), len(at), min(at, default=None), max(at, default=None), ",".join(sorted(base)), ",".join(sorted(base | {s[2] for s in spans})), 1 - doubt


RESULT = {"n_words": pa.int64(), "n_base": pa.int64(), "first_word": pa.int64(), "last_word": pa.int64(), "base_labels": pa.string(), "labels": pa.string(), "score": pa.float64()}


def scan(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: license phrases, labels of all detections and a score from 0 to 1.

    Null texts count as empty: no words, no places, empty labels, score 0.
    Repeated rows are scanned each; other columns are ignored.
    """

    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            found = list(zip(*map(scan_text, batch.column("text").to_pylist())))
            yield pa.RecordBatch.from_arrays([batch.column("id"), *(pa.array(c, kind) for c, kind in zip(found, RESULT.values()))], ["id", *RESULT])

    plain = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    schema = f"id {plain.schema['id'].dataType.simpleString()}, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double"
    return plain.mapInArrow(rows, schema).withColumnRenamed("id", id_column)


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan every document for license statements."""
    return scan(spark.read.parquet(f"{data_dir}/documents.parquet"))
