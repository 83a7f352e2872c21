"""Personal data: patterns that always count, and spans found by weak supervision.

Looser candidates (access tokens, national phone numbers, bank accounts,
written-out addresses) get votes from labelers that look at their shape, at
word lists, at the words before them and at their check digits.
Expectation-maximization over the vote patterns of the whole corpus estimates,
for each kind, how reliable each labeler is; its posteriors train a span
classifier, which decides. Only counts per pattern come to the driver, and there are boundedly
many patterns.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fluxcast.llm.text_arrays import slices
from fluxcast.session import stored

KINDS = ("email", "ip", "card", "phone", "secret", "local_phone", "account", "written_email")
LABELERS = ("shape", "word list", "cue before", "assignment", "check")

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NO_DIGITS = bytes(b for b in range(256) if not 48 <= b <= 57)

#: Looser candidates; those with digits are only looked for where a text has digits.
_LOOSE = {
    "account": re.compile(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])"),
    "secret": re.compile(r"(?<![A-Za-z0-9_-])(?=[A-Za-z_-]*+[0-9])(?=[0-9_-]*+[A-Za-z])[A-Za-z0-9_-]{20,}+"),
    "local_phone": re.compile(r"(?<![0-9.+-])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![.-]?[0-9])"),
}
_WRITTEN = re.compile(r"(?<![A-Za-z0-9._-])[A-Za-z0-9._-]{2,40} ?[\[(]at[\])] ?[A-Za-z0-9-]{2,40}(?: ?[\[(]dot[\])] ?[A-Za-z0-9-]{2,20})+")

_CUE = {
    "secret": re.compile(r"token|secret|password|passwd|\bkey\b|api|bearer|auth", re.I), "local_phone": re.compile(r"phone|tel|call|fax|mobile", re.I),
    "account": re.compile(r"iban|account|bank", re.I), "written_email": re.compile(r"mail|contact|write", re.I),
}

#: How access tokens of widespread services begin.
TOKEN_STARTS = ("ghp_", "gho_", "ghs_", "ghu_", "github_pat_", "glpat-", "sk-", "sk_live_", "pk_live_", "rk_live_", "AKIA", "ASIA", "AIza", "ya29", "xoxa-", "xoxb-", "xoxp-", "hf_", "npm_", "pypi-", "SG.", "eyJ")

#: Length of an international bank account number by country.
ACCOUNT_SIZES = {
    "AD": 24, "AE": 23, "AL": 28, "AT": 20, "AZ": 28, "BA": 20, "BE": 16, "BG": 22, "BH": 22, "BR": 29, "BY": 28, "CH": 21, "CR": 22, "CY": 28, "CZ": 24, "DE": 22,
    "DK": 18, "DO": 28, "EE": 20, "EG": 29, "ES": 24, "FI": 18, "FO": 18, "FR": 27, "GB": 22, "GE": 22, "GI": 23, "GL": 18, "GR": 27, "GT": 28, "HR": 21, "HU": 28,
    "IE": 22, "IL": 23, "IQ": 23, "IS": 26, "IT": 27, "JO": 30, "KW": 30, "KZ": 20, "LB": 28, "LI": 21, "LT": 20, "LU": 20, "LV": 21, "MC": 27, "MD": 24, "ME": 22,
    "MK": 19, "MR": 27, "MT": 31, "MU": 30, "NL": 18, "NO": 15, "PK": 24, "PL": 28, "PS": 29, "PT": 25, "QA": 29, "RO": 24, "RS": 22, "SA": 24, "SE": 24, "SI": 19,
    "SK": 24, "SM": 27, "TN": 24, "TR": 26, "UA": 29, "VA": 22, "VG": 24, "XK": 20,
}

#: Endings of internet addresses in wide use.
DOMAIN_ENDINGS = frozenset(
    "com org net edu gov mil int info biz name pro io ai app dev cloud online shop site tech blog xyz eu "
    "ar at au be bg br ca ch cl cn co cz de dk ee es fi fr gr hk hr hu ie il in ir is it jp ke kr lt lu lv "
    "ma me mx my ng nl no nz pe ph pk pl pt ro rs ru sa se sg si sk th tr tv tw ua uk us vn za".split()
)


def luhn(digits: str) -> bool:
    """Whether the last digit checks the others."""
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def _digits(text: str) -> str:
    return re.sub(r"[^0-9]", "", text)


def base_spans(text: str) -> Iterator[tuple[str, int, int]]:
    """E-mail and IP addresses, card and international phone numbers: leftmost, not overlapping within a kind."""
    after, at = 0, text.find("@")
    while at >= 0:
        head = text[after:at]
        start = after + len(head.rstrip(_LOCAL))
        if start < at and (m := _DOMAIN.match(text, at)):
            yield "email", start, m.end()
            after = m.end()
        else:
            after = at
        at = text.find("@", max(after, at + 1))
    for m in _IP.finditer(text):
        if all(len(p := part.lstrip("0")) <= 3 and int(p or 0) <= 255 for part in m[0].split(".")):
            yield "ip", *m.span()
    for m in _CARD.finditer(text):
        if 16 <= len(d := _digits(m[0])) <= 19 and luhn(d):
            yield "card", *m.span()
    for m in _PHONE.finditer(text):
        if 8 <= len(_digits(m[0])) <= 15:
            yield "phone", *m.span()


def account_checks(number: str) -> bool:
    """Whether a bank account number without blanks agrees with its check digits."""
    return int("".join(str(int(c, 36)) for c in number[4:] + number[:4])) % 97 == 1


def _opinions(kind: str, span: str) -> tuple[bool | None, bool, bool | None]:
    """What a span's shape, the word lists and its check say."""
    if kind == "secret":
        return len(span) >= 32, span.startswith(TOKEN_STARTS) or not span.strip("0123456789abcdef"), len(re.findall(r"[0-9]+", span)) >= 4 and len(set(span)) >= 10
    if kind == "local_phone":
        digits = _digits(span)
        area, exchange = digits[:3], digits[3:6]
        return len(set(digits)) > 3, area[0] > "1" and area[1] < "9" and area[1:] != "11", exchange[0] > "1" and exchange[1:] != "11"
    if kind == "account":
        number = span.replace(" ", "")
        return len(number) >= 15, ACCOUNT_SIZES.get(number[:2]) == len(number), account_checks(number)
    return None, re.split(r"[^a-z]+", span.lower())[-1] in DOMAIN_ENDINGS, None


def pattern(text: str, kind: str, start: int, end: int) -> str:
    """A candidate's kind, votes (1 personal, 0 not, - no opinion) and coarse features."""
    span, before = text[start:end], text[max(0, start - 24) : start]
    shape, listed, check = _opinions(kind, span)
    cue = bool(_CUE[kind].search(before))
    assigned = True if re.search(r"[=:\"'<] ?$", before) else False if kind == "secret" else None
    votes = "".join("-" if v is None else "01"[v] for v in (shape, listed, cue, assigned, check))
    digits = sum(c.isdigit() for c in span)
    return f"{kind}|{votes}|{min(3, len(span) // 12)}{min(3, 4 * digits // len(span))}{min(3, len(set(span)) // 5)}"


def find_spans(text: str | None) -> tuple[list[tuple[str, int, int]], list[tuple[str, int, int]]]:
    """Certain spans by kind and start, and candidates that overlap none of them nor each other."""
    text = text or ""
    has_digits = bool(text.encode().translate(None, _NO_DIGITS))
    certain = sorted(base_spans(text), key=lambda s: (KINDS.index(s[0]), s[1])) if has_digits or "@" in text else []
    loose = [(m.start(), m.end(), kind) for kind, p in _LOOSE.items() for m in p.finditer(text) if kind != "account" or m[0][:2] in ACCOUNT_SIZES] if has_digits else []
    if "at]" in text or "at)" in text:
        loose += [(*m.span(), "written_email") for m in _WRITTEN.finditer(text)]
    taken = [(s, e, "") for _, s, e in certain]
    free, reach = [], 0
    for start, end, kind in sorted(taken + loose, key=lambda s: (s[0], s[2] != "", -s[1])):
        if start >= reach and kind:
            free.append((kind, start, end))
        elif not kind:
            while free and free[-1][2] > start:
                free.pop()
        reach = max(reach, end)
    return certain, free


def reliabilities(votes: np.ndarray, counts: np.ndarray, steps: int = 50) -> tuple[np.ndarray, np.ndarray]:
    """Expectation-maximization over vote patterns (1, 0, or -1 for none).

    Returns each pattern's probability of being personal data and, per
    labeler, how often it says yes to personal data and to other spans. Each
    labeler starts out right four times in five, with a weight of ten spans.
    """
    yes = np.tile([[0.8], [0.2]], votes.shape[1])
    prior = 0.5
    for _ in range(steps):
        odds = np.log(prior / (1 - prior)) + np.where(votes == 1, np.log(yes[0] / yes[1]), np.where(votes == 0, np.log((1 - yes[0]) / (1 - yes[1])), 0)).sum(1)
        personal = 1 / (1 + np.exp(-odds))
        for side, share, start in ((0, personal, 0.8), (1, 1 - personal, 0.2)):
            weight = (share * counts)[:, None]
            yes[side] = ((weight * (votes == 1)).sum(0) + 10 * start) / ((weight * (votes >= 0)).sum(0) + 10)
        prior = ((personal * counts).sum() + 1) / (counts.sum() + 2)
    return personal, yes


def span_classifier(patterns: list[tuple[str, int]], steps: int = 30) -> dict[str, float]:
    """Probability of every pattern, from a logistic model of kind, votes and features trained on the labelers' posteriors."""
    if not patterns:
        return {}
    parts = [p.split("|") for p, _ in patterns]
    kinds, counts = np.array([kind for kind, _, _ in parts]), np.array([n for _, n in patterns], float)
    votes = np.array([["01".find(v) for v in votes] for _, votes, _ in parts])
    posterior = np.zeros(len(parts))
    for kind in np.unique(kinds):
        posterior[kinds == kind] = reliabilities(votes[kinds == kind], counts[kinds == kind])[0]
    facts = [{kind, *(f"{kind} {LABELERS[i]} {v}" for i, v in enumerate(votes)), *(f"{i} {v}" for i, v in enumerate(features))} for kind, votes, features in parts]
    names = sorted(set().union(*facts))
    x = np.array([[1.0, *(name in own for name in names)] for own in facts])
    w = np.zeros(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-x @ w))
        slope = x.T @ (counts * (posterior - p)) - w
        w += np.linalg.solve((x * (counts * p * (1 - p))[:, None]).T @ x + np.eye(len(w)), slope)
    return {name: float(p) for (name, _), p in zip(patterns, 1 / (1 + np.exp(-x @ w)))}


def _joined(spans: Iterable[tuple[str, int, int]]) -> str:
    return ",".join(f"{k}:{s}:{e}" for k, s, e in spans)


def find_personal_data(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", least: float = 0.5) -> DataFrame:
    """One row per document: counts of the certain kinds, a digest of their spans, and all spans.

    Spans are kind:start:end in code points, the end exclusive, ordered by kind
    and start. Candidates count from a probability of `least`. Null texts count
    as empty; repeated rows are searched each; other columns are ignored.
    """
    base = KINDS[:4]

    def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            texts = batch.column("text").to_pylist()
            found = [find_spans(t) for t in texts]
            columns = [pa.array([sum(s[0] == k for s in certain) for certain, _ in found], pa.int64()) for k in base]
            certain = [_joined(c) for c, _ in found]
            more = [_joined(f) for _, f in found]
            shapes = [[pattern(t, *s) for s in free] for t, (_, free) in zip(texts, found)]
            yield pa.RecordBatch.from_arrays([batch.column("id"), *columns, pa.array(certain), pa.array(more), pa.array(shapes, pa.list_(pa.string()))], ["id", *(f"n_{k}" for k in base), "certain", "more", "patterns"])

    plain = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    kind = plain.schema["id"].dataType.simpleString()
    counts = ", ".join(f"n_{k} long" for k in base)
    found = stored(plain.mapInArrow(find, f"id {kind}, {counts}, certain string, more string, patterns array<string>"), "spans")
    patterns = found.select(F.explode("patterns").alias("pattern")).groupBy("pattern").count().collect()
    model = span_classifier(sorted((r["pattern"], r["count"]) for r in patterns))

    def decide(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = []
            for certain, more, shapes in zip(*(batch.column(c).to_pylist() for c in ("certain", "more", "patterns"))):
                loose = more.split(",") if more else []
                kept = [s for s, shape in zip(loose, shapes) if model[shape] >= least]
                kept.sort(key=lambda s: KINDS.index(s.split(":")[0]))
                spans.append(",".join(filter(None, [certain, *kept])))
            digests = [hashlib.sha256(c.encode()).hexdigest() for c in batch.column("certain").to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns[:5], pa.array(digests, pa.string()), pa.array(spans, pa.string())], [*batch.schema.names[:5], "base_sha256", "spans"])

    return found.mapInArrow(decide, f"id {kind}, {counts}, base_sha256 string, spans string").withColumnRenamed("id", id_column)


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find personal data in every document."""
    return find_personal_data(spark.read.parquet(f"{data_dir}/documents.parquet"))
