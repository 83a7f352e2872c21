"""URL filter: all glob rules at once, as one bit-parallel automaton.

Every pattern is a row of bits, one for each of its literal characters and one
before them; all patterns lie side by side in 64-bit words. A character moves
every bit one place on where the pattern has that character (Shift-And), and
bits before a wildcard also stay. A step handles one character of all URLs of
a slice, so the cost doesn't depend on which rules match.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fluxcast.llm.text_arrays import slices, utf8

ALLOW, BLOCK = "allow", "block"


@dataclass(frozen=True)
class SiteRule:
    """Fits a host and its subdomains where the path starts with `path`; the longest fitting rule wins."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path

    @property
    def glob(self) -> str:
        return f"*.{self.host}{self.path}**"


@dataclass(frozen=True)
class GlobRule:
    """A pattern over "." + host + path: `*` is any run without "/", `**` any run. The first that fits wins."""

    verdict: str
    glob: str


SITE_RULES = (
    SiteRule(ALLOW, "org"), SiteRule(BLOCK, "example.org", "/es/"), SiteRule(BLOCK, "example.org", "/en/1"),
    SiteRule(ALLOW, "com", "/fr/"), SiteRule(BLOCK, "com", "/de/"),
)

#: Pages that hold no prose: accounts, carts, feeds, trackers, media and archives.
GLOB_RULES = (
    *(GlobRule(BLOCK, f"**/{part}{end}") for part in ("login", "signin", "logout", "register", "cart", "checkout", "wp-admin", "wp-login.php", "cgi-bin", "feed", "search") for end in ("", "/**")),
    *(GlobRule(BLOCK, f".{part}.*/**") for part in ("ads", "track", "pixel", "analytics", "cdn", "static")),
    *(GlobRule(BLOCK, f"**/**.{kind}") for kind in ("jpg", "jpeg", "png", "gif", "svg", "css", "js", "zip", "gz", "exe", "mp3", "mp4", "woff")),
)


class GlobAutomaton:
    """Which of the patterns match each whole text."""

    def __init__(self, patterns: list[str]):
        places, loops, first, final = [], [], [], []
        for pattern in patterns:
            first.append(len(places))
            places.append(None)
            loops.append("")
            at = pattern.encode()
            while at:
                if at.startswith(b"*"):
                    wide = at.startswith(b"**")
                    loops[-1] = "**" if wide or loops[-1] == "**" else "*"
                    at = at[2 if wide else 1 :]
                else:
                    places.append(at[0])
                    loops.append("")
                    at = at[1:]
            final.append(len(places) - 1)
        self.words = -(-len(places) // 64) or 1
        self.final = np.array(final, np.int64)
        self.start = self._mask(first)
        self.step = np.stack([self._mask([i for i, p in enumerate(places) if p == c]) for c in range(256)])
        self.stay = np.stack([self._mask([i for i, loop in enumerate(loops) if loop == "**" or loop == "*" and c != ord("/")]) for c in range(256)])

    def _mask(self, bits: list[int]) -> np.ndarray:
        out = [0] * self.words
        for b in bits:
            out[b // 64] |= 1 << b % 64
        return np.array(out, np.uint64)

    def match(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """A row for each text, a column for each pattern."""
        length = np.diff(offsets)
        order = np.argsort(-length, kind="stable")
        begin, rising = offsets[:-1][order], np.sort(length)
        state = np.tile(self.start, (len(length), 1))
        for at in range(int(length.max(initial=0))):
            n = len(length) - int(np.searchsorted(rising, at, "right"))
            char, now = data[begin[:n] + at], state[:n]
            moved = now << np.uint64(1)
            moved[:, 1:] |= now[:, :-1] >> np.uint64(63)
            state[:n] = (moved & self.step[char]) | (now & self.stay[char])
        out = np.empty((len(length), len(self.final)), bool)
        out[order] = (state[:, self.final // 64] >> (self.final % 64).astype(np.uint64)) & np.uint64(1) != 0
        return out


def filter_urls(
    pages: DataFrame, url_column: str = "url", site_rules: tuple[SiteRule, ...] = SITE_RULES,
    globs: tuple[GlobRule, ...] = GLOB_RULES, default: str = ALLOW,
) -> DataFrame:
    """Append host, path, rule, glob and verdict to every page.

    The host is what follows the first "://", A-Z lower-cased; the path runs to
    "?" or "#". A null URL, or one without "://", has both empty and fits no
    site rule. The longest fitting site rule decides; without one the first
    fitting glob does, else `default`. Input columns of the five new names are
    replaced; repeated rows are judged alike.
    """
    ranked = sorted(site_rules, key=lambda r: -len(r.name))
    automaton = GlobAutomaton([r.glob for r in ranked] + [g.glob for g in globs])
    names = np.array([*(r.name for r in ranked), None], object)
    shapes = np.array([*(g.glob for g in globs), None], object)
    verdicts = np.array([*(r.verdict for r in ranked), *(g.verdict for g in globs), default], object)

    def judge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "path"):
            text = pa.array([f".{h}{p}" for h, p in zip(batch.column("host").to_pylist(), batch.column("path").to_pylist())], pa.string())
            fits = np.column_stack([automaton.match(*utf8(text)), np.ones(len(text), bool)])
            sites, first = len(ranked), fits.argmax(1)
            columns = {"rule": names[np.minimum(first, sites)], "glob": shapes[np.where(first < sites, len(globs), first - sites)], "verdict": verdicts[first]}
            yield pa.RecordBatch.from_arrays([*batch.columns, *(pa.array(c.tolist(), pa.string()) for c in columns.values())], [*batch.schema.names, *columns])

    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    url = F.coalesce(F.col(url_column), F.lit(""))
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    split = pages.withColumns({"host": F.translate(F.regexp_extract(url, parts, 1), upper, upper.lower()), "path": F.regexp_extract(url, parts, 2)}).drop("rule", "glob", "verdict")
    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in split.schema)
    return split.mapInArrow(judge, f"{kinds}, rule string, glob string, verdict string")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge the URL of every page."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet").select("page_id", "url")
    return filter_urls(pages).select("page_id", "host", "path", "rule", "verdict", "glob")
