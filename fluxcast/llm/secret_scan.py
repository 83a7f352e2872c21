"""Secrets in texts: patterns that always count, and encoded keys and tokens confirmed by their structure.

A long run of base64 or hexadecimal characters is only a candidate. It is
decoded and parsed before it is reported: private keys must be nested
length-value records that fill their parents exactly and have a key's fields,
OpenSSH keys must be a chain of counted strings, and a signed token must have a
JSON header whose algorithm fits the length of its signature. Public keys,
images and digests have other structures and are left alone.
"""

from __future__ import annotations

import binascii
import json
import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fluxcast.llm.text_arrays import slices

#: Kinds that always count, then those confirmed by structure; spans that start together are listed in this order.
BASE = ("assign", "access", "hex")
KINDS = (*BASE, "private_key", "signed_token")

_WORDS = ("passw", "secret", "token", "api")
_ASSIGN = re.compile(r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{32,}")

#: Encodings of private keys have at least 48 characters; shorter words are no candidates.
LEAST = 32
_ENCODED = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{48,}={0,2}")
_TOKEN = re.compile(r"(?<![A-Za-z0-9_.-])(ey[A-Za-z0-9_-]+)\.([A-Za-z0-9_-]+)\.([A-Za-z0-9_-]+)(?![A-Za-z0-9_.-])")
_ARMOR = re.compile(r"-----BEGIN ([A-Z0-9 ]{0,30}PRIVATE KEY)-----")

#: Bytes of a signature by the token's algorithm; RSA signatures are as long as their key.
SIGNATURE_BYTES = {"HS256": 32, "HS384": 48, "HS512": 64, "ES256": 64, "ES384": 96, "ES512": 132, "EdDSA": 64}
RSA_ALGORITHMS = ("RS256", "RS384", "RS512", "PS256", "PS384", "PS512")
LEAST_RSA_BYTES = 128

#: Object identifiers of password-based encryption start so.
ENCRYPTION = bytes.fromhex("2a864886f70d01")
INTEGER, OCTETS, IDENTIFIER, SEQUENCE = 0x02, 0x04, 0x06, 0x30


def from_base64(text: str) -> bytes:
    """Decode either alphabet, with or without padding; empty if that fails."""
    body = text.rstrip("=").replace("-", "+").replace("_", "/")
    try:
        return binascii.a2b_base64(body + "=" * (-len(body) % 4), strict_mode=True)
    except binascii.Error:
        return b""


def from_hex(text: str) -> bytes:
    return bytes.fromhex(text) if re.fullmatch(r"(?:[0-9a-fA-F]{2})+", text) else b""


def records(data: bytes) -> list[tuple[int, bytes]]:
    """Tag and content of each length-value record; none unless they fill the data exactly."""
    out, at = [], 0
    while at < len(data):
        size, start = int.from_bytes(data[at + 1 : at + 2], "big"), at + 2
        if size >= 0x80:
            start += size & 0x7F
            size = int.from_bytes(data[at + 2 : start], "big")
        if start + size > len(data):
            return []
        out.append((data[at], data[start : start + size]))
        at = start + size
    return out


def is_private_key(data: bytes) -> bool:
    """Whether the bytes are a private key: RSA, DSA or elliptic-curve, bare, wrapped or encrypted, or one of OpenSSH."""
    if data.startswith(b"openssh-key-v1\0"):
        at = 15
        for _ in range(3):
            at += 4 + int.from_bytes(data[at : at + 4], "big")
        return at + 4 < len(data)
    outer = records(data) if data[:1] == bytes([SEQUENCE]) else []
    fields = records(outer[0][1]) if len(outer) == 1 else []
    tags, parts = [f[0] for f in fields], [f[1] for f in fields]
    if tags == [SEQUENCE, OCTETS]:
        algorithm = records(parts[0])
        return bool(algorithm) and algorithm[0][0] == IDENTIFIER and algorithm[0][1].startswith(ENCRYPTION)
    if not tags or tags[0] != INTEGER or parts[0] not in (b"\0", b"\1"):
        return False
    if tags[1:3] == [SEQUENCE, OCTETS]:
        algorithm = records(parts[1])
        return bool(algorithm) and algorithm[0][0] == IDENTIFIER
    return tags[1:2] == [OCTETS] and parts[0] == b"\1" or len(tags) in (6, 9) and set(tags) == {INTEGER}


def is_signed_token(header: str, claims: str, signature: str) -> bool:
    """Whether the parts are JSON objects and a signature as long as the header's algorithm makes it."""
    try:
        head, body = json.loads(from_base64(header)), json.loads(from_base64(claims))
    except (ValueError, RecursionError):
        return False
    if not isinstance(head, dict) or not isinstance(body, dict):
        return False
    name, size = head.get("alg"), len(from_base64(signature))
    return size >= LEAST_RSA_BYTES if name in RSA_ALGORITHMS else isinstance(name, str) and size == SIGNATURE_BYTES.get(name)


def armored_keys(text: str) -> Iterator[tuple[int, int]]:
    """Private keys between BEGIN and END lines; encrypted ones with their own header lines can't be parsed further."""
    reach, open_ended = 0, set()
    for m in _ARMOR.finditer(text):
        if m.start() < reach or m[1] in open_ended:
            continue
        end = text.find(f"-----END {m[1]}-----", m.end())
        if end < 0:
            open_ended.add(m[1])
            continue
        lines = text[m.end() : end].replace("\\n", "\n").split("\n")
        data = from_base64("".join("".join(line.split()) for line in lines if ":" not in line))
        if is_private_key(data) or data and any(line.startswith("DEK-Info:") for line in lines):
            reach = end + len(m[0]) - 2
            yield m.start(), reach


def find_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind's number, end) of all secrets, ordered; base kinds don't overlap themselves."""
    low = text.lower()
    found = [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if m.end(1) - m.start(1) >= 8] if any(w in low for w in _WORDS) else []
    if "AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text) if m.end() - m.start() >= 16]
    if max(map(len, text.split()), default=0) >= LEAST:
        found += [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]
        armored = list(armored_keys(text))
        bare = [m.span() for m in _ENCODED.finditer(text) if is_private_key(from_hex(m[0]) or from_base64(m[0]))]
        found += [(s, 3, e) for s, e in armored] + [(s, 3, e) for s, e in bare if not any(a <= s < b for a, b in armored)]
        found += [(m.start(), 4, m.end()) for m in _TOKEN.finditer(text) if is_signed_token(*m.groups())]
    return sorted(found)


def find_secrets(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, secrets) of every document, `secrets` listing (kind, start, end) by start, then kind.

    Places are code points, the end exclusive. Null and empty texts hold none;
    repeated rows are searched each; other columns are ignored.
    """

    def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            secrets = [[{"kind": KINDS[k], "start": s, "end": e} for s, k, e in find_spans(t or "")] for t in batch.column("text").to_pylist()]
            kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(secrets, kind)], ["id", "secrets"])

    plain = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    schema = f"id {plain.schema['id'].dataType.simpleString()}, secrets array<struct<kind: string, start: long, end: long>>"
    return plain.mapInArrow(find, schema).withColumnRenamed("id", id_column)


def _joined(spans: F.Column) -> F.Column:
    parts = lambda s: F.concat(s["kind"], F.lit(":"), s["start"].cast("string"), F.lit(":"), s["end"].cast("string"))
    return F.array_join(F.transform(spans, parts), ",")


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find secrets in every document: counts of the base kinds, a digest of their spans, and all spans."""
    found = find_secrets(spark.read.parquet(f"{data_dir}/documents.parquet"))
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    base = F.filter("secrets", lambda s: s["kind"].isin(*BASE))
    return found.select("doc_id", *map(count, BASE), F.sha2(_joined(base), 256).alias("base_sha256"), _joined(F.col("secrets")).alias("spans"))
