"""Secrets by pattern and by structure. All keys, tokens and passwords are made up for the tests."""

from __future__ import annotations

import base64
import json
import random
import re
from hashlib import sha256

import pytest

from fluxcast.llm.secret_scan import BASE, KINDS, find_secrets, find_spans, is_private_key, records, secret_scan


def tlv(tag: int, *parts: bytes) -> bytes:
    body = b"".join(parts)
    size = len(body).to_bytes(max(1, (len(body).bit_length() + 7) // 8), "big")
    return bytes([tag]) + (size if len(body) < 128 else bytes([0x80 | len(size)]) + size) + body


RNG = random.Random(5)
NUMBER = lambda size: tlv(2, b"\x01" + RNG.randbytes(size))
RSA = tlv(0x30, tlv(2, b"\0"), *(NUMBER(n) for n in (128, 2, 128, 64, 64, 64, 64, 64)))
CURVE = tlv(0x30, tlv(2, b"\1"), tlv(4, RNG.randbytes(32)), tlv(0xA0, tlv(6, bytes(5))))
WRAPPED = tlv(0x30, tlv(2, b"\0"), tlv(0x30, tlv(6, bytes.fromhex("2b6570"))), tlv(4, tlv(4, RNG.randbytes(32))))
ENCRYPTED = tlv(0x30, tlv(0x30, tlv(6, bytes.fromhex("2a864886f70d01050d")), tlv(0x30)), tlv(4, RNG.randbytes(64)))
COUNTED = lambda data: len(data).to_bytes(4, "big") + data
OPENSSH = b"openssh-key-v1\0" + COUNTED(b"none") * 2 + COUNTED(b"") + b"\0\0\0\1" + COUNTED(RNG.randbytes(51)) + COUNTED(RNG.randbytes(90))
PUBLIC = tlv(0x30, tlv(0x30, tlv(6, bytes.fromhex("2a864886f70d010101")), tlv(5)), tlv(3, b"\0", tlv(0x30, NUMBER(128), NUMBER(2))))
KEYS = [RSA, CURVE, WRAPPED, ENCRYPTED, OPENSSH]


def token(algorithm: str, size: int, claims: object = {"sub": "é"}) -> str:
    part = lambda data: base64.urlsafe_b64encode(data).decode().rstrip("=")
    return ".".join([part(json.dumps({"alg": algorithm, "typ": "JWT"}).encode()), part(json.dumps(claims).encode()), part(RNG.randbytes(size))])


def kinds(text: str) -> list[str]:
    return [KINDS[k] for _, k, _ in find_spans(text) if k >= len(BASE)]


@pytest.mark.parametrize("key", KEYS)
def test_keys_in_every_encoding(key):
    plain = base64.b64encode(key).decode()
    armored = "-----BEGIN PRIVATE KEY-----\n" + "\n".join(re.findall(".{1,64}", plain)) + "\n-----END PRIVATE KEY-----"
    for form in (plain, plain.rstrip("="), base64.urlsafe_b64encode(key).decode(), key.hex(), key.hex().upper(), armored, armored.replace("\n", "\\n")):
        (span,) = [s for s in find_spans(f"é see {form} here") if s[1] == 3]
        assert span == (6, 3, 6 + len(form))
    for cut in (key[:-1], key[:20] + key[21:], key[1:]):
        assert not is_private_key(cut) or key is OPENSSH


def test_other_encodings_are_left_alone():
    rng = random.Random(6)
    others = [PUBLIC, b"\x89PNG\r\n\x1a\n" + rng.randbytes(200), *(rng.randbytes(rng.randint(36, 400)) for _ in range(3000)), *(b"\x30" + rng.randbytes(80) for _ in range(3000))]
    assert [o for o in others if kinds(base64.b64encode(o).decode()) or kinds(o.hex())] == []
    assert records(b"\x02\x85") == [] and records(b"") == []


def test_signed_tokens_need_a_fitting_signature():
    good = [token("HS256", 32), token("ES256", 64), token("EdDSA", 64), token("RS256", 256)]
    bad = [token("HS256", 31), token("none", 0) + "a", token("RS256", 64), token("HS256", 32, [1]), token("XX1", 32), good[0] + ".b", "eyJh.eyJh.abcd" + "e" * 40]
    assert [kinds(f"Bearer {t} x") for t in good] == [["signed_token"]] * 4
    assert [kinds(t) for t in bad] == [[]] * len(bad)


def test_armor_without_an_end_is_no_key():
    begin = "-----BEGIN RSA PRIVATE KEY-----\n"
    assert kinds(begin * 3000 + "x" * 40) == []
    assert kinds(f"{begin}Proc-Type: 4,ENCRYPTED\nDEK-Info: AES-128-CBC,00\n\n{'abcd' * 16}\n-----END RSA PRIVATE KEY-----") == ["private_key"]


def plain_base(text: str) -> list[tuple[str, int, int]]:
    either = lambda word: "".join(f"[{c}{c.upper()}]" if c.isalpha() else c for c in word)
    names = "|".join(either(w) for w in ("password", "passwd", "secret", "token", "api_?key"))
    assign = [m.span() for m in re.finditer(rf"""({names})["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", text) if len(m[2]) >= 8]
    access = [m.span() for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16]
    hexes = [m.span() for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32]
    found = [(s, i, e) for i, spans in enumerate((assign, access, hexes)) for s, e in spans]
    return [(BASE[i], s, e) for s, i, e in sorted(found)]


def test_base_kinds_equal_plain_patterns(spark, tmp_path):
    rng = random.Random(7)
    parts = ["password", "Passwd", "SECRET", "token", "api_key", "APIKEY", "ſecret", "toKen", '"', "'", " ", "  ", ":", "=", "abcd1234", "x.y", "é", "AKIA", "ABCDEFGH1234", "0123456789abcdef" * 2, "\n"]
    texts = [None, "", "a" * 50000, *("".join(rng.choice(parts) for _ in range(rng.randint(1, 60))) for _ in range(400))]
    rows = [(i, t, "clash") for i, t in enumerate(texts)] + [(5, texts[5], None), (None, "token=abcdefgh", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, secrets string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    found = secret_scan(spark, str(tmp_path)).collect()
    assert len(found) == len(rows)
    for r in found:
        base = plain_base(dict((i, t) for i, t, _ in rows)[r["doc_id"]] or "")
        assert [r[f"n_{k}"] for k in BASE] == [sum(b[0] == k for b in base) for k in BASE]
        assert r["base_sha256"] == sha256(",".join(f"{k}:{s}:{e}" for k, s, e in base).encode()).hexdigest()
    assert find_secrets(docs.limit(0)).count() == 0
