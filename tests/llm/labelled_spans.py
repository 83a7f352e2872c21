"""Made-up texts with labelled personal data and look-alikes, to measure what a finder finds. Nothing in them is real."""

from __future__ import annotations

import random
import string

WORDS = "the river ran under a bridge where old boats wait for rain and people talk about prices of bread in winter".split()
CUES = {"secret": ["api key", "access token:", "secret"], "local_phone": ["phone", "call me at", "tel."], "account": ["IBAN", "bank account", "pay to account"], "written_email": ["mail me:", "contact", "write to"]}
IBANS = {"DE": 18, "FR": 23, "ES": 20, "NL": 14, "GB": 18, "AT": 16, "IT": 23, "PL": 24, "NO": 11, "GR": 23, "FI": 14, "DK": 14}


def _text(rng: random.Random, letters: str, size: int) -> str:
    return "".join(rng.choice(letters) for _ in range(size))


def account(rng: random.Random) -> str:
    """An account number with the right length and check digits for its country."""
    country = rng.choice(sorted(IBANS))
    size = IBANS[country]
    number = ("INGB" if country == "NL" else "BARC" if country == "GB" else "") + _text(rng, string.digits, size)
    number = number[:size]
    check = 98 - int("".join(str(int(c, 36)) for c in f"{number}{country}00")) % 97
    whole = f"{country}{check:02d}{number}"
    return " ".join(whole[i : i + 4] for i in range(0, len(whole), 4)) if rng.random() < 0.5 else whole


def personal(rng: random.Random, kind: str) -> str:
    if kind == "secret":
        return rng.choice(["ghp_", "sk-", "xoxb-", "glpat-", ""]) + "a7K" + _text(rng, string.ascii_letters + string.digits, 33)
    if kind == "local_phone":
        code, middle = f"{rng.randint(2, 9)}0{rng.randint(1, 9)}", f"{rng.randint(2, 9)}{rng.randint(20, 99)}"
        return rng.choice(["({}) {}-{}", "{}-{}-{}", "{}.{}.{}"]).format(code, middle, f"{rng.randint(1000, 9999)}")
    if kind == "account":
        return account(rng)
    name, host = rng.choice(["anna.b", "j_smith", "lee42", "maria"]), rng.choice(["mail", "example", "uni-west"])
    return f"{name} {rng.choice(['[at] {} [dot]', '(at) {} (dot)'])} {rng.choice(['com', 'org', 'de', 'se', 'info'])}".format(host)


def look_alike(rng: random.Random, kind: str) -> str:
    if kind == "secret":
        slug = "-".join(rng.sample(WORDS, 6))
        return rng.choice([f"{slug}-{rng.randint(2, 99)}", f"IMG_{rng.randint(2001, 2024)}0{rng.randint(1, 9)}11_0{rng.randint(10000, 99999)}_HDR", f"chapter_{rng.randint(1, 9)}_of_the_long_story"])
    if kind == "local_phone":
        return f"{rng.choice(['000', '111', '012', '100'])}-{rng.randint(100, 199)}-{rng.randint(1000, 9999)}"
    if kind == "account":
        return f"{rng.choice(['XK', 'QZ', 'AB', 'ZX', 'DE'])}{_text(rng, string.digits, 2)} {_text(rng, string.ascii_uppercase + string.digits, 4)} {_text(rng, string.digits, 4)}"
    return f"{rng.choice(WORDS)} [at] {rng.choice(['noon', 'home', 'night'])} [dot] {rng.choice(['then', 'and', 'rest'])}"


def labelled(seed: int, count: int) -> tuple[list[tuple[int, str]], set[tuple[int, str, int, int]], set[tuple[int, str, int, int]]]:
    """Documents, their personal spans (document, kind, start, end) and the spans that only look like them."""
    rng = random.Random(seed)
    docs, real, alike = [], set(), set()
    for doc in range(count):
        text = ""
        for kind in rng.sample(sorted(CUES), 2):
            own = rng.random() < 0.5
            cue = rng.choice(CUES[kind]) if rng.random() < (0.7 if own else 0.05) else ""
            text += " ".join([*rng.choices(WORDS, k=rng.randint(6, 20)), *([cue] if cue else [])]) + (", " if not cue else " ")
            span = personal(rng, kind) if own else look_alike(rng, kind)
            (real if own else alike).add((doc, kind, len(text), len(text) + len(span)))
            text += span + rng.choice([". ", ", ", " "])
        docs.append((doc, text + " ".join(rng.choices(WORDS, k=5))))
    return docs, real, alike
