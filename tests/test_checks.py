"""Check-digit validators agree with plain Python implementations on made-up numbers."""

from __future__ import annotations

import hashlib
import random

from pyspark.sql import functions as F

from veilscan.functions.checks import BASE58_ALPHABET, CHECKS


def py_luhn(s: str) -> bool:
    if not s.isdigit():
        return False
    total = 0
    for i, ch in enumerate(reversed(s)):
        d = int(ch)
        if i % 2:
            d = d * 2 - 9 if d > 4 else d * 2
        total += d
    return total % 10 == 0


def py_mod97(s: str) -> bool:
    moved = s[4:] + s[:4]
    digits = "".join(str(int(c, 36)) for c in moved)
    return int(digits) % 97 == 1


def py_base58(s: str) -> bool:
    n = 0
    for c in s:
        i = BASE58_ALPHABET.find(c)
        if i < 0:
            return False
        n = n * 58 + i
    if n >= 1 << 200:
        return False
    raw = n.to_bytes(25, "big")
    lead_zero = len(raw) - len(raw.lstrip(b"\0"))
    lead_one = len(s) - len(s.lstrip("1"))
    digest = hashlib.sha256(hashlib.sha256(raw[:21]).digest()).digest()
    return digest[:4] == raw[21:] and lead_one == lead_zero


def b58encode(raw: bytes) -> str:
    n = int.from_bytes(raw, "big")
    out = ""
    while n:
        n, r = divmod(n, 58)
        out = BASE58_ALPHABET[r] + out
    return "1" * (len(raw) - len(raw.lstrip(b"\0"))) + out


def made_up_addresses(rng: random.Random, k: int) -> list[str]:
    """Valid addresses from random payloads, plus one-character corruptions of each."""
    out = []
    for _ in range(k):
        payload = bytes([rng.choice([0, 5])]) + rng.randbytes(20)
        check = hashlib.sha256(hashlib.sha256(payload).digest()).digest()[:4]
        addr = b58encode(payload + check)
        out.append(addr)
        i = rng.randrange(len(addr))
        out.append(addr[:i] + rng.choice(BASE58_ALPHABET) + addr[i + 1 :])
    return out + ["1" * 30, "0OIl", "", "z" * 40]


def check_agrees(spark, name, values, expected_fn):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = {r.v: r.ok for r in df.select("v", CHECKS[name](F.col("v")).alias("ok")).collect()}
    for v in values:
        assert bool(got[v]) == expected_fn(v), (name, v)


def test_luhn(spark):
    rng = random.Random(7)
    values = [str(rng.randrange(10**12, 10**19)) for _ in range(300)] + ["4111111111111111", "79927398713"]
    check_agrees(spark, "luhn", values, py_luhn)


def test_mod97(spark):
    rng = random.Random(11)
    values = ["GB82WEST12345698765432", "DE89370400440532013000", "GB82WEST12345698765431"]
    for _ in range(200):
        body = "".join(rng.choice("0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ") for _ in range(18))
        values.append(f"{rng.choice(['GB', 'DE', 'FR'])}{rng.randrange(100):02d}{body}")
    check_agrees(spark, "mod97", values, py_mod97)


def test_base58(spark):
    values = made_up_addresses(random.Random(3), 150)
    check_agrees(spark, "base58", values, py_base58)
