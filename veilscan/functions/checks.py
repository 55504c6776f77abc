"""Check-digit validators as native Spark column expressions.

Each check takes a string column holding one regex match with spaces and
hyphens already removed, and returns a boolean column. They run inside the
JVM, so detection needs no Python worker.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The Base58 alphabet used by wallet addresses: digits and letters without 0, O, I and l.
BASE58_ALPHABET = "123456789ABCDEFGHJKLMNPQRSTUVWXYZabcdefghijkmnopqrstuvwxyz"


def _digit(s: Column, pos: int) -> Column:
    return F.substring(s, pos, 1).try_cast("int")


def luhn(s: Column) -> Column:
    """Payment-card Luhn checksum over the digits."""
    return F.call_function("luhn_check", s)


def iban_mod97(s: Column) -> Column:
    """IBAN check: first four characters moved to the end, A-Z as 10-35, mod 97 is 1."""
    moved = F.concat(F.substring(s, 5, 64), F.substring(s, 1, 4))
    chars = F.split(moved, "")

    def step(acc: Column, ch: Column) -> Column:
        is_digit = (ch >= F.lit("0")) & (ch <= F.lit("9"))
        return F.when(is_digit, (acc * 10 + ch.cast("int")) % 97).otherwise(
            (acc * 100 + F.ascii(ch) - 55) % 97
        )

    return F.aggregate(F.filter(chars, lambda c: c != ""), F.lit(0), step) == 1


def us_ssn(s: Column) -> Column:
    """SSN ranges: area not 000, 666 or 9xx; group not 00; serial not 0000."""
    area = F.substring(s, 1, 3)
    group = F.substring(s, 4, 2)
    serial = F.substring(s, 6, 4)
    return (
        ~area.isin("000", "666")
        & ~area.startswith("9")
        & (group != "00")
        & (serial != "0000")
    )


def nhs_mod11(s: Column) -> Column:
    """NHS number: ten digits weighted 10 down to 1 sum to a multiple of 11."""
    total = sum(_digit(s, i) * (11 - i) for i in range(1, 11))
    return total % 11 == 0


def dea(s: Column) -> Column:
    """Medical licence: two letters, then d1..d7 with (d1+d3+d5+2(d2+d4+d6)) mod 10 = d7."""
    d = [None] + [_digit(s, 2 + i) for i in range(1, 8)]
    return (d[1] + d[3] + d[5] + 2 * (d[2] + d[4] + d[6])) % 10 == d[7]


LIMB_BITS = 40
LIMBS = 5  # 5 limbs of 40 bits hold the 25 bytes of a decoded address


def base58check(s: Column) -> Column:
    """Wallet address: Base58 decodes to 25 bytes whose last 4 start SHA-256(SHA-256(first 21)).

    The number is kept as five 40-bit limbs, least significant first; each
    character multiplies it by 58 and adds its digit. A carry out of the top
    limb means more than 25 bytes, and leading '1' characters must equal the
    leading zero bytes.
    """
    alphabet = F.lit(BASE58_ALPHABET)
    digits = F.transform(
        F.filter(F.split(s, ""), lambda c: c != ""),
        lambda c: F.instr(alphabet, c) - 1,
    )
    limb_names = [f"l{i}" for i in range(LIMBS)]
    start = F.struct(
        *[F.lit(0).cast("bigint").alias(n) for n in limb_names], F.lit(False).alias("bad")
    )
    mask = F.lit((1 << LIMB_BITS) - 1).cast("bigint")

    def add_digit(acc: Column, v: Column) -> Column:
        limbs = []
        carry = v.cast("bigint")
        for n in limb_names:
            t = acc[n] * 58 + carry
            limbs.append(t.bitwiseAND(mask).alias(n))
            carry = F.shiftright(t, LIMB_BITS)
        return F.struct(*limbs, (acc["bad"] | (carry > 0) | (v < 0)).alias("bad"))

    def verdict(acc: Column) -> Column:
        # ``acc`` is bound once here; the decode is not repeated per reference.
        hex_digits = F.concat(
            *[F.lpad(F.hex(acc[n]), LIMB_BITS // 4, "0") for n in reversed(limb_names)]
        )
        payload = F.unhex(F.substring(hex_digits, 1, 42))
        checksum = F.lower(F.substring(hex_digits, 43, 8))
        digest = F.sha2(F.unhex(F.sha2(payload, 256)), 256)
        leading_zeros = F.floor(F.length(F.regexp_extract(hex_digits, "^0*", 0)) / 2)
        return (
            ~acc["bad"]
            & (F.substring(digest, 1, 8) == checksum)
            & (F.length(F.regexp_extract(s, "^1*", 0)) == leading_zeros)
        )

    return F.aggregate(digits, start, add_digit, verdict)


CHECKS = {
    "luhn": luhn,
    "mod97": iban_mod97,
    "ssn": us_ssn,
    "mod11": nhs_mod11,
    "dea": dea,
    "base58": base58check,
}
