"""Reproducible pseudo-random draws from column values.

A draw hashes ``seed:purpose:key`` with MD5 and reads the first 32 bits, so the same
row gets the same value under any partitioning and in any engine that has MD5.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters of generated ids: lower case, upper case, then digits.
ID_ALPHABET = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789"

_TWO_POW_32 = 4294967296.0


def _digest(seed: int, purpose: str, key: Column) -> Column:
    return F.md5(F.concat_ws(":", F.lit(str(seed)), F.lit(purpose), key.cast("string")))


def draw_u32(seed: int, purpose: str, key: Column) -> Column:
    """A whole number in [0, 2^32) drawn from ``key``."""
    return F.conv(F.substring(_digest(seed, purpose, key), 1, 8), 16, 10).cast("bigint")


def draw_unit(seed: int, purpose: str, key: Column) -> Column:
    """A double in [0, 1) drawn from ``key``."""
    return draw_u32(seed, purpose, key) / F.lit(_TWO_POW_32)


def draw_id(seed: int, purpose: str, key: Column, prefix: str, length: int = 8) -> Column:
    """``prefix-`` and ``length`` characters of ``ID_ALPHABET`` drawn from ``key``.

    Each character uses 16 bits of a digest; up to 8 characters come from one MD5
    digest and longer ids chain further digests.
    """
    chars = []
    for i in range(length):
        block, slot = divmod(i, 8)
        digest = _digest(seed, f"{purpose}#{block}", key)
        word = F.conv(F.substring(digest, slot * 4 + 1, 4), 16, 10).cast("int")
        chars.append(F.substring(F.lit(ID_ALPHABET), F.pmod(word, F.lit(62)) + 1, 1))
    return F.concat(F.lit(prefix + "-"), *chars)
