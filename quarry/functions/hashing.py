"""Deterministic hashes for keys and seeded sampling.

A sample drawn with ``rand(seed)`` depends on how rows fall into partitions,
so it changes when the cluster or the file layout changes. These draws hash
the row's key with the seed instead, so the same key and seed always give the
same number on any cluster.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_32 = 4294967296.0


def seeded_uniform(key: str | Column, seed: int) -> Column:
    """A number in [0, 1) from the first 32 bits of ``md5(seed ':' key)``."""
    k = (F.col(key) if isinstance(key, str) else key).cast("string")
    digest = F.md5(F.concat_ws(":", F.lit(str(seed)), k))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") / F.lit(_TWO_32)


def md5_of_long(col: str | Column) -> Column:
    """MD5 of a long's 8-byte big-endian two's-complement form, as 32 hex digits."""
    c = F.col(col) if isinstance(col, str) else col
    return F.md5(F.unhex(F.lpad(F.hex(c.cast("long")), 16, "0")))


def md5_of_columns(*cols: str | Column) -> Column:
    """MD5 over several columns joined by an unprintable separator; NULL kept distinct."""
    parts = [F.coalesce((F.col(c) if isinstance(c, str) else c).cast("string"), F.lit("\u0000")) for c in cols]
    return F.md5(F.concat_ws("\u0001", *parts))
