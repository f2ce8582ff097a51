"""Reproducible synthetic keys from a seeded hash of a row key."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_SEED = 42
VEHICLE_SALT = "vehicle"
CONDITION_SALT = "condition"
VEHICLE_RANGE = (1, 200)
CONDITION_RANGE = (1, 100)


def seeded_key(col: Column | str, seed: int = DEFAULT_SEED, salt: str = VEHICLE_SALT,
               lo: int = 1, hi: int = 200) -> Column:
    """A key in ``lo..hi`` drawn from the MD5 of ``'<seed>:<salt>:<value>'``.

    The first 15 hex digits of the digest (60 bits, always a non-negative
    ``bigint``) are reduced modulo the range width.  The value depends on the
    key alone, so it is the same on every run and however rows are partitioned.
    """
    c = F.col(col) if isinstance(col, str) else col
    if hi < lo:
        raise ValueError(f"empty key range {lo}..{hi}")
    digest = F.md5(F.concat(F.lit(f"{seed}:{salt}:"), c.cast("string")))
    h = F.conv(F.substring(digest, 1, 15), 16, 10).cast("bigint")
    return (F.lit(lo).cast("bigint") + h % F.lit(hi - lo + 1)).cast("bigint")
