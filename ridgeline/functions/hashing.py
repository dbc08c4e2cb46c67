"""Seeded hashes of row keys, for splits and samples that never depend on
partitioning or on the order rows arrive in.

The hash of a key is the first 15 hex digits of ``md5('<seed>:<key>')`` read
as a non-negative 60-bit integer. It is computed by Spark's built-in ``md5``
and ``conv`` (JVM side, no Python), and any SQL engine with ``md5`` can
reproduce it, which makes splits checkable from outside Spark.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HASH_HEX_DIGITS = 15
HASH_RANGE = float(16 ** HASH_HEX_DIGITS)


def _key_text(seed: int | str, keys: list[Column | str]) -> Column:
    parts = [F.lit(str(seed))]
    for key in keys:
        c = F.col(key) if isinstance(key, str) else key
        parts.append(F.coalesce(c.cast("string"), F.lit("")))
    return F.concat_ws(":", *parts)


def seeded_hash(seed: int | str, *keys: Column | str) -> Column:
    """A 60-bit non-negative long determined only by the seed and the key values."""
    digest = F.md5(_key_text(seed, list(keys)))
    return F.conv(F.substring(digest, 1, HASH_HEX_DIGITS), 16, 10).cast("long")


def seeded_unit(seed: int | str, *keys: Column | str) -> Column:
    """A number in [0, 1) determined only by the seed and the key values."""
    return seeded_hash(seed, *keys).cast("double") / F.lit(HASH_RANGE)
