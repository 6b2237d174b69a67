"""Shard routing by the MD5 hash of a partition key.

A stream splits the 128-bit hash space into ``n`` equal ranges; a record with
key ``k`` goes to shard ``floor(md5(k) * n / 2^128)``. The digest is read as an
unsigned big-endian integer. Spark has no 128-bit integer type, so the product
is computed exactly in base 2^32 limbs: the shard is the carry out of the top
limb of ``digest * n``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Longest partition key a stream accepts, in characters.
MAX_PARTITION_KEY_CHARS = 256


def usable_partition_key(key: Column) -> Column:
    """True when ``key`` can route a record: not NULL, not empty, at most 256 characters."""
    return F.coalesce(
        (F.length(key) > 0) & (F.length(key) <= MAX_PARTITION_KEY_CHARS), F.lit(False)
    )


def md5_shard(key: Column, n: int) -> Column:
    """Shard in ``0..n-1`` for ``key`` over ``n`` equal hash ranges; NULL for unusable keys."""
    if n < 1:
        raise ValueError("shard count must be at least 1")
    digest = F.md5(key.cast("binary"))  # 32 hex digits of the UTF-8 bytes' digest
    limbs = [F.conv(F.substring(digest, 1 + 8 * i, 8), 16, 10).cast("bigint") for i in range(4)]
    # Multiply from the least significant limb, carrying upward; n < 2^31 keeps all terms below 2^63.
    carry = F.lit(0).cast("bigint")
    for limb in reversed(limbs):
        carry = F.shiftright(limb * F.lit(n).cast("bigint") + carry, 32)
    return F.when(usable_partition_key(key), carry.cast("int"))
