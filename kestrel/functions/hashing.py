"""Hashing expressions: feature buckets and reproducible split values.

``term_bucket`` is Spark's built-in ``hash`` (32-bit MurmurHash3, x86 variant,
seed 42, trailing bytes mixed one by one as sign-extended blocks) reduced to a
non-negative bucket.  It is the same hash the RDD-era ``mllib`` hasher applies
to each term, so bucket numbers agree with models trained that way.

``split_value`` maps a key to [0, 1) from the first 32 bits of an MD5 digest.
It depends only on the key, never on partitioning or row order, which a seeded
``randomSplit`` cannot promise.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_BUCKETS = 15000


def term_bucket(token: Column | str, buckets: int = DEFAULT_BUCKETS) -> Column:
    token = F.col(token) if isinstance(token, str) else token
    return F.pmod(F.hash(token), F.lit(buckets)).cast("int")


def split_value(key: Column | str, seed: int) -> Column:
    """u = first eight hex digits of md5('<seed>:<key>') as an unsigned integer / 2^32."""
    key = F.col(key) if isinstance(key, str) else key
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") / F.lit(4294967296.0)
