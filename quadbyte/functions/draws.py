"""Deterministic uniform random values derived from a salt and an index.

Unlike ``rand(seed)``, these generators do not depend on partitioning, so their output is
reproducible across clusters and task retries.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from quadbyte.functions.codec import U32_MAX

DEFAULT_SALT = 42


def md5_draw(salt: Column, idx: Column) -> Column:
    """Return the first 32 bits of the MD5 of ``<salt>:<idx>``; reproducible outside Spark."""
    digest = F.md5(F.concat_ws(":", salt.cast("string"), idx.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("long")


def xxhash64_draw(salt: Column, idx: Column) -> Column:
    """Return the low 32 bits of Spark's xxHash64 of the index and salt; much cheaper than MD5."""
    return F.xxhash64(idx.cast("long"), salt.cast("long")).bitwiseAND(U32_MAX)


RANDOM_GENERATORS = {"md5": md5_draw, "xxhash64": xxhash64_draw}
