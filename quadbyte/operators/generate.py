"""Generate DataFrames of uniformly distributed random unsigned 32-bit integers."""

import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quadbyte.functions.draws import DEFAULT_SALT, RANDOM_GENERATORS, md5_draw
from quadbyte.functions.sizes import (
    RECORDS_PER_GIB,
    is_valid_size,
    records_for_gib,
    require_valid_size,
)
from quadbyte.parallel.slices import distribute_slices
from quadbyte.workspace import task_count

# Default name and size of the generated file.
DEFAULT_FILE_NAME = "data.bin"
DEFAULT_SIZE_GIB = 2

_SLICE_RECORDS = 2**14


def generate_salt() -> int:
    """Generate a salt once on the driver so that task retries are deterministic."""
    return secrets.randbits(63)


def generate_u32(
    spark: SparkSession,
    n: int | None = None,
    size_gib: float = DEFAULT_SIZE_GIB,
    seed: int | None = None,
    hash: str = "xxhash64",
) -> DataFrame:
    """Generate ``n`` values, or enough to fill ``size_gib``, as rows of ``idx`` and ``value``.

    The same seed produces the same rows on any cluster. ``hash`` is ``xxhash64`` or ``md5``.
    """
    if hash not in RANDOM_GENERATORS:
        raise ValueError(
            f"hash must be one of {sorted(RANDOM_GENERATORS)}, not {hash!r}"
        )
    require_valid_size(size_gib if n is None else n)
    count = int(size_gib * RECORDS_PER_GIB) if n is None else n
    salt = F.lit(generate_salt() if seed is None else seed)
    positions = spark.range(count, numPartitions=task_count(spark)).toDF("idx")
    return positions.withColumn("value", RANDOM_GENERATORS[hash](salt, F.col("idx")))


def filter_valid_requests(requests: DataFrame) -> DataFrame:
    """Keep requests with a valid ``size_gib``, add ``records`` and default a null ``salt``."""
    return requests.filter(is_valid_size(F.col("size_gib"))).withColumns(
        {
            "records": records_for_gib(F.col("size_gib")),
            "salt": F.coalesce("salt", F.lit(DEFAULT_SALT)),
        }
    )


def generate_requested(requests: DataFrame) -> DataFrame:
    """Generate MD5-based values for each valid request, as ``request_id``, ``idx`` and ``value``.

    Requests are split into slices first, so even one very large request is spread across all tasks.
    """
    valid_requests = filter_valid_requests(requests).filter(F.col("records") > 0)
    bounds = F.lit(0).cast("long").alias("first"), F.col("records").alias("after")
    slices = distribute_slices(
        valid_requests.select("request_id", "salt", *bounds),
        "first",
        "after",
        _SLICE_RECORDS,
    )
    positions = slices.withColumn(
        "idx", F.explode(F.sequence("first", F.col("after") - 1))
    )
    value = md5_draw(F.col("salt"), F.col("idx"))
    return positions.select("request_id", "idx", value.alias("value"))
