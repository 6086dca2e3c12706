"""Many-to-one joins that tolerate heavy key skew on the "many" side."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType

from quadbyte.functions.sizes import MIB
from quadbyte.workspace import materialize_with_metrics, task_count

BROADCAST_LIMIT_BYTES = 32 * MIB

# Conservative size estimate for one field of a row in a broadcast hash table.
_FIELD_BYTES = 24
_MAX_SALTS = 1024


def salted_join(
    many: DataFrame, one: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on salted keys to distribute each key's rows in ``many`` across tasks.

    Rows of ``one`` are replicated only for the salts that occur with their key, so rare keys are
    not inflated and unmatched ones are dropped early. ``how`` may be inner, left, semi or anti.
    Neither side is broadcast, since Spark cannot estimate the size of rows generated in tasks.
    """
    num_salts = min(task_count(many.sparkSession), _MAX_SALTS)
    hashable_cols = [
        F.col(name).cast("string") if "map<" in dtype else name
        for name, dtype in many.dtypes
    ]
    salted = many.withColumn(
        "_salt", F.pmod(F.xxhash64(*hashable_cols), F.lit(num_salts))
    )
    replicated = one.hint("merge").join(
        salted.select(*keys, "_salt").distinct(), list(keys)
    )
    return salted.join(replicated.hint("merge"), [*keys, "_salt"], how).drop("_salt")


class LookupTable:
    """The "one" side of a join, materialized and measured to choose a join strategy by size.

    String and binary columns are measured; all other columns must be small and fixed-width.
    Set ``stored`` to skip materialization when the rows are already cheap to re-read.
    """

    def __init__(self, rows: DataFrame, keys: Sequence[str], stored: bool = False):
        self.keys = list(keys)
        row_bytes = F.lit(_FIELD_BYTES * len(rows.columns)).cast("long")
        for field in rows.schema:
            if isinstance(field.dataType, (StringType, BinaryType)):
                row_bytes += F.coalesce(F.octet_length(field.name), F.lit(0))
        total_bytes = F.coalesce(F.sum(row_bytes), F.lit(0))
        if stored:
            self.rows, (self.size_bytes,) = rows, rows.agg(total_bytes).first()
        else:
            self.rows, (self.size_bytes,) = materialize_with_metrics(rows, total_bytes)

    @property
    def is_empty(self) -> bool:
        """Whether the table has no rows."""
        return self.size_bytes == 0

    @property
    def is_small(self) -> bool:
        """Whether the table is small enough to broadcast."""
        return self.size_bytes <= BROADCAST_LIMIT_BYTES

    def join_to(
        self, many: DataFrame, how: str = "inner", hot_keys: bool = True
    ) -> DataFrame:
        """Join to ``many`` with a broadcast join if this table is small, otherwise a salted join.

        Salting reads ``many`` twice, so ``hot_keys=False`` replaces it with a sort-merge join.
        """
        if self.is_small:
            return many.join(F.broadcast(self.rows), self.keys, how)
        if hot_keys:
            return salted_join(many, self.rows, self.keys, how)
        return many.join(self.rows.hint("merge"), self.keys, how)
