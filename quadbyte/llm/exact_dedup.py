"""Exact deduplication by a tree merge of sorted digest runs, using only DataFrame functions.

Rows are hash-partitioned across the nodes of a binomial tree, and each node sorts its digests into
runs. In each round, a parent merges its children's runs and keeps one entry per distinct text: the
smallest id and the row count. Run size is therefore independent of the number of duplicates. The
digest space is split into partitions (the ``lane`` column), each with its own tree, which keeps
runs short and gives the final round one root per lane.

To guard against SHA-256 collisions, entries with equal digests are merged only if their lengths
and an independent checksum also match.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quadbyte.llm.columns import unwrap_row, wrap_row
from quadbyte.parallel.joins import LookupTable
from quadbyte.workspace import materialize, materialize_with_metrics, task_count

# Radix-4 binomial tree: each round merges four runs, so two rounds cover sixteen nodes.
RADIX = 4
MERGE_ROUNDS = 2

# Target average number of entries per lane after the final merge.
LANE_ENTRIES = 1024

_FINGERPRINT_COLUMNS = ["digest", "size", "checksum"]


def mark_exact_duplicates(
    docs: DataFrame,
    keep: str = "smallest",
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return ``doc_id, keep_id, group_size, kept, text_sha256`` for every row.

    Texts are compared byte for byte, with null treated as empty. Each duplicate group keeps the
    row with the ``"smallest"`` or ``"largest"`` integer id, with null ids ranked last. Rows with
    the same id and text are all counted and get the same ``kept`` flag. Other columns are ignored,
    and empty input gives empty output.
    """
    fingerprints = docs.select(*_build_fingerprint(id_col, text_col))
    fingerprints, (num_rows,) = materialize_with_metrics(fingerprints, F.count("*"))
    return _with_dedup_flags(
        fingerprints, _find_duplicate_groups(fingerprints, num_rows, keep)
    ).select(
        "doc_id",
        "keep_id",
        "group_size",
        "kept",
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_exact_duplicates(
    docs: DataFrame,
    keep: str = "smallest",
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return one full row per distinct text, chosen as in :func:`mark_exact_duplicates`.

    If several rows have the same id and text, only one is kept.
    """
    fingerprints = materialize(docs.select(*_build_fingerprint(id_col, text_col)))
    num_rows, num_ids = fingerprints.agg(
        F.count("*"), F.count_distinct("doc_id")
    ).first()
    wrapped = docs.select(wrap_row(), *_build_fingerprint(id_col, text_col))
    deduped = _with_dedup_flags(
        wrapped, _find_duplicate_groups(fingerprints, num_rows, keep)
    ).filter("kept")
    return unwrap_row(
        deduped if num_ids == num_rows else deduped.dropDuplicates(_FINGERPRINT_COLUMNS)
    )


def _digest(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256))


def _build_fingerprint(id_col: str, text_col: str) -> list[Column]:
    text = F.coalesce(F.col(text_col), F.lit(""))
    return [
        F.col(id_col).cast("long").alias("doc_id"),
        _digest(text).alias("digest"),
        F.octet_length(text).alias("size"),
        F.xxhash64(text).alias("checksum"),
    ]


def _find_duplicate_groups(
    fingerprints: DataFrame, rows: int, keep: str
) -> LookupTable:
    """Build a lookup of ``keep_id`` and ``group_size`` for each duplicated fingerprint."""
    if keep not in ("smallest", "largest"):
        raise ValueError(f"keep must be 'smallest' or 'largest', not {keep!r}")

    # Inverting all bits reverses the id order, so the merge can always keep the minimum.
    xor_mask = F.lit(0 if keep == "smallest" else -1)
    doc_id = F.col("doc_id")
    sort_key = F.struct(
        doc_id.isNull().alias("unnamed"), doc_id.bitwiseXOR(xor_mask).alias("id")
    )

    num_lanes = max(task_count(fingerprints.sparkSession), rows // LANE_ENTRIES)
    runs = _build_sorted_runs(fingerprints, sort_key, num_lanes)
    for _ in range(MERGE_ROUNDS):
        runs = _merge_round(runs)

    groups = runs.select(F.inline("run")).filter("copies > 1")
    groups = groups.select(
        "identity.*",
        F.col("claim.id").bitwiseXOR(xor_mask).alias("keep_id"),
        F.col("copies").alias("group_size"),
    )
    return LookupTable(groups, _FINGERPRINT_COLUMNS)


def _build_sorted_runs(
    fingerprints: DataFrame, sort_key: Column, num_lanes: int
) -> DataFrame:
    """Build one sorted run per node and lane, pre-aggregating duplicates before the shuffle."""
    entries = fingerprints.groupBy(
        F.struct(*_FINGERPRINT_COLUMNS).alias("identity"),
        F.pmod(F.xxhash64("doc_id"), F.lit(RADIX**MERGE_ROUNDS)).alias("node"),
    ).agg(F.min(sort_key).alias("claim"), F.count("*").alias("copies"))
    lane = F.pmod(F.xxhash64("identity.digest"), F.lit(num_lanes)).alias("lane")
    run = F.sort_array(F.collect_list(F.struct("identity", "claim", "copies")))
    return entries.groupBy(lane, "node").agg(run.alias("run"))


def _merge_round(runs: DataFrame) -> DataFrame:
    """Merge each group of ``RADIX`` adjacent runs in a lane into one run at their parent node."""
    parent = F.expr(f"node div {RADIX}").alias("node")
    merged_runs = runs.groupBy("lane", parent).agg(
        F.sort_array(F.flatten(F.collect_list("run"))).alias("merged")
    )

    # A text occurs at most once per run. After sorting, its entries are adjacent, best id first.
    def deduplicate_entry(entry: Column, idx: Column) -> Column:
        def get_match_count(offset: int) -> Column:
            neighbor = F.get("merged", idx + offset)
            return F.when(
                neighbor.identity == entry.identity, neighbor.copies
            ).otherwise(0)

        total = sum(
            (get_match_count(offset) for offset in range(1, RADIX)), entry.copies
        )
        return F.when(get_match_count(-1) == 0, entry.withField("copies", total))

    run = F.array_compact(F.transform("merged", deduplicate_entry))
    return merged_runs.select("lane", "node", run.alias("run"))


def _with_dedup_flags(fingerprints: DataFrame, groups: LookupTable) -> DataFrame:
    is_unique = F.col("group_size").isNull()
    keep_id = F.when(is_unique, F.col("doc_id")).otherwise(F.col("keep_id"))
    return groups.join_to(fingerprints, "left").withColumns(
        {
            "keep_id": keep_id,
            "group_size": F.coalesce("group_size", F.lit(1)),
            "kept": keep_id.eqNullSafe(F.col("doc_id")),
        }
    )
