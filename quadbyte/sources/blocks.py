"""Packed files that arrive as a table of numbered blocks.

A file consists of its deduplicated payloads concatenated in ``block_no`` order. Blocks vary in
length, so a block's byte offset is a prefix sum, and a record may span several blocks.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from quadbyte.functions.codec import RECORD_BYTES
from quadbyte.functions.sizes import MIB, records_for_bytes
from quadbyte.parallel.joins import LookupTable
from quadbyte.parallel.prefix import (
    KEY_TOTAL,
    MAX,
    SUM,
    BucketedRows,
    PrefixAggregate,
    bucket_by_position,
    with_prefix_aggregates,
)

# Files are partitioned into segments of 2**SEGMENT_BITS consecutive blocks, or fewer if any
# segment would otherwise exceed SEGMENT_BYTES.
SEGMENT_BITS = 11
SEGMENT_BYTES = 64 * MIB

# Duplicates may inflate a segment to this multiple of its block limit before they are dropped
# in a separate shuffle.
_MAX_EXPANSION_FACTOR = 2

_TAIL_BYTES = RECORD_BYTES - 1


def _tail(*parts: Column) -> Column:
    """Return the last three bytes of the concatenated ``parts``, or null if all are empty or null."""
    joined = F.concat(*(F.coalesce(part, F.lit(b"")) for part in parts))
    return F.nullif(F.substring(joined, -_TAIL_BYTES, _TAIL_BYTES), F.lit(b""))


def _preceding_tail(name: str, window: WindowSpec) -> Column:
    offsets = range(_TAIL_BYTES, 0, -1)
    return _tail(
        *(
            F.expr(f"lag({name}, {offset}) IGNORE NULLS").over(window)
            for offset in offsets
        )
    )


# The three bytes preceding a block: the most a record can carry over from earlier blocks.
_TAIL = PrefixAggregate(
    total=lambda name, order: _tail(
        F.expr(f"listagg({name}) WITHIN GROUP (ORDER BY {order[0]})")
    ),
    before=_preceding_tail,
    combine=_tail,
)

# The per-file maximum, propagated to every block of the file.
_KEY_MAX = KEY_TOTAL._replace(
    total=MAX.total,
    before=lambda name, window: F.max(name).over(
        window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    ),
)


def exceeds_segment_limit(row_count: Column, size_bytes: Column) -> Column:
    """Return whether the row count or total payload size exceeds the limit for one segment."""
    return (row_count > 2**SEGMENT_BITS) | (size_bytes > SEGMENT_BYTES)


def _segments(
    blocks: DataFrame, bits: int, may_be_long: Column | None = None
) -> BucketedRows:
    """Partition blocks by segment and deduplicate them, shuffling the payloads once.

    An initial pass collects statistics without shuffling payloads. It determines whether large
    blocks require shorter segments, how many segment levels the longest file needs, and whether
    duplicates would skew a task. If they would, they are dropped map-side in one extra shuffle.
    """
    block_no = F.col("block_no")
    size = F.length("payload").cast("long")
    candidates = blocks if may_be_long is None else blocks.filter(may_be_long)
    segment_stats = candidates.groupBy("file_id", F.shiftright(block_no, bits)).agg(
        F.min(block_no).alias("low"),
        F.max(block_no).alias("high"),
        F.count("*").alias("rows"),
        F.least(F.sum(size), F.max(size) * 2**bits).alias("bytes"),
        F.max(size).alias("longest"),
    )
    max_exprs = (F.zeroifnull(F.max(name)) for name in ("rows", "bytes", "longest"))
    low, high, max_rows, max_segment_bytes, max_block_bytes = segment_stats.agg(
        F.min("low"), F.max("high"), *max_exprs
    ).first()
    if bits and max_segment_bytes > SEGMENT_BYTES:
        return _segments(
            blocks,
            max((SEGMENT_BYTES // max_block_bytes).bit_length() - 1, 0),
            may_be_long,
        )

    rows = blocks.select(
        "file_id",
        "block_no",
        "payload",
        F.length("payload").cast("long").alias("block_bytes"),
        _tail(F.col("payload")).alias("tail"),
    )
    if max_rows > _MAX_EXPANSION_FACTOR * 2**bits:
        rows = rows.dropDuplicates(["file_id", "block_no"])

    segments = bucket_by_position(
        rows, ["file_id"], "block_no", bits, (low, high), SEGMENT_BITS
    )
    is_duplicate = (
        F.lag("block_no").over(segments.window()).eqNullSafe(F.col("block_no"))
    )
    deduplicated = segments.rows.withColumn("is_copy", is_duplicate).filter(
        ~F.col("is_copy")
    )
    return segments._replace(rows=deduplicated.drop("is_copy"))


def _file_columns(files: DataFrame | None) -> list[str]:
    return ["file_id"] if files is None else files.columns


def compute_block_offsets(
    blocks: DataFrame, files: DataFrame | None = None, segment_bits: int = SEGMENT_BITS
) -> DataFrame:
    """Return each distinct block as ``file_id``, ``start_byte`` in its file, and ``data``.

    ``files``, with one row per ``file_id``, selects the files to read and adds its other columns.
    """
    with_offsets = with_prefix_aggregates(
        _segments(blocks, segment_bits), files, start_byte=(SUM, "block_bytes")
    )
    return with_offsets.select(
        *_file_columns(files), "start_byte", F.col("payload").alias("data")
    )


def block_spans(
    blocks: DataFrame,
    files: DataFrame | None = None,
    segment_bits: int = SEGMENT_BITS,
    gapless: bool = False,
    may_be_long: Column | None = None,
) -> DataFrame:
    """Return the files' complete records as spans keyed by ``file_id``.

    A record belongs to the block in which it ends, and trailing fragments are dropped. Every file
    has at least one span, possibly empty, and each span includes its file's ``size_bytes``.
    ``files``, with one row per ``file_id``, selects the files to read and adds its other columns.

    ``gapless`` excludes files that are missing a block between 0 and their highest ``block_no``.
    ``may_be_long`` is a predicate on ``blocks`` matching files that may exceed one segment. The
    caller guarantees that all other files fit, so the segment sizing pass skips their payloads.
    """
    compute_offsets = (
        _compute_gapless_record_offsets if gapless else _compute_record_offsets
    )
    with_offsets = compute_offsets(_segments(blocks, segment_bits, may_be_long), files)
    return with_offsets.select(
        *_file_columns(files), "size_bytes", "first_idx", _record_aligned_data()
    )


def locate_block_records(blocks: DataFrame) -> DataFrame:
    """Return each block's record range, as in :func:`block_spans`, without shuffling payloads.

    ``lead`` holds the bytes of a block's first record that carry over from earlier blocks. Filter
    these small metadata rows, then call :func:`fetch_spans` to load only those blocks' records.
    """
    return _compute_record_offsets(_segments(blocks, SEGMENT_BITS), None).select(
        "file_id", "block_no", "size_bytes", "first_idx", "record_count", "lead"
    )


def fetch_spans(blocks: DataFrame, places: DataFrame) -> DataFrame:
    """Add ``data`` to rows from :func:`locate_block_records`.

    A block referenced by several rows is shuffled only once.
    """
    join_keys = ["file_id", "block_no"]
    lookup = LookupTable(places, join_keys)
    payloads = blocks.select(*join_keys, "payload")
    if lookup.is_small:
        payloads = lookup.join_to(payloads, "semi")
    joined = lookup.rows.join(
        payloads.dropDuplicates(join_keys).hint("merge"), join_keys
    )
    return joined.select(*places.columns, _record_aligned_data())


def _compute_record_offsets(
    segments: BucketedRows, files: DataFrame | None, **more: tuple[PrefixAggregate, str]
) -> DataFrame:
    with_offsets = with_prefix_aggregates(
        segments,
        files,
        start_byte=(SUM, "block_bytes"),
        size_bytes=(KEY_TOTAL, "block_bytes"),
        earlier_bytes=(_TAIL, "tail"),
        **more,
    )
    carry_bytes = (F.col("start_byte") % RECORD_BYTES).cast("int")
    return with_offsets.withColumns(
        {
            "first_idx": records_for_bytes(F.col("start_byte")),
            "record_count": records_for_bytes(carry_bytes + F.col("block_bytes")),
            "lead": F.coalesce(
                F.substring("earlier_bytes", -carry_bytes, carry_bytes), F.lit(b"")
            ),
        }
    )


def _compute_gapless_record_offsets(
    segments: BucketedRows, files: DataFrame | None
) -> DataFrame:
    with_counter = segments._replace(rows=segments.rows.withColumn("one", F.lit(1)))
    with_offsets = _compute_record_offsets(
        with_counter,
        files,
        block_count=(KEY_TOTAL, "one"),
        highest_block=(_KEY_MAX, "block_no"),
    )
    return with_offsets.filter(F.col("block_count") > F.col("highest_block"))


def _record_aligned_data() -> Column:
    length = (F.col("record_count") * RECORD_BYTES).cast("int")
    return F.substring(F.concat("lead", "payload"), 1, length).alias("data")


def selected_block_spans(blocks: DataFrame, file_ids: DataFrame) -> DataFrame:
    """Return spans for a small subset of files, filtering before the shuffle when possible."""
    lookup = LookupTable(file_ids, ["file_id"])
    if lookup.is_small:
        return block_spans(lookup.join_to(blocks, "semi"))
    return block_spans(blocks, lookup.rows)


def distinct_blocks(blocks: DataFrame) -> DataFrame:
    """Return ``block_bytes``, ``is_last`` and the number of ``copies`` for each distinct block."""
    return blocks.groupBy("file_id", "block_no").agg(
        F.max(F.length("payload")).alias("block_bytes"),
        F.bool_or("is_last").alias("is_last"),
        F.count("*").alias("copies"),
    )


def block_file_sizes(blocks: DataFrame) -> DataFrame:
    """Return each file's ``size_bytes`` without shuffling any payload."""
    return (
        distinct_blocks(blocks)
        .groupBy("file_id")
        .agg(F.sum("block_bytes").alias("size_bytes"))
    )
