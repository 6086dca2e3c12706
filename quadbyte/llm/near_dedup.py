"""Near-duplicate detection by weighted MinHash over TF-IDF shingles.

Consistent weighted samples are banded into LSH buckets (see ``shingles``). Documents that share a
bucket are connected by an edge if their exact weighted Jaccard similarity reaches the threshold.
Each connected component is a duplicate class.

A skewed bucket may hold much of the corpus, so its pairs are never enumerated. Identical vectors
are deduplicated first. Each member is then compared with its bucket's most central member, which
resolves a tight cluster in linear time. Finally, members outside the centre's class are compared
with all the others. Any two members of a bucket have thus been compared or are known to share a
class. Comparisons run in *tiles* of bounded size, which emit only edges that merge two classes.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quadbyte.functions.sizes import MIB
from quadbyte.llm.columns import unwrap_row, wrap_row
from quadbyte.llm.components import connected_components
from quadbyte.llm.exchange import from_binary_column
from quadbyte.llm.shingles import Similarity, build_candidate_vectors
from quadbyte.llm.tasks import sizes_to_offsets
from quadbyte.parallel.joins import LookupTable
from quadbyte.sources.arrow import byte_lengths
from quadbyte.workspace import (
    materialize_with_metrics,
    materialize_narrow,
    write_scratch_table,
)

# A tile holds about this many bytes of query vectors, and as many of candidate vectors.
TILE_BYTES = 8 * MIB

# Per-document overhead in a tile, excluding its vector.
_BUCKET_MEMBER_BYTES = 1024


def mark_near_duplicates(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return ``doc_id, class_id, kept`` for every row; ``class_id`` is the class's smallest id.

    Full texts are compared, ignoring case and whitespace. Null and blank texts are all duplicates
    of each other, and a text shorter than a shingle matches only its exact duplicates. Rows with
    the same integer id are treated as one document. A row with a null id has no class and is kept.
    Other columns are ignored, and empty input returns an empty DataFrame.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"))
    marked = _find_duplicate_classes(docs, similarity, id_col, text_col).join_to(
        rows, "left", hot_keys=False
    )
    class_id = F.coalesce("class_id", "doc_id")
    return marked.select(
        "doc_id", class_id.alias("class_id"), F.isnull("class_id").alias("kept")
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the input rows that :func:`mark_near_duplicates` marks as kept, unchanged."""
    rows = docs.select(wrap_row(), F.col(id_col).cast("long").alias("doc_id"))
    duplicates = _find_duplicate_classes(docs, similarity, id_col, text_col)
    return unwrap_row(duplicates.join_to(rows, "anti", hot_keys=False))


def _find_duplicate_classes(
    docs: DataFrame, similarity: Similarity, id_col: str, text_col: str
) -> LookupTable:
    """Map each ``doc_id`` to its ``class_id``, omitting the smallest id in each class."""
    if not 0 < similarity.threshold <= 1 or min(similarity[1:]) < 1:
        raise ValueError(
            f"{similarity} needs a threshold in (0, 1] and positive counts"
        )
    vectors = write_scratch_table(
        build_candidate_vectors(docs, similarity, id_col, text_col), "vectors"
    )

    row_bytes = F.length("shingles").cast("long") * 2 + _BUCKET_MEMBER_BYTES
    unique_docs = vectors.groupBy(
        "digest", "buckets", "centrality", row_bytes.alias("bytes")
    )
    unique_docs = materialize_narrow(unique_docs.agg(F.min("doc_id").alias("doc_id")))
    canonical_ids = LookupTable(
        unique_docs.select("digest", F.col("doc_id").alias("class_id")), ["digest"]
    )
    edges = canonical_ids.join_to(vectors.select("digest", "doc_id")).drop("digest")

    members = _bucket_members(unique_docs)
    is_centre = F.col("class_id") == F.col("centre")
    classes = connected_components(
        _compare_candidates(members, is_centre, vectors, similarity.threshold)
    )
    class_mapping = LookupTable(classes.toDF("old", "new"), ["old"], stored=True)
    edges = _remap_classes(edges, "class_id", class_mapping)

    members = _remap_classes(
        _remap_classes(members, "class_id", class_mapping), "centre", class_mapping
    )
    members, (num_unmatched,) = materialize_with_metrics(
        members, F.count_if(~is_centre)
    )
    if num_unmatched:
        edges = edges.union(
            _compare_candidates(members, ~is_centre, vectors, similarity.threshold)
        )
    return LookupTable(connected_components(edges), ["doc_id"], stored=True)


def _bucket_members(unique_docs: DataFrame) -> DataFrame:
    """Return one row per member of each non-singleton bucket, with the bucket's size and centre."""
    members = unique_docs.select(
        "doc_id", "centrality", "bytes", F.explode("buckets").alias("bucket")
    )
    centre = F.max(F.struct("centrality", "doc_id"))["doc_id"]
    buckets = members.groupBy("bucket").agg(
        F.count("*").alias("size"), centre.alias("centre")
    )
    members = LookupTable(buckets.filter("size > 1"), ["bucket"]).join_to(
        members.drop("centrality")
    )
    return materialize_narrow(members).withColumn("class_id", F.col("doc_id"))


def _remap_classes(
    rows: DataFrame, class_col: str, class_mapping: LookupTable
) -> DataFrame:
    """Replace each class id in ``class_col`` with the id of the class it was merged into."""
    joined = class_mapping.join_to(rows.withColumn("old", F.col(class_col)), "left")
    return joined.withColumn(class_col, F.coalesce("new", "old")).drop("old", "new")


def _split_groups_by_load(rows: DataFrame, group: str, row_bytes: Column) -> DataFrame:
    """Salt oversized groups, adding each group's number of ``parts`` and each row's ``part``."""
    rows = materialize_narrow(rows)
    part_counts = rows.groupBy(group).agg(
        F.ceil(F.sum(row_bytes) / TILE_BYTES).alias("parts")
    )
    rows = (
        LookupTable(part_counts.filter("parts > 1"), [group])
        .join_to(rows, "left")
        .fillna({"parts": 1})
    )
    return rows.withColumn("part", F.pmod(F.xxhash64(group, "doc_id"), F.col("parts")))


def _compare_candidates(
    members: DataFrame, is_query: Column, vectors: DataFrame, threshold: float
) -> DataFrame:
    """Compare each bucket's query documents with its ``members`` in other classes.

    Queries (``is_host``) whose largest buckets have the same centre share a block (``home``), so
    each candidate vector is shuffled once per block rather than once per query. A block with many
    candidates is split into several tiles, with its queries replicated to each.
    """
    anchor = F.max(F.struct("size", "centre"))["centre"].alias("anchor")
    blocks = members.groupBy("doc_id", "bytes").agg(
        anchor, F.bool_or(is_query).alias("hosts")
    )
    blocks = _split_groups_by_load(blocks.filter("hosts"), "anchor", F.col("bytes"))
    blocks = blocks.select("doc_id", F.xxhash64("anchor", "part").alias("home"))
    queries = LookupTable(blocks, ["doc_id"]).join_to(
        members.filter(is_query), hot_keys=False
    )

    bucket_blocks = queries.groupBy("bucket", "home").agg(
        F.min("class_id").alias("first_class"), F.max("class_id").alias("last_class")
    )
    candidates = LookupTable(bucket_blocks, ["bucket"]).join_to(members)
    candidates = candidates.filter("class_id != first_class OR class_id != last_class")

    assignment_cols = ["home", "doc_id", "class_id", "bytes"]
    assignments = queries.select(*assignment_cols, F.lit(True).alias("is_host"))
    assignments = assignments.union(
        candidates.select(*assignment_cols, F.lit(False))
    ).groupBy(*assignment_cols)
    assignments = assignments.agg(F.bool_or("is_host").alias("is_host"))
    assignments = _split_groups_by_load(
        assignments, "home", F.when(~F.col("is_host"), F.col("bytes"))
    )
    tiles = F.when(F.col("is_host"), F.sequence(F.lit(0), F.col("parts") - 1))
    assignments = assignments.withColumn(
        "tile", F.explode(tiles.otherwise(F.array("part")))
    )

    def verify_candidates(tile: pa.Table) -> pa.Table:
        return _find_spanning_edges(tile, threshold)

    assignments = LookupTable(
        assignments.select("home", "tile", "doc_id", "class_id", "is_host"), ["doc_id"]
    )
    tiled_vectors = assignments.join_to(
        vectors.drop("digest", "centrality"), hot_keys=False
    )
    return tiled_vectors.groupBy("home", "tile").applyInArrow(
        verify_candidates, "old long, new long"
    )


def _find_spanning_edges(tile: pa.Table, threshold: float) -> pa.Table:
    """Return an edge from each class in a tile to the smallest class connected to it.

    Each query is compared with the rows that share a bucket with it and are not yet in its class.
    """
    class_ids = tile["class_id"].to_numpy()
    unique_ids, first_indices, labels = np.unique(
        class_ids, return_index=True, return_inverse=True
    )
    buckets = (
        tile["buckets"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(len(tile), -1)
        .T.copy()
    )
    total_weights = tile["weight"].to_numpy()
    is_query = tile["is_host"].to_numpy()
    shingles, shingle_indices = np.unique(
        from_binary_column(tile["shingles"], "<u8"), return_inverse=True
    )
    weights = from_binary_column(tile["weights"], "<i8")
    sizes = byte_lengths(tile["shingles"]) // 8
    offsets = sizes_to_offsets(sizes)
    shared_weights = np.add.reduceat(weights, offsets[:-1])

    # Queries are replicated to all tiles of a block, so compare them to each other only in tile 0.
    pending = ~is_query | (tile["tile"][0].as_py() == 0)
    dense_query = np.zeros(len(shingles), np.int64)
    for query in np.flatnonzero(is_query).tolist():
        pending[query] = False
        max_overlap = np.minimum(shared_weights, shared_weights[query])
        eligible = pending & (labels != labels[query])
        eligible &= (
            max_overlap / (total_weights + total_weights[query] - max_overlap)
            >= threshold
        )
        candidates = np.flatnonzero(
            eligible & (buckets == buckets[:, [query]]).any(axis=0)
        )
        if not len(candidates):
            continue

        query_slice = slice(offsets[query], offsets[query + 1])
        bounds = sizes_to_offsets(sizes[candidates])
        entries = np.arange(bounds[-1]) + np.repeat(
            offsets[candidates] - bounds[:-1], sizes[candidates]
        )
        dense_query[shingle_indices[query_slice]] = weights[query_slice]
        overlap = np.add.reduceat(
            np.minimum(dense_query[shingle_indices[entries]], weights[entries]),
            bounds[:-1],
        )
        dense_query[shingle_indices[query_slice]] = 0

        matches = candidates[
            overlap / (total_weights[candidates] + total_weights[query] - overlap)
            >= threshold
        ]
        merged_labels = np.append(labels[matches], labels[query])
        labels[np.isin(labels, merged_labels)] = merged_labels.min()
    root_ids = unique_ids[labels[first_indices]]
    return pa.table({"old": unique_ids, "new": root_ids}).filter(unique_ids != root_ids)
