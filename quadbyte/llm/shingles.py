"""TF-IDF vectors over word shingles, and their weighted MinHash signatures."""

import itertools
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quadbyte.functions.sizes import MIB
from quadbyte.llm.exchange import (
    partition_texts,
    from_binary_column,
    route_to_buckets,
    to_binary_column,
)
from quadbyte.llm.tasks import sizes_to_offsets, hash_words, splitmix64
from quadbyte.sources.arrow import byte_lengths

BLOCK_BYTES = 8 * MIB

# Weights are fixed-point integers in this unit, so their sums are exact in any order.
_WEIGHT_UNIT = 1 / 32

_GOLDEN_GAMMA = 0x9E3779B97F4A7C15
_SHINGLES_PER_BATCH = 128
_VECTORS_SCHEMA = (
    "doc_id long, digest binary, weight long, centrality double, buckets array<long>, "
    "shingles binary, weights binary"
)


class Similarity(NamedTuple):
    """Similarity threshold and LSH parameters for near-duplicate detection.

    Two texts of similarity ``s`` share no bucket with probability ``(1 - s**rows) ** bands``. With
    the defaults that is 3 in a million at the threshold, and 7 in a billion at 0.85.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    rows: int = 5


def idf(doc_freq: np.ndarray, documents: int) -> np.ndarray:
    """Return fixed-point IDF weights for document frequencies in a corpus of size ``documents``.

    The usual ``1 + ln(N / df)`` is damped by a second logarithm. A large duplicate cluster inflates
    the frequency of its own shingles, so without damping, a few edited words would outweigh all the
    text its members share.
    """
    damped_idf = 1 + np.log1p(np.log(documents / doc_freq))
    return np.rint(damped_idf / _WEIGHT_UNIT).astype(np.int64)


def count_shingles(texts: pa.Array, words: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return each text's distinct shingles as sorted 64-bit hashes, along with their counts.

    Texts are lowercased and split on whitespace. A text shorter than the shingle size, including an
    empty text, produces a single shingle.
    """
    word_lists = pc.utf8_split_whitespace(pc.utf8_trim_whitespace(pc.utf8_lower(texts)))
    encoded_words = word_lists.flatten().dictionary_encode()
    word_hashes = hash_words(encoded_words.dictionary)[encoded_words.indices.to_numpy()]
    shingle_bags = []
    for start, end in itertools.pairwise(word_lists.offsets.to_numpy().tolist()):
        width = min(words, end - start)
        shingles = np.zeros(end - start - width + 1, np.uint64)
        for offset in range(start, start + width):
            shingles *= _GOLDEN_GAMMA
            shingles += word_hashes[offset : offset + len(shingles)]
        shingle_bags.append(np.unique(shingles, return_counts=True))
    return shingle_bags


def weighted_minhash(
    shingles: np.ndarray, weights: np.ndarray, num_samples: int
) -> np.ndarray:
    """Compute a MinHash signature using improved consistent weighted sampling (Ioffe, 2010).

    Two vectors agree on a sample with probability equal to their weighted Jaccard similarity. In
    the paper's notation, each sample is a hash of the shingle with the smallest ``a`` and its ``t``.
    """
    seeds = splitmix64(shingles + splitmix64(np.arange(1, 6, dtype=np.uint64))[:, None])
    seeds = (seeds >> 32 | 1).astype(np.uint32)
    streams = (splitmix64(np.arange(6, 6 + num_samples, dtype=np.uint64)) | 1).astype(
        np.uint32
    )
    log_weights = np.log(weights).astype(np.float32)

    sample_indices = np.arange(num_samples)
    min_log_a = np.full(num_samples, np.inf, np.float32)
    signature = np.zeros(num_samples, np.uint64)
    for start in range(0, len(shingles), _SHINGLES_PER_BATCH):
        batch_slice = slice(start, start + _SHINGLES_PER_BATCH)
        u1, u2, u3, u4, beta = (_uniform(streams, seed[batch_slice]) for seed in seeds)
        r, c = -np.log(u1 * u2), -np.log(u3 * u4)
        t = np.floor(log_weights[batch_slice] / r + beta)
        log_a = np.log(c) - r * (t - beta + 1)
        argmin = log_a.argmin(axis=1)
        candidates = (
            shingles[start + argmin]
            + t[sample_indices, argmin].astype(np.uint64) * _GOLDEN_GAMMA
        )
        signature = np.where(
            log_a[sample_indices, argmin] < min_log_a, candidates, signature
        )
        min_log_a = np.minimum(min_log_a, log_a[sample_indices, argmin])
    return signature


def _uniform(streams: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """Return a pseudorandom value in the open interval (0, 1) for each sample and shingle."""
    bits = np.multiply.outer(streams, seeds) >> 8 | 1
    return bits.view(np.int32).astype(np.float32) * np.float32(2.0**-24)


def hash_lsh_bands(signature: np.ndarray, num_bands: int) -> np.ndarray:
    """Hash each signature band to an LSH bucket, salting by position to keep bands separate."""
    position_salts = splitmix64(np.arange(len(signature), dtype=np.uint64))
    return (
        splitmix64(signature ^ position_salts)
        .reshape(num_bands, -1)
        .sum(axis=1)
        .view(np.int64)
    )


def build_candidate_vectors(
    docs_df: DataFrame, similarity: Similarity, id_col: str, text_col: str
) -> DataFrame:
    """Build TF-IDF vectors and LSH buckets for documents that could have a near-duplicate.

    Document frequencies are exact. A shingle unique to one document contributes to the Jaccard
    union but never the intersection. A document is therefore pruned if its unique shingles alone
    keep it below the threshold. Otherwise they count toward its ``weight`` but are not stored.
    Identical vectors have the same ``digest``, and ``centrality`` is the mean log document
    frequency of the document's shingles.
    """
    num_docs = docs_df.count()
    blocks = partition_texts(docs_df, id_col, text_col, BLOCK_BYTES)
    num_buckets = blocks.count
    arrow_schema = to_arrow_schema(StructType.fromDDL(_VECTORS_SCHEMA))
    freq_dtype = np.min_scalar_type(num_docs).newbyteorder("<")
    num_samples = similarity.bands * similarity.rows

    def count_local_frequencies(block: pa.Table) -> pa.Table:
        shingle_bags = count_shingles(
            block["text"].combine_chunks(), similarity.shingle_words
        )
        shingles, counts = np.unique(
            np.concatenate([bag[0] for bag in shingle_bags]), return_counts=True
        )
        bucket_ids, sizes = route_to_buckets(shingles, num_buckets)
        payloads = [
            to_binary_column(shingles, sizes),
            to_binary_column(counts.astype("<u4"), sizes),
        ]
        return pa.table([bucket_ids, *payloads], ["bucket", "shingles", "counts"])

    def aggregate_frequencies(requests: pa.Table) -> pa.Table:
        _, inverse = np.unique(
            from_binary_column(requests["shingles"], "<u8"), return_inverse=True
        )
        doc_freqs = np.bincount(
            inverse, from_binary_column(requests["counts"], "<u4")
        ).astype(freq_dtype)
        packed_freqs = to_binary_column(
            doc_freqs[inverse], byte_lengths(requests["shingles"]) // 8
        )
        return requests.select(["block", "bucket"]).append_column(
            "frequencies", packed_freqs
        )

    def vectorize_block(block: pa.Table, responses: pa.Table) -> pa.Table:
        shingle_bags = count_shingles(
            block["text"].combine_chunks(), similarity.shingle_words
        )
        shingles, term_freqs = (np.concatenate(parts) for parts in zip(*shingle_bags))
        offsets = sizes_to_offsets([len(bag[0]) for bag in shingle_bags])
        _, inverse = np.unique(shingles, return_inverse=True)
        doc_freqs = from_binary_column(responses["frequencies"], freq_dtype)[inverse]
        weights = term_freqs * idf(doc_freqs, num_docs)
        is_shared = doc_freqs > 1

        total_weights = np.add.reduceat(weights, offsets[:-1])
        is_candidate = (
            np.add.reduceat(weights * is_shared, offsets[:-1]) / total_weights
            >= similarity.threshold
        )
        candidate_rows = {
            (
                block["doc_id"][row].as_py(),
                xxhash.xxh3_128_digest(b"".join(shingle_bags[row])),
            ): row
            for row in np.flatnonzero(is_candidate).tolist()
        }
        vectors = []
        for (doc_id, digest), row in candidate_rows.items():
            doc_slice = slice(offsets[row], offsets[row + 1])
            signature = weighted_minhash(
                shingles[doc_slice], weights[doc_slice], num_samples
            )
            vector = {
                "doc_id": doc_id,
                "digest": digest,
                "weight": total_weights[row],
                "centrality": np.log(doc_freqs[doc_slice], dtype=np.float64).mean(),
                "buckets": hash_lsh_bands(signature, similarity.bands),
                "shingles": shingles[doc_slice][is_shared[doc_slice]]
                .astype("<u8")
                .tobytes(),
                "weights": weights[doc_slice][is_shared[doc_slice]]
                .astype("<i8")
                .tobytes(),
            }
            vectors.append(vector)
        return pa.Table.from_pylist(vectors, arrow_schema)

    grouped_requests = blocks.ask(
        count_local_frequencies, "shingles binary, counts binary"
    )
    responses_df = grouped_requests.applyInArrow(
        aggregate_frequencies, "block int, bucket int, frequencies binary"
    )
    return blocks.receive(responses_df, vectorize_block, _VECTORS_SCHEMA).where(
        "doc_id IS NOT NULL"
    )
