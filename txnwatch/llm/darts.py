"""DartMinHash sketches (Christiani, 2020) and exact text similarity, implemented as Arrow UDFs.

Each text is represented as a weighted set of lowercased word shingles, with occurrence counts as
weights. Similarity is the weighted Jaccard index of these sets. A text shorter than the shingle
width is padded to a single shingle, so all texts without words are considered identical.

For each shingle, hashing deterministically generates points ("darts" in the paper) in the
weight-rank plane. A dart hits a text if it falls within the text's weight for that shingle. Hits
are hashed to signature positions, and each position keeps the dart with the lowest rank. The
probability that two signatures match at a position equals the similarity of the texts. Computing a
signature of length k for n shingles costs O(n + k log k) instead of O(nk).
"""

from math import exp, factorial, log

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from txnwatch.llm.batches import (
    TokenizedTexts,
    map_chunks,
    expand_group_indices,
    hash_ngrams,
    pack_keys,
    list_array,
    mix,
    struct_array,
    unpack_keys,
)
from txnwatch.llm.expressions import sanitize_utf8

# Poisson(1) lookup table for the number of darts in a unit area, indexed by 16 bits of its hash.
_POISSON_DART_COUNTS = np.searchsorted(
    np.cumsum([exp(-1) / factorial(k) for k in range(12)]),
    (np.arange(1 << 16) + 0.5) / (1 << 16),
).astype(np.int8)


class WeightedShingleSets:
    """Distinct shingles and their weights for a chunk of texts, sorted by text index."""

    def __init__(self, chunk: pa.Array, width: int):
        texts = TokenizedTexts(pc.utf8_lower(chunk))
        lengths = np.maximum(texts.word_counts, width)
        pad_indices = np.repeat(
            np.cumsum(texts.word_counts), lengths - texts.word_counts
        )
        shingles = pack_keys(
            *hash_ngrams(np.insert(texts.words, pad_indices, 0), lengths, width)
        )
        self.keys, self.weight = np.unique(shingles, return_counts=True)
        self.text, self.shingle = unpack_keys(self.keys)
        self.totals = lengths - width + 1


def _generate_darts(
    shingles: np.ndarray, weights: np.ndarray, rank_limits: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return (shingle index, dart ID, rank) arrays for darts within the weight and rank limits.

    Region v covers weights from 2^v - 1 to 2^(v+1) - 1, so even large weights need few regions.
    Each region is split into unit areas along the rank axis.
    """
    shingle_idx, level = expand_group_indices(np.frexp(weights)[1])
    region_width = np.ldexp(1.0, level)
    x_limit = (weights[shingle_idx] + 1) / region_width - 1
    y_limit = rank_limits[shingle_idx] * region_width

    region_idx, row_idx = expand_group_indices(np.ceil(y_limit).astype(np.int64))
    area_hashes = mix(mix(shingles[shingle_idx], level)[region_idx], row_idx)
    area_idx, dart_idx = expand_group_indices(_POISSON_DART_COUNTS[area_hashes >> 48])
    dart_ids = mix(area_hashes[area_idx], dart_idx + 1)
    region_idx = region_idx[area_idx]

    x = (dart_ids >> 32) * 2.0**-32
    y = row_idx[area_idx] + (dart_ids & 0xFFFFFFFF) * 2.0**-32
    hits = np.flatnonzero((x < x_limit[region_idx]) & (y < y_limit[region_idx]))
    region_idx = region_idx[hits]
    return shingle_idx[region_idx], dart_ids[hits], y[hits] / region_width[region_idx]


def compute_minhash_signatures(
    sets: WeightedShingleSets, num_hashes: int
) -> np.ndarray:
    """Return one row of dart IDs per text, doubling the rank limit until all slots are filled."""
    min_ranks = np.full(len(sets.totals) * num_hashes, np.inf)
    signatures = np.zeros(len(min_ranks), np.uint64)
    rank_limits = num_hashes * (log(num_hashes) + 2) / sets.totals
    pending = np.arange(len(sets.text))
    while len(pending):
        text_idx = sets.text[pending]
        shingle_idx, dart_ids, ranks = _generate_darts(
            sets.shingle[pending], sets.weight[pending], rank_limits[text_idx]
        )
        slot = text_idx[shingle_idx] * num_hashes + (mix(dart_ids) % num_hashes).astype(
            np.int64
        )
        np.minimum.at(min_ranks, slot, ranks)
        is_min = ranks == min_ranks[slot]
        signatures[slot[is_min]] = dart_ids[is_min]
        is_incomplete = np.isinf(min_ranks).reshape(-1, num_hashes).any(axis=1)
        pending = pending[is_incomplete[text_idx]]
        rank_limits = 2 * rank_limits
    return signatures.reshape(-1, num_hashes)


def sketch(text: Column | str, width: int, bands: int, band_size: int) -> Column:
    """Return a struct of the text's total ``weight`` and its LSH ``buckets``, one per band."""

    def process_chunk(chunk: pa.Array) -> pa.Array:
        sets = WeightedShingleSets(chunk, width)
        buckets = (
            compute_minhash_signatures(sets, bands * band_size)
            .reshape(-1, band_size)
            .sum(axis=1)
        )
        bucket_lists = list_array(np.full(len(chunk), bands), buckets.view(np.int64))
        return struct_array(weight=sets.totals, buckets=bucket_lists)

    @arrow_udf("weight long, buckets array<long>")
    def dart_sketch(texts: pa.Array) -> pa.Array:
        return map_chunks(process_chunk, texts)

    return dart_sketch(sanitize_utf8(text))


def weighted_shingles(text: Column | str, width: int) -> Column:
    """Return the text's distinct shingles as an array of ``(shingle, weight)`` structs."""

    def process_chunk(chunk: pa.Array) -> pa.Array:
        sets = WeightedShingleSets(chunk, width)
        entries = struct_array(shingle=sets.shingle.view(np.int64), weight=sets.weight)
        return list_array(np.bincount(sets.text), entries)

    @arrow_udf("array<struct<shingle: long, weight: long>>")
    def shingles(texts: pa.Array) -> pa.Array:
        return map_chunks(process_chunk, texts)

    return shingles(sanitize_utf8(text))


def similarity(left_text: Column | str, right_text: Column | str, width: int) -> Column:
    """Compute the exact weighted Jaccard similarity of two texts."""

    def process_chunk(*chunks: pa.Array) -> pa.Array:
        left, right = (WeightedShingleSets(chunk, width) for chunk in chunks)
        right_idx = np.minimum(
            np.searchsorted(right.keys, left.keys), len(right.keys) - 1
        )
        shared_weights = np.minimum(left.weight, right.weight[right_idx]) * (
            left.keys == right.keys[right_idx]
        )
        intersection = np.bincount(left.text, shared_weights)
        return pa.array(intersection / (left.totals + right.totals - intersection))

    @arrow_udf("double")
    def weighted_jaccard(left: pa.Array, right: pa.Array) -> pa.Array:
        return map_chunks(process_chunk, left, right)

    return weighted_jaccard(sanitize_utf8(left_text), sanitize_utf8(right_text))
