"""Vectorized hashing of words and shingles in Arrow batches, without a Python object per word.

Each batch is processed in small chunks of whole texts, so a task's memory usage scales with the
longest text rather than the batch size.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

_BATCH_BYTES = 4 << 20
_CHUNK_BYTES = 1 << 18
_CHUNK_ROWS = 128

# A shingle key uses this many low bits for the hash; the high bits index the text within its chunk.
_HASH_BITS = 56

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def limit_batch_size(spark: SparkSession) -> None:
    """Limit the session's Arrow batch size, unless it is already configured.

    Python workers are reused across tasks and retain the memory allocated for their largest batch.
    """
    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    spark.conf.set(config_key, spark.conf.get(config_key, None) or _BATCH_BYTES)


def mix(values: np.ndarray, salt: np.ndarray | int = 1) -> np.ndarray:
    """Hash 64-bit values with the SplitMix64 finaliser; each salt gives a different hash."""
    values = values + np.atleast_1d(salt).astype(np.uint64) * _HASH_MULTIPLIER
    values ^= values >> 30
    values *= 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values


def expand_group_indices(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Given group sizes, return each element's group index and its offset within the group."""
    group_idx = np.repeat(np.arange(len(counts)), counts)
    return (
        group_idx,
        np.arange(len(group_idx)) - (np.cumsum(counts) - counts)[group_idx],
    )


def hash_ngrams(
    tokens: np.ndarray, counts: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and hash of each ``width``-gram, given the token counts per text."""
    text_idx = np.repeat(np.arange(len(counts)), counts)
    num_windows = max(len(tokens) - width + 1, 0)
    hashes = tokens[:num_windows].astype(np.uint64)
    for offset in range(1, width):
        hashes *= _HASH_MULTIPLIER
        hashes += tokens[offset : offset + num_windows]
    within_text = text_idx[:num_windows] == text_idx[width - 1 :]
    return text_idx[:num_windows][within_text], mix(hashes[within_text], width)


def pack_keys(text_idx: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Pack each text index and truncated hash into a 64-bit key that sorts by text index."""
    return (text_idx.astype(np.uint64) << _HASH_BITS) | (hashes >> (64 - _HASH_BITS))


def unpack_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return (keys >> _HASH_BITS).astype(np.int64), keys & ((1 << _HASH_BITS) - 1)


class TokenizedTexts:
    """Flat arrays of the UTF-8 bytes and word hashes of a chunk of texts.

    Words are delimited by ASCII whitespace. Null texts are treated as empty.
    """

    def __init__(self, texts: pa.Array):
        self.count = len(texts)
        # Append a space to each text so that no word crosses a text boundary.
        delimited = pc.binary_join_element_wise(
            texts.cast(pa.string()).fill_null(""), "", " "
        )
        self.byte_counts = pc.binary_length(delimited).to_numpy()
        self._byte_starts = np.cumsum(self.byte_counts) - self.byte_counts
        self.bytes = np.frombuffer(
            delimited.buffers()[2], np.uint8, self.byte_counts.sum()
        )
        self.in_word = (self.bytes != 0x20) & (
            (self.bytes < 0x09) | (self.bytes > 0x0D)
        )

        boundaries = np.flatnonzero(np.diff(self.in_word, prepend=False))
        starts, ends = boundaries[::2], boundaries[1::2]
        self.word_counts = np.diff(
            np.searchsorted(starts, self._byte_starts), append=len(starts)
        )
        self.words = self._hash(starts, ends - starts)

    def count_bytes(self, mask: np.ndarray) -> np.ndarray:
        """Count the bytes selected by ``mask`` in each text."""
        return np.add.reduceat(mask, self._byte_starts, dtype=np.int64)

    def _hash(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Hash the full length of each word in 8-byte blocks."""
        padded = np.concatenate([self.bytes, np.zeros(7, np.uint8)])
        uint64_view = np.ndarray(len(self.bytes), "<u8", padded, strides=(1,))
        word_idx, block_idx = expand_group_indices((lengths + 7) // 8)
        excess_bits = 8 * np.maximum(8 * block_idx + 8 - lengths[word_idx], 0).astype(
            np.uint64
        )
        block_hashes = mix(
            uint64_view[starts[word_idx] + 8 * block_idx] << excess_bits, block_idx
        )
        return mix(
            np.add.reduceat(block_hashes, np.flatnonzero(block_idx == 0)), lengths
        )


def _iter_chunk_slices(sizes: np.ndarray) -> Iterator[slice]:
    ends, start = np.cumsum(sizes), 0
    while start < len(sizes):
        byte_limit_idx = np.searchsorted(ends, ends[start] + _CHUNK_BYTES)
        stop = min(int(byte_limit_idx), start + _CHUNK_ROWS)
        yield slice(start, stop)
        start = stop


def map_chunks(function: Callable[..., pa.Array], *texts: pa.Array) -> pa.Array:
    """Apply a function to aligned chunks of one or more text columns; concatenate the results."""
    sizes = sum(pc.binary_length(column).fill_null(0).to_numpy() for column in texts)
    return pa.concat_arrays(
        [
            function(*(column[chunk] for column in texts))
            for chunk in _iter_chunk_slices(sizes)
        ]
    )


def struct_array(**fields) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def list_array(counts: np.ndarray, values) -> pa.ListArray:
    """Build a list array from list lengths and flat values."""
    return pa.ListArray.from_arrays(
        np.append(0, np.cumsum(counts)).astype(np.int32), values
    )
