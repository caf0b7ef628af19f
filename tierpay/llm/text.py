"""Vectorized tokenization and hashing of text batches within a task.

Memory is bounded by the batch size and the longest text. Texts are never split across batches, so
each must fit in task memory.
"""

from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES, _SLICE_BYTES = 4 << 20, 1 << 20
_BYTES_PER_ROW = 64
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_NON_ASCII_SEPARATOR_PATTERN = r"[^\x00-\x7F\p{L}\p{M}\p{N}]"
_SEPARATOR_TO_SPACE_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)
)


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to a few megabytes unless the session already sets a limit.

    A default-sized batch is held in three copies, all outside the executor's heap.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_KEY, _BATCH_BYTES)


def chunk_by_weight(weights: np.ndarray, capacity: int) -> list[slice]:
    """Split items into slices, each weighing up to about ``capacity`` plus its heaviest item."""
    starts = np.flatnonzero(np.diff(np.cumsum(weights) // capacity, prepend=-1))
    return [slice(*bounds) for bounds in pairwise([*starts.tolist(), len(weights)])]


def chunk_by_bytes(texts: pa.Array, max_bytes: int = _SLICE_BYTES) -> Iterator[slice]:
    """Yield slices of whole texts, each up to about ``max_bytes`` plus its longest text."""
    yield from chunk_by_weight(
        pc.binary_length(texts).fill_null(0).to_numpy() + _BYTES_PER_ROW, max_bytes
    )
    # Workers are reused across tasks, and Arrow would otherwise retain the slices' memory.
    pa.default_memory_pool().release_unused()


def clean_text(text: Column | str) -> Column:
    """Replace null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(text), F.lit(""))


def has_words(text: Column | str) -> Column:
    """Return whether the text contains anything other than ASCII whitespace."""
    return clean_text(text).rlike(r"\S")


def map_texts(
    function: Callable[..., pa.Array],
    return_type: str,
    text: Column | str,
    *extra_columns: Column
) -> Column:
    """Apply ``function`` as an Arrow UDF to slices of the cleaned text and any extra columns."""
    limit_arrow_batch_size(SparkSession.active())
    is_single_column = not extra_columns

    def map_batches(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for batch in batches:
            columns = [batch] if is_single_column else batch
            for chunk in chunk_by_bytes(columns[0]):
                yield function(*(column[chunk] for column in columns))

    return F.arrow_udf(map_batches, return_type)(clean_text(text), *extra_columns)


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded tokens of a batch of texts, in document order."""

    vocabulary: pa.Array
    codes: np.ndarray  # vocabulary index of each token
    owners: np.ndarray  # text index of each token
    counts: np.ndarray  # token count of each text

    def hashes(self) -> np.ndarray:
        return hash_strings(self.vocabulary)[self.codes]

    def per_text(self, values: np.ndarray) -> np.ndarray:
        """Sum per-token values for each text."""
        return np.bincount(self.owners, values, len(self.counts))


def tokenize_whitespace(texts: pa.Array) -> TokenizedTexts:
    """Split texts into non-empty tokens on ASCII whitespace."""
    parts = pc.ascii_split_whitespace(texts)
    non_empty = pc.greater(pc.binary_length(parts.flatten()), 0)
    tokens = parts.flatten().filter(non_empty).dictionary_encode()
    text_indices = pc.list_parent_indices(parts).filter(non_empty).to_numpy()
    counts = np.bincount(text_indices, minlength=len(texts))
    return TokenizedTexts(
        tokens.dictionary, tokens.indices.to_numpy(), text_indices, counts
    )


def tokenize_alphanumeric(texts: pa.Array) -> TokenizedTexts:
    """Split texts into lowercase tokens of Unicode letters and digits."""
    lowered = pc.replace_substring_regex(
        pc.utf8_lower(texts), _NON_ASCII_SEPARATOR_PATTERN, " "
    )
    *layout_buffers, data = lowered.buffers()
    normalized_data = pa.py_buffer(
        data.to_pybytes().translate(_SEPARATOR_TO_SPACE_TABLE)
    )
    return tokenize_whitespace(
        pa.Array.from_buffers(
            lowered.type, len(lowered), [*layout_buffers, normalized_data]
        )
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    encoded = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(strings))


def count_remaining_in_group(counts: np.ndarray) -> np.ndarray:
    """Given consecutive group sizes, count items from each position through its group's end."""
    return np.repeat(np.cumsum(counts), counts) - np.arange(counts.sum())


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + count)`` for each start and count."""
    return np.repeat(starts + counts - np.cumsum(counts), counts) + np.arange(
        counts.sum()
    )


def hash_ngrams(hashes: np.ndarray, remaining: np.ndarray, width: int) -> np.ndarray:
    """Hash the n-gram of ``width`` items at each position, truncated to ``remaining`` items."""
    padded = np.concatenate([hashes, np.zeros(width, np.uint64)])
    ngram_hashes = np.zeros(len(hashes), np.uint64)
    for offset in range(width):
        ngram_hashes += padded[offset : offset + len(hashes)] * (remaining > offset)
        ngram_hashes *= _HASH_MULTIPLIER
        ngram_hashes ^= ngram_hashes >> np.uint64(32)
    return ngram_hashes


def mark_group_starts(*keys: np.ndarray) -> np.ndarray:
    """Return a mask of the first row of each group in the sorted ``keys``."""
    is_start = np.ones(len(keys[0]), bool)
    is_start[1:] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return is_start


def to_list_array(values: np.ndarray | pa.Array, counts: np.ndarray) -> pa.ListArray:
    """Group consecutive values into lists of the given lengths."""
    return pa.ListArray.from_arrays(
        np.append(0, np.cumsum(counts)).astype(np.int32), values
    )


def flatten_lists(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Flatten a list column into its values and their parent row indices."""
    return pc.list_flatten(column).to_numpy(), pc.list_parent_indices(column).to_numpy()


def matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty column of equal-length lists to a 2D array."""
    return pc.list_flatten(column).to_numpy().reshape(len(column), -1)


def matrix_to_lists(rows: np.ndarray) -> pa.Array:
    """Convert a 2D array to a list column. This is the inverse of ``matrix``."""
    return to_list_array(rows.ravel(), np.full(len(rows), rows.shape[1]))
