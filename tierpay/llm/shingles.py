"""Word shingle sets, and per-document counts of shingles that occur in no other document."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame

from tierpay.llm.relay import PACKED_PAIRS_SCHEMA, KeyValuePairs, PairShuffler
from tierpay.llm.text import (
    mark_group_starts,
    clean_text,
    count_remaining_in_group,
    limit_arrow_batch_size,
    to_list_array,
    map_texts,
    hash_ngrams,
    chunk_by_bytes,
    tokenize_whitespace,
)

_SHINGLES_PER_SHARD = 1_000_000
_BATCH_TEXT_BYTES = 5 << 20
# Extra key bits beyond those needed to index all shingles, so at most one key in 64 collides.
_SPARE_KEY_BITS = 6
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted distinct 64-bit shingle hashes, concatenated, and the set sizes.

    Words are split on ASCII whitespace and ASCII-lowercased. A text with fewer than ``width`` words
    yields a single shingle of all its words, and a text without words yields none.
    """
    words = tokenize_whitespace(pc.ascii_lower(texts))
    remaining = count_remaining_in_group(words.counts)
    starts_shingle = (remaining >= width) | mark_group_starts(words.owners)
    hashes = hash_ngrams(words.hashes(), remaining, width)[starts_shingle]
    text_indices = words.owners[starts_shingle]
    for text_hashes in np.split(
        hashes, np.flatnonzero(mark_group_starts(text_indices))
    ):
        text_hashes.sort()
    distinct = mark_group_starts(text_indices, hashes)
    return hashes[distinct], np.bincount(text_indices[distinct], minlength=len(texts))


def shingle_hashes(text: Column | str, width: int) -> Column:
    """Return a text's distinct shingle hashes as an array column."""

    def hash_batch(texts: pa.Array) -> pa.Array:
        hashes, sizes = shingle_sets(texts, width)
        return to_list_array(hashes.view(np.int64), sizes)

    return map_texts(hash_batch, "array<long>", text)


def shingle_summary(text: Column | str, width: int) -> Column:
    """Return the ``size`` and 128-bit content ``fingerprint`` of a text's shingle set."""

    def summarise_batch(texts: pa.Array) -> pa.Array:
        hashes, sizes = shingle_sets(texts, width)
        digests = map(xxhash.xxh3_128_digest, np.split(hashes, np.cumsum(sizes)[:-1]))
        fields = {"size": sizes, "fingerprint": pa.array(digests, pa.binary())}
        return pa.record_batch(fields).to_struct_array()

    return map_texts(summarise_batch, "size long, fingerprint binary", text)


def count_exclusive_shingles(
    docs: DataFrame, width: int, total_shingles: int
) -> DataFrame:
    """Return ``private`` per ``id``: a lower bound on the number of shingles only in its ``text``.

    Every shingle in the corpus is shuffled, so each goes through a ``PairShuffler`` as a truncated
    hash, at about four bytes. Collisions can only make an exclusive shingle look shared. At each
    stage, duplicate keys are collapsed into one flagged as shared, so frequent shingles cause no
    skew. Shingles from rows with a null id are always flagged as shared: they disqualify matches in
    other rows and count towards no id. A second shuffle sums the counts by id.
    """
    limit_arrow_batch_size(docs.sparkSession)
    counter = ExclusiveShingleCounter(width, total_shingles)

    def pack_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunk_by_bytes(batch["text"], _BATCH_TEXT_BYTES):
                yield from counter.parcel(
                    batch[chunk], TaskContext.get().partitionId()
                ).to_batches()

    shingle_blocks = docs.select("id", clean_text("text").alias("text")).mapInArrow(
        pack_shingles, PACKED_PAIRS_SCHEMA
    )
    count_blocks = counter.by_shingle.deliver(
        shingle_blocks, counter.sole_holders, PACKED_PAIRS_SCHEMA
    )
    return counter.by_holder.deliver(
        count_blocks,
        lambda pairs, _: pa.table(list(pairs), ["id", "private"]),
        "id long, private long",
    )


class ExclusiveShingleCounter:
    """The shuffle steps of ``count_exclusive_shingles``, configured for a given corpus size."""

    def __init__(self, width: int, total_shingles: int):
        self._width = width
        self._key_bits = total_shingles.bit_length() + _SPARE_KEY_BITS
        num_shards = max(1, math.ceil(total_shingles / _SHINGLES_PER_SHARD))
        keys_per_shard = -(-(1 << self._key_bits) // num_shards)
        self.by_shingle = PairShuffler(
            num_shards,
            lambda keys: (keys >> 1) // keys_per_shard,
            _deduplicate_shingles,
        )
        self.by_holder = PairShuffler(
            num_shards, lambda ids: _hash_ids(ids) % num_shards, _sum_by_key
        )

    def parcel(self, batch: pa.RecordBatch, sender: int) -> pa.Table:
        """Pack a batch's shingles into shuffle blocks. A key's lowest bit flags it as shared."""
        sets = [
            shingle_sets(batch["text"][chunk], self._width)
            for chunk in chunk_by_bytes(batch["text"])
        ]
        hashes, sizes = map(np.concatenate, zip(*sets))
        keys = (hashes >> np.uint64(64 - self._key_bits)).view(np.int64)
        has_null_id = batch["id"].is_null().to_numpy(zero_copy_only=False).repeat(sizes)
        doc_ids = batch["id"].fill_null(0).to_numpy().repeat(sizes)
        return self.by_shingle.send(
            KeyValuePairs(keys << 1 | has_null_id, doc_ids), sender
        )

    def sole_holders(self, shingles: KeyValuePairs, shard: int) -> pa.Table:
        """Count a shard's exclusive shingles by id and pack the counts into shuffle blocks."""
        doc_ids = shingles.values[shingles.keys & 1 == 0]
        return self.by_holder.send(KeyValuePairs(doc_ids, np.ones_like(doc_ids)), shard)


def _deduplicate_shingles(shingles: KeyValuePairs) -> KeyValuePairs:
    group_starts = np.flatnonzero(mark_group_starts(shingles.keys >> 1))
    has_duplicates = np.diff(group_starts, append=len(shingles.keys)) > 1
    flagged_keys = shingles.keys[group_starts] | has_duplicates
    # Shared shingles don't need a document id, and zeros compress best.
    return KeyValuePairs(
        flagged_keys, np.where(flagged_keys & 1, 0, shingles.values[group_starts])
    )


def _sum_by_key(counts: KeyValuePairs) -> KeyValuePairs:
    group_starts = np.flatnonzero(mark_group_starts(counts.keys))
    return KeyValuePairs(
        counts.keys[group_starts], np.add.reduceat(counts.values, group_starts)
    )


def _hash_ids(ids: np.ndarray) -> np.ndarray:
    return (ids.view(np.uint64) * _HASH_MULTIPLIER >> np.uint64(24)).view(np.int64)
