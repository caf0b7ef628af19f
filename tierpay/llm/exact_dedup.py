"""Exact document deduplication that compares full texts only for candidate duplicates.

1. Each partition counts short text fingerprints in quotient filters, one per *segment* (range of
   fingerprints). The filters use a few bytes per distinct text and no extra space for duplicates.
2. Each segment's filters are shuffled to one task and merged. A fingerprint with a count of one
   proves that its text is unique. With many segments this runs in several levels, each merging
   some filters and splitting them into finer segments, so that a filter holds many fingerprints
   regardless of corpus size.
3. The remaining texts are compared byte by byte. Only this comparison forms groups, so fingerprint
   collisions cost time but never change the result.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierpay.llm.frames import (
    Materializer,
    required_block_count,
    explode_block_ids,
    skew_join_groups,
    settle,
    spare_name,
    workspace,
)
from tierpay.llm.quotient_filter import QuotientFilter
from tierpay.llm.text import mark_group_starts, clean_text
from tierpay.operators.joins import broadcast_if_small

_DIGEST_BITS = 60
_FILTER_SCHEMA = "segment long, filter binary"
# A group's text is replicated once per salt. This cap leaves enough parallelism for any cluster.
_MAX_SALTS = 1 << 16


def normalize_whitespace(text: Column | str) -> Column:
    """Collapse each run of ASCII whitespace to a single space, treating null as empty."""
    return F.regexp_replace(clean_text(text), r"[\x20\x09-\x0D]+", " ")


@dataclass(frozen=True)
class ExactDedup:
    """Groups documents whose texts are identical after ``normalize_whitespace``.

    Null and empty texts form one group, and whitespace-only texts form another. Repeated rows count
    as duplicates. A row with a null id counts towards its group's size, but never supplies the
    group's id. Texts are always compared in full, so each must fit in a task's memory. Empty input
    produces empty output, and other columns are ignored.

    One in ``2 ** spare_bits`` unique texts is a false positive and is compared unnecessarily. A
    task counts the fingerprints of about ``segment_rows`` documents at a time, and emits them in at
    most ``2 ** fan_out_bits`` filters. Groups are salted to use one task per ``group_rows`` texts.
    None of these settings affects the result.
    """

    spare_bits: int = 8
    segment_rows: int = 1 << 20
    group_rows: int = 256
    fan_out_bits: int = 6
    id_column: str = "doc_id"
    text_column: str = "text"

    def groups(self, docs: DataFrame) -> DataFrame:
        """Return each row's id, the minimum id in its group (``keep_id``) and the ``group_size``.

        ``kept`` indicates whether the two ids are equal, and ``text_sha256`` is the hex digest of
        the normalized text.
        """
        return self._grouped(docs).select(
            F.col("key.id").alias(self.id_column),
            "keep_id",
            "group_size",
            F.expr("key.id <=> keep_id").alias("kept"),
            "text_sha256",
        )

    def deduplicate(self, docs: DataFrame) -> DataFrame:
        """Return one row with the minimum id from each group, with all its columns unchanged."""
        key_column = spare_name("key")
        min_key = F.min("key")
        canonical_groups = (
            self._grouped(docs)
            .filter("key.id <=> keep_id")
            .groupBy("keep_id", "text_sha256")
        )
        keyed_docs = docs.withColumn(key_column, self._row_key()).dropDuplicates(
            [key_column]
        )
        return keyed_docs.join(
            canonical_groups.agg(min_key.alias(key_column)), key_column, "left_semi"
        ).drop(key_column)

    def _row_key(self) -> Column:
        """Build an (id, content hash) key that distinguishes rows with null or duplicate ids."""
        content_hash = F.unhex(F.sha2(clean_text(self.text_column), 224))
        return F.struct(
            F.col(self.id_column).alias("id"), content_hash.alias("content")
        )

    def _grouped(self, docs: DataFrame) -> DataFrame:
        texts = docs.select(
            self._row_key().alias("key"), F.col(self.text_column).alias("text")
        )
        digest = F.sha2(normalize_whitespace("text"), 256)
        with workspace(docs.sparkSession) as materialize:
            rows = materialize(texts.select("key", digest.alias("text_sha256")))
            candidates = materialize(self._suspects(rows, materialize))
            verified = self._verify(
                texts.join(broadcast_if_small(candidates), "key"), materialize
            )
            return settle(
                rows.join(verified, "key", "left").selectExpr(
                    "key",
                    "coalesce(keep_id, key.id) AS keep_id",
                    "coalesce(group_size, 1L) AS group_size",
                    "text_sha256",
                )
            )

    def _suspects(self, rows: DataFrame, materialize: Materializer) -> DataFrame:
        """Find candidate duplicates: distinct keys whose ``fingerprint`` has ``count`` above 1."""
        total_rows = rows.count()
        segment_bits = (total_rows // self.segment_rows).bit_length()
        bits = min(
            max(total_rows.bit_length() + self.spare_bits, segment_bits + 2),
            _DIGEST_BITS,
        )
        digest_prefix = F.conv(
            F.substring("text_sha256", 1, _DIGEST_BITS // 4), 16, 10
        ).cast("long")
        rows = rows.select(
            "key", F.shiftright(digest_prefix, _DIGEST_BITS - bits).alias("fingerprint")
        )
        filters = self._segment_filters(rows.select("fingerprint"), bits, segment_bits)
        duplicate_counts = filters.groupBy("segment").applyInArrow(
            _find_duplicate_fingerprints, "fingerprint long, count long"
        )
        return skew_join_groups(
            rows, materialize(duplicate_counts), "fingerprint", "count", total_rows
        ).distinct()

    def _segment_filters(
        self, fingerprints: DataFrame, bits: int, segment_bits: int
    ) -> DataFrame:
        """Build filters partitioned by fingerprint prefix, counting each occurrence once."""
        num_levels = max(math.ceil(segment_bits / self.fan_out_bits), 1)
        depths = [
            segment_bits * (level + 1) // num_levels for level in range(num_levels)
        ]
        build_filters = partial(
            _build_partition_filters, bits=bits - depths[0], capacity=self.segment_rows
        )
        filters = fingerprints.mapInArrow(build_filters, _FILTER_SCHEMA)
        for depth, next_depth in pairwise(depths):
            filters = _merge_and_split_filters(
                filters, bits - next_depth, lanes=1 << segment_bits - depth
            )
        return filters

    def _verify(self, candidates: DataFrame, materialize: Materializer) -> DataFrame:
        """Group by full text and return ``keep_id`` and ``group_size`` per distinct ``key``."""
        texts = materialize(candidates.withColumn("text", normalize_whitespace("text")))
        num_salts = F.least(
            required_block_count(F.col("count"), self.group_rows), F.lit(_MAX_SALTS)
        )
        groups = (
            texts.groupBy("fingerprint", "count", "text")
            .agg(F.min("key.id").alias("keep_id"), F.count("*").alias("group_size"))
            .withColumn("salt", explode_block_ids(num_salts))
        )
        return (
            texts.withColumn("salt", F.pmod(F.hash("key"), num_salts))
            .join(groups, ["fingerprint", "salt", "text"])
            .select("key", "keep_id", "group_size")
            .distinct()
        )


def _build_partition_filters(
    batches: Iterator[pa.RecordBatch], bits: int, capacity: int
) -> Iterator[pa.RecordBatch]:
    """Yield a partition's per-segment filters, which store the low ``bits`` of each fingerprint."""
    for fingerprints in _portions(batches, capacity):
        yield _build_segment_filters(*np.unique(fingerprints, return_counts=True), bits)


def _merge_and_split_filters(filters: DataFrame, bits: int, lanes: int) -> DataFrame:
    """Merge each segment's filters in ``lanes`` buckets, then split them to a width of ``bits``."""

    def merge_and_split(bucket: pa.Table) -> pa.Table:
        return pa.Table.from_batches(
            [_build_segment_filters(*_merge_fingerprint_counts(bucket), bits)]
        )

    # Bucket by content hash so that the assignment is deterministic across task retries.
    bucketed = filters.withColumn("lane", F.pmod(F.xxhash64("filter"), F.lit(lanes)))
    return bucketed.groupBy("segment", "lane").applyInArrow(
        merge_and_split, _FILTER_SCHEMA
    )


def _build_segment_filters(
    fingerprints: np.ndarray, counts: np.ndarray, bits: int
) -> pa.RecordBatch:
    """Build one filter per prefix from the low ``bits`` of sorted, distinct fingerprints."""
    starts = np.flatnonzero(mark_group_starts(fingerprints >> bits))
    parts = zip(
        np.split(fingerprints & (1 << bits) - 1, starts[1:]),
        np.split(counts, starts[1:]),
    )
    filters = [QuotientFilter.of_counts(*part, bits).to_bytes() for part in parts]
    return pa.record_batch({"segment": fingerprints[starts] >> bits, "filter": filters})


def _portions(batches: Iterator[pa.RecordBatch], capacity: int) -> Iterator[np.ndarray]:
    buffer, size = [], 0
    for batch in batches:
        buffer.append(batch["fingerprint"].to_numpy())
        if (size := size + len(batch)) >= capacity:
            yield np.concatenate(buffer)
            buffer, size = [], 0
    if size:
        yield np.concatenate(buffer)


def _merge_fingerprint_counts(segment: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Merge filters from one segment and return the sorted full fingerprints and their counts."""
    filters = [
        QuotientFilter.from_bytes(serialized)
        for serialized in segment["filter"].to_pylist()
    ]
    merged = QuotientFilter.merge(filters)
    fingerprints, counts = merged.entries()
    return segment["segment"][0].as_py() << merged.bits | fingerprints, counts


def _find_duplicate_fingerprints(segment: pa.Table) -> pa.Table:
    """Return the fingerprints that occur more than once across all of a segment's filters."""
    fingerprints, counts = _merge_fingerprint_counts(segment)
    return pa.table({"fingerprint": fingerprints, "count": counts}).filter(counts > 1)
