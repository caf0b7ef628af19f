"""Deduplicate repeated passages across a corpus using sliding windows of sentences.

Every span of consecutive sentences is hashed. Duplicates within a task's batch are flagged locally,
so a passage shared by millions of documents does not become a hot key. The remaining hashes are
joined across the corpus to find the first document containing each. Later occurrences are then
joined back to their documents, and the sentences they cover are removed.
"""

from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierpay.llm.frames import row_key, settle, spare_name, workspace
from tierpay.llm.text import (
    mark_group_starts,
    count_remaining_in_group,
    to_list_array,
    map_texts,
    hash_ngrams,
    hash_strings,
)

# Matched on bytes. The last three terminators are full-width and need no trailing whitespace.
_SENTENCE_END = (
    r"""[.!?]["')\]]*\s+|\n\s*|(?:\xE3\x80\x82|\xEF\xBC\x81|\xEF\xBC\x9F)\s*"""
)
_INVALID_UTF8_BYTE = b"\xff"
_SPANS_SCHEMA = (
    "array<struct<hash: long, words: int, start: int, length: int, again: boolean>>"
)
_RESULT_SCHEMA = (
    "text string, removed_sentences long, removed_words long,"
    " removed_spans array<struct<start: long, end: long>>"
)


class _Sentences(NamedTuple):
    """Sentences of a batch of texts. Concatenating ``pieces`` reproduces the texts exactly."""

    pieces: pa.Array
    words: np.ndarray
    owners: np.ndarray
    counts: np.ndarray

    def firsts(self) -> np.ndarray:
        return np.cumsum(self.counts) - self.counts


def remove_repeated_spans(
    docs: DataFrame,
    *,
    span_sentences: int = 3,
    long_span_words: int = 40,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove sentences covered by a span seen earlier in the same document or under a smaller id.

    A sentence ends at a line break or at ``.``, ``!`` or ``?`` followed by whitespace, and includes
    that whitespace. A span is ``span_sentences`` consecutive sentences, or fewer if they total at
    least ``long_span_words`` words. Covered sentences are removed regardless of word count, since
    they may be the only complete sentences in a long passage that starts and ends mid-sentence.

    Returns all rows and columns with the deduplicated text, plus ``removed_sentences``,
    ``removed_words`` and ``removed_spans`` (end-exclusive character ranges in the original text),
    overwriting any columns with those names. Null and empty texts are unchanged. Null ids sort
    last. Rows with equal ids are not deduplicated against each other. Each text is processed whole,
    so it must fit in task memory. Empty input produces empty output.
    """
    if span_sentences < 1:
        raise ValueError("a span needs at least one sentence")
    key_column, cuts_column, result_column = map(spare_name, ("key", "cuts", "outcome"))
    keyed_docs = docs.withColumn(key_column, row_key(id_column, text_column))
    extract_spans = partial(_spans, width=span_sentences, long_words=long_span_words)
    with workspace(docs.sparkSession) as materialize:
        doc_spans = map_texts(
            extract_spans, _SPANS_SCHEMA, text_column, F.col(id_column)
        )
        spans = materialize(keyed_docs.select(f"{key_column}.*", F.inline(doc_spans)))
        first_in_batch = spans.filter("NOT again")
        duplicate_hashes = materialize(
            first_in_batch.groupBy("hash", "words")
            .agg(F.min("id").alias("first_id"), F.count("*").alias("uses"))
            .filter("uses > 1")
        )
        spans_to_remove = settle(
            first_in_batch.join(duplicate_hashes, ["hash", "words"])
            .filter("id IS DISTINCT FROM first_id")
            .drop("first_id", "uses")
            .unionByName(spans.filter("again"))
            .groupBy(F.struct("id", "text_hash").alias(key_column))
            .agg(F.collect_set(F.struct("start", "length")).alias(cuts_column))
        )
    affected_text = F.when(F.col(cuts_column).isNotNull(), F.col(text_column))
    removal_expr = map_texts(
        _remove_spans, _RESULT_SCHEMA, affected_text, F.col(cuts_column)
    )
    result = F.col(result_column)
    deduped_text = F.when(result.removed_sentences > 0, result.text).otherwise(
        F.col(text_column)
    )
    removal_columns = [
        f"removed_{suffix}" for suffix in ("sentences", "words", "spans")
    ]
    return (
        keyed_docs.join(spans_to_remove, key_column, "left")
        .withColumn(result_column, removal_expr)
        .withColumns(
            {
                text_column: deduped_text,
                **{name: result[name] for name in removal_columns},
            }
        )
        .drop(key_column, cuts_column, result_column)
    )


def _split_sentences(texts: pa.Array) -> _Sentences:
    text_bytes = texts.cast(pa.binary())
    delimited = pc.replace_substring_regex(
        text_bytes, _SENTENCE_END, rb"\0" + _INVALID_UTF8_BYTE
    )
    parts = pc.split_pattern(delimited, _INVALID_UTF8_BYTE)
    non_empty = pc.greater(pc.binary_length(parts.flatten()), 0)
    sentences = parts.flatten().filter(non_empty).cast(pa.string())
    text_indices = pc.list_parent_indices(parts).filter(non_empty).to_numpy()
    trimmed = pc.ascii_trim_whitespace(sentences)
    word_counts = pc.list_value_length(pc.ascii_split_whitespace(trimmed))
    word_counts = np.minimum(word_counts, pc.binary_length(trimmed))
    return _Sentences(
        sentences,
        word_counts,
        text_indices,
        np.bincount(text_indices, minlength=len(texts)),
    )


def _spans(texts: pa.Array, ids: pa.Array, width: int, long_words: int) -> pa.Array:
    """Extract each text's spans. ``again`` flags those seen earlier in it or under a smaller id."""
    sentences = _split_sentences(texts)
    sentence_hashes = hash_strings(pc.ascii_trim_whitespace(sentences.pieces))
    remaining = count_remaining_in_group(sentences.counts)
    word_offsets = np.append(0, np.cumsum(sentences.words))
    spans_by_length = []
    for length in range(1, width + 1):
        starts = np.flatnonzero(remaining >= length)
        word_counts = word_offsets[starts + length] - word_offsets[starts]
        span_hashes = hash_ngrams(sentence_hashes, remaining, length)[starts].view(
            np.int64
        )
        spans = np.array(
            [span_hashes, word_counts, starts, np.full(len(starts), length)]
        )
        spans_by_length.append(
            spans if length == width else spans[:, word_counts >= long_words]
        )
    spans = np.hstack(spans_by_length)
    span_hashes, word_counts, starts, lengths = spans[:, np.argsort(spans[2])]
    text_indices = sentences.owners[starts]
    fields = {
        "hash": span_hashes,
        "words": word_counts.astype(np.int32),
        "start": (starts - sentences.firsts()[text_indices]).astype(np.int32),
        "length": lengths.astype(np.int32),
        "again": _flag_repeated_spans(
            span_hashes,
            text_indices,
            pc.rank(ids, tiebreaker="dense").to_numpy()[text_indices],
        ),
    }
    return to_list_array(
        pa.record_batch(fields).to_struct_array(),
        np.bincount(text_indices, None, len(texts)),
    )


def _flag_repeated_spans(
    hashes: np.ndarray, text_indices: np.ndarray, ranks: np.ndarray
) -> np.ndarray:
    """Flag spans seen earlier in the same text or in a lower-ranked one. Expects document order."""
    order = np.lexsort((ranks, hashes))
    hashes = hashes[order]
    text_indices = text_indices[order]
    ranks = ranks[order]
    is_first = mark_group_starts(hashes)
    is_duplicate = np.empty(len(order), bool)
    is_duplicate[order] = ~mark_group_starts(hashes, text_indices) | (
        ranks > ranks[is_first][np.cumsum(is_first) - 1]
    )
    return is_duplicate


def _remove_spans(texts: pa.Array, cuts: pa.Array) -> pa.Array:
    sentences = _split_sentences(texts)
    text_indices = sentences.owners
    spans = cuts.flatten()
    starts = (
        sentences.firsts()[pc.list_parent_indices(cuts)]
        + spans.field("start").to_numpy()
    )
    coverage_deltas = np.zeros(len(text_indices) + 1, np.int64)
    np.add.at(coverage_deltas, starts, 1)
    np.add.at(coverage_deltas, starts + spans.field("length").to_numpy(), -1)
    is_removed = np.cumsum(coverage_deltas[:-1]) > 0

    is_run_start = mark_group_starts(text_indices, is_removed)
    run_ids = np.cumsum(is_run_start) - 1
    lengths = pc.utf8_length(sentences.pieces).to_numpy()
    offsets = np.cumsum(lengths) - lengths
    char_starts = (offsets - offsets[sentences.firsts()[text_indices]])[
        is_run_start & is_removed
    ]
    char_ends = char_starts + np.bincount(run_ids, lengths)[
        run_ids[is_run_start & is_removed]
    ].astype(np.int64)

    def sum_per_text(values: np.ndarray) -> np.ndarray:
        return np.bincount(text_indices, values, len(texts)).astype(np.int64)

    ranges = pa.StructArray.from_arrays([char_starts, char_ends], ["start", "end"])
    fields = {
        "text": pc.binary_join(
            to_list_array(
                sentences.pieces.filter(~is_removed), sum_per_text(~is_removed)
            ),
            "",
        ),
        "removed_sentences": sum_per_text(is_removed),
        "removed_words": sum_per_text(is_removed * sentences.words),
        "removed_spans": to_list_array(ranges, sum_per_text(is_run_start & is_removed)),
    }
    return pa.record_batch(fields).to_struct_array()
