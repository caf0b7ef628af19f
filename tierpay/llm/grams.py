"""Inverted index of variable-length grams for finding words at edit distance 1 within a block.

Based on Li, Wang and Yang, "VGRAM" (2007). The dictionary is pruned by frequency: a gram is
extended only while too many words contain it, so common character sequences get long grams, rare
ones get short grams, and every posting list stays short. A word's grams determine how many of them
one edit can affect at most, and therefore how many posting lists a neighbour must share with it.

Each word is treated as a circular string with a sentinel at the end. The gram that starts right
after an edit is then always unaffected, regardless of its length, so even the shortest word can be
found through its posting lists.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tierpay.llm.text import mark_group_starts, chunk_by_weight, concat_ranges

_MIN_GRAM_LENGTH = 2
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15
_MAX_BATCH_CHARS = 1 << 22


class GramIndex:
    """Gram index over distinct words, compared only within the same blocking key (``cells``).

    Words with the same key share a base length (``spans``), and are either that long or one
    character longer. A posting list has at most ``max_list_size`` words, unless its gram has
    reached the base length.
    """

    def __init__(
        self, words: pa.Array, cells: np.ndarray, spans: np.ndarray, max_list_size: int
    ):
        self._cells = cells.view(np.uint64)
        self._spans = spans
        self._sizes = pc.utf8_length(words).to_numpy().astype(np.int64)
        # Store each circular string twice, so that a gram that wraps around is a contiguous slice.
        doubled_words = "".join(f"{word}\0" * 2 for word in words.to_pylist())
        self._letters = np.frombuffer(doubled_words.encode("utf-32-le"), np.uint32)
        self._origins = 2 * (np.cumsum(self._sizes + 1) - self._sizes - 1)
        # One gram starts at each position of each circular string.
        self.owners = np.arange(len(words)).repeat(self._sizes + 1)
        self._starts = concat_ranges(self._origins, self._sizes + 1)
        self._decompose(max_list_size)

    def affected_grams(self) -> np.ndarray:
        """Return the maximum number of grams that a single edit can affect in each word."""
        start_counts = np.bincount(self._starts, minlength=len(self._letters))
        coverage = np.cumsum(
            start_counts
            - np.bincount(self._starts + self.lengths, None, len(start_counts))
        )
        circular_coverage = (
            coverage[self._starts]
            + coverage[self._starts + self._sizes[self.owners] + 1]
        )
        return np.maximum.reduceat(circular_coverage, self._origins // 2)

    def neighbours(self) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield batches of unique pairs at edit distance 1, with their first mismatch positions."""
        min_overlap = self._sizes + 1 - self.affected_grams()
        query_ids = np.flatnonzero(self._sizes == self._spans)
        posting_counts = np.add.reduceat(self.list_sizes, self._origins // 2)
        for chunk in chunk_by_weight(
            (posting_counts * self._sizes)[query_ids], _MAX_BATCH_CHARS
        ):
            left, right, overlap = self._merge_lists(query_ids[chunk])
            is_candidate = (overlap >= min_overlap[left]) & (
                self._cells[left] == self._cells[right]
            )
            yield self._verify(left[is_candidate], right[is_candidate])

    def _decompose(self, max_list_size: int) -> None:
        """Build the dictionary level by level, assigning each position a gram and posting list."""
        powers, inverses = (
            np.full(
                len(self._letters), pow(_HASH_MULTIPLIER, exponent, 1 << 64), np.uint64
            ).cumprod()
            for exponent in (1, -1)
        )
        prefix_hashes = np.append(
            np.uint64(0), np.cumsum((self._letters + 1) * powers * _HASH_MULTIPLIER)
        )
        self.lengths, self._list_starts, self.list_sizes = np.zeros(
            (3, len(self.owners)), np.int64
        )
        postings = []
        active = np.arange(len(self.owners))
        length = _MIN_GRAM_LENGTH
        while len(active):
            word_ids = self.owners[active]
            starts = self._starts[active]
            self.lengths[active] = lengths = np.minimum(length, self._spans[word_ids])
            hashes = (
                prefix_hashes[starts + lengths] - prefix_hashes[starts]
            ) * inverses[starts]
            active, gram_ids = _grouped(active, hashes + self._cells[word_ids])
            word_ids = self.owners[active]
            is_first = mark_group_starts(gram_ids, word_ids)
            frequencies = np.bincount(gram_ids[is_first])
            list_offsets = (
                sum(map(len, postings)) + np.cumsum(frequencies) - frequencies
            )
            self._list_starts[active], self.list_sizes[active] = (
                list_offsets[gram_ids],
                frequencies[gram_ids],
            )
            postings.append(word_ids[is_first])
            active = active[
                (frequencies[gram_ids] > max_list_size)
                & (length < self._spans[word_ids])
            ]
            length += max(1, length // 4)
        self._postings = np.concatenate(postings)

    def _merge_lists(
        self, query_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Pair queries with longer or later words in their posting lists and count the overlap."""
        grams = concat_ranges(self._origins[query_ids] // 2, self._sizes[query_ids] + 1)
        left = self.owners[grams].repeat(self.list_sizes[grams])
        right = self._postings[
            concat_ranges(self._list_starts[grams], self.list_sizes[grams])
        ]
        is_ordered = (right > left) | (self._sizes[right] > self._sizes[left])
        pairs, overlap = np.unique((left << 32 | right)[is_ordered], return_counts=True)
        return pairs >> 32, pairs & 0xFFFFFFFF, overlap

    def _verify(
        self, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Keep pairs whose common prefix and suffix cover the longer word except one character."""
        sizes = self._sizes[left]
        length_diff = self._sizes[right] - self._sizes[left]
        pair_offsets = np.cumsum(sizes) - sizes
        positions = concat_ranges(0, sizes)
        left_chars = self._letters[self._origins[left].repeat(sizes) + positions]
        right_offsets = self._origins[right].repeat(sizes) + positions
        prefix_mismatches = np.where(
            left_chars != self._letters[right_offsets], positions, sizes.repeat(sizes)
        )
        suffix_mismatches = np.where(
            left_chars != self._letters[right_offsets + length_diff.repeat(sizes)],
            positions,
            -1,
        )
        first = np.minimum.reduceat(prefix_mismatches, pair_offsets)
        last = np.maximum.reduceat(suffix_mismatches, pair_offsets)
        is_match = np.where(length_diff == 0, last == first, last < first)
        return left[is_match], right[is_match], first[is_match]


def _grouped(indices: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort indices by hash, then by value, and return them with zero-based hash group ids."""
    # Packing both into one uint64 sorts several times faster. Hash collisions are harmless: the
    # colliding grams just share a posting list.
    index_bits = np.uint64(int(indices.max()).bit_length())
    packed = np.sort(hashes >> index_bits << index_bits | indices.view(np.uint64))
    hash_prefixes = packed >> index_bits
    return (packed ^ hash_prefixes << index_bits).view(np.int64), np.cumsum(
        mark_group_starts(hash_prefixes)
    ) - 1
