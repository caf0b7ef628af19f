"""Detect license notices anywhere in a text using MinHash LSH over sliding windows.

Templates are grouped by length. For each group, the text is split into windows with 50% overlap,
wide enough that any match is fully contained in one. This gives a lower bound on the Jaccard
similarity of a matching window and its template. The number of bands is derived from that bound and
the accepted false negative rate. Templates that share a band with a window are verified exactly.

Only shingles that occur in a template are hashed into bands. Other shingles can't be part of a
match, and dropping them only increases the similarity. Every task holds the full, fixed template
catalogue, so scanning requires no shuffle.
"""

import math
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierpay.llm.license_templates import TEMPLATES
from tierpay.llm.text import (
    mark_group_starts,
    count_remaining_in_group,
    map_texts,
    tokenize_alphanumeric,
    hash_ngrams,
)

_ROWS_PER_BAND = 2
# A match may span up to this multiple of its template's length, to allow for inserted words.
_MATCH_LENGTH_FACTOR = 1.25
_MATCHES_SCHEMA = "array<struct<license: string, containment: double, start_word: long, end_word: long>>"

# Normalize "licence" and version formats such as "v3", "v. 3.0" and "Version 3". A version like 2.1
# becomes a single token so that it can't match version 2.
_NORMALIZATION_RULES = (
    ("licence", "license"),
    (r"(gpl|\b)v(?:er|ersion)?\.?[\s\pZ#*/;%-]*(\d)", r"\1 \2"),
    (r"(\d)\.0\b", r"\1"),
    (r"(\d)\.(\d)", r"\1p\2"),
)
_SPDX_TAG = "spdx-license-identifier:"
_SPDX_TAG_PATTERN = re.compile(
    rf"{_SPDX_TAG}([\s(]*[\w.+-]+(?:[ )]+(?:or|and|with)[ (]+[\w.+-]+)*)"
)


class Match(NamedTuple):
    license: str
    containment: float
    start_word: int
    end_word: int
    shingles: int

    def precedence(self) -> tuple:
        """Return a sort key: highest matched-minus-missing shingle count, then earliest start."""
        missing = round(self.shingles / self.containment) - self.shingles
        return missing - self.shingles, self.start_word, self.license

    def is_mostly_within(self, other: "Match") -> bool:
        overlap = min(self.end_word, other.end_word) - max(
            self.start_word, other.start_word
        )
        return 2 * overlap > self.end_word - self.start_word


class _Template(NamedTuple):
    license: str
    shingles: np.ndarray
    required: frozenset[int]
    needed: int
    reach: int


def scan_licenses(
    docs: DataFrame,
    templates: Iterable[tuple[str, str]] = TEMPLATES,
    *,
    containment: float = 0.8,
    width: int = 3,
    miss_probability: float = 1e-6,
    text_column: str = "text",
) -> DataFrame:
    """Scan each full text, adding ``license_matches`` and their sorted names as ``licenses``.

    ``templates`` are (license, text) pairs, each with at least ``width`` words. A template matches
    a span that contains at least the ``containment`` fraction of its shingles, including all those
    in square brackets, ignoring case and punctuation. The bracketed parts hold the name and
    version, so a related license is never mistaken for a known one. The false negative rate per
    span is at most ``miss_probability``. Each template reports its best span, with ties going to
    the earliest, unless that span lies mostly within a better match.

    Each match has ``license``, ``containment``, ``start_word`` and an exclusive ``end_word``. A
    version number or tagged SPDX identifier counts as one word. Null and empty texts have no
    matches, and each text must fit in a task's memory. Rows are processed independently, empty
    input produces empty output, and existing columns with the output names are overwritten.
    """
    scanner = LicenseScanner(templates, containment, width, miss_probability)
    scanned = docs.withColumn(
        "license_matches", map_texts(scanner.scan, _MATCHES_SCHEMA, text_column)
    )
    names = F.array_sort(F.array_distinct(F.col("license_matches").license))
    return scanned.withColumn("licenses", names)


def required_band_count(similarity: float, miss_probability: float) -> int:
    """Return the minimum number of LSH bands to meet ``miss_probability`` at ``similarity``."""
    return math.ceil(
        math.log(miss_probability) / math.log1p(-(similarity**_ROWS_PER_BAND))
    )


class LicenseScanner:
    """Matches texts against license templates, using one LSH index per window size."""

    def __init__(
        self,
        templates: Iterable[tuple[str, str]],
        containment: float,
        width: int,
        miss_probability: float,
    ):
        if not (0 < containment <= 1 and 0 < miss_probability < 1):
            raise ValueError(
                "containment must be in (0, 1] and miss_probability in (0, 1)"
            )
        self._width = width
        by_stride = defaultdict(list)
        for name, template_text in templates:
            shingles = _extract_shingles(pa.array([template_text]), width)[0]
            if not len(shingles):
                raise ValueError(f"a template of {name} has fewer than {width} words")
            distinct = np.unique(shingles)
            max_span = math.ceil(_MATCH_LENGTH_FACTOR * len(shingles))
            min_shingles = math.ceil(round(containment * len(distinct), 9))
            stride = 1 << (max_span - 1).bit_length()
            required = frozenset(
                shingles[_bracketed_shingle_mask(template_text, width)].tolist()
            )
            by_stride[stride].append(
                _Template(name, distinct, required, min_shingles, max_span)
            )
        self._indexes = [
            _BandIndex(group, stride, miss_probability)
            for stride, group in by_stride.items()
        ]
        self._known = np.concatenate([index.known for index in self._indexes])

    def scan(self, texts: pa.Array) -> pa.Array:
        shingles, positions = _extract_shingles(texts, self._width)
        is_known = np.asarray(pc.is_in(shingles, pa.array(self._known)))
        best_by_doc = defaultdict(dict)
        for index in self._indexes:
            for template, window, window_positions in index.retrieve(
                shingles[is_known], positions[is_known]
            ):
                if match := self._verify(template, window, window_positions):
                    doc_matches = best_by_doc[window_positions[0] >> 32]
                    previous = doc_matches.get(id(template), match)
                    doc_matches[id(template)] = min(
                        previous, match, key=Match.precedence
                    )
        match_type = pa.struct(
            zip(Match._fields, (pa.string(), pa.float64(), pa.int64(), pa.int64()))
        )
        resolved = [
            _resolve_overlapping_matches(best_by_doc[i].values())
            for i in range(len(texts))
        ]
        return pa.array(
            [[match._asdict() for match in matches] for matches in resolved],
            pa.list_(match_type),
        )

    def _verify(
        self, template: _Template, shingles: np.ndarray, positions: np.ndarray
    ) -> Match | None:
        """Return the window's best span with all required shingles, if it meets the threshold."""
        in_template = np.isin(shingles, template.shingles)
        shingles, positions = (
            shingles[in_template].tolist(),
            positions[in_template] & 0xFFFFFFFF,
        )
        ends = np.searchsorted(positions, positions + template.reach)
        spans = (set(shingles[start:end]) for start, end in enumerate(ends))
        match_counts = [len(span) if span >= template.required else 0 for span in spans]
        if (max_count := max(match_counts, default=0)) < template.needed:
            return None
        start = match_counts.index(max_count)
        last = max(
            shingles.index(shingle, start) for shingle in shingles[start : ends[start]]
        )
        word_range = int(positions[start]), int(positions[last]) + self._width
        return Match(
            template.license, max_count / len(template.shingles), *word_range, max_count
        )


class _BandIndex:
    """A MinHash LSH index of the templates whose matches fit in ``stride`` words."""

    def __init__(
        self, templates: list[_Template], stride: int, miss_probability: float
    ):
        self._templates, self._stride = templates, stride
        self.known = np.unique(
            np.concatenate([template.shingles for template in templates])
        )
        min_jaccard = min(
            t.needed / (2 * stride + len(t.shingles) - t.needed) for t in templates
        )
        n_bands = required_band_count(min_jaccard, miss_probability)
        random_bits = np.random.default_rng(stride).bit_generator.random_raw(
            (n_bands, _ROWS_PER_BAND)
        )
        self._multipliers = random_bits | np.uint64(1)
        keys = np.concatenate(
            [self._bands(template.shingles) for template in templates]
        )
        order = np.argsort(keys)
        self._keys = keys[order]
        self._owners = order // n_bands

    def retrieve(
        self, shingles: np.ndarray, positions: np.ndarray
    ) -> Iterator[tuple[_Template, np.ndarray, np.ndarray]]:
        """Yield (template, window shingles, window positions) for each pair that shares a band."""
        is_known = np.isin(shingles, self.known)
        shingles = shingles[is_known]
        positions = positions[is_known]
        stride_ids = positions // self._stride
        starts = np.flatnonzero(mark_group_starts(stride_ids))
        ends = np.searchsorted(stride_ids, stride_ids[starts] + 2)
        has_min_shingles = ends - starts >= min(
            template.needed for template in self._templates
        )
        for window in map(slice, starts[has_min_shingles], ends[has_min_shingles]):
            bands = self._bands(shingles[window])
            low, high = (
                np.searchsorted(self._keys, bands, side) for side in ("left", "right")
            )
            collisions = np.repeat(high, high - low) - count_remaining_in_group(
                high - low
            )
            for template_index in set(self._owners[collisions].tolist()):
                yield self._templates[template_index], shingles[window], positions[
                    window
                ]

    def _bands(self, shingles: np.ndarray) -> np.ndarray:
        return (shingles[:, None, None] * self._multipliers).min(axis=0).sum(axis=1)


def _extract_shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return shingle hashes and positions (high 32 bits: text index, low 32 bits: word offset)."""
    words = tokenize_alphanumeric(_normalize_texts(texts))
    remaining = count_remaining_in_group(words.counts)
    positions = words.owners << 32 | words.counts[words.owners] - remaining
    return (
        hash_ngrams(words.hashes(), remaining, width)[remaining >= width],
        positions[remaining >= width],
    )


def _normalize_texts(texts: pa.Array) -> pa.Array:
    texts = pc.utf8_lower(texts)
    has_tag = pc.match_substring_regex(texts, _SPDX_TAG)
    expanded = [
        _SPDX_TAG_PATTERN.sub(_expand_spdx_expression, text)
        for text in texts.filter(has_tag).to_pylist()
    ]
    texts = pc.replace_with_mask(texts, has_tag, pa.array(expanded, texts.type))
    for pattern, replacement in _NORMALIZATION_RULES:
        texts = pc.replace_substring_regex(texts, pattern, replacement)
    return texts


def _expand_spdx_expression(tag: re.Match) -> str:
    """Expand an expression like ``MIT OR GPL-2.0+`` into a tag per license, with one-word names."""
    identifiers = re.findall(r"[^\s()]+", tag[1])[::2]
    return " ".join(
        _SPDX_TAG + re.sub(r"-only|-or-later|\W", "", name) for name in identifiers
    )


def _bracketed_shingle_mask(template_text: str, width: int) -> np.ndarray:
    """Return a mask of shingles that lie within a bracketed part or fully contain a shorter one."""
    bounds = np.cumsum(
        tokenize_alphanumeric(
            _normalize_texts(pa.array(re.split(r"[\[\]]", template_text)))
        ).counts
    )
    starts = bounds[:-1:2, None]
    ends = bounds[1::2, None]
    positions = np.arange(bounds[-1] - width + 1)
    overlaps = np.minimum(positions + width, ends) - np.maximum(positions, starts)
    return (overlaps >= np.minimum(width, ends - starts)).any(axis=0)


def _resolve_overlapping_matches(matches: Iterable[Match]) -> list[Match]:
    selected: list[Match] = []
    for match in sorted(matches, key=Match.precedence):
        if not any(match.is_mostly_within(better_match) for better_match in selected):
            selected.append(match)
    return sorted(selected, key=lambda match: match.start_word)
