"""Test that quotient filters merge losslessly and duplicate groups match brute force."""

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.compare import to_multiset
from tests.llm.corpus import (
    BLANK_TEXTS,
    documents,
    preserves_columns,
    min_non_null_id,
    prose,
)
from tierpay.llm.exact_dedup import ExactDedup
from tierpay.llm.quotient_filter import QuotientFilter


def brute_force_dedup(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[re.sub("[ \t-\r]+", " ", text or "")].append(doc_id)
    return [
        (
            row_id,
            min_non_null_id(ids),
            len(ids),
            row_id == min_non_null_id(ids),
            hashlib.sha256(text.encode()).hexdigest(),
        )
        for text, ids in groups.items()
        for row_id in ids
    ]


@given(st.data(), st.sampled_from([2, 5, 9, 20, 62]))
def test_filter_serialisation_and_merge_preserve_counts(data, bits):
    counts = st.dictionaries(
        st.integers(0, 2**bits - 1), st.sampled_from([1, 1, 2, 3, 17, 600])
    )
    parts = [
        Counter(part) for part in data.draw(st.lists(counts, min_size=1, max_size=4))
    ]
    filters = [
        QuotientFilter.of(np.fromiter(part.elements(), np.int64), bits)
        for part in parts
    ]
    merged = QuotientFilter.merge(
        [QuotientFilter.from_bytes(qf.to_bytes()) for qf in filters]
    )
    assert list(zip(*merged.entries())) == sorted(sum(parts, Counter()).items())


def test_filter_size_is_compact_and_independent_of_duplicate_count():
    distinct = np.random.default_rng(0).integers(0, 2**22, 10_000)
    with_duplicates = np.append(distinct, np.full(1_000_000, distinct[0]))
    sizes = [
        len(QuotientFilter.of(values, 22).to_bytes())
        for values in (distinct, with_duplicates)
    ]
    assert sizes[0] == sizes[1] < 3 * len(distinct)


@pytest.mark.parametrize(
    "dedup",
    [ExactDedup(), ExactDedup(spare_bits=-4, segment_rows=100, group_rows=7)],
    ids=["defaults", "colliding fingerprints in many segments"],
)
def test_groups_match_brute_force_on_skewed_data(spark, dedup):
    rng = random.Random(0)
    texts = [prose(2, rng.randrange(500)) for _ in range(600)] + [prose(3, 0)] * 300
    texts = [
        text.replace(" ", rng.choice([" ", "  ", "\n", "\t \x0b"]), 2) for text in texts
    ]
    rows = list(zip(rng.sample(range(10_000), len(texts)), texts))
    assert to_multiset(dedup.groups(documents(spark, rows))) == to_multiset(
        brute_force_dedup(rows)
    )


def test_verifies_only_candidate_duplicates(spark, monkeypatch):
    verify, verified_ids = ExactDedup._verify, []

    def verify_spy(dedup, candidates, keep):
        verified_ids.extend(row.key.id for row in candidates.collect())
        return verify(dedup, candidates, keep)

    monkeypatch.setattr(ExactDedup, "_verify", verify_spy)
    ExactDedup().groups(documents(spark, [(n, prose(1, n % 995)) for n in range(1000)]))
    assert {*range(5), *range(995, 1000)} <= set(verified_ids) and len(
        verified_ids
    ) < 25


def test_handles_edge_case_rows(spark):
    long_text = prose(50_000, 1)
    texts = [
        *BLANK_TEXTS,
        " ",
        "a b",
        " a b",
        "A b",
        "a\xa0b",
        "a\0b",
        long_text,
        long_text,
        f"{long_text}!",
    ]
    rows = [*enumerate(texts), (4, "a b"), (4, "a\n\nb"), (4, "other")]
    rows += [(None, "a b"), (None, "nameless"), (None, "nameless"), (None, "alone")]
    docs = documents(spark, rows)
    assert to_multiset(ExactDedup().groups(docs)) == to_multiset(
        brute_force_dedup(rows)
    )
    deduped_df = ExactDedup().deduplicate(docs)
    assert preserves_columns(deduped_df, docs) and deduped_df.columns == docs.columns
    assert to_multiset(deduped_df.select("doc_id", "text")).keys() <= set(rows)
    assert to_multiset(deduped_df.select("doc_id")) == to_multiset(
        zip([0, 2, 4, 4, 5, 6, 7, 8, 9, 11, None, None])
    )


def test_empty_input_returns_no_rows(spark):
    assert ExactDedup().deduplicate(documents(spark, [])).collect() == []


def test_multilevel_merge_preserves_counts_and_bounds_filters_per_segment(spark):
    # A third of all rows share one fingerprint.
    fingerprint_expr = "if(id % 3 = 0, 77L, pmod(xxhash64(id), 1048576)) AS fingerprint"
    df = spark.range(0, 30_000, 1, 48).selectExpr(fingerprint_expr)
    filters = (
        ExactDedup(fan_out_bits=2)
        ._segment_filters(df, bits=20, segment_bits=6)
        .collect()
    )
    actual_counts = Counter()
    for segment, filter_bytes in filters:
        low_bits, counts = QuotientFilter.from_bytes(filter_bytes).entries()
        actual_counts.update(
            dict(zip((segment << 14 | low_bits).tolist(), counts.tolist()))
        )
    assert actual_counts == Counter(row.fingerprint for row in df.collect())
    assert max(Counter(segment for segment, _ in filters).values()) <= 4


def test_multilevel_merge_produces_correct_groups(spark):
    texts = ["hot" if n % 3 == 0 else f"text {n % 170}" for n in range(240)]
    multilevel_dedup = ExactDedup(spare_bits=1, segment_rows=20, fan_out_bits=1)
    result_df = multilevel_dedup.groups(documents(spark, enumerate(texts)))
    expected = [
        (n, texts.index(text), texts.count(text)) for n, text in enumerate(texts)
    ]
    assert to_multiset(
        result_df.select("doc_id", "keep_id", "group_size")
    ) == to_multiset(expected)
