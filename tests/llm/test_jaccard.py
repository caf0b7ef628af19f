"""The Jaccard join matches a brute-force pairwise comparison, regardless of partitioning."""

import random
from fractions import Fraction
from itertools import combinations, product

import numpy as np
import pyarrow as pa
import pytest

from tests.compare import to_multiset
from tests.llm.corpus import (
    BLANK_TEXTS,
    documents,
    find_connected_components,
    preserves_columns,
    min_non_null_id,
    words,
)
from tierpay.llm import relay, shingles
from tierpay.llm.jaccard import JaccardJoin, choose_size_boundary


def shingle_set(text, width):
    tokens = (text or "").encode().lower().split()
    starts = range(max(len(tokens) - width + 1, min(len(tokens), 1)))
    return frozenset(tuple(tokens[start : start + width]) for start in starts)


def brute_force_links(shingle_sets, threshold):
    for i, j in combinations(range(len(shingle_sets)), 2):
        if overlap := len(shingle_sets[i] & shingle_sets[j]):
            similarity = Fraction(
                overlap, len(shingle_sets[i]) + len(shingle_sets[j]) - overlap
            )
            if similarity >= Fraction(str(threshold)):
                yield i, j, float(similarity)


def brute_force_components(rows, join):
    shingle_sets = [shingle_set(text, join.width) for _, text in rows]
    links = [link[:2] for link in brute_force_links(shingle_sets, join.threshold)]
    for i, component in find_connected_components(range(len(rows)), links).items():
        yield rows[i][0], len(shingle_sets[i]), min_non_null_id(
            rows[member][0] for member in component
        )


@pytest.fixture(scope="module")
def families():
    """Near-duplicate texts of varying length, generated by random edits, with shared boilerplate."""
    rng, texts = random.Random(4), []
    for seed, length in enumerate([1, 2, 3, 5, 7, 8, 10, 12, 16, 20, 30, 45, 70, 120]):
        variants = [words(length, seed) + words(seed % 3 * 6, 999)]
        for _ in range(80 if length == 45 else 14):
            tokens = list(rng.choice(variants))
            pos = rng.choice([0, len(tokens), rng.randrange(len(tokens) + 1)])
            tokens[pos : pos + rng.randrange(2)] = words(
                rng.randrange(2), rng.randrange(5)
            )
            variants.append(tokens)
        texts += map(" ".join, variants)
    return list(enumerate(rng.sample(texts, len(texts))))


@pytest.mark.parametrize(
    "join",
    [
        JaccardJoin(0.9, 3, block_room=1),
        JaccardJoin(0.8, 5, block_room=4000, boundary=1000),
    ],
    ids=["boundary by cost, single sets", "only subsets, small blocks"],
)
def test_components_match_brute_force(spark, families, join):
    components_df = join.components(documents(spark, families))
    assert to_multiset(components_df) == to_multiset(
        brute_force_components(families, join)
    )


def test_finds_links_across_size_boundary_and_at_threshold(spark, families):
    join = JaccardJoin(0.75, 2, block_room=2000, boundary=17)
    links, members = join.pairs(documents(spark, families))
    shingle_sets = [shingle_set(text, 2) for _, text in families]
    canonical_ids = [shingle_sets.index(doc_shingles) for doc_shingles in shingle_sets]
    expected = [
        link
        for link in brute_force_links(shingle_sets, 0.75)
        if all(canonical_ids[n] == n for n in link[:2])
    ]
    assert to_multiset(links) == to_multiset(expected) and to_multiset(
        members
    ) == to_multiset(enumerate(canonical_ids))
    assert any(similarity == 0.75 for *_, similarity in expected)
    assert any(
        len(shingle_sets[i]) <= 17 < len(shingle_sets[j]) for i, j, _ in expected
    )


def test_handles_edge_case_rows(spark):
    long_text = " ".join(words(200_000, 1))
    short_text = " ".join(words(40, 2))
    rows = [
        *enumerate(BLANK_TEXTS * 2),
        (10, "Two\vWORDS"),
        (11, " two words"),
        (12, "two"),
    ]
    rows += [
        (13, "É b"),
        (14, "é b"),
        (15, "two\xa0words"),
        (16, long_text),
        (17, f"{long_text} end"),
    ]
    rows += [
        (18, f"{long_text[:400_000]} {' '.join(words(100_000, 3))}"),
        (None, "nameless"),
    ]
    rows += [
        (20, short_text),
        (20, " ".join(words(90, 4))),
        (None, f"{short_text} a"),
        (19, f"b {short_text}"),
    ]
    rows += [(12, "two"), (None, None)]
    join = JaccardJoin(0.9, 3)
    components_df = join.components(documents(spark, rows))
    assert to_multiset(components_df) == to_multiset(brute_force_components(rows, join))


def test_links_document_whose_only_near_duplicate_has_null_id(spark):
    text = " ".join(words(60, 1))
    unrelated_text = " ".join(words(60, 2))
    docs = documents(spark, [(0, text), (None, f"{text} more"), (None, unrelated_text)])
    join = JaccardJoin(0.9, 3)
    assert to_multiset(join.components(docs)) == to_multiset(
        [(0, 58, 0), (None, 59, 0), (None, 58, None)]
    )
    assert to_multiset(join.deduplicate(docs).select("doc_id", "text")) == to_multiset(
        [(0, text), (None, unrelated_text)]
    )


@pytest.mark.parametrize("tasks", [1, 3])
def test_shingles_in_null_id_rows_are_never_exclusive(spark, tasks):
    rows = [(0, "a b c"), (None, "a b d"), (None, "e f")]
    docs = spark.createDataFrame(rows, "id long, text string").coalesce(tasks)
    assert dict(shingles.count_exclusive_shingles(docs, 1, 1000).collect()) == {0: 1}


def test_deduplicate_keeps_one_row_per_component_and_all_blank_rows(spark):
    text = " ".join(words(60, 1))
    null_id_text = " ".join(words(60, 2))
    expected = [
        (1, text),
        (4, None),
        (4, None),
        (5, ""),
        (None, null_id_text),
        (2, "unlike the rest"),
    ]
    duplicates = [
        (1, text),
        (2, f"{text} more"),
        (None, text),
        (3, text.upper()),
        (None, null_id_text),
    ]
    docs = documents(spark, duplicates + expected)
    deduped_df = JaccardJoin().deduplicate(docs)
    assert to_multiset(deduped_df.select("doc_id", "text")) == to_multiset(expected)
    assert deduped_df.columns == docs.columns and preserves_columns(deduped_df, docs)


@pytest.mark.parametrize("fan_out", [1024, 3], ids=["one hop", "several hops"])
def test_exclusive_shingles_are_not_overcounted_across_shards(
    spark, families, monkeypatch, fan_out
):
    monkeypatch.setattr(relay, "FAN_OUT", fan_out)
    monkeypatch.setattr(shingles, "_SHINGLES_PER_SHARD", 500)
    rows = families + [
        (1000 + seed, " ".join(words(300, 50 + seed))) for seed in range(10)
    ]
    shingle_sets = {doc_id: shingle_set(text, 3) for doc_id, text in rows}
    docs = spark.createDataFrame(rows, "id long, text string")
    actual_counts = dict(
        shingles.count_exclusive_shingles(
            docs, 3, sum(map(len, shingle_sets.values()))
        ).collect()
    )
    exact_counts = {
        doc_id: len(
            doc_shingles.difference(
                *(
                    shingle_sets[other_id]
                    for other_id in shingle_sets
                    if other_id != doc_id
                )
            )
        )
        for doc_id, doc_shingles in shingle_sets.items()
    }
    assert all(count <= exact_counts[doc_id] for doc_id, count in actual_counts.items())
    assert sum(actual_counts.values()) > 0.97 * sum(exact_counts.values())


@pytest.mark.parametrize("all_shingles", [10**8, 10**9, 10**11, 2 * 10**13])
def test_shuffle_fan_out_is_bounded_for_any_corpus_size(all_shingles):
    texts = [" ".join(words(500, seed)) for seed in range(200)]
    counter = shingles.ExclusiveShingleCounter(3, all_shingles)
    shingle_chunks = counter.parcel(
        pa.record_batch({"id": range(200), "text": texts}), sender=7
    )
    count_chunks = counter.sole_holders(relay.unpack_pairs(shingle_chunks), shard=7)
    assert (
        max(len(shingle_chunks), len(count_chunks)) <= relay.FAN_OUT
        and len(counter.by_shingle.spans) <= 3
    )
    assert np.all(relay.unpack_pairs(count_chunks).values > 490)


@pytest.mark.parametrize(
    "extremes", [[], [-(2**63), 2**63 - 1]], ids=["narrow", "wide"]
)
def test_shuffled_pairs_unpack_intact_and_sorted(extremes):
    keys = np.random.default_rng(0).permutation([*range(-500, 500), *extremes])
    shuffler = relay.PairShuffler(1, np.zeros_like, lambda pairs: pairs)
    unpacked = relay.unpack_pairs(
        shuffler.send(relay.KeyValuePairs(keys, ~keys), sender=0)
    )
    assert unpacked.keys.tolist() == sorted(keys) and np.array_equal(
        unpacked.values, ~unpacked.keys
    )


def test_size_boundary_grows_with_blocks_per_posting_list_not_set_count(spark):
    def compute_boundary(blocks_per_list, blocks_per_group=1):
        set_specs = product((4, 10, 40, 400), range(60))
        rows = [
            (10 * n, list(range(n)), i % blocks_per_list, blocks_per_group)
            for n, i in set_specs
        ]
        schema = "size long, prefix array<long>, block long, blocks int"
        return choose_size_boundary(spark.createDataFrame(rows, schema))

    assert [
        compute_boundary(blocks_per_list) for blocks_per_list in (1, 4, 12, 60)
    ] == [0, 40, 100, 400]
    # Subset keys can't prune pairs within a group of near-duplicates, so they save no work here.
    assert compute_boundary(60, blocks_per_group=60) == 0


def test_rejects_threshold_too_low_to_guarantee_two_shared_shingles():
    with pytest.raises(ValueError, match="threshold"):
        JaccardJoin(threshold=0.5)
