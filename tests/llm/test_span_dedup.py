"""Span deduplication keeps only the first occurrence of a passage and preserves all other text."""

import random

import pytest

from tests.compare import to_multiset, index_by_key
from tests.llm.corpus import BLANK_TEXTS, documents, preserves_columns, prose, sentences
from tierpay.llm.span_dedup import remove_repeated_spans

PASSAGE = prose(7, seed=100)


def brute_force_dedup(texts):
    seen = set()
    for doc_id, doc_sentences in enumerate(texts):
        duplicate_indices = set()
        for start in range(len(doc_sentences) - 2):
            if tuple(doc_sentences[start : start + 3]) in seen:
                duplicate_indices.update(range(start, start + 3))
            seen.add(tuple(doc_sentences[start : start + 3]))
        remaining = [
            sentence
            for i, sentence in enumerate(doc_sentences)
            if i not in duplicate_indices
        ]
        yield doc_id, "".join(remaining), len(duplicate_indices)


def test_matches_sequential_brute_force_dedup(spark):
    rng = random.Random(2)
    sentence_pool = [f"{sentence} " for sentence in sentences(9, seed=1, length=3)]
    texts = [rng.choices(sentence_pool, k=rng.randrange(15)) for _ in range(150)]
    rows = rng.sample(list(enumerate(map("".join, texts))), len(texts))
    result_df = remove_repeated_spans(documents(spark, rows))
    assert to_multiset(
        result_df.select("doc_id", "text", "removed_sentences")
    ) == to_multiset(brute_force_dedup(texts))


def test_removes_long_and_short_duplicate_spans_exactly(spark):
    (long_sentence,), cjk_punct_text = sentences(1, seed=5, length=55), prose(
        3, 9
    ).replace(". ", "。")
    prefix = f"Été 🙂. {prose(2, 3)}\n\n"
    suffix = prose(2, 4)
    short_span = "Yes. No. Thank you."
    texts = {
        1: f"{prose(2, 1)} {PASSAGE} {prose(2, 2)}\n{long_sentence}\n{short_span}",
        2: f"{prefix}{PASSAGE.replace('. ', '.\n')} {suffix}",
        3: f"{long_sentence} {prose(1, 6)}",
        4: f"{prose(4, 7)} {short_span}",
        5: f"{prose(30_000, 8)} {PASSAGE}",
        6: f"{cjk_punct_text}\n一。{cjk_punct_text}",
    }
    docs = documents(spark, texts.items())
    result_df = remove_repeated_spans(docs)
    rows_by_id = index_by_key(result_df, "doc_id")
    expected_texts = {
        2: prefix + suffix,
        3: prose(1, 6),
        5: f"{prose(30_000, 8)} ",
        6: f"{cjk_punct_text}\n一。",
    }
    expected_texts[4] = f"{prose(4, 7)} "
    assert {
        doc_id: row.text for doc_id, row in rows_by_id.items()
    } == texts | expected_texts
    assert rows_by_id[2][-3:] == (
        7,
        56,
        [(len(prefix), len(prefix) + len(PASSAGE) + 1)],
    )
    assert rows_by_id[1][-3:] == (0, 0, [])
    assert preserves_columns(result_df, docs)


def test_removes_only_whole_sentences_when_span_starts_and_ends_mid_sentence(spark):
    opening, closing = sentences(2, seed=1, length=25)
    middle = " ".join(sentences(3, seed=2, length=2))
    first_text, second_text = (
        f"{word} {opening} {middle} {closing[:-1]} {word}." for word in ("A", "B")
    )
    rows_by_id = index_by_key(
        remove_repeated_spans(documents(spark, [(1, first_text), (2, second_text)])),
        "doc_id",
    )
    assert (rows_by_id[1].text, rows_by_id[2].text) == (
        first_text,
        second_text.replace(f"{middle} ", ""),
    )
    assert (rows_by_id[2].removed_sentences, rows_by_id[2].removed_words) == (3, 6)


@pytest.mark.parametrize("tasks", [1, 3])
def test_handles_edge_case_rows(spark, tasks):
    null_id_text = prose(5, 1)
    unchanged_rows = [
        (1, PASSAGE),
        (1, PASSAGE),
        (1, f"{PASSAGE} More."),
        (2, prose(9, 2)),
    ]
    unchanged_rows += [(None, null_id_text)] * 2 + [(3, text) for text in BLANK_TEXTS]
    duplicate_rows = [(None, PASSAGE), (2, PASSAGE), (2, PASSAGE)]
    result_df = remove_repeated_spans(
        documents(spark, duplicate_rows + unchanged_rows).coalesce(tasks)
    )
    assert to_multiset(result_df.select("doc_id", "text")) == to_multiset(
        unchanged_rows + [(n, "") for n, _ in duplicate_rows]
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_spans(documents(spark, [])).collect() == []
