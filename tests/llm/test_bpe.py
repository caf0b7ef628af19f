"""Test that trie-based BPE encoding produces the same tokens as applying the merges in order."""

import os
import random
import struct
from functools import cache
from itertools import pairwise, product

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import BLANK_TEXTS, documents, preserves_columns, prose
from tierpay.llm.bpe import (
    BpeTokenizer,
    MergeRules,
    decode_token_ids,
    encode_documents,
    unpack_token_ids,
)

WORD_LEVEL = "word_bpe_49k.json"
BYTE_LEVEL = "byte_bpe_50k.json"

# Synthetic text fragments that cover tokenizer edge cases.
FRAGMENTS = [
    *(
        "<|endoftext|>",
        "<|startoftext|>",
        "<|ENDOFTEXT|>",
        "</w>",
        "it's",
        "'LL",
        "ΟΔΟΣ",
        "İß",
    ),
    *(
        "e\N{COMBINING ACUTE ACCENT}",
        "\N{COMBINING ACUTE ACCENT}",
        "\N{LINE SEPARATOR}",
    ),
    *("\xa0", "\x85", "\x1c", "\0", " ", "\r\n", "😀😀😀", "日本語"),
    *("1234", "½", "aaaaaaa", "!" * 70, "the", "ing"),
]


@cache
def both(name):
    return BpeTokenizer(name), Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], name)
    )


def apply_merges_in_order(word, merges):
    tokens = list(word)
    while applicable_merges := [pair for pair in merges if pair in pairwise(tokens)]:
        i = list(pairwise(tokens)).index(applicable_merges[0])
        tokens[i : i + 2] = [tokens[i] + tokens[i + 1]]
    return tokens


@pytest.mark.parametrize("seed", range(20))
def test_random_merge_rules_match_reference_bpe_on_all_short_words(seed):
    rng = random.Random(seed)
    tokens = ["a", "b"]
    merges = []
    while len(merges) < 12:
        pair = rng.choice(tokens), rng.choice(tokens)
        if "".join(pair) not in tokens:
            merges.append(pair)
            tokens.append("".join(pair))
    words = [
        "".join(letters) for n in range(1, 10) for letters in product("ab", repeat=n)
    ]
    encoded = MergeRules(
        {token: i for i, token in enumerate(tokens)}, merges, ""
    ).encode(words)
    actual = {word: [tokens[token_id] for token_id in ids] for word, ids in encoded}
    assert actual == {word: apply_merges_in_order(word, merges) for word in words}


@pytest.mark.parametrize("name", [WORD_LEVEL, BYTE_LEVEL])
@settings(deadline=None, database=None, max_examples=150)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS) | st.text()).map("".join), min_size=1)
)
def test_encode_and_decode_match_reference_tokenizer(name, texts):
    tokenizer, reference = both(name)
    ids = unpack_token_ids(pa.concat_arrays(list(tokenizer.encode([pa.array(texts)]))))
    expected = [reference.encode(text, add_special_tokens=False).ids for text in texts]
    assert ids.to_pylist() == expected
    decoded = [
        reference.decode(token_ids, skip_special_tokens=False) for token_ids in expected
    ]
    assert tokenizer.decode(ids).to_pylist() == decoded


def test_encode_documents_handles_edge_cases_without_truncation(spark):
    tokenizer, reference = both(WORD_LEVEL)
    texts = [
        *BLANK_TEXTS,
        "".join(FRAGMENTS),
        prose(60_000, 1),
        "ab" * 30_000,
        "twice",
        "twice",
    ]
    docs = documents(spark, [(None, text) for text in texts])
    encoded_df = encode_documents(docs, tokenizer, packed=True, round_trip=True)
    rows = encoded_df.collect()
    assert len(rows) == len(texts) and preserves_columns(encoded_df, docs)
    for row in rows:
        ids = reference.encode(row.text or "", add_special_tokens=False).ids
        decoded = reference.decode(ids, skip_special_tokens=False)
        assert row[-3:] == (len(ids), struct.pack(f"<{len(ids)}I", *ids), decoded)
    assert encode_documents(docs.limit(0), tokenizer).collect() == []


@pytest.mark.parametrize("packed", [False, True])
def test_byte_level_round_trip_is_lossless(spark, packed):
    tokenizer = both(BYTE_LEVEL)[0]
    texts = ["", " \t\r\n", "".join(FRAGMENTS), prose(200, 1)]
    encoded_df = encode_documents(
        documents(spark, enumerate(texts)), tokenizer, packed=packed
    )
    decoded_df = encoded_df.select("doc_id", decode_token_ids("token_ids", tokenizer))
    assert sorted(decoded_df.collect()) == list(enumerate(texts))


def test_decode_preserves_null_and_skips_unknown_ids(spark):
    ids_df = spark.createDataFrame(
        [(None,), ([-1, 64, None, 10**6, 65],)], "ids array<int>"
    )
    assert ids_df.select(decode_token_ids("ids", both(BYTE_LEVEL)[0])).collect() == [
        (None,),
        ("ab",),
    ]
