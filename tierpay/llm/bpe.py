"""Byte-pair encoding (BPE) over a trie of distinct words, and decoding.

Removing the last token of an encoding gives the encoding of the remaining prefix. Each prefix is
therefore fully described by its last token: the only token ending at that position that no merge
rule would combine with the preceding token. A depth-first traversal of the trie finds that token
once per node, however many words share the prefix, and backtracks to recover each word's encoding.

Each task encodes its own partition, so there is no shuffle. The ``tokenizers`` library handles
normalization, pre-tokenization and decoding as set in the tokenizer file; its encoder is not used.
"""

import json
import math
import os
import re
from array import array
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from itertools import batched, chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tierpay.llm.frames import spare_name
from tierpay.llm.text import (
    clean_text,
    limit_arrow_batch_size,
    to_list_array,
    chunk_by_bytes,
    tokenize_whitespace,
)

_END_OF_WORD_KEY = None
# This prefix never occurs in a byte-level word and sorts before all of them.
_SPECIAL_TOKEN_MARKER = " "
_NON_SPACE_WHITESPACE = re.compile(r"[^\S ]")
# Per-task memory limits: bytes of text buffered before encoding its distinct words, words per
# pre-tokenization batch or trie, and entries in each traversal LRU cache.
_BYTES_AT_ONCE = 32 << 20
_WORDS_AT_ONCE = 256
_REMEMBERED = 1 << 16


class MergeRules:
    """Encodes words using a vocabulary's BPE merge rules."""

    def __init__(
        self,
        vocabulary: dict[str, int],
        merges: Iterable[Iterable[str]],
        end_of_word_suffix: str,
    ):
        self._word_end = end_of_word_suffix
        self._ranks: dict[tuple[int, int], int] = {}
        self._origins: dict[int, tuple[int, int, int]] = {}
        # Tokens the encoder can produce, as token text -> (token id, length in symbols).
        self._usable = {
            token_text: (token_id, 1)
            for token_text, token_id in vocabulary.items()
            if len(token_text.removesuffix(end_of_word_suffix)) == 1
        }
        for rank, (left, right) in enumerate(merges):
            pair = vocabulary[left], vocabulary[right]
            if vocabulary[left + right] in self._origins:
                raise ValueError(f"several merges make the token {left + right!r}")
            if (
                left in self._usable
                and right in self._usable
                and self._stay_apart(*pair)
            ):
                length = self._usable[left][1] + self._usable[right][1]
                self._usable[left + right] = vocabulary[left + right], length
            self._ranks[pair] = rank
            self._origins[vocabulary[left + right]] = rank, *pair
        self._beginnings = {
            token_text[:end]
            for token_text, (_, length) in self._usable.items()
            for end in range(length)
        }

    def encode(self, words: Iterable[str]) -> Iterator[tuple[str, list[int]]]:
        """Yield each word with its token ids. Pass sorted words, as a trie is built per batch."""
        extend_suffix, is_valid_pair = map(
            lru_cache(_REMEMBERED), (self._extend, self._stay_apart)
        )
        for batch in batched(words, _WORDS_AT_ONCE):
            root: dict = {}
            for word in batch:
                node = root
                for symbol in word[:-1]:
                    node = node.get(symbol) or node.setdefault(symbol, {})
                node.setdefault(word[-1] + self._word_end, {})[_END_OF_WORD_KEY] = word
            encodings = dict(self._walk(root, extend_suffix, is_valid_pair))
            yield from ((word, encodings[word]) for word in batch)

    @staticmethod
    def _walk(
        root: dict, extend_suffix: Callable, is_valid_pair: Callable
    ) -> Iterator[tuple[str, list]]:
        """Traverse the trie depth-first, storing each prefix's last token and its length in ``path``."""
        path: list[tuple[int, int]] = []
        stack = [(0, "", symbol, node) for symbol, node in root.items()]
        while stack:
            depth, suffix, symbol, node = stack.pop()
            del path[depth:]
            suffix, candidates = extend_suffix(suffix, symbol)
            for token_id, length in candidates:
                if (
                    length == 1
                    or length > depth
                    or is_valid_pair(path[-length][0], token_id)
                ):
                    break
            path.append((token_id, length))
            for symbol, child in node.items():
                if symbol is _END_OF_WORD_KEY:
                    yield child, _backtrack_tokens(path)
                else:
                    stack.append((depth + 1, suffix, symbol, child))

    def _extend(
        self, suffix: str, symbol: str
    ) -> tuple[str, tuple[tuple[int, int], ...]]:
        """Append ``symbol`` and return the longest resulting suffix that is a prefix of a token.

        Also return the tokens that end at this position, longest first.
        """
        if symbol not in self._usable:
            raise ValueError(f"the vocabulary lacks the symbol {symbol!r}")
        suffixes = [suffix[start:] + symbol for start in range(len(suffix) + 1)]
        candidates = zip(map(self._usable.get, suffixes), range(len(suffixes), 0, -1))
        tokens = tuple(
            token for token, length in candidates if token and token[1] == length
        )
        return next((text for text in suffixes if text in self._beginnings), ""), tokens

    def _stay_apart(self, left: int, right: int) -> bool:
        """Return whether encoding the two tokens' concatenated text gives the same two tokens.

        Undo their merges in reverse order. At each step, the pair at the boundary must not have a
        merge rule that ranks before the merge that consumed one of its tokens. Merges of equal rank
        apply from left to right.
        """
        rank_limit = math.inf
        ranks = self._ranks
        origins = self._origins
        while ranks.get((left, right), math.inf) >= rank_limit:
            left_merge = origins.get(left)
            right_merge = origins.get(right)
            if right_merge and not (left_merge and left_merge > right_merge):
                rank_limit = right_merge[0] + 1
                right = right_merge[1]
            elif left_merge:
                rank_limit, _, left = left_merge
            else:
                return True
        return False


class BpeTokenizer:
    """A byte-level BPE tokenizer loaded from a ``tokenizers`` JSON file.

    A relative ``path`` is resolved against the ``TOKENIZER_DIR`` environment variable, if set.
    Output matches the library's without added special tokens, truncation or padding. A special
    token that appears literally in the text is encoded as that token and preserved when decoding.
    """

    def __init__(self, path: str):
        tokenizer = Tokenizer.from_file(
            os.path.join(os.environ.get("TOKENIZER_DIR", ""), path)
        )
        config = json.loads(tokenizer.to_str())
        model = config["model"]
        unsupported_options = (
            "dropout",
            "continuing_subword_prefix",
            "byte_fallback",
            "ignore_merges",
        )
        if model["type"] != "BPE" or any(map(model.get, unsupported_options)):
            raise ValueError(f"{path} is not a plain BPE tokenizer")
        self._merges = MergeRules(
            model["vocab"], model["merges"], model["end_of_word_suffix"] or ""
        )
        self._normalizer = tokenizer.normalizer
        self._splitter = tokenizer.pre_tokenizer
        self._decoder = tokenizer.decoder
        self._specials = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        special_patterns = sorted(map(re.escape, self._specials), key=len, reverse=True)
        self._special_pattern = re.compile(f"({'|'.join(special_patterns) or '(?!)'})")
        self._spellings = pa.array(
            map(tokenizer.id_to_token, range(tokenizer.get_vocab_size()))
        )
        self._ignores_spacing = self._words(" a \t\n\v\f\r b ") == ["a", "b"]

    def encode(self, batches: Iterable[pa.Array]) -> Iterator[pa.Array]:
        """Yield one array per batch slice, with each text's token ids packed as little-endian uint32."""
        buffer, buffered_bytes = [], 0
        for texts in (
            batch[row_slice] for batch in batches for row_slice in chunk_by_bytes(batch)
        ):
            buffer.append(self._chunks(texts))
            if (buffered_bytes := buffered_bytes + texts.nbytes) >= _BYTES_AT_ONCE:
                yield from self._encode_together(buffer)
                buffer, buffered_bytes = [], 0
        if buffer:
            yield from self._encode_together(buffer)

    def decode(self, ids: pa.Array) -> pa.Array:
        """Decode each packed or unpacked list of ids to text, skipping null and unknown ids."""
        id_lists = (
            unpack_token_ids(ids.fill_null(b""))
            if pa.types.is_binary(ids.type)
            else ids
        )
        flat_ids = id_lists.flatten().fill_null(-1).to_numpy()
        in_vocabulary = (flat_ids >= 0) & (flat_ids < len(self._spellings))
        row_indices = pc.list_parent_indices(id_lists).to_numpy()[in_vocabulary]
        token_lists = to_list_array(
            self._spellings.take(flat_ids[in_vocabulary]),
            np.bincount(row_indices, None, len(ids)),
        )
        if self._decoder is None:
            texts = pc.binary_join(token_lists, " ")
        else:
            texts = pa.array(
                map(self._decoder.decode, token_lists.to_pylist()), pa.string()
            )
        return pc.if_else(ids.is_valid(), texts, None)

    def _encode_together(self, batches: list[pa.ListArray]) -> Iterator[pa.Array]:
        batches[:] = pa.chunked_array(batches).unify_dictionaries().chunks
        pa.default_memory_pool().release_unused()
        packed_ids = self._encode_chunks(batches[0].values.dictionary)
        for batch in batches:
            encoded_chunks = pa.ListArray.from_arrays(
                batch.offsets, packed_ids.take(batch.values.indices)
            )
            yield pc.binary_join(encoded_chunks, b"")

    def _chunks(self, texts: pa.Array) -> pa.ListArray:
        """Split each text into dictionary-encoded chunks that can be tokenized independently."""
        if not self._ignores_spacing:
            return to_list_array(texts.dictionary_encode(), np.ones(len(texts)))
        tokenized = tokenize_whitespace(texts)
        return to_list_array(
            pa.DictionaryArray.from_arrays(tokenized.codes, tokenized.vocabulary),
            tokenized.counts,
        )

    def _encode_chunks(self, chunks: pa.Array) -> pa.Array:
        word_arrays = [pa.array([], pa.string())]
        word_counts = array("q")
        for start in range(0, len(chunks), _WORDS_AT_ONCE):
            words, batch_counts = self._words_of_all(
                chunks[start : start + _WORDS_AT_ONCE].to_pylist()
            )
            word_arrays.append(pa.array(words, pa.string()))
            word_counts.extend(batch_counts)
        words = pa.concat_arrays(word_arrays)
        distinct_words = words.unique().sort()
        encoded_words = self._encode_sorted(distinct_words).take(
            pc.index_in(words, distinct_words)
        )
        return pc.binary_join(to_list_array(encoded_words, word_counts), b"")

    def _encode_sorted(self, words: pa.Array) -> pa.Array:
        special_tokens = words.filter(
            pc.starts_with(words, _SPECIAL_TOKEN_MARKER)
        ).to_pylist()
        flat_ids = array(
            "I",
            [
                self._specials[word.removeprefix(_SPECIAL_TOKEN_MARKER)]
                for word in special_tokens
            ],
        )
        token_counts = array("q", [1] * len(special_tokens))
        for _, token_ids in self._merges.encode(
            word.as_py() for word in words[len(special_tokens) :]
        ):
            flat_ids.extend(token_ids)
            token_counts.append(len(token_ids))
        packed_ids = (
            pa.array(np.array(flat_ids, "<u4")).view(pa.binary(4)).cast(pa.binary())
        )
        return pc.binary_join(to_list_array(packed_ids, token_counts), b"")

    def _words_of_all(self, chunks: list[str]) -> tuple[Iterable[str], Iterable[int]]:
        """Pre-tokenize chunks into words and per-chunk word counts, in one library call if possible."""
        joined = " ".join(chunks)
        is_plain_text = not (
            self._special_pattern.search(joined) or _NON_SPACE_WHITESPACE.search(joined)
        )
        if self._ignores_spacing and is_plain_text:
            normalized = self._normalised(joined)
            end_offsets = np.cumsum([len(chunk) + 1 for chunk in normalized.split(" ")])
            if len(end_offsets) == len(chunks):
                word_spans = self._splitter.pre_tokenize_str(normalized)
                cumulative_counts = np.searchsorted(
                    [span[0] for _, span in word_spans], end_offsets
                )
                return [word for word, _ in word_spans], np.diff(
                    cumulative_counts, prepend=0
                ).tolist()
        words_by_chunk = [self._words(chunk) for chunk in chunks]
        return chain.from_iterable(words_by_chunk), map(len, words_by_chunk)

    def _words(self, chunk: str) -> list[str]:
        """Pre-tokenize a chunk into words, prefixing special tokens with ``_SPECIAL_TOKEN_MARKER``."""
        words: list[str] = []
        for segment in self._special_pattern.split(chunk):
            if segment in self._specials:
                words.append(_SPECIAL_TOKEN_MARKER + segment)
            else:
                words += [
                    word
                    for word, _ in self._splitter.pre_tokenize_str(
                        self._normalised(segment)
                    )
                ]
        return words

    def _normalised(self, text: str) -> str:
        return self._normalizer.normalize_str(text) if self._normalizer else text


def encode_documents(
    docs_df: DataFrame,
    tokenizer: BpeTokenizer,
    *,
    packed: bool = False,
    round_trip: bool = False,
    text_column: str = "text",
) -> DataFrame:
    """Add ``n_tokens`` and ``token_ids`` for each full text, plus ``decoded`` if ``round_trip`` is set.

    Token ids are an array or, if ``packed``, little-endian uint32 values in a binary column. Null
    text is treated as empty and produces no tokens. Each text must fit in task memory. Rows are
    encoded independently, empty input gives empty output, and existing columns with the same names
    as the output columns are overwritten.
    """
    fields = {"n_tokens": "long", "token_ids": "binary" if packed else "array<int>"}
    fields |= {"decoded": "string"} if round_trip else {}

    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for packed_ids in tokenizer.encode(batches):
            ids = unpack_token_ids(packed_ids)
            columns = [
                pc.list_value_length(ids).cast(pa.int64()),
                packed_ids if packed else ids,
            ]
            columns += [tokenizer.decode(ids)] if round_trip else []
            yield pa.StructArray.from_arrays(columns, list(fields))

    limit_arrow_batch_size(docs_df.sparkSession)
    temp_column = spare_name("tokens")
    schema = ", ".join(map(" ".join, fields.items()))
    tokenized_df = docs_df.withColumn(
        temp_column, F.arrow_udf(encode, schema)(clean_text(text_column))
    )
    return tokenized_df.withColumns(
        {name: F.col(temp_column)[name] for name in fields}
    ).drop(temp_column)


def decode_token_ids(ids: Column | str, tokenizer: BpeTokenizer) -> Column:
    """Decode a column of packed or unpacked token ids to text, preserving nulls."""

    def decode(batch: pa.Array) -> pa.Array:
        return tokenizer.decode(batch)

    return F.arrow_udf(decode, "string")(ids)


def unpack_token_ids(packed: pa.Array) -> pa.Array:
    """Unpack binary token ids into lists of integers."""
    ids = np.frombuffer(b"".join(packed.to_pylist()), "<i4")
    return to_list_array(ids, pc.binary_length(packed).to_numpy() // 4)


def _backtrack_tokens(path: list[tuple[int, int]]) -> list[int]:
    token_ids, end = [], len(path)
    while end:
        token_id, length = path[end - 1]
        token_ids.append(token_id)
        end -= length
    return token_ids[::-1]
