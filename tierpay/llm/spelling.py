"""Group rare spelling variants under frequent words at edit distance one.

The corpus is first aggregated into a vocabulary. Words of equal or adjacent length are then
partitioned into *cells*, each covering the edits in one range of positions: two words that differ
within the range match outside it. Oversized cells are split recursively, so even a stem shared by a
third of all words causes no skew. Each task finds neighbours within its cells with a ``GramIndex``.
"""

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierpay.llm.frames import Materializer, settle, workspace
from tierpay.llm.grams import GramIndex
from tierpay.llm.text import clean_text
from tierpay.operators.joins import broadcast_if_small, union_by_name

LATIN_LETTERS = r"A-Za-zÀ-ÿ"

# Each word is in two cells as the shorter word of a pair, and in two as the longer.
_CELLS_PER_WORD = 4


def explode_words(
    text: Column | str, min_length: int = 1, letters: str = LATIN_LETTERS
) -> Column:
    """Explode text into one row per maximal run of at least ``min_length`` ``letters``.

    Only A to Z are lowercased. The text is never truncated, and null text produces no rows.
    """

    def lowercase_ascii(word: Column) -> Column:
        ascii_lowered = F.translate(
            word, string.ascii_uppercase, string.ascii_lowercase
        )
        return F.when(F.octet_length(word) == F.length(word), F.lower(word)).otherwise(
            ascii_lowered
        )

    words = F.regexp_extract_all(
        clean_text(text), F.lit(f"[{letters}]{{{min_length},}}"), 0
    )
    return F.explode(F.transform(words, lowercase_ascii))


def group_spelling_variants(
    occurrences: DataFrame,
    *,
    min_length: int = 7,
    min_count: int = 2,
    dominance: float = 10,
    list_words: int = 12,
    block_words: int = 4096,
    word_column: str = "word",
) -> DataFrame:
    """Map each distinct word in ``occurrences`` (one row per occurrence) to its canonical spelling.

    Returns one row per ``word`` with at least ``min_length`` code points and a count ``n`` of at
    least ``min_count``. ``n_near`` counts the qualifying words that differ from it by one inserted,
    deleted or substituted code point. The most frequent of these, with ties broken by code point
    order, is its ``form`` if its count ``form_n`` is at least ``dominance`` times ``n``; otherwise
    both are null. ``root`` is the last word in the chain of ``form`` links.

    Null and empty words and all other columns are ignored. Words have no maximum length, and empty
    input produces no rows. ``list_words`` is the frequency threshold for pruning the n-gram index,
    and each task indexes about ``block_words`` words at a time. Neither affects the result.
    """
    if dominance <= 1 or min(min_length, list_words, block_words) < 1:
        raise ValueError(
            "dominance must exceed 1, and all lengths and sizes must be positive"
        )
    with workspace(occurrences.sparkSession) as materialize:
        word_counts = materialize(
            occurrences.select(clean_text(word_column).alias("word"))
            .groupBy("word")
            .agg(F.count("*").alias("n"))
            .filter((F.length("word") >= min_length) & (F.col("n") >= min_count))
        )
        pairs = _find_one_edit_pairs(word_counts, list_words, block_words, materialize)
        symmetric_pairs_sql = "stack(2, one, one_n, two, two_n, two, two_n, one, one_n)"
        sort_key = F.struct(-F.col("near_n"), "near", "near_n")
        dominant_neighbour = F.min(
            F.when(F.col("near_n") >= dominance * F.col("n"), sort_key)
        )
        forms = materialize(
            pairs.selectExpr(f"{symmetric_pairs_sql} AS (word, n, near, near_n)")
            .groupBy("word")
            .agg(F.count("*").alias("n_near"), dominant_neighbour.alias("best"))
            .selectExpr("word", "n_near", "best.near AS form", "best.near_n AS form_n")
        )
        return settle(
            word_counts.join(forms, "word", "left")
            .join(_roots(forms, materialize), "word", "left")
            .selectExpr(
                *("word", "form", "coalesce(root, word) AS root"),
                *("n", "coalesce(n_near, 0L) AS n_near", "form_n"),
            )
        )


def _find_one_edit_pairs(
    word_counts: DataFrame, list_words: int, block_words: int, materialize: Materializer
) -> DataFrame:
    """Return each word pair at edit distance one once, as ``one`` and ``two`` with their counts."""

    def find_block_pairs(block: pa.Table) -> pa.Table:
        cell, span, low, high = (
            block[name].to_numpy() for name in ("cell", "span", "low", "high")
        )
        pairs = [np.zeros((2, 0), np.int64)]
        for left, right, edit_position in GramIndex(
            block["word"], cell, span, list_words
        ).neighbours():
            in_range = (low[left] <= edit_position) & (edit_position < high[left])
            pairs.append([left[in_range], right[in_range]])
        columns = [
            block[name].take(indices)
            for indices in np.hstack(pairs)
            for name in ("word", "n")
        ]
        return pa.table(columns, ["one", "one_n", "two", "two_n"])

    n_blocks = word_counts.count() * _CELLS_PER_WORD // block_words + 1
    replicated = _replicate_to_cells(word_counts, block_words, materialize).withColumn(
        "block", F.pmod("cell", F.lit(n_blocks))
    )
    return replicated.groupBy("block").applyInArrow(
        find_block_pairs, "one string, one_n long, two string, two_n long"
    )


def _replicate_to_cells(
    word_counts: DataFrame, capacity: int, materialize: Materializer
) -> DataFrame:
    """Replicate each word to the cells whose ranges ``[low, high)`` cover its edit positions.

    ``span`` is the length of the shorter word in a pair. Single-position cells are never split:
    their words differ in at most two letters, so the alphabet size bounds the cell size.
    """
    pending = (
        word_counts.selectExpr(
            "*", "explode(array(length(word), length(word) - 1)) AS span"
        )
        .filter("span > 0")
        .selectExpr("*", "0 AS low", "span + 1 AS high")
    )
    midpoint = "int((low + high) DIV 2)"
    cell_key = "xxhash64(span, low, high, left(word, low), right(word, span - high))"
    assigned = []
    while True:
        split_cells = pending.selectExpr(
            "word",
            "n",
            "span",
            f"stack(2, low, {midpoint}, {midpoint}, high) AS (low, high)",
        ).withColumn("cell", F.expr(cell_key))
        cell_sizes = split_cells.filter("high - low > 1").groupBy("cell").count()
        oversized_cells = broadcast_if_small(
            materialize(cell_sizes.filter(F.col("count") > capacity))
        )
        assigned.append(split_cells.join(oversized_cells, "cell", "left_anti"))
        if oversized_cells.isEmpty():
            return union_by_name(assigned)
        pending = materialize(split_cells.join(oversized_cells, "cell", "left_semi"))


def _roots(forms: DataFrame, materialize: Materializer) -> DataFrame:
    """Resolve each variant's ``root``. Counts grow geometrically along a chain, so it is short."""
    variants = forms.select("word", "form").dropna()
    root_children = variants.join(
        variants.selectExpr("word AS form"), "form", "left_anti"
    )
    levels = [materialize(root_children.selectExpr("word", "form AS root"))]
    while not levels[-1].isEmpty():
        children = variants.join(levels[-1].withColumnRenamed("word", "form"), "form")
        levels.append(materialize(children.select("word", "root")))
    return union_by_name(levels)
