"""Small corpora for the tests. All words and texts are synthetic."""

import random
from collections.abc import Hashable, Iterable
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
VOCABULARY = list(
    map("".join, product("bdfgklmnprst", "aeiou", "lmnrst", ["", "a", "en"]))
)
BLANK_TEXTS = [None, "", " \t\r\n"]

# Names that collide with the operators' internal columns, plus one that needs quoting.
CONFLICTING_COLUMNS = [
    "id",
    "key",
    "node",
    "count",
    "rank",
    "lot",
    "offset",
    "value",
    "others",
    "a.b",
]


def words(count: int, seed: int) -> list[str]:
    return random.Random(seed).choices(VOCABULARY, k=count)


def sentences(count: int, seed: int, length: int = 8) -> list[str]:
    sampled_words = words(count * length, seed)
    return [f"{' '.join(sampled_words[i::count]).capitalize()}." for i in range(count)]


def prose(n_sentences: int, seed: int) -> str:
    """Generate a text of ``n_sentences`` eight-word sentences."""
    return " ".join(sentences(n_sentences, seed))


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame from ``(doc_id, text[, source])`` tuples, adding ``CONFLICTING_COLUMNS``."""
    records = [
        (doc_id, text, "en", *(source or ["web"]), None if text is None else len(text))
        for doc_id, text, *source in rows
    ]
    return with_conflicting_columns(
        spark.createDataFrame(records, DOCUMENTS_SCHEMA).coalesce(3)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(F.lit(name).alias(name) for name in CONFLICTING_COLUMNS))


def preserves_columns(result_df: DataFrame, input_df: DataFrame) -> bool:
    """Check that the input columns come first and the first row's conflicting columns are intact."""
    row = result_df.first()
    starts_with_input_cols = (
        result_df.columns[: len(input_df.columns)] == input_df.columns
    )
    return starts_with_input_cols and all(
        row[name] == name for name in CONFLICTING_COLUMNS
    )


def find_connected_components(
    nodes: Iterable[Hashable], edges: Iterable[tuple]
) -> dict[Hashable, frozenset]:
    """Map each node to the set of nodes in its connected component."""
    components = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        if dst not in components[src]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return components


def min_non_null_id(ids: Iterable[int | None]) -> int | None:
    return min((row_id for row_id in ids if row_id is not None), default=None)
