"""Build a tokenised training mix from raw documents using the ``tierpay.llm`` operators.

Each stage consumes the output of the previous one, and all but the last preserve their input
columns. ``sf_dir`` is the directory containing ``documents.parquet`` and ``labels.parquet``.
Documents must have ``doc_id``, ``text`` and ``source`` columns. Empty input produces empty output
at every stage. Texts are processed whole regardless of length, so each must fit in a single task.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierpay.llm.bpe import BpeTokenizer, encode_documents
from tierpay.llm.frames import settle, spare_name
from tierpay.llm.jaccard import JaccardJoin
from tierpay.llm.mixing import mix_sources, explode_copies
from tierpay.llm.queries import (
    QUALITY_CUTOFF,
    TOKENIZER_FILE,
    train_quality_classifier,
    read_table,
    assign_source_weights,
)
from tierpay.llm.span_dedup import remove_repeated_spans
from tierpay.llm.text import has_words
from tierpay.operators.joins import deduplicate_with_counts


def drop_junk(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out rows that score below the quality cutoff or contain no words.

    Rows are scored independently, so duplicates are either all kept or all dropped.
    """
    return docs.filter(
        train_quality_classifier(docs, sf_dir).score("text") >= QUALITY_CUTOFF
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate at 80% Jaccard similarity of five-word shingles, keeping all rows without words.

    Each group keeps the row with the lowest id, with nulls ordered last. Duplicate rows that contain
    words are reduced to one; different texts that share an id are distinguished by their hash.
    """
    return JaccardJoin(threshold=0.8, width=5).deduplicate(docs)


def drop_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove previously seen spans, update ``n_chars`` and drop rows that lose all their words.

    Other rows, including those with null or empty text, are unchanged. Rows with the same id tie in
    the ordering, so duplicate rows do not remove spans from each other.
    """
    deduped_df = remove_repeated_spans(
        _pack_passthrough_columns(docs, "doc_id", "text")
    )
    is_shortened = F.col("removed_words") > 0
    result_df = deduped_df.filter(~is_shortened | has_words("text"))
    if "n_chars" in docs.columns:
        n_chars = F.when(is_shortened, F.length("text")).otherwise(
            F.col("others.n_chars")
        )
        result_df = result_df.withColumn(
            "others", F.col("others").withField("n_chars", n_chars)
        )
    return _unpack_passthrough_columns(result_df, docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target weight, dropping rows without words.

    Duplicate rows share one random draw, so each is sampled the same number of times.
    """
    mixed_df = mix_sources(
        _pack_passthrough_columns(docs, "doc_id", "text", "source"),
        assign_source_weights(docs),
    )
    return _unpack_passthrough_columns(explode_copies(mixed_df), docs)


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token ids and the SHA-256 of their decoded text. Null text has no tokens.

    Duplicate rows are encoded once, then expanded into rows with a zero-based ``epoch``.
    """
    distinct_df = deduplicate_with_counts(docs.select("doc_id", "source", "text"))
    encoded_df = encode_documents(
        distinct_df, BpeTokenizer(TOKENIZER_FILE), round_trip=True
    )
    hashed_df = encoded_df.withColumn("decoded_sha256", F.sha2("decoded", 256))
    return explode_copies(hashed_df).select(
        "doc_id", "source", "n_tokens", "token_ids", "decoded_sha256", "epoch"
    )


STAGES = [
    ("quality", drop_junk),
    ("near_duplicates", drop_near_copies),
    ("repeated_passages", drop_repeated_passages),
    ("mixing", mix),
    ("tokens", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents, writing each result to shared storage and reading it back."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = settle(stage(spark, docs, sf_dir))
    return docs


def _pack_passthrough_columns(docs: DataFrame, *required_cols: str) -> DataFrame:
    """Pack all but the required columns into an ``others`` struct so operators can't overwrite them."""
    # Add a placeholder field because a struct can't be empty.
    passthrough = F.struct("*", F.lit(0).alias(spare_name("filler"))).dropFields(
        *required_cols
    )
    return docs.select(*required_cols, passthrough.alias("others"))


def _unpack_passthrough_columns(df: DataFrame, original_df: DataFrame) -> DataFrame:
    packed_cols = df.schema["others"].dataType.names
    return df.select(
        [df.others[c].alias(c) if c in packed_cols else c for c in original_df.columns]
    )
