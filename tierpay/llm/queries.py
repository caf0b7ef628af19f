"""Queries that run each operator with production settings on a full table in a data directory.

The directory contains ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id,
quality, toxic) and ``embeddings`` (vec_id, embedding, label), each stored as ``<name>.parquet``.
"""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tierpay.llm.bpe import BpeTokenizer, encode_documents
from tierpay.llm.clustering import cluster_vectors
from tierpay.llm.embedding_dedup import near_duplicate_vectors
from tierpay.llm.exact_dedup import ExactDedup
from tierpay.llm.jaccard import JaccardJoin
from tierpay.llm.licenses import scan_licenses
from tierpay.llm.mixing import mix_sources
from tierpay.llm.quality import QualityModel, fit_quality_model
from tierpay.llm.search import top_k
from tierpay.llm.sharding import assign_hilbert_shards, write_shards
from tierpay.llm.span_dedup import remove_repeated_spans
from tierpay.llm.toxicity import fit_toxicity
from tierpay.operators.ordering import with_running_sums
from tierpay.sources.scratch import make_scratch_path

TOKENIZER_FILE = "word_bpe_49k.json"
QUALITY_CUTOFF, TOXICITY_CUTOFF = 0.3, 0.5
SOURCE_WEIGHTS = (5, 2, 1)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def is_held_out() -> Column:
    """Return whether ``doc_id`` is in the 20% holdout set excluded from classifier training."""
    return (F.crc32(F.col("doc_id").cast("string")) % 5).eqNullSafe(0)


def train_quality_classifier(docs: DataFrame, data_dir: str) -> QualityModel:
    """Train the quality classifier on the labelled documents outside the holdout set."""
    labels = read_table(docs.sparkSession, data_dir, "labels")
    return fit_quality_model(docs.filter(~is_held_out()), labels.filter(~is_held_out()))


def assign_source_weights(docs: DataFrame) -> DataFrame:
    """Assign ``SOURCE_WEIGHTS`` round-robin to the sources, sorted by code point, nulls last."""
    sources = docs.select("source").distinct()
    ranked = with_running_sums(
        sources, [], [F.asc_nulls_last("source")], place=F.lit(1)
    )
    weight_index = ((F.col("place") - 1) % len(SOURCE_WEIGHTS)).cast("int")
    return ranked.select(
        "source", F.get(F.lit(list(SOURCE_WEIGHTS)), weight_index).alias("weight")
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top five neighbours of every 50th vector by inner product, excluding itself.

    Components are quantised in steps of 1/256.
    """
    embedding = F.col("embedding").cast("array<double>")
    entries = F.transform(embedding, lambda x, term: F.struct(term, F.floor(256 * x)))
    sparse = F.map_filter(F.map_from_entries(entries), lambda _, weight: weight != 0)
    vectors = (
        read_table(spark, data_dir, "embeddings")
        .filter(F.forall(embedding, lambda x: F.abs(x) < math.inf))
        .select("vec_id", sparse.alias("vector"))
    )
    neighbours = top_k(
        vectors.filter("vec_id % 50 = 0"), vectors, 5, exclude_own_id=True
    )
    return neighbours.withColumnRenamed("candidate_id", "vec_id")


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link and group near-duplicate vectors (cosine similarity >= 0.98) within each label."""
    vectors = read_table(spark, data_dir, "embeddings")
    return near_duplicate_vectors(vectors, 0.98, label_column="label")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity. Non-toxic labels are only used to estimate the prior."""
    docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels").filter(~is_held_out())
    prior = labels.selectExpr(
        "(count_if(toxic = 1) + 0.5D) / (count(toxic) + 1)"
    ).first()[0]
    model = fit_toxicity(docs.filter(~is_held_out()), labels.filter("toxic = 1"), prior)
    return _with_predictions(docs, model.score("text"), TOXICITY_CUTOFF)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write 24 shards of equal row counts, clustered by source, language and length.

    Return each document's shard assignment. A null text has the same size as an empty one and a
    null checksum.
    """
    docs = read_table(spark, data_dir, "documents")
    sharded = assign_hilbert_shards(docs, ["source", "lang", "n_chars"], 24)
    return write_shards(sharded, make_scratch_path(spark, "shards")).selectExpr(
        "doc_id",
        "coalesce(octet_length(text), 0) + 8L AS size",
        "crc32(text) AS text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
        "curve_index",
    )


def texts_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove spans seen earlier in the corpus from each text, and report what was removed."""
    return remove_repeated_spans(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def jaccard_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents at 90% Jaccard similarity of three-word shingles."""
    return JaccardJoin(threshold=0.9, width=3).components(
        read_table(spark, data_dir, "documents")
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses detected in each document, with their match positions."""
    scanned = scan_licenses(read_table(spark, data_dir, "documents"))
    return scanned.select("doc_id", "licenses", "license_matches")


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    docs = read_table(spark, data_dir, "documents")
    return encode_documents(
        docs, BpeTokenizer(TOKENIZER_FILE), packed=True, round_trip=True
    ).selectExpr(
        "doc_id",
        "n_tokens",
        "sha2(token_ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words each document contributes to a corpus-sized mix, capped at three epochs."""
    docs = read_table(spark, data_dir, "documents")
    mixed = mix_sources(
        docs, assign_source_weights(docs), budget_share=1.0, max_epochs=3, ids_only=True
    )
    return mixed.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's probability of being prose rather than junk."""
    docs = read_table(spark, data_dir, "documents")
    return _with_predictions(
        docs, train_quality_classifier(docs, data_dir).score("text"), QUALITY_CUTOFF
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact duplicates, ignoring whitespace, and identify the document to keep per group."""
    return ExactDedup().groups(read_table(spark, data_dir, "documents"))


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the finite 64-dimensional vectors into 16 clusters, using three iterations.

    Components are quantised in steps of 1/64.
    """
    embedding = F.col("embedding").cast("array<double>")
    vectors = (
        read_table(spark, data_dir, "embeddings")
        .filter(
            (F.size(embedding) == 64)
            & F.forall(embedding, lambda x: F.abs(x) < math.inf)
        )
        .select(
            "vec_id", F.transform(embedding, lambda x: F.floor(64 * x)).alias("vector")
        )
    )
    assignments, centroids, inertia = cluster_vectors(
        vectors, dimensions=64, clusters=16, rounds=3
    )
    summary = centroids.select(
        "cluster",
        F.col("inertia").try_cast("long").alias("cluster_inertia"),
        F.lit(inertia).try_cast("long").alias("inertia"),
        F.sha2(F.array_join("centroid", ","), 256).alias("centroid_sha256"),
    )
    return assignments.join(F.broadcast(summary), "cluster", "left").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )


def _with_predictions(docs: DataFrame, score: Column, threshold: float) -> DataFrame:
    scored = docs.select(
        "doc_id", is_held_out().alias("held_out"), score.alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
