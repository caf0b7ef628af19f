"""Tests for the predefined queries on sample and empty tables."""

import hashlib
import os
import struct
import zlib
from collections import Counter

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from tests.compare import to_multiset, index_by_key
from tierpay.llm import queries, sql

TABLES = ("documents", "labels", "embeddings")


@pytest.fixture(scope="module")
def tables(sample_dir):
    return {name: pq.read_table(f"{sample_dir}/{name}.parquet") for name in TABLES}


@pytest.fixture(scope="module")
def texts(tables):
    return {row["doc_id"]: row["text"] for row in tables["documents"].to_pylist()}


def write_input_tables(data_dir, tables):
    for name, table in tables.items():
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)


@pytest.mark.parametrize(
    ("query", "stated"),
    [
        (queries.nearest_vectors, sql.NEAREST_VECTORS_SQL),
        (queries.embedding_duplicates, sql.EMBEDDING_DUPLICATES_SQL),
        (queries.jaccard_components, sql.JACCARD_COMPONENTS_SQL),
        (queries.exact_duplicates, sql.EXACT_DUPLICATES_SQL),
        (queries.embedding_clusters, sql.EMBEDDING_CLUSTERS_SQL),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_query_matches_reference_sql(spark, tables, tmp_path, query, stated):
    rng = np.random.default_rng(0)
    embeddings = tables["embeddings"]
    near_duplicates = [
        row
        | {
            "vec_id": 10_000 + i,
            "embedding": row["embedding"] + rng.normal(0, 0.025, 64),
        }
        for i, row in enumerate(embeddings[:60].to_pylist() * 2)
    ]
    extra_embeddings = pa.Table.from_pylist(
        [*near_duplicates, {"vec_id": 20_000, "label": 1}], embeddings.schema
    )
    tables = tables | {"embeddings": pa.concat_tables([embeddings, extra_embeddings])}
    result_df = query(spark, write_input_tables(tmp_path, tables))
    with duckdb.connect() as connection:
        for name, table in tables.items():
            connection.register(name, table)
        expected = connection.sql(stated)
        assert result_df.columns == expected.columns and to_multiset(
            result_df
        ) == to_multiset(expected.fetchall())


@pytest.mark.parametrize(
    ("query", "label", "least_accuracy"),
    [
        (queries.quality_scores, "quality", 0.99),
        (queries.toxicity_scores, "toxic", 0.97),
    ],
)
def test_held_out_accuracy_meets_threshold(
    spark, sample_root, query, label, least_accuracy
):
    data_dir = str(sample_root / "sf0.1")
    scores_pdf = query(spark, data_dir).toPandas()
    assert scores_pdf.held_out.tolist() == [
        zlib.crc32(b"%d" % n) % 5 == 0 for n in scores_pdf.doc_id
    ]
    eval_pdf = scores_pdf[scores_pdf.held_out].merge(
        pq.read_table(f"{data_dir}/labels.parquet").to_pandas()
    )
    is_correct = eval_pdf.predicted == eval_pdf[label]
    assert (
        is_correct.mean() >= least_accuracy
        and is_correct.groupby(eval_pdf[label]).mean().min() >= 0.9
    )


def test_detects_held_out_toxic_text_after_long_clean_prefix(
    spark, sample_root, tmp_path
):
    docs, labels = (
        pq.read_table(sample_root / f"sf0.1/{name}.parquet") for name in TABLES[:2]
    )
    docs = docs.to_pandas().merge(labels.to_pandas(), how="left")
    held_out = [zlib.crc32(b"%d" % n) % 5 == 0 for n in docs.doc_id]
    eval_mask = docs.toxic.notna() & np.array(held_out)
    clean_words = " ".join(docs.text[eval_mask & (docs.toxic == 0)]).split()[:20_000]
    docs.loc[eval_mask, "text"] = " ".join(clean_words) + " " + docs.text[eval_mask]
    padded_tables = {"documents": pa.table(docs[["doc_id", "text"]]), "labels": labels}
    scores_pdf = queries.toxicity_scores(
        spark, write_input_tables(tmp_path, padded_tables)
    ).toPandas()
    false_positive_rate, recall = (
        docs[eval_mask].merge(scores_pdf).groupby("toxic").predicted.mean()
    )
    assert recall >= 0.9 and false_positive_rate < 0.01


@pytest.mark.parametrize("query", [queries.quality_scores, queries.toxicity_scores])
def test_held_out_labels_and_metadata_do_not_affect_scores(
    spark, sample_dir, tables, tmp_path, query
):
    labels = tables["labels"].to_pandas()
    docs = tables["documents"]
    held_out = [zlib.crc32(b"%d" % n) % 5 == 0 for n in labels.doc_id]
    labels.loc[held_out, ["quality", "toxic"]] ^= 1
    modified_tables = {
        "labels": pa.table(labels),
        "documents": docs.select(["doc_id", "text"]),
    }
    scores_before, scores_after = (
        dict(query(spark, data_dir).select("doc_id", "score").collect())
        for data_dir in (sample_dir, write_input_tables(tmp_path, modified_tables))
    )
    assert scores_after == pytest.approx(scores_before)


def test_shard_manifest_covers_every_document(spark, sample_dir, texts):
    manifest = index_by_key(queries.document_shards(spark, sample_dir), "doc_id")
    assert {doc_id: (row.size, row.text_crc32) for doc_id, row in manifest.items()} == {
        n: (len(text.encode()) + 8, zlib.crc32(text.encode()))
        for n, text in texts.items()
    }
    counts = Counter(row.shard for row in manifest.values())
    assert len(counts) == 24 and max(counts.values()) - min(counts.values()) <= 1


def test_identical_texts_can_span_shards_and_null_text_has_no_checksum(
    spark, tables, tmp_path
):
    rows = [{"doc_id": n, "text": "same" if n else None} for n in range(24)]
    docs = pa.Table.from_pylist(rows, tables["documents"].schema)
    manifest_df = queries.document_shards(
        spark, write_input_tables(tmp_path, {"documents": docs})
    )
    assert to_multiset(manifest_df.select("shard")) == to_multiset(zip(range(24)))
    assert to_multiset(manifest_df.select("size", "text_crc32")) == {
        (8, None): 1,
        (12, zlib.crc32(b"same")): 23,
    }


def test_token_digests_match_reference_tokenizer(spark, sample_dir, texts):
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE)
    )

    def compute_digests(doc_id):
        token_ids = tokenizer.encode(texts[doc_id], add_special_tokens=False).ids
        payloads = (
            struct.pack(f"<{len(token_ids)}I", *token_ids),
            tokenizer.decode(token_ids, False).encode(),
        )
        return (
            doc_id,
            len(token_ids),
            *(hashlib.sha256(payload).hexdigest() for payload in payloads),
        )

    assert to_multiset(queries.token_digests(spark, sample_dir)) == to_multiset(
        map(compute_digests, texts)
    )


def test_detects_license_in_exactly_the_documents_with_its_notice(
    spark, sample_dir, texts
):
    rows_by_id = index_by_key(queries.document_licenses(spark, sample_dir), "doc_id")
    for name, notice in {
        "MIT": "the MIT License",
        "Apache-2.0": "Apache License, Version",
    }.items():
        expected_ids = {doc_id for doc_id, text in texts.items() if notice in text}
        assert (
            expected_ids
            and {n for n, row in rows_by_id.items() if name in row.licenses}
            == expected_ids
        )


def test_later_duplicates_of_long_text_are_emptied(spark, sample_dir, texts):
    rows_by_id = index_by_key(
        queries.texts_without_repeats(spark, sample_dir), "doc_id"
    )
    first_id_by_text = {
        text: doc_id for doc_id, text in sorted(texts.items(), reverse=True)
    }
    duplicate_ids = [
        n
        for n, text in texts.items()
        if first_id_by_text[text] != n and len(text.split()) > 50
    ]
    assert duplicate_ids and not any(
        rows_by_id[doc_id].text for doc_id in duplicate_ids
    )
    assert sum(row.text == texts[n] for n, row in rows_by_id.items()) > 0.7 * len(texts)


def test_assigns_source_weights_in_code_point_order_with_nulls_last(spark):
    sources = ["B", "a", "src10", "src2", chr(0xFFFF), "😀", None]
    docs = spark.createDataFrame(
        [(source,) for source in sources[::-1] * 2], "source string"
    )
    assert dict(queries.assign_source_weights(docs).collect()) == dict(
        zip(sources, [5, 2, 1] * 3)
    )


def test_source_mix_size_matches_corpus_size(spark, sample_dir):
    mix_pdf = queries.source_mix(spark, sample_dir).toPandas()
    source_stats = mix_pdf.groupby("source").agg(
        {"taken": "sum", "target": "first", "size": "max"}
    )
    assert source_stats.target.sum() == pytest.approx(mix_pdf["size"].sum())
    assert (
        (source_stats.taken - source_stats.target).abs() <= source_stats["size"] / 2
    ).all()


@pytest.mark.parametrize(
    "name",
    [
        *(
            "nearest_vectors",
            "embedding_duplicates",
            "toxicity_scores",
            "document_shards",
        ),
        *(
            "texts_without_repeats",
            "jaccard_components",
            "document_licenses",
            "token_digests",
        ),
        *("source_mix", "quality_scores", "exact_duplicates", "embedding_clusters"),
    ],
)
def test_empty_input_returns_no_rows(spark, tables, tmp_path, name):
    data_dir = write_input_tables(
        tmp_path, {table_name: table[:0] for table_name, table in tables.items()}
    )
    assert getattr(queries, name)(spark, data_dir).collect() == []
