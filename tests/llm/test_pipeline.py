"""Each pipeline stage produces the expected output for typical and edge-case rows."""

import corpus_pipeline
from tests.compare import to_multiset, index_by_key
from tests.llm.corpus import BLANK_TEXTS, documents, preserves_columns, prose, words
from tierpay.llm.frames import settle

PASSAGE = prose(8, seed=1000)
CLEAN_DOCS = [(n, prose(1 + n % 30, n), f"source {n % 3}") for n in range(120)]
# Synthetic, deliberately corrupted texts.
JUNK_DOCS = [(n, " | ".join(words(n // 2, n)), "source 0") for n in range(200, 230)]
DUPLICATE_DOCS = [
    (300, CLEAN_DOCS[29][1], None),
    (301, f"{CLEAN_DOCS[59][1]} The end.", None),
    CLEAN_DOCS[5],
]
SHARED_PASSAGE_DOCS = [(n, f"{prose(15, n)} {PASSAGE}", None) for n in (400, 401)]
STAGES = dict(corpus_pipeline.STAGES)


def write_corpus(spark, data_dir, rows):
    documents(spark, rows).write.parquet(f"{data_dir}/documents.parquet")
    labels = [(row[0], int(row in CLEAN_DOCS)) for row in rows[:140]]
    labels_df = spark.createDataFrame(labels, "doc_id long, quality int")
    labels_df.write.parquet(f"{data_dir}/labels.parquet")
    return str(data_dir)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    data_dir = write_corpus(
        spark, tmp_path, CLEAN_DOCS + JUNK_DOCS + DUPLICATE_DOCS + SHARED_PASSAGE_DOCS
    )
    input_df = docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    outputs = {}
    for name, stage in STAGES.items():
        assert preserves_columns(docs, input_df) and docs.dtypes == input_df.dtypes
        outputs[name] = docs = settle(stage(spark, docs, data_dir))

    def collect_rows(stage_name):
        return to_multiset(outputs[stage_name].select("doc_id", "text", "source"))

    assert collect_rows("quality") == to_multiset(
        CLEAN_DOCS + DUPLICATE_DOCS + SHARED_PASSAGE_DOCS
    )
    assert collect_rows("near_duplicates") == to_multiset(
        CLEAN_DOCS + SHARED_PASSAGE_DOCS
    )
    deduped_text = f"{prose(15, 401)} "
    assert collect_rows("repeated_passages") == to_multiset(
        [*CLEAN_DOCS, SHARED_PASSAGE_DOCS[0], (401, deduped_text, None)]
    )
    assert index_by_key(outputs["repeated_passages"], "doc_id")[401].n_chars == len(
        deduped_text
    )
    assert collect_rows("mixing").keys() < collect_rows("repeated_passages").keys()
    assert set(collect_rows("mixing").values()) == {1, 2, 3}
    assert to_multiset(outputs["tokens"].select("doc_id")) == to_multiset(
        outputs["mixing"].select("doc_id")
    )
    assert {
        epoch for _, epoch in index_by_key(outputs["tokens"], "doc_id", "epoch")
    } == {0, 1, 2}
    assert all(
        len(row.token_ids) == row.n_tokens > 0 for row in outputs["tokens"].collect()
    )


def test_each_stage_handles_edge_case_rows(spark, tmp_path):
    blank_rows = [(500, text, None) for text in BLANK_TEXTS]
    non_blank_rows = [
        (None, prose(20_000, 1), None),
        (501, PASSAGE, None),
        (501, PASSAGE, None),
    ]
    data_dir = write_corpus(spark, tmp_path, [])
    docs = documents(spark, [*blank_rows, *non_blank_rows, (502, PASSAGE, None)])
    ids_by_stage = {
        name: to_multiset(stage(spark, docs, data_dir).select("doc_id"))
        for name, stage in STAGES.items()
    }
    input_ids = {(500,): 3, (None,): 1, (501,): 2, (502,): 1}
    assert ids_by_stage["tokens"] == input_ids
    assert ids_by_stage["near_duplicates"] == {(500,): 3, (None,): 1, (501,): 1}
    assert ids_by_stage["repeated_passages"] == {(500,): 3, (None,): 1, (501,): 2}
    assert (
        ids_by_stage["quality"]
        == ids_by_stage["mixing"]
        == {(None,): 1, (501,): 2, (502,): 1}
    )


def test_runs_with_only_required_columns(spark, tmp_path):
    data_dir = write_corpus(spark, tmp_path, [])
    docs = documents(spark, SHARED_PASSAGE_DOCS).select("doc_id", "text", "source")
    for stage in STAGES.values():
        assert docs.columns == ["doc_id", "text", "source"]
        docs = settle(stage(spark, docs, data_dir))
    assert to_multiset(docs.select("doc_id", "epoch")) == to_multiset(
        [(400, 0), (401, 0)]
    )


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [])).collect() == []
