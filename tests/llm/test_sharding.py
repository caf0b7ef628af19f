"""Shards are balanced, contiguous ranges of a valid Hilbert curve, so filters skip most files."""

import math
import random
from collections import Counter
from datetime import datetime
from itertools import product
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from tests.compare import to_multiset
from tests.llm.corpus import BLANK_TEXTS, documents, preserves_columns, prose
from tierpay.llm.sharding import (
    hilbert_index,
    assign_hilbert_shards,
    shard_bounds,
    write_shards,
)
from tierpay.sources.scratch import get_shared_folder


@pytest.mark.parametrize(
    ("dimensions", "bits"), [(1, 4), (2, 1), (2, 5), (3, 3), (5, 2)]
)
def test_hilbert_curve_visits_each_cell_once_in_unit_steps_and_contiguous_blocks(
    dimensions, bits
):
    cells = np.array(list(product(range(1 << bits), repeat=dimensions)))
    index = hilbert_index(cells.T, bits)
    assert sorted(index) == list(range(len(cells)))
    path = cells[np.argsort(index)]
    assert (np.abs(np.diff(path, axis=0)).sum(axis=1) == 1).all()
    for level in range(bits):
        blocks = (path >> level).reshape(-1, 1 << level * dimensions, dimensions)
        assert (blocks == blocks[:, :1]).all()


def test_files_are_in_hilbert_order_and_allow_skipping_on_either_skewed_column(
    spark, tmp_path
):
    rng = random.Random(0)
    rows = [
        (n, math.exp(rng.gauss(0, 4)), f"site/{rng.random():.5f}") for n in range(4001)
    ]
    df = spark.createDataFrame(rows, "doc_id long, weight double, host string")
    sharded_df = assign_hilbert_shards(df, ["weight", "host"], 64)
    stored_df = write_shards(sharded_df, str(tmp_path / "shards"))
    assert to_multiset(stored_df.select(df.columns)) == to_multiset(rows)
    assignments = sorted(stored_df.select("shard", "slot", "curve_index").collect())
    counts = Counter(row.shard for row in assignments)
    assert list(counts) == list(range(64)) and set(counts.values()) == {62, 63}
    assert [row.slot for row in assignments] == [
        n for count in counts.values() for n in range(count)
    ]
    assert [row.curve_index for row in assignments] == sorted(
        row.curve_index for row in assignments
    )
    bounds = shard_bounds(stored_df, ["weight", "host"]).collect()
    for col_index, col_name in ((1, "weight"), (2, "host")):
        col_stats = [shard[col_name] for shard in bounds]
        files_scanned = [
            sum(stats.min <= row[col_index] <= stats.max for stats in col_stats)
            for row in rows[:50]
        ]
        assert np.mean(files_scanned) < 16
    with pytest.raises(AnalysisException, match="already exists"):
        write_shards(sharded_df, str(tmp_path / "shards"))


@pytest.mark.parametrize("task_bytes", [300, 1 << 30])
def test_shard_assignments_match_reference_implementation(spark, task_bytes):
    rng = random.Random(1)
    rows = [
        (
            n,
            rng.choice([None, 0, 0, rng.randrange(99)]),
            rng.choice([None, *"aaaabcdefgh"]),
        )
        for n in range(500)
    ]

    def quantize(values):
        non_null = sorted(value for value in values if value is not None)
        quantiles = [
            non_null[math.ceil(i * len(non_null) / 8) - 1] for i in range(1, 8)
        ]
        return [
            0 if value is None else sum(quantile < value for quantile in quantiles)
            for value in values
        ]

    ids, *dimensions = zip(*rows)
    sorted_keys = sorted(
        zip(hilbert_index(np.array(list(map(quantize, dimensions))), 3), ids)
    )
    shard_sizes, expected = Counter(), []
    for rank, (index, doc_id) in enumerate(sorted_keys):
        shard = rank * 7 // len(rows)
        expected.append((doc_id, index, shard, shard_sizes[shard]))
        shard_sizes[shard] += 1
    df = spark.createDataFrame(rows, "doc_id long, size int, host string")
    sharded_df = assign_hilbert_shards(
        df, ["size", "host"], 7, bits=3, task_bytes=task_bytes
    )
    assert to_multiset(sharded_df.drop("size", "host")) == to_multiset(expected)


def test_long_texts_in_one_cell_are_partitioned_by_bytes_and_not_written_to_scratch(
    spark,
):
    text_expr = "repeat('x', if(id < 200, 20000, 10)) AS text"
    docs = spark.range(20_000).selectExpr(
        "id AS doc_id", text_expr, "length(text) AS n_chars"
    )
    scratch_dir = Path(get_shared_folder(spark))
    existing_files = set(scratch_dir.rglob("*.parquet"))
    sharded_df = assign_hilbert_shards(docs, ["n_chars"], 4, task_bytes=200_000)
    partition_sizes_df = sharded_df.groupBy(F.spark_partition_id()).agg(
        F.sum(F.length("text"))
    )
    assert max(size for _, size in partition_sizes_df.collect()) <= 2 * 200_000
    new_files = set(scratch_dir.rglob("*.parquet")) - existing_files
    assert not any("text" in pq.read_schema(path).names for path in new_files)
    plan = sharded_df._jdf.queryExecution().executedPlan().toString()
    assert plan.count(" Exchange ") == 1 and "from_json" not in plan


@pytest.mark.parametrize(
    ("kind", "ascending"),
    [
        ("double", [None, -math.inf, 0.1, math.inf, math.nan]),
        ("string", [None, "", '"quoted"', "z", "été"]),
        (
            "timestamp",
            [None, *(datetime(2025, 6, 1, microsecond=n) for n in (1, 2, 3, 5000))],
        ),
    ],
)
def test_tie_breakers_of_any_type_order_rows_in_hot_cell(spark, kind, ascending):
    rows = [(n, ascending[n // 60], -n, "hot") for n in range(300)]
    df = spark.createDataFrame(rows, f"n int, first {kind}, second int, source string")
    tie_breakers = ["first", -F.col("second") % 60]
    sharded_df = assign_hilbert_shards(df, ["source"], 3, tie_breakers=tie_breakers)
    assert sorted(sharded_df.select("n", "shard", "slot").collect()) == [
        (n, *divmod(n, 100)) for n in range(300)
    ]


def test_nulls_ties_and_duplicates_get_unique_slots_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rows = [(n, "same", "hot") for n in range(40)] + [(7, "same", "hot")] * 5
    rows += [(None, text, None) for text in BLANK_TEXTS] + [
        (50, prose(30_000, 1), "long")
    ]
    docs = documents(session, rows).selectExpr(
        "*", "'old' AS shard", "date(NULL) AS day"
    )
    sharded_df = assign_hilbert_shards(docs, ["source", "n_chars", "day"], 7)
    assert preserves_columns(sharded_df, docs)
    assert to_multiset(sharded_df.select("doc_id", "text", "source")) == to_multiset(
        rows
    )
    assert sorted(sharded_df.select("shard", "slot").collect()) == list(
        product(range(7), repeat=2)
    )


@pytest.mark.parametrize("count", [0, 2])
def test_each_row_gets_own_shard_when_fewer_rows_than_shards(spark, count):
    sharded_df = assign_hilbert_shards(
        documents(spark, [(n, "a") for n in range(count)]), ["source"], 24
    )
    rows = sharded_df.collect()
    assert len({row.shard for row in rows}) == count and not any(
        row.slot for row in rows
    )
