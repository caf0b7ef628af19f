"""Small batches scan only a fraction of their month's partition, and stored lookups stay current."""

import os
from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.compare import to_multiset
from tests.data import write_table
from tierpay import Calculation, Inputs
from tierpay.run import DEFAULT_RUN
from tierpay.sources import clustering
from tierpay.sources.tables import PartitionedTable

REPS, CUSTOMERS = 2_000, 50_000


def count_scanned_rows(df):
    """Execute a plain scan and return the number of rows output by the Parquet reader."""
    df.collect()
    scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().apply("numOutputRows").value()


def corrupt_row_groups(path, should_preserve):
    """Corrupt each row group that shares no bucket with a row matching `should_preserve`.

    The bucket column, file size and timestamps are preserved. Returns the fraction of rows that
    remain readable.
    """
    stored = pq.ParquetFile(path)
    content = bytearray(path.read_bytes())
    intact_count = 0
    preserved_buckets = {
        row[clustering.BUCKET_COLUMN]
        for row in stored.read().to_pylist()
        if should_preserve(row)
    }
    for i in range(stored.num_row_groups):
        row_group, rows = (
            stored.metadata.row_group(i),
            stored.read_row_group(i).to_pylist(),
        )
        if any(row.get(clustering.BUCKET_COLUMN) in preserved_buckets for row in rows):
            intact_count += row_group.num_rows
            continue
        for chunk in map(row_group.column, range(row_group.num_columns)):
            if chunk.path_in_schema != clustering.BUCKET_COLUMN:
                start = chunk.data_page_offset
                end = (
                    chunk.dictionary_page_offset or start
                ) + chunk.total_compressed_size
                content[start:end] = bytes(end - start)
    original_stat = path.stat()
    path.write_bytes(content)
    os.utime(path, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))
    path.with_name(f".{path.name}.crc").unlink(missing_ok=True)
    return intact_count / stored.metadata.num_rows


@pytest.fixture
def arrival(spark, stored):
    """Return a factory that builds a micro-batch DataFrame from sales rows."""
    return lambda *sales: Inputs(spark, stored(monthly_sales=list(sales)))[
        "monthly_sales"
    ]


# A bucket may span two pages, so a small lookup scans up to 400 rows per key.
@pytest.mark.parametrize(
    ("step", "most_rows"),
    [(10**6, 2 * 400), (3_000, 35 * 400), (250, 140_000), (7, 200_000)],
    ids=["two keys", "by page", "by row group", "too many to list"],
)
def test_lookup_returns_all_matching_rows_with_bounded_scan(
    spark, tmp_path, monkeypatch, step, most_rows
):
    monkeypatch.setattr(clustering, "ROWS_PER_GROUP", 400)
    schema = {"key": "bigint", "part": "int"}
    table = PartitionedTable(
        spark, str(tmp_path), schema, ["part"], clustered_by=["key"]
    )
    df = spark.range(200_000).selectExpr("nullif(id DIV 2, 0) AS key", "1 AS part")
    table.overwrite_partitions(df)
    keys = [None, *range(1, 100_000, step)]
    result_df = table.read(
        clustering.near(spark.createDataFrame(zip(keys), "key int"), ["key"])
    )
    assert to_multiset(result_df.select("key")) >= to_multiset(zip(keys * 2))
    assert count_scanned_rows(result_df) <= most_rows
    assert table.read(clustering.near(df.limit(0), ["key"])).isEmpty()


def expected_portfolio_pairs(inputs, run=DEFAULT_RUN):
    return to_multiset(
        Calculation(inputs, run).portfolio.select("employee_id", "customer_key")
    )
