"""Test that partitions are discovered by directory listing and overwritten without being read."""

import uuid

import pytest

from tests.compare import to_multiset
from tierpay import Month
from tierpay.sources.schemas import to_ddl
from tierpay.sources.tables import PartitionedTable

COLUMNS = {"year": "int", "month": "int", "label": "string", "amount": "int"}
LABELS = [
    "plain",
    "it's",
    "a/b=c",
    "50% {off}",
    "back\\slash",
    "two words",
    "[*]?",
    "NULL",
    None,
]


@pytest.fixture
def table(spark, tmp_path):
    partitioned_table = PartitionedTable(
        spark, str(tmp_path / "the table"), COLUMNS, ["year", "month", "label"]
    )
    partitioned_table.create(
        rows(
            spark, [(2025, month, label, 1) for month in (6, None) for label in LABELS]
        )
    )
    return partitioned_table


def rows(spark, values):
    return spark.createDataFrame(values, to_ddl(COLUMNS))


@pytest.mark.parametrize(
    "where",
    [
        "true",
        "false",
        "month = 6 AND label IS NULL",
        "month IS NULL AND label IN ('a/b=c', '50% {off}', 'NULL')",
        "year * 12 + month = 24306 AND contains(label, chr(39))",
    ],
)
def test_partition_listing_matches_table_scan(table, where):
    assert len(table.partition_folders(where)) == table.read(where).count()


def test_replace_handles_special_characters_and_preserves_other_partitions(
    spark, table, tmp_path
):
    non_partition_file = tmp_path / "the table/year=2025/month=6/_README"
    non_partition_file.write_text("not a partition")
    for _ in ("first time", "again"):
        table.within([Month(2025, 6)]).replace(
            "true", rows(spark, [(2025, 6, "it's", 2)])
        )
        unchanged_rows = [(2025, None, label, 1) for label in LABELS]
        assert (
            to_multiset(table.read())
            == to_multiset([*unchanged_rows, (2025, 6, "it's", 2)])
            and non_partition_file.exists()
        )


def test_replace_runs_no_jobs_and_reads_no_files_before_write(
    spark, table, tmp_path, monkeypatch
):
    for path in tmp_path.glob("*/*/month=6/*/*.parquet"):
        path.write_text("deliberately corrupted for the test")
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    original_overwrite = PartitionedTable.overwrite_partitions
    job_counts = []

    def overwrite_and_count_jobs(*args):
        for action in (lambda: None, lambda: original_overwrite(*args)):
            action()
            sc._jsc.sc().listenerBus().waitUntilEmpty()
            job_counts.append(len(sc.statusTracker().getJobIdsForGroup(job_group)))

    monkeypatch.setattr(
        PartitionedTable, "overwrite_partitions", overwrite_and_count_jobs
    )
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        table.replace("month = 6", rows(spark, [(2025, 6, "plain", 2)]))
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert job_counts[0] == 0 < job_counts[1]
    assert table.read("month = 6").collect() == [(2025, 6, "plain", 2)]
