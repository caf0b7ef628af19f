"""Partitioned tables stored as plain files that any engine can read."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, field, replace
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from tierpay.functions.months import Month
from tierpay.sources import clustering
from tierpay.sources.files import Folder
from tierpay.sources.schemas import ColumnTypes, to_ddl

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class PartitionedTable:
    """A table updated by overwriting whole partitions. It reads as empty until the first write.

    Attributes:
        derived: SQL expressions for integer partition columns that aren't in ``columns``. They
            are computed on write and can be used in predicates, but aren't returned on read.
        subfolders: if not ``None``, restricts listing and reading to these subfolders.
        clustered_by: clustering keys within each partition, which let a predicate from
            ``clustering.near`` skip most of the data.
        even_files: set to false to always skip rebalancing, for tables where small files cost less
            than a shuffle.
    """

    spark: SparkSession
    path: str
    columns: ColumnTypes
    partitions: Sequence[str]
    derived: Mapping[str, str] = field(default_factory=dict)
    file_format: str = "parquet"
    read_options: Mapping[str, str] = field(default_factory=dict)
    write_options: Mapping[str, str] = field(default_factory=dict)
    subfolders: Sequence[str] | None = None
    clustered_by: Sequence[str] = ()
    even_files: bool = True

    def within(self, months: Collection[Month] | None) -> PartitionedTable:
        """Return a view restricted to ``months``, without listing other partitions.

        The leading partition columns must be ``year`` and ``month``.
        """
        if months is None:
            return self
        return replace(
            self, subfolders=[f"year={year}/month={month}" for year, month in months]
        )

    def exists(self) -> bool:
        return Folder(self.spark, self.path).exists()

    def read(self, predicate: str = "true") -> DataFrame:
        """Read the currently stored rows that match a SQL predicate."""
        return self._stored().filter(predicate).selectExpr(*self.columns)

    def create(self, df: DataFrame) -> None:
        """Create the table from ``df``. Raise ``FileExistsError`` if it already exists."""
        if self.exists():
            raise FileExistsError(f"there is already a table at {self.path}")
        self.overwrite_partitions(df)

    def overwrite_partitions(self, df: DataFrame, rebalance: bool = True) -> None:
        """Replace the partitions present in ``df`` using dynamic partition overwrite.

        Spark commits the partitions only after all rows are written, so a failed computation leaves
        the table unchanged. ``rebalance`` evens out file sizes and splits large partitions across
        tasks. It adds a shuffle, which is unnecessary if ``df`` is already in partition order.
        """
        df = df.selectExpr(
            *(
                f"CAST({name} AS {dtype}) AS {name}"
                for name, dtype in self.columns.items()
            ),
            *(f"int({expr}) AS {name}" for name, expr in self.derived.items()),
        )
        rebalance = rebalance and self.even_files
        if self.clustered_by:
            writer = clustering.writer(
                df, self.clustered_by, self.partitions, rebalance
            )
        else:
            writer = (df.hint("rebalance", *self.partitions) if rebalance else df).write
        writer = writer.options(**self.write_options, partitionOverwriteMode="dynamic")
        writer.partitionBy(*self.partitions).save(
            self.path, self.file_format, mode="overwrite"
        )

    def replace(self, predicate: str, df: DataFrame, rebalance: bool = True) -> None:
        """Replace the contents of all partitions that match a SQL predicate with ``df``.

        Unlike ``overwrite_partitions``, this truncates matching partitions that get no new rows.
        They are found by listing folders, so no data is scanned and no job runs before the write.
        """
        old_files = {
            folder: self._some_file(folder)
            for folder in self.partition_folders(predicate)
        }
        self.overwrite_partitions(df, rebalance)
        for folder, old_file in old_files.items():
            if old_file and Folder(self.spark, folder).holds(old_file):
                self._clear(folder)

    def partition_folders(self, predicate: str = "true") -> list[str]:
        """List the partition folders that match a SQL predicate on the partition columns."""
        folders = []
        for root in self._roots():
            levels = self.partitions[root.removeprefix(self.path).count("/") :]
            pattern = "/".join(f"{name}=*" for name in levels)
            folders += (
                Folder(self.spark, root).matching_folders(pattern) if levels else [root]
            )
        if not folders:
            return []
        # Spark filters an inline table at planning time, so this does not trigger a job.
        values_sql = ", ".join(
            f"({index}, {', '.join(map(_partition_value_literal, folder.split('/')[-len(self.partitions) :]))})"
            for index, folder in enumerate(folders)
        )
        partitions_df = self.spark.sql(f"VALUES {values_sql}").toDF(
            "folder_no", *self.partitions
        )
        schema = self._stored_columns()
        cast_exprs = (
            f"try_cast({name} AS {schema[name]}) AS {name}" for name in self.partitions
        )
        matching_rows = (
            partitions_df.selectExpr("folder_no", *cast_exprs)
            .filter(predicate)
            .collect()
        )
        return [folders[row.folder_no] for row in matching_rows]

    def _some_file(self, folder: str) -> str | None:
        names = Folder(self.spark, folder).notes()
        return next((name for name in names if not name.startswith(("_", "."))), None)

    def _clear(self, folder: str) -> None:
        """Truncate a partition, loading only its parent folder to avoid listing the whole table."""
        data_schema = {
            name: dtype
            for name, dtype in self.columns.items()
            if name not in self.partitions
        }
        (parent, name), nulls_sql = folder.rsplit("/", 1), ", ".join(
            ["NULL"] * len(data_schema)
        )
        # Spark can't address the null partition of a numeric column, so declare it as a string.
        partition_col = self.partitions[-1]
        value = _partition_value_literal(name)
        self.spark.sql(
            f"INSERT OVERWRITE {{table}} PARTITION ({partition_col} = {value}) SELECT {nulls_sql} WHERE false",
            table=self._load(
                parent,
                data_schema | {partition_col: "string"},
                partitionOverwriteMode="static",
            ),
        )

    def _roots(self) -> list[str]:
        suffixes = (
            [""]
            if self.subfolders is None
            else [f"/{name}" for name in self.subfolders]
        )
        return [
            self.path + suffix
            for suffix in suffixes
            if Folder(self.spark, self.path + suffix).exists()
        ]

    def _stored(self) -> DataFrame:
        schema = self._stored_columns()
        roots = self._roots()
        return (
            self._load(roots, schema, basePath=self.path)
            if roots
            else self._no_rows(schema)
        )

    def _load(
        self, paths: str | list[str], schema: ColumnTypes, **options: str
    ) -> DataFrame:
        reader = self.spark.read.options(**self.read_options, **options)
        return reader.load(paths, self.file_format, to_ddl(schema))

    def _stored_columns(self) -> ColumnTypes:
        hidden_cols = (
            [*self.derived, clustering.BUCKET_COLUMN]
            if self.clustered_by
            else self.derived
        )
        return {**self.columns, **dict.fromkeys(hidden_cols, "int")}

    def _no_rows(self, schema: ColumnTypes) -> DataFrame:
        return self.spark.range(0).selectExpr(
            *(f"CAST(NULL AS {dtype}) AS {name}" for name, dtype in schema.items())
        )


def _partition_value_literal(folder_name: str) -> str:
    """Return the value in a name like ``region=3`` as a SQL literal, escaping non-alphanumerics."""
    value = folder_name.partition("=")[2]
    if value == _NULL_PARTITION:
        return "NULL"
    escaped = (
        char if char.isalnum() else f"\\U{ord(char):08x}" for char in unquote(value)
    )
    return f"'{''.join(escaped)}'"
