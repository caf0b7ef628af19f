"""Loading and schema validation of a calculation's input tables."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tierpay.session import run_concurrently, configure_partition_sizes
from tierpay.sources.files import Folder
from tierpay.sources.schemas import TABLE_SCHEMAS, to_ddl


class SchemaError(ValueError):
    """A declared column is missing from an input table or has the wrong type."""


def get_table_paths(folder: str) -> dict[str, str]:
    """Return the path of each input table under ``folder``."""
    return {name: f"{folder}/{name}.parquet" for name in TABLE_SCHEMAS}


class Inputs:
    """Input tables by name, read from ``<folder>/<name>.parquet`` with their declared schemas.

    Each table may be a single file or a folder of files. Partition the sales fact by ``year`` and
    ``month`` and the receivables by ``cutoff_date`` so that a run scans only its own month.
    For tables in different locations, pass a mapping of names to paths instead of a folder.
    Pass non-Parquet sources, such as catalog tables, as DataFrame keyword arguments.
    The constructor applies ``configure_partition_sizes`` to the session.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str | Mapping[str, str] | None = None,
        **overrides: DataFrame,
    ):
        self._paths = (
            get_table_paths(folder) if isinstance(folder, str) else dict(folder or {})
        )
        unknown = (overrides.keys() | self._paths.keys()) - TABLE_SCHEMAS.keys()
        if unknown:
            raise ValueError(f"unknown input tables: {sorted(unknown)}")
        configure_partition_sizes(spark)
        self.spark = spark
        self._given = overrides
        self._opened: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name in self._given:
            return self._given[name].select(*TABLE_SCHEMAS[name])
        if name not in self._opened:
            df = self.spark.read.schema(to_ddl(TABLE_SCHEMAS[name])).parquet(
                self._path(name)
            )
            self._opened[name] = df.selectExpr(*TABLE_SCHEMAS[name])
        return self._opened[name]

    def replacing(self, **overrides: DataFrame) -> Inputs:
        """Return a copy of these inputs with the given tables overridden."""
        return Inputs(self.spark, self._paths, **(self._given | overrides))

    def check(self, *names: str) -> None:
        """Raise ``SchemaError`` unless the named tables match their declared schemas.

        Spark reads a missing Parquet column as nulls, so jobs call this before they write.
        """
        checks = [partial(self._faults, name) for name in names]
        errors = [
            error
            for table_errors in run_concurrently(self.spark, *checks)
            for error in table_errors
        ]
        if errors:
            raise SchemaError("; ".join(errors))

    def check_present(self) -> None:
        """Validate the schema of every table whose path exists."""
        self.check(
            *(
                name
                for name, path in self._paths.items()
                if Folder(self.spark, path).exists()
            )
        )

    def fingerprint(self, *names: str) -> str | None:
        """Return a fingerprint that changes when the tables' files are added, removed or rewritten.

        It is computed from file paths, sizes and modification times, so no file is opened.
        Return ``None`` if any of the tables was passed as a DataFrame.
        """
        if not self._given.keys().isdisjoint(names):
            return None
        paths = [self._path(name) for name in names]
        files = self.spark.read.load(paths, "binaryFile", recursiveFileLookup=True)
        summary = files.selectExpr(
            "count(*)", "bit_xor(xxhash64(path, length, modificationTime))"
        )
        return "{} files, {}".format(*summary.first())

    def _faults(self, name: str) -> list[str]:
        if name in self._given:
            actual_types = dict(self._given[name].dtypes)
        else:
            actual_types = dict(self.spark.read.parquet(self._path(name)).dtypes)
        return [
            f"{name}.{column} should be {expected_type} but is {actual_types.get(column, 'missing')}"
            for column, expected_type in TABLE_SCHEMAS[name].items()
            if actual_types.get(column)
            not in (expected_type, expected_type.removesuffix("_ntz"))
        ]

    def _path(self, name: str) -> str:
        if name not in self._paths:
            raise ValueError(
                f"input table {name} wasn't given, and there is no folder to read"
            )
        return self._paths[name]
