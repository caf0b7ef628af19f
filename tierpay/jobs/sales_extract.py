"""Load CSV extracts of the sales fact table."""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierpay.functions.decimals import AMOUNT_TYPE, totals
from tierpay.functions.months import VALID_MONTH
from tierpay.jobs.logbook import logged
from tierpay.operators.keys import MONTH_KEYS
from tierpay.operators.scoping import rejection_reason
from tierpay.sources.inputs import SchemaError
from tierpay.sources.schemas import MONTHLY_SALES_SCHEMA, to_ddl
from tierpay.sources.scratch import COMPRESSION_CODEC
from tierpay.sources.tables import PartitionedTable

HEADER = ",".join(MONTHLY_SALES_SCHEMA)
LOADED, UNREADABLE = "loaded", "unreadable"

_STORED_SCHEMA = {
    **MONTHLY_SALES_SCHEMA,
    "line": "string",
    "outcome": "string",
    "extract_name": "string",
}
# Dictionary encoding of high-precision decimals requires the Parquet v2 writer.
_WRITE_OPTIONS = {"compression": COMPRESSION_CODEC, "parquet.writer.version": "v2"}

# Required text format for each data type. Spark's built-in parsers would drop the comma in "1,5",
# round off a seventh decimal place and accept "2025" as a timestamp.
_WHOLE = "[+-]?[0-9]+"
_FRACTION = "([.][0-9]{1,6}0*)?"
_TYPE_PATTERNS = {
    "int": _WHOLE,
    "bigint": _WHOLE,
    AMOUNT_TYPE: _WHOLE + _FRACTION,
    "timestamp_ntz": "[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}"
    + _FRACTION,
}


class SalesExtracts:
    """A table of all ingested extract rows, partitioned by outcome, month and extract name.

    ``<path>/outcome=loaded`` is the sales fact table, partitioned by month; the other outcomes hold
    quarantined rows. Keeping both in one table lets a load parse the text once and commit once.
    """

    def __init__(self, spark: SparkSession, path: str):
        partition_cols = ["outcome", *MONTH_KEYS, "extract_name"]
        self._table = PartitionedTable(
            spark, path, _STORED_SCHEMA, partition_cols, write_options=_WRITE_OPTIONS
        )

    def load(self, extract_dir: str, extract_name: str) -> None:
        """Load an extract's CSV files, each of which must start with ``HEADER``.

        Empty fields are read as null. Numbers must be plain digits with ``.`` as the decimal separator,
        and timestamps must look like ``2025-06-02 08:30:00``. A row is marked unreadable if any field
        can't be parsed losslessly. Reloading the same ``extract_name`` overwrites the previous load.
        """
        if not re.fullmatch(r"[\w.-]+", extract_name, re.ASCII):
            raise ValueError(
                f"extract name {extract_name!r} may hold only letters, digits and _ . -"
            )
        with logged(f"sales extract {extract_name}"):
            raw_df = self._table.spark.read.text(extract_dir)
            _require_headers(raw_df)
            classified_df = classify_lines(raw_df.filter(F.col("value") != HEADER))
            self._table.replace(
                f"extract_name = '{extract_name}'",
                classified_df.withColumn("extract_name", F.lit(extract_name)),
                rebalance=False,
            )

    def sales(self) -> DataFrame:
        """Return the successfully loaded rows with the ``monthly_sales`` schema."""
        return self._table.read(f"outcome = '{LOADED}'").select(*MONTHLY_SALES_SCHEMA)

    def quarantine(self) -> DataFrame:
        """Return the quarantined rows with their raw text and rejection reason."""
        rejected_df = self._table.read(f"outcome <> '{LOADED}'")
        return rejected_df.selectExpr("extract_name", "outcome AS reason", "line")

    def control_totals(self) -> DataFrame:
        """Return row count, quantity and amount per outcome and month, to reconcile with the source."""
        return (
            self._table.read()
            .groupBy("outcome", *MONTH_KEYS)
            .agg(
                F.count("*").alias("row_count"),
                *totals(qty="net_qty", amount="net_amount"),
            )
        )


def classify_lines(raw_df: DataFrame) -> DataFrame:
    """Parse each CSV line in ``value`` and assign an outcome. Rejected rows keep their raw ``line``."""
    string_schema = to_ddl(dict.fromkeys([*MONTHLY_SALES_SCHEMA, "damaged"], "string"))
    fields = F.from_csv(
        "value", string_schema, {"columnNameOfCorruptRecord": "damaged"}
    )
    raw_cols = {name: F.col("fields")[name] for name in MONTHLY_SALES_SCHEMA}
    typed_cols = {
        name: F.when(
            raw_cols[name].rlike(rf"^{_TYPE_PATTERNS[dtype]}\z"),
            raw_cols[name].try_cast(dtype),
        )
        for name, dtype in MONTHLY_SALES_SCHEMA.items()
    }
    parse_failures = [
        f"fields.{name} IS NOT NULL AND {name} IS NULL" for name in MONTHLY_SALES_SCHEMA
    ]
    is_malformed = F.expr(" OR ".join(["fields.damaged IS NOT NULL", *parse_failures]))
    outcome = F.coalesce(
        F.when(is_malformed, UNREADABLE), rejection_reason(), F.lit(LOADED)
    )
    return (
        raw_df.select("value", fields.alias("fields"))
        .withColumns(typed_cols)
        .withColumn("outcome", outcome)
        .selectExpr(
            "outcome",
            f"if(outcome = '{LOADED}', NULL, value) AS line",
            *(
                f"if(outcome = '{UNREADABLE}', NULL, {name}) AS {name}"
                for name in MONTHLY_SALES_SCHEMA
            ),
        )
        .withColumns(
            {name: F.expr(f"if({VALID_MONTH}, {name}, NULL)") for name in MONTH_KEYS}
        )
    )


def _require_headers(raw_df: DataFrame) -> None:
    # Fields are matched by position, so a file with a different header would load into the wrong columns.
    invalid_file = (
        raw_df.filter("_metadata.file_block_start = 0")
        .groupBy("_metadata.file_path")
        .agg(F.bool_or(F.col("value") == HEADER).alias("has_header"))
        .filter("NOT has_header")
        .first()
    )
    if invalid_file:
        raise SchemaError(f"{invalid_file.file_path} lacks the header line {HEADER!r}")
