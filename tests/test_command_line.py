"""End-to-end tests for every CLI command."""

import pytest

from tests.compare import to_multiset, index_by_key
from tests.data import JUNE, product, make_sale, write_table
from tierpay.cli import EXIT_REFUSED, main
from tierpay.jobs.sales_extract import HEADER
from tierpay.sources.inputs import SchemaError
from tierpay.sources.schemas import MONTHLY_SALES_SCHEMA

JUNE_ARGS = "--year 2025 --month 6"


@pytest.fixture
def tierpay(spark, stored, example, tmp_path):
    """Run a CLI command, replacing DATA with the example data path and OUT with a temp directory."""

    def run_command(command):
        data_dir = stored(**vars(example))
        return main(
            command.replace("DATA", data_dir).replace("OUT", str(tmp_path)).split()
        )

    return run_command


def test_blocked_run_is_refused_unless_forced(
    spark, tierpay, example, tmp_path, caplog
):
    example.products[1]["pack_factor"] = None
    command = f"run --data DATA --ledgers OUT {JUNE_ARGS} --role 3 --regions 01"
    assert tierpay(command) == EXIT_REFUSED
    assert "pay run 2025-06 for AAM: refused, code 22012" in caplog.messages
    assert list(tmp_path.iterdir()) == [tmp_path / "run_log"]
    assert tierpay(f"{command} --force --user clerk --run-time 2025-07-03") == 0
    recap_df = spark.read.parquet(f"{tmp_path}/recap")
    assert to_multiset(
        recap_df.selectExpr("role_code", "created_by", "string(created_at)")
    ) == {(3, "clerk", "2025-07-03 00:00:00"): 10}
    assert tierpay("run-log --ledgers OUT --save OUT/entries") == 0
    outcomes_df = (
        spark.read.parquet(f"{tmp_path}/entries").filter("step = 2").sort("attempt")
    )
    assert outcomes_df.select(
        "regions", "forced", "status", "error_code"
    ).collect() == [
        ([1], False, "refused", "22012"),
        ([1], True, "published", "00000"),
    ]


@pytest.mark.parametrize(
    "wrong", ["--entity 7", "--regions 1,2", "--scheme OUT/a", "--table a=b"]
)
def test_invalid_arguments_exit_before_writing(tierpay, tmp_path, wrong):
    with pytest.raises(SystemExit, match="2"):
        tierpay(f"run --data DATA --ledgers OUT {JUNE_ARGS} {wrong}")
    assert not any(tmp_path.iterdir())


def test_month_close_to_payroll_export(spark, tierpay, tmp_path):
    with pytest.raises(FileNotFoundError):
        tierpay("export-payroll --ledgers OUT/ledgers --into OUT/payroll")
    assert tierpay("adopt-ledgers --data DATA --ledgers OUT/ledgers") == 0
    assert tierpay(f"close --data DATA --ledgers OUT/ledgers {JUNE_ARGS}") == 0
    assert tierpay("export-payroll --ledgers OUT/ledgers --into OUT/payroll") == 0
    payroll_df = spark.read.csv(f"{tmp_path}/payroll", header=True)
    assert dict(payroll_df.select("employee_id", "payout").collect()) == {
        "E1": "1076400.000000",
        "E2": "0.000000",
        "M1": "750600.000000",
        "R1": "377640.000000",
    }


def test_query_accepts_run_and_proposal_options(spark, tierpay, tmp_path):
    (tmp_path / "terms.json").write_text('{"pay_per_qualifying_manager": 350000}')
    options = f"{JUNE_ARGS} --role RBM --proposal OUT/terms.json --save OUT/result"
    assert tierpay(f"query scheme_comparison --data DATA {options}") == 0
    assert (
        index_by_key(spark.read.parquet(f"{tmp_path}/result"), "employee_id")[
            "R1"
        ].change
        == 90_000
    )


def test_query_rejects_invalid_schema_and_unsupported_region_filter(tierpay):
    with pytest.raises(SchemaError, match="receivables.paid"):
        tierpay(
            f"query final_payout --data DATA --table receivables=DATA/depots.parquet {JUNE_ARGS}"
        )
    with pytest.raises(SystemExit, match="2"):
        tierpay(f"query invoice_settlement --data DATA {JUNE_ARGS} --regions 01")


def test_backfill_stops_at_given_month_and_reports_refusal(
    spark, tierpay, example, tmp_path, caplog, capsys
):
    example.repeat_in(7)
    example.repeat_in(5)
    example.products.append(product(3, 0))
    example.monthly_sales.append(make_sale(1, 3, month=5))
    command = f"backfill --data DATA --ledgers OUT --progress OUT/progress {JUNE_ARGS}"
    assert tierpay(command) == EXIT_REFUSED
    assert to_multiset(spark.read.parquet(f"{tmp_path}/recap").select("month")) == {
        (6,): 20
    }
    assert (
        "pay run 2025-05, 2025-06 for AE: partly refused, code 22012" in caplog.messages
    )
    assert capsys.readouterr().out.count("|2025|") == 2


def test_sales_load_to_payroll_export(spark, tierpay, example, tmp_path):
    extracts = {"first": example.monthly_sales[:-1], "late": example.monthly_sales[-1:]}
    for name, rows in extracts.items():
        lines = [
            ",".join(str(row[column]) for column in MONTHLY_SALES_SCHEMA)
            for row in rows
        ]
        (tmp_path / f"{name}.csv").write_text("\n".join([HEADER, *lines]))
    example.monthly_sales = []

    def read_payout():
        return index_by_key(
            spark.read.csv(f"{tmp_path}/payroll", header=True), "employee_id"
        )["E1"].payout

    common_args = f"--data DATA --ledgers OUT/ledgers {JUNE_ARGS}"
    assert (
        tierpay("load-sales --extract OUT/first.csv --name first --into OUT/sales") == 0
    )
    assert (
        tierpay(f"run {common_args} --table monthly_sales=OUT/sales/outcome=loaded")
        == 0
    )
    assert tierpay("export-payroll --ledgers OUT/ledgers --into OUT/payroll") == 0
    assert read_payout() == "918000.000000"
    extract_args = "--extract OUT/late.csv --name late --sales OUT/sales"
    assert tierpay(f"cycle {common_args} {extract_args} --into OUT/payroll") == 0
    assert read_payout() == "1076400.000000"
    assert tierpay("export-statements --ledgers OUT/ledgers --into OUT/statements") == 0
    assert (
        len(
            index_by_key(spark.read.json(f"{tmp_path}/statements"), "employee_id")[
                "E1"
            ].sales
        )
        == 101
    )
    assert (
        tierpay(
            "export-statements --ledgers OUT/ledgers --into OUT/parts --part-lines 60"
        )
        == 0
    )
    parts = spark.read.json(f"{tmp_path}/parts").filter("employee_id = 'E1'").collect()
    assert len(parts) > 1 and sum(len(part.sales) for part in parts) == 101


def test_snapshots_and_extracts_are_stored(spark, tierpay, tmp_path):
    assert tierpay("adopt-history --data DATA --history OUT") == 0
    assert tierpay(f"snapshot --data DATA --history OUT {JUNE_ARGS}") == 0
    assert spark.read.parquet(f"{tmp_path}/customer_history.parquet").count() == 100
    (tmp_path / "sales.csv").write_text(
        f"{HEADER}\n2025,6,1,1,1,1,2025-06-02 00:00:00\n"
    )
    assert (
        tierpay("load-sales --extract OUT/sales.csv --name monday --into OUT/sales")
        == 0
    )
    assert spark.read.parquet(f"{tmp_path}/sales/outcome=loaded").count() == 1


@pytest.mark.parametrize(
    ("command", "table", "result", "rows"),
    [
        ("stream-sales", "monthly_sales", "sales", 101),
        ("stream-customers", "customer_history", "result/rows", 100),
        ("stream-attainment --data DATA", "monthly_sales", "result", 2),
        (f"stream-gate --data DATA {JUNE_ARGS}", "monthly_sales", "result/rows", 1),
        ("stream-collections --data DATA", "receivables", "result", 1),
        ("stream-recap --data DATA --ledgers OUT", "monthly_sales", "recap", 20),
    ],
)
def test_stream_processes_available_input(
    spark, tierpay, example, tmp_path, command, table, result, rows
):
    example.customer_history = [row | JUNE for row in example.customers]
    (tmp_path / "feed").mkdir()
    write_table(tmp_path / "feed" / "first.parquet", table, getattr(example, table))
    assert tierpay(f"{command} --feed OUT/feed --into OUT") == 0
    assert spark.read.parquet(f"{tmp_path}/{result}").count() == rows
