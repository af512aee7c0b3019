"""End-to-end CLI tests, from input files to catalog tables."""

import re
import uuid

import pytest

from tests.support.builders import build_csv_text, sale, write_parquet
from tillhouse.cli.jobs import JOBS
from tillhouse.cli.main import build_parser, run_command
from tillhouse.cli.reports import REPORTS
from tillhouse.model.landing import SALES_FEED

COMMANDS = [job.__name__.replace("_", "-") for job in JOBS] + [
    f"report {name}" for name in REPORTS
]


@pytest.fixture
def tillhouse(spark):
    return lambda *args: run_command(spark, build_parser().parse_args(map(str, args)))


@pytest.fixture
def shop() -> str:
    return f"shop_{uuid.uuid4().hex}"


@pytest.fixture
def exports(tmp_path):
    export_dir = tmp_path / "exports"
    export_dir.mkdir()
    (export_dir / "till.csv").write_text(
        build_csv_text(sale(0), sale(0, store_name="Web shop"))
    )
    (export_dir / "till (1).csv").write_text(build_csv_text(sale(0), "too,short"))
    return export_dir


@pytest.mark.parametrize("command", COMMANDS)
def test_every_command_prints_help(command, capsys):
    with pytest.raises(SystemExit, match="0"):
        build_parser().parse_args([*command.split(), "--help"])
    assert "positional arguments" in capsys.readouterr().out


def test_readme_mentions_every_command(pytestconfig):
    words = set(
        re.findall(r"[a-z-]+", (pytestconfig.rootpath / "README.md").read_text("utf-8"))
    )
    assert {command.split()[-1] for command in COMMANDS} <= words


def test_csv_to_marts_followed_by_incremental_loads(
    spark, tillhouse, exports, shop, tmp_path
):
    reports_db = f"{shop}_reports"
    tillhouse("csv-to-marts", exports, f"{shop}={tmp_path / 'shop'}", reports_db)
    assert spark.read.parquet(str(tmp_path / "shop" / "dim_store")).count() == 2

    delivery_path = write_parquet(
        tmp_path / "feed" / "later.parquet", [sale(2), sale(3)], SALES_FEED
    )
    tillhouse("update-time-mart", delivery_path, shop, reports_db)
    tillhouse("stream-deliveries", tmp_path / "feed", shop, tmp_path / "checkpoint")
    tillhouse("add-delivery", delivery_path, shop)
    assert spark.table(f"{shop}.view_fact_quality").first()[:3] == (3, 3, 0)
    assert spark.table(f"{reports_db}.report_time_sales").collect() == [
        (2024, 5, 3, 6, 30.0, 10.0)
    ]


def test_pipeline_stages_run_individually(spark, tillhouse, exports, shop, capsys):
    tillhouse("load-csv", exports, shop)
    assert "malformed" in capsys.readouterr().out
    tillhouse("build-snowflake", f"{shop}.raw_sales", shop, "--strict")
    tillhouse(
        "sql", shop, "SELECT key_text(brand_name), revenue FROM view_revenue_by_brand"
    )
    assert "product brand|  20.00" in capsys.readouterr().out
    assert spark.catalog.currentDatabase() == "default"


def test_report_is_written_to_output_path(spark, tillhouse, awkward_dir, tmp_path):
    tillhouse(
        "report",
        "category-leaders",
        awkward_dir,
        "--count",
        1,
        "--output",
        tmp_path / "out",
    )
    positions = [
        row.position for row in spark.read.parquet(str(tmp_path / "out")).collect()
    ]
    assert set(positions) == {1}


def test_load_csv_ignores_partial_downloads(tillhouse, shop, tmp_path):
    (tmp_path / "till.csv.part").write_text(build_csv_text(sale(0)))
    with pytest.raises(FileNotFoundError, match="holds no CSV files"):
        tillhouse("load-csv", tmp_path, shop)
