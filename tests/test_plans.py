"""Tests for physical plans: scans, joins and the absence of Python UDFs."""

import re

import pytest
from pyspark.sql.classic.dataframe import DataFrame

from tillhouse.analytics import sales
from tillhouse.model.star import STAR
from tillhouse.plans import leaders, revenue, staging, star
from tillhouse.plans.marts import MARTS, publish_marts
from tillhouse.quality import star as star_quality
from tillhouse.runtime import scratch
from tillhouse.sources.folders import StarFolder


@pytest.fixture
def plan(capsys, no_broadcast, monkeypatch):
    """Capture a DataFrame's plan, preceded by those of earlier scratch writes and take() calls."""
    original_write = scratch._write_and_read
    original_take = DataFrame.take

    def wrap_with_explain(action):
        return lambda df, *args: df.explain("formatted") or action(df, *args)

    monkeypatch.setattr(scratch, "_write_and_read", wrap_with_explain(original_write))
    monkeypatch.setattr(DataFrame, "take", wrap_with_explain(original_take))
    return wrap_with_explain(lambda _: capsys.readouterr().out)


def get_scanned_columns(plan: str) -> list[set[str]]:
    schemas = re.findall(r"ReadSchema: struct<(.*)>", plan)
    return [set(re.findall(r"(\w+):", schema)) for schema in schemas]


@pytest.mark.parametrize(
    "query", [staging.typed_sales_staging, staging.sale_natural_keys]
)
def test_staging_avoids_shuffle_and_allows_predicate_pushdown(
    spark, sample_dir, plan, query
):
    plan_text = plan(query(spark, sample_dir).filter("source_row_id > 7"))
    assert not re.search("Exchange|Python", plan_text)
    assert "GreaterThan(source_row_id,7)" in plan_text


def test_view_prunes_unused_columns(spark, sample_dir, plan):
    assert get_scanned_columns(plan(star.supplier_sales(spark, sample_dir))) == [
        {"supplier_key", "sale_quantity", "sale_total_price"},
        {"supplier_key", "supplier_name", "supplier_country"},
    ]


def test_revenue_from_landing_table_uses_one_scan_and_no_join(spark, sample_dir, plan):
    plan_text = plan(revenue.revenue_by_brand(spark, sample_dir))
    assert len(get_scanned_columns(plan_text)) == 1
    assert "Join" not in plan_text


def test_referential_integrity_check_scans_each_table_once(spark, sample_dir, plan):
    assert (
        len(
            get_scanned_columns(plan(star_quality.check_referential(spark, sample_dir)))
        )
        == 7
    )


@pytest.mark.parametrize("mart", MARTS, ids=lambda mart: mart.table.name)
def test_marts_partially_aggregate_fact_table_before_shuffle(
    spark, sample_dir, plan, mart
):
    plan_text = plan(mart.rows(StarFolder(spark, sample_dir)))
    assert not re.search("Cartesian|NestedLoop|Broadcast|Python", plan_text)
    pre_shuffle_stages = re.findall(
        r"wh_fact_sales.*?\) Exchange", plan_text, re.DOTALL
    )
    assert len(pre_shuffle_stages) == plan_text.count("wh_fact_sales") == 1
    assert all("partial_sum" in stage for stage in pre_shuffle_stages)


@pytest.mark.parametrize(
    "report",
    [
        sales.category_leaders,
        sales.store_rollup,
        sales.seller_ranking,
        leaders.leading_stores,
    ],
)
def test_reports_scan_fact_table_once(spark, sample_dir, plan, report):
    assert plan(report(StarFolder(spark, sample_dir))).count("wh_fact_sales") == 1


def test_published_leaderboards_read_only_from_marts(spark, awkward_dir, warehouse):
    publish_marts(StarFolder(spark, awkward_dir), warehouse)
    input_tables = {
        file.split("/")[-2] for file in leaders.published_boards(warehouse).inputFiles()
    }
    assert input_tables == {
        board.mart.table.name for board in leaders.LEADERBOARDS.values()
    }


def test_top_n_is_applied_per_partition_before_merging(spark, sample_dir, plan):
    assert "TakeOrderedAndProject" in plan(leaders.top_ten_customers(spark, sample_dir))
    assert "10, Partial" in plan(sales.top_products_per_category(spark, sample_dir))
