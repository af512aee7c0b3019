"""Tests that sketch-based estimates stay within their error bounds."""

from bisect import bisect_left, bisect_right

import pytest

from tests.support.comparison import connect_duckdb, format_schema
from tillhouse.analytics import estimates
from tillhouse.functions.duckdb_sql import ENTITIES, build_keyed_sales_cte


@pytest.fixture(params=["large_sample_dir", "awkward_dir", "empty_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def assert_rank_within_tolerance(value, sorted_values: list, quantile: float) -> None:
    """Assert that the value's rank error is at most 0.2% of the row count plus one."""
    min_rank = bisect_left(sorted_values, value) + 1
    max_rank = bisect_right(sorted_values, value)
    tolerance = 0.002 * len(sorted_values) + 1
    assert min_rank <= max_rank
    assert min_rank - tolerance <= quantile * len(sorted_values) <= max_rank + tolerance


def test_dimension_sizes(spark, data_dir):
    rows = estimates.approx_dimension_sizes(spark, data_dir).collect()
    assert sorted(row.entity for row in rows) == sorted(ENTITIES)
    for entity, row_count, estimate in rows:
        exact_sql = f"""WITH {build_keyed_sales_cte()} SELECT count(*), count(DISTINCT {entity})
                    FROM sale WHERE {ENTITIES[entity][0]} IS NOT NULL"""
        ((exact_row_count, member_count),) = (
            connect_duckdb(data_dir).sql(exact_sql).fetchall()
        )
        assert row_count == exact_row_count
        assert estimate == pytest.approx(
            member_count, rel=0.05, abs=min(member_count, 2)
        )


def test_monthly_customers(spark, data_dir):
    counts_sql = """
        SELECT store_country, year(sale_date) AS y, month(sale_date) AS m, count(*),
               count(DISTINCT customer_key)
        FROM wh_fact_sales JOIN wh_dim_store USING (store_key)
        WHERE sale_date IS NOT NULL AND customer_key IS NOT NULL
        GROUP BY GROUPING SETS ((store_country, y, m), (store_country, y))"""
    expected = {
        row[:4]: row[4] for row in connect_duckdb(data_dir).sql(counts_sql).fetchall()
    }
    rows = estimates.approx_monthly_customers(spark, data_dir).collect()
    assert len(rows) == len(expected)
    assert {row[:4]: row[4] for row in rows} == pytest.approx(expected, rel=0.05, abs=3)


def test_check_quantiles(spark, data_dir):
    totals_sql = """
        SELECT product_category_name, list(sale_total_price ORDER BY sale_total_price)
        FROM wh_fact_sales JOIN wh_dim_product USING (product_key)
        WHERE sale_total_price IS NOT NULL GROUP BY ALL"""
    totals = dict(connect_duckdb(data_dir).sql(totals_sql).fetchall())
    rows = estimates.approx_check_quantiles(spark, data_dir).collect()
    assert dict(row[:2] for row in rows) == {
        name: len(values) for name, values in totals.items()
    }
    for row in rows:
        for name, quantile in estimates.QUANTILES.items():
            assert_rank_within_tolerance(
                row[name], totals[row.product_category_name], quantile
            )


def test_quantiles_for_group_much_larger_than_sketch(spark):
    sales_count = 1_000_000
    star = {
        "dim_product": spark.sql(
            "SELECT 1L AS product_key, 'Food' AS product_category_name"
        ),
        "fact_sales": spark.range(sales_count, numPartitions=20).selectExpr(
            "id AS sale_key",
            "1L AS product_key",
            "CAST(id AS decimal(18,2)) AS sale_total_price",
        ),
    }
    row = estimates.check_quantiles(star).first()
    for name, quantile in estimates.QUANTILES.items():
        assert_rank_within_tolerance(row[name], range(sales_count), quantile)


def test_schemas(spark, empty_dir):
    assert format_schema(estimates.approx_dimension_sizes(spark, empty_dir)) == (
        "entity string, describing_rows bigint, estimated_members bigint"
    )
    assert format_schema(estimates.approx_monthly_customers(spark, empty_dir)) == (
        "store_country string, sale_year int, sale_month int, sales_count bigint, "
        "estimated_customers bigint"
    )
    assert format_schema(estimates.approx_check_quantiles(spark, empty_dir)) == (
        "product_category_name string, sales_count bigint, p50 decimal(18,2), p90 decimal(18,2), "
        "p99 decimal(18,2)"
    )
