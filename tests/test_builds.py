"""Tests for star and snowflake schema builds: views, business rules, and failure recovery."""

from decimal import Decimal

import pytest

from tests.support.builders import create_df, sale
from tests.support.comparison import connect_duckdb
from tillhouse.model import star
from tillhouse.model.snowflake import SNOWFLAKE
from tillhouse.model.star import STAR
from tillhouse.plans import revenue_sql, snowflake_sql
from tillhouse.plans.loading import load_dimensions, load_model
from tillhouse.sources.folders import get_landing_relation

SNOWFLAKE_STATEMENTS = {
    "view_schema_summary": snowflake_sql.ROW_COUNTS_SQL,
    "view_fact_quality": snowflake_sql.FACT_QUALITY_SQL,
    "view_revenue_by_store_country": revenue_sql.REVENUE_BY_STORE_COUNTRY_SQL,
    "view_revenue_by_brand": revenue_sql.REVENUE_BY_BRAND_SQL,
    "view_revenue_by_product_category": revenue_sql.REVENUE_BY_CATEGORY_SQL,
    "view_top_customers": revenue_sql.TOP_CUSTOMERS_SQL,
    "view_revenue_by_pet_type": revenue_sql.REVENUE_BY_PET_TYPE_SQL,
}


@pytest.fixture(scope="module")
def landing(awkward_dir) -> str:
    return get_landing_relation(awkward_dir)


def test_dimension_takes_all_attributes_from_first_row_per_key(spark, warehouse):
    rows = [
        sale(
            9,
            customer_email="ann@x.example",
            customer_first_name="Ann",
            customer_age="31",
        ),
        sale(
            2,
            customer_email=" Ann@X.example ",
            customer_first_name=" ",
            customer_age="30",
        ),
        sale(1, customer_email="  "),
    ]
    assert load_dimensions(warehouse, [star.CUSTOMER], create_df(spark, rows)) == {
        "dim_customer": 1
    }
    columns = ("customer_key", "customer_email", "customer_first_name", "customer_age")
    assert warehouse["dim_customer"].select(*columns).collect() == [
        (1, "Ann@X.example", None, 30)
    ]


@pytest.mark.parametrize(("model", "unit_price"), [(STAR, "0.01"), (SNOWFLAKE, "0.00")])
def test_only_star_schema_rounds_total_before_dividing(
    spark, warehouse, model, unit_price
):
    rows = [
        sale(5, sale_total_price="0.009", sale_quantity="2"),
        sale(7, sale_quantity="0"),
    ]
    load_model(warehouse, model, create_df(spark, rows))
    prices_df = warehouse["fact_sales"].select("sale_key", "sale_unit_price")
    assert dict(prices_df.collect()) == {1: Decimal(unit_price), 2: None}
