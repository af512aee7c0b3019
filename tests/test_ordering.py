"""Tests for the sort order of reports, including null ordering."""

from datetime import date
from decimal import Decimal

import pytest

from tests.support.builders import sale, write_data_folder
from tillhouse.analytics import sales
from tillhouse.model.star import ENTITIES, EXPORTED_TABLES
from tillhouse.plans import revenue, star

# Each amount has its own dimension members and month. Key and name order differ from amount order.
AMOUNTS = [5, 90, -3, None, 40, 7, 100, 0, 62]
DATES = [date(2020 + i * 2 % 3, i * 5 % 12 + 1, 1) for i in range(8)] + [None]
AMOUNTS_DESCENDING = [None, 100, 90, 62, 40, 7, 5, 0, -3]


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    group_columns = "customer_email store_country product_brand product_category customer_pet_type".split()
    tables = {"raw_sales": [], **{f"wh_{name}": [] for name in EXPORTED_TABLES}}
    for i, (amount, day) in enumerate(zip(AMOUNTS, DATES)):
        group_values = dict.fromkeys(group_columns, f"name {i}")
        tables["raw_sales"].append(
            sale(i, sale_total_price=str(amount), **group_values)
        )
        tables["wh_fact_sales"].append(
            {
                **dict.fromkeys(["sale_key", *(entity.key for entity in ENTITIES)], i),
                "sale_date": day,
                "sale_quantity": amount,
                "sale_total_price": None if amount is None else Decimal(amount),
            }
        )
        for entity in ENTITIES:
            string_columns = [
                name
                for name, dtype in entity.table.columns.items()
                if dtype == "string"
            ]
            member = {**dict.fromkeys(string_columns, f"name {i}"), entity.key: i}
            tables[f"wh_{entity.table_name}"].append(member)
    return write_data_folder(tmp_path_factory.mktemp("ordering"), tables)


@pytest.mark.parametrize(
    ("query", "measure"),
    [
        (revenue.revenue_by_store_country, "revenue"),
        (revenue.revenue_by_brand, "revenue"),
        (revenue.revenue_by_category, "revenue"),
        (revenue.revenue_by_pet_type, "revenue"),
        (revenue.top_customers, "revenue"),
        (star.top_products, "total_quantity"),
        (star.top_customers, "total_spent"),
        (star.revenue_by_category, "revenue"),
        (star.supplier_sales, "revenue"),
        (star.store_sales, "revenue"),
    ],
)
def test_measures_sort_descending_with_nulls_first(spark, folder, query, measure):
    assert [
        row[measure] for row in query(spark, folder).collect()
    ] == AMOUNTS_DESCENDING


def test_months_sort_chronologically_with_nulls_last(spark, folder):
    months = sorted((day.year, day.month) for day in DATES if day)
    assert [
        row[:2] for row in sales.monthly_sales_trend(spark, folder).collect()
    ] == months
    monthly_rows = star.sales_by_month(spark, folder).collect()
    assert [row[:2] for row in monthly_rows] == [*months, (None, None)]
