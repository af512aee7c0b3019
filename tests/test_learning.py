"""Tests that trained models outperform simple baselines on held-out data."""

from datetime import date, timedelta
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support.builders import create_df
from tests.support.comparison import connect_duckdb, format_schema
from tillhouse.learning.categories import proposed_categories
from tillhouse.learning.demand import HORIZON_DAYS, demand_backtest, demand_forecast
from tillhouse.learning.recommendations import (
    GLOBAL_AUDIENCE,
    RECOMMENDATION_COUNT,
    suggestions,
)
from tillhouse.learning.segments import customer_segments
from tillhouse.model.star import EXPORTED_TABLES
from tillhouse.sources.folders import StarFolder


def read_star(spark, data_dir: str) -> dict:
    folder = StarFolder(spark, data_dir)
    return {name: folder[name] for name in EXPORTED_TABLES}


@pytest.fixture
def star(spark, large_sample_dir) -> dict:
    return read_star(spark, large_sample_dir)


@pytest.fixture(params=["awkward_dir", "empty_dir"])
def odd_star(spark, request) -> dict:
    return read_star(spark, request.getfixturevalue(request.param))


def assert_matches_or_beats_baseline(products_df, lead: float) -> None:
    pdf = products_df.join(proposed_categories(products_df), "product_key").toPandas()
    pdf["label"] = pdf.product_category_name.str.lower()
    pdf["noun"] = pdf.product_name.str.lower().str.split(" ").str[-1]
    train = pdf[pdf.role == "train"]
    test = pdf[pdf.role == "test"]
    label_by_noun = train.groupby("noun").label.agg(lambda labels: labels.mode()[0])
    baseline = test.noun.map(label_by_noun).fillna(train.label.mode()[0])

    assert len(test) >= 500
    assert set(pdf.predicted_category) <= set(train.label)
    assert (test.predicted_category == test.label).mean() >= (
        baseline == test.label
    ).mean() + lead


def test_category_classifier_beats_last_word_baseline(star):
    assert_matches_or_beats_baseline(star["dim_product"], lead=0.1)


@pytest.mark.parametrize("categories", [12, 3000])
def test_category_classifier_is_robust_to_noisy_descriptions(
    spark, no_broadcast, categories
):
    rng = Random(categories)
    products = [
        {
            "product_key": key,
            "product_natural_key": rng.randbytes(16).hex(),
            "product_name": f"style{rng.randrange(50)} noun{key % categories}",
            "product_category_name": f"Kind {key % categories}",
            "product_description": " ".join(
                f"w{rng.randrange(5000)}" for _ in range(30)
            ),
        }
        for key in range(9000)
    ]
    assert_matches_or_beats_baseline(
        create_df(spark, products, EXPORTED_TABLES["dim_product"]), -0.01
    )


def test_held_out_labels_do_not_affect_predictions(star):
    is_held_out = (
        "product_natural_key RLIKE '^[012]' AND product_category_name IS NOT NULL"
    )
    relabelled_df = star["dim_product"].withColumn(
        "product_category_name",
        F.expr(f"if({is_held_out}, 'Other', product_category_name)"),
    )
    expected = proposed_categories(star["dim_product"]).collect()
    assert sorted(proposed_categories(relabelled_df).collect()) == sorted(expected)


def test_every_product_gets_a_prediction_if_any_is_labelled(odd_star):
    products_df = odd_star["dim_product"]
    assert proposed_categories(products_df).dropna().count() == products_df.count()
    unlabelled_df = products_df.withColumn(
        "product_category_name", F.expr("string(NULL)")
    )
    rows = proposed_categories(unlabelled_df).drop("product_key").collect()
    assert rows == [("unlabelled", None)] * products_df.count()


def test_segments_are_compact_and_converged(star, large_sample_dir):
    rows = customer_segments(star).orderBy("customer_key").collect()
    rfm_sql = """
        SELECT customer_key, max(max(sale_date)) OVER () - max(sale_date), count(*),
               coalesce(sum(sale_total_price), 0)
        FROM wh_fact_sales WHERE customer_key IS NOT NULL AND sale_date IS NOT NULL
        GROUP BY 1 ORDER BY 1"""
    assert [row[:4] for row in rows] == connect_duckdb(large_sample_dir).sql(
        rfm_sql
    ).fetchall()

    _, recency, frequency, monetary, segment = np.array(rows, dtype=float).T
    points = np.column_stack(
        [recency, np.log1p(frequency), np.log1p(np.maximum(monetary, 0))]
    )
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    assert set(segment) == set(range(5))
    centroids = np.array([points[segment == label].mean(axis=0) for label in range(5)])
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (
        distances[np.arange(len(rows)), segment.astype(int)].sum()
        <= 0.4 * (points**2).sum()
    )
    assert (distances.argmin(axis=1) == segment).mean() >= 0.97


def test_every_buyer_is_segmented_even_with_few_buyers(odd_star):
    for customer_filter in ("true", "customer_key = -6"):
        fact_df = odd_star["fact_sales"].where(customer_filter)
        buyers_df = (
            fact_df.dropna(subset=["customer_key", "sale_date"])
            .select("customer_key")
            .distinct()
        )
        segments_df = customer_segments({"fact_sales": fact_df}).where(
            "segment BETWEEN 0 AND 4"
        )
        assert sorted(segments_df.select("customer_key").collect()) == sorted(
            buyers_df.collect()
        )


def test_forecast_beats_trailing_four_week_mean(star, large_sample_dir):
    rows = demand_backtest(star).collect()
    test_start = min(row.sale_date for row in rows)
    daily_demand_sql = """
        SELECT (lower(product_category_name), sale_date), coalesce(sum(sale_quantity), 0)
        FROM wh_fact_sales JOIN wh_dim_product USING (product_key)
        WHERE sale_date IS NOT NULL AND product_category_name IS NOT NULL GROUP BY ALL"""
    daily_demand = dict(
        connect_duckdb(large_sample_dir).sql(daily_demand_sql).fetchall()
    )
    baseline = {category: 0 for category, day in daily_demand if day < test_start}
    for (category, day), quantity in daily_demand.items():
        if 0 < (test_start - day).days <= HORIZON_DAYS:
            baseline[category] += quantity / HORIZON_DAYS

    assert len(rows) == len(baseline) * HORIZON_DAYS
    assert all(row.actual_items == daily_demand.get(row[:2], 0) for row in rows)
    forecast_error = sum(abs(row.forecast_items - row.actual_items) for row in rows)
    assert forecast_error < sum(
        abs(baseline[row.category] - row.actual_items) for row in rows
    )


def test_holdout_period_does_not_leak_into_forecast(star):
    def collect_forecasts(star) -> list:
        return sorted(demand_backtest(star).drop("actual_items").collect())

    expected = collect_forecasts(star)
    is_held_out = F.col("sale_date") >= min(row.sale_date for row in expected)
    inflated_quantity = F.when(is_held_out, 1000).otherwise(F.col("sale_quantity"))
    star["fact_sales"] = star["fact_sales"].withColumn(
        "sale_quantity", inflated_quantity
    )
    assert collect_forecasts(star) == expected


def test_backtest_matches_forecast_made_at_cutoff(star):
    backtest_rows = sorted(demand_backtest(star).drop("actual_items").collect())
    is_before_cutoff = F.col("sale_date") < min(row.sale_date for row in backtest_rows)
    star["fact_sales"] = star["fact_sales"].where(is_before_cutoff)
    assert sorted(demand_forecast(star).collect()) == backtest_rows


def test_forecast_uses_fifth_year_of_history(spark):
    def compute_mean_forecast(peak_quantity: int) -> float:
        sales = [
            {
                "sale_key": days_ago,
                "product_key": 1,
                "sale_date": date(2025, 1, 1) - timedelta(days_ago),
                "sale_quantity": (
                    peak_quantity if 0 <= 5 * 364 - days_ago < HORIZON_DAYS else 10
                ),
            }
            for days_ago in range(1, 2000)
        ]
        products = [{"product_key": 1, "product_category_name": "Toys"}]
        rows = {"fact_sales": sales, "dim_product": products}
        star = {
            name: create_df(spark, rows[name], EXPORTED_TABLES[name]) for name in rows
        }
        return demand_forecast(star).agg(F.avg("forecast_items")).first()[0]

    assert compute_mean_forecast(10) == pytest.approx(10)
    assert compute_mean_forecast(50) > 13


def test_forecasts_are_finite_and_non_negative_for_edge_cases(odd_star):
    assert all(
        0 <= row.forecast_items < np.inf for row in demand_backtest(odd_star).collect()
    )


def test_recommendations_beat_popularity_baseline(star):
    sales_df = star["fact_sales"].dropna(subset=["customer_key", "product_key"])
    is_held_out = F.expr("sale_date >= '2024-07-01'")
    train_df = sales_df.where(~is_held_out)
    test_df = sales_df.where(is_held_out)
    purchases = set(train_df.select("customer_key", "product_key").collect())
    new_purchases = (
        set(test_df.select("customer_key", "product_key").collect()) - purchases
    )
    recommendations_df = suggestions({**star, "fact_sales": train_df}).select(
        "customer_key", "product_key"
    )

    popularity_df = train_df.groupBy("product_key").agg(
        F.count_distinct("customer_key").alias("buyers")
    )
    best_sellers = [
        row[0]
        for row in popularity_df.orderBy(F.desc("buyers"), "product_key").take(200)
    ]
    baseline = set()
    for customer in {customer for customer, _ in purchases}:
        candidates = [
            (customer, key) for key in best_sellers if (customer, key) not in purchases
        ]
        baseline.update(candidates[:RECOMMENDATION_COUNT])
    assert len(set(recommendations_df.collect()) & new_purchases) > len(
        baseline & new_purchases
    )


def test_recommendations_are_known_products_not_yet_purchased(odd_star):
    fact_df = odd_star["fact_sales"].where("sale_key < 700")
    purchases = set(fact_df.select("customer_key", "product_key").collect())
    product_keys = {row.product_key for row in odd_star["dim_product"].collect()}
    rows = sorted(suggestions({**odd_star, "fact_sales": fact_df}, count=3).collect())

    assert bool(rows) == bool(purchases)
    for customer in {row.customer_key for row in rows}:
        customer_rows = [row for row in rows if row.customer_key == customer]
        assert [row.position for row in customer_rows] == [1, 2, 3][
            : len(customer_rows)
        ]
        assert customer_rows == sorted(
            customer_rows,
            key=lambda row: (row.audience == GLOBAL_AUDIENCE, -row.buyers),
        )
        assert len({row.product_key for row in customer_rows} & product_keys) == len(
            customer_rows
        )
        assert not {(customer, row.product_key) for row in customer_rows} & purchases


def test_recommends_only_latest_product_version_and_excludes_past_buyers(spark):
    products = [
        {"product_key": key, "source_product_id": source_id, "product_name": name}
        for key, source_id, name in [(1, 7, "BOWL"), (2, 7, "Bowl"), (3, None, "Leash")]
    ]
    sales = [
        {
            "sale_key": i,
            "customer_key": 10 * i,
            "product_key": i,
            "sale_date": date(year, 1, 1),
        }
        for i, year in [(1, 2024), (2, 2022), (3, 2023)]
    ]
    rows = {"dim_product": products, "fact_sales": sales, "dim_pet": []}
    star = {name: create_df(spark, rows[name], EXPORTED_TABLES[name]) for name in rows}
    recommendations_df = suggestions(star).select(
        "customer_key", "product_key", "buyers"
    )
    assert sorted(recommendations_df.collect()) == [(10, 3, 1), (20, 3, 1), (30, 1, 2)]


def test_recommendations_fall_back_to_global_audience_and_ignore_returns(spark):
    columns = ("customer_key", "pet_key", "product_key", "sale_quantity")
    sales = [(1, 1, 1, 1), *((2, 2, key, 1) for key in range(1, 21)), (3, 2, 0, -1)]
    rows = {
        "dim_product": [{"product_key": key} for key in range(21)],
        "dim_pet": [
            {"pet_key": n, "pet_type_name": pet}
            for n, pet in [(1, "Ferret"), (2, "Cat")]
        ],
        "fact_sales": [
            dict(zip(columns, values), sale_key=i) for i, values in enumerate(sales)
        ],
    }
    star = {name: create_df(spark, rows[name], EXPORTED_TABLES[name]) for name in rows}
    recommendations = sorted(suggestions(star).collect())
    assert [row.audience for row in recommendations] == [GLOBAL_AUDIENCE] * 10 + [
        "cat"
    ] * 10
    for customer_rows, candidates in [
        (recommendations[:10], range(2, 21)),
        (recommendations[10:], range(1, 21)),
    ]:
        assert len({row.product_key for row in customer_rows} & set(candidates)) == 10
    assert 0 not in {row.product_key for row in suggestions(star, count=30).collect()}


def test_schemas_do_not_depend_on_the_data(odd_star):
    assert format_schema(proposed_categories(odd_star["dim_product"])) == (
        "product_key bigint, role string, predicted_category string"
    )
    assert format_schema(customer_segments(odd_star)) == (
        "customer_key bigint, recency_days int, sales_count bigint, total_spent decimal(28,2), "
        "segment int"
    )
    assert format_schema(demand_backtest(odd_star)) == (
        "category string, sale_date date, actual_items bigint, forecast_items double"
    )
