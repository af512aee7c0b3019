"""Tests for the generic operators against brute-force results and under data skew."""

from collections import Counter, defaultdict
from hashlib import md5
from itertools import accumulate, combinations
from random import Random

import pytest
from pyspark.sql import functions as F

from tests.support.builders import settings
from tests.support.comparison import assert_same_rows
from tillhouse.model.tables import Table
from tillhouse.operators.components import add_component_id
from tillhouse.operators.cooccurrence import count_cooccurring_pairs
from tillhouse.operators.inserts import anti_join_stored
from tillhouse.operators.lookup import (
    Lookup,
    fits_broadcast,
    join_lookups,
    prefilter_table,
)
from tillhouse.operators.numbering import (
    number_by_digest,
    number_by_id,
    add_prefix_sum_by_id,
)
from tillhouse.operators.ranking import rank_by_amount
from tillhouse.runtime.scratch import materialize


def get_max_partition_share(rows) -> float:
    with settings(rows.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        sizes = [
            size for _, size in rows.groupBy(F.spark_partition_id()).count().collect()
        ]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("partitions", [1, 8, 64])
def test_digests_are_numbered_in_order_for_any_partition_count(spark, partitions):
    df = spark.range(3000).selectExpr(
        "nullif(id % 3, 0) AS kind", "md5(string(id)) AS digest"
    )
    expected_df = df.selectExpr(
        "*", "40L + row_number() OVER (PARTITION BY kind ORDER BY digest)"
    )
    with settings(spark, {"spark.sql.shuffle.partitions": str(partitions)}):
        numbered_df = number_by_digest(df, "key", "digest", after=40, within=["kind"])
        assert_same_rows(numbered_df.collect(), expected_df.collect())


def test_numbering_reuses_exchange_and_balances_partitions(spark):
    df = spark.range(20_000).selectExpr("id", "md5(string(id)) AS digest")
    numbered_df = number_by_digest(df, "key", "digest")
    numbered_df.collect()
    assert (
        "ReusedExchange" in numbered_df._jdf.queryExecution().executedPlan().toString()
    )
    assert get_max_partition_share(numbered_df.filter("key > 0")) < 0.25


@pytest.mark.parametrize("bound", [200_000, 2**40, 2**63])
def test_ids_of_any_range_are_numbered_without_gaps(spark, bound):
    rng = Random(bound)
    ids = sorted(
        {-bound, 0, bound - 1, *(rng.randrange(-bound, bound) for _ in range(500))}
    )
    df = spark.createDataFrame(
        [(row_id,) for row_id in rng.sample(ids, len(ids))], "id bigint"
    )
    numbered_df = number_by_id(materialize(df, "ids"), "key", "id", after=2**33)
    assert dict(numbered_df.collect()) == {
        row_id: key for key, row_id in enumerate(ids, start=2**33 + 1)
    }


def test_prefix_sums_carry_across_blocks(spark):
    df = spark.range(0, 100_000, 997).selectExpr("id", "id % 7 - 2 AS size")
    rows = add_prefix_sum_by_id(df, "before", "size", "id").orderBy("id").collect()
    assert [row.before for row in rows] == [
        0,
        *accumulate(row.size for row in rows[:-1]),
    ]


@pytest.mark.parametrize("key_type", ["bigint", "int"])
def test_lookup_matches_left_join_without_skew_on_hot_and_null_keys(
    spark, no_broadcast, key_type
):
    key_expr = "CASE id % 3 WHEN 0 THEN 4 WHEN 1 THEN NULL ELSE id END AS key"
    df = spark.range(30_000).selectExpr("id", key_expr)
    lookup_df = spark.range(0, 30_000, 2).selectExpr(
        f"{key_type}(id) AS key", "-id AS value"
    )
    skewed_df = df.join(lookup_df, "key", "left")
    balanced_df = join_lookups(df, [Lookup(lookup_df, ["key"])], spread_by=["id"])
    assert_same_rows(balanced_df.collect(), skewed_df.collect())
    assert (
        get_max_partition_share(balanced_df)
        < 0.15
        < 1 / 3
        < get_max_partition_share(skewed_df)
    )


def test_only_small_tables_are_broadcast(spark):
    assert fits_broadcast(spark.range(1000))
    assert not fits_broadcast(spark.range(10**9))


def test_large_table_is_prefiltered_by_join_keys_of_small_input(spark):
    lookup_df = spark.range(5_000_000).selectExpr("id AS key", "-id AS value")
    df = spark.sql("VALUES (1, 7L), (2, 7L), (3, -1L), (4, NULL) AS rows(id, key)")
    assert prefilter_table(lookup_df, df, ["key"]).collect() == [(7, -7)]
    assert prefilter_table(lookup_df, lookup_df, ["key"]) is lookup_df
    joined_df = join_lookups(df, [Lookup(lookup_df, ["key"])], spread_by=["id"]).select(
        "id", "value"
    )
    assert dict(joined_df.collect()) == {1: -7, 2: -7, 3: None, 4: None}
    assert {row.id for row in anti_join_stored(lookup_df, df, ["key"]).collect()} == {
        3,
        4,
    }


def test_ranks_match_window_function(spark, no_broadcast):
    df = spark.range(4000).selectExpr(
        "id",
        "if(id % 3 = 0, 0, id % 50) AS store",
        "CAST((pmod(hash(id), 300) - 40) * pow(7, id % 4) / 100 AS decimal(28,2)) AS amount",
    )
    expected_df = df.selectExpr(
        "id",
        "rank() OVER (PARTITION BY store ORDER BY amount DESC)",
        "sum(amount) OVER (PARTITION BY store)",
    )
    ranked_df = rank_by_amount(df, "amount", within=["store"], spread_by=["id"])
    assert_same_rows(
        ranked_df.select("id", "rank", "group_total").collect(), expected_df.collect()
    )


def test_connected_components_handle_long_chains_and_high_degree_links(spark):
    keys = [md5(str(i).encode()).hexdigest() for i in range(1500)]
    chain = keys[:900]
    clique = keys[900:1400]
    cycle = keys[1400:1410]
    singletons = keys[1410:]
    links = [
        (key, f"chain {i + step}") for i, key in enumerate(chain) for step in (0, 1)
    ]
    links += [
        (key, f"ring {(i + step) % 10}")
        for i, key in enumerate(cycle)
        for step in (0, 1)
    ]
    links += [(key, "crowd") for key in clique] + [(singletons[0], "unshared")]
    components_df = add_component_id(
        materialize(
            spark.createDataFrame([(key,) for key in keys], "key string"), "members"
        ),
        "key",
        materialize(spark.createDataFrame(links, "key string, link string"), "links"),
        "group",
    )
    components = (chain, clique, cycle, *([key] for key in singletons))
    assert dict(components_df.collect()) == {
        key: min(nodes) for nodes in components for key in nodes
    }


@pytest.mark.parametrize("small_basket", [1, 8, 10_000])
def test_cooccurrence_counts_match_brute_force(spark, small_basket):
    rng = Random(3)
    baskets = defaultdict(set)
    for basket, size in enumerate(
        [600, 500, 60, 50, 40, 20, 12, 9] + [4] * 150 + [1] * 10
    ):
        baskets[basket] = {
            rng.randrange(rng.choice((8, 60, 4000))) for _ in range(size)
        }
    baskets[0].update(range(4000, 4400))
    baskets[1].update(range(4100, 4400))
    pair_counts = Counter(
        pair for items in baskets.values() for pair in combinations(sorted(items), 2)
    )
    rows = [(basket, item) for basket, items in baskets.items() for item in items]
    items_df = materialize(
        spark.createDataFrame(rows, "basket int, item bigint"), "items"
    )
    expected = [(*pair, count) for pair, count in pair_counts.items() if count > 1]
    assert_same_rows(
        count_cooccurring_pairs(items_df, small_basket).collect(), expected
    )
