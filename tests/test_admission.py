"""Tests for single-pass delivery filtering and edge-case rows. People and addresses are fictional."""

import pytest

from tests.support.builders import settings
from tests.support.comparison import assert_same_rows
from tests.support.counters import counting
from tillhouse.model.star import STAR
from tillhouse.operators.inserts import anti_join_stored
from tillhouse.operators.unions import union_all
from tillhouse.plans.admission import ingest_delivery
from tillhouse.runtime import scratch


def test_anti_join_reuses_one_broadcast_across_union_branches(spark):
    keys_df = scratch.materialize(
        spark.range(20_000).selectExpr("hex(id) AS key"), "keys"
    )
    stored_df = union_all(
        keys_df.selectExpr("key", f"'{kind}' AS kind") for kind in "abcdef"
    )
    incoming_rows = [("1", "a"), ("1", "z"), ("none", "b"), (None, "c"), ("2", None)]
    incoming_df = spark.createDataFrame(
        incoming_rows, "key string, kind string"
    ).coalesce(1)
    incoming_df = scratch.materialize(incoming_df, "rows")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "9k"}), counting(
        spark
    ) as metrics:
        assert_same_rows(
            anti_join_stored(stored_df, incoming_df, ["key", "kind"]).collect(),
            incoming_rows[1:],
        )
    assert metrics["rows_read"] <= 6 * 20_000 + 3 * len(incoming_rows)
