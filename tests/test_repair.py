"""Tests that star schema repair loses no rows and is idempotent."""

from tests.support.builders import snapshot_tables
from tillhouse.model.star import STAR
from tillhouse.plans.repair import QUARANTINED_ROWS, repair_star
from tillhouse.sources.folders import StarFolder


def test_repair_keeps_or_quarantines_every_row_and_is_idempotent(
    spark, awkward_dir, warehouse
):
    source = StarFolder(spark, awkward_dir)
    repair_star(source, warehouse)
    repaired = snapshot_tables(warehouse, STAR.tables)
    quarantined = warehouse[QUARANTINED_ROWS.name].collect()
    assert {"lacks a required value", "repeats a source_row_id"} < {
        row.reason for row in quarantined
    }
    for name, rows in repaired.items():
        keys = [row[0] for row in rows]
        keys += [row.row_key for row in quarantined if row.table_name == name]
        assert sorted(keys) == sorted(row[0] for row in source[name].collect())

    assert repair_star(warehouse, warehouse).filter("changed_keys > 0").isEmpty()
    assert snapshot_tables(warehouse, STAR.tables) == repaired
    assert warehouse[QUARANTINED_ROWS.name].isEmpty()
