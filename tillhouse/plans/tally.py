"""Incremental aggregates that count each sale exactly once, despite duplicate or late delivery."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.model.landing import ROW_ID
from tillhouse.model.tables import Table
from tillhouse.operators.inserts import last_key, get_distinct_new_rows
from tillhouse.sources.warehouse import Warehouse

DELIVERY_NO = "delivery_no"


def define_ledger_table(name: str, measures: Mapping[str, str]) -> Table:
    """Define a ledger table whose reads can be pruned by delivery partition or row ID range."""
    columns = {ROW_ID: "bigint", **measures, DELIVERY_NO: "bigint"}
    return Table(name, columns, partition_by=(DELIVERY_NO,), ranged_by=(ROW_ID,))


@dataclass(frozen=True)
class IncrementalAggregate:
    """An aggregate stored as a ``ledger`` of processed sales and per-delivery ``totals``.

    Both tables are append-only and include ``delivery_no``. ``summarise`` aggregates ledger rows
    into additive totals with one row per calendar period. The ledger serves as deduplication
    state without a watermark, stored in Parquet rather than on the executors.
    """

    ledger: Table
    totals: Table
    summarise: Callable[[DataFrame], DataFrame]

    def add(
        self, warehouse: Warehouse, sales: DataFrame, *already_counted: DataFrame
    ) -> None:
        """Aggregate the sales whose IDs are in neither the ledger nor ``already_counted``.

        A delivery is committed once its totals are written. Until then its number is reused,
        so the next run aggregates any sales that an interrupted run left in the ledger.
        """
        warehouse.create(self.ledger, self.totals)
        delivery_no = last_key(warehouse[self.totals.name], DELIVERY_NO) + 1
        new_sales = get_distinct_new_rows(
            sales, ROW_ID, warehouse.with_ranges(self.ledger), *already_counted
        )
        warehouse.append(
            self.ledger, new_sales.withColumn(DELIVERY_NO, F.lit(delivery_no))
        )
        delivery_sales = warehouse[self.ledger.name].filter(
            F.col(DELIVERY_NO) == delivery_no
        )
        self._store_totals(warehouse, delivery_sales, delivery_no)

    def restart(self, warehouse: Warehouse, sales: DataFrame) -> None:
        """Reset both tables and aggregate ``sales`` as delivery 0.

        The IDs of these sales are stored elsewhere, so they are not added to the ledger.
        """
        warehouse.drop(self.ledger.name, self.totals.name)
        warehouse.create(self.ledger, self.totals)
        self._store_totals(warehouse, sales, 0)

    def _store_totals(
        self, warehouse: Warehouse, sales: DataFrame, delivery_no: int
    ) -> None:
        """Append a delivery's totals as a single small file so that the write is atomic."""
        totals = self.summarise(sales).withColumn(DELIVERY_NO, F.lit(delivery_no))
        warehouse.append(self.totals, totals.repartition(1))
