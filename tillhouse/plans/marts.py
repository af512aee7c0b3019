"""The six report marts built on the star schema.

Each mart aggregates the fact table first and then joins one row per key, which avoids join skew.
Monetary values stay exact until the final step, where they are cast to double for consumers.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.measures import MONEY_TOTAL, correlation, divide_to_cents
from tillhouse.model.tables import Table, TableProvider
from tillhouse.operators.lookup import Lookup, join_lookups
from tillhouse.operators.unions import union_all
from tillhouse.plans.views import PARTIAL_AGGREGATES
from tillhouse.runtime.concurrency import map_concurrently
from tillhouse.runtime.scratch import materialize
from tillhouse.sources.folders import StarFolder
from tillhouse.sources.warehouse import Warehouse

MONTH_EXPRS = ("year(sale_date) AS sale_year", "month(sale_date) AS sale_month")
AVERAGE_SALE = divide_to_cents("amount", "priced_sales")

# Filters the per-member aggregates down to a few rows before the dimension lookup.
TotalsFilter = Callable[[DataFrame], DataFrame]


def aggregate_sales(sales_df: DataFrame, *group_exprs: str) -> DataFrame:
    """Aggregate ``sales``, ``items``, ``amount`` and ``priced_sales`` by SQL expressions."""
    return sales_df.groupBy(*map(F.expr, group_exprs)).agg(
        *map(F.expr, PARTIAL_AGGREGATES)
    )


def product_sales(
    star: TableProvider, shortlist: TotalsFilter | None = None
) -> DataFrame:
    """Return sales, quantity, revenue, rating and reviews per product key in the fact table."""
    return _aggregate_by_member(star, "product", shortlist).selectExpr(
        "product_key",
        *_coalesce_to_empty("product_name", "product_category_name", "brand_name"),
        "sales AS sales_count",
        "items AS total_quantity",
        "amount AS revenue",
        "round(product_rating, 2) AS avg_rating",
        "coalesce(product_reviews, 0) AS product_reviews",
    )


def customer_sales(
    star: TableProvider, shortlist: TotalsFilter | None = None
) -> DataFrame:
    """Return sales, items, spend and average order value per customer key in the fact table."""
    return _aggregate_by_member(star, "customer", shortlist).selectExpr(
        "customer_key",
        *_coalesce_to_empty(
            "customer_first_name",
            "customer_last_name",
            "customer_email",
            "customer_country",
        ),
        "sales AS sales_count",
        "items AS items_bought",
        "amount AS total_spent",
        f"{AVERAGE_SALE} AS avg_check",
    )


def time_sales(star: TableProvider) -> DataFrame:
    """Return monthly sales, items, revenue and average order value; null dates form one row."""
    return monthly_measures(aggregate_sales(star["fact_sales"], *MONTH_EXPRS))


def monthly_measures(totals_df: DataFrame, *extra_columns: str) -> DataFrame:
    """Select the time mart columns and ``extra_columns`` from monthly :func:`aggregate_sales`."""
    return totals_df.selectExpr(
        "sale_year",
        "sale_month",
        "sales AS sales_count",
        *extra_columns,
        "items AS items_sold",
        "CAST(amount AS double) AS revenue",
        f"CAST({AVERAGE_SALE} AS double) AS avg_order_value",
    )


def store_sales(
    star: TableProvider, shortlist: TotalsFilter | None = None
) -> DataFrame:
    """Return sales, items, revenue and average order value per store key in the fact table."""
    return _aggregate_by_member(star, "store", shortlist).selectExpr(
        "store_key",
        *_coalesce_to_empty("store_name", "store_city", "store_country"),
        "sales AS sales_count",
        "items AS items_sold",
        "amount AS revenue",
        f"{AVERAGE_SALE} AS avg_check",
    )


def supplier_sales(star: TableProvider) -> DataFrame:
    """Return sales, items, revenue and the sales-weighted average list price per supplier key."""
    price_lookup = Lookup(
        star["dim_product"].select("product_key", "product_price"), ["product_key"]
    )
    product_totals_df = aggregate_sales(
        star["fact_sales"], "supplier_key", "product_key"
    )
    avg_price_expr = divide_to_cents(
        "sum(product_price * CAST(sales AS decimal(19,0)))",
        "sum(if(product_price IS NULL, 0, sales))",
    )
    return (
        join_lookups(
            product_totals_df,
            [price_lookup],
            spread_by=["supplier_key"],
            costly_rows=True,
        )
        .groupBy("supplier_key")
        .agg(
            F.expr("sum(sales) AS sales_count"),
            F.expr("sum(items) AS items_sold"),
            F.expr("sum(amount) AS revenue"),
            F.expr(f"{avg_price_expr} AS avg_product_price"),
        )
        .join(star["dim_supplier"], "supplier_key", "left")
        .selectExpr(
            "supplier_key",
            *_coalesce_to_empty("supplier_name", "supplier_country"),
            "sales_count",
            "items_sold",
            "revenue",
            "avg_product_price",
        )
    )


def product_quality(star: TableProvider) -> DataFrame:
    """Return the rating, reviews and sales of every product, including unsold ones.

    Every row also includes the correlation between rating and items sold across all products.
    Nulls are treated as 0, and an undefined correlation is reported as 0.
    """
    product_totals_df = materialize(
        aggregate_sales(star["fact_sales"], "product_key"), "product_totals"
    )
    products_df = (
        star["dim_product"]
        .join(product_totals_df, "product_key", "left")
        .selectExpr(
            "product_key",
            *_coalesce_to_empty("product_name", "product_category_name"),
            "product_rating AS avg_rating",
            "product_reviews AS total_reviews",
            "coalesce(sales, 0) AS sales_count",
            "coalesce(items, 0) AS items_sold",
            "coalesce(amount, 0) AS revenue",
        )
    )
    correlation_df = products_df.selectExpr(
        f"coalesce({correlation('coalesce(avg_rating, 0)', 'items_sold')}, 0)"
    )
    return products_df.withColumn("rating_sales_correlation", correlation_df.scalar())


@dataclass(frozen=True)
class Mart:
    """A report table, its compute function, and the names of its quantity and revenue columns."""

    table: Table
    compute: Callable[..., DataFrame]
    items: str = "items_sold"
    money: str = "revenue"

    def rows(self, star: TableProvider) -> DataFrame:
        """Compute the mart and cast it to its declared schema, preserving nulls."""
        return self.table.conform(self.compute(star))

    def publish(self, warehouse: Warehouse, rows: DataFrame) -> int:
        """Overwrite the stored mart in its sort order, filling numeric nulls with 0."""
        return warehouse.replace(self.table, rows.fillna(0))


def _define_mart_table(name: str, schema: str, sort_by: tuple[str, ...]) -> Table:
    columns = dict(column.split() for column in schema.split(","))
    return Table(name, columns, sort_by=sort_by, required=tuple(columns))


PRODUCT_SALES = Mart(
    _define_mart_table(
        "report_product_sales",
        """product_key bigint, product_name string, product_category_name string,
        brand_name string, sales_count bigint, total_quantity bigint, revenue double,
        avg_rating double, product_reviews bigint""",
        sort_by=("total_quantity", "revenue", "product_key"),
    ),
    product_sales,
    items="total_quantity",
)
CUSTOMER_SALES = Mart(
    _define_mart_table(
        "report_customer_sales",
        """customer_key bigint, customer_first_name string, customer_last_name string,
        customer_email string, customer_country string, sales_count bigint, items_bought bigint,
        total_spent double, avg_check double""",
        sort_by=("total_spent", "customer_key"),
    ),
    customer_sales,
    items="items_bought",
    money="total_spent",
)
TIME_SALES = Mart(
    _define_mart_table(
        "report_time_sales",
        """sale_year int, sale_month int, sales_count bigint, items_sold bigint, revenue double,
        avg_order_value double""",
        sort_by=("sale_year", "sale_month"),
    ),
    time_sales,
)
STORE_SALES = Mart(
    _define_mart_table(
        "report_store_sales",
        """store_key bigint, store_name string, store_city string, store_country string,
        sales_count bigint, items_sold bigint, revenue double, avg_check double""",
        sort_by=("revenue", "store_key"),
    ),
    store_sales,
)
SUPPLIER_SALES = Mart(
    _define_mart_table(
        "report_supplier_sales",
        """supplier_key bigint, supplier_name string, supplier_country string, sales_count bigint,
        items_sold bigint, revenue double, avg_product_price double""",
        sort_by=("revenue", "supplier_key"),
    ),
    supplier_sales,
)
PRODUCT_QUALITY = Mart(
    _define_mart_table(
        "report_product_quality",
        """product_key bigint, product_name string, product_category_name string,
        avg_rating double, total_reviews bigint, sales_count bigint, items_sold bigint,
        revenue double, rating_sales_correlation double""",
        sort_by=("avg_rating", "product_key"),
    ),
    product_quality,
)

MARTS = (
    PRODUCT_SALES,
    CUSTOMER_SALES,
    TIME_SALES,
    STORE_SALES,
    SUPPLIER_SALES,
    PRODUCT_QUALITY,
)


def publish_marts(star: TableProvider, warehouse: Warehouse) -> dict[str, int]:
    """Overwrite all six marts and return their row counts. Reruns are idempotent."""

    def publish_mart(mart: Mart) -> tuple[str, int]:
        return mart.table.name, mart.publish(warehouse, mart.rows(star))

    return dict(map_concurrently(warehouse.spark, publish_mart, MARTS))


def compute_control_totals(report_tables: TableProvider) -> DataFrame:
    """Return the row count and total sales, items and revenue of each stored mart."""
    return union_all(
        report_tables[mart.table.name].selectExpr(
            f"'{mart.table.name}' AS mart_name",
            "count(*) AS row_count",
            "coalesce(sum(sales_count), 0) AS sales_count",
            f"coalesce(sum({mart.items}), 0) AS total_quantity",
            f"double(coalesce(sum(CAST({mart.money} AS {MONEY_TOTAL})), 0)) AS revenue",
        )
        for mart in MARTS
    )


def build_report_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all six marts from a stored star schema and return their control totals."""
    warehouse = Warehouse.scratch(spark, "reports")
    publish_marts(StarFolder(spark, data_dir), warehouse)
    return compute_control_totals(warehouse)


def report_product_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish :func:`product_sales` from a stored star schema; return it with nulls intact."""
    return _publish_report(PRODUCT_SALES, spark, data_dir)


def report_customer_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish :func:`customer_sales` from a stored star schema; return it with nulls intact."""
    return _publish_report(CUSTOMER_SALES, spark, data_dir)


def report_time_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish :func:`time_sales` from a stored star schema; return it with nulls intact."""
    return _publish_report(TIME_SALES, spark, data_dir)


def report_store_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish :func:`store_sales` from a stored star schema; return it with nulls intact."""
    return _publish_report(STORE_SALES, spark, data_dir)


def report_supplier_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish :func:`supplier_sales` from a stored star schema; return it with nulls intact."""
    return _publish_report(SUPPLIER_SALES, spark, data_dir)


def report_product_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish :func:`product_quality` from a stored star schema; return it with nulls intact."""
    return _publish_report(PRODUCT_QUALITY, spark, data_dir)


def _aggregate_by_member(
    star: TableProvider, entity: str, shortlist: TotalsFilter | None
) -> DataFrame:
    """Aggregate sales and join the dimension. Keep null and unmatched keys so all sales count."""
    join_key = f"{entity}_key"
    totals_df = aggregate_sales(star["fact_sales"], join_key)
    dimension_df = star[f"dim_{entity}"]
    if shortlist:
        return join_lookups(
            shortlist(totals_df),
            [Lookup(dimension_df, [join_key])],
            [join_key],
            costly_rows=True,
        )
    return totals_df.join(dimension_df, join_key, "left")


def _coalesce_to_empty(*columns: str) -> list[str]:
    return [f"coalesce({name}, '') AS {name}" for name in columns]


def _publish_report(mart: Mart, spark: SparkSession, data_dir: str) -> DataFrame:
    report_df = materialize(mart.rows(StarFolder(spark, data_dir)), mart.table.name)
    mart.publish(Warehouse.scratch(spark, "reports"), report_df)
    return report_df
