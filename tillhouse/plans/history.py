"""SCD Type 2 customer address history; the dimension itself keeps only each customer's first row."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.parsing import clean, is_present, to_date
from tillhouse.model.landing import ROW_ID
from tillhouse.model.star import CUSTOMER
from tillhouse.model.tables import Table
from tillhouse.sources.folders import read_landing
from tillhouse.sources.warehouse import Warehouse

ADDRESS_COLUMNS = ("customer_country", "customer_postal_code")

ADDRESS_HISTORY = Table(
    "customer_address_history",
    {
        CUSTOMER.label: "string",
        "version_no": "int",
        **dict.fromkeys(ADDRESS_COLUMNS, "string"),
        "valid_from": "date",
        "valid_to": "date",
    },
)


def build_address_versions(raw: DataFrame) -> DataFrame:
    """Return one row per period in which a customer's country and postal code were unchanged.

    Each day's last row sets its address, and ``valid_to`` is exclusive. Sales are aggregated by
    day first, so even a skewed customer's window partition holds at most one row per day.
    """
    address_expr = (
        f"struct({', '.join(f'{clean(name)} AS {name}' for name in ADDRESS_COLUMNS)})"
    )
    window_clause = f"OVER (PARTITION BY {CUSTOMER.label} ORDER BY valid_from)"
    daily_df = (
        raw.filter(is_present(CUSTOMER.required))
        .groupBy(
            F.expr(f"{CUSTOMER.key_expression} AS {CUSTOMER.label}"),
            F.expr(f"{to_date('sale_date')} AS valid_from"),
        )
        .agg(F.expr(f"max_by({address_expr}, {ROW_ID}) AS address"))
        .filter("valid_from IS NOT NULL")
    )
    return (
        daily_df.selectExpr(
            "*", f"address IS DISTINCT FROM lag(address) {window_clause} AS moved"
        )
        .filter("moved")
        .selectExpr(
            CUSTOMER.label,
            f"row_number() {window_clause} AS version_no",
            "address.*",
            "valid_from",
            f"lead(valid_from) {window_clause} AS valid_to",
        )
    )


def write_address_history(warehouse: Warehouse, raw: DataFrame) -> int:
    """Overwrite ``customer_address_history`` and return the number of versions written."""
    return warehouse.replace(ADDRESS_HISTORY, build_address_versions(raw))


def customer_address_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the address history for the landing table in ``data_dir``."""
    warehouse = Warehouse.scratch(spark, "history")
    write_address_history(warehouse, read_landing(spark, data_dir))
    return warehouse[ADDRESS_HISTORY.name]
