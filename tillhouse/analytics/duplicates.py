"""Entity resolution for customers and suppliers split across natural keys by a changed field."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.parsing import clean, is_present, to_int
from tillhouse.model.landing import ROW_ID
from tillhouse.model.star import CUSTOMER, SUPPLIER
from tillhouse.operators.components import add_component_id
from tillhouse.operators.lookup import Lookup, join_lookups
from tillhouse.plans.members import deduplicate_by_natural_key
from tillhouse.runtime.scratch import materialize
from tillhouse.sources.folders import read_landing

GROUP_KEY_COLUMN = "group_natural_key"


def customer_groups(raw: DataFrame) -> DataFrame:
    """Assign each customer to a connected component, linked by matching email or numeric ID."""
    customers_df = materialize(
        deduplicate_by_natural_key(raw, CUSTOMER, CUSTOMER.key_columns).selectExpr(
            CUSTOMER.label,
            f"lower({clean('customer_email')}) AS email",
            f"{to_int('sale_customer_id')} AS id",
        ),
        "customers",
    )
    edges_df = _build_edges(
        customers_df, CUSTOMER.label, "'email:' || email", "'id:' || id"
    )
    components_df = materialize(
        add_component_id(
            customers_df.select(CUSTOMER.label),
            CUSTOMER.label,
            edges_df,
            GROUP_KEY_COLUMN,
        ),
        "customer_groups",
    )
    group_sizes_df = components_df.groupBy(GROUP_KEY_COLUMN).agg(
        F.count("*").alias("group_size")
    )
    joined_df = join_lookups(
        components_df,
        [Lookup(group_sizes_df, [GROUP_KEY_COLUMN])],
        spread_by=[CUSTOMER.label],
    )
    return joined_df.select(CUSTOMER.label, GROUP_KEY_COLUMN, "group_size")


def supplier_groups(raw: DataFrame) -> DataFrame:
    """Return one row per group of suppliers linked by email, or by name and phone number."""
    valid_row_id_expr = f"if({is_present(SUPPLIER.required)}, {ROW_ID}, NULL)"
    attribute_columns = ("supplier_name", "supplier_email", "supplier_phone")
    suppliers_df = materialize(
        raw.groupBy(F.expr(f"{SUPPLIER.key_expression} AS {SUPPLIER.label}"))
        .agg(
            F.expr(
                f"min_by(struct({', '.join(attribute_columns)}), {valid_row_id_expr}) AS member"
            ),
            F.expr(f"min({valid_row_id_expr}) AS first_id"),
            F.expr("count(*) AS sales"),
        )
        .filter("member IS NOT NULL")
        .selectExpr(
            SUPPLIER.label,
            *(f"{clean(f'member.{name}')} AS {name}" for name in attribute_columns),
            "first_id",
            "sales",
        ),
        "suppliers",
    )
    name_phone_key_expr = "to_json(array(lower(supplier_name), lower(supplier_phone)))"
    edges_df = _build_edges(
        suppliers_df,
        SUPPLIER.label,
        "'email:' || lower(supplier_email)",
        f"if(supplier_phone IS NULL, NULL, {name_phone_key_expr})",
    )
    return (
        add_component_id(suppliers_df, SUPPLIER.label, edges_df, GROUP_KEY_COLUMN)
        .groupBy(GROUP_KEY_COLUMN)
        .agg(
            F.expr("min_by(supplier_name, first_id) AS supplier_name"),
            F.expr("count(*) AS member_count"),
            F.expr("sum(sales) AS sales_count"),
        )
    )


def customer_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`customer_groups` on the landing table in ``data_dir``."""
    return customer_groups(read_landing(spark, data_dir))


def supplier_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`supplier_groups` on the landing table in ``data_dir``."""
    return supplier_groups(read_landing(spark, data_dir))


def _build_edges(
    members_df: DataFrame, key_column: str, *match_exprs: str
) -> DataFrame:
    """Return an edge from each member key to each of its non-null match values."""
    return members_df.selectExpr(
        key_column, f"explode(array({', '.join(match_exprs)})) AS link"
    ).dropna()
