"""DuckDB implementation of the cleaning rules, used by the ``*_sql`` modules.

Those modules define each query's expected result in plain single-node SQL, which the tests compare
with Spark's. They deliberately share no code or column lists with the Spark implementation.
"""

CUSTOMER_KEY_COLUMNS = "sale_customer_id customer_email"
STORE_KEY_COLUMNS = "store_name store_location store_city store_state store_country store_phone store_email"
SUPPLIER_KEY_COLUMNS = """supplier_name supplier_contact supplier_email supplier_phone supplier_address
    supplier_city supplier_country"""
PRODUCT_KEY_COLUMNS = """sale_product_id product_name product_category pet_category product_price
    product_quantity product_weight product_color product_size product_brand product_material
    product_description product_release_date product_expiry_date"""

# Each entity's required column and natural key columns.
ENTITIES = {
    "customer": ("customer_email", CUSTOMER_KEY_COLUMNS),
    "pet": (
        "customer_pet_name",
        f"{CUSTOMER_KEY_COLUMNS} customer_pet_name customer_pet_type customer_pet_breed",
    ),
    "store": ("store_name", STORE_KEY_COLUMNS),
    "supplier": ("supplier_name", SUPPLIER_KEY_COLUMNS),
    "star_seller": (
        "seller_email",
        """sale_seller_id seller_email seller_first_name seller_last_name seller_country
        seller_postal_code""",
    ),
    "snowflake_seller": (
        "seller_email",
        "sale_seller_id seller_email store_name store_location store_city store_country",
    ),
    "star_product": ("product_name", PRODUCT_KEY_COLUMNS),
    "snowflake_product": (
        "product_name",
        f"{PRODUCT_KEY_COLUMNS} supplier_name supplier_email",
    ),
}
STAR_ENTITIES = ("customer", "star_seller", "star_product", "store", "supplier", "pet")
SNOWFLAKE_ENTITIES = (
    "customer",
    "snowflake_seller",
    "snowflake_product",
    "store",
    "pet",
)

INTEGER_PATTERN = "[+-]?[0-9]+"
DECIMAL_PATTERN = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"


def strip_model_prefix(entity: str) -> str:
    """Return the entity name without its ``star_`` or ``snowflake_`` prefix."""
    return entity.rpartition("_")[2]


def build_keyed_sales_cte(rows: str = "raw_sales") -> str:
    """Build the ``sale`` CTE, with cleaned text and one natural key column per entity."""
    key_exprs = ", ".join(
        "md5(concat_ws('|', {})) AS {}".format(
            ", ".join(
                f"coalesce(lower({column}), '<null>')" for column in columns.split()
            ),
            entity,
        )
        for entity, (_, columns) in ENTITIES.items()
    )
    return f"""sale AS (
        SELECT *, {key_exprs}
        FROM (SELECT source_row_id,
                     nullif(trim(COLUMNS('^(id$|customer|seller|product|sale|store|pet|supplier)'),
                                 ' '), '')
              FROM {rows}))"""


def build_members_subquery(entity: str, order_by: str = "source_row_id") -> str:
    """Build a subquery of each dimension member's first ``sale`` row, numbered by key as ``n``."""
    return f"""(
        SELECT *, row_number() OVER (ORDER BY {entity}) AS n
        FROM (SELECT * FROM sale WHERE {ENTITIES[entity][0]} IS NOT NULL
              QUALIFY row_number() OVER (PARTITION BY {entity} ORDER BY {order_by}) = 1))"""


def member_key_or_null(entity: str) -> str:
    """Return SQL for the row's natural key, or null if it matches no dimension member."""
    member_keys_sql = (
        f"SELECT {entity} FROM sale WHERE {ENTITIES[entity][0]} IS NOT NULL"
    )
    return f"CASE WHEN {entity} IN ({member_keys_sql}) THEN {entity} END"


def parse_integer(text: str) -> str:
    """Parse cleaned text as a 32-bit integer."""
    return f"TRY_CAST(CASE WHEN regexp_full_match({text}, '{INTEGER_PATTERN}') THEN {text} END AS INTEGER)"


def parse_decimal(text: str, precision: int = 18, scale: int = 2) -> str:
    """Parse cleaned text as a decimal, rounding in a wider type before checking the range."""
    wide_decimal = f"""TRY_CAST(CASE WHEN regexp_full_match({text}, '{DECIMAL_PATTERN}') THEN {text} END
        AS DECIMAL(38, {scale}))"""
    return f"TRY_CAST({wide_decimal} AS DECIMAL({precision}, {scale}))"


def parse_date(text: str) -> str:
    """Parse cleaned text as a month/day/year date."""
    return f"""CASE WHEN regexp_full_match({text}, '[0-9][0-9]?/[0-9][0-9]?/[0-9]{{4}}')
        AND NOT ends_with({text}, '0000') THEN try_strptime({text}, '%m/%d/%Y')::DATE END"""


def divide_to_cents(amount: str, divisor: str, precision: int = 18) -> str:
    """Divide an amount (scale up to 8) by an integer, rounding half away from zero to cents."""
    scaled_amount = f"(({amount})::DECIMAL(38, 8) * 100000000)::HUGEINT"
    scaled_divisor = f"(abs(nullif({divisor}, 0)::HUGEINT) * 1000000)"
    cents = f"sign({amount}) * sign({divisor}) * ((2 * abs({scaled_amount}) + {scaled_divisor}) // (2 * {scaled_divisor}))"
    return f"(({cents})::DECIMAL(30, 0) * 0.01)::DECIMAL({precision}, 2)"


def mean(amount: str) -> str:
    """Build an aggregate for the exact mean, rounded once to cents."""
    return divide_to_cents(f"sum({amount})", f"count({amount})")


def total(amount: str, default: str = "NULL") -> str:
    """Build an aggregate for the exact sum of monetary amounts."""
    return f"coalesce(sum({amount}), {default})::DECIMAL(28, 2)"


def build_fact_quality_sql(entities: tuple[str, ...], *extra_exprs: str) -> str:
    """Build the fact load quality check over ``sale``, counting total and orphaned rows."""
    orphan_counts = (
        f"count(*) - count({member_key_or_null(e)}) AS rows_without_{strip_model_prefix(e)}"
        for e in entities
    )
    return f"""SELECT count(*) AS raw_rows, count(*) AS fact_rows, 0::BIGINT AS not_loaded_rows,
        {", ".join([*orphan_counts, *extra_exprs])} FROM sale"""


def lowest_key(entity: str, dimension: str | None = None) -> str:
    """Return SQL for a stored dimension's minimum surrogate key for the row's natural key."""
    name = strip_model_prefix(entity)
    return f"""(SELECT min({name}_key) FROM {dimension or f"wh_dim_{name}"}
        WHERE {name}_natural_key = sale.{entity}) AS {name}_key"""
