"""Star schema: the sales fact table and six denormalised dimensions."""

from dataclasses import replace

from tillhouse.functions.measures import MONEY
from tillhouse.model.dimensions import Attribute, Entity, Model
from tillhouse.model.tables import Table

# Landing columns of each natural key, in hashing order.
CUSTOMER_KEY = ("sale_customer_id", "customer_email")
SELLER_KEY = (
    "sale_seller_id",
    "seller_email",
    "seller_first_name",
    "seller_last_name",
    "seller_country",
    "seller_postal_code",
)
PRODUCT_KEY = (
    "sale_product_id",
    "product_name",
    "product_category",
    "pet_category",
    "product_price",
    "product_quantity",
    "product_weight",
    "product_color",
    "product_size",
    "product_brand",
    "product_material",
    "product_description",
    "product_release_date",
    "product_expiry_date",
)
STORE_KEY = (
    "store_name",
    "store_location",
    "store_city",
    "store_state",
    "store_country",
    "store_phone",
    "store_email",
)
SUPPLIER_KEY = (
    "supplier_name",
    "supplier_contact",
    "supplier_email",
    "supplier_phone",
    "supplier_address",
    "supplier_city",
    "supplier_country",
)
PET_KEY = (
    *CUSTOMER_KEY,
    "customer_pet_name",
    "customer_pet_type",
    "customer_pet_breed",
)

CUSTOMER = Entity(
    "customer",
    required="customer_email",
    key_columns=CUSTOMER_KEY,
    columns=(
        Attribute("source_customer_id", "int", source="sale_customer_id"),
        Attribute("customer_first_name"),
        Attribute("customer_last_name"),
        Attribute("customer_email"),
        Attribute("customer_age", "int"),
        Attribute("customer_country"),
        Attribute("customer_postal_code"),
    ),
)

SELLER = Entity(
    "seller",
    required="seller_email",
    key_columns=SELLER_KEY,
    columns=(
        Attribute("source_seller_id", "int", source="sale_seller_id"),
        Attribute("seller_first_name"),
        Attribute("seller_last_name"),
        Attribute("seller_email"),
        Attribute("seller_country"),
        Attribute("seller_postal_code"),
    ),
)

PRODUCT = Entity(
    "product",
    required="product_name",
    key_columns=PRODUCT_KEY,
    columns=(
        Attribute("source_product_id", "int", source="sale_product_id"),
        Attribute("product_name"),
        Attribute("product_category_name", source="product_category"),
        Attribute("pet_category_name", source="pet_category"),
        Attribute("brand_name", source="product_brand"),
        Attribute("product_price", MONEY),
        Attribute("product_quantity", "int"),
        Attribute("product_weight", "decimal(18,4)"),
        Attribute("product_color"),
        Attribute("product_size"),
        Attribute("product_material"),
        Attribute("product_description"),
        Attribute("product_rating", "decimal(18,4)"),
        Attribute("product_reviews", "int"),
        Attribute("product_release_date", "date"),
        Attribute("product_expiry_date", "date"),
    ),
)

STORE = Entity(
    "store",
    required="store_name",
    key_columns=STORE_KEY,
    columns=tuple(Attribute(name) for name in STORE_KEY),
)

SUPPLIER = Entity(
    "supplier",
    required="supplier_name",
    key_columns=SUPPLIER_KEY,
    columns=tuple(Attribute(name) for name in SUPPLIER_KEY),
)

PET = Entity(
    "pet",
    required="customer_pet_name",
    key_columns=PET_KEY,
    columns=(
        Attribute("pet_name", source="customer_pet_name"),
        Attribute("pet_type_name", source="customer_pet_type"),
        Attribute("pet_breed", source="customer_pet_breed"),
    ),
)

ENTITIES = (CUSTOMER, SELLER, PRODUCT, STORE, SUPPLIER, PET)

STAR = Model("star", dimensions=ENTITIES, fact_entities=ENTITIES, money_type=MONEY)


def _to_export_schema(table: Table) -> Table:
    columns = {
        name: "bigint" if name.startswith("source_") else sql_type
        for name, sql_type in table.columns.items()
        if name != "sale_unit_price"
    }
    return replace(table, columns=columns)


# The Parquet export of the star schema uses 64-bit source ids and omits the unit price.
EXPORTED_TABLES = {table.name: _to_export_schema(table) for table in STAR.tables}
