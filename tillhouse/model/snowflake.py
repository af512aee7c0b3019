"""Snowflake schema: six entities with names and locations normalised into six lookup tables.

It also differs from the star schema in grain and types. There is one seller row per store and
one product row per supplier, the fact table references the supplier through the product, and
decimals have lower precision.
"""

from dataclasses import replace

from tillhouse.model import star
from tillhouse.model.dimensions import Attribute, Model, NameLookup

MONEY = "decimal(12,2)"

# Landing columns of the two natural keys that differ from the star schema, in hashing order.
SELLER_KEY = (
    "sale_seller_id",
    "seller_email",
    "store_name",
    "store_location",
    "store_city",
    "store_country",
)
PRODUCT_KEY = (*star.PRODUCT_KEY, "supplier_name", "supplier_email")

COUNTRY = NameLookup(
    "country",
    ("customer_country", "seller_country", "store_country", "supplier_country"),
)
CITY = NameLookup(
    "city",
    ("store_city", "supplier_city"),
    parent=COUNTRY,
    parent_named_in=("store_country", "supplier_country"),
)
PET_TYPE = NameLookup("pet_type", ("customer_pet_type",))
PRODUCT_CATEGORY = NameLookup("product_category", ("product_category",))
PET_CATEGORY = NameLookup("pet_category", ("pet_category",))
BRAND = NameLookup("brand", ("product_brand",))

SUPPLIER = replace(
    star.SUPPLIER,
    columns=(
        Attribute("supplier_name"),
        Attribute("supplier_contact"),
        Attribute("supplier_email"),
        Attribute("supplier_phone"),
        Attribute("supplier_address"),
        CITY.link("supplier_city", "supplier_city_key", within="supplier_country_key"),
        COUNTRY.link("supplier_country", "supplier_country_key"),
    ),
)

STORE = replace(
    star.STORE,
    columns=(
        Attribute("store_name"),
        Attribute("store_location"),
        CITY.link("store_city", "store_city_key", within="store_country_key"),
        Attribute("store_state"),
        COUNTRY.link("store_country", "store_country_key"),
        Attribute("store_phone"),
        Attribute("store_email"),
    ),
)

CUSTOMER = replace(
    star.CUSTOMER,
    columns=(
        Attribute("source_customer_id", "int", source="sale_customer_id"),
        Attribute("customer_first_name"),
        Attribute("customer_last_name"),
        Attribute("customer_email"),
        Attribute("customer_age", "int"),
        COUNTRY.link("customer_country", "customer_country_key"),
        Attribute("customer_postal_code"),
    ),
)

SELLER = replace(
    star.SELLER,
    key_columns=SELLER_KEY,
    columns=(
        Attribute("source_seller_id", "int", source="sale_seller_id"),
        Attribute("seller_first_name"),
        Attribute("seller_last_name"),
        Attribute("seller_email"),
        COUNTRY.link("seller_country", "seller_country_key"),
        Attribute("seller_postal_code"),
        STORE.link(),
    ),
)

PRODUCT = replace(
    star.PRODUCT,
    key_columns=PRODUCT_KEY,
    columns=(
        Attribute("source_product_id", "int", source="sale_product_id"),
        Attribute("product_name"),
        PRODUCT_CATEGORY.link("product_category"),
        PET_CATEGORY.link("pet_category"),
        BRAND.link("product_brand"),
        SUPPLIER.link(),
        Attribute("product_price", MONEY),
        Attribute("product_quantity", "int"),
        Attribute("product_weight", "decimal(12,2)"),
        Attribute("product_color"),
        Attribute("product_size"),
        Attribute("product_material"),
        Attribute("product_description"),
        Attribute("product_rating", "decimal(3,1)"),
        Attribute("product_reviews", "int"),
        Attribute("product_release_date", "date"),
        Attribute("product_expiry_date", "date"),
    ),
)

PET = replace(
    star.PET,
    columns=(
        Attribute("pet_name", source="customer_pet_name"),
        PET_TYPE.link("customer_pet_type"),
        Attribute("pet_breed", source="customer_pet_breed"),
        CUSTOMER.link(),
    ),
)

SIMPLE_LOOKUPS = (PET_TYPE, PRODUCT_CATEGORY, PET_CATEGORY, BRAND)

SNOWFLAKE = Model(
    "snowflake",
    dimensions=(
        COUNTRY,
        CITY,
        *SIMPLE_LOOKUPS,
        SUPPLIER,
        STORE,
        CUSTOMER,
        SELLER,
        PRODUCT,
        PET,
    ),
    fact_entities=(CUSTOMER, SELLER, PRODUCT, STORE, PET),
    money_type=MONEY,
    unit_price_from_unrounded_total=True,
    stamps_load_time=True,
    keeps_constraints=True,
)
