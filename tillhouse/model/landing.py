"""Landing table schemas: one row per ingested sale, with source values kept as raw strings."""

from tillhouse.model.tables import Table

ROW_ID = "source_row_id"

# The columns of a point-of-sale export, in file order.
TEXT_COLUMNS = tuple("""
    id customer_first_name customer_last_name customer_age customer_email customer_country
    customer_postal_code customer_pet_type customer_pet_name customer_pet_breed
    seller_first_name seller_last_name seller_email seller_country seller_postal_code
    product_name product_category product_price product_quantity
    sale_date sale_customer_id sale_seller_id sale_product_id sale_quantity sale_total_price
    store_name store_location store_city store_state store_country store_phone store_email
    pet_category product_weight product_color product_size product_brand product_material
    product_description product_rating product_reviews product_release_date product_expiry_date
    supplier_name supplier_contact supplier_email supplier_phone supplier_address supplier_city
    supplier_country
    """.split())

_TEXT_TYPES = dict.fromkeys(TEXT_COLUMNS, "string")

RAW_SALES = Table("raw_sales", {ROW_ID: "bigint", **_TEXT_TYPES})

# The landing table as written by a CSV load, including each row's source file.
LANDED_FILES = Table(
    "raw_sales", {ROW_ID: "bigint", "file_no": "bigint", **_TEXT_TYPES}
)

# The incremental feed. Rows may be redelivered; landed_at is in UTC.
SALES_FEED = Table(
    "raw_sales_feed", {**RAW_SALES.columns, "landed_at": "timestamp_ntz"}
)

# Ids of rows added to a model by incremental loads. Load validation counts them as landed.
DELIVERED_IDS = Table("delivered_ids", {ROW_ID: "bigint"}, ranged_by=(ROW_ID,))

# Raw source files, one row per physical line.
CSV_LINES = Table(
    "csv_lines",
    {
        "file_no": "bigint",
        "file_name": "string",
        "line_no": "bigint",
        "line_text": "string",
    },
)
