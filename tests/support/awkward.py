"""Generate a small edge-case dataset. All data, including its quality issues, is synthetic.

The data is skewed: a third of all sales belong to one customer, product and store. IDs include
negative, very large and sparse values; keys include duplicates and orphans; every column has
nulls; and text includes extra whitespace, inconsistent casing and unparseable values.
"""

import hashlib
from datetime import date, datetime, timedelta
from decimal import Decimal
from random import Random

from tests.support.builders import (
    CSV_HEADER,
    format_csv_record,
    build_csv_text,
    build_csv_line_rows,
    sale,
)
from tillhouse.model.dimensions import Entity
from tillhouse.model.landing import ROW_ID, TEXT_COLUMNS
from tillhouse.model.star import ENTITIES, EXPORTED_TABLES, STAR

BLANK_VALUES = (None, "", "   ", "\t", "<null>")
EDGE_CASE_VALUES = {
    "int": (
        "007",
        "+7",
        "-3",
        "0",
        "7.5",
        "2147483647",
        "2147483648",
        "many",
        "\t5",
        "٣",
        "1e3",
    ),
    "decimal": (
        "1.005",
        "-2.675",
        "1e2",
        ".5",
        "5.",
        "99.95",
        "9999999999.995",
        "12345678901.5",
        "1e30",
        "NaN",
        "1,5",
        "0.014999",
    ),
    "date": (
        "05/04/2024",
        "2/29/2023",
        "2/29/2024",
        "2021-01-02",
        "13/45/2021",
        "1/1/21",
        "1/1/1500",
        "12/31/9999",
    ),
    "string": (
        "a|b",
        "Ünï\xa0cødé",
        'say "hi", twice',
        "two\nlines",
        "back\\slash",
        "{braces}",
    ),
}
STORED_VALUES = {
    "string": ("Ash", "ash", "Birch", "Cedar", "", " ", "Éik"),
    "int": (1, 1, 2, 3, 5, 0, -2, 2147483647),
    "bigint": (1, 2, 5_000_000_000),
    "decimal(18,2)": tuple(
        map(Decimal, ("0.01", "0.02", "19.99", "250.00", "-19.99", "0.00"))
    ),
    "decimal(18,4)": tuple(map(Decimal, ("1.0000", "2.6750", "4.9950", "5.0000"))),
    "date": (date(2022, 1, 31), date(2022, 12, 1), date(2023, 1, 1), date(2023, 3, 15)),
}
MEMBER_COUNT = 12


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate the rows for every table in a data directory, keyed by table name."""
    rng = Random(seed)
    row_ids = [-(2**62), -1, 0, 2**62, *rng.sample(range(1, 2**36), 246)]
    landing_rows = [_generate_sale(rng, row_id) for row_id in row_ids[:220]]
    landing_rows += [
        {**rng.choice(landing_rows[:5]), ROW_ID: row_id} for row_id in row_ids[220:]
    ]
    rng.shuffle(landing_rows)
    star_tables = _generate_star_tables(rng, landing_rows)
    existing_ids = [
        row[ROW_ID] for row in (*landing_rows[:10], *star_tables["wh_fact_sales"][:10])
    ]
    return {
        "raw_sales": landing_rows,
        "raw_sales_feed": _generate_feed_rows(rng, existing_ids),
        "csv_lines": _generate_csv_lines(rng),
        **star_tables,
    }


def compute_natural_key(row: dict, entity: Entity) -> str:
    """Compute the row's natural key without Spark."""
    parts = (
        (row[name] or "").strip(" ").lower() or "<null>" for name in entity.key_columns
    )
    return hashlib.md5("|".join(parts).encode()).hexdigest()


def _pick_member_index(rng: Random, members: int = MEMBER_COUNT) -> int:
    return 0 if rng.random() < 1 / 3 else rng.randrange(members)


def _generate_sale(rng: Random, row_id: int, members: int = MEMBER_COUNT) -> dict:
    row = sale(
        row_id,
        sale_date=f"{rng.randint(1, 12)}/{rng.randint(1, 3)}/{rng.randint(2024, 2025)}",
        sale_quantity=str(rng.randint(-1, 7)),
        sale_total_price=f"{rng.uniform(-20, 400):.3f}",
        sale_customer_id=str(_pick_member_index(rng, 200)),
        customer_email=f"buyer{_pick_member_index(rng, 200)}@mail.example",
        supplier_email=f"desk{_pick_member_index(rng, 100)}@firm.example",
        supplier_phone=f"000-{_pick_member_index(rng, 100)}",
    )
    for name in ("seller_email", "store_city", "store_country", "product_brand"):
        row[name] += f" {_pick_member_index(rng, members)}"
    for name in rng.sample(TEXT_COLUMNS, rng.choice((0, 0, 2, 5, 30))):
        dtype = STAR.value_types.get(name, "string").partition("(")[0]
        format_variants = (f"  {row[name]} ", row[name].upper())
        row[name] = rng.choice(
            rng.choice((BLANK_VALUES, format_variants, EDGE_CASE_VALUES[dtype]))
        )
    return row


def _generate_feed_rows(rng: Random, existing_ids: list[int]) -> list[dict]:
    rows = [
        {
            **_generate_sale(rng, row_id, members=2 * MEMBER_COUNT),
            "landed_at": datetime(2025, 1, 1) + timedelta(minutes=rng.randrange(5000)),
        }
        for row_id in sorted({*existing_ids, *range(2**40, 2**40 + 90)})
    ]
    rows += rows[::9] + [rows[-1]] * 50
    rng.shuffle(rows)
    return rows


def _generate_csv_lines(rng: Random) -> list[dict]:
    def generate_sales(count: int) -> list[dict]:
        return [_generate_sale(rng, 0) for _ in range(count)]

    valid_csv = build_csv_text(*generate_sales(40))
    file_contents = [
        valid_csv,
        build_csv_text(
            *generate_sales(3),
            "too,short",
            *generate_sales(2),
            format_csv_record(sale(0)) + ",extra",
        ),
        "\ufeffother,header\n" + format_csv_record(dict.fromkeys(TEXT_COLUMNS)),
        build_csv_text(*generate_sales(2), "", *generate_sales(1)),
        "<!DOCTYPE html>\n<html><body>Not found</body></html>",
        CSV_HEADER,
        build_csv_text(
            *generate_sales(2),
            format_csv_record(sale(0)) + '"never closed',
            *generate_sales(1),
        ),
        valid_csv,
        build_csv_text(*generate_sales(60)),
    ]
    lines = build_csv_line_rows(
        dict(zip((-5, 1, 2, 3, 10, 11, 12, 2**20, 2**45), file_contents))
    )
    rng.shuffle(lines)
    return lines


def _generate_star_tables(
    rng: Random, landing_rows: list[dict]
) -> dict[str, list[dict]]:
    def generate_row(table_name: str, **overrides) -> dict:
        columns = EXPORTED_TABLES[table_name].columns.items()
        return {
            name: rng.choice((None, *STORED_VALUES[dtype])) for name, dtype in columns
        } | overrides

    def get_surrogate_key(member_index: int) -> int:
        return member_index * 3 - 6

    def generate_foreign_key() -> int | None:
        return (
            None
            if rng.random() < 0.08
            else get_surrogate_key(_pick_member_index(rng, MEMBER_COUNT + 2))
        )

    tables = {}
    for entity in ENTITIES:
        natural_keys = [compute_natural_key(row, entity) for row in landing_rows[:8]]
        tables[f"wh_{entity.table_name}"] = [
            generate_row(entity.table_name)
            | {
                entity.key: get_surrogate_key(member_index),
                entity.label: rng.choice(natural_keys),
            }
            for member_index in (*range(MEMBER_COUNT), 1000)
        ]
    tables["wh_fact_sales"] = [
        generate_row(
            "fact_sales", sale_key=7 * index, source_row_id=2**38 + rng.randrange(2000)
        )
        | {entity.key: generate_foreign_key() for entity in ENTITIES}
        for index in range(600)
    ]
    return tables
