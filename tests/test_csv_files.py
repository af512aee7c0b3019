"""Test CSV ingestion against a character-by-character reference parser. Malformed data is synthetic."""

import gzip
import logging
from random import Random

import pytest

from tests.support.builders import (
    CSV_HEADER,
    format_csv_record,
    build_csv_text,
    build_csv_line_rows,
    create_df,
    sale,
    settings,
)
from tillhouse.model.landing import CSV_LINES, ROW_ID, TEXT_COLUMNS
from tillhouse.plans.landing import audit_delivery, land_delivery, log_skipped_files
from tillhouse.sources.csv_files import LINES_PER_BLOCK_BITS, numbered_lines, read_text
from tillhouse.streaming.csv_ingest import start_csv_ingest


def parse_csv_reference(text: str) -> list[list[str | None]]:
    """Return the file's data records, or an empty list if any record is malformed."""
    records = [[None]]
    in_quotes = False
    prev_char = ""
    for char in text:
        fields = records[-1]
        if char == '"':
            in_quotes = not in_quotes
            fields[-1] = (fields[-1] or "") + (
                '"' if in_quotes and prev_char == '"' else ""
            )
        elif in_quotes or char not in ",\n":
            fields[-1] = (fields[-1] or "") + char
        elif char == ",":
            fields.append(None)
        else:
            records.append([None])
        prev_char = char
    is_valid = not in_quotes and all(
        len(fields) == len(TEXT_COLUMNS) for fields in records[1:]
    )
    return records[1:] if is_valid else []


def generate_random_csv(rng: Random) -> str:
    def generate_fragment() -> str:
        if rng.random() < 0.6:
            return "".join(rng.choices("a \\\té\r\x00", k=rng.randrange(3)))
        return (
            '"' + "".join(rng.choices(["b", ",", "\n", '""'], k=rng.randrange(4))) + '"'
        )

    def generate_record() -> str:
        return ",".join(
            "".join(generate_fragment() for _ in range(rng.randrange(3)))
            for _ in TEXT_COLUMNS
        )

    text = build_csv_text(*(generate_record() for _ in range(rng.randrange(6))))
    insert_pos = rng.randrange(len(text))
    return (
        text[:insert_pos] + rng.choice(["", "", "", '"', ",", "\n"]) + text[insert_pos:]
    )


def collect_landing_rows(warehouse, *columns):
    return [
        tuple(row)
        for row in warehouse["raw_sales"].orderBy(ROW_ID).select(*columns).collect()
    ]


def test_random_files_match_reference_parser(spark, warehouse):
    """Use sparse line numbers so that most records span block boundaries."""
    rng = Random(5)
    files = {file_no: generate_random_csv(rng) for file_no in range(60)}
    step = (1 << LINES_PER_BLOCK_BITS) // 3
    lines = [
        {**line, "line_no": line["line_no"] * step}
        for line in build_csv_line_rows(files)
    ]
    records = [
        (file_no, *fields)
        for file_no, text in files.items()
        for fields in parse_csv_reference(text)
    ]

    assert (
        land_delivery(warehouse, create_df(spark, lines[::-1], CSV_LINES))
        == len(records)
        > 50
    )
    assert collect_landing_rows(warehouse, "*") == [
        (row_id, *record) for row_id, record in enumerate(records, start=1)
    ]


def test_directory_round_trips_in_download_order(spark, warehouse, tmp_path, caplog):
    long_text = 'a "long", winding\ntale. ' * 3000
    multiline_rows = [
        sale(0, id=str(i), product_description=f"line\n\n{i}") for i in range(2, 200)
    ]
    files = {
        "till+1 50%.csv": build_csv_text(sale(0, id="1", product_description=long_text))
        + "\n",
        "till+1 50% (2).csv": build_csv_text(*multiline_rows).replace("\n", "\r\n"),
        "till+1 50% (3).csv": build_csv_text(sale(0, id="lost"), "too,short"),
        "till+1 50% (10).csv": build_csv_text(
            sale(0, id="200", product_description="")
        ),
        "notes.txt": build_csv_text(sale(0, id="ignored")),
    }
    for name, text in files.items():
        (tmp_path / name).write_bytes(text.encode("utf-8-sig"))

    with (
        caplog.at_level(logging.WARNING),
        settings(spark, {"spark.sql.files.maxPartitionBytes": "20000"}),
        numbered_lines(read_text(spark.read, str(tmp_path))) as lines,
    ):
        land_delivery(warehouse, lines)

    assert collect_landing_rows(
        warehouse, ROW_ID, "file_no", "id", "product_description"
    ) == [
        (1, 1, "1", long_text),
        *((i, 2, str(i), f"line\n\n{i}") for i in range(2, 200)),
        (200, 4, "200", ""),
    ]
    assert (
        "till+1 50% (3).csv (malformed): 1 bad records, the first on line 3"
        in caplog.text
    )


def test_bad_records_are_quarantined_with_their_lines(spark, warehouse):
    valid_record = format_csv_record(sale(0))
    files = {
        1: build_csv_text(
            valid_record, 'two,"lines\nlong"', valid_record, 'open,"quote', "rest"
        ),
        2: CSV_HEADER,
    }
    audit_delivery(warehouse, create_df(spark, build_csv_line_rows(files), CSV_LINES))

    assert sorted(warehouse["quarantined_lines"].drop("file_name").collect()) == [
        (1, 3, 3, 'two,"lines', "field count"),
        (1, 3, 4, 'long"', "field count"),
        (1, 6, 6, 'open,"quote', "open quote"),
        (1, 6, 7, "rest", "open quote"),
    ]
    assert sorted(warehouse["file_audit"].drop("file_name").collect()) == [
        (1, 4, 2, 3, "malformed"),
        (2, 0, 0, None, "empty"),
    ]
    assert "raw_sales" not in warehouse


def test_load_overwrites_previous_load(spark, warehouse):
    for name in ("old", "new"):
        files = {1: build_csv_text(sale(0, id=name))}
        land_delivery(
            warehouse, create_df(spark, build_csv_line_rows(files), CSV_LINES)
        )
    assert collect_landing_rows(warehouse, ROW_ID, "id") == [(1, "new")]


@pytest.mark.parametrize("as_stream", [False, True])
def test_every_file_is_loaded_or_reported(
    spark, warehouse, tmp_path, caplog, as_stream
):
    valid_csv = build_csv_text(sale(0), sale(0), sale(0)).encode()
    input_dir = tmp_path / "in box"
    files = {
        "a.Csv": valid_csv,
        "b.CSV.gz": gzip.compress(valid_csv),
        "c.csv": b'"' + valid_csv,
    }
    input_dir.mkdir()
    for name, content in {**files, "d (1).csv": b"", "e.txt": valid_csv}.items():
        (input_dir / name).write_bytes(content)
    if as_stream:
        start_csv_ingest(
            str(input_dir), warehouse, str(tmp_path / "checkpoint")
        ).awaitTermination()
    else:
        log_skipped_files(spark, str(input_dir))
        with numbered_lines(read_text(spark.read, str(input_dir))) as lines:
            land_delivery(warehouse, lines)

    assert collect_landing_rows(warehouse, "file_no") == [(1,)] * 3 + [(2,)] * 3
    warnings = [record.getMessage().rpartition("/")[2] for record in caplog.records]
    assert [warning.partition(":")[0] for warning in warnings[:2]] == [
        "d (1).csv",
        "e.txt",
    ]
    assert warnings[2:] == [
        "c.csv (empty): the header leaves a quote open",
        "1 files were rejected; file_audit lists them",
    ]
