"""Read point-of-sale CSV exports, loading or rejecting each file in its entirety.

Spark's CSV reader is unsuitable here. In multiline mode it reads each file in a single task, and
it can fail a load or drop a record but cannot reject an individual file. Files are therefore read
as splittable text, and record boundaries are derived from the quote parity before each line.

CSV dialect: fields are comma-separated, a double quote opens or closes quoting anywhere in a field,
a doubled quote inside quotes is an escaped quote, and backslashes are literal.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import unquote, urlsplit

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from tillhouse.model.landing import LANDED_FILES, ROW_ID, TEXT_COLUMNS
from tillhouse.operators.lookup import Lookup, join_lookups
from tillhouse.operators.numbering import number_by_id, add_prefix_sum_by_id
from tillhouse.runtime.scratch import staged

CSV_FILES = "*.[cC][sS][vV]{,.gz,.bz2}"
LINES_PER_BLOCK_BITS = 12

SEPARATOR = ","
QUOTE = '"'
# Possessive quantifiers never backtrack, so a field of any length matches in constant stack space.
FIELD = r'((?:[^,"]++|"[^"]*+")*+),'
QUOTED_PART = r'"((?:[^"]++|"")*+)"'
QUOTED_OR_OPEN_PART = r'"[^"]*+"?'
WEB_PAGE_START = r"(?i)^<(!doctype|html)"
# Matches the suffix, such as " (2)", added to the file name of a duplicate download.
COPY_NUMBER = r" \(([0-9]+)\)(?=\.[^/]*\z)"


def read_text(
    reader: DataFrameReader | DataStreamReader, input_dir: str, pattern: str = CSV_FILES
) -> DataFrame:
    """Read a directory's files as lines, using ``spark.read`` or ``spark.readStream``.

    Lines end in LF or CRLF. Pass the result, or each micro-batch, to :func:`numbered_lines`.
    """
    text = reader.text(
        input_dir, lineSep="\n", pathGlobFilter=pattern, recursiveFileLookup=True
    )
    return text.selectExpr(
        "_metadata.file_path AS path",
        "_metadata.file_block_start AS split_start",
        r"if(endswith(value, '\r'), left(value, length(value) - 1), value) AS line_text",
    )


def list_skipped_files(
    spark: SparkSession, input_dir: str, pattern: str = CSV_FILES
) -> list[str]:
    """List the files :func:`read_text` skips: zero-byte files and those not matching ``pattern``.

    Compares two file listings, like those Spark uses to plan a scan, without opening any file.
    """
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    skipped_paths = {
        urlsplit(path).path: path for path in reader.load(input_dir).inputFiles()
    }
    matched_files = reader.load(input_dir, pathGlobFilter=pattern).filter("length > 0")
    for (path,) in matched_files.select("_metadata.file_path").toLocalIterator(
        prefetchPartitions=True
    ):
        skipped_paths.pop(urlsplit(path).path, None)
    return sorted(map(unquote, skipped_paths.values()))


@contextmanager
def numbered_lines(text: DataFrame, after_file: int = 0) -> Iterator[DataFrame]:
    """Assign ``file_no``, ``file_name`` and ``line_no`` to the lines from :func:`read_text`.

    Files load in name order, with "x (2).csv" after "x.csv" and before "x (10).csv". Line order
    is only available during the scan, so it is materialized before any downstream use.
    """
    with (
        staged(
            text.withColumn("position", F.monotonically_increasing_id()), "text"
        ) as lines,
        staged(_assign_file_order(lines), "files") as files,
    ):
        splits = (
            number_by_id(files, "file_no", "place", after=after_file)
            .select("path", "file_name", "file_no", F.inline("splits"))
            .selectExpr(
                "*",
                """sum(line_count) OVER (PARTITION BY path ORDER BY split_start)
                    - line_count - first_position + 1 AS shift""",
            )
        )
        yield lines.join(splits, ["path", "split_start"], "left").selectExpr(
            "file_no", "file_name", "position + shift AS line_no", "line_text"
        )


def assign_record_numbers(lines: DataFrame) -> DataFrame:
    """Assign each line its record number within the file; the header is record 0.

    Adds ``record_no``, ``starts_quoted``, ``flips`` (1 if the line has an odd number of quotes)
    and ``separators``. Record starts are counted per block of lines for both possible initial
    quote states. A window over the file's blocks then resolves the actual state, so no task has
    to process an entire file.
    """
    block_window = "OVER (PARTITION BY file_no, block_no ORDER BY line_no ROWS UNBOUNDED PRECEDING)"
    file_window = (
        "OVER (PARTITION BY file_no ORDER BY block_no ROWS UNBOUNDED PRECEDING)"
    )
    block_lines = lines.selectExpr(
        "*",
        f"shiftright(line_no, {LINES_PER_BLOCK_BITS}) AS block_no",
        f"{_build_char_count_sql(QUOTE, 'line_text')} % 2 AS flips",
    ).selectExpr("*", f"(sum(flips) {block_window} - flips) % 2 AS flipped")
    block_states = (
        block_lines.groupBy("file_no", "block_no")
        .agg(
            F.expr("sum(flips) AS flips"),
            F.expr("count_if(flipped = 0) AS starts_if_closed"),
            F.expr("count_if(flipped = 1) AS starts_if_open"),
        )
        .selectExpr("*", f"(sum(flips) {file_window} - flips) % 2 AS is_open")
        .selectExpr("*", "if(is_open = 1, starts_if_open, starts_if_closed) AS starts")
        .selectExpr(
            "file_no",
            "block_no",
            "is_open",
            f"sum(starts) {file_window} - starts AS earlier",
        )
    )
    unquoted_sql = f"""regexp_replace(
        if(starts_quoted, '"' || line_text, line_text), r'{QUOTED_OR_OPEN_PART}', '')"""
    return (
        # Every line matches a block; the left join only prevents Spark from broadcasting the lines.
        block_lines.join(block_states, ["file_no", "block_no"], "left")
        .selectExpr("*", "flipped <> is_open AS starts_quoted")
        .selectExpr("*", f"{unquoted_sql} AS unquoted")
        .selectExpr(
            *lines.columns,
            f"earlier + sum(int(NOT starts_quoted)) {block_window} - 1 AS record_no",
            "starts_quoted",
            "flips",
            f"{_build_char_count_sql(SEPARATOR, 'unquoted')} AS separators",
        )
    )


def audit_files(record_lines: DataFrame) -> DataFrame:
    """Return one row per file with its data record count, malformed record count and status.

    The counts and status do not validate the header. ``rejection`` holds the reason a file cannot
    be loaded, if any. An unclosed quote in the header consumes every record, so it also causes
    the file to be rejected.
    """
    counts = (
        _summarize_records(record_lines)
        .withColumn("is_bad", F.expr("record_no > 0 AND problem IS NOT NULL"))
        .groupBy("file_no")
        .agg(
            F.expr("count_if(record_no > 0) AS data_records"),
            F.expr("count_if(is_bad) AS bad_records"),
            F.expr("min(if(is_bad, first_line, NULL)) AS first_bad_line"),
            F.expr("bool_or(problem = 'open quote') AS ends_quoted"),
        )
    )
    return (
        record_lines.filter("record_no = 0 AND NOT starts_quoted")
        .join(counts, "file_no", "left")
        .selectExpr(
            "file_no",
            "file_name",
            "data_records",
            "bad_records",
            "first_bad_line",
            f"""CASE WHEN line_text RLIKE r'{WEB_PAGE_START}' THEN 'html'
                     WHEN bad_records > 0 THEN 'malformed'
                     WHEN data_records = 0 THEN 'empty'
                     ELSE 'ok' END AS status""",
            """CASE WHEN bad_records > 0
                    THEN concat(bad_records, ' bad records, the first on line ', first_bad_line)
                    WHEN ends_quoted THEN 'the header leaves a quote open' END AS rejection""",
        )
    )


def get_malformed_lines(record_lines: DataFrame) -> DataFrame:
    """Return the lines of each malformed record, with its first line number and error reason.

    Lines are not concatenated: after an unmatched quote, one record can span the rest of the file.
    """
    malformed_records = _summarize_records(record_lines).filter(
        "record_no > 0 AND problem IS NOT NULL"
    )
    return (
        join_lookups(
            record_lines,
            [Lookup(malformed_records, ["file_no", "record_no"])],
            spread_by=["line_no"],
        )
        .filter("problem IS NOT NULL")
        .select("file_no", "file_name", "first_line", "line_no", "line_text", "problem")
    )


def parse_landing_rows(
    record_lines: DataFrame, audit: DataFrame, row_id_offset: int = 0
) -> DataFrame:
    """Parse the records of accepted files, assigning sequential row IDs in file and record order.

    Values are not trimmed. An empty field is null, unless it is quoted.
    """
    accepted_files = audit.filter("rejection IS NULL")
    file_offsets = add_prefix_sum_by_id(
        accepted_files, "rows_before", "data_records", "file_no"
    )
    offset_lookup = Lookup(file_offsets.select("file_no", "rows_before"), ["file_no"])
    lines = (
        join_lookups(
            record_lines.filter("record_no > 0"), [offset_lookup], spread_by=["line_no"]
        )
        .filter("rows_before IS NOT NULL")
        .withColumn(ROW_ID, F.expr(f"{row_id_offset}L + rows_before + record_no"))
    )
    is_multiline = "(starts_quoted OR flips = 1)"
    multiline_records = (
        lines.filter(is_multiline)
        .groupBy(ROW_ID, "file_no")
        .agg(
            F.expr(
                r"array_join(sort_array(collect_list(struct(line_no, line_text))).line_text, '\n')"
            )
        )
    )
    records = (
        lines.filter(f"NOT {is_multiline}")
        .select(ROW_ID, "file_no", "line_text")
        .union(multiline_records)
    )
    fields_sql = f"""transform(
        regexp_extract_all(line_text || ',', r'{FIELD}'),
        field -> if(contains(field, '"'),
                    replace(regexp_replace(field, r'{QUOTED_PART}', '$1'), '""', '"'),
                    nullif(field, '')))"""
    return LANDED_FILES.conform(
        records.selectExpr(ROW_ID, "file_no", f"{fields_sql} AS fields").selectExpr(
            "*",
            *(f"fields[{index}] AS {name}" for index, name in enumerate(TEXT_COLUMNS)),
        )
    )


def _assign_file_order(lines: DataFrame) -> DataFrame:
    """Return one row per file with its ``splits`` and a ``place`` ID increasing in load order."""
    return (
        lines.groupBy("path", "split_start")
        .agg(
            F.expr("min(position) AS first_position"), F.expr("count(*) AS line_count")
        )
        .groupBy("path")
        .agg(
            F.expr(
                "collect_list(struct(split_start, first_position, line_count)) AS splits"
            )
        )
        .withColumn("file_name", F.expr("url_decode(replace(path, '+', '%2B'))"))
        .orderBy(
            F.expr(f"regexp_replace(file_name, r'{COPY_NUMBER}', '')"),
            F.expr(f"try_cast(regexp_extract(file_name, r'{COPY_NUMBER}') AS bigint)"),
            "file_name",
        )
        .withColumn("place", F.monotonically_increasing_id())
    )


def _summarize_records(record_lines: DataFrame) -> DataFrame:
    """Return one row per record, validated using only its quote and separator counts."""
    return record_lines.groupBy("file_no", "record_no").agg(
        F.expr("min(line_no) AS first_line"),
        F.expr(f"""CASE WHEN sum(flips) % 2 = 1 THEN 'open quote'
                        WHEN sum(separators) + 1 <> {len(TEXT_COLUMNS)} THEN 'field count'
                   END AS problem"""),
    )


def _build_char_count_sql(character: str, column: str) -> str:
    return f"(octet_length({column}) - octet_length(replace({column}, '{character}')))"
