"""Clean raw text from the landing table and parse it into typed values.

Each function takes a SQL string expression, usually a column name, and returns SQL. The result
works in ``selectExpr``, catalog views and SQL functions, and a 50-column projection needs only
one JVM call. Invalid values become null, whether or not the session runs in ANSI mode.
"""

# Accepted formats. Spark's casts alone would also accept tabs and non-ASCII digits.
INTEGER_PATTERN = r"^ *[+-]?[0-9]+ *\z"
DECIMAL_PATTERN = r"^ *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *\z"
DATE_PATTERN = r"^ *([0-9]{1,2})/([0-9]{1,2})/(?!0000)([0-9]{4}) *\z"


def clean(text: str) -> str:
    """Trim spaces (not other whitespace) and convert empty strings to null."""
    return f"if(trim({text}) <> '', trim({text}), NULL)"


def is_present(text: str) -> str:
    """Check whether the text contains a non-space character; never null."""
    return f"({text} IS NOT NULL AND trim({text}) <> '')"


def to_int(text: str) -> str:
    """Parse digits with an optional sign as a 32-bit integer."""
    return f"try_cast(if({_matches(text, INTEGER_PATTERN)}, {text}, NULL) AS int)"


def to_decimal(text: str, sql_type: str) -> str:
    """Parse a decimal number, rounding half away from zero to the scale of ``sql_type``.

    Near-zero values are replaced with zero before the cast: rescaling ``1e-999999999`` digit by
    digit would stall the task.
    """
    return f"""try_cast(CASE
        WHEN NOT {_matches(text, DECIMAL_PATTERN)} THEN NULL
        WHEN abs(try_cast({text} AS double)) < 1e-30 THEN '0'
        ELSE {text} END AS {sql_type})"""


def to_date(text: str) -> str:
    """Parse month/day/year with optional leading zeros; null if the date is invalid."""
    year_first = f"regexp_replace({text}, r'{DATE_PATTERN}', '$3-$1-$2')"
    return f"try_cast(if({_matches(text, DATE_PATTERN)}, {year_first}, NULL) AS date)"


def parse(text: str, sql_type: str) -> str:
    """Parse the text as ``string``, ``int``, ``date`` or ``decimal(p,s)``."""
    if sql_type.startswith("decimal"):
        return to_decimal(text, sql_type)
    return {"string": clean, "int": to_int, "date": to_date}[sql_type](text)


def parse_failure_reason(text: str, sql_type: str) -> str:
    """Classify a :func:`parse` failure as 'oversized' or 'unreadable'; null if valid or blank."""
    number_pattern = INTEGER_PATTERN if sql_type == "int" else DECIMAL_PATTERN
    well_formed = "false" if sql_type == "date" else _matches(text, number_pattern)
    return f"""CASE
        WHEN NOT {is_present(text)} OR {parse(text, sql_type)} IS NOT NULL THEN NULL
        WHEN {well_formed} THEN 'oversized'
        ELSE 'unreadable' END"""


def _matches(text: str, pattern: str) -> str:
    return f"({text} RLIKE r'{pattern}')"
