"""Expose the cleaning rules as SQL functions for ad hoc queries on the landing table."""

from pyspark.sql import SparkSession

from tillhouse.functions.keys import key_text
from tillhouse.functions.measures import MONEY
from tillhouse.functions.parsing import parse

PARSER_TYPES = {
    "clean_text": "string",
    "parse_int": "int",
    "parse_money": MONEY,
    "parse_number": "decimal(18,4)",
    "parse_date": "date",
}


def register_sql_functions(spark: SparkSession) -> None:
    """Register the parsers and ``key_text`` in this session. Spark inlines them into each query."""
    definitions = {
        name: (sql_type, parse("value", sql_type))
        for name, sql_type in PARSER_TYPES.items()
    }
    definitions["key_text"] = ("string", key_text(["value"]))
    for name, (sql_type, body) in definitions.items():
        spark.sql(
            f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(value string) "
            f"RETURNS {sql_type} RETURN {body}"
        )
