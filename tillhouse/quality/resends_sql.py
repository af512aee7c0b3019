"""DuckDB queries for the reports on duplicate files and resent rows."""

from tillhouse.plans.landing_sql import FIELDS

DUPLICATE_FILES_SQL = """
    SELECT file_no, file_name, len(content) AS line_count,
           min(file_no) OVER copies AS first_file_no, count(*) OVER copies AS copy_count
    FROM (SELECT file_no, arg_min(file_name, line_no) AS file_name,
                 list((line_no, line_text) ORDER BY line_no) AS content
          FROM csv_lines GROUP BY file_no)
    WINDOW copies AS (PARTITION BY content)
    QUALIFY file_no > first_file_no"""

IGNORED_CHANGES_SQL = " UNION ALL ".join(
    f"""SELECT DISTINCT source_row_id, '{name}' AS column_name, landed.{name} AS landed_value,
               resent.{name} AS resent_value
        FROM raw_sales landed JOIN raw_sales_feed resent USING (source_row_id)
        WHERE landed.{name} IS DISTINCT FROM resent.{name}"""
    for name in FIELDS
)
