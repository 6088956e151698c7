"""DuckDB SQL equivalents of the queries in ``files``."""

from tillflow.queries.common_sql import (
    ANY_NUMBER_PATTERN,
    IS_VALID,
    TRANSACTION_COLUMNS_SQL,
    parse_timestamp_sql,
    normalize_name_sql,
    strict_rows_sql,
    trim_sql,
)

_PARSED_FILES = r"""(
    SELECT file_id, content, list_transform(
               list_filter(string_split_regex(content, '\r?\n'), lambda line: line <> ''),
               lambda line: list_transform(
                   regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
                   lambda f: CASE WHEN f LIKE '"%"' THEN replace(f[2:-2], '""', '"') ELSE f END)) AS lines
    FROM transaction_files)"""

_DATA_LINES = f"""(
    SELECT file_id, lines[1] AS header, unnest(lines[2:]) AS fields, generate_subscripts(lines[2:], 1) AS line_no
    FROM {_PARSED_FILES})"""

_COLUMNS_BY_HEADER = ", ".join(
    f"nullif(fields[list_position(header, '{column}')], '') AS {column}"
    for column in TRANSACTION_COLUMNS_SQL.split(", ")
)

CSV_SCAN_RAW = f"SELECT file_id, line_no, {_COLUMNS_BY_HEADER} FROM {_DATA_LINES}"

CSV_SCAN_INFERRED = f"""
WITH header_fields AS (
    SELECT file_id, generate_subscripts(lines[1], 1)::INT AS position, unnest(lines[1]) AS column_name
    FROM {_PARSED_FILES}),
cells AS (
    SELECT file_id, position, {trim_sql("field")} AS value
    FROM (SELECT file_id, generate_subscripts(fields, 1) AS position, unnest(fields) AS field FROM {_DATA_LINES})
    WHERE field <> '')
SELECT file_id, position, column_name, count(value) AS value_count,
       CASE WHEN count(value) = 0 THEN 'string'
            WHEN bool_and(regexp_full_match(value, '[+-]?[0-9]+') AND try_cast(value AS BIGINT) IS NOT NULL)
            THEN 'integer'
            WHEN bool_and(regexp_full_match(value, {ANY_NUMBER_PATTERN}) OR value IN ('NaN', 'Infinity')) THEN 'double'
            WHEN bool_and({parse_timestamp_sql("value")} IS NOT NULL) THEN 'timestamp'
            ELSE 'string' END AS inferred_type
FROM header_fields LEFT JOIN cells USING (file_id, position)
GROUP BY file_id, position, column_name"""

CSV_FILE_AUDIT = f"""
SELECT file_id,
       CASE WHEN len(lines) = 0 THEN 'empty'
            WHEN list_has_all(
                lines[1], ['transaction_id', 'customer_id', 'order_date', 'price', 'quantity', 'discount'])
            THEN 'ok' ELSE 'missing_columns' END AS status,
       coalesce(list_contains(lines[1], 'product_name'), false) AS has_product_name,
       len(lines[2:]) AS data_lines,
       len(list_filter(lines, lambda fields: len(fields) < len(lines[1]))) AS short_lines,
       len(list_filter(lines, lambda fields: len(fields) > len(lines[1]))) AS long_lines,
       nullif(min(file_id) OVER (PARTITION BY content), file_id) AS copy_of
FROM {_PARSED_FILES}"""

_VALID_LINES = (
    f"(SELECT * FROM {strict_rows_sql(f'({CSV_SCAN_RAW})')} WHERE {IS_VALID})"
)

CLEAN_CSV_FILES = f"""
SELECT file_id, transaction_id, customer_id, order_date, price, quantity, discount,
       total_amount::DOUBLE AS total_amount, {normalize_name_sql("product_name")} AS normalized_product_name
FROM {_VALID_LINES}"""

INCREMENTAL_FILE_LOAD = f"""
SELECT date_trunc('month', order_date)::DATE AS month, count(*) AS row_count, count(DISTINCT file_id) AS file_count,
       sum(total_amount)::DOUBLE AS total_amount
FROM {_VALID_LINES}
WHERE file_id IN (SELECT min(file_id) FROM transaction_files GROUP BY content)
GROUP BY 1"""
