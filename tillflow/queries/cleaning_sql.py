"""Reference DuckDB SQL for the queries in ``cleaning``."""

from tillflow.queries.common_sql import (
    AMOUNT_ROWS,
    IS_COMPLETE,
    IS_VALID,
    LENIENT_ROWS,
    PLAIN_NUMBER_PATTERN,
    STRICT_ROWS,
    TRANSACTION_COLUMNS_SQL,
    parse_timestamp_sql,
    lenient_cast_sql,
    lenient_rows_sql,
    normalize_name_sql,
    strict_cast_sql,
)

_LENIENT_OUTCOME = f"""
    CASE WHEN price IS NULL OR quantity IS NULL THEN 'rejected' WHEN {IS_COMPLETE} THEN 'kept' ELSE 'lost' END"""


def _reject_reason_sql(column: str) -> str:
    is_overflow = (
        "false"
        if column == "order_date"
        else f"regexp_full_match({column}, {PLAIN_NUMBER_PATTERN})"
    )
    return f"""
        CASE WHEN {strict_cast_sql(column)} IS NOT NULL THEN NULL
             WHEN coalesce({column}, '') = '' THEN '{column}:missing'
             WHEN {is_overflow} THEN '{column}:overflow'
             ELSE '{column}:malformed' END"""


STRICT_CAST = f"""
SELECT * REPLACE ({strict_cast_sql("price")} AS price, {strict_cast_sql("quantity")} AS quantity, {strict_cast_sql("discount")} AS discount)
FROM raw_transactions"""

LENIENT_CAST = f"""
SELECT * REPLACE ({lenient_cast_sql("price")} AS price, {lenient_cast_sql("quantity")} AS quantity, {lenient_cast_sql("discount")} AS discount)
FROM raw_transactions"""

ORDER_TIMESTAMP = f"SELECT transaction_id, order_date, {parse_timestamp_sql('order_date')} AS order_timestamp FROM raw_transactions"

ORDER_DATE = f"""
SELECT transaction_id, order_text, ({parse_timestamp_sql("order_text")})::DATE AS order_date
FROM (SELECT transaction_id, order_date AS order_text FROM raw_transactions)"""

TOTAL_AMOUNT = f"""
SELECT transaction_id, quantity, price, discount, total_amount::DOUBLE AS total_amount FROM {AMOUNT_ROWS}"""

STRICT_VALID = f"SELECT {TRANSACTION_COLUMNS_SQL}, order_timestamp FROM {STRICT_ROWS} WHERE {IS_VALID}"

STRICT_REJECTS = f"SELECT {TRANSACTION_COLUMNS_SQL}, order_timestamp FROM {STRICT_ROWS} WHERE NOT {IS_VALID}"

ENRICH_PRODUCT_NAME = f"SELECT *, {normalize_name_sql('product_name')} AS normalized_product_name FROM raw_transactions"

LENIENT_REJECTS = f"SELECT {TRANSACTION_COLUMNS_SQL} FROM {LENIENT_ROWS} WHERE price IS NULL OR quantity IS NULL"

DROP_INCOMPLETE = (
    f"SELECT {TRANSACTION_COLUMNS_SQL} FROM {LENIENT_ROWS} WHERE {IS_COMPLETE}"
)

LENIENT_ROW_FATES = f"""
SELECT {TRANSACTION_COLUMNS_SQL}, total_amount::DOUBLE AS total_amount, {_LENIENT_OUTCOME} AS fate FROM {LENIENT_ROWS}"""

QUARANTINE_WITH_REASONS = f"""
SELECT * FROM (
    SELECT *, concat_ws(',', {", ".join(map(_reject_reason_sql, ("order_date", "price", "quantity", "discount")))}) AS reasons
    FROM raw_transactions)
WHERE reasons <> ''"""

_ROWS_WITH_STRICT_OUTCOME = f"""(
    SELECT *, CASE WHEN {strict_cast_sql("order_date")} IS NULL OR {strict_cast_sql("price")} IS NULL
                     OR {strict_cast_sql("quantity")} IS NULL OR {strict_cast_sql("discount")} IS NULL
                   THEN 'rejected' ELSE 'kept' END AS strict_fate
    FROM raw_transactions)"""

CLEANING_RULE_COMPARISON = f"""
SELECT strict_fate, {_LENIENT_OUTCOME} AS lenient_fate, count(*) AS row_count, sum(total_amount)::DOUBLE AS total_amount
FROM {lenient_rows_sql(_ROWS_WITH_STRICT_OUTCOME)}
GROUP BY 1, 2"""
