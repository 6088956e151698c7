"""Shared DuckDB SQL fragments used to build the queries. The dataset's tables are exposed as views."""

_WHITESPACE_CHARS = r"\t-\r\x1c-\x20\x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}"

PLAIN_NUMBER_PATTERN = "'[0-9]+([.][0-9]*)?'"
ANY_NUMBER_PATTERN = "'[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?'"
AMOUNT_EXPR = "(quantity::DECIMAL(38,0) * price * (1 - discount))"
IS_VALID = "(order_timestamp IS NOT NULL AND price IS NOT NULL AND quantity IS NOT NULL AND discount IS NOT NULL)"
IS_COMPLETE = (
    "(transaction_id IS NOT NULL AND customer_id IS NOT NULL AND order_date IS NOT NULL AND price IS NOT NULL"
    " AND quantity IS NOT NULL AND discount IS NOT NULL AND product_name IS NOT NULL)"
)
TRANSACTION_COLUMNS_SQL = (
    "transaction_id, customer_id, order_date, price, quantity, discount, product_name"
)


def trim_sql(expr: str) -> str:
    return f"trim({expr}, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))"


def normalize_name_sql(expr: str) -> str:
    cleaned = (
        f"lower(regexp_replace({expr}, '[^a-zA-Z0-9{_WHITESPACE_CHARS}]', '', 'g'))"
    )
    return f"regexp_replace({cleaned}, '^[{_WHITESPACE_CHARS}]+|[{_WHITESPACE_CHARS}]+$', '', 'g')"


def parse_timestamp_sql(expr: str) -> str:
    """Build SQL that parses a string as a UTC timestamp, returning null if it is invalid."""
    expr = trim_sql(expr)
    pattern = r"\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?(Z|[+-]((0\d|1[0-7]):[0-5]\d|18:00))?)?"
    local_timestamp = (
        rf"try_cast(regexp_replace({expr}, '(Z|[+-]\d\d:\d\d)$', '') AS TIMESTAMP)"
    )
    offset = rf"regexp_extract({expr}, '[+-]\d\d:\d\d$')"
    offset_minutes = f"try_cast(({offset})[1:3] AS INT) * 60 + try_cast(({offset})[1] || ({offset})[5:6] AS INT)"
    return f"""
        CASE WHEN regexp_full_match({expr}, '{pattern}') AND {expr} NOT LIKE '0000%'
             THEN {local_timestamp} - to_minutes(coalesce({offset_minutes}, 0)) END"""


def _parse_number_sql(expr: str, pattern: str, column: str, places: int = 2) -> str:
    cast_expr = {
        "price": f"try_cast({expr} AS DECIMAL({10 + places},{places}))",
        "quantity": f"try_cast(trunc(try_cast({expr} AS DECIMAL(38,24))) AS INT)",
        "discount": f"try_cast({expr} AS DECIMAL({3 + places},{places}))",
    }[column]
    return f"CASE WHEN regexp_full_match({expr}, {pattern}) THEN {cast_expr} END"


def strict_cast_sql(column: str) -> str:
    """Build SQL that validates and casts a raw column using the strict rules."""
    return (
        parse_timestamp_sql(column)
        if column == "order_date"
        else _parse_number_sql(column, PLAIN_NUMBER_PATTERN, column)
    )


def lenient_cast_sql(column: str, places: int = 2, nan: str = "0") -> str:
    """Build SQL that casts a raw numeric column using the lenient rules, rounding monetary values to ``places``."""
    number_expr = _parse_number_sql(
        trim_sql(column), ANY_NUMBER_PATTERN, column, places
    )
    return (
        f"CASE WHEN {trim_sql(column)} = 'NaN' THEN {nan} ELSE {number_expr} END"
        if column == "quantity"
        else number_expr
    )


def strict_rows_sql(source: str) -> str:
    """Build a subquery that applies strict casts to ``source`` and adds ``order_timestamp`` and ``total_amount``."""
    return f"""(
        SELECT *, {AMOUNT_EXPR} AS total_amount FROM (
            SELECT * REPLACE (
                       ({strict_cast_sql("order_date")})::DATE AS order_date, {strict_cast_sql("price")} AS price,
                       {strict_cast_sql("quantity")} AS quantity, {strict_cast_sql("discount")} AS discount),
                   {strict_cast_sql("order_date")} AS order_timestamp
            FROM {source}))"""


def lenient_rows_sql(source: str, places: int = 2, nan: str = "0") -> str:
    """Build a subquery that applies lenient casts to ``source`` and adds ``order_timestamp`` and ``total_amount``."""
    return f"""(
        SELECT *, {AMOUNT_EXPR} AS total_amount FROM (
            SELECT * REPLACE (
                       nullif(transaction_id, '') AS transaction_id, nullif(customer_id, '') AS customer_id,
                       nullif(product_name, '') AS product_name, ({parse_timestamp_sql("order_date")})::DATE AS order_date,
                       {lenient_cast_sql("price", places)} AS price, {lenient_cast_sql("quantity", nan=nan)} AS quantity,
                       {lenient_cast_sql("discount", places)} AS discount),
                   {parse_timestamp_sql("order_date")} AS order_timestamp
            FROM {source}))"""


def monthly_lags_sql(source: str) -> str:
    """Build a subquery of row counts per customer and month number, with two lagged counts and ``is_declining``."""
    return f"""(
        SELECT *, coalesce(order_count < prev_order_count AND prev_order_count < prev_prev_order_count, false)
                  AS is_declining
        FROM (
            SELECT *, lag(order_count, 1) OVER months AS prev_order_count,
                      lag(order_count, 2) OVER months AS prev_prev_order_count
            FROM (SELECT customer_id, month(order_date)::INT AS month, count(*) AS order_count
                  FROM {source} GROUP BY ALL)
            WINDOW months AS (PARTITION BY customer_id ORDER BY month)))"""


STRICT_ROWS = strict_rows_sql("raw_transactions")
LENIENT_ROWS = lenient_rows_sql("raw_transactions")
AMOUNT_ROWS = f"(SELECT *, {AMOUNT_EXPR} AS total_amount FROM typed_transactions)"
COMPLETE_ROWS = f"(SELECT * FROM {AMOUNT_ROWS} WHERE {IS_COMPLETE})"
MEDIAN_AMOUNT = f"(SELECT quantile_disc(total_amount, 0.5) FROM {AMOUNT_ROWS})"
DISTINCT_DELIVERIES = "(SELECT DISTINCT * FROM transaction_feed)"
