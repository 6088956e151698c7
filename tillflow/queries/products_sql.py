"""DuckDB reference SQL for the queries in ``products``."""

from tillflow.queries.common_sql import COMPLETE_ROWS, normalize_name_sql

_NORMALIZED_PRODUCT_NAME = (
    f"{normalize_name_sql('product_name')} AS normalized_product_name"
)

NORMALIZE_PRODUCT_NAME = f"SELECT transaction_id, product_name, {_NORMALIZED_PRODUCT_NAME} FROM typed_transactions"

NORMALIZE_PRODUCT_NAME_SQL = f"""
SELECT product_name, {_NORMALIZED_PRODUCT_NAME}, coalesce(sold, 0) AS transaction_rows, coalesce(listed, 0) AS catalog_rows
FROM (SELECT product_name, count(*) AS sold FROM raw_transactions GROUP BY ALL)
FULL JOIN (SELECT product_name, count(*) AS listed FROM product_catalog GROUP BY ALL) USING (product_name)
WHERE product_name IS NOT NULL"""

PRODUCT_NAME_VARIANTS = f"""
SELECT normalized_product_name, sum(n)::BIGINT AS row_count, count(*) AS spellings,
       first(product_name ORDER BY n DESC, product_name) AS display_name, max(n) AS display_rows
FROM (SELECT product_name, {_NORMALIZED_PRODUCT_NAME}, count(*) AS n FROM raw_transactions WHERE product_name IS NOT NULL GROUP BY ALL)
GROUP BY ALL"""

PRODUCT_SALES = f"""
SELECT {_NORMALIZED_PRODUCT_NAME}, count(*) AS order_count, sum(quantity)::BIGINT AS units, sum(total_amount)::DOUBLE AS revenue,
       sum(quantity::DECIMAL(38,0) * price * discount)::DOUBLE AS discount_given,
       count(DISTINCT customer_id) AS customers
FROM {COMPLETE_ROWS} GROUP BY ALL"""

CUSTOMER_PRODUCT_PROFILE = f"""
SELECT customer_id, count(*) OVER (PARTITION BY customer_id) AS unique_products,
       normalized_product_name AS favourite_product, spent::DOUBLE AS favourite_spent, orders AS favourite_orders
FROM (SELECT customer_id, {_NORMALIZED_PRODUCT_NAME}, sum(total_amount) AS spent, count(*) AS orders FROM {COMPLETE_ROWS} GROUP BY ALL)
WHERE normalized_product_name <> ''
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY spent DESC, normalized_product_name) = 1"""

CATALOG_NAME_MATCH = f"""
WITH listings AS (
    SELECT * EXCLUDE (product_name), count(*) OVER (PARTITION BY normalized_product_name) AS matches
    FROM (SELECT *, {_NORMALIZED_PRODUCT_NAME} FROM product_catalog)
    WHERE normalized_product_name <> ''
    QUALIFY row_number() OVER (PARTITION BY normalized_product_name ORDER BY product_id) = 1)
SELECT transaction_id, product_name, product_id, category, list_price, coalesce(matches, 0) AS candidates,
       CASE WHEN matches IS NULL THEN 'unmatched' WHEN matches = 1 THEN 'matched' ELSE 'ambiguous' END AS status
FROM ({NORMALIZE_PRODUCT_NAME}) LEFT JOIN listings USING (normalized_product_name)"""

# DuckDB computes edit distance in bytes, so map each non-ASCII space to an uppercase letter (unused in normalized names).
_UNICODE_SPACE_CODE_POINTS = [
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
]
_ASCII_PRODUCT_NAME = (
    "translate(normalized_product_name, {}, 'ABCDEFGHIJKLMNOPQRS')".format(
        " || ".join(f"chr({code_point})" for code_point in _UNICODE_SPACE_CODE_POINTS)
    )
)

CATALOG_NAME_SUGGESTIONS = f"""
WITH listed AS MATERIALIZED (
    SELECT product_id, product_name AS catalog_name, {_ASCII_PRODUCT_NAME} AS listed_letters
    FROM (SELECT *, {_NORMALIZED_PRODUCT_NAME} FROM product_catalog) WHERE normalized_product_name <> ''),
unlisted AS MATERIALIZED (
    SELECT * FROM (
        SELECT normalized_product_name, {_ASCII_PRODUCT_NAME} AS letters, count(*) AS row_count
        FROM ({NORMALIZE_PRODUCT_NAME}) WHERE normalized_product_name <> '' GROUP BY ALL)
    ANTI JOIN listed ON letters = listed_letters),
nearest AS (
    SELECT letters, levenshtein(letters, listed_letters)::INT AS distance, count(*) AS listings,
           min(product_id) AS first_id, arg_min(catalog_name, product_id) AS first_name
    FROM unlisted JOIN listed ON abs(length(letters) - length(listed_letters)) <= 4
    WHERE distance <= 4
    GROUP BY letters, distance
    QUALIFY distance = min(distance) OVER (PARTITION BY letters))
SELECT normalized_product_name, row_count, distance, coalesce(listings, 0) AS candidates, first_id AS product_id,
       first_name AS catalog_name
FROM unlisted LEFT JOIN nearest USING (letters)"""

PRODUCTS_ALSO_BOUGHT = f"""
WITH purchases AS MATERIALIZED (
    SELECT customer_id, normalized_product_name AS product,
           count(*) OVER (PARTITION BY normalized_product_name) AS buyers
    FROM (SELECT DISTINCT customer_id, {_NORMALIZED_PRODUCT_NAME} FROM {COMPLETE_ROWS}) WHERE normalized_product_name <> ''),
pairs AS (
    SELECT one.product, other.product AS other_product, one.buyers, other.buyers AS other_buyers,
           count(*) AS shared_buyers, count(*) / (one.buyers + other.buyers - count(*)) AS similarity
    FROM purchases one JOIN purchases other ON one.customer_id = other.customer_id AND one.product <> other.product
    GROUP BY 1, 2, 3, 4 HAVING count(*) >= 5)
SELECT product, (row_number() OVER (PARTITION BY product ORDER BY similarity DESC, other_product))::INT AS position,
       * EXCLUDE (product)
FROM pairs QUALIFY position <= 10"""
