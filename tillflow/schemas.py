"""Column names, data types and table schemas shared across the package."""

from dataclasses import dataclass

from pyspark.sql.types import DecimalType

PRICE_TYPE = DecimalType(12, 2)
DISCOUNT_TYPE = DecimalType(5, 2)


@dataclass(frozen=True)
class MoneyTypes:
    """Decimal types that prices and discounts are rounded to. Values that overflow their type are treated as unparseable."""

    price: DecimalType = PRICE_TYPE
    discount: DecimalType = DISCOUNT_TYPE


DEFAULT_MONEY_TYPES = MoneyTypes()

REQUIRED_COLUMNS = (
    "transaction_id",
    "customer_id",
    "order_date",
    "price",
    "quantity",
    "discount",
)
TRANSACTION_COLUMNS = (*REQUIRED_COLUMNS, "product_name")

RAW_TRANSACTIONS_SCHEMA = ", ".join(f"{name} string" for name in TRANSACTION_COLUMNS)
TYPED_TRANSACTIONS_SCHEMA = (
    "transaction_id string, customer_id string, order_date timestamp_ntz, "
    "price decimal(12,2), quantity int, discount decimal(5,2), product_name string"
)
TRANSACTION_FEED_SCHEMA = (
    f"delivery_id bigint, arrived_at timestamp_ntz, {RAW_TRANSACTIONS_SCHEMA}"
)
TRANSACTION_FILES_SCHEMA = "file_id bigint, file_name string, content string"
PRODUCT_CATALOG_SCHEMA = (
    "product_id bigint, product_name string, category string, list_price decimal(12,2)"
)

DATASET_SCHEMAS = {
    "raw_transactions": RAW_TRANSACTIONS_SCHEMA,
    "typed_transactions": TYPED_TRANSACTIONS_SCHEMA,
    "transaction_feed": TRANSACTION_FEED_SCHEMA,
    "transaction_files": TRANSACTION_FILES_SCHEMA,
    "product_catalog": PRODUCT_CATALOG_SCHEMA,
}
