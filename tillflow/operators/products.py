"""Product aggregations and catalog matching. Transactions have no product id, so the normalized name is the key."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.functions.text import normalize_product_name, register_sql_functions
from tillflow.operators.cleaning import with_columns_no_pushdown, with_normalized_name
from tillflow.operators.skew import lookup_join

PRODUCT_KEY = "normalized_product_name"

_NAME_LOOKUP_SQL = """
    SELECT product_name,
           normalize_product_name(product_name) AS normalized_product_name,
           transaction_rows,
           catalog_rows
    FROM (
        SELECT product_name, count_if(is_sale) AS transaction_rows, count_if(NOT is_sale) AS catalog_rows
        FROM (
            SELECT product_name, true AS is_sale FROM {transactions}
            UNION ALL
            SELECT product_name, false FROM {catalog}
        )
        WHERE product_name IS NOT NULL
        GROUP BY product_name
    )
"""


def named_products(df: DataFrame) -> DataFrame:
    """Add ``normalized_product_name`` and drop the rows where it is null or empty."""
    non_null_df = df.filter(F.col("product_name").isNotNull())
    return with_columns_no_pushdown(
        non_null_df, {PRODUCT_KEY: normalize_product_name("product_name")}
    ).filter(F.col(PRODUCT_KEY) != "")


def build_name_lookup(transactions: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return each distinct product name with its normalized form and its row count in each table.

    The query uses Spark SQL, so this registers ``normalize_product_name`` with the session as a side effect.
    """
    spark = transactions.sparkSession
    register_sql_functions(spark)
    return spark.sql(_NAME_LOOKUP_SQL, transactions=transactions, catalog=catalog)


def name_variants(df: DataFrame) -> DataFrame:
    """Return each product's row count, spelling count, and most frequent spelling as ``display_name``.

    Rows are aggregated by raw name first so that each distinct spelling is normalized only once.
    """
    spelling_counts = with_normalized_name(
        df.filter(F.col("product_name").isNotNull()).groupBy("product_name").count()
    )
    most_frequent = F.min(F.struct(-F.col("count"), "product_name"))
    return spelling_counts.groupBy(PRODUCT_KEY).agg(
        F.sum("count").alias("row_count"),
        F.count("*").alias("spellings"),
        most_frequent["product_name"].alias("display_name"),
        F.max("count").alias("display_rows"),
    )


def product_sales(df: DataFrame) -> DataFrame:
    """Aggregate reportable rows by product: order count, units, net revenue, total discount and distinct customers."""
    return (
        with_normalized_name(df)
        .groupBy(PRODUCT_KEY)
        .agg(
            F.count("*").alias("order_count"),
            F.sum("quantity").alias("units"),
            F.sum("total_amount").alias("revenue"),
            F.sum(F.col("quantity") * F.col("price") * F.col("discount")).alias(
                "discount_given"
            ),
            F.count_distinct("customer_id").alias("customers"),
        )
    )


def customer_product_profile(df: DataFrame) -> DataFrame:
    """Aggregate reportable rows by customer: distinct product count and top product by spend."""
    purchases = (
        named_products(df)
        .groupBy("customer_id", PRODUCT_KEY)
        .agg(F.sum("total_amount").alias("spent"), F.count("*").alias("orders"))
    )
    favourite = F.min(F.struct(-F.col("spent"), PRODUCT_KEY, "spent", "orders"))
    return purchases.groupBy("customer_id").agg(
        F.count("*").alias("unique_products"),
        favourite[PRODUCT_KEY].alias("favourite_product"),
        favourite["spent"].alias("favourite_spent"),
        favourite["orders"].alias("favourite_orders"),
    )


def match_catalog(df: DataFrame, catalog: DataFrame) -> DataFrame:
    """Left-join each row to its catalog listing and add the number of ``candidates`` and a match ``status``.

    If several listings share a normalized name, the one with the smallest id is used and the row is
    marked ``ambiguous``. The catalog is deduplicated on the join key first to prevent fan-out.
    """
    catalog_cols = ("product_id", "category", "list_price")
    first_listing = F.min(F.struct(*catalog_cols))
    listings = (
        named_products(catalog)
        .groupBy(PRODUCT_KEY)
        .agg(
            *(first_listing[name].alias(name) for name in catalog_cols),
            F.count("*").alias("candidates")
        )
    )
    candidate_count = F.coalesce("candidates", F.lit(0))
    status = (
        F.when(candidate_count == 0, "unmatched")
        .when(candidate_count == 1, "matched")
        .otherwise("ambiguous")
    )
    return lookup_join(with_normalized_name(df), listings, PRODUCT_KEY, "left").select(
        *df.columns,
        *catalog_cols,
        candidate_count.alias("candidates"),
        status.alias("status")
    )
