"""Product name and sales queries. Spelling variants are grouped by normalized name."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillflow.operators import baskets, misspellings, products
from tillflow.operators.cleaning import with_normalized_name
from tillflow.plans import predictions
from tillflow.queries.common import (
    cast_to_double,
    complete_rows,
    read_raw_transactions,
    read_typed_transactions,
)
from tillflow.sources.dataset import read_table
from tillflow.sources.scratch import create_scratch_folder

FORECAST_START = date(2025, 10, 6)


def normalize_product_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the original and normalized product name of each typed transaction."""
    return with_normalized_name(
        read_typed_transactions(spark, data_dir).select(
            "transaction_id", "product_name"
        )
    )


def normalize_product_name_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each product name in the transactions or catalog to its normalized form, using the SQL function."""
    return products.build_name_lookup(
        read_raw_transactions(spark, data_dir),
        read_table(spark, data_dir, "product_catalog"),
    )


def product_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each product's spelling variants in the raw data and use the most frequent as its display name."""
    return products.name_variants(read_raw_transactions(spark, data_dir))


def product_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate units sold, net revenue, total discount and distinct customers per product."""
    return cast_to_double(
        products.product_sales(complete_rows(spark, data_dir)),
        "revenue",
        "discount_given",
    )


def customer_product_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's distinct product count and top product by spend."""
    return cast_to_double(
        products.customer_product_profile(complete_rows(spark, data_dir)),
        "favourite_spent",
    )


def catalog_name_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join the typed transactions to the product catalog on normalized product name."""
    sales_df = read_typed_transactions(spark, data_dir).select(
        "transaction_id", "product_name"
    )
    return products.match_catalog(
        sales_df, read_table(spark, data_dir, "product_catalog")
    )


def catalog_name_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unmatched product names with their row counts and the closest catalog entry within edit distance 4."""
    return misspellings.suggest_listings(
        read_typed_transactions(spark, data_dir),
        read_table(spark, data_dir, "product_catalog"),
    )


def products_also_bought(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 co-purchased products for each product, ranked by Jaccard similarity of their buyers."""
    return baskets.find_co_purchased_products(complete_rows(spark, data_dir))


def product_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a 12-week unit forecast per product, with the trailing four-week mean and actual sales."""
    scratch_dir = create_scratch_folder(spark, "forecast")
    return predictions.forecast_demand(
        complete_rows(spark, data_dir), scratch_dir, FORECAST_START
    )["forecasts"]
