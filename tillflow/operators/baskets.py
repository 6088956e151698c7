"""Find products that are frequently bought by the same customers.

A basket is the set of all products a customer has ever bought, and it adds one shared buyer to each product pair in
it. The largest baskets therefore dominate the cost. Three optimizations bound it without changing the result:

- Products with fewer than ``min_shared`` buyers cannot qualify, so they are pruned, removing the long tail of names.
- Fewer than ``min_shared`` customers cannot produce a qualifying pair on their own, so up to ``min_shared - 1`` of the
  largest baskets skip pair generation. They are encoded in a per-product bitmask and only add to the counts of the
  candidate pairs generated by other baskets.
- The remaining large baskets are split into blocks, and each task generates the pairs between two blocks.

Pairs far outnumber purchases, so they are not shuffled individually. A product's co-purchased products in a basket are
shuffled as one array to the task that counts all pairs for that product. Hot products would skew that task, so their
pairs are partially aggregated before the shuffle and summed afterwards.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillflow.operators.cleaning import with_columns_no_pushdown
from tillflow.operators.products import PRODUCT_KEY, named_products
from tillflow.operators.skew import broadcast_if_small, hot_key_condition, lookup_join
from tillflow.sources.scratch import materialize

MIN_SHARED_BUYERS = 5

_MOST_BITS = 63


def find_co_purchased_products(
    rows: DataFrame,
    top: int = 10,
    min_shared: int = MIN_SHARED_BUYERS,
    block_products: int = 256,
) -> DataFrame:
    """Return the ``top`` most similar products for each ``product``, among those with at least ``min_shared`` shared buyers.

    ``similarity`` is the Jaccard index of the two sets of buyers; ties are broken by ascending name. Each customer with
    a non-null id counts once, regardless of repeat purchases. ``block_products`` is the approximate block size for pair
    generation. The input is scanned once and materialized as scratch tables of purchases and products.
    """
    if min_shared < 1:
        raise ValueError("A pair needs at least one shared buyer.")
    valid_df = named_products(rows.filter(F.col("customer_id").isNotNull()))
    purchases = materialize(
        valid_df.select("customer_id", PRODUCT_KEY).distinct(), "purchases"
    )
    basket_sizes = purchases.groupBy("customer_id").count().orderBy(F.desc("count"))
    top_customer_ids = F.lit(
        [row.customer_id for row in basket_sizes.take(min(min_shared - 1, _MOST_BITS))]
    ).cast("array<string>")
    basket_rank = F.array_position(top_customer_ids, F.col("customer_id")).cast("int")

    bitmask = F.when(
        basket_rank > 0,
        F.call_function("shiftleft", F.lit(1).cast("long"), basket_rank - 1),
    ).otherwise(0)
    buyer_counts = purchases.groupBy(PRODUCT_KEY).agg(
        F.count("*").alias("buyers"), F.bit_or(bitmask).alias("bits")
    )
    products = buyer_counts.filter(F.col("buyers") >= min_shared).withColumn(
        "number", F.monotonically_increasing_id()
    )
    products = materialize(products, "products")
    items = lookup_join(
        purchases.filter(basket_rank == 0),
        products.select(PRODUCT_KEY, "number"),
        PRODUCT_KEY,
    ).drop(PRODUCT_KEY)
    pairs = _pair_counts(materialize(items, "basket-items"), block_products)

    lookup_df = broadcast_if_small(products).withColumnRenamed(PRODUCT_KEY, "product")
    other_lookup_df = lookup_df.toDF(*(f"other_{name}" for name in lookup_df.columns))
    shared_buyers = F.col("count") + F.bit_count(
        F.col("bits").bitwiseAND(F.col("other_bits"))
    )
    enriched_df = (
        pairs.join(lookup_df, "number")
        .join(other_lookup_df, "other_number")
        .withColumn("shared_buyers", shared_buyers)
    )
    return _select_top_pairs(
        enriched_df.filter(F.col("shared_buyers") >= min_shared), top
    )


def _pair_counts(items: DataFrame, block_products: int) -> DataFrame:
    """Count the baskets containing each product pair, where ``number`` < ``other_number``."""
    # Fix the partition count, because AQE would size partitions by the input items rather than the generated pairs.
    num_partitions = int(items.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    lists_df = _build_co_occurrence_lists(items, block_products, num_partitions)

    def count_pairs(rows: DataFrame) -> DataFrame:
        return (
            rows.withColumn("other_number", F.explode("partners"))
            .groupBy("number", "other_number")
            .count()
        )

    def repartition_by_product(rows: DataFrame) -> DataFrame:
        # Double the partitions, because each task holds its pairs in both the partial and the final aggregate.
        return rows.repartition(2 * num_partitions, "number")

    is_hot = hot_key_condition(items, "number")
    if is_hot is None:
        return count_pairs(repartition_by_product(lists_df))
    return count_pairs(repartition_by_product(lists_df.filter(~is_hot))).union(
        count_pairs(lists_df.filter(is_hot))
    )


def _build_co_occurrence_lists(
    items: DataFrame, block_products: int, num_partitions: int
) -> DataFrame:
    """For each item and block of its basket, return its ``number`` and the block's larger numbers as ``partners``."""
    block_counts = items.groupBy("customer_id").agg(
        F.ceil(F.count("*") / block_products).cast("int").alias("blocks")
    )
    joined_df = lookup_join(
        items,
        materialize(block_counts.filter("blocks > 1"), "large-baskets"),
        "customer_id",
        "left",
    )
    num_blocks = F.coalesce("blocks", F.lit(1))
    product_id = F.col("number")
    partner_block = F.col("partner")
    block = F.pmod(F.hash(product_id), num_blocks)
    replicated_df = joined_df.withColumn(
        "partner", F.explode(F.sequence(F.lit(0), num_blocks - 1))
    ).select(
        "customer_id",
        F.least(block, partner_block).alias("low"),
        F.greatest(block, partner_block).alias("high"),
        F.when(block <= partner_block, product_id).alias("one"),
        F.when(block >= partner_block, product_id).alias("other"),
    )
    # Sort so that a basket's lists share common suffixes and compress well.
    block_arrays = (
        F.sort_array(F.collect_list(side)).alias(side) for side in ("one", "other")
    )
    group_keys = "customer_id", "low", "high"
    block_pairs = (
        replicated_df.repartition(num_partitions, *group_keys)
        .groupBy(*group_keys)
        .agg(*block_arrays)
    )
    candidate_ids = F.when(
        F.array_contains("one", product_id), F.col("other")
    ).otherwise(F.col("one"))
    exploded_df = block_pairs.withColumn(
        "number", F.explode(F.array_union("one", "other"))
    )
    lists_df = with_columns_no_pushdown(
        exploded_df, {"partners": F.filter(candidate_ids, lambda x: x > product_id)}
    )
    return lists_df.filter(F.size("partners") > 0).select("number", "partners")


def _select_top_pairs(pairs: DataFrame, top: int) -> DataFrame:
    pair_cols = "product", "other_product", "buyers", "other_buyers"
    swapped_cols = (
        F.col(old).alias(new)
        for old, new in zip(
            ("other_product", "product", "other_buyers", "buyers"), pair_cols
        )
    )
    similarity = F.col("shared_buyers") / (
        F.col("buyers") + F.col("other_buyers") - F.col("shared_buyers")
    )
    both_directions = F.inline(F.array(F.struct(*pair_cols), F.struct(*swapped_cols)))
    directed_df = pairs.select(
        both_directions, "shared_buyers", similarity.alias("similarity")
    )
    rank = F.row_number().over(
        Window.partitionBy("product").orderBy(F.desc("similarity"), "other_product")
    )
    ranked_df = directed_df.select(
        "product", rank.alias("position"), *directed_df.columns[1:]
    )
    return ranked_df.filter(F.col("position") <= top)
