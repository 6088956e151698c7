"""Data quality reports for raw transactions, including issues that the cleaning rules do not catch."""

import string
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillflow.functions.money import safe_divide
from tillflow.operators.cleaning import parse_strict_fields
from tillflow.operators.skew import lookup_join
from tillflow.sources.literals import create_literal_df
from tillflow.sources.parallelism import aggregate_in_bounded_tasks
from tillflow.sources.scratch import materialize


def column_profile(raw_df: DataFrame) -> DataFrame:
    """Profile each string column: row, null and distinct counts, maximum length and most frequent value.

    All columns share one scan and one count per value; ties go to the smallest value. A large table is
    profiled eagerly by ``aggregate_in_bounded_tasks``.
    """
    value, count = F.col("value"), F.col("count")
    value_counts_df = (
        raw_df.unpivot([], raw_df.columns, "column_name", "value")
        .groupBy("column_name", value)
        .count()
    )
    # Add a zero count per column so that every column is listed even when the table is empty.
    placeholders_df = create_literal_df(
        raw_df.sparkSession,
        [(name, None, 0) for name in raw_df.columns],
        "column_name string, value string, count bigint",
    )
    most_frequent = F.min(F.when(value.isNotNull(), F.struct(-count, value, count)))
    profile_df = (
        value_counts_df.unionByName(placeholders_df)
        .groupBy("column_name")
        .agg(
            F.sum(count).alias("row_count"),
            F.sum(F.when(value.isNull(), count)).alias("null_count"),
            F.count(value).alias("distinct_count"),
            F.max(F.length(value)).alias("max_length"),
            most_frequent["value"].alias("top_value"),
            most_frequent["count"].alias("top_count"),
        )
    )
    return aggregate_in_bounded_tasks(profile_df, raw_df, "profile")


def top_junk_values(raw_df: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each field's ``top_n`` most frequent values that fail strict parsing, with their share of its failures."""
    invalid_values = {
        name: F.when(parsed.isNull(), F.col(name))
        for name, parsed in parse_strict_fields().items()
    }
    field_values = F.array(
        *(
            F.struct(F.lit(name).alias("field"), value.alias("value"))
            for name, value in invalid_values.items()
        )
    )
    counts_df = (
        raw_df.select(F.inline(field_values))
        .filter(F.col("value").isNotNull())
        .groupBy("field", "value")
        .agg(F.count("*").alias("row_count"))
    )
    # Filter on the rank immediately so that each task shuffles only its local top N rows per field.
    rank_window = Window.partitionBy("field").orderBy(F.desc("row_count"), "value")
    top_values_df = counts_df.withColumn(
        "position", F.row_number().over(rank_window)
    ).filter(F.col("position") <= top_n)
    totals_df = counts_df.groupBy("field").agg(F.sum("row_count").alias("failures"))
    return top_values_df.join(totals_df, "field").select(
        "field",
        "position",
        "value",
        "row_count",
        safe_divide(F.col("row_count"), F.col("failures")).alias("share"),
    )


def find_duplicate_transaction_ids(raw_df: DataFrame) -> DataFrame:
    """Return the row, distinct row and customer counts for each duplicated transaction id.

    ``kind`` is ``copy`` if the rows are identical, ``clash`` if they belong to several customers, and
    otherwise ``variant``. Duplicate ids are found first, from the id column alone, so that only
    their rows are compared in full.
    """
    with_id_df = raw_df.filter(F.col("transaction_id").isNotNull())
    duplicate_ids_df = (
        with_id_df.groupBy("transaction_id")
        .count()
        .filter(F.col("count") > 1)
        .drop("count")
    )
    distinct_rows_df = (
        lookup_join(
            with_id_df,
            materialize(duplicate_ids_df, "repeated-ids"),
            "transaction_id",
            "left_semi",
        )
        .groupBy(*raw_df.columns)
        .count()
    )
    id_stats_df = distinct_rows_df.groupBy("transaction_id").agg(
        F.sum("count").alias("row_count"),
        F.count("*").alias("distinct_rows"),
        F.count_distinct("customer_id").alias("customers"),
    )
    duplicate_type = (
        F.when(F.col("distinct_rows") == 1, "copy")
        .when(F.col("customers") > 1, "clash")
        .otherwise("variant")
    )
    return id_stats_df.withColumn("kind", duplicate_type)


def check_plausibility(
    clean_df: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Return the count, share and net amount of the clean rows that violate each plausibility ``rule``.

    Cleaning checks that values can be parsed, not that they are plausible. A row may violate several rules,
    and rules with no violations are still listed.
    """
    rules = {
        "zero_price": F.col("price") == 0,
        "zero_quantity": F.col("quantity") == 0,
        "full_discount": F.col("discount") == 1,
        "discount_above_price": F.col("discount") > 1,
        "date_outside_period": ~F.col("order_date").between(start_date, end_date),
        "no_customer": F.col("customer_id").isNull(),
        "no_transaction_id": F.col("transaction_id").isNull(),
    }
    rule_metrics = (
        F.struct(
            F.lit(name).alias("rule"),
            F.count_if(is_violation).alias("row_count"),
            safe_divide(F.count_if(is_violation), F.count("*")).alias("share"),
            F.coalesce(
                F.sum(F.when(is_violation, F.col("total_amount"))), F.lit(0)
            ).alias("total_amount"),
        )
        for name, is_violation in rules.items()
    )
    return clean_df.agg(F.array(*rule_metrics).alias("lines")).select(F.inline("lines"))


def find_customer_id_variants(raw_df: DataFrame) -> DataFrame:
    """Find customer ids with multiple spellings, which every report counts as different customers.

    Ids match if they differ only in case or leading and trailing ASCII whitespace. ``usual_id`` is the most
    frequent spelling (ties go to the smallest), and ``stray_rows`` counts the rows with any other spelling.
    """
    id_counts_df = (
        raw_df.filter(F.col("customer_id").isNotNull()).groupBy("customer_id").count()
    )
    return (
        id_counts_df.groupBy(
            F.upper(F.btrim("customer_id", F.lit(string.whitespace))).alias(
                "customer_key"
            )
        )
        .agg(
            F.min(F.struct(-F.col("count"), "customer_id"))["customer_id"].alias(
                "usual_id"
            ),
            F.count("*").alias("spellings"),
            F.sum("count").alias("row_count"),
            (F.sum("count") - F.max("count")).alias("stray_rows"),
        )
        .filter(F.col("spellings") > 1)
    )
