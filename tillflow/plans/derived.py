"""Jobs that persist an intermediate table, model or quantile sketches and derive their results from it."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.operators import behavior, cleaning, feed, outliers, segments, summaries
from tillflow.operators.clustering import ClusterModel, fit_clusters
from tillflow.operators.skew import lookup_join
from tillflow.sources.literals import create_literal_df
from tillflow.sources.scratch import materialize, scratch_scope, write_parquet
from tillflow.sources.store import Store, Table

MONTHLY_SUMMARIES = Table(
    "monthly_summaries",
    "year int, month int, amount_count bigint, summary binary",
    key=("year", "month"),
)
SUMMARIZED_LOADS = Table("summarized_loads", "load_id string", key=("load_id",))


def write_quarantine(raw_df: DataFrame, output_path: str) -> DataFrame:
    """Overwrite the Parquet table at ``output_path`` with the unmodified invalid rows and their rejection reasons."""
    return write_parquet(cleaning.quarantine(raw_df), output_path)


def reprocess_quarantine(
    quarantined_df: DataFrame, deliveries_df: DataFrame, output_path: str
) -> dict[str, DataFrame]:
    """Split quarantined rows into ``repaired`` and ``remaining`` tables using the feed's valid deliveries.

    ``repaired`` has one typed row per transaction. ``remaining`` has the quarantined rows of all other
    transactions, plus rows with a null id. Both depend only on the inputs and are fully overwritten,
    so reruns are idempotent.
    """
    repaired = write_parquet(
        feed.find_repairs(quarantined_df, deliveries_df), f"{output_path}/repaired"
    )
    unresolved_df = lookup_join(
        quarantined_df, repaired.select("transaction_id"), "transaction_id", "left_anti"
    )
    remaining = write_parquet(unresolved_df, f"{output_path}/remaining")
    return {"repaired": repaired, "remaining": remaining}


def repair_status(repaired: DataFrame, remaining: DataFrame) -> DataFrame:
    """Return one row per quarantined transaction id, with status ``repaired`` (and its new values) or ``open``."""
    resolved_df = repaired.withColumn("status", F.lit("repaired")).select(
        "transaction_id",
        "rejected_rows",
        "status",
        "delivery_id",
        "customer_id",
        "order_date",
        "total_amount",
    )
    unresolved_df = (
        remaining.filter(F.col("transaction_id").isNotNull())
        .groupBy("transaction_id")
        .agg(F.count("*").alias("rejected_rows"), F.lit("open").alias("status"))
    )
    return resolved_df.unionByName(unresolved_df, allowMissingColumns=True)


def customer_scorecard(raw_df: DataFrame, output_path: str) -> DataFrame:
    """Write the clean table to ``<output_path>/cleaned_data`` and build the customer scorecard from it."""
    clean_df = write_parquet(
        cleaning.build_clean_table(cleaning.cast_strict(raw_df)),
        f"{output_path}/cleaned_data",
    )
    return behavior.customer_scorecard(clean_df, outliers.suspect_threshold(clean_df))


def add_to_monthly_summaries(df: DataFrame, store_path: str, load_id: str) -> None:
    """Merge a load's amounts into the stored monthly sketches, including late-arriving data for any month.

    The sketches and the ``load_id`` record are written in one commit, so rerunning a load is a no-op.
    """
    store = Store(df.sparkSession, store_path)
    load_id_df = create_literal_df(store.spark, [(load_id,)], SUMMARIZED_LOADS.schema)
    if not store.read(SUMMARIZED_LOADS, keys=load_id_df).isEmpty():
        return
    with store.commit() as write, scratch_scope(store.spark):
        new_sketches_df = materialize(summaries.monthly_summaries(df), "summaries")
        combined_df = new_sketches_df.unionByName(
            store.read(MONTHLY_SUMMARIES, keys=new_sketches_df)
        )
        write(
            MONTHLY_SUMMARIES,
            summaries.merge_summaries_by_group(combined_df, *MONTHLY_SUMMARIES.key),
        )
        write(SUMMARIZED_LOADS, load_id_df)


def read_period_quartiles(spark: SparkSession, store_path: str) -> DataFrame:
    """Estimate monthly, yearly and all-time quartiles using only the stored sketches."""
    return summaries.period_quartiles(Store(spark, store_path).read(MONTHLY_SUMMARIES))


def segment_migration(
    df: DataFrame, model_path: str, training_year: int, scoring_year: int
) -> DataFrame:
    """Fit and save a segmentation model on ``training_year``, then reload it and score both years.

    Returns one row per non-null customer id, with each year's features and ``cluster_<year>``.
    """
    spark = df.sparkSession
    years = (training_year, scoring_year)
    customers_df = materialize(segments.yearly_features(df, years), "yearly-features")
    orders_col, spent_col = segments.year_columns(training_year)
    [fitted_model] = fit_clusters(
        customers_df, (orders_col, spent_col), number_by=spent_col
    )
    replace(fitted_model, features=segments.FEATURES).save(spark, model_path)

    model = ClusterModel.load(spark, model_path)
    output_cols = ["customer_id"]
    for year in years:
        feature_cols = segments.year_columns(year)
        customers_df = replace(model, features=feature_cols).assign(
            customers_df, f"cluster_{year}"
        )
        output_cols += [*feature_cols, f"cluster_{year}"]
    return customers_df.select(*output_cols)
