"""What-if analysis of the reporting job under alternative options, without rerunning it for each scenario."""

from collections.abc import Mapping
from dataclasses import replace
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from tillflow.operators import behavior, cleaning, declines
from tillflow.plans.standard import DEFAULTS, Options
from tillflow.schemas import MoneyTypes
from tillflow.sources.csv_files import read_csv, write_csv
from tillflow.sources.scratch import materialize, scratch_scope
from tillflow.sources.settings import overridden

# Option overrides for the most commonly questioned settings, by scenario name.
DEFAULT_SCENARIOS = {
    "fine_money": {
        "money": MoneyTypes(price=DecimalType(16, 6), discount=DecimalType(9, 6))
    },
    "nan_rejected": {"nan_quantity": None},
    "named_products": {"product_column": "product_name"},
}

_MEASURES = ("total_orders", "total_spent", "unique_products")
_SCENARIO_COLUMN = "_reading"

# Spark would otherwise run every scenario's final aggregation in the same tasks, with a hash table for each.
_UNION_PARTITIONING_CONF = {"spark.sql.unionOutputPartitioning": "false"}


def report_settings_impact(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    options: Options = DEFAULTS,
    changes: Mapping[str, Mapping] = DEFAULT_SCENARIOS,
) -> DataFrame:
    """Run ``compare_settings`` on the export at ``input_path`` and write the result as CSV.

    ``options`` is the baseline, named ``default``. A change whose product column is not in the export is skipped.
    """
    raw_df = read_csv(spark, input_path, multiline=options.multiline)
    variants = {
        name: replace(options, **overrides) for name, overrides in changes.items()
    }
    scenarios = {"default": options} | {
        name: variant
        for name, variant in variants.items()
        if variant.product_column in raw_df.columns
    }
    with scratch_scope(spark), overridden(spark, _UNION_PARTITIONING_CONF):
        return write_csv(compare_settings(raw_df, scenarios), output_path)


def compare_settings(raw_df: DataFrame, scenarios: Mapping[str, Options]) -> DataFrame:
    """Return the reporting job's bad row count, behaviour report totals and declining customer count per scenario.

    ``changed_customers`` counts customers whose behaviour row differs at all from the first scenario's, or exists in
    only one of the two. Counts and sums over no rows are 0. The raw rows are parsed once, into a scratch table that
    holds the numeric columns for every parse config. Results shared by several scenarios are computed once.
    """
    parse_configs = list(
        dict.fromkeys(
            (options.nan_quantity, options.money) for options in scenarios.values()
        )
    )
    config_indices = [
        parse_configs.index((options.nan_quantity, options.money))
        for options in scenarios.values()
    ]
    column_maps, extra_columns = _build_numeric_columns(parse_configs)
    baseline = next(iter(scenarios.values()))
    parsed_df = cleaning.cast_lenient(
        raw_df.withColumns(extra_columns),
        nan_quantity=baseline.nan_quantity,
        money=baseline.money,
    )
    parsed_df = materialize(parsed_df, "parsed")
    # Use a common type: Spark would otherwise compare 38-digit decimals at the smaller of their scales.
    amount_type = DecimalType(
        38, max(money.price.scale + money.discount.scale for _, money in parse_configs)
    )

    def build_customer_report(scenario_index: int, options: Options) -> DataFrame:
        numeric_columns = {
            name: F.col(column)
            for name, column in column_maps[config_indices[scenario_index]].items()
        }
        transactions_df = cleaning.build_reportable_table(
            parsed_df.withColumns(numeric_columns).drop(*extra_columns)
        )
        report_df = behavior.customer_behavior(transactions_df, options.product_column)
        rescaled_df = report_df.withColumn(
            "total_spent", F.col("total_spent").cast(amount_type)
        )
        required_measures = (
            name
            for name in _MEASURES
            if get_source_index(scenario_index, name) == scenario_index
        )
        return rescaled_df.select(
            "customer_id",
            *(
                F.col(name).alias(f"{name}_{scenario_index}")
                for name in required_measures
            ),
        )

    def get_source_index(scenario_index: int, name: str) -> int:
        """Return the scenario that computes a measure. Orders and spend reuse the first with the same parse config."""
        return (
            scenario_index
            if name == "unique_products"
            else config_indices.index(config_indices[scenario_index])
        )

    def build_measures_struct(scenario_index: int) -> Column:
        return F.struct(
            *(
                F.col(f"{name}_{get_source_index(scenario_index, name)}").alias(name)
                for name in _MEASURES
            )
        )

    # Use one pass per report: in a shared pass, the distinct counts would exceed a task's memory several times over.
    report_dfs = (
        build_customer_report(*scenario) for scenario in enumerate(scenarios.values())
    )
    unioned_df = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), report_dfs
    )
    wide_df = unioned_df.groupBy("customer_id").agg(
        *(F.max(name).alias(name) for name in unioned_df.columns[1:])
    )

    exploded_df = _explode_by_scenario(parsed_df, column_maps).drop(*extra_columns)
    rejected_df = cleaning.lenient_rejects(exploded_df)
    reportable_df = cleaning.build_reportable_table(exploded_df).withColumn(
        "customer_id", F.struct(_SCENARIO_COLUMN, "customer_id")
    )
    declining_df = declines.declining_customers(reportable_df).select(
        f"customer_id.{_SCENARIO_COLUMN}"
    )
    dfs_to_count = {"bad_rows": rejected_df, "declining_customers": declining_df}

    def build_impact_struct(scenario_index: int, scenario_name: str) -> Column:
        measures = build_measures_struct(scenario_index)
        return F.struct(
            F.lit(scenario_name).alias("setting"),
            F.lit(config_indices[scenario_index]).alias(_SCENARIO_COLUMN),
            F.count(measures["total_orders"]).alias("customers"),
            *(
                F.coalesce(F.sum(measures[name]), F.lit(0)).alias(name)
                for name in _MEASURES
            ),
            F.count_if(~measures.eqNullSafe(build_measures_struct(0))).alias(
                "changed_customers"
            ),
        )

    totals_df = wide_df.agg(
        F.array(
            *(build_impact_struct(*scenario) for scenario in enumerate(scenarios))
        ).alias("impacts"),
        *(
            _count_rows_per_scenario(df, len(parse_configs)).alias(name)
            for name, df in dfs_to_count.items()
        ),
    )
    return (
        totals_df.select(F.inline("impacts"), *dfs_to_count)
        .withColumns({name: F.get(name, _SCENARIO_COLUMN) for name in dfs_to_count})
        .select(
            "setting",
            "bad_rows",
            "customers",
            *_MEASURES,
            "declining_customers",
            "changed_customers",
        )
    )


def _build_numeric_columns(
    parse_configs: list[tuple[int | None, MoneyTypes]],
) -> tuple[list[dict[str, str]], dict[str, Column]]:
    """Return a field-to-column mapping per parse config, and the extra columns needed beyond the first config's.

    Configs with the same rule for a field share its column.
    """
    column_maps = []
    extra_columns = {}
    column_by_rule = {}
    for index, (nan_quantity, money) in enumerate(parse_configs):
        rules = {
            "price": money.price,
            "quantity": nan_quantity,
            "discount": money.discount,
        }
        for name, value in cleaning.parse_lenient_numbers(nan_quantity, money).items():
            column = column_by_rule.setdefault(
                (name, rules[name]), f"_{name}_{index}" if index else name
            )
            if column != name:
                extra_columns[column] = value
        column_maps.append(
            {name: column_by_rule[name, rule] for name, rule in rules.items()}
        )
    return column_maps, extra_columns


def _explode_by_scenario(
    parsed_df: DataFrame, column_maps: list[dict[str, str]]
) -> DataFrame:
    """Repeat each row per parse config for counting. Numbers become doubles, as no one decimal type may fit them all."""

    def build_config_struct(index: int, column_map: dict[str, str]) -> Column:
        values = (
            F.col(column).cast("double").alias(name)
            for name, column in column_map.items()
        )
        return F.struct(F.lit(index).alias(_SCENARIO_COLUMN), *values)

    exploded_df = parsed_df.withColumn(
        "_version",
        F.explode(
            F.array(*(build_config_struct(*entry) for entry in enumerate(column_maps)))
        ),
    )
    fields = {
        name: F.col("_version")[name]
        for name in (_SCENARIO_COLUMN, *cleaning.NUMERIC_FIELDS)
    }
    return exploded_df.withColumns(fields).drop("_version")


def _count_rows_per_scenario(df: DataFrame, num_configs: int) -> Column:
    """Return a scalar subquery holding an array of row counts, one per parse config."""
    return df.agg(
        F.array(
            *(
                F.count_if(F.col(_SCENARIO_COLUMN) == index)
                for index in range(num_configs)
            )
        )
    ).scalar()
