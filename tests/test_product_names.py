import sys

from tests.support import get_executed_plan, create_df, collect_sorted_rows
from tillflow.functions.text import normalize_product_name, register_sql_functions
from tillflow.operators.cleaning import with_normalized_name

NORMALIZATION_CASES = {
    "Kettle-1.7L (new!)": "kettle17l new",
    "  Oak SHELF ": "oak shelf",
    None: None,
    "!!!": "",
    "A - B": "a  b",
    "! a !": "a",
    "\tTab\n": "tab",
    "Cà phê sữa": "c ph sa",
    "Cafe\u0301": "cafe",
    "a\u00a0b\u2003": "a\u00a0b",
    "snake_case": "snakecase",
    "\u212a1": "1",
    "\x1fTwo\nLines\x85\u2028": "two\nlines",
    "a" + " " * 200_000 + "b" + " " * 200_000: "a" + " " * 200_000 + "b",
}


def reference_normalize(name: str) -> str:
    return (
        "".join(c for c in name if c.isspace() or (c.isascii() and c.isalnum()))
        .lower()
        .strip()
    )


def names(spark, values):
    return create_df(spark, [(value,) for value in values], "product_name string")


def test_normalizes_example_names(spark):
    assert (
        dict(
            collect_sorted_rows(with_normalized_name(names(spark, NORMALIZATION_CASES)))
        )
        == NORMALIZATION_CASES
    )


def test_normalization_matches_reference_and_is_idempotent_across_unicode(spark):
    code_points = [
        *range(0xD800),
        *range(0xE000, 0x10000),
        *range(0x10000, sys.maxunicode, 997),
    ]
    raw_names = [f"{c}A{c}b{c}" for c in map(chr, code_points)]
    normalized = normalize_product_name("product_name")
    actual = (
        names(spark, raw_names)
        .select("product_name", normalized, normalize_product_name(normalized))
        .collect()
    )
    assert len(actual) == len(raw_names)
    assert [
        row for row in actual if not row[1] == row[2] == reference_normalize(row[0])
    ] == []


def test_sql_function_normalizes_without_python_udf_and_can_be_registered_twice(spark):
    register_sql_functions(spark)
    assert register_sql_functions(spark) == {
        "normalize_product_name": normalize_product_name
    }
    df = names(spark, NORMALIZATION_CASES).repartition(2)
    result_df = spark.sql(
        "SELECT product_name, normalize_product_name(product_name) FROM {rows}", rows=df
    )
    assert dict(collect_sorted_rows(result_df)) == NORMALIZATION_CASES
    assert "Python" not in get_executed_plan(result_df)


def test_normalization_is_skipped_without_product_name_column(spark):
    assert with_normalized_name(spark.range(1)).columns == ["id"]
