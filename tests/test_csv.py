"""Tests for CSV round trips and delivered file parsing. Edge-case strings and malformed lines are synthetic."""

from itertools import product

import pytest
from py4j.protocol import Py4JJavaError

from tests.support import assert_rows_equal, create_df, collect_sorted_rows, settings
from tillflow.schemas import TRANSACTION_FILES_SCHEMA, TYPED_TRANSACTIONS_SCHEMA
from tillflow.sources.csv_files import read_csv, read_export, write_csv
from tillflow.sources.delivered_files import read_folder, parse_transaction_lines

SPECIAL_CHARS = [
    "a",
    '"',
    ",",
    "\\",
    "\n",
    "\r",
    " ",
    "\t",
    "\x00",
    "#",
    "\ufeff",
    "🎁",
]
TEXTS = [
    "".join(characters)
    for length in range(4)
    for characters in product(SPECIAL_CHARS, repeat=length)
] + [None]


def test_round_trip_preserves_special_characters(spark, tmp_path):
    df = create_df(
        spark,
        [(text, n, text) for n, text in enumerate(TEXTS)],
        "first string, n int, last string",
    )
    assert collect_sorted_rows(write_csv(df, str(tmp_path))) == collect_sorted_rows(df)
    expected = [(text or None, str(n), text or None) for n, text in enumerate(TEXTS)]
    assert_rows_equal(
        collect_sorted_rows(read_csv(spark, str(tmp_path), multiline=True)), expected
    )
    assert_rows_equal(collect_sorted_rows(read_export(spark, str(tmp_path))), expected)


def test_split_read_drops_at_most_one_bom_per_split(spark, tmp_path):
    texts = [text for text in TEXTS if text and not set(text) & set("\r\n")]
    write_csv(
        create_df(
            spark, [(text, text) for text in texts], "first string, last string"
        ).coalesce(1),
        str(tmp_path),
    )
    assert_rows_equal(
        collect_sorted_rows(read_csv(spark, str(tmp_path))),
        [(text, text) for text in texts],
    )

    with settings(spark, spark_sql_files_maxPartitionBytes="2000"):
        split_df = read_csv(spark, str(tmp_path))
        num_splits = split_df.rdd.getNumPartitions()
        actual = collect_sorted_rows(split_df)
    assert num_splits > 4 and sorted(last for _, last in actual) == sorted(texts)
    changed_rows = [(first, last) for first, last in actual if first != last]
    assert len(changed_rows) < num_splits and all(
        last == "\ufeff" + (first or "") for first, last in changed_rows
    )


def test_export_overwrites_previous_export_and_preserves_types(
    spark, awkward, tmp_path
):
    df = create_df(spark, awkward["typed_transactions"], TYPED_TRANSACTIONS_SCHEMA)
    write_csv(spark.range(50), str(tmp_path))
    with settings(spark, spark_sql_session_timeZone="America/New_York"):
        write_csv(df, str(tmp_path))
        actual = collect_sorted_rows(
            read_export(spark, str(tmp_path), TYPED_TRANSACTIONS_SCHEMA)
        )
    assert_rows_equal(
        actual,
        [
            tuple(None if value == "" else value for value in row)
            for row in collect_sorted_rows(df)
        ],
    )


def test_schema_inference_falls_back_to_string_on_one_malformed_value(spark, tmp_path):
    content = (
        "order_date,price,quantity,till\n2024-03-05 10:11:12,INVALID,NaN,1\n,2.5,3,2\n"
    )
    (tmp_path / "export.csv").write_text(content)
    assert {dtype for _, dtype in read_csv(spark, str(tmp_path)).dtypes} == {"string"}
    inferred_dtypes = read_csv(spark, str(tmp_path), infer_types=True).dtypes
    assert [dtype for _, dtype in inferred_dtypes] == [
        "timestamp",
        "string",
        "double",
        "int",
    ]


def test_rejects_files_with_mismatched_headers(spark, tmp_path):
    (tmp_path / "a.csv").write_text("price,quantity\n1,2\n")
    (tmp_path / "b.csv").write_text("quantity,price\n2,1\n")
    with pytest.raises(Py4JJavaError, match="header does not conform"):
        read_csv(spark, str(tmp_path)).collect()


def test_each_delivered_file_is_parsed_with_its_own_header(spark, tmp_path):
    spreadsheet_export = b'\xef\xbb\xbfprice,till,"product_name"\r\n\r\n1,7,"Arm, 12"""\r\n2\r\n"",7, \\n ,surplus'
    (tmp_path / "a.csv").write_bytes(spreadsheet_export)
    (tmp_path / "b.csv").write_text(
        "\nproduct_name,price,price\nMug,3,4\nproduct_name,price,price\n"
    )
    (tmp_path / "c.csv").write_text("")
    lines_df = parse_transaction_lines(read_folder(spark, str(tmp_path))).select(
        "line_no", "price", "product_name", "discount"
    )
    expected = [
        (1, "1", 'Arm, 12"'),
        (2, "2", None),
        (3, None, " \\n "),
        (1, "3", "Mug"),
        (2, "price", "product_name"),
    ]
    assert_rows_equal(collect_sorted_rows(lines_df), [(*row, None) for row in expected])


def test_malformed_quotes_and_long_fields_do_not_drop_lines(spark):
    long_name = 'a""b,' * 50_000
    content = f'price,product_name\n1,"open\n2,in"side\n3,"closed"late\n4,"\n5,"{long_name}"\n'
    files_df = create_df(spark, [(1, "a.csv", content)], TRANSACTION_FILES_SCHEMA)
    actual = collect_sorted_rows(
        parse_transaction_lines(files_df).select("price", "product_name")
    )
    assert [price for price, _ in actual] == ["1", "2", "3", "4", "5"]
    assert actual[-1][1] == long_name.replace('""', '"')


@pytest.mark.parametrize("stranger", ["notes.txt", "cleaned_data/part-00000.csv"])
def test_folder_with_unrelated_files_is_not_overwritten(spark, tmp_path, stranger):
    write_csv(spark.range(3), str(tmp_path))
    (tmp_path / stranger).parent.mkdir(exist_ok=True)
    (tmp_path / stranger).write_text("keep me")
    for path in (tmp_path, tmp_path / stranger):
        with pytest.raises(FileExistsError):
            write_csv(spark.range(1), str(path))
    assert (tmp_path / stranger).read_text() == "keep me"


def test_single_multiline_file_is_repartitioned(spark, tmp_path):
    (tmp_path / "export.csv").write_text(
        "price,product_name\n" + '1,"Two\nLines"\n' * 200_000
    )
    df = read_csv(spark, str(tmp_path), multiline=True)
    assert df.rdd.getNumPartitions() == min(5, spark.sparkContext.defaultParallelism)
    assert df.groupBy("product_name").count().collect() == [("Two\nLines", 200_000)]
