"""Helpers for building small test corpora. All texts, labels and credentials in these tests are synthetic."""

import random
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import create_arrow_table, create_df, get_sample_dataset_path
from tillflow.llm.corpus import TABLE_SCHEMAS

Row = tuple[int | None, str | None]

_SYLLABLES = "ka lo mi ne ru sa ti vo be du é ñu".split()


def prose(seed: int, words: int) -> str:
    """Generate lines of random synthetic words, each line ending in a period."""
    rng = random.Random(seed)
    generated_words = [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(words)
    ]
    return "\n".join(
        " ".join(generated_words[start : start + 25]) + "."
        for start in range(0, words, 25)
    )


# Covers nulls, blank, very long and unusual texts, duplicate texts, a duplicate row, and one id with two texts.
EDGE_CASE_ROWS: list[Row] = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\x0b\x0c "),
    (None, prose(4, 120)),
    (None, None),
    (5, prose(5, 30_000)),
    (6, "x" * 5_000),
    (7, prose(7, 150)),
    (7, prose(7, 150)),
    (8, prose(7, 150)),
    (9, prose(9, 40)),
    (9, prose(10, 40)),
    (
        -10,
        "İstanbul ΟΔΟΣ 日本語 😀 é a b \x00 \x1c x y  it's <|endoftext|> \r\n\r\n end ",
    ),
    (2**63 - 1, "one"),
    (0, "\n\nword\n\n"),
]

# Column names that collide with the operators' output and intermediate columns.
CONFLICTING_COLUMNS = (
    "score predicted size shard slot key id group secrets spans n_words kept removed content computed "
    "lookup_key lookup_row shard_key shard_range shard_rank other_columns start"
).split()


def corpus(spark: SparkSession, rows: list[Row], partitions: int = 3) -> DataFrame:
    """Create a documents DataFrame with null ``lang``, ``source`` and ``n_chars``, plus the conflicting columns."""
    docs = create_df(
        spark, [(*row, None, None, None) for row in rows], TABLE_SCHEMAS["documents"]
    )
    return docs.withColumns(
        {name: F.lit("extra") for name in [*CONFLICTING_COLUMNS, "dotted.name"]}
    ).repartition(partitions)


def labels(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return create_df(spark, rows, "doc_id long, label int")


def write_corpus(corpus_dir: Path, **tables: list[tuple]) -> str:
    """Write the given tables to a corpus directory and return its path. Omitted tables are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            create_arrow_table(tables.get(name, []), schema),
            corpus_dir / f"{name}.parquet",
        )
    return str(corpus_dir)


def read_sample_rows(table: str = "documents", dataset: str = "sf0.001") -> list[tuple]:
    """Read the first two columns of a sample table, or all three columns of ``labels``."""
    rows = pq.read_table(
        f"{get_sample_dataset_path(dataset)}/{table}.parquet"
    ).to_pylist()
    return [tuple(row.values())[: 3 if table == "labels" else 2] for row in rows]


def to_multiset(df: DataFrame, *columns: str) -> Counter:
    """Collect the rows into a multiset, converting arrays and structs to tuples."""

    def to_hashable(value):
        if isinstance(value, list | tuple):
            return tuple(map(to_hashable, value))
        return bytes(value) if isinstance(value, bytearray) else value

    return Counter(to_hashable(row) for row in df.select(*columns or ["*"]).collect())
