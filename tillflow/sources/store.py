"""Parquet tables with atomic, numbered commits for incremental and streaming jobs.

Each commit attempt has a unique name, ``<number>-<token>``. It writes a *run* of data files,
``<table>/commit=<name>``, for each changed table, then a manifest of every table's current runs, and finally an
empty commit marker. Readers use the latest marker, so a partial commit is never visible. A commit contains only
changed rows, and files are immutable. Only one writer per folder is supported at a time.
"""

import json
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillflow.sources.buckets import read_bucketed, write_bucketed
from tillflow.sources.filesystem import create_marker, list_names, read_text, write_text
from tillflow.sources.literals import create_literal_df
from tillflow.sources.pruning import build_pruning_filter

_COMMITS_PER_FOLDER = 1_000


@dataclass(frozen=True)
class Table:
    """The schema and physical layout of a stored table.

    Without a ``key``, the table is append-only. With one, a commit must contain at most one row per key. That row
    is upserted or, if it fails the SQL predicate ``live``, acts as a tombstone that deletes the key. Files are
    sorted by the key, or else by ``sort_by``, to enable data skipping. Joins on ``bucket_by`` do not shuffle the
    table. That column must be the entire key and non-null, unless the table is unkeyed and written only once.
    """

    name: str
    schema: str
    key: tuple[str, ...] = ()
    live: str = "true"
    partition_by: tuple[str, ...] = ()
    sort_by: tuple[str, ...] = ()
    bucket_by: str | None = None

    @property
    def columns(self) -> list[str]:
        return StructType.fromDDL(self.schema).fieldNames()


WriteFn = Callable[[Table, DataFrame], DataFrame]


@dataclass(frozen=True)
class Store:
    """A folder of tables that are committed together atomically.

    Uses tiered compaction: when a table's last ``compact_after`` runs are on the same level, they are merged into
    one run on the next level. Read and write amplification therefore grow logarithmically with the number of
    commits. Files are never deleted: incomplete attempts and compacted runs are no longer read and can be left to
    a retention policy.
    """

    spark: SparkSession
    folder: str
    compact_after: int = 8

    def commits(self) -> list[int]:
        """Return the numbers of all completed commits in ascending order."""
        return [
            _parse_sequence_number(name)
            for folder in self._marker_folders()
            for name in self._markers(folder)
        ]

    def last_commit(self) -> int | None:
        """Return the number of the latest completed commit without listing the full history."""
        return self._state()["number"]

    def owner(self) -> str | None:
        """Return the ``owner`` recorded by the latest commit."""
        return self._state()["owner"]

    @contextmanager
    def commit(
        self, number: int | None = None, owner: str | None = None
    ) -> Iterator[WriteFn]:
        """Yield a ``write(table, rows)`` function whose writes are committed atomically when the context exits.

        ``write`` returns the rows read back from the new files, for reuse in later writes. Missing
        columns are filled with nulls.
        """
        state = self._state()
        last_number = -1 if state["number"] is None else state["number"]
        if number is not None and number <= last_number:
            raise ValueError(
                f"Commit {number} does not follow the last commit in {self.folder}."
            )
        name = _new_sortable_name(last_number + 1 if number is None else number)
        runs, written_tables = state["runs"], []

        def write(table: Table, rows: DataFrame) -> DataFrame:
            if table.bucket_by and not table.key and table.name in runs:
                raise ValueError(
                    f"The bucketed table {table.name} has been written already."
                )
            self._write(table, rows, name)
            written_tables.append(table)
            return self._scan(table, [name]).drop("commit")

        yield write
        for table in written_tables:
            runs[table.name] = self._compacted(
                table, [*runs.get(table.name, []), (name, 0)]
            )
        write_text(
            self.spark,
            f"{self.folder}/_runs/{name}.json",
            json.dumps({"owner": owner, "runs": runs}),
        )
        create_marker(
            self.spark,
            f"{self.folder}/_commits/{_parse_sequence_number(name) // _COMMITS_PER_FOLDER:07d}/{name}",
        )

    def read(self, table: Table, keys: DataFrame | None = None) -> DataFrame:
        """Return the table's current rows. For a keyed table, ``keys`` limits the result to matching rows.

        ``keys`` may omit trailing key columns. It is evaluated twice, because a small job first builds a pushdown
        filter from it.
        """
        run_names = self._run_names(table)
        return (
            self._merged(table, run_names, keys if run_names else None)
            .filter(table.live)
            .drop("commit")
        )

    def written_keys(self, table: Table) -> DataFrame:
        """Return a keyed table's current and deleted keys without a shuffle. The result may contain duplicates."""
        return self._scan(table, self._run_names(table)).select(*table.key)

    def add_to(self, table: Table, deltas_df: DataFrame) -> DataFrame:
        """Return the rows to upsert into a keyed table of sums: stored totals plus deltas, per key in ``deltas_df``."""
        sum_exprs = (
            F.sum(name).alias(name) for name in table.columns if name not in table.key
        )
        return (
            deltas_df.unionByName(self.read(table, keys=deltas_df))
            .groupBy(*table.key)
            .agg(*sum_exprs)
        )

    def _merged(
        self, table: Table, run_names: list[str], keys: DataFrame | None = None
    ) -> DataFrame:
        """Merge runs, keeping the latest row per key if keyed. The base run (oldest and largest) is only filtered."""
        pruning_filter = (
            F.lit(True) if keys is None else build_pruning_filter(keys, table.key[0])
        )

        def scan_runs(selected_runs: list[str]) -> DataFrame:
            rows = self._scan(table, selected_runs).filter(pruning_filter)
            if keys is None:
                return rows
            if table.bucket_by:
                # Spark joins each run separately, but only uses bucketing with plain (not null-safe) equality.
                return rows.join(
                    keys.select(table.bucket_by), table.bucket_by, "left_semi"
                ).select(*rows.columns)
            return _filter_by_keys(
                rows,
                keys.select(*(name for name in table.key if name in keys.columns)),
                "left_semi",
            )

        if not table.key or len(run_names) < 2:
            return scan_runs(run_names)
        changes_df = scan_runs(run_names[1:])
        latest_df = (
            _get_latest_per_key(changes_df, table.key)
            if len(run_names) > 2
            else changes_df
        )
        return _filter_by_keys(
            scan_runs(run_names[:1]), changes_df.select(*table.key), "left_anti"
        ).unionByName(latest_df)

    def _compacted(
        self, table: Table, runs: list[tuple[str, int]]
    ) -> list[tuple[str, int]]:
        while (
            len(runs) >= self.compact_after
            and runs[-self.compact_after][1] == runs[-1][1]
        ):
            older_runs, runs_to_merge = (
                runs[: -self.compact_after],
                runs[-self.compact_after :],
            )
            rows, name = self._merged(
                table, [name for name, _ in runs_to_merge]
            ), _new_sortable_name(_parse_sequence_number(runs_to_merge[-1][0]))
            # Keep tombstones while an older run may still contain the deleted row.
            self._write(
                table,
                rows if older_runs else rows.filter(table.live),
                name,
                is_large=True,
            )
            runs = [*older_runs, (name, runs_to_merge[-1][1] + 1)]
        return runs

    def _run_names(self, table: Table) -> list[str]:
        return [name for name, _ in self._state()["runs"].get(table.name, [])]

    def _state(self) -> dict:
        for folder in reversed(self._marker_folders()):
            if markers := self._markers(folder):
                manifest = json.loads(
                    read_text(self.spark, f"{self.folder}/_runs/{markers[-1]}.json")
                )
                return {"number": _parse_sequence_number(markers[-1]), **manifest}
        return {"number": None, "owner": None, "runs": {}}

    def _marker_folders(self) -> list[str]:
        return self._markers("")

    def _markers(self, folder: str) -> list[str]:
        return sorted(
            name
            for name in list_names(self.spark, f"{self.folder}/_commits/{folder}")
            if name[0].isdigit()
        )

    def _write(
        self, table: Table, rows: DataFrame, name: str, is_large: bool = False
    ) -> None:
        rows = rows.to(StructType.fromDDL(table.schema))
        path = f"{self.folder}/{table.name}/commit={name}"
        if table.bucket_by:
            write_bucketed(rows, path, table.bucket_by)
            return
        sort_cols = table.key or table.sort_by
        if table.partition_by or (is_large and not sort_cols):
            rows = rows.hint("rebalance", *table.partition_by)
        elif is_large:
            rows = rows.repartitionByRange(*sort_cols)
        if sort_cols:
            rows = rows.sortWithinPartitions(*table.partition_by, *sort_cols)
        rows.write.partitionBy(*table.partition_by).parquet(path)

    def _scan(self, table: Table, run_names: list[str]) -> DataFrame:
        schema = f"{table.schema}, commit string"
        table_path = f"{self.folder}/{table.name}"
        if not run_names:
            return create_literal_df(self.spark, [], schema)
        if table.bucket_by:
            run_dfs = (
                read_bucketed(
                    self.spark,
                    f"{table_path}/commit={name}",
                    table.schema,
                    table.bucket_by,
                )
                for name in run_names
            )
            return reduce(
                DataFrame.union,
                (
                    run_df.withColumn("commit", F.lit(name))
                    for run_df, name in zip(run_dfs, run_names)
                ),
            )
        reader = self.spark.read.schema(schema).option("basePath", table_path)
        return reader.parquet(
            *(f"{table_path}/commit={name}" for name in run_names)
        ).select(*table.columns, "commit")


def _new_sortable_name(number: int) -> str:
    """Return a unique name, zero-padded so that lexicographic order matches numeric order."""
    return f"{number:010d}-{uuid.uuid4().hex[:12]}"


def _parse_sequence_number(name: str) -> int:
    return int(name.partition("-")[0])


def _filter_by_keys(rows: DataFrame, keys: DataFrame, join_type: str) -> DataFrame:
    """Apply a null-safe semi or anti join on all columns of ``keys``."""
    join_condition = reduce(
        Column.__and__,
        (F.col(name).eqNullSafe(F.col(f"_{name}")) for name in keys.columns),
    )
    return rows.join(
        keys.toDF(*(f"_{name}" for name in keys.columns)), join_condition, join_type
    )


def _get_latest_per_key(changes_df: DataFrame, key: tuple[str, ...]) -> DataFrame:
    row_number = F.row_number().over(Window.partitionBy(*key).orderBy(F.desc("commit")))
    return (
        changes_df.withColumn("_age", row_number)
        .filter(F.col("_age") == 1)
        .drop("_age")
    )
