"""Capture every plan Spark executes from the event log, including plans run inside jobs and streaming queries."""

import json
import re
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from pathlib import Path

from pyspark.sql import SparkSession

_FORBIDDEN_OPERATORS = re.compile(
    "CartesianProduct|BroadcastNestedLoopJoin|EvalPython|InPandas|InArrow"
)
# The only intended Python operator: streaming queries deduplicate locally before the shuffle.
_ALLOWED_OPERATORS = re.compile(r"MapInArrow drop_local_copies\(")


@dataclass
class ExecutionMetrics:
    """The final plan of each execution, plus input and shuffle metrics aggregated across all tasks."""

    plans: dict[int, dict] = field(default_factory=dict)
    rows_read: int = 0
    rows_shuffled: int = 0
    bytes_shuffled: int = 0
    most_rows_shuffled_by_a_task: int = 0

    def nodes(self, prefix: str = "") -> list[dict]:
        """Return all plan nodes whose name starts with ``prefix``, skipping the subtrees of reused exchanges."""
        return [
            node
            for plan in self.plans.values()
            for node in iter_descendants(plan)
            if node["nodeName"].startswith(prefix)
        ]

    def scans_of(self, path: str) -> int:
        return sum(
            path in node["metadata"].get("Location", "") for node in self.nodes("Scan")
        )

    def unwanted_steps(self) -> list[str]:
        candidates = (
            node["simpleString"]
            for node in self.nodes()
            if _FORBIDDEN_OPERATORS.search(node["nodeName"])
        )
        return [
            operator
            for operator in candidates
            if not _ALLOWED_OPERATORS.match(operator)
        ]


def iter_descendants(node: dict, stop_at: str = "ReusedExchange") -> Iterator[dict]:
    yield node
    for child in () if node["nodeName"] == stop_at else node["children"]:
        yield from iter_descendants(child, stop_at)


@contextmanager
def recorded(spark: SparkSession) -> Iterator[ExecutionMetrics]:
    """Record executed plans and task metrics. The yielded object is only populated when the block exits."""
    jvm = spark._jvm
    sc = spark._jsc.sc()
    metrics = ExecutionMetrics()
    conf = (
        sc.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    original_max_length = spark.conf.get("spark.sql.maxMetadataStringLength")
    with tempfile.TemporaryDirectory() as log_dir:
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "plans",
            jvm.scala.Option.empty(),
            jvm.java.net.URI(Path(log_dir).as_uri()),
            conf,
        )
        listener.start()
        sc.listenerBus().waitUntilEmpty()
        sc.listenerBus().addToEventLogQueue(listener)
        spark.conf.set("spark.sql.maxMetadataStringLength", "1000")
        try:
            yield metrics
        finally:
            spark.conf.set("spark.sql.maxMetadataStringLength", original_max_length)
            sc.listenerBus().waitUntilEmpty(120_000)
            sc.removeSparkListener(listener)
            listener.stop()
        with Path(log_dir, "plans").open() as event_log:
            for event in map(json.loads, event_log):
                if "sparkPlanInfo" in event:
                    metrics.plans[event["executionId"]] = event["sparkPlanInfo"]
                metrics.rows_read += (
                    event.get("Task Metrics", {})
                    .get("Input Metrics", {})
                    .get("Records Read", 0)
                )
                shuffle_write = event.get("Task Metrics", {}).get(
                    "Shuffle Write Metrics", {}
                )
                metrics.rows_shuffled += shuffle_write.get("Shuffle Records Written", 0)
                metrics.bytes_shuffled += shuffle_write.get("Shuffle Bytes Written", 0)
                shuffle_rows_read = (
                    event.get("Task Metrics", {})
                    .get("Shuffle Read Metrics", {})
                    .get("Total Records Read", 0)
                )
                task_shuffle_rows = max(
                    shuffle_rows_read, shuffle_write.get("Shuffle Records Written", 0)
                )
                metrics.most_rows_shuffled_by_a_task = max(
                    metrics.most_rows_shuffled_by_a_task, task_shuffle_rows
                )
