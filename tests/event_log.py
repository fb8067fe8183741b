"""Capture task metrics and physical plans from Spark's event log, including plans hidden by checkpoints."""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from pathlib import Path

from pyspark.sql import SparkSession


@dataclass
class EventLogMetrics:
    plans: list[str] = field(default_factory=list)
    tasks: list[dict] = field(default_factory=list)

    @property
    def most_rows_shuffled_to_a_task(self) -> int:
        return max(
            task["Shuffle Read Metrics"]["Total Records Read"] for task in self.tasks
        )

    def shuffled(self, unit: str) -> int:
        """Return the total shuffle write across all tasks, in ``Bytes`` or ``Records``."""
        return sum(
            task["Shuffle Write Metrics"][f"Shuffle {unit} Written"]
            for task in self.tasks
        )

    def inputs_of(self, node_type: str) -> list[set[str]]:
        """Return the input column names for each plan node of the given type."""
        input_lists = re.findall(
            rf"^\(\d+\) {node_type}\b.*\nInput \[\d+\]: (.*)",
            "\n".join(self.plans),
            re.MULTILINE,
        )
        return [set(re.findall(r"(\w+)#", columns)) for columns in input_lists]

    def partitions_by(self, key: str) -> set[int]:
        """Return the partition counts of shuffles whose last hash partitioning column is ``key``."""
        return set(
            map(
                int,
                re.findall(
                    rf"hashpartitioning\([^()]*\b{key}#\d+L?, (\d+)\)",
                    "\n".join(self.plans),
                ),
            )
        )

    @property
    def rows_read(self) -> int:
        return sum(task["Input Metrics"]["Records Read"] for task in self.tasks)


@contextmanager
def recorded(spark: SparkSession, folder: Path) -> Iterator[EventLogMetrics]:
    """Log Spark events from the ``with`` block to a new directory. The yielded metrics are populated on exit."""
    folder.mkdir()
    jvm, sc = spark._jvm, spark.sparkContext._jsc.sc()
    conf = (
        sc.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    listener_args = jvm.scala.Option.empty(), jvm.java.net.URI(folder.as_uri())
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events", *listener_args, conf
    )
    metrics = EventLogMetrics()
    sc.listenerBus().waitUntilEmpty()
    listener.start()
    sc.addSparkListener(listener)
    try:
        yield metrics
    finally:
        sc.listenerBus().waitUntilEmpty()
        sc.removeSparkListener(listener)
        listener.stop()
    for event in map(json.loads, (folder / "events").read_text().splitlines()):
        if "physicalPlanDescription" in event:
            metrics.plans.append(event["physicalPlanDescription"])
        if "Task Metrics" in event:
            metrics.tasks.append(event["Task Metrics"])
