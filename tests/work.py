"""Collect a job's input, output and shuffle row counts from the Spark event log."""

import json
from contextlib import contextmanager
from dataclasses import dataclass, field
from pathlib import Path


@dataclass
class RowMetrics:
    """Total rows read and shuffled, and rows written per task."""

    read: int = 0
    shuffled: int = 0
    written_by_task: list[int] = field(default_factory=list)


@contextmanager
def measured(spark):
    """Yield a `RowMetrics` that is populated when the block exits."""
    (log_path,) = Path(spark.conf.get("spark.eventLog.dir")).glob("local-*")
    listener_bus = spark.sparkContext._jsc.sc().listenerBus()
    metrics = RowMetrics()
    listener_bus.waitUntilEmpty()
    with log_path.open("rb") as log_file:
        log_file.seek(log_path.stat().st_size)
        yield metrics
        listener_bus.waitUntilEmpty()
        for line in log_file:
            if line.startswith(b'{"Event":"SparkListenerTaskEnd"'):
                task_metrics = json.loads(line)["Task Metrics"]
                metrics.read += task_metrics["Input Metrics"]["Records Read"]
                metrics.shuffled += task_metrics["Shuffle Write Metrics"][
                    "Shuffle Records Written"
                ]
                if rows_written := task_metrics["Output Metrics"]["Records Written"]:
                    metrics.written_by_task.append(rows_written)
