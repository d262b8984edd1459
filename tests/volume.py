"""Shuffle and output metrics for the Spark jobs in a ``with`` block, read from a dedicated event log."""

import json
import tempfile
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import SparkSession


@contextmanager
def measured(spark: SparkSession) -> Iterator[Counter]:
    """Yield a counter that is populated with task metrics when the block exits.

    ``shuffled`` and ``written`` are byte totals. ``most_rows`` is the largest number of shuffle or output
    records written by a single task.
    """
    jvm = spark._jvm
    spark_context = spark._jsc.sc()
    metrics = Counter()
    conf = (
        spark_context.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    with tempfile.TemporaryDirectory() as log_dir:
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "events",
            jvm.scala.Option.empty(),
            jvm.java.net.URI(log_dir),
            conf,
            spark_context.hadoopConfiguration(),
        )
        listener.start()
        spark_context.listenerBus().waitUntilEmpty()
        spark_context.addSparkListener(listener)
        try:
            yield metrics
        finally:
            spark_context.listenerBus().waitUntilEmpty()
            spark_context.removeSparkListener(listener)
            listener.stop()
        for event in map(json.loads, Path(log_dir, "events").read_bytes().splitlines()):
            if task_metrics := event.get("Task Metrics"):
                metrics["shuffled"] += task_metrics["Shuffle Write Metrics"][
                    "Shuffle Bytes Written"
                ]
                metrics["written"] += task_metrics["Output Metrics"]["Bytes Written"]
                shuffle_records = task_metrics["Shuffle Write Metrics"][
                    "Shuffle Records Written"
                ]
                metrics["most_rows"] = max(
                    metrics["most_rows"],
                    shuffle_records,
                    task_metrics["Output Metrics"]["Records Written"],
                )
