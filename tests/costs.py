"""Helpers for collecting an action's Spark task metrics from a temporary event log."""

import json
import tempfile
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import SparkSession


def collect_task_metrics(
    spark: SparkSession, action: Callable[[], object]
) -> list[dict]:
    sc, jvm = spark._jsc.sc(), spark._jvm
    log_conf = (
        sc.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    with tempfile.TemporaryDirectory() as log_dir:
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "log",
            jvm.scala.Option.empty(),
            jvm.java.net.URI(Path(log_dir).as_uri()),
            log_conf,
        )
        listener.start()
        sc.listenerBus().waitUntilEmpty()
        sc.addSparkListener(listener)
        try:
            action()
            sc.listenerBus().waitUntilEmpty()
        finally:
            sc.removeSparkListener(listener)
            listener.stop()
        events = map(json.loads, Path(log_dir, "log").read_bytes().splitlines())
    return [event["Task Metrics"] for event in events if "Task Metrics" in event]


def measure_peak_task_bytes(spark: SparkSession, action: Callable[[], object]) -> int:
    return max(
        task["Peak Execution Memory"] for task in collect_task_metrics(spark, action)
    )


def count_shuffled_rows(spark: SparkSession, action: Callable[[], object]) -> int:
    return sum(
        task["Shuffle Write Metrics"]["Shuffle Records Written"]
        for task in collect_task_metrics(spark, action)
    )
