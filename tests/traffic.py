"""Helpers that measure a job's shuffle and scan volume using a dedicated Spark event log."""

import json
from collections.abc import Callable
from pathlib import Path
from tempfile import TemporaryDirectory

from pyspark.sql import SparkSession


def task_metrics(spark: SparkSession, job: Callable[[], object]) -> list[dict]:
    """Run the job and return the Spark metrics for each of its tasks."""
    jvm, context = spark._jvm, spark._jsc.sc()
    conf = (
        context.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    with TemporaryDirectory() as log_dir:
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "job",
            jvm.scala.Option.empty(),
            jvm.java.io.File(log_dir).toURI(),
            conf,
            context.hadoopConfiguration(),
        )
        listener.start()
        context.listenerBus().waitUntilEmpty()
        context.addSparkListener(listener)
        try:
            job()
        finally:
            context.listenerBus().waitUntilEmpty()
            context.removeSparkListener(listener)
            listener.stop()
        events = [
            json.loads(line) for line in Path(log_dir, "job").read_bytes().splitlines()
        ]
    metrics = [event["Task Metrics"] for event in events if "Task Metrics" in event]
    assert metrics
    return metrics


def bytes_shuffled(spark: SparkSession, job: Callable[[], object]) -> int:
    """Run the job and return the total shuffle bytes written by its tasks."""
    return sum(
        task["Shuffle Write Metrics"]["Shuffle Bytes Written"]
        for task in task_metrics(spark, job)
    )


def rows_scanned(spark: SparkSession, job: Callable[[], object]) -> int:
    """Run the job and return the number of rows read from files, including its intermediate tables."""
    return sum(
        task["Input Metrics"]["Records Read"] for task in task_metrics(spark, job)
    )
