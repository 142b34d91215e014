"""Helpers for collecting task shuffle and memory metrics from the Spark event log."""

import json
import tempfile
from contextlib import contextmanager
from pathlib import Path

import pyarrow.parquet as pq

from tests.support import NOW, make_arrow_table, device, make_impression


@contextmanager
def recorded_tasks(spark, tmp_path):
    """Yield a list that is populated on exit with the metrics of tasks run inside the block."""
    log_dir = Path(tempfile.mkdtemp(dir=tmp_path))
    task_metrics = []
    jvm, sc = spark._jvm, spark.sparkContext._jsc.sc()
    conf = sc.getConf().set("spark.eventLog.compress", "false")
    conf.set("spark.eventLog.rolling.enabled", "false")
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events", jvm.scala.Option.empty(), jvm.java.net.URI(log_dir.as_uri()), conf
    )
    sc.listenerBus().waitUntilEmpty()
    listener.start()
    sc.addSparkListener(listener)
    try:
        yield task_metrics
    finally:
        sc.listenerBus().waitUntilEmpty()
        sc.removeSparkListener(listener)
        listener.stop()
    events = map(json.loads, (log_dir / "events").read_bytes().splitlines())
    task_metrics.extend(
        event["Task Metrics"] for event in events if "Task Metrics" in event
    )


def total_shuffle_written(task_metrics, unit="Records"):
    return sum(
        task["Shuffle Write Metrics"][f"Shuffle {unit} Written"]
        for task in task_metrics
    )


def write_traffic(output_dir, num_devices):
    """Write one synthetic impression per device, timestamped one to two hours before ``NOW``."""
    rows = [
        make_impression(
            ifa=device(i), request_id=i, request_unixtime=NOW - 3600 - i % 3600
        )
        for i in range(num_devices)
    ]
    pq.write_table(
        make_arrow_table("impressions", rows), output_dir / "impressions.parquet"
    )
    return str(output_dir)


def write_padded_traffic(output_dir):
    """Write 400 synthetic impressions in 40 row groups, padding ``os`` to reach 40 MB in total."""
    table_dir = output_dir / "impressions.parquet"
    table_dir.mkdir()
    table = make_arrow_table("impressions", [make_impression(os="x" * 100_000)] * 400)
    write_options = {
        "row_group_size": 10,
        "compression": "none",
        "use_dictionary": False,
    }
    pq.write_table(table, table_dir / "rows.parquet", **write_options)
    return str(table_dir)


def rows_read(task_metrics):
    return [task["Input Metrics"]["Records Read"] for task in task_metrics]
