"""Shared pieces of the streaming jobs: work folders and micro-batch rules.

Streaming state lives in the checkpoint folder the cluster names in
``spark.checkpoint.dir`` (a shared file system).  On a local session
without that setting, a fresh folder under the system temporary directory
is configured instead, which only a single-machine run can use.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder; set on local sessions where it is unset."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        root = jdir.get() if jdir.isDefined() else None
    if not root:
        master = spark.sparkContext.master or ""
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder for streaming state")
        root = tempfile.mkdtemp(prefix="ledgerlake-checkpoint-")
        spark.sparkContext.setCheckpointDir(root)
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        root = jdir.get() if jdir.isDefined() else root
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a streaming job (checkpoint and tables)."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex}"


def table_stream(spark: SparkSession, base: str, table: str, max_files_per_trigger: int | None = None):
    """A stream over the files of a stored table, whether it is one file or a folder of them."""
    path = f"{base.rstrip('/')}/{table}.parquet"
    reader = spark.readStream.schema(spark.read.parquet(path).schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    if target.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(target).isDirectory():
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{table}.parquet").parquet(base)


def run_stream(writer, available_now: bool = True, processing_time: str | None = None):
    """Start a streaming write; with ``available_now`` process what has landed, then stop."""
    if available_now:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return query
    return writer.trigger(processingTime=processing_time or "1 minute").start()


ROCKS_DB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def run_stateful_stream(spark: SparkSession, writer, available_now: bool = True, processing_time: str | None = None, timers: bool = True):
    """As ``run_stream``, with the state store that custom stateful operators need.

    ``spark`` is the session of the stream's rows, which need not be the thread's active one.

    Batches without data only serve ``timers``; where state expires by the clock, they would go on for ever.
    """
    conf = spark.conf
    settings = {"spark.sql.streaming.stateStore.providerClass": ROCKS_DB, "spark.sql.streaming.noDataMicroBatches.enabled": str(timers).lower()}
    before = {key: conf.get(key, None) for key in settings}
    for key, value in settings.items():
        conf.set(key, value)  # a stream takes the settings over when it starts
    try:
        return run_stream(writer, available_now, processing_time)
    finally:
        for key, value in before.items():
            conf.unset(key) if value is None else conf.set(key, value)
