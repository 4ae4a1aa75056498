"""Session helpers: a tuned SparkSession and shared working folders.

Jobs that write intermediate or final tables put them under the cluster's
shared checkpoint folder (``spark.checkpoint.dir``), never on a machine-local
temporary folder, so that any executor can read them and a lost executor does
not lose them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def get_session(app_name: str = "logstats", master: str | None = None,
                shuffle_partitions: int | None = None, shared_dir: str | None = None) -> SparkSession:
    """Build (or reuse) a session with the settings the jobs are written for.

    ``shared_dir`` names the folder for tables between steps where the cluster's
    configuration does not set ``spark.checkpoint.dir``; every executor must reach it.

    AQE coalesces shuffle partitions and splits skewed ones at run time; the
    session time zone is UTC because shard dates and arrival times are UTC;
    streaming state goes to RocksDB because de-duplication keeps every key.
    """
    builder = (
        SparkSession.builder.appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        # Stream state (seen line keys, report summaries) lives in RocksDB, off the JVM heap.
        .config("spark.sql.streaming.stateStore.providerClass",
                "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    )
    if master:
        builder = builder.master(master)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    if shared_dir:
        builder = builder.config(CHECKPOINT_CONF, shared_dir)
    return builder.getOrCreate()


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``; an error when the session has none."""
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder every executor can reach, "
                           "for example with get_session(shared_dir=...)")
    return root.rstrip("/")


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, not yet existing path under the shared folder for one run of job ``name``."""
    return f"{shared_root(spark)}/logstats/{name}-{uuid.uuid4().hex[:12]}"


ROWS_PER_FILE = 200_000


def stored(df: DataFrame, name: str, most_rows: int | None = None) -> DataFrame:
    """``df`` written as Parquet under the shared folder and read back.

    Later steps start from the files, so a lost executor costs a few reads
    and not the steps before, and Spark knows the size of what it joins.
    Where the caller knows that there are no more than ``most_rows``, they go
    to files of about ``ROWS_PER_FILE``, not to one for each shuffle partition.
    """
    if most_rows is not None:
        df = df.coalesce(1 + most_rows // ROWS_PER_FILE)
    path = fresh_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
