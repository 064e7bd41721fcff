"""Session set-up shared by the jobs.

The jobs need two session settings: UTC as the session time zone (dates, minute buckets and
timestamp text are UTC) and JSON partial results (a mistyped field nulls only itself). Work
folders for stream checkpoints and job outputs live under the cluster's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
_PROVIDER = "spark.sql.streaming.stateStore.providerClass"


def build_session(app: str = "logwarden", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """A session with the settings the jobs expect; ``master`` only for local runs."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.json.enablePartialResults": "true",
        "spark.sql.streaming.stateStore.providerClass": ROCKSDB_PROVIDER,
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def use_utc(spark: SparkSession) -> SparkSession:
    """Put the session in UTC with JSON partial results, as every job here requires."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.json.enablePartialResults", "true")
    return spark


def use_rocksdb_state(spark: SparkSession) -> SparkSession:
    """Keep streaming state in RocksDB (off the JVM heap, so large de-duplication state does not
    stress garbage collection) with change-log checkpoints, unless the session chose a provider.
    A query keeps the provider its checkpoint was created with."""
    current = spark.conf.get(_PROVIDER, None)
    if not current or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(_PROVIDER, ROCKSDB_PROVIDER)
        spark.conf.set("spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled",
                       "true")
    return spark


def work_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Only a local-mode session without that setting gets a folder of its own, so tests and
    single-machine runs work; a cluster session without it is an error, since a machine-local
    folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir():
        return sc.getCheckpointDir().rstrip("/")
    named = spark.conf.get("spark.checkpoint.dir", None)
    if named:
        sc.setCheckpointDir(named)  # so DataFrame.checkpoint() uses the same folder
        return sc.getCheckpointDir().rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir is not set; name a shared folder for it")
    path = tempfile.mkdtemp(prefix="logwarden-")
    sc.setCheckpointDir(path)
    return sc.getCheckpointDir().rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, uniquely named folder under the work folder for one run of a job."""
    base = work_dir(spark)
    return f"{base}/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df, name: str):
    """Write ``df`` as a Parquet table under the work folder and return it read back.

    Jobs that feed one intermediate result into several outputs use this so the result is
    computed once; reading it back also cuts the lineage, so a lost executor does not replay
    the whole upstream plan.
    """
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)

