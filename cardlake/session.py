"""Run identity and shared storage locations taken from the Spark session."""

from __future__ import annotations

import datetime as _dt
import tempfile
import uuid
from dataclasses import dataclass

from pyspark.sql import SparkSession

UTC = _dt.timezone.utc
REPLAY_RUN_ID = str(uuid.uuid5(uuid.NAMESPACE_URL, "cardlake:replay"))


@dataclass(frozen=True)
class RunIdentity:
    """The run id and ingestion instant stamped on every row a job writes."""

    run_id: str
    ingested_at: _dt.datetime

    @staticmethod
    def new() -> "RunIdentity":
        """A fresh identity for a scheduled run: a random UUID and the current instant."""
        now = _dt.datetime.now(UTC).replace(microsecond=0)
        return RunIdentity(str(uuid.uuid4()), now)

    @staticmethod
    def replay() -> "RunIdentity":
        """The repeatable identity of ad-hoc runs that are given none.

        A fixed name-based UUID and the Unix epoch, so that running the same query
        twice stamps the same values and results can be compared across runs.
        Scheduled runs pass their own identity instead.
        """
        return RunIdentity(REPLAY_RUN_ID, _dt.datetime(1970, 1, 1, tzinfo=UTC))

    @staticmethod
    def of(run_id: str, ingested_at: str | _dt.datetime) -> "RunIdentity":
        if isinstance(ingested_at, str):
            ingested_at = _dt.datetime.fromisoformat(ingested_at.replace("Z", "+00:00"))
        if ingested_at.tzinfo is None:
            ingested_at = ingested_at.replace(tzinfo=UTC)
        return RunIdentity(run_id, ingested_at.astimezone(UTC))


def shared_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Lineage cuts and job outputs without an explicit location go below it.  When the
    setting is absent on a local-mode session (tests, notebooks) a private folder is
    created and installed as the checkpoint directory; on a cluster the setting is
    required, because a machine-local folder is not visible to the executors.
    """
    conf = spark.sparkContext.getConf()
    current = spark.sparkContext.getCheckpointDir() or conf.get("spark.checkpoint.dir", None)
    if current:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(current)
        return current.rstrip("/")
    master = conf.get("spark.master", "")
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder (for example on HDFS or object storage)")
    path = tempfile.mkdtemp(prefix="cardlake-")
    spark.sparkContext.setCheckpointDir(path)
    return path


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder below the shared folder, unique to this call."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def join_path(base: str, *parts: str) -> str:
    return "/".join([base.rstrip("/")] + [p.strip("/") for p in parts])


# Settings the command line applies when the submitter has not set them: adaptive
# execution with skew-join and rebalance splitting, larger advisory partitions and
# input splits for terabyte inputs, and RocksDB for streaming state that outgrows memory.
CLUSTER_DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.shuffle.partitions": "2000",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def cluster_session(app_name: str) -> SparkSession:
    """A session for scheduled jobs: :data:`CLUSTER_DEFAULTS` fill only what the submitter left unset."""
    from pyspark import SparkConf

    submitted = SparkConf()
    builder = SparkSession.builder.appName(app_name)
    for key, value in CLUSTER_DEFAULTS.items():
        if not submitted.contains(key):
            builder = builder.config(key, value)
    return builder.getOrCreate()
