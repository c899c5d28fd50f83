"""Session, checkpoint and output-location helpers.

Jobs never invent a storage location on a cluster: lineage is cut in the folder the
cluster names in ``spark.checkpoint.dir`` and job outputs go below
``spark.threadscope.output.dir`` (or, when that is unset, below the checkpoint folder).
Only a local-mode session without a checkpoint folder gets a fresh private one.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

OUTPUT_DIR_CONF = "spark.threadscope.output.dir"


def local_session(app_name: str = "threadscope", cores: str = "*", shuffle_partitions: int = 8,
                  extra: dict | None = None) -> SparkSession:
    """A local session configured as the jobs expect (UTC wall-clock, AQE, no UI)."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.speculation", "false")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .config("spark.driver.memory", "8g")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def prepare_session(spark: SparkSession) -> SparkSession:
    """Settings every job relies on: wall-clock timestamps are read and shown in UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder; a local session without one gets a private folder."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="threadscope-checkpoint-"))
    return sc.getCheckpointDir()


def output_dir(spark: SparkSession, job: str, source: str = "") -> str:
    """The folder of ``job``'s results over the tables in ``source``, below the configured
    output root. It stays the same from run to run, so a rerun replaces what it should."""
    root = spark.conf.get(OUTPUT_DIR_CONF, None) or f"{checkpoint_dir(spark)}/outputs"
    return f"{root.rstrip('/')}/{job}/{hashlib.sha256(source.encode()).hexdigest()[:12]}"


def new_output_dir(spark: SparkSession, job: str, source: str = "") -> str:
    """A folder that no other run of ``job`` uses, for results that must not meet older files."""
    return f"{output_dir(spark, job, source)}/{uuid.uuid4().hex}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Reliable checkpoint (never a local one) so iterative jobs survive executor loss."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def cluster_settings(input_bytes: int, partition_bytes: int = 256 << 20) -> dict[str, str]:
    """Settings sized for a run over ``input_bytes`` of crawl tables on a cluster.

    Shuffle partitions are sized so each holds about ``partition_bytes`` of the scanned
    input (adaptive execution then merges small ones and splits skewed ones); scans read
    splits of the same size; streaming state lives in RocksDB, which spills to local disk
    instead of executor memory, so large de-duplication states fit.
    """
    partitions = max(200, -(-input_bytes // partition_bytes))
    return {
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(partition_bytes),
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(partition_bytes // 2),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(partition_bytes * 2),
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    }
