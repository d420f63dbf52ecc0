"""Session settings and the shared folder that warehouse tables live in.

Every job in this package is written against a ``SparkSession`` it is handed.
Two session properties matter to the results:

* ``spark.sql.session.timeZone`` must be ``UTC``. Sale times are wall-clock
  values (``TIMESTAMP_NTZ``); a zone with daylight saving would shift
  differences that cross a change by an hour.
* ``spark.checkpoint.dir`` names a folder every executor can reach (HDFS, S3,
  a mounted share). Published tables, stream checkpoints and lineage cuts are
  written below it. ``tallyhouse.warehouse.dir`` overrides the table location.
"""

from __future__ import annotations

import hashlib
import tempfile

from pyspark.sql import SparkSession

WAREHOUSE_CONF = "tallyhouse.warehouse.dir"
CHECKPOINT_CONF = "spark.checkpoint.dir"

# Settings a cluster session should carry for these jobs. AQE re-plans joins
# from measured shuffle sizes (broadcast only below the measured threshold,
# skew-join splitting of hot keys, partition coalescing).
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def local_session(
    cores: int = 8, shuffle_partitions: int = 8, app: str = "tallyhouse", memory: str = "16g"
) -> SparkSession:
    """A single-machine session for development and tests, with the UI off."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.driver.memory", memory)
    )
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def apply_job_settings(spark: SparkSession) -> None:
    """Pin the session time zone; the date arithmetic depends on it."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder, read from ``spark.checkpoint.dir``.

    When the setting is absent on a local session (tests, notebooks), a fresh
    folder under the system temp directory is created and registered as the
    checkpoint directory. On a cluster a missing setting is an error: a
    machine-local folder would not be visible to other executors.
    """
    configured = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getConf().get(CHECKPOINT_CONF, None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError(
            f"set {CHECKPOINT_CONF} to a folder all executors share before running warehouse jobs"
        )
    folder = tempfile.mkdtemp(prefix="tallyhouse-")
    spark.sparkContext.setCheckpointDir(folder)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def warehouse_dir(spark: SparkSession, source_dir: str | None = None) -> str:
    """Root folder of the warehouse built from ``source_dir``.

    ``tallyhouse.warehouse.dir`` wins when set. Otherwise each source folder
    gets its own warehouse below the shared folder, so building from two
    sources never mixes their tables.
    """
    explicit = spark.conf.get(WAREHOUSE_CONF, None)
    if explicit:
        return explicit.rstrip("/")
    base = f"{shared_dir(spark)}/tallyhouse"
    if source_dir is None:
        return base
    tag = hashlib.sha1(source_dir.rstrip("/").encode("utf-8")).hexdigest()[:12]
    return f"{base}/warehouse-{tag}"
