"""Session construction and the shared storage locations jobs write to."""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: UTC wall clock for epoch maths, adaptive execution for
# runtime re-planning (partition coalescing, skew splitting, join demotion).
BASE_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "3",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str = "local[*]", app_name: str = "loomframe",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """A session with the settings the jobs assume; on a cluster pass the cluster's master."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(BASE_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for lineage cuts, as named by ``spark.checkpoint.dir``.

    On a cluster the setting must exist (a machine-local folder would vanish with its
    executor). In local mode, where every task shares one disk, a fresh temporary folder is
    used when nothing is configured.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not _is_local(spark):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running iterative jobs")
        configured = tempfile.mkdtemp(prefix="loomframe-ckpt-")
        spark.conf.set("spark.checkpoint.dir", configured)
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` as a table in the shared checkpoint folder and return it with a short plan.

    Later jobs don't compute the rows again, lost executors don't lose them, and Spark plans joins by the table's
    real size. A checkpoint would keep the estimate of the plan that it cuts, for joins the product of both sides:
    in a loop that number soon has millions of digits, which take the driver's memory and time.
    """
    path = f"{checkpoint_dir(df.sparkSession)}/table-{uuid.uuid4().hex}"
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def dealt_by(df: DataFrame, *keys: str) -> DataFrame:
    """``df`` kept on the executors' disks, dealt and sorted by ``keys``: joins on them shuffle only the other side.

    For a large table that every step of a loop joins. Call ``unpersist`` after the last step.
    """
    tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(tasks, *keys).sortWithinPartitions(*keys).persist(StorageLevel.DISK_ONLY)


def output_location(spark: SparkSession, *parts: str) -> str:
    """A path under the warehouse folder (shared storage on a cluster) for exports and snapshots."""
    warehouse = spark.conf.get("spark.sql.warehouse.dir")
    if warehouse.startswith("file:"):
        warehouse = warehouse[len("file:"):]
    return os.path.join(warehouse, "loomframe_outputs", *parts)


def fresh_location(spark: SparkSession, *parts: str) -> str:
    """A not-yet-existing run-specific path under :func:`output_location`."""
    return output_location(spark, *parts[:-1], f"{parts[-1]}-{uuid.uuid4().hex[:12]}")


def input_tag(data_dir: str) -> str:
    """A short name for an input folder, so that what a job stores stays with its input."""
    return hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:12]


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers (once per application).

    Jobs with pandas UDFs or ``mapInPandas`` reference functions of this package; the package
    is zipped on the driver and distributed with ``addPyFile``, which puts it on every
    executor's Python path, as spark-submit --py-files would.
    """
    app = spark.sparkContext.applicationId
    if app in _SHIPPED:
        return
    import shutil
    package_dir = os.path.dirname(os.path.abspath(__file__))
    staging = tempfile.mkdtemp(prefix="loomframe-pkg-")
    archive = shutil.make_archive(os.path.join(staging, "loomframe"), "zip",
                                  root_dir=os.path.dirname(package_dir), base_dir=os.path.basename(package_dir))
    spark.sparkContext.addPyFile(archive)
    _SHIPPED.add(app)
