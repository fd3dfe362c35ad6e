"""Session settings and the shared work folder.

Jobs that write intermediate tables or stream progress put them under the
folder the cluster names in ``spark.checkpoint.dir``.  Only when that setting
is absent and Spark runs in local mode (tests, a laptop) does the package pick
a scratch folder itself, one per user in the system's temporary folder.
"""

from __future__ import annotations

import getpass
import hashlib
import os
import tempfile
import uuid
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str = "local[*]", shuffle_partitions: int = 8, app: str = "leavewise", driver_memory: str = "16g"
) -> SparkSession:
    """A session with the settings the operators assume (AQE on, UTC, no UI)."""
    builder = SparkSession.builder.master(master).appName(app).config("spark.driver.memory", driver_memory)
    for k, v in RECOMMENDED_CONF.items():
        builder = builder.config(k, v)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder; a fresh local one only when unset in local mode."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if root:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(root)
        return sc.getCheckpointDir() or root
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs on a cluster")
    root = os.path.join(tempfile.gettempdir(), f"leavewise-{getpass.getuser()}")
    os.makedirs(root, exist_ok=True)
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir()


def code_version() -> str:
    """A hash of this package's source, so stored results never outlive the code that made them."""
    h = hashlib.sha1()
    for p in sorted(Path(__file__).resolve().parent.rglob("*")):
        if p.suffix in (".py", ".sql"):
            h.update(p.name.encode())
            h.update(p.read_bytes())
    return h.hexdigest()[:12]


def work_path(spark: SparkSession, name: str, fresh: bool = True) -> str:
    """A folder under the checkpoint root for one job's outputs.

    ``fresh`` gives a new, unique sub-folder so that runs never see each
    other's files; stream jobs pass ``fresh=False`` to resume from saved state.
    """
    root = checkpoint_root(spark)
    leaf = f"{name}-{uuid.uuid4().hex[:12]}" if fresh else name
    return root.rstrip("/") + "/" + leaf


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once under the shared checkpoint folder and return it read back.

    This cuts the lineage with files that every executor can reach, so later
    steps survive the loss of the executors that computed it.
    """
    path = work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so that local helpers can open the path."""
    if path.startswith("file:"):
        path = path[5:]
        while path.startswith("//"):
            path = path[1:]
    return os.path.abspath(path)
