"""Session-level helpers: where durable scratch data goes and how lineage is cut.

Jobs that write intermediate tables or checkpoints put them under the folder the cluster names in
``spark.checkpoint.dir``. Only when that setting is absent and Spark runs in local mode is a
private temporary folder created, which is what tests and single-machine runs get.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_LOCAL_BASE: dict[str, str] = {}


def shared_dir(spark: SparkSession) -> str:
    """The folder for durable intermediate data, read from the session's settings."""
    sc = spark.sparkContext
    base = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if base:
        return base.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    key = sc.applicationId
    if key not in _LOCAL_BASE:
        _LOCAL_BASE[key] = tempfile.mkdtemp(prefix="tabula-")
    return _LOCAL_BASE[key]


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, not yet existing path under :func:`shared_dir`, unique to this call."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint`` usable: keep the configured folder, or set a local one."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(fresh_dir(spark, "checkpoints"))


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` as a reliable checkpoint in the shared folder and return it.

    Later plans read the written files instead of recomputing the lineage, which also makes
    nondeterministic columns (partition ids, row positions) stable across re-reads and executor loss.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (local, HDFS or object store)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def require_absent(spark: SparkSession, path: str) -> None:
    """Raise if ``path`` already exists, leaving it untouched."""
    if path_exists(spark, path):
        raise FileExistsError(f"output path already exists: {path}")


def qualified(spark: SparkSession, path: str) -> str:
    """``path`` as the fully qualified URI its file system reports (``file:/...``, ``hdfs://...``)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return str(fs.makeQualified(hpath).toString()).rstrip("/")
