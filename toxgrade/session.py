"""Spark session settings and shared storage locations.

Every job writes its intermediate tables, logs, exports and models under a
shared folder.  On a cluster that folder is the one named by the session's
``spark.checkpoint.dir`` (HDFS, S3, ...), so that lost executors never take
intermediate results with them.  Only a local session without that setting
gets a private temporary folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # numbered and decoded intermediates are checkpointed; drop them once unreferenced
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(app_name: str = "toxgrade", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or fetch a session with the settings every job relies on."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_root(spark: SparkSession) -> str:
    """The shared folder for this session's intermediate data.

    Read from ``spark.checkpoint.dir`` or the context's checkpoint folder.  A
    local session with neither gets a fresh temporary folder, which is then
    also registered as its checkpoint folder.  A cluster session without the
    setting is refused, because a machine-local folder would not survive the
    loss of an executor.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        current = sc._jsc.sc().getCheckpointDir()
        root = current.get() if current.isDefined() else None
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs")
        root = tempfile.mkdtemp(prefix="toxgrade-")
        sc.setCheckpointDir(root)
    elif not sc._jsc.sc().getCheckpointDir().isDefined():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, uniquely named folder under the shared root for one job run."""
    return f"{shared_root(spark)}/toxgrade/{purpose}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and return it.

    Used before a result is read more than once, or where recomputation must
    not be allowed to change it (numbering, random sampling).
    """
    shared_root(df.sparkSession)
    return df.checkpoint(eager=True)


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _hadoop_path(spark, path)
    return bool(fs.exists(hpath))


def write_text_file(spark: SparkSession, path: str, text: str, overwrite: bool = False) -> None:
    """Write one small UTF-8 text file (a model card, a manifest) on any file system."""
    fs, hpath = _hadoop_path(spark, path)
    stream = fs.create(hpath, overwrite)
    try:
        stream.write(bytearray(text.encode("utf-8")))
    finally:
        stream.close()


def read_text_file(spark: SparkSession, path: str) -> str:
    fs, hpath = _hadoop_path(spark, path)
    stream = fs.open(hpath)
    try:
        jvm = spark.sparkContext._jvm
        data = jvm.org.apache.commons.io.IOUtils.toByteArray(stream)
    finally:
        stream.close()
    return bytes(data).decode("utf-8")


def list_dir(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly inside ``path`` (empty when absent)."""
    fs, hpath = _hadoop_path(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hpath))


def default_parallelism(spark: SparkSession) -> int:
    return max(int(spark.sparkContext.defaultParallelism), 1)


def make_dirs(spark: SparkSession, path: str) -> None:
    fs, hpath = _hadoop_path(spark, path)
    fs.mkdirs(hpath)


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Move a folder into place in one file-system operation (atomic on HDFS-like stores)."""
    fs, src = _hadoop_path(spark, source)
    _, dst = _hadoop_path(spark, target)
    if fs.exists(dst):
        # never overwrite, and never nest the source inside an existing folder
        raise FileExistsError(target)
    fs.mkdirs(dst.getParent())
    if not fs.rename(src, dst):
        raise OSError(f"could not move {source} to {target}")
