"""Session helpers: shared work folders and Hadoop file-system access.

Jobs that write intermediate state (round snapshots, staged tables, stream
progress) put it under the shared folder the cluster names in
``spark.checkpoint.dir``, so every executor and a restarted driver can read
it back.  Paths are handled through Hadoop's ``FileSystem`` so that they
work the same for ``file:``, ``hdfs:`` and object-store URIs.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(app_name: str = "tessera", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """A session with the settings these jobs are written for.

    Adaptive execution stays on so that shuffle partitions coalesce and
    skewed join partitions are split at run time.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.session.timeZone", "UTC"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def work_dir(spark: SparkSession) -> str:
    """The shared folder for job state, from ``spark.checkpoint.dir``.

    When the setting is absent and Spark runs in local mode (tests, a
    laptop), a private folder is made and registered as the checkpoint
    folder.  On a cluster the setting is required.
    """
    sc = spark.sparkContext
    base = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir")
    if not base:
        current = sc.getCheckpointDir()
        if current:
            base = current
        elif _is_local(spark):
            base = tempfile.mkdtemp(prefix="tessera-work-")
        else:
            raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(base)
    return base.rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder path under the work folder for one run of a job."""
    return f"{work_dir(spark)}/tessera/{name}-{uuid.uuid4().hex[:12]}"


def stream_source(spark: SparkSession, path: str) -> str:
    """A path a file stream source accepts: folders as they are, a single
    file as a glob that matches exactly that file."""
    if HadoopFS(spark).is_file(path):
        return f"{path[:-1]}[{path[-1]}]"
    return path


class HadoopFS:
    """Minimal Hadoop ``FileSystem`` access for folder checks and listings."""

    def __init__(self, spark: SparkSession):
        self._jvm = spark.sparkContext._jvm
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()

    def _fs(self, path: str):
        p = self._jvm.org.apache.hadoop.fs.Path(path)
        return p, p.getFileSystem(self._conf)

    def exists(self, path: str) -> bool:
        p, fs = self._fs(path)
        return bool(fs.exists(p))

    def is_file(self, path: str) -> bool:
        p, fs = self._fs(path)
        return bool(fs.exists(p)) and bool(fs.getFileStatus(p).isFile())

    def list_dirs(self, path: str) -> list[str]:
        """Names of the sub-folders of ``path`` (empty if it does not exist)."""
        p, fs = self._fs(path)
        if not fs.exists(p):
            return []
        return [s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory()]

    def delete_own(self, path: str) -> None:
        """Delete a folder this process created earlier in the same run."""
        p, fs = self._fs(path)
        fs.delete(p, True)

    def rename(self, src: str, dst: str) -> bool:
        ps, fs = self._fs(src)
        pd, _ = self._fs(dst)
        return bool(fs.rename(ps, pd))
