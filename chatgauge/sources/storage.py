"""Helpers for the cluster's shared file system: work directories and file operations that Spark's readers lack."""

from __future__ import annotations

import tempfile
import time
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="chatgauge-"))
    return sc.getCheckpointDir()


def new_work_dir(spark: SparkSession, prefix: str) -> str:
    """A new path under ``spark.checkpoint.dir``. Only a local session may do without that setting."""
    return f"{_get_checkpoint_dir(spark)}/chatgauge/{prefix}-{uuid.uuid4().hex}"


def write_and_read(df: DataFrame, path: str, *partition_by: str) -> DataFrame:
    """Write a new Parquet table and read it back. Fail instead of overwriting if the table already exists."""
    df.write.partitionBy(list(partition_by)).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def materialize(df: DataFrame, prefix: str, *partition_by: str) -> DataFrame:
    """Truncate lineage by writing ``df`` to a Parquet table in a work directory and reading it back.

    The table survives executor loss, allows column pruning in later scans, and gives Catalyst accurate size
    statistics for broadcast join decisions.
    """
    return write_and_read(df, new_work_dir(df.sparkSession, prefix), *partition_by)


def read_first_bytes(spark: SparkSession, uri: str, num_bytes: int) -> bytes:
    """Read the first ``num_bytes`` bytes of a file listed by ``DataFrame.inputFiles``, decompressing it if needed."""
    hadoop = spark._jvm.org.apache.hadoop
    hadoop_conf = spark._jsc.hadoopConfiguration()
    path = hadoop.fs.Path(spark._jvm.java.net.URI(uri))
    codec = hadoop.io.compress.CompressionCodecFactory(hadoop_conf).getCodec(path)
    stream = path.getFileSystem(hadoop_conf).open(path)
    try:
        return bytes(
            (codec.createInputStream(stream) if codec else stream).readNBytes(num_bytes)
        )
    finally:
        stream.close()


class Folder:
    """A directory on any Hadoop-compatible file system. Entry names are relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._root = self._path_class(self.path)
        self._system = self._root.getFileSystem(spark._jsc.hadoopConfiguration())

    def _child(self, name: str):
        return self._path_class(f"{self.path}/{name}")

    def exists(self) -> bool:
        """Return whether the directory itself exists."""
        return self._system.exists(self._root)

    def holds(self, name: str) -> bool:
        """Return whether the directory contains a file or subdirectory called ``name``."""
        return self._system.exists(self._child(name))

    def names(self) -> list[str]:
        """Return the sorted names of non-hidden entries, or an empty list if the directory does not exist."""
        if not self.exists():
            return []
        entry_names = (
            status.getPath().getName() for status in self._system.listStatus(self._root)
        )
        return sorted(name for name in entry_names if not name.startswith(("_", ".")))

    def size(self) -> int:
        """Return the total size in bytes of the path, which may also be a single file."""
        return self._system.getContentSummary(self._root).getLength()

    def read(self, name: str) -> bytes:
        """Read a small file into memory."""
        stream = self._system.open(self._child(name))
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def create(self, name: str, content: bytes) -> None:
        """Create a small file atomically by writing to a staging file and renaming it."""
        staging_name = f"_draft-{uuid.uuid4().hex}"
        stream = self._system.create(self._child(staging_name), False)
        try:
            stream.write(content)
        finally:
            stream.close()
        self.publish(staging_name, name)

    @staticmethod
    def draft_name() -> str:
        """Return a unique name for a staging subdirectory that is hidden from readers of this directory."""
        return f"_drafts/{uuid.uuid4().hex}"

    def publish(self, staging_name: str, name: str) -> None:
        """Commit a staged file or directory by renaming it to ``name``, which must not already exist."""
        self._system.mkdirs(self._child(name).getParent())
        if self.holds(name) or not self._system.rename(
            self._child(staging_name), self._child(name)
        ):
            raise FileExistsError(
                f"could not publish {self.path}/{name}; is another job writing there?"
            )

    def date_in_name_order(self) -> None:
        """Set modification times one second apart so that a streaming file source reads the files in name order."""
        names, now = self.names(), int(time.time())
        for mtime_seconds, name in enumerate(names, start=now - len(names)):
            self._system.setTimes(self._child(name), 1000 * mtime_seconds, -1)

    def discard(self, name: str) -> None:
        """Recursively delete a file or directory. Callers must only pass entries they wrote in the current run."""
        self._system.delete(self._child(name), True)
