"""Where jobs keep state: versioned datasets under the session's checkpoint folder.

A dataset is a folder of numbered versions. A version becomes visible when its
``_SUCCESS`` marker exists, which Spark writes only after every file of the
job is committed, so readers see a whole old version or a whole new one.
Nothing here removes a path it did not create in the same call.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir`` (or the context's checkpoint folder).

    A local-mode session without one gets a new temporary folder, since all
    its tasks share the machine. On a cluster the folder must be configured
    and shared by all executors; without it this raises.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getCheckpointDir()
    if not root and spark.sparkContext.master.startswith("local"):
        root = tempfile.mkdtemp(prefix="reelpulse-")
    if not root:
        raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder shared by all executors")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def fresh_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder under the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/{purpose}/{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the checkpoint folder and continue from there.

    Used for an intermediate that several branches of a job read: it is
    computed once, and a lost executor re-reads the files instead of
    recomputing the lineage.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


class FileSystem:
    """Listing and small text files through Hadoop's file system API."""

    def __init__(self, spark: SparkSession):
        self._jvm = spark.sparkContext._jvm
        self._gateway = spark.sparkContext._gateway
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()

    def _path(self, path: str):
        return self._jvm.org.apache.hadoop.fs.Path(path)

    def _fs(self, path: str):
        return self._path(path).getFileSystem(self._conf)

    def exists(self, path: str) -> bool:
        return bool(self._fs(path).exists(self._path(path)))

    def is_file(self, path: str) -> bool:
        return self.exists(path) and bool(self._fs(path).getFileStatus(self._path(path)).isFile())

    def list_names(self, path: str) -> list[str]:
        if not self.exists(path):
            return []
        return sorted(str(s.getPath().getName()) for s in self._fs(path).listStatus(self._path(path)))

    def read_text(self, path: str) -> str:
        stream = self._fs(path).open(self._path(path))
        try:
            return self._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()

    def write_new_text(self, path: str, text: str) -> None:
        """Write a small file that appears whole; raises if ``path`` exists."""
        draft = f"{path}.{uuid.uuid4().hex}.draft"
        stream = self._fs(draft).create(self._path(draft), False)
        try:
            stream.write(bytearray(text, "utf-8"))
        finally:
            stream.close()
        fs = self._jvm.org.apache.hadoop.fs
        context = fs.FileContext.getFileContext(self._path(path).toUri(), self._conf)
        context.rename(self._path(draft), self._path(path), self._gateway.new_array(fs.Options.Rename, 0))

    def delete_tree(self, path: str) -> None:
        self._fs(path).delete(self._path(path), True)


class VersionedDataset:
    """Numbered, immutable versions of one dataset; the newest committed one is current."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.fs = FileSystem(spark)

    def versions(self) -> list[int]:
        out = []
        for name in self.fs.list_names(self.path):
            if name.startswith("v=") and self.fs.exists(f"{self.path}/{name}/_SUCCESS"):
                out.append(int(name[2:]))
        return sorted(out)

    def current_path(self) -> str | None:
        vs = self.versions()
        return f"{self.path}/v={vs[-1]:08d}" if vs else None

    def write(self, df: DataFrame, partition_by: list[str] | None = None) -> str:
        """Write ``df`` as the next version and return its folder."""
        names = [n for n in self.fs.list_names(self.path) if n.startswith("v=")]
        nxt = max([int(n[2:]) for n in names], default=0) + 1
        target = f"{self.path}/v={nxt:08d}"
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(target)
        return target

    def read(self) -> DataFrame | None:
        cur = self.current_path()
        return self.spark.read.parquet(cur) if cur else None


def replace_stored(df: DataFrame, name: str, root: str | None = None, partition_by: list[str] | None = None) -> DataFrame:
    """Store ``df`` as the next version of the dataset ``name`` and return what was stored.

    Readers keep the previous version until the new one is whole. ``root`` is
    the folder of all stored datasets, by default ``stored`` in the checkpoint folder.
    """
    spark = df.sparkSession
    path = VersionedDataset(spark, f"{root or checkpoint_root(spark) + '/stored'}/{name}").write(df, partition_by)
    return spark.read.schema(df.schema).parquet(path)
