"""Shared storage helpers for checkpointing and small-file I/O on any Hadoop file system."""

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from floorpulse.session import is_local

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a local session may leave the setting out; it gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir is None:
        if not is_local(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="floorpulse-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_run_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path for this run under the shared folder."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpointed(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint the DataFrame to shared storage so that it survives executor loss."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def materialize_parquet(df: DataFrame, path: str) -> DataFrame:
    """Write the DataFrame to a new Parquet table and read it back. Fails if the path exists."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_scratch_table(df: DataFrame, prefix: str) -> DataFrame:
    """Materialize like ``checkpointed``, but as Parquet for compression and column pruning."""
    return materialize_parquet(df, new_run_folder(df.sparkSession, prefix))


class Folder:
    """A folder on the Hadoop file system resolved from its path. Entry paths are relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._files = self._hadoop_path(self.path).getFileSystem(hadoop_conf)

    def exists(self, entry: str = "") -> bool:
        """Return whether the entry (by default, the folder itself) exists."""
        return self._files.exists(self._locate(entry))

    def is_file(self) -> bool:
        """Return whether the path points to a file rather than a folder."""
        return self._files.isFile(self._locate(""))

    def names(self, entry: str) -> list[str]:
        """Return the sorted names in a subfolder, skipping hidden entries as Spark does."""
        if not self.exists(entry):
            return []
        names = (
            status.getPath().getName()
            for status in self._files.listStatus(self._locate(entry))
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def size(self, entry: str = "") -> int:
        """Return the recursive size in bytes of the entry (by default, the whole folder)."""
        return self._files.getContentSummary(self._locate(entry)).getLength()

    def read_text(self, entry: str) -> str:
        """Read the contents of a small text file."""
        stream = self._files.open(self._locate(entry))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, entry: str, text: str) -> None:
        """Atomically create a small text file. Raises ``FileExistsError`` if it already exists."""
        temp_path = self._locate(f"_draft-{uuid.uuid4().hex}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        target_path = self._locate(entry)
        self._files.mkdirs(target_path.getParent())
        if self._files.exists(target_path) or not self._files.rename(
            temp_path, target_path
        ):
            self._files.delete(temp_path, False)
            raise FileExistsError(f"{self.path}/{entry}")

    def _locate(self, entry: str):
        return self._hadoop_path(f"{self.path}/{entry}")


class TrackedFolder(Folder):
    """A folder that tracks the entries created by this run, so that cleanup deletes only those."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self._owned: set[str] = set()

    def new_subfolder(self, parent: str) -> str:
        """Return a unique relative path under ``parent`` and track it as owned by this run."""
        entry = f"{parent}/{uuid.uuid4().hex}"
        self._owned.add(entry)
        return entry

    def publish_text(self, entry: str, text: str) -> None:
        """Atomically create a text file and track it as owned by this run."""
        super().publish_text(entry, text)
        self._owned.add(entry)

    def remove_owned(self, keep: set[str]) -> None:
        """Delete the entries created by this run, except those in ``keep``."""
        for entry in self._owned - keep:
            self._files.delete(self._locate(entry), True)
        self._owned &= keep
