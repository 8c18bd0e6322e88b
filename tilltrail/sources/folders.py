"""Folder operations on any Hadoop-compatible file system, and scratch space shared by all executors."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime, timezone

from pyspark.sql import SparkSession

_CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


class Folder:
    """Basic file operations relative to a root path, using the Hadoop FileSystem API."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def list(self, name: str = ".") -> list[str]:
        """Return a subfolder's sorted entry names, excluding hidden and marker files, or ``[]`` if it is missing."""
        if not self.exists(name):
            return []
        entries = (
            status.getPath().getName()
            for status in self._files.listStatus(self._locate(name))
        )
        return sorted(entry for entry in entries if not entry.startswith((".", "_")))

    def exists(self, name: str) -> bool:
        """Return whether the named file or subfolder exists."""
        return self._files.exists(self._locate(name))

    def read_text(self, name: str) -> str:
        """Read the contents of a small UTF-8 file."""
        stream = self._files.open(self._locate(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_file(self, name: str, content: bytes) -> None:
        """Create a small file atomically by writing a temporary file and renaming it."""
        temp_name = f"_draft-{uuid.uuid4().hex}"
        stream = self._files.create(self._locate(temp_name), False)
        try:
            stream.write(content)
        finally:
            stream.close()
        self.move(temp_name, name)

    def move(self, source: str, target: str) -> None:
        """Rename a file or subfolder. The target must not exist."""
        destination = self._locate(target)
        if self._files.exists(destination):
            raise FileExistsError(f"{self.path}/{target}")
        self._files.mkdirs(destination.getParent())
        if not self._files.rename(self._locate(source), destination):
            raise OSError(f"Cannot move {source} to {target} in {self.path}")

    def _locate(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")


class OwnedFolder(Folder):
    """A uniquely named folder. Only this class supports deletion, because the current run created all its contents."""

    def __init__(self, spark: SparkSession, parent: str, label: str):
        self.name = f"{label}-{datetime.now(timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:12]}"
        super().__init__(spark, f"{parent.rstrip('/')}/{self.name}")

    def remove(self, name: str = ".") -> None:
        """Recursively delete a subfolder, or the entire folder by default."""
        self._files.delete(self._locate(name), True)


def ensure_shared_folder(spark: SparkSession) -> str:
    """Return the folder for checkpoints and scratch files, setting it as the checkpoint directory if none is set.

    On a cluster, ``spark.checkpoint.dir`` must be configured. Only local sessions fall back to a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    folder = spark.conf.get(_CHECKPOINT_DIR_KEY, None) or checkpoint_dir
    if not folder:
        if not sc.master.startswith("local"):
            raise ValueError(
                f"Set {_CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
            )
        folder = tempfile.mkdtemp(prefix="tilltrail-")
    if not checkpoint_dir:
        sc.setCheckpointDir(folder)
    return folder


def generate_work_path(spark: SparkSession, label: str) -> str:
    """Generate a unique path in the shared folder, for use when the caller specifies no output path."""
    return OwnedFolder(spark, ensure_shared_folder(spark), label).path


@contextmanager
def scratch_folder(spark: SparkSession, label: str) -> Iterator[OwnedFolder]:
    """Yield a temporary folder inside the shared folder and delete it on exit."""
    folder = OwnedFolder(spark, ensure_shared_folder(spark), label)
    try:
        yield folder
    finally:
        folder.remove()
